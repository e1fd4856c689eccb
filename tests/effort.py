"""Measure a job's resource usage from the task metrics in Spark's in-memory status store."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A stage's shuffle write bytes, output bytes, peak memory summed over its tasks, and task count."""

    shuffled: int
    written: int
    memory: int
    tasks: int


def collect_stage_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> list[StageMetrics]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)
    return [
        StageMetrics(
            stage.shuffleWriteBytes(),
            stage.outputBytes(),
            stage.peakExecutionMemory(),
            stage.numTasks(),
        )
        for stage in stages
    ]
