"""Segment patients by age, healthcare utilisation, disease burden and expenses using k-means."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    transform,
    zip_with,
)

from clinlake.functions.documents import let
from clinlake.ml.stored import StoredModel
from clinlake.models.declarations import reads
from clinlake.operators.columns import project
from clinlake.operators.parallel import map_concurrently
from clinlake.sources.literals import typed_literal
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import Table

NUM_SEGMENTS = 6
# k-means converges to a local optimum, so keep the best of several initialisations.
NUM_INITS = 4

_MIN_TASKS = 4
_PATIENTS_PER_TASK = 250_000


def build_patient_profiles(
    dim_patients: DataFrame, fct_encounters: DataFrame, stg_conditions: DataFrame
) -> DataFrame:
    """Return the visit count, distinct diagnosis count and expenses (floored at 0) of each patient of known age."""
    visit_counts = fct_encounters.groupBy("patient_id").agg(
        F.count("*").alias("encounters")
    )
    condition_counts = stg_conditions.groupBy(col("patient").alias("patient_id")).agg(
        count_distinct("code").alias("conditions")
    )
    profiles = (
        dim_patients.dropna(subset="age")
        .join(visit_counts, "patient_id", "left")
        .join(condition_counts, "patient_id", "left")
    )
    expenses = greatest("lifetime_healthcare_expenses", lit(0.0)).alias("expenses")
    return profiles.select(
        "patient_id", "age", "encounters", "conditions", expenses
    ).fillna(0)


def _build_features() -> list[Column]:
    """Build the feature columns. Counts and expenses are log-transformed because they are heavy-tailed."""
    return [
        col("age").cast("double"),
        log1p("encounters"),
        log1p("conditions"),
        log1p(F.round("expenses", 4)),
    ]


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """Feature scaling parameters and standardised cluster centres, ordered from youngest to oldest."""

    SCHEMA = (
        "means array<double>, deviations array<double>, centres array<array<double>>"
    )

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def train(cls, profiles: DataFrame, segments: int = NUM_SEGMENTS) -> SegmentModel:
        """Train on `build_patient_profiles` rows. Fewer distinct profiles than `segments` yields fewer segments."""
        count, means, deviations = profiles.agg(
            F.count("*"),
            *(
                array(*(F.round(agg_func(feature), 8) for feature in _build_features()))
                for agg_func in (avg, stddev_pop)
            ),
        ).first()
        if not count:
            zeros = [0.0] * len(means)
            return cls(zeros, zeros, [zeros])
        scaler = cls(means, deviations, [])
        # Initial centres are sampled per partition, so partitioning and row order must be deterministic.
        num_partitions = max(_MIN_TASKS, math.ceil(count / _PATIENTS_PER_TASK))
        partitioned_df = profiles.repartition(
            num_partitions, "patient_id"
        ).sortWithinPartitions("patient_id")
        train_df = project(
            partitioned_df, features=array_to_vector(scaler.standardised())
        ).persist()
        estimators = [
            KMeans(k=segments, seed=seed, maxIter=100, tol=0.005, solver="row")
            for seed in range(NUM_INITS)
        ]
        try:
            models = map_concurrently(
                profiles.sparkSession,
                lambda estimator: estimator.fit(train_df),
                estimators,
            )
        finally:
            train_df.unpersist()
        best_model = min(
            models, key=lambda model: round(model.summary.trainingCost / count, 8)
        )
        return replace(
            scaler,
            centres=sorted(
                centre.round(6).tolist() for centre in best_model.clusterCenters()
            ),
        )

    def standardised(self) -> Column:
        """Return the features scaled to zero mean and unit variance. Features constant in training become 0."""
        feature_stats = zip(_build_features(), self.means, self.deviations)
        return array(
            *(
                (feature - mean) / stddev if stddev else lit(0.0)
                for feature, mean, stddev in feature_stats
            )
        )

    def segment(self) -> Column:
        """Return the index of the nearest centre for `build_patient_profiles` rows, including new patients."""

        def squared_distance(centre: Column) -> Column:
            squared_diffs = zip_with(
                self.standardised(), centre, lambda x, y: (x - y) * (x - y)
            )
            return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

        return let(
            transform(
                typed_literal(self.centres, "array<array<double>>"), squared_distance
            ),
            lambda distances: (
                array_position(distances, array_min(distances)) - 1
            ).cast("int"),
        )


@reads(stg_conditions="patient code")
def train_and_score(
    dim_patients: DataFrame,
    fct_encounters: DataFrame,
    stg_conditions: DataFrame,
    *,
    store: Table,
) -> DataFrame:
    """Train and save the segment model, then return the patient profiles with their `segment`."""
    profiles = materialize(
        build_patient_profiles(dim_patients, fct_encounters, stg_conditions), "profiles"
    )
    model = SegmentModel.train(profiles)
    model.save(store)
    return profiles.withColumn("segment", model.segment())


def score(
    dim_patients: DataFrame,
    fct_encounters: DataFrame,
    stg_conditions: DataFrame,
    *,
    store: Table,
) -> DataFrame:
    """Assign each patient profile, including new patients, to the nearest `segment` of the saved model."""
    profiles = build_patient_profiles(dim_patients, fct_encounters, stg_conditions)
    return profiles.withColumn("segment", SegmentModel.load(store).segment())
