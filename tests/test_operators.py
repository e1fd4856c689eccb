"""Compare relational operators with brute-force results, using skewed data and settings that simulate large inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    spark_partition_id,
)

from clinlake.operators import components, ordered
from clinlake.operators.joins import lookup_join
from clinlake.operators.latest import get_latest_records
from tests.compare import assert_same_rows, index_by_key, to_dicts
from tests.samples import make_df


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, "a", "b", "c"]
    rows = [
        (n, rng.choice(groups), rng.choice([None, 0.0, 0.0, rng.randint(-9, 99) / 4]))
        for n in range(900)
    ]
    return make_df(
        spark, "id int, group string, value double", [*rows, (900, "single", 1.0)]
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_get_latest_records_deduplicates_before_shuffle(skewed):
    latest_df = get_latest_records(skewed, ["group"], ["id"])
    assert_same_rows(
        latest_df.select("group", "id"),
        skewed.groupBy("group").agg(F.max("id").alias("id")),
    )
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "rand(1) AS amount"
    )
    lookup_df = (
        spark.range(100_000)
        .groupBy(col("id").alias("key"))
        .agg(count("*").alias("found"))
    )
    totals_df = (
        lookup_join(facts_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("found").alias("found"), F.sum("amount"))
    )
    assert "skew=true" in get_executed_plan(totals_df)
    assert index_by_key(totals_df, "key")[0]["found"] == 90_001


def test_lookup_join_does_not_match_null_keys(spark):
    facts_df = make_df(spark, "key string, id int", [(None, 1), ("a", 2)])
    lookup_df = make_df(
        spark, "key string, name string", [(None, "nobody"), ("a", "A")]
    )
    assert {
        row.id: row.name for row in lookup_join(facts_df, lookup_df, "key").collect()
    } == {1: None, 2: "A"}


@pytest.mark.parametrize("group", [["group"], []])
def test_running_totals_match_window_functions(skewed, many_partitions, group):
    order_by = [desc_nulls_first("value"), asc("id")]
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected_df = skewed.withColumns(
        {"place": count("*").over(window), "total": F.sum("id").over(window)}
    )
    assert_same_rows(
        ordered.with_running_totals(
            skewed, group, order_by, place=lit(1), total=col("id")
        ),
        expected_df,
    )


def test_row_number_distributes_skewed_group_across_partitions(skewed, many_partitions):
    numbered_df = ordered.with_row_number(
        skewed, ["group"], ["id"], "place"
    ).withColumn("task", spark_partition_id())
    assert (
        len({row["task"] for row in to_dicts(numbered_df) if row["group"] == "hot"}) > 2
    )


def test_row_number_is_stable_after_shuffle_output_loss(spark, skewed, many_partitions):
    numbered_df = ordered.with_row_number(skewed, ["group"], ["id"], "place")
    expected = set(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(numbered_df.collect()) == expected


def test_exact_percentiles_match_numpy(skewed, many_partitions):
    values_by_group = defaultdict(list)
    for row in to_dicts(skewed.dropna(subset="value")):
        values_by_group[row["group"]].append(row["value"])
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}
    actual = index_by_key(
        ordered.compute_exact_percentiles(skewed, ["group"], "value", quantiles),
        "group",
    )
    assert set(actual) == set(values_by_group)
    for group, row in actual.items():
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(values_by_group[group], list(quantiles.values()))
        )


def test_top_n_returns_ranked_rows(skewed):
    assert [
        (row.position, row.id)
        for row in ordered.top_n(skewed, [desc("id")], 2).collect()
    ] == [(1, 900), (2, 899)]


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if (
            a is not None
            and b is not None
            and component_by_node[a] is not component_by_node[b]
        ):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("chunk_size", [2, components.EDGES_PER_CHUNK])
def test_connected_components_match_brute_force(
    spark, many_partitions, monkeypatch, chunk_size
):
    rng = random.Random(5)
    chain_edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star_edges = [(f"s{n}", "hub") for n in range(200)]
    random_edges = [
        (f"t{rng.randrange(150)}", f"t{rng.randrange(150)}") for _ in range(110)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [("alone", "alone"), ("alone", None), ("hub", "s1")]
    )
    nodes = sorted({node for edge in edges for node in edge if node} | {"unlinked"})
    materialize_calls = Counter()
    materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, label: materialize_calls.update([label]) or materialize(df, label),
    )

    nodes_df = make_df(spark, "id string", [(node,) for node in nodes])
    labelled_df = components.label_components(
        nodes_df, "id", make_df(spark, "x string, y string", edges), chunk_size
    )
    actual = defaultdict(set)
    for row in labelled_df.collect():
        actual[row.component].add(row.id)
    assert set(map(frozenset, actual.values())) == brute_force_components(nodes, edges)
    assert materialize_calls["leaders"] <= 12
