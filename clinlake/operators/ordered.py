"""Skew-tolerant row numbers and running totals.

A window function sorts each group in a single task, which does not scale when one patient has a third of all rows.
These operators range-partition on the group and sort keys into evenly sized partitions, so a large group spans many
of them. Each partition is summed independently, then offset by the group's total from preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clinlake.operators.joins import lookup_join
from clinlake.sources.scratch import materialize


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add one column per keyword with that measure's cumulative sum within the group, including the current row."""
    partitioned_df = rows.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both scans below the same partition assignment.
    materialized_df = materialize(
        partitioned_df.withColumn("_group", struct(*group_by) if group_by else lit(0)),
        "slices",
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        materialized_df.groupBy("_group", "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("_continues", count("*").over(preceding_window) > 0)
        .withColumn(
            "_carried",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in measures)
            ),
        )
        .filter("_continues")
        .select("_group", "_slice", "_carried")
    )
    running_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (
            F.sum(measure).over(running_window) + coalesce(f"_carried.{name}", lit(0))
        ).alias(name)
        for name, measure in measures.items()
    )
    # Only a partition's first group can start in an earlier one, so `offsets_df` has at most one row per partition.
    return materialized_df.join(
        broadcast(offsets_df), ["_group", "_slice"], "left"
    ).select(*rows.columns, *totals)


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number within each group as column `name`. An empty `group_by` numbers the whole table."""
    return with_running_totals(rows, group_by, order_by, **{name: lit(1)})


def compute_exact_percentiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a linearly interpolated percentile column for each entry in `quantiles`.

    Spark's built-in `percentile` collects all of a group's values in one task. This instead computes cumulative
    counts of the distinct values and interpolates between the two values adjacent to the target position.
    """
    counts_df = (
        rows.filter(col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("_count"))
    )
    cumulative_df = with_running_totals(
        counts_df, group_by, [value_column], _end=col("_count")
    ).withColumn("_group", struct(*group_by))
    group_sizes_df = cumulative_df.groupBy("_group").agg(F.sum("_count").alias("_size"))

    def get_value_at(position: Column) -> Column:
        return F.min(when(position < col("_end"), col(value_column)))

    def compute_percentile(quantile: float) -> Column:
        position = (col("_size") - 1) * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    joined_df = lookup_join(cumulative_df, group_sizes_df, "_group", "inner")
    return joined_df.groupBy(*group_by).agg(
        *(
            compute_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def top_n(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `position` column. Each task keeps only its local top `n` rows."""
    top_df = rows.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
