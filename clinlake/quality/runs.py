"""Reports on transform run results, including those written by this library."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    forall,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from clinlake.functions.clock import elapsed_seconds
from clinlake.functions.documents import (
    is_string,
    number,
    parse_fields,
    build_struct,
    text,
)
from clinlake.operators.columns import project, with_column_once
from clinlake.operators.joins import lookup_join, union_all

# A file is expected to reach the marts within 15 minutes of upload.
EXPECTED_LATENCY_SECONDS = 900

_RESULTS_SCHEMA = "results: array<struct<unique_id: variant, status: variant, execution_time: variant, message: variant>>"


def _parse_run_results(run_results: DataFrame) -> DataFrame:
    """Return one row per invocation, with its parsed `results` and a `readable` flag for whether parsing succeeded."""

    def cast_result(result: Column) -> Column:
        string_fields = {
            field: text(result[field]) for field in ("unique_id", "status", "message")
        }
        execution_time = result["execution_time"]
        return build_struct(
            string_fields
            | {"seconds": when(~is_string(execution_time), number(execution_time))}
        )

    documents_df = with_column_once(
        run_results.dropDuplicates(["invocation_id"]),
        "document",
        parse_fields("file_text", _RESULTS_SCHEMA)["body"],
    )
    results = coalesce(transform("document.results", cast_result), array())
    return documents_df.withColumns(
        {"readable": isnotnull("document"), "results": results}
    )


def unreadable_results(run_results: DataFrame) -> DataFrame:
    """Return invocations whose document is `missing` or is not a JSON object. The other reports exclude them."""
    unreadable_df = _parse_run_results(run_results).filter(~col("readable"))
    return unreadable_df.select(
        "invocation_id",
        "load_id",
        "layer",
        "finished_at",
        isnull("file_text").alias("missing"),
    )


def run_summary(run_results: DataFrame) -> DataFrame:
    """Return each invocation's totals by status, along with its failed models and their error messages."""

    def filter_by_status(status: str) -> Column:
        return F.filter("results", lambda result: result["status"] == status)

    def count_results(results: Column | str) -> Column:
        return array_size(results).cast("bigint")

    def format_error(result: Column) -> Column:
        model = coalesce(result["unique_id"], lit("unknown"))
        return concat_ws(
            ": ", model, coalesce(result["message"], lit("No error message"))
        )

    errors = filter_by_status("error")
    return project(
        _parse_run_results(run_results).filter("readable"),
        invocation_id="invocation_id",
        load_id="load_id",
        layer="layer",
        total=count_results("results"),
        successful=count_results(filter_by_status("success")),
        failed=count_results(errors),
        skipped=count_results(filter_by_status("skipped")),
        failed_models=when(
            count_results(errors) > 0, array_join(transform(errors, format_error), "; ")
        ),
    )


def model_statistics(run_results: DataFrame) -> DataFrame:
    """Compute run times and failure rates per model and test across all invocations. Retries count as separate runs."""
    status = col("status")
    passed_count = count_if(status.isin("success", "pass"))
    warned_count = count_if(status == "warn")
    is_failure = status.isin("error", "fail")
    failed_count = count_if(is_failure)
    execution_seconds = when(~status.eqNullSafe("skipped"), col("seconds"))
    results_df = _parse_run_results(run_results).select(
        "layer", "finished_at", inline_outer("results")
    )
    valid_results_df = results_df.dropna(subset="unique_id")
    return valid_results_df.groupBy("layer", "unique_id").agg(
        count("*").alias("runs"),
        passed_count.alias("passed"),
        failed_count.alias("failed"),
        warned_count.alias("warned"),
        count_if(status == "skipped").alias("skipped"),
        try_divide(failed_count, passed_count + failed_count + warned_count).alias(
            "failure_rate"
        ),
        avg(execution_seconds).alias("mean_seconds"),
        F.max(execution_seconds).alias("max_seconds"),
        F.max(when(is_failure, col("finished_at"))).alias("last_failed_at"),
    )


def _find_first_covering_builds(
    load_times_df: DataFrame, builds_df: DataFrame
) -> DataFrame:
    """For each `loaded_at`, find the earliest `build` with `reach >= loaded_at`.

    Loads and builds are unioned into one timeline and windowed by hour. The unpartitioned window sees only one row
    per hour, so its size is bounded by the time range.
    """
    events_df = union_all(
        [
            project(builds_df, at="reach", build="build"),
            project(load_times_df, at="loaded_at"),
        ]
    )
    timeline_df = events_df.groupBy("at").agg(F.min("build").alias("build"))
    timeline_df = timeline_df.withColumn("hour", floor(unix_seconds("at") / 3600))
    later_hours_window = Window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hourly_df = timeline_df.groupBy("hour").agg(
        F.min(F.min("build")).over(later_hours_window).alias("later")
    )
    first_build_in_hour = F.min("build").over(
        Window.partitionBy("hour").orderBy(desc("at"))
    )
    return project(
        timeline_df.join(hourly_df, "hour"),
        loaded_at="at",
        build=least(first_build_in_hour, "later"),
    )


def marts_latency(
    fhir_bundles: DataFrame,
    load_watermark: DataFrame,
    run_results: DataFrame,
    *,
    now: datetime,
) -> DataFrame:
    """For each loaded file, return the first fully successful marts build that covers it and the latency from upload.

    A build covers files loaded up to the earlier of its load's `load_timestamp` and its own `finished_at`. Builds
    whose load was never logged are ignored. A file with no covering build is late if its age at `now` exceeds
    `EXPECTED_LATENCY_SECONDS`.
    """
    all_succeeded = (size("results") > 0) & forall(
        "results", lambda result: result["status"].eqNullSafe("success")
    )
    successful_runs_df = _parse_run_results(
        run_results.filter(col("layer") == "marts")
    ).filter(all_succeeded)
    builds_df = project(
        lookup_join(successful_runs_df, load_watermark, "load_id", "inner"),
        reach=least("load_timestamp", "finished_at"),
        build=struct("finished_at", "invocation_id"),
    )
    files_df = fhir_bundles.select(
        "file_key", "loaded_at", "s3_last_modified"
    ).distinct()
    wait_seconds = elapsed_seconds(
        "s3_last_modified", coalesce("build.finished_at", lit(now))
    )
    return project(
        lookup_join(
            files_df, _find_first_covering_builds(fhir_bundles, builds_df), "loaded_at"
        ),
        file_key="file_key",
        loaded_at="loaded_at",
        invocation_id="build.invocation_id",
        available_at="build.finished_at",
        latency_seconds=when(isnotnull("build"), wait_seconds),
        is_late=wait_seconds > EXPECTED_LATENCY_SECONDS,
    )
