"""Query the service's own executions and logs. Lookback windows take an explicit ``as_of``."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat,
    count,
    isnull,
    lit,
    map_entries,
    percentile_approx,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from askveil.functions.text import build_phrase_pattern, null_to_empty
from askveil.functions.times import utc_day
from askveil.operators.registry import ACTIVE
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import sum_of, with_preceding_aggregates
from askveil.plans.percentiles import nearest_rank_percentile

DAY = timedelta(days=1)
WEEK = timedelta(days=7)
INTAKE_FUNCTION = "process-response"


def normalize_telemetry(telemetry: DataFrame) -> DataFrame:
    """Add each row's ``form_id``, empty if absent, and replace non-finite durations with null."""
    duration = col("duration_ms")
    return telemetry.withColumns(
        {
            "form_id": null_to_empty(col("custom_dimensions")["form_id"]),
            "duration_ms": when(F.abs(duration) < float("inf"), duration),
        }
    )


def _filter_lookback_window(
    telemetry: DataFrame, lookback: timedelta, as_of: datetime
) -> DataFrame:
    return normalize_telemetry(
        telemetry.filter(col("logged_at") > lit(as_of - lookback))
    )


def recent_failures(
    requests: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Return failed executions in the lookback window. Unknown outcomes are not failures."""
    return _filter_lookback_window(requests, lookback, as_of).filter("NOT success")


def failures_by_form(
    requests: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Return each form's count of ``recent_failures`` and its latest failure time."""
    return (
        recent_failures(requests, as_of, lookback)
        .groupBy("form_id")
        .agg(
            count("*").alias("failure_count"), F.max("logged_at").alias("last_failure")
        )
    )


def intake_latency(
    requests: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Compute the mean and exact 95th percentile response processing time per form."""
    runs = _filter_lookback_window(requests, lookback, as_of).filter(
        col("function_name") == INTAKE_FUNCTION
    )
    summary = runs.groupBy("form_id").agg(
        count("*").alias("executions"), avg("duration_ms").alias("mean_ms")
    )
    percentiles = nearest_rank_percentile(
        runs, ["form_id"], "duration_ms", 95, "p95_ms"
    )
    return summary.join(percentiles, "form_id", "left")


def daily_percentiles(requests: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate duration percentiles per day and function, within ``1 / accuracy`` rank error."""
    estimates = percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        normalize_telemetry(requests)
        .filter("duration_ms IS NOT NULL")
        .groupBy(
            utc_day(col("logged_at")).alias("metric_day"),
            null_to_empty(col("function_name")).alias("function_name"),
        )
        .agg(count("*").alias("measured"), estimates.alias("p"))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
        )
    )


def failed_operations(requests: DataFrame) -> DataFrame:
    """Return the ``operation_id`` of each operation that failed at least once."""
    return requests.filter("NOT success").select("operation_id").distinct()


def timelines(requests: DataFrame, logs: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the requests, dependency calls and exceptions of the given operations, ranked by time.

    Args:
        requests: The executions.
        logs: Their log records.
        operations: The distinct ``operation_id`` values to include.
    """
    common_columns = ["operation_id", "logged_at", "success", "duration_ms"]
    executions = normalize_telemetry(requests).selectExpr(
        *common_columns,
        "'request' AS item_type",
        "function_name AS item_name",
        "result_code",
    )
    log_events = (
        normalize_telemetry(logs)
        .filter("item_type IN ('dependency', 'exception')")
        .selectExpr(
            *common_columns, "item_type", "dependency_name AS item_name", "message"
        )
    )
    events = executions.unionByName(log_events, allowMissingColumns=True)

    # Rank distinct timestamps to keep wide rows and large numbers of duplicates out of the sort.
    join_keys = ["operation_id", "logged_at"]
    timestamp_counts = join_lookup(
        events.groupBy(*join_keys).count(),
        operations,
        ["operation_id"],
        "left_semi",
        salt="logged_at",
        key_sample=events.select("operation_id"),
    )
    steps = with_preceding_aggregates(
        timestamp_counts, ["operation_id"], ["logged_at"], earlier=sum_of(col("count"))
    ).select(*join_keys, (zeroifnull("earlier") + 1).cast("int").alias("step_no"))
    return join_lookup(events, steps, join_keys, "inner", salt=None).select(
        "operation_id",
        "step_no",
        "logged_at",
        "item_type",
        "item_name",
        "success",
        "result_code",
        "duration_ms",
        "message",
    )


def search_traces(
    logs: DataFrame, phrases: Iterable[str], as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Return traces whose message contains any of the phrases, ignoring ASCII case."""
    traces = _filter_lookback_window(logs, lookback, as_of).filter(
        "item_type = 'trace'"
    )
    return traces.filter(col("message").rlike(build_phrase_pattern(phrases)))


def format_dimensions() -> Column:
    """Format custom dimensions as semicolon-separated ``key=value`` pairs, sorted by key."""
    pairs = transform(
        sort_array(map_entries("custom_dimensions")),
        lambda entry: concat(entry["key"], lit("="), null_to_empty(entry["value"])),
    )
    return null_to_empty(array_join(pairs, ";"))


def last_executions(requests: DataFrame) -> DataFrame:
    """Return each form's ``last_execution`` timestamp."""
    return (
        normalize_telemetry(requests)
        .groupBy("form_id")
        .agg(F.max("logged_at").alias("last_execution"))
    )


def idle_forms(
    forms: DataFrame, requests: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return active forms with no recent executions, which may indicate a broken feed."""
    last_execution = col("last_execution")
    return (
        forms.filter(col("status") == ACTIVE)
        .join(last_executions(requests), "form_id", "left")
        .filter(isnull(last_execution) | (last_execution <= lit(as_of - lookback)))
        .select("form_id", "form_name", last_execution)
    )
