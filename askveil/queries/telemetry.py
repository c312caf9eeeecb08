"""Service health queries over application telemetry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from askveil.operators import drift, health, telemetry
from askveil.operators.admission import validate_deliveries
from askveil.operators.registry import get_current_forms
from askveil.queries.common import AS_OF
from askveil.sources.tables import Tables


def failed_executions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the executions that failed in the last seven days, newest first."""
    return (
        telemetry.recent_failures(Tables(spark, data_dir).app_requests, as_of)
        .select(
            "logged_at", "function_name", "result_code", "duration_ms", "operation_id"
        )
        .orderBy(desc("logged_at"))
    )


def errors_by_form(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the forms with failures in the last seven days, by descending failure count."""
    failures = telemetry.failures_by_form(Tables(spark, data_dir).app_requests, as_of)
    return failures.orderBy(desc("failure_count"))


def latency_by_form(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean and p95 processing latency per form over the last day, slowest first."""
    latency = telemetry.intake_latency(Tables(spark, data_dir).app_requests, as_of)
    return latency.orderBy(desc_nulls_last("mean_ms"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 duration per day and function."""
    return telemetry.daily_percentiles(Tables(spark, data_dir).app_requests)


def operation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timeline of requests, dependency calls and exceptions for each failed operation."""
    tables = Tables(spark, data_dir)
    requests = tables.app_requests
    return telemetry.timelines(
        requests, tables.app_logs, telemetry.failed_operations(requests)
    )


def drift_log_search(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return schema change warnings from the last seven days, newest first."""
    return (
        telemetry.search_traces(
            Tables(spark, data_dir).app_logs, ["schema change detected"], as_of
        )
        .select("logged_at", "form_id", "message")
        .orderBy(desc("logged_at"))
    )


def access_log_search(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return RBAC violation warnings from the last thirty days, newest first."""
    warnings = Tables(spark, data_dir).app_logs.filter("severity_level >= 2")
    return (
        telemetry.search_traces(warnings, ["RBAC violation"], as_of, timedelta(days=30))
        .select(
            "logged_at", "message", telemetry.format_dimensions().alias("dimensions")
        )
        .orderBy(desc("logged_at"))
    )


def unmapped_log_search(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """The warnings of the last seven days about unmapped questions and mismatches, newest first."""
    phrases = ["unmapped question", "schema mismatch"]
    return (
        telemetry.search_traces(Tables(spark, data_dir).app_logs, phrases, as_of)
        .select("logged_at", "operation_id", "severity_level", "form_id", "message")
        .orderBy(desc("logged_at"))
    )


def failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen-minute windows with a failure rate above 5%."""
    return health.find_failing_windows(
        health.compute_window_totals(Tables(spark, data_dir).app_requests)
    )


def slow_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows with a mean execution time above 30 seconds."""
    return health.find_slow_windows(
        health.compute_window_totals(Tables(spark, data_dir).app_requests)
    )


def silent_forms(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the active forms with no executions in the last 24 hours."""
    tables = Tables(spark, data_dir)
    return telemetry.idle_forms(
        get_current_forms(tables.form_registry), tables.app_requests, as_of
    )


def health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five daily health metrics, each graded as healthy, watch, concern or no data."""
    tables = Tables(spark, data_dir)
    return health.build_scorecard(tables.app_requests, tables.app_logs)


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service outage periods and the number of forms affected by each."""
    return health.find_outages(Tables(spark, data_dir).app_requests)


def service_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily uptime compared with the target of more than 99%."""
    return health.compute_daily_uptime(Tables(spark, data_dir).app_requests)


def form_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's stored volume, rejection rate, unresolved drift and last activity."""
    tables = Tables(spark, data_dir)
    forms = get_current_forms(tables.form_registry)
    drift_results = drift.detect_drift(
        drift.parse_form_snapshots(tables.form_snapshots), forms
    )
    return health.build_form_overview(
        forms,
        tables.raw_responses,
        validate_deliveries(tables.deliveries, forms),
        drift.drift_reports(drift_results),
        tables.app_requests,
    )
