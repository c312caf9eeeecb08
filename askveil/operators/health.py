"""Alert rules, outages and health grades."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    ifnull,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from askveil.functions.arrays import record
from askveil.functions.text import empty_to_null
from askveil.functions.times import utc_day, window_start
from askveil.operators.admission import ACCEPTED, REJECTED
from askveil.operators.registry import ACTIVE
from askveil.operators.telemetry import last_executions, normalize_telemetry
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import latest_per_key, with_row_number
from askveil.plans.staging import materialize

SHORT_WINDOW = timedelta(minutes=5)
LONG_WINDOW = timedelta(minutes=15)
INACTIVITY_THRESHOLD = timedelta(hours=24)

WINDOW_SUMS = ("executions", "observations", "total")

# Alert thresholds and service-level objectives.
MAX_FAILURE_RATE = 0.05
MAX_MEAN_MS = 30_000
TARGET_ERROR_RATE = 0.02
TARGET_UPTIME = 0.99

# The (healthy, concern) conditions for each daily metric.
GRADE_THRESHOLDS = {
    "executions": ("> 0", "= 0"),
    "failures": ("= 0", "> 0"),
    "success_rate": ("> 0.99D", "< 0.95D"),
    "mean_duration_ms": ("< 10000", "> 30000"),
    "write_latency_ms": ("< 5000", "> 15000"),
}


def _window_end(width: timedelta) -> Column:
    seconds = unix_seconds("window_start") + int(width.total_seconds())
    return timestamp_seconds(seconds).alias("window_end")


def compute_window_totals(requests: DataFrame) -> DataFrame:
    """Aggregate requests into the five-minute window totals used by both alert rules."""
    return (
        normalize_telemetry(requests)
        .groupBy(window_start(col("logged_at"), SHORT_WINDOW).alias("window_start"))
        .agg(
            count("*").alias("executions"),
            count_if(~col("success")).alias("failures"),
            avg("duration_ms").alias("mean_ms"),
        )
    )


def find_failing_windows(
    totals: DataFrame, max_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Return the fifteen-minute windows whose failure rate exceeds ``max_rate``."""
    return (
        totals.groupBy(
            window_start(col("window_start"), LONG_WINDOW).alias("window_start")
        )
        .agg(
            F.sum("executions").alias("executions"), F.sum("failures").alias("failures")
        )
        .select("window_start", _window_end(LONG_WINDOW), "executions", "failures")
        .withColumn("failure_rate", col("failures") / col("executions"))
        .filter(col("failure_rate") > max_rate)
    )


def find_slow_windows(totals: DataFrame, max_mean_ms: float = MAX_MEAN_MS) -> DataFrame:
    """Return the five-minute windows whose mean execution time exceeds ``max_mean_ms``."""
    return totals.filter(col("mean_ms") > max_mean_ms).select(
        "window_start", _window_end(SHORT_WINDOW), "executions", "mean_ms"
    )


def aggregate_alert_windows(
    requests: DataFrame, slide: timedelta | None = None
) -> DataFrame:
    """Compute ``WINDOW_SUMS`` per alert rule and window.

    Both metrics are means, so they use the same aggregates. Windows are tumbling by default, or
    sliding if a ``slide`` interval is given.
    """
    failed = col("success").eqNullSafe(False).cast("double")
    rules = {
        "failure_rate": (LONG_WINDOW, failed),
        "slow_executions": (SHORT_WINDOW, col("duration_ms")),
    }
    if slide is not None and (
        slide <= timedelta(0) or slide.microseconds or SHORT_WINDOW % slide
    ):
        raise ValueError(
            "the slide must be a whole number of seconds that divides five minutes"
        )

    def build_observation(rule_name: str, width: timedelta, value: Column) -> Column:
        step = slide or width
        pane = unix_seconds(window_start(col("logged_at"), step))
        durations = {"width": lit(width.seconds), "step": lit(step.seconds)}
        return record(alert_rule=lit(rule_name), pane=pane, **durations, value=value)

    # Pre-aggregate per pane so that only partial sums are replicated across overlapping windows.
    panes = (
        normalize_telemetry(requests)
        .select(
            "logged_at",
            inline(
                array(*(build_observation(name, *rule) for name, rule in rules.items()))
            ),
        )
        .groupBy("alert_rule", "pane", "width", "step")
        .agg(
            count("*").alias("executions"),
            count("value").alias("observations"),
            F.sum("value").alias("total"),
            F.max("logged_at").alias("last_logged"),
        )
    )
    start = col("start")
    bounds = {"window_start": start, "window_end": start + col("width")}
    sums = (F.sum(name).alias(name) for name in WINDOW_SUMS)
    return (
        panes.withColumn(
            "start", expr("explode(sequence(pane - width + step, pane, step))")
        )
        .groupBy(
            "alert_rule",
            *(
                timestamp_seconds(seconds).alias(name)
                for name, seconds in bounds.items()
            ),
        )
        .agg(*sums, F.max("last_logged").alias("last_logged"))
    )


def with_alert_state(windows: DataFrame) -> DataFrame:
    """Add ``metric_value`` and ``is_firing`` to the result of ``aggregate_alert_windows``."""
    metric_value = try_divide("total", "observations")
    threshold = when(col("alert_rule") == "failure_rate", MAX_FAILURE_RATE).otherwise(
        MAX_MEAN_MS
    )
    is_firing = (metric_value > threshold).eqNullSafe(True)
    return windows.withColumns({"metric_value": metric_value, "is_firing": is_firing})


def compute_daily_activity(requests: DataFrame) -> DataFrame:
    """Return each form's first and last execution per day.

    This is enough to detect inactivity, since a gap of over 24 hours cannot fall within one day.
    """
    return (
        normalize_telemetry(requests)
        .groupBy("form_id", utc_day(col("logged_at")).alias("day"))
        .agg(
            F.min("logged_at").alias("first_run"), F.max("logged_at").alias("last_run")
        )
    )


def with_next_run(activity: DataFrame) -> DataFrame:
    """Add the form's ``next_run`` on a later day, if any, to ``compute_daily_activity`` rows."""
    form_window = Window.partitionBy("form_id").orderBy("day")
    return activity.withColumn("next_run", lead("first_run").over(form_window))


def silences(activity: DataFrame, forms: DataFrame, as_of: datetime) -> DataFrame:
    """Return active forms' inactivity gaps of over 24 hours, including those ongoing at ``as_of``.

    Args:
        activity: The result of ``with_next_run``.
        forms: The result of ``get_current_forms``.
        as_of: The current time, used to measure the gap since a form's last run.
    """
    gap_micros = unix_micros(ifnull("next_run", lit(as_of))) - unix_micros("last_run")
    return (
        activity.filter(gap_micros > INACTIVITY_THRESHOLD // timedelta(microseconds=1))
        .join(forms.filter(col("status") == ACTIVE), "form_id", "left_semi")
        .selectExpr("form_id", "last_run AS silent_from", "next_run AS resumed_at")
    )


def _build_date_spine(requests: DataFrame) -> DataFrame:
    """Return one row per ``metric_day`` from the first execution to the last."""
    first_day = utc_day(F.min("logged_at"))
    last_day = utc_day(F.max("logged_at"))
    date_range = requests.agg(
        sequence(unix_date(first_day), unix_date(last_day)).alias("days")
    )
    days = date_range.select(explode("days").alias("day"))
    return days.select(date_from_unix_date("day").alias("metric_day"))


def build_scorecard(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute and grade daily health metrics, including days without executions."""
    day = utc_day(col("logged_at")).alias("metric_day")
    execution_metrics = (
        normalize_telemetry(requests)
        .groupBy(day)
        .agg(
            count("*").alias("executions"),
            count_if(~col("success")).alias("failures"),
            avg(col("success").cast("int")).alias("success_rate"),
            avg("duration_ms").alias("mean_duration_ms"),
        )
    )
    write_metrics = (
        normalize_telemetry(logs)
        .filter("item_type = 'dependency' AND dependency_name = 'table-write'")
        .groupBy(day)
        .agg(avg("duration_ms").alias("write_latency_ms"))
    )

    def grade_metric(
        metric: str, healthy_condition: str, concern_condition: str
    ) -> Column:
        grade = (
            when(isnull(metric), "no_data")
            .when(expr(f"{metric} {healthy_condition}"), "healthy")
            .when(expr(f"{metric} {concern_condition}"), "concern")
            .otherwise("watch")
        )
        return record(
            metric=lit(metric), metric_value=col(metric).cast("double"), grade=grade
        )

    metrics = array(
        *(
            grade_metric(metric, *thresholds)
            for metric, thresholds in GRADE_THRESHOLDS.items()
        )
    )
    return (
        _build_date_spine(requests)
        .join(execution_metrics, "metric_day", "left")
        .join(write_metrics, "metric_day", "left")
        .fillna(0, ["executions", "failures"])
        .select("metric_day", inline(metrics))
    )


def _count_server_errors(requests: DataFrame) -> DataFrame:
    """Count executions and server errors per five-minute window and affected form."""
    is_error = col("result_code").startswith("5")
    return (
        normalize_telemetry(requests)
        .groupBy(
            window_start(col("logged_at"), SHORT_WINDOW).alias("window_start"),
            when(is_error, empty_to_null(col("form_id"))).alias("failing_form"),
        )
        .agg(count("*").alias("executions"), count_if(is_error).alias("server_errors"))
    )


def _flag_down_windows(error_counts: DataFrame) -> DataFrame:
    is_down = 2 * F.sum("server_errors") > F.sum("executions")
    return error_counts.groupBy("window_start").agg(is_down.alias("is_down"))


def find_outages(requests: DataFrame) -> DataFrame:
    """Find runs of consecutive five-minute windows in which most executions were server errors."""
    error_counts = materialize(_count_server_errors(requests))
    # Gaps and islands: start time minus row number * width is constant for consecutive windows.
    island_id = unix_seconds("window_start") - col("number") * int(
        SHORT_WINDOW.total_seconds()
    )
    down_windows = _flag_down_windows(error_counts).filter("is_down")
    outage_windows = with_row_number(down_windows, ["window_start"], "number").select(
        "window_start", _window_end(SHORT_WINDOW), island_id.alias("run")
    )
    return (
        join_lookup(
            error_counts, outage_windows, ["window_start"], "inner", salt="failing_form"
        )
        .groupBy("run")
        .agg(
            F.min("window_start").alias("outage_start"),
            F.max("window_end").alias("outage_end"),
            F.sum("executions").alias("executions"),
            F.sum("server_errors").alias("server_errors"),
            count_distinct("failing_form").alias("forms_affected"),
        )
        .drop("run")
    )


def compute_daily_uptime(requests: DataFrame) -> DataFrame:
    """Compute daily uptime and whether it meets the target.

    Uptime is the fraction of the day outside outages (see ``find_outages``). Days without
    executions have no data, so their metrics are null.
    """
    down_minutes = count_if("is_down") * (SHORT_WINDOW // timedelta(minutes=1))
    daily_downtime = (
        _flag_down_windows(_count_server_errors(requests))
        .groupBy(utc_day(col("window_start")).alias("metric_day"))
        .agg(down_minutes.alias("down_minutes"))
    )
    return (
        _build_date_spine(requests)
        .join(daily_downtime, "metric_day", "left")
        .withColumn("uptime", 1 - col("down_minutes") / (24 * 60))
        .withColumn("meets_target", col("uptime") > TARGET_UPTIME)
    )


def build_form_overview(
    forms: DataFrame,
    raw: DataFrame,
    outcomes: DataFrame,
    drift_reports: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Summarize each form's stored row count, rejection rate, open drift and last activity.

    Every input is reduced to one row per form before joining.
    """
    row_counts = raw.groupBy("form_id").agg(count("*").alias("stored_rows"))
    outcome_counts = outcomes.groupBy("form_id").agg(
        count_if(expr(ACCEPTED)).alias("accepted"),
        count_if(expr(REJECTED)).alias("rejected"),
    )
    change_counts = drift_reports.selectExpr(
        "form_id", "checked_at", "snapshot_id", "array_size(changes) AS open_changes"
    )
    latest_drift = latest_per_key(
        change_counts, ["form_id"], ["checked_at", "snapshot_id"]
    )
    overview = forms.select("form_id", "status")
    for per_form in (
        row_counts,
        outcome_counts,
        latest_drift,
        last_executions(requests),
    ):
        overview = overview.join(per_form, "form_id", "left")
    error_rate = try_divide("rejected", col("accepted") + col("rejected"))
    return overview.fillna(0, ["stored_rows", "accepted", "rejected"]).select(
        "form_id",
        "status",
        "stored_rows",
        "accepted",
        "rejected",
        error_rate.alias("error_rate"),
        (error_rate < TARGET_ERROR_RATE).alias("meets_target"),
        "open_changes",
        "last_execution",
    )
