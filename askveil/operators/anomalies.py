"""Detect traffic and access anomalies as the first step in breach notification.

Activity is aggregated into counts per signal, subject and period. Each subject's baseline excludes
the period being scored (leave-one-out), so a spike cannot inflate its own baseline. Inactive
periods count as zeros without being materialized. Subjects with insufficient history fall back to
a peer baseline, and new privileged grants are always reported, regardless of count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    pmod,
    sqrt,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from askveil.functions.arrays import record
from askveil.functions.text import build_phrase_pattern
from askveil.functions.times import window_start
from askveil.operators.access import PRIVILEGED_ROLES
from askveil.operators.telemetry import DAY, normalize_telemetry
from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize_if_large

HOUR = timedelta(hours=1)
SERVICE = "service"

THRESHOLD = 4.0

# Minimum number of other periods required to score a subject against its own history.
MIN_HISTORY = 3


def _count_by_signal(
    rows: DataFrame, signals: dict[str, tuple[Column, Column, timedelta]]
) -> DataFrame:
    """Count rows per signal in a single pass. Each signal is (condition, subject, period)."""
    observations = (
        when(
            condition,
            record(
                signal=lit(name),
                subject=subject,
                period_start=window_start(col("logged_at"), period),
            ),
        )
        for name, (condition, subject, period) in signals.items()
    )
    return (
        rows.select(inline(array(*observations)))
        .filter("subject <> ''")
        .groupBy("signal", "subject", "period_start")
        .agg(count("*").alias("observed"))
    )


def count_traffic_signals(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Count telemetry signals and add ``periods``, the number of days with any telemetry."""
    service, match_all = lit(SERVICE), lit(True)
    request_signals = {
        "service_traffic": (match_all, service, HOUR),
        "service_failures": (~col("success"), service, HOUR),
        "function_traffic": (match_all, lower("function_name"), DAY),
        "form_traffic": (match_all, col("form_id"), DAY),
        "denied_requests": (col("result_code").isin("401", "403"), col("form_id"), DAY),
    }
    is_rbac_warning = col("message").rlike(build_phrase_pattern(["RBAC violation"])) & (
        col("severity_level") >= 2
    )
    log_signals = {
        "access_warnings": (is_rbac_warning, service, HOUR),
        "exceptions": (col("item_type") == "exception", service, HOUR),
    }
    timestamps = requests.select("logged_at").union(logs.select("logged_at"))
    num_days = timestamps.agg(
        count_distinct(window_start(col("logged_at"), DAY))
    ).scalar()
    counts = _count_by_signal(normalize_telemetry(requests), request_signals).union(
        _count_by_signal(logs, log_signals)
    )
    return counts.withColumn("periods", num_days)


def get_privilege_holders(roles: DataFrame) -> DataFrame:
    """Return the privileged principal IDs (``holders``) and fetch day of each readable snapshot."""
    day = window_start(col("fetched_at"), DAY).alias("period_start")
    privileged = F.filter(
        "assignments", lambda item: item["assigned_role"].isin(*PRIVILEGED_ROLES)
    )
    return materialize_if_large(
        roles.filter("assignments IS NOT NULL").select(
            "workspace_id", day, privileged["principal_id"].alias("holders")
        )
    )


def find_first_grants(audits: DataFrame) -> DataFrame:
    """Count, per principal and day, the workspaces where it first holds a privileged role.

    Grants seen on a workspace's first audit day are treated as pre-existing and excluded.
    """
    first_audits = audits.groupBy("workspace_id").agg(
        F.min("period_start").alias("audited_since")
    )
    first_grants = (
        audits.withColumn("subject", explode(array_remove("holders", "")))
        .groupBy("workspace_id", "subject")
        .agg(F.min("period_start").alias("period_start"))
    )
    return (
        join_lookup(
            first_grants, first_audits, ["workspace_id"], "inner", salt="subject"
        )
        .filter("period_start > audited_since")
        .groupBy(
            lit("first_privileged_grant").alias("signal"), "subject", "period_start"
        )
        .agg(count("*").alias("observed"), lit("rule").alias("baseline"))
    )


def count_privilege_signals(audits: DataFrame) -> DataFrame:
    """Count daily access signals: privileged roles per workspace and workspaces per principal."""
    per_workspace = (
        audits.groupBy(col("workspace_id").alias("subject"), "period_start")
        .agg(F.max(array_size("holders")).alias("observed"))
        .withColumn("periods", count("*").over(Window.partitionBy("subject")))
        .withColumn("signal", lit("privileged_roles"))
    )
    per_principal = (
        audits.withColumn("subject", explode(array_remove("holders", "")))
        .groupBy("subject", "period_start")
        .agg(count_distinct("workspace_id").alias("observed"))
        .withColumn("periods", audits.agg(count_distinct("period_start")).scalar())
        .withColumn("signal", lit("principal_reach"))
    )
    return per_workspace.unionByName(per_principal)


def detect_anomalies(
    counts: DataFrame, threshold: float = THRESHOLD, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Return periods whose count is more than ``threshold`` standard deviations above baseline.

    Hourly counts are compared with the same hour on other days. The variance-stabilizing transform
    ``2 * sqrt(count)`` gives Poisson noise a standard deviation of about 1 at any volume. If the
    baseline varies more than that, its observed standard deviation is used instead.

    The ``baseline`` column is ``history`` if a period was scored against its subject's other
    periods, or ``peers`` if it fell back to other subjects with the same signal. Periods with
    insufficient data for either are marked ``unscored`` and are always returned.

    Args:
        counts: Rows with ``signal``, ``subject``, ``period_start``, ``observed`` and ``periods``.
        threshold: The z-score above which a period is reported.
        min_history: Minimum number of periods required for a baseline.
    """
    observed = col("observed")
    seconds_per_day = int(DAY.total_seconds())
    stabilized = materialize_if_large(
        counts.withColumns(
            {
                "time_of_day": pmod(unix_seconds("period_start"), lit(seconds_per_day)),
                "level": 2 * sqrt(observed),
                "rows": lit(1),
            }
        )
    )
    sums = (F.sum(name).alias(f"all_{name}") for name in ("rows", "level", "observed"))
    group_keys = ["signal", "time_of_day"]
    with_totals = join_lookup(
        stabilized,
        stabilized.groupBy(*group_keys).agg(*sums),
        group_keys,
        "inner",
        salt="subject",
    )

    # Each window partition has at most one row per day, so high-volume subjects cause no skew.
    subject_window = Window.partitionBy("subject", *group_keys)
    has_history = col("periods") > min_history
    peer_periods = col("all_rows") - F.sum("rows").over(subject_window)
    baseline_size = when(has_history, col("periods") - 1).when(
        peer_periods >= min_history, peer_periods
    )

    def compute_baseline_mean(name: str) -> Column:
        subject_total = F.sum(name).over(subject_window)
        history_total = when(has_history, subject_total - col(name))
        return try_divide(
            history_total.otherwise(col(f"all_{name}") - subject_total), baseline_size
        )

    mean_level = compute_baseline_mean("level")
    expected = compute_baseline_mean("observed")
    stddev = sqrt(greatest(4 * expected - mean_level * mean_level, lit(1.0)))
    baseline = (
        when(has_history, "history")
        .when(isnull(baseline_size), "unscored")
        .otherwise("peers")
    )
    scored = with_totals.select(
        "signal",
        "subject",
        "period_start",
        observed,
        F.round(expected, 4).alias("expected"),
        F.round((col("level") - mean_level) / stddev, 4).alias("score"),
        zeroifnull(baseline_size).alias("compared_with"),
        baseline.alias("baseline"),
    )
    return scored.filter((col("score") > threshold) | isnull("score"))
