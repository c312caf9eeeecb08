"""Evaluate the service-level targets, each over its full dataset."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from askveil.operators.admission import REJECTED
from askveil.operators.health import TARGET_ERROR_RATE, TARGET_UPTIME


def _measure_targets(
    report: DataFrame, *targets: tuple[str, str, str, str]
) -> DataFrame:
    """Measure targets, each given as (metric, numerator, denominator, condition), in one pass."""
    metrics = (
        expr(
            f"named_struct('metric', '{metric}', 'measured', try_divide(sum({num}), sum({denom})),"
            f" 'target', '{condition}', 'is_met', try_divide(sum({num}), sum({denom})) {condition})"
        )
        for metric, num, denom, condition in targets
    )
    return report.agg(array(*metrics).alias("shares")).select(inline("shares"))


def evaluate_service_targets(
    latency: DataFrame,
    reconciliation: DataFrame,
    leaks: DataFrame,
    uptime: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Return one row per target with its ``measured`` ratio and ``is_met``, both null without data.

    Args:
        latency: The result of ``compute_ingestion_latency``.
        reconciliation: The result of ``reconcile``.
        leaks: The result of ``audit_leaks`` or ``audit_policy_leaks``.
        uptime: The result of ``compute_daily_uptime``.
        outcomes: One row with a ``status_code`` per delivery.
    """
    protected = "sensitive_values - leaked_values"
    metrics = (
        _measure_targets(
            latency, ("stored_in_time", "within_target", "responses", "= 1")
        ),
        _measure_targets(
            reconciliation,
            (
                "captured_correctly",
                "source_count - missing - altered",
                "source_count",
                "= 1",
            ),
            ("responses_lost", "missing", "source_count", "= 0"),
        ),
        _measure_targets(
            leaks,
            (
                "sensitive_values_protected",
                protected,
                "sensitive_values + clear_addresses",
                "= 1",
            ),
            ("addresses_shared", "clear_addresses", "curated_rows", "= 0"),
        ),
        # A day without telemetry has no evidence of uptime, so it counts as downtime.
        _measure_targets(uptime, ("uptime", "uptime", "1", f"> {TARGET_UPTIME}")),
        _measure_targets(
            outcomes, ("error_rate", f"int({REJECTED})", "1", f"< {TARGET_ERROR_RATE}")
        ),
    )
    return reduce(DataFrame.unionByName, metrics)
