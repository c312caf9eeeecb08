"""Queries for workspace access audits, policy violations and row-level visibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from askveil.jobs.monitoring import audit_access
from askveil.operators import access, anomalies
from askveil.operators.layers import explode_fields
from askveil.operators.stored import protected_responses
from askveil.queries.common import BATCH, output_lake, load_raw_and_forms
from askveil.sources.tables import Tables


def _load_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.parse_role_snapshots(Tables(spark, data_dir).role_snapshots)


def flatten_role_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per role assignment in each parseable snapshot, for access reviews."""
    return _load_roles(spark, data_dir).select(
        "snapshot_id", "workspace_id", "department", "fetched_at", inline("assignments")
    )


def audit_workspace_access(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allowed_group: str = access.ALLOWED_GROUP,
) -> DataFrame:
    """Run the access audit and return the workspace's compliance status for each snapshot."""
    lake = output_lake(spark, output)
    audit_access(lake, Tables(spark, data_dir).role_snapshots, BATCH, allowed_group)
    return lake.report("access_reports").read().drop("findings")


def access_violations(
    spark: SparkSession, data_dir: str, allowed_group: str = access.ALLOWED_GROUP
) -> DataFrame:
    """Return each unauthorized privileged role assignment and the reason it was flagged."""
    reports = access.access_reports(_load_roles(spark, data_dir), allowed_group)
    return access.explode_violations(reports).select(
        "snapshot_id",
        "pos",
        "workspace_id",
        "principal_id",
        "principal_name",
        "principal_type",
        "assigned_role",
        "reason",
    )


def access_alerts(
    spark: SparkSession, data_dir: str, allowed_group: str = access.ALLOWED_GROUP
) -> DataFrame:
    """Return the log lines of each access audit, which alert rules match on."""
    return access.format_audit_lines(
        access.access_reports(_load_roles(spark, data_dir), allowed_group)
    )


def violation_spans(
    spark: SparkSession, data_dir: str, allowed_group: str = access.ALLOWED_GROUP
) -> DataFrame:
    """Return how long each principal held unauthorized access and when it was revoked."""
    reports = access.access_reports(_load_roles(spark, data_dir), allowed_group)
    return access.find_violation_intervals(reports)


def visible_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows visible to each principal: raw for admins, curated by department."""
    grants = access.get_current_grants(_load_roles(spark, data_dir))
    return access.count_visible_rows(grants, *load_raw_and_forms(spark, data_dir))


def rows_for_principal(
    spark: SparkSession, data_dir: str, principal_id: str = "grp-quality-office"
) -> DataFrame:
    """Return curated answers, restricted to the principal's departments."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    grants = access.get_current_grants(_load_roles(spark, data_dir))
    visible_forms = access.filter_visible_forms(
        forms.filter("is_phi_form"), grants, principal_id
    )
    records = protected_responses(raw, visible_forms, form_columns=["department"])
    return explode_fields(records).select(
        "row_id", "pos", "form_id", "department", "field_name", "field_value"
    )


def detect_anomalous_activity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = anomalies.THRESHOLD,
    min_history: int = anomalies.MIN_HISTORY,
) -> DataFrame:
    """Find hours and days with unusual traffic, failures, denials, warnings or privileged roles."""
    tables = Tables(spark, data_dir)
    traffic = anomalies.count_traffic_signals(tables.app_requests, tables.app_logs)
    privilege_holders = anomalies.get_privilege_holders(_load_roles(spark, data_dir))
    counts = traffic.unionByName(anomalies.count_privilege_signals(privilege_holders))
    outliers = anomalies.detect_anomalies(counts, threshold, min_history)
    return outliers.unionByName(
        anomalies.find_first_grants(privilege_holders), allowMissingColumns=True
    )
