"""Audit workspace role assignments and apply row-level access filters per principal.

The row filters only shape query results and are not a security boundary. Access must be enforced
through storage permissions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    bool_or,
    col,
    count,
    explode,
    ifnull,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import bind, record
from askveil.functions.rules import is_flag_set
from askveil.functions.text import format_template, empty_to_null
from askveil.operators.snapshots import (
    FETCH_ORDER,
    deduplicate_snapshots,
    parse_value_list,
    skip_reason,
    text_or_empty,
)
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import (
    last_of,
    latest_per_key,
    sum_of,
    with_preceding_aggregates,
)
from askveil.plans.staging import evaluate_once, materialize

# Display name of the group that may hold any role.
ALLOWED_GROUP = "IT-Admins"

# Workspace roles. All except Viewer can read the raw layer.
ROLES = ("Admin", "Member", "Contributor", "Viewer")
PRIVILEGED_ROLES = ROLES[:-1]

# Log message templates. Alert rules match on this text.
VIOLATION_REASON = (
    "Principal '{name}' has '{role}' role but is not in the allowed group '{group}'"
)
PASSED_LINE = (
    "RBAC audit PASSED for workspace {workspace_id} — {total_assignments} assignments, "
    "0 violations."
)
VIOLATION_LINE = (
    "RBAC VIOLATION in workspace {workspace_id}: {principal_name} ({principal_type}) has role "
    "'{assigned_role}'. {reason}"
)
FAILED_LINE = (
    "RBAC audit FAILED for workspace {workspace_id} — {violations} violation(s) out of "
    "{total_assignments} assignments."
)


def parse_role_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and parse their ``assignments`` (null for unreadable snapshots)."""

    def parse_assignment(item: Column, index: Column) -> Column:
        return bind(
            sj.fields(item["principal"], ["id", "displayName", "type"]),
            lambda principal: record(
                pos=index + 1,
                principal_id=text_or_empty(principal["id"]),
                principal_name=text_or_empty(principal["displayName"]),
                principal_type=text_or_empty(principal["type"]),
                assigned_role=text_or_empty(item["role"]),
            ),
        )

    raw_assignments = parse_value_list(
        col("assignments_json"), ["principal", "role"], isnotnull
    )
    parsed = evaluate_once(
        deduplicate_snapshots(snapshots),
        assignments=transform(raw_assignments, parse_assignment),
    )
    return parsed.drop("assignments_json")


def unaudited_snapshots(roles: DataFrame) -> DataFrame:
    """Return the snapshots that could not be audited, with the skip reason."""
    return roles.filter("assignments IS NULL").select(
        "snapshot_id",
        "workspace_id",
        "fetched_at",
        "fetch_status",
        skip_reason().alias("reason"),
    )


def access_reports(
    roles: DataFrame,
    allowed_group: str = ALLOWED_GROUP,
    allowed_group_id: str | None = None,
) -> DataFrame:
    """Build one audit report per readable snapshot, listing RBAC violations in ``findings``.

    Only the service principal and the allowed group may hold a privileged role. The group is
    matched by display name, which can be spoofed; pass ``allowed_group_id`` to also match its ID.
    """

    def is_violation(assignment: Column) -> Column:
        principal_id = assignment["principal_id"]
        is_service = is_flag_set(
            principal_id == empty_to_null(col("service_principal_id"))
        )
        is_allowed_group = assignment["principal_name"] == allowed_group
        if allowed_group_id is not None:
            is_allowed_group &= principal_id == allowed_group_id
        return (
            assignment["assigned_role"].isin(*PRIVILEGED_ROLES)
            & ~is_service
            & ~is_allowed_group
        )

    def with_reason(assignment: Column) -> Column:
        name = assignment["principal_name"]
        role = assignment["assigned_role"]
        reason = format_template(
            VIOLATION_REASON, name=name, role=role, group=lit(allowed_group)
        )
        return assignment.withField("reason", reason)

    return (
        roles.filter("assignments IS NOT NULL")
        .withColumn(
            "findings", transform(F.filter("assignments", is_violation), with_reason)
        )
        .selectExpr(
            "snapshot_id",
            "workspace_id",
            "fetched_at AS checked_at",
            "array_size(assignments) AS total_assignments",
            "array_size(findings) AS violations",
            "array_size(findings) = 0 AS is_compliant",
            "findings",
        )
    )


def explode_violations(reports: DataFrame) -> DataFrame:
    """Explode audit reports into one row per violation."""
    return reports.select("snapshot_id", "workspace_id", inline("findings"))


def format_audit_lines(reports: DataFrame) -> DataFrame:
    """Format each report as log lines: one per violation, followed by a pass/fail summary."""

    def format_violation(finding: Column) -> Column:
        field_names = ("principal_name", "principal_type", "assigned_role", "reason")
        return format_template(
            VIOLATION_LINE, **{name: finding[name] for name in field_names}
        )

    passed = col("is_compliant")
    summary = when(passed, format_template(PASSED_LINE)).otherwise(
        format_template(FAILED_LINE)
    )
    lines = array_append(transform("findings", format_violation), summary)
    return reports.select("*", posexplode(lines).alias("index", "message")).select(
        "snapshot_id",
        (col("index") + 1).alias("line_no"),
        "workspace_id",
        when(passed, "INFO").otherwise("WARNING").alias("log_level"),
        "message",
    )


def find_violation_intervals(reports: DataFrame) -> DataFrame:
    """Find intervals of consecutive audits with a violation, per workspace and principal.

    Only the interval boundaries are shuffled by principal.
    """
    order_cols = ["checked_at", "snapshot_id"]
    audits = reports.select(
        "workspace_id",
        *order_cols,
        array_distinct("findings.principal_id").alias("principals"),
    )
    audits = materialize(
        with_preceding_aggregates(
            audits,
            ["workspace_id"],
            order_cols,
            audit_no=sum_of(lit(1)),
            previous=last_of(struct("checked_at", "principals")),
        ).withColumn("audit_no", zeroifnull("audit_no"))
    )
    current_ids = col("principals")
    previous_ids = ifnull("previous.principals", array())

    def explode_principals(principals: Column) -> Column:
        return explode(principals).alias("principal_id")

    opened = audits.select(
        "workspace_id",
        "audit_no",
        explode_principals(array_except(current_ids, previous_ids)),
        struct("audit_no", *order_cols).alias("opening"),
    )
    resolved = audits.select(
        "workspace_id",
        "audit_no",
        explode_principals(array_except(previous_ids, current_ids)),
        col("previous.checked_at").alias("last_seen"),
        col("checked_at").alias("resolved_at"),
    )
    unresolved = latest_per_key(audits, ["workspace_id"], order_cols).select(
        "workspace_id",
        (col("audit_no") + 1).alias("audit_no"),
        explode_principals(current_ids),
        col("checked_at").alias("last_seen"),
    )
    boundaries = opened.unionByName(resolved, allowMissingColumns=True).unionByName(
        unresolved, allowMissingColumns=True
    )
    interval_ends = with_preceding_aggregates(
        boundaries,
        ["workspace_id", "principal_id"],
        ["audit_no"],
        start=last_of(col("opening")),
    ).filter("last_seen IS NOT NULL")
    return interval_ends.selectExpr(
        "start.snapshot_id AS first_snapshot_id",
        "principal_id",
        "workspace_id",
        "start.checked_at AS first_seen",
        "last_seen",
        "audit_no - start.audit_no AS audits",
        "resolved_at",
    )


def get_current_grants(roles: DataFrame) -> DataFrame:
    """Return grants by principal and department from each workspace's latest readable snapshot."""
    readable_snapshots = roles.filter("assignments IS NOT NULL")
    role = col("assigned_role")
    return (
        latest_per_key(readable_snapshots, ["workspace_id"], FETCH_ORDER)
        .select("department", inline("assignments"))
        .filter((col("principal_id") != "") & role.isin(*ROLES))
        .groupBy("principal_id", "department")
        .agg(bool_or(role == "Admin").alias("is_admin"))
    )


def count_visible_rows(
    grants: DataFrame, raw: DataFrame, forms: DataFrame
) -> DataFrame:
    """Count the rows visible to each principal in each layer.

    Admins see all rows. Other principals see only the curated rows of their departments.
    """
    curated_count = when(col("is_phi_form"), col("count")).otherwise(0)
    department_counts = materialize(
        raw.groupBy("form_id")
        .count()
        .join(forms.select("form_id", "department", "is_phi_form"), "form_id", "left")
        .groupBy("department")
        .agg(F.sum("count").alias("raw"), F.sum(curated_count).alias("curated"))
    )

    def get_visible_count(layer: str, non_admin_count: Column) -> Column:
        total_count = department_counts.agg(F.sum(layer)).scalar()
        visible_count = when(col("is_admin"), total_count).otherwise(non_admin_count)
        return zeroifnull(visible_count).alias(f"{layer}_rows")

    return (
        join_lookup(
            grants, department_counts, ["department"], "left", salt="principal_id"
        )
        .groupBy("principal_id")
        .agg(
            bool_or("is_admin").alias("is_admin"),
            count("department").alias("departments"),
            F.sum("curated").alias("own"),
        )
        .select(
            "principal_id",
            "is_admin",
            "departments",
            get_visible_count("raw", lit(0)),
            get_visible_count("curated", col("own")),
        )
    )


def filter_visible_forms(
    forms: DataFrame, grants: DataFrame, principal_id: str
) -> DataFrame:
    """Return the forms whose curated rows are visible to the given principal."""
    principal_grants = materialize(grants.filter(col("principal_id") == principal_id))
    if not principal_grants.filter("is_admin").isEmpty():
        return forms
    return join_lookup(
        forms,
        principal_grants.select("department"),
        ["department"],
        "left_semi",
        salt="form_id",
    )
