"""Queries that resolve each form's current entry and rules from the form registry.

The registry is edited manually, so it may have multiple entries per form and rules per question.
The *current* entry is the latest one, and a form's *rules* are deduplicated by question, keeping
the last.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    col,
    concat,
    count,
    datediff,
    exists,
    explode,
    expr,
    get,
    ifnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    reverse,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from askveil.functions.arrays import bind, count_where, deduplicate_by_key, record
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.rules import (
    PROTECTING_METHODS,
    is_phi,
    is_sensitive,
    lacks_method,
    resolved_method,
    sensitivity,
    suggested_method,
)
from askveil.functions.text import empty_to_null
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import latest_per_key, with_row_number
from askveil.sources.schemas import RULE, RULE_ATTRIBUTES

ACTIVE = "active"
PENDING_REVIEW = "pending_review"
INACTIVE = "inactive"

# Workflow display names are this prefix followed by the form name.
FLOW_PREFIX = "Intake - "

SHORT_ID_LENGTH = 30


def entry_status() -> Column:
    """Return the entry's status, defaulting to active when null."""
    return ifnull("status", lit(ACTIVE))


def valid_field_rules() -> Column:
    """Return the entry's ``field_rules`` with a non-null ``question_id`` and ``field_name``."""
    return expr(
        "filter(field_rules, r -> isnotnull(r.question_id) AND isnotnull(r.field_name))"
    )


def new_rule(**attributes: Column) -> Column:
    """Build a rule struct from the given attributes, setting all others to null."""
    null_value = lit(None)
    return struct(*(attributes.get(name, null_value) for name in RULE_ATTRIBUTES)).cast(
        RULE
    )


def get_current_forms(registry: DataFrame) -> DataFrame:
    """Return the current entry for each registered form, adding ``rules`` and ``is_phi_form``.

    A form is flagged as containing PHI even if its only PHI rule is overridden by a later rule.
    """
    valid_rules = valid_field_rules()
    return latest_per_key(registry, ["form_id"], ["entry_no"]).withColumns(
        {
            "status": entry_status(),
            "rules": deduplicate_by_key(valid_rules, "question_id"),
            "is_phi_form": exists(valid_rules, is_phi),
        }
    )


def explode_rules(forms: DataFrame) -> DataFrame:
    """Return one row per rule, with ``form_id``, ``question_id``, 1-based ``pos`` and ``rule``."""
    return (
        forms.select("form_id", posexplode_outer("rules").alias("index", "rule"))
        .filter("index IS NOT NULL")
        .selectExpr("form_id", "rule.question_id", "index + 1 AS pos", "rule")
    )


@cache
def rulebook(policy: Policy, *attributes: str) -> Column:
    """Build a compact lookup struct of a form's ``rules`` to join to each of its responses.

    Each rule keeps its question ID, field name, policy treatment and any extra ``attributes``.
    Rules are stored in reverse order, so a lookup on a duplicate name returns the last rule.
    """

    def compile_rule(rule: Column) -> Column:
        selected_attributes = {
            name: rule[name] for name in ("question_id", "field_name", *attributes)
        }
        return record(**selected_attributes, **policy.treatment(rule))

    return bind(
        reverse("rules"),
        lambda reversed_rules: record(
            ids=reversed_rules["question_id"],
            names=reversed_rules["field_name"],
            rules=transform(reversed_rules, compile_rule),
        ),
    )


def rule_for_question(rule_lookup: Column, question_id: Column) -> Column:
    """Look up the rule for a question, returning null if there is none."""
    return get(
        rule_lookup["rules"],
        (array_position(rule_lookup["ids"], question_id) - 1).cast("int"),
    )


def rule_for_stored_field(
    rule_lookup: Column, field_name: Column, question_id: Column
) -> Column:
    """Look up a stored field's rule by question ID, so renamed fields still match.

    Fields stored without a question ID are matched by name. If a field was stored before its rule
    existed, its name is the question ID.
    """
    by_name = get(
        rule_lookup["rules"],
        (array_position(rule_lookup["names"], field_name) - 1).cast("int"),
    )
    by_question = rule_for_question(rule_lookup, ifnull(question_id, field_name))
    return ifnull(when(isnull(question_id), by_name), by_question)


def resolve_methods(forms: DataFrame) -> DataFrame:
    """Return each rule's sensitivity and its suggested and resolved de-identification methods."""
    rule = col("rule")
    return explode_rules(forms).select(
        "form_id",
        "question_id",
        sensitivity(rule).alias("sensitivity"),
        suggested_method(rule).alias("suggested_method"),
        resolved_method(rule).alias("resolved_method"),
        isnull(empty_to_null(rule["deid_method"])).alias("was_filled"),
    )


def table_name(layer: str, table_column: str = "target_table") -> Column:
    """Return the target table name in ``table_column`` with the raw or curated layer suffix."""
    return concat(table_column, lit(f"_{layer}")).alias("table_name")


def flow_name(prefix: str = FLOW_PREFIX) -> Column:
    """Return the ``display_name`` of an entry's ingestion workflows."""
    return concat(lit(prefix), col("form_name")).alias("display_name")


def list_entries(
    registry: DataFrame, flows: DataFrame, prefix: str = FLOW_PREFIX
) -> DataFrame:
    """List all entries, including superseded ones, with a row number and workflow state."""
    form_id = col("form_id")
    truncated_id = concat(substring(form_id, 1, SHORT_ID_LENGTH), lit("..."))
    entries = registry.select(
        "entry_no",
        "form_name",
        when(length(form_id) > SHORT_ID_LENGTH, truncated_id)
        .otherwise(form_id)
        .alias("short_id"),
        "target_table",
        entry_status().alias("status"),
        array_size(valid_field_rules()).alias("field_count"),
        flow_name(prefix),
    )
    entries_with_flows = join_lookup(
        with_row_number(entries, ["entry_no"], "list_no"),
        latest_per_key(flows, ["display_name"], ["flow_no"]),
        ["display_name"],
        "left",
        salt="entry_no",
    )
    flow_state = when(isnull("flow_no"), "Not deployed").otherwise(col("flow_state"))
    return entries_with_flows.select(
        "entry_no",
        "list_no",
        "form_name",
        "short_id",
        "target_table",
        "status",
        "field_count",
        flow_state.alias("flow_state"),
    )


def get_pending_reviews(
    forms: DataFrame, outcomes: DataFrame, as_of_date: date
) -> DataFrame:
    """Return forms pending PHI review, with counts of unconfigured rules and blocked deliveries."""
    blocked_deliveries = (
        outcomes.filter("status_code = 403")
        .groupBy("form_id")
        .agg(
            count("*").alias("blocked"), F.min("received_at").alias("first_blocked_at")
        )
    )
    pending_forms = forms.filter(col("status") == PENDING_REVIEW)
    return pending_forms.join(blocked_deliveries, "form_id", "left").select(
        "form_id",
        "form_name",
        "owner_email",
        array_size("rules").alias("rule_count"),
        count_where(col("rules"), lacks_method).alias("unconfigured_rules"),
        zeroifnull("blocked").alias("blocked_deliveries"),
        "first_blocked_at",
        datediff(lit(as_of_date), "created_date").alias("days_waiting"),
    )


def lint_rules(forms: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Check rules for likely misconfigurations and return one row per ``finding``."""
    rule = col("rule")
    method = rule["deid_method"]
    field_name = rule["field_name"]
    is_cleartext = policy.method(rule) == "none"
    checks = {
        "method_missing": lacks_method(rule),
        "method_unknown": ~method.isin("", "none", *PROTECTING_METHODS),
        "method_not_applied": method.isin(*PROTECTING_METHODS) & is_cleartext,
        "sensitive_in_clear": is_sensitive(rule) & is_cleartext,
        "field_name_reused": array_position("names", field_name) < col("index") + 1,
    }
    findings = array_compact(
        array(*(when(condition, label) for label, condition in checks.items()))
    )
    rules = forms.selectExpr(
        "form_id",
        "status",
        "rules.field_name AS names",
        "posexplode_outer(rules) AS (index, rule)",
    )
    return rules.withColumn("finding", explode(findings)).select(
        "form_id", "status", "rule.question_id", "rule.field_name", "finding"
    )
