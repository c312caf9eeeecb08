"""Apply batches of requests to the registry, one request type at a time.

Requests take effect in ``request_id`` order. Ordering is resolved with aggregations (such as the
first request per form or the last upsert per rule), so skew toward a single form does not create
a bottleneck.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    nvl2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from askveil.functions.arrays import Expression
from askveil.functions.replies import reply
from askveil.functions.rules import is_flag_set, lacks_method
from askveil.functions.text import format_template
from askveil.functions.times import utc_day
from askveil.operators.admin_requests import (
    EDITABLE_ATTRIBUTES,
    parse_form_requests,
    registrations,
    with_proposed_entry,
)
from askveil.operators.registry import (
    ACTIVE,
    FLOW_PREFIX,
    INACTIVE,
    valid_field_rules,
    entry_status,
    flow_name,
    explode_rules,
    new_rule,
    table_name,
)
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import earliest_per_key, with_row_number
from askveil.plans.staging import materialize
from askveil.sources.schemas import RULE, RULE_ATTRIBUTES

# User-facing reply messages.
ALREADY_REGISTERED = "already_registered"
NOT_FOUND = "Form '{form_id}' not found in registry"
ALREADY_ACTIVE = "already active"
CANNOT_ACTIVATE = "cannot activate an inactive form"
METHODS_MISSING = "PHI fields missing deid_method configuration"
ACTIVATED = "Form activated successfully"
NO_SUCH_RULE = "No rule to deprecate"

RULE_KEY = ["form_id", "question_id"]


class ChangeResult(NamedTuple):
    """The updated registry and one outcome per request."""

    registry: DataFrame
    outcomes: DataFrame


class RemovalResult(NamedTuple):
    """The updated registry, the removal outcomes and the removed forms' ingestion workflows."""

    registry: DataFrame
    outcomes: DataFrame
    flows_to_delete: DataFrame


def _join_on_form_id(requests: DataFrame, form_lookup: DataFrame) -> DataFrame:
    return join_lookup(requests, form_lookup, ["form_id"], "left", salt="request_id")


def build_new_entries(accepted_requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Build entries with no rules for accepted registrations, numbered after existing entries."""
    max_entry_no = registry.agg(zeroifnull(F.max("entry_no"))).scalar()
    return with_row_number(accepted_requests, ["request_id"], "arrival_no").select(
        (max_entry_no + col("arrival_no")).alias("entry_no"),
        "form_id",
        "form_name",
        "target_table",
        "status",
        utc_day(col("received_at")).alias("created_date"),
        array().cast(f"array<{RULE}>").alias("field_rules"),
    )


def register(registry: DataFrame, requests: DataFrame) -> ChangeResult:
    """Add an entry for each unregistered form, using its first valid register request."""
    parsed_requests = registrations(requests)
    form_columns = ["form_id", "form_name", "target_table"]
    proposed_entries = with_proposed_entry(
        parsed_requests.filter("error IS NULL")
    ).select(*form_columns, "status", col("request_id").alias("added_by"))
    # Existing entries have a null added_by, so they sort before proposed ones, latest entry first.
    existing_entries = registry.select(
        *form_columns, bitwise_not("entry_no").alias("staleness")
    )
    candidates = existing_entries.unionByName(
        proposed_entries, allowMissingColumns=True
    )
    selected_entries = earliest_per_key(
        candidates, ["form_id"], ["added_by", "staleness"]
    )
    resolved_requests = materialize(_join_on_form_id(parsed_requests, selected_entries))

    is_added = col("added_by") == col("request_id")
    outcome = when(is_added, col("status")).otherwise(ALREADY_REGISTERED)
    outcomes = resolved_requests.select(
        "request_id",
        when(isnull("error"), 200).otherwise(400).alias("status_code"),
        ifnull("error", outcome).alias("outcome"),
        *form_columns,
    )
    new_entries = build_new_entries(resolved_requests.filter(is_added), registry)
    return ChangeResult(
        registry.unionByName(new_entries, allowMissingColumns=True), outcomes
    )


def activation_reply(status: Column, is_blocked: Column) -> Column:
    """Build the reply to an activation request. A null ``status`` means the form is unregistered."""
    return (
        when(isnull(status), reply(404, NOT_FOUND))
        .when(status == ACTIVE, reply(200, ALREADY_ACTIVE))
        .when(status == INACTIVE, reply(400, CANNOT_ACTIVATE))
        .when(is_blocked, reply(400, METHODS_MISSING))
        .otherwise(reply(200, ACTIVATED))
    )


def activate(
    registry: DataFrame,
    requests: DataFrame,
    is_blocking_rule: Expression = lacks_method,
) -> ChangeResult:
    """Activate each requested form's first entry, unless one of its rules matches ``is_blocking_rule``.

    By default, a PHI field with no de-identification method blocks activation. Pass
    ``lacks_known_method`` to also catch misspelled methods.
    """
    parsed_requests = parse_form_requests(requests, "activate")
    first_requests = parsed_requests.groupBy("form_id").agg(
        F.min("request_id").alias("first_request")
    )
    entries = registry.select(
        "form_id",
        "entry_no",
        entry_status().alias("status"),
        F.filter(valid_field_rules(), is_blocking_rule)["field_name"].alias(
            "unconfigured"
        ),
    )
    status = col("status")
    is_blocked = array_size("unconfigured") > 0
    target_entries = (
        earliest_per_key(entries, ["form_id"], ["entry_no"])
        .join(first_requests, "form_id")
        .withColumn("is_activated", ~(status.isin(ACTIVE, INACTIVE) | is_blocked))
    )

    is_already_activated = col("is_activated") & (
        col("request_id") > col("first_request")
    )
    request_reply = when(isnotnull("error"), reply(400, "{error}")).otherwise(
        activation_reply(
            when(is_already_activated, ACTIVE).otherwise(status), is_blocked
        )
    )
    unconfigured_fields = when(
        col("message") == METHODS_MISSING, array_join("unconfigured", "|")
    )
    outcomes = (
        _join_on_form_id(parsed_requests, target_entries)
        .select("request_id", "form_id", inline(array(request_reply)), "unconfigured")
        .withColumn("unconfigured_fields", unconfigured_fields)
        .drop("unconfigured")
    )
    updated_registry = (
        registry.join(
            target_entries.select("entry_no", "is_activated"), "entry_no", "left"
        )
        .withColumn("status", when(col("is_activated"), ACTIVE).otherwise(status))
        .select(*registry.columns)
    )
    return ChangeResult(updated_registry, outcomes)


def _orphaned_table_names() -> list[Column]:
    return [table_name(layer).alias(f"{layer}_table") for layer in ("raw", "curated")]


def _count_flows(flows: DataFrame) -> DataFrame:
    return flows.groupBy("display_name").agg(count("*").alias("flows"))


def _get_entry_flows(entries: DataFrame, flows: DataFrame, prefix: str) -> DataFrame:
    flow_names = entries.select(flow_name(prefix)).distinct()
    matching_flows = join_lookup(
        flows, flow_names, ["display_name"], "left_semi", salt="flow_no"
    )
    return matching_flows.select(*flows.columns)


def remove(
    registry: DataFrame,
    requests: DataFrame,
    flows: DataFrame,
    raw: DataFrame,
    prefix: str = FLOW_PREFIX,
) -> RemovalResult:
    """Remove all entries for each requested form. Stored responses are retained and counted."""
    parsed_requests = parse_form_requests(requests, "remove")
    first_requests = parsed_requests.groupBy("form_id").agg(
        F.min("request_id").alias("request_id")
    )
    removed_forms = (
        registry.groupBy("form_id")
        .agg(
            count("*").alias("entries"),
            max_by("form_name", "entry_no").alias("form_name"),
            max_by("target_table", "entry_no").alias("target_table"),
        )
        .join(first_requests, "form_id")
    )
    stored_counts = raw.groupBy("form_id").agg(count("*").alias("stored"))
    removal_stats = join_lookup(
        removed_forms.join(stored_counts, "form_id", "left").select(
            "*", flow_name(prefix)
        ),
        _count_flows(flows),
        ["display_name"],
        "left",
        salt="request_id",
        key_sample=registry.select(flow_name(prefix)),
    ).drop("form_id")
    outcome = (
        when(isnull("form_id"), "invalid")
        .when(isnull("entries"), "not_found")
        .otherwise("removed")
    )
    outcomes = parsed_requests.join(removal_stats, "request_id", "left").select(
        "request_id",
        "form_id",
        outcome.alias("outcome"),
        zeroifnull("entries").alias("entries_removed"),
        zeroifnull("flows").alias("flows_to_delete"),
        *_orphaned_table_names(),
        zeroifnull("stored").alias("stored_rows"),
    )
    remaining_entries = join_lookup(
        registry, first_requests, ["form_id"], "left_anti", salt="entry_no"
    )
    return RemovalResult(
        remaining_entries.select(*registry.columns),
        outcomes,
        _get_entry_flows(removed_forms, flows, prefix),
    )


def purge(
    registry: DataFrame, flows: DataFrame, raw: DataFrame, prefix: str = FLOW_PREFIX
) -> RemovalResult:
    """Remove all entries and report one outcome per target table. Stored responses are retained."""
    entry_counts = registry.groupBy("target_table").agg(
        count("*").alias("entries_removed"), count_distinct("form_id").alias("forms")
    )
    flow_names = registry.select("target_table", flow_name(prefix)).distinct()
    flow_counts = (
        join_lookup(
            flow_names,
            _count_flows(flows),
            ["display_name"],
            "inner",
            salt="target_table",
        )
        .groupBy("target_table")
        .agg(F.sum("flows").alias("flows"))
    )
    stored_counts = raw.groupBy("target_table").agg(count("*").alias("stored"))
    outcomes = (
        entry_counts.join(flow_counts, "target_table", "left")
        .join(stored_counts, "target_table", "left")
        .select(
            *entry_counts.columns,
            zeroifnull("flows").alias("flows_to_delete"),
            *_orphaned_table_names(),
            zeroifnull("stored").alias("stored_rows"),
        )
    )
    return RemovalResult(
        registry.filter(lit(False)), outcomes, _get_entry_flows(registry, flows, prefix)
    )


def validate_edits(forms: DataFrame, edits: DataFrame) -> DataFrame:
    """Set ``error`` on edits that target an unknown form or deprecate an unknown rule.

    Errors already set by ``parse_rule_edits`` are preserved.
    """
    registered_forms = forms.select("form_id", lit(True).alias("is_registered"))
    existing_rules = explode_rules(forms).select(*RULE_KEY, lit(True).alias("existed"))
    request_id = col("request_id")
    target_rules = (
        edits.filter("error IS NULL")
        .groupBy(*RULE_KEY)
        .agg(F.min(when(isnotnull("upsert"), request_id)).alias("first_upsert"))
        .join(existing_rules, RULE_KEY, "left")
    )
    error = (
        when(isnotnull("error"), col("error"))
        .when(isnull("is_registered"), format_template(NOT_FOUND))
        .when(
            ~is_flag_set(col("existed") | (request_id >= col("first_upsert"))),
            NO_SUCH_RULE,
        )
    )
    enriched_edits = _join_on_form_id(
        join_lookup(edits, target_rules, RULE_KEY, "left", salt=request_id),
        registered_forms,
    )
    return enriched_edits.withColumn("error", error).select(*edits.columns)


def upserted_rule(**overrides: Column) -> Column:
    """Apply the row's ``upsert``, if any, to its ``rule`` or to a new rule for its ``question_id``."""
    attributes = {name: col(f"rule.{name}") for name in RULE_ATTRIBUTES}
    for name in EDITABLE_ATTRIBUTES:
        attributes[name] = nvl2("upsert", f"upsert.{name}", f"rule.{name}")
    return new_rule(**attributes | {"question_id": col("question_id")} | overrides)


def apply_rule_edits(forms: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits, all of which must be valid, to the forms' rules.

    Rules are never deleted because stored answers depend on them.

    Returns:
        ``form_id``, ``question_id``, the sort key ``place``, ``rule`` and ``edits_applied``.
    """
    request_id = col("request_id")
    rule = col("rule")
    deprecated_at = col("retired_at")
    is_upsert = isnotnull("upsert")
    is_deprecated = isnotnull(deprecated_at)
    last_upserts = (
        edits.filter(is_upsert).groupBy(*RULE_KEY).agg(F.max(request_id).alias("last"))
    )
    # An upsert clears a deprecation, and only the first subsequent deprecation sets the date.
    is_effective_deprecation = ~is_flag_set(request_id <= col("last"))
    net_changes = (
        join_lookup(edits, last_upserts, RULE_KEY, "left", salt=request_id)
        .groupBy(*RULE_KEY)
        .agg(
            count("*").cast("int").alias("edits"),
            F.min(request_id).alias("first_edit"),
            max_by("upsert", when(is_upsert, request_id)).alias("upsert"),
            min_by("received_at", when(is_effective_deprecation, request_id)).alias(
                "retired_at"
            ),
        )
    )
    should_update_deprecation = is_upsert | (
        is_deprecated & ~is_flag_set(rule["deprecated"])
    )
    updated_rule = upserted_rule(
        deprecated=when(should_update_deprecation, is_deprecated).otherwise(
            rule["deprecated"]
        ),
        deprecated_date=when(
            should_update_deprecation, utc_day(deprecated_at)
        ).otherwise(rule["deprecated_date"]),
    )
    sort_key = struct(when(isnull("pos"), col("first_edit")).alias("added_by"), "pos")
    return (
        explode_rules(forms)
        .join(net_changes, RULE_KEY, "full")
        .select(
            *RULE_KEY,
            sort_key.alias("place"),
            updated_rule.alias("rule"),
            zeroifnull("edits").alias("edits_applied"),
        )
    )


def get_edited_form_ids(rules: DataFrame) -> DataFrame:
    """Return the ``form_id`` of each form with at least one edit applied by ``apply_rule_edits``."""
    return rules.filter("edits_applied > 0").select("form_id").distinct()


def replace_rules(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """Overwrite ``field_rules`` in the current registry entry of each form in ``rules``."""
    sorted_rules = sort_array(collect_list(struct("place", "rule")))["rule"]
    rules_by_form = rules.groupBy("form_id").agg(sorted_rules.alias("edited"))
    current_entries = registry.groupBy("form_id").agg(
        F.max("entry_no").alias("entry_no")
    )
    replacements = current_entries.join(rules_by_form, "form_id").drop("form_id")
    return (
        registry.join(replacements, "entry_no", "left")
        .withColumn("field_rules", ifnull("edited", "field_rules"))
        .select(*registry.columns)
    )


def rename_fields(registry: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename each listed question's field to ``new_name`` in its form's current registry entry."""

    def rename_field(rule: Column) -> Column:
        old_name = rule["field_name"]
        new_name = try_element_at("new_names", rule["question_id"])
        return rule.withField(
            "field_name", when(isnotnull(old_name), ifnull(new_name, old_name))
        )

    names_by_question = map_from_entries(
        collect_list(struct("question_id", "new_name"))
    )
    renames_by_form = renames.groupBy("form_id").agg(
        names_by_question.alias("new_names")
    )
    current_entries = registry.groupBy("form_id").agg(
        F.max("entry_no").alias("entry_no")
    )
    return (
        registry.join(
            current_entries.join(renames_by_form, "form_id").drop("form_id"),
            "entry_no",
            "left",
        )
        .withColumn("field_rules", transform("field_rules", rename_field))
        .select(*registry.columns)
    )
