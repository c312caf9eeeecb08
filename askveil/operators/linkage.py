"""Count and link subjects by their hashed identifiers, without exposing the original values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ifnull,
    inline,
    length,
    lit,
    sort_array,
    transform,
    unhex,
)

from askveil.functions.arrays import record
from askveil.functions.policies import STANDARD, hash_value
from askveil.functions.times import instant
from askveil.operators.stored import (
    filter_answers_by_rule,
    ruled_fields,
    with_form_rules,
)
from askveil.plans.components import connected_components
from askveil.plans.joins import join_lookup
from askveil.plans.staging import evaluate_once, materialize

SUBJECT_FIELD = "record_number"
LINK_FIELDS = ("record_number", "contact_email", "contact_phone", "insurance_number")

# Shorter values, such as "n/a" or "unknown", are placeholders that would link unrelated subjects.
MIN_IDENTIFIER_LENGTH = 8

# 2**14 HyperLogLog buckets give a typical error below 1%.
SKETCH_PRECISION = 14


def _is_hashed_field(rule: Column, field_names: Sequence[str] | None) -> Column:
    is_hashed = STANDARD.method(rule) == "hash"
    return (
        is_hashed
        if field_names is None
        else is_hashed & rule["field_name"].isin(*field_names)
    )


def extract_subject_hashes(
    raw: DataFrame, forms: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the non-empty stored fields that have a hash rule, each with its ``subject_hash``."""
    answers = filter_answers_by_rule(
        raw,
        forms,
        lambda rule: _is_hashed_field(rule, field_names),
        ["contains_phi", "deid_method"],
    )
    return answers.filter("value <> ''").withColumn(
        "subject_hash", hash_value(col("value"))
    )


def extract_row_identifiers(
    raw: DataFrame,
    forms: DataFrame,
    field_names: Sequence[str] | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Return raw rows that have hashed fields, each with its distinct hashes as ``identifiers``."""

    def is_identifier(field: Column) -> Column:
        return _is_hashed_field(field["rule"], field_names) & (
            length(field["value"]) >= min_length
        )

    matching_forms = forms.filter(
        exists("rules", lambda rule: _is_hashed_field(rule, field_names))
    )
    responses = with_form_rules(
        raw, matching_forms, attributes=["contains_phi", "deid_method"]
    )
    values = array_distinct(F.filter(ruled_fields(), is_identifier)["value"])
    with_identifiers = evaluate_once(
        responses, identifiers=transform(values, lambda value: hash_value(value))
    )
    return with_identifiers.filter("array_size(identifiers) > 0").select(
        "row_id", "form_id", "submitted_at", "identifiers"
    )


def build_subject_histories(row_identifiers: DataFrame) -> DataFrame:
    """Aggregate responses, forms and first/last seen times per ``extract_row_identifiers`` hash."""
    occurrences = evaluate_once(
        row_identifiers, seen_at=instant(col("submitted_at"))
    ).select("form_id", "seen_at", explode("identifiers").alias("subject_hash"))
    per_form = occurrences.groupBy("subject_hash", "form_id").agg(
        count("*").alias("responses"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return per_form.groupBy("subject_hash").agg(
        F.sum("responses").alias("responses"),
        count("*").alias("forms"),
        array_join(sort_array(collect_list("form_id")), ",").alias("form_ids"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def group_linked_subjects(row_identifiers: DataFrame) -> DataFrame:
    """Group ``extract_row_identifiers`` rows into connected components by shared identifiers.

    The graph's nodes are identifiers, not rows, and each row adds edges from its smallest
    identifier to the others. An identifier shared by a million rows is therefore still one node.
    """
    digests = transform("identifiers", lambda identifier: unhex(identifier))
    rows = materialize(
        row_identifiers.select("row_id", digests.alias("nodes")).withColumn(
            "node", array_min("nodes")
        )
    )
    edges = rows.select(
        "row_id", col("node").alias("one"), explode("nodes").alias("other")
    )
    is_self_loop = col("one") == col("other")
    nodes = materialize(
        edges.groupBy(col("other").alias("node"))
        .agg(
            F.min("row_id").alias("first_row"),
            count_if(is_self_loop).alias("anchored_rows"),
        )
        .join(connected_components(edges), "node", "left")
        .withColumn("component", ifnull("component", "node"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("first_row").alias("group_id"),
        F.sum("anchored_rows").alias("group_rows"),
        count("*").alias("group_identifiers"),
    )
    node_groups = join_lookup(
        nodes.select("node", "component"), groups, ["component"], "inner", salt="node"
    )
    return join_lookup(rows, node_groups, ["node"], "inner", salt="row_id").select(
        "row_id", "group_id", "group_rows", "group_identifiers"
    )


def count_by_form(raw: DataFrame, subject_hashes: DataFrame) -> DataFrame:
    """Compute exact counts of rows, distinct responses and distinct subject hashes per form."""
    response_counts = raw.groupBy("form_id").agg(
        count("*").alias("responses"),
        count_distinct("response_id").alias("distinct_responses"),
    )
    subject_counts = subject_hashes.groupBy("form_id").agg(
        count_distinct("subject_hash").alias("subjects")
    )
    return response_counts.join(subject_counts, "form_id", "left").fillna(
        0, ["subjects"]
    )


def estimate_distinct_subjects(subject_hashes: DataFrame) -> DataFrame:
    """Estimate the number of distinct subject hashes per form, per target table and overall.

    HyperLogLog sketches are built once from the result of ``extract_subject_hashes``, then merged
    for the wider scopes.
    """
    scopes = {"form": col("form_id"), "table": col("target_table"), "all": lit("")}
    scope_structs = (
        record(scope=lit(scope), scope_id=key) for scope, key in scopes.items()
    )
    return (
        subject_hashes.groupBy("form_id", "target_table")
        .agg(
            count("*").alias("values"),
            hll_sketch_agg("subject_hash", SKETCH_PRECISION).alias("sketch"),
        )
        .select("values", "sketch", inline(array(*scope_structs)))
        .groupBy("scope", "scope_id")
        .agg(
            F.sum("values").alias("identifier_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_subjects"),
        )
    )
