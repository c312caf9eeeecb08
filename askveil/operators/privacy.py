"""Privacy audits for the curated layer. Audit results never include answer values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    row_number,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from askveil.functions.arrays import Expression, count_where, record
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.rules import QUASI_IDENTIFIER, is_sensitive
from askveil.operators.layers import deidentified_respondent
from askveil.operators.stored import ruled_fields, with_form_rules
from askveil.plans.staging import evaluate_once

SAMPLE_SIZE = 20
SMALL_CLASS_THRESHOLD = 5

_SENSITIVITY_ATTRIBUTES = ["contains_phi", "sensitivity"]

# Unanchored regexes that match contact details and record numbers anywhere in a string.
IDENTIFIER_PATTERNS = {
    "email": r"(?<=[A-Za-z0-9])@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "phone": r"\+[0-9](?:[ -]?[0-9]){7}",
    "record_number": r"[Rr][Nn]-[0-9]{8}",
}


def audit_leaks(raw: DataFrame, curated: DataFrame, forms: DataFrame) -> DataFrame:
    """Count sensitive values and email addresses left unmasked in the curated layer, per form.

    Compares the data in the two layers directly, so the audit is independent of how they were built.
    """
    source_fields = with_form_rules(
        raw, forms, attributes=_SENSITIVITY_ATTRIBUTES
    ).select(
        "row_id", transform(ruled_fields(), _source_field_struct).alias("originals")
    )
    field_pairs = transform(
        "fields",
        lambda field: record(
            shared=field["value"], source=get("originals", field["pos"] - 1)
        ),
    )
    return _aggregate_leaks(
        evaluate_once(curated.join(source_fields, "row_id", "left"), pairs=field_pairs)
    )


def audit_policy_leaks(
    raw: DataFrame, forms: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the ``audit_leaks`` result for a policy in one pass, without building its layer."""

    def build_field_pair(field: Column) -> Column:
        return record(
            shared=policy.protect(field["value"], field["rule"]),
            source=_source_field_struct(field),
        )

    retained_fields = F.filter(
        ruled_fields(), lambda field: field["rule"]["method"] != "remove"
    )
    raw_with_rules = with_form_rules(
        raw, forms, policy, attributes=_SENSITIVITY_ATTRIBUTES
    )
    responses = raw_with_rules.withColumn(
        "respondent_email", deidentified_respondent(policy)
    )
    return _aggregate_leaks(
        evaluate_once(responses, pairs=transform(retained_fields, build_field_pair))
    )


def _source_field_struct(field: Column) -> Column:
    has_sensitive_value = is_sensitive(field["rule"]) & (field["value"] != "")
    return record(
        has_rule=isnotnull(field["rule"]),
        secret=when(has_sensitive_value, field["value"]),
    )


def _aggregate_leaks(paired_records: DataFrame) -> DataFrame:
    def count_pairs(predicate: Expression) -> Column:
        return F.sum(count_where(col("pairs"), predicate))

    return (
        paired_records.groupBy("form_id")
        .agg(
            count("*").alias("curated_rows"),
            count_pairs(lambda p: isnotnull(p["source"]["secret"])).alias(
                "sensitive_values"
            ),
            count_pairs(lambda p: p["source"]["secret"] == p["shared"]).alias(
                "leaked_values"
            ),
            count_pairs(lambda p: ~p["source"]["has_rule"].eqNullSafe(True)).alias(
                "unclassified_shared"
            ),
            count_if(col("respondent_email").contains("@")).alias("clear_addresses"),
        )
        .selectExpr(
            "*", "leaked_values + unclassified_shared + clear_addresses = 0 AS is_clean"
        )
    )


def audit_sample(
    records: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of up to ``sample_size`` records per form.

    Adds ``sample_no`` and ``form_rows``. Spark keeps only the top ``sample_size`` records per form
    in each task before the shuffle, so high-volume forms do not cause partition skew.
    """
    sample_window = Window.partitionBy("form_id").orderBy(
        xxhash64(lit(seed), "row_id"), "row_id"
    )
    ranked = records.withColumn("sample_no", row_number().over(sample_window))
    row_counts = records.groupBy("form_id").agg(count("*").alias("form_rows"))
    return ranked.filter(col("sample_no") <= sample_size).join(row_counts, "form_id")


def find_residual_identifiers(curated: DataFrame) -> DataFrame:
    """Count curated values with contact details or record numbers, per form, field and pattern."""

    def match_patterns(field: Column) -> Column:
        return array(
            *(
                when(
                    field["value"].rlike(pattern),
                    record(field_name=field["field_name"], pattern_name=lit(name)),
                )
                for name, pattern in IDENTIFIER_PATTERNS.items()
            )
        )

    # Count matches within each record, so every row in a group below is a distinct response.
    scanned = evaluate_once(
        curated, hits=array_compact(flatten(transform("fields", match_patterns)))
    )
    match_count = count_where(col("hits"), lambda hit: hit == col("hit"))
    return (
        scanned.select(
            "form_id", "row_id", "hits", explode(array_distinct("hits")).alias("hit")
        )
        .groupBy("form_id", "hit.field_name", "hit.pattern_name")
        .agg(
            F.sum(match_count).alias("matching_values"),
            count("*").alias("responses"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def assess_reidentification_risk(
    raw: DataFrame,
    forms: DataFrame,
    policy: Policy = STANDARD,
    min_class_size: int = SMALL_CLASS_THRESHOLD,
) -> DataFrame:
    """Compute k-anonymity metrics for each PHI form from its de-identified quasi-identifiers.

    Records with the same quasi-identifier values form an equivalence class;
    ``smallest_class`` is *k*.
    """

    def is_quasi_id(rule: Column) -> Column:
        return rule["sensitivity"] == QUASI_IDENTIFIER

    def deidentify_field(field: Column) -> Column:
        rule = field["rule"]
        value = policy.protect(field["value"], rule)
        return record(question_id=rule["question_id"], value=value)

    def is_retained_quasi_id(field: Column) -> Column:
        return is_quasi_id(field["rule"]) & (field["rule"]["method"] != "remove")

    phi_forms = forms.filter(col("is_phi_form") & exists("rules", is_quasi_id))
    responses = evaluate_once(
        with_form_rules(
            raw, phi_forms, policy, attributes=["question_id", "sensitivity"]
        ),
        traits=transform(
            F.filter(ruled_fields(), is_retained_quasi_id), deidentify_field
        ),
    )
    deduplicated_quasi_ids = F.filter(
        "traits",
        lambda item, index: array_position("traits.question_id", item["question_id"])
        > index,
    )
    class_size = col("count")
    return (
        responses.select(
            "form_id", to_json(sort_array(deduplicated_quasi_ids)).alias("combination")
        )
        .groupBy("form_id", "combination")
        .count()
        .groupBy("form_id")
        .agg(
            F.sum(class_size).alias("responses"),
            count("*").alias("classes"),
            F.min(class_size).alias("smallest_class"),
            count_if(class_size == 1).alias("unique_responses"),
            F.sum(when(class_size < min_class_size, class_size).otherwise(0)).alias(
                "risky_responses"
            ),
        )
    )
