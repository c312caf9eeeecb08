"""Audit the stored curated layer against the raw layer and the current rules.

Findings identify rows and never include an answer or an email address. Values are hashed before
the shuffle that joins the two layers.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    arrays_overlap,
    col,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    sha2,
    to_json,
    transform,
    unhex,
    when,
)

from askveil.functions.arrays import bind, count_where, record
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.rules import is_sensitive, is_flag_set
from askveil.operators.layers import with_deidentified_fields
from askveil.operators.registry import rule_for_stored_field
from askveil.operators.stored import ruled_fields, with_form_rules
from askveil.plans.joins import join_lookup
from askveil.plans.staging import evaluate_once, materialize, run_concurrently

_ORIGIN_KEY = ["form_id", "row_id"]
_EXPOSURE_COLUMNS = ("answers", "unclassified", "has_address")


def audit_findings(
    records: DataFrame,
    raw: DataFrame,
    forms: DataFrame,
    policy: Policy = STANDARD,
    curate_all: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Audit curated records, returning one row per ``form_id``, ``row_id`` and ``finding``.

    A record's source row is the raw row with the same ``row_id`` and form. The findings are:

    - ``not_due``: the record has no source row, or its form is not eligible for curation;
    - ``differs``: its fields do not match those that a rebuild would produce;
    - ``duplicate``: an earlier record has the same form and ``row_id``;
    - ``leak``: it exposes a sensitive source answer unchanged, under the same question or, if the
      source row has question ids, under another question that shares or has reused its name;
    - ``unclassified``: a field has no rule;
    - ``clear_address``: it contains the respondent's email address in plaintext;
    - ``missing``: a raw row that is eligible for curation has no record.

    Returns:
        Those three columns, the number of affected ``records`` and their ``first_curated_id``.
    """
    forms = forms.withColumn("is_due", col("is_phi_form") | curate_all)
    actual = _with_exposure_columns(_with_rules(records, forms, policy)).select(
        *_ORIGIN_KEY,
        "curated_id",
        "is_due",
        _content_digest().alias("content"),
        *_EXPOSURE_COLUMNS
    )
    expected = _build_expected_records(_with_rules(raw, forms, policy), policy, salt)
    jobs = (partial(materialize, df) for df in (actual, expected))
    actual, expected = run_concurrently(records.sparkSession, jobs)
    aggregates = count("*").alias("copies"), F.min("curated_id").alias("first")
    key_counts = materialize(actual.groupBy(*_ORIGIN_KEY).agg(*aggregates))

    has_source_row = isnotnull("due_content")
    conditions = {
        "not_due": ~(has_source_row & col("is_due")),
        "differs": col("is_due") & (col("content") != col("due_content")),
    }
    findings = _matched_condition_names(conditions | _exposure_conditions())
    record_findings = (
        join_lookup(actual, expected.drop("is_due"), _ORIGIN_KEY, "left", salt=None)
        .withColumn("finding", explode(findings))
        .groupBy(*_ORIGIN_KEY, "finding")
        .agg(count("*").alias("records"), F.min("curated_id").alias("first_curated_id"))
    )
    duplicate_id = when(col("curated_id") > col("first"), col("curated_id"))
    duplicate_findings = (
        join_lookup(
            actual, key_counts.filter("copies > 1"), _ORIGIN_KEY, "inner", salt=None
        )
        .groupBy(*_ORIGIN_KEY)
        .agg(lit("duplicate"), count("*") - 1, F.min(duplicate_id))
    )
    missing = expected.filter("is_due").join(key_counts, _ORIGIN_KEY, "left_anti")
    missing_findings = missing.selectExpr(*_ORIGIN_KEY, "'missing'", "0", "NULL")
    return record_findings.union(duplicate_findings).union(missing_findings)


def exposed_records(records: DataFrame, raw: DataFrame, forms: DataFrame) -> DataFrame:
    """Return records with a ``leak``, an ``unclassified`` field or a plaintext email address.

    Adds those ``findings`` and the number of ``exposed_fields``, leaving existing columns
    unchanged. Duplicate records are evaluated individually.
    """
    forms = forms.withColumn("is_due", col("is_phi_form"))
    raw_with_rules = evaluate_once(
        _with_rules(raw, forms, STANDARD), ruled=ruled_fields()
    )
    source_rows = raw_with_rules.select(
        *_ORIGIN_KEY, _sensitive_answers().alias("secrets")
    )
    actual = _with_exposure_columns(_with_rules(records, forms, STANDARD)).select(
        *records.columns, *_EXPOSURE_COLUMNS
    )
    joined = join_lookup(
        actual,
        source_rows,
        _ORIGIN_KEY,
        "left",
        salt=None,
        key_sample=records[_ORIGIN_KEY],
    )
    leak_count = count_where(
        col("answers"), lambda digest: array_contains("secrets", digest)
    )
    audited = evaluate_once(
        joined,
        findings=_matched_condition_names(_exposure_conditions()),
        exposed_fields=leak_count + col("unclassified"),
    )
    exposed = audited.filter(array_size("findings") > 0)
    return exposed.select(*records.columns, "findings", "exposed_fields")


def _exposure_conditions() -> dict[str, Column]:
    return {
        "leak": arrays_overlap("answers", "secrets"),
        "unclassified": col("unclassified") > 0,
        "clear_address": col("has_address"),
    }


def _matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def _with_rules(rows: DataFrame, forms: DataFrame, policy: Policy) -> DataFrame:
    rows_with_rules = with_form_rules(
        rows,
        forms,
        policy,
        attributes=["contains_phi", "sensitivity"],
        form_columns=["is_due"],
        keep_unregistered=True,
    )
    return rows_with_rules.withColumns(
        {"row_id": col("row_id").cast("string"), "is_due": is_flag_set(col("is_due"))}
    )


def _digest(*values: Column) -> Column:
    return unhex(sha2(to_json(array(*values)), 256))


def _content_digest() -> Column:
    return _digest(col("fields.field_name"), col("fields.value"))


def _answer(field: Column, rule: Column | None = None) -> Column:
    """Hash a field's value with the question id of ``rule``, by default the field's own rule."""
    return _digest(
        (field["rule"] if rule is None else rule)["question_id"], field["value"]
    )


def _sensitive_answers() -> Column:
    """Return the ``_answer`` digests under which a sensitive value in ``ruled`` could leak.

    If the raw row has question ids, this also covers the question that the field's name currently
    resolves to, where a name-based job would store the value. That digest is excluded if the
    response gave the same answer to both questions.
    """

    def has_sensitive_value(field: Column) -> Column:
        return is_flag_set(is_sensitive(field["rule"]) & (field["value"] != ""))

    def get_misattributed_digests(field: Column) -> Column:
        names = (field["name"], field["rule"]["field_name"])
        own_id = field["rule"]["question_id"]
        rules = array(
            *(rule_for_stored_field(col("book"), n, lit(None)) for n in names)
        )
        has_ids = isnotnull("question_ids")
        other_rules = F.filter(
            rules, lambda rule: has_ids & (rule["question_id"] != own_id)
        )
        return transform(other_rules, lambda rule: _answer(field, rule))

    def exclude_submitted(digests: Column) -> Column:
        submitted = transform("ruled", lambda field: _answer(field))
        return when(
            array_size(digests) > 0, array_except(digests, submitted)
        ).otherwise(digests)

    return bind(
        F.filter("ruled", has_sensitive_value),
        lambda sensitive: concat(
            transform(sensitive, lambda field: _answer(field)),
            bind(
                flatten(transform(sensitive, get_misattributed_digests)),
                exclude_submitted,
            ),
        ),
    )


def _with_exposure_columns(records: DataFrame) -> DataFrame:
    """Add ``_EXPOSURE_COLUMNS``, the only record columns that the exposure checks need."""

    def with_rule(field: Column) -> Column:
        rule = rule_for_stored_field(
            col("book"), field["field_name"], field["question_id"]
        )
        return record(value=field["value"], rule=rule)

    classified = F.filter(
        transform("fields", with_rule), lambda f: isnotnull(f["rule"])
    )
    hashed = evaluate_once(
        records, answers=transform(classified, lambda field: _answer(field))
    )
    return hashed.withColumns(
        {
            "unclassified": array_size("fields") - array_size("answers"),
            "has_address": col("respondent_email").contains("@"),
        }
    )


def _build_expected_records(
    raw: DataFrame, policy: Policy, salt: str | None
) -> DataFrame:
    parsed = evaluate_once(raw, ruled=ruled_fields())
    return with_deidentified_fields(parsed, col("ruled"), policy, salt).select(
        *_ORIGIN_KEY,
        "is_due",
        _content_digest().alias("due_content"),
        _sensitive_answers().alias("secrets")
    )
