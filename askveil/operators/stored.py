"""Read the raw layer: parse its stored fields, look up their rules in the current registry, and
de-identify their values. All reports and audits build on this module."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    ifnull,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import Expression, bind, record
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.times import instant
from askveil.operators.columns import column_or_null
from askveil.operators.layers import deidentified_respondent, with_deidentified_fields
from askveil.operators.registry import rule_for_stored_field, rulebook
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import repartition_small_input
from askveil.plans.staging import evaluate_once

_FIELD_PATTERN = (
    rf'\{{"field_name": ?{sj.STRING_PATTERN}, ?"value": ?{sj.STRING_PATTERN}\}}'
)
_FAST_PATH_PATTERN = rf"\A\[{_FIELD_PATTERN}(?:, ?{_FIELD_PATTERN})*+\]\z"
_FAST_PATH_SCHEMA = "fields array<struct<field_name: string, value: string>>"
_FORM_KEY = ("form_id",)


@cache
def stored_fields() -> Column:
    """Parse ``fields_json`` into ``(field_name, value)`` pairs, or an empty array if malformed.

    JSON in the writers' standard layout skips type tagging, which halves the parsing cost.
    """
    text = col("fields_json")

    def parse_field(item: Column) -> Column:
        name = sj.text(item["field_name"])
        value = sj.text(item["value"])
        return when(
            isnotnull(name) & isnotnull(value), record(field_name=name, value=value)
        )

    fallback = bind(
        transform(
            bind(
                sj.parse(text),
                lambda n: sj.parse_object_array(n, ["field_name", "value"]),
            ),
            parse_field,
        ),
        lambda pairs: when(forall(pairs, isnotnull), pairs),
    )
    wrapped = concat(lit('{"fields":'), text, lit("}"))
    fast_path = sj.parse_with_schema(
        wrapped, _FAST_PATH_SCHEMA, lambda row: row["fields"]
    )
    return coalesce(
        when(text.rlike(_FAST_PATH_PATTERN), fast_path).otherwise(fallback), array()
    )


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse the timestamps and stored ``fields`` of raw rows. Values are not de-identified."""
    timestamps = {name: instant(col(name)) for name in ("submitted_at", "ingested_at")}
    return (
        evaluate_once(raw, fields=stored_fields())
        .withColumns(timestamps)
        .drop("fields_json")
    )


def to_curated_records(curated: DataFrame) -> DataFrame:
    """Convert a ``curated_responses`` table to the lake's curated schema, preserving its values."""

    def with_position(field: Column, index: Column) -> Column:
        null_attributes = dict.fromkeys(
            ("method", "question_id"), lit(None).cast("string")
        )
        name, value = field["field_name"], field["value"]
        return record(pos=index + 1, field_name=name, value=value, **null_attributes)

    parsed = parse_raw_rows(
        repartition_small_input(curated, "curated_id")
    ).withColumnRenamed("raw_row_id", "row_id")
    return parsed.withColumns(
        {
            "row_id": col("row_id").cast("string"),
            "fields": transform("fields", with_position),
        }
    )


def with_form_rules(
    raw: DataFrame,
    forms: DataFrame,
    policy: Policy = STANDARD,
    *,
    attributes: Sequence[str] = (),
    form_columns: Sequence[str] = (),
    keep_unregistered: bool = False,
    on: Sequence[str] = _FORM_KEY,
) -> DataFrame:
    """Join each raw row to its form's rules, added as ``book``. Nothing is parsed before the join.

    Args:
        raw: Rows of the raw layer, with or without ``question_ids``.
        forms: The result of ``get_current_forms``, or a subset of its rows.
        policy: The policy used to interpret the rules.
        attributes: Rule attributes to keep besides ``field_name`` and de-identification settings.
        form_columns: Columns of ``forms`` to include in the output.
        keep_unregistered: Whether to keep rows with no matching form, with a null ``book``.
        on: The join keys, which must uniquely identify a row of ``forms``.
    """
    lookup = forms.select(
        *on, *form_columns, rulebook(policy, *attributes).alias("book")
    )
    how = "left" if keep_unregistered else "inner"
    rows = repartition_small_input(raw, "row_id")
    form_ids = raw.select("form_id")
    joined = join_lookup(rows, lookup, on, how, salt="row_id", key_sample=form_ids)
    return joined.withColumn(
        "question_ids", column_or_null(raw, "question_ids", "array<string>")
    )


def _lookup_rule(name: Column, index: Column) -> Column:
    return rule_for_stored_field(col("book"), name, get("question_ids", index))


@cache
def ruled_fields() -> Column:
    """Return each stored field's ``pos``, ``name``, ``value`` and ``rule``.

    Requires the columns added by ``with_form_rules``.
    """

    def with_rule(field: Column, index: Column) -> Column:
        name = field["field_name"]
        return record(
            pos=index + 1,
            name=name,
            value=field["value"],
            rule=_lookup_rule(name, index),
        )

    return transform(stored_fields(), with_rule)


def with_question_ids(
    raw: DataFrame, forms: DataFrame, on: Sequence[str] = _FORM_KEY
) -> DataFrame:
    """Backfill missing ``question_ids`` from the rules that were used to name the fields.

    A field without a rule was stored with its question id as its name.
    """
    ids = transform(
        ruled_fields(), lambda f: ifnull(f["rule"]["question_id"], f["name"])
    )
    raw_with_rules = with_form_rules(raw, forms, keep_unregistered=True, on=on)
    return raw_with_rules.withColumn("question_ids", ifnull("question_ids", ids)).drop(
        "book"
    )


def explode_stored_answers(
    raw_with_rules: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Explode the output of ``with_form_rules`` into one row per stored field.

    Returns:
        The raw row's columns plus ``pos``, ``field_name``, ``value``, ``protected_value``,
        ``method`` and ``rule``, which is null if the field is unclassified.
    """
    name = col("_field.field_name")
    value = col("_field.value")
    rule = col("rule")
    # Parse in a separate step so that the per-field expressions stay in whole-stage codegen.
    return (
        evaluate_once(raw_with_rules, _stored=stored_fields())
        .select("*", posexplode("_stored").alias("_index", "_field"))
        .withColumn("rule", _lookup_rule(name, col("_index")))
        .withColumns(
            {
                "pos": col("_index") + 1,
                "field_name": ifnull(rule["field_name"], name),
                "value": value,
                "protected_value": policy.protect(value, rule),
                "method": ifnull(rule["method"], lit("none")),
            }
        )
        .drop("fields_json", "question_ids", "book", "_stored", "_index", "_field")
    )


def classified_answers(
    raw: DataFrame, forms: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return the stored answers that may be shared: those with a rule that does not remove them."""
    answers = explode_stored_answers(with_form_rules(raw, forms, policy), policy)
    return answers.filter("rule.method <> 'remove'")


def filter_answers_by_rule(
    raw: DataFrame,
    forms: DataFrame,
    predicate: Expression,
    attributes: Sequence[str] = (),
    policy: Policy = STANDARD,
) -> DataFrame:
    """Return the stored answers whose rule matches ``predicate``, which may read ``attributes``.

    Responses to forms with no matching rule are never parsed.
    """
    raw_with_rules = with_form_rules(
        raw, forms.filter(exists("rules", predicate)), policy, attributes=attributes
    )
    return explode_stored_answers(raw_with_rules, policy).filter(predicate(col("rule")))


def protected_records(
    raw_with_rules: DataFrame,
    policy: Policy = STANDARD,
    fields: Column | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Convert the output of ``with_form_rules`` to de-identified records in the curated schema.

    Pass ``fields`` to process only a subset of ``ruled_fields()``.
    """
    return (
        with_deidentified_fields(
            raw_with_rules, ruled_fields() if fields is None else fields, policy, salt
        )
        .withColumns(
            {
                "submitted_at": instant(col("submitted_at")),
                "ingested_at": instant(col("ingested_at")),
                "respondent_email": deidentified_respondent(policy),
            }
        )
        .drop("fields_json", "question_ids", "book")
    )


def protected_responses(
    raw: DataFrame,
    forms: DataFrame,
    policy: Policy = STANDARD,
    *,
    field_names: Sequence[str] = (),
    form_columns: Sequence[str] = (),
    salt: str | None = None,
) -> DataFrame:
    """Return one de-identified record per raw row of the given forms.

    With ``field_names``, only those fields are de-identified and kept, and only responses to forms
    that have one of them are read. The ``form_columns`` of ``forms`` are included in the output.
    """
    fields = ruled_fields()
    if field_names:
        forms = forms.filter(
            exists("rules", lambda rule: rule["field_name"].isin(*field_names))
        )
        fields = F.filter(
            fields, lambda field: field["rule"]["field_name"].isin(*field_names)
        )
    raw_with_rules = with_form_rules(raw, forms, policy, form_columns=form_columns)
    return protected_records(raw_with_rules, policy, fields, salt)


def curate(
    raw: DataFrame,
    forms: DataFrame,
    policy: Policy = STANDARD,
    curate_all: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Build one curated record per response to a PHI form, or to any form if ``curate_all``."""
    eligible_forms = forms if curate_all else forms.filter("is_phi_form")
    return protected_responses(raw, eligible_forms, policy, salt=salt)
