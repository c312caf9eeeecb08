"""Build the rows of each intake output from validated submissions."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    transform,
    when,
)

from askveil.functions.arrays import count_where, record
from askveil.functions.encryption import KeyRing, secret_column
from askveil.functions.policies import REDACTED, Policy
from askveil.functions.text import format_template, null_to_empty, stable_uuid
from askveil.functions.times import iso_text
from askveil.operators.admission import (
    ACCEPTED,
    HTTP_GONE,
    QUARANTINE_WARNING,
    REJECTED,
    with_retention_date,
)
from askveil.operators.columns import column_or_null
from askveil.operators.registry import rule_for_question
from askveil.operators.submissions import extract_form_id, needs_surrogate
from askveil.plans.staging import evaluate_once

TEXT_COLUMNS = (
    "response_id",
    "form_id",
    "submitted_at",
    "respondent_email",
    "ingested_at",
    "fields_json",
)

# Columns required to revalidate a response.
ARRIVAL_COLUMNS = ("origin", "delivery_id", "received_at", "source_time", "payload")

_OUTCOME_COLUMNS = (
    "origin",
    "delivery_id",
    "received_at",
    "form_id",
    "response_id",
    "outcome",
    "status_code",
    "message",
    "errors",
    "raw_table",
    "curated_table",
)


def build_intake_rows(validated: DataFrame) -> DataFrame:
    """Project validated submissions to the columns that the outputs need.

    Accepted submissions have ``fields``, which pair each answer with its rule. Rejected
    submissions keep their ``payload`` instead.
    """
    is_accepted = expr(ACCEPTED)
    rule_lookup = col("form.book")

    def attach_rule(answer: Column, index: Column) -> Column:
        question_id = answer["question_id"]
        rule = rule_for_question(rule_lookup, question_id)
        return record(
            pos=index + 1, name=question_id, value=answer["answer"], rule=rule
        )

    return with_retention_date(validated).select(
        *_OUTCOME_COLUMNS,
        "form.form_name",
        "form.target_table",
        "submitted_at",
        "source_time",
        "dated_at",
        "respondent_email",
        when(is_accepted, transform("answers", attach_rule)).alias("fields"),
        when(~is_accepted, col("payload")).alias("payload"),
    )


def with_deidentified_fields(
    rows: DataFrame, fields: Column, policy: Policy, salt: str | None = None
) -> DataFrame:
    """De-identify ``fields`` by their rules, dropping those with no rule or a ``remove`` rule."""

    def deidentify_field(field: Column) -> Column:
        rule = field["rule"]
        value = policy.protect(
            field["value"], rule, col("_hash_salt") if salt else None
        )
        lineage = {name: rule[name] for name in ("method", "question_id")}
        return record(
            pos=field["pos"], field_name=rule["field_name"], value=value, **lineage
        )

    if salt:
        rows = evaluate_once(
            rows, _hash_salt=secret_column(rows.sparkSession, pa.scalar(salt))
        )
    retained_fields = F.filter(
        fields, lambda field: field["rule"]["method"] != "remove"
    )
    deidentified = evaluate_once(
        rows, _shared=transform(retained_fields, deidentify_field)
    )
    return deidentified.drop("fields", "_hash_salt").withColumnRenamed(
        "_shared", "fields"
    )


def deidentified_respondent(policy: Policy) -> Column:
    """Return the curated ``respondent_email`` column, redacted if the policy requires it."""
    email = lit(REDACTED) if policy.hides_respondent else col("respondent_email")
    return email.alias("respondent_email")


def _build_layer_rows(
    accepted: DataFrame, ingested_at: datetime, respondent: Column, **answers: Column
) -> DataFrame:
    source_id = col("response_id")
    response_id = when(
        needs_surrogate(source_id), stable_uuid(col("origin"))
    ).otherwise(source_id)
    return accepted.select(
        col("origin").alias("row_id"),
        "delivery_id",
        "target_table",
        response_id.alias("response_id"),
        "form_id",
        "submitted_at",
        respondent,
        lit(ingested_at).alias("ingested_at"),
        "dated_at",
        *(column.alias(name) for name, column in answers.items()),
    )


def raw_rows(intake: DataFrame, ingested_at: datetime) -> DataFrame:
    """Return accepted responses unchanged, with ``question_ids`` for matching later rules.

    An answer without a rule uses its question id as the field name.
    """

    def to_named_field(field: Column) -> Column:
        name = ifnull(field["rule"]["field_name"], field["name"])
        return record(field_name=name, value=field["value"])

    answers = {
        "fields": transform("fields", to_named_field),
        "question_ids": col("fields.name"),
    }
    return serialize_records(
        _build_layer_rows(
            intake.filter(ACCEPTED), ingested_at, col("respondent_email"), **answers
        )
    )


def _filter_for_curation(intake: DataFrame, curate_all: bool) -> DataFrame:
    return intake.filter(ACCEPTED if curate_all else "curated_table IS NOT NULL")


def curated_rows(
    intake: DataFrame,
    ingested_at: datetime,
    policy: Policy,
    curate_all: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """De-identify accepted responses to PHI forms, or to all forms if ``curate_all`` is set."""
    eligible = _filter_for_curation(intake, curate_all)
    deidentified = with_deidentified_fields(eligible, col("fields"), policy, salt)
    return _build_layer_rows(
        deidentified, ingested_at, deidentified_respondent(policy), fields=col("fields")
    )


def get_answers_to_encrypt(
    intake: DataFrame, ingested_at: datetime, curate_all: bool
) -> DataFrame:
    """Return one row per answer that is withheld from the curated records for encryption."""
    fields_to_encrypt = F.filter(
        "fields", lambda field: field["rule"]["method"] == "encrypt"
    )
    return (
        _filter_for_curation(intake, curate_all)
        .select(
            "origin", "form_id", "submitted_at", "dated_at", inline(fields_to_encrypt)
        )
        .select(
            col("origin").alias("row_id"),
            "form_id",
            null_to_empty(iso_text(col("submitted_at"))).alias("submitted_at"),
            iso_text(lit(ingested_at)).alias("ingested_at"),
            "dated_at",
            "pos",
            "rule.field_name",
            "value",
        )
    )


def encrypted_rows(answers: DataFrame, key_ring: KeyRing) -> DataFrame:
    """Replace each answer's ``value`` with a ``ciphertext`` encrypted under its ``key_id``."""
    ciphertext = key_ring.encrypt(col("value"), col("key_id")).alias("ciphertext")
    response_columns = ("row_id", "form_id", "submitted_at", "ingested_at")
    dated_at = column_or_null(answers, "dated_at", "timestamp")
    return answers.select(
        *response_columns, dated_at, "pos", "field_name", "key_id", ciphertext
    )


def build_warning_rows(intake: DataFrame) -> DataFrame:
    """Build a warning for each accepted answer whose question has no rule, omitting the value."""
    quarantined_fields = F.filter("fields", lambda field: isnull(field["rule"]))
    response_columns = ("origin", "delivery_id", "received_at", "form_id")
    return (
        intake.filter(ACCEPTED)
        .select(*response_columns, inline(quarantined_fields))
        .selectExpr(*response_columns, "pos", "name AS question_id")
        .withColumn("warning", format_template(QUARANTINE_WARNING))
    )


def rejected_rows(intake: DataFrame) -> DataFrame:
    """Return rejected submissions with their payloads, for later replay or erasure."""
    claimed_form_id = extract_form_id(col("payload")).alias("claimed_form_id")
    return intake.filter(f"{REJECTED} AND status_code <> {HTTP_GONE}").select(
        *ARRIVAL_COLUMNS, "form_id", "status_code", claimed_form_id
    )


def build_outcome_rows(intake: DataFrame, decided_at: datetime) -> DataFrame:
    """Build one outcome row per submission, excluding answers and email addresses."""
    fields = col("fields")
    classified_count = count_where(fields, lambda field: isnotnull(field["rule"]))
    return intake.select(
        *_OUTCOME_COLUMNS,
        "form_name",
        lit(decided_at).alias("decided_at"),
        array_size(fields).alias("answer_count"),
        when(isnotnull("curated_table"), classified_count).alias("curated_fields"),
    )


def serialize_records(records: DataFrame) -> DataFrame:
    """Format timestamps as ISO strings and serialize ``fields`` to ``fields_json``."""
    pairs = expr(
        "transform(fields, f -> struct(f.field_name AS field_name, f.value AS value))"
    )
    return records.withColumns(
        {
            "submitted_at": null_to_empty(iso_text(col("submitted_at"))),
            "ingested_at": null_to_empty(iso_text(col("ingested_at"))),
            "fields_json": to_json(pairs),
        }
    ).drop("fields")


def explode_fields(records: DataFrame) -> DataFrame:
    """Return one row per field, adding a 1-based ``pos``, ``field_name`` and ``field_value``.

    A record without fields keeps one row, with ``pos`` 0.
    """
    other_columns = [name for name in records.columns if name != "fields"]
    return records.select(
        *other_columns, posexplode_outer("fields").alias("index", "field")
    ).selectExpr(
        *other_columns,
        "coalesce(index + 1, 0) AS pos",
        "field.field_name",
        "field.value AS field_value",
    )
