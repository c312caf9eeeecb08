"""Queries that validate landed payloads and ingest them as responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
)

from askveil.functions.text import stable_uuid
from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import import_legacy_tables
from askveil.operators import admission, layers, notices, stored, submissions
from askveil.operators.admin_requests import registration_alerts, registrations
from askveil.operators.registry import get_current_forms, table_name
from askveil.operators.registry_changes import activate, register
from askveil.plans.ordered import latest_per_key
from askveil.queries.common import BATCH, STANDARD_PROTECTION, output_lake
from askveil.sources.lake import Lake
from askveil.sources.tables import Tables


def _parse_deliveries(tables: Tables) -> DataFrame:
    return submissions.parse_submissions(
        submissions.deduplicate_deliveries(tables.deliveries)
    )


def _evaluate_deliveries(tables: Tables) -> DataFrame:
    return admission.validate_deliveries(
        tables.deliveries, get_current_forms(tables.form_registry)
    )


def _run_intake(tables: Tables, output: str | None) -> Lake:
    lake = output_lake(tables.spark, output)
    Intake(lake, tables.form_registry, STANDARD_PROTECTION).process_deliveries(
        tables.deliveries, BATCH
    )
    return lake


def _with_raw_row_counts(outcomes: DataFrame, lake: Lake) -> DataFrame:
    """Add the raw layer's row count for each ``origin``."""
    by_origin = lake.raw.read().groupBy(col("row_id").alias("origin"))
    counts = by_origin.agg(count("*").alias("raw_rows"))
    return outcomes.join(counts, "origin", "left").fillna(0, ["raw_rows"])


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as valid, invalid or malformed JSON, and count its errors."""
    return _parse_deliveries(Tables(spark, data_dir)).select(
        "delivery_id", "verdict", array_size("errors").alias("error_count")
    )


def submission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors by payload location, with counts and first occurrence."""
    return submissions.error_summary(_parse_deliveries(Tables(spark, data_dir)))


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the form, response id, respondent and time from valid deliveries of any format."""
    valid = _parse_deliveries(Tables(spark, data_dir)).filter(
        col("verdict") == submissions.VALID
    )
    return valid.select(
        "delivery_id",
        "form_id",
        "is_passthrough",
        "response_id",
        submissions.needs_surrogate(col("response_id")).alias("needs_surrogate"),
        "respondent_email",
        "submitted_at",
    )


def extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid delivery's answers as plain text, in their original order."""
    answers = submissions.explode_answers(
        _parse_deliveries(Tables(spark, data_dir)), "delivery_id", "form_id"
    )
    return answers.select("delivery_id", "pos", "form_id", "question_id", "answer")


def quarantine_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning per accepted answer excluded from the curated layer by a missing rule."""
    return admission.get_quarantine_warnings(
        _evaluate_deliveries(Tables(spark, data_dir))
    )


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an admin alert for each rejected response and each failed registration."""
    tables = Tables(spark, data_dir)
    outcomes = _evaluate_deliveries(tables).withColumn(
        "form_name", col("form.form_name")
    )
    return admission.response_alerts(outcomes).unionByName(
        registration_alerts(registrations(tables.admin_requests)),
        allowMissingColumns=True,
    )


def process_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw, de-identified and rejected records, and return each delivery's outcome."""
    outcomes = _run_intake(Tables(spark, data_dir), output).outcomes.read()
    return outcomes.select(
        "delivery_id",
        "form_id",
        "outcome",
        "status_code",
        "message",
        "raw_table",
        "curated_table",
    )


def ingest_raw_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all deliveries and read the raw layer back, one row per answer."""
    raw = _run_intake(Tables(spark, data_dir), output).raw.read()
    response_id = col("response_id")
    return layers.explode_fields(stored.parse_raw_rows(raw)).select(
        "delivery_id",
        "pos",
        table_name("raw"),
        "form_id",
        when(response_id != stable_uuid(col("row_id")), response_id).alias("given_id"),
        response_id,
        "submitted_at",
        "respondent_email",
        "field_name",
        "field_value",
    )


def ingest_curated_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all deliveries and read the curated layer back, one row per de-identified answer."""
    curated = _run_intake(Tables(spark, data_dir), output).curated.read()
    return layers.explode_fields(curated).select(
        "delivery_id",
        "pos",
        table_name("curated"),
        "form_id",
        "submitted_at",
        "respondent_email",
        "field_name",
        "field_value",
    )


def append_raw_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append deliveries to the existing raw layer, retry the batch, and count rows per table."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    import_legacy_tables(lake, tables.raw_responses)
    intake = Intake(lake, tables.form_registry, STANDARD_PROTECTION)
    intake.process_deliveries(tables.deliveries, BATCH)
    intake.process_deliveries(tables.deliveries, BATCH)
    by_table = lake.raw.read().groupBy(table_name("raw"))
    return by_table.agg(
        count_if(isnull("delivery_id")).alias("old_rows"),
        count("delivery_id").alias("new_rows"),
        count("*").alias("total_rows"),
        count_distinct("form_id").alias("forms"),
    )


def process_webhook_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fetch and store each response referenced by a webhook notice, and return its outcome."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    intake = Intake(lake, tables.form_registry, STANDARD_PROTECTION)
    intake.process_notices(tables.webhook_notices, tables.source_responses, BATCH)
    outcomes = lake.outcomes.read().select(
        "origin", "status_code", "raw_table", "answer_count"
    )
    status = col("status_code")
    outcome = (
        when(status == 200, "stored")
        .when(status != 200, "failed")
        .otherwise("not_found")
    )
    notice_entries = notices.explode_notices(tables.webhook_notices)
    return notice_entries.join(outcomes, "origin", "left").select(
        "notice_id",
        "pos",
        "form_id",
        "response_id",
        outcome.alias("outcome"),
        status,
        "raw_table",
        "answer_count",
    )


def replay_rejected(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process deliveries, register and activate the requested forms, then replay the rejects.

    The replay runs twice, and raw row counts are returned to show that it is idempotent.
    """
    tables = Tables(spark, data_dir)
    lake = _run_intake(tables, output)
    requests = tables.admin_requests
    activated = activate(tables.form_registry, requests).registry
    lake.registry.replace(register(activated, requests).registry, "repaired")
    for batch in ("replay-1", "replay-2"):
        Intake(lake).replay_rejected(batch)
    rejected = lake.rejected.read().selectExpr(
        "origin", "delivery_id", "form_id", "status_code AS first_code"
    )
    latest_outcomes = latest_per_key(
        lake.outcomes.read(), ["origin"], ["decided_at"]
    ).selectExpr("origin", "status_code AS replay_code")
    return _with_raw_row_counts(rejected.join(latest_outcomes, "origin"), lake).drop(
        "origin"
    )


def replay_service_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivery using the registry as of its arrival time."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    intake = Intake(lake, tables.form_registry, STANDARD_PROTECTION)
    intake.replay_history(tables.deliveries, tables.admin_requests, BATCH)
    return lake.outcomes.read().select(
        "delivery_id", "form_id", "status_code", "raw_table", "curated_fields"
    )


def backfill_from_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the raw layer with missing responses from the form service.

    The backfill runs twice, and raw row counts are returned to show that it is idempotent.
    """
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    import_legacy_tables(lake, tables.raw_responses)
    for batch in ("backfill-1", "backfill-2"):
        Intake(lake, tables.form_registry, STANDARD_PROTECTION).backfill(
            tables.source_responses, batch
        )
    outcomes = lake.outcomes.read().filter(
        col("origin").startswith(notices.SOURCE_PREFIX)
    )
    return _with_raw_row_counts(outcomes, lake).select(
        *notices.parse_source_origin(col("origin")),
        "status_code",
        "raw_rows",
        col("raw_table").alias("table_name"),
        col("answer_count").alias("field_count"),
    )
