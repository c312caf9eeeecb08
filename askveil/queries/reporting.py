"""Dashboard metrics, tables and exports, built only from de-identified values."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from askveil.jobs.dashboards import Dashboards
from askveil.jobs.sharing import publish_reports
from askveil.operators import linkage, reporting, wide
from askveil.operators.admission import validate_deliveries
from askveil.operators.layers import build_intake_rows
from askveil.operators.registry import get_current_forms
from askveil.operators.stored import (
    classified_answers,
    protected_responses,
    to_curated_records,
)
from askveil.plans.staging import staged
from askveil.queries.common import output_folder, load_raw_and_forms
from askveil.sources.spreadsheets import read_csv, write_csv
from askveil.sources.tables import Tables

RATING_FIELD = "overall_rating"

UNHAPPY_ANSWERS = {"would_return": ["No", "Maybe"], RATING_FIELD: ["1", "2", "3", "4"]}


def rating_by_age_band(
    spark: SparkSession, data_dir: str, rating_field: str = RATING_FIELD
) -> DataFrame:
    """Compute the mean rating per age band from deliveries, using only de-identified answers."""
    tables = Tables(spark, data_dir)
    validated = validate_deliveries(
        tables.deliveries, get_current_forms(tables.form_registry)
    )
    return reporting.ratings_by_age(build_intake_rows(validated), rating_field)


def rating_summary(
    spark: SparkSession,
    data_dir: str,
    rating_field: str = RATING_FIELD,
    split_field: str = "would_return",
) -> DataFrame:
    """Compute each form's mean rating, grouped by the answer to ``split_field``."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    records = protected_responses(raw, forms, field_names=[rating_field, split_field])
    return reporting.ratings_by_answer(records, rating_field, split_field)


def net_promoter_score(
    spark: SparkSession, data_dir: str, score_field: str = "recommend_score"
) -> DataFrame:
    """Compute promoter, passive and detractor counts and the NPS per department and quarter."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    records = protected_responses(
        raw, forms, field_names=[score_field], form_columns=["department"]
    )
    return reporting.promoter_scores(records, score_field)


def response_counts(
    spark: SparkSession, data_dir: str, subject_field: str = linkage.SUBJECT_FIELD
) -> DataFrame:
    """Count responses and distinct subjects (by hashed identifier) per form."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    return linkage.count_by_form(
        raw, linkage.extract_subject_hashes(raw, forms, [subject_field])
    )


def approx_subject_counts(
    spark: SparkSession, data_dir: str, subject_field: str = linkage.SUBJECT_FIELD
) -> DataFrame:
    """Estimate distinct subject counts per form, per target table and overall."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    return linkage.estimate_distinct_subjects(
        linkage.extract_subject_hashes(raw, forms, [subject_field])
    )


def response_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each form's responses per day, week and month."""
    return reporting.count_responses_by_period(Tables(spark, data_dir).raw_responses)


def answer_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each answer per question."""
    return reporting.answer_shares(
        classified_answers(*load_raw_and_forms(spark, data_dir))
    )


def option_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and rank of each option in multiple-choice and ranking questions."""
    return reporting.option_shares(
        classified_answers(*load_raw_and_forms(spark, data_dir))
    )


def filter_responses(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    answers: Mapping[str, Sequence[str]] = UNHAPPY_ANSWERS,
) -> DataFrame:
    """Filter responses by date range and answer values, selecting negative feedback by default."""
    records = protected_responses(
        *load_raw_and_forms(spark, data_dir), field_names=list(answers)
    )
    matching = reporting.matching_responses(records, start, end, answers)
    return matching.select("row_id", "form_id", "response_id", "submitted_at")


def responses_wide(
    spark: SparkSession,
    data_dir: str,
    form_id: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one form's responses in wide format, with a typed, de-identified column per field.

    ``form_id`` defaults to the form with the most responses. ``columns`` maps fields to data types
    when the schema must be independent of the form's rules.
    """
    raw, forms = load_raw_and_forms(spark, data_dir)
    if form_id is None:
        row_counts = raw.groupBy("form_id").count()
        form_id = row_counts.agg(max_by("form_id", struct("count", "form_id"))).first()[
            0
        ]
    return wide.build_form_table(raw, forms, form_id, columns=columns)


def publish_wide_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dashboard table for every target table, and profile the columns that were written."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    dashboards = Dashboards(output_folder(spark, output))
    dashboards.publish(protected_responses(raw, forms))
    return dashboards.profile()


def export_responses_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the de-identified answers as CSV files for spreadsheets, and read them back."""
    path = (output_folder(spark, output) / "answers").path
    answers = reporting.export_rows(
        protected_responses(*load_raw_and_forms(spark, data_dir))
    )
    write_csv(answers, path)
    return read_csv(spark, path, answers.schema)


def report_curated_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write analyst reports using only the stored curated layer and return per-field metrics."""
    folder = output_folder(spark, output) / "reports"
    with staged(
        to_curated_records(Tables(spark, data_dir).curated_responses)
    ) as records:
        publish_reports(records, folder)
    return spark.read.parquet((folder / "field_figures").path)
