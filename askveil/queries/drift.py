"""Queries that detect schema drift from the form registry and classify new questions."""

from pyspark.sql import DataFrame, SparkSession

from askveil.jobs import monitoring
from askveil.operators import classification, drift, quality
from askveil.operators.registry import get_current_forms
from askveil.queries.common import BATCH, output_lake, load_raw_and_forms
from askveil.sources.lake import Lake
from askveil.sources.tables import Tables


def _run_drift_check(tables: Tables, output: str | None) -> Lake:
    lake = output_lake(tables.spark, output)
    monitoring.check_schemas(lake, tables.form_snapshots, tables.form_registry, BATCH)
    return lake


def flatten_form_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions in each form snapshot, with the form title and fetch status."""
    return drift.explode_questions(
        drift.parse_form_snapshots(Tables(spark, data_dir).form_snapshots)
    )


def monitor_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the drift check and count each snapshot's added, removed and renamed questions."""
    lake = _run_drift_check(Tables(spark, data_dir), output)
    return lake.report("drift_reports").read().drop("changes")


def drift_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the drift check and return a human-readable alert for each snapshot with drift."""
    return (
        _run_drift_check(Tables(spark, data_dir), output).report("drift_alerts").read()
    )


def diff_form_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions added, removed or renamed in live forms relative to the registry."""
    tables = Tables(spark, data_dir)
    snapshots = drift.parse_form_snapshots(tables.form_snapshots)
    forms = get_current_forms(tables.form_registry)
    return drift.explode_changes(drift.detect_drift(snapshots, forms)).select(
        "snapshot_id",
        "question_id",
        "form_id",
        "change_type",
        "field_name",
        "old_value",
        "new_value",
        "wording_known",
    )


def open_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return form changes awaiting admin review and when they appeared, alerting once for each."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    monitoring.track_open_drift(lake, tables.form_snapshots, tables.form_registry)
    change_cols = ("form_id", "question_id", "change_type", "field_name", "new_value")
    return lake.report("open_drift").read().select(*change_cols, "open_since", "checks")


def question_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each form's edit history by diffing consecutive snapshots."""
    return drift.diff_consecutive_snapshots(
        drift.parse_form_snapshots(Tables(spark, data_dir).form_snapshots)
    ).select(
        "snapshot_id",
        "question_id",
        "form_id",
        "previous_snapshot_id",
        "change_type",
        "old_title",
        "new_title",
        "old_type",
        "new_type",
    )


def type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored answers that do not match the declared type, per integer or date field."""
    return quality.count_type_mismatches(*load_raw_and_forms(spark, data_dir))


def unclassified_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined answers for each stored field that has no rule yet."""
    return quality.count_quarantined_fields(*load_raw_and_forms(spark, data_dir))


def prescreen_phi_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new questions whose titles contain a PHI keyword, to prioritize them for review."""
    tables = Tables(spark, data_dir)
    snapshots = drift.parse_form_snapshots(tables.form_snapshots)
    forms = get_current_forms(tables.form_registry)
    matches = classification.match_keywords(
        drift.find_unclassified_questions(snapshots, forms)
    )
    return matches.select("form_id", "question_id", "label", "title", "sensitivity")


def learn_phi_from_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each classified question's PHI probability, with its form held out of training."""
    registry = Tables(spark, data_dir).form_registry
    return monitoring.evaluate_phi_model(output_lake(spark, output), registry, BATCH)


def classify_new_questions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a sensitivity for each new question using a model trained on classified ones."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    return monitoring.suggest_classifications(
        lake, tables.form_snapshots, tables.form_registry, BATCH
    )
