"""Queries that read, update, import and export the form registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, posexplode_outer

from askveil.functions.arrays import count_where
from askveil.functions.rules import is_phi, is_flag_set
from askveil.jobs import registry as jobs
from askveil.operators import admin_requests, registry, registry_files
from askveil.operators.admission import validate_deliveries
from askveil.queries.common import AS_OF, BATCH, output_folder, output_lake
from askveil.sources.registry_documents import read_documents, write_documents
from askveil.sources.tables import Tables


def list_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered registry entries with the status of each entry's upstream workflow."""
    tables = Tables(spark, data_dir)
    return registry.list_entries(tables.form_registry, tables.deployed_flows)


def review_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the forms pending PHI review, with their blockers and rejected responses."""
    tables = Tables(spark, data_dir)
    forms = registry.get_current_forms(tables.form_registry)
    return registry.get_pending_reviews(
        forms, validate_deliveries(tables.deliveries, forms), as_of.date()
    )


def audit_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that conflict or would leak sensitive answers, before any answer is stored."""
    return registry.lint_rules(
        registry.get_current_forms(Tables(spark, data_dir).form_registry)
    )


def parse_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each register request into a form ID, description and PHI flag, or an error."""
    parsed = admin_requests.registrations(Tables(spark, data_dir).admin_requests)
    return parsed.select("request_id", "form_id", "description", "has_phi", "error")


def register_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add requested forms that are not yet registered and return each request's outcome."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    return jobs.register_forms(lake, tables.form_registry, tables.admin_requests, BATCH)


def activate_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Activate requested forms whose PHI fields all have a method and return request outcomes."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    return jobs.activate_forms(lake, tables.form_registry, tables.admin_requests, BATCH)


def remove_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unregister each requested form and report the workflows to delete and the remaining data."""
    tables = Tables(spark, data_dir)
    return jobs.remove_forms(
        output_lake(spark, output),
        tables.form_registry,
        tables.admin_requests,
        tables.deployed_flows,
        tables.raw_responses,
        BATCH,
    )


def purge_registry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    confirmed: bool = False,
) -> DataFrame:
    """Empty the registry and report the manual cleanup needed for each target table.

    Without ``output``, this is a dry run in a temporary folder. Otherwise it must be ``confirmed``.
    """
    tables = Tables(spark, data_dir)
    return jobs.purge_registry(
        output_lake(spark, output),
        tables.form_registry,
        tables.deployed_flows,
        tables.raw_responses,
        BATCH,
        confirmed=confirmed or output is None,
    )


def update_field_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edit requests and return all resulting rules, including deprecated ones."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    return jobs.edit_rules(
        lake, tables.form_registry, tables.admin_requests, BATCH
    ).select(
        "form_id",
        "question_id",
        "rule.field_name",
        is_phi(col("rule")).alias("contains_phi"),
        "rule.deid_method",
        "rule.field_type",
        is_flag_set(col("rule.deprecated")).alias("deprecated"),
        "rule.deprecated_date",
        "edits_applied",
    )


def apply_admin_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply register, edit, activate and remove requests in order, and list the resulting forms."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    lake.registry.replace(tables.form_registry, "adopted")
    jobs.apply_new_requests(lake, tables.admin_requests)
    registrations = (
        lake.request_outcomes.read()
        .filter("creates_form")
        .groupBy("form_id")
        .agg(F.max("request_id").alias("registered_by"))
    )
    forms = registry.get_current_forms(lake.registry.read())
    return forms.join(registrations, "form_id", "left").select(
        "form_id",
        "form_name",
        "target_table",
        "status",
        array_size("rules").alias("rule_count"),
        count_where(col("rules"), is_phi).alias("phi_rules"),
        "registered_by",
    )


def validate_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema violations in the manually edited registry documents."""
    return registry_files.find_schema_errors(Tables(spark, data_dir).registry_files)


def import_registry_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the usable registry documents, apply defaults and list their entries."""
    files = Tables(spark, data_dir).registry_files
    return jobs.import_files(output_lake(spark, output), files, BATCH).select(
        "file_id",
        "form_id",
        "form_name",
        "target_table",
        "status",
        array_size("field_rules").alias("field_count"),
        count_where(col("field_rules"), is_phi).alias("phi_fields"),
    )


def merge_registry_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the registry documents into the registry and report the source of each form."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    actions = jobs.merge_files(lake, tables.form_registry, tables.registry_files, BATCH)
    return actions.join(lake.registry.read(), "form_id").select(
        *actions.columns,
        "form_name",
        "target_table",
        registry.entry_status().alias("status"),
        array_size(registry.valid_field_rules()).alias("field_count"),
    )


def export_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the registry as JSON documents and read them back, one row per field."""
    path = (output_folder(spark, output) / "registry").path
    write_documents(Tables(spark, data_dir).form_registry, path)
    entries = read_documents(spark, path)
    return entries.select(
        "*", posexplode_outer("fields").alias("index", "field")
    ).selectExpr(
        "entry_pos",
        "coalesce(index + 1, 0) AS pos",
        "form_id",
        "form_name",
        "target_table",
        "status",
        "field.*",
    )
