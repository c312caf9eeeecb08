"""Privacy audits of the curated layer and subject linkage by hashed identifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from askveil.functions.encryption import KeyRing
from askveil.jobs import sharing
from askveil.jobs.curation import draw_audit_sample
from askveil.jobs.maintenance import to_encrypted_store_schema
from askveil.operators import access, linkage, privacy
from askveil.operators.stored import curate, to_curated_records
from askveil.queries.common import (
    BATCH,
    STANDARD_PROTECTION,
    numeric_row_id,
    output_lake,
    load_raw_and_forms,
    sample_keys,
)
from askveil.sources.tables import Tables

LOW_RATINGS = {"overall_rating": ["1", "2", "3"]}


def audit_phi_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensitive values and addresses left unchanged in the curated layer, per form."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    return privacy.audit_policy_leaks(raw, forms.filter("is_phi_form"))


def audit_shared_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find leaked, stale, missing, duplicate and orphaned records in the stored curated layer."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    records = to_curated_records(tables.curated_responses)
    findings = sharing.audit_shared_layer(
        lake,
        records,
        tables.raw_responses,
        tables.form_registry,
        BATCH,
        STANDARD_PROTECTION,
    )
    raw_row_id = numeric_row_id().alias("raw_row_id")
    return findings.select(
        "form_id", raw_row_id, "finding", "records", "first_curated_id"
    )


def reidentify_for_follow_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    principal_id: str = "grp-platform-admins",
    condition: Mapping[str, Sequence[str]] = LOW_RATINGS,
    keys: KeyRing | None = None,
) -> DataFrame:
    """Decrypt the answers of responses that need follow-up for an admin, and log the access.

    ``keys`` defaults to the sample tables' keys for 2019 to 2026.
    """
    tables = Tables(spark, data_dir)
    answers = sharing.reidentify(
        output_lake(spark, output),
        to_encrypted_store_schema(tables.encrypted_answers),
        to_curated_records(tables.curated_responses),
        access.get_current_grants(access.parse_role_snapshots(tables.role_snapshots)),
        principal_id,
        condition,
        keys or sample_keys(spark, (f"k{year}" for year in range(2019, 2027))),
    )
    raw_row_id = numeric_row_id().alias("raw_row_id")
    return answers.select(
        "answer_id", "form_id", raw_row_id, "field_name", "outcome", "clear_value"
    )


def scan_curated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated fields that still contain addresses, phone numbers or record numbers."""
    return privacy.find_residual_identifiers(
        curate(*load_raw_and_forms(spark, data_dir))
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each form's curated records that could be re-identified by their quasi-identifiers."""
    return privacy.assess_reidentification_risk(*load_raw_and_forms(spark, data_dir))


def sample_review_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample and store 20 curated records per form for the manual de-identification audit."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    raw = tables.raw_responses
    registry = tables.form_registry
    sample = draw_audit_sample(
        lake, raw, registry, BATCH, protection=STANDARD_PROTECTION
    )
    return sample.select("form_id", "sample_no", "form_rows", numeric_row_id())


def link_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which forms each hashed identifier appears in, how often and when."""
    return linkage.build_subject_histories(
        linkage.extract_row_identifiers(*load_raw_and_forms(spark, data_dir))
    )


def link_subject_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group responses into connected components linked by shared hashed identifiers."""
    raw, forms = load_raw_and_forms(spark, data_dir)
    return linkage.group_linked_subjects(
        linkage.extract_row_identifiers(
            raw, forms, linkage.LINK_FIELDS, linkage.MIN_IDENTIFIER_LENGTH
        )
    )
