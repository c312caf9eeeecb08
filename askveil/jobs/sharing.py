"""Jobs on the stored curated layer: reporting, auditing and re-identification for follow-up."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from askveil.functions.encryption import KeyRing
from askveil.jobs.protection import INHERITED_PROTECTION, Protection
from askveil.operators import reporting
from askveil.operators.registry import get_current_forms
from askveil.operators.shared_audit import audit_findings
from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize, run_concurrently, scratch_scope
from askveil.sources.folders import Location
from askveil.sources.lake import Lake
from askveil.sources.spreadsheets import write_csv

_ACCESS_LOG_SCHEMA = """
    asked_at timestamp, principal_id string, condition string, decision string, answer_id bigint,
    form_id string, row_id string, pos int, field_name string
"""


@scratch_scope()
def publish_reports(records: DataFrame, folder: Location) -> None:
    """Atomically publish analyst reports to a new folder, using only curated records.

    The folder contains the Parquet tables ``response_counts``, ``answer_shares``,
    ``field_figures`` and ``ratings``, plus a CSV export of individual answers, without addresses,
    in ``responses``.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    staging_dir = folder.parent().draft()
    # Both summaries reuse the same answer counts, so the fields are exploded only once.
    answer_counts = materialize(reporting.monthly_answer_counts(records))
    response_counts = materialize(reporting.response_totals(records))
    field_stats = materialize(reporting.field_figures(answer_counts, response_counts))
    tables = {
        "response_counts": response_counts,
        "answer_shares": reporting.answer_shares_from_counts(answer_counts),
        "field_figures": field_stats,
        "ratings": field_stats.filter("ratings > 0").drop(
            "distinct_answers", "top_answer", "top_count"
        ),
    }
    writes = [
        partial(df.write.parquet, (staging_dir / name).path)
        for name, df in tables.items()
    ]
    export = partial(
        write_csv, reporting.export_rows(records), (staging_dir / "responses").path
    )
    run_concurrently(folder.spark, [*writes, export])
    staging_dir.publish_as(folder)


def audit_shared_layer(
    lake: Lake,
    records: DataFrame,
    raw: DataFrame,
    registry: DataFrame,
    batch: str,
    protection: Protection = INHERITED_PROTECTION,
) -> DataFrame:
    """Store and return the ``audit_findings`` for curated records, without modifying them."""
    settings = protection.settled_for(lake)
    report = lake.report("shared_layer_findings")
    forms = get_current_forms(registry)
    with scratch_scope():
        findings = audit_findings(
            records, raw, forms, settings.policy, settings.curate_all, settings.salt
        )
        report.append(findings, batch)
    return report.read_batch(batch)


def audit_lake(
    lake: Lake, batch: str, protection: Protection = INHERITED_PROTECTION
) -> DataFrame:
    """Run ``audit_shared_layer`` on the lake's layers, read between ingestion batches."""
    with lake.at_rest():
        layers = [layer.while_still(layer.read) for layer in (lake.curated, lake.raw)]
    return audit_shared_layer(
        lake, *layers, lake.published_registry(), batch, protection
    )


def reidentify(
    lake: Lake,
    encrypted_df: DataFrame,
    records: DataFrame,
    grants: DataFrame,
    principal_id: str,
    condition: Mapping[str, Sequence[str]],
    keys: KeyRing,
) -> DataFrame:
    """Decrypt the answers of responses that need follow-up, for admins only.

    Non-admins get no rows. Each request and each answer it covers is logged to the
    ``reidentifications`` report before anything is decrypted. Plaintext is never persisted.

    Args:
        lake: The lake that stores the access log.
        encrypted_df: Rows of the encrypted store.
        records: Curated records.
        grants: The result of ``get_current_grants``.
        principal_id: The requesting principal, which the caller must have authenticated.
        condition: Answers to match, by field. A response needs follow-up if it has one of the
            listed answers for every field.
        keys: The only keys that may be used for decryption.

    Returns:
        The matching rows, with an ``outcome`` of ``opened``, ``no_key`` or ``damaged``, and with
        the ``clear_value``, if any, in place of the ciphertext.
    """
    is_admin = (
        not grants.filter(col("principal_id") == principal_id)
        .filter("is_admin")
        .isEmpty()
    )
    matching_records = records.filter(reporting.matches_answers(condition) & is_admin)
    response_ids = materialize(matching_records.select("form_id", "row_id").distinct())
    answers = materialize(
        join_lookup(
            encrypted_df, response_ids, response_ids.columns, "left_semi", salt=None
        )
    )

    decision = lit("granted" if is_admin else "refused").alias("decision")
    answer_log = answers.drop("ciphertext").withColumn(
        "decision", lit("answer_released")
    )
    access_log = (
        lake.spark.range(1)
        .select(decision)
        .unionByName(answer_log, allowMissingColumns=True)
    )
    request_columns = {
        "asked_at": lit(datetime.now(UTC)),
        "principal_id": lit(principal_id),
        "condition": lit(json.dumps(condition)),
    }
    lake.report("reidentifications", _ACCESS_LOG_SCHEMA).append(
        access_log.withColumns(request_columns)
    )

    ciphertext = col("ciphertext")
    outcome = (
        when(~keys.has_key_for(ciphertext), "no_key")
        .when(isnull("clear_value"), "damaged")
        .otherwise("opened")
    )
    decrypted_df = answers.withColumn("clear_value", keys.try_decrypt(ciphertext))
    return decrypted_df.withColumn("outcome", outcome).drop("ciphertext")
