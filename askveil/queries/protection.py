"""Queries that de-identify the raw layer and rebuild the curated layer from it."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull, lit

from askveil.functions.encryption import KeyRing
from askveil.functions.policies import BLANKING, FAIL_CLOSED, GRANULAR, GUIDED
from askveil.jobs import curation
from askveil.jobs.protection import Protection
from askveil.jobs.registry import edit_rules
from askveil.operators import stored
from askveil.operators.columns import hash_columns
from askveil.operators.layers import explode_fields
from askveil.operators.registry import get_current_forms, resolve_methods, table_name
from askveil.operators.registry_changes import get_edited_form_ids
from askveil.queries.common import (
    BATCH,
    STANDARD_PROTECTION,
    numeric_row_id,
    output_lake,
    load_raw_and_forms,
)
from askveil.sources.tables import Tables


def resolve_deid_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rule's de-identification method, defaulting by sensitivity when none is set."""
    return resolve_methods(get_current_forms(Tables(spark, data_dir).form_registry))


def apply_deid_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored answer with its hashed, redacted, generalized or unchanged value."""
    responses = stored.with_form_rules(
        *load_raw_and_forms(spark, data_dir), keep_unregistered=True
    )
    return stored.explode_stored_answers(responses).selectExpr(
        "row_id",
        "pos",
        "field_name",
        "method",
        "value AS original_value",
        "protected_value",
    )


def hash_identifier_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("response_id", "respondent_email"),
) -> DataFrame:
    """Hash the raw layer's identifier columns so they can be shared, joined and counted."""
    raw = Tables(spark, data_dir).raw_responses
    return hash_columns(raw.select("row_id", "form_id", *columns), columns)


def generalize_by_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize dates, ages and postal codes to the granularity specified by their rules."""

    def is_granularity_rule(rule: Column) -> Column:
        return (rule["deid_method"] == "generalize") & isnotnull(rule["granularity"])

    raw, forms = load_raw_and_forms(spark, data_dir)
    attributes = ["deid_method", "granularity"]
    answers = stored.filter_answers_by_rule(
        raw, forms, is_granularity_rule, attributes, GRANULAR
    )
    return answers.selectExpr(
        "row_id",
        "pos",
        "field_name",
        "rule.granularity",
        "protected_value AS generalized_value",
    )


def mask_or_remove_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify classified answers, including masking, custom redaction text and removal."""
    answers = stored.classified_answers(*load_raw_and_forms(spark, data_dir), BLANKING)
    return answers.selectExpr(
        "row_id", "pos", "field_name", "protected_value AS field_value"
    )


def protect_by_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strictest policy, which also fills in missing methods, to classified answers.

    ``protected_value`` is null for encrypted answers because their ciphertext is stored separately.
    """
    answers = stored.classified_answers(*load_raw_and_forms(spark, data_dir), GUIDED)
    value_expr = "if(method = 'encrypt', NULL, protected_value) AS protected_value"
    return answers.selectExpr("row_id", "pos", "field_name", "method", value_expr)


def encrypt_fields(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key_id: str = "k1",
    key: bytes | None = None,
) -> DataFrame:
    """Encrypt and store the marked answers, then try decrypting with the correct and a wrong key.

    Without a ``key``, this is a dry run that uses a random key and then discards it.
    """
    if key is None and output is not None:
        raise ValueError("output that is kept needs a key that is kept")
    tables = Tables(spark, data_dir)
    store = output_lake(spark, output).encrypted
    keys = KeyRing(spark, {key_id: key or secrets.token_bytes(32)})
    wrong_keys = KeyRing(spark, {key_id: secrets.token_bytes(32)})
    answers = curation.fields_to_encrypt(tables.raw_responses, tables.form_registry)
    curation.encrypt_answers(store, answers.withColumn("key_id", lit(key_id)), keys)
    ciphertext = col("ciphertext")
    return store.read().select(
        numeric_row_id(),
        "pos",
        "field_name",
        "key_id",
        ciphertext,
        keys.decrypt(ciphertext).alias("decrypted_value"),
        wrong_keys.try_decrypt(ciphertext).alias("wrong_key_value"),
    )


def rebuild_curated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the curated layer with the current rules and read it back, one row per field."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    curation.rebuild_curated(
        lake, tables.raw_responses, tables.form_registry, STANDARD_PROTECTION
    )
    return explode_fields(lake.curated.read()).select(
        numeric_row_id(),
        "pos",
        table_name("curated"),
        "form_id",
        "response_id",
        "respondent_email",
        "submitted_at",
        "field_name",
        "field_value",
    )


def curate_fail_closed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Curate all registered forms so that no sensitive value or address remains in plaintext."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    protection = Protection(FAIL_CLOSED, curate_all=True)
    curation.rebuild_curated(
        lake, tables.raw_responses, tables.form_registry, protection
    )
    fields = lake.curated.read().select("*", inline("fields"))
    return fields.select(
        numeric_row_id(),
        "pos",
        "form_id",
        "respondent_email",
        "field_name",
        col("value").alias("field_value"),
    )


def recurate_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the curated layer, apply rule edits, reprocess edited forms and report the changes."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    raw = tables.raw_responses
    registry = tables.form_registry
    curation.rebuild_curated(lake, raw, registry, STANDARD_PROTECTION)
    rules = edit_rules(lake, registry, tables.admin_requests, BATCH)
    return curation.recurate_forms(
        lake, raw, lake.registry.read(), get_edited_form_ids(rules)
    )
