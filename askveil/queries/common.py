"""Shared helpers and defaults for the queries."""

import hashlib
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from askveil.functions.encryption import KeyRing
from askveil.functions.policies import GUIDED, STANDARD
from askveil.jobs.protection import Protection
from askveil.operators.registry import get_current_forms
from askveil.sources.folders import Location, Scratch
from askveil.sources.lake import Lake
from askveil.sources.tables import Tables

AS_OF = datetime(2026, 4, 1, tzinfo=UTC)
BATCH = "query"

# Unless documented otherwise, queries apply the de-identification rules exactly as written.
STANDARD_PROTECTION = Protection(STANDARD)


def output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the ``output`` folder, or a new scratch folder if it is None."""
    return Scratch(spark, "output") if output is None else Location(spark, output)


def output_lake(spark: SparkSession, output: str | None) -> Lake:
    """Return the lake rooted at ``output_folder``."""
    return Lake(spark, output_folder(spark, output).path)


def load_raw_and_forms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw layer and the registered forms, the inputs to most reports."""
    tables = Tables(spark, data_dir)
    return tables.raw_responses, get_current_forms(tables.form_registry)


def sample_keys(spark: SparkSession, key_ids: Iterable[str]) -> KeyRing:
    """Build the sample tables' key ring. Keys are derived from their ids, so they are insecure."""
    keys = {
        key_id: hashlib.sha256(f"test-key/{key_id}".encode()).digest()
        for key_id in key_ids
    }
    return KeyRing(spark, keys)


def dry_run_protection(
    spark: SparkSession, output: str | None, salt: str | None
) -> Protection:
    """Configure the guided policy with a sample key, for runs that do not persist their output."""
    if output is not None:
        raise ValueError("output that is kept needs a protection with real keys")
    return Protection(
        GUIDED, salt=salt, keys=sample_keys(spark, ["k2026"]), key_id="k2026"
    )


def numeric_row_id() -> Column:
    """Cast a stored ``row_id`` back to its numeric id in ``raw_responses``."""
    return col("row_id").try_cast("bigint").alias("row_id")
