"""Readers that load the input tables with their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askveil.sources.schemas import INPUT_TABLES

FILE_PREFIX = "landed:"


def read_table(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one of the input tables, such as ``deliveries``, from Parquet, JSON lines or ORC."""
    return spark.read.schema(INPUT_TABLES[table]).format(file_format).load(path)


def stream_table(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table from the files that land in ``path`` or its subdirectories."""
    reader = spark.readStream.schema(INPUT_TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(file_format).load(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at or under ``path`` as one row of ``path``, ``modified_at`` and ``text``."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "value AS text",
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one payload per JSON file, identified by its path because it has no delivery id."""
    return read_whole_files(spark, path).selectExpr(
        f"concat('{FILE_PREFIX}', path) AS origin",
        "bigint(NULL) AS delivery_id",
        "modified_at AS received_at",
        "text AS payload",
    )


def _table(name: str) -> Callable[["Tables"], DataFrame]:
    return lambda tables: read_table(
        tables.spark, name, f"{tables.folder}/{name}.parquet"
    )


@dataclass(frozen=True)
class Tables:
    """Accessors for the input tables, stored in one directory as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    form_registry = property(_table("form_registry"))
    deliveries = property(_table("deliveries"))
    raw_responses = property(_table("raw_responses"))
    source_responses = property(_table("source_responses"))
    webhook_notices = property(_table("webhook_notices"))
    admin_requests = property(_table("admin_requests"))
    registry_files = property(_table("registry_files"))
    deployed_flows = property(_table("deployed_flows"))
    form_snapshots = property(_table("form_snapshots"))
    role_snapshots = property(_table("role_snapshots"))
    app_requests = property(_table("app_requests"))
    app_logs = property(_table("app_logs"))
    curated_responses = property(_table("curated_responses"))
    encrypted_answers = property(_table("encrypted_answers"))
    rejected_deliveries = property(_table("rejected_deliveries"))
