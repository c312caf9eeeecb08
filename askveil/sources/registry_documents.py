"""Read and write registry documents as JSON files: user uploads and full snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from askveil.operators.registry_files import ENTRIES_PER_DOCUMENT, export_documents
from askveil.plans.ordered import with_row_number
from askveil.sources.tables import read_whole_files

_DOCUMENT_SCHEMA = """
    forms array<struct<
        form_id: string, form_name: string, target_table: string, status: string,
        fields: array<struct<
            question_id: string, field_name: string, contains_phi: boolean, deid_method: string,
            field_type: string
        >>
    >>,
    first_entry bigint
"""


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file or folder as a ``registry_files`` table, numbered in upload order."""
    files = with_row_number(
        read_whole_files(spark, path), ["modified_at", "path"], "file_id"
    )
    return files.selectExpr("file_id", "modified_at AS uploaded_at", "text AS document")


def write_documents(
    registry: DataFrame, path: str, entries_each: int = ENTRIES_PER_DOCUMENT
) -> None:
    """Write all entries in order as JSON documents, partitioned by first entry number."""
    writer = export_documents(registry, entries_each).write.partitionBy("first_entry")
    writer.json(path, ignoreNullFields=False)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as one row per entry, with a 1-based ``entry_pos``."""
    return (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .json(path, mode="FAILFAST")
        .select("first_entry", posexplode("forms").alias("index", "entry"))
        .selectExpr("first_entry + index AS entry_pos", "entry.*")
    )
