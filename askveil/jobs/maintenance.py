"""Table maintenance: legacy imports, deduplication and compaction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from askveil.functions.encryption import extract_key_id
from askveil.functions.text import format_template, null_to_empty
from askveil.operators.quality import deduplicate_responses
from askveil.operators.registry import get_current_forms
from askveil.operators.retention import with_origin_timestamp
from askveil.operators.stored import to_curated_records, with_question_ids
from askveil.operators.submissions import extract_form_id
from askveil.plans.staging import run_concurrently, staged_if_large
from askveil.sources.batches import StoredTable, collect_folders
from askveil.sources.lake import Lake
from askveil.sources.partitions import retried

IMPORTED = "adopted"


def import_legacy_tables(
    lake: Lake,
    raw: DataFrame,
    curated: DataFrame | None = None,
    encrypted: DataFrame | None = None,
    rejected: DataFrame | None = None,
) -> None:
    """Import the tables of a legacy installation into a lake. Each is imported only once.

    Curated and encrypted rows inherit the timestamp of their source raw row, so they expire
    together. Data the lake has already erased is excluded. If the lake has a registry, each stored
    field name is resolved to its question id, so that later renames are safe.

    Args:
        lake: The destination lake.
        raw: A ``raw_responses`` table.
        curated: A ``curated_responses`` table.
        encrypted: An ``encrypted_answers`` table.
        rejected: A ``rejected_deliveries`` table.
    """
    tables, outlines = {"raw": raw}, {}
    if lake.registry.version():
        tables["raw"] = with_question_ids(raw, get_current_forms(lake.registry.read()))
        outlines["raw"] = lake.raw.outline(raw, "form_id")
    if curated is not None:
        unparsed = curated.withColumnRenamed("raw_row_id", "row_id")
        unparsed = unparsed.withColumn("row_id", col("row_id").cast("string"))
        tables["curated"] = with_origin_timestamp(
            to_curated_records(curated), raw, unparsed
        )
        sizes = lake.curated.outline(unparsed, "form_id", "row_id")
        outlines["curated"] = with_origin_timestamp(sizes, raw)
    if encrypted is not None:
        tables["encrypted"] = with_origin_timestamp(
            to_encrypted_store_schema(encrypted), raw
        )
    if rejected is not None:
        claimed_form_id = extract_form_id(col("payload"))
        new_columns = {
            "origin": format_template("rejection:{rejection_id}"),
            "claimed_form_id": claimed_form_id,
        }
        enriched = rejected.withColumns(new_columns).withColumn(
            "form_id", col("claimed_form_id")
        )
        tables["rejected"] = enriched.drop("rejection_id")

    def write_store(store: str) -> None:
        df = lake.without_erased(tables[store], store)
        outline = (
            lake.without_erased(outlines[store], store) if store in outlines else None
        )
        lake.stores[store].append(df, IMPORTED, outline=outline)

    run_concurrently(lake.spark, (partial(write_store, store) for store in tables))


def to_encrypted_store_schema(encrypted: DataFrame) -> DataFrame:
    """Convert an ``encrypted_answers`` table to the schema of the lake's encrypted store."""
    return encrypted.select(
        "answer_id",
        col("raw_row_id").cast("string").alias("row_id"),
        "form_id",
        "field_name",
        "encrypted_at",
        col("encrypted_at").alias("dated_at"),
        null_to_empty(extract_key_id(col("ciphertext"))).alias("key_id"),
        "ciphertext",
    )


def deduplicate(raw: DataFrame, target: StoredTable) -> None:
    """Overwrite ``target`` with the raw rows, deduplicated to one row per response."""
    with staged_if_large(deduplicate_responses(raw)) as deduplicated:
        target.replace(deduplicated)


@retried
def compact(table: StoredTable) -> None:
    """Merge a partition's folders whose periods end in the same month. Others are not rewritten."""
    group_key = regexp_replace("folder", r"\Aperiod=[0-9-]+_|batch=[^/]+", "").alias(
        "slot"
    )
    folders = (
        table.while_still(table.read_located).select("folder", group_key).distinct()
    )
    fragmented_groups = folders.groupBy("slot").count().filter("count > 1")
    if folders_to_compact := collect_folders(folders.join(fragmented_groups, "slot")):
        table.rewrite(folders_to_compact, lambda df: df, clustered=False)
