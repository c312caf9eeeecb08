"""Count tokens per document in unindexed flat files.

A flat file contains only fixed-width token ids, with a separator id after each document. Files are
split into blocks that are scanned independently, so one large file parallelizes as well as many
small ones. A prefix scan then gives each block the number of preceding documents and the end offset
of the last one, which resolves documents that span blocks.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count_if,
    explode,
    expr,
    ifnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    substring_index,
    try_element_at,
    when,
    zip_with,
)

from askveil.llm.ragged import list_array
from askveil.plans.ordered import last_of, sum_of, with_preceding_aggregates
from askveil.plans.sizing import input_bytes
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches, open_file_system

BLOCK_TOKENS = 1 << 21
TASK_BYTES = 128 << 20

_SCAN_SCHEMA = "file string, first bigint, ends array<bigint>, is_cut_off boolean"


def read_document_lengths(
    spark: SparkSession,
    path: str,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    include_files: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document in the files at or under ``path``.

    Two consecutive separators delimit an empty document. Ids after a file's last separator form a
    document with ``terminated`` set to false. An empty file or directory produces no rows, and the
    bytes of an incomplete trailing id are ignored.

    Args:
        spark: The Spark session.
        path: A file, directory or glob accessible from every executor.
        separator_id: The end-of-document token id.
        id_type: The NumPy dtype of a token id.
        block_tokens: The number of token ids scanned per block.
        include_files: If given, only files listed in its ``name`` column are read.

    Returns:
        ``file``, the document's zero-based ``position`` in it, its ``start`` token offset,
        ``n_tokens`` (excluding the separator), and ``terminated``.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        col("path").alias("file"), "length"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes(files_df) // TASK_BYTES
    )
    if include_files is not None:
        files_df = files_df.join(
            include_files,
            substring_index(files_df.file, "/", -1) == include_files["name"],
            "semi",
        )
    blocks_df = _blocks(files_df, np.dtype(id_type).itemsize, block_tokens).repartition(
        num_partitions
    )
    scanned_df = map_batches(
        blocks_df,
        lambda batches: _find_document_ends(batches, separator_id, id_type),
        _SCAN_SCHEMA,
    )
    return _merge_block_scans(materialize(scanned_df))


def summarize_lengths(lengths_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``read_document_lengths`` by file.

    Reports document and token counts, the maximum length, and empty and truncated document counts.
    """
    return lengths_df.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        count_if(col("n_tokens") == 0).alias("n_empty"),
        count_if(~col("terminated")).alias("n_cut_off"),
    )


def _blocks(files_df: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    total_tokens = col("total")
    block_starts = sequence(lit(0).cast("bigint"), total_tokens - 1, lit(block_tokens))
    return (
        files_df.select("file", expr(f"length div {id_bytes:d}").alias("total"))
        .filter(total_tokens > 0)
        .withColumn("first", explode(block_starts))
        .withColumn("count", least(total_tokens - col("first"), lit(block_tokens)))
    )


def _find_document_ends(batches: Batches, separator_id: int, id_type: str) -> Batches:
    """Yield each block's document end offsets, in tokens from the start of the file."""
    id_bytes = np.dtype(id_type).itemsize
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = block["first"]
        count = block["count"]
        total_tokens = block["total"]
        file_system, path = open_file_system(block["file"])
        with file_system.open_input_file(path) as file:
            ids = np.frombuffer(
                file.read_at(count * id_bytes, start * id_bytes), id_type, count
            )
        ends = start + np.flatnonzero(ids == separator_id)
        is_truncated = bool(start + count == total_tokens and ids[-1] != separator_id)
        if is_truncated:
            ends = np.append(ends, total_tokens)
        yield pa.record_batch(
            {
                "file": [block["file"]],
                "first": [start],
                "ends": list_array(ends, np.array([0, len(ends)])),
                "is_cut_off": [is_truncated],
            }
        )


def _merge_block_scans(scanned_df: DataFrame) -> DataFrame:
    prefix_scan_df = with_preceding_aggregates(
        scanned_df,
        ["file"],
        ["first"],
        documents_before=sum_of(size("ends")),
        end_before=last_of(try_element_at("ends", lit(-1))),
    )
    prev_ends = F.slice(
        array_prepend("ends", ifnull("end_before", lit(-1))), 1, size("ends")
    )
    spans = zip_with(prev_ends, "ends", lambda prev_end, end: array(prev_end + 1, end))
    start, end = col("span")[0], col("span")[1]
    return (
        prefix_scan_df.withColumn(
            "cut_place", when(col("is_cut_off"), size("ends") - 1)
        )
        .select(
            "file",
            "documents_before",
            "cut_place",
            posexplode(spans).alias("place", "span"),
        )
        .select(
            "file",
            (ifnull("documents_before", lit(0)) + col("place")).alias("position"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~col("place").eqNullSafe(col("cut_place"))).alias("terminated"),
        )
    )
