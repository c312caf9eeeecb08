"""Store a tokenized corpus as bit-packed files, sorted by ascending ``doc_id``.

The corpus directory contains the token files under ``data`` and a Parquet table ``manifest`` that
lists each file with the global offset of its first token. Every task attempt writes to unique file
names, and Spark commits the manifest rows of only one attempt, so an executor failure cannot
duplicate or truncate a document. Files that are not in the manifest are never read.
"""

import uuid
import zlib
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askveil.llm.bit_packing import PackedFile, PackedWriter, min_bit_width
from askveil.llm.ragged import get_list_buffers
from askveil.llm.tasks import BATCH_BYTES, rebatch_by_size, sanitize_text
from askveil.llm.tokenizer import LibraryEncoder
from askveil.llm.vocabulary import read_definition
from askveil.plans.ordered import sum_of, with_preceding_aggregates
from askveil.plans.staging import staged
from askveil.plans.tasks import Batches, map_batches, open_file_system
from askveil.sources.folders import Location

FILE_TOKENS = 1 << 26

_WRITE_RESULT_SCHEMA = (
    "task int, place int, file string, n_documents bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = "file string, start bigint, n_documents bigint, n_tokens bigint"


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write the token ids.

    Texts are shuffled once. A null or empty text produces only ``end_id``. Null ``doc_id`` values
    sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text. Empty input
    produces an empty manifest.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns. Other columns are ignored.
        corpus_dir: Output directory on shared storage. Must not already contain a corpus.
        end_id: End-of-document token id.
        tokenizer_path: Path to a tokenizer file in the ``tokenizers`` library format.
        file_tokens: Token count at which to roll over to a new file. Documents never span files.
    """
    root = Location(docs.sparkSession, corpus_dir)
    if (root / "manifest").exists():
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    (root / "data").make_folder()
    encoder = LibraryEncoder(read_definition(tokenizer_path))
    bit_width = min_bit_width(max(encoder.id_count, end_id + 1))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    root_uri = root.qualified()

    def write_files(batches: Batches) -> Batches:
        file_system, path = open_file_system(root_uri)
        partition_id = TaskContext.get().partitionId()
        sized_batches = rebatch_by_size(batches, "text", 2 * BATCH_BYTES)
        for file_index, first_batch in enumerate(sized_batches):
            file_name = (
                f"data/{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.tok"
            )
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                writer = PackedWriter(stream, bit_width)
                for batch in chain([first_batch], sized_batches):
                    ids, offsets = broadcast_encoder.value.encode_terminated(
                        batch["text"], end_id
                    )
                    writer.add(batch["doc_id"], ids, offsets)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "task": np.int32([partition_id]),
                    "place": np.int32([file_index]),
                    "file": [file_name],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with staged(map_batches(sorted_texts, write_files, _WRITE_RESULT_SCHEMA)) as files:
        files_with_offsets = with_preceding_aggregates(
            files.withColumn("corpus", lit(0)),
            ["corpus"],
            ["task", "place"],
            start=sum_of(col("n_tokens")),
        )
        staging_dir = root.draft()
        manifest = files_with_offsets.fillna({"start": 0}).select(
            "file", "start", "n_documents", "n_tokens"
        )
        manifest.write.parquet(staging_dir.path)
    staging_dir.publish_as(root / "manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per ``file``, with its ``start`` token offset and document and token counts."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (Location(spark, corpus_dir) / "manifest").path
    )


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset ``start``."""
    return _scan_token_files(
        spark,
        corpus_dir,
        lambda batch: batch,
        "doc_id bigint, start bigint, ids array<int>",
    )


def read_checksums(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the rows of ``read_tokens`` with ``n_tokens`` and ``ids_crc32`` in place of ``ids``.

    The checksum is computed over the token ids as 32-bit integers.
    """

    def compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_list_buffers(batch["ids"])
        ids = ids.astype("<u4")
        checksums = pa.array(
            (zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)), pa.int64()
        )
        with_counts = batch.drop_columns("ids").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
        return with_counts.append_column("ids_crc32", checksums)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return _scan_token_files(spark, corpus_dir, compute_checksums, schema)


def _scan_token_files(
    spark: SparkSession,
    corpus_dir: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    root_uri = Location(spark, corpus_dir).qualified()

    def read_files(batches: Batches) -> Batches:
        file_system, path = open_file_system(root_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                for batch in PackedFile(file).scan():
                    start = pc.add(batch["start"], entry["start"])
                    yield transform(batch.set_column(1, "start", start))

    manifest = read_manifest(spark, corpus_dir)
    return map_batches(
        manifest.repartition(max(1, manifest.count())), read_files, schema
    )
