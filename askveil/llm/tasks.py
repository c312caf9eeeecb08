"""Helpers for running NumPy code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, ifnull, lit, make_valid_utf8

from askveil.llm.ragged import lengths_to_offsets
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, open_file_system, ship_package

BATCH_BYTES = 2 << 20

# Per-row overhead added to the value size, so that batches of tiny rows are also bounded.
_ROW_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to the valid UTF-8 that tasks expect, replacing null with an empty string."""
    return make_valid_utf8(ifnull(col(column).cast("string"), lit("")))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Rebatch rows, in order, to about ``batch_bytes`` of a text or list column per batch.

    A batch ends with the row that reaches the limit, so even an oversized row is never split.
    """
    buffered, remaining_bytes = [], batch_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_value_bytes(batch[column]) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffered.append(batch[start:end])
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], batch_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _value_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return (
            values.value_lengths().fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Yield one batch per group of rows sorted by numeric keys. Each group must fit in memory."""
    for _, slices in groupby(_slice_by_key(batches, keys), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in slices])


def _slice_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key] for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tolist(), batch[start:end]


def map_values(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a column in size-bounded batches. Other columns stay in the JVM."""
    ship_package(spark)

    def apply_in_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"value": array}) for array in arrays)
        for batch in rebatch_by_size(batches, "value", batch_bytes):
            yield func(batch["value"])

    # Mark the UDF nondeterministic so Spark does not duplicate it in each filter or projection.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()(values)


@dataclass(frozen=True)
class SharedBlocks:
    """A dataset that every task streams block by block, so it need not fit in memory.

    Rows are written once to the shared checkpoint directory, with no broadcast or shuffle to tasks.
    """

    files: tuple[str, ...]
    block_rows: int

    @classmethod
    def of(cls, rows: DataFrame, block_rows: int) -> "SharedBlocks":
        """Eagerly materialize ``rows`` and return a handle to the files."""
        materialized_df = materialize(rows.hint("rebalance"))
        return cls(tuple(map(unquote, materialized_df.inputFiles())), block_rows)

    def __iter__(self) -> Batches:
        for file_system, path in map(open_file_system, self.files):
            with file_system.open_input_file(path) as stream:
                yield from pq.ParquetFile(stream).iter_batches(
                    self.block_rows, use_threads=False
                )
