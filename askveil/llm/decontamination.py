"""Detect and remove benchmark passages in training text.

A window is any ten consecutive words of a benchmark item, or the whole of a shorter item. Each task
splits its documents into shards, builds an FM-index over a shard's words, searches it for all
windows and merges the matches into removal spans. The documents are never shuffled. The benchmark
is tokenized once and written to the shared checkpoint directory in blocks that tasks read one at a
time, so it can also be of any size. A larger benchmark uses larger shards to reduce the number of
times it is scanned.

Each document produces one row, including duplicates, and matches never cross document boundaries.
A null text has no words, so such an item has no windows. Items that share an id count as one, and
an item with a null id still matches but is not listed. Other columns pass through, unless an output
column of the same name overwrites them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct

from askveil.llm.fm_index import FMIndex
from askveil.llm.ragged import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    positions_to_rows,
    get_string_buffers,
)
from askveil.llm.tasks import BATCH_BYTES, map_values, sanitize_text
from askveil.llm.words import Words, tokenize_words
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches, open_file_system

WINDOW_WORDS = 10
MAX_SHARD_BYTES = 12 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SEPARATOR, _FIRST_WORD = 1, 2
_BLOCK_SCHEMA = {
    "spellings": "binary",
    "words": "int",
    "sizes": "bigint",
    "item_ids": "string",
}
_FINDINGS_SCHEMA = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: int, end: int>>",
}


class _Windows(NamedTuple):
    """The windows of one benchmark block, as word ranges."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class _Overlap(NamedTuple):
    """A shard's merged hits as word ranges, plus the matching (row, item) pairs for each block."""

    words: Words
    firsts: np.ndarray
    ends: np.ndarray
    items: list[tuple[np.ndarray, pa.DictionaryArray]]


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and a benchmark.

    Args:
        docs: Rows with a ``text`` column.
        benchmark: Rows with ``item_id`` and ``text`` columns.
        window: Number of words per window.
        shard_bytes: Bytes of text per index. Building one takes about 30 times as much memory.
            Defaults to half the benchmark size, clamped to 2-12 MB. Does not affect the results.
        block_bytes: Bytes of benchmark text that a task loads at a time.

    Returns:
        The input rows with ``n_words``; ``n_hit``, the number of words in any match; the sorted
        matching ``item_ids``, as strings; and the merged ``spans`` in code points, end-exclusive.
    """
    read_blocks, default_shard_bytes = _distribute_benchmark_windows(
        benchmark, window, block_bytes
    )
    findings = map_values(
        docs.sparkSession,
        sanitize_text(),
        lambda texts: _build_findings(texts, _search_shard(texts, read_blocks())),
        ", ".join(f"{name} {dtype}" for name, dtype in _FINDINGS_SCHEMA.items()),
        shard_bytes or default_shard_bytes,
    )
    annotated = docs.withColumn("spans", findings)
    return annotated.withColumns(
        {name: col("spans")[name] for name in _FINDINGS_SCHEMA}
    )


def remove_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Replace each ``find_overlap`` span with a newline until no ``text`` contains a window.

    Documents that lose all their words are dropped. Uncontaminated and null texts are unchanged.
    """
    read_blocks, default_shard_bytes = _distribute_benchmark_windows(
        benchmark, window, block_bytes
    )

    def decontaminate(texts: pa.Array) -> pa.Array:
        """Return each cleaned text: null if it had no overlap, and empty if no words remain."""
        results: list[str | None] = [None] * len(texts)
        rows = range(len(texts))
        # The words around a removed span may form a new match, so search modified texts again.
        while rows:
            overlap = _search_shard(texts, read_blocks(), with_items=False)
            for i in np.flatnonzero(np.diff(overlap.words.offsets) == 0):
                results[rows[i]] = results[rows[i]] and ""
            modified = {rows[i]: text for i, text in _remove_spans(texts, overlap)}
            for row, text in modified.items():
                results[row] = text
            rows, texts = list(modified), pa.array(modified.values(), pa.string())
        return pa.array(results, pa.string())

    shard_bytes = shard_bytes or default_shard_bytes
    cleaned_text = map_values(
        docs.sparkSession, sanitize_text(), decontaminate, "string", shard_bytes
    )
    annotated = docs.withColumn(
        "text", struct(cleaned_text.alias("cut"), col("text").alias("whole"))
    )
    filtered = annotated.filter(~col("text.cut").eqNullSafe(""))
    return filtered.withColumn("text", coalesce("text.cut", "text.whole"))


def _distribute_benchmark_windows(
    benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[Callable[[], Iterator[_Windows]], int]:
    """Materialize the benchmark in blocks, and return a block reader and a default shard size."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(octet_length("text"))).first()
    partitioned = items.repartition(math.ceil((total_bytes or 1) / block_bytes))
    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _BLOCK_SCHEMA.items()
    )
    blocks = materialize(map_batches(partitioned, _tokenize_block, schema))
    files = [unquote(uri) for uri in blocks.inputFiles()]
    shard_bytes = min(max(BATCH_BYTES, (total_bytes or 0) // 2), MAX_SHARD_BYTES)
    return lambda: (_read_windows(file, window) for file in files), shard_bytes


def _tokenize_block(batches: Batches) -> Batches:
    """Tokenize a partition's items into a single row of dictionary-encoded words."""
    if non_empty := list(filter(len, batches)):
        items = pa.concat_batches(non_empty)
        words = tokenize_words(items["text"])
        encoded = words.spellings().dictionary_encode()
        sizes = np.diff(words.offsets)
        arrays = [
            encoded.dictionary.cast(pa.binary()),
            encoded.indices,
            sizes,
            items["item_id"],
        ]
        yield pa.record_batch(
            [list_array(array, [0, len(array)]) for array in arrays],
            list(_BLOCK_SCHEMA),
        )


@lru_cache(maxsize=1)
def _read_windows(file: str, window: int) -> _Windows:
    file_system, path = open_file_system(file)
    with file_system.open_input_file(path) as stream:
        block = pq.ParquetFile(stream).read(use_threads=False)
    dictionary, words, sizes, item_ids = (
        block[name].combine_chunks().flatten() for name in _BLOCK_SCHEMA
    )
    sizes = sizes.to_numpy()
    counts = np.maximum(sizes - window + 1, np.minimum(sizes, 1))
    window_to_item = np.repeat(np.arange(len(sizes)), counts)
    return _Windows(
        pa.DictionaryArray.from_arrays(words, dictionary),
        concat_ranges(lengths_to_offsets(sizes)[:-1], counts),
        np.minimum(sizes, window)[window_to_item],
        window_to_item,
        item_ids,
    )


def _search_shard(
    texts: pa.Array, blocks: Iterable[_Windows], with_items: bool = True
) -> _Overlap:
    """Index one shard and find all occurrences of the benchmark windows in it."""
    words = tokenize_words(texts)
    encoded = words.spellings().dictionary_encode()
    symbols = encoded.indices.to_numpy() + _FIRST_WORD
    index = FMIndex(np.insert(symbols, words.offsets[1:], _SEPARATOR))
    separated_offsets = words.offsets + np.arange(len(words.offsets))

    longest_hit = np.zeros(len(symbols), np.int64)
    items = []
    for block in blocks:
        shard_codes = pc.index_in(block.words.dictionary, encoded.dictionary).fill_null(
            -_FIRST_WORD
        )
        query_symbols = shard_codes.to_numpy()[block.words.indices] + _FIRST_WORD
        candidates = _find_candidate_windows(index, query_symbols, block)
        lows, counts = index.search(
            query_symbols, block.starts[candidates], block.lengths[candidates]
        )
        matched = candidates[counts > 0]
        lows = lows[counts > 0]
        counts = counts[counts > 0]

        # Deduplicate identical windows (e.g. from templated items) so each is located only once.
        _, phrases, window_to_phrase, _ = np.unique_all(
            lows << 32 | block.lengths[matched]
        )
        lows = lows[phrases]
        counts = counts[phrases]
        lengths = block.lengths[matched[phrases]]
        positions = index.locate(concat_ranges(lows, counts))
        rows = positions_to_rows(separated_offsets, positions)
        hit_to_phrase = np.repeat(np.arange(len(phrases)), counts)
        np.maximum.at(longest_hit, positions - rows, lengths[hit_to_phrase])
        if with_items:
            rows, hit_items = _match_documents_to_items(
                hit_to_phrase, rows, window_to_phrase, block.items[matched]
            )
            hit_items, indices = np.unique(hit_items, return_inverse=True)
            items.append(
                (
                    rows,
                    pa.DictionaryArray.from_arrays(
                        indices, block.item_ids.take(hit_items)
                    ),
                )
            )
    return _Overlap(words, *_merged(longest_hit, words.offsets), items)


def _find_candidate_windows(
    index: FMIndex, words: np.ndarray, block: _Windows
) -> np.ndarray:
    """Return the windows that may match, using far fewer searches than checking each one.

    Searches for half-window phrases at a stride that places one inside every full-length window.
    """
    max_length = int(block.lengths.max(initial=1))
    probe_length = (max_length + 1) // 2
    stride = max_length - probe_length + 1
    starts = np.arange(0, len(words) - probe_length + 1, stride)
    _, counts = index.search(words, starts, np.full(len(starts), probe_length))
    probe_hits = np.append(counts, 0).take(-(-block.starts // stride), mode="clip")
    return np.flatnonzero((probe_hits > 0) | (block.lengths < max_length))


def _match_documents_to_items(
    hit_to_phrase: np.ndarray,
    rows: np.ndarray,
    window_to_phrase: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document, item) pairs that share a phrase."""
    phrases, rows = _unpack_distinct_pairs(hit_to_phrase << 32 | rows)
    starts, ends = (
        np.searchsorted(phrases, window_to_phrase, side) for side in ("left", "right")
    )
    pairs = rows[concat_ranges(starts, ends - starts)] << 32 | np.repeat(
        items, ends - starts
    )
    return _unpack_distinct_pairs(pairs)


def _unpack_distinct_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the packed values, then split them into their high and low 32 bits."""
    packed = np.sort(packed)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _merged(
    longest_hit: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent hits within each text."""
    starts = np.flatnonzero(longest_hit)
    max_ends = np.maximum.accumulate(starts + longest_hit[starts])
    is_span_start = np.isin(starts, text_offsets) | (
        starts > np.append(-1, max_ends)[:-1]
    )
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def _build_spans(texts: pa.Array, overlap: _Overlap) -> pa.ListArray:
    """Return each text's merged hits as code point offsets from the start of the text."""
    data, text_offsets = get_string_buffers(texts)
    words = overlap.words
    rows = positions_to_rows(overlap.words.offsets, overlap.firsts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = (
        text_offsets[rows],
        words.starts[overlap.firsts],
        words.ends[overlap.ends - 1],
    )
    base, starts, ends = (
        np.int32(pos - np.searchsorted(continuation_offsets, pos))
        for pos in byte_offsets
    )
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return list_array(spans, np.searchsorted(overlap.firsts, words.offsets))


def _collect_item_ids(
    num_texts: int, items: list[tuple[np.ndarray, pa.DictionaryArray]]
) -> pa.ListArray:
    """Return the sorted, distinct item ids matched by each text."""
    all_ids = pa.chunked_array([ids.dictionary for _, ids in items], pa.string())
    all_ids = all_ids.unique().drop_null().sort()
    pairs = [np.empty(0, np.int64)]
    for rows, ids in items:
        indices = (
            pc.index_in(ids.dictionary, all_ids).fill_null(-1).to_numpy()[ids.indices]
        )
        pairs.append((rows << 32 | indices)[indices >= 0])
    rows, indices = _unpack_distinct_pairs(np.concatenate(pairs))
    return list_array(
        all_ids.take(indices), np.searchsorted(rows, np.arange(num_texts + 1))
    )


def _build_findings(texts: pa.Array, overlap: _Overlap) -> pa.StructArray:
    spans = _build_spans(texts, overlap)
    n_hit = np.diff(lengths_to_offsets(overlap.ends - overlap.firsts)[spans.offsets])
    columns = [
        np.diff(overlap.words.offsets),
        n_hit,
        _collect_item_ids(len(texts), overlap.items),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, list(_FINDINGS_SCHEMA))


def _remove_spans(texts: pa.Array, overlap: _Overlap) -> Iterator[tuple[int, str]]:
    spans = _build_spans(texts, overlap)
    for row in np.flatnonzero(spans.value_lengths()):
        text = texts[row].as_py()
        bounds = [
            0,
            *(offset for span in spans[row].as_py() for offset in span.values()),
            len(text),
        ]
        yield row, "\n".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
