"""Group the misspellings in a vocabulary under their frequent canonical spellings.

Two words are neighbours if their edit distance is 1: one code point inserted, deleted or replaced.
If their first difference falls in a window of positions, they match everywhere outside it. Spark
therefore groups words by the text outside each half of their length, and halves the window again
for oversized groups, such as words with a common stem. Tasks then search the groups block by block
with a ``PositionIndex``. Each neighbour pair is found in exactly one group, and tasks emit only a
count and the best neighbour per word.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    char_length,
    col,
    count,
    explode,
    expr,
    ifnull,
    isnotnull,
    isnull,
    left,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from askveil.functions.text import ascii_lower
from askveil.llm.position_index import PositionIndex
from askveil.llm.ragged import lengths_to_offsets, get_string_buffers
from askveil.llm.tasks import sanitize_text
from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches

LETTERS = r"A-Za-z\u00C0-\u00FF"
MIN_WORD_LENGTH = 7
MIN_WORD_COUNT = 2
DOMINANCE_RATIO = 10
MAX_GROUP_WORDS = 2_048
BLOCK_LETTERS = 8_192

# A group holds words of ``length`` or ``length + 1`` that match outside the window starting at ``low``.
_GROUP_KEYS = ["length", "outside", "low"]
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters in ``text``.

    Only A to Z are lowercased. A null text has no words, and duplicate rows are not removed.
    """
    words = regexp_extract_all("text", lit(f"[{LETTERS}]{{{max(1, min_length)},}}+"), 0)
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def count_words(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
) -> DataFrame:
    """Return each ``word`` that meets the minimum length and count, with its count ``n``."""
    counts_df = (
        occurrences.filter(char_length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts_df.filter(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    dominance: int = DOMINANCE_RATIO,
    most_group_words: int = MAX_GROUP_WORDS,
) -> DataFrame:
    """Map each word to its likely canonical spelling.

    Words may be of any length or alphabet. Counts of duplicate words are summed. Rows with a null
    word or without a positive count are dropped, other columns are ignored, and empty input
    produces empty output.

    Args:
        vocabulary: Rows of ``word`` and ``n``.
        dominance: The minimum ratio of a form's count to the count of its variant.
        most_group_words: The size above which a group is split. It does not affect the result.

    Returns:
        ``word``; ``form``, its most frequent neighbour (ties broken by code point order) if that
        meets the dominance ratio, else null; ``root``, the end of its chain of forms; ``n``;
        ``n_near``, its neighbour count; and ``form_n``.
    """
    if dominance < 2 or most_group_words < 1:
        raise ValueError(
            "dominance must be at least 2, and most_group_words at least 1"
        )
    words_df = materialize(
        vocabulary.filter(isnotnull("word") & (col("n") > 0))
        .groupBy(sanitize_text("word").alias("word"))
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    groups_df = _build_bounded_groups(words_df, most_group_words).repartition(
        *_GROUP_KEYS, "part"
    )
    neighbours_df = map_batches(
        groups_df.sortWithinPartitions(*_GROUP_KEYS, "part"),
        _search_groups,
        _NEIGHBOURS_SCHEMA,
    )
    rank_key = when(isnotnull("best"), struct(-col("best_n"), "best"))
    is_dominant = expr(f"best_n div {dominance:d} >= n")
    forms_df = materialize(
        words_df.unionByName(neighbours_df, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            zeroifnull(F.sum("n_near")).alias("n_near"),
            min_by("best", rank_key).alias("best"),
            F.max("best_n").alias("best_n"),
        )
        .select(
            "word",
            when(is_dominant, col("best")).alias("form"),
            "n",
            "n_near",
            when(is_dominant, col("best_n")).alias("form_n"),
        )
    )
    return _with_roots(forms_df, dominance).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _explode_half_windows(entries_df: DataFrame) -> DataFrame:
    """Emit one row per half of each entry's window, with a hash of the text outside that half."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)
    halves_df = entries_df.withColumn(
        "half", explode(array(array(low, middle), array(middle, high)))
    )
    outside_hash = xxhash64(left("word", low), right("word", col("length") - high))
    return (
        halves_df.selectExpr("word", "n", "length", "half[0] AS low", "half[1] AS high")
        .filter(low < high)
        .withColumn("outside", outside_hash)
    )


def _build_bounded_groups(words_df: DataFrame, max_words: int) -> DataFrame:
    """Assign words to bounded groups, with a salt (``part``) and a query flag (``asks``)."""
    word_length = char_length("word")
    pending_df = (
        words_df.withColumn("length", explode(array(word_length, word_length - 1)))
        .withColumn("low", lit(0))
        .withColumn("high", col("length") + 1)
    )
    completed_df = None
    while True:
        entries_df = _explode_half_windows(pending_df)
        num_parts = ceil(count("*") / max_words).cast("int").alias("parts")
        oversized_df = materialize(
            entries_df.groupBy(*_GROUP_KEYS).agg(num_parts).filter("parts > 1")
        )
        if oversized_df.isEmpty():
            break
        sized_df = materialize(
            join_lookup(entries_df, oversized_df, _GROUP_KEYS, "left", salt="word")
        )
        should_split = isnotnull("parts") & (col("high") - col("low") > 1)
        pending_df = sized_df.filter(should_split)
        leaf_groups_df = sized_df.filter(~should_split)
        completed_df = (
            leaf_groups_df
            if completed_df is None
            else completed_df.union(leaf_groups_df)
        )
    entries_df = entries_df.withColumn("parts", lit(1))
    entries_df = (
        entries_df
        if completed_df is None
        else entries_df.unionByName(completed_df.fillna({"parts": 1}))
    )

    # With a single-position window, a group has at most one word of its length per letter of the
    # alphabet. Replicate those to every part for indexing, and query each word in only one part.
    query_part = pmod(xxhash64("word"), "parts").cast("int")
    all_parts = sequence(lit(0), col("parts") - 1)
    part = explode(
        when(word_length == col("length"), all_parts).otherwise(array(query_part))
    )
    return entries_df.withColumn("part", part).withColumn(
        "asks", col("part") == query_part
    )


def _search_groups(batches: Batches) -> Batches:
    """Rebatch sorted entries into blocks of complete, same-length groups and search each block."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        lengths = rows["length"].to_numpy()
        starts = _find_group_starts(rows)
        block_ids = lengths_to_offsets(lengths + 1)[starts] // BLOCK_LETTERS
        boundaries = [
            0,
            *starts[1:][(np.diff(block_ids) != 0) | (np.diff(lengths[starts]) != 0)],
        ]
        yield from (
            _find_neighbours(rows[start:end]) for start, end in pairwise(boundaries)
        )
        buffered = [rows[boundaries[-1] :]]
    yield from map(_find_neighbours, buffered)


def _find_group_starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([rows[name] for name in (*_GROUP_KEYS, "part")])
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _to_code_point_matrix(words: pa.Array, length: int) -> np.ndarray:
    text = get_string_buffers(words)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(words), length)


def _find_neighbours(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and best neighbour of each entry in a block that has any."""
    words = block["word"]
    length = block["length"][0].as_py()
    offsets = np.append(_find_group_starts(block), len(block))
    group_bounds = np.repeat(
        np.column_stack([offsets[:-1], offsets[1:]]), np.diff(offsets), axis=0
    )
    has_candidates = group_bounds[:, 1] - group_bounds[:, 0] > 1
    is_longer = pc.utf8_length(words).to_numpy() > length
    indexed_rows = np.flatnonzero(has_candidates & ~is_longer)
    index = PositionIndex(_to_code_point_matrix(words.take(indexed_rows), length))
    search_ranges = np.searchsorted(indexed_rows, group_bounds)
    windows = np.column_stack([block["low"], block["high"]])

    def find_pairs(length_diff: int) -> np.ndarray:
        query_rows = np.flatnonzero(
            has_candidates & np.asarray(block["asks"]) & (is_longer == length_diff)
        )
        queries = _to_code_point_matrix(words.take(query_rows), length + length_diff)
        rows, matches = index.one_edit_away(
            queries, search_ranges[query_rows], windows[query_rows]
        )
        return np.stack([query_rows[rows], indexed_rows[matches]])

    # Same-length pairs are found in both directions, but deletion pairs are found only from the
    # longer word, so add their reverse.
    deletion_pairs = find_pairs(1)
    word_rows, neighbour_rows = np.hstack(
        [find_pairs(0), deletion_pairs, deletion_pairs[::-1]]
    )
    ranked_rows = pc.sort_indices(
        block, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_ranks = np.full(len(block), len(block))
    np.minimum.at(best_ranks, word_rows, np.argsort(ranked_rows)[neighbour_rows])
    word_rows, counts = np.unique(word_rows, return_counts=True)
    best_neighbours = block.take(ranked_rows[best_ranks[word_rows]])
    columns = [
        words.take(word_rows),
        counts,
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _with_roots(forms_df: DataFrame, dominance: int) -> DataFrame:
    """Add ``root`` by pointer doubling. Chains are short, as counts grow geometrically along them."""
    variants_df = forms_df.filter(isnotnull("form")).withColumn("root", col("form"))
    (ratio,) = variants_df.agg(F.max("form_n") / F.min("n")).first()
    max_chain_length = math.ceil(math.log(ratio or dominance, dominance))
    for _ in range((max_chain_length - 1).bit_length()):
        ancestors_df = variants_df.selectExpr("word AS root", "root AS further")
        joined_df = join_lookup(
            variants_df, ancestors_df, ["root"], "left", salt="word"
        )
        updated_df = joined_df.withColumn("root", ifnull("further", "root"))
        variants_df = materialize(updated_df.select(*variants_df.columns))
    return (
        forms_df.filter(isnull("form"))
        .withColumn("root", col("word"))
        .union(variants_df)
    )
