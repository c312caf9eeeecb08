"""Tests for the FM-index and benchmark decontamination against brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from askveil.llm.decontamination import find_overlap, remove_overlap
from askveil.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, int, list[str]]:
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (63, 1), (64, 2), (500, 3), (500, 300)]
)
def test_fm_index_finds_all_occurrences(size, alphabet):
    rng = np.random.default_rng(size + alphabet)
    text = rng.integers(1, alphabet + 1, size).tolist()
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(size + 1), key=lambda start: terminated_text[start:]
    )
    assert suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array

    index = FMIndex(np.array(text), sample_step=5)
    symbols = np.array([*text[:100], *rng.integers(0, alphabet + 2, 100)])
    starts = np.arange(len(symbols) - 6)
    lengths = rng.integers(1, 7, len(symbols) - 6)
    for start, length, low, count in zip(
        starts, lengths, *index.search(symbols, starts, lengths)
    ):
        pattern = symbols[start : start + length].tolist()
        expected = [
            offset
            for offset in range(size)
            if text[offset : offset + length] == pattern
        ]
        assert sorted(index.locate(np.arange(low, low + count))) == expected


@pytest.mark.parametrize("sample_step", [1, 16, 1_000])
@pytest.mark.parametrize("asked", [0, 50, 60_000])
def test_locate_matches_suffix_array_for_any_batch_size(sample_step, asked):
    rng = np.random.default_rng(asked)
    text = rng.integers(1, 40, 20_000)
    suffix_ranks = rng.integers(0, len(text) + 1, asked)
    expected = suffix_array(np.append(text, 0))[suffix_ranks]
    assert FMIndex(text, sample_step).locate(suffix_ranks).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 21, 1 << 23), (300, 100)]
)
def test_find_overlap_matches_brute_force(spark, shard_bytes, block_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(rng.choice([3, 4, 5, 12]), n, vocabulary=4))
        for n in range(12)
    ]
    items += [
        (20, None),
        (21, "?"),
        (22, "ONE"),
        (22, "ÄRGER"),
        (None, "see don"),
        items[0],
    ]
    items += [(23, items[1][1]), (24, "again " * 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(40), n, vocabulary=4) for n in range(100, 160)),
    ]
    texts += [generate_text(50_000, 1, vocabulary=8), texts[-1]]
    docs = documents(spark, texts).withColumns({"spans": lit(1), "n_hit": lit("clash")})
    result = find_overlap(
        docs, make_df(spark, items, ITEMS_SCHEMA), 5, shard_bytes, block_bytes
    )
    assert collect_sorted_tuples(
        result.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == [
        (n, *brute_force_contamination(text, items, 5)) for n, text in enumerate(texts)
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_spans_are_merged_and_use_code_point_offsets(spark):
    docs = documents(spark, ["é😀 A b, c d! x a b c", "a b c", "a b", "c d"])
    result = find_overlap(
        docs, make_df(spark, [(1, "a b c d")], ITEMS_SCHEMA), window=3
    )
    assert collect_sorted_tuples(
        result.select("doc_id", "spans.start", "spans.end")
    ) == [
        (0, [3, 15], [11, 20]),
        (1, [0], [5]),
        (2, [], []),
        (3, [], []),
    ]


def test_remove_overlap_removes_all_matches_and_preserves_clean_text(spark):
    texts = [
        "é keep A b c, this",
        "a b c!",
        "x a a b c b c y",
        None,
        "",
        "?",
        "clean a b",
    ]
    docs = documents(spark, texts).withColumn("cut", lit(1))
    decontaminated = remove_overlap(docs, make_df(spark, [(1, "a b c")], ITEMS_SCHEMA))
    expected = {
        0: "é keep \n, this",
        2: "x \n y",
        3: None,
        4: "",
        5: "?",
        6: "clean a b",
    }
    assert collect_sorted_tuples(decontaminated) == [
        (*row, 1) for row in expected.items()
    ]
    assert get_physical_plan(decontaminated).count(") ArrowEvalPython") == 1


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, ["a b"])
    items = make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert collect_sorted_tuples(find_overlap(docs, items.filter("false"))) == [
        (0, "a b", [], 2, 0, [])
    ]
    assert remove_overlap(docs.filter("false"), items).count() == 0
