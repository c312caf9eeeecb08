"""Tests for the helpers shared by all operators."""

import pyarrow as pa
import pytest

from askveil.llm.tasks import rebatch_by_key, rebatch_by_size, sanitize_text
from askveil.llm.words import tokenize_words, tokenize_with_punctuation
from askveil.plans.tasks import open_file_system
from tests.llm.support import EDGE_CASE_TEXTS, generate_fuzz_texts, words_of
from tests.support.tables import collect_sorted_tuples


def test_rebatch_by_size_preserves_rows_in_order_and_bounds_batch_size():
    texts = ["a" * size for size in (0, 10, 5_000, 1, 300, 300, 300, 300, 0)]
    batch = pa.record_batch({"text": texts})
    batches = [batch, batch[:0], batch]
    chunks = [
        chunk["text"].to_pylist() for chunk in rebatch_by_size(batches, "text", 1_000)
    ]
    assert sum(chunks, []) == texts * 2
    assert all(sum(map(len, chunk[:-1])) < 1_000 for chunk in chunks)


def test_rebatch_by_key_merges_groups_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    groups = [group["key"].to_pylist() for group in rebatch_by_key(batches, ["key"])]
    assert groups == [[1], [2, 2, 2], [3]]


def test_tokenize_words_matches_regex_and_hashes_all_bytes():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_fuzz_texts(300),
        *("x" * 40 + suffix for suffix in ("a", "b", "ab")),
    ]
    words = tokenize_words(pa.array(["skipped", *texts])[1:])
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [words_of(text) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_punctuation_is_tokenized_separately():
    tokens = tokenize_with_punctuation(pa.array(["Wow!! a|b"])).spellings().to_pylist()
    assert tokens == [b"Wow", b"!!", b"a", b"|", b"b"]


def test_sanitize_text_replaces_invalid_utf8(spark):
    df = spark.sql("SELECT string(unhex('61FF62')) AS text")
    assert collect_sorted_tuples(df.select(sanitize_text())) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


@pytest.mark.parametrize("name", ["/a b/c:d", "file:/a b/c:d", "file:///a b/c:d"])
def test_open_file_system_resolves_local_paths_and_file_uris(name):
    assert open_file_system(name)[1] == "/a b/c:d"
