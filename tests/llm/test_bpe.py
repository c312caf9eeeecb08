"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as the reference."""

import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from askveil.llm import bpe
from askveil.llm.merges import MergeList, sufficient_lookahead
from askveil.llm.pieces import PieceCache
from askveil.llm.vocabulary import ByteVocabulary, read_definition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    get_reference_token_ids,
    generate_text,
    generate_fuzz_texts,
    split_special_tokens,
)
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary.parse(read_definition())


def make_long_pieces() -> list[str]:
    rng = random.Random(1)
    random_pieces = [
        "".join(rng.choices(letters, k=7_000))
        for letters in ("etaoin", "0123", "中文é")
    ]
    return ["a" * 7_001, " " * 5_000 + "x", "-" * 6_003, *random_pieces]


def build_tokenizer(merges: list[tuple[str, str]]) -> Tokenizer:
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *(a + b for a, b in merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode_in_chunks(
    encoder: bpe.StreamingEncoder, text: str, chunk_bytes: int
) -> list[int]:
    data = text.encode()
    chunks = [
        encoder.feed(data[offset : offset + chunk_bytes])
        for offset in range(0, len(data), chunk_bytes)
    ]
    return np.concatenate([*chunks, encoder.finish()]).tolist()


@pytest.mark.parametrize("chunk_bytes", [1_009, 1 << 20])
def test_codec_matches_reference_and_round_trips(vocabulary, chunk_bytes):
    texts = [*EDGE_CASE_TEXTS[1:], *generate_fuzz_texts(1_500), *make_long_pieces()]
    codec = bpe.Codec(vocabulary, chunk_bytes)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [get_reference_token_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("chunk_bytes", [3, 64, 1 << 20])
def test_special_tokens_are_not_matched_across_texts(vocabulary, chunk_bytes):
    texts = split_special_tokens()
    ids = bpe.Codec(vocabulary, chunk_bytes).encode(pa.array(texts))
    assert ids.to_pylist() == [get_reference_token_ids(text) for text in texts]


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7])
def test_encoding_is_independent_of_chunk_boundaries(vocabulary, chunk_bytes):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "".join(generate_fuzz_texts(25, seed=2)),
        *generate_fuzz_texts(25, seed=3),
    ]
    ids = bpe.Codec(vocabulary, chunk_bytes).encode(pa.array(texts))
    assert ids.to_pylist() == [get_reference_token_ids(text) for text in texts]


def test_encoder_buffer_stays_bounded_for_long_word(vocabulary):
    merges = MergeList(vocabulary)
    encoder = bpe.StreamingEncoder(merges)
    for _ in range(30):
        encoder.feed(b"endless" * 100)
        assert encoder.held_bytes <= merges.lookahead + merges.token_bytes.max() + 64


def test_lookahead_covers_merge_chain_that_depends_on_last_character():
    letters = "abcdefghijklmnopqrstuvwxyz"
    tokenizer = build_tokenizer(list(zip(letters, letters[1:]))[::-1])
    chained_vocabulary = ByteVocabulary.parse(tokenizer.to_str())
    assert sufficient_lookahead(chained_vocabulary) == 25
    assert tokenizer.encode(letters).ids[0] != tokenizer.encode(letters[:-1]).ids[0]
    encoder = bpe.StreamingEncoder(MergeList(chained_vocabulary))
    for text in (letters * 30, letters[:-1] * 30):
        expected = tokenizer.encode(text).ids
        assert (
            encode_in_chunks(encoder, text, 1)
            == encode_in_chunks(encoder, text, 999)
            == expected
        )


@pytest.mark.parametrize("seed", range(12))
def test_appended_text_does_not_change_tokens_before_lookahead_window(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 4:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    tokenizer = build_tokenizer(merges)
    lookahead = sufficient_lookahead(ByteVocabulary.parse(tokenizer.to_str()))
    for letters in product("ab", repeat=12):
        text = "".join(letters)
        prefix_encoding = tokenizer.encode(text[:9])
        num_stable = sum(end <= 9 - lookahead for _, end in prefix_encoding.offsets)
        assert (
            tokenizer.encode(text).ids[:num_stable] == prefix_encoding.ids[:num_stable]
        )


def test_decoding_random_ids_one_at_a_time_matches_reference(vocabulary):
    rng = random.Random(4)
    decoder = bpe.StreamingDecoder(vocabulary.tokens)
    for _ in range(300):
        ids = rng.choices([*range(94, 256), 50_256, 60_000, 262], k=rng.randrange(12))
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == library().decode(ids, skip_special_tokens=False)


def test_cache_eviction_does_not_change_results(vocabulary):
    cache = PieceCache(MergeList(vocabulary).encode, most_bytes=300)
    for seed in range(5):
        pieces = [
            word.replace("w", " ") for word in generate_text(50, seed, 80).split()
        ]
        ids = cache.ids(pa.array(pieces).cast(pa.large_binary()))
        assert ids.to_pylist() == [get_reference_token_ids(piece) for piece in pieces]


def test_rejects_unsupported_tokenizers():
    lowercase_definition = json.loads(read_definition()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.parse(json.dumps(lowercase_definition))
    with pytest.raises(ValueError, match="lookahead"):
        MergeList(
            ByteVocabulary.parse(build_tokenizer([("ab", "c"), ("a", "b")]).to_str())
        )


def test_round_trip_preserves_rows_and_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(900_000, 1)]
    docs = documents(spark, texts).withColumns({"ids": lit("clash"), "value": lit(7)})
    result = bpe.round_trip(docs.union(docs.filter("doc_id = 4")))
    assert result.columns == ["doc_id", "text", "ids", "value", "decoded"]
    assert collect_sorted_tuples(result) == [
        (n, texts[n], get_reference_token_ids(texts[n]), 7, texts[n] or "")
        for n in sorted([4, *range(len(texts))])
    ]
    plan = get_physical_plan(result)
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1
    assert bpe.round_trip(docs.filter("false")).count() == 0


def test_encode_and_decode_work_as_separate_steps(spark):
    decoded = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_TEXTS))).select(
        "doc_id", "decoded"
    )
    assert collect_sorted_tuples(decoded) == [
        (n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_ids = make_df(
        spark, [(1, None), (2, [None, -1, 64, 10**12])], "n int, ids array<bigint>"
    )
    assert collect_sorted_tuples(bpe.decode(edge_case_ids).select("n", "decoded")) == [
        (1, ""),
        (2, "a"),
    ]
