"""Tests for bit-packed token files and separator scanning in flat token files."""

import json
import random
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, substring_index
from tokenizers import Tokenizer, models, pre_tokenizers

from askveil.llm import bit_packing, token_files
from askveil.llm.bit_packing import (
    PackedFile,
    PackedWriter,
    min_bit_width,
    pack,
    unpack,
)
from askveil.llm.token_counts import read_document_lengths, summarize_lengths
from askveil.llm.tokenizer import LibraryEncoder
from askveil.llm.vocabulary import read_definition
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    generate_fuzz_texts,
)
from tests.support.faults import losing_shuffle_output
from tests.support.tables import make_df, collect_sorted_tuples


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_matches_big_integer_reference(bits):
    for count in (0, 1, 7, 8, 61):
        ids = np.random.default_rng(count).integers(1 << bits, size=count)
        packed_int = sum(int(value) << index * bits for index, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [
        min_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)


def test_range_reads_use_only_required_blocks_and_detect_corruption(monkeypatch):
    monkeypatch.setattr(bit_packing, "BLOCK_IDS", 10)
    stream = pa.BufferOutputStream()
    ids = np.arange(95)
    writer = PackedWriter(stream, 7)
    writer.add(pa.array([5, None]), ids[:33], np.array([0, 3, 33]))
    writer.add(pa.array([9]), ids[33:], np.array([0, 62]))
    writer.finish()
    content = stream.getvalue().to_pybytes()
    packed_file = PackedFile(pa.BufferReader(content))
    for start, end in combinations_with_replacement(range(96), 2):
        assert packed_file.tokens(start, end).tolist() == list(range(start, end))
    assert packed_file.document(1).tolist() == list(range(3, 33))

    corrupt_file = PackedFile(pa.BufferReader(b"\xff" + content[1:]))
    assert corrupt_file.document(2).tolist() == list(range(33, 95))
    with pytest.raises(ValueError, match="damaged"):
        corrupt_file.document(0)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedFile(pa.BufferReader(content[:-1]))


def test_corpus_round_trips_in_id_order_despite_shuffle_loss_and_orphan_files(
    large_spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(200),
        generate_text(800_000, 1),
        "last",
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "another"),
        (None, "no id"),
        (-3, "first"),
    ]
    docs = (
        make_df(large_spark, rows, DOCUMENTS_SCHEMA)
        .withColumn("start", lit("clash"))
        .repartition(3)
    )
    output_dir = str(tmp_path / "a corpus")
    with losing_shuffle_output(large_spark):
        token_files.write_tokens(docs, output_dir, end_id=0, file_tokens=100)
    (tmp_path / "a corpus/data/left-by-a-lost-task.tok").write_bytes(b"cut off")

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    ids = [[*get_reference_token_ids(text), 0] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    tokens_df = token_files.read_tokens(large_spark, output_dir).select(
        "start", "doc_id", "ids"
    )
    assert collect_sorted_tuples(tokens_df) == [
        (start, row[0], token_ids) for start, row, token_ids in zip(starts, rows, ids)
    ]
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs, output_dir, end_id=0)


def test_small_word_level_vocabulary_uses_fewer_bits(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a": 1, "b": 2, "c": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(tokenizer_path := str(tmp_path / "words.json"))
    token_files.write_tokens(
        documents(spark, ["c a z b"]), str(tmp_path), 4, tokenizer_path
    )
    assert collect_sorted_tuples(token_files.read_tokens(spark, str(tmp_path))) == [
        (0, 0, [3, 1, 0, 2, 4])
    ]
    (file_path,) = tmp_path.glob("data/*.tok")
    assert PackedFile(pa.memory_map(str(file_path))).bits == 3


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    token_files.write_tokens(documents(spark, []), str(tmp_path), end_id=0)
    assert token_files.read_checksums(spark, str(tmp_path)).count() == 0


def test_disabling_special_tokens_prevents_separator_injection():
    (special_token,) = json.loads(read_definition())["added_tokens"]
    ids, _ = LibraryEncoder(read_definition(), False).encode(
        pa.array([special_token["content"]])
    )
    assert len(ids) > 1
    assert special_token["id"] not in ids


@pytest.mark.parametrize(
    ("block_tokens", "id_type"), [(1, "<u2"), (7, ">u4"), (10_000, "<u2")]
)
def test_scan_finds_documents_across_block_boundaries(
    any_spark, tmp_path, block_tokens, id_type
):
    rng = random.Random(block_tokens)
    files = {
        "mixed up.bin": rng.choices([9, 1, 2, 3, 9 << 8], k=300),
        "one-long.bin": [1] * 100 + [9],
        "separators.bin": [9, 9, 9],
        "unended.bin": [1, 2],
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x09" * bool(ids)
        )
        ends = [offset for offset, token_id in enumerate(ids) if token_id == 9]
        ends += [len(ids)] if ids[-1:] not in ([], [9]) else []
        for position, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, position, prev_end + 1, end - prev_end - 1, end < len(ids))
            )

    lengths_df = read_document_lengths(
        any_spark, str(tmp_path), 9, id_type, block_tokens
    )
    basename_df = lengths_df.withColumn("file", substring_index("file", "/", -1))
    assert collect_sorted_tuples(basename_df) == sorted(expected)
    assert collect_sorted_tuples(summarize_lengths(basename_df))[-2:] == [
        ("separators.bin", 3, 0, 0, 3, 0),
        ("unended.bin", 1, 2, 2, 0, 1),
    ]


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert read_document_lengths(spark, str(tmp_path), 9).count() == 0
