"""Tests for the built-in queries and the corpus pipeline on sample tables and edge-case inputs."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from askveil.llm import queries
from askveil.llm.__main__ import main
from askveil.llm.decontamination import find_overlap
from askveil.llm.secret_scan import spans_in
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    split_special_tokens,
)
from tests.llm.test_jaccard import compute_expected_clusters
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    make_df,
    read_rows,
    collect_sorted_tuples,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[str]:
    """Return the sample document texts as a list indexed by doc_id."""
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    return [text_by_id[n] for n in range(len(text_by_id))]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["nearest_embeddings", "benchmark_overlap", "url_verdicts"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_dicts(result), expected.to_pylist())


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == compute_expected_clusters(texts)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    expected_ids = [get_reference_token_ids(text) for text in texts]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sample_dir)) == [
        (n, len(token_ids), digest(",".join(map(str, token_ids))), digest(texts[n]))
        for n, token_ids in enumerate(expected_ids)
    ]
    offsets = accumulate((len(token_ids) + 1 for token_ids in expected_ids), initial=0)
    assert collect_sorted_tuples(queries.packed_tokens(spark, sample_dir)) == [
        (
            n,
            next(offsets),
            len(token_ids) + 1,
            zlib.crc32(np.array([*token_ids, 0], "<u4")),
        )
        for n, token_ids in enumerate(expected_ids)
    ]


def test_secret_findings_include_serialized_spans(spark, tmp_path):
    # This is a dummy token, not a real credential.
    rows = [(1, f"é token={'a' * 24}"), (2, None)]
    make_df(spark, rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:32,hex:8:32"
    assert collect_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest(spans), spans, 0),
        (2, 0, 0, 0, digest(""), "", 0),
    ]


def test_held_out_quality_scores_are_accurate_and_calibrated(spark, sample_dir, texts):
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, sample_dir))
    }
    assert [scores[n]["held_out"] for n in range(len(texts))] == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in range(len(texts))
    ]
    labelled = (scores[row["doc_id"]] | row for row in read_rows(sample_dir, "labels"))
    held_out = [row for row in labelled if row["held_out"]]
    assert np.mean([row["predicted"] == row["quality"] for row in held_out]) > 0.97
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) < 0.03


def test_page_languages_match_language_in_url_path(spark, sample_dir):
    expected = {
        row["page_id"]: row["url"].split("/")[3]
        for row in read_rows(sample_dir, "pages")
    }
    predicted = dict(
        collect_sorted_tuples(
            queries.page_languages(spark, sample_dir).select("page_id", "language")
        )
    )
    assert predicted.keys() == expected.keys()
    assert (
        np.mean([predicted[page_id] == expected[page_id] for page_id in expected])
        > 0.98
    )


def test_shards_are_balanced_and_rerun_updates_shard_map(
    spark, sample_dir, texts, tmp_path
):
    for version, num_shards in enumerate([16, 17], 1):
        rows = collect_dicts(
            queries.balanced_shards(spark, sample_dir, num_shards, str(tmp_path))
        )
        shard_sizes = Counter()
        for row in rows:
            content = texts[row["doc_id"]].encode()
            assert (row["size"], row["text_crc32"]) == (
                len(content) + 1,
                zlib.crc32(content),
            )
            assert row["map_version"] == version
            shard_sizes[row["shard"]] += row["size"]
        assert (len(rows), len(shard_sizes)) == (len(texts), num_shards)
        assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())


def test_cli_forwards_options_and_writes_result(spark, sample_dir, tmp_path):
    main(
        [
            "nearest_embeddings",
            "--data",
            sample_dir,
            "--k",
            "3",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    expected = queries.nearest_embeddings(spark, sample_dir).filter("rank <= 3")
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/rows"))
        == collect_sorted_tuples(expected)
        != []
    )


def test_pipeline_applies_every_stage(spark, sample_dir, texts, tmp_path):
    result = collect_dicts(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name in STAGE_NAMES[:-1]
    ]
    input_docs = queries.read_corpus_table(spark, sample_dir, "documents")
    assert all(df.dtypes == input_docs.dtypes for df in stage_outputs)
    filtered, deduplicated, decontaminated, redacted = (
        dict(collect_sorted_tuples(df["doc_id", "text"])) for df in stage_outputs
    )

    labels = read_rows(sample_dir, "labels")
    assert (
        np.mean([(row["doc_id"] in filtered) == row["quality"] for row in labels])
        > 0.98
    )
    doc_ids = list(filtered)
    clusters = compute_expected_clusters(list(filtered.values()))
    assert (
        list(deduplicated)
        == [doc_ids[n] for n, cluster_id, _ in clusters if n == cluster_id]
        != doc_ids
    )

    benchmark = queries.read_corpus_table(spark, sample_dir, "benchmark")
    overlap_before, overlap_after = (
        find_overlap(df, benchmark).filter("n_hit > 0") for df in stage_outputs[1:3]
    )
    changed_ids = [(n,) for n in deduplicated if decontaminated.get(n) != texts[n]]
    assert collect_sorted_tuples(overlap_before.select("doc_id")) == changed_ids != []
    assert overlap_after.count() == 0

    assert (
        [n for n in decontaminated if redacted[n] != decontaminated[n]]
        == [n for n in decontaminated if spans_in(decontaminated[n])]
        != []
    )
    assert not any(re.search("[0-9a-f]{24}", text) for text in redacted.values())
    assert {row["doc_id"]: row["ids"] for row in result} == {
        n: get_reference_token_ids(text) for n, text in redacted.items()
    }
    assert all(
        row["is_lossless"] and row["n_chars"] == len(row["text"]) for row in result
    )

    output_paths = sorted(Path(tmp_path).rglob("*"))
    assert corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count() == len(result)
    assert sorted(Path(tmp_path).rglob("*")) == output_paths


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, texts, name, stage
):
    rows = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, *texts[:20]])
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    colliding_columns = {
        column: lit("x") for column in ("row", "score", "spans", "class_id", "a.b")
    }
    colliding_columns["decoded"] = lit("x")
    docs = make_df(spark, [*rows, *rows, {"text": texts[20]}, {}], schema).withColumns(
        colliding_columns
    )
    result = stage(spark, docs, sample_dir)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert (result.columns == docs.columns) == (name != STAGE_NAMES[-1])
    output_rows = collect_dicts(result)
    assert 10 < len(output_rows) <= docs.count()
    assert all(
        row[column] == "x" for row in output_rows for column in colliding_columns
    )
    edge_case_counts = Counter(
        row["text"]
        for row in output_rows
        if row["doc_id"] in range(len(EDGE_CASE_TEXTS))
    )
    if name == "quality_classifier":
        assert edge_case_counts.keys().isdisjoint([None, "", " ", "?!"]) and set(
            edge_case_counts.values()
        ) <= {2}
    elif name == "jaccard_join":
        assert [edge_case_counts[text] for text in EDGE_CASE_TEXTS[4:]] == [1] * len(
            EDGE_CASE_TEXTS[4:]
        )
    else:
        assert edge_case_counts == dict.fromkeys(EDGE_CASE_TEXTS, 2)
    assert collect_dicts(stage(spark, docs.filter("false"), sample_dir)) == []


def test_tokenization_queries_do_not_match_special_tokens_across_documents(
    spark, tmp_path
):
    texts = split_special_tokens()
    data_dir = str(tmp_path)
    docs = (
        documents(spark, texts)
        .repartitionByRange(4, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    expected = [(n, len(get_reference_token_ids(text))) for n, text in enumerate(texts)]
    packed = queries.packed_tokens(spark, data_dir).selectExpr(
        "doc_id", "n_tokens - 1 AS n_tokens"
    )
    tokenized = corpus_pipeline.tokenize(spark, docs, data_dir)
    for result in (packed, queries.bpe_round_trip(spark, data_dir), tokenized):
        assert collect_sorted_tuples(result.select("doc_id", "n_tokens")) == expected
