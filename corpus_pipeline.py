"""From raw documents to clean, tokenized training text.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last returns its input
columns, including any extra ones. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from askveil.llm import bpe
from askveil.llm.decontamination import remove_overlap
from askveil.llm.jaccard import JaccardJoin
from askveil.llm.quality import filter_by_quality
from askveil.llm.queries import train_quality_model, read_corpus_table
from askveil.llm.secret_scan import redact_secrets
from askveil.llm.tasks import sanitize_text
from askveil.plans.sizing import repartition_small_input
from askveil.session import build_session
from askveil.sources.folders import Location, Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the classifier trained on ``sf_dir``. Null or wordless texts are dropped."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates, and deduplicate rows."""
    return JaccardJoin().deduplicate(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark. Drop a document only if no words remain."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_text_transform(docs, lambda df: remove_overlap(df, benchmark))


def redact_found_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null text stays null."""
    return _apply_text_transform(docs, redact_secrets)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and ``is_lossless`` (whether decoding restores the text).

    Null text has no token ids. Existing columns with these names are overwritten.
    """
    row = (
        col("row")
        .withField("ids", col("ids"))
        .withField("n_tokens", size("ids").cast("bigint"))
        .withField("is_lossless", col("decoded") == sanitize_text())
    )
    encoded_df = bpe.round_trip(docs.select("text", struct("*").alias("row")))
    return encoded_df.select(row.alias("row")).select("row.*")


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to ``text`` and recompute ``n_chars`` for the rows that changed."""
    transformed_df = transform(docs.select("text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = char_length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return transformed_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", redact_found_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, with each stage reading the previous one's Parquet output.

    Stage results are saved in ``output``, so an interrupted run resumes after its last completed
    stage. Without ``output``, they go to a scratch directory under ``spark.checkpoint.dir``.
    """
    output_dir = Location(spark, output) if output else Scratch(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir.draft()
            stage(spark, repartition_small_input(docs, "doc_id"), sf_dir).write.parquet(
                staging_dir.path
            )
            staging_dir.publish_as(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of <table>.parquet")
    parser.add_argument(
        "--output", required=True, help="folder for the stages; reuse it to resume"
    )
    args = parser.parse_args()
    print(f"{run(build_session(), args.data, args.output).count()} documents kept")
