"""Predefined queries over a directory of corpus tables: ``query(spark, data_dir) -> DataFrame``.

Each query applies one operator to a whole table and returns compact results that can be compared
across runs. Queries that write data take an ``output`` directory, which defaults to a scratch
directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    ifnull,
    lit,
    sha2,
    size,
    transform,
)

from askveil.llm import bpe, sharding, spelling, token_files
from askveil.llm.decontamination import find_overlap
from askveil.llm.hard_negatives import mine_hard_negatives
from askveil.llm.jaccard import JaccardJoin
from askveil.llm.language import identify_languages
from askveil.llm.language_profiles import learn_profiles
from askveil.llm.quality import THRESHOLD, QualityModel, fit_quality, score_quality
from askveil.llm.secret_scan import PLAINTEXT_KINDS, find_secrets
from askveil.llm.top_k import is_finite, quantize, top_k
from askveil.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from askveil.plans.sizing import repartition_small_input
from askveil.plans.staging import materialize
from askveil.sources.folders import Scratch

# Default URL filter rules as (verdict, host, path), used when no rule table is given.
EXAMPLE_URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# DuckDB reference queries for some of the results, written independently of the operators.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: words[i:i + 9])) AS w
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split WHERE doc_id IS NOT NULL
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM numbered
), phrases AS (
    SELECT doc_id, place, size, next_ten[1:size] AS w
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(next_ten)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM phrases JOIN windows USING (size, w)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""

URL_VERDICTS_SQL = """
WITH addresses AS (
    SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest,
        regexp_extract(rest, '^[^?#]*') AS place, split_part(place, '/', 1) AS written,
        translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        substr(place, length(written) + 1) AS path
    FROM pages
), rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON suffix('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _to_comma_separated(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``documents``, holding out a third of the ``labels``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality(_documents(spark, data_dir), labels)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each row in ``pages``, using profiles learned from ``documents``."""
    pages = repartition_small_input(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
    return identify_languages(pages, learn_profiles(_documents(spark, data_dir)))


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's cluster and link count, based on word 5-gram Jaccard similarity."""
    return JaccardJoin(threshold=threshold).classes(_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, without exposing their values.

    ``base_sha256`` is a digest of the plaintext pattern spans, and ``n_confirmed`` counts the keys
    and tokens that were decoded and parsed.
    """

    def format_spans(spans: Column) -> Column:
        return _to_comma_separated(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    plaintext_spans = filter_by_kind(*PLAINTEXT_KINDS)
    return find_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PLAINTEXT_KINDS
        ),
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_spans)).cast("bigint").alias("n_confirmed"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_step: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` neighbors of every ``query_step``-th id, by quantized inner product."""
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(is_finite(col("embedding")))
        .select("vec_id", quantize(col("embedding"), scale).alias("embedding"))
    )
    return top_k(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k, skip_own_id=True
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as bit-packed token files and read back each one's location and CRC."""
    output = output or Scratch(spark, "tokens").path
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_tokens(docs, output, end_id, tokenizer_path)
    return token_files.read_checksums(spark, output)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of ``held_out`` documents are not used in training."""
    scored = score_quality(
        _documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return bpe.round_trip(_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(_to_comma_separated(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from ``benchmark`` items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_overlap(_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_to_comma_separated(col("item_ids")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 16,
    output: str | None = None,
    split_oversized: bool = True,
) -> DataFrame:
    """Assign documents to shards of near-equal byte size; ``slot`` is the position in the shard.

    The slot map is saved to ``output``. An existing map is rebalanced and saved as a new version.
    ``grown_shard`` is null because the shard depends on that map and not on the id alone.
    Identical texts share a shard, unless ``split_oversized`` is set and their group is larger than
    a shard, in which case the rows are marked ``is_split``.
    """
    text_crc32 = crc32(ifnull("text", lit(""))).alias("text_crc32")
    docs = sharding.measured(read_corpus_table(spark, data_dir, "documents"))
    records = materialize(docs.select("doc_id", "size", "text_hash", text_crc32))
    store = sharding.SlotMapStore(spark, output or Scratch(spark, "slots").path)
    split_options = {"split_oversized": split_oversized}
    if store.version():
        store.save(sharding.rebalance(records, store.load(), shards, **split_options))
    else:
        store.save(sharding.plan_shards(records, shards, **split_options))
    return sharding.with_shard_position(store.load().assign(records)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "is_split",
        lit(store.version()).alias("map_version"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to a frequent spelling at edit distance one."""
    occurrences = spelling.extract_words(_documents(spark, data_dir))
    return spelling.group_variants(spelling.count_words(occurrences))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None, default: str = ALLOW
) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each row in ``pages``.

    ``rules`` is the path to a Parquet table with ``verdict``, ``host`` and ``path`` columns.
    """
    rule_table = (
        spark.read.parquet(rules)
        if rules
        else create_rule_table(spark, EXAMPLE_URL_RULES)
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rule_table, default).drop("url")


def build_training_triples(
    embeddings: DataFrame, anchor_step: int = 100, scale: int = 256
) -> DataFrame:
    """Quantize labelled vectors and mine hard negatives for every ``anchor_step``-th id."""
    vectors = (
        repartition_small_input(
            embeddings.select("vec_id", "label", "embedding"), "vec_id"
        )
        .filter(is_finite(col("embedding")))
        .withColumn("embedding", quantize(col("embedding"), scale))
    )
    return mine_hard_negatives(
        vectors.filter(col("vec_id") % anchor_step == 0), vectors
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 100, scale: int = 256
) -> DataFrame:
    """Return five positives per anchor, each with five negatives that score just below it."""
    return build_training_triples(
        read_corpus_table(spark, data_dir, "embeddings"), anchor_step, scale
    )
