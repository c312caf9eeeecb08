"""Filter pages by URL with allow and block rules, using only DataFrame functions.

A rule consists of a host and a path prefix. It matches URLs on that host or any subdomain whose
path starts with the prefix, and the longest match wins. Each URL therefore has a few candidate
keys, each a host suffix followed by a path prefix. The candidate keys of the whole corpus form the
universe of a Bloom filter cascade, which identifies exactly which of them are rules. A second
cascade identifies the block rules. The pages are scanned twice, and never joined or shuffled.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    call_function,
    char_length,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    ifnull,
    inline,
    left,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from askveil.functions.arrays import record
from askveil.functions.text import ascii_lower, null_to_empty
from askveil.llm.bloom_cascade import ERROR_RATE, build_cascade, integer_array
from askveil.plans.staging import materialize

ALLOW, BLOCK = "allow", "block"

# The cascades for this many rules take under 10 MB, even against a trillion URLs.
RULES_PER_PASS = 1_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
    error_rate: float = ERROR_RATE,
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``,
    which matches no rule. Each input row produces one output row, including duplicates. Other
    columns pass through, except that any with the same name as a new column are overwritten.

    Among matching rules of equal length, the one with the longer host wins. A rule listed with both
    verdicts blocks. A null rule path is treated as empty and matches all paths. A rule is ignored
    if it has no host, an unknown verdict, or a host or path that cannot occur in a URL.

    Args:
        pages: DataFrame with a ``url`` column. Must be deterministic, as it is read repeatedly.
        rules: DataFrame with ``verdict``, ``host`` and ``path`` columns.
        default: Verdict for URLs that match no rule.
        rules_per_pass: Limits the data sent to the executors. A larger rule set is hash-partitioned
            into groups of about this size, each with its own cascades and pass over the pages.
        error_rate: False positive rate of each cascade level. Does not affect the result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}")
    rules = materialize(_prepare_rules(rules))
    # Safe to collect: the longest rule bounds the number of distinct label counts and path lengths.
    rule_stats = rules.agg(count("*"), collect_set("labels"), collect_set("length"))
    num_rules, label_counts, path_lengths = rule_stats.first()
    keys = _candidate_join_keys(label_counts, path_lengths)
    max_keys = pages.count() * len(label_counts) * len(path_lengths)

    host, path = (
        null_to_empty(regexp_extract("url", _HOST_AND_PATH_PATTERN, group))
        for group in (1, 2)
    )
    classified = pages.withColumns(
        {"host": ascii_lower(host), "path": path, "rule": lit(None)}
    )
    num_passes = max(1, math.ceil(num_rules / rules_per_pass))
    for pass_index in range(num_passes):
        classified = materialize(classified) if pass_index else classified
        pass_rules = rules.filter(pmod(xxhash64("key"), num_passes) == pass_index)
        classified = _with_longest_rule(
            classified, pass_rules, keys, max_keys, error_rate
        )
    verdict = ifnull("rule.verdict", lit(default))
    return classified.withColumns({"rule": col("rule.key"), "verdict": verdict})


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with their columns unchanged."""
    classified = classify_urls(
        pages.select("url", struct("*").alias("row")), rules, default
    )
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = null_to_empty(col("path"))
    is_valid = host.rlike(r"\A[^/?#]++\z") & path.rlike(r"\A(?:/[^?#]*+)?\z")
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(host, path).alias("key"),
            _label_count(host).alias("labels"),
            char_length(path).alias("length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _label_count(host: Column) -> Column:
    return octet_length(host) - octet_length(replace(host, lit("."))) + 1


def _candidate_join_keys(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Build a URL's candidate ``key`` for each host label count and path length in the rules."""

    def filter_sizes(sizes: Sequence[int], max_size: Column) -> Column:
        return F.filter(
            integer_array(sizes).cast("array<int>"), lambda size: size <= max_size
        )

    def build_keys(label_count: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        return transform(
            filter_sizes(path_lengths, char_length("path")),
            lambda length: record(
                labels=label_count, key=concat(host_suffix, left("path", length))
            ),
        )

    return flatten(
        transform(filter_sizes(label_counts, _label_count(col("host"))), build_keys)
    )


def _with_longest_rule(
    pages: DataFrame, rules: DataFrame, keys: Column, max_keys: int, error_rate: float
) -> DataFrame:
    """Set ``rule`` to the longest match in ``rules``, unless it already holds a longer match."""
    universe = pages.select(explode(keys["key"]).alias("key"))
    rule_cascade = build_cascade(rules, universe, max_keys, error_rate)
    block_cascade = build_cascade(rules.filter("blocks"), rules, error_rate=error_rate)

    def to_sortable_rule(match: Column) -> Column:
        verdict = when(block_cascade.contains(match.key), BLOCK).otherwise(ALLOW)
        return record(
            size=char_length(match.key),
            labels=match.labels,
            key=match.key,
            verdict=verdict,
        )

    matches = F.filter(keys, lambda candidate: rule_cascade.contains(candidate.key))
    return pages.withColumn(
        "rule", greatest("rule", array_max(transform(matches, to_sortable_rule)))
    )
