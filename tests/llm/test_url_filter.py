"""Tests for the Bloom filter cascade and URL rules against brute-force matching. URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from askveil.llm.bloom_cascade import BloomFilter, build_cascade
from askveil.llm.url_filter import classify_urls, filter_allowed_urls, create_rule_table
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def brute_force_verdicts(
    urls: list, rules: list, default: str = "allow"
) -> list[tuple]:
    results = []
    for page_id, url in enumerate(urls):
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        results.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, default))[2:],
            )
        )
    return results


def test_deep_cascade_is_exact_over_key_universe(spark):
    universe = spark.range(30_000).selectExpr("string(if(id % 3 = 0, 1, id)) AS key")
    members = spark.range(0, 40_000, 7).selectExpr("string(id) AS key")
    cascade = build_cascade(members, universe, error_rate=0.25)
    assert len(cascade.levels) > 6
    is_member = col("key").cast("int") % 7 == 0
    assert universe.filter(cascade.contains(col("key")) != is_member).count() == 0


def test_cascade_size_grows_slowly_with_key_universe(spark):
    keys = spark.range(2_000_000).toDF("key")
    small_bytes, large_bytes = (
        build_cascade(
            keys.filter("key < 1000"), keys.filter(keys.key < size), size
        ).size_in_bytes
        for size in (20_000, 2_000_000)
    )
    assert small_bytes < large_bytes < 4_000
    with pytest.raises(ValueError, match="too many"):
        BloomFilter.of(keys, 10**9, 0.01, 0)


@pytest.mark.parametrize(("rules_per_pass", "error_rate"), [(1_000, 0.5), (60, 0.01)])
def test_applies_longest_matching_rule_in_single_or_multiple_passes(
    spark, rules_per_pass, error_rate
):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/😀"], k=rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    urls = [
        "http://" + "".join(generate_host_and_path()) + rng.choice(["", "?/a", "#a"])
        for _ in range(3_000)
    ]
    pages_df = make_df(spark, enumerate(urls), PAGES_SCHEMA)
    rules_df = make_df(spark, rules, RULES_SCHEMA)
    classified_df = classify_urls(
        pages_df, rules_df, "block", rules_per_pass, error_rate
    )
    assert collect_sorted_tuples(classified_df[RESULT_COLUMNS]) == brute_force_verdicts(
        urls, rules, "block"
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(classified_df))


def test_handles_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "net/",
        "://",
        "http://net",
        "HTTP://A.NET/X",
        "http://planet/",
        "x://İ.net/",
    ]
    urls += [
        "http://a.net:80/",
        "http://a.org?u=http://b.net/",
        "http://a.net/en/" + "x" * 10**6,
    ]
    urls += ["ftp://" + "a." * 10**5 + "org", "http://a\n.net/\n", "http://a.net/en"]
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "org", "")]
    edge_case_rules = [
        ("allow", "NET", "/"),
        ("block", "org", None),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    edge_case_rules += [
        ("maybe", "planet", "/"),
        (None, "planet", ""),
        ("block", "pla", "net/"),
    ]
    rules_df = make_df(spark, [*rules[:2], *edge_case_rules], RULES_SCHEMA).withColumn(
        "key", lit("clash")
    )
    pages_df = make_df(spark, enumerate(urls), PAGES_SCHEMA)
    name_collision_df = pages_df.union(pages_df).withColumns(
        {name: lit(0) for name in [*RESULT_COLUMNS[1:], "key", "row"]}
    )
    expected = brute_force_verdicts(urls, rules)
    assert collect_sorted_tuples(
        classify_urls(name_collision_df, rules_df)[RESULT_COLUMNS]
    ) == sorted(expected * 2)

    allowed_df = filter_allowed_urls(name_collision_df, rules_df)
    assert allowed_df.dtypes == name_collision_df.dtypes
    assert {row[0] for row in collect_sorted_tuples(allowed_df)} == {
        row[0] for row in expected if row[4] == "allow"
    }
    assert collect_sorted_tuples(
        classify_urls(pages_df, create_rule_table(spark, []))[RESULT_COLUMNS]
    ) == brute_force_verdicts(urls, [])
    assert (
        collect_sorted_tuples(classify_urls(pages_df.filter("false"), rules_df)) == []
    )
