"""Tests that skew-resistant plans match naive results while balancing work across tasks."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, spark_partition_id

from askveil.plans.components import connected_components
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import (
    first_of,
    last_of,
    join_as_of,
    sum_of,
    with_preceding_aggregates,
    with_row_number,
)
from askveil.plans.percentiles import nearest_rank_percentile
from askveil.plans.sizing import cluster_by
from askveil.queries import intake, reporting, telemetry
from tests.support import models
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def cluster(large_spark):
    """Return a session with many shuffle partitions and AQE off, so only the plan handles skew."""
    session = large_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.askveil.rowsPerSplit", "100")
    return session


def make_skewed_df(spark) -> DataFrame:
    return spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")


def get_max_partition_fraction(rows: DataFrame, column: str) -> float:
    sizes = rows.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    keys = [None, "a", "b", "c", *["busy", "unknown", None] * 100]
    df = make_df(large_spark, list(enumerate(keys)), "id int, key string")
    lookup_df = make_df(
        large_spark, [("busy", 1), ("a", 2), (None, 3), ("z", 4)], "key string, n int"
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how, salt="id")
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key(cluster):
    df = make_skewed_df(cluster)
    lookup_df = cluster.range(1000).selectExpr("id AS key", "id AS n")
    assert get_max_partition_fraction(df.join(lookup_df, "key"), "n") > 0.5
    assert (
        get_max_partition_fraction(
            join_lookup(df, lookup_df, ["key"], "inner", salt="id"), "n"
        )
        < 0.1
    )


def test_cluster_by_splits_skewed_output_partition_across_tasks(cluster):
    df = make_skewed_df(cluster).repartition(32)
    assert (
        get_max_partition_fraction(cluster_by(df, "key", df.select("key")), "id") < 0.1
    )


def test_only_small_lookup_is_broadcast(spark, large_spark, sample_dir):
    assert "Broadcast" in get_physical_plan(
        reporting.rating_by_age_band(spark, sample_dir)
    )
    assert "Broadcast" not in get_physical_plan(
        reporting.rating_by_age_band(large_spark, sample_dir)
    )


def test_preceding_aggregates_match_reference(any_spark):
    rng = random.Random(0)
    sort_keys = [None, -(2**63), 2**63 - 1, *range(40)]
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice(sort_keys),
            tiebreaker,
            rng.choice([None, None, tiebreaker]),
        )
        for tiebreaker in range(400)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        preceding = values_by_key[row[0]]
        expected.append(
            row
            + (
                (sum(preceding), preceding[0], preceding[-1])
                if preceding
                else (None,) * 3
            )
        )
        preceding.extend([] if row[3] is None else [row[3]])

    value = col("value")
    result_df = with_preceding_aggregates(
        make_df(any_spark, rows, "key string, place bigint, tie int, value int"),
        ["key"],
        ["place", "tie"],
        total=sum_of(value),
        first=first_of(value),
        last=last_of(value),
    )
    assert sorted(collect_sorted_tuples(result_df), key=repr) == sorted(
        expected, key=repr
    )


def test_preceding_aggregates_distribute_hot_key(cluster):
    df = make_skewed_df(cluster)
    assert (
        get_max_partition_fraction(
            with_preceding_aggregates(df, ["key"], ["id"], n=sum_of(lit(1))), "n"
        )
        < 0.1
    )


def test_row_numbering_is_balanced_with_skewed_leading_sort_key(cluster):
    numbered_df = with_row_number(make_skewed_df(cluster), ["key", "id"], "n")
    task_sizes_df = (
        numbered_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(size for _, size in task_sizes_df.collect()) / numbered_df.count() < 0.1


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_have_no_gaps(spark, size):
    sort_keys = sorted(
        random.Random(0).sample([*range(-400, 400), 2**62, 2**62 + 1], size)
    )
    df = make_df(
        spark, [(sort_key,) for sort_key in reversed(sort_keys)], "place bigint"
    )
    expected = [
        (sort_key, row_number) for row_number, sort_key in enumerate(sort_keys, 1)
    ]
    assert collect_sorted_tuples(with_row_number(df, ["place"], "n")) == expected


def test_as_of_join_matches_only_strictly_earlier_changes(any_spark):
    changes = [("a", None, 0, "start"), ("a", 5, 2, "second"), ("a", 5, 1, "first")]
    changes += [("b", 1, 3, "too late")]
    result_df = join_as_of(
        make_df(
            any_spark, [("a", 5), ("a", 6), ("b", 1), ("c", 9)], "key string, at int"
        ),
        make_df(any_spark, changes, "key string, at int, tie int, state string"),
        ["key"],
        ["at", "tie"],
        "state",
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", 5, "start"),
        ("a", 6, "second"),
        ("b", 1, None),
        ("c", 9, None),
    ]


@pytest.mark.parametrize("percent", [50, 95])
def test_nearest_rank_percentile_matches_reference(any_spark, percent):
    rng = random.Random(0)
    groups = {
        "one": [3.5],
        "twenty": [float(n) for n in range(20)],
        "ties": [rng.choice([-1.0, 0.0, 7.0]) for _ in range(99)],
        "narrow": [1000 + rng.random() / 1000 for _ in range(300)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 200) for _ in range(300)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(any_spark, [*rows, ("none", None)], "key string, value double")
    assert dict(
        collect_sorted_tuples(
            nearest_rank_percentile(df, ["key"], "value", percent, "found")
        )
    ) == {
        key: sorted(values)[math.ceil(percent * len(values) / 100) - 1]
        for key, values in groups.items()
    }


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1000)] + [(2000, n) for n in range(2001, 3000)]
    edges += [
        (rng.randrange(3000, 3500), rng.randrange(3500, 4000)) for _ in range(400)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(make_df(spark, edges, "one int, other int"))
    ):
        nodes_by_component[component].add(node)
    expected = models.find_connected_components(edges).values()
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, expected)
    )


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    unfiltered_count = get_physical_plan(
        intake.validate_submissions(spark, sample_dir)
    ).count("from_json")
    assert (
        get_physical_plan(intake.extract_metadata(spark, sample_dir)).count("from_json")
        == unfiltered_count
    )
    assert (
        get_physical_plan(intake.quarantine_fields(spark, sample_dir)).count(
            "from_json"
        )
        == unfiltered_count
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    failures_plan = get_physical_plan(telemetry.failed_executions(spark, sample_dir))
    assert "GreaterThan(logged_at" in failures_plan
    assert "custom_dimensions" not in failures_plan
    assert "fields_json" not in get_physical_plan(
        reporting.response_trends(spark, sample_dir)
    )
    single_form_plan = get_physical_plan(reporting.responses_wide(spark, sample_dir))
    assert single_form_plan.count("EqualTo(form_id,visit-feedback-main)") == 2
