"""Tests for stored tables, scratch directories and export formats."""

import csv
import json
import shutil
from operator import methodcaller
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from askveil.jobs.maintenance import compact
from askveil.plans.staging import materialize, run_concurrently, scratch_scope, staged
from askveil.sources import folders
from askveil.sources.batches import StoredTable, VersionedTable
from askveil.sources.folders import Location
from askveil.sources.registry_documents import read_documents, write_documents
from askveil.sources.spreadsheets import read_csv, write_csv
from askveil.sources.tables import Tables
from tests.support.faults import stop_before_publishing
from tests.support.tables import make_df, read_rows, collect_sorted_tuples

SCHEMA = "name string, n int"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(Location(spark, str(tmp_path / "table")), SCHEMA, "name")


def test_table_is_readable_before_and_after_empty_write(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    table.append(make_df(spark, [], SCHEMA))
    assert collect_sorted_tuples(table.read()) == []
    assert table.read().columns == ["name", "n"]


def test_append_is_idempotent_per_batch_name(spark, table):
    for batch_name, n in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(make_df(spark, [("a", n)], SCHEMA), batch_name)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_tuples(table.read_batch("second")) == [("a", 2)]


def test_prepared_batch_is_visible_only_after_commit(spark, table):
    commit = table.prepare_append(make_df(spark, [("a", 1)], SCHEMA), "first")
    assert collect_sorted_tuples(table.read()) == []
    commit()
    table.prepare_append(make_df(spark, [("a", 2)], SCHEMA), "first")()
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_location_accepts_optional_uri_scheme(spark, tmp_path, prefix):
    (Location(spark, f"{prefix}{tmp_path}") / "a b%20c").write_text("kept")
    assert (tmp_path / "a b%20c").read_text() == "kept"


def test_append_rejects_path_traversal_in_batch_name(spark, table):
    with pytest.raises(ValueError, match="batch name"):
        table.append(make_df(spark, [], SCHEMA), "../elsewhere")


def test_failed_write_commits_nothing_and_can_be_retried(spark, table):
    df = spark.range(100).selectExpr("'a' AS name", "int(id) AS n")
    with pytest.raises(Exception, match="lost"):
        table.append(
            df.filter("n < 99 OR raise_error('lost') IS NULL"), "batch", clustered=True
        )
    assert table.read().count() == 0
    table.append(df, "batch")
    assert table.read().count() == 100


def test_partition_values_can_be_arbitrary_strings(spark, table):
    rows = [
        (name, n)
        for n, name in enumerate(["", "007", "7", "A", "a", "a/b=é%", "x" * 400])
    ]
    table.append(make_df(spark, rows, SCHEMA))
    assert collect_sorted_tuples(table.read()) == rows
    assert all(collect_sorted_tuples(table.read_part(row[0])) == [row] for row in rows)
    assert (
        collect_sorted_tuples(
            table.read_parts(make_df(spark, rows[1::2], SCHEMA)[["name"]])
        )
        == rows[1::2]
    )


def test_read_parts_prunes_other_partitions(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    for file in table.read_part("b").inputFiles():
        # Corrupt the file so that scanning this partition would fail.
        Path(file.removeprefix("file://")).write_text("not Parquet")
    partition_values_df = make_df(spark, [("a",), ("c",), ("absent",)], "name string")
    assert collect_sorted_tuples(table.read_parts(partition_values_df)) == [
        ("a", 1),
        ("c", 3),
    ]
    assert collect_sorted_tuples(table.read_parts(partition_values_df.limit(0))) == []


def get_input_files(table: StoredTable) -> set[str]:
    return set(table.read().inputFiles())


def test_rewrite_replaces_only_partitions_with_stale_rows(spark, table):
    table.append(make_df(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA), "old")
    table.append(make_df(spark, [("a", 4)], SCHEMA), "new")
    files_before = get_input_files(table)
    table.rewrite(
        table.read_located().filter("n = 1"), lambda df: df.withColumn("n", -df.n)
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", -2),
        ("a", -1),
        ("a", 4),
        ("b", 3),
    ]
    unchanged_df = table.read_part("b").union(table.read_batch("new"))
    assert get_input_files(table) & files_before == set(unchanged_df.inputFiles())
    (superseded_dir,) = table.superseded()
    assert collect_sorted_tuples(table.read_superseded(superseded_dir)) == [
        ("a", 1),
        ("a", 2),
    ]
    assert Path(superseded_dir.path).stat().st_mode & 0o077 == 0


@pytest.mark.parametrize("split_by", ["name", None])
def test_superseded_data_is_hidden_from_readers_and_safe_to_delete(
    spark, tmp_path, split_by
):
    table = StoredTable(Location(spark, str(tmp_path)), SCHEMA, split_by)
    table.append(make_df(spark, [("z", 9)], SCHEMA))
    table.replace(make_df(spark, [("a", 1), ("a", 2), ("a", 3), ("b", 1)], SCHEMA))
    for n in (1, 2):
        table.rewrite(
            table.read_located().filter(f"n = {n}"), methodcaller("where", f"n <> {n}")
        )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("name", "n")
    ) == [("a", 3)]
    assert pq.read_table(tmp_path, columns=["n"]).to_pylist() == [{"n": 3}]
    for superseded_dir in table.superseded():
        shutil.rmtree(superseded_dir.path)
    assert (collect_sorted_tuples(table.read()), table.superseded()) == ([("a", 3)], [])


@pytest.mark.parametrize("folder", ["_superseded", "batch=", "_done"])
def test_interrupted_swap_fails_reads_and_recovers_on_next_write(spark, table, folder):
    table.append(make_df(spark, [("a", 1), ("a", 2), ("b", 1), ("b", 3)], SCHEMA))
    with stop_before_publishing(table, folder):
        table.rewrite(table.read_located(), methodcaller("where", "n > 1"))
    with pytest.raises(RuntimeError, match="rerun"):
        table.read()
    table.append(make_df(spark, [("c", 4)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 3), ("c", 4)]


def test_compaction_preserves_column_added_by_schema_evolution(spark, table):
    table.append(make_df(spark, [("a",), ("b",)], "name string"))
    table.append(make_df(spark, [("a", 1, "x")], f"{SCHEMA}, note string"))
    assert collect_sorted_tuples(table.read()) == [("a", None), ("a", 1), ("b", None)]
    files_before = get_input_files(table)
    compact(table)
    assert collect_sorted_tuples(table.read(merge_schema=True))[:2] == [
        ("a", None, None),
        ("a", 1, "x"),
    ]
    assert (
        len(get_input_files(table)),
        len(get_input_files(table) & files_before),
    ) == (2, 1)


def test_versioned_table_can_read_every_version(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)), SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    for batch_name, n in [("first", 1), ("second-try", 2), ("first", 3)]:
        table.replace(make_df(spark, [("a", n)], SCHEMA), batch_name)
    assert table.names() == ["first", "second-try"]
    assert (
        collect_sorted_tuples(table.read(version=1)),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("a", 2)])


def test_scratch_dirs_are_private_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        file, *_ = materialize(spark.range(3)).inputFiles()
        scratch_dir = Path(file.removeprefix("file://")).parents[1]
        assert scratch_dir.stat().st_mode & 0o077 == 0
    assert not scratch_dir.exists()


def test_concurrent_actions_return_results_and_share_scratch_scope(spark):
    with scratch_scope():
        actions = [
            lambda: materialize(spark.range(3)).inputFiles()[0],
            lambda: "second",
        ]
        file, second_result = run_concurrently(spark, actions)
        assert Path(file.removeprefix("file://")).exists()
    assert (Path(file.removeprefix("file://")).exists(), second_result) == (
        False,
        "second",
    )


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or "/"
    assert all(
        checkpoint_dir in uri for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        folders.Scratch(spark, "test")


def test_csv_round_trip_preserves_strings_for_spark_and_stdlib_readers(spark, tmp_path):
    values = [
        "",
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#x",
        "\\N",
        "null",
    ]
    values += ["\t", "\x00", "\N{BOM}x", "😀\N{LINE SEPARATOR}", "long " * 50_000]
    rows = list(enumerate(values))
    path = tmp_path / "export"
    write_csv(make_df(spark, rows, "n int, text string"), str(path))
    assert (
        collect_sorted_tuples(read_csv(spark, str(path), "n int, text string")) == rows
    )

    csv.field_size_limit(10**6)
    parsed_rows = []
    for file in path.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            parsed_rows += [
                (int(row["n"]), row["text"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == rows


def test_registry_is_exported_as_ordered_documents(spark, awkward_dir, tmp_path):
    path = tmp_path / "registry"
    write_documents(Tables(spark, awkward_dir).form_registry, str(path), entries_each=4)
    entries = sorted(
        read_rows(awkward_dir, "form_registry"), key=lambda row: row["entry_no"]
    )
    form_ids = [entry["form_id"] for entry in entries]
    exported_df = read_documents(spark, str(path)).select("entry_pos", "form_id")
    assert collect_sorted_tuples(exported_df) == list(enumerate(form_ids, 1))
    (second_file,) = (path / "first_entry=5").glob("*.json")
    document = json.loads(second_file.read_text("utf-8"))
    assert list(document) == ["forms"]
    assert [entry["form_id"] for entry in document["forms"]] == form_ids[4:8]
