"""Tests for curated rebuilds, encryption, audits and dashboards, using synthetic keys and data."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askveil.functions.encryption import KeyRing
from askveil.functions.policies import FAIL_CLOSED
from askveil.jobs import curation, dashboards, maintenance
from askveil.jobs.rotation import rotate_key
from askveil.operators import wide
from askveil.operators.privacy import audit_leaks
from askveil.operators.registry import get_current_forms
from askveil.operators.stored import curate, protected_responses
from askveil.operators.wide import build_form_table
from askveil.queries.common import load_raw_and_forms
from askveil.queries.protection import encrypt_fields
from askveil.queries.reporting import responses_wide
from askveil.sources.folders import Location
from tests.support import clinic, models
from tests.support.awkward import MAIN_FORM_ID, MAIN_FORM_COLUMNS
from tests.support.clinic import VISIT_RULES, entry, make_raw_row
from tests.support.faults import losing_shuffle_output, stop_before_publishing
from tests.support.tables import make_df, collect_sorted_tuples

KEYS = {"old": b"old made-up key!", "new": b"new made-up key!"}


@pytest.fixture
def raw(spark):
    rows = [
        make_raw_row(1, "visit", {"name": "Ann", "rating": " 5", "q3": "x"}),
        make_raw_row(2, "pending", {"name": "Bo"}),
        make_raw_row(3, "closed", {"name": "Cy"}, target_table="archive"),
        make_raw_row(4, "staff", {"rating": "high"}, target_table="staff"),
    ]
    return make_df(spark, rows, "raw_responses")


def shared(lake) -> list[tuple]:
    return collect_sorted_tuples(lake.curated.read().select("row_id", "fields.value"))


def test_rebuild_overwrites_curated_layer(spark, lake, raw):
    curation.rebuild_curated(lake, raw, clinic.registry(spark))
    assert len(shared(lake)) == 3
    curation.rebuild_curated(lake, raw, clinic.registry(spark, entry("pending")))
    assert shared(lake) == [("2", ["[REDACTED]"])]


def test_recuration_updates_only_edited_forms(spark, lake, raw):
    curation.rebuild_curated(lake, raw, clinic.registry(spark))
    edited_df = clinic.registry(
        spark,
        entry(
            "visit", rules=[*VISIT_RULES, {"question_id": "q3", "field_name": "note"}]
        ),
        entry("closed", rules=VISIT_RULES[1:]),
    )
    report_df = curation.recurate_forms(
        lake, raw, edited_df, edited_df.select("form_id")
    )
    assert shared(lake) == [("1", ["[REDACTED]", " 5", "x"]), ("2", ["[REDACTED]"])]
    assert collect_sorted_tuples(report_df) == [
        ("closed", 1, 0, 0, 1, 0),
        ("visit", 1, 1, 1, 0, 0),
    ]


def test_audit_detects_leaks_from_permissive_rules(spark, raw):
    permissive_rules = [
        {"question_id": q, "field_name": f} for q, f in [("q1", "name"), ("q3", "note")]
    ]
    permissive_forms_df = get_current_forms(
        clinic.registry(spark, entry("visit", rules=permissive_rules))
    )
    forms_df = get_current_forms(clinic.registry(spark))
    audit_df = audit_leaks(raw, protected_responses(raw, permissive_forms_df), forms_df)
    assert collect_sorted_tuples(audit_df) == [("visit", 1, 1, 1, 1, 1, False)]


def test_fail_closed_audit_flags_only_already_generalized_dates(spark, sample_dir):
    already_generalized = [
        value
        for _, _, rule, value in models.iter_classified_fields(sample_dir)
        if (rule["deid_method"], rule["field_type"]) == ("generalize", "date")
        and re.fullmatch(r"\d{4}-\d\d", value)
    ]
    raw_df, forms_df = load_raw_and_forms(spark, sample_dir)
    audit_df = audit_leaks(
        raw_df, curate(raw_df, forms_df, FAIL_CLOSED, curate_all=True), forms_df
    )
    totals_df = audit_df.groupBy().sum(
        "leaked_values", "unclassified_shared", "clear_addresses"
    )
    assert collect_sorted_tuples(totals_df) == [(len(already_generalized), 0, 0)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_encrypted_fields_round_trip_only_with_correct_key(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_tuples(encrypt_fields(spark, data_dir))
    assert [row[:4] + row[5:] for row in rows] == sorted(
        (row["row_id"], pos, rule["field_name"], "k1", value, None)
        for row, pos, rule, value in models.iter_classified_fields(data_dir)
        if rule["deid_method"] == "encrypt"
    )
    assert (
        len({row[4] for row in rows if re.fullmatch("k1:[0-9a-f]+", row[4])})
        == len(rows)
        > 0
    )


def test_query_plans_do_not_expose_encryption_keys(spark):
    encrypted_df = spark.range(1).select(
        KeyRing(spark, KEYS).encrypt(lit("x"), lit("old"))
    )
    encrypted_df.collect()
    plans = encrypted_df._jdf.queryExecution().toString().lower()
    assert "made-up" not in plans
    assert KEYS["old"].hex() not in plans


def test_rotation_requires_new_key_and_skips_already_rotated_values(spark, lake):
    store = lake.encrypted
    key_ring = KeyRing(spark, KEYS)
    rows = [
        {"row_id": "1", "key_id": "old", "value": " é "},
        {"row_id": "2", "key_id": "new", "value": ""},
    ]
    answers_df = make_df(spark, rows, f"{store.schema}, value string")
    curation.encrypt_answers(store, answers_df, key_ring)
    original_rows = collect_sorted_tuples(store.read())
    assert "value" not in store.read(merge_schema=True).columns

    with pytest.raises(ValueError, match="no key 'new'"):
        rotate_key(store, KeyRing(spark, {"old": KEYS["old"]}), "new")
    with stop_before_publishing(store):
        rotate_key(store, key_ring, "new")
    assert collect_sorted_tuples(store.read()) == original_rows

    rotate_key(store, key_ring, "new")
    files = store.read().inputFiles()
    rotate_key(store, key_ring, "new")
    assert store.read().inputFiles() == files
    assert collect_sorted_tuples(store.read())[1] == original_rows[1]
    plaintext = KeyRing(spark, {"new": KEYS["new"]}).decrypt(col("ciphertext"))
    assert collect_sorted_tuples(store.read().select("row_id", plaintext)) == [
        ("1", " é "),
        ("2", ""),
    ]


def test_wide_table_schema_is_derived_from_rules(spark, raw):
    age_rule = {
        "contains_phi": True,
        "deid_method": "generalize",
        "data_type": "integer",
    }
    rules = [*VISIT_RULES, {"question_id": "q3", "field_name": "row_id"} | age_rule]
    forms_df = get_current_forms(clinic.registry(spark, entry("visit", rules=rules)))
    wide_df = build_form_table(raw, forms_df, "visit")
    expected_types = {"name": "string", "rating": "bigint", "row_id_answer": "string"}
    assert wide_df.dtypes[3:] == list(expected_types.items())
    assert collect_sorted_tuples(wide_df) == [
        (1, "1", clinic.BASE_TIME, "[REDACTED]", 5, "[GENERALIZED]")
    ]


def test_main_form_derived_schema_matches_dashboard_schema(spark, sample_dir):
    expected_df = responses_wide(spark, sample_dir, MAIN_FORM_ID, MAIN_FORM_COLUMNS)
    assert dict(responses_wide(spark, sample_dir).dtypes) == dict(expected_df.dtypes)


def test_publish_writes_only_changed_dashboard_tables(spark, raw, tmp_path):
    forms_df = get_current_forms(clinic.registry(spark))
    store = dashboards.Dashboards(Location(spark, str(tmp_path)))

    def publish(condition: str) -> int:
        return store.publish(protected_responses(raw.filter(condition), forms_df))

    assert publish("true") == 3
    files = set(tmp_path.rglob("*"))
    staff_files = store.table("staff").inputFiles()
    assert publish("true") == 0
    assert set(tmp_path.rglob("*")) == files
    assert publish("row_id IN (1, 4)") == 1
    assert store.table("staff").inputFiles() == staff_files
    partitions = {path.name for path in tmp_path.glob("layout=*/_part=*")}
    assert partitions == {"_part=staff", "_part=visits"}


def test_each_dashboard_table_has_only_its_own_columns(spark, raw, tmp_path):
    rules = [*VISIT_RULES, {"question_id": "q3", "field_name": "Any ideas?"}]
    forms_df = get_current_forms(
        clinic.registry(spark, entry("visit", rules=rules), entry("staff"))
    )
    store = dashboards.Dashboards(Location(spark, str(tmp_path)))
    for df in (raw.filter("row_id = 4"), raw):
        store.publish(protected_responses(df, forms_df))

    def get_field_columns(name: str) -> list[str]:
        return [column for column in store.table(name).columns if column[0] != "_"]

    assert (get_field_columns("visits"), get_field_columns("staff")) == (
        ["name", "rating"],
        ["rating"],
    )
    other_fields_df = store.table("visits").select(
        "_other_fields.field_name", "_other_fields.value"
    )
    assert collect_sorted_tuples(other_fields_df) == [(["Any ideas?"], ["x"])]
    assert [row[:2] for row in collect_sorted_tuples(store.profile())] == [
        ("staff", "rating"),
        ("visits", "name"),
        ("visits", "rating"),
    ]


def make_records(spark: SparkSession, num_rows: int, table: str) -> DataFrame:
    """Build records with a single field named after their target table.

    `table` is a SQL expression for the suffix of each record's target table name.
    """
    return spark.range(num_rows).selectExpr(
        "id AS row_id",
        f"concat('t', {table}) AS target_table",
        "'visit' AS form_id",
        "'' AS response_id",
        "timestamp(NULL) AS submitted_at",
        "timestamp_seconds(id) AS ingested_at",
        "array(struct(target_table AS field_name, string(id % 7) AS value)) AS fields",
    )


def test_spark_job_count_is_independent_of_layout_count(spark, tmp_path):
    def count_jobs(num_layouts: int) -> int:
        store = dashboards.Dashboards(
            Location(spark, job_group := f"{tmp_path}/{num_layouts}")
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        assert store.publish(make_records(spark, num_layouts, "id")) == num_layouts
        assert collect_sorted_tuples(store.profile()) == sorted(
            (f"t{n}", f"t{n}", 1, 1, 1) for n in range(num_layouts)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(10) == count_jobs(1_000) > 0


def test_large_table_write_is_parallel_and_tolerates_task_retries(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide, "FILE_BYTES", 200_000)
    store = dashboards.Dashboards(Location(large_spark, str(tmp_path)))
    with losing_shuffle_output(large_spark):
        store.publish(make_records(large_spark, 30_000, "least(id, 2)"))
    assert len(store.table("t2").inputFiles()) > 4
    assert collect_sorted_tuples(store.profile())[2] == ("t2", "t2", 29_998, 29_998, 7)
    assert store.superseded() == []


def test_refresh_reads_only_tables_with_changed_files(
    spark, lake, tmp_path, monkeypatch
):
    store = dashboards.Dashboards(Location(spark, str(tmp_path / "dashboards")))
    forms_df = get_current_forms(clinic.registry(spark))
    original_table_cells = dashboards.table_cells

    def append_record(row_id: int, table: str) -> None:
        rows = [make_raw_row(row_id, "visit", {"rating": "5"}, target_table=table)]
        lake.curated.append(curate(make_df(spark, rows, "raw_responses"), forms_df))

    def refresh_and_track_io() -> tuple[list[str], int]:
        tables_read = []

        def spy_table_cells(df):
            tables_read.extend(
                name
                for (name,) in collect_sorted_tuples(
                    df.select("target_table").distinct()
                )
            )
            return original_table_cells(df)

        monkeypatch.setattr(dashboards, "table_cells", spy_table_cells)
        return tables_read, store.refresh(lake.curated)

    append_record(1, "east")
    append_record(2, "west")
    assert refresh_and_track_io() == (["east", "west"], 2)
    append_record(3, "west")
    assert refresh_and_track_io() == (["west"], 1)
    maintenance.compact(lake.curated)
    assert refresh_and_track_io() == (["west"], 0)

    east_df = lake.curated.read_located().filter("target_table = 'east'")
    lake.curated.rewrite(east_df, lambda df: df.limit(0))
    assert refresh_and_track_io() == ([], 0)
    assert collect_sorted_tuples(store.profile()) == [("west", "rating", 2, 2, 1)]
