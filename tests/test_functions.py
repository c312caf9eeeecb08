"""Unit tests for column expressions. All personal data is synthetic."""

import hashlib
import uuid
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from askveil.functions import generalize, policies, text, times
from askveil.functions.arrays import record
from askveil.functions.encryption import KeyRing
from askveil.functions.urls import form_id_in
from askveil.operators import columns
from askveil.operators.retention import subtract_months
from askveil.sources.schemas import RULE
from tests.support.tables import collect_dicts, make_df, collect_sorted_tuples


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def check(spark, expression, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(collect_sorted_tuples(df.select("value", expression(col("value")))))
        == cases
    )


def test_integer_parsing(spark):
    cases = {" 42\t\n": 42, "+7": 7, "-007": -7, "9" * 18: int("9" * 18)}
    check(
        spark,
        text.integer,
        cases | dict.fromkeys(["", "4.5", "3_4", "٣", "1" * 19, None]),
    )


def test_timestamp_parsing(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    cases = {
        "2025-03-09T12:00:00": noon,
        "2025-03-09T17:30:00+05:30": noon,
        "2025-03-08T12:01:00-23:59": noon,
        "2025-03-09T12:00:00.1234567Z": noon.replace(microsecond=123456),
        "2025-03-09T02:30:00": noon.replace(hour=2, minute=30),
    }
    invalid_values = [
        "2025-02-30T00:00:00",
        "2025-03-09",
        "2025-03-09T12:00",
        "2025-03-09T12:00:60",
    ]
    invalid_values += [
        "2025-03-09T12:00:00\n",
        "2025-03-09T12:00:00+0100",
        "0000-01-01T00:00:00",
        "",
    ]
    check(spark, times.instant, cases | dict.fromkeys(invalid_values))


def test_iso_formatting_and_utc_date_extraction(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    in_dst_gap = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    iso_cases = {
        before_epoch: "1969-12-31T23:59:59.5+00:00",
        in_dst_gap: "2025-03-09T02:30:00+00:00",
    }
    check(spark, times.iso_text, iso_cases, "timestamp")
    check(spark, times.utc_day, {ts: ts.date() for ts in iso_cases}, "timestamp")


def test_window_is_start_inclusive_and_end_exclusive(spark):
    start = datetime(2026, 3, 1, 10, 15, tzinfo=UTC)
    duration = timedelta(minutes=15)
    cases = {start: start, start - timedelta(microseconds=1): start - duration}
    check(spark, lambda ts: times.window_start(ts, duration), cases, "timestamp")


def test_leading_date_parsing(spark):
    cases = {" 2024-02-29T10": date(2024, 2, 29), "2025-02-29": None, "2024-2-9": None}
    check(spark, times.leading_date, cases)


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(datetime(2026, 3, 31), 13) == datetime(2025, 2, 28)
    assert subtract_months(datetime(2026, 1, 1), 1) == datetime(2025, 12, 1)


def test_stable_uuid_is_valid_uuid4(spark):
    ((generated,),) = collect_sorted_tuples(
        spark.range(1).select(text.stable_uuid(lit("delivery:1")))
    )
    assert str(uuid.UUID(generated)) == generated
    assert uuid.UUID(generated).version == 4


def test_extracts_form_id_from_url(spark):
    cases = {
        "https://forms.example/p?id=abc123&origin=shell": "abc123",
        "https://forms.example/r/old?note=a b&id=&id=a%3D+b%zz&id=c": "a= b%zz",
        "https://forms.example/p?id=%C3%A9": "é",
        "https://forms.example/r/Ab_c-9/x#top?id=no": "Ab_c-9",
        "forms.example/r/abc?id=": "abc",
    }
    invalid_urls = [
        "https://example.com/not-a-form",
        "https://r/abc",
        "/p?next=/r/a",
        "/p?ID=a&fid=b",
    ]
    check(spark, form_id_in, cases | dict.fromkeys(invalid_urls))


@pytest.mark.parametrize(
    ("precision", "cases"),
    [
        (
            "date",
            {
                "1990-12-25T08:00:00Z": "1990-12",
                "2024-99x": "2024-99",
                " 2024-01": None,
            },
        ),
        (
            "age",
            {
                "34": "30-39",
                "0": "0-9",
                "104": "100-109",
                "-5": "-10--1",
                " 3_4": "30-39",
            },
        ),
        ("age", {"N/A": None, "34.5": None, "3__4": None, "_3": None, "": None}),
        ("year", {"1987-05-21": "1987", "1987-13-01": None}),
        ("quarter", {"1987-05-21": "1987-Q2", "1987": None}),
        ("month", {" 1987-05-21 10:00": "1987-05"}),
        ("decade", {"46": "40-49", "-1": "-10--1", "4_6": None}),
        ("range_5", {"46": "45-49", "-1": "-5--1"}),
        ("prefix_3", {"V6B 3K9": "V6B", "v 6": "v6"}),
        ("prefix_4", {"V6B 3K9": "V6B3"}),
    ],
)
def test_generalizers(spark, precision, cases):
    check(
        spark, (generalize.BY_FIELD_TYPE | generalize.BY_GRANULARITY)[precision], cases
    )


PHI = {"contains_phi": True}
RULES_AND_VALUES = [
    (PHI | {"deid_method": "hash"}, "Ann"),
    ({"deid_method": "hash"}, "Ann"),
    (PHI | {"deid_method": "Hash"}, "Ann"),
    (PHI | {"deid_method": "redact", "replacement": "-"}, ""),
    (PHI | {"deid_method": "mask"}, "Ann"),
    (PHI | {"deid_method": "generalize", "field_type": "age"}, "N/A"),
    (
        PHI
        | {"deid_method": "generalize", "field_type": "age", "granularity": "range_5"},
        "37",
    ),
    ({"sensitivity": "direct_identifier", "link_records": True}, "Ann"),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("standard", ["#", "Ann", "Ann", "[REDACTED]", "Ann", "N/A", "30-39", "Ann"]),
        ("blanking", ["#", "Ann", "Ann", "-", "****", "N/A", "30-39", "Ann"]),
        (
            "granular",
            ["#", "Ann", "Ann", "[REDACTED]", "Ann", "[GENERALIZED]", "35-39", "Ann"],
        ),
        (
            "fail-closed",
            ["#", "Ann", "[REDACTED]", "[REDACTED]", "****", "[GENERALIZED]", "30-39"]
            + ["[REDACTED]"],
        ),
        (
            "guided",
            ["#", "#", "[REDACTED]", "-", "****", "[GENERALIZED]", "35-39", "#"],
        ),
    ],
)
def test_deidentification_policies(spark, name, expected):
    policy = policies.POLICIES[name]
    df = make_df(spark, RULES_AND_VALUES, f"rule {RULE}, value string")
    protected_col = policy.protect(
        col("value"), record(**policy.treatment(col("rule")))
    )
    actual = [
        row["shared"] for row in collect_dicts(df.select(protected_col.alias("shared")))
    ]
    assert actual == [sha256("Ann") if value == "#" else value for value in expected]


def test_column_operators_transform_only_selected_columns(spark):
    df = make_df(spark, [("Zoë ", 34, "x")], "name string, age int, note string")
    phi_cols = ["name", "age"]
    assert collect_sorted_tuples(columns.hash_columns(df, phi_cols)) == [
        (sha256("Zoë "), sha256("34"), "x")
    ]
    assert collect_sorted_tuples(columns.hash_columns(df, ["name"], lit("s"))) == [
        (sha256("sZoë "), 34, "x")
    ]
    assert collect_sorted_tuples(columns.redact_columns(df, ["name"])) == [
        ("[REDACTED]", 34, "x")
    ]
    generalized_df = columns.generalize_columns(df, phi_cols, "age")
    assert collect_sorted_tuples(generalized_df) == [("[GENERALIZED]", "30-39", "x")]
    assert collect_sorted_tuples(
        columns.generalize_columns(df, phi_cols, "age", True)
    ) == [("Zoë ", "30-39", "x")]

    keys = KeyRing(spark, {"k": b"a made-up secret"})
    encrypted_df = columns.encrypt_columns(df, phi_cols, keys, "k")
    assert "Zo" not in str(collect_sorted_tuples(encrypted_df))
    assert collect_sorted_tuples(
        columns.decrypt_columns(encrypted_df, phi_cols, keys)
    ) == [("Zoë ", "34", "x")]
