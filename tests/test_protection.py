"""Tests that shared data is de-identified and stays so. Answers, keys and salts are synthetic."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, inline, lit, transform

from askveil.functions.encryption import KeyRing
from askveil.functions.policies import FAIL_CLOSED, GUIDED, STANDARD
from askveil.jobs import curation, sharing
from askveil.jobs.intake import Intake
from askveil.jobs.protection import Protection
from askveil.operators.health import compute_daily_uptime
from askveil.operators.registry import get_current_forms
from askveil.operators.stored import curate
from askveil.queries.privacy import reidentify_for_follow_up
from askveil.sources.lake import Lake
from tests.support import clinic
from tests.support.clinic import BASE_TIME, entry, payload, make_raw_row
from tests.support.faults import stop_before_publishing
from tests.support.tables import (
    collect_dicts,
    make_df,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

KEY, SALT = b"a made-up key 16", "a made-up salt"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_registry(spark, *rule_attributes: dict):
    rules = [
        {"question_id": f"q{n}", "field_name": f"f{n}"} | attrs
        for n, attrs in enumerate(rule_attributes)
    ]
    return clinic.registry(spark, entry("visit", rules=rules))


def test_guided_policy_applies_configured_methods_and_fails_closed(spark):
    direct = {"sensitivity": "direct_identifier"}
    quasi = {"sensitivity": "quasi_identifier"}
    cases = [
        ({"deid_method": "hash"}, "hash", sha256("34")),
        ({"deid_method": "redact", "replacement": "(gone)"}, "redact", "(gone)"),
        ({"deid_method": "mask", "sensitivity": "non_sensitive"}, "mask", "****"),
        ({"deid_method": "encrypt"}, "encrypt", "[REDACTED]"),
        ({"deid_method": "generalize", "field_type": "age"}, "generalize", "30-39"),
        (
            {"deid_method": "generalize", "field_type": "date"},
            "generalize",
            "[GENERALIZED]",
        ),
        ({"deid_method": "Hash", "contains_phi": True}, "redact", "[REDACTED]"),
        (direct | {"deid_method": "none"}, "redact", "[REDACTED]"),
        (direct | {"link_records": True}, "hash", sha256("34")),
        (
            quasi | {"need_aggregates": True, "granularity": "range_5"},
            "generalize",
            "30-34",
        ),
        ({}, "none", "34"),
    ]
    registry = make_registry(
        spark, *(rule for rule, _, _ in cases), {"deid_method": "remove"}
    )
    raw_df = make_df(
        spark,
        [make_raw_row(1, "visit", {f"f{n}": "34" for n in range(12)})],
        "raw_responses",
    )
    fields_df = curate(raw_df, get_current_forms(registry), GUIDED).select(
        inline("fields")
    )
    assert [
        row[1:] for row in collect_sorted_tuples(fields_df["pos", "method", "value"])
    ] == [c[1:] for c in cases]


def test_lake_redacts_by_default_and_policy_downgrade_requires_opt_in(spark, lake):
    raw_df = make_df(spark, [make_raw_row(1, "visit", {})], "raw_responses")
    registry = clinic.registry(spark)

    def rebuild_and_get_email(**options: object) -> str:
        curation.rebuild_curated(lake, raw_df, registry, Protection(**options))
        ((email,),) = collect_sorted_tuples(
            spark.read.parquet(lake.curated.location.path)[["respondent_email"]]
        )
        return email

    assert rebuild_and_get_email() == "[REDACTED]"
    with pytest.raises(ValueError, match="leave the policy guided"):
        rebuild_and_get_email(policy=STANDARD)
    assert (
        rebuild_and_get_email(policy=STANDARD, allow_weaker=True) == "ann@mail.example"
    )
    assert (
        rebuild_and_get_email(policy=FAIL_CLOSED)
        == rebuild_and_get_email()
        == "[REDACTED]"
    )
    assert lake.protection.read()["policy"] == "fail-closed"


def test_each_batch_salts_encrypts_and_warns_exactly_once(spark, lake, tmp_path):
    keys = KeyRing(spark, {"k": KEY})
    rules = (
        {"contains_phi": True, "deid_method": method} for method in ("hash", "encrypt")
    )
    registry = make_registry(spark, *rules)
    intake = Intake(lake, registry, Protection(salt=SALT, keys=keys, key_id="k"))
    submission = payload("visit", q0="id", q1="secret", q9="x")
    batches = [clinic.deliveries(spark, {n: submission}) for n in (1, 2)]
    intake.process_deliveries(batches[0], "first")
    encrypted_before = collect_sorted_tuples(lake.encrypted.read())
    with stop_before_publishing(lake.warnings):
        intake.process_deliveries(batches[1], "second")
    for partial_options, expected_error in [
        ({"salt": SALT}, "encrypting"),
        ({"keys": keys, "key_id": "k"}, "salt"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            Intake(lake, registry, Protection(**partial_options)).process_deliveries(
                batches[1], "second"
            )
    intake.process_deliveries(batches[1], "second")

    expected_curated = [([sha256(f"{SALT}id"), "[REDACTED]"],)] * 2
    assert (
        collect_sorted_tuples(lake.curated.read().select("fields.value"))
        == expected_curated
    )
    decrypted_df = lake.encrypted.read().select(keys.decrypt(col("ciphertext")))
    assert collect_sorted_tuples(decrypted_df) == [("secret",)] * 2
    assert collect_sorted_tuples(lake.encrypted.read())[:1] == encrypted_before
    warnings_df = lake.warnings.read().select("delivery_id", "pos", "question_id")
    assert collect_sorted_tuples(warnings_df) == [(1, 3, "q9"), (2, 3, "q9")]
    curation.rebuild_curated(lake, lake.raw.read(), registry, Protection(salt=SALT))
    assert (
        collect_sorted_tuples(lake.curated.read().select("fields.value"))
        == expected_curated
    )

    salted_df = curate(lake.raw.read(), get_current_forms(registry), GUIDED, salt=SALT)
    salted_df.collect()
    file_contents = [
        str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.rglob("*.parquet")
    ]
    file_contents += map(Path.read_text, tmp_path.rglob("*.json"))
    assert (
        "made-up"
        not in "".join(file_contents) + salted_df._jdf.queryExecution().toString()
    )


def test_deliveries_are_deduplicated_without_extra_shuffle(large_spark, tmp_path):
    intake = Intake(Lake(large_spark, str(tmp_path)), clinic.registry(large_spark))
    deliveries = clinic.deliveries(large_spark, {1: payload("visit", q1="A")})
    intake.process_deliveries(deliveries, "first")
    plan = get_physical_plan(intake._new_deliveries(deliveries, "second"))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["delivery_id"] * 2


def test_audit_detects_faults_injected_into_curated_layer(spark, lake):
    registry = clinic.registry(spark)
    submissions = {n: payload("visit", q1="Ann", q2="5") for n in (1, 2)}
    Intake(lake, registry).process_deliveries(
        clinic.deliveries(spark, submissions), "posted"
    )

    def run_audit(batch_name: str) -> list[tuple]:
        input_dfs = lake.curated.read(), lake.raw.read(), registry
        findings_df = sharing.audit_shared_layer(lake, *input_dfs, batch_name)
        assert "Ann" not in str(collect_dicts(findings_df))
        return collect_sorted_tuples(findings_df["row_id", "finding", "records"])

    assert run_audit("clean") == []
    plaintext_fields = transform(
        "fields", lambda field: field.withField("value", lit("Ann"))
    )
    first_df = lake.curated.read().filter("delivery_id = 1")
    lake.curated.replace(
        first_df.union(first_df.withColumn("fields", plaintext_fields))
    )
    assert run_audit("planted") == [
        ("delivery:1", "differs", 1),
        ("delivery:1", "duplicate", 1),
        ("delivery:1", "leak", 1),
        ("delivery:2", "missing", 0),
    ]


def test_reidentification_requires_admin_and_logs_every_request(spark, lake):
    keys = KeyRing(spark, {"k": KEY})
    encrypt_exprs = (keys.encrypt(lit(value), lit("k")) for value in ("Ann", ""))
    valid, encrypted_empty = spark.range(1).select(*encrypt_exprs).first()
    cases = [
        (valid, "opened", "Ann"),
        (f"k:{valid[2:].upper()}", "opened", "Ann"),
        (encrypted_empty, "opened", ""),
        *(
            (corrupt, "damaged", None)
            for corrupt in (valid[:-2], valid[:-1], f"{valid} ", "k:", f"k:{valid}")
        ),
        *(
            (unknown, "no_key", None)
            for unknown in (None, "k", f" {valid}", f"K{valid[1:]}")
        ),
    ]
    response = {"form_id": "f", "row_id": "1"}
    rows = [
        response | {"answer_id": n, "ciphertext": case[0]}
        for n, case in enumerate(cases)
    ]
    encrypted_df = make_df(
        spark, [*rows, rows[0] | {"row_id": "2"}], lake.encrypted.schema
    )
    curated_rows = [
        {
            "form_id": "f",
            "row_id": row_id,
            "fields": [{"field_name": "rating", "value": row_id}],
        }
        for row_id in "112"
    ]
    input_dfs = encrypted_df, make_df(spark, curated_rows, lake.curated.schema)
    principals = [("boss", True), ("clerk", False)]
    grants_df = make_df(spark, principals, "principal_id string, is_admin boolean")

    def reidentify_as(principal_id: str) -> list[tuple]:
        result_df = sharing.reidentify(
            lake, *input_dfs, grants_df, principal_id, {"rating": ["1"]}, keys
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                result_df["answer_id", "outcome", "clear_value"]
            )
        ]

    assert reidentify_as("boss") == [case[1:] for case in cases]
    assert reidentify_as("clerk") == []
    audit_log_df = lake.report("reidentifications").read()
    assert collect_sorted_tuples(
        audit_log_df.groupBy("principal_id", "decision").count()
    ) == [
        ("boss", "answer_released", len(cases)),
        ("boss", "granted", 1),
        ("clerk", "refused", 1),
    ]
    assert "Ann" not in str(collect_dicts(audit_log_df))


def test_reidentified_sample_answers_match_raw_layer(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        """
        SELECT answer_id, regexp_matches(coalesce(ciphertext, ''), '^k20(19|2[0-6]):') AS has_key,
               json_extract_string(try_cast(r.fields_json AS JSON), '$[*].value') AS raw_values
        FROM encrypted_answers e
        SEMI JOIN (
            SELECT * FROM curated_responses WHERE json_valid(fields_json)
            AND regexp_matches(fields_json, '"overall_rating", ?"value": ?"[123]"')
        ) USING (form_id, raw_row_id)
        LEFT JOIN raw_responses r ON r.row_id = e.raw_row_id
        """,
    ).to_pylist()
    actual_by_id = {
        row["answer_id"]: row
        for row in collect_dicts(reidentify_for_follow_up(spark, sample_dir))
    }
    rows = [actual_by_id.pop(row["answer_id"]) | row for row in expected]
    assert not actual_by_id
    assert all((row["outcome"] != "no_key") == row["has_key"] for row in rows)
    decrypted_rows = [
        row for row in rows if row["outcome"] == "opened" and row["raw_values"]
    ]
    assert len(decrypted_rows) > 0.8 * len(rows)
    assert all(row["clear_value"] in row["raw_values"] for row in decrypted_rows)


def test_daily_uptime_is_null_for_day_without_telemetry(spark):
    rows = [
        {"logged_at": BASE_TIME.replace(day=day), "result_code": "200"}
        for day in (1, 3)
    ]
    uptime_df = compute_daily_uptime(make_df(spark, rows, "app_requests"))
    assert [row[1:] for row in collect_sorted_tuples(uptime_df)] == [
        (0, 1.0, True),
        (None,) * 3,
        (0, 1.0, True),
    ]
