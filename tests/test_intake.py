"""Tests for intake output, including reruns and interrupted batches. All answers are synthetic."""

import json

import pytest

from askveil.functions.policies import FAIL_CLOSED
from askveil.jobs import curation
from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import import_legacy_tables
from askveil.jobs.protection import Protection
from askveil.operators.layers import TEXT_COLUMNS
from tests.support import clinic
from tests.support.clinic import BASE_TIME, entry, payload
from tests.support.faults import stop_before_publishing
from tests.support.tables import collect_dicts, make_df, collect_sorted_tuples

PAYLOADS = {
    1: payload("visit", "resp-1", q1="Ann Lee", q99="stray", q2="5"),
    2: payload("visit", "raw-77", q99="only stray"),
    3: payload("staff", "resp-3", q2="4"),
    4: payload("pending", q1="Bo"),
    5: payload("unknown", q1="Cy"),
    6: payload("visit"),
    7: '{"answers": 5}',
    8: "not json",
}


def sizes(lake) -> list[int]:
    tables = (lake.raw, lake.curated, lake.rejected, lake.outcomes)
    return [table.read().count() for table in tables]


def get_fields_by_response(table) -> dict[str, list]:
    rows = collect_sorted_tuples(table.select("response_id", "fields_json"))
    return {
        response_id: [tuple(field.values()) for field in json.loads(fields_json)]
        for response_id, fields_json in rows
    }


def test_routes_deliveries_to_expected_tables(spark, lake):
    Intake(lake, clinic.registry(spark)).process_deliveries(
        clinic.deliveries(spark, PAYLOADS), "b"
    )

    assert collect_sorted_tuples(
        lake.outcomes.read().select("delivery_id", "status_code", "message")
    )[2:] == [
        (3, 200, "Response processed successfully"),
        (4, 403, "Form 'pending' is not active (status: pending_review)"),
        (5, 404, "Unknown form_id: unknown"),
        (6, 400, "answers array must not be empty"),
        (7, 400, "Payload validation failed: 2 error(s)"),
        (8, 400, "Invalid JSON in request body"),
    ]
    raw, curated = (
        get_fields_by_response(lake.table(f"visits_{layer}"))
        for layer in ("raw", "curated")
    )
    (surrogate_id,) = raw.keys() - {"resp-1", "raw-77"}
    assert raw == {
        "resp-1": [("name", "Ann Lee"), ("q99", "stray"), ("rating", "5")],
        surrogate_id: [("q99", "only stray")],
    }
    assert curated == {
        "resp-1": [("name", "[REDACTED]"), ("rating", "5")],
        surrogate_id: [],
    }
    assert lake.table("staff_raw").dtypes == [(name, "string") for name in TEXT_COLUMNS]
    assert (lake.table("staff_raw").count(), lake.table("staff_curated").count()) == (
        1,
        0,
    )
    rejected_payloads = dict(
        collect_sorted_tuples(lake.rejected.read().select("delivery_id", "payload"))
    )
    assert rejected_payloads == {
        delivery_id: PAYLOADS[delivery_id] for delivery_id in range(4, 9)
    }
    assert "Ann" not in str(collect_dicts(lake.outcomes.read(merge_schema=True)))


def test_deduplicates_deliveries_across_reruns_and_batches(spark, lake):
    intake = Intake(lake, clinic.registry(spark))
    deliveries_df = clinic.deliveries(spark, PAYLOADS)
    intake.process_deliveries(deliveries_df.union(deliveries_df), "first")
    intake.process_deliveries(deliveries_df, "first")
    assert sizes(lake) == [3, 2, 5, 8]
    intake.process_deliveries(
        clinic.deliveries(spark, PAYLOADS | {9: PAYLOADS[1]}), "second"
    )
    assert sizes(lake) == [4, 3, 5, 9]


def test_interrupted_batch_resumes_with_original_registry_version(spark, lake):
    lake.registry.replace(clinic.registry(spark))
    intake = Intake(lake)
    deliveries_df = clinic.deliveries(spark, PAYLOADS)
    with stop_before_publishing(lake.curated):
        intake.process_deliveries(deliveries_df, "cut")
    assert sizes(lake) == [3, 0, 5, 0]

    lake.registry.replace(
        clinic.registry(spark, entry("visit", "inactive"), entry("pending"))
    )
    with pytest.raises(RuntimeError, match="'cut' must be run again"):
        intake.process_deliveries(deliveries_df, "other")
    intake.process_deliveries(deliveries_df, "cut")
    assert sizes(lake) == [3, 2, 5, 8]
    accepted_df = lake.outcomes.read().filter("status_code = 200")
    assert collect_sorted_tuples(
        accepted_df.select("delivery_id", "registry_version")
    ) == [(1, 1), (2, 1), (3, 1)]
    ingestion_times = [
        collect_sorted_tuples(lake.table(f"visits_{layer}").select("ingested_at"))
        for layer in ("raw", "curated")
    ]
    assert ingestion_times[0] == ingestion_times[1]


def test_missing_registry_raises_without_rejecting_deliveries(spark, lake):
    with pytest.raises(FileNotFoundError, match="no registry"):
        Intake(lake).process_deliveries(clinic.deliveries(spark, PAYLOADS), "b")
    assert sizes(lake) == [0, 0, 0, 0]


def test_curated_rebuild_matches_intake_output(spark, lake):
    registry_df = clinic.registry(spark)
    intake = Intake(lake, registry_df, Protection(FAIL_CLOSED, curate_all=True))
    intake.process_deliveries(clinic.deliveries(spark, PAYLOADS), "b")
    ingested_rows = collect_sorted_tuples(lake.curated.read())
    curation.rebuild_curated(lake, lake.raw.read(), registry_df)
    assert collect_sorted_tuples(lake.curated.read()) == ingested_rows
    assert len(ingested_rows) == 3
    assert "@" not in str(ingested_rows)


def test_passthrough_response_can_use_submit_date_from_body(spark, lake):
    payloads = {
        n: json.dumps(
            {"form_id": "visit", "raw_response": {"submitDate": date, "q2": "5"}}
        )
        for n, date in enumerate(["2026-01-01T08:00:00Z", "yesterday"])
    }
    intake = Intake(lake, clinic.registry(spark), use_submit_date=True)
    intake.process_deliveries(clinic.deliveries(spark, payloads), "b")
    assert collect_sorted_tuples(
        lake.raw.read().select("delivery_id", "submitted_at")
    ) == [
        (0, "2026-01-01T08:00:00+00:00"),
        (1, BASE_TIME.isoformat()),
    ]


def test_replay_recovers_rejected_response_exactly_once(spark, lake):
    Intake(lake, clinic.registry(spark)).process_deliveries(
        clinic.deliveries(spark, PAYLOADS), "b"
    )
    for batch in ("replay-1", "replay-2"):
        Intake(lake, clinic.registry(spark, entry("pending"))).replay_rejected(batch)
        assert sizes(lake)[:3] == [4, 3, 5]


def test_failed_webhook_notice_emits_one_alert(spark, lake):
    body = '{"responseId": "1", "q1": "Ann"}'
    source_df = make_df(
        spark,
        [(f, "1", BASE_TIME, body) for f in ("visit", "closed")],
        "source_responses",
    )
    entries = [
        {"resource_data": {"response_id": response_id}} for response_id in ("1", "gone")
    ]
    notice_rows = [(1, "visit", BASE_TIME, entries), (2, "closed", BASE_TIME, entries)]
    for batch in ("first", "again"):
        intake = Intake(lake, clinic.registry(spark))
        intake.process_notices(
            make_df(spark, notice_rows, "webhook_notices"), source_df, batch
        )
    assert sizes(lake) == [1, 1, 1, 2]
    error = "Form 'closed' is not active (status: inactive)"
    assert collect_sorted_tuples(lake.report("response_alerts").read()) == [
        ("response", "notice:2/1", BASE_TIME, 403, error, "closed", "Closed", "1")
    ]


def test_backfill_inserts_only_missing_responses_after_interruption(spark, lake):
    existing_rows = [clinic.make_raw_row(1, "visit", {"name": "Old"})]
    import_legacy_tables(lake, make_df(spark, existing_rows, "raw_responses"))
    intake = Intake(lake, clinic.registry(spark))
    source_rows = [
        ("visit", response_id, BASE_TIME, '{"q1": "New"}')
        for response_id in ("1", "2", "raw-3")
    ]
    with stop_before_publishing(lake.curated):
        intake.backfill(make_df(spark, source_rows, "source_responses"), "first")
    for batch in ("first", "again"):
        intake.backfill(make_df(spark, source_rows, "source_responses"), batch)
        assert sizes(lake) == [3, 2, 0, 2]
    assert get_fields_by_response(lake.table("visits_raw"))["1"] == [("name", "Old")]


def test_history_replay_applies_point_in_time_rules(spark, lake):
    timestamps = [BASE_TIME, BASE_TIME.replace(hour=13)]
    rows = [
        (n, ts, payload("visit", str(n), q2="5", q3="x"))
        for n, ts in enumerate(timestamps)
    ]
    requests_df = clinic.requests(
        spark,
        clinic.upsert("visit", "q2", "score", contains_phi=True, deid_method="redact"),
        clinic.upsert("visit", "q3", "note"),
    )
    intake = Intake(lake, clinic.registry(spark))
    intake.replay_history(make_df(spark, rows, "deliveries"), requests_df, "b")
    assert get_fields_by_response(lake.table("visits_curated")) == {
        "0": [("rating", "5")],
        "1": [("score", "[REDACTED]"), ("note", "x")],
    }
    assert get_fields_by_response(lake.table("visits_raw"))["0"] == [
        ("rating", "5"),
        ("q3", "x"),
    ]
