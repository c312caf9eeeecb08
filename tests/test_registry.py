"""Tests for registry job output, including idempotency and recovery from interrupted runs."""

import json

import pytest

from askveil.functions.rules import lacks_known_method
from askveil.functions.policies import POLICIES
from askveil.jobs import registry as jobs
from askveil.operators.registry import get_current_forms
from askveil.operators.registry_changes import activate
from askveil.operators.registry_files import load_files, find_schema_errors
from askveil.operators.stored import curate
from askveil.sources.registry_documents import read_uploads, write_documents
from askveil.sources.tables import Tables
from tests.support import clinic, models
from tests.support.clinic import BASE_TIME, entry, register, upsert
from tests.support.faults import stop_before_publishing
from tests.support.tables import collect_dicts, make_df, collect_sorted_tuples


def read_latest_registry(lake, *columns: str) -> list[tuple]:
    """Return the given columns from the latest registry version, ordered by entry number."""
    return [
        row[1:]
        for row in collect_sorted_tuples(
            lake.registry.read().selectExpr("entry_no", *columns)
        )
    ]


def test_registration_appends_each_new_form_once(spark, lake):
    requests = clinic.requests(
        spark,
        register("zeta", "Yes", " Ward 3: Pain! "),
        register("visit", False),
        register("alpha", False),
        register("zeta", False),
        ("register", {"has_phi": True}),
    )
    jobs.register_forms(lake, clinic.registry(spark, entry("visit")), requests, "first")
    assert read_latest_registry(
        lake, "form_id", "form_name", "target_table", "status", "size(field_rules)"
    ) == [
        ("visit", "Visit", "visits", "active", 2),
        ("zeta", "Ward 3: Pain!", "ward_3_pain", "pending_review", 0),
        ("alpha", "alpha", "alpha", "active", 0),
    ]
    alerts_df = lake.report("registration_alerts").read().select("source_id", "error")
    assert collect_sorted_tuples(alerts_df) == [(5, "Missing required field: form_url")]

    jobs.register_forms(lake, lake.registry.read(), requests, "again")
    assert collect_sorted_tuples(lake.registry.read()) == collect_sorted_tuples(
        lake.registry.read(version=1)
    )


def test_activation_updates_only_status_of_valid_forms(spark, lake):
    unprotected_rules = [
        {"question_id": "q1", "field_name": "name", "contains_phi": True}
    ]
    entries = [
        entry("ready", "pending_review"),
        entry("unready", "pending_review", unprotected_rules),
        entry("closed", "inactive"),
    ]
    requests = clinic.requests(
        spark, *(("activate", {"form_id": e["form_id"]}) for e in entries)
    )
    expected = collect_sorted_tuples(
        clinic.registry(spark, entry("ready"), *entries[1:])
    )

    outcomes_df = jobs.activate_forms(
        lake, clinic.registry(spark, *entries), requests, "first"
    )
    assert [row[2::2] for row in collect_sorted_tuples(outcomes_df)] == [
        (200, None),
        (400, "name"),
        (400, None),
    ]
    assert collect_sorted_tuples(lake.registry.read()) == expected
    outcomes_df = jobs.activate_forms(lake, lake.registry.read(), requests, "again")
    assert collect_sorted_tuples(outcomes_df)[0][3] == "already active"
    assert collect_sorted_tuples(lake.registry.read()) == expected


def test_strict_activation_rejects_unknown_deid_method(spark):
    rules = [clinic.VISIT_RULES[0] | {"deid_method": "Hash"}]
    registry = clinic.registry(spark, entry("f", "pending_review", rules))
    requests = clinic.requests(spark, ("activate", {"form_id": "f"}))
    assert activate(registry, requests).outcomes.first()["status_code"] == 200
    assert (
        activate(registry, requests, lacks_known_method).outcomes.first()["status_code"]
        == 400
    )


def test_removal_and_purge_report_flows_to_delete(spark, lake):
    registry = clinic.registry(
        spark, entry("b"), entry("visit"), entry("a"), entry("visit")
    )
    flows_df = make_df(
        spark, [(1, "Intake - Visit", None), (2, "Intake - A", None)], "deployed_flows"
    )
    raw_df = make_df(spark, [], "raw_responses")
    requests = [("remove", {"form_id": "visit"})]
    deletion_report = lake.report("flows_to_delete")

    jobs.remove_forms(
        lake, registry, clinic.requests(spark, *requests), flows_df, raw_df, "remove"
    )
    assert read_latest_registry(lake, "form_id") == [("b",), ("a",)]
    assert collect_sorted_tuples(deletion_report.read_batch("remove")) == [
        (1, "Intake - Visit", None)
    ]

    with pytest.raises(ValueError, match="must be confirmed"):
        jobs.purge_registry(lake, lake.registry.read(), flows_df, raw_df, "purge")
    assert lake.registry.version() == 1
    jobs.purge_registry(
        lake, lake.registry.read(), flows_df, raw_df, "purge", confirmed=True
    )
    assert collect_sorted_tuples(lake.published_registry()) == []
    assert collect_sorted_tuples(deletion_report.read_batch("purge")) == [
        (2, "Intake - A", None)
    ]


def test_edits_preserve_rule_order_and_other_attributes(spark, lake):
    requests = clinic.requests(
        spark,
        ("edit", {"form_id": "visit", "action": "deprecate", "question_id": "q9"}),
        upsert("visit", "q9", "late"),
        upsert("visit", "q0", "later"),
        upsert("visit", "q2", "score"),
        upsert("nowhere", "q1", "name"),
    )
    jobs.edit_rules(
        lake, clinic.registry(spark, entry("visit"), entry("visit")), requests, "b"
    )
    assert read_latest_registry(
        lake, "field_rules.field_name", "field_rules[1].data_type"
    ) == [
        (["name", "rating"], "integer"),
        (["name", "score", "late", "later"], "integer"),
    ]
    assert collect_sorted_tuples(
        lake.report("skipped_edits").read().select("request_id", "error")
    ) == [
        (1, "No rule to deprecate"),
        (5, "Form 'nowhere' not found in registry"),
    ]


def test_requests_are_applied_sequentially(spark, lake):
    activation = ("activate", {"form_id": "f"})
    steps = [
        (activation, "Form 'f' not found in registry"),
        (register("f", True), "pending_review"),
        (upsert("f", "q1", "name", contains_phi=True), "applied"),
        (activation, "PHI fields missing deid_method configuration"),
        (upsert("f", "q1", "name", contains_phi=True, deid_method="hash"), "applied"),
        (activation, "Form activated successfully"),
        (activation, "already active"),
        (register("f", False), "already_registered"),
        (("remove", {"form_id": "f"}), "removed"),
        (upsert("f", "q2", "lost"), "Form 'f' not found in registry"),
        (register("f", True, "Anew"), "pending_review"),
        (("remove", {}), "Missing required field: form_id"),
    ]
    lake.registry.replace(clinic.registry(spark, entry("visit")))
    jobs.apply_new_requests(
        lake, clinic.requests(spark, *(request for request, _ in steps))
    )
    outcomes = collect_sorted_tuples(
        lake.request_outcomes.read().select("request_id", "message")
    )
    assert [message for _, message in outcomes] == [message for _, message in steps]
    assert read_latest_registry(lake, "form_name", "status", "size(field_rules)") == [
        ("Visit", "active", 2),
        ("Anew", "pending_review", 0),
    ]


def test_requests_are_applied_exactly_once_after_interruption(spark, lake, awkward_dir):
    tables = Tables(spark, awkward_dir)
    lake.registry.replace(tables.form_registry)
    with stop_before_publishing(lake.registry):
        jobs.apply_new_requests(lake, tables.admin_requests.filter("request_id < 3000"))
    for _ in range(2):
        jobs.apply_new_requests(lake, tables.admin_requests)

    assert lake.registry.version() == 3
    processed_ids = [
        row["request_id"] for row in collect_dicts(lake.request_outcomes.read())
    ]
    assert len(processed_ids) == len(set(processed_ids))
    assert sorted(
        read_latest_registry(lake, "form_id", "status", "size(field_rules)")
    ) == sorted(
        (form["form_id"], form["status"], form["rule_count"])
        for form in models.apply_admin_requests(awkward_dir)
    )


def test_late_arriving_request_is_applied_unless_superseded(spark, lake):
    requests = clinic.requests(
        spark,
        upsert("visit", "q2", "rating", contains_phi=True, deid_method="hash"),
        upsert("visit", "q3", "note"),
        ("remove", {"form_id": "new"}),
        upsert("visit", "q3", "note", contains_phi=True, deid_method="redact"),
        register("new", False),
    )
    lake.registry.replace(clinic.registry(spark, entry("visit")))
    jobs.apply_new_requests(lake, requests.filter("request_id > 3"))
    with stop_before_publishing(lake.registry):
        jobs.apply_new_requests(lake, requests)
    jobs.apply_new_requests(lake, requests)
    assert collect_sorted_tuples(
        lake.request_outcomes.read().select("request_id", "status_code", "message")
    ) == [
        (1, 200, "applied"),
        (2, 409, "Overtaken by request 4"),
        (3, 409, "Overtaken by request 5"),
        (4, 200, "applied"),
        (5, 200, "active"),
    ]
    assert read_latest_registry(lake, "form_id", "field_rules.deid_method") == [
        ("visit", ["redact", "hash", "redact"]),
        ("new", []),
    ]


def test_merge_files_is_idempotent(spark, lake):
    def make_document(*form_ids: str, **field_attrs: object) -> str:
        fields = [{"question_id": "q1", "field_name": "name", **field_attrs}]
        form_attrs = {
            "form_name": "Uploaded",
            "target_table": "uploads",
            "fields": fields,
        }
        return json.dumps(
            {"forms": [{"form_id": form_id} | form_attrs for form_id in form_ids]}
        )

    uploads = [
        (1, BASE_TIME, make_document("z", "visit", "a")),
        (2, BASE_TIME, make_document("b", contains_phi="yes")),
    ]
    files_df = make_df(spark, uploads, "registry_files")
    registry = clinic.registry(spark, entry("visit", "inactive", department="Heart"))
    jobs.merge_files(lake, registry, files_df, "first")
    assert read_latest_registry(
        lake, "form_id", "status", "department", "field_rules.contains_phi"
    ) == [
        ("visit", "active", None, [False]),
        ("z", "active", None, [False]),
        ("a", "active", None, [False]),
    ]
    assert collect_sorted_tuples(lake.report("refused_files").read()) == [
        (2, BASE_TIME)
    ]
    jobs.merge_files(lake, lake.registry.read(), files_df, "again")
    assert collect_sorted_tuples(lake.registry.read()) == collect_sorted_tuples(
        lake.registry.read(version=1)
    )
    jobs.merge_files(lake, registry, files_df, "keeping", keep_notes=True)
    assert read_latest_registry(lake, "form_id", "department")[0] == ("visit", "Heart")


def test_registry_round_trip_preserves_output_of_every_policy(
    spark, lake, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    path = str(tmp_path / "documents")
    write_documents(tables.form_registry, path)
    jobs.merge_files(lake, lake.registry.read(), read_uploads(spark, path), "upload")
    before = get_current_forms(tables.form_registry)
    after = get_current_forms(lake.registry.read())
    metadata_columns = ["form_id", "department", "owner_email", "created_date"]
    assert collect_sorted_tuples(after[metadata_columns]) == collect_sorted_tuples(
        before[metadata_columns]
    )
    for policy in POLICIES.values():
        expected_df, actual_df = (
            curate(tables.raw_responses, forms, policy, True)
            for forms in (before, after)
        )
        assert collect_sorted_tuples(expected_df) == collect_sorted_tuples(actual_df)


def test_duplicate_json_key_uses_last_value(spark):
    form = '"form_id":5,"form_id":"f","form_name":"F","target_table":"t1","status":"active"'
    document = f'{{"forms":0,"forms":[{{{form},"fields":[]}}]}}'
    files_df = make_df(spark, [(1, BASE_TIME, document)], "registry_files")
    assert collect_sorted_tuples(load_files(files_df).select("entries.form_id")) == [
        (["f"],)
    ]
    assert collect_sorted_tuples(find_schema_errors(files_df)) == [
        (1, "/forms/0/target_table", "bad_pattern")
    ]
    assert (
        collect_sorted_tuples(
            find_schema_errors(files_df, table_pattern="[a-z][a-z0-9_]*")
        )
        == []
    )
