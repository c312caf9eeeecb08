"""Tests for schema drift and access audit reports. All principals are synthetic."""

import json

from askveil.jobs import monitoring
from tests.support import clinic
from tests.support.clinic import BASE_TIME
from tests.support.tables import make_df, collect_sorted_tuples


def test_schema_drift_check_writes_reports_alerts_and_skipped_fetches(spark, lake):
    def make_questions_json(**titles: str) -> str:
        return json.dumps(
            {
                "value": [
                    {"id": question_id, "title": title}
                    for question_id, title in titles.items()
                ]
            }
        )

    fetches = [
        ("visit", 200, make_questions_json(q2="rating", q1="name")),
        ("visit", 200, make_questions_json(q1="Full name", q3="Ward")),
        ("closed", 404, None),
        ("visit", 403, None),
        ("visit", None, None),
        ("visit", 200, '{"value": ['),
        ("unknown", 200, make_questions_json()),
    ]
    rows = [
        (n, form, BASE_TIME, status, body, None)
        for n, (form, status, body) in enumerate(fetches)
    ]
    snapshots_df = make_df(spark, rows, "form_snapshots")
    for _ in range(2):
        assert (
            monitoring.check_schemas(lake, snapshots_df, clinic.registry(spark), "run")
            == 2
        )

    reports_df = lake.report("drift_reports").read()
    assert collect_sorted_tuples(
        reports_df.select("snapshot_id", "changes.change_type")
    ) == [
        (0, []),
        (1, ["added", "removed", "renamed"]),
        (2, ["removed"]),
    ]
    summaries = dict(
        collect_sorted_tuples(
            lake.report("drift_alerts").read().select("snapshot_id", "summary")
        )
    )
    assert summaries[1].splitlines() == [
        "  + ADDED   question 'q3': 'Ward'",
        "  - REMOVED question 'q2': 'rating'",
        "  ~ RENAMED question 'q1': 'name' -> 'Full name'",
    ]
    assert summaries[2] == "  - REMOVED question '*': 'entire form deleted'"
    assert collect_sorted_tuples(
        lake.report("skipped_fetches").read().select("snapshot_id", "reason")
    ) == [
        (3, "denied"),
        (4, "timed_out"),
        (5, "unreadable"),
        (6, "not_registered"),
    ]
    assert lake.registry.version() == 0


def test_access_audit_matches_allowed_group_by_name_or_id(spark, lake):
    principals = [
        ("ops", "Operators", "Admin"),
        ("impostor", "Operators", "Member"),
        ("old", "IT-Admins", "Admin"),
        ("svc", "Service", "Contributor"),
        ("guest", "Guest", "Viewer"),
    ]
    assignments = [
        {"principal": {"id": principal_id, "displayName": name}, "role": role}
        for principal_id, name, role in principals
    ]
    fetches = [(200, json.dumps({"value": assignments})), (200, "{}"), (500, None)]
    rows = [
        (n, "ws", None, "svc", BASE_TIME, *fetch) for n, fetch in enumerate(fetches)
    ]
    snapshots_df = make_df(spark, rows, "role_snapshots")

    def get_findings(batch: str) -> list[tuple]:
        reports_df = lake.report("access_reports").read_batch(batch)
        return collect_sorted_tuples(
            reports_df.select(
                "snapshot_id", "total_assignments", "findings.principal_id"
            )
        )

    monitoring.audit_access(lake, snapshots_df, "by-name", "Operators")
    assert get_findings("by-name") == [(0, 5, ["old"]), (1, 0, [])]
    log_rows = collect_sorted_tuples(lake.report("access_log").read())
    assert [row[3] for row in log_rows] == ["WARNING", "WARNING", "INFO"]
    assert log_rows[0][4].endswith("is not in the allowed group 'Operators'")
    assert collect_sorted_tuples(lake.report("unaudited_snapshots").read()) == [
        (2, "ws", BASE_TIME, 500, "failed")
    ]

    monitoring.audit_access(lake, snapshots_df, "by-id", "Operators", "ops")
    assert get_findings("by-id")[0] == (0, 5, ["impostor", "old"])
