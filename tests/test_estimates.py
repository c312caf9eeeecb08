"""Tests that approximate, sampling and machine learning queries meet their guarantees."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count

import pytest

from askveil.operators import classification
from askveil.operators.privacy import audit_sample
from askveil.operators.anomalies import detect_anomalies
from askveil.operators.registry import get_current_forms
from askveil.queries import access, drift, privacy, reporting, sql, telemetry
from askveil.sources.lake import Lake
from tests.support import clinic, models
from tests.support.awkward import BASE_TIME
from tests.support.tables import (
    collect_dicts,
    make_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def fold_case(text: str) -> str:
    return text.encode().lower().decode()


def get_rules_with_question_text(data_dir: str) -> dict[tuple[str, str], dict]:
    return {
        (form_id, question_id): rule
        for form_id, form in models.current_forms(data_dir).items()
        for question_id, rule in form["rules"].items()
        if rule["question_text"]
    }


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    durations = defaultdict(list)
    for row in read_rows(folder, "app_requests"):
        if row["duration_ms"] is not None and math.isfinite(row["duration_ms"]):
            durations[row["logged_at"].date(), row["function_name"] or ""].append(
                row["duration_ms"]
            )
    rows = collect_sorted_tuples(telemetry.approx_latency_percentiles(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in durations.items()
    )
    for day, function_name, n, *estimates in rows:
        sorted_durations = sorted(durations[day, function_name])
        for q, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            low = max(1, math.floor((q - 0.005) * n))
            high = min(n, math.ceil((q + 0.005) * n))
            assert sorted_durations[low - 1] <= estimate <= sorted_durations[high - 1]


def test_approx_subject_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for row, value in models.iter_hashed_fields(folder, "record_number"):
        for scope in [
            ("form", row["form_id"]),
            ("table", row["target_table"]),
            ("all", ""),
        ]:
            groups[scope] += [value] if value else []
    rows = collect_sorted_tuples(reporting.approx_subject_counts(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (*k, len(v)) for k, v in groups.items() if v
    )
    for scope, scope_id, _, estimate in rows:
        exact = len(set(groups[scope, scope_id]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_audit_sample_has_up_to_twenty_curated_records_per_form(
    spark, folder, tmp_path
):
    population = defaultdict(set)
    values = defaultdict(list)
    curated = run_sql(folder, sql.statement("rebuild_curated")).sort_by("pos")
    for row in curated.to_pylist():
        population[row["form_id"]].add(row["row_id"])
        values[row["row_id"]] += [row["field_value"]] if row["pos"] else []

    rows = collect_sorted_tuples(
        privacy.sample_review_records(spark, folder, str(tmp_path))
    )
    assert [row[:3] for row in rows] == sorted(
        (form_id, i + 1, len(ids))
        for form_id, ids in population.items()
        for i in range(min(20, len(ids)))
    )
    assert len({row[3] for row in rows if row[3] in population[row[0]]}) == len(rows)
    stored_df = Lake(spark, str(tmp_path)).audit_sample.read()
    expected = {str(row_id): values[row_id] for *_, row_id in rows}
    assert (
        dict(collect_sorted_tuples(stored_df.select("row_id", "fields.value")))
        == expected
    )


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(30_000).selectExpr("id AS row_id", "id div 100 AS form_id")
    sample = collect_sorted_tuples(audit_sample(df))
    assert sample == collect_sorted_tuples(
        audit_sample(df.orderBy("row_id", ascending=False).repartition(5))
    )
    decile_counts = Counter(row_id % 100 // 10 for _, row_id, *_ in sample)
    assert all(500 < decile_counts[decile] < 700 for decile in range(10))


def test_folds_are_grouped_by_form_and_scores_depend_only_on_text(
    large_spark, awkward_dir
):
    rules = get_rules_with_question_text(awkward_dir)
    rows = collect_sorted_tuples(drift.learn_phi_from_titles(large_spark, awkward_dir))
    examples = sorted((*key, bool(rule["contains_phi"])) for key, rule in rules.items())
    assert [row[:3] for row in rows] == examples
    folds, scores = {}, {}
    for form_id, question_id, _, fold, score, predicted in rows:
        text = fold_case(rules[form_id, question_id]["question_text"])
        assert folds.setdefault(form_id, fold) == fold
        assert 0 <= scores.setdefault((fold, text), score) == score <= 1
        assert predicted == (score >= 0.5)
    fold_sizes = [list(folds.values()).count(fold) for fold in range(5)]
    assert max(fold_sizes) - min(fold_sizes) <= 1


def test_phi_classifier_generalizes_to_held_out_forms(spark, sample_dir, tmp_path):
    rows = collect_sorted_tuples(
        drift.learn_phi_from_titles(spark, sample_dir, str(tmp_path))
    )
    confusion = Counter((row[2], row[5]) for row in rows)
    recalls = {
        x: confusion[x, x] / (confusion[x, True] + confusion[x, False])
        for x in (True, False)
    }
    assert min(recalls.values()) >= 0.9
    quality_df = Lake(spark, str(tmp_path)).report("phi_model_quality").read()
    assert collect_sorted_tuples(
        quality_df.filter("fold IS NULL").select("recall")
    ) == [(recalls[True],)]
    assert collect_sorted_tuples(drift.learn_phi_from_titles(spark, sample_dir)) == rows


def test_cross_validation_does_not_leak_labels_from_same_form(spark):
    def make_form(n: int) -> dict:
        rule = {"question_id": "q", "field_name": "f", "question_text": f"word{n}"}
        return clinic.entry(f"form-{n}", rules=[rule | {"contains_phi": n < 5}])

    forms_df = get_current_forms(clinic.registry(spark, *map(make_form, range(10))))
    assert [
        row["score"]
        for row in collect_dicts(classification.cross_validate_phi(forms_df))
    ] == [0.5] * 10


def test_predicts_labeled_sensitivity_for_known_titles(spark, sample_dir):
    labels_by_title = defaultdict(list)
    for rule in get_rules_with_question_text(sample_dir).values():
        labels_by_title[rule["question_text"]].append(rule["sensitivity"])
    rows = collect_dicts(drift.classify_new_questions(spark, sample_dir))
    matches = [
        row["suggested_sensitivity"] == labels[0]
        for row in rows
        if len(labels := labels_by_title[row["title"]]) >= 3 and len(set(labels)) == 1
    ]
    assert len(matches) >= 20
    assert sum(matches) / len(matches) >= 0.95
    assert all(0 <= row["confidence"] <= 1 for row in rows)


def test_defaults_to_strictest_sensitivity_without_training_data(spark):
    titles_df = make_df(
        spark, [("f", ""), ("f", "How was it?")], "form_id string, title string"
    )
    result_df = classification.suggest_sensitivity(
        titles_df, get_current_forms(clinic.registry(spark))
    )
    assert [row[2] for row in collect_sorted_tuples(result_df)] == [
        "direct_identifier"
    ] * 2


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark, tmp_path):
    rng = random.Random(0)
    spike_time = BASE_TIME + timedelta(days=12, hours=3)

    def make_request(logged_at, form_id: str, code: str = "200") -> dict:
        details = {"success": code == "200", "custom_dimensions": {"form_id": form_id}}
        return {"logged_at": logged_at, "result_code": code} | details

    def make_role_snapshot(day: int, workspace: str, *members: object) -> tuple:
        assignments = [
            {"principal": {"id": str(member)}, "role": "Member"} for member in members
        ]
        fetch_result = (
            BASE_TIME + timedelta(day),
            200,
            json.dumps({"value": assignments}),
        )
        return next(snapshot_ids), workspace, None, None, *fetch_result

    snapshot_ids, snapshots = count(), []
    for day in range(6):
        snapshots += [
            make_role_snapshot(day, "calm", *range(30)),
            make_role_snapshot(day, "raided", *range(2 + day // 5 * 23)),
        ]
        snapshots += [
            make_role_snapshot(day, f"ward-{n}", "roamer" if day == 4 else n)
            for n in range(8)
        ]
    baseline_requests = [
        make_request(BASE_TIME + timedelta(hours=hour), f"form-{rng.randrange(5)}")
        for hour in range(20 * 24)
        for _ in range(
            rng.randint(35, 45) if 8 <= hour % 24 < 18 else rng.randint(0, 2)
        )
    ]
    warning = {
        "logged_at": spike_time,
        "message": "RBAC VIOLATION",
        "severity_level": 2,
    }
    data_dir = write_tables(
        tmp_path,
        app_requests=baseline_requests
        + [make_request(spike_time, "dormant", "403")] * 30,
        app_logs=[warning] * 10,
        role_snapshots=snapshots,
    )
    day = spike_time.replace(hour=0)
    anomalies = [
        row[:3]
        for row in collect_sorted_tuples(
            access.detect_anomalous_activity(spark, data_dir)
        )
    ]
    assert {row[1:] for row in anomalies if row[0] == "first_privileged_grant"} == {
        ("roamer", BASE_TIME + timedelta(4)),
        *((str(member), BASE_TIME + timedelta(5)) for member in range(2, 25)),
    }
    assert [row for row in anomalies if row[0] != "first_privileged_grant"] == [
        ("access_warnings", "service", spike_time),
        ("denied_requests", "dormant", day),
        ("form_traffic", "dormant", day),
        ("principal_reach", "roamer", BASE_TIME + timedelta(4)),
        ("privileged_roles", "raided", BASE_TIME + timedelta(5)),
        ("service_failures", "service", spike_time),
        ("service_traffic", "service", spike_time),
    ]


def test_subject_without_history_uses_peer_baseline_or_is_unscored(spark):
    rows = [("roles", f"usual-{n}", BASE_TIME, 3, 1) for n in range(9)]
    rows += [
        ("roles", "crowded", BASE_TIME, 60, 1),
        ("lonely", "only", BASE_TIME, 5, 1),
    ]
    schema = "signal string, subject string, period_start timestamp, observed int, periods int"
    anomalies_df = detect_anomalies(make_df(spark, rows, schema)).select(
        "subject", "expected", "baseline"
    )
    assert collect_sorted_tuples(anomalies_df) == [
        ("crowded", 3.0, "peers"),
        ("only", None, "unscored"),
    ]
