"""Tests for withdrawing exposed records. All respondents, answers and grants are synthetic."""

from datetime import UTC, datetime
from itertools import combinations

from askveil.jobs import curation
from askveil.jobs.containment import contain_exposure
from askveil.jobs.dashboards import publish_dashboards
from askveil.jobs.erasure import erase_everywhere
from askveil.jobs.maintenance import import_legacy_tables
from askveil.operators.exposure import build_exposure_notifications
from tests.support import clinic
from tests.support.clinic import BASE_TIME, entry, make_raw_row
from tests.support.faults import stop_before_publishing
from tests.support.tables import make_df, collect_sorted_tuples
from tests.support.work import measured

REDACTED = "[REDACTED]"
GRANTS = [
    ("nurse", "Eye", False),
    ("analyst", "Eye", False),
    ("analyst", "Ear", False),
    ("clerk", None, False),
    ("admin", "Eye", False),
    ("admin", None, True),
]


def record(
    curated_id: int, form_id: str, fields: dict[str, str], email: str = REDACTED
) -> dict:
    raw_row_id = {"visit": 1, "hearing": 2}[form_id]
    row = make_raw_row(raw_row_id, form_id, fields, respondent_email=email)
    return row | {"curated_id": curated_id, "raw_row_id": raw_row_id}


def test_quarantines_exposed_records_exactly_once_after_interruption(spark, lake):
    answers = {"name": "Ann", "rating": "5"}
    raw_rows = [make_raw_row(1, "visit", answers), make_raw_row(2, "hearing", answers)]
    curated_rows = [
        record(1, "visit", answers | {"name": REDACTED}),
        record(2, "visit", answers | {"q9": "stray"}),
        record(3, "hearing", {}, "someone@mail.example"),
        record(4, "visit", {}, " Bo@Mail.example") | {"raw_row_id": 99},
    ]
    forms = entry("visit", department="Eye"), entry("hearing", department="Ear")
    lake.registry.replace(clinic.registry(spark, *forms))
    import_legacy_tables(
        lake,
        make_df(spark, raw_rows, "raw_responses"),
        make_df(spark, curated_rows, "curated_responses"),
    )
    dashboards = publish_dashboards(lake, lake.root / "dashboards")
    original_rows = collect_sorted_tuples(lake.curated.read())
    raw_files = lake.raw.read().inputFiles()
    grants_df = make_df(
        spark, GRANTS, "principal_id string, department string, is_admin boolean"
    )

    with stop_before_publishing(lake.curated):
        contain_exposure(lake, grants_df)
    for _ in range(2):
        assert collect_sorted_tuples(contain_exposure(lake, grants_df)) == [
            ("ann@mail.example", 2, 2, 2, 1, BASE_TIME, 2),
            ("bo@mail.example", 1, 1, 0, 1, BASE_TIME, 2),
        ]
    retained_df = lake.curated.read()
    withdrawn_df = lake.withdrawn.read()
    assert (
        collect_sorted_tuples(retained_df.union(withdrawn_df[retained_df.columns]))
        == original_rows
    )
    assert dict(
        collect_sorted_tuples(withdrawn_df.select("curated_id", "findings"))
    ) == {
        2: ["leak", "unclassified"],
        3: ["clear_address"],
        4: ["clear_address"],
    }
    assert collect_sorted_tuples(dashboards.table("visits").select("name")) == [
        (REDACTED,)
    ]
    assert lake.raw.read().inputFiles() == raw_files

    requests_df = clinic.requests(spark, ("erase", {"form_id": "visit"}))
    erase_everywhere(lake, requests_df, datetime(2026, 4, 1, tzinfo=UTC))
    curation.rebuild_curated(lake)
    assert collect_sorted_tuples(lake.withdrawn.read().select("curated_id")) == [(3,)]
    assert collect_sorted_tuples(
        lake.curated.read().select("row_id", "respondent_email")
    ) == [("2", REDACTED)]


def test_counts_readers_without_shuffling_department_set_pairs(any_spark):
    departments = "abcdefghijkl"
    exposed_sets, granted_sets = (
        list(combinations(departments, size)) for size in (4, 3)
    )
    rows = [
        (str(n), form_id, 1, [], BASE_TIME)
        for n, form_ids in enumerate(exposed_sets)
        for form_id in form_ids
    ]
    columns_ddl = "exposed_fields int, findings array<string>, ingested_at timestamp"
    withdrawn_df = make_df(
        any_spark, rows, f"respondent string, form_id string, {columns_ddl}"
    )
    forms_df = make_df(
        any_spark,
        zip(departments, departments, strict=True),
        "form_id string, department string",
    )
    rows = [
        (str(n), department, False)
        for n, granted in enumerate(granted_sets)
        for department in granted
    ]
    grants_df = make_df(
        any_spark, rows, "principal_id string, department string, is_admin boolean"
    )

    with measured(any_spark) as metrics:
        actual = collect_sorted_tuples(
            build_exposure_notifications(withdrawn_df, forms_df, grants_df).select(
                "respondent", "readers"
            )
        )
    assert dict(actual) == {
        str(n): sum(not set(exposed).isdisjoint(granted) for granted in granted_sets)
        for n, exposed in enumerate(exposed_sets)
    }
    assert 0 < metrics.shuffled_rows < len(exposed_sets) * len(granted_sets) / 4
