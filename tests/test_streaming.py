"""Streaming tests for late data, duplicates and failures. All data is synthetic."""

import random
import re
import shutil
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import compact
from askveil.operators.registry import get_current_forms
from askveil.sources.batches import StoredTable
from askveil.sources.folders import Location
from askveil.sources.tables import stream_table
from askveil.streaming import monitors, runner, totals
from askveil.streaming.intake import stream_intake
from tests.support import clinic
from tests.support.clinic import BASE_TIME, payload
from tests.support.faults import stop_before_publishing
from tests.support.tables import make_arrow_table, make_df, collect_sorted_tuples


@pytest.fixture
def feed(spark, tmp_path) -> Callable:
    """Return a helper that writes any rows to a new file and runs a job until it catches up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(
        job: Callable, table: str, rows: list, checkpoint: str = "checkpoint"
    ) -> None:
        if rows:
            file_index = len(list(landing_dir.iterdir()))
            pq.write_table(
                make_arrow_table(rows, table), landing_dir / f"{file_index}.parquet"
            )
        settings = runner.StreamSettings(str(tmp_path / checkpoint))
        job(stream_table(spark, table, str(landing_dir)), settings).awaitTermination()

    return write_and_run


def make_execution(hours: float = 0, **columns: object) -> dict:
    logged_at = BASE_TIME + timedelta(hours=hours)
    return {"logged_at": logged_at, "custom_dimensions": {"form_id": "visit"}} | columns


def test_intake_is_exactly_once_despite_failure_duplicates_and_checkpoint_loss(
    spark, lake, feed
):
    job = partial(stream_intake, Intake(lake, clinic.registry(spark)))
    first, late = (
        (n, BASE_TIME - timedelta(days=n * 400), payload("visit", q1="A"))
        for n in (0, 1)
    )
    with stop_before_publishing(lake.outcomes):
        feed(job, "deliveries", [first])
    feed(job, "deliveries", [late, first])
    feed(
        job,
        "deliveries",
        [(2, BASE_TIME, None)],
        checkpoint="after-losing-the-checkpoint",
    )
    for table, ids in [
        (lake.raw, [0, 1]),
        (lake.curated, [0, 1]),
        (lake.outcomes, [0, 1, 2]),
    ]:
        assert collect_sorted_tuples(table.read().select("delivery_id")) == [
            (n,) for n in ids
        ]


def test_late_rows_can_retract_an_alert(lake, feed):
    job = partial(monitors.stream_window_alerts, lake)

    def collect_alerts() -> list[tuple]:
        return collect_sorted_tuples(
            monitors.get_current_alerts(lake).select("alert_rule", "executions")
        )

    feed(
        job,
        "app_requests",
        [make_execution(success=False, duration_ms=40_000.0), make_execution(500)],
    )
    assert collect_alerts() == [("failure_rate", 1), ("slow_executions", 1)]
    feed(job, "app_requests", [make_execution(success=True)] * 19)
    assert collect_alerts() == [("slow_executions", 20)]


def test_late_rows_split_shorten_and_remove_inactivity_gaps(spark, lake, feed):
    job = partial(monitors.stream_silences, lake)
    forms_df = get_current_forms(clinic.registry(spark))

    def ingest_and_get_gaps(*hours: int) -> list[tuple]:
        feed(job, "app_requests", [make_execution(hour) for hour in hours])
        gaps = collect_sorted_tuples(
            monitors.get_current_inactivity_gaps(
                lake, forms_df, BASE_TIME + timedelta(hours=100)
            )
        )
        return [
            tuple(ts and (ts - BASE_TIME) / timedelta(hours=1) for ts in row[1:])
            for row in gaps
        ]

    assert ingest_and_get_gaps(0, 70) == [(0, 70), (70, None)]
    assert ingest_and_get_gaps(30) == [(0, 30), (30, 70), (70, None)]
    assert ingest_and_get_gaps(6, 65, 76) == [(30, 65)]


def test_counts_stay_correct_after_post_write_failure_and_compaction(
    lake, feed, monkeypatch
):
    monkeypatch.setattr(totals, "BATCHES_PER_COMPACTION", 2)
    job = partial(monitors.stream_daily_counts, lake)
    original_add = totals.AggregateTable.add
    feed(
        job,
        "raw_responses",
        [clinic.make_raw_row(1, "visit", {}), clinic.make_raw_row(2, "staff", {})],
    )

    def write_then_fail(*args: object) -> None:
        original_add(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(totals.AggregateTable, "add", write_then_fail)
        feed(job, "raw_responses", [clinic.make_raw_row(3, "visit", {})])
    feed(job, "raw_responses", [clinic.make_raw_row(4, "visit", {})])
    expected = [
        ("staff", BASE_TIME.date(), 1, BASE_TIME),
        ("visit", BASE_TIME.date(), 3, BASE_TIME),
    ]
    assert collect_sorted_tuples(monitors.get_current_counts(lake)) == expected
    feed(job, "raw_responses", [], checkpoint="after-losing-the-checkpoint")
    assert collect_sorted_tuples(monitors.get_current_counts(lake)) == expected


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the input files of every StoredTable read."""
    files, original_load = [], StoredTable._load

    def load_and_record(*args: object, **kwargs: object) -> DataFrame:
        files.extend((df := original_load(*args, **kwargs)).inputFiles())
        return df

    monkeypatch.setattr(StoredTable, "_load", load_and_record)
    return files


def test_row_arriving_a_year_late_is_counted_without_a_state_store(
    lake, feed, opened, tmp_path
):
    job = partial(monitors.stream_window_alerts, lake)
    feed(
        job,
        "app_requests",
        [make_execution(hour, success=True) for hour in range(9_000)],
    )
    feed(
        partial(monitors.stream_silences, lake),
        "app_requests",
        [],
        checkpoint="silences",
    )
    opened.clear()
    feed(job, "app_requests", [make_execution(0, success=False)])
    assert {file.split("period=")[1][:7] for file in opened} == {"2026-03"}
    alerts_df = monitors.get_current_alerts(lake).drop("window_end")
    assert collect_sorted_tuples(alerts_df) == [("failure_rate", BASE_TIME, 2, 0.5)]
    assert list(tmp_path.glob("*/offsets")) and not list(tmp_path.glob("*/state"))


def test_sliding_windows_are_reported_as_they_close(lake, feed):
    job = partial(monitors.stream_window_alerts, lake, slide=timedelta(minutes=5))
    feed(job, "app_requests", [make_execution(success=False), make_execution(0.25)])

    def get_window_starts(delay: timedelta | None) -> list[float]:
        alerts = collect_sorted_tuples(
            monitors.get_current_alerts(lake, delay).select("window_start")
        )
        return [(start - BASE_TIME) / timedelta(minutes=1) for (start,) in alerts]

    assert (get_window_starts(None), get_window_starts(timedelta(minutes=5))) == (
        [-10, -5, 0],
        [-10, -5],
    )


def test_deduplication_scans_only_batches_that_could_contain_duplicates(
    spark, lake, opened
):
    intake = Intake(lake, clinic.registry(spark))

    def ingest_and_get_scans(
        batch_name: str, *ids_and_hours: tuple[int, int]
    ) -> set[str]:
        rows = [
            (n, BASE_TIME + timedelta(hours=hour), None) for n, hour in ids_and_hours
        ]
        opened.clear()
        intake.process_deliveries(make_df(spark, rows, "deliveries"), batch_name)
        return {
            re.search("batch=([a-z]+-.)", file)[1]
            for file in opened
            if "/outcomes/" in file
        }

    ingest_and_get_scans("yesterday", (-9, -24))
    assert ingest_and_get_scans("a", (-1, 0), (30, 0)) == set()
    assert (
        ingest_and_get_scans("b", (20, 1))
        == ingest_and_get_scans("c", (40, 1))
        == set()
    )
    assert ingest_and_get_scans("d", (20, 1), (21, 2)) == {"append-b"}
    compact(lake.outcomes)
    assert len(ingest_and_get_scans("e", (-1, 0), (40, 1), (50, 3))) == 1
    stored_ids = collect_sorted_tuples(lake.outcomes.read().select("delivery_id"))
    assert stored_ids == [(n,) for n in (-9, -1, 20, 21, 30, 40, 50)]


def test_inactivity_gaps_are_independent_of_batch_boundaries(spark, lake, feed):
    rng = random.Random(0)
    job = partial(monitors.stream_silences, lake)
    hours = rng.sample(range(1_200), 40)
    for batch in (
        sorted(hours[:20])[:10],
        sorted(hours[:20])[10:],
        hours[20:39],
        hours[39:],
    ):
        feed(job, "app_requests", [make_execution(hour) for hour in batch])
    forms_df = get_current_forms(clinic.registry(spark))
    assert collect_sorted_tuples(
        monitors.get_current_inactivity_gaps(lake, forms_df, BASE_TIME)
    ) == [
        (
            "visit",
            BASE_TIME + timedelta(hours=prev_hour),
            BASE_TIME + timedelta(hours=next_hour),
        )
        for prev_hour, next_hour in pairwise(sorted(hours))
        if next_hour - prev_hour > 24
    ]


def test_new_row_writes_only_affected_windows_and_gaps(lake, feed):
    jobs = {
        "window_alerts": monitors.stream_window_alerts,
        "form_pauses": monitors.stream_silences,
    }
    for rows in (
        [make_execution(hour) for hour in range(3_000)],
        [make_execution(5_000)],
    ):
        for (name, job), new_rows in zip(jobs.items(), (rows, []), strict=True):
            feed(partial(job, lake), "app_requests", new_rows, checkpoint=name)
    assert [
        lake.report(name).read().filter("revision = 2").count() for name in jobs
    ] == [2, 2]


def test_listing_cost_per_delivery_is_independent_of_batch_count(
    spark, lake, monkeypatch
):
    intake = Intake(lake, clinic.registry(spark))
    listed_names = []
    list_names = Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda loc: listed_names.extend(list_names(loc)) or list_names(loc),
    )
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics

    def measure_listing_cost(num_batches: int) -> tuple[int, int]:
        """Add historical batches, then count the names and files listed to ingest one delivery."""
        for table in (lake.raw, lake.curated, lake.outcomes):
            root = Path(table.location.path)
            template_dir = next(root.glob("period=*/batch=append-first"))
            for i in range(num_batches):
                batch_name = f"old-{num_batches}-{i}"
                shutil.copytree(
                    template_dir, root / f"period=2020-01/batch=append-{batch_name}"
                )
                (root / "_done" / batch_name).mkdir()
        listed_names.clear()
        files_before = metrics.METRIC_FILES_DISCOVERED().getCount()
        row = (
            num_batches,
            BASE_TIME + timedelta(days=num_batches % 9),
            payload("visit", q1="A"),
        )
        intake.process_deliveries(
            make_df(spark, [row], "deliveries"), f"after-{num_batches}"
        )
        return (
            len(listed_names),
            metrics.METRIC_FILES_DISCOVERED().getCount() - files_before,
        )

    intake.process_deliveries(
        clinic.deliveries(spark, {0: payload("visit", q1="A")}), "first"
    )
    assert measure_listing_cost(10) == measure_listing_cost(2_000)
