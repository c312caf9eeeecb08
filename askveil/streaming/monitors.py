"""Streaming jobs that incrementally update alerts and dashboard counts.

Each job stores its metrics in an ``AggregateTable``, so memory use does not grow over time and late
rows still update the period they belong to.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    substring,
    timestamp_seconds,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from askveil.functions.times import utc_day
from askveil.operators import health
from askveil.operators.reporting import daily_counts
from askveil.plans.ordered import latest_per_key
from askveil.sources import schemas
from askveil.sources.batches import StoredTable
from askveil.sources.lake import Lake
from askveil.streaming.runner import StreamSettings, start
from askveil.streaming.totals import AggregateTable


def _build_monthly_table(
    lake: Lake, name: str, schema: str, date_expr: Callable[[], Column]
) -> StoredTable:
    def month_expr() -> Column:
        return substring(date_expr().cast("string"), 1, 7)

    return StoredTable(
        lake.report(name).location, f"{schema}, revision int", period=month_expr
    )


def _get_window_aggregates(lake: Lake) -> AggregateTable:
    schema = schemas.WINDOW_ALERTS
    merge_fns = dict.fromkeys(health.WINDOW_SUMS, F.sum)
    table = _build_monthly_table(
        lake, "window_alerts", schema, lambda: utc_day(col("window_start"))
    )
    keys = ["window_start", "window_end", "alert_rule"]
    return AggregateTable(table, keys, merge_fns | {"last_logged": F.max})


def _get_daily_count_aggregates(lake: Lake) -> AggregateTable:
    table = _build_monthly_table(
        lake, "daily_counts", schemas.DAILY_COUNTS, lambda: col("submitted_date")
    )
    merge_fns = {"responses": F.sum, "last_ingested": F.max}
    return AggregateTable(table, ["form_id", "submitted_date"], merge_fns)


def _get_daily_run_aggregates(lake: Lake) -> AggregateTable:
    table = _build_monthly_table(
        lake, "form_pauses", schemas.FORM_PAUSES, lambda: col("day")
    )
    return AggregateTable(
        table, ["form_id", "day"], {"first_run": F.min, "last_run": F.max}
    )


def stream_window_alerts(
    lake: Lake,
    requests: DataFrame,
    settings: StreamSettings,
    slide: timedelta | None = None,
) -> StreamingQuery:
    """Evaluate both alert rules as executions are logged.

    Only windows that received rows are written, each with its firing state, so a late row that
    brings a window back within the thresholds clears its alert. Set ``slide`` to use sliding
    windows at that interval, which also catch bursts that span two tumbling windows.
    """
    aggregates = _get_window_aggregates(lake)

    def compute_updates(batch_totals: DataFrame, stored_df: DataFrame) -> DataFrame:
        return health.with_alert_state(aggregates.with_stored(batch_totals, stored_df))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        aggregates.add(
            health.aggregate_alert_windows(batch_df, slide), batch_name, compute_updates
        )

    return start(requests, write_batch, settings)


def get_current_alerts(lake: Lake, delay: timedelta | None = None) -> DataFrame:
    """Return one row per firing rule and window, as last written by ``stream_window_alerts``.

    If ``delay`` is set, a window is excluded until an execution has been logged at least that long
    after its end. This avoids false alerts from incomplete windows.
    """
    aggregates = _get_window_aggregates(lake)
    firing_df = aggregates.read().filter("is_firing")
    if delay is not None:
        latest_period_df = aggregates.table.read(
            periods=aggregates.table.periods()[-1:]
        )
        watermark = latest_period_df.agg(unix_micros(F.max("last_logged"))).scalar()
        closes_at = unix_micros("window_end") + delay // timedelta(microseconds=1)
        firing_df = firing_df.filter(closes_at <= watermark)
    return firing_df.select(
        "alert_rule", "window_start", "window_end", "executions", "metric_value"
    )


def stream_daily_counts(
    lake: Lake, raw: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Upsert daily response counts per form as rows are appended to the raw layer."""
    aggregates = _get_daily_count_aggregates(lake)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        aggregates.add(daily_counts(batch_df), batch_name, aggregates.with_stored)

    return start(raw, write_batch, settings)


def get_current_counts(lake: Lake) -> DataFrame:
    """Return the daily counts maintained by ``stream_daily_counts``."""
    return _get_daily_count_aggregates(lake).read()


def stream_silences(
    lake: Lake, requests: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Track inactivity gaps between each form's executions, updating them as rows arrive.

    A gap is stored under its start date. A late row updates its own day and the preceding gap,
    which can shorten, split or close a gap. Only those rows are written, and gaps that ended before
    the earliest changed day are not read.
    """
    aggregates = _get_daily_run_aggregates(lake)

    def compute_updates(batch_activity: DataFrame, stored_df: DataFrame) -> DataFrame:
        affected_df = _get_affected_run_days(aggregates, stored_df, batch_activity)
        updated_df = health.with_next_run(
            aggregates.merged(batch_activity, affected_df)
        )
        return updated_df.subtract(affected_df.select(*updated_df.columns))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        aggregates.add(
            health.compute_daily_activity(batch_df),
            batch_name,
            compute_updates,
            reads_all_periods=True,
        )

    return start(requests, write_batch, settings)


def _get_affected_run_days(
    aggregates: AggregateTable, stored_df: DataFrame, batch_activity: DataFrame
) -> DataFrame:
    """Return each changed form's stored days since the earliest change, plus the preceding one."""
    start_date = lit(batch_activity.agg(F.min("day")).first()[0]).cast("date")
    # Use a plain comparison with a constant so that Parquet statistics can skip old files.
    start_time = timestamp_seconds(unix_date(start_date).cast("bigint") * 86_400)
    candidates_df = stored_df.filter(
        isnull("next_run") | (col("next_run") >= start_time)
    )
    latest_df = aggregates.newest(
        candidates_df.join(batch_activity, "form_id", "left_semi")
    )
    # Stale revisions of earlier days also pass the filter, so keep only the latest earlier day.
    preceding_df = latest_per_key(
        latest_df.filter(col("day") < start_date), ["form_id"], ["day"]
    )
    return latest_df.filter(col("day") >= start_date).unionByName(preceding_df)


def get_current_inactivity_gaps(
    lake: Lake, forms: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the inactivity gaps longer than 24 hours recorded by ``stream_silences``."""
    return health.silences(_get_daily_run_aggregates(lake).read(), forms, as_of)
