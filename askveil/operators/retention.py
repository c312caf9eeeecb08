"""Identify stored responses to purge: those past their retention period or from erased forms."""

import calendar
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, fields
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, ifnull, lit, when, zeroifnull

from askveil.functions.times import NEVER, instant
from askveil.operators.admin_requests import parse_form_requests
from askveil.plans.joins import join_lookup

RETENTION_MONTHS = 84

ERASED = "erased"
EXPIRED = "expired"
KEPT = "kept"

# A row's age is measured from the first non-null timestamp among these columns.
_TIME_COLUMNS = ("dated_at", "submitted_at", "ingested_at", "received_at")


@dataclass(frozen=True)
class RetentionPolicy:
    """Response retention period for each store, in months."""

    raw: int = RETENTION_MONTHS
    curated: int = RETENTION_MONTHS
    encrypted: int = RETENTION_MONTHS
    rejected: int = RETENTION_MONTHS
    withdrawn: int = RETENTION_MONTHS

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError("a retention period cannot be negative")

    @classmethod
    def uniform(cls, months: int) -> "RetentionPolicy":
        """Create a policy with the same retention period for every store."""
        return cls(*(months for _ in fields(cls)))

    def cutoffs(self, as_of: datetime) -> dict[str, datetime]:
        """Return each store's cutoff timestamp. Rows older than the cutoff have expired."""
        return {
            store: subtract_months(as_of, months)
            for store, months in asdict(self).items()
        }


def subtract_months(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months from a timestamp, clamping to the last day of the target month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    day = min(timestamp.day, calendar.monthrange(year, month + 1)[1])
    return timestamp.replace(year=year, month=month + 1, day=day)


def erased_forms(requests: DataFrame) -> DataFrame:
    """Return each distinct ``form_id`` with a valid request to erase its stored data."""
    return (
        parse_form_requests(requests, "erase")
        .filter("error IS NULL")
        .select("form_id")
        .distinct()
    )


def retention_time(rows: DataFrame) -> Column:
    """Return the timestamp from which each row's age is measured, or null if it has none."""
    column_types = dict(rows.dtypes)

    def to_timestamp(name: str) -> Column:
        return instant(col(name)) if column_types[name] == "string" else col(name)

    return coalesce(
        *(to_timestamp(name) for name in _TIME_COLUMNS if name in column_types)
    )


def with_origin_timestamp(
    rows: DataFrame, raw: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Set ``dated_at`` to the timestamp of the raw row with the same ``row_id`` and form, if any.

    ``key_source`` is an optional, cheaper source of those join keys, used to detect skew.
    """
    origin_timestamps = raw.select(
        "form_id",
        col("row_id").cast("string"),
        ifnull(retention_time(raw), lit(NEVER)).alias("_origin_time"),
    )
    key_sample = (rows if key_source is None else key_source).select(
        "form_id", "row_id"
    )
    joined = join_lookup(
        rows,
        origin_timestamps,
        key_sample.columns,
        "left",
        salt=None,
        key_sample=key_sample,
    )
    dated_at = ifnull("_origin_time", retention_time(rows))
    return joined.withColumn("dated_at", dated_at).drop("_origin_time")


def get_form_id_column(rows: DataFrame) -> str:
    """Return the name of a store's form id column. Rejected payloads use their claimed form id."""
    return "claimed_form_id" if "claimed_form_id" in rows.columns else "form_id"


def with_retention_status(
    rows: DataFrame, erased_form_ids: DataFrame, cutoff: datetime | Column
) -> DataFrame:
    """Add each response row's retention status as ``fate``. Rows with no timestamp never expire."""
    form_id_column = get_form_id_column(rows)
    erasures = erased_form_ids.select(
        col("form_id").alias(form_id_column), lit(ERASED).alias("fate")
    )
    joined = join_lookup(rows, erasures, [form_id_column], "left", salt=None)
    expiry_status = when(retention_time(rows) < lit(cutoff), EXPIRED).otherwise(KEPT)
    return joined.withColumn("fate", ifnull("fate", expiry_status))


def filter_retained(
    rows: DataFrame, erased_form_ids: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the rows that are neither erased nor expired."""
    return (
        with_retention_status(rows, erased_form_ids, cutoff)
        .filter(col("fate") == KEPT)
        .select(*rows.columns)
    )


def filter_unexpired(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows whose retention timestamp is null or at or after the cutoff."""
    return rows.filter(ifnull(retention_time(rows), lit(NEVER)) >= lit(cutoff))


def reconcile_row_counts(
    before_counts: DataFrame,
    dropped_counts: DataFrame,
    after_counts: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the initial, erased, expired and remaining row counts per key."""
    labeled_counts = dropped_counts.select(*keys, "rows", "fate")
    for label, counts in (("before", before_counts), (KEPT, after_counts)):
        labeled_counts = labeled_counts.union(counts.select(*keys, "rows", lit(label)))
    totals = (
        zeroifnull(F.sum(when(col("fate") == label, col("rows")))).alias(
            f"rows_{label}"
        )
        for label in ("before", ERASED, EXPIRED, KEPT)
    )
    return labeled_counts.groupBy(*keys).agg(*totals)
