"""UTC date and timestamp helpers, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from askveil.functions.text import trim_whitespace

# Sentinel for rows without a timestamp, so that they never expire.
NEVER = datetime(9999, 1, 1, tzinfo=UTC)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = (
    rf"\A({_DATE}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?)(?:Z|[+-]{_HOUR_MINUTE})?\z"
)

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# Epoch-second bounds of the years 1 to 9999, the range an ISO 8601 string can represent.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]`` as a timestamp; null if invalid.

    Values without an offset are treated as UTC.
    """
    unadjusted = concat(regexp_extract(text, _ISO_TIME, 1), lit("Z")).try_cast(
        "timestamp_ltz"
    )
    hours = substring(text, -5, 2).try_cast("bigint")
    minutes = substring(text, -2, 2).try_cast("bigint")
    abs_offset = (hours * 60 + minutes) * 60_000_000
    sign = substring(text, -6, 1)
    offset = when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    return timestamp_micros(unix_micros(unadjusted) - offset)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert an epoch-seconds string to a timestamp; null outside the years 1 to 9999."""
    parsed = seconds.try_cast("decimal(18,6)")
    return when(parsed.between(_FIRST_SECOND, _LAST_SECOND), timestamp_seconds(parsed))


def iso_text(moment: Column) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, such as ``2026-03-01T09:22:15+00:00``."""
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(moment), expr(_EPOCH))
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def leading_date(text: Column) -> Column:
    """Parse the ``YYYY-MM-DD`` prefix of the trimmed text; null if it is not a valid date."""
    return regexp_extract(trim_whitespace(text), rf"\A{_DATE}", 0).try_cast("date")


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(moment) / 86_400).cast("int"))


def window_start(moment: Column, width: timedelta) -> Column:
    """Return the start of the UTC-aligned tumbling window that contains a timestamp."""
    seconds = int(width.total_seconds())
    return timestamp_seconds(floor(unix_seconds(moment) / seconds) * seconds)
