"""Generalization functions for de-identification. Each returns null for invalid input."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
)

from askveil.functions.text import integer, empty_to_null
from askveil.functions.times import leading_date


def _format_range(number: Column, width: int) -> Column:
    low = number - pmod(number, lit(width))
    return concat(low.cast("string"), lit("-"), (low + (width - 1)).cast("string"))


def leading_year_month(value: Column) -> Column:
    """Extract a ``yyyy-MM`` prefix without validating it as a date."""
    return empty_to_null(regexp_extract(value, r"\A[0-9]{4}-[0-9]{2}", 0))


def age_decade(value: Column) -> Column:
    """Bucket an age by decade, such as ``30-39``. Allows single underscores between digits."""
    return _format_range(integer(regexp_replace(value, "(?<=[0-9])_(?=[0-9])", "")), 10)


def number_band(value: Column, width: int) -> Column:
    """Bucket an integer into a range of size ``width``, such as ``45-49``."""
    return _format_range(integer(value), width)


def year(value: Column) -> Column:
    """Generalize a valid date to its year, such as ``1987``."""
    return substring(leading_date(value).cast("string"), 1, 4)


def quarter(value: Column) -> Column:
    """Generalize a valid date to its quarter, such as ``1987-Q2``."""
    return concat(year(value), lit("-Q"), F.quarter(leading_date(value)).cast("string"))


def month(value: Column) -> Column:
    """Generalize a valid date to its month, such as ``1987-05``."""
    return substring(leading_date(value).cast("string"), 1, 7)


def postal_area(value: Column, length: int) -> Column:
    """Return the first ``length`` characters of a postal code after removing spaces."""
    return substring(replace(value, lit(" "), lit("")), 1, length)


BY_FIELD_TYPE = {"date": leading_year_month, "age": age_decade}

BY_GRANULARITY = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "decade": partial(number_band, width=10),
    "range_5": partial(number_band, width=5),
    "prefix_3": partial(postal_area, length=3),
    "prefix_4": partial(postal_area, length=4),
}
