"""String parsing and formatting helpers. Invalid input returns null instead of raising."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    translate,
    when,
)

WHITESPACE_CHARS = " \t\r\n"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return ifnull(text, lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def integer(text: Column) -> Column:
    """Parse an optional sign and up to 18 digits as a bigint, ignoring surrounding whitespace."""
    trimmed = trim_whitespace(text)
    return when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the literal phrases, ignoring ASCII case."""
    return "(?i:" + "|".join(re.escape(phrase) for phrase in phrases) + ")"


def format_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat(*parts)


def stable_uuid(seed: Column) -> Column:
    """Derive a deterministic UUID-formatted id from ``seed``, so retries produce the same id."""
    return regexp_replace(
        sha2(seed, 256), r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
