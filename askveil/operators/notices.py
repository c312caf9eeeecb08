"""Pull-based ingestion of responses from the form service, triggered by notices or backfills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    isnotnull,
    lit,
    struct,
    substr,
    to_json,
    when,
)

from askveil.functions import strict_json as sj
from askveil.functions.text import format_template
from askveil.functions.times import iso_text
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import repartition_small_input, drop_exact_duplicates

RESPONSE_KEY = ["form_id", "response_id"]
SOURCE_PREFIX = "source:"


def source_origin() -> Column:
    """Build the ``origin`` key for a backfilled response."""
    return concat(lit(SOURCE_PREFIX), to_json(array(*RESPONSE_KEY))).alias("origin")


def parse_source_origin(origin: Column) -> list[Column]:
    """Parse ``form_id`` and ``response_id`` from a ``source_origin`` key."""
    ids = from_json(substr(origin, lit(len(SOURCE_PREFIX) + 1)), "array<string>")
    return [ids[index].alias(name) for index, name in enumerate(RESPONSE_KEY)]


def _build_payload(envelope: Column) -> Column:
    """Wrap ``body`` in a passthrough payload, or return null if it is not valid JSON."""
    body = col("body")
    envelope_suffix = substr(to_json(envelope), lit(2))
    payload = concat(lit('{"raw_response":'), body, lit(","), envelope_suffix)
    return when(isnotnull(sj.parse(body)), payload).alias("payload")


def explode_notices(notices: DataFrame) -> DataFrame:
    """Return one row per notice entry: ``notice_id``, ``pos``, ``form_id`` and ``response_id``."""
    return (
        notices.dropDuplicates(["notice_id"])
        .selectExpr(
            "*", "posexplode(entries.resource_data.response_id) AS (index, response_id)"
        )
        .selectExpr(
            "notice_id", "index + 1 AS pos", "form_id", "response_id", "received_at"
        )
        .withColumn("origin", format_template("notice:{notice_id}/{pos}"))
    )


def fetch_announced(notice_entries: DataFrame, source: DataFrame) -> DataFrame:
    """Build an intake payload for each notice entry whose response still exists in the source."""
    keys = notice_entries.select(*RESPONSE_KEY).distinct()
    # The source contains the full history, so filter it with a semi join before deduplicating.
    source_responses = source.selectExpr(
        *RESPONSE_KEY, "submitted_at AS source_time", "body"
    )
    bodies = join_lookup(source_responses, keys, RESPONSE_KEY, "left_semi", salt=None)
    bodies = bodies.dropDuplicates(RESPONSE_KEY)
    matched = join_lookup(
        repartition_small_input(notice_entries, "origin"),
        bodies,
        RESPONSE_KEY,
        "inner",
        salt="origin",
    )
    return matched.select(
        "origin",
        lit(None).cast("bigint").alias("delivery_id"),
        "received_at",
        "source_time",
        _build_payload(struct("form_id")),
    )


def find_missing_responses(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the form service's responses that have no row in the raw layer."""
    stored_keys = raw.select(*RESPONSE_KEY).distinct()
    return drop_exact_duplicates(source, *RESPONSE_KEY).join(
        stored_keys, RESPONSE_KEY, "left_anti"
    )


def fetch_missing(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Build an intake payload for each response returned by ``find_missing_responses``."""
    submitted_at = col("submitted_at")
    return find_missing_responses(source, raw).select(
        source_origin(),
        lit(None).cast("bigint").alias("delivery_id"),
        submitted_at.alias("received_at"),
        _build_payload(
            struct(*RESPONSE_KEY, iso_text(submitted_at).alias("submitted_at"))
        ),
    )
