"""Shared helpers for form and role snapshots, the landed HTTP responses with a ``value`` list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, isnotnull, isnull, when

from askveil.functions import strict_json as sj
from askveil.functions.arrays import Expression, bind
from askveil.functions.text import null_to_empty
from askveil.plans.sizing import drop_exact_duplicates

FETCH_ORDER = ["fetched_at", "snapshot_id"]


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots that are exact duplicates."""
    return drop_exact_duplicates(snapshots, "snapshot_id")


def parse_value_list(body: Column, keys: Sequence[str], is_valid: Expression) -> Column:
    """Parse a response's ``value`` list; return null if the fetch failed or any item is invalid."""

    def parse_items(root: Column) -> Column:
        return when(
            isnotnull(root),
            sj.parse_object_array(sj.or_empty_list(root["value"]), keys),
        )

    items = bind(sj.parse_object(body, ["value"]), parse_items)
    validated = bind(items, lambda objects: when(forall(objects, is_valid), objects))
    return when(col("fetch_status") == 200, validated)


def text_or_empty(node: Column) -> Column:
    """Return a node's string value, or an empty string if it is missing or not a string."""
    return null_to_empty(sj.text(node))


def skip_reason() -> Column:
    """Return the reason a snapshot could not be read, based on its fetch status."""
    status = col("fetch_status")
    return (
        when(isnull(status), "timed_out")
        .when(status == 200, "unreadable")
        .when(status.isin(401, 403), "denied")
        .otherwise("failed")
    )
