"""Helpers for small, ordered array columns such as answers, rules and questions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    element_at,
    get,
    map_from_arrays,
    map_values,
    map_zip_with,
    reverse,
    struct,
    transform,
    when,
)

Expression = Callable[[Column], Column]


def bind(value: Column, func: Expression) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def first_where(items: Column, predicate: Expression) -> Column:
    """Return the first element matching ``predicate``, or null if none matches."""
    return get(F.filter(items, predicate), 0)


def count_where(items: Column, predicate: Expression) -> Column:
    """Count the elements matching ``predicate``."""
    return array_size(F.filter(items, predicate))


def with_positions(items: Column) -> Column:
    """Add a 1-based ``pos`` field to each struct."""
    return transform(items, lambda item, index: item.withField("pos", index + 1))


def index_by_key(items: Column, key: str) -> Column:
    """Build a map of structs indexed by their ``key`` field, which must be unique and non-null."""
    return map_from_arrays(items[key], items)


def deduplicate_by_key(items: Column, key: str) -> Column:
    """Deduplicate structs by ``key``, keeping the last occurrence at the position of the first."""

    def deduplicate(structs: Column) -> Column:
        keys = structs[key]
        distinct_keys = array_distinct(keys)

        def find_last(target: Column) -> Column:
            return element_at(
                structs, -array_position(reverse(keys), target).cast("int")
            )

        has_duplicates = array_size(distinct_keys) < array_size(structs)
        return when(has_duplicates, transform(distinct_keys, find_last)).otherwise(
            structs
        )

    return bind(items, deduplicate)


def full_outer_join_by_key(
    left: Column,
    right: Column,
    key: str,
    combine: Callable[[Column, Column, Column], Column],
) -> Column:
    """Full outer join two arrays within a row on ``key``, in linear time.

    ``combine(key, left_item, right_item)`` receives null for the unmatched side. Null results
    are dropped, and output order is not guaranteed.
    """
    joined = map_zip_with(index_by_key(left, key), index_by_key(right, key), combine)
    return array_compact(map_values(joined))
