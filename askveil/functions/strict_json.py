"""Strict, type-aware JSON parsing built on ``from_json``.

On its own, ``from_json`` treats ``5`` and ``"5"`` alike, cannot distinguish a null from a missing
key, normalizes numbers such as ``9.50`` and ignores trailing text. Validation needs all of this
information, so a single ``regexp_replace`` first encodes each scalar as a type-tagged string.
``from_json`` then yields *nodes*: strings whose first character identifies their JSON type.

====================  ===========================================
JSON                  node
====================  ===========================================
``"abc"``             ``:abc``
``9.50``, ``true``    ``9.50:``, ``true:``
``null``              ``null:``
object, array         its JSON text, with the scalars still tagged
missing key           SQL null
====================  ===========================================

``parse``, ``parse_object`` and ``parse_with_schema`` take JSON text. All other public functions
take a node, and the ``is_`` predicates never return null. For duplicate keys, the last value is
kept at the position of the first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    ifnull,
    isnull,
    lit,
    map_entries,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from askveil.functions.arrays import Expression, bind, deduplicate_by_key

_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
STRING_PATTERN = f'"{_STRING_BODY}"'
_COLON = r"[ \t\r\n]*+:"
_LITERAL = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
_UP_TO_SCALAR = rf"\G((?:[\[\]{{}},: \t\r\n]++|{STRING_PATTERN}{_COLON})*+)"
_SCALAR = rf'{_UP_TO_SCALAR}(?:"({_STRING_BODY})"|({_LITERAL})(?!{_COLON}))'
_MARKED_SCALAR = rf'{_UP_TO_SCALAR}(?:("):({_STRING_BODY}")|"([^":]++):")'

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def _build_struct_schema(keys: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{key}`: string" for key in keys) + ">"


def parse_with_schema(json_text: Column, schema: str, func: Expression) -> Column:
    """Parse an object with plain ``from_json`` and apply ``func``; return null on any error."""
    parsed = from_json(json_text, f"{schema}, _broken string", _OPTIONS)
    return bind(parsed, lambda struct: when(isnull(struct["_broken"]), func(struct)))


def _parse_as(json_text: Column, data_type: str) -> Column:
    # Tagged text has no bare nulls, so the null sentinel is read only if there is no trailing text.
    tagged = regexp_replace(json_text, _SCALAR, '$1"$3:$2"')
    wrapped = concat(lit('{"items":['), tagged, lit(",null]}"))

    def extract_single_value(wrapper: Column) -> Column:
        items = wrapper["items"]
        return when((array_size(items) == 2) & isnull(get(items, 1)), get(items, 0))

    return parse_with_schema(wrapped, f"items array<{data_type}>", extract_single_value)


def parse(json_text: Column) -> Column:
    """Return the root node, or null if the text is not strictly valid JSON."""
    return _parse_as(json_text, "string")


def parse_object(json_text: Column, keys: Sequence[str]) -> Column:
    """Return a struct with one node per key, or null if the text is not a JSON object."""
    return _parse_as(json_text, _build_struct_schema(keys))


def _starts_with(node: Column, prefix: str) -> Column:
    return node.startswith(prefix).eqNullSafe(True)


def is_text(node: Column) -> Column:
    """Return whether the node is a JSON string."""
    return _starts_with(node, ":")


def is_object(node: Column) -> Column:
    """Return whether the node is a JSON object."""
    return _starts_with(node, "{")


def is_non_empty_object(node: Column) -> Column:
    """Return whether the node is a JSON object with at least one key."""
    return _starts_with(node, '{"')


def is_list(node: Column) -> Column:
    """Return whether the node is a JSON array."""
    return _starts_with(node, "[")


def is_true(node: Column) -> Column:
    """Return whether the node is ``true``."""
    return _starts_with(node, "t")


def is_boolean(node: Column) -> Column:
    """Return whether the node is ``true`` or ``false``."""
    return is_true(node) | _starts_with(node, "f")


def is_number(node: Column) -> Column:
    """Return whether the node is a JSON number."""
    return node.rlike(r"\A[-0-9]").eqNullSafe(True)


def is_null_or_absent(node: Column) -> Column:
    """Return whether the node is ``null`` or its key is missing."""
    return isnull(node) | _starts_with(node, "n")


def is_false_or_empty(node: Column) -> Column:
    """Return whether the node is ``false``, ``null``, zero, or an empty string, array or object."""
    falsy_pattern = r"\A(?:false:|null:|:|\[\]|\{\}|-?0(?:\.0+)?(?:[eE][^:]*)?:)\z"
    return node.rlike(falsy_pattern).eqNullSafe(True)


def text(node: Column) -> Column:
    """Return the value of a JSON string, or null for any other node."""
    return when(node.startswith(":"), substr(node, lit(2)))


def get_literal_text(node: Column) -> Column:
    """Return the exact source text of a number, boolean or null literal."""
    return substring_index(node, ":", 1)


def compact(node: Column) -> Column:
    """Serialize an array or object as compact JSON, preserving the original number formatting."""
    untagged = regexp_replace(node, _MARKED_SCALAR, "$1$2$3$4")
    # Spark escapes characters above U+FFFF as surrogate pairs. To decode only those, double-escape
    # all other escape sequences and parse the result as a single JSON string.
    double_escaped = regexp_replace(untagged, r"\\\\|\\(?!uD)", "$0$0")
    escaped = replace(double_escaped, lit('"'), lit(r"\""))
    return get(from_json(concat(lit('["'), escaped, lit('"]')), "array<string>"), 0)


def fields(node: Column, keys: Sequence[str]) -> Column:
    """Return an object's ``keys`` as a struct of nodes, or null for any other node."""
    return when(is_object(node), from_json(node, _build_struct_schema(keys), _OPTIONS))


def members(node: Column) -> Column:
    """Return an object's ``(key, value)`` pairs in source order, or null for any other node."""
    entries = map_entries(from_json(node, "map<string, string>", _OPTIONS))
    return when(is_object(node), deduplicate_by_key(entries, "key"))


def parse_array(node: Column) -> Column:
    """Return an array's elements as nodes, or null for any other node."""
    return when(is_list(node), from_json(node, "array<string>", _OPTIONS))


def parse_object_array(node: Column, keys: Sequence[str]) -> Column:
    """Return the ``fields`` struct for each element of an array, or null for any other node."""
    parsed = from_json(node, f"array<{_build_struct_schema(keys)}>", _OPTIONS)
    per_element_fallback = transform(
        parse_array(node), lambda element: fields(element, keys)
    )
    return when(is_list(node), ifnull(parsed, per_element_fallback))


def or_empty_list(node: Column) -> Column:
    """Return the node, defaulting to an empty JSON array if its key is missing."""
    return ifnull(node, lit("[]"))
