"""Column-level de-identification for tables without per-field rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull, lit

from askveil.functions.arrays import Expression
from askveil.functions.encryption import KeyRing
from askveil.functions.generalize import BY_FIELD_TYPE, BY_GRANULARITY
from askveil.functions.policies import GENERALIZED, REDACTED, hash_value


def _replace(
    rows: DataFrame, columns: Sequence[str], transform: Expression
) -> DataFrame:
    return rows.withColumns(
        {name: transform(rows[name].cast("string")) for name in columns}
    )


def hash_columns(
    rows: DataFrame, columns: Sequence[str], salt: Column | None = None
) -> DataFrame:
    """Replace column values with one-way hashes that can still be used for joins and counts."""
    return _replace(rows, columns, lambda value: hash_value(value, salt))


def redact_columns(
    rows: DataFrame, columns: Sequence[str], replacement: str = REDACTED
) -> DataFrame:
    """Set every value in the columns, including nulls and empty strings, to ``replacement``."""
    return _replace(rows, columns, lambda _: lit(replacement))


def generalize_columns(
    rows: DataFrame, columns: Sequence[str], precision: str, keep_invalid: bool = False
) -> DataFrame:
    """Generalize columns by field type or granularity, such as ``age`` or ``quarter``.

    Unparseable values are replaced with ``GENERALIZED`` unless ``keep_invalid`` is set.
    """
    generalize = (BY_FIELD_TYPE | BY_GRANULARITY)[precision]

    def generalize_with_fallback(value: Column) -> Column:
        return ifnull(generalize(value), value if keep_invalid else lit(GENERALIZED))

    return _replace(rows, columns, generalize_with_fallback)


def encrypt_columns(
    rows: DataFrame, columns: Sequence[str], key_ring: KeyRing, key_id: str
) -> DataFrame:
    """Encrypt columns with the key identified by ``key_id``."""
    return _replace(rows, columns, lambda value: key_ring.encrypt(value, lit(key_id)))


def decrypt_columns(
    rows: DataFrame, columns: Sequence[str], key_ring: KeyRing
) -> DataFrame:
    """Decrypt columns to strings. Values that cannot be decrypted become null."""
    return _replace(rows, columns, key_ring.try_decrypt)


def column_or_null(rows: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column, or a null of type ``data_type`` if the column is missing."""
    return (col(name) if name in rows.columns else lit(None).cast(data_type)).alias(
        name
    )
