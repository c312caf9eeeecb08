"""Helpers for writing, reading and comparing small test tables."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askveil.sources.schemas import INPUT_TABLES


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = (
        (
            dict(zip(arrow_schema.names, row, strict=True))
            if isinstance(row, tuple)
            else row
        )
        for row in rows
    )
    return pa.Table.from_pylist(list(records), arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows. Columns missing from a dict row are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **rows: Iterable[Mapping | tuple]) -> str:
    """Write every input table to a folder as Parquet; tables not given in ``rows`` are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(rows.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a folder and return the result."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps as timezone-aware datetimes."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in collect_dicts(rows)), key=_sort_key)


def get_physical_plan(rows: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [(v is not None, repr(v) if isinstance(v, list | dict) else v) for v in row]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows, expected_rows = (
        sorted(
            (tuple(map(_normalize_value, row.values())) for row in rows),
            key=_format_row,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert rows_match, f"found {row!r:.600}\nexpected {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def _format_row(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]
