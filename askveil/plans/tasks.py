"""Helpers for running this package's Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import askveil
from askveil.sources.folders import Scratch

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop path to an Arrow file system and path for use in a task."""
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, unless it was loaded from an archive."""
    root = Path(askveil.__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        archive_file = Scratch(spark, "code") / "askveil-tasks.zip"
        archive_file.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_file.path)
        _shipped_contexts.add(spark.sparkContext)
