"""Parquet tables with idempotent, crash-safe writes.

A stored table uses Hive-style partition directories, which any Parquet reader can open::

    <table>/period=2026-02_2026-03/batch=append-2026-03-01/part=visit_feedback/part-0....parquet

Each write has a batch name and is skipped if that name is already committed. Partition directories
are immutable once published, so appends and rewrites can run concurrently.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    input_file_name,
    lit,
    regexp_extract,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from askveil.functions.text import format_template, null_to_empty
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import cluster_by, is_small, estimate_row_bytes
from askveil.plans.staging import materialize
from askveil.sources.folders import Location
from askveil.sources.partitions import SUPERSEDED, WriteConflictError, PartitionedFolder
from askveil.sources.time_ranges import in_time_ranges

_BATCH_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
_SAFE_PARTITION_PATTERN = "[a-z0-9_]{1,100}"
_PARTITION_LEVELS = ("period", "batch", "part")
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Rows are often read and written back, so silently skipping a file would cause data loss.
STRICT_READ_OPTIONS = {"ignoreMissingFiles": False, "ignoreCorruptFiles": False}

# The session of each in-progress file listing, across all threads.
_active_listings: list[SparkSession] = []
_listing_lock = Lock()


def partition_name(value: str) -> str:
    """Return a partition value's directory name: the value if path-safe, otherwise its hash."""
    if re.fullmatch(_SAFE_PARTITION_PATTERN, value):
        return value
    return "x-" + hashlib.sha256(value.encode()).hexdigest()


def partition_name_expr(value: Column) -> Column:
    """Build the column expression equivalent of ``partition_name``."""
    is_path_safe = value.rlike(rf"\A{_SAFE_PARTITION_PATTERN}\z")
    return when(is_path_safe, value).otherwise(concat(lit("x-"), sha2(value, 256)))


def extract_folder(file_path: Column) -> Column:
    """Extract the partition directory (``folder``) from a data file's full path."""
    return regexp_extract(
        file_path, "((?:period=[^/]*/)?batch=[^/]*(?:/part=[^/]*)?)/[^/]*$", 1
    )


def extract_batch(folder: Column) -> Column:
    """Extract the write mode and batch name from a ``folder``, e.g. ``append-2026-03-01``."""
    return regexp_extract(folder, "batch=([^/]+)", 1)


def collect_folders(rows: DataFrame) -> list[str]:
    """Collect sorted, distinct ``folder`` values. The result is smaller than Spark's file index."""
    return sorted(folder for (folder,) in rows.select("folder").distinct().collect())


def validate_batch_name(name: str) -> None:
    """Raise ``ValueError`` if the batch name is not safe to use in a directory name."""
    if not re.fullmatch(_BATCH_NAME_PATTERN, name):
        raise ValueError(f"batch name {name!r} must match {_BATCH_NAME_PATTERN}")


def cast_to_schema(rows: DataFrame, schema: str | None) -> DataFrame:
    """Cast columns to the types declared in ``schema``. Other columns pass through unchanged."""
    if schema is None:
        return rows
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatched = [
        name for name, dtype in rows.dtypes if target_types.get(name, dtype) != dtype
    ]
    return rows.withColumns(
        {name: col(name).cast(target_types[name]) for name in mismatched}
    )


def align_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Add missing schema columns as nulls, then apply ``cast_to_schema``."""
    missing = set(StructType.fromDDL(schema).names).difference(rows.columns)
    return cast_to_schema(
        rows.withColumns({name: lit(None) for name in sorted(missing)}), schema
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core, unless the session sets its own limit.

    By default Spark launches a task per directory, which costs far more than the listing itself.
    """
    with _listing_lock:
        if (
            owns_setting := spark in _active_listings
            or spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None
        ):
            spark.conf.set(
                _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
            )
            _active_listings.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _listing_lock:
                _active_listings.remove(spark)
                if spark not in _active_listings:
                    spark.conf.unset(_LISTING_PARALLELISM_SETTING)


@dataclass(frozen=True)
class StoredTable(PartitionedFolder):
    """A Parquet table that is written in named batches.

    Attributes:
        location: The table's root directory, created on first write.
        schema: The read schema, as DDL. Columns missing from a batch are read as null.
            If omitted, the schema is inferred from the files.
        split_by: The column to partition by, with one subdirectory per value. Requires ``schema``.
        time: Returns each row's timestamp, used to split partitions into month ranges. Requires
            ``split_by``.
        period: Returns each row's top-level partition value, for tables without ``time``.
    """

    schema: str | None = None
    split_by: str | None = None
    time: Callable[[DataFrame], Column] | None = None
    period: Callable[[], Column] | None = None

    def outline(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Project rows to ``keys`` and the partitioning inputs: ``split_by``, time and size."""
        timestamp = self.time(rows).alias("dated_at")
        row_bytes = estimate_row_bytes(rows).alias("_bytes")
        return rows.select(*keys, self.split_by, timestamp, row_bytes)

    def append(
        self,
        rows: DataFrame,
        name: str | None = None,
        *,
        clustered: bool | None = None,
        outline: DataFrame | None = None,
    ) -> None:
        """Append rows, unless a batch with this name is already committed.

        Rows already ``clustered`` by the ``split_by`` column are not shuffled again. If
        ``clustered`` is ``None``, a table with ``time`` detects clustering during size estimation.
        Pass the ``outline`` projection of the source to avoid computing expensive rows twice.
        It affects only the partition layout, never the data.
        """
        self._prepare(rows, "append", name, clustered=clustered, outline=outline)()

    def prepare_append(
        self, rows: DataFrame, name: str | None = None, *, clustered: bool | None = None
    ) -> Callable[[], None]:
        """Stage an ``append`` and return a lightweight callback that commits it."""
        return self._prepare(rows, "append", name, clustered=clustered)

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Overwrite the current data with ``rows``, unless this batch name is already committed."""
        self.prepare_replace(rows, self.while_still(self.folders), name)()

    def prepare_replace(
        self,
        rows: DataFrame,
        folders: Sequence[str],
        name: str | None = None,
        outline: DataFrame | None = None,
    ) -> Callable[[], None]:
        """Stage ``rows`` and return a callback that commits them, replacing ``folders``."""
        return self._prepare(rows, "replace", name, folders, outline=outline)

    def rewrite(
        self,
        affected: DataFrame | Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        *,
        clustered: bool | None = None,
    ) -> None:
        """Rewrite only the affected partitions, preserving concurrent appends.

        Args:
            affected: Rows with the ``folder`` column from ``read_located``, or the partition paths.
            transform: Takes all rows in those partitions and returns their replacement.
            clustered: See ``append``. ``False`` minimizes the number of output files.

        Raises:
            WriteConflictError: If another job has since rewritten any of the partitions.
        """
        folders = (
            collect_folders(affected) if isinstance(affected, DataFrame) else affected
        )
        self._prepare(
            transform(self.read_folders(folders)), "rewrite", None, folders, clustered
        )()

    def folders(self) -> list[str]:
        """List the table's current partition directories."""
        return self.location.matches(self._glob())

    def periods(self) -> list[str]:
        """List the top-level partition values in sorted order."""
        return [name.removeprefix("period=") for name in self.location.visible_names()]

    def read(
        self, *, periods: Iterable[str] | None = None, merge_schema: bool = False
    ) -> DataFrame:
        """Read the table.

        Args:
            periods: Read only these ``period`` partitions, without listing any others.
            merge_schema: Also read columns present in the files but not in the declared schema.
        """
        return self._rows(self._globs(periods), merge_schema)

    def read_located(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the table with a ``folder`` column holding each row's partition directory."""
        return self._load(self._globs(periods)).drop(*self._levels)

    def read_folders(
        self, folders: Sequence[str], merge_schema: bool = True
    ) -> DataFrame:
        """Read the given partitions, raising ``WriteConflictError`` if any has been replaced."""
        try:
            return self._rows(folders, merge_schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise WriteConflictError(
                f"another job has rewritten {self.location.path}"
            ) from error

    def read_part(self, value: str) -> DataFrame:
        """Read the rows for a single ``split_by`` value."""
        return self._rows(self._existing([self._glob(part=partition_name(value))]))

    def read_parts(self, values: DataFrame) -> DataFrame:
        """Read the rows matching the ``split_by`` values in a single-column DataFrame.

        If ``values`` is small enough to broadcast, all other partitions are pruned.
        """
        partitions = materialize(
            values.select(partition_name_expr(values[0]).alias("part"))
        )
        # Dynamic partition pruning applies only if the other side of the join has a filter.
        partition_keys = partitions.filter("part > ''")
        rows = self._load(self._globs(None))
        matched_rows = join_lookup(
            rows, partition_keys, ["part"], "left_semi", salt=None
        )
        return matched_rows.drop("folder", *self._levels)

    def part_versions(self) -> DataFrame:
        """Return each ``split_by`` value with a ``version`` hash that changes with its files."""
        files = (
            self.read()
            .select(self.split_by, input_file_name().alias("file"))
            .distinct()
        )
        version = bit_xor(xxhash64("file")).alias("version")
        return files.groupBy(self.split_by).agg(version)

    def read_batch(self, name: str) -> DataFrame:
        """Read the rows appended in the named batch, excluding any that have been rewritten."""
        if not self.has_change(name):
            raise FileNotFoundError(f"{self.location.path} has no batch {name!r}")
        return self._rows(self._existing([self._glob(batch=f"append-{name}")]))

    def read_superseded(self, location: Location) -> DataFrame:
        """Read one of the ``superseded`` directories."""
        reader = self.location.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        with _limit_listing_parallelism(self.location.spark):
            return reader.parquet(
                *((location / name).path for name in location.visible_names())
            )

    def stream_appends(self) -> DataFrame:
        """Read appended rows as a stream. Rewrites, such as compaction, do not re-emit them."""
        reader = self.location.spark.readStream.schema(self.schema)
        append_glob = self._glob(batch="append-*")
        source = self.location / f"{{{append_glob},{SUPERSEDED}/*/{append_glob}}}"
        return reader.options(recursiveFileLookup=True, fileNameOnly=True).parquet(
            source.path
        )

    @property
    def _levels(self) -> list[str]:
        enabled = self.time or self.period, True, self.split_by
        return [
            name
            for name, is_used in zip(_PARTITION_LEVELS, enabled, strict=True)
            if is_used
        ]

    def _glob(self, **labels: str) -> str:
        return "/".join(f"{level}={labels.get(level, '*')}" for level in self._levels)

    def _globs(self, periods: Iterable[str] | None) -> list[str]:
        if periods is None:
            return [""] if self.location.exists() else []
        return self._existing(f"period={period}" for period in periods)

    def _existing(self, globs: Iterable[str]) -> list[str]:
        return list(filter(self.location.has_match, globs))

    def _rows(self, globs: Sequence[str], merge_schema: bool = False) -> DataFrame:
        return self._load(globs, merge_schema).drop("folder", *self._levels)

    def _load(self, globs: Sequence[str], merge_schema: bool = False) -> DataFrame:
        self.check_whole()
        spark = self.location.spark
        paths = [(self.location / glob).path for glob in globs]
        if not paths and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.location.path}")
        options = (
            STRICT_READ_OPTIONS | {"basePath": self.location.path} if paths else {}
        )
        fields = list(StructType.fromDDL(self.schema)) if self.schema else []
        if self.schema is None or (merge_schema and paths):
            with _limit_listing_parallelism(spark):
                inferred = spark.read.options(**options).parquet(
                    *paths, mergeSchema=merge_schema
                )
            known_columns = {*_PARTITION_LEVELS, *(field.name for field in fields)}
            fields += [
                field for field in inferred.schema if field.name not in known_columns
            ]
        schema = ", ".join(
            [StructType(fields).toDDL(), *(f"{n} string" for n in self._levels)]
        )
        with _limit_listing_parallelism(spark):
            rows = spark.read.options(**options).schema(schema).parquet(*paths)
        return rows.withColumn(
            "folder",
            format_template(self._glob(**{n: f"{{{n}}}" for n in _PARTITION_LEVELS})),
        )

    def _prepare(
        self,
        rows: DataFrame,
        mode: str,
        name: str | None,
        replaced_folders: Sequence[str] = (),
        clustered: bool | None = None,
        outline: DataFrame | None = None,
    ) -> Callable[[], None]:
        name = uuid.uuid4().hex if name is None else name
        validate_batch_name(name)
        self.settle()
        if self.has_change(name):
            return lambda: None
        rows = cast_to_schema(rows, self.schema)
        staging_dir = self.location.draft()
        if self.split_by or self.period:
            with self._in_folders(rows, clustered, outline) as partitioned_rows:
                batch_rows = partitioned_rows.withColumn("batch", lit(f"{mode}-{name}"))
                batch_rows.write.partitionBy(*self._levels).parquet(staging_dir.path)
        else:
            # Writing without partitionBy preserves the schema even for an empty batch.
            rows.write.parquet((staging_dir / f"batch={mode}-{name}").path)
        return partial(self.change, staging_dir, name, replaced_folders)

    def _in_folders(
        self, rows: DataFrame, clustered: bool | None, outline: DataFrame | None
    ) -> AbstractContextManager[DataFrame]:
        """Add the partition columns and cluster the rows by output partition."""
        if self.period:
            return nullcontext(
                cluster_by(rows.withColumn("period", self.period()), "period")
            )
        part_expr = partition_name_expr(
            null_to_empty(col(self.split_by).cast("string"))
        )
        rows_with_part = rows.withColumn("part", part_expr)
        if self.time:
            outline = None if outline is None else outline.withColumn("part", part_expr)
            return in_time_ranges(rows_with_part, self.time(rows), clustered, outline)
        if clustered and not is_small(rows):
            return nullcontext(rows_with_part)
        return nullcontext(
            cluster_by(rows_with_part, "part", rows.select(self.split_by))
        )


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that is always written in full, with one directory per version."""

    location: Location
    schema: str

    def names(self) -> list[str]:
        """List the version names, oldest first."""
        return [folder.partition("-")[2] for folder in self.location.visible_names()]

    def version(self) -> int:
        """Return the latest version number (1-based), or 0 before the first write."""
        return len(self.names())

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Atomically publish a new version, unless one with this name already exists."""
        existing_names = self.names()
        name = uuid.uuid4().hex if name is None else name
        validate_batch_name(name)
        if name not in existing_names:
            staging_dir = self.location.draft()
            cast_to_schema(rows, self.schema).write.parquet(staging_dir.path)
            staging_dir.publish_as(
                self.location / f"{len(existing_names) + 1:08d}-{name}"
            )

    def read(self, *, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest). The result is empty before the first write."""
        folders = self.location.visible_names()[:version][-1:]
        paths = ((self.location / folder).path for folder in folders)
        return self.location.spark.read.schema(self.schema).parquet(*paths)
