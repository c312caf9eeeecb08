"""Incremental table snapshots, with rows deduplicated across snapshots.

A snapshot is a list of files, and each file is a list of rows identified by digest. An increment
holds a manifest of the table's files and an entry for each row in the files added since the
previous increment. No other files are read. An entry includes the row data only if no earlier entry
does, so a compaction or retention run costs one digest per rewritten row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    element_at,
    explode,
    input_file_name,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from askveil.functions.digests import row_digest
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import file_count, is_small, repartition_small_input
from askveil.plans.staging import materialize
from askveil.sources.batches import (
    STRICT_READ_OPTIONS,
    StoredTable,
    extract_batch,
    extract_folder,
    align_to_schema,
)
from askveil.sources.folders import Location
from askveil.sources.partitions import WriteConflictError

_ENTRIES = "entries"
_FILES = "files"
_COLUMNS = "columns.txt"
_KEYS = ("_file", "_digest")


@dataclass(frozen=True)
class Increments:
    """A table's chain of increments up to a given snapshot.

    Attributes:
        spark: The Spark session.
        schema: The table's declared schema, as DDL. Extra columns in the data are preserved.
        steps: The increment folders, oldest first. Each one's parent folder is named after its
            snapshot, and those names sort in the same order.
    """

    spark: SparkSession
    schema: str
    steps: Sequence[Location]

    def add_rows(self, rows: DataFrame, target: Location) -> None:
        """Write the next increment from any DataFrame, deduplicating it against stored rows."""
        file_col = lit(target.path)
        self._write_entries(rows.withColumn("_file", file_col), lit(True), target)
        manifest = self.spark.range(1, numPartitions=1).select(file_col.alias("_file"))
        manifest.write.parquet((target / _FILES).path)

    def add_table(
        self,
        table: StoredTable,
        listed: DataFrame,
        target: Location,
        restored_prefix: str,
    ) -> None:
        """Write the next increment of a table, as of the time ``listed`` was read from it.

        Appended rows are known to be new and skip deduplication, unless their batch name starts
        with ``restored_prefix``.

        Raises:
            WriteConflictError: If any of the table's new files have since been replaced.
        """
        file_col = input_file_name().alias("_file")
        folder_col = extract_folder(col("_file"))
        listed.select(file_col).distinct().write.parquet((target / _FILES).path)
        new_files = self._files([target]).join(
            self._files(self.steps[-1:]), "_file", "left_anti"
        )
        batch = extract_batch(folder_col)
        needs_dedup = ~batch.startswith("append-") | batch.startswith(
            f"append-{restored_prefix}"
        )
        # Collects one row per folder written since the previous increment.
        new_folders = new_files.groupBy(folder_col, needs_dedup).count().collect()
        rows = table.read_folders([name for name, _, _ in new_folders])
        if file_count(rows) < sum(num_files for _, _, num_files in new_folders):
            raise WriteConflictError(f"another job has rewritten {table.location.path}")
        run_dedup = any(folder_needs_dedup for _, folder_needs_dedup, _ in new_folders)
        self._write_entries(
            rows.select("*", file_col), needs_dedup if run_dedup else None, target
        )

    def carry_over(
        self,
        targets: Mapping[str, Location],
        row_filter: Callable[[DataFrame], DataFrame],
        scratch: Location,
    ) -> None:
        """Rewrite any number of selected snapshots as a standalone chain, in a single pass.

        Args:
            targets: Maps the name of each retained snapshot to its new increment folder.
            row_filter: Takes the stored rows and returns those that may be retained.
            scratch: An unused staging folder whose files can be renamed to the targets.
        """
        retained_steps = [
            step for step in self.steps if _get_step_state(step) in targets
        ]
        state_col = element_at(split(input_file_name(), "/"), -4).alias("_state")
        manifests = self._files(retained_steps).select("_file", state_col)
        files = materialize(
            manifests.groupBy("_file").agg(F.min("_state").alias("_state"))
        )
        row_refs = self._entries(is_new=False)
        row_refs = materialize(
            join_lookup(row_refs, files, ["_file"], "inner", salt="_digest")
        )
        first_refs = row_refs.groupBy("_digest").agg(
            F.min("_state").alias("_needed_from")
        )

        # Assign each row to the first snapshot containing it, in its original or a rewritten file.
        stored = join_lookup(
            self._entries(is_new=True), files, ["_file"], "left", salt="_digest"
        )
        # Digests alone identify rows that are referenced before any retained snapshot lists their
        # original file. This set is often small.
        available_from = stored.groupBy("_digest").agg(
            when(bool_and(isnotnull("_state")), F.max("_state")).alias("_held_from")
        )
        first_refs = first_refs.join(available_from, "_digest").filter(
            "_held_from IS NULL OR _needed_from < _held_from"
        )
        first_refs = materialize(first_refs.drop("_held_from"))
        stored = (
            join_lookup(stored, first_refs, ["_digest"], "left", salt=None)
            .withColumn("_state", least("_state", "_needed_from"))
            .filter("_state IS NOT NULL")
        )
        stored = row_filter(stored.select("*", "_row.*")).select(*row_refs.columns)
        staging_folders = {
            is_new: scratch / _entries_partition_path(is_new)
            for is_new in (True, False)
        }
        stored.write.partitionBy("_state").parquet(staging_folders[True].path)
        digests = self._read("_digest binary", [staging_folders[True]])
        row_refs = row_refs.join(
            digests.select("_digest").distinct(), "_digest", "left_semi"
        )
        row_refs.write.partitionBy("_state").parquet(staging_folders[False].path)
        manifests.write.partitionBy("_state").parquet((scratch / _FILES).path)

        for step in retained_steps:
            name = _get_step_state(step)
            (targets[name] / _COLUMNS).write_text(self._columns([step]))
            for subfolder in (_FILES, *map(_entries_partition_path, staging_folders)):
                if (partition := scratch / subfolder / f"_state={name}").exists():
                    partition.publish_as(targets[name] / subfolder)
            (targets[name] / _FILES).make_folder()

    def stored_rows(self) -> DataFrame:
        """Return the rows stored across all increments, each with its ``increment`` path."""
        folder_col = substring_index(input_file_name(), f"/{_ENTRIES}/_is_new=", 1)
        return self._entries(is_new=True).select(
            "_row.*", folder_col.alias("increment")
        )

    def has_moved_rows(self) -> bool:
        """Return whether a rewrite moved rows to other files, so ``read`` must look them up."""
        return bool(self._folders(is_new=False))

    def read(self, projection: Callable[..., DataFrame] | None = None) -> DataFrame:
        """Reconstruct the table as of the latest increment, applying ``projection`` if given."""
        stored = self._entries(is_new=True)
        files = self._files(self.steps[-1:])
        if projection:
            projected = projection(stored.select(*_KEYS, "_row.*"), *_KEYS)
            stored = projected.select(
                *_KEYS, struct(*projected.drop(*_KEYS).columns).alias("_row")
            )

        def filter_current(entries: DataFrame) -> DataFrame:
            return join_lookup(entries, files, ["_file"], "left_semi", salt="_digest")

        rows = filter_current(stored).select("_row.*")
        if not self.has_moved_rows():
            return rows
        ref_counts = materialize(
            filter_current(self._entries(is_new=False)).groupBy("_digest").count()
        )
        if is_small(ref_counts):
            resolved = stored.join(broadcast(ref_counts), "_digest").dropDuplicates(
                ["_digest"]
            )
        else:
            # The join key is then unique on both sides, so the dedup and join share one shuffle.
            resolved = stored.dropDuplicates(["_digest"]).join(ref_counts, "_digest")
        copies = resolved.withColumn("copy", explode(sequence(lit(1), "count")))
        return rows.union(copies.select("_row.*"))

    def _write_entries(
        self, rows: DataFrame, needs_dedup: Column | None, target: Location
    ) -> None:
        columns = StructType.fromDDL(self._columns(self.steps))
        for column in rows.drop("_file", *columns.names).schema:
            columns.add(column.name, column.dataType)
        schema = columns.toNullable().toDDL()
        (target / _COLUMNS).write_text(schema)

        def build_entries(df: DataFrame) -> DataFrame:
            aligned = repartition_small_input(
                align_to_schema(df, schema), columns.names[0]
            )
            names = ["`{}`".format(name.replace("`", "``")) for name in columns.names]
            row = struct(*names).alias("_row")
            digest = row_digest(names).alias("_digest")
            return aligned.select("_file", digest, row, lit(True).alias("_is_new"))

        if needs_dedup is None or not self.steps:
            entries = build_entries(rows)
        else:
            deduplicated = self._compared(build_entries(rows.filter(needs_dedup)))
            entries = build_entries(rows.filter(~needs_dedup)).unionByName(deduplicated)
        entries.write.partitionBy("_is_new").parquet((target / _ENTRIES).path)

    def _compared(self, entries: DataFrame) -> DataFrame:
        """Drop the row data from entries whose rows are already stored, matching on digest only."""
        stored_digests = self._entries(is_new=True).groupBy("_digest").count()
        digests = materialize(
            entries.select(*_KEYS).join(stored_digests, "_digest", "left")
        )
        null_row = lit(None).cast(entries.schema["_row"].dataType).alias("_row")
        is_new = isnull("count").alias("_is_new")
        row_refs = digests.filter(~is_new).select(*_KEYS, null_row, is_new)
        new_digests = materialize(digests.filter(is_new).select("_digest").distinct())
        if new_digests.isEmpty():
            return row_refs
        sample = digests.select("_digest")
        new_entries = join_lookup(
            entries, new_digests, ["_digest"], "inner", salt=None, key_sample=sample
        )
        return row_refs.unionByName(new_entries)

    def _columns(self, steps: Sequence[Location]) -> str:
        """Return the schema DDL as of the last step: declared columns, then additions in order."""
        has_schema_file = steps and (steps[-1] / _COLUMNS).exists()
        return (steps[-1] / _COLUMNS).read_text() if has_schema_file else self.schema

    def _folders(self, is_new: bool) -> list[Location]:
        return [
            folder
            for step in self.steps
            if (folder := step / _entries_partition_path(is_new)).exists()
        ]

    def _entries(self, is_new: bool) -> DataFrame:
        schema = (
            f"_file string, _digest binary, _row struct<{self._columns(self.steps)}>"
        )
        return self._read(schema, self._folders(is_new))

    def _files(self, steps: Sequence[Location]) -> DataFrame:
        return self._read("_file string", [step / _FILES for step in steps])

    def _read(self, schema: str, folders: Sequence[Location]) -> DataFrame:
        reader = self.spark.read.options(**STRICT_READ_OPTIONS).schema(schema)
        return reader.parquet(*(folder.path for folder in folders))


def _entries_partition_path(is_new: bool) -> str:
    return f"{_ENTRIES}/_is_new={is_new}".lower()


def _get_step_state(step: Location) -> str:
    return step.path.split("/")[-2]
