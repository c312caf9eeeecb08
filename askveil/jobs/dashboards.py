"""Publish one wide Parquet table per target table, with a column for each of its fields."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl2

from askveil.functions.text import format_template
from askveil.operators.wide import table_cells, table_digests, table_layouts
from askveil.plans.staging import materialize, run_concurrently, scratch_scope
from askveil.sources import wide_files
from askveil.sources.batches import StoredTable, partition_name_expr
from askveil.sources.folders import Location
from askveil.sources.lake import DASHBOARDS, Lake
from askveil.sources.partitions import PartitionedFolder
from askveil.sources.turns import turn

_CATALOG = """
    _target_table string, columns array<string>, layout string, digest string, files int,
    folder string, version bigint
"""
_SOURCE = ["_target_table", "version"]
_CONTENT = ["folder", "digest"]
_PUBLISHER = "_publisher"


@dataclass(frozen=True)
class Dashboards(PartitionedFolder):
    """A folder containing a ``catalog`` and wide tables at ``layout=<id>/_part=<target table>``.

    The number of Spark jobs is independent of the number of tables and distinct schemas.
    """

    @scratch_scope()
    def publish(self, records: DataFrame) -> int:
        """Sync the tables with the de-identified records and return the number of tables written.

        Unchanged tables are skipped, and tables with no records are unpublished.
        """
        with turn(self.location / _PUBLISHER):
            self.settle()
            return self._update(records, self.catalog().select(*_SOURCE).limit(0))

    @scratch_scope()
    def refresh(self, layer: StoredTable) -> int:
        """Incrementally ``publish`` a stored layer, reading only the tables whose files changed."""
        with turn(self.location / _PUBLISHER):
            self.settle()
            versions = materialize(
                layer.while_still(layer.part_versions).toDF(*_SOURCE)
            )
            stale = versions.join(self.catalog(), _SOURCE, "left_anti").select(
                "_target_table"
            )
            return self._update(layer.read_parts(stale), versions)

    def _update(self, records: DataFrame, versions: DataFrame) -> int:
        """Keep the tables already built from ``versions`` and rebuild the rest from ``records``."""
        cells = materialize(table_cells(records))
        old_catalog = self.catalog()
        folder = format_template(
            "layout={layout}/_part={part}",
            part=partition_name_expr(col("_target_table")),
        )
        new_catalog = materialize(
            table_layouts(cells)
            .join(table_digests(cells), "_target_table")
            .withColumn("folder", folder)
            .join(versions, "_target_table", "left")
            .unionByName(old_catalog.join(versions, _SOURCE, "left_semi"))
        )
        changed = new_catalog.join(old_catalog, _CONTENT, "anti")
        outdated = old_catalog.join(new_catalog, _CONTENT, "anti")
        # Compaction changes the version but not the rows, so only the catalog needs updating.
        new_versions = new_catalog.select(*_SOURCE).subtract(
            old_catalog.select(*_SOURCE)
        )
        actions = changed.count, new_versions.count, outdated.select("folder").collect
        num_changed, num_new_versions, outdated_folders = run_concurrently(
            self.location.spark, actions
        )
        if num_changed or num_new_versions or outdated_folders:
            staging_dir = self.location.draft()
            write_tables = partial(wide_files.write_tables, cells, changed, staging_dir)
            write_catalog = partial(
                new_catalog.write.parquet, (staging_dir / "catalog").path
            )
            run_concurrently(self.location.spark, [write_tables, write_catalog])
            folders = [
                *(folder for (folder,) in outdated_folders),
                *self.location.matches("catalog"),
            ]
            self.change(staging_dir, uuid.uuid4().hex, folders)
        return num_changed

    def catalog(self) -> DataFrame:
        """Return each ``_target_table`` with its field ``columns``, ``folder`` and ``digest``.

        Tables refreshed from a stored layer also include the ``version`` of their source files.
        """
        self.check_whole()
        paths = (
            (self.location / name).path for name in self.location.matches("catalog")
        )
        return self.location.spark.read.schema(_CATALOG).parquet(*paths)

    def table(self, target_table: str) -> DataFrame:
        """Read a published table, raising ``KeyError`` if it is not in the catalog."""
        entry = self.catalog().filter(col("_target_table") == target_table).first()
        if entry is None:
            raise KeyError(target_table)
        return self.location.spark.read.parquet((self.location / entry["folder"]).path)

    def rows_in(self, place: Location) -> DataFrame:
        """Read the form id and timestamp of each row in a ``superseded`` folder."""
        schema = "_form_id string, _dated_at timestamp"
        reader = self.location.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*((place / name).path for name in place.visible_names()))
        return df.toDF("form_id", "dated_at")

    def profile(self) -> DataFrame:
        """Return the row, non-null and distinct counts of every published field column."""
        value_counts = wide_files.count_values(self.catalog(), self.location)
        return value_counts.groupBy("target_table", "field_name").agg(
            F.sum("count").alias("table_rows"),
            F.sum(nvl2("value", "count", lit(0))).alias("filled_cells"),
            count("value").alias("distinct_values"),
        )


def publish_dashboards(lake: Lake, location: Location) -> Dashboards:
    """Publish the curated layer and register the tables for refresh whenever it is rewritten."""
    lake.remember_copy(DASHBOARDS, location)
    dashboards = Dashboards(location)
    dashboards.refresh(lake.curated)
    return dashboards


def refresh_dashboards(lake: Lake) -> None:
    """Refresh all registered dashboards so none retains data removed from the curated layer."""
    for location in lake.copies(DASHBOARDS):
        Dashboards(location).refresh(lake.curated)
