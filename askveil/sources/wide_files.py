"""Write and read any number of Parquet tables with different schemas in one Spark job.

A Spark write has a single schema, so rows are shuffled in a common schema with their cells stored
as arrays. Each task uses Arrow to pivot the cells into the table's columns as it writes. The task
receives the column names once per file, in a header row that sorts first.

Rows are assigned to files by a hash of their id, and a file is moved to its final path only once it
is complete. Task retries therefore never lose or duplicate rows.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, sequence

from askveil.functions.text import format_template
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import is_small, repartition_per_core
from askveil.plans.tasks import Batches, map_batches, open_file_system
from askveil.sources.folders import Location, Scratch

_FILE_KEYS = ["_target_table", "_file"]
_VALUE_COUNTS_SCHEMA = (
    "target_table string, field_name string, value string, count bigint"
)


def write_tables(cells: DataFrame, tables: DataFrame, root: Location) -> None:
    """Write the ``cells`` of the selected tables as Parquet files.

    Args:
        cells: The result of ``table_cells``.
        tables: One row per ``_target_table`` to write, with its ``columns``, its ``folder`` and its
            number of output ``files``. Each file is written by a single task.
        root: A new output directory on a file system that PyArrow supports.
    """
    file_counts = tables.select("_target_table", "files")
    rows = join_lookup(
        cells, file_counts, ["_target_table"], "inner", salt="_row_id"
    ).selectExpr(
        "* EXCEPT (cells, files)",
        "int(pmod(xxhash64(_row_id), files)) AS _file",
        "map_keys(cells) AS cell_names",
        "map_values(cells) AS cell_values",
    )
    combined_df = rows.unionByName(_files(tables), allowMissingColumns=True)
    partitioned_df = (
        repartition_per_core(combined_df, _FILE_KEYS)
        if is_small(combined_df)
        else combined_df.repartition(*_FILE_KEYS)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_FILE_KEYS, isnull("path"))
    with Scratch(root.spark, "attempts", beside=root) as attempts:
        write_partition = partial(_write_files, root.qualified(), attempts.qualified())
        map_batches(sorted_df, write_partition, "path string").write.format(
            "noop"
        ).mode("append").save()


def count_values(tables: DataFrame, root: Location) -> DataFrame:
    """Read the tables back and return the ``count`` of each field ``value``, including null."""
    files = repartition_per_core(_files(tables), _FILE_KEYS)
    counts = map_batches(
        files, partial(_count_values_in_files, root.qualified()), _VALUE_COUNTS_SCHEMA
    )
    return counts.groupBy("target_table", "field_name", "value").agg(
        F.sum("count").alias("count")
    )


def _files(tables: DataFrame) -> DataFrame:
    files = tables.withColumn("_file", explode(sequence(lit(0), col("files") - 1)))
    return files.select(
        *_FILE_KEYS,
        "columns",
        format_template("{folder}/part-{_file}.parquet").alias("path"),
    )


def _write_files(root: str, attempts: str, batches: Batches) -> Batches:
    (file_system, root), (_, attempts) = open_file_system(root), open_file_system(
        attempts
    )
    for (path, columns), slices in groupby(
        _split_batches_by_file(batches), itemgetter(0)
    ):
        pivoted_batches = (_pivot_fields(rows, columns) for _, rows in slices)
        _write_file(
            file_system,
            f"{attempts}/.{uuid.uuid4().hex}",
            f"{root}/{path}",
            pivoted_batches,
        )
        yield pa.record_batch({"path": [path]})


def _split_batches_by_file(
    batches: Batches,
) -> Iterator[tuple[tuple[str, list[str]], pa.RecordBatch]]:
    """Split batches at header rows and yield each slice with its file's path and columns."""
    file_spec = None
    for batch in batches:
        rows = batch.drop_columns(["_file", "path", "columns"])
        for header_index, end in pairwise(
            [-1, *np.flatnonzero(batch["path"].is_valid()), len(batch)]
        ):
            if header_index >= 0:
                file_spec = (
                    batch["path"][header_index].as_py(),
                    batch["columns"][header_index].as_py(),
                )
            if file_spec:
                yield file_spec, rows[header_index + 1 : end]


def _pivot_fields(rows: pa.RecordBatch, columns: Sequence[str]) -> pa.RecordBatch:
    names = rows["cell_names"]
    values = rows["cell_values"].flatten()
    column_indices = pc.index_in(
        names.flatten(), pa.array(columns, pa.string())
    ).to_numpy()
    row_indices = np.repeat(np.arange(len(rows)), names.value_lengths())
    value_indices = np.full((len(columns), len(rows)), -1, np.int32)
    value_indices[column_indices, row_indices] = np.arange(len(values))
    metadata = rows.drop_columns(["cell_names", "cell_values"])
    fields = (
        values.take(pa.array(indices, mask=indices < 0)) for indices in value_indices
    )
    return pa.record_batch(
        [*metadata.columns, *fields], [*metadata.column_names, *columns]
    )


def _write_file(
    file_system: fs.FileSystem, temp_path: str, path: str, batches: Batches
) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(temp_path, first_batch.schema, file_system) as writer:
        for batch in filter(len, chain([first_batch], batches)):
            writer.write_batch(batch)
    if not file_system.get_file_info(path).is_file:
        file_system.create_dir(posixpath.dirname(path))
        file_system.move(temp_path, path)


def _count_values_in_files(root: str, batches: Iterable[pa.RecordBatch]) -> Batches:
    file_system, root = open_file_system(root)
    for file_spec in chain.from_iterable(batch.to_pylist() for batch in batches):
        with pq.ParquetFile(
            f"{root}/{file_spec['path']}", filesystem=file_system
        ) as reader:
            names = [
                name for name in reader.schema_arrow.names if not name.startswith("_")
            ]
            for rows in (
                reader.iter_batches(columns=names, use_threads=False) if names else ()
            ):
                counts = [column.value_counts() for column in rows.columns]
                field_names = pa.array(names).take(
                    np.repeat(range(len(names)), list(map(len, counts)))
                )
                table_names = pa.repeat(file_spec["_target_table"], len(field_names))
                columns = [
                    table_names,
                    field_names,
                    *pa.concat_arrays(counts).flatten(),
                ]
                yield pa.record_batch(
                    columns, ["target_table", "field_name", "value", "count"]
                )
