"""Replay a stored table through a streaming job to test the job on historical data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from askveil.sources.folders import Scratch
from askveil.streaming.runner import StreamSettings

StreamJob = Callable[[DataFrame, StreamSettings], StreamingQuery]


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config but at most one shuffle partition per core.

    Replay micro-batches are small, and each partition adds the overhead of a task and a file.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", min(partitions, cores))
    return session


class TableReplayer:
    """Replays a table's rows, unchanged, as numbered batches of files.

    Args:
        rows: The table to replay.
        batch_index: The index of the batch in which each row arrives.
    """

    def __init__(self, rows: DataFrame, batch_index: Column) -> None:
        self._folder = Scratch(rows.sparkSession, "replay")
        self._session = _create_stream_session(rows.sparkSession)
        self._schema = rows.schema
        staging_path = (self._folder / "waiting").path
        rows.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
            staging_path
        )
        (self._folder / "landed").make_folder()

    def land(self, batch_index: int) -> None:
        """Atomically move one batch of files into the landing directory."""
        staging_dir = self._folder / f"waiting/wave={batch_index}"
        if staging_dir.exists():
            staging_dir.publish_as(self._folder / f"landed/wave-{batch_index}")

    @contextmanager
    def running(self, job: StreamJob) -> Iterator[StreamingQuery]:
        """Run the job during a ``with`` block, resuming from the previous run's checkpoint."""
        reader = self._session.readStream.schema(self._schema)
        stream_df = reader.option("recursiveFileLookup", True).parquet(
            (self._folder / "landed").path
        )
        query = job(
            stream_df, StreamSettings((self._folder / "checkpoint").path, "0 seconds")
        )
        try:
            yield query
        finally:
            query.stop()


def replay_with_restart(rows: DataFrame, job: StreamJob) -> None:
    """Stream all rows through a job in three random batches, restarting it before the last."""
    replayer = TableReplayer(rows, floor(rand(seed=0) * 3))
    for batch_indices in ([0, 1], [2]):
        with replayer.running(job) as query:
            for batch_index in batch_indices:
                replayer.land(batch_index)
                query.processAllAvailable()
