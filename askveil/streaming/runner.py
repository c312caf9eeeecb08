"""Start streaming queries that write each micro-batch to stored tables exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askveil.plans.staging import scratch_scope
from askveil.sources.folders import Location


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A shared directory for the query's progress and state. Reuse it to resume.
        interval: The trigger interval, such as ``"30 seconds"``. If ``None``, the query processes
            all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def _get_stream_id(checkpoint: Location) -> str:
    """Return the stream id stored in the checkpoint, creating it on first use."""
    id_file = checkpoint / "stream-id"
    if not id_file.exists():
        temp_file = checkpoint.draft()
        temp_file.write_text(uuid.uuid4().hex)
        temp_file.publish_as(id_file)
    return id_file.read_text()


def start(
    rows: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``write_fn`` with each micro-batch and a batch name that is stable across retries.

    A new checkpoint restarts batch ids at 0 but also gets a new stream id, so its batches cannot be
    mistaken for retries from an earlier stream.
    """
    stream_id = _get_stream_id(Location(rows.sparkSession, settings.checkpoint))

    @scratch_scope()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, f"stream-{stream_id}-{batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch)
    if settings.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.interval)
    return writer.option("checkpointLocation", settings.checkpoint).start()


def parse_batch_number(batch_name: str) -> int:
    """Return the zero-based micro-batch number from a batch name generated by ``start``."""
    return int(batch_name.rpartition("-")[2])
