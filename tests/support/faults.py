"""Fault injection helpers that simulate node failures during a job."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from askveil.sources.backups import Backup
from askveil.sources.folders import Location
from askveil.sources.partitions import PartitionedFolder


@contextmanager
def stop_before_publishing(
    table: PartitionedFolder | Backup, folder: str = ""
) -> Iterator[None]:
    """Inject and expect a failure just before a write is published to the table or the given subfolder."""
    original_publish = Location.publish_as

    def fail_for_table(staging: Location, target: Location) -> None:
        if target.path.startswith(f"{table.location.path}/{folder}"):
            raise OSError("stopped for the test")
        original_publish(staging, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(Location, "publish_as", fail_for_table)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so the job can finish regardless of machine speed.
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
