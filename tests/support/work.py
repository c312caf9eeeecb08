"""Helpers for collecting Spark job metrics that do not depend on machine speed."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Shuffle write totals, maximum tasks per stage and physical plans for a set of jobs."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_tasks: int = 0
    plans: list[str] = field(default_factory=list)

    def note(self, event: dict) -> None:
        """Update the metrics from one Spark event log entry."""
        if event["Event"].endswith("SQLExecutionStart"):
            self.plans.append(event["physicalPlanDescription"])
        if "Stage Info" in event:
            self.most_tasks = max(
                self.most_tasks, event["Stage Info"]["Number of Tasks"]
            )
        if "Task Metrics" in event:
            write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            self.shuffled_rows += write_metrics["Shuffle Records Written"]
            self.shuffled_bytes += write_metrics["Shuffle Bytes Written"]


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run in the block, populated from an event log when it exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = JobMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        no_attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", no_attempt_id, log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with (Path(log_dir) / "work").open(encoding="utf-8") as event_log:
            for line in event_log:
                metrics.note(json.loads(line))
