"""Streaming jobs, run to completion against a replay of the stored tables."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, get, lit

from askveil.functions.encryption import KeyRing
from askveil.jobs.intake import Intake
from askveil.jobs.protection import Protection
from askveil.operators.layers import explode_fields
from askveil.operators.registry import get_current_forms
from askveil.operators.registry_changes import activate
from askveil.operators.stored import parse_raw_rows
from askveil.queries.common import (
    AS_OF,
    STANDARD_PROTECTION,
    output_lake,
    dry_run_protection,
)
from askveil.sources.tables import Tables
from askveil.streaming import monitors
from askveil.streaming.intake import stream_intake
from askveil.streaming.replay import TableReplayer, replay_with_restart


def stream_process_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream deliveries with a restart, and count each delivery's rows per output table."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    intake = Intake(lake, tables.form_registry, STANDARD_PROTECTION)
    replay_with_restart(tables.deliveries, partial(stream_intake, intake))
    result = lake.outcomes.read().select("delivery_id", "form_id", "status_code")
    sinks = {
        "raw_rows": lake.raw,
        "curated_rows": lake.curated,
        "rejected_rows": lake.rejected,
    }
    for count_column, table in sinks.items():
        counts = table.read().groupBy("delivery_id").agg(count("*").alias(count_column))
        result = result.join(counts, "delivery_id", "left")
    return result.fillna(0, list(sinks))


def stream_protected_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protection: Protection | None = None,
) -> DataFrame:
    """Stream deliveries with salting and encryption, and report how each answer was handled.

    If ``protection`` is omitted, this is a dry run with a sample key and salt.
    """
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    protection = protection or dry_run_protection(spark, output, salt="test-salt")
    intake = Intake(lake, tables.form_registry, protection)
    replay_with_restart(tables.deliveries, partial(stream_intake, intake))

    join_keys = ["row_id", "pos"]
    key_ring = protection.keys or KeyRing(spark, {})
    curated = lake.curated.read().selectExpr("row_id", "fields AS shared")
    decrypted = lake.encrypted.read().select(
        *join_keys, key_ring.decrypt(col("ciphertext")).alias("clear")
    )
    warnings = lake.warnings.read().selectExpr("origin AS row_id", "pos", "warning")
    answers = explode_fields(
        parse_raw_rows(lake.raw.read()).join(curated, "row_id", "left")
    )
    field_index = (array_position("shared.pos", col("pos")) - 1).cast("int")
    return (
        answers.withColumn("field", get("shared", field_index))
        .selectExpr(
            *join_keys,
            "delivery_id",
            "form_id",
            "if(shared IS NULL, 'raw_only', ifnull(field.method, 'remove')) AS method",
            "field.value",
        )
        .join(decrypted, join_keys, "left")
        .join(warnings, join_keys, "left")
        .selectExpr(
            "delivery_id",
            "pos",
            "form_id",
            "if(warning IS NULL, method, 'quarantined') AS handling",
            "if(method = 'encrypt', NULL, value) AS shared_value",
            "clear AS decrypted_value",
            "warning",
        )
    )


def stream_registry_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    activated_at: datetime = datetime(2026, 3, 16, tzinfo=UTC),
) -> DataFrame:
    """Stream deliveries and publish form activations midway, without stopping the query."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    registry = tables.form_registry
    activated = activate(registry, tables.admin_requests).registry
    versions = {"adopted": registry, "activated": activated}
    replayer = TableReplayer(
        tables.deliveries, (col("received_at") >= lit(activated_at)).cast("int")
    )
    with replayer.running(
        partial(stream_intake, Intake(lake, None, STANDARD_PROTECTION))
    ) as query:
        for batch_index, (name, version) in enumerate(versions.items()):
            lake.registry.replace(version, name)
            replayer.land(batch_index)
            query.processAllAvailable()
    return lake.outcomes.read().select(
        "delivery_id", "registry_version", "form_id", "status_code"
    )


def stream_health_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the failure-rate and slow-execution rules as telemetry arrives, with a restart."""
    lake = output_lake(spark, output)
    requests = Tables(spark, data_dir).app_requests
    replay_with_restart(requests, partial(monitors.stream_window_alerts, lake))
    return monitors.get_current_alerts(lake)


def stream_sliding_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slide: timedelta = timedelta(minutes=1),
    delay: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Evaluate both alert rules over sliding windows and return the alerts for closed windows.

    Unlike tumbling windows, sliding windows detect bursts that span a window boundary.
    """
    lake = output_lake(spark, output)
    requests = Tables(spark, data_dir).app_requests
    replay_with_restart(
        requests, partial(monitors.stream_window_alerts, lake, slide=slide)
    )
    return monitors.get_current_alerts(lake, delay)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stream telemetry and detect gaps of over 24 hours with no executions for an active form."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    replay_with_restart(tables.app_requests, partial(monitors.stream_silences, lake))
    return monitors.get_current_inactivity_gaps(
        lake, get_current_forms(tables.form_registry), as_of
    )


def stream_response_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily response counts per form as raw rows arrive, with a restart."""
    lake = output_lake(spark, output)
    raw = Tables(spark, data_dir).raw_responses
    replay_with_restart(raw, partial(monitors.stream_daily_counts, lake))
    return monitors.get_current_counts(lake)
