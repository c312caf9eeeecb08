"""Streaming ingestion of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askveil.jobs.intake import Intake
from askveil.streaming.runner import StreamSettings, start


def stream_intake(
    intake: Intake, deliveries: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Process each delivery exactly once as it arrives.

    The stream is stateless and needs no watermark: deliveries are deduplicated against the stored
    outcomes, however late a duplicate arrives. An ``Intake`` without a pinned registry picks up
    each newly published version in its next micro-batch.
    """
    return start(deliveries, intake.process_deliveries, settings)
