"""Load uploads continuously as they arrive, with the batch load's outcome.

Each micro-batch is one ingestion batch (``realgains.plans.ingest``) keyed by
the stream's batch id: copies are recognised against the load log of all
earlier batches, and a replayed batch overwrites its own partitions, so a
restart from the checkpoint never loads an upload twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from realgains.plans import ingest
from realgains.sources.tables import UPLOAD_COLUMNS, conform, ddl


def uploads_stream(spark: SparkSession, landing: str, max_files_per_batch: int = 1000) -> DataFrame:
    """Streaming upload rows from Parquet files in ``landing`` (a folder or glob), oldest first."""
    raw = spark.readStream.schema(ddl(UPLOAD_COLUMNS)).option("maxFilesPerTrigger", max_files_per_batch).parquet(landing)
    return conform(raw, UPLOAD_COLUMNS)


def start_ingest(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start loading streamed uploads into the tables under ``target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_batch(spark, batch, target, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_report(spark: SparkSession, target: str) -> DataFrame:
    """Per-upload report of every batch loaded so far."""
    return ingest.read_log(spark, target).select(*ingest.REPORT_COLUMNS)


__all__ = ["ingest_report", "start_ingest", "uploads_stream"]
