"""Streaming ingest of the raw catalog feed into the latest-version event table.

Monthly feed files are read as a stream with the feed's fixed schema. Each micro-batch is
merged into the event table (``upsert_latest``): the merge keeps, per event, the version with the
greatest ``updated`` and the smallest source file among its copies, so it is idempotent and does
not depend on batch order. Progress is checkpointed; after a stop the stream resumes from its
checkpoint, and a batch that is replayed merges to the same table, so no row is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismine.session import job_output
from seismine.sources.catalog import FEED_SCHEMA, read_event_table, upsert_latest
from seismine.sources.tables import stream_table


def ingest_feed(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start merging a feed stream into the event table at ``table_path``; returns the query."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_latest(spark, batch, table_path)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def catalog_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ``quake_feed`` as a stream until all input is processed; return the event table."""
    root = job_output(spark, data_dir, "streams/catalog_ingest")
    stream = stream_table(spark, data_dir, "quake_feed", FEED_SCHEMA, max_files_per_trigger)
    query = ingest_feed(stream, f"{root}/event_table", f"{root}/_checkpoint")
    query.awaitTermination()
    table = read_event_table(spark, f"{root}/event_table")
    if table is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return table
