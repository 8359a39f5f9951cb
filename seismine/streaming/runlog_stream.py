"""Streaming consolidation of run-log rows into the merged result table.

Run-log rows are read as a stream with a fixed schema, normalized as in the batch report, and
deduplicated on ``run_id`` with streaming state, so a row delivered again after a restart is
dropped. The result is appended to a Parquet table by Spark's file sink, whose commit log makes
each micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismine.session import job_output
from seismine.sources.runlog import consolidate
from seismine.sources.tables import stream_table

RUN_TIMES_SCHEMA = (
    "run_id bigint, file_path string, algorithm string, master string, dataset string, elapsed_ms bigint"
)


def consolidate_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start appending normalized, deduplicated run-log rows to ``table_path``; returns the query."""
    rows = consolidate(stream).dropDuplicates(["run_id"])
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def runlog_stream_consolidate(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consolidate ``run_times`` as a stream until all input is processed; return the table."""
    root = job_output(spark, data_dir, "streams/runlog")
    stream = stream_table(spark, data_dir, "run_times", RUN_TIMES_SCHEMA, max_files_per_trigger)
    consolidate_stream(stream, f"{root}/result_db", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/result_db").select("run_id", "algorithm", "master", "dataset", "elapsed_ms")
