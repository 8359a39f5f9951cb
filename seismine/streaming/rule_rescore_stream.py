"""Keeping the accuracies of known rules current while curated event lines stream in.

Lines are decoded and labelled as they arrive; invalid lines never count. The running state is
a streaming aggregation of label-set counts per dataset, which has at most 36 keys per dataset
whatever the number of lines, and lives in the checkpointed state store, so a restart neither
loses nor double-counts lines. After each micro-batch the complete count table is scored
against the rule set (read once) and the result table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.functions.labels import label_items
from seismine.plans.rule_files import distinct_rules, score_on_datasets
from seismine.session import job_output, materialize
from seismine.sources.events import decode_events
from seismine.sources.tables import read_table, stream_table

QUAKE_LINES_SCHEMA = (
    "line_id bigint, dataset string, latitude string, longitude string, depth string, mag string, year string"
)


def rescore_stream(lines: DataFrame, rules: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Start scoring ``rules`` on the running label-set counts of a line stream."""
    events = decode_events(lines, on_invalid="drop")
    counts = events.groupBy("dataset", label_items(events).alias("items")).agg(
        F.count(F.lit(1)).cast("bigint").alias("weight")
    )

    def score(batch: DataFrame, _batch_id: int) -> None:
        # Scoring reads the counts several times; the stream's state is only read once.
        score_on_datasets(rules, materialize(batch)).write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rules_stream_rescore(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the rules of ``rule_files`` on ``quake_lines`` read as a stream; return the scores."""
    root = job_output(spark, data_dir, "streams/rule_rescore")
    rules = materialize(distinct_rules(read_table(spark, data_dir, "rule_files")))
    lines = stream_table(spark, data_dir, "quake_lines", QUAKE_LINES_SCHEMA, max_files_per_trigger)
    rescore_stream(lines, rules, f"{root}/scores", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/scores")
