"""Stateful jobs: the latest-version table and the three streams, fed in batches and restarted."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from seismine.plans import  runlog
from seismine.session import output_root
from seismine.sources.tables import read_table
from seismine.streaming.runlog_stream import RUN_TIMES_SCHEMA, consolidate_stream

from .conftest import assert_same_rows, duck, sf_dir


def _split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files of random disjoint row sets."""
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def _feed_folder(spark, files, into):
    os.makedirs(into, exist_ok=True)
    for i, f in enumerate(files):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(into, f"batch{i:03d}-{name}"))


def test_runlog_stream_drops_rows_delivered_twice(spark, data_root):
    d = sf_dir(data_root, "odd")
    work = tempfile.mkdtemp(prefix="runlog-")
    runs = read_table(spark, d, "run_times")
    parts = _split_into_files(runs, f"{work}/parts", 3, seed=1)
    source = f"{work}/source"
    _feed_folder(spark, parts[:2], source)
    stream = spark.readStream.schema(RUN_TIMES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    consolidate_stream(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    # After the restart the last file arrives, together with a second copy of an earlier one.
    _feed_folder(spark, [parts[2], parts[0]], source + "_more")
    for name in os.listdir(source + "_more"):
        os.link(os.path.join(source + "_more", name), os.path.join(source, "again-" + name))
    stream = spark.readStream.schema(RUN_TIMES_SCHEMA).parquet(source)
    consolidate_stream(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{work}/table").select("run_id", "algorithm", "master", "dataset", "elapsed_ms")
    assert_same_rows(got, duck(d), runlog.CONSOLIDATED_RUNS_SQL)
