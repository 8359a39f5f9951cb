"""Run logs: appending timing rows, and consolidating the time files of many runs.

The rule job appends ``(algorithm, master, dataset, elapsed_ms)`` rows to a ``times`` folder
of its run. Runs are stored as ``.../sim_<master>_<N>/times/<file>.csv``; the configuration is
only certain in that folder name, since the job writes the master URL (such as ``yarn``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of a run-log file, in header order.
ELAPSED_HEADER = "time elapsed (ms)"
RUN_LOG_CSV_SCHEMA = f"algorithm string, master string, dataset string, `{ELAPSED_HEADER}` bigint"
# Display names of the rule-mining algorithms in reports.
DISPLAY_NAMES = {
    "aprioriseq": "AprioriSeq",
    "aprioritailrec": "AprioriTailRec",
    "apriorimapreduce": "AprioriMapReduce",
    "fpgrowth": "FPGrowth",
}


def append_run_log(spark: SparkSession, rows: Iterable[tuple], path: str) -> None:
    """Append timing rows to the run log at ``path`` (CSV with the header of ``RUN_LOG_CSV_SCHEMA``)."""
    df = spark.createDataFrame(list(rows), RUN_LOG_CSV_SCHEMA)
    df.coalesce(1).write.mode("append").option("header", True).csv(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a run log folder, or all files that match a pattern: ``(algorithm, master, dataset, elapsed_ms)``."""
    log = spark.read.schema(RUN_LOG_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)
    return log.withColumnRenamed(ELAPSED_HEADER, "elapsed_ms")


def scan_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every ``<root>/<run>/times/*.csv``, with the run's folder and the file they came from.

    Texts are returned as written. Other files in the folders are passed over.
    """
    log = read_run_log(spark, f"{root.rstrip('/')}/*/times/*.csv")
    path = F.col("_metadata.file_path")
    folder = F.url_decode(F.replace(F.regexp_extract(path, r"([^/]+)/times/[^/]+$", 1), F.lit("+"), F.lit("%2B")))
    return log.select(folder.alias("run_folder"), *log.columns, path.alias("source_path"))


def times_folder_master(file_path: Column) -> Column:
    """Configuration name from ``.../sim_<master>_<N>/times/...``: tokens 2-4 of the folder."""
    folder = F.regexp_extract(file_path, r"([^/]+)/times/", 1)
    return F.array_join(F.slice(F.split(folder, "_"), 2, 3), "_")


def dataset_number(dataset: Column) -> Column:
    """N of ``dataset_N.csv`` as an integer."""
    return F.regexp_extract(dataset, r"dataset_([0-9]+)", 1).try_cast("int")


def display_name(algorithm: Column) -> Column:
    """Display name of an algorithm (unknown names pass through)."""
    pairs = [F.lit(x) for k, v in DISPLAY_NAMES.items() for x in (k, v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), algorithm), algorithm)


def consolidate(run_times: DataFrame) -> DataFrame:
    """One normalized row per run-log row: ``(run_id, algorithm, master, dataset, elapsed_ms)``."""
    return run_times.select(
        "run_id",
        display_name(F.col("algorithm")).alias("algorithm"),
        times_folder_master(F.col("file_path")).alias("master"),
        dataset_number(F.col("dataset")).alias("dataset"),
        F.col("elapsed_ms").cast("bigint").alias("elapsed_ms"),
    )


def with_cores(runs: DataFrame, cluster_configs: DataFrame) -> DataFrame:
    """Add ``cores = workers * cores_each`` of each run's configuration.

    The configuration table has one row per cluster configuration, a handful at most, so it is
    broadcast.
    """
    cores = cluster_configs.select("master", (F.col("workers") * F.col("cores_each")).cast("int").alias("cores"))
    return runs.join(F.broadcast(cores), "master", "left")
