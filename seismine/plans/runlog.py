"""Run-log reports: consolidating timing rows of many runs and the scaling tables.

Each function takes ``(spark, data_dir)`` and reads ``run_times`` (one row per algorithm per
mining run, from ``.../sim_<master>_<N>/times/<file>.csv``) with the ``cluster_configs`` and
``run_datasets`` lookups. Means are over non-NULL ``elapsed_ms``; copied result files count
again, as they do in the merged result table. Reports are ordered as the text says; the order is
part of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from seismine.session import job_output, materialize
from seismine.sources.runlog import DISPLAY_NAMES, consolidate, with_cores
from seismine.sources.tables import read_table

ALGORITHMS = list(DISPLAY_NAMES)
# Weak scaling keeps rows per core constant: (total cores, nominal dataset rows).
WEAK_SCALING_DIAGONAL = [(2, 100_000), (4, 200_000), (8, 400_000), (16, 800_000)]


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate(read_table(spark, data_dir, "run_times"))


def runlog_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All run-log rows with configuration, dataset number and display name; written as the
    merged result table ``<outputs>/result_db`` (Parquet, replaced on each run)."""
    runs = _runs(spark, data_dir)
    path = job_output(spark, data_dir, "result_db")
    runs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def runlog_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log rows with total cores and seconds; the input table is left as it is."""
    runs = with_cores(_runs(spark, data_dir), read_table(spark, data_dir, "cluster_configs"))
    return runs.select(
        "run_id", "algorithm", "master", "cores", "dataset", (F.col("elapsed_ms") / F.lit(1000.0)).alias("elapsed_s")
    )


def by_size(runs: DataFrame) -> DataFrame:
    """Mean time of each algorithm per configuration and dataset, one column per algorithm."""
    raw = runs.withColumn("alg", F.lower("algorithm"))
    pivoted = raw.groupBy("master", "dataset").pivot("alg", ALGORITHMS).agg(F.avg("elapsed_ms"))
    return pivoted.select("master", "dataset", *[F.col(a).alias(f"{a}_ms") for a in ALGORITHMS])


def runlog_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime by dataset size for every configuration and algorithm, with nominal rows."""
    sizes = read_table(spark, data_dir, "run_datasets").select(F.col("dataset_no").alias("dataset"), "nominal_rows")
    report = by_size(_runs(spark, data_dir)).join(F.broadcast(sizes), "dataset", "left")
    return report.select(
        "master", "dataset", "nominal_rows", *[f"{a}_ms" for a in ALGORITHMS]
    ).orderBy("master", "dataset")


def runlog_strong_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time per dataset, algorithm and configuration, in order of total cores."""
    runs = with_cores(_runs(spark, data_dir), read_table(spark, data_dir, "cluster_configs"))
    report = runs.groupBy("dataset", "algorithm", "master").agg(
        F.first("cores").alias("cores"), F.avg("elapsed_ms").alias("avg_ms")
    )
    return report.select("dataset", "algorithm", "master", "cores", "avg_ms").orderBy("dataset", "algorithm", "cores", "master")


def runlog_weak_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time along the diagonal where rows per core stay constant."""
    runs = with_cores(_runs(spark, data_dir), read_table(spark, data_dir, "cluster_configs"))
    sizes = read_table(spark, data_dir, "run_datasets").select(F.col("dataset_no").alias("dataset"), "nominal_rows")
    diagonal = spark.createDataFrame(WEAK_SCALING_DIAGONAL, "cores int, nominal_rows bigint")
    on_diagonal = runs.join(F.broadcast(sizes), "dataset").join(F.broadcast(diagonal), ["cores", "nominal_rows"], "left_semi")
    report = on_diagonal.groupBy("algorithm", "cores").agg(
        F.first("dataset").alias("dataset"), F.avg("elapsed_ms").alias("avg_ms")
    )
    return report.select("algorithm", "cores", "dataset", "avg_ms").orderBy("algorithm", "cores")


def runlog_slowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with a time, slowest first, ranked 1, 2, ...

    The rank is a global order, computed after a range partitioning by the sort keys rather
    than in one window partition, so no single task holds every row.
    """
    runs = _runs(spark, data_dir).where(F.col("elapsed_ms").isNotNull())
    ordered = runs.orderBy(F.desc("elapsed_ms"), F.asc("algorithm"), F.asc("run_id"))
    return _ranked(ordered).select("rank", "run_id", "algorithm", "master", "dataset", "elapsed_ms")


def _ranked(ordered: DataFrame) -> DataFrame:
    """``rank``: the 1-based position of each row of a sorted frame.

    The rows are sorted and numbered once, and stored with their partition. One row per partition
    then tells how many rows come before it.
    """
    placed = materialize(ordered.withColumn("part", F.spark_partition_id()).withColumn("pos", F.monotonically_increasing_id()))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.col("pos") - F.col("first") + 1
    return placed.join(offsets, "part").withColumn("rank", rank.cast("bigint")).orderBy("rank")


# ---------------------------------------------------------------------------------------------
# The same results in SQL over the input tables.

CONSOLIDATED_RUNS_SQL = """SELECT run_id,
  CASE algorithm WHEN 'aprioriseq' THEN 'AprioriSeq' WHEN 'aprioritailrec' THEN 'AprioriTailRec'
       WHEN 'apriorimapreduce' THEN 'AprioriMapReduce' WHEN 'fpgrowth' THEN 'FPGrowth' ELSE algorithm END AS algorithm,
  array_to_string(string_split(regexp_extract(file_path, '([^/]+)/times/', 1), '_')[2:4], '_') AS master,
  TRY_CAST(regexp_extract(dataset, 'dataset_([0-9]+)', 1) AS INTEGER) AS dataset,
  CAST(elapsed_ms AS BIGINT) AS elapsed_ms
FROM run_times"""

NORMALIZED_RUNS_SQL = f"""SELECT r.run_id, r.algorithm, r.master, CAST(c.workers * c.cores_each AS INTEGER) AS cores, r.dataset,
       r.elapsed_ms / 1000.0 AS elapsed_s
FROM ({CONSOLIDATED_RUNS_SQL}) r LEFT JOIN cluster_configs c ON c.master = r.master"""

RUNTIME_BY_SIZE_SQL = f"""SELECT r.master, r.dataset, d.nominal_rows,
  avg(elapsed_ms) FILTER (WHERE algorithm = 'AprioriSeq') AS aprioriseq_ms,
  avg(elapsed_ms) FILTER (WHERE algorithm = 'AprioriTailRec') AS aprioritailrec_ms,
  avg(elapsed_ms) FILTER (WHERE algorithm = 'AprioriMapReduce') AS apriorimapreduce_ms,
  avg(elapsed_ms) FILTER (WHERE algorithm = 'FPGrowth') AS fpgrowth_ms
FROM ({CONSOLIDATED_RUNS_SQL}) r LEFT JOIN run_datasets d ON d.dataset_no = r.dataset
GROUP BY r.master, r.dataset, d.nominal_rows ORDER BY r.master, r.dataset"""

STRONG_SCALING_SQL = f"""SELECT dataset, algorithm, master, cores, avg(elapsed_ms) AS avg_ms
FROM ({NORMALIZED_RUNS_SQL.replace('r.elapsed_ms / 1000.0 AS elapsed_s', 'r.elapsed_ms')})
GROUP BY ALL ORDER BY dataset, algorithm, cores, master"""

WEAK_SCALING_SQL = f"""SELECT algorithm, cores, min(r.dataset) AS dataset, avg(elapsed_ms) AS avg_ms
FROM ({NORMALIZED_RUNS_SQL.replace('r.elapsed_ms / 1000.0 AS elapsed_s', 'r.elapsed_ms')}) r
JOIN run_datasets d ON d.dataset_no = r.dataset
WHERE (cores, d.nominal_rows) IN ((2, 100000), (4, 200000), (8, 400000), (16, 800000))
GROUP BY algorithm, cores ORDER BY algorithm, cores"""

SLOWEST_RUNS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY elapsed_ms DESC, algorithm, run_id) AS BIGINT) AS rank,
       run_id, algorithm, master, dataset, elapsed_ms
FROM ({CONSOLIDATED_RUNS_SQL}) WHERE elapsed_ms IS NOT NULL ORDER BY rank"""
