"""The raw catalog feed: monthly files of event rows as downloaded, with repeats and revisions.

An event (``event_id``) may come in several versions (later ``updated``); a version can appear
in more than one monthly file (events at a month's first instant are in two files, and files
may be re-downloaded). Rows equal in ``event_id`` and ``updated`` are copies of one version.

The latest-version event table is one folder to which each merge adds a snapshot of the events that
it changed; nothing written before is written again. Reading the table reduces all snapshots to the
latest version of each event. A snapshot is committed when its writer's ``_SUCCESS`` marker exists,
so a merge that dies half-way leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.session import materialize

FEED_SCHEMA = (
    "event_id string, time string, latitude double, longitude double, depth double, mag double, "
    "mag_type string, nst int, gap double, rms double, net string, updated timestamp_ntz, place string, "
    "event_type string, status string, depth_error double, mag_error double, source_file string"
)
FEED_COLUMNS = [f.strip().split(" ")[0] for f in FEED_SCHEMA.split(",")]


def event_time(time_text: Column) -> Column:
    """The origin time text (ISO 8601, ``Z``) as a UTC instant; NULL when it does not parse."""
    return time_text.try_cast("timestamp")


def _instant(value: str | datetime) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("timestamp")


def select_events(
    feed: DataFrame,
    start: str | datetime,
    end: str | datetime,
    event_type: str = "earthquake",
    min_magnitude: float = 2.5,
) -> DataFrame:
    """Rows with origin time in ``[start, end)``, this exact event type and ``mag >= min``.

    NULL and NaN magnitudes never pass. The predicates are plain column comparisons, so the
    type and magnitude tests reach the Parquet scan as pushed filters.
    """
    t = event_time(F.col("time"))
    return feed.where(
        (F.col("event_type") == F.lit(event_type))
        & (F.col("mag") >= F.lit(float(min_magnitude)))
        & ~F.isnan("mag")
        & (t >= _instant(start))
        & (t < _instant(end))
    )


def curate(feed: DataFrame) -> DataFrame:
    """The five columns of the mining input: coordinates, depth, magnitude and year."""
    return feed.select(
        "latitude", "longitude", "depth", "mag", F.substring("time", 1, 4).try_cast("int").alias("year")
    )


def file_counts(feed: DataFrame) -> DataFrame:
    """Rows per monthly file plus a total row (``source_file`` NULL), as one rollup."""
    return feed.rollup("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def check_reconciled(counts: DataFrame, rows: int) -> None:
    """Raise unless the per-file counts add up to ``rows``, the table's rows as counted on their own."""
    files = counts.where(F.col("source_file").isNotNull()).agg(F.sum("rows")).first()[0] or 0
    if files != rows:
        raise ValueError(f"per-file row counts add up to {files}, but the table has {rows} rows")


def check_written(written: int, rows: int) -> None:
    """Raise unless as many rows were written as the table has."""
    if written != rows:
        raise ValueError(f"{written} rows were written, but the table has {rows} rows")


def dataset_name(feed: DataFrame) -> str:
    """``dataset_from_YYYY_MM_to_YYYY_MM`` from the first and last monthly file present."""
    row = feed.agg(F.min("source_file").alias("lo"), F.max("source_file").alias("hi")).first()
    month = lambda f: f.removesuffix(".csv").replace("-", "_")
    return f"dataset_from_{month(row['lo'])}_to_{month(row['hi'])}"


def distinct_versions(feed: DataFrame) -> DataFrame:
    """One row per ``(event_id, updated)``, ``copies`` counting the rows merged into it.

    Among copies the one with the smallest ``source_file`` supplies every column, so the result
    does not depend on row order. Partial aggregation before the shuffle collapses copies on
    the map side.
    """
    others = [c for c in feed.columns if c not in ("event_id", "updated", "source_file")]
    first = F.min(F.struct("source_file", *others)).alias("v")
    grouped = feed.groupBy("event_id", "updated").agg(first, F.count(F.lit(1)).cast("bigint").alias("copies"))
    return grouped.select("event_id", "updated", *[F.col(f"v.{c}").alias(c) for c in ["source_file", *others]], "copies")


def _age() -> Column:
    """Orders the versions of an event: the latest first, then by the name of their file."""
    age = F.lit("2000-01-01").cast("timestamp_ntz") - F.col("updated")
    return F.struct(F.col("updated").isNull().alias("undated"), age.alias("age"), "source_file")


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``, with the columns of ``feed``: the version with the greatest
    ``updated``; among its copies, the one with the smallest ``source_file``.

    One aggregation, partial on the map side, so an event with very many versions costs one row per
    map task, not one task. Select the columns that are needed first: all of them are shuffled.
    """
    others = [c for c in feed.columns if c != "event_id"]
    newest = F.min_by(F.struct(*others), _age()).alias("v")
    return feed.groupBy("event_id").agg(newest).select("event_id", *[F.col(f"v.{c}").alias(c) for c in others]).select(*feed.columns)


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows found in a later monthly file than their event's month, per file and event month."""
    event_month = F.substring("time", 1, 7)
    file_month = F.regexp_replace("source_file", r"\.csv$", "")
    late = feed.where(file_month > event_month).select("source_file", event_month.alias("event_month"), "event_id")
    return late.groupBy("source_file", "event_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.countDistinct("event_id").cast("bigint").alias("events"),
    )


def missing_months(feed_files: DataFrame, feed: DataFrame) -> DataFrame:
    """Requested months whose download failed or left no rows in the feed.

    The feed's distinct file names (one per month) are joined to the manifest.
    """
    present = feed.select(F.col("source_file").alias("file_name")).distinct().withColumn("present", F.lit(True))
    joined = feed_files.join(present, "file_name", "left")
    failed = F.col("status") != F.lit("ok")
    return joined.where(failed | F.col("present").isNull()).select(
        "file_name",
        "start_time",
        "end_time",
        F.when(failed, F.lit("failed")).otherwise(F.lit("")).alias("reason"),
    )


def feed_gaps(feed: DataFrame) -> DataFrame:
    """Months in which a network's share of all rows is less than half of its share in the month before.

    ``feed`` has ``net`` and ``source_file`` (``yyyy-MM.csv``). Months without a file are skipped. Shares
    are compared as exact ratios.
    """
    counts = feed.groupBy("net", F.regexp_replace("source_file", r"\.csv$", "").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    counts = materialize(counts)
    # One short list, a month per entry, gives each month the one that follows it.
    months = counts.groupBy("month").agg(F.sum("rows").alias("total"))
    months = months.agg(F.sort_array(F.collect_list(F.struct("month", "total"))).alias("m")).where(F.size("m") > 1)
    steps = months.select(F.explode(F.arrays_zip(
        F.slice("m", 1, F.size("m") - 1).alias("before"), F.slice("m", 2, F.size("m") - 1).alias("now")
    )).alias("s")).select(
        F.col("s.before.month").alias("previous_month"), F.col("s.before.total").alias("previous_total"),
        F.col("s.now.month").alias("month"), F.col("s.now.total").alias("total"),
    )
    before = counts.withColumnsRenamed({"month": "previous_month", "rows": "previous_rows"})
    both = before.join(steps, "previous_month").join(counts, ["net", "month"], "left").fillna(0, ["rows"])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("rows", "total", "previous_rows", "previous_total")}
    return both.where(exact["rows"] * exact["previous_total"] * 2 < exact["previous_rows"] * exact["total"]).select(
        "net", "month", "rows", (F.col("rows") / F.col("total")).alias("share"),
        "previous_month", "previous_rows", (F.col("previous_rows") / F.col("previous_total")).alias("previous_share"),
    )


def monthly_versions(feed: DataFrame, start, end, event_type="earthquake", min_magnitude=2.5) -> DataFrame:
    """Selected event versions with exact copies removed and ``month`` (yyyy-MM) added."""
    kept = select_events(feed, start, end, event_type, min_magnitude)
    cols = ["event_id", "time", "latitude", "longitude", "depth", "mag", "updated"]
    return kept.select(*cols).distinct().withColumn("month", F.substring("time", 1, 7))


# Timestamps in written CSV files keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MONTHLY_SCHEMA = (
    "event_id string, time string, latitude double, longitude double, depth double, mag double, "
    "updated timestamp_ntz"
)


def write_by_month(rows: DataFrame, path: str) -> list[str]:
    """Write rows as header CSV, one folder per month named ``yyyy-MM``; return the months written.

    A rerun replaces the folders of its own months and leaves others alone. Spark would name the folders
    ``month=yyyy-MM``, so the rows are first dealt to months in a staging folder, in one shuffle that spreads
    a large month over several tasks. Each month is then written from its part of that folder.
    """
    spark = rows.sparkSession
    staged = f"{path}-staged-{uuid.uuid4().hex}"
    rows.repartitionByRange("month", "event_id").write.partitionBy("month").parquet(staged)
    fs, root = _fs(spark, staged)
    folders = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]

    def write_month(folder: str) -> str:
        month = folder.removeprefix("month=")
        one = spark.read.parquet(f"{staged}/{folder}")
        one.write.mode("overwrite").option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(f"{path}/{month}")
        return month

    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            return sorted(pool.map(inheritable_thread_target(write_month), folders))
    finally:
        fs.delete(root, True)


def read_by_month(spark: SparkSession, path: str, months: Sequence[str]) -> DataFrame:
    """Read these months of a monthly layout with its declared schema; ``month`` comes from the folder."""
    if not months:
        return spark.createDataFrame([], f"{MONTHLY_SCHEMA}, month string")
    rows = (
        spark.read.schema(MONTHLY_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv([f"{path}/{month}" for month in months])
    )
    return rows.withColumn("month", F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1))


# ---------------------------------------------------------------------------------------------
# Latest-version event table.


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_snapshots(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the table's committed snapshots (folders ``snapshot=<n>`` with ``_SUCCESS``)."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _written_versions(spark: SparkSession, table_path: str) -> DataFrame | None:
    """All rows of the table's committed snapshots, or None if there are none."""
    paths = [f"{table_path}/snapshot={n}" for n in committed_snapshots(spark, table_path)]
    return spark.read.schema(FEED_SCHEMA).parquet(*paths) if paths else None


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest version of every event merged so far, or None if nothing was."""
    written = _written_versions(spark, table_path)
    return None if written is None else latest_versions(written)


def upsert_latest(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """Merge feed rows into the latest-version event table keyed by ``event_id``; return the table.

    Only events that are new, or newer than what the table holds, are written, as its next snapshot.
    So an older version never replaces a newer one, and merging the same rows again changes nothing.
    Of what was written before, a merge reads only the columns that order an event's versions.
    """
    changed = latest_versions(rows.select(*FEED_COLUMNS))
    written = _written_versions(spark, table_path)
    if written is not None:
        held = written.groupBy(F.col("event_id").alias("held_id")).agg(F.min(_age()).alias("held"))
        changed = changed.join(held, F.col("event_id").eqNullSafe(F.col("held_id")), "left")
        changed = changed.where(F.col("held").isNull() | (_age() < F.col("held"))).select(*FEED_COLUMNS)
    snaps = committed_snapshots(spark, table_path)
    changed.write.mode("overwrite").parquet(f"{table_path}/snapshot={(snaps[-1] + 1) if snaps else 0}")
    return read_event_table(spark, table_path)
