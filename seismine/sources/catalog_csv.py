"""Downloaded catalog files: a folder of monthly CSV files whose columns differ in order and number."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.sources.catalog import FEED_COLUMNS, FEED_SCHEMA

# Quotes inside a text are doubled; a quoted text may hold line breaks.
CSV_DIALECT = {"header": True, "escape": '"', "multiLine": True}


def _headers(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``folder`` by their header, which is the first line of a file's first block."""
    lines = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv").text(folder)
    lines = lines.where(F.col("_metadata.file_block_start") == 0).select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    by_header = first.groupBy("header").agg(F.sort_array(F.collect_list(path)).alias("files")).collect()
    return {tuple(c.strip('"') for c in r["header"].split(",")): r["files"] for r in by_header}


def scan_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the monthly files in ``folder``, in the columns of the feed.

    A month is a file, or a folder of part files, whose name becomes ``source_file``. Columns are matched
    by header name; one that a file lacks is NULL in its rows, and one that the feed doesn't know is left
    out. Files with the same header are read together, so the plan has one scan for each distinct header.
    """
    types = dict(c.strip().split(" ") for c in FEED_SCHEMA.split(","))
    depth = len([p for p in spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().split("/") if p])
    path = F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    month = F.url_decode(F.replace(F.split(path, "/")[depth + 1], F.lit("+"), F.lit("%2B")))
    scans = []
    for header, files in sorted(_headers(spark, folder).items()):
        # Timestamps are cast from text, which takes any number of fraction digits.
        schema = ", ".join(f"`{c}` {'string' if c == 'updated' else types.get(c, 'string')}" for c in header)
        rows = spark.read.schema(schema).options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST").csv(files)
        columns = [
            month.alias(c) if c == "source_file" else (F.col(c) if c in header else F.lit(None)).cast(types[c]).alias(c)
            for c in FEED_COLUMNS
        ]
        scans.append(rows.select(*columns))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], FEED_SCHEMA)
