"""Curated event rows: decoding text lines, validating them, and the event CSV format.

The mining job reads events as text (``latitude, longitude, depth, mag, year``). A row is valid
when its four coordinates parse as finite numbers and its year as an integer; invalid rows are
quarantined with the first failing column, dropped, or make the job fail, depending on the mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.functions.parsing import finite_double, plain_int

NUMERIC_COLUMNS = ("latitude", "longitude", "depth", "mag")
EVENT_COLUMNS = (*NUMERIC_COLUMNS, "year")
# Column layout of an event CSV file, in header order.
EVENT_CSV_SCHEMA = "latitude double, longitude double, depth double, mag double, year int"
DECODED_SCHEMA = "line_id bigint, dataset string, " + EVENT_CSV_SCHEMA


def _parsed(lines: DataFrame) -> DataFrame:
    parsed = [finite_double(F.col(c)).alias(c) for c in NUMERIC_COLUMNS]
    return lines.select("line_id", "dataset", *parsed, plain_int(F.col("year")).alias("year"))


def _first_invalid(df: DataFrame) -> Column:
    """Name of the first column (in layout order) that failed to parse, or NULL."""
    expr = None
    for c in EVENT_COLUMNS:
        expr = F.when(F.col(c).isNull(), F.lit(c)) if expr is None else expr.when(F.col(c).isNull(), F.lit(c))
    return expr


def decode_events(lines: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Typed, valid event rows ``(line_id, dataset, latitude, longitude, depth, mag, year)``.

    ``on_invalid='drop'`` leaves invalid rows out (see ``quarantine`` for where they go);
    ``'error'`` fails the job on the first invalid row it meets.
    """
    parsed = _parsed(lines)
    bad = _first_invalid(parsed)
    if on_invalid == "drop":
        return parsed.where(bad.isNull())
    if on_invalid == "error":
        # A filter, not a projected column: column pruning (as in count()) cannot drop the check.
        message = F.concat(F.lit("invalid event line "), F.col("line_id").cast("string"), F.lit(": "), bad)
        return parsed.where(F.when(bad.isNotNull(), F.raise_error(message)).isNull())
    raise ValueError("on_invalid must be 'drop' or 'error'")


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid rows: ``line_id``, ``dataset`` and the first column that failed to parse."""
    parsed = _parsed(lines)
    return parsed.select("line_id", "dataset", _first_invalid(parsed).alias("column_name")).where(
        F.col("column_name").isNotNull()
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Invalid-value counts per dataset and column, zero counts included.

    One aggregation per dataset (partial aggregation before the shuffle keeps it skew-proof),
    then an unpivot to one row per column.
    """
    parsed = _parsed(lines)
    flags = [F.col(c).isNull() for c in EVENT_COLUMNS]
    any_bad = flags[0]
    for flag in flags[1:]:
        any_bad = any_bad | flag
    counts = parsed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(any_bad, 1)).alias("invalid_rows"),
        *[F.count(F.when(flag, 1)).alias(c) for c, flag in zip(EVENT_COLUMNS, flags)],
    )
    long = counts.unpivot(["dataset", "rows", "invalid_rows"], list(EVENT_COLUMNS), "column_name", "invalid")
    return long.select(
        "dataset",
        "column_name",
        F.col("invalid").cast("bigint").alias("invalid"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
    )


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write events as header CSV, one folder per dataset, replacing earlier output.

    Rows are range-partitioned by dataset and then position, so each folder gets few files and
    a large dataset is still written by several tasks.
    """
    (
        events.select("dataset", *EVENT_COLUMNS)
        .repartitionByRange("dataset", "latitude", "longitude")
        .write.mode("overwrite")
        .partitionBy("dataset")
        .option("header", True)
        .csv(path)
    )


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read event CSV files with the declared schema; a header that does not match fails the read.

    ``dataset`` is the folder name, as text. Values are parsed strictly (FAILFAST).
    """
    df = (
        spark.read.schema(f"{EVENT_CSV_SCHEMA}, dataset string")
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select("dataset", *EVENT_COLUMNS)
