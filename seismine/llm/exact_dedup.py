"""Exact duplicates by progressive refinement: length, then a hash of the start, then of everything.

Each pass looks closer, and only at documents that the pass before could not tell apart. What a
pass leaves over is passed on as a blocked Bloom filter, so texts are read where they lie and are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.llm.block_filter import build_filter, flag_possible
from seismine.session import materialize
from seismine.sources.tables import read_table

PREFIX_CHARS = 256


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    return materialize(build_filter(rows.groupBy(key).count().where("count > 1"), key))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and the columns in ``carry``.

    Texts are equal when :func:`normalized` makes them identical. Of equal texts the row with the
    smallest id stays; a null id comes last. Null and empty texts are equal to each other. Rows
    that repeat an id with its text all carry the same ``keep_id`` and count one each in
    ``group_size``. Other columns are not read.
    """
    text = normalized(F.col(text_col))
    rows = docs.select(F.col(id_col), text.alias("_text"), *[F.col(c) for c in carry])
    rows = rows.withColumn("_length", F.xxhash64(F.length("_text")))
    same_length = flag_possible(rows, "_length", _repeated(rows, "_length"), "_same_length")
    start = F.when(F.col("_same_length"), F.xxhash64("_length", F.substring("_text", 1, PREFIX_CHARS)))
    same_length = same_length.withColumn("_start", start)
    same_start = flag_possible(same_length, "_start", _repeated(same_length.where("_same_length"), "_start"), "_same_start")
    # A document that no other resembles gets a key of its own, which spreads such rows evenly.
    content = F.when(F.col("_same_start"), F.sha2("_text", 256)).otherwise(F.concat_ws(":", F.lit("single"), F.xxhash64(id_col)))
    hashed = materialize(same_start.select(id_col, *carry, "_same_start", content.alias("_content")))
    groups = materialize(
        hashed.where("_same_start").groupBy("_content")
        .agg(F.min(id_col).alias("_keep"), F.count(F.lit(1)).alias("_size")).where("_size > 1")
    )
    keep = F.when(F.col("_size").isNotNull(), F.col("_keep")).otherwise(F.col(id_col))
    return hashed.join(groups, "_content", "left").select(
        id_col, keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"), *carry,
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of exact copies, with a digest of the normalized text."""
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", F.sha2(normalized(F.col("text")), 256))
    return exact_duplicates(docs, carry=("text_sha256",))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document of each group of exact copies; repeated rows stay once.

    A row goes by its id and text, so another text under the same id stays.
    """
    digest = F.xxhash64(normalized(F.col("text")))
    gone = exact_duplicates(docs.withColumn("_digest", digest), carry=("_digest",)).where(~F.col("kept"))
    gone = gone.select(F.col("doc_id").alias("_gone_id"), F.col("_digest").alias("_gone_digest")).distinct()
    rows = docs.withColumn("_digest", digest)
    same = rows["doc_id"].eqNullSafe(gone["_gone_id"]) & (rows["_digest"] == gone["_gone_digest"])
    return rows.join(gone, same, "left_anti").dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)
