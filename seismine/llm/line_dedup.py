"""Removal of lines that an earlier place in the corpus has too, as part of a repeated run.

Long runs are found by winnowing. Of every ``window`` lines in a row, the one with the smallest hash
is marked, so two places that share such a run have marked the same line of it. Marks are joined by
their hashes to the first place of each run around them, and each match is extended line by line both
ways. The marks of a longer repeat overlap, so it is removed from end to end. Shorter runs need not
hold a mark and are joined by the hash of all their lines. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.session import materialize
from seismine.sources.tables import read_table

WINDOW = 3
#: Words that make a shorter run count.
MIN_WORDS = 5
#: Scripts written without spaces; each of their characters counts as a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


PLACE = ["_id", "_copy", "at"]


def _later_places(places: DataFrame, carried: list[str]) -> DataFrame:
    """The rows of ``places`` whose ``content`` has an earlier place, which is column ``first`` with its ``carried`` columns."""
    firsts = places.groupBy("content").agg(F.min(F.struct(*PLACE, *carried)).alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.struct(*[F.col("first").getField(name).alias(name) for name in PLACE])
    return places.join(materialize(firsts.where("n > 1")), "content").where(F.struct(*PLACE) > earlier)


def _long_repeats(hashes: DataFrame, window: int) -> DataFrame:
    """Runs of at least ``window`` lines that an earlier place has too: ``_id``, ``_copy``, ``start`` and ``length``."""
    # The last of the smallest hashes of each window; equal windows so mark the same line.
    ranked = F.transform("h", lambda line, i: F.struct(line.alias("line"), (-i).alias("back")))
    starts = F.slice("ranked", 1, F.greatest(F.size("h") - window + 1, F.lit(0)))
    marked = F.array_distinct(F.transform(starts, lambda _, i: -F.array_min(F.slice("ranked", i + 1, window))["back"]))
    around = lambda at: F.array(*[F.get("h", at + k) for k in range(1 - window, window)])
    marks = F.transform("marked", lambda at: F.struct(at.alias("at"), F.get("h", at).alias("mark"), around(at).alias("around")))
    marks = hashes.withColumn("ranked", ranked).withColumn("marked", marked).select("_id", "_copy", F.inline(marks))
    marks = materialize(marks)
    shared = marks.groupBy("mark").count().where("count > 1")
    marks = marks.join(shared, "mark", "left_semi")

    def window_at(k: int) -> Column:
        lines = F.slice("around", k + 1, window)
        inside = F.get(lines, F.lit(0)).isNotNull() & F.get(lines, F.lit(window - 1)).isNotNull()
        return F.when(inside & (F.array_min(lines) == F.col("mark")), F.xxhash64(F.lit(k), lines))

    contents = F.explode(F.array_compact(F.array(*[window_at(k) for k in range(window)])))
    matches = _later_places(marks.select(*PLACE, "around", contents.alias("content")), ["around"])

    # Both reaches count the marked line itself.
    equal = F.zip_with("around", F.col("first.around"), lambda a, b: F.coalesce(a == b, F.lit(False)))
    reach = lambda lines: F.array_position(F.concat(lines, F.array(F.lit(False))), False).cast("int") - 1
    back, ahead = reach(F.reverse(F.slice(equal, 1, window))), reach(F.slice(equal, window, window))
    return matches.select("_id", "_copy", (F.col("at") - back + 1).alias("start"), (back + ahead - 1).alias("length"))


def _short_repeats(hashes: DataFrame, window: int, min_words: int) -> DataFrame:
    """Shorter runs that count as repeats and that an earlier place has too, with the columns of :func:`_long_repeats`."""
    words = lambda start, n: reduce(add, [F.get("w", start + k) for k in range(n)])

    def runs(length: int) -> Column:
        def run(_: Column, start: Column) -> Column:
            fits = start + length <= F.size("h")
            if length > 1:
                # Where both runs that are a line shorter have enough words, they cover this one.
                fits &= F.least(words(start, length - 1), words(start + 1, length - 1)) < min_words
            counts = (words(start, length) >= min_words) | (F.size("h") == length)
            content = F.xxhash64(F.slice("h", start + 1, length))
            return F.when(fits, F.struct(start.alias("at"), F.lit(length).alias("length"), content.alias("content"), counts.alias("counts")))

        return F.transform("h", run)

    places = hashes.select("_id", "_copy", F.explode(F.concat(*[runs(n) for n in range(1, window)])).alias("r"))
    places = materialize(places.where("r is not null").select("_id", "_copy", "r.*"))
    return _later_places(places, []).where("counts").select("_id", "_copy", F.col("at").alias("start"), "length")


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, ``n_lines``, ``n_removed`` and ``text`` without later repeats.

    A line is removed when a run of lines that covers it also occurs earlier: in a document with a
    smaller id, or further up in the same document. The run must have ``window`` lines or
    ``min_words`` words, or be the whole document. Runs are judged on the input. Lines are split at
    ``\\n`` and compared as exact text by 64-bit hashes. A null text has no lines and stays null; an
    empty text is one empty line. Null ids come first. Rows that repeat an id with its text count as
    one document and all stay. Other columns are not read.
    """
    keyed = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_copy"))
    n_words = lambda line: F.size(F.split(line, WORD, min_words + 1)) - 1
    hashes = keyed.select("_id", "_copy", F.split("_text", "\n").alias("lines")).select(
        "_id", "_copy", F.transform("lines", lambda line: F.xxhash64(line)).alias("h"), F.transform("lines", n_words).alias("w")
    )
    repeats = _long_repeats(hashes, window)
    if window > 1:
        repeats = repeats.unionByName(_short_repeats(hashes, window, min_words))
    lines = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
    gone = repeats.select(F.col("_id").alias("r_id"), F.col("_copy").alias("r_copy"), lines.alias("line"))
    gone = gone.groupBy("r_id", "r_copy").agg(F.sort_array(F.collect_set("line")).alias("gone"))

    # What stays lies between one removed line and the next.
    size = F.size("lines")
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), F.col("gone")).alias("after"), F.concat(F.col("gone"), F.array(size)).alias("until"))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("lines", g["after"] + 2, g["until"] - g["after"] - 1)))
    same = keyed["_id"].eqNullSafe(F.col("r_id")) & keyed["_copy"].eqNullSafe(F.col("r_copy"))
    out = keyed.join(gone, same, "left").withColumn("lines", F.split("_text", "\n"))
    out = out.withColumn("kept", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept))
    return out.select(
        F.col("_id").alias(id_col),
        F.coalesce(F.when(F.col("_text").isNotNull(), size), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("_text").isNotNull(), size - F.size("kept")), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document has too."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents"))
