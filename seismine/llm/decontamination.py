"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed once, in segments of whole documents: a segment lists its terms and, for each
term, the positions that hold it. A phrase of the benchmark is looked up from its rarest term in a
segment. That term's positions, shifted by its offset in the phrase, are the possible starts; they
are intersected with the shifted positions of the next rarest term, and so on until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from seismine.llm.storage import row_key, stored, without_rows
from seismine.sources.tables import read_table

WINDOW = 10
#: Text bytes of one index segment; a longer document is a segment of its own.
SEGMENT_BYTES = 4 << 20
#: Text bytes of the benchmark that are sent to the executors and searched at once.
BLOCK_BYTES = 8 << 20

_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII digits, letters (A-Z lower-cased) and all characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(_SPACED).split()


def _segment(ids: list, texts: list[list[bytes]]) -> dict:
    terms = {t: i for i, t in enumerate(set().union(*texts))}
    codes = np.concatenate([np.fromiter(map(terms.__getitem__, t), np.int32, len(t)) for t in texts])
    return {
        "ids": ids,
        "lengths": [len(t) for t in texts],
        "terms": b" ".join(terms),
        "counts": np.bincount(codes, minlength=len(terms)).astype(np.int32).tobytes(),
        "positions": np.argsort(codes, kind="stable").astype(np.int32).tobytes(),
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents: one row per segment.

    ``ids`` and ``lengths`` (in words) list the segment's documents, ``terms`` its distinct terms,
    ``counts`` how often each occurs, and ``positions`` the places of all terms, term by term.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"ids array<{id_type}>, lengths array<int>, terms binary, counts binary, positions binary"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts.append(words(text.as_py()))
                ids.append(key)
                size += 16 + sum(map(len, texts[-1]))
                if size >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pylist([_segment(ids, texts)], schema=arrow)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_segment(ids, texts)], schema=arrow)

    arrow = pa.schema([
        ("ids", pa.list_(to_arrow_type(docs.schema[id_col].dataType))), ("lengths", pa.list_(pa.int32())),
        ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary()),
    ])
    return stored(docs.select(id_col, text_col).mapInArrow(index, schema).withColumn("segment", F.monotonically_increasing_id()))


def _phrases(items: list[tuple], window: int) -> tuple[list[bytes], list[tuple[str, np.ndarray]]]:
    """All distinct terms, and each item's windows as rows of term numbers."""
    texts = [(item, words(text)) for item, text in items]
    terms = {t: i for i, t in enumerate(sorted(set().union(*[t for _, t in texts])))}
    rows = []
    for item, text in texts:
        if text:
            codes = np.array([terms[t] for t in text], np.int32)
            rows.append(("" if item is None else str(item), np.lib.stride_tricks.sliding_window_view(codes, min(window, len(codes)))))
    return list(terms), rows


def _find(phrase: np.ndarray, counts: np.ndarray, starts: np.ndarray, positions: np.ndarray, ends: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``phrase`` begins, and in which document: each term lies there, at most ``slop`` words from its place in the phrase."""
    order = np.argsort(counts[phrase], kind="stable")
    listed = lambda k: positions[starts[phrase[k]] : starts[phrase[k]] + counts[phrase[k]]]
    rarest = listed(order[0])
    begins, docs = rarest - order[0], np.searchsorted(ends, rarest, side="right")
    first = np.append(0, ends)
    for k in order[1:]:
        if not len(begins):
            break
        own = listed(k)
        at = np.searchsorted(own, np.maximum(begins + k - slop, first[docs]))
        near = own[np.minimum(at, len(own) - 1)]
        found = (at < len(own)) & (near <= begins + k + slop) & (near < ends[docs])
        begins, docs = begins[found], docs[found]
    return begins, docs


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per indexed document: ``id``, ``n_words``, ``hits`` (word positions), ``items`` and ``leak``.

    A phrase is ``window`` consecutive words of an item; an item with fewer words is one phrase, and
    one without words has none. With ``slop`` 0 only exact occurrences count. Above 0 a phrase also
    matches where each of its terms is at most that many words from its place. ``hits`` are the words
    inside an occurrence, ``items`` the ids, as text, of the items that have one (a null id is the
    empty text). ``leak`` tells whether an occurrence has ``window`` words or those of one shorter item
    are more than half of the document. Items are searched in blocks of bounded size, so a benchmark may be of any size.
    """
    id_type = index.schema["ids"].dataType.elementType
    schema = f"segment bigint, doc int, id {id_type.simpleString()}, n_words int, hits array<int>, items array<string>, leak boolean"
    arrow = pa.schema([
        ("segment", pa.int64()), ("doc", pa.int32()), ("id", to_arrow_type(id_type)), ("n_words", pa.int32()),
        ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("leak", pa.bool_()),
    ])

    def search(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, phrases = block.value
            for batch in batches:
                for row in batch.to_pylist():
                    own = dict(zip(row["terms"].split(b" "), range(len(row["counts"]) // 4), strict=False))
                    local = np.fromiter(map(own.get, terms, repeat(-1)), np.int64, len(terms))
                    counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
                    before = np.concatenate([[0], np.cumsum(counts)])
                    positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
                    found = np.where(local < 0, 0, np.append(counts, 0)[local])
                    ends = np.cumsum(np.array(row["lengths"], np.int64))
                    hits: dict[int, set] = {}
                    items: dict[int, set] = {}
                    leaks = set()
                    for item, rows in phrases:
                        own_hits: dict[int, set] = {}
                        for phrase in rows[found[rows].min(axis=1) > 0]:
                            begins, docs = _find(local[phrase], counts, before, positions, ends, slop)
                            for doc, begin in zip(docs.tolist(), begins.tolist(), strict=True):
                                first = begin - int(ends[doc]) + row["lengths"][doc]
                                own_hits.setdefault(doc, set()).update(range(max(0, first), min(first + len(phrase), row["lengths"][doc])))
                        for doc, places in own_hits.items():
                            hits.setdefault(doc, set()).update(places)
                            items.setdefault(doc, set()).add(item)
                            if rows.shape[1] == window or 2 * len(places) > row["lengths"][doc]:
                                leaks.add(doc)
                    n = len(row["ids"])
                    yield pa.RecordBatch.from_pydict({
                        "segment": [row["segment"]] * n, "doc": range(n), "id": row["ids"], "n_words": row["lengths"],
                        "hits": [sorted(hits.get(i, ())) for i in range(n)], "items": [sorted(items.get(i, ())) for i in range(n)],
                        "leak": [i in leaks for i in range(n)],
                    }, schema=arrow)
        return run

    spark = index.sparkSession
    results, block, size = [], [], 0
    for item in items.select(item_col, text_col).toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or "")
        if size >= BLOCK_BYTES:
            results.append(search(spark.sparkContext.broadcast(_phrases(block, window))))
            block, size = [], 0
    if block or not results:
        results.append(search(spark.sparkContext.broadcast(_phrases(block, window))))
    out = index.mapInArrow(results[0], schema)
    for more in results[1:]:
        out = out.unionByName(index.mapInArrow(more, schema))
    joined = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return out.groupBy("segment", "doc").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), joined("hits"), joined("items"), F.bool_or("leak").alias("leak")).drop("segment", "doc")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark word for word, and which items it gives away."""
    found = search_index(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that give away a benchmark item.

    These hold ten or more consecutive words of an item, or consist for more than half of an item
    that has fewer words. A short item that merely occurs in a longer document is no leak. A document
    goes by its id and text: another text under its id stays, and null ids are like any other.
    """
    found = search_index(build_index(docs.select(row_key().alias("key"), "text"), "key"), read_table(spark, data_dir, "benchmark"))
    return without_rows(docs, found.where("leak").select(F.col("id").alias("key")))
