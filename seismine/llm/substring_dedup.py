"""Removal of repeated passages: every window of fixed length that an earlier document holds too.

Documents are dealt to blocks in the order of their ids. Each block hashes all its windows with a
rolling hash and sends the distinct ones, sorted and packed, to the buckets of the hash range. A
bucket tells every block which of its hashes an earlier block has as well. Back in the block, these
and the repeats inside the block mark the windows to remove, and overlapping windows merge into
maximal intervals. A window's hash thus travels once, as a few bytes, and however often a passage is
repeated, each block sends it once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.llm.rolling_hash import pack_sorted, unpack_sorted, window_hashes
from seismine.sources.tables import read_table

WINDOW = 50
#: Text bytes of a block of documents, on average.
BLOCK_BYTES = 6 << 20
#: Blocks whose hashes make up one bucket, on average.
BUCKET_BLOCKS = 4


def _block_windows(texts, window: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, the window hashes of all, and where each text's hashes end."""
    words = [(t or "").encode().split() for t in texts]
    hashes = [window_hashes(w, window) for w in words]
    return words, np.concatenate([np.zeros(0, np.uint64), *hashes]), np.cumsum([len(h) for h in hashes])


def _edges(buckets: int) -> np.ndarray:
    return np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed``, ``kept`` (text) and ``removed`` (intervals).

    Words are runs of characters other than ASCII white space. A word is removed when a window of
    ``window`` consecutive words that covers it also starts in a document with a smaller id; windows
    are judged on the input. ``kept`` are the other words, joined by one space; ``removed`` lists the
    maximal runs of removed words as pairs of first word and the one after the last. Windows are
    compared by 64-bit hashes. Null and empty texts have no words. Rows with a null id come after all
    others; rows with equal ids don't count as earlier than each other. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, round(size / block_bytes))
    buckets = max(1, n // BUCKET_BLOCKS)
    cuts = sorted(set(rows.approxQuantile("id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    order = F.coalesce(F.col("id").cast("double"), F.lit(float("inf")))
    if cuts:
        edges = [-float("inf"), *cuts, float("inf")]
        rows = Bucketizer(splits=edges, inputCol="order", outputCol="block").transform(rows.withColumn("order", order)).drop("order")
    else:
        rows = rows.withColumn("block", F.lit(0.0))
    blocks = rows.withColumn("block", F.col("block").cast("int")).repartition(max(1, len(cuts) + 1), "block")

    def send(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(_block_windows(block["text"], window)[1])
        parts = np.split(hashes, np.searchsorted(hashes, _edges(buckets)))
        return pd.DataFrame([(key[0], i, pack_sorted(p)) for i, p in enumerate(parts) if len(p)], columns=["block", "bucket", "hashes"])

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("block")
        hashes = [unpack_sorted(h) for h in bucket["hashes"]]
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        seen = np.zeros(len(joined), bool)
        seen[order[1:]] = joined[order[1:]] == joined[order[:-1]]
        flags = np.split(seen, np.cumsum([len(h) for h in hashes])[:-1])
        return pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"], "seen": [np.packbits(f).tobytes() for f in flags]})

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, hashes, ends = _block_windows(block["text"].to_pylist(), window)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        edges = np.concatenate([[0], np.searchsorted(distinct, _edges(buckets)), [len(distinct)]])
        earlier = np.zeros(len(distinct), bool)
        for bucket, seen in zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist(), strict=True):
            lo, hi = edges[bucket], edges[bucket + 1]
            earlier[lo:hi] = np.unpackbits(np.frombuffer(seen, np.uint8), count=hi - lo)
        # Inside the block, ids are compared by their rank, in which a null comes last.
        rank = pc.rank(block["id"], sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.float64)
        owner = np.repeat(rank, np.diff(ends, prepend=0))
        smallest = np.full(len(distinct), np.inf)
        np.minimum.at(smallest, which, owner)
        repeated = earlier[which] | (smallest[which] < owner)
        out = []
        for own, marks in zip(words, np.split(repeated, ends[:-1]), strict=True):
            covered = np.zeros(len(own) + 1, np.int64)
            starts = np.flatnonzero(marks)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + window, -1)
            gone = np.cumsum(covered[:-1]) > 0
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            kept = b" ".join([w for w, g in zip(own, gone.tolist(), strict=True) if not g]) if len(starts) else b" ".join(own)
            out.append((len(own), int(gone.sum()), kept.decode(), turns.reshape(-1, 2).tolist()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds.values(), strict=True)]
        return pa.Table.from_arrays([block["id"], *columns], names=[id_col, *kinds])

    sent = blocks.groupBy("block").applyInPandas(send, "block int, bucket int, hashes binary")
    answers = sent.groupBy("bucket").applyInPandas(compare, "block int, bucket int, seen binary")
    kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string(), "removed": pa.list_(pa.list_(pa.int64()))}
    schema = f"`{id_col}` {id_type}, n_words bigint, n_removed bigint, kept string, removed array<array<bigint>>"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
