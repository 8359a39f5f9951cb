"""Token sequences written in training order, as fixed-stride binary shards.

Texts are tokenized once and cut into sequences, which are numbered without gaps. A keyed Feistel network
permutes exactly these numbers; those that fall outside the range walk on through the cycle until they
are inside. Every sequence thus gets its slot in the training order from its own number alone. One shuffle
by shard then writes the files, in which a reader can start at any record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from seismine.llm.storage import stored
from seismine.llm.tokens import END_ID, Encoder, read_vocabulary
from seismine.session import shared_dir
from seismine.sources.tables import read_table

#: Tokens of a sequence.
SEQUENCE = 2048
#: Two bytes after each record, by which a reader can tell that it has not lost its place.
MARK = b"\n\n"
#: Text bytes of a shard, about.
SHARD_BYTES = 16 << 20
ROUNDS = 4
BATCH = 256


def record_layout(length: int = SEQUENCE) -> np.dtype:
    """A record: how many of its ids are real, the ids, of which the rest is padding, and the mark."""
    return np.dtype([("tokens", "<u4"), ("ids", "<u2", length), ("mark", "S2")])


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """A permutation of the numbers from 0 to ``size`` - 1 that depends on ``key``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}:{i}".encode()).digest()[:8], "little")) for i in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[walking] = left << np.uint64(half) | right
        walking[walking] = out[walking] >= size
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """The stored sequences of all documents: ``number`` (from 0 without gaps), ``tokens``, ``ids`` and ``pieces``.

    The documents of a task follow each other, each closed by id 1, and are cut every ``length`` ids; only
    the last sequence of a task may be shorter. ``pieces`` names the parts of documents in a sequence: the id,
    ``start`` (the document's tokens before the part) and ``length``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    id_type = docs.schema[id_col].dataType
    piece = pa.struct([("doc_id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64())])
    schema = pa.schema([("tokens", pa.int32()), ("ids", pa.binary()), ("pieces", pa.list_(piece))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        end = np.array([END_ID], "<u2").tobytes()
        ids, pieces, done = bytearray(), [], []

        def closed() -> dict:
            return {"tokens": len(ids) // 2, "ids": bytes(ids), "pieces": pieces}

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                for doc, own in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    own += end
                    read = 0
                    while read < len(own):
                        part = own[read : read + 2 * length - len(ids)]
                        pieces.append({"doc_id": doc, "start": read // 2, "length": len(part) // 2})
                        ids += part
                        read += len(part)
                        if len(ids) == 2 * length:
                            done.append(closed())
                            ids, pieces = bytearray(), []
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        if ids:
            yield pa.RecordBatch.from_pylist([closed()], schema=schema)

    pieces = f"array<struct<doc_id:{id_type.simpleString()},start:bigint,length:bigint>>"
    cuts = docs.select(id_col, text_col).mapInArrow(cut, f"tokens int, ids binary, pieces {pieces}").withColumn("row", F.monotonically_increasing_id())
    cuts = stored(cuts, level=6).withColumn("part", F.shiftright("row", 33))
    # One row for each task: what the tasks before it hold tells where its numbers begin.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = cuts.groupBy("part").agg(F.min("row").alias("least"), F.count(F.lit(1)).alias("n"))
    first = first.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("least")).alias("shift"))
    return cuts.join(F.broadcast(first), "part").select((F.col("row") + F.col("shift")).alias("number"), "tokens", "ids", "pieces")


def write_shards(docs: DataFrame, path: str, key: str = "epoch-0", id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE, shards: int | None = None, tokenizer_dir: str | None = None) -> None:
    """Write the tokens of all ``docs`` to a new folder ``path``, in the training order of ``key``.

    ``path/shards`` has the files, which in the order of their names hold the records (see
    :func:`record_layout`) in training order, each file an equal share. ``path/index`` is a table of all
    parts of documents: ``slot`` (the sequence's place in training order), ``offset`` in the sequence, the
    document's ``doc_id``, ``start`` and ``length`` (see :func:`cut_sequences`). Null and empty texts are their
    closing id. Null ids and repeated rows are written like any other. An empty table has no sequences.
    """
    sequences = cut_sequences(docs, id_col, text_col, length, tokenizer_dir)
    size, tokens = sequences.agg(F.count(F.lit(1)), F.sum("tokens")).first()
    shards = shards or max(1, round((tokens or 0) * 2 / SHARD_BYTES))

    @F.pandas_udf("bigint")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, key))

    @F.pandas_udf("binary")
    def packed(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdCompressor().compress)

    @F.pandas_udf("binary")
    def record(ids: pd.Series) -> pd.Series:
        layout = record_layout(length)
        return ids.map(zstandard.ZstdDecompressor().decompress).map(lambda own: np.array([(len(own) // 2, np.frombuffer(own.ljust(2 * length, b"\0"), "<u2"), MARK)], layout).tobytes()[: -len(MARK)])

    placed = sequences.withColumn("slot", slot("number"))
    pieces = placed.select("slot", F.posexplode("pieces").alias("piece", "p"), "pieces")
    offset = F.aggregate(F.slice("pieces", 1, F.col("piece")), F.lit(0).cast("bigint"), lambda total, p: total + p["length"])
    pieces.select("slot", offset.alias("offset"), "p.*").write.parquet(f"{path}/index")
    shard = F.floor(F.col("slot") * shards / max(1, size)).cast("int")
    # Ids travel compressed, since nearly all of the shuffle is theirs.
    ordered = placed.select("slot", shard.alias("shard"), packed("ids").alias("ids")).repartitionById(shards, "shard").sortWithinPartitions("slot")
    # The mark of each record is what the writer puts between lines.
    ordered.select(record("ids").cast("string").alias("value")).write.option("lineSep", MARK.decode()).option("compression", "none").text(f"{path}/shards")


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE) -> DataFrame:
    """One row per sequence under ``path``, as its files hold it: ``slot`` (its number in training order),
    ``shard``, ``position`` (its record in the shard's file), ``tokens`` and ``ids_crc32`` of its real ids."""
    layout = record_layout(length)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                rows = np.frombuffer(content, layout)
                if (rows["mark"] != MARK).any():
                    raise ValueError(f"{file} does not hold records of {length} tokens")
                crc = [zlib.crc32(ids[:n].astype("<u4").tobytes()) for ids, n in zip(rows["ids"], rows["tokens"].tolist(), strict=True)]
                yield pd.DataFrame({"file": file, "position": np.arange(len(rows)), "tokens": rows["tokens"], "ids_crc32": crc})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/shards")
    name = F.element_at(F.split("path", "/"), -1).alias("file")
    # One row per file: what the shards before a file hold tells where it begins.
    sizes = files.select(name, (F.col("length") / layout.itemsize).cast("bigint").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"), (F.row_number().over(Window.orderBy("file")) - 1).alias("shard"))
    rows = files.select(name, "content").mapInPandas(parse, "file string, position bigint, tokens int, ids_crc32 bigint")
    return rows.join(first, "file").select((F.col("first") + F.col("position")).alias("slot"), "shard", "position", "tokens", "ids_crc32")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards in training order; list the sequences as read back, with their documents."""
    path = f"{shared_dir(spark).rstrip('/')}/token-shards-{uuid.uuid4().hex}"
    write_shards(read_table(spark, data_dir, "documents"), path)
    pieces = spark.read.parquet(f"{path}/index").groupBy("slot").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("p"))
    return read_shards(spark, path).join(pieces, "slot").select("slot", "shard", "position", "tokens", "ids_crc32", F.col("p.doc_id").alias("doc_ids"))
