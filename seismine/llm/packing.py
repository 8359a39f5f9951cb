"""Packing of tokenized documents into training sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences first. Their remainders and all shorter
documents go to a pool, where each sequence is filled as a subset-sum problem over the multiset of
remaining lengths: a bitset holds every total that can be reached, the total closest to the capacity
wins, and going back through the steps tells how many pieces of each length it takes.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from seismine.llm.tokens import END_ID, Encoder, read_vocabulary
from seismine.sources.tables import read_table

#: A piece's place in its pool, the tokens before the part meant, and that part's length.
Piece = tuple[int, int, int]

CAPACITY = 2048
#: Pieces that a task packs together; at most this many sequences' tokens are held in memory.
POOL = 4096
#: Documents that are tokenized together.
BATCH = 256


def closest_fill(lengths: Counter, capacity: int) -> Counter:
    """How many pieces of each length fill ``capacity`` best; the longest piece is always used."""
    longest = max(lengths)
    room = capacity - longest
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(lengths, reverse=True):
        left = min(lengths[length] - (length == longest), room // length)
        bundle = 1
        while left > 0 and not reach >> room & 1:
            n = min(bundle, left)
            steps.append((length, n, reach))
            reach |= reach << length * n & within
            left -= n
            bundle *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, Counter({longest: 1})
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            used[length] += n
            total -= length * n
    return used


def pack_pool(lengths: list[int], capacity: int = CAPACITY, last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of ``(piece, start, length)`` for pieces of the given lengths, and what is left over.

    Fills that reach the capacity become sequences. Pieces that can't fill one exactly are cut to fill
    the rest. Less than a sequence is then left for later pieces; with ``last`` it becomes sequences
    whose length is a power of two, which need no padding.
    """
    by_length: defaultdict[int, list[int]] = defaultdict(list)
    for piece, length in enumerate(lengths):
        if length:
            by_length[length].append(piece)
    left = Counter({length: len(pieces) for length, pieces in by_length.items()})
    sequences, rest = [], []
    while left:
        used = closest_fill(left, capacity)
        full = sum(length * n for length, n in used.items()) == capacity
        for _ in range(min(left[length] // n for length, n in used.items())):
            chosen = [(by_length[length].pop(), 0, length) for length, n in used.items() for _ in range(n)]
            if full:
                sequences.append(chosen)
            else:
                rest += chosen
            left -= used
    total = sum(length for _, _, length in rest)
    while total >= (1 if last else capacity):
        size = min(capacity, 1 << total.bit_length() - 1)
        total, sequence = total - size, []
        while size:
            piece, start, length = rest.pop()
            take = min(size, length)
            sequence.append((piece, start, take))
            if take < length:
                rest.append((piece, start + take, length - take))
            size -= take
        sequences.append(sequence)
    return sequences, rest


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: where each part of each document lies in which training sequence.

    A document's tokens are its ids and a closing id 1. Columns: the id, ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Null and empty
    texts are the closing id alone. Repeated rows are packed each. No sequence needs padding, since
    the last ones of a task have a power of two as length. Other columns are not read. ``docs`` should
    be a stored table: a task that runs again must see the same rows in the same order.
    """
    id_type = docs.schema[id_col].dataType
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    arrow = pa.schema([(id_col, to_arrow_type(id_type)), *[(n, pa.int64()) for n in names]])
    schema = f"`{id_col}` {id_type.simpleString()}, " + ", ".join(f"`{n}` bigint" for n in names)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        end = np.array([END_ID], "<u2").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        pool: list[tuple] = []  # id, start, tokens of the document, ids of the piece

        def rows(packed: list) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in packed:
                offset = 0
                for (key, begin, tokens, ids), start, length in pieces:
                    crc = zlib.crc32(np.frombuffer(ids, "<u2", length, 2 * start).astype("<u4").tobytes())
                    out.append((key, begin + start, length, crc, tokens, sequence, offset))
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)] if out else [pa.array([], f.type) for f in arrow], schema=arrow)

        def pooled(last: bool) -> pa.RecordBatch:
            packed, rest = pack_pool([len(p[3]) // 2 for p in pool], capacity, last)
            done = rows([[(pool[i], start, length) for i, start, length in pieces] for pieces in packed])
            pool[:] = [
                (key, begin + start, tokens, ids[2 * start : 2 * (start + length)])
                for (key, begin, tokens, ids), start, length in ((pool[i], start, length) for i, start, length in rest)
            ]
            return done

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                whole = []
                for key, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    ids += end
                    tokens = len(ids) // 2
                    cut = tokens - tokens % capacity
                    whole += [[((key, 0, tokens, ids), start, capacity)] for start in range(0, cut, capacity)]
                    if cut < tokens:
                        pool.append((key, cut, tokens, ids[2 * cut :]))
                yield rows(whole)
                if len(pool) >= POOL:
                    yield pooled(last=False)
        yield pooled(last=True)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packing plan of ``docs``."""
    return pack_documents(docs)
