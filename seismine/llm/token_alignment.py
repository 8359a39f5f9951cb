"""Alignment of two vocabularies over a corpus: which of their tokens stand for the same text?

Each text is encoded by a byte-level vocabulary (A) and by one of word pieces (B). The places where
tokens of both end cut a text into groups, and the two tokens that end a group together are linked.
Linked tokens end with the same bytes, so the bytes of one are the end of the other's. The vocabularies
alone therefore fix which pairs of ids can ever be linked. Counts are kept in a vector with a place for
each of these pairs, whose length does not depend on the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from seismine.llm.storage import stored
from seismine.llm.tokens import SPLIT_PATTERN, read_ranks, read_vocabulary
from seismine.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
#: Documents that are encoded or aligned together.
BATCH = 256


@dataclass
class Vocabularies:
    """Both vocabularies, from the contents of their files, with the bytes of each of their tokens."""

    ranks: bytes
    pieces: bytes

    @cached_property
    def byte_level(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(self.ranks), special_tokens={})

    @cached_property
    def word_pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def tokens_a(self) -> list[bytes]:
        return sorted((ranks := read_ranks(self.ranks)), key=ranks.get)

    @cached_property
    def tokens_b(self) -> list[bytes]:
        model = self.word_pieces
        piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        return [piece(i) for i in range(model.get_piece_size())]

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1. A piece goes before a single byte's token."""
        model = self.word_pieces
        ids = {self.tokens_b[i]: i for i in sorted(range(len(self.tokens_b)), key=model.is_byte, reverse=True) if not model.is_control(i)}
        return np.array([ids.get(t, -1) for t in self.tokens_a], np.int64)

    @cached_property
    def links(self) -> np.ndarray:
        """All pairs of ids that can be linked, in order: the bytes of one are the end of the other's."""
        ids_a, ids_b = {t: [i] for i, t in enumerate(self.tokens_a)}, {}
        for i, token in enumerate(self.tokens_b):
            ids_b.setdefault(token, []).append(i)
        ends = lambda tokens, ids: ((i, j) for i, t in enumerate(tokens) for at in range(len(t)) for j in ids.get(t[at:], ()))
        found = {_pair(i, j) for i, j in ends(self.tokens_a, ids_b)} | {_pair(i, j) for j, i in ends(self.tokens_b, ids_a)}
        return np.array(sorted(found), np.int64)

    @cached_property
    def same_links(self) -> np.ndarray:
        """For each id of A the place in ``links`` of its pair with the same bytes, where there is one."""
        return np.searchsorted(self.links, _pair(np.arange(len(self.same)), np.maximum(self.same, 0)))

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array([*map(len, self.tokens_a)], np.int64), np.array([*map(len, self.tokens_b)], np.int64)

    @cached_property
    def written(self) -> list[bytes]:
        """Each token's id with what follows it in a list of groups: inside a group, then at the end of its side."""
        return [b"%d%s" % (i, mark) for size, marks in ((len(self.tokens_a), b",|"), (len(self.tokens_b), b",;")) for mark in (marks[:1], marks[1:]) for i in range(size)]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids in A, after a space, and in B, which adds the space itself; both without special tokens.

        Null and empty texts have none, and neither have those that a vocabulary changes.
        """
        for text, b in zip(texts, self.word_pieces.encode([t or "" for t in texts], num_threads=1), strict=True):
            spaced = f" {text or ''}"
            a = self.byte_level.encode_to_numpy(spaced, disallowed_special=()) if text else np.zeros(0, np.uint32)
            raw = spaced.encode()
            whole = bool(text) and b"".join(map(self.tokens_b.__getitem__, b)) == raw and b"".join(map(self.tokens_a.__getitem__, a.tolist())) == raw
            yield (a.astype("<u2"), np.array(b, "<u2")) if whole else (np.zeros(0, "<u2"), np.zeros(0, "<u2"))


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabularies from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return Vocabularies(read_vocabulary(folder), file.read())


def common_ends(a: np.ndarray, b: np.ndarray, vocabularies: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of ``a`` and of ``b``, ids of the same bytes, end where one of the other ends."""
    ends_a, ends_b = (np.cumsum(n[ids]) for n, ids in zip(vocabularies.lengths, (a, b), strict=True))
    within = lambda x, y: y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x if len(y) else np.zeros(len(x), bool)
    return within(ends_a, ends_b), within(ends_b, ends_a)


def _pair(a, b):
    return a << 16 | b


def link_places(last_a: np.ndarray, last_b: np.ndarray, vocabularies: Vocabularies) -> np.ndarray:
    """The place of each link in ``vocabularies.links``. Most links join the same bytes, which needs no search."""
    places = vocabularies.same_links[last_a]
    odd = vocabularies.same[last_a] != last_b
    places[odd] = np.searchsorted(vocabularies.links, _pair(last_a[odd], last_b[odd]))
    return places


def _joined(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents in a row, and how many each has."""
    return np.frombuffer(b"".join(tokens), "<u2").astype(np.int64), np.array([*map(len, tokens)], np.int64) // 2


def _encoded(docs: DataFrame, vocabularies) -> DataFrame:
    """The stored tokens ``(id, a, b)`` of each document, and the counts of all links.

    Each task adds one row without tokens. Its ``places`` are those in ``links`` that the task met, and
    ``held`` how often.
    """
    id_type = docs.schema["id"].dataType
    arrow = pa.schema([("id", to_arrow_type(id_type)), ("a", pa.binary()), ("b", pa.binary()), ("places", pa.list_(pa.int32())), ("held", pa.list_(pa.int64()))])
    schema = f"id {id_type.simpleString()}, a binary, b binary, places array<int>, held array<bigint>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabularies.value
        held = np.zeros(len(own.links), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                tokens = [[ids.tobytes() for ids in side] for side in zip(*own.encode(some.column(1).to_pylist()), strict=True)]
                (a, _), (b, _) = map(_joined, tokens)
                end_a, end_b = common_ends(a, b, own)
                held += np.bincount(link_places(a[end_a], b[end_b], own), minlength=len(held))
                none = [pa.nulls(some.num_rows, arrow.field(name).type) for name in ("places", "held")]
                yield pa.RecordBatch.from_arrays([some.column(0), *[pa.array(side, pa.binary()) for side in tokens], *none], schema=arrow)
        places = np.flatnonzero(held)
        if len(places):
            yield pa.RecordBatch.from_pylist([{"places": places.astype(np.int32), "held": held[places]}], schema=arrow)

    return stored(docs.mapInArrow(encode, schema))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: how its tokens in A and in B fit together.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that end
    together, which is one for each group), ``n_best`` (links whose count in the whole corpus is the
    highest of their id of B, ties included), ``count_sum`` (the counts of all links) and ``groups``: the
    ids of A and B in each group, such as ``7,8|5;9|6,4``. Both sides begin with a space before the text.
    Null and empty texts have no tokens, and neither have those that B changes, such as texts with the
    sign for a space in word pieces. Names of special tokens are plain text. Null ids and repeated rows
    are kept, each with its own row. Other columns are not read. What goes to every task is one count
    for each pair of ids that can be linked.
    """
    spark = docs.sparkSession
    own = read_vocabularies(tokenizer_dir)
    vocabularies = spark.sparkContext.broadcast(own)
    id_type = docs.schema[id_col].dataType
    encoded = _encoded(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), vocabularies)

    met = encoded.select(F.explode(F.arrays_zip("places", "held")).alias("met")).groupBy("met.places").agg(F.sum("met.held").alias("n"))
    met = met.toArrow()  # at most one row for each pair that can be linked
    counts = np.zeros(len(own.links), np.int64)
    counts[met["places"].to_numpy()] = met["n"].to_numpy()
    best = np.zeros(len(own.tokens_b), np.int64)
    np.maximum.at(best, own.links & 0xFFFF, counts)
    vectors = spark.sparkContext.broadcast((counts, best))

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    arrow = pa.schema([(id_col, to_arrow_type(id_type)), *[(n, pa.int64()) for n in names], ("groups", pa.string())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (counts, best) = vocabularies.value, vectors.value
        size_a, size_b = len(own.tokens_a), len(own.tokens_b)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                (a, n_a), (b, n_b) = (_joined(some.column(i).to_pylist()) for i in (1, 2))
                end_a, end_b = common_ends(a, b, own)
                last_b = b[end_b]
                count = counts[link_places(a[end_a], last_b, own)]
                # Group by group, the tokens of A come before those of B.
                ends = np.flatnonzero(end_a) + 1, np.flatnonzero(end_b) + 1
                place_a = np.arange(len(a)) + np.append(0, ends[1])[np.cumsum(end_a) - end_a]
                place_b = np.arange(len(b)) + np.append(ends[0], 0)[np.cumsum(end_b) - end_b]
                marks = np.zeros(len(a) + len(b), np.int64)
                marks[place_a] = a + size_a * end_a
                marks[place_b] = b + 2 * size_a + size_b * end_b

                until = np.cumsum(n_a + n_b)
                sums = lambda x, cuts: np.diff(np.append(0, np.cumsum(x))[np.append(0, cuts)])
                groups = sums(end_a, np.cumsum(n_a))
                of_links = [sums(x, np.cumsum(groups)) for x in (count == best[last_b], count)]
                texts = [b"".join(map(own.written.__getitem__, part.tolist()))[:-1] for part in np.split(marks, until[:-1])]
                columns = [n_a, n_b, groups, groups, *of_links]
                yield pa.RecordBatch.from_arrays([some.column(0), *[pa.array(c, pa.int64()) for c in columns], pa.array(texts, pa.binary()).cast(pa.string())], schema=arrow)

    schema = f"`{id_col}` {id_type.simpleString()}, " + ", ".join(f"{n} bigint" for n in names) + ", groups string"
    return encoded.where("a is not null").select("id", "a", "b").mapInArrow(finish, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies fit together in every document."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
