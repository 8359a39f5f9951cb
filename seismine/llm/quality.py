"""Document quality by histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents, with every statistic binned by its
quantiles, and are kept as flat arrays. Documents are then scored where their texts lie: a batch walks
through all trees in step, one level at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from seismine.session import materialize
from seismine.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 40_000
BINS = 64
TREES = 80
DEPTH = 4
LEARNING_RATE = 0.15
REGULARIZATION = 5.0

_KINDS = {
    "upper": r"[A-Z]", "digit": r"[0-9]", "space": r"\s", "end": r"[.?]", "comma": r"[,;:]", "shout": r"!",
    "bar": r"\|", "symbol": r"[#$%&*+<=>@^_~\\{}\[\]]", "bracket": r"[()\"']",
}
_CLASS = np.full(256, len(_KINDS), np.int64)
for _i, _pattern in enumerate(_KINDS.values()):
    for _c in range(128):
        if re.match(_pattern, chr(_c)):
            _CLASS[_c] = _i


def statistics(text: str | None) -> list[float]:
    """Numbers that tell prose from junk: length, kinds of characters, and how much repeats."""
    raw = (text or "").encode()
    size = max(1, len(raw))
    kinds = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=len(_KINDS) + 1)
    tokens = raw.split()
    n = max(1, len(tokens))
    counts = Counter(tokens)
    lines = raw.split(b"\n")
    return [
        np.log1p(len(raw)), np.log1p(len(tokens)), *(kinds / size), sum(map(len, tokens)) / n,
        len(counts) / n, max(counts.values(), default=0) / n, sum(map(bytes.__eq__, tokens, tokens[1:])) / n,
        len(set(lines)) / len(lines), np.log1p(len(lines)), len(tokens) / len(lines), max(map(len, tokens), default=0),
        sum(map(bytes.isupper, tokens)) / n, sum(map(bytes.istitle, tokens)) / n,
    ]


@dataclass
class Trees:
    """Complete trees as arrays: node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for the logistic loss; without labels of both kinds every score is the labels' share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner = 2**DEPTH - 1
    trees = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    width = BINS + 1
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    cells = binned + np.arange(rows.shape[1]) * width
    total = np.full(len(rows), trees.start)
    grown = []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * rows.shape[1] * width + cells).ravel()
            sums = [
                np.bincount(place, np.repeat(w, rows.shape[1]), nodes * rows.shape[1] * width).reshape(nodes, rows.shape[1], width)
                for w in (slope, curve)
            ]
            left, right = [s.cumsum(2) for s in sums], [s.sum(2, keepdims=True) - s.cumsum(2) for s in sums]
            gain = sum(s**2 / (c + REGULARIZATION) for s, c in (left, right))
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            column, cut = best // (width - 1), best % (width - 1)
            for i in range(nodes):
                own = edges[column[i]]
                if cut[i] < len(own):
                    feature[first + i], threshold[first + i] = column[i], own[cut[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = LEARNING_RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + REGULARIZATION)
        total += value[leaf]
        grown.append((feature, threshold, value))
    trees.feature, trees.threshold, trees.value = (np.stack(a) for a in zip(*grown, strict=True))
    return trees


@F.pandas_udf(ArrayType(FloatType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """:func:`statistics` of each text."""
    return texts.map(statistics)


def held_out(id_col: str) -> Column:
    """Whether a document's label is never learned from: its id, as text, has a CRC-32 of remainder 1 by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """A function of a text column that gives the probability of label 1, learned from labelled ``docs``.

    Documents that are :func:`held_out` are not learned from. Of the others with a label at most
    ``training_rows`` are used, chosen by a hash of the id. Null labels and ids are ignored.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = materialize(known.orderBy(F.xxhash64("id"), "id", "label").limit(training_rows))
    # The sample's size has a bound, so it goes to where the texts lie.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    sample = materialize(texts.select("id", text_statistics("text").alias("statistics"), "label")).orderBy("id", "statistics", "label").toPandas()
    rows = np.array(sample["statistics"].tolist(), np.float64).reshape(len(sample), len(statistics(None)))
    model = docs.sparkSession.sparkContext.broadcast(fit_trees(rows, sample["label"].to_numpy()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(np.array([statistics(t) for t in texts], np.float32).astype(np.float64).reshape(len(texts), -1)))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Scores come from the text alone, by :func:`quality_score`. Null texts count as empty. A null id has
    no label and isn't held out. Other columns are not read.
    """
    score = quality_score(docs, labels, id_col, text_col, label_col, training_rows)
    scored = docs.select(id_col, held_out(id_col).alias("held_out"), score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, as the labelled documents mark it."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the classifier rejects. Each row is judged by its own text, whatever its id."""
    score = quality_score(docs, read_table(spark, data_dir, "labels"))
    return docs.where(score(F.col("text")) >= 0.5)
