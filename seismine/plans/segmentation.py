"""Segmenting events by magnitude and turning them into weighted transactions, in one scan.

The raw event rows are read once. Decoding, validation and labelling are narrow projections,
and one aggregation reduces the rows to ``(dataset, mag, items) -> weight``. That table holds
one row per distinct magnitude and label set of a dataset, so it stays small at any row count
(magnitudes are recorded to a few decimals, and there are at most 36 label sets). It is
checkpointed in the shared folder, and everything after it (k-means rounds, segment
assignment, mining and re-scoring) reads the checkpoint instead of the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismine.functions.labels import label_items
from seismine.operators.kmeans import centers_table, lloyd_1d, mllib_kmeans, nearest_segment, quantize
from seismine.operators.transactions import weigh
from seismine.session import materialize

# Quantization of magnitudes for the reproducible k-means: hundredths.
MAG_SCALE = 100


@dataclass
class Segmented:
    """A segmentation and its weighted transactions.

    ``model`` has one row per fit (``keys, centers``), centers in ``center_scale`` units of
    magnitude and sorted ascending; ``transactions`` is ``(keys, segment, items, weight)``;
    ``totals`` is ``(keys, items, weight)`` over all segments; ``values`` is
    ``(keys, mag, items, weight)``.
    """

    keys: list[str]
    values: DataFrame
    model: DataFrame
    center_scale: float
    transactions: DataFrame
    totals: DataFrame

    def segment_of(self, df: DataFrame) -> DataFrame:
        """Add ``segment`` to rows carrying ``mag`` and the fit keys."""
        return nearest_segment(df, self.model, self.keys, self.position(F.col("mag")))

    def position(self, mag):
        """A magnitude in the units the model's centers are in."""
        return quantize(mag, MAG_SCALE) if self.center_scale != 1.0 else mag

    def centers(self) -> DataFrame:
        """``(keys, segment, center)`` with centers in magnitude units."""
        return centers_table(self.model, self.keys, self.center_scale)

    def assigned_values(self) -> DataFrame:
        """``(keys, mag, items, weight, segment)``."""
        return self.segment_of(self.values)


def weighted_values(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, mag, items, weight)`` from decoded events: the one reduction of the raw rows."""
    labelled = events.select(*keys, "mag", label_items(events).alias("items"))
    return labelled.groupBy(*keys, "mag", "items").agg(F.count(F.lit(1)).alias("weight"))


def segment_events(
    events: DataFrame,
    keys: Sequence[str] = ("dataset",),
    k: int = 5,
    rounds: int = 20,
    method: str = "lloyd",
    seed: int | None = 42,
) -> Segmented:
    """Segment decoded events by magnitude per fit (``keys``) and build weighted transactions.

    ``method='lloyd'`` is the reproducible k-means on ``round(mag * 100)``; ``'mllib'`` fits
    ``pyspark.ml`` k-means on the exact magnitudes (``seed=None`` for an unseeded run).
    """
    keys = list(keys)
    values = materialize(weighted_values(events, keys))
    if method == "lloyd":
        hist = values.groupBy(*keys, quantize(F.col("mag"), MAG_SCALE).alias("x")).agg(
            F.sum("weight").alias("weight")
        )
        model = lloyd_1d(hist, keys, k, rounds)
        scale = float(MAG_SCALE)
    elif method == "mllib":
        distinct = values.groupBy(*keys, "mag").agg(F.sum("weight").cast("double").alias("weight"))
        model = mllib_kmeans(distinct, keys, "mag", "weight", k=k, max_iter=rounds, seed=seed)
        scale = 1.0
    else:
        raise ValueError("method must be 'lloyd' or 'mllib'")
    seg = Segmented(keys, values, model, scale, None, None)
    assigned = seg.assigned_values()
    # Checkpoints rather than caches: their partitions are coalesced to the data's size, while a
    # cached aggregate keeps every shuffle partition.
    seg.transactions = materialize(weigh(assigned.select(*keys, "segment", "items", "weight"), [*keys, "segment"], "weight"))
    seg.totals = materialize(weigh(values.select(*keys, "items", "weight"), keys, "weight"))
    return seg
