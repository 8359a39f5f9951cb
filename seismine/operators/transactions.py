"""Transactions: an event's labels as an itemset, plain or as indicator columns, and weighted.

Identical transactions of a group are collapsed into one row with a ``weight``. With four
label families there are at most 36 distinct transactions per group, so every later mining and
scoring step reads a table whose size does not grow with the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismine.functions.labels import FAMILIES, label_items, with_labels


def to_transactions(events: DataFrame) -> DataFrame:
    """Add ``items``: the sorted array of the event's four labels."""
    return events.withColumn("items", label_items(events))


def to_indicators(events: DataFrame, families: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """``line_id`` and one 0/1 column per label of the vocabulary."""
    families = families or FAMILIES
    labelled = with_labels(events)
    label_cols = ["hemisphere", "quadrant", "mag_band", "depth_band"]
    out = [F.col("line_id")]
    for family_col, items in zip(label_cols, families.values()):
        out += [(F.col(family_col) == F.lit(item)).cast("int").alias(item) for item in items]
    return labelled.select(*out)


def weigh(transactions: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """Collapse identical ``items`` within each group into ``(keys, items, weight)``.

    With ``weight`` given, existing weights are summed instead of rows counted. The aggregation
    is partial before the shuffle, so a group holding most rows costs no more than any other.
    """
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return transactions.groupBy(*keys, "items").agg(measure.cast("bigint").alias("weight"))


def group_sizes(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, n)``: the number of transactions in each group."""
    return weighted.groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("n"))


def collect_baskets(pairs: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Baskets ``(basket_id, items)`` from ``(basket, item)`` rows: the sorted distinct non-NULL
    items of each basket. Repeated rows add nothing; a basket holds only its own items."""
    kept = pairs.where(F.col(item_col).isNotNull())
    return kept.groupBy(F.col(basket_col).alias("basket_id")).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
