"""Frequent-itemset miners over weighted transactions ``(keys, items, weight)``.

All miners work per group (for example per dataset and segment) in one plan: the group keys
are part of every join and aggregation. Each returns ``(keys, itemset, freq)``; level-wise
miners can also return every candidate they counted. Four strategies, each with its own
default support policy:

* ``exhaustive`` counts every subset of every transaction (policy ``floor_ge``);
* ``self_join`` is level-wise Apriori whose size-k candidates are unions of two frequent
  (k-1)-itemsets, without subset pruning (policy ``floor_gt``);
* ``extension`` is level-wise Apriori whose candidates add to a frequent itemset one label of a
  family it does not use yet (policy ``ratio_ge``);
* ``pattern_growth`` mines prefix trees, one for each frequent item, and finds itemsets of any size
  (policy ``ceil_ge``). ``mllib_fpgrowth`` runs ``pyspark.ml``'s FP-growth on unweighted baskets.

Level loops stop at the first empty level; only that emptiness flag returns to the driver.
The weighted transactions are read once per level, so callers pass a checkpointed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismine.functions.labels import FAMILIES, family_of
from seismine.operators.fp_tree import pattern_growth
from seismine.operators.support import count_all_subsets, count_contained, count_generated, support_predicate
from seismine.session import materialize

DEFAULT_POLICY = {
    "exhaustive": "floor_ge",
    "self_join": "floor_gt",
    "extension": "ratio_ge",
    "pattern_growth": "ceil_ge",
}


#: Transactions with more items than this are not asked for all their subsets of a size.
LISTED_ITEMS = 12


def group_sizes(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, n, width)``: transactions of each group and items of its widest one, checkpointed."""
    return materialize(weighted.groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("n"), F.max(F.size("items")).alias("width")))


def _frequent(counted: DataFrame, sizes: DataFrame, keys: Sequence[str], min_support: float, policy: str) -> DataFrame:
    """Add ``frequent`` (policy test against the group size ``n``)."""
    frequent = (F.col("freq") > 0) & support_predicate(F.col("freq"), F.col("n"), min_support, policy)
    return counted.join(sizes, list(keys)).withColumn("frequent", frequent).drop("n", "width")


def single_items(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, itemset, freq)`` for every item that occurs, as a one-item itemset."""
    exploded = weighted.select(*keys, F.explode("items").alias("item"), "weight")
    return exploded.groupBy(*keys, F.array("item").alias("itemset")).agg(
        F.sum("weight").cast("bigint").alias("freq")
    )


def exhaustive(
    weighted: DataFrame,
    keys: Sequence[str],
    min_support: float = 0.6,
    policy: str = "floor_ge",
    max_len: int | None = 4,
) -> DataFrame:
    """Count every subset of size 1..max_len (None: any size) that occurs, then keep the frequent ones."""
    keys = list(keys)
    if max_len is None:
        max_len = weighted.agg(F.max(F.size("items"))).first()[0] or 1
    counted = count_all_subsets(weighted, keys, max_len)
    flagged = _frequent(counted, group_sizes(weighted, keys), keys, min_support, policy)
    return flagged.where("frequent").select(*keys, "itemset", "freq")


def union_candidates(level: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generated rows for the size-k unions ``A ∪ B`` of two itemsets of a size-(k-1) level.

    A size-k set U is such a union exactly when at least two of its (k-1)-subsets are in the
    level, and then every item of U occurs in the level. So each member is extended by each
    item of its group's level; an extension reached from two or more members is a candidate
    (``count_generated(..., min_members=2)``). No join of the level with itself is needed: each
    group's distinct level items form one row (they are frequent items, so there are at most
    max-basket-size / min-support of them).
    """
    keys = list(keys)
    items = (
        level.select(*keys, F.explode("itemset").alias("item"))
        .groupBy(*keys)
        .agg(F.collect_set("item").alias("level_items"))
    )
    return level.select(*keys, "itemset").join(items, keys).select(
        *keys, "itemset", F.explode(F.array_except("level_items", "itemset")).alias("item")
    ).select(*keys, F.sort_array(F.concat("itemset", F.array("item"))).alias("itemset"))


def extension_candidates(
    level: DataFrame,
    keys: Sequence[str],
    families: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Generated rows ``S + {x}`` for S in the level and x a label of a family S does not use.

    The vocabulary is a parameter of fixed size, so it is attached to each row as a literal
    array and filtered, with no join.
    """
    keys = list(keys)
    families = families or FAMILIES
    vocab = F.array(
        *[
            F.named_struct(F.lit("family"), F.lit(family), F.lit("item"), F.lit(item))
            for family, items in families.items()
            for item in items
        ]
    )
    used = F.transform("itemset", lambda x: family_of(x, families))
    return level.select(
        *keys, "itemset", F.explode(F.filter(vocab, lambda v: ~F.array_contains(used, v["family"]))).alias("v")
    ).select(*keys, F.sort_array(F.concat("itemset", F.array(F.col("v")["item"]))).alias("itemset"))


def levelwise(
    weighted: DataFrame,
    keys: Sequence[str],
    candidates: str,
    min_support: float,
    policy: str,
    max_len: int | None = 4,
    families: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Level-wise Apriori. Returns every counted itemset ``(keys, level, itemset, freq, frequent)``.

    Level 1 holds all occurring items; level k (2 to ``max_len``, or without end for None) holds the candidates built from the
    frequent itemsets of level k-1, by ``'union'`` or ``'extension'``. Counts of 0 are kept for
    candidates no transaction contains. Narrow transactions list their own subsets; where some are
    wider than ``LISTED_ITEMS``, the candidates are counted from bitmaps of their items instead.
    """
    keys = list(keys)
    sizes = group_sizes(weighted, keys)
    wide = (sizes.agg(F.max("width")).first()[0] or 0) > LISTED_ITEMS
    level = _frequent(single_items(weighted, keys), sizes, keys, min_support, policy)
    level = materialize(level.withColumn("level", F.lit(1)))
    levels = [level]
    for k in count(2) if max_len is None else range(2, max_len + 1):
        frequent = level.where("frequent").select(*keys, "itemset")
        if frequent.isEmpty():
            break
        if candidates == "union":
            generated, members = union_candidates(frequent, keys), 2
        elif candidates == "extension":
            generated, members = extension_candidates(frequent, keys, families), 1
        else:
            raise ValueError("candidates must be 'union' or 'extension'")
        if wide:
            reached = generated.groupBy(*keys, "itemset").count().where(F.col("count") >= members)
            counted = count_contained(weighted, reached, keys)
        else:
            counted = count_generated(weighted, generated, keys, [k], members)
        level = materialize(_frequent(counted, sizes, keys, min_support, policy).withColumn("level", F.lit(k)))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(*keys, F.col("level").cast("int").alias("level"), "itemset", "freq", "frequent")


def self_join(weighted, keys, min_support=0.6, policy="floor_gt", max_len=4) -> DataFrame:
    """Frequent itemsets by level-wise Apriori with union candidates."""
    all_levels = levelwise(weighted, keys, "union", min_support, policy, max_len)
    return all_levels.where("frequent").select(*keys, "itemset", "freq")


def extension(weighted, keys, min_support=0.6, policy="ratio_ge", max_len=4, families=None) -> DataFrame:
    """Frequent itemsets by level-wise Apriori with family-extension candidates."""
    all_levels = levelwise(weighted, keys, "extension", min_support, policy, max_len, families)
    return all_levels.where("frequent").select(*keys, "itemset", "freq")


def mllib_fpgrowth(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets of unweighted baskets ``(items)`` with ``pyspark.ml`` FP-growth.

    MLlib keeps an itemset when ``freq >= ceil(min_support * n)``. Items must be distinct within
    a basket; the output is ``(itemset, freq)`` with sorted itemsets.
    """
    from pyspark.ml.fpm import FPGrowth

    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(F.array_distinct("items").alias("items")))
    return model.freqItemsets.select(F.sort_array("items").alias("itemset"), F.col("freq").cast("bigint").alias("freq"))


def mine(weighted: DataFrame, keys: Sequence[str], method: str, min_support: float = 0.6,
         policy: str | None = None, max_len: int | None = 4) -> DataFrame:
    """Frequent itemsets by the named method, with that method's default policy unless given."""
    policy = policy or DEFAULT_POLICY[method]
    if method == "exhaustive":
        return exhaustive(weighted, keys, min_support, policy, max_len)
    if method == "self_join":
        return self_join(weighted, keys, min_support, policy, max_len)
    if method == "extension":
        return extension(weighted, keys, min_support, policy, max_len)
    if method == "pattern_growth":
        return pattern_growth(weighted, keys, min_support, policy, max_len)
    raise ValueError(f"unknown mining method {method!r}")
