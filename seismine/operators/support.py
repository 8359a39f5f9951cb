"""Support counting and minimum-support policies.

Counting never pairs every transaction with every candidate. Each weighted transaction lists
its own subsets of the sizes asked for (restricted to items that occur in some candidate of
its group), and the subsets are equi-joined to the candidates on ``(keys, itemset)``. The
aggregation is partial on the map side, so a hot itemset or group does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismine.functions.itemsets import subsets

# Minimum-support boundary rules. With n the group size and s the minimum support:
#   floor_ge: freq >= floor(s * n)    floor_gt: freq > floor(s * n)
#   ratio_ge: freq / n >= s           ceil_ge:  freq >= ceil(s * n)
POLICIES = ("floor_ge", "floor_gt", "ratio_ge", "ceil_ge")


def support_predicate(freq: Column, n: Column, min_support: float, policy: str) -> Column:
    """Whether an itemset of count ``freq`` in a group of ``n`` is frequent under ``policy``.

    Products and quotients are in double precision, so the boundaries fall exactly where the
    policy's arithmetic puts them (``0.6 * n`` may be slightly above or below an integer).
    """
    s = F.lit(float(min_support))
    n_d = n.cast("double")
    if policy == "floor_ge":
        return freq >= F.floor(s * n_d)
    if policy == "floor_gt":
        return freq > F.floor(s * n_d)
    if policy == "ratio_ge":
        return freq.cast("double") / n_d >= s
    if policy == "ceil_ge":
        return freq >= F.ceil(s * n_d)
    raise ValueError(f"unknown support policy {policy!r}; expected one of {POLICIES}")


def least_count(n: Column, min_support: float, policy: str) -> Column:
    """The smallest count, 1 or more, that :func:`support_predicate` takes as frequent in a group of ``n``."""
    near = F.ceil(F.lit(float(min_support)) * n.cast("double"))
    # Rounding can move a policy's boundary by one.
    tried = [F.greatest(near + F.lit(i), F.lit(1)) for i in (-1, 0, 1)]
    return F.coalesce(*[F.when(support_predicate(f, n, min_support, policy), f) for f in tried]).cast("bigint")


def count_all_subsets(weighted: DataFrame, keys: Sequence[str], max_len: int) -> DataFrame:
    """``(keys, itemset, freq)`` for every non-empty subset of size <= ``max_len`` that occurs.

    The exhaustive count: each transaction contributes all its subsets (2^size - 1 of them for
    size <= max_len), then one aggregation sums their weights.
    """
    exploded = weighted.select(
        *keys, F.explode(subsets(F.col("items"), range(1, max_len + 1))).alias("itemset"), "weight"
    )
    return exploded.groupBy(*keys, "itemset").agg(F.sum("weight").cast("bigint").alias("freq"))


def count_label_sets(labelled: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``(keys, itemset, freq)`` for every set of labels that takes at most one from each of ``columns``.

    Where each family of labels has a column of its own, a cube over these columns counts all sets, without
    building any per row. The rows are first reduced to one for each combination, so the cube multiplies
    only those. The empty itemset counts the rows of its group. A NULL label is not part of any set.
    """
    keys, columns = list(keys), list(columns)
    reduced = labelled.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("weight"))
    sets = [[*keys, *some] for size in range(len(columns) + 1) for some in combinations(columns, size)]
    # A column that is absent from a grouping set is NULL there, and so is a NULL label: leave the latter out.
    known = [F.when((F.grouping(c) == 1) | F.col(c).isNotNull(), True) for c in columns]
    cube = reduced.groupingSets([[F.col(c) for c in s] for s in sets], *keys, *columns).agg(
        F.sum("weight").cast("bigint").alias("freq"), F.array_size(F.array_compact(F.array(*known))).alias("known")
    )
    itemset = F.sort_array(F.array_compact(F.array(*columns)))
    return cube.where(F.col("known") == len(columns)).select(*keys, itemset.alias("itemset"), "freq")


def _subset_rows(weighted: DataFrame, keys: Sequence[str], sizes: Sequence[int], universe: DataFrame | None) -> DataFrame:
    """``(keys, itemset, weight)``: every subset of the given sizes of each weighted transaction,
    after cutting the transaction down to its group's ``universe`` of items when one is given."""
    items = F.col("items")
    if universe is not None:
        weighted = weighted.join(universe, list(keys), "left")
        items = F.sort_array(F.array_intersect("items", F.coalesce("universe", F.array().cast("array<string>"))))
    return weighted.select(*keys, F.explode(subsets(items, sizes)).alias("itemset"), "weight")


def count_generated(
    weighted: DataFrame,
    generated: DataFrame,
    keys: Sequence[str],
    sizes: Sequence[int],
    min_members: int = 1,
    restrict: bool = True,
) -> DataFrame:
    """Count candidates given as generated rows ``(keys, itemset)``, one row per way of reaching them.

    Returns ``(keys, itemset, freq)`` for the itemsets generated at least ``min_members`` times,
    ``freq`` being the weight of transactions of the group that contain the itemset (0 allowed).
    Candidate rows and the transactions' own subsets of the same sizes are reduced together in one
    aggregation (partial on the map side), so counting takes a single shuffle and no join.
    """
    keys = list(keys)
    sizes = sorted(set(int(s) for s in sizes)) or [0]
    universe = None
    if restrict:
        universe = (
            generated.select(*keys, F.explode("itemset").alias("item"))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("item")).alias("universe"))
        )
    wanted = generated.select(*keys, "itemset", F.lit(1).alias("members"), F.lit(0).cast("bigint").alias("weight"))
    seen = _subset_rows(weighted, keys, sizes, universe).select(
        *keys, "itemset", F.lit(0).alias("members"), F.col("weight").cast("bigint").alias("weight")
    )
    reduced = wanted.unionByName(seen).groupBy(*keys, "itemset").agg(
        F.sum("members").alias("members"), F.sum("weight").cast("bigint").alias("freq")
    )
    return reduced.where(F.col("members") >= min_members).select(*keys, "itemset", "freq")


def count_contained(weighted: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, itemset, freq)`` for every distinct candidate, counted by intersecting bitmaps of its items.

    For each item and block of up to 32,768 transactions, a bitmap marks the transactions that hold the item.
    So a candidate costs a few bitmaps per block, not a row for every transaction that holds it, however wide
    the transactions are. A weight is the sum of its binary digits, each of which has bitmaps of its own.
    Candidates must not be empty. ``weighted`` must be checkpointed, as its rows are numbered where they lie.
    """
    keys = list(keys)
    candidates = candidates.select(*keys, "itemset").distinct()
    members = candidates.select(*keys, "itemset", F.explode("itemset").alias("item"))
    digits = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda digit: F.getbit("weight", digit) == 1)
    # Sorted, a block holds few groups and digits. Numbers of different tasks never share a block.
    rows = weighted.select(*keys, "items", F.explode(digits).alias("digit")).sortWithinPartitions(*keys, "digit")
    held = rows.withColumn("number", F.monotonically_increasing_id() + 1).select(*keys, "digit", "number", F.explode("items").alias("item"))
    held = held.join(members.select(*keys, "item").distinct(), [*keys, "item"], "left_semi")
    place = [*keys, "digit", "block"]
    bits = held.groupBy(*keys, "digit", F.bitmap_bucket_number("number").alias("block"), "item").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )
    # Laid out by block, bitmaps are intersected where they lie.
    joint = bits.repartition("block").join(members, [*keys, "item"]).groupBy(*place, "itemset").agg(
        F.bitmap_and_agg("bits").alias("bits"), F.count(F.lit(1)).alias("found")
    )
    weight = F.call_function("shiftleft", F.bitmap_count("bits"), F.col("digit"))
    counted = joint.where(F.col("found") == F.size("itemset")).select(*keys, "itemset", weight.alias("weight"))
    # Candidates that no transaction holds stay, with a count of 0.
    counted = counted.unionByName(candidates.withColumn("weight", F.lit(0).cast("bigint")))
    return counted.groupBy(*keys, "itemset").agg(F.sum("weight").cast("bigint").alias("freq"))


def count_itemsets(
    weighted: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    sizes: Sequence[int] | None = None,
    restrict: bool = True,
) -> DataFrame:
    """``(keys, itemset, freq)`` for every distinct candidate ``(keys, itemset)``: the weight of
    transactions of its group that contain the whole itemset (0 when none do).

    ``sizes`` are the itemset sizes present among the candidates; when not given they are read
    with one small query. The empty itemset counts every transaction of its group. With
    ``restrict`` (for wide transactions) each transaction is first cut down to the items of its
    group's candidates, so it lists far fewer subsets; narrow transactions skip that.
    """
    if sizes is None:
        sizes = [r[0] for r in candidates.select(F.size("itemset")).distinct().collect()]
    return count_generated(weighted, candidates.select(*keys, "itemset"), keys, sizes, 1, restrict)
