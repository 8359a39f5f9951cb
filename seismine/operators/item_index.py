"""An index of baskets by item, from which the support of any new itemset is counted without the baskets.

Baskets are numbered from 1 without gaps. For each item and each block of 32,768 baskets the index holds one
bitmap, whose set bits are the baskets with that item. The baskets that hold a whole itemset are the
intersection of its items' bitmaps, so counting costs the same however wide the baskets are. To count
within groups, give each basket its group as one more item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismine.session import materialize

# monotonically_increasing_id puts the task above this bit and the row's place in the task below it.
TASK_SHIFT = 33


def _numbered(baskets: DataFrame) -> DataFrame:
    """``(items, number)``, numbered from 1 without gaps, as Spark's bitmap functions count.

    The first numbers are stored, since a task that runs again could meet its rows in another order.
    """
    stored = materialize(baskets.select("items", F.monotonically_increasing_id().alias("id")))
    stored = stored.withColumn("task", F.shiftright("id", TASK_SHIFT))
    tasks = stored.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    # One row per task: few enough for a single running sum.
    starts = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    place = F.col("id") - F.shiftleft("task", TASK_SHIFT) + 1
    return stored.join(starts, "task").select("items", (F.col("start") + place).alias("number"))


def index_items(baskets: DataFrame) -> DataFrame:
    """The index ``(block, item, bits)`` of baskets ``(items)``; NULL items and empty baskets are not in it.

    Checkpointed and laid out by block, so that later counts intersect bitmaps where they lie.
    """
    held = _numbered(baskets).select(F.explode("items").alias("item"), "number").where(F.col("item").isNotNull())
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    index = held.groupBy(F.bitmap_bucket_number("number").alias("block"), "item").agg(bits)
    return materialize(index.repartition("block"))


def count_indexed(index: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(itemset, freq)`` for every distinct candidate ``(itemset)``: baskets that hold all its items, 0 allowed.

    The items of a candidate must be distinct, and at least one.
    """
    candidates = candidates.select("itemset").distinct()
    members = candidates.select("itemset", F.explode("itemset").alias("item"))
    joint = index.join(members, "item").groupBy("block", "itemset").agg(
        F.bitmap_and_agg("bits").alias("bits"), F.count(F.lit(1)).alias("found")
    )
    counted = joint.where(F.col("found") == F.size("itemset")).select("itemset", F.bitmap_count("bits").alias("freq"))
    # Candidates with an item that no basket holds stay, with a count of 0.
    counted = counted.unionByName(candidates.withColumn("freq", F.lit(0).cast("bigint")))
    return counted.groupBy("itemset").agg(F.sum("freq").cast("bigint").alias("freq"))
