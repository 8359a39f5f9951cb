"""Sharding by a k-d tree over document metadata, with shards of near equal bytes.

The tree is grown top-down: every node is split across its widest dimension at the weighted median
(weights are bytes), until a leaf holds the target size. One histogram per round, summed by Spark
for all nodes of a level at once, narrows the medians down; the driver sees only those sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismine.session import materialize
from seismine.sources.tables import read_table

BINS = 512
ROUNDS = 5
#: Coordinates closer than this are not told apart.
NARROWEST = 1e-12
#: Rows that are numbered together when rows get their place in a shard.
SLICE_ROWS = 20_000


@dataclass
class Node:
    """A box of the metadata space that is to hold ``leaves`` shards."""

    leaves: int
    box: list[tuple[float, float]]
    shard: int = 0
    dim: int = 0
    cut: float = 0.0
    sides: list[Node] = field(default_factory=list)


def _spread(name: str, id_col: str) -> Column:
    """A fixed number from 0 to 1 for each document, which orders documents with equal metadata."""
    return F.pmod(F.xxhash64(F.lit(name), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)


def _leaf_expression(node: Node, value: Callable[[Node], Column], axes: list[Column]) -> Column:
    """``value`` of the leaf that a row falls into."""
    if not node.sides:
        return value(node)
    low, high = (_leaf_expression(side, value, axes) for side in node.sides)
    return F.when(axes[node.dim] < node.cut, low).otherwise(high)


def _leaves(node: Node) -> list[Node]:
    return [leaf for side in node.sides for leaf in _leaves(side)] if node.sides else [node]


def _find_medians(points: DataFrame, root: Node, nodes: list[Node]) -> None:
    """Set the cut of each of ``nodes`` so that its low side holds that side's share of the node's bytes.

    Each round sums the bytes in the bins of the span that still holds the median, then narrows the
    span to the bin where the sum passes the goal.
    """
    number = {id(n): i for i, n in enumerate(nodes)}
    axes = [F.col("coordinates")[i] for i in range(len(root.box))]
    points = points.withColumn("node", _leaf_expression(root, lambda n: F.lit(number.get(id(n), -1)), axes)).where("node >= 0")
    of_node = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("node") + 1)
    x = F.element_at("coordinates", of_node([n.dim + 1 for n in nodes]))
    spans = [n.box[n.dim] for n in nodes]
    for _ in range(ROUNDS):
        low, high = of_node([lo for lo, _ in spans]), of_node([hi for _, hi in spans])
        place = F.greatest(F.lit(-1), F.least(F.lit(BINS), F.floor((x - low) / F.greatest(high - low, F.lit(NARROWEST)) * BINS)))
        sums = points.groupBy("node", place.alias("bin")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
        settled = True
        for i, node in enumerate(nodes):
            bins = sorted((r["bin"], r["bytes"], r["rows"]) for r in sums if r["node"] == i)
            goal = sum(size for _, size, _ in bins) * (node.leaves // 2) / node.leaves
            done = 0
            for at, size, rows in bins:
                if done + size < goal:
                    done += size
                    continue
                lo, hi = spans[i]
                if 0 <= at < BINS and hi - lo > NARROWEST:
                    width = (hi - lo) / BINS
                    spans[i] = lo, hi = lo + at * width, lo + (at + 1) * width
                    settled &= rows <= 1
                # The rows in the last bin go to the side that they unbalance less.
                node.cut = hi if done + size - goal < goal - done else lo
                break
        if settled:
            break


def kd_shards(docs: DataFrame, target_bytes: float, id_col: str = "doc_id", size_col: str = "size", categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``docs`` with an int column ``shard``: the leaf of a k-d tree over size and ``categories``.

    The number of shards is the total of ``size_col`` over ``target_bytes``, rounded. Documents with
    equal metadata, such as those of one very large source, are told apart by a hash of the id, so
    any group can be split; only rows with an equal id always share a shard. Null categories are a
    value of their own. An empty table stays empty. ``docs`` should be stored: it is read once for
    each histogram.
    """
    axes = [F.log2(F.col(size_col) + 1 + _spread("size", id_col))]
    axes += [(F.pmod(F.xxhash64(F.lit(c), F.col(c)), F.lit(1 << 20)) + _spread(c, id_col)) / float(1 << 20) for c in categories]
    points = docs.select(F.col(size_col).alias("size"), F.array(*axes).alias("coordinates"))
    span = lambda i: F.array(F.min(F.col("coordinates")[i]), F.max(F.col("coordinates")[i]))
    ends = points.agg(F.sum("size").alias("total"), F.array(*[span(i) for i in range(len(axes))]).alias("box")).first()
    if not ends["total"]:
        return docs.withColumn("shard", F.lit(0))
    box = [(lo, hi + 1e-9) for lo, hi in ends["box"]]
    full = [hi - lo for lo, hi in box]
    root = Node(max(1, round(ends["total"] / target_bytes)), box)
    while open_nodes := [n for n in _leaves(root) if n.leaves > 1]:
        for node in open_nodes:
            node.dim = max(range(len(axes)), key=lambda i: (node.box[i][1] - node.box[i][0]) / full[i])
            node.cut = sum(node.box[node.dim]) / 2
        _find_medians(points, root, open_nodes)
        for node in open_nodes:
            lo, hi = node.box[node.dim]
            halves = (node.leaves // 2, (lo, node.cut)), (node.leaves - node.leaves // 2, (node.cut, hi))
            node.sides = [Node(k, [*node.box[: node.dim], span, *node.box[node.dim + 1 :]]) for k, span in halves]
    for i, leaf in enumerate(_leaves(root)):
        leaf.shard = i
    return docs.withColumn("shard", _leaf_expression(root, lambda n: F.lit(n.shard), axes))


def number_rows(rows: DataFrame, group: str, id_col: str, name: str = "slot", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``, whatever the size of a group.

    Groups are cut into slices by a hash of the id; each slice is numbered on its own and starts
    where the slices before it end.
    """
    slices = max(1, math.ceil(rows.count() / slice_rows))
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(id_col), F.lit(slices)))
    counts = cut.groupBy(group, "_slice").count()
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.select(group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(id_col)) - 1
    return cut.withColumn("_within", within).join(starts, [group, "_slice"]).select(*rows.columns, (F.col("_start") + F.col("_within")).cast("long").alias(name))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes, each with neighbours in metadata."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    ))
    total = sized.agg(F.sum("size")).first()[0] or shards
    placed = materialize(kd_shards(sized, total / shards))
    return number_rows(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
