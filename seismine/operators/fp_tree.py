"""Frequent itemsets by FP-growth: one shuffle deals the transactions to the items that they end in.

The frequent items of a group of transactions are ordered from frequent to rare. Every itemset then has
one last item, and all it needs are the parts of transactions before that item. These parts are sent to the
item, where a prefix tree merges what they share and is mined on its own. An item with more parts than one
task should hold is taken a step further first: its parts are dealt again, to pairs of items, and so on.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from seismine.operators.support import least_count
from seismine.session import materialize

#: Parts of transactions that one task mines, at most.
TREE_ROWS = 500_000


class _Node:
    __slots__ = ("item", "parent", "weight", "children")

    def __init__(self, item: str | None, parent: _Node | None):
        self.item, self.parent, self.weight, self.children = item, parent, 0, {}

    def path(self) -> list[str]:
        """The items above this node, from the top."""
        items, node = [], self.parent
        while node.parent:
            items.append(node.item)
            node = node.parent
        return items[::-1]


def grow(rows: list[tuple[list[str], int]], least: int, longest: float) -> Iterator[tuple[list[str], int]]:
    """Each itemset of up to ``longest`` items whose weight in ``rows`` is at least ``least``, with that weight.

    ``rows`` are weighted lists of distinct items, all in the same order.
    """
    if longest < 1:
        return
    weights: Counter = Counter()
    for items, weight in rows:
        for item in items:
            weights[item] += weight
    top, places = _Node(None, None), defaultdict(list)
    for items, weight in rows:
        node = top
        for item in items:
            if weights[item] >= least:
                if item not in node.children:
                    node.children[item] = _Node(item, node)
                    places[item].append(node.children[item])
                node = node.children[item]
                node.weight += weight
    for item, nodes in places.items():
        yield [item], weights[item]
        for before, weight in grow([(n.path(), n.weight) for n in nodes], least, longest - 1):
            yield [*before, item], weight


def _frequent_order(weighted: DataFrame, keys: list[str], min_support: float, policy: str) -> DataFrame:
    """``(keys, least, order)``: the count that makes an itemset frequent, and the frequent items, most frequent first."""
    # The null beside the items counts the transactions themselves.
    marked = F.explode(F.concat("items", F.array(F.lit(None).cast("string"))))
    counts = weighted.select(*keys, marked.alias("item"), "weight").groupBy(*keys, "item").agg(F.sum("weight").cast("bigint").alias("freq"))
    groups = counts.groupBy(*keys).agg(
        F.max(F.when(F.col("item").isNull(), F.col("freq"))).alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("item").isNotNull(), F.struct((-F.col("freq")).alias("rank"), "item")))).alias("ranked"),
    )
    groups = groups.withColumn("least", least_count(F.col("n"), min_support, policy))
    return groups.select(*keys, "least", F.filter("ranked", lambda r: -r["rank"] >= F.col("least"))["item"].alias("order"))


def _dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each item of each ``before``: the itemset that it makes, and what comes before it."""
    each = rows.select(*keys, "least", "itemset", "before", "weight", F.posexplode("before").alias("at", "item"))
    return each.select(*keys, "least", F.concat(F.array("item"), "itemset").alias("itemset"), F.slice("before", 1, F.col("at")).alias("before"), "weight")


def pattern_growth(
    weighted: DataFrame,
    keys: Sequence[str],
    min_support: float = 0.6,
    policy: str = "ceil_ge",
    max_len: int | None = None,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Frequent itemsets of any size, or up to ``max_len`` items, of each group of weighted transactions.

    Returns ``(keys, itemset, freq)`` with sorted itemsets. Items must be distinct in a transaction; null
    items are ignored. A task never holds more than ``tree_rows`` parts of transactions.
    """
    keys = list(keys)
    longest = float("inf") if max_len is None else max_len
    group = [*keys, "itemset"]
    schema = pa.schema([*[(k, to_arrow_type(weighted.schema[k].dataType)) for k in keys], ("itemset", pa.list_(pa.string())), ("freq", pa.int64())])

    def mine(key: tuple, table: pa.Table) -> pa.Table:
        own, least = key[-1].as_py(), table["least"][0].as_py()
        rows = list(zip(table["before"].to_pylist(), table["weight"].to_pylist(), strict=True))
        total = sum(weight for _, weight in rows)
        found = [(own, total), *(([*before, *own], n) for before, n in grow(rows, least, longest - len(own)))] if total >= least else []
        columns = [pa.array([k.as_py()] * len(found), f.type) for k, f in zip(key, schema, strict=False)][:-1]
        itemsets, freqs = [sorted(i) for i, _ in found], [n for _, n in found]
        return pa.Table.from_arrays([*columns, pa.array(itemsets, schema.field("itemset").type), pa.array(freqs, pa.int64())], schema=schema)

    kinds = ", ".join(f"`{k}` {weighted.schema[k].dataType.simpleString()}" for k in keys)
    mined = lambda rows: materialize(rows.groupBy(*group).applyInArrow(mine, f"{kinds}, itemset array<string>, freq bigint"))

    ordered = weighted.join(_frequent_order(weighted, keys, min_support, policy), keys)
    whole = ordered.select(*keys, "least", F.array().cast("array<string>").alias("itemset"), F.array_intersect("order", "items").alias("before"), "weight")
    rows = _dealt(whole, keys)
    if weighted.count() <= tree_rows:
        return mined(rows)
    out = []
    while True:
        rows = materialize(rows.groupBy(*group, "before").agg(F.sum("weight").alias("weight"), F.first("least").alias("least")))
        sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("parts"), F.sum("weight").cast("bigint").alias("freq"), F.first("least").alias("enough"))
        sizes = materialize(sizes.where("freq >= enough"))
        small, large = sizes.where(F.col("parts") <= tree_rows), sizes.where(F.col("parts") > tree_rows)
        out.append(mined(rows.join(small, group, "left_semi")))
        out.append(large.select(*keys, F.sort_array("itemset").alias("itemset"), "freq"))
        longer = large if max_len is None else large.where(F.size("itemset") < max_len)
        if longer.isEmpty():
            break
        rows = _dealt(rows.join(longer, group, "left_semi"), keys)
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    return found
