"""Itemset algebra on ``array<string>`` columns.

Spark has no set type, so an itemset is an array that is always sorted ascending, without
repeats and without NULLs. Every function here keeps that invariant and is a built-in
higher-order expression, evaluated inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

def empty_itemset() -> Column:
    """The empty itemset literal."""
    return F.array().cast("array<string>")


def normalize(items: Column) -> Column:
    """Sorted, duplicate-free, NULL-free copy of an array."""
    return F.sort_array(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def combinations(items: Column, k: int) -> Column:
    """All size-``k`` combinations of a sorted, duplicate-free array, each one sorted.

    Built level by level: every combination is extended only with items greater than its last
    item, so each subset is produced once and the output has exactly C(n, k) elements.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    if k == 0:
        return F.array(empty_itemset())
    combos = F.transform(items, lambda x: F.array(x))
    for _ in range(k - 1):
        combos = F.flatten(
            F.transform(
                combos,
                lambda c: F.transform(
                    F.filter(items, lambda x: x > F.element_at(c, -1)),
                    lambda x: F.concat(c, F.array(x)),
                ),
            )
        )
    return combos


def subsets(items: Column, sizes: Iterable[int]) -> Column:
    """All subsets of the given sizes (each sorted), concatenated in size order."""
    parts = [combinations(items, k) for k in sorted(set(sizes))]
    if not parts:
        return F.array().cast("array<array<string>>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def contains_all(container: Column, itemset: Column) -> Column:
    """True when every item of ``itemset`` is in ``container``."""
    return F.size(F.array_except(itemset, container)) == 0


def union(a: Column, b: Column) -> Column:
    """Sorted union of two itemsets."""
    return F.sort_array(F.array_union(a, b))


def render(itemset: Column) -> Column:
    """Items sorted ascending and joined by ', ', the text form used in rule files."""
    return F.array_join(F.sort_array(itemset), ", ")


def parse_item_list(text: Column) -> Column:
    """Split comma-separated item text into an itemset: items trimmed, empty ones dropped."""
    parts = F.transform(F.split(text, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.sort_array(F.array_distinct(F.filter(parts, lambda x: x != "")))
