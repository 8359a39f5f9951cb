"""Connected components of a graph of any size, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismine.session import materialize


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of ``u`` and its neighbours."""
    least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = pairs.join(least, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    both = F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
    return linked.select(both.alias("e")).select("e.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that can be reached) for all nodes of ``edges``.

    ``edges`` has the columns ``u`` and ``v`` of one ordered type, without nulls. Each round links all
    neighbours of a node to the smallest one, first the larger neighbours, then the smaller; the rounds
    end when every node points at its root. Nodes without an edge to another don't appear.
    """
    proper = lambda e: e.where("u != v").distinct()
    edges = materialize(proper(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))))
    state = None
    while True:
        mirrored = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(proper(_star(proper(_star(mirrored, larger_only=True)), larger_only=False)))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now
