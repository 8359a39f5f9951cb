"""A Merkle manifest of a dataset: one root hash for all rows, and a short proof for each of them.

Rows are leaves in the order of their ids, with one tree for each group, and the groups' roots are the
leaves of one more tree. Every parent keeps a copy of its SHA-256 state before each child's slot. To
check a row that someone presents, folding takes up the state before the row's slot, adds the presented
hash and only the siblings to its right, and goes on like this up to the root.

Trees of any size are built in blocks of equal height. A block's root is a node of the next layer of
blocks, and what lies above a block comes back to it as a path of siblings, so no task sees more than
one block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from seismine.llm.storage import stored

#: Nodes that become one parent.
FANOUT = 2
#: Nodes of a block, at most.
BLOCK_NODES = 4096

#: For each level above a node, the hashes of its siblings on the left and on the right, joined.
PATH = "array<struct<left:string,right:string>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """The SHA-256, as hex text, of all fields: each is its length in bytes, ``:`` and its text, or ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


class Block:
    """The levels above some nodes, with a hash state for each slot of each parent.

    ``height`` is the number of levels; without it they go on until one node is left.
    """

    def __init__(self, nodes: list[str], fanout: int = FANOUT, height: int | None = None):
        self.fanout = fanout
        self.levels: list[tuple[list[str], list]] = []
        while len(nodes) > 1 if height is None else len(self.levels) < height:
            states, parents = [], []
            for first in range(0, len(nodes), fanout):
                state = sha256()
                for child in nodes[first : first + fanout]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0]

    def path(self, slot: int) -> list[tuple[str, str]]:
        """The siblings of node ``slot`` and of its ancestors."""
        out = []
        for nodes, _ in self.levels:
            first = slot - slot % self.fanout
            out.append(("".join(nodes[first:slot]), "".join(nodes[slot + 1 : first + self.fanout])))
            slot //= self.fanout
        return out

    def fold(self, slot: int, node: str) -> str:
        """The block's top node if ``node`` stood in ``slot``."""
        for nodes, states in self.levels:
            state = states[slot].copy()
            state.update(node.encode())
            state.update("".join(nodes[slot + 1 : slot - slot % self.fanout + self.fanout]).encode())
            node = state.hexdigest()
            slot //= self.fanout
        return node


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, their place in the order of their ``tree``, and ``nodes``, the tree's size.

    Rows are range-partitioned, so a tree of any size is numbered by many tasks.
    """
    spread = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = stored(spread.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)))
    parts = placed.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row for each partition that holds a part of the tree.
    all_parts = Window.partitionBy(tree)
    before = all_parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(tree, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(all_parts).alias("nodes"))
    joined = placed.join(starts, [tree, "_part"])
    return joined.withColumn("number", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _height(fanout: int, block_nodes: int) -> int:
    height = 1
    while fanout ** (height + 1) <= block_nodes:
        height += 1
    return height


def _blocks(table: pa.Table, fanout: int, height: int) -> tuple[pa.Table, Block]:
    """The nodes of one block in their order, and the block over them."""
    table = table.sort_by("number")
    lone = table["nodes"][0].as_py() <= fanout**height
    return table, Block(table["digest"].to_pylist(), fanout, None if lone else height)


def _layers(nodes: DataFrame, fanout: int, height: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``number``, ``nodes``, ``digest``) and the layers above, up to one node for each tree."""
    size = fanout**height
    kinds = {"tree": pa.string(), "number": pa.int64(), "nodes": pa.int64(), "digest": pa.string()}

    def top(table: pa.Table) -> pa.Table:
        table, block = _blocks(table, fanout, height)
        row = table["tree"][0].as_py(), table["number"][0].as_py() // size, -(-table["nodes"][0].as_py() // size), block.top
        return pa.Table.from_pylist([dict(zip(kinds, row, strict=True))], schema=pa.schema(kinds))

    layers = [nodes]
    while True:
        keyed = layers[-1].select(*kinds, F.floor(F.col("number") / size).alias("block"))
        layers.append(stored(keyed.groupBy("tree", "block").applyInArrow(top, "tree string, number bigint, nodes bigint, digest string")))
        if layers[-1].where("nodes > 1").isEmpty():
            return layers


def _paths(layers: list[DataFrame], above: DataFrame, fanout: int, height: int) -> DataFrame:
    """``tree``, ``number`` and ``path`` of the blocks that hold the lowest layer.

    ``above`` has the paths of the highest layer's nodes, one for each tree.
    """
    size = fanout**height
    schema = pa.schema([("tree", pa.string()), ("number", pa.int64()), ("path", _PATH)])

    def extend(table: pa.Table, parent: pa.Table) -> pa.Table:
        table, block = _blocks(table, fanout, height)
        rest = [(p["left"], p["right"]) for p in parent["path"][0].as_py()]
        paths = [[{"left": x, "right": y} for x, y in block.path(i) + rest] for i in range(table.num_rows)]
        return pa.Table.from_arrays([table["tree"], table["number"], pa.array(paths, _PATH)], schema=schema)

    for layer in layers[-2:0:-1]:
        keyed = layer.select("*", F.floor(F.col("number") / size).alias("block"))
        parents = above.withColumnRenamed("number", "block")
        both = keyed.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block"))
        above = both.applyInArrow(extend, f"tree string, number bigint, path {PATH}")
    return above


def build_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", presented_col: str | None = None, fanout: int = FANOUT, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """One row per row of ``rows``: where it stands in the manifest, and what proves it.

    ``leaf_col`` holds each row's hash as hex text (see :func:`row_digest`). Within a group the leaves
    ascend by id, null ids first; rows with equal ids go by their hash. Every ``fanout`` nodes in a row,
    and the fewer left at the end, become the hash of their joined text, until one is left. The groups'
    roots, in the order of the groups' text with null first, become one root in the same way. Columns:
    the id, ``leaf``, ``subroot``, ``root``, ``position`` (the leaf's number in its group), ``proof`` (the
    hashes of all siblings up to the root, joined) and ``folded_root``: the root that follows from the
    row's hash in ``presented_col`` and the siblings on record. Where that is null or not given, the leaf
    itself is folded. An empty table has an empty manifest. Other columns are not read.
    """
    height = _height(fanout, block_nodes)
    size = fanout**height
    # A mark before each name keeps null apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    presented = F.col(presented_col) if presented_col else F.lit(None).cast("string")
    leaves = stored(rows.select(F.col(id_col).alias("id"), tree.alias("tree"), F.col(leaf_col).alias("digest"), presented.alias("presented")))
    leaves = stored(_numbered(leaves, "tree", ["id", "digest"]))
    layers = _layers(leaves, fanout, height)

    subroots = stored(layers[-1].select(F.col("tree").alias("group"), F.lit("").alias("tree"), "digest"))
    over_groups = _numbered(subroots, "tree", ["group"])
    over_groups = stored(over_groups)
    upper = _layers(over_groups, fanout, height)
    root = upper[-1].first()
    no_path = upper[-1].select("tree", F.lit(0).cast("bigint").alias("number"), F.array().cast(PATH).alias("path"))
    # The groups' roots are themselves the lowest layer here, so one more step leads down to them.
    group_paths = _paths([over_groups, *upper], no_path, fanout, height).join(over_groups.select("group", "number", F.col("digest").alias("subroot")), "number")
    above = group_paths.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("number"), "path", "subroot")
    blocks = _paths(layers, above.drop("subroot"), fanout, height).join(above.select("tree", "subroot"), "tree")

    id_type = rows.schema[id_col].dataType
    text = ["leaf", "subroot", "root", "proof", "folded_root"]
    schema = pa.schema([(id_col, to_arrow_type(id_type)), ("position", pa.int64()), *[(n, pa.string()) for n in text]])

    def prove(table: pa.Table, parent: pa.Table) -> pa.Table:
        table, block = _blocks(table, fanout, height)
        rest = [(p["left"], p["right"]) for p in parent["path"][0].as_py()]
        # Above the block, too, each level's state before the node's slot is made once and then copied.
        states = [(sha256(left.encode()), right.encode()) for left, right in rest]
        rest_proof = "".join(left + right for left, right in rest)
        proofs, folded = [], []
        for slot, (leaf, shown) in enumerate(zip(table["digest"].to_pylist(), table["presented"].to_pylist(), strict=True)):
            proofs.append("".join(left + right for left, right in block.path(slot)) + rest_proof)
            node = block.fold(slot, shown or leaf)
            for before, right in states:
                state = before.copy()
                state.update(node.encode())
                state.update(right)
                node = state.hexdigest()
            folded.append(node)
        same = lambda value: pa.array([value] * table.num_rows, pa.string())
        columns = [table["id"], table["number"], table["digest"], same(parent["subroot"][0].as_py()), same(root["digest"]), pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        return pa.Table.from_arrays(columns, schema=schema)

    keyed = leaves.select("*", F.floor(F.col("number") / size).alias("block"))
    both = keyed.groupBy("tree", "block").cogroup(blocks.withColumnRenamed("number", "block").groupBy("tree", "block"))
    return both.applyInArrow(prove, f"`{id_col}` {id_type.simpleString()}, position bigint, " + ", ".join(f"{n} string" for n in text))


def audit_documents(docs: DataFrame, presented: dict[str, Column], fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """The manifest of ``docs``, and whether each document, as presented, still belongs to it.

    ``presented`` gives the present values of those ``fields`` that may have changed since the manifest
    was made. Columns as in :func:`build_manifest`, and ``verified``: whether the presented row folds to the root.
    """
    changed = F.lit(False)
    for name, value in presented.items():
        changed |= ~F.col(name).eqNullSafe(value)
    now = row_digest(*[presented.get(name, F.col(name)) for name in fields])
    leaves = docs.select(
        F.col(id_col), F.col(group_col).alias("_group"), row_digest(*map(F.col, fields)).alias("_leaf"), F.when(changed, now).alias("_presented")
    )
    manifest = build_manifest(leaves, id_col, "_group", "_leaf", "_presented")
    return manifest.withColumn("verified", F.col("folded_root") == F.col("root"))
