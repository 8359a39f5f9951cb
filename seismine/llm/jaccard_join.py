"""Near-duplicate documents by an exact Jaccard join of n-gram sets in prefix trees.

Two steps find all pairs whose similarity reaches the threshold:

1. All n-grams of the corpus are counted, which orders them from rare to frequent. Sets that match
   must share one of their rarest n-grams, since the others are too few. A set with many n-grams that
   no other set has is thus out at once, and passages that many documents share tie nothing together.
   Sets that share such an n-gram, directly or through others, form a cell.
2. Within a cell the sets are stored in prefix trees. A set walks down a tree, counting its overlap
   with each shared prefix once, and leaves a branch when what remains can't reach the threshold.

Equal sets count as one throughout, so copies cost nothing. Within a cell, branches whose sets are
already in the same class as the walking set are skipped; no pairs are listed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.llm.block_filter import build_filter, flag_possible
from seismine.llm.components import connected_components
from seismine.llm.rolling_hash import from_planes, pack_sorted, to_planes, unpack_sorted, window_hashes
from seismine.llm.storage import row_key, stored, without_rows
from seismine.session import materialize
from seismine.sources.tables import read_table

#: N-grams of the sets that one prefix tree holds, about.
TREE_SIZE = 3_000_000
#: Sets of a large cell that go to each of its trees, so that classes meet across trees.
SHARED_SETS = 16
#: Text bytes whose n-grams a task packs together, and text bytes for each bucket of n-grams.
SEGMENT_BYTES = 3 << 20
BUCKET_BYTES = 6 << 20
#: Bits that n-gram hashes lose for counting. Two that become equal only add a candidate.
SHORTER = 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``n`` words; a shorter text is one run, an empty one has none."""
    words = (text or "").encode().translate(_LOWER).split()
    return np.unique(window_hashes(words, min(n, len(words)))) if words else np.zeros(0, np.uint64)


def set_name(grams: np.ndarray) -> int:
    """A signed 64-bit hash that stands for the whole set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


class _Node:
    __slots__ = ("grams", "depth", "last", "least", "most", "children", "ends", "settled", "leaf", "after")


def _tree(sets: list[list[int]]) -> _Node:
    """The prefix tree of ``sets`` (sorted, distinct, not empty); nodes with one child are joined to it."""
    top = _Node()
    waiting = [(top, 0, len(sets), 0)]
    while waiting:
        node, lo, hi, depth = waiting.pop()
        first, last = sets[lo], sets[hi - 1]
        common = depth
        while common < min(len(first), len(last)) and first[common] == last[common]:
            common += 1
        node.grams, node.depth, node.last = frozenset(first[depth:common]), common, first[common - 1] if common else -1
        sizes = [len(s) for s in sets[lo:hi]]
        node.least, node.most, node.leaf, node.settled, node.children = min(sizes), max(sizes), lo, hi - lo == 1, []
        node.after, node.ends = hi, len(first) == common
        lo += node.ends
        while lo < hi:
            end = bisect_right(sets, sets[lo][common], lo, hi, key=lambda s: s[common])
            child = _Node()
            node.children.append(child)
            waiting.append((child, lo, end, common))
            lo = end
    return top


def join_sets(sets: list[list[int]], percent: int) -> list[int]:
    """For each of ``sets`` (sorted, distinct, not empty) the first one that it is linked with, directly or not."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def one_class(node: _Node) -> bool:
        if not node.settled:
            own = find(node.leaf)
            node.settled = all(c.settled and find(c.leaf) == own for c in node.children)
        return node.settled

    top = _tree(sets)
    sizes = np.array([len(s) for s in sets])
    stretches = np.stack([np.bincount(np.array(s, np.uint64) >> np.uint64(58), minlength=64) for s in sets]).astype(np.int32)
    # Sets that match share one of their first n-grams, since the others are too few.
    firsts = [s[: len(s) + -len(s) * percent // 100 + 1] for s in sets]
    holders: dict[int, list[int]] = {}
    for i in sorted(range(len(sets)), key=sizes.__getitem__):
        for gram in firsts[i]:
            holders.setdefault(gram, []).append(i)
    shared_by = {gram: np.array(own) for gram, own in holders.items() if len(own) > 1}
    for i, grams in enumerate(sets):
        size, members = len(grams), frozenset(grams)
        own = [shared_by[g] for g in firsts[i] if g in shared_by]
        if not own:
            continue
        # Of these, sets of too different sizes, or with too different numbers of n-grams in the same
        # stretches of the order, can't match.
        own = [h[np.searchsorted(sizes[h], -(-size * percent // 100)) : np.searchsorted(sizes[h], size * 100 // percent, side="right")] for h in own]
        near = np.unique(np.concatenate(own))
        apart = np.abs(stretches[near] - stretches[i]).sum(1)
        near = near[apart * (100 + percent) <= (sizes[near] + size) * (100 - percent)].tolist()
        waiting = [(top, 0)] if len(near) > 1 else []
        while waiting:
            node, shared = waiting.pop()
            at = bisect_left(near, node.leaf)
            if at == len(near) or near[at] >= node.after or one_class(node) and find(node.leaf) == find(i):
                continue
            shared += len(node.grams & members)
            rest = size - bisect_right(grams, node.last)
            # Of the sizes below this node, this one leaves the most room above what it needs.
            best = min(max(node.depth + rest, node.least), node.most)
            if (shared + min(best - node.depth, rest)) * (100 + percent) < percent * (size + best):
                continue
            if node.ends and shared * (100 + percent) >= percent * (size + node.depth):
                a, b = sorted((find(i), find(node.leaf)))
                root[b] = a
            waiting += [(child, shared) for child in node.children]
    return [find(i) for i in range(len(sets))]


def _rare_grams(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """``gram`` and ``name`` for the rarest n-grams of each set, of which similar sets share at least one.

    A segment of sets sends its distinct n-grams, with their counts, to the buckets of the hash range,
    and learns how often each occurs in all. Which set holds which n-gram travels along with one of
    these rows and comes back to the segment, so a frequent n-gram costs each segment one number.
    """
    edges = np.array([(i << 64) // buckets >> SHORTER for i in range(1, buckets)], np.uint64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32

        def packed(sets: dict[int, np.ndarray]) -> pd.DataFrame:
            grams = np.concatenate(list(sets.values())) >> np.uint64(SHORTER)
            order = np.argsort(grams, kind="stable")
            owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])[order]
            grams, held = np.unique(grams, return_counts=True)
            cuts = np.searchsorted(grams, edges)
            rows = [
                (i, number, pack_sorted(g), to_planes(h, "<u4"), None, None)
                for i, (g, h) in enumerate(zip(np.split(grams, cuts), np.split(held, cuts), strict=True)) if len(g)
            ]
            carrier = xxhash.xxh3_64_intdigest(number.to_bytes(8)) % len(rows)
            names = np.fromiter(sets, np.int64, len(sets))
            rows[carrier] = (*rows[carrier][:4], to_planes(owners, "<u4"), names.tobytes())
            return pd.DataFrame(rows, columns=["bucket", "segment", "grams", "held", "owners", "names"])

        sets, size = {}, 0
        for batch in batches:
            for text in batch["text"]:
                grams = shingles(text, n)
                if len(grams) and (name := set_name(grams)) not in sets:
                    sets[name] = grams
                    size += len(text)
                if size >= SEGMENT_BYTES:
                    yield packed(sets)
                    sets, size, number = {}, 0, number + 1
        if sets:
            yield packed(sets)

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        grams = [unpack_sorted(g) for g in bucket["grams"]]
        held = np.concatenate([from_planes(h, "<u4") for h in bucket["held"]])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, held).astype(np.int64)[which]
        totals = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return bucket.assign(
            grams=[pack_sorted(g[t > 1]) for g, t in zip(grams, totals, strict=True)], totals=[to_planes(t, "<u8") for t in totals],
        )

    def choose(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("bucket")
        carrier = segment[segment["names"].notna()].iloc[0]
        names, owners = np.frombuffer(carrier["names"], np.int64), from_planes(carrier["owners"], "<u4")
        held = np.concatenate([from_planes(h, "<u4") for h in segment["held"]])
        totals = np.concatenate([from_planes(t, "<u8") for t in segment["totals"]])
        grams = np.zeros(len(totals), np.uint64)
        grams[totals > 1] = np.concatenate([unpack_sorted(g) for g in segment["grams"]])
        sizes = np.bincount(owners, minlength=len(names))
        needed = sizes + -sizes * percent // 100 + 1
        # N-grams that no other set has come first in the order, and can't be shared.
        totals, grams = np.repeat(totals, held), np.repeat(grams, held)
        shared = totals > 1
        totals, grams, owners = totals[shared], grams[shared], owners[shared]
        common = np.bincount(owners, minlength=len(names))
        needed -= sizes - common
        able = needed[owners] > 0
        totals, grams, owners = totals[able], grams[able], owners[able]
        order = np.lexsort((grams, totals, owners))
        grams, owners = grams[order], owners[order]
        rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
        first = rank < needed[owners]
        return pd.DataFrame({"gram": grams[first].astype(np.int64), "name": names[owners[first]]})

    columns = "bucket int, segment bigint, grams binary, held binary, owners binary, names binary"
    sent = docs.select("text").mapInPandas(send, columns)
    counted = sent.groupBy("bucket").applyInPandas(count, f"{columns}, totals binary")
    return counted.groupBy("segment").applyInPandas(choose, "gram bigint, name bigint")


def _candidate_links(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs ``u``, ``v`` of set names that tie together all sets with one of their rarest n-grams in common."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rare = materialize(_rare_grams(docs, n, percent, max(1, round(size / BUCKET_BYTES))).distinct())
    least = rare.groupBy("gram").agg(F.min("name").alias("v"), F.max("name").alias("most")).where("v < most")
    return rare.join(least, "gram").select(F.col("name").alias("u"), "v")


def _join_in_trees(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``u``, ``v`` between the sets of each ``tree``."""

    def join(tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.drop_duplicates("name")
        rows = sorted((np.frombuffer(g, np.uint64).tolist(), name) for name, g in zip(tree["name"], tree["grams"], strict=True))
        first = join_sets([grams for grams, _ in rows], percent)
        return pd.DataFrame([(rows[i][1], rows[k][1]) for i, k in enumerate(first) if i != k], columns=["u", "v"]).astype("int64")

    # One key of both columns, so that the trees of a cell don't stay in the task that holds the cell.
    return sets.groupBy(F.xxhash64("cell", "tree").alias("place")).applyInPandas(join, "u bigint, v bigint")


def similar_sets(docs: DataFrame, measured: DataFrame, n: int, percent: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """``node`` and ``root`` for the names of all sets that are linked with another.

    ``docs`` has ``id`` and ``text``, ``measured`` the ``id`` and the set's ``name`` of each of its rows.
    """
    cells = connected_components(_candidate_links(docs, n, percent))
    cells = materialize(cells.select(F.col("node").alias("name"), F.col("root").alias("cell")))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {set_name(g): g for g in (shingles(t, n) for t in batch["text"]) if len(g)}
            yield pd.DataFrame({"name": list(sets), "size": [len(g) for g in sets.values()], "grams": [g.tobytes() for g in sets.values()]})

    # One document of each set in a cell is read again; the filter lets few others through, and the join is exact.
    readers = measured.where("name is not null").groupBy("name").agg(F.min(F.xxhash64("id")).alias("reader")).join(cells, "name")
    again = flag_possible(docs.withColumn("reader", F.xxhash64("id")), "reader", materialize(build_filter(readers, "reader")), "possible")
    found = again.where("possible").select("text").mapInPandas(gather, "name bigint, size bigint, grams binary")
    found = stored(found.join(cells, "name"))
    sizes = found.select("name", "cell", "size").distinct().groupBy("cell").agg(
        F.ceil(F.sum("size") / tree_size).cast("int").alias("trees"), F.count(F.lit(1)).alias("sets")
    )
    found = found.join(materialize(sizes), "cell")

    # A cell of several trees lends each tree a few sets of the others, so that most classes meet.
    tree = F.pmod(F.xxhash64("name"), F.col("trees"))
    shared = F.pmod(F.xxhash64(F.lit("shared"), "name"), F.col("sets")) < SHARED_SETS
    all_trees = F.sequence(F.lit(0).cast("bigint"), F.col("trees").cast("bigint") - 1)
    first = found.select("*", F.explode(F.when(shared, all_trees).otherwise(F.array(tree))).alias("tree"))
    links = materialize(_join_in_trees(first, percent))
    classes = connected_components(links)

    # What then lies outside a cell's largest class is compared with every tree of the cell.
    large = found.where("trees > 1").join(classes.withColumnsRenamed({"node": "name", "root": "class"}), "name", "left")
    large = large.withColumn("class", F.coalesce("class", "name"))
    weights = large.groupBy("cell", "class").agg(F.sum("size").alias("weight"))
    main = weights.groupBy("cell").agg(
        F.max_by("class", F.struct("weight", "class")).alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / tree_size).cast("bigint").alias("blocks"),
    )
    large = large.join(materialize(main), "cell").where("blocks > 0")
    block = F.pmod(F.xxhash64(F.lit("block"), "name"), F.col("blocks"))
    own = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: tree * F.col("blocks") + b)
    everywhere = F.when(F.col("class") != F.col("main"), F.transform(all_trees, lambda t: t * F.col("blocks") + block)).otherwise(F.array().cast("array<bigint>"))
    second = large.select("*", F.explode(F.array_distinct(F.concat(own, everywhere))).alias("tree"))
    return connected_components(links.unionByName(_join_in_trees(second, percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, tree_size: int = TREE_SIZE) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``n`` words (characters other than ASCII white space,
    A-Z lower-cased); with fewer words, all of them are one run. Two documents are linked when their
    sets' intersection is at least ``percent`` hundredths of their union. ``component_id`` is the
    smallest id that can be reached over links, the document's own included. Null texts and those
    without words have no runs and no links. N-grams and sets are compared by 64-bit hashes. Null ids
    come last. Repeated rows are linked with each other. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("n bigint, name bigint")
    def measure(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, n) for t in texts]
        return pd.DataFrame({"n": [len(g) for g in sets], "name": pd.array([set_name(g) if len(g) else None for g in sets], "Int64")})

    measured = materialize(docs.select("id", measure("text").alias("m")).select("id", F.col("m.n").alias("n_shingles"), "m.name"))
    linked = similar_sets(docs, measured, n, percent, tree_size).withColumnsRenamed({"node": "name"})
    measured = measured.join(linked, "name", "left").withColumn("class", F.coalesce("root", "name"))
    measured = materialize(measured.select("id", "n_shingles", "class"))
    smallest = materialize(measured.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    # A document without words gets a key of its own, which spreads such rows evenly.
    keyed = measured.withColumn("class", F.coalesce("class", F.xxhash64(F.lit("none"), "id")))
    return keyed.join(smallest, "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "id")).otherwise(F.col("id")).alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), n=3, percent=90)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates.

    A document goes by its id and text: another text under its id stays. Null ids come last, and of equal
    ids the text with the smaller hash stays. Rows that repeat both id and text stay or go together.
    """
    found = near_duplicates(docs.select(row_key().alias("key"), "text"), "key")
    return without_rows(docs, found.where("key != component_id"))
