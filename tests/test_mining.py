"""Miners against brute force, the support-policy boundaries, and rules from a known input."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismine.operators.fp_tree import pattern_growth
from seismine.operators.item_index import count_indexed, index_items
from seismine.operators.kmeans import interval_costs, lloyd_1d
from seismine.operators.miners import levelwise, mine, mllib_fpgrowth
from seismine.operators.rules import generate_rules, merge_rules, score_rules
from seismine.operators.support import POLICIES, count_contained, count_label_sets, least_count, support_predicate
from seismine.operators.transactions import weigh
from seismine.plans.mining import segment_rules
from seismine.plans.segmentation import segment_events
from seismine.session import materialize

A = ["LOW_DEPTH", "LOW_MAG", "NH", "Q2"]
B = ["MED_DEPTH", "MED_MAG", "Q4", "SH"]


def _segment(spark, baskets):
    rows = [("d", 0, sorted(b)) for b in baskets]
    df = spark.createDataFrame(rows, "dataset string, segment int, items array<string>")
    return weigh(df, ["dataset", "segment"])


@pytest.mark.parametrize(
    "copies_a, copies_b, expected",
    [
        (7, 3, {"aprioriseq": 50, "aprioritailrec": 50, "apriorimapreduce": 50, "fpgrowth": 28}),
        (6, 4, {"aprioriseq": 50, "aprioritailrec": 0, "apriorimapreduce": 50, "fpgrowth": 28}),
        (4, 3, {"aprioriseq": 50, "aprioritailrec": 0, "apriorimapreduce": 0, "fpgrowth": 0}),
        (1, 1, {"aprioriseq": 100, "aprioritailrec": 0, "apriorimapreduce": 0, "fpgrowth": 0}),
        (1, 0, {"aprioriseq": 50, "aprioritailrec": 50, "apriorimapreduce": 50, "fpgrowth": 28}),
    ],
)
def test_support_policies_at_the_boundary(spark, copies_a, copies_b, expected):
    tx = _segment(spark, [A] * copies_a + [B] * copies_b)
    got = {alg: segment_rules(tx, alg).count() for alg in expected}
    assert got == expected


def _brute_force(baskets, threshold, max_len):
    counts = {}
    for b in baskets:
        for k in range(1, min(len(b), max_len) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] = counts.get(s, 0) + 1
    return {s: c for s, c in counts.items() if threshold(c)}


def test_miners_equal_brute_force_on_random_baskets(spark):
    rng = random.Random(7)
    vocab = [f"i{j}" for j in range(7)]
    baskets = [rng.sample(vocab, rng.randint(1, 5)) for _ in range(300)]
    baskets += [["i0", "i1"]] * 40  # a hot basket repeated many times
    tx = _segment(spark, baskets)
    n = len(baskets)
    min_count = 30
    expected = _brute_force(baskets, lambda c: c >= min_count, 4)
    s = (min_count - 0.5) / n
    for method in ["exhaustive", "self_join", "pattern_growth"]:
        got = {tuple(r.itemset): r.freq for r in mine(tx, ["dataset", "segment"], method, s, policy="ceil_ge", max_len=4).collect()}
        assert got == expected, method


def test_extension_candidates_follow_families(spark):
    from seismine.functions.labels import FAMILIES

    family = {item: name for name, items in FAMILIES.items() for item in items}
    tx = _segment(spark, [A] * 7 + [B] * 3)
    levels = levelwise(tx, ["dataset", "segment"], "extension", 0.6, "ratio_ge", 4)
    level2 = [tuple(r.itemset) for r in levels.where("level = 2").collect()]
    expected = {tuple(sorted([a, x])) for a in A for x in family if family[x] != family[a]}
    assert len(level2) == len(set(level2))
    assert set(level2) == expected and len(expected) == 30


def test_single_consequent_rules_are_all_splits_filtered(spark):
    tx = _segment(spark, [A] * 7 + [B] * 3 + [["NH", "Q1", "LOW_MAG", "LOW_DEPTH"]] * 2)
    freq = mine(tx, ["dataset", "segment"], "exhaustive", 0.5, policy="ceil_ge")
    all_rules = {(tuple(r.antecedent), tuple(r.consequent)) for r in generate_rules(freq, ["dataset", "segment"], 0.7).collect()}
    single = {(tuple(r.antecedent), tuple(r.consequent)) for r in generate_rules(freq, ["dataset", "segment"], 0.7, single_consequent=True).collect()}
    assert single == {r for r in all_rules if len(r[1]) == 1}


def test_mllib_fpgrowth_agrees_with_pattern_growth(spark):
    rng = random.Random(3)
    vocab = [f"p{j}" for j in range(6)]
    baskets = [sorted(rng.sample(vocab, rng.randint(1, 4))) for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    ml = {tuple(r.itemset): r.freq for r in mllib_fpgrowth(df, 0.1).collect()}
    tx = _segment(spark, baskets)
    pg = {tuple(r.itemset): r.freq for r in mine(tx, ["dataset", "segment"], "pattern_growth", 0.1, max_len=None).collect()}
    assert ml == pg


# Weighted events chosen so that the counts reproduce a published run's 50 rules (values invented).
PUBLISHED_INPUT = [
    (40, -120, 10, 2.5, 45778), (40, -120, 10, 5.0, 659), (40, -120, 100, 2.5, 4261), (40, -120, 100, 5.0, 44),
    (40, 120, 10, 4.9, 13866), (40, 120, 10, 5.0, 1492), (40, 120, 100, 4.9, 4727), (40, 120, 100, 5.0, 277),
    (-20, 120, 10, 4.9, 15286), (-20, 120, 10, 5.0, 3077), (-20, 120, 100, 4.9, 9876), (-20, 120, 100, 5.0, 657),
]


def test_published_rules_are_reproduced(spark):
    rows = [(float(a), float(b), float(c), float(d), w) for a, b, c, d, w in PUBLISHED_INPUT]
    base = spark.createDataFrame(rows, "latitude double, longitude double, depth double, mag double, w int")
    events = base.select(
        F.lit("published").alias("dataset"), "latitude", "longitude", "depth", "mag",
        F.explode(F.sequence(F.lit(1), F.col("w"))).alias("copy"),
    )
    seg = segment_events(events, k=2)
    sizes = sorted(r.weight for r in seg.transactions.groupBy("segment").agg(F.sum("weight").alias("weight")).collect())
    assert sizes == [49961, 50039]
    results = {}
    for alg in ["aprioriseq", "aprioritailrec", "apriorimapreduce", "fpgrowth"]:
        merged = merge_rules(segment_rules(seg.transactions, alg), ["dataset"])
        scored = score_rules(merged, seg.totals, ["dataset"]).collect()
        results[alg] = {(tuple(r.antecedent), tuple(r.consequent)): r.accuracy for r in scored}
    assert len(results["aprioriseq"]) == 50
    assert results["aprioriseq"] == results["aprioritailrec"] == results["apriorimapreduce"]
    assert results["fpgrowth"] == {k: v for k, v in results["aprioriseq"].items() if len(k[1]) == 1}
    assert len(results["fpgrowth"]) == 28
    assert results["aprioriseq"][(("LOW_MAG",), ("Q2",))] == 50039 / 93794
    low = sorted(v for v in results["aprioriseq"].values() if v < 0.7)
    assert len(low) == 14 and low[0] == 0.4880695993347122


def test_wide_baskets_are_counted_by_their_rarest_items(spark):
    # Made-up baskets of 200 items each, of which few are shared.
    rng = random.Random(11)
    shared = [f"s{j}" for j in range(9)]
    baskets = [rng.sample(shared, 6) + [f"own{i}-{j}" for j in range(194)] for i in range(40)]
    tx = _segment(spark, baskets)
    expected = _brute_force([[x for x in b if x in shared] for b in baskets], lambda c: c >= 12, 9)
    got = {tuple(r.itemset): r.freq for r in mine(tx, ["dataset", "segment"], "self_join", 0.3, policy="ceil_ge", max_len=None).collect()}
    assert got == expected and max(map(len, got)) > 2
    wanted = spark.createDataFrame([("d", 0, ["s0", "s1"]), ("d", 0, ["nowhere"]), ("d", 0, ["own3-1", "s2"])], "dataset string, segment int, itemset array<string>")
    counts = {tuple(r.itemset): r.freq for r in count_contained(tx, wanted, ["dataset", "segment"]).collect()}
    assert counts == {i: sum(set(i) <= set(b) for b in baskets) for i in [("s0", "s1"), ("nowhere",), ("own3-1", "s2")]}


def test_wide_baskets_make_no_row_for_every_itemset_that_they_hold(spark):
    # Made-up baskets: all of them hold nearly every candidate.
    items = [f"i{j:02d}" for j in range(15)]
    baskets = [("d", [x for x in items if x != items[i % 15]], 1 + i % 6) for i in range(600)]
    tx = materialize(spark.createDataFrame(baskets, "dataset string, items array<string>, weight bigint"))
    triples = [list(c) for c in itertools.combinations(items, 3)]
    wanted = spark.createDataFrame([("d", c) for c in triples], "dataset string, itemset array<string>")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counted = count_contained(tx, wanted, ["dataset"])
        got = {tuple(r.itemset): r.freq for r in counted.collect()}
        nodes = [counted._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        rows = [node.metrics().apply("numOutputRows").value() for node in nodes if node.metrics().contains("numOutputRows")]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == {tuple(c): sum(w for _, b, w in baskets if set(c) <= set(b)) for c in triples}
    assert 0 < max(rows) < 600 * 15 * 4 < 600 * len(triples) // 2


def test_groups_too_large_for_one_tree_are_dealt_again(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample([f"i{j}" for j in range(9)], rng.randint(2, 7))) for _ in range(250)]
    tx = _segment(spark, baskets)
    for longest in (3, 9):
        grown = pattern_growth(tx, ["dataset", "segment"], 0.1, max_len=longest, tree_rows=20)
        assert {tuple(r.itemset): r.freq for r in grown.collect()} == _brute_force(baskets, lambda c: c >= 25, longest)


def test_the_least_count_is_where_each_policy_begins(spark):
    n = spark.range(1, 400).select(F.col("id").alias("n"))
    for policy in POLICIES:
        for s in (0.07, 0.3, 0.6, 1.0):
            least = least_count(F.col("n"), s, policy)
            enough, short = (support_predicate(f, F.col("n"), s, policy) for f in (least, least - 1))
            assert n.where(~enough | (short & (least > 1)) | least.isNull()).isEmpty(), (policy, s)


def test_the_least_clustering_cost_equals_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        x = np.array(sorted(rng.sample(range(40), rng.randint(1, 8))), float)
        w = np.array([rng.randint(1, 5) for _ in x], float)
        one = lambda a, b: float(np.sum(w[a:b] * (x[a:b] - np.average(x[a:b], weights=w[a:b])) ** 2))
        for k, cost in enumerate(interval_costs(x, w, 5), 1):
            cuts = [c for j in range(min(k, len(x))) for c in itertools.combinations(range(1, len(x)), j)]
            assert cost == pytest.approx(min(sum(map(one, (0, *c), (*c, len(x)))) for c in cuts), abs=1e-9)


def test_rounds_as_aggregations_give_the_same_centers(spark):
    rng = random.Random(2)
    rows = [(d, float(x), rng.randint(1, 9)) for d in ("a", "b") for x in rng.sample(range(900), 120)]
    hist = spark.createDataFrame(rows, "dataset string, x double, weight bigint")
    in_tasks, as_jobs = (sorted(lloyd_1d(hist, ["dataset"], 4, task_bins=n).collect()) for n in (1000, 0))
    assert in_tasks == as_jobs


def test_itemsets_are_counted_from_the_index_alone(spark):
    rng = random.Random(11)
    vocab = [f"i{j}" for j in range(9)]
    # More baskets than one bitmap holds, dealt unevenly to tasks; some are empty or hold a NULL.
    baskets = [rng.sample(vocab, rng.randint(0, 6)) for _ in range(400)] * 90 + [[None, "i0"], [None]] * 3
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(5)
    index = index_items(frame)
    assert index.select("block").distinct().count() == 2
    wanted = [list(s) for k in (1, 2, 3) for s in itertools.combinations(vocab, k)] + [["i0", "unknown"]]
    candidates = spark.createDataFrame([(s,) for s in wanted + wanted[:5]], "itemset array<string>")
    got = sorted((tuple(r["itemset"]), r["freq"]) for r in count_indexed(index, candidates).collect())
    assert got == sorted((tuple(s), sum(set(s) <= set(b) for b in baskets)) for s in wanted)


def test_an_index_of_no_baskets_counts_nothing(spark):
    index = index_items(spark.createDataFrame([], "items array<string>"))
    candidates = spark.createDataFrame([(["a", "b"],)], "itemset array<string>")
    assert [tuple(r) for r in count_indexed(index, candidates).collect()] == [(["a", "b"], 0)]


def test_a_cube_counts_label_sets_and_leaves_null_labels_out(spark):
    rows = [(1, "NH", "Q1"), (1, "NH", "Q1"), (1, "NH", "Q2"), (1, None, "Q1"), (None, "SH", None)]
    got = count_label_sets(spark.createDataFrame(rows, "g int, h string, q string"), ["g"], ["h", "q"])
    assert {(r["g"], tuple(r["itemset"])): r["freq"] for r in got.collect()} == {
        (1, ()): 4, (1, ("NH",)): 3, (1, ("Q1",)): 3, (1, ("Q2",)): 1, (1, ("NH", "Q1")): 2, (1, ("NH", "Q2")): 1,
        (None, ()): 1, (None, ("SH",)): 1,
    }
    assert got.count() == 8
