"""Itemset and rule mining over the segmented transactions of each dataset.

Every function takes ``(spark, data_dir)`` and reads ``quake_lines``. Segments come from the
reproducible magnitude k-means of each dataset; mining runs per ``(dataset, segment)`` with the
minimum support 0.6 and confidence 0.7 of the rule job. The four algorithms and their support
policies:

=================  ==============  ========================================================
algorithm          miner           keeps an itemset of a segment of n transactions when
=================  ==============  ========================================================
aprioriseq         exhaustive      freq >= floor(0.6 n)  (and freq >= 1)
aprioritailrec     self_join       freq > floor(0.6 n)
apriorimapreduce   extension       freq / n >= 0.6
fpgrowth           pattern_growth  freq >= ceil(0.6 n); rules keep one consequent item
=================  ==============  ========================================================
"""

from __future__ import annotations

from itertools import combinations as _pairs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.functions.labels import FAMILIES
from seismine.operators.miners import levelwise, mine, pattern_growth, single_items
from seismine.operators.rules import generate_rules, merge_rules, rendered, score_rules
from seismine.operators.support import POLICIES, count_all_subsets, count_itemsets, support_predicate
from seismine.operators.transactions import group_sizes, weigh
from seismine.plans.events import LABELLED_LINES_CTE, SEGMENTED_LINES_CTE, valid_events
from seismine.plans.segmentation import Segmented, segment_events
from seismine.session import materialize

MIN_SUPPORT = 0.6
MIN_CONFIDENCE = 0.7
MAX_LEN = 4
SEGMENT_KEYS = ["dataset", "segment"]
# Rule-mining algorithms: the miner each one uses and whether its rules keep one consequent.
ALGORITHMS = {
    "aprioriseq": ("exhaustive", False),
    "aprioritailrec": ("self_join", False),
    "apriorimapreduce": ("extension", False),
    "fpgrowth": ("pattern_growth", True),
}


def segmented(spark: SparkSession, data_dir: str) -> Segmented:
    return segment_events(valid_events(spark, data_dir))


def dataset_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted transactions of each whole dataset, unsegmented: ``(dataset, items, weight)``."""
    from seismine.functions.labels import label_items

    events = valid_events(spark, data_dir)
    return materialize(weigh(events.select("dataset", label_items(events).alias("items")), ["dataset"]))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions holding each label within each segment, with the segment size and support."""
    tx = segmented(spark, data_dir).transactions
    counts = single_items(tx, SEGMENT_KEYS).join(group_sizes(tx, SEGMENT_KEYS), SEGMENT_KEYS)
    return counts.select(
        *SEGMENT_KEYS,
        F.col("itemset")[0].alias("item"),
        "freq",
        "n",
        (F.col("freq").cast("double") / F.col("n").cast("double")).alias("support"),
    )


def family_pairs(families: dict | None = None) -> list[list[str]]:
    """Every two-label set whose labels come from different families, sorted."""
    families = families or FAMILIES
    family = {item: name for name, items in families.items() for item in items}
    return [sorted(p) for p in _pairs(family, 2) if family[p[0]] != family[p[1]]]


def candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, transactions containing each cross-family label pair (pairs that occur)."""
    tx = segmented(spark, data_dir).transactions
    pairs = F.array(*[F.array(*[F.lit(x) for x in p]) for p in family_pairs()])
    cands = tx.select(*SEGMENT_KEYS).distinct().select(*SEGMENT_KEYS, F.explode(pairs).alias("itemset"))
    return count_itemsets(tx, cands, SEGMENT_KEYS, sizes=[2]).where(F.col("freq") > 0)


def itemset_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every non-empty label subset that occurs in each segment, with its size."""
    tx = segmented(spark, data_dir).transactions
    return count_all_subsets(tx, SEGMENT_KEYS, MAX_LEN).select(
        *SEGMENT_KEYS, "itemset", F.size("itemset").alias("size"), "freq"
    )


def support_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment itemset counts kept under each of the four minimum-support rules."""
    tx = segmented(spark, data_dir).transactions
    counts = count_all_subsets(tx, SEGMENT_KEYS, MAX_LEN).join(group_sizes(tx, SEGMENT_KEYS), SEGMENT_KEYS)
    per_policy = counts.select("*", F.explode(F.array(*[F.lit(p) for p in POLICIES])).alias("policy"))
    keep = None
    for p in POLICIES:
        test = support_predicate(F.col("freq"), F.col("n"), MIN_SUPPORT, p)
        keep = F.when(F.col("policy") == p, test) if keep is None else keep.when(F.col("policy") == p, test)
    return per_policy.where(keep).select("policy", *SEGMENT_KEYS, "itemset", "freq")


def _itemsets(spark, data_dir, method) -> DataFrame:
    return mine(segmented(spark, data_dir).transactions, SEGMENT_KEYS, method, MIN_SUPPORT, max_len=MAX_LEN)


def itemsets_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per segment by exhaustive counting (floor_ge)."""
    return _itemsets(spark, data_dir, "exhaustive")


def itemsets_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per segment by level-wise Apriori with union candidates (floor_gt)."""
    return _itemsets(spark, data_dir, "self_join")


def itemsets_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per segment by level-wise Apriori with family extensions (ratio_ge)."""
    return _itemsets(spark, data_dir, "extension")


def itemsets_fpgrowth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of any size per segment by pattern growth (ceil_ge)."""
    tx = segmented(spark, data_dir).transactions
    return pattern_growth(tx, SEGMENT_KEYS, MIN_SUPPORT, "ceil_ge")


def _candidates(spark, data_dir, how, policy) -> DataFrame:
    tx = segmented(spark, data_dir).transactions
    levels = levelwise(tx, SEGMENT_KEYS, how, MIN_SUPPORT, policy, MAX_LEN)
    return levels.where(F.col("level") >= 2).select(*SEGMENT_KEYS, "level", "itemset", "freq", "frequent")


def candidates_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of levels 2..4 built as unions of frequent itemsets, with its count."""
    return _candidates(spark, data_dir, "union", "floor_gt")


def candidates_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of levels 2..4 built by unused-family extension, with its count."""
    return _candidates(spark, data_dir, "extension", "ratio_ge")


def rules_all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules of every split of each frequent itemset (ratio_ge) over each whole dataset."""
    tx = dataset_transactions(spark, data_dir)
    frequent = mine(tx, ["dataset"], "exhaustive", MIN_SUPPORT, policy="ratio_ge", max_len=MAX_LEN)
    return generate_rules(frequent, ["dataset"], MIN_CONFIDENCE, max_len=MAX_LEN)


def rules_single_consequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with one consequent item from frequent itemsets (ceil_ge) over each whole dataset."""
    tx = dataset_transactions(spark, data_dir)
    frequent = pattern_growth(tx, ["dataset"], MIN_SUPPORT, "ceil_ge")
    rules = generate_rules(frequent, ["dataset"], MIN_CONFIDENCE, single_consequent=True)
    return rules.select("dataset", "antecedent", F.col("consequent")[0].alias("consequent"), "confidence")


def segment_rules(transactions: DataFrame, algorithm: str, keys=SEGMENT_KEYS) -> DataFrame:
    """Rules of every segment by one algorithm: ``(keys, antecedent, consequent, confidence)``."""
    method, single = ALGORITHMS[algorithm]
    # Pattern growth finds itemsets of any size; the other miners stop at MAX_LEN items.
    max_len = None if method == "pattern_growth" else MAX_LEN
    frequent = mine(transactions, keys, method, MIN_SUPPORT, max_len=max_len)
    rules = generate_rules(frequent, keys, MIN_CONFIDENCE, single_consequent=single, max_len=max_len)
    return rules.select(*keys, "antecedent", "consequent", "confidence")


def all_segment_rules(transactions: DataFrame) -> DataFrame:
    """Per-segment rules of all four algorithms, each algorithm's rules checkpointed once."""
    out = None
    for algorithm in ALGORITHMS:
        rules = materialize(segment_rules(transactions, algorithm)).select(F.lit(algorithm).alias("algorithm"), "*")
        out = rules if out is None else out.unionByName(rules)
    return out


def rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment rules of all four algorithms, before merging."""
    return all_segment_rules(segmented(spark, data_dir).transactions)


def rules_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rules per algorithm and dataset, with the number of segments that produced each."""
    return merge_rules(rules_by_segment(spark, data_dir), ["algorithm", "dataset"])


def rescore(merged: DataFrame, totals: DataFrame) -> DataFrame:
    """Accuracy of each merged rule over its whole dataset, item lists rendered as text."""
    scored = score_rules(merged, totals, ["dataset"])
    keys = [c for c in ("algorithm", "dataset") if c in merged.columns]
    return rendered(scored, keys)


def rules_rescored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rules of all algorithms re-scored on all lines of their dataset."""
    seg = segmented(spark, data_dir)
    merged = merge_rules(all_segment_rules(seg.transactions), ["algorithm", "dataset"])
    return rescore(merged, seg.totals)


# ---------------------------------------------------------------------------------------------
# The same results in SQL over the input tables.

# Every non-empty subset of each segment's transactions with its count, and segment sizes.
SEGMENT_ITEMSET_COUNTS_CTE = f"""{SEGMENTED_LINES_CTE},
subset_counts AS (
  SELECT dataset, segment, s AS itemset, CAST(len(s) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS freq
  FROM (SELECT dataset, segment, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s
        FROM segmented, range(1, 16) r(m))
  GROUP BY ALL),
seg_sizes AS (SELECT dataset, segment, CAST(count(*) AS BIGINT) AS n FROM segmented GROUP BY ALL),
counts AS (SELECT * FROM subset_counts JOIN seg_sizes USING (dataset, segment))"""

# The four minimum-support rules as SQL predicates over freq and n.
POLICY_PREDICATES = {
    "floor_ge": "freq >= floor(0.6::DOUBLE * n)",
    "floor_gt": "freq > floor(0.6::DOUBLE * n)",
    "ratio_ge": "CAST(freq AS DOUBLE) / CAST(n AS DOUBLE) >= 0.6::DOUBLE",
    "ceil_ge": "freq >= ceil(0.6::DOUBLE * n)",
}

ITEM_SUPPORT_SQL = f"""WITH RECURSIVE {SEGMENT_ITEMSET_COUNTS_CTE}
SELECT dataset, segment, itemset[1] AS item, freq, n, CAST(freq AS DOUBLE) / CAST(n AS DOUBLE) AS support
FROM counts WHERE size = 1"""

CROSS_FAMILY_PAIR_COUNTS_SQL = f"""WITH RECURSIVE {SEGMENT_ITEMSET_COUNTS_CTE}
SELECT dataset, segment, itemset, freq FROM counts WHERE size = 2"""

ALL_ITEMSET_COUNTS_SQL = f"""WITH RECURSIVE {SEGMENT_ITEMSET_COUNTS_CTE}
SELECT dataset, segment, itemset, size, freq FROM counts"""

ITEMSETS_BY_POLICY_SQL = f"""WITH RECURSIVE {SEGMENT_ITEMSET_COUNTS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS policy, dataset, segment, itemset, freq FROM counts WHERE {pred}"
    for p, pred in POLICY_PREDICATES.items()
)


def _frequent_sql(policy: str) -> str:
    return f"""WITH RECURSIVE {SEGMENT_ITEMSET_COUNTS_CTE}
SELECT dataset, segment, itemset, freq FROM counts WHERE freq >= 1 AND {POLICY_PREDICATES[policy]}"""


FREQUENT_ITEMSETS_FLOOR_GE_SQL = _frequent_sql("floor_ge")
FREQUENT_ITEMSETS_FLOOR_GT_SQL = _frequent_sql("floor_gt")
FREQUENT_ITEMSETS_RATIO_GE_SQL = _frequent_sql("ratio_ge")
FREQUENT_ITEMSETS_CEIL_GE_SQL = _frequent_sql("ceil_ge")

# Vocabulary of labels with their families, as SQL rows.
VOCABULARY_VALUES = ", ".join(f"('{fam}', '{item}')" for fam, items in FAMILIES.items() for item in items)

# Family of a label (a label outside the vocabulary is its own family), as a SQL expression of x.
FAMILY_OF_SQL = "CASE " + " ".join(
    f"WHEN x IN ({', '.join(repr(i) for i in items)}) THEN '{fam}'" for fam, items in FAMILIES.items()
) + " ELSE x END"


def _candidates_sql(policy: str, how: str) -> str:
    pred = POLICY_PREDICATES[policy]
    parts = [
        f"""{SEGMENT_ITEMSET_COUNTS_CTE},
vocab(family, item) AS (VALUES {VOCABULARY_VALUES}),
l1 AS (SELECT dataset, segment, itemset FROM counts WHERE size = 1 AND {pred})"""
    ]
    for k in (2, 3, 4):
        if how == "union":
            gen = f"""SELECT DISTINCT a.dataset, a.segment, list_sort(list_distinct(a.itemset || b.itemset)) AS itemset
    FROM l{k - 1} a JOIN l{k - 1} b ON a.dataset = b.dataset AND a.segment = b.segment
    WHERE len(list_distinct(a.itemset || b.itemset)) = {k}"""
        else:
            gen = f"""SELECT DISTINCT a.dataset, a.segment, list_sort(a.itemset || [v.item]) AS itemset
    FROM l{k - 1} a, vocab v
    WHERE NOT list_contains(list_transform(a.itemset, lambda x: {FAMILY_OF_SQL}), v.family)"""
        parts.append(
            f"""c{k} AS (
  SELECT g.dataset, g.segment, {k} AS level, g.itemset, coalesce(c.freq, 0) AS freq,
         coalesce(c.freq >= 1 AND {pred}, false) AS frequent
  FROM ({gen}) g LEFT JOIN counts c ON g.dataset = c.dataset AND g.segment = c.segment AND g.itemset = c.itemset),
l{k} AS (SELECT dataset, segment, itemset FROM c{k} WHERE frequent)"""
        )
    body = ",\n".join(parts)
    return f"""WITH RECURSIVE {body}
SELECT dataset, segment, CAST(level AS INTEGER) AS level, itemset, CAST(freq AS BIGINT) AS freq, frequent FROM c2
UNION ALL SELECT dataset, segment, CAST(level AS INTEGER), itemset, CAST(freq AS BIGINT), frequent FROM c3
UNION ALL SELECT dataset, segment, CAST(level AS INTEGER), itemset, CAST(freq AS BIGINT), frequent FROM c4"""


UNION_CANDIDATES_SQL = _candidates_sql("floor_gt", "union")
EXTENSION_CANDIDATES_SQL = _candidates_sql("ratio_ge", "extension")

# Every non-empty subset of each dataset's transactions with its count, and dataset sizes.
DATASET_ITEMSET_COUNTS_CTE = f"""{LABELLED_LINES_CTE},
dcounts AS (
  SELECT dataset, s AS itemset, CAST(count(*) AS BIGINT) AS freq
  FROM (SELECT dataset, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s
        FROM labelled, range(1, 16) r(m))
  GROUP BY ALL),
dsizes AS (SELECT dataset, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY ALL)"""

ALL_SPLIT_RULES_SQL = f"""WITH RECURSIVE {DATASET_ITEMSET_COUNTS_CTE},
frequent AS (SELECT dataset, itemset, freq FROM dcounts JOIN dsizes USING (dataset)
             WHERE CAST(freq AS DOUBLE) / CAST(n AS DOUBLE) >= 0.6::DOUBLE),
splits AS (
  SELECT dataset, itemset, freq, list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent
  FROM frequent, range(1, 15) r(m) WHERE len(itemset) >= 2 AND m < (1 << len(itemset)) - 1)
SELECT s.dataset, s.antecedent, list_filter(s.itemset, lambda x: NOT list_contains(s.antecedent, x)) AS consequent,
       s.freq AS freq_union, f.freq AS freq_antecedent, CAST(s.freq AS DOUBLE) / CAST(f.freq AS DOUBLE) AS confidence
FROM splits s JOIN frequent f ON s.dataset = f.dataset AND s.antecedent = f.itemset
WHERE CAST(s.freq AS DOUBLE) / CAST(f.freq AS DOUBLE) >= 0.7::DOUBLE"""

SINGLE_CONSEQUENT_RULES_SQL = f"""WITH RECURSIVE {DATASET_ITEMSET_COUNTS_CTE},
frequent AS (SELECT dataset, itemset, freq FROM dcounts JOIN dsizes USING (dataset)
             WHERE freq >= ceil(0.6::DOUBLE * n)),
splits AS (
  SELECT dataset, itemset, freq, c, list_filter(itemset, lambda x: x <> c) AS antecedent
  FROM (SELECT *, unnest(itemset) AS c FROM frequent WHERE len(itemset) >= 2))
SELECT s.dataset, s.antecedent, s.c AS consequent, CAST(s.freq AS DOUBLE) / CAST(f.freq AS DOUBLE) AS confidence
FROM splits s JOIN frequent f ON s.dataset = f.dataset AND s.antecedent = f.itemset
WHERE CAST(s.freq AS DOUBLE) / CAST(f.freq AS DOUBLE) >= 0.7::DOUBLE"""

# Per-segment rules of the four algorithms.
SEGMENT_RULES_CTE = f"""{SEGMENT_ITEMSET_COUNTS_CTE},
freq_by_alg AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{alg}' AS algorithm, dataset, segment, itemset, freq FROM counts WHERE {POLICY_PREDICATES[pol]}"
    for alg, pol in (
        ("aprioriseq", "floor_ge"),
        ("aprioritailrec", "floor_gt"),
        ("apriorimapreduce", "ratio_ge"),
        ("fpgrowth", "ceil_ge"),
    )
) + """),
seg_splits AS (
  SELECT algorithm, dataset, segment, itemset, freq, list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent
  FROM freq_by_alg, range(1, 15) r(m) WHERE len(itemset) >= 2 AND m < (1 << len(itemset)) - 1),
seg_rules AS (
  SELECT s.algorithm, s.dataset, s.segment, s.antecedent,
         list_filter(s.itemset, lambda x: NOT list_contains(s.antecedent, x)) AS consequent,
         CAST(s.freq AS DOUBLE) / CAST(f.freq AS DOUBLE) AS confidence
  FROM seg_splits s JOIN freq_by_alg f
    ON s.algorithm = f.algorithm AND s.dataset = f.dataset AND s.segment = f.segment AND s.antecedent = f.itemset
  WHERE CAST(s.freq AS DOUBLE) / CAST(f.freq AS DOUBLE) >= 0.7::DOUBLE
    AND (s.algorithm <> 'fpgrowth' OR len(s.itemset) - len(s.antecedent) = 1))"""

SEGMENT_RULES_SQL = f"""WITH RECURSIVE {SEGMENT_RULES_CTE}
SELECT algorithm, dataset, segment, antecedent, consequent, confidence FROM seg_rules"""

MERGED_RULES_SQL = f"""WITH RECURSIVE {SEGMENT_RULES_CTE}
SELECT algorithm, dataset, antecedent, consequent, CAST(count(DISTINCT segment) AS BIGINT) AS segments
FROM seg_rules GROUP BY ALL"""

# Merged rules re-scored over every line of their dataset.
RESCORED_RULES_CTE = f"""{SEGMENT_RULES_CTE},
merged AS (SELECT DISTINCT algorithm, dataset, antecedent, consequent FROM seg_rules),
all_counts AS (SELECT dataset, itemset, sum(freq) AS freq FROM subset_counts GROUP BY ALL),
rescored AS (
  SELECT m.algorithm, m.dataset, array_to_string(list_sort(m.antecedent), ', ') AS antecedent,
         array_to_string(list_sort(m.consequent), ', ') AS consequent,
         CAST(u.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS accuracy
  FROM merged m
  JOIN all_counts a ON a.dataset = m.dataset AND a.itemset = m.antecedent
  JOIN all_counts u ON u.dataset = m.dataset AND u.itemset = list_sort(m.antecedent || m.consequent))"""

RESCORED_RULES_SQL = f"""WITH RECURSIVE {RESCORED_RULES_CTE}
SELECT algorithm, dataset, antecedent, consequent, accuracy FROM rescored"""


def rescored_rules_sql(algorithm: str) -> str:
    """SQL of one algorithm's end-to-end rule job output ``(dataset, antecedent, consequent, accuracy)``."""
    return f"""WITH RECURSIVE {RESCORED_RULES_CTE}
SELECT dataset, antecedent, consequent, accuracy FROM rescored WHERE algorithm = '{algorithm}'"""


def unsegmented_itemsets(baskets: DataFrame, min_support: float, policy: str = "ceil_ge") -> DataFrame:
    """Frequent itemsets of any size over all baskets ``(items)`` as one group: ``(itemset, freq)``.

    Identical baskets are weighed together first, then mined by pattern growth.
    """
    weighted = weigh(baskets.select(F.lit(0).alias("group"), "items"), ["group"])
    return pattern_growth(materialize(weighted), ["group"], min_support, policy).select("itemset", "freq")


def unsegmented_single_consequent_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``S - {c} -> c`` over all baskets: ``(antecedent, consequent, confidence)``."""
    frequent = unsegmented_itemsets(baskets, min_support).withColumn("group", F.lit(0))
    rules = generate_rules(frequent, ["group"], min_confidence, single_consequent=True)
    return rules.select("antecedent", F.col("consequent")[0].alias("consequent"), "confidence")
