"""Studies of a dataset's rules: choosing thresholds, testing rules on later years, and reading them.

Every job reads ``quake_lines`` and mines as the rule job with family extensions does, unless it says
otherwise. All of them work on the weighted transactions of ``segment_events``, so the event lines are
scanned once (twice for the holdout job) and the rest reads small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.functions.itemsets import render, subsets
from seismine.functions.labels import label_items
from seismine.operators.kmeans import lloyd_1d, nearest_segment, quantize
from seismine.operators.rules import generate_rules, merge_rules, rendered, score_rules
from seismine.operators.support import count_all_subsets, count_itemsets
from seismine.operators.transactions import group_sizes, weigh
from seismine.plans.events import LABELLED_FROM_VALID_CTE, VALID_LINES_CTE, valid_events
from seismine.plans.mining import (
    MAX_LEN,
    MIN_CONFIDENCE,
    RESCORED_RULES_CTE,
    SEGMENT_ITEMSET_COUNTS_CTE,
    SEGMENT_KEYS,
    all_segment_rules,
    segment_rules,
    segmented,
)
from seismine.plans.segmentation import segment_events
from seismine.session import job_output, materialize
from seismine.sources.rulefiles import write_rules_csv

ALGORITHM = "apriorimapreduce"
SPLIT_YEAR = 2023
RULE = ["dataset", "antecedent", "consequent"]
SEGMENT_COLUMNS = ("latitude", "longitude", "depth", "mag", "year")


def rules_holdout_job(spark: SparkSession, data_dir: str, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Rules learned from the years before ``split_year``, scored on the years from then on.

    Segments, supports and confidences come from the earlier lines alone. ``test_accuracy`` is NULL
    where no later line holds the antecedent. Writes one CSV with header per dataset.
    """
    events = valid_events(spark, data_dir)
    seg = segment_events(events.where(F.col("year") < split_year))
    later = events.where(F.col("year") >= split_year).select("dataset", label_items(events).alias("items"))
    later = materialize(weigh(later, ["dataset"]))
    merged = materialize(merge_rules(segment_rules(seg.transactions, ALGORITHM), ["dataset"]).select(*RULE))
    trained = score_rules(merged, seg.totals, ["dataset"], MAX_LEN).select(*RULE, F.col("accuracy").alias("train_accuracy"))
    tested = score_rules(merged, later, ["dataset"], MAX_LEN).select(
        *RULE, F.col("n_antecedent").alias("test_lines"), F.col("accuracy").alias("test_accuracy")
    )
    measures = ["train_accuracy", "test_lines", "test_accuracy"]
    rules = materialize(rendered(trained.join(tested, RULE), ["dataset"], measures))
    datasets = seg.model.select("dataset")
    write_rules_csv(rules, job_output(spark, data_dir, "rules_holdout"), ["dataset"], measures, datasets)
    return rules


def rules_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of each dataset at every pair of minimum support and confidence from 10 to 90 percent.

    Every rule is counted once in each segment; the highest steps that it reaches there say at which
    pairs it holds, so the transactions are not mined again for each pair.
    """
    transactions = segmented(spark, data_dir).transactions
    rules = generate_rules(count_all_subsets(transactions, SEGMENT_KEYS, MAX_LEN), SEGMENT_KEYS, 0.0, max_len=MAX_LEN)
    steps = rules.join(group_sizes(transactions, SEGMENT_KEYS), SEGMENT_KEYS).select(
        *RULE,
        F.least(F.lit(9), F.expr("10 * freq_union div n")).alias("support_step"),
        F.least(F.lit(9), F.expr("10 * freq_union div freq_antecedent")).alias("confidence_step"),
    )

    def up_to(step: str):
        return F.explode(F.filter(F.sequence(F.lit(1), F.lit(9)), lambda i: i <= F.col(step)))

    best = steps.select("*", up_to("support_step").alias("s")).groupBy(*RULE, "s").agg(F.max("confidence_step").alias("confidence_step"))
    held = best.select("dataset", "s", up_to("confidence_step").alias("c"), F.lit(1).alias("held"))
    grid = transactions.select("dataset").distinct()
    for step in ("s", "c"):
        grid = grid.select("*", F.explode(F.sequence(F.lit(1), F.lit(9))).alias(step))
    counts = held.unionByName(grid.withColumn("held", F.lit(0))).groupBy("dataset", "s", "c").agg(F.sum("held").alias("rules"))
    return counts.select("dataset", (F.col("s") * 10).alias("min_support"), (F.col("c") * 10).alias("min_confidence"), "rules")


def uncovered(rules: DataFrame) -> DataFrame:
    """The ``rules`` of each dataset that no other one covers, with all their columns.

    A rule covers another when it needs no item more, concludes no item less, and holds at least as
    often (``n_union / n_antecedent``, compared exactly). Each rule lists the weaker forms of its
    consequent and each rule to test the weaker forms of its antecedent; the two meet by an equi-join.
    """
    sizes = range(1, MAX_LEN)
    exact = [F.col(c).cast("decimal(18,0)").alias(c) for c in ("n_union", "n_antecedent")]
    strong = rules.select(
        "dataset", F.col("antecedent").alias("need"), F.explode(subsets(F.col("consequent"), sizes)).alias("says"),
        F.col("consequent").alias("whole"), *[F.col(c).cast("decimal(18,0)").alias(f"strong_{c}") for c in ("n_union", "n_antecedent")],
    )
    tested = rules.select(*RULE, F.explode(subsets(F.col("antecedent"), sizes)).alias("need"), F.col("consequent").alias("says"), *exact)
    pairs = tested.join(strong, ["dataset", "need", "says"]).where(
        ((F.col("need") != F.col("antecedent")) | (F.col("whole") != F.col("consequent")))
        & (F.col("strong_n_union") * F.col("n_antecedent") >= F.col("n_union") * F.col("strong_n_antecedent"))
    )
    return rules.join(pairs.select(*RULE).distinct(), RULE, "left_anti")


def rules_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules of each dataset that no stronger rule covers, with accuracy and lift.

    A lift of 1 means that the antecedent tells nothing about the consequent.
    """
    seg = segmented(spark, data_dir)
    merged = merge_rules(segment_rules(seg.transactions, ALGORITHM), ["dataset"])
    rules = uncovered(materialize(score_rules(merged, seg.totals, ["dataset"], MAX_LEN)))
    wanted = rules.select("dataset", F.col("consequent").alias("itemset")).distinct()
    said = count_itemsets(seg.totals, wanted, ["dataset"], range(1, MAX_LEN)).withColumnsRenamed({"itemset": "consequent", "freq": "said"})
    lines = group_sizes(seg.totals, ["dataset"])
    scored = rules.join(said, ["dataset", "consequent"]).join(lines, "dataset")
    lift = F.col("accuracy") / (F.col("said").cast("double") / F.col("n").cast("double"))
    return rendered(scored.withColumn("lift", lift), ["dataset"], ["accuracy", "lift"])


def rules_by_segment_rescored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged rule's confidence in every segment of its dataset, beside its overall accuracy.

    ``produced`` tells whether mining the segment gave the rule. A dataset's lines are those of its
    segments, so the accuracy follows from the segments' counts.
    """
    transactions = segmented(spark, data_dir).transactions
    found = all_segment_rules(transactions).select("algorithm", *SEGMENT_KEYS, "antecedent", "consequent")
    rule = ["algorithm", *RULE]
    everywhere = found.select(*rule).distinct().join(transactions.select(*SEGMENT_KEYS).distinct(), "dataset")
    scored = materialize(score_rules(everywhere, transactions, SEGMENT_KEYS, MAX_LEN))
    overall = scored.groupBy(*rule).agg(
        (F.sum("n_union").cast("double") / F.sum("n_antecedent").cast("double")).alias("overall")
    )
    marked = scored.join(found.withColumn("found", F.lit(True)), [*rule, "segment"], "left").join(overall, rule)
    return rendered(marked, ["algorithm", *SEGMENT_KEYS], [
        F.col("accuracy").alias("confidence"), F.coalesce("found", F.lit(False)).alias("produced"), F.col("overall").alias("accuracy"),
    ])


def rules_column_segments_job(spark: SparkSession, data_dir: str, columns=SEGMENT_COLUMNS) -> DataFrame:
    """The rule job with segments by each of ``columns`` in turn, to see which rules depend on that choice.

    ``segments`` counts the segments of the column that gave the rule. All columns are fitted and mined
    together, keyed by their names. Writes one CSV with header per dataset and column.
    """
    fit = ["dataset", "segment_column"]
    events = valid_events(spark, data_dir)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("segment_column"), quantize(F.col(c).cast("double")).alias("x")) for c in columns]))
    values = events.select("dataset", label_items(events).alias("items"), each.alias("v")).select("dataset", "v.*", "items")
    values = materialize(weigh(values, [*fit, "x"]))
    model = lloyd_1d(values.groupBy(*fit, "x").agg(F.sum("weight").alias("weight")), fit, 5)
    assigned = nearest_segment(values, model, fit, F.col("x"))
    transactions = materialize(weigh(assigned.select(*fit, "segment", "items", "weight"), [*fit, "segment"], "weight"))
    merged = merge_rules(segment_rules(transactions, ALGORITHM, [*fit, "segment"]), fit)
    lines = weigh(values.where(F.col("segment_column") == columns[0]).select("dataset", "items", "weight"), ["dataset"], "weight")
    rules = materialize(rendered(score_rules(merged, materialize(lines), ["dataset"], MAX_LEN), fit, ["segments", "accuracy"]))
    write_rules_csv(rules, job_output(spark, data_dir, "rules_by_column"), fit, groups=model.select(*fit))
    return rules.select(*fit, "antecedent", "consequent", "segments", "accuracy")


def rules_exceptions_job(spark: SparkSession, data_dir: str, min_accuracy: float = MIN_CONFIDENCE) -> DataFrame:
    """The lines that break rules of their own dataset, each with the strongest rule that it breaks.

    Only rules that hold for ``min_accuracy`` of the whole dataset count. Whether rules are broken depends on
    a line's labels alone, so it is found out once for each set of labels and then joined to the lines.
    """
    events = valid_events(spark, data_dir)
    seg = segment_events(events)
    merged = merge_rules(segment_rules(seg.transactions, ALGORITHM), ["dataset"])
    rules = materialize(score_rules(merged, seg.totals, ["dataset"], MAX_LEN).where(F.col("accuracy") >= min_accuracy))
    held = seg.totals.select("dataset", "items", F.explode(subsets(F.col("items"), range(1, MAX_LEN + 1))).alias("antecedent"))
    broken = held.join(rules, ["dataset", "antecedent"]).where(F.size(F.array_except("consequent", "items")) > 0)
    # A ratio of counts as a whole number of 10^18ths, which tells all ratios of up to 10^9 lines apart.
    exact = F.expr("cast(n_union as decimal(19,0)) * cast(1000000000000000000 as decimal(19,0)) div n_antecedent")
    strongest = F.min(F.struct(
        (-exact).alias("order"), F.size("antecedent").alias("size"), render(F.col("antecedent")).alias("antecedent"),
        render(F.col("consequent")).alias("consequent"), "accuracy",
    ))
    worst = materialize(broken.groupBy("dataset", "items").agg(F.count(F.lit(1)).alias("broken"), strongest.alias("rule")))
    lines = events.select("line_id", "dataset", label_items(events).alias("items"))
    return lines.join(worst, ["dataset", "items"]).select("line_id", "dataset", "broken", "rule.antecedent", "rule.consequent", "rule.accuracy")


# ---------------------------------------------------------------------------------------------
# The same results in SQL over the input tables.

# Valid lines of the years before the split only, with all valid lines beside them.
EARLIER_LINES_CTE = VALID_LINES_CTE.replace("valid AS (", "all_valid AS (") + f""",
valid AS (SELECT * FROM all_valid WHERE year < {SPLIT_YEAR})"""

_LATER_LABELS_CTE = LABELLED_FROM_VALID_CTE.replace("labelled AS", "later AS").replace(
    "FROM valid", f"FROM all_valid WHERE year >= {SPLIT_YEAR}"
)

HOLDOUT_RULES_SQL = f"""WITH RECURSIVE {RESCORED_RULES_CTE.replace(VALID_LINES_CTE, EARLIER_LINES_CTE)},
{_LATER_LABELS_CTE},
learned AS (SELECT dataset, antecedent, consequent, accuracy FROM rescored WHERE algorithm = '{ALGORITHM}'),
tested AS (
  SELECT r.*, l.items IS NOT NULL AND list_has_all(l.items, string_split(r.antecedent, ', ')) AS needs,
         l.items IS NOT NULL AND list_has_all(l.items, string_split(r.antecedent || ', ' || r.consequent, ', ')) AS holds
  FROM learned r LEFT JOIN later l ON l.dataset = r.dataset)
SELECT dataset, antecedent, consequent, accuracy AS train_accuracy, count(*) FILTER (WHERE needs) AS test_lines,
       CASE WHEN bool_or(needs) THEN CAST(count(*) FILTER (WHERE holds) AS DOUBLE) / count(*) FILTER (WHERE needs) END AS test_accuracy
FROM tested GROUP BY ALL"""

RULE_COUNTS_BY_THRESHOLD_SQL = f"""WITH RECURSIVE {SEGMENT_ITEMSET_COUNTS_CTE},
grid AS (SELECT s * 10 AS min_support, c * 10 AS min_confidence FROM range(1, 10) a(s), range(1, 10) b(c)),
splits AS (
  SELECT dataset, segment, itemset, freq, n, list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent
  FROM counts, range(1, 15) r(m) WHERE size >= 2 AND m < (1 << size) - 1),
rules AS (SELECT s.*, a.freq AS needed FROM splits s JOIN subset_counts a
          ON a.dataset = s.dataset AND a.segment = s.segment AND a.itemset = s.antecedent)
SELECT d.dataset, CAST(min_support AS INTEGER) AS min_support, CAST(min_confidence AS INTEGER) AS min_confidence,
       count(DISTINCT (r.antecedent, r.itemset)) FILTER (WHERE r.itemset IS NOT NULL) AS rules
FROM (SELECT DISTINCT dataset FROM seg_sizes) d CROSS JOIN grid
LEFT JOIN rules r ON r.dataset = d.dataset AND 100 * r.freq >= min_support * r.n AND 100 * r.freq >= min_confidence * r.needed
GROUP BY ALL"""

UNCOVERED_RULES_SQL = f"""WITH RECURSIVE {RESCORED_RULES_CTE},
scored AS (
  SELECT m.dataset, m.antecedent, m.consequent, u.freq AS held, a.freq AS needed, c.freq AS said,
         (SELECT sum(n) FROM seg_sizes z WHERE z.dataset = m.dataset) AS n
  FROM merged m
  JOIN all_counts a ON a.dataset = m.dataset AND a.itemset = m.antecedent
  JOIN all_counts c ON c.dataset = m.dataset AND c.itemset = m.consequent
  JOIN all_counts u ON u.dataset = m.dataset AND u.itemset = list_sort(m.antecedent || m.consequent)
  WHERE m.algorithm = '{ALGORITHM}')
SELECT dataset, array_to_string(antecedent, ', ') AS antecedent, array_to_string(consequent, ', ') AS consequent,
       CAST(held AS DOUBLE) / CAST(needed AS DOUBLE) AS accuracy,
       CAST(held AS DOUBLE) / CAST(needed AS DOUBLE) / (CAST(said AS DOUBLE) / CAST(n AS DOUBLE)) AS lift
FROM scored r WHERE NOT EXISTS (
  SELECT 1 FROM scored o WHERE o.dataset = r.dataset AND (o.antecedent <> r.antecedent OR o.consequent <> r.consequent)
    AND list_has_all(r.antecedent, o.antecedent) AND list_has_all(o.consequent, r.consequent)
    AND o.held * r.needed >= r.held * o.needed)"""

RULES_IN_SEGMENTS_SQL = f"""WITH RECURSIVE {RESCORED_RULES_CTE}
SELECT m.algorithm, m.dataset, z.segment, array_to_string(m.antecedent, ', ') AS antecedent,
       array_to_string(m.consequent, ', ') AS consequent,
       CAST(CASE WHEN a.freq > 0 THEN coalesce(u.freq, 0) END AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence,
       p.segment IS NOT NULL AS produced, r.accuracy
FROM merged m JOIN seg_sizes z ON z.dataset = m.dataset
JOIN rescored r ON r.algorithm = m.algorithm AND r.dataset = m.dataset
  AND r.antecedent = array_to_string(m.antecedent, ', ') AND r.consequent = array_to_string(m.consequent, ', ')
LEFT JOIN subset_counts a ON a.dataset = m.dataset AND a.segment = z.segment AND a.itemset = m.antecedent
LEFT JOIN subset_counts u ON u.dataset = m.dataset AND u.segment = z.segment AND u.itemset = list_sort(m.antecedent || m.consequent)
LEFT JOIN seg_rules p ON p.algorithm = m.algorithm AND p.dataset = m.dataset AND p.segment = z.segment
  AND p.antecedent = m.antecedent AND p.consequent = m.consequent"""


def _rules_by_column_sql(column: str) -> str:
    sql = RESCORED_RULES_CTE.replace("round(mag * 100)", f"round({column} * 100)").replace("round(l.mag * 100)", f"round(l.{column} * 100)")
    return f"""SELECT dataset, '{column}' AS segment_column, antecedent, consequent, segments, accuracy FROM (WITH RECURSIVE {sql},
produced AS (SELECT dataset, array_to_string(antecedent, ', ') AS antecedent, array_to_string(consequent, ', ') AS consequent,
                    count(DISTINCT segment) AS segments FROM seg_rules WHERE algorithm = '{ALGORITHM}' GROUP BY ALL)
SELECT * FROM rescored JOIN produced USING (dataset, antecedent, consequent) WHERE algorithm = '{ALGORITHM}')"""


RULES_BY_COLUMN_SQL = "\nUNION ALL\n".join(map(_rules_by_column_sql, SEGMENT_COLUMNS))

BROKEN_RULES_SQL = f"""WITH RECURSIVE {RESCORED_RULES_CTE},
firm AS (SELECT *, string_split(antecedent, ', ') AS a, string_split(consequent, ', ') AS c
         FROM rescored WHERE algorithm = '{ALGORITHM}' AND accuracy >= 0.7::DOUBLE)
SELECT line_id, dataset, broken, b.antecedent, b.consequent, b.accuracy FROM (
  SELECT l.line_id, l.dataset, count(*) AS broken,
         arg_min({{'antecedent': antecedent, 'consequent': consequent, 'accuracy': accuracy}}, (-accuracy, len(a), antecedent, consequent)) AS b
  FROM labelled l JOIN firm f ON f.dataset = l.dataset AND list_has_all(l.items, f.a) AND NOT list_has_all(l.items, f.c)
  GROUP BY l.line_id, l.dataset)"""
