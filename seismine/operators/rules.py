"""Association rules: generation from frequent itemsets, merging across groups, re-scoring.

A rule ``A -> C`` comes from a frequent itemset ``S = A ∪ C`` with non-empty, disjoint ``A`` and
``C``; its confidence is ``freq(S) / freq(A)``. Antecedent counts are looked up with an equi-join
on the sorted antecedent array: every subset of a frequent itemset is frequent under a monotone
support rule, so the lookup always finds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismine.functions.itemsets import render, subsets
from seismine.operators.support import count_itemsets


def generate_rules(
    frequent: DataFrame,
    keys: Sequence[str],
    min_confidence: float = 0.7,
    single_consequent: bool = False,
    max_len: int | None = None,
) -> DataFrame:
    """``(keys, antecedent, consequent, freq_union, freq_antecedent, confidence)``.

    Every non-empty proper subset of a frequent itemset of size >= 2 becomes an antecedent, or,
    with ``single_consequent``, only the subsets that leave one item as consequent. ``max_len``
    bounds the itemset size; it is read from the data when not given.
    """
    keys = list(keys)
    multi = frequent.where(F.size("itemset") >= 2)
    if single_consequent:
        splits = multi.select(
            *keys, "itemset", "freq", F.explode("itemset").alias("c")
        ).select(*keys, "itemset", "freq", F.array_remove("itemset", F.col("c")).alias("antecedent"))
    else:
        if max_len is None:
            max_len = multi.agg(F.max(F.size("itemset"))).first()[0] or 0
        splits = multi.select(
            *keys, "itemset", "freq", F.explode(subsets(F.col("itemset"), range(1, max(max_len, 2)))).alias("antecedent")
        ).where(F.size("antecedent") < F.size("itemset"))
    lookup = frequent.select(*keys, F.col("itemset").alias("antecedent"), F.col("freq").alias("freq_antecedent"))
    rules = splits.join(lookup, [*keys, "antecedent"]).select(
        *keys,
        "antecedent",
        F.array_except("itemset", "antecedent").alias("consequent"),
        F.col("freq").alias("freq_union"),
        "freq_antecedent",
        (F.col("freq").cast("double") / F.col("freq_antecedent").cast("double")).alias("confidence"),
    )
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def merge_rules(rules: DataFrame, keys: Sequence[str], group: str = "segment") -> DataFrame:
    """One row per distinct rule over all values of ``group``; ``segments`` counts them."""
    return rules.groupBy(*keys, "antecedent", "consequent").agg(
        F.countDistinct(group).cast("bigint").alias("segments")
    )


def score_rules(
    rules: DataFrame,
    weighted: DataFrame,
    keys: Sequence[str],
    max_len: int | None = None,
    restrict: bool = True,
) -> DataFrame:
    """Add ``n_antecedent``, ``n_union`` and ``accuracy = n_union / n_antecedent`` to each rule.

    Counts are over all weighted transactions of the rule's group (``keys``). The distinct
    itemsets the rules need (antecedents and unions) are counted once, then joined back.
    ``accuracy`` is NULL when no transaction holds the antecedent. ``max_len``, when known,
    bounds the itemset sizes to count (otherwise they are read from the rules); ``restrict``
    cuts wide transactions down to the items the rules use before listing their subsets.
    """
    keys = list(keys)
    with_union = rules.withColumn("union_set", F.sort_array(F.array_union("antecedent", "consequent")))
    needed = (
        with_union.select(*keys, F.col("antecedent").alias("itemset"))
        .unionByName(with_union.select(*keys, F.col("union_set").alias("itemset")))
        .distinct()
    )
    sizes = range(0, max_len + 1) if max_len is not None else None
    counts = count_itemsets(weighted, needed, keys, sizes=sizes, restrict=restrict)
    ante = counts.select(*keys, F.col("itemset").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    unio = counts.select(*keys, F.col("itemset").alias("union_set"), F.col("freq").alias("n_union"))
    scored = with_union.join(ante, [*keys, "antecedent"], "left").join(unio, [*keys, "union_set"], "left")
    return scored.drop("union_set").withColumn(
        "accuracy", F.try_divide(F.col("n_union").cast("double"), F.col("n_antecedent").cast("double"))
    )


def rendered(rules: DataFrame, keys: Sequence[str], extra: Sequence[str] = ("accuracy",)) -> DataFrame:
    """Rules with item lists as text: sorted items joined by ', '."""
    return rules.select(
        *keys,
        render(F.col("antecedent")).alias("antecedent"),
        render(F.col("consequent")).alias("consequent"),
        *extra,
    )
