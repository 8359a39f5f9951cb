"""End-to-end rule jobs: decode, segment, label, mine per segment, merge, re-score, write.

A job reads the curated event lines once, segments each dataset by magnitude, and mines every
segment with the chosen algorithms. All four miners read the same weighted transactions, so
they see identical segments. For each algorithm the job

1. mines the rules of every segment and materializes them (this is the timed mining step),
2. merges the segments' rules into one distinct set per dataset,
3. re-scores each rule on all lines of its dataset,
4. writes one header CSV ``antecedent,consequent,accuracy`` per dataset under
   ``<output>/associationrules/<algorithm>/dataset=<name>/``, replacing earlier output, and
5. appends one run-log row ``(algorithm, master, dataset, elapsed_ms)`` per dataset to
   ``<output>/times/``.

Datasets are independent runs, but they are mined together in one Spark job per algorithm;
each dataset's run-log row carries the wall time of that shared mining step.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.operators.rules import merge_rules
from seismine.plans.events import valid_events
from seismine.plans.mining import ALGORITHMS, SEGMENT_KEYS, rescore, segment_rules
from seismine.plans.segmentation import Segmented, segment_events
from seismine.session import job_output, materialize
from seismine.sources.rulefiles import read_rules_csv, write_rules_csv
from seismine.sources.runlog import append_run_log, read_run_log


def run_rule_job(
    spark: SparkSession,
    seg: Segmented,
    algorithms,
    output_dir: str,
    side_by_side: bool = False,
) -> DataFrame:
    """Mine, merge, re-score and write rules of each algorithm over one segmentation.

    Returns ``(algorithm, dataset, antecedent, consequent, accuracy)`` for all algorithms. With
    ``side_by_side`` the miners share the cluster, each in a scheduler pool of its own: the whole job
    ends sooner, but each logged time includes waiting for the others. Otherwise each miner has the
    cluster to itself, so their times can be compared.
    """
    master = spark.sparkContext.master
    datasets = [r[0] for r in seg.model.select(*seg.keys).collect()]

    def mine_timed(algorithm: str) -> tuple[DataFrame, int]:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", algorithm)
        start = time.perf_counter()
        rules = materialize(segment_rules(seg.transactions, algorithm, SEGMENT_KEYS))
        return rules, int(round((time.perf_counter() - start) * 1000))

    with ThreadPoolExecutor(max_workers=len(algorithms) if side_by_side else 1) as pool:
        mined = dict(zip(algorithms, pool.map(inheritable_thread_target(mine_timed), algorithms)))
    log = [(algorithm, master, d, elapsed_ms) for algorithm, (_, elapsed_ms) in mined.items() for d in datasets]
    append_run_log(spark, log, f"{output_dir}/times")

    def finish(algorithm: str) -> DataFrame:
        rules, _ = mined[algorithm]
        scored = materialize(rescore(merge_rules(rules, ["dataset"]), seg.totals))
        write_rules_csv(scored, f"{output_dir}/associationrules/{algorithm}", ["dataset"], groups=seg.model.select("dataset"))
        return scored.select(F.lit(algorithm).alias("algorithm"), "*")

    with ThreadPoolExecutor(max_workers=len(mined)) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(finish), mined))


def events_rule_job(spark: SparkSession, events: DataFrame, algorithms, output_dir: str,
                    method: str = "lloyd", seed: int | None = 42, side_by_side: bool = False) -> DataFrame:
    """The rule job over decoded events ``(dataset, latitude, longitude, depth, mag, ...)``:
    segment each dataset once, then mine, merge, re-score and write per algorithm."""
    seg = segment_events(events, method=method, seed=seed)
    return run_rule_job(spark, seg, list(algorithms), output_dir, side_by_side)


def rule_job(spark: SparkSession, data_dir: str, algorithm: str, output_dir: str | None = None,
             method: str = "lloyd", seed: int | None = 42) -> DataFrame:
    """One algorithm's rule job over every dataset of ``quake_lines``."""
    output_dir = output_dir or job_output(spark, data_dir, "rule_jobs")
    events = valid_events(spark, data_dir)
    return events_rule_job(spark, events, [algorithm], output_dir, method, seed).drop("algorithm")


def rules_job_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule job whose segment itemsets are counted exhaustively (freq >= floor(0.6 n))."""
    return rule_job(spark, data_dir, "aprioriseq")


def rules_job_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule job with level-wise Apriori over union candidates (freq > floor(0.6 n))."""
    return rule_job(spark, data_dir, "aprioritailrec")


def rules_job_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule job with level-wise Apriori over family extensions (freq / n >= 0.6)."""
    return rule_job(spark, data_dir, "apriorimapreduce")


def rules_job_fpgrowth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule job with pattern growth (freq >= ceil(0.6 n)) and one-item consequents."""
    return rule_job(spark, data_dir, "fpgrowth")


def rules_job_mllib_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exhaustive rule job segmented by unseeded ``pyspark.ml`` k-means on magnitude.

    Segments, and so the rule set, may change between runs; each rule's accuracy cannot.
    """
    return rule_job(spark, data_dir, "aprioriseq", method="mllib", seed=None)


def rules_all_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four algorithms, side by side, on one shared segmentation of each dataset."""
    output_dir = job_output(spark, data_dir, "all_algorithms")
    return events_rule_job(spark, valid_events(spark, data_dir), ALGORITHMS, output_dir, side_by_side=True)


def mining_time_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four algorithms, one after the other, and return the run log they appended to.

    Rows are ``(algorithm, master, dataset, elapsed_ms)``; the log keeps rows of earlier runs
    written to the same output folder.
    """
    output_dir = job_output(spark, data_dir, "mining_time_log")
    events_rule_job(spark, valid_events(spark, data_dir), ALGORITHMS, output_dir)
    return read_run_log(spark, f"{output_dir}/times")


def rules_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write re-scored rules as one header CSV per algorithm and dataset and read them back."""
    from seismine.plans.mining import rules_rescored

    path = job_output(spark, data_dir, "rules_csv")
    write_rules_csv(rules_rescored(spark, data_dir), path, ["algorithm", "dataset"])
    return read_rules_csv(spark, path).select("algorithm", "dataset", "antecedent", "consequent", "accuracy")

