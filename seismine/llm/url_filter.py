"""URL filtering against a list of canonical hosts and path prefixes.

A URL's canonical form is its host (A-Z lower-cased) and its path, without query and fragment.
An entry of the list fits its host, all subdomains of it, and every path that starts with the
entry's path. A blocked Bloom filter over the entries passes possible hits to an exact join,
which removes the false positives. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.llm.block_filter import build_filter, flag_possible
from seismine.session import materialize
from seismine.sources.tables import read_table

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Crawl policy: host, path prefix, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The text after the host up to the first ``?``, ``#`` or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", unlisted: str = "allow") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the entries that fit a URL, the longest
    wins; ``rule`` is its host and path as one string. A URL that no entry fits has a null
    ``rule`` and the verdict ``unlisted``. Null URLs and those without ``://`` have an empty host
    and path, which no entry fits. Entries with a null or empty host are ignored; of equal entries
    the alphabetically last verdict counts. Repeated rows are each judged. Other columns of
    ``pages`` are not read.
    """
    listed = materialize(
        rules.where((F.col("host") != "") & F.col("path").isNotNull())
        .groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    shapes = listed.select(_labels(F.col("rule_host")).alias("labels"), F.length("rule_path").alias("chars")).distinct().collect()
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not shapes:
        return judged.select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    # An entry can only equal a suffix of the host and a prefix of the path that have its shape.
    candidates = F.array(*[
        F.when(
            (F.col("host") != "") & (_labels(F.col("host")) >= s["labels"]) & (F.length("path") >= s["chars"]),
            F.struct(
                F.substring_index("host", ".", -s["labels"]).alias("rule_host"),
                F.substring("path", 1, s["chars"]).alias("rule_path"),
            ),
        )
        for s in shapes
    ])
    key = F.xxhash64("rule_host", "rule_path")
    keyed = judged.select("host", "path").distinct().select("host", "path", F.explode(F.array_compact(candidates)).alias("c"))
    keyed = keyed.select("host", "path", "c.*").withColumn("key", key)
    possible = flag_possible(keyed, "key", build_filter(listed.withColumn("key", key), "key"), "possible").where("possible")
    rule = F.concat("rule_host", "rule_path")
    fitting = possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), F.length("rule_host"))).alias("best")
    )
    return judged.join(materialize(fitting), ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by the crawl policy: which pages may be used?"""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
