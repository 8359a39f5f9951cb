"""What jobs leave behind: curated files, rule files of groups without rules, and the run log."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seismine.plans import rule_jobs
from seismine.sources.catalog import (
    MONTHLY_SCHEMA,
    check_reconciled,
    check_written,
    file_counts,
    latest_versions,
    read_by_month,
    write_by_month,
)
from seismine.sources.catalog_csv import scan_catalog_csv
from seismine.sources.rulefiles import read_rules_csv, write_rules_csv
from seismine.sources.tables import read_table

from .conftest import sf_dir


def test_a_group_without_rules_gets_a_file_with_the_header_alone(spark, tmp_path):
    rules = spark.createDataFrame([("a b", "NH", "Q1, LOW_MAG", 0.5)], "dataset string, antecedent string, consequent string, accuracy double")
    groups = spark.createDataFrame([("a b",), ("none:1",)], "dataset string")
    for _ in range(2):
        write_rules_csv(rules, str(tmp_path), ["dataset"], groups=groups)
    empty = [f.read_text().strip() for f in tmp_path.glob("dataset=none*/*.csv")]
    assert empty == ["antecedent,consequent,accuracy"]
    assert read_rules_csv(spark, str(tmp_path), ["dataset"]).select(*rules.columns).collect() == rules.collect()


def test_time_log_grows_by_one_row_per_algorithm_and_dataset(spark, data_root):
    d = sf_dir(data_root, "odd")
    datasets = read_table(spark, d, "quake_lines").where("dataset is not null").select("dataset").distinct().count()
    for runs in (1, 2):
        log = rule_jobs.mining_time_log(spark, d)
        assert log.columns == ["algorithm", "master", "dataset", "elapsed_ms"]
        counts = log.where("elapsed_ms >= 0").groupBy("algorithm").count().collect()
        assert sorted(tuple(r) for r in counts) == [
            (a, runs * datasets) for a in ("apriorimapreduce", "aprioriseq", "aprioritailrec", "fpgrowth")
        ]


def test_counts_that_do_not_add_up_are_reported(spark, data_root):
    feed = read_table(spark, sf_dir(data_root, "odd"), "quake_feed")
    check_reconciled(file_counts(feed), feed.count())
    with pytest.raises(ValueError, match="add up"):
        check_reconciled(file_counts(feed), feed.count() + 1)
    with pytest.raises(ValueError, match="were written"):
        check_written(1, 2)


def test_a_month_has_its_own_folder_which_a_rerun_replaces(spark, tmp_path):
    rows = [("a", "2020-01-05T00:00:00Z", "2020-01"), ("b", "2020-01-06T00:00:00Z", "2020-01"), ("c", "2020-02-01T00:00:00Z", "2020-02")]
    feed = spark.createDataFrame(rows, "event_id string, time string, month string")
    others = [F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude", "depth", "mag")]
    feed = feed.select("event_id", "time", *others, F.lit(None).cast("timestamp_ntz").alias("updated"), "month")
    path = str(tmp_path / "months")
    assert write_by_month(feed, path) == ["2020-01", "2020-02"]
    assert write_by_month(feed.where("event_id = 'b'"), path) == ["2020-01"]
    assert [p.name for p in tmp_path.iterdir()] == ["months"]
    assert sorted(p.name for p in (tmp_path / "months").iterdir()) == ["2020-01", "2020-02"]
    got = read_by_month(spark, path, ["2020-01", "2020-02"])
    assert sorted((r["event_id"], r["month"]) for r in got.collect()) == [("b", "2020-01"), ("c", "2020-02")]
    assert write_by_month(feed.limit(0), path) == []
    assert read_by_month(spark, path, []).columns == got.columns == [*spark.createDataFrame([], MONTHLY_SCHEMA).columns, "month"]


def test_latest_version_is_chosen_to_the_microsecond(spark):
    rows = [("e", "2020-01-01 00:00:00.000002", "b", 1), ("e", "2020-01-01 00:00:00.000002", "a", 2), ("e", "2020-01-01 00:00:00.000001", "a", 3)]
    feed = spark.createDataFrame(rows, "event_id string, updated string, source_file string, v int")
    feed = feed.withColumn("updated", F.col("updated").cast("timestamp_ntz"))
    assert latest_versions(feed).select("source_file", "v").collect() == [("a", 2)]


def test_monthly_files_are_matched_by_column_names(spark, tmp_path):
    # Made-up downloads: another column order, an unknown column, a text with quotes and a line break.
    (tmp_path / "2020-01.csv").write_text('mag,extra,event_id,place\n2.5,x,us1,"5 km ""N"", A\n B "\n')
    (tmp_path / "2020-02.csv").mkdir()
    (tmp_path / "2020-02.csv" / "part-0.csv").write_text("event_id,updated\nus2,2020-02-01T00:00:00.123456\n")
    got = scan_catalog_csv(spark, str(tmp_path)).orderBy("event_id")
    picked = got.select("event_id", "mag", "place", F.col("updated").cast("string"), "source_file").collect()
    assert [tuple(r) for r in picked] == [
        ("us1", 2.5, '5 km "N", A\n B ', None, "2020-01.csv"),
        ("us2", None, None, "2020-02-01 00:00:00.123456", "2020-02.csv"),
    ]
