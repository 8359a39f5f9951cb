"""Results that are not fixed, checked by their laws; and the CSV sinks' overwrite and header rules."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from seismine.operators import miners
from seismine.operators.kmeans import histogram, lloyd_1d, quantize
from seismine.plans import events, rule_jobs, runlog
from seismine.sources.events import read_events_csv, write_events_csv
from seismine.sources.rulefiles import read_rules_csv, write_rules_csv

from .conftest import duck, sf_dir


def test_seeded_mllib_kmeans_laws(spark, data_root):
    d = sf_dir(data_root, "odd")
    con = duck(d)
    got = events.kmeans_mllib(spark, d).toPandas()
    valid = con.execute(f"WITH RECURSIVE {events.VALID_LINES_CTE} SELECT dataset, mag FROM valid").df()
    for dataset, rows in got.groupby("dataset"):
        rows = rows.sort_values("segment")
        mags = valid[valid.dataset == dataset].mag
        centers = list(rows.center)
        assert len(centers) <= 5 and list(rows.segment) == list(range(len(centers)))
        assert centers == sorted(set(centers))
        assert mags.min() <= centers[0] and centers[-1] <= mags.max()
        assert rows.rows.sum() == len(mags)
        nearest = mags.map(lambda m: min(range(len(centers)), key=lambda i: (abs(m - centers[i]), i)))
        assert list(rows.rows) == [int((nearest == i).sum()) for i in range(len(centers))]
        cost = sum((m - centers[i]) ** 2 for m, i in zip(mags, nearest))
        assert rows.wssse.nunique() == 1 and abs(rows.wssse.iloc[0] - cost) < 1e-6 * max(cost, 1)
    again = events.kmeans_mllib(spark, d).toPandas()
    assert sorted(map(tuple, got[["dataset", "center"]].values)) == sorted(map(tuple, again[["dataset", "center"]].values))


def test_unseeded_segmentation_keeps_accuracy_global(spark, data_root):
    d = sf_dir(data_root, "odd")
    got = rule_jobs.rules_job_mllib_segments(spark, d).toPandas()
    assert len(got) > 0
    sql = f"""WITH RECURSIVE {events.LABELLED_LINES_CTE}
    SELECT count(*) FILTER (WHERE list_has_all(items, ?)) AS a,
           count(*) FILTER (WHERE list_has_all(items, ?) AND list_has_all(items, ?)) AS u
    FROM labelled WHERE dataset = ?"""
    con = duck(d)
    for row in got.head(30).itertuples():
        ante, cons = row.antecedent.split(", "), row.consequent.split(", ")
        a, u = con.execute(sql, [ante, ante, cons, row.dataset]).fetchall()[0]
        assert row.accuracy == u / a


def test_event_csv_with_a_wrong_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "dataset=x")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("lat,longitude,depth,mag,year\n1.0,2.0,3.0,4.0,2020\n")
    with pytest.raises(Exception):
        read_events_csv(spark, folder).collect()


def test_event_csv_round_trip_is_exact(spark):
    # Made-up events with values that are hard to write and read back exactly.
    rows = [("a", 0.1 + 0.2, -1e-300, 123456.789, 2.5, 2020), ("b", -90.0, 180.0, -0.0, 9.99, -1)]
    df = spark.createDataFrame(rows, "dataset string, latitude double, longitude double, depth double, mag double, year int")
    folder = tempfile.mkdtemp(prefix="csv-") + "/events"
    write_events_csv(df, folder)
    back = sorted(tuple(r) for r in read_events_csv(spark, folder).collect())
    assert back == sorted(rows)


def test_rule_csv_rerun_leaves_no_rules_of_the_run_before(spark):
    folder = tempfile.mkdtemp(prefix="rules-") + "/rules"
    schema = "algorithm string, dataset string, antecedent string, consequent string, accuracy double"
    # Made-up rules for the test.
    first = [("a1", "d1", "NH, Q2", "LOW_MAG", 0.5), ("a1", "d2", "NH", "Q2", 0.25), ("a2", "d1", "SH", "Q3", 1 / 3)]
    write_rules_csv(spark.createDataFrame(first, schema), folder, ["algorithm", "dataset"])
    write_rules_csv(spark.createDataFrame([("a1", "d1", "Q2", "NH", 0.75)], schema), folder, ["algorithm", "dataset"])
    back = sorted(tuple(r) for r in read_rules_csv(spark, folder).select("algorithm", "dataset", "antecedent", "consequent", "accuracy").collect())
    assert back == [("a1", "d1", "Q2", "NH", 0.75)]
    with open([os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs if f.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "antecedent,consequent,accuracy"


def test_rule_job_writes_one_rule_file_per_run_and_appends_the_run_log(spark, data_root):
    d = sf_dir(data_root, "odd")
    out = tempfile.mkdtemp(prefix="job-")
    first = rule_jobs.rule_job(spark, d, "aprioriseq", output_dir=out).count()
    rule_jobs.rule_job(spark, d, "aprioriseq", output_dir=out).count()
    root = os.path.join(out, "associationrules", "aprioriseq")
    folders = sorted(f for f in os.listdir(root) if f.startswith("dataset="))
    assert len(folders) == 4
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(root, folder)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(root, folder, files[0])) as f:
            assert f.readline().strip() == "antecedent,consequent,accuracy"
    assert read_rules_csv(spark, root, ["dataset"]).count() == first
    from seismine.sources.runlog import read_run_log

    log = read_run_log(spark, os.path.join(out, "times")).collect()
    assert len(log) == 8 and {r.algorithm for r in log} == {"aprioriseq"}
    assert {r.dataset for r in log} == {f.split("=", 1)[1] for f in folders}
    assert all(r.elapsed_ms > 0 for r in log)


def test_slowest_runs_are_ranked_without_gaps_over_many_partitions(spark):
    runs = spark.range(20_000).select(F.pmod(F.xxhash64("id"), F.lit(997)).alias("ms"), "id")
    ranked = runlog._ranked(runs.repartition(8).orderBy(F.desc("ms"), "id")).select("rank", "ms", "id").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 20_001))
    assert [(r["ms"], r["id"]) for r in ranked] == sorted(((r["ms"], r["id"]) for r in ranked), key=lambda r: (-r[0], r[1]))


def test_pattern_growth_on_wide_baskets_agrees_with_mllib(spark):
    # Made-up baskets of up to nine items; one very wide basket adds no levels.
    baskets = [([f"i{j}" for j in range(9) if (k * (j + 3)) % 7 < 5], 1) for k in range(60)] + [([f"w{j}" for j in range(200)], 1)]
    frame = spark.createDataFrame(baskets, "items array<string>, weight bigint").withColumn("items", F.sort_array("items")).withColumn("g", F.lit(1))
    grown = miners.pattern_growth(frame, ["g"], 0.4)
    wanted = miners.mllib_fpgrowth(frame.select("items"), 0.4)
    rows = lambda df: {(tuple(r["itemset"]), r["freq"]) for r in df.collect()}
    assert rows(grown) == rows(wanted)
    assert max(len(i) for i, _ in rows(grown)) > 4


def test_folder_names_stay_text_and_huge_magnitudes_fit(spark):
    folder = tempfile.mkdtemp(prefix="events-") + "/events"
    row = spark.createDataFrame([("007", 1.0, 2.0, 3.0, 4.5, 2020)], "dataset string, latitude double, longitude double, depth double, mag double, year int")
    write_events_csv(row, folder)
    assert read_events_csv(spark, folder).first()["dataset"] == "007"
    values = spark.createDataFrame([("d", 2.5), ("d", 3.0), ("d", 1e20)], "dataset string, mag double")
    model = lloyd_1d(histogram(values, ["dataset"], quantize(F.col("mag"))), ["dataset"], 2)
    assert model.first()["centers"][-1] == 1e22
