"""The two k-means costs side by side."""

import pytest

from seismine.plans import events

from .conftest import sf_dir


def test_standard_kmeans_costs_no_more_than_one_center(spark, data_root):
    d = sf_dir(data_root, "odd")
    got = {(r["dataset"], r["k"]): r for r in events.kmeans_elbow_mllib(spark, d, (2, 4)).collect()}
    plain = {(r["dataset"], r["k"]): r["wssse"] for r in events.kmeans_elbow(spark, d, (2, 4)).collect()}
    one = {r[0]: r[1] for r in events.valid_events(spark, d).groupBy("dataset").agg({"mag": "var_pop", "*": "count"})
           .selectExpr("dataset", "`var_pop(mag)` * `count(1)`").collect()}
    assert set(got) == set(plain) == {(dataset, k) for dataset in one for k in (2, 4)}
    for key, row in got.items():
        assert 0 <= row["wssse"] <= one[key[0]] + 1e-9
        assert row["reproducible_wssse"] == pytest.approx(plain[key])
