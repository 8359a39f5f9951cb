"""Physical plans: no Python in the hot path, filters and columns pushed to the scan."""

import pytest

from seismine.plans import events, mining
from seismine.plans.segmentation import weighted_values

from .conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [events.event_labels, events.transactions_onehot,
                                 mining.rules_all_splits])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, sf_dir(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_event_reduction_reads_only_needed_columns(spark, data_root):
    df = weighted_values(events.valid_events(spark, sf_dir(data_root, "sf0.001")), ["dataset"])
    plan = _plan(df)
    assert "ReadSchema: struct<dataset:string,latitude:string,longitude:string,depth:string,mag:string,year:string>" in plan
    assert "line_id" not in plan.split("ReadSchema:")[1].split(">")[0]
