"""Every job compared with the SQL statement of its result, on the tables with NULLs, repeated
rows and repeated keys."""

import pytest

from seismine.plans import  runlog

from .conftest import assert_same_rows, duck, sf_dir
ORDERED = [
    (runlog.runlog_by_size, runlog.RUNTIME_BY_SIZE_SQL),
    (runlog.runlog_slowest, runlog.SLOWEST_RUNS_SQL),
]


@pytest.mark.parametrize("job, sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_report_matches_sql(spark, data_root, job, sql):
    d = sf_dir(data_root, "odd")
    assert_same_rows(job(spark, d), duck(d), sql, ordered=True)
