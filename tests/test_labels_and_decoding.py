"""Label boundaries and the validity rules of decoded event lines."""

import pytest
from pyspark.sql import functions as F

from seismine.functions.labels import with_labels
from seismine.sources.events import decode_events, quarantine, validation_report

LINE_SCHEMA = "line_id bigint, dataset string, latitude string, longitude string, depth string, mag string, year string"


def test_label_boundaries(spark):
    # Made-up lines on the label boundaries.
    rows = [
        (1, "d", "0", "0", "69.99", "4.99", "2020"),
        (2, "d", "0", "-0.01", "70", "5.0", "2020"),
        (3, "d", "-0.01", "-0.01", "299.99", "5.99", "2020"),
        (4, "d", "-0.01", "0", "300", "6.0", "2020"),
        (5, "d", "90", "180", "-2", "6.5", "2020"),
        (6, "d", "-0.0", "-0.0", "-0.0", "2.5", "2020"),
    ]
    df = decode_events(spark.createDataFrame(rows, LINE_SCHEMA))
    got = {r.line_id: (r.hemisphere, r.quadrant, r.mag_band, r.depth_band) for r in with_labels(df).collect()}
    assert got == {
        1: ("NH", "Q1", "LOW_MAG", "LOW_DEPTH"),
        2: ("NH", "Q2", "MED_MAG", "MED_DEPTH"),
        3: ("SH", "Q3", "MED_MAG", "MED_DEPTH"),
        4: ("SH", "Q4", "HIGH_MAG", "HIGH_DEPTH"),
        5: ("NH", "Q1", "HIGH_MAG", "LOW_DEPTH"),
        6: ("NH", "Q1", "LOW_MAG", "LOW_DEPTH"),
    }


# Event lines made up for the test; these carry deliberately invalid values.
INVALID = [
    (10, "d", "38.1", "-118.0", "7.5", "", "2020"),       # empty magnitude
    (11, "d", "38.1", "-118.0", "abc", "2.7", "2020"),    # text depth
    (12, "d", "38.1", "-118.0", "7.5", "2.7", "2020.0"),  # decimal year
    (13, "d", "38.1", "-118.0", "7.5", "NaN", "2020"),    # NaN magnitude
    (14, "d", "38.1", "7,5", "7.5", "2.7", "2020"),       # comma decimal
    (15, "d", None, "-118.0", "7.5", "2.7", "2020"),      # NULL latitude
    (16, "d", "38.1", "-118.0", "7.5", "4.5.1", "2020"),  # two points
    (17, "d", "38.1", "-118.0", "1e999", "2.7", "2020"),  # overflows to infinity
    (18, "d", "38.1", "Infinity", "7.5", "2.7", "2020"),
]
VALID = [(20, "d", " 38.1 ", "-118.0", "7.5", "2.7", " 2020 "), (21, "e", "+1.", ".5", "-3", "3e0", "-1")]


def test_invalid_rows_are_quarantined_with_first_failing_column(spark):
    lines = spark.createDataFrame(INVALID + VALID, LINE_SCHEMA)
    valid = decode_events(lines)
    assert sorted(r.line_id for r in valid.collect()) == [20, 21]
    row = valid.where("line_id = 20").first()
    assert (row.latitude, row.year) == (38.1, 2020)
    q = {r.line_id: r.column_name for r in quarantine(lines).collect()}
    assert q == {10: "mag", 11: "depth", 12: "year", 13: "mag", 14: "longitude", 15: "latitude", 16: "mag",
                 17: "depth", 18: "longitude"}


def test_strict_mode_fails_on_invalid_row(spark):
    lines = spark.createDataFrame(VALID + INVALID[:1], LINE_SCHEMA)
    with pytest.raises(Exception, match="invalid event line"):
        decode_events(lines, on_invalid="error").collect()
    assert decode_events(spark.createDataFrame(VALID, LINE_SCHEMA), on_invalid="error").count() == 2


def test_validation_report_counts_zero_columns(spark):
    lines = spark.createDataFrame(INVALID + VALID, LINE_SCHEMA)
    rep = {(r.dataset, r.column_name): (r.invalid, r.rows, r.invalid_rows) for r in validation_report(lines).collect()}
    assert rep[("d", "mag")] == (3, 10, 9)
    assert rep[("e", "latitude")] == (0, 1, 0)
    assert len(rep) == 10


def test_strict_decoding_of_the_dirty_table_fails(spark, data_root):
    import os

    from seismine.plans.events import event_decode_strict

    with pytest.raises(Exception, match="invalid event line"):
        event_decode_strict(spark, os.path.join(data_root, "odd")).count()
