"""Jobs over curated event lines: decoding, labels, transactions and magnitude segmentation.

Each public function takes ``(spark, data_dir)``, reads ``quake_lines`` from ``data_dir`` and
returns a DataFrame. Datasets (the ``dataset`` column) are independent runs: every grouping,
fit and count is keyed by it. The SQL constants state the same results in plain SQL over the
input tables (registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismine.functions.labels import label_items, with_labels
from seismine.operators.kmeans import least_costs, lloyd_1d, mllib_kmeans, nearest_segment, quantize
from seismine.operators.support import count_label_sets
from seismine.operators.transactions import to_indicators
from seismine.plans.segmentation import MAG_SCALE, segment_events
from seismine.session import job_output, materialize
from seismine.sources.events import (
    decode_events,
    quarantine,
    read_events_csv,
    validation_report,
    write_events_csv,
)
from seismine.sources.tables import read_table


def _sql_double(col: str) -> str:
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite({value}) THEN {value} END"
    )


def _sql_int(col: str) -> str:
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


# Every line with its values parsed (NULL where a value is invalid).
PARSED_LINES_CTE = f"""parsed AS (
  SELECT line_id, dataset,
    {_sql_double('latitude')} AS latitude, {_sql_double('longitude')} AS longitude,
    {_sql_double('depth')} AS depth, {_sql_double('mag')} AS mag, {_sql_int('year')} AS year
  FROM quake_lines)"""

# Valid lines: all five values parse.
VALID_LINES_CTE = f"""{PARSED_LINES_CTE},
valid AS (
  SELECT * FROM parsed
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL
    AND mag IS NOT NULL AND year IS NOT NULL)"""

# Valid lines with their four labels and sorted label set.
LABELLED_FROM_VALID_CTE = """labelled AS (
  SELECT *, list_sort([hemisphere, quadrant, mag_band, depth_band]) AS items FROM (
    SELECT *,
      CASE WHEN latitude >= 0 THEN 'NH' ELSE 'SH' END AS hemisphere,
      CASE WHEN latitude >= 0 THEN (CASE WHEN longitude >= 0 THEN 'Q1' ELSE 'Q2' END)
           ELSE (CASE WHEN longitude >= 0 THEN 'Q4' ELSE 'Q3' END) END AS quadrant,
      CASE WHEN mag < 5 THEN 'LOW_MAG' WHEN mag < 6 THEN 'MED_MAG' ELSE 'HIGH_MAG' END AS mag_band,
      CASE WHEN depth < 70 THEN 'LOW_DEPTH' WHEN depth < 300 THEN 'MED_DEPTH' ELSE 'HIGH_DEPTH' END AS depth_band
    FROM valid))"""
LABELLED_LINES_CTE = f"""{VALID_LINES_CTE},
{LABELLED_FROM_VALID_CTE}"""


def lloyd_centers_cte(source: str, key: str = "dataset", k: int = 5, rounds: int = 20) -> str:
    """SQL for reproducible 1-D k-means per ``key`` over ``source`` (a relation with ``mag``).

    Yields ``centers(key, cs)`` with centers in hundredths, sorted ascending.
    """
    return f"""hist AS (
  SELECT {key}, CAST(round(mag * 100) AS BIGINT) AS x, count(*) AS w FROM {source} GROUP BY 1, 2),
lloyd(step, {key}, cs) AS (
  SELECT 0, {key}, list(lo + (2 * j + 1) * CAST(hi - lo AS DOUBLE) / {2 * k} ORDER BY j)
  FROM (SELECT {key}, min(x) AS lo, max(x) AS hi FROM hist GROUP BY 1), range({k}) r(j)
  GROUP BY {key}
  UNION ALL
  SELECT step + 1, {key}, list(c ORDER BY c) FROM (
    SELECT step, {key}, CAST(sum(x * w) AS DOUBLE) / CAST(sum(w) AS DOUBLE) AS c
    FROM (SELECT l.step, h.{key}, h.x, h.w, list_transform(l.cs, lambda v: abs(h.x - v)) AS ds
          FROM lloyd l JOIN hist h ON l.{key} = h.{key} WHERE l.step < {rounds})
    GROUP BY step, {key}, list_position(ds, list_min(ds)))
  GROUP BY step, {key}),
centers AS (SELECT {key}, cs FROM lloyd WHERE step = {rounds})"""


# Valid labelled lines with their segment (index of the nearest center in hundredths).
SEGMENTED_LINES_CTE = f"""{LABELLED_LINES_CTE},
{lloyd_centers_cte('valid')},
segmented AS (
  SELECT l.*, CAST(list_position(ds, list_min(ds)) - 1 AS INTEGER) AS segment,
         list_extract(c.cs, list_position(ds, list_min(ds))) / 100 AS center
  FROM (SELECT l.*, list_transform(c.cs, lambda v: abs(CAST(round(l.mag * 100) AS BIGINT) - v)) AS ds
        FROM labelled l JOIN centers c ON l.dataset = c.dataset) l
  JOIN centers c ON l.dataset = c.dataset)"""

VALID_EVENTS_SQL = f"""WITH RECURSIVE {VALID_LINES_CTE}
SELECT line_id, dataset, latitude, longitude, depth, mag, year FROM valid"""

EVENT_LABELS_SQL = f"""WITH RECURSIVE {LABELLED_LINES_CTE}
SELECT line_id, hemisphere, quadrant, mag_band, depth_band FROM labelled"""

YEARLY_LABEL_SHARES_SQL = f"""WITH RECURSIVE {LABELLED_LINES_CTE},
cubed AS (
  SELECT dataset, year, list_sort(list_filter([hemisphere, quadrant, mag_band, depth_band], lambda x: x IS NOT NULL)) AS itemset, count(*) AS freq
  FROM labelled GROUP BY dataset, year, CUBE (hemisphere, quadrant, mag_band, depth_band))
SELECT dataset, year, itemset, freq, freq::DOUBLE / max(freq) OVER (PARTITION BY dataset, year) AS share
FROM cubed QUALIFY len(itemset) > 0"""

INVALID_VALUE_COUNTS_SQL = f"""WITH RECURSIVE {PARSED_LINES_CTE},
per_dataset AS (
  SELECT dataset, count(*) AS rows,
    count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR depth IS NULL OR mag IS NULL OR year IS NULL) AS invalid_rows,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude, count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE depth IS NULL) AS depth, count(*) FILTER (WHERE mag IS NULL) AS mag,
    count(*) FILTER (WHERE year IS NULL) AS year
  FROM parsed GROUP BY dataset)
SELECT dataset, column_name, CAST(invalid AS BIGINT) AS invalid, CAST(rows AS BIGINT) AS rows,
       CAST(invalid_rows AS BIGINT) AS invalid_rows
FROM per_dataset UNPIVOT (invalid FOR column_name IN (latitude, longitude, depth, mag, year))"""

EVENT_CSV_ROWS_SQL = f"""WITH RECURSIVE {VALID_LINES_CTE}
SELECT dataset, latitude, longitude, depth, mag, year FROM valid"""

TRANSACTIONS_SQL = f"""WITH RECURSIVE {SEGMENTED_LINES_CTE}
SELECT line_id, dataset, segment, items FROM segmented"""

INDICATOR_COLUMNS_SQL = f"""WITH RECURSIVE {LABELLED_LINES_CTE}
SELECT line_id,
  CAST(hemisphere = 'NH' AS INTEGER) AS NH, CAST(hemisphere = 'SH' AS INTEGER) AS SH,
  CAST(quadrant = 'Q1' AS INTEGER) AS Q1, CAST(quadrant = 'Q2' AS INTEGER) AS Q2,
  CAST(quadrant = 'Q3' AS INTEGER) AS Q3, CAST(quadrant = 'Q4' AS INTEGER) AS Q4,
  CAST(mag_band = 'LOW_MAG' AS INTEGER) AS LOW_MAG, CAST(mag_band = 'MED_MAG' AS INTEGER) AS MED_MAG,
  CAST(mag_band = 'HIGH_MAG' AS INTEGER) AS HIGH_MAG,
  CAST(depth_band = 'LOW_DEPTH' AS INTEGER) AS LOW_DEPTH, CAST(depth_band = 'MED_DEPTH' AS INTEGER) AS MED_DEPTH,
  CAST(depth_band = 'HIGH_DEPTH' AS INTEGER) AS HIGH_DEPTH
FROM labelled"""

TRANSACTION_WEIGHTS_SQL = f"""WITH RECURSIVE {SEGMENTED_LINES_CTE}
SELECT dataset, segment, items, CAST(count(*) AS BIGINT) AS weight FROM segmented GROUP BY ALL"""

SEGMENT_CENTERS_SQL = f"""WITH RECURSIVE {VALID_LINES_CTE},
{lloyd_centers_cte('valid')}
SELECT dataset, CAST(i - 1 AS INTEGER) AS segment, cs[i] / 100 AS center
FROM centers, range(1, len(cs) + 1) r(i)"""

SEGMENT_ASSIGNMENT_SQL = f"""WITH RECURSIVE {SEGMENTED_LINES_CTE}
SELECT line_id, dataset, segment FROM segmented"""

SEGMENT_SIZES_SQL = f"""WITH RECURSIVE {SEGMENTED_LINES_CTE}
SELECT dataset, segment, CAST(count(*) AS BIGINT) AS rows FROM segmented GROUP BY ALL"""

SEGMENTATION_COST_SQL = f"""WITH RECURSIVE {SEGMENTED_LINES_CTE}
SELECT dataset, sum((mag - center) * (mag - center)) AS wssse FROM segmented GROUP BY ALL"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_lines")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(_lines(spark, data_dir), on_invalid="drop")


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid lines; invalid lines are written to the quarantine table with their first
    failing column (``<outputs>/quarantine``, replaced on each run)."""
    lines = _lines(spark, data_dir)
    quarantine(lines).write.mode("overwrite").parquet(job_output(spark, data_dir, "quarantine"))
    return decode_events(lines, on_invalid="drop")


def event_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines; evaluating the result fails on the first invalid line."""
    return decode_events(_lines(spark, data_dir), on_invalid="error")


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hemisphere, quadrant, magnitude band and depth band of every valid line."""
    labelled = with_labels(valid_events(spark, data_dir))
    return labelled.select("line_id", "hemisphere", "quadrant", "mag_band", "depth_band")


def event_label_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every combination of labels, its lines in each year of each dataset and their share of the year.

    A share that drifts over the years warns that rules mined from the whole dataset may no longer hold.
    """
    labelled = with_labels(valid_events(spark, data_dir))
    counts = count_label_sets(labelled, ["dataset", "year"], ["hemisphere", "quadrant", "mag_band", "depth_band"])
    # The empty set, which counts all lines of the year, is its largest.
    lines = F.max("freq").over(Window.partitionBy("dataset", "year"))
    shares = counts.withColumn("share", F.col("freq") / lines)
    return shares.where(F.size("itemset") > 0)


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid values per dataset and column, with dataset row counts."""
    return validation_report(_lines(spark, data_dir))


def event_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events as header CSV per dataset, then read them back with a fixed schema."""
    path = job_output(spark, data_dir, "events_csv")
    write_events_csv(valid_events(spark, data_dir), path)
    return read_events_csv(spark, path)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line as ``(line_id, dataset, segment, items)``."""
    events = valid_events(spark, data_dir)
    tagged = segment_events(events).segment_of(events)
    return tagged.select("line_id", "dataset", "segment", label_items(tagged).alias("items"))


def transactions_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line as twelve 0/1 label indicators."""
    return to_indicators(valid_events(spark, data_dir))


def transaction_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical transactions of a segment collapsed into ``(dataset, segment, items, weight)``."""
    return segment_events(valid_events(spark, data_dir)).transactions


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible magnitude k-means (k = 5) per dataset: ``(dataset, segment, center)``."""
    return segment_events(valid_events(spark, data_dir)).centers()


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every valid line: ``(line_id, dataset, segment)``."""
    events = valid_events(spark, data_dir)
    seg = segment_events(events)
    return seg.segment_of(events).select("line_id", "dataset", "segment")


def kmeans_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per segment: ``(dataset, segment, rows)``."""
    seg = segment_events(valid_events(spark, data_dir))
    return seg.assigned_values().groupBy("dataset", "segment").agg(F.sum("weight").cast("bigint").alias("rows"))


def _cost(assigned: DataFrame, model: DataFrame, keys, scale: float) -> DataFrame:
    """Sum of squared distances from each magnitude to its segment's center, per fit."""
    joined = assigned.join(model, list(keys))
    center = F.element_at("centers", F.col("segment") + 1) / F.lit(float(scale))
    return joined.groupBy(*keys).agg(
        F.sum(F.col("weight") * (F.col("mag") - center) * (F.col("mag") - center)).alias("wssse")
    )


def kmeans_wssse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering cost of the reproducible segmentation, per dataset."""
    seg = segment_events(valid_events(spark, data_dir))
    return _cost(seg.assigned_values(), seg.model, seg.keys, seg.center_scale)


def segment_report(seg) -> DataFrame:
    """``(keys, segment, center, rows, wssse)``: each segment's center and size, and the fit's
    cost (sum of squared magnitude distances to the assigned centers) on each of its rows."""
    assigned = seg.assigned_values()
    sizes = assigned.groupBy(*seg.keys, "segment").agg(F.sum("weight").cast("bigint").alias("rows"))
    cost = _cost(assigned, seg.model, seg.keys, seg.center_scale)
    return (
        seg.centers()
        .join(sizes, [*seg.keys, "segment"], "left")
        .join(cost, seg.keys)
        .select(*seg.keys, "segment", "center", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "wssse")
    )


def kmeans_mllib(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded ``pyspark.ml`` k-means (k = 5, 20 iterations) on magnitude per dataset, with each
    segment's center and size and the dataset's cost."""
    return segment_report(segment_events(valid_events(spark, data_dir), method="mllib", seed=seed))


def _magnitudes_per_k(spark: SparkSession, data_dir: str, k_values) -> DataFrame:
    """``(dataset, mag, weight, k)``: each dataset's distinct magnitudes, repeated for every k."""
    magnitudes = valid_events(spark, data_dir).groupBy("dataset", "mag").agg(F.count(F.lit(1)).alias("weight"))
    return materialize(magnitudes).select("*", F.explode(F.array(*[F.lit(int(k)) for k in k_values])).alias("k"))


def _reproducible_costs(per_k: DataFrame) -> DataFrame:
    x = quantize(F.col("mag"), MAG_SCALE)
    hist = per_k.groupBy("dataset", "k", x.alias("x")).agg(F.sum("weight").alias("weight"))
    model = lloyd_1d(hist, ["dataset", "k"], "k")
    return _cost(nearest_segment(per_k, model, ["dataset", "k"], x), model, ["dataset", "k"], float(MAG_SCALE))


def kmeans_elbow(spark: SparkSession, data_dir: str, k_values=range(2, 11)) -> DataFrame:
    """Cost of the reproducible magnitude k-means for every k of ``k_values``, per dataset.

    All fits run together, keyed by ``(dataset, k)``. No k is chosen.
    """
    return _reproducible_costs(_magnitudes_per_k(spark, data_dir, k_values)).select("dataset", "k", "wssse")


def kmeans_elbow_mllib(spark: SparkSession, data_dir: str, k_values=range(2, 11), seed: int = 42) -> DataFrame:
    """Cost of seeded ``pyspark.ml`` k-means for every k of ``k_values``, beside the reproducible one's.

    The fits see each distinct magnitude once, weighted by its lines, which is the same objective.
    """
    keys = ["dataset", "k"]
    per_k = _magnitudes_per_k(spark, data_dir, k_values)
    model = mllib_kmeans(per_k.withColumn("weight", F.col("weight").cast("double")), keys, "mag", "weight", k="k", seed=seed)
    costs = _cost(nearest_segment(per_k, model, keys, F.col("mag")), model, keys, 1.0)
    return costs.join(_reproducible_costs(per_k).withColumnRenamed("wssse", "reproducible_wssse"), keys)


def kmeans_elbow_optimal(spark: SparkSession, data_dir: str, k_values=range(2, 11)) -> DataFrame:
    """The least cost that any k magnitude segments can reach, beside the reproducible k-means' cost.

    The two show how much of an elbow comes from the data, and how much from where the centers started.
    """
    per_k = _magnitudes_per_k(spark, data_dir, k_values)
    values = per_k.where(F.col("k") == min(k_values)).drop("k")
    least = least_costs(values, ["dataset"], "mag", "weight", max(k_values)).withColumnRenamed("cost", "least_wssse")
    return least.join(_reproducible_costs(per_k).withColumnRenamed("wssse", "reproducible_wssse"), ["dataset", "k"])


def kmeans_magnitude_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that equal magnitudes share one segment: per dataset, the number of distinct
    magnitudes, how many of them are split over more than one segment (always 0 for a
    nearest-center assignment), and the segment count."""
    assigned = segment_events(valid_events(spark, data_dir)).assigned_values()
    per_mag = assigned.groupBy("dataset", "mag").agg(F.countDistinct("segment").alias("segments"))
    return per_mag.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("magnitudes"),
        F.count(F.when(F.col("segments") > 1, 1)).cast("bigint").alias("split_magnitudes"),
    ).join(
        assigned.groupBy("dataset").agg(F.countDistinct("segment").cast("bigint").alias("segments")), "dataset"
    )


MAGNITUDE_CONSISTENCY_SQL = f"""WITH RECURSIVE {SEGMENTED_LINES_CTE}
SELECT dataset, CAST(count(DISTINCT mag) AS BIGINT) AS magnitudes, CAST(0 AS BIGINT) AS split_magnitudes,
       CAST(count(DISTINCT segment) AS BIGINT) AS segments
FROM segmented GROUP BY dataset"""

# Reproducible k-means for every k of 2..10 per dataset, and each fit's cost.
ELBOW_COSTS_SQL = f"""WITH RECURSIVE {VALID_LINES_CTE},
hist AS (SELECT dataset, CAST(round(mag * 100) AS BIGINT) AS x, count(*) AS w FROM valid GROUP BY 1, 2),
fits AS (SELECT dataset, k, min(x) AS lo, max(x) AS hi FROM hist, range(2, 11) r(k) GROUP BY dataset, k),
lloyd(step, dataset, k, cs) AS (
  SELECT 0, dataset, k, list_transform(range(k), lambda j: lo + (2 * j + 1) * CAST(hi - lo AS DOUBLE) / (2 * k)) FROM fits
  UNION ALL
  SELECT step + 1, dataset, k, list(c ORDER BY c) FROM (
    SELECT step, dataset, k, CAST(sum(x * w) AS DOUBLE) / CAST(sum(w) AS DOUBLE) AS c
    FROM (SELECT l.step, l.dataset, l.k, h.x, h.w, list_transform(l.cs, lambda v: abs(h.x - v)) AS ds
          FROM lloyd l JOIN hist h ON l.dataset = h.dataset WHERE l.step < 20)
    GROUP BY step, dataset, k, list_position(ds, list_min(ds)))
  GROUP BY step, dataset, k),
centers AS (SELECT dataset, k, cs FROM lloyd WHERE step = 20)
SELECT dataset, CAST(k AS INTEGER) AS k, sum((mag - center) * (mag - center)) AS wssse FROM (
  SELECT v.dataset, c.k, v.mag,
         list_extract(c.cs, list_position(ds, list_min(ds))) / 100 AS center
  FROM (SELECT v.*, c.k, list_transform(c.cs, lambda u: abs(CAST(round(v.mag * 100) AS BIGINT) - u)) AS ds
        FROM valid v JOIN centers c ON v.dataset = c.dataset) v
  JOIN centers c ON v.dataset = c.dataset AND v.k = c.k)
GROUP BY dataset, k"""


# The least cost of every k: the best k clusters up to a magnitude extend the best k - 1 up to an earlier one.
OPTIMAL_COSTS_SQL = f"""WITH RECURSIVE {VALID_LINES_CTE},
centered AS (SELECT v.dataset, mag - m AS x FROM valid v JOIN (SELECT dataset, avg(mag) AS m FROM valid GROUP BY 1) USING (dataset)),
sums AS (
  SELECT dataset, row_number() OVER w AS i, sum(n) OVER w AS s0, sum(n * x) OVER w AS s1, sum(n * x * x) OVER w AS s2
  FROM (SELECT dataset, x, count(*) AS n FROM centered GROUP BY ALL) WINDOW w AS (PARTITION BY dataset ORDER BY x)),
starts AS (SELECT * FROM sums UNION ALL SELECT DISTINCT dataset, 0, 0, 0, 0 FROM sums),
clusters AS (
  SELECT b.dataset, a.i, b.i AS j, greatest(0, b.s2 - a.s2 - (b.s1 - a.s1) ** 2 / (b.s0 - a.s0)) AS cost
  FROM starts a JOIN sums b ON a.dataset = b.dataset AND a.i < b.i),
best(k, dataset, j, cost) AS (
  SELECT 1, dataset, j, cost FROM clusters WHERE i = 0
  UNION ALL
  SELECT b.k + 1, c.dataset, c.j, min(b.cost + c.cost) FROM best b JOIN clusters c ON c.dataset = b.dataset AND c.i = b.j
  WHERE b.k < 10 GROUP BY ALL)
SELECT b.dataset, CAST(b.k AS INTEGER) AS k, b.cost AS least_wssse, e.wssse AS reproducible_wssse
FROM best b JOIN (SELECT dataset, max(i) AS j FROM sums GROUP BY 1) USING (dataset, j)
JOIN ({ELBOW_COSTS_SQL}) e ON e.dataset = b.dataset AND e.k = b.k"""
