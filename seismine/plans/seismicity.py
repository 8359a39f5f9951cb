"""Jobs that look at earthquakes before or beside mining: aftershocks, completeness, and forecasts by region.

Each function takes ``(spark, data_dir)`` and reads ``quake_feed``. SQL statements of the results follow below.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismine.functions.itemsets import render, subsets
from seismine.functions.labels import DEPTH_BANDS, DEPTH_CUTS, MAG_BANDS, MAG_CUTS, band
from seismine.functions.parsing import is_finite
from seismine.operators.kmeans import quantize
from seismine.plans.catalog import CATALOG_EVENTS_VALID_CTE, LATEST_VERSIONS_SQL, catalog_events
from seismine.session import job_output, materialize
from seismine.sources.catalog import latest_versions
from seismine.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
REGION_DEGREES = 10
#: Earthquakes in the first step of the search for mainshocks, and how much each step adds to those before it.
FIRST_STEP, STEP_GROWTH = 1000, 8


def window_km(mag: Column) -> Column:
    """How far the aftershocks of an earthquake reach (Gardner and Knopoff)."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def window_days(mag: Column) -> Column:
    """How long the aftershocks of an earthquake go on (Gardner and Knopoff)."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def magnitude_steps(placed: DataFrame) -> list[int]:
    """Where to cut magnitudes, in hundredths and from the top, so that each step has ``STEP_GROWTH`` times the earthquakes above it."""
    counts = placed.groupBy("hundredths").count().orderBy(F.desc("hundredths")).collect()  # one row for each hundredth of magnitude
    cuts, above, aim = [], 0, FIRST_STEP
    for row in counts:
        above += row["count"]
        if above >= aim or row is counts[-1]:
            cuts.append(row["hundredths"])
            aim = above * STEP_GROWTH
    return cuts


def find_mainshocks(events: DataFrame) -> DataFrame:
    """``(event_id, mainshock_id)`` for every aftershock in ``events``.

    ``events`` has ``event_id`` (unique), ``time`` (UTC text), ``latitude``, ``longitude`` and ``mag``. The window
    of an earthquake holds smaller and later ones near it. Of several windows that hold an event, that of the
    greatest magnitude counts, then that of the earlier time, then that of the smaller id.

    The greatest earthquakes come first, then ever larger steps of smaller ones. An event that has a mainshock
    is not looked up again. Where earthquakes are dense, few events are left when the many small ones come, so
    the work follows the number of events and not that of all pairs in a window.
    """
    seconds = F.unix_micros(F.to_timestamp("time")) / 1e6
    placed = events.select("event_id", "latitude", "longitude", "mag", seconds.alias("t"), F.floor(F.col("mag") * 100).alias("hundredths"))
    placed = materialize(placed)
    found, rest, mains = [], placed, placed
    for least in magnitude_steps(placed):
        if found:
            rest = materialize(rest.where(smaller).join(found[-1], "event_id", "left_anti"))
            mains = placed.where(smaller)
        found.append(materialize(strongest_windows(mains.where(F.col("hundredths") >= least), rest)))
        smaller = F.col("hundredths") < least
    return reduce(DataFrame.unionByName, found) if found else placed.select("event_id", F.col("event_id").alias("mainshock_id"))


def strongest_windows(mains: DataFrame, events: DataFrame) -> DataFrame:
    """``(event_id, mainshock_id)`` for each of ``events`` in the window of any of ``mains``.

    Earthquakes are joined over cells of space and time. Each whole magnitude has a grid of its own, as wide
    as its windows, so a window lies in few cells and an event in one cell of each grid. Space is cut as a cube
    around the globe, in which neither the 180th meridian nor the poles are a border.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    axes = {name: (axis * EARTH_RADIUS_KM).alias(name) for name, axis in axes.items()}
    mains = mains.select("*", *axes.values(), F.floor("mag").cast("int").alias("grid"))
    grids = mains.select("grid").distinct()  # one row for each whole magnitude
    # No window of a grid is wider than that of the next whole magnitude, or longer than either formula gives.
    top = F.col("grid") + 1.0
    km, span = 2 * window_km(top), 86400 * F.greatest(window_days(top), window_days(F.least(top, F.lit(6.4999999))))
    cell = lambda value, size: F.floor(value / size)
    covered = lambda name, reach: F.sequence(cell(F.col(name) - reach, km), cell(F.col(name) + reach, km))

    reach = window_km(F.col("mag")) + 1e-6
    windows = mains.select("*", *[covered(n, reach).alias(f"{n}s") for n in axes], F.sequence(cell(F.col("t"), span), cell(F.col("t") + 86400 * window_days(F.col("mag")), span)).alias("ts"))
    for name in (*axes, "t"):
        windows = windows.withColumn(f"cell_{name}", F.explode(f"{name}s"))
    cells = ["grid", *[f"cell_{name}" for name in (*axes, "t")]]
    extent = [window_km(F.col("mag")).alias("km"), (86400 * window_days(F.col("mag"))).alias("span")]
    windows = windows.select(*cells, *extent, *[F.col(c).alias(f"main_{c}") for c in ("event_id", "latitude", "longitude", "mag", "t")])
    probes = events.select("*", *axes.values()).join(F.broadcast(grids), F.floor("mag") <= F.col("grid"))
    probes = probes.select("*", *[cell(F.col(n), km).alias(f"cell_{n}") for n in axes], cell(F.col("t"), span).alias("cell_t"))

    later = F.col("t") - F.col("main_t")
    inside = (F.col("mag") < F.col("main_mag")) & (later > 0) & (later <= F.col("span"))
    # Most pairs lie too far apart in latitude alone, which is quick to see.
    inside &= F.abs(F.col("latitude") - F.col("main_latitude")) * math.radians(EARTH_RADIUS_KM) <= F.col("km") + 1e-6
    near = distance_km(F.col("latitude"), F.col("longitude"), F.col("main_latitude"), F.col("main_longitude")) <= F.col("km")
    first = F.struct(-F.col("main_mag"), "main_t", "main_event_id")
    return probes.join(windows, cells).where(inside & near).groupBy("event_id").agg(F.min_by("main_event_id", first).alias("mainshock_id"))


def catalog_decluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept earthquake with the mainshock that it follows, or null if it is independent.

    Writes the independent ones as a curated dataset, ready for mining, under ``<outputs>/declustered``.
    """
    columns = ["event_id", "time", "latitude", "longitude", "depth", "mag"]
    events = materialize(catalog_events(read_table(spark, data_dir, "quake_feed")).select(*columns))
    marked = materialize(events.join(find_mainshocks(events), "event_id", "left"))
    independent = marked.where("mainshock_id is null").select("latitude", "longitude", "depth", "mag", F.substring("time", 1, 4).cast("int").alias("year"))
    independent.write.mode("overwrite").option("header", True).csv(job_output(spark, data_dir, "declustered"))
    return marked.select(*columns, "mainshock_id")


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which magnitude on each network's catalog is complete, year by year, and how magnitudes fall off.

    Networks miss small earthquakes, so the most frequent magnitude marks where their catalog becomes complete.
    """
    feed = read_table(spark, data_dir, "quake_feed").select("event_id", "updated", "source_file", "event_type", "time", "net", "mag")
    events = latest_versions(feed).where((F.col("event_type") == "earthquake") & is_finite(F.col("mag")))
    h = quantize(F.col("mag"))
    key = ["net", "year"]
    bins = events.groupBy("net", F.substring("time", 1, 4).cast("int").alias("year"), F.floor(h / 10).alias("bin"))
    bins = materialize(bins.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("total")))
    fullest = bins.groupBy(*key).agg(F.sum("n").alias("events"), F.max(F.struct("n", "bin"))["bin"].alias("mc_bin"))
    complete = bins.join(fullest, key).where("bin >= mc_bin").groupBy(*key, "events", "mc_bin").agg(F.sum("n").alias("complete_events"), F.sum("total").alias("total"))
    mc = F.col("mc_bin") / 10
    b_value = math.log10(math.e) / (F.col("total") / 100 / F.col("complete_events") - mc + 0.005)
    return complete.select(*key, "events", mc.alias("mc"), "complete_events", b_value.alias("b_value"), (b_value / F.sqrt("complete_events")).alias("b_error"))


def rules_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of earthquakes follow in a region in the month after others occurred there.

    A case is a region with two successive months that both have a downloaded file. Regions are few (cells of
    ten degrees), and so are months, so everything after the first aggregation is small. Writes the rules as
    CSV with header under ``<outputs>/forecast_rules``.
    """
    feed = read_table(spark, data_dir, "quake_feed")
    cell = [F.floor(F.col(c) / REGION_DEGREES).alias(f"{c}_cell") for c in ("latitude", "longitude")]
    region = ["latitude_cell", "longitude_cell"]
    labels = F.explode(F.array(band(F.col("mag"), MAG_CUTS, MAG_BANDS), band(F.col("depth"), DEPTH_CUTS, DEPTH_BANDS)))
    seen = catalog_events(feed).select(*cell, F.to_date(F.substring("time", 1, 7), "yyyy-MM").alias("month"), labels.alias("item"))
    seen = materialize(seen.groupBy(*region, "month").agg(F.sort_array(F.collect_set("item")).alias("items")))
    files = feed.select("source_file").distinct().select(F.to_date(F.substring("source_file", 1, 7), "yyyy-MM").alias("month"))
    files = materialize(files)
    pairs = files.join(files.select(F.add_months("month", -1).alias("month")), "month", "left_semi")
    pairs = materialize(pairs.select("month", F.add_months("month", 1).alias("next")))
    cases = seen.select(*region).distinct().count() * pairs.count()

    following = pairs.join(seen.withColumnRenamed("month", "next"), "next").select(*region, "month", F.explode("items").alias("item"))
    following = materialize(following)
    said = following.groupBy("item").agg(F.count(F.lit(1)).alias("said"))
    held = seen.join(pairs, "month").select(*region, "month", F.explode(subsets(F.col("items"), range(1, len(MAG_BANDS + DEPTH_BANDS) + 1))).alias("antecedent"))
    held = materialize(held)
    needed = held.groupBy("antecedent").agg(F.count(F.lit(1)).alias("antecedent_cases"))
    hits = held.join(following, [*region, "month"]).groupBy("antecedent", "item").agg(F.count(F.lit(1)).alias("hits"))
    confidence = F.col("hits") / F.col("antecedent_cases")
    rules = materialize(hits.join(needed, "antecedent").join(said, "item").select(
        render(F.col("antecedent")).alias("antecedent"), F.col("item").alias("consequent"), "antecedent_cases", "hits",
        confidence.alias("confidence"), (confidence / (F.col("said") / F.lit(cases))).alias("lift"),
    ))
    rules.write.mode("overwrite").option("header", True).csv(job_output(spark, data_dir, "forecast_rules"))
    return rules


# ---------------------------------------------------------------------------------------------
# The same results in SQL over the input tables.

# Kept earthquakes with their windows.
WINDOWS_CTE = f"""{CATALOG_EVENTS_VALID_CTE},
kept AS (
  SELECT v.line_id AS event_id, l.time, v.latitude, v.longitude, v.depth, v.mag, epoch_us(TRY_CAST(l.time AS TIMESTAMPTZ)) / 1e6 AS t,
         10 ** (0.1238 * v.mag + 0.983) AS km, 86400 * 10 ** (CASE WHEN v.mag >= 6.5 THEN 0.032 * v.mag + 2.7389 ELSE 0.5409 * v.mag - 0.547 END) AS span
  FROM valid v JOIN ({LATEST_VERSIONS_SQL}) l ON l.event_id = v.line_id)"""

MAINSHOCKS_SQL = f"""WITH {WINDOWS_CTE}
SELECT a.event_id, a.time, a.latitude, a.longitude, a.depth, a.mag, m.mainshock_id
FROM kept a LEFT JOIN (
  SELECT e.event_id, arg_min(m.event_id, (-m.mag, m.t, m.event_id)) AS mainshock_id
  FROM kept e JOIN kept m ON e.mag < m.mag AND e.t > m.t AND e.t - m.t <= m.span
  WHERE 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(sin(radians(e.latitude - m.latitude) / 2) ** 2
    + cos(radians(e.latitude)) * cos(radians(m.latitude)) * sin(radians(e.longitude - m.longitude) / 2) ** 2))) <= m.km
  GROUP BY e.event_id) m USING (event_id)"""

COMPLETENESS_SQL = f"""WITH hundredths AS (
  SELECT net, CAST(substr(time, 1, 4) AS INTEGER) AS year, round(100 * mag) AS h FROM ({LATEST_VERSIONS_SQL})
  WHERE event_type = 'earthquake' AND isfinite(mag)),
bins AS (SELECT net, year, floor(h / 10) AS bin, count(*) AS n FROM hundredths GROUP BY ALL),
fullest AS (SELECT net, year, arg_max(bin, (n, bin)) AS bin, CAST(sum(n) AS BIGINT) AS events FROM bins GROUP BY net, year),
complete AS (
  SELECT net, year, events, f.bin / 10 AS mc, count(*) AS complete_events, log10(exp(1)) / (avg(h / 100) - f.bin / 10 + 0.005) AS b_value
  FROM fullest f JOIN hundredths x USING (net, year) WHERE floor(h / 10) >= f.bin GROUP BY net, year, events, f.bin)
SELECT *, b_value / sqrt(complete_events) AS b_error FROM complete"""

FORECAST_RULES_SQL = f"""WITH {CATALOG_EVENTS_VALID_CTE},
located AS (
  SELECT floor(v.latitude / 10) AS a, floor(v.longitude / 10) AS b, CAST(substr(l.time, 1, 7) || '-01' AS DATE) AS month, unnest([
    CASE WHEN v.mag < 5 THEN 'LOW_MAG' WHEN v.mag < 6 THEN 'MED_MAG' ELSE 'HIGH_MAG' END,
    CASE WHEN v.depth < 70 THEN 'LOW_DEPTH' WHEN v.depth < 300 THEN 'MED_DEPTH' ELSE 'HIGH_DEPTH' END]) AS item
  FROM valid v JOIN ({LATEST_VERSIONS_SQL}) l ON l.event_id = v.line_id),
files AS (SELECT DISTINCT CAST(substr(source_file, 1, 7) || '-01' AS DATE) AS month FROM quake_feed),
cases AS (
  SELECT r.a, r.b, f.month,
         (SELECT list(DISTINCT item) FROM located x WHERE x.a = r.a AND x.b = r.b AND x.month = f.month) AS first_items,
         (SELECT list(DISTINCT item) FROM located x WHERE x.a = r.a AND x.b = r.b AND x.month = f.month + INTERVAL 1 MONTH) AS next_items
  FROM (SELECT DISTINCT a, b FROM located) r CROSS JOIN files f WHERE f.month + INTERVAL 1 MONTH IN (SELECT month FROM files)),
names AS (SELECT list_sort(list(DISTINCT item)) AS all_items FROM located),
sets AS (SELECT list_filter(all_items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s FROM names, range(1, 64) r(m) WHERE m < (1 << len(all_items))),
counted AS (
  SELECT s, c, count(*) AS antecedent_cases, count(*) FILTER (list_contains(next_items, c)) AS hits
  FROM sets CROSS JOIN (SELECT unnest(all_items) AS c FROM names) JOIN cases ON list_has_all(first_items, s) GROUP BY s, c)
SELECT array_to_string(s, ', ') AS antecedent, c AS consequent, antecedent_cases, hits, hits / antecedent_cases AS confidence,
       hits / antecedent_cases / ((SELECT count(*) FROM cases WHERE list_contains(next_items, c)) / (SELECT count(*) FROM cases)) AS lift
FROM counted WHERE hits > 0"""
