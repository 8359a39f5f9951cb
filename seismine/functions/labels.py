"""Categorical labels of an event: hemisphere, quadrant, magnitude band and depth band.

The four families are mutually exclusive and together make the 12-label vocabulary from which
every transaction takes exactly one label per family. Cuts and labels are parameters of ``band``;
the values below are the defaults of the rule-mining job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label families and their labels, in the order the indicator columns are laid out.
HEMISPHERES = ("NH", "SH")
QUADRANTS = ("Q1", "Q2", "Q3", "Q4")
MAG_BANDS = ("LOW_MAG", "MED_MAG", "HIGH_MAG")
DEPTH_BANDS = ("LOW_DEPTH", "MED_DEPTH", "HIGH_DEPTH")
# Band boundaries: a value below the first cut gets the first label, and so on.
MAG_CUTS = (5.0, 6.0)
DEPTH_CUTS = (70.0, 300.0)

FAMILIES: dict[str, tuple[str, ...]] = {
    "hemisphere": HEMISPHERES,
    "quadrant": QUADRANTS,
    "magnitude": MAG_BANDS,
    "depth": DEPTH_BANDS,
}
VOCABULARY: tuple[str, ...] = tuple(item for items in FAMILIES.values() for item in items)


def hemisphere(lat: Column) -> Column:
    """NH for latitude >= 0 (the equator and -0.0 included), else SH."""
    return F.when(lat >= 0, F.lit("NH")).otherwise(F.lit("SH"))


def quadrant(lat: Column, lon: Column) -> Column:
    """Q1/Q2 in the north for longitude >= 0 / < 0; Q4/Q3 in the south likewise."""
    north = F.when(lon >= 0, F.lit("Q1")).otherwise(F.lit("Q2"))
    south = F.when(lon >= 0, F.lit("Q4")).otherwise(F.lit("Q3"))
    return F.when(lat >= 0, north).otherwise(south)


def band(value: Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the half-open interval ``[cut[i-1], cut[i])`` holding ``value``."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("band needs exactly one more label than cuts")
    expr = F.when(value < F.lit(float(cuts[0])), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(value < F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def with_labels(events: DataFrame) -> DataFrame:
    """Add hemisphere, quadrant, mag_band and depth_band to decoded (valid) events."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return events.select(
        "*",
        hemisphere(lat).alias("hemisphere"),
        quadrant(lat, lon).alias("quadrant"),
        band(F.col("mag"), MAG_CUTS, MAG_BANDS).alias("mag_band"),
        band(F.col("depth"), DEPTH_CUTS, DEPTH_BANDS).alias("depth_band"),
    )


def label_items(events: DataFrame) -> Column:
    """The sorted array of an event's four labels (its transaction)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.sort_array(
        F.array(
            hemisphere(lat),
            quadrant(lat, lon),
            band(F.col("mag"), MAG_CUTS, MAG_BANDS),
            band(F.col("depth"), DEPTH_CUTS, DEPTH_BANDS),
        )
    )


def vocabulary_frame(spark: SparkSession, families: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """The label vocabulary as a small lookup table ``(family, item)``."""
    families = families or FAMILIES
    rows = [(family, item) for family, items in families.items() for item in items]
    return spark.createDataFrame(rows, "family string, item string")


def family_of(item: Column, families: dict[str, Sequence[str]] | None = None) -> Column:
    """Family of a label; a label outside the vocabulary is a family of its own."""
    families = families or FAMILIES
    pairs = [F.lit(x) for family, items in families.items() for item in items for x in (item, family)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), item), item)
