"""One-dimensional k-means segmentation of events by magnitude.

Two methods:

* ``lloyd_1d`` is reproducible: values are quantized (``x = round(mag * 100)``) and reduced to a
  histogram ``(fit keys, x, weight)``, whose size is bounded by the value range, not by the row
  count. Centers start evenly spread over ``[lo, hi]``; each round assigns bins to the nearest
  center and moves centers to their clusters' means from exact integer sums. Ties go to the
  lower center and empty clusters are dropped. Many fits (datasets, or every ``k`` of an elbow
  sweep) run together, keyed by their fit columns.
* ``mllib_kmeans`` fits ``pyspark.ml`` k-means (k-means|| initialization, seeded) on the distinct
  values weighted by their counts, which is the same objective as fitting every row.

Both describe a model as a small table ``(fit keys, centers array<double>)`` with centers sorted
ascending; segment ``i`` is the i-th center. ``nearest_segment`` tags rows with it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismine.session import materialize

# Distinct values of a fit that one task holds, at most; larger fits run their rounds as aggregations.
TASK_BINS = 50_000


def quantize(value: Column, scale: int = 100) -> Column:
    """``round(value * scale)`` as a whole-valued double, rounding half away from zero; any finite
    value has one."""
    return F.round(value * F.lit(scale))


def histogram(df: DataFrame, keys: Sequence[str], x: Column) -> DataFrame:
    """``(keys, x, weight)``: how many rows share each quantized value within each fit."""
    return df.groupBy(*keys, x.alias("x")).agg(F.count(F.lit(1)).alias("weight"))


def nearest_index(x: Column, centers: Column) -> Column:
    """0-based index of the center nearest to ``x``; on a tie the lower index wins."""
    scored = F.transform(
        centers, lambda c, i: F.named_struct(F.lit("d"), F.abs(x - c), F.lit("i"), i)
    )
    return F.array_min(scored).getField("i")


def _model_frame(spark, keys: Sequence[str], key_types: Sequence[T.DataType], centers: dict) -> DataFrame:
    fields = [T.StructField(k, t) for k, t in zip(keys, key_types)]
    fields.append(T.StructField("centers", T.ArrayType(T.DoubleType(), False)))
    rows = [(*key, [float(c) for c in cs]) for key, cs in centers.items()]
    return spark.createDataFrame(rows, T.StructType(fields))


def lloyd_round(centers: Column, bins: Column) -> Column:
    """One Lloyd round on a histogram ``bins`` (array of ``(x, w)``) given sorted ``centers``.

    Every bin goes to its nearest center (ties to the lower one); each center with members
    moves to the weighted mean of its bins, computed from exact integer sums with one division;
    centers without members are dropped. Built-in array functions only.
    """
    tagged = F.transform(bins, lambda b: F.struct(b["x"].alias("x"), b["w"].alias("w"), nearest_index(b["x"], centers).alias("i")))
    zero = F.struct(F.lit(0.0).alias("sx"), F.lit(0).cast("long").alias("sw"))
    sums = F.transform(
        F.sequence(F.lit(0), F.size(centers) - 1),
        lambda j: F.aggregate(
            F.filter(tagged, lambda t: t["i"] == j),
            zero,
            lambda acc, t: F.struct((acc["sx"] + t["x"] * t["w"]).alias("sx"), (acc["sw"] + t["w"]).alias("sw")),
        ),
    )
    kept = F.filter(sums, lambda s: s["sw"] > 0)
    return F.transform(kept, lambda s: s["sx"] / s["sw"].cast("double"))


def _starting_centers() -> Column:
    """``n_centers`` centers spread evenly between ``lo`` and ``hi``."""
    return F.transform(
        F.sequence(F.lit(0), F.col("n_centers") - 1),
        lambda j: F.col("lo") + (2 * j + 1) * (F.col("hi") - F.col("lo")).cast("double") / (2 * F.col("n_centers")),
    )


def _rounds_in_tasks(hist: DataFrame, keys: list[str], ends: list[Column], max_rounds: int) -> DataFrame:
    """All rounds of a fit in one task, on one array of its histogram."""
    bins = F.collect_list(F.struct(F.col("x").cast("double").alias("x"), F.col("weight").cast("long").alias("w")))
    # Few rows, but each is a whole fit's work: spread the fits over the cluster's cores instead
    # of letting the small table collapse into one task.
    cores = max(1, min(hist.sparkSession.sparkContext.defaultParallelism, 256))
    per_fit = hist.groupBy(*keys).agg(*ends, bins.alias("bins")).repartition(cores, *keys)
    fitted = F.aggregate(
        F.sequence(F.lit(1), F.lit(int(max_rounds))), _starting_centers(), lambda cs, _r: lloyd_round(cs, F.col("bins"))
    )
    return materialize(per_fit.select(*keys, F.sort_array(fitted).alias("centers")))


def _rounds_as_aggregations(hist: DataFrame, keys: list[str], ends: list[Column], max_rounds: int) -> DataFrame:
    """Each round as one aggregation over the histograms of all fits, until no center moves."""
    hist = materialize(hist.withColumn("x", F.col("x").cast("double")))
    model = materialize(hist.groupBy(*keys).agg(*ends).select(*keys, _starting_centers().alias("centers")))
    for _ in range(max_rounds):
        near = hist.join(model, keys).select(*keys, "x", "weight", nearest_index(F.col("x"), F.col("centers")).alias("i"))
        means = near.groupBy(*keys, "i").agg((F.sum(F.col("x") * F.col("weight")) / F.sum("weight").cast("double")).alias("c"))
        moved = materialize(means.groupBy(*keys).agg(F.sort_array(F.collect_list("c")).alias("centers")))
        settled = moved.join(model, [*keys, "centers"], "left_anti").isEmpty()
        model = moved
        if settled:
            break
    return model


def lloyd_1d(
    hist: DataFrame,
    keys: Sequence[str],
    k: int | str,
    max_rounds: int = 20,
    task_bins: int = TASK_BINS,
) -> DataFrame:
    """Fit reproducible 1-D k-means on a histogram ``(keys, x, weight)``.

    ``k`` is a number, or the name of a key column holding each fit's ``k``. Returns the model
    ``(keys, centers)`` with centers in units of ``x``, sorted ascending.

    Where every fit has at most ``task_bins`` distinct values, all rounds of all fits run in a single
    stage, one task for each fit. Otherwise each round is an aggregation, whatever the number of values.
    Both ways give the same centers: sums are of whole numbers, and a round at a fixed point reproduces
    its input, so ending there changes nothing.
    """
    keys = list(keys)
    k_col = F.col(k) if isinstance(k, str) else F.lit(int(k))
    ends = [F.min("x").alias("lo"), F.max("x").alias("hi"), F.first(k_col).cast("int").alias("n_centers")]
    most = hist.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    rounds = _rounds_in_tasks if most <= task_bins else _rounds_as_aggregations
    return rounds(hist, keys, ends, max_rounds)


def least_costs(values: DataFrame, keys: Sequence[str], value_col: str, weight_col: str, largest_k: int) -> DataFrame:
    """``(keys, k, cost)``: the least cost that any k centers can reach, for every k up to ``largest_k``.

    The best clusters of numbers are intervals, so the best way to split the values up to one of them into k
    clusters extends the best way to split some shorter part into k - 1. Prefix sums give the cost of every
    interval at once, and where the last cluster begins only moves up with the values, which halves the
    search again and again. One pass gives every k. A task holds the distinct values of a fit, for
    magnitudes in a few decimals some thousands; null and NaN are ignored.
    """
    keys = list(keys)
    rows = values.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).groupBy(*keys, F.col(value_col).cast("double").alias("x"))
    rows = rows.agg(F.sum(weight_col).cast("double").alias("w"))
    schema = T.StructType([*[values.schema[c] for c in keys], T.StructField("k", T.IntegerType()), T.StructField("cost", T.DoubleType())])

    def solve(key: tuple, fit: pd.DataFrame) -> pd.DataFrame:
        fit = fit.sort_values("x")
        return pd.DataFrame([(*key, k + 1, cost) for k, cost in enumerate(interval_costs(fit["x"].to_numpy(), fit["w"].to_numpy(), largest_k))], columns=schema.names)

    return rows.groupBy(*keys).applyInPandas(solve, schema)


def interval_costs(x: np.ndarray, w: np.ndarray, largest_k: int) -> list[float]:
    """The least cost of 1 to ``largest_k`` clusters of the sorted values ``x`` with weights ``w``."""
    x = x - np.average(x, weights=w)
    total, first, second = (np.append(0.0, np.cumsum(w * x**power)) for power in range(3))

    def cost(i: np.ndarray, j: int) -> np.ndarray:
        """Of one cluster from value ``i`` up to but without ``j``."""
        return np.maximum(second[j] - second[i] - (first[j] - first[i]) ** 2 / (total[j] - total[i]), 0.0)

    n = len(x)
    best = np.append(0.0, [cost(np.array([0]), j)[0] for j in range(1, n + 1)])
    out = [float(best[n])]
    for _ in range(1, largest_k):
        before, best = best, best.copy()
        # Each entry: the ends j to solve, and the range where their last cluster may begin.
        waiting = [(1, n, 0, n - 1)]
        while waiting:
            lo, hi, least, most = waiting.pop()
            if lo > hi:
                continue
            j = (lo + hi) // 2
            begins = np.arange(least, min(most, j - 1) + 1)
            costs = before[begins] + cost(begins, j)
            at = int(costs.argmin())
            best[j] = costs[at]
            waiting += [(lo, j - 1, least, int(begins[at])), (j + 1, hi, int(begins[at]), most)]
        out.append(float(best[n]))
    return out


def centers_table(model: DataFrame, keys: Sequence[str], scale: float = 1.0) -> DataFrame:
    """One row per segment: ``(keys, segment, center)`` with the center divided by ``scale``."""
    return model.select(*keys, F.posexplode("centers").alias("segment", "c")).select(
        *keys, F.col("segment").cast("int").alias("segment"), (F.col("c") / F.lit(float(scale))).alias("center")
    )


def nearest_segment(df: DataFrame, model: DataFrame, keys: Sequence[str], x: Column) -> DataFrame:
    """Add ``segment``: the index of the nearest center of the row's fit (ties to the lower)."""
    joined = df.join(model, list(keys))
    return joined.withColumn("segment", nearest_index(x, F.col("centers")).cast("int")).drop("centers")


def mllib_kmeans(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    k: int | str = 5,
    max_iter: int = 20,
    seed: int | None = 42,
) -> DataFrame:
    """Fit ``pyspark.ml`` k-means per fit on weighted distinct values ``(keys, value, weight)``.

    ``k`` is a number, or the name of a key column holding each fit's ``k``.
    Each fit is a distributed MLlib job over its own rows; MLlib has no grouping parameter, so
    the fits are submitted as concurrent jobs from a small thread pool. ``seed=None`` draws a fresh seed, as an unseeded run would.
    Returns the model ``(keys, centers)`` (sorted, distinct).
    """
    import random
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = values.sparkSession
    keys = list(keys)
    values = materialize(values)
    fit_keys = [tuple(r[c] for c in keys) for r in values.select(*keys).distinct().collect()]
    assembler = VectorAssembler(inputCols=[value_col], outputCol="features")

    def fit(key: tuple) -> list[float]:
        cond = F.lit(True)
        for c, v in zip(keys, key):
            cond = cond & (F.col(c) == F.lit(v))
        rows = assembler.transform(values.where(cond))
        n_centers = key[keys.index(k)] if isinstance(k, str) else k
        km = KMeans(k=n_centers, maxIter=max_iter, weightCol=weight_col, featuresCol="features",
                    seed=seed if seed is not None else random.randrange(1 << 62))
        return sorted({float(c[0]) for c in km.fit(rows).clusterCenters()})

    # Fits are independent Spark jobs; a few run at once so that their small stages overlap.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(fit_keys)))) as pool:
        centers = dict(zip(fit_keys, pool.map(fit, fit_keys)))
    key_types = [values.schema[c].dataType for c in keys]
    return _model_frame(spark, keys, key_types, centers)
