"""The numbers behind common charts: histograms, kernel densities, box plots,
regression lines and bootstrap intervals.

Each statistic is a distributed aggregate. Density points and bootstrap replicates are
added up as one array per task, so the data is neither collected nor multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregate import corr_from_moments, ols_from_moments, pair_moments
from quarry.operators.quantiles import exact_quantiles


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width counts and densities from min to max; bins are ``[lo, hi)`` except the
    last, which also holds the maximum. Empty bins are kept."""
    vals = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    mn = vals.select(F.min("x")).scalar()
    mx = vals.select(F.max("x")).scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    step = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi).otherwise(lo + i * step)

    guess = F.least(F.floor((F.col("x") - lo) / (hi - lo) * bins), F.lit(bins - 1)).cast("int")
    b1 = F.when(F.col("x") < edge(guess), guess - 1).otherwise(guess)
    b2 = F.when((F.col("x") >= edge(b1 + 1)) & (b1 != bins - 1), b1 + 1).otherwise(b1)
    counts = vals.select(b2.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    total = vals.select(F.count(F.lit(1))).scalar()
    out = spine.join(counts, "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
    return out.withColumn("density", F.col("count") / (total * (F.col("hi") - F.col("lo"))))


def _summed(arrays: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Arrays that tasks have added up, summed per group and position ``i``."""
    each = arrays.select(*by, F.posexplode(F.arrays_zip(*columns)).alias("i", "__at"))
    return each.groupBy(*by, "i").agg(*(F.sum(f"__at.{c}").alias(c) for c in columns))


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian KDE on ``points`` evenly spaced grid points from min to max, with Scott's
    bandwidth ``h = s * n ** (-1/5)``.

    Each task adds up its values' densities at all points in one array. No values give no rows;
    without a spread the density is NULL.
    """
    vals = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    low, high, s, n = vals.agg(F.min("x"), F.max("x"), F.stddev_samp("x"), F.count("x")).first()
    if not n:
        return vals.select(F.lit(0).alias("i"), F.col("x").alias("point"), F.col("x").alias("density"))
    h = (s or 0.0) * n ** -0.2
    grid = low + np.arange(points) * ((high - low) / (points - 1))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            x = batch.column(0).to_numpy()
            for start in range(0, len(x), 1000):
                total += np.exp(-0.5 * ((grid[:, None] - x[start:start + 1000]) / h) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["k"])

    sums = vals.mapInArrow(densities, "k array<double>") if h else vals.limit(1).select(F.array_repeat(F.lit(None).cast("double"), points).alias("k"))
    point = F.lit(low) + F.col("i") * ((high - low) / (points - 1))
    return _summed(sums, [], ["k"]).select("i", point.alias("point"), (F.col("k") / (n * (h or 1.0) * math.sqrt(2 * math.pi))).alias("density"))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group."""
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by).select(
        *by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = df.select(*by, F.col(value).alias("x")).where(F.col("x").isNotNull()).join(q, list(by))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    return j.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_hi"),
        F.count(F.when((F.col("x") < lo_fence) | (F.col("x") > hi_fence), 1)).alias("n_outliers"),
    )


def regression_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: pairs, least-squares slope and intercept of ``y`` on ``x``, and r squared."""
    m = df.agg(*pair_moments(x, y))
    slope, intercept = ols_from_moments()
    r = corr_from_moments()
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    return m.select("n", slope.alias("slope"), intercept.alias("intercept"),
                    F.when(ok, F.coalesce(r * r, F.lit(0.0))).alias("r2"))


# Poisson(1) cumulative probabilities for k = 0..12, used to draw bootstrap weights.
_POISSON1_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(13)])
_STEP, _MIX_A, _MIX_B = map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def poisson_weights(row_hashes: np.ndarray, replicates: int) -> np.ndarray:
    """A repeatable Poisson(1) weight for every row hash (rows) and replicate (columns).

    Draws are the SplitMix64 sequence that starts at the row's hash.
    """
    z = row_hashes.view(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * _STEP
    z = (z ^ (z >> np.uint64(30))) * _MIX_A
    z = (z ^ (z >> np.uint64(27))) * _MIX_B
    uniform = ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53
    return np.searchsorted(_POISSON1_CDF, uniform, side="right")


def bootstrap_mean_ci(df: DataFrame, value: str, by: Sequence[str], row_key: Sequence[str],
                      replicates: int = 1000, seed: int = 7, level: float = 0.95) -> DataFrame:
    """Mean and percentile bootstrap interval per group (Poisson bootstrap).

    Each row takes a repeatable Poisson(1) weight in every replicate, drawn from a hash of the
    seed and its key. Tasks add up weights and weighted values per group over 1,000 rows at a
    time, in one array for all replicates.
    """
    by = list(by)
    vals = df.select(*by, F.xxhash64(F.lit(seed), *row_key).alias("__hash"), F.col(value).cast("double").alias("__x")).where("__x is not null")
    exact = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("__x").alias("mean"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                weights = poisson_weights(part["__hash"].to_numpy(), replicates)
                rows = [(*key, weights[at].sum(axis=0), part["__x"].to_numpy()[at] @ weights[at])
                        for key, at in part.groupby(by, dropna=False).indices.items()]
                yield pd.DataFrame(rows, columns=[*by, "w", "wx"])

    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by), "w array<double>", "wx array<double>"])
    means = _summed(vals.mapInPandas(add_up, schema), by, ["w", "wx"]).withColumn("m", F.try_divide("wx", "w"))
    alpha = (1.0 - level) / 2.0
    ci = means.groupBy(*by).agg(F.percentile("m", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("p"))
    return exact.join(ci, by).select(*by, "n", "mean", F.col("p")[0].alias("lo"), F.col("p")[1].alias("hi"))
