"""Aggregation operators: summaries, frequency tables, correlations, regressions.

Summaries over several columns are computed in one pass: the columns are
unpivoted to ``(column_name, value)`` and aggregated together, instead of one
job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles

NUMERIC_SUMMARY = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "column_name",
            value: str = "value", cast: str | None = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., name, value)``, keeping NULL cells."""
    vals = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    wide = df.select(*ids, *vals)
    return wide.unpivot(list(ids), list(columns), name, value)


def numeric_summary(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                    name: str = "column_name") -> DataFrame:
    """Per column (and group): row count, non-null count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly at ``p * (n - 1)``; see ``exact_quantiles``.
    """
    long = to_long(df, list(by), columns, name)
    keys = list(by) + [name]
    basic = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys).withColumnsRenamed(
        {"q0": "q25", "q1": "q50", "q2": "q75"}
    ).drop("n")
    return basic.join(q, keys, "left")


def text_summary(df: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value (ties to the
    smallest by code point) and its frequency."""
    long = to_long(df, [], columns, name, cast="string")
    freq = long.groupBy(name, "value").agg(F.count("value").alias("cnt"))
    return freq.groupBy(name).agg(
        F.sum("cnt").alias("count"),
        F.count("value").alias("unique"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.struct(-F.col("cnt"), F.col("value")))).alias("top"),
        F.max(F.when(F.col("value").isNotNull(), F.col("cnt"))).alias("freq"),
    )


def value_counts(df: DataFrame, value: str | Column, name: str = "value", count: str = "count",
                 share: str | None = None) -> DataFrame:
    """Frequency of each non-null value, with an optional share of all non-null values."""
    v = F.col(value) if isinstance(value, str) else value
    counts = df.select(v.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(
        F.count(F.lit(1)).alias(count)
    )
    if share:
        total = counts.select(F.sum(count)).scalar()
        counts = counts.withColumn(share, F.try_divide(F.col(count).cast("double"), total.cast("double")))
    return counts


def pair_moments(x: str | Column, y: str | Column) -> list[Column]:
    """Aggregates over pairs where both sides are non-null: n, means and centred sums."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("mx"),
        F.regr_avgy(y, x).alias("my"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    ]


def corr_from_moments(n="n", sxx="sxx", syy="syy", sxy="sxy") -> Column:
    """Pearson correlation; NULL when n < 2 or a side has zero variance."""
    den = F.sqrt(F.col(sxx) * F.col(syy))
    return F.when((F.col(n) >= 2) & (F.col(sxx) > 0) & (F.col(syy) > 0), F.col(sxy) / den)


def ols_from_moments(n="n", mx="mx", my="my", sxx="sxx", sxy="sxy") -> tuple[Column, Column]:
    """Least-squares slope and intercept of ``y = a + b x``; NULL when n < 2 or x is constant."""
    ok = (F.col(n) >= 2) & (F.col(sxx) > 0)
    slope = F.when(ok, F.col(sxy) / F.col(sxx))
    intercept = F.when(ok, F.col(my) - F.col(sxy) / F.col(sxx) * F.col(mx))
    return slope, intercept


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long-form Pearson matrix ``(a, b, n, corr)`` over pairwise-complete rows, in one pass."""
    names, aggs = [], []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            m = pair_moments(F.col(a).cast("double"), F.col(b).cast("double"))
            names.append(f"{a}__{b}")
            aggs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), *m).alias(names[-1]))
    one = df.agg(*aggs)
    pairs = one.select(F.explode(F.array(*[F.col(n) for n in names])).alias("p"))
    pairs = pairs.select("p.*").withColumn("corr", corr_from_moments())
    swapped = pairs.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr"
    )
    return pairs.select("a", "b", "n", "corr").unionByName(swapped)


def group_multi_agg(df: DataFrame, by: Sequence[str], value: str) -> list[Column]:
    """Count, mean, sample std, min and max of one column, named ``value_*``."""
    v = F.col(value)
    return [
        F.avg(v).alias(f"{value}_mean"),
        F.stddev_samp(v).alias(f"{value}_std"),
        F.min(v).alias(f"{value}_min"),
        F.max(v).alias(f"{value}_max"),
    ]
