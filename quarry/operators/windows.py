"""Window operators: ranks, shifts, returns, rolling and exponentially weighted means.

Every window here is partitioned by a series key (a ticker, a day, a group),
so each partition is bounded by the length of one series; none spans a whole
table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str | Sequence[str]) -> Window:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def pct_change(value: str, keys: Sequence[str], order: str) -> Column:
    """``value / previous value - 1`` within each series (NULL for the first row)."""
    prev = F.lag(value).over(series_window(keys, order))
    return F.try_divide(F.col(value), prev) - F.lit(1.0)


def log_change(value: str, keys: Sequence[str], order: str) -> Column:
    """``ln(value / previous value)``; NULL when the ratio is missing or not positive."""
    ratio = F.try_divide(F.col(value), F.lag(value).over(series_window(keys, order)))
    return F.when(ratio > 0, F.ln(ratio))


def average_rank(value: str, by: Sequence[str], ascending: bool = True) -> Column:
    """Rank within ``by`` where tied values share the mean of the positions they occupy."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    r = F.rank().over(Window.partitionBy(*by).orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*by, value))
    return (r + (ties - 1) / 2.0).cast("double")


def rolling_mean(value: str, keys: Sequence[str], order: str, n: int, min_periods: int | None = None) -> Column:
    """Trailing mean over ``n`` rows; NULL until ``min_periods`` (default ``n``) values exist."""
    frame = series_window(keys, order).rowsBetween(-(n - 1), 0)
    need = n if min_periods is None else min_periods
    return F.when(F.count(value).over(frame) >= need, F.avg(value).over(frame))


def ewm_mean(df: DataFrame, value: str, keys: Sequence[str], order: str, span: float, out: str,
             block: int = 512) -> DataFrame:
    """Adjusted exponentially weighted mean ``sum w^i x[t-i] / sum w^i`` over each series,
    ``w = 1 - 2/(span+1)``, for rows with a value.

    Rows are numbered per series and cut into blocks of at most ``block`` rows, fewer for
    short spans. Within a block the numerator is a rebased running sum
    ``w^r * sum(w^-r_j x_j)``, whose exponents stay within double range; a per-block table
    carries in the sum of all earlier blocks. The denominator is the closed form
    ``(1 - w^(t+1)) / (1 - w)``. A span of 1 gives the values themselves.
    """
    w = 1.0 - 2.0 / (span + 1.0)
    if w <= 0:
        return df.withColumn(out, F.col(value).cast("double"))
    lw = math.log(w)
    block = max(1, min(block, int(-500 / lw)))
    series = Window.partitionBy(*keys).orderBy(order)
    rows = df.withColumn("__idx", F.row_number().over(series) - 1)
    rows = rows.withColumn("__blk", F.floor(F.col("__idx") / block)).withColumn("__r", F.col("__idx") % block)
    in_block = Window.partitionBy(*keys, "__blk").orderBy("__r").rowsBetween(Window.unboundedPreceding, 0)
    local = F.exp(F.col("__r") * lw) * F.sum(F.exp(-F.col("__r") * lw) * F.col(value)).over(in_block)
    rows = rows.withColumn("__local", local)
    blocks = rows.groupBy(*keys, "__blk").agg(F.max_by("__local", "__r").alias("__end"))
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.aggregate(F.collect_list("__end").over(earlier), F.lit(0.0), lambda total, end: total * math.exp(block * lw) + end)
    blocks = blocks.select(*keys, "__blk", carry.alias("__carry"))
    joined = rows.join(blocks, list(keys) + ["__blk"])
    num = F.col("__local") + F.exp((F.col("__r") + 1) * lw) * F.col("__carry")
    den = (1.0 - F.exp((F.col("__idx") + 1) * lw)) / (1.0 - w)
    return joined.withColumn(out, num / den).drop("__idx", "__blk", "__r", "__local", "__carry")


def forward_fill(value: str, keys: Sequence[str], order: str, limit: int | None = None) -> Column:
    """Last non-null value at or before each row (within ``limit`` rows if given)."""
    lo = Window.unboundedPreceding if limit is None else -limit
    return F.last(value, ignorenulls=True).over(series_window(keys, order).rowsBetween(lo, 0))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (planned as a window group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("int")).where(F.col(pos) <= n)


def group_zscore(value: str, by: Sequence[str]) -> Column:
    """``(x - mean) / sample std`` within the group; NULL when std is NULL or 0."""
    w = Window.partitionBy(*by)
    s = F.stddev_samp(value).over(w)
    return F.when(s != 0, (F.col(value) - F.avg(value).over(w)) / s)
