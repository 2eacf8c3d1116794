"""Binning and categorical operators.

Bins follow the analysis convention: right-closed intervals ``(lo, hi]`` with
the lowest bin also holding its lower edge. Edges live in an array column, so a
bin is found with a higher-order function and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import col
from quarry.operators.quantiles import quantile_edges


def bin_index(value: str | Column, edges: str | Column, right: bool = True, closed_ends: bool = False) -> Column:
    """0-based bin of ``value`` among sorted ``edges``; NULL when outside.

    ``right=True`` gives ``(e[i], e[i+1]]``, ``right=False`` gives ``[e[i], e[i+1])``;
    with ``closed_ends`` the outermost edge that this leaves out belongs to its bin
    too. A single edge makes one bin 0 that holds only that value.
    """
    v, e = col(value), col(edges)
    n = F.size(e)
    if right:
        below = F.size(F.filter(e, lambda x: x < v))
        idx = F.when(v == F.element_at(e, 1), F.lit(0)).otherwise(below - 1) if closed_ends else below - 1
    else:
        upto = F.size(F.filter(e, lambda x: x <= v))
        idx = F.when(v == F.element_at(e, -1), n - 2).otherwise(upto - 1) if closed_ends else upto - 1
    single = F.when(v == F.element_at(e, 1), F.lit(0))
    ranged = F.when((idx >= 0) & (idx <= n - 2), idx)
    return F.when(v.isNull(), F.lit(None)).when(n == 1, single).otherwise(ranged).cast("int")


def bin_bounds(bin_col: str | Column, edges: str | Column) -> tuple[Column, Column]:
    """Lower and upper edge of a bin (both the edge itself for a single-edge set)."""
    b, e = col(bin_col), col(edges)
    lo = F.element_at(e, b + 1)
    hi = F.when(F.size(e) == 1, F.element_at(e, 1)).otherwise(F.element_at(e, b + 2))
    return lo, hi


def cut_edges(df: DataFrame, value: str, edges: Sequence[float], out: str = "bin", right: bool = True) -> DataFrame:
    """Bin ``value`` by fixed edges."""
    arr = F.array(*[F.lit(float(x)) for x in edges])
    return df.withColumn(out, bin_index(F.col(value).cast("double"), arr, right))


def equal_width_edges(df: DataFrame, value: str, bins: int, widen: float = 0.001) -> DataFrame:
    """One-row table with ``edges``: ``bins`` equal steps from min to max, the lowest edge
    lowered by ``widen`` of the range so that the minimum falls in bin 0."""
    stats = df.agg(F.min(F.col(value).cast("double")).alias("mn"), F.max(F.col(value).cast("double")).alias("mx"))
    step = (F.col("mx") - F.col("mn")) / bins
    edges = [F.col("mn") - (F.col("mx") - F.col("mn")) * widen] + [F.col("mn") + step * i for i in range(1, bins)] + [F.col("mx")]
    return stats.select("mn", "mx", F.array(*edges).alias("edges"))


def qcut(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), out: str = "bin",
         with_bounds: bool = True) -> DataFrame:
    """Quantile bins of ``value`` (per group of ``by``), repeated edges merged.

    Edges are exact interpolated quantiles; each row gets its bin and, if asked,
    the bin's ``lo`` and ``hi``.
    """
    edges = quantile_edges(df, value, probs, by).drop("n")
    if by:
        joined = df.join(edges, list(by), "left")
    else:
        joined = df.withColumn("edges", edges.select("edges").scalar())
    joined = joined.withColumn(out, bin_index(F.col(value).cast("double"), "edges", closed_ends=True))
    if with_bounds:
        lo, hi = bin_bounds(out, "edges")
        joined = joined.withColumn("lo", lo).withColumn("hi", hi)
    return joined.drop("edges")


def category_codes(long_df: DataFrame, key: str, value: str, out: str = "code") -> DataFrame:
    """0-based code of ``value`` within its ``key`` over the sorted distinct values; -1 for NULL.

    Strings sort by code point. The dictionary holds distinct values only and is
    numbered by a distributed prefix count over ``(key, value)``; a key's codes
    start at its first position, so no key's dictionary sits in one task.
    """
    from quarry.operators.sampling import row_index

    dictionary = long_df.where(F.col(value).isNotNull()).select(key, value).distinct()
    numbered = row_index(dictionary, [key, value], "__pos")
    starts = numbered.groupBy(key).agg(F.min("__pos").alias("__start"))
    dictionary = numbered.join(starts, key).select(key, value, (F.col("__pos") - F.col("__start")).cast("int").alias(out))
    coded = long_df.join(dictionary, [key, value], "left")
    return coded.withColumn(out, F.coalesce(F.col(out), F.lit(-1)).cast("int"))


def one_hot(df: DataFrame, value: str, levels: Sequence[str], prefix: str | None = None,
            other: bool = True, null: bool = True) -> DataFrame:
    """0/1 indicator columns for fixed levels, with optional ``other`` and ``null`` columns."""
    prefix = prefix or value
    c = F.col(value)
    cols = [F.coalesce((c == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{prefix}_{lv}") for lv in levels]
    if other:
        cols.append(F.when(c.isNotNull() & ~c.isin(*levels), 1).otherwise(0).alias(f"{prefix}_other"))
    if null:
        cols.append(F.when(c.isNull(), 1).otherwise(0).alias(f"{prefix}_null"))
    return df.select("*", *cols)
