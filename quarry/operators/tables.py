"""Column and row selection, set operations, categorical dictionaries, small
statistics (mode, distinct counts, weighted slot counts) and the function
escape hatches (per-row, per-group and composed table functions).

Order-dependent operators ("first seen", positions) take an explicit ordering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.features import column_kinds


# ---------------------------------------------------------------- selection

def select_by_kind(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Columns whose type is one of ``int``, ``float``, ``string`` (read from the schema)."""
    k = column_kinds(df)
    return df.select(*[c for c in df.columns if k.get(c) in kinds])


def reindex_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pick and order columns by name; unknown names become NULL columns."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])


def slice_labels(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Key range including both ends."""
    return df.where(F.col(key).between(lo, hi))


def drop_labels(df: DataFrame, key: str, labels: Sequence) -> DataFrame:
    """Remove rows by key (NULL keys are kept)."""
    return df.where(~F.coalesce(F.col(key).isin(*labels), F.lit(False)))


# ---------------------------------------------------------------- set operations

def concat_rows(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_column: str = "source") -> DataFrame:
    """Union-all by column name, filling absent columns with NULL; optionally tagged."""
    out = None
    for n, f in enumerate(frames):
        if tags is not None:
            f = f.withColumn(tag_column, F.lit(tags[n]))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def unique_values(df: DataFrame, column: str, order: str) -> DataFrame:
    """Distinct non-null values with the position of their first occurrence."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(order).alias("first_seen"))


def unique_edges(triangles: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """Distinct undirected edges of a table of triangles."""
    edges = triangles.select(F.explode(F.array(
        F.array(F.col(a), F.col(b)), F.array(F.col(b), F.col(c)), F.array(F.col(c), F.col(a))
    )).alias("e"))
    return edges.select(F.least(F.col("e")[0], F.col("e")[1]).alias("u"),
                        F.greatest(F.col("e")[0], F.col("e")[1]).alias("v")).distinct()


def tables_equal(a: DataFrame, b: DataFrame, keys: Sequence[str] | None = None, rtol: float = 1e-5,
                 atol: float = 1e-8) -> bool:
    """Exact multiset equality, or (with ``keys``) numeric closeness
    ``|a - b| <= atol + rtol * |b|`` per keyed row."""
    if keys is None:
        return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    vals = [c for c in a.columns if c not in keys]
    j = a.alias("a").join(b.alias("b"), list(keys), "full")
    ok = [F.coalesce(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= atol + rtol * F.abs(F.col(f"b.{c}")), F.lit(False))
          for c in vals]
    cond = ok[0]
    for o in ok[1:]:
        cond = cond & o
    return j.agg(F.bool_and(cond)).first()[0] is True


# ---------------------------------------------------------------- categoricals

def category_decode(codes: DataFrame, code: str, dictionary: Sequence[str], out: str = "value") -> DataFrame:
    """Codes back to values through a fixed dictionary; -1 or out of range gives NULL."""
    arr = F.array(*[F.lit(v) for v in dictionary])
    return codes.withColumn(out, F.when(F.col(code) >= 0, F.get(arr, F.col(code))))


def category_order(c: str | Column, levels: Sequence[str]) -> Column:
    """Sort key of a value in a declared order (0-based; NULL for unknown values)."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, pos - 1)


def category_counts(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Counts over a declared domain: unused levels count 0, values outside it are dropped."""
    domain = df.sparkSession.createDataFrame([(v,) for v in levels], f"{column} string")
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return domain.join(counts, column, "left").select(column, F.coalesce("count", F.lit(0)).alias("count"))


def multi_hot(df: DataFrame, key: str, tags: str, sep: str = "|") -> DataFrame:
    """Long-form indicator table ``(key, tag)`` of a delimited tag list; pivot it on tag
    (with the tag list as values) for the wide 0/1 matrix."""
    quoted = "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)
    parts = F.transform(F.split(F.col(tags), quoted), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return df.select(key, F.explode(F.array_distinct(F.filter(parts, lambda t: t != ""))).alias("tag"))


# ---------------------------------------------------------------- small statistics

def mode(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent value (the smallest wins ties), per group."""
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(*by).agg(F.min_by(column, F.struct(-F.col("__n"), F.col(column))).alias("mode"))


def count_distinct(df: DataFrame, columns: Sequence[str]) -> int:
    """Number of distinct tuples (NULLs included as values)."""
    return df.select(*columns).distinct().count()


def bincount(df: DataFrame, slot: str, weight: str | None = None, minlength: int = 0) -> DataFrame:
    """Count (or weighted sum) per non-negative integer slot; empty slots count 0."""
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(F.col(slot).alias("slot")).agg(agg.alias("v"))
    top = df.agg(F.max(slot)).first()[0]
    n = max(minlength, (top + 1) if top is not None else 0)
    spine = df.sparkSession.range(n).select(F.col("id").alias("slot"))
    return spine.join(counts, "slot", "left").select("slot", F.coalesce("v", F.lit(0)).alias("v"))


def share_of_total(c: str, by: Sequence[str] = ()) -> Column:
    """Value over its group total (window over the group) or the global total."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.try_divide(F.col(c).cast("double"), F.sum(c).over(w).cast("double"))


def minmax_scale(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Scale to [0, 1] with the global extremes (scalar subqueries, no window)."""
    mn = df.select(F.min(column)).scalar()
    mx = df.select(F.max(column)).scalar()
    return df.withColumn(out or column, F.try_divide(F.col(column) - mn, (mx - mn).cast("double")))


def group_demean(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Subtract each group's mean from several columns (grouped aggregate joined back)."""
    means = df.groupBy(*by).agg(*[F.avg(c).alias(f"__m_{c}") for c in columns])
    j = df.join(means, list(by), "left")
    return j.withColumns({c: F.col(c) - F.col(f"__m_{c}") for c in columns}).drop(*[f"__m_{c}" for c in columns])


def cumulative_sum(value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Running total; a missing row stays missing and the total continues past it."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.when(F.col(value).isNotNull(), F.sum(value).over(w))


def shift(value: str, keys: Sequence[str], order: Sequence[str], n: int = 1) -> Column:
    """Value ``n`` rows earlier (``n < 0``: later) within each series."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return F.lag(value, n).over(w) if n >= 0 else F.lead(value, -n).over(w)


def diff(value: str, keys: Sequence[str], order: Sequence[str], n: int = 1) -> Column:
    return F.col(value) - shift(value, keys, order, n)


# ---------------------------------------------------------------- function escape hatches

def map_elements(df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a ``Column -> Column`` function to each listed column (stays in codegen)."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def group_apply(df: DataFrame, by: Sequence[str], fn, schema: str) -> DataFrame:
    """Table function per group with pandas (``applyInPandas``); each group must fit in
    one task's memory, so use it only for groups bounded by design."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def split_groups(df: DataFrame, by: Sequence[str], path: str) -> str:
    """One dataset per key value: a folder per value, read back alone with a key filter."""
    df.write.partitionBy(*by).parquet(path)
    return path


def pipe(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compose table functions left to right."""
    for step in steps:
        df = df.transform(step)
    return df
