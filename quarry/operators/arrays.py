"""Short vectors held in array columns, and small per-row and per-group numeric
helpers: editing and reshaping arrays, vector products, row filters, polar
coordinates, kernels, distances to lines, nearest values and arg-extremes.

Everything is a Spark higher-order function (``transform``, ``zip_with``,
``aggregate``, ``filter``) or a plain aggregate, so it runs in codegen on the
executors, one row or one group at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import col


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda a, x: a + x)


# ---------------------------------------------------------------- editing and reshaping

def reverse(arr: str | Column) -> Column:
    return F.reverse(col(arr))


def rotate(arr: str | Column, k: int) -> Column:
    """Rotate right by ``k`` positions (left for negative ``k``)."""
    a = col(arr)
    n = F.size(a)
    shift = F.pmod(F.lit(k), n)
    return F.when(n == 0, a).otherwise(F.concat(F.slice(a, n - shift + 1, shift), F.slice(a, 1, n - shift)))


def interleave_zeros(arr: str | Column, zeros: int) -> Column:
    """Insert ``zeros`` zeros between consecutive elements."""
    a = col(arr)
    flat = F.flatten(F.transform(a, lambda x: F.concat(F.array(x.cast("double")),
                                                       F.array_repeat(F.lit(0.0), zeros))))
    return F.slice(flat, 1, F.size(flat) - zeros)


def nonzero_positions(arr: str | Column) -> Column:
    """0-based positions of non-zero entries."""
    a = col(arr)
    idx = F.sequence(F.lit(0), F.size(a) - 1)
    return F.filter(idx, lambda i: F.get(a, i) != 0)


def flat_to_coords(pos: str | Column, shape: Sequence[int]) -> list[Column]:
    """Row-major flat position to coordinates for a given shape."""
    p = col(pos)
    out = []
    stride = 1
    strides = []
    for d in reversed(shape):
        strides.append(stride)
        stride *= d
    strides.reverse()
    for s, d in zip(strides, shape):
        out.append(F.pmod(F.floor(p / s), F.lit(d)).cast("long"))
    return out


def coords_to_flat(coords: Sequence[str | Column], shape: Sequence[int]) -> Column:
    """Coordinates to the row-major flat position."""
    flat = F.lit(0)
    for c, d in zip(coords, shape):
        flat = flat * d + col(c)
    return flat


def center(arr: str | Column) -> Column:
    """Subtract the array's own mean from each element."""
    a = col(arr)
    mean = _sum(a) / F.size(a)
    return F.transform(a, lambda x: x - mean)


# ---------------------------------------------------------------- products

def vector_sum(arr: str | Column) -> Column:
    return _sum(col(arr))


def elementwise(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(col(a), col(b), lambda x, y: x * y)


def inner(a: str | Column, b: str | Column) -> Column:
    return _sum(elementwise(a, b))


def outer(a: str | Column, b: str | Column) -> Column:
    """Outer product as an array of rows."""
    bb = col(b)
    return F.transform(col(a), lambda x: F.transform(bb, lambda y: x * y))


# ---------------------------------------------------------------- row filters

def shares_value_with_all(arr: str | Column, others: Sequence[Sequence]) -> Column:
    """True when the array overlaps every one of the given value sets."""
    a = col(arr)
    tests = [F.arrays_overlap(a, F.array(*[F.lit(v) for v in vals])) for vals in others]
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def non_constant(arr: str | Column) -> Column:
    return F.size(F.array_distinct(col(arr))) > 1


def integer_row_summing_to(arr: str | Column, n: int) -> Column:
    """All elements whole numbers and their sum equal to ``n``."""
    a = col(arr)
    whole = F.forall(a, lambda x: x == F.floor(x))
    return whole & (_sum(a) == n)


# ---------------------------------------------------------------- geometry and kernels

def to_polar(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    return F.hypot(col(x), col(y)), F.atan2(col(y), col(x))


def from_polar(r: str | Column, theta: str | Column) -> tuple[Column, Column]:
    return col(r) * F.cos(col(theta)), col(r) * F.sin(col(theta))


def gaussian_kernel(d: str | Column, mu: float = 0.0, sigma: float = 1.0) -> Column:
    """``exp(-(d - mu)^2 / (2 sigma^2))``."""
    return F.exp(-F.pow(col(d) - mu, 2) / (2.0 * sigma * sigma))


def point_line_distance(px, py, x0, y0, x1, y1) -> Column:
    """Distance from a point to the infinite line through two points (projection not clamped)."""
    px, py, x0, y0, x1, y1 = (col(c) for c in (px, py, x0, y0, x1, y1))
    dx, dy = x1 - x0, y1 - y0
    return F.abs(dy * px - dx * py + x1 * y0 - y1 * x0) / F.hypot(dx, dy)


# ---------------------------------------------------------------- per-group helpers

def arg_extreme(df: DataFrame, key: str, value: str, order: str, by: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """Key of the first largest (or smallest) non-null value per group; ties go to the
    earliest ``order``."""
    v = F.col(value) if not largest else -F.col(value)
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.min_by(key, F.struct(v, F.col(order))).alias(f"arg_{'max' if largest else 'min'}")
    )


def nearest_value(df: DataFrame, value: str, probe: float, order: str, by: Sequence[str] = ()) -> DataFrame:
    """The value closest to ``probe`` per group; the earliest wins ties."""
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.min_by(value, F.struct(F.abs(F.col(value) - probe), F.col(order))).alias("nearest")
    )


def group_weighted_mean(df: DataFrame, by: Sequence[str], value: str, weight: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(F.when(F.col(value).isNotNull(), F.col(weight))))
        .alias(f"{value}_wmean")
    )


def group_range(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*by).agg((F.max(value) - F.min(value)).alias(f"{value}_range"))


def reduce_rows(columns: Sequence[str], how: str = "sum", skipna: bool = True) -> Column:
    """Sum or mean across columns of each row; missing cells are skipped unless ``skipna`` is off."""
    arr = F.array(*[F.col(c).cast("double") for c in columns])
    present = F.filter(arr, lambda x: x.isNotNull())
    total = _sum(present)
    if not skipna:
        total = F.when(F.size(present) == len(columns), total)
    if how == "sum":
        return total
    return F.try_divide(total, F.size(present).cast("double"))


def group_columns(df: DataFrame, keys: Sequence[str], mapping: Mapping[str, str], how: str = "sum") -> DataFrame:
    """Per-row sum (or count of non-missing) within groups of columns; mapping entries for
    absent columns are ignored."""
    groups: dict[str, list[str]] = {}
    for c, g in mapping.items():
        if c in df.columns:
            groups.setdefault(g, []).append(c)
    outs = []
    for g, cols in groups.items():
        if how == "count":
            outs.append(sum((F.col(c).isNotNull().cast("long") for c in cols), F.lit(0)).alias(g))
        else:
            outs.append(reduce_rows(cols, "sum").alias(g))
    return df.select(*keys, *outs)


def empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns whose values are all zero or missing (one aggregate job)."""
    flags = df.agg(*[F.coalesce(F.bool_or(F.col(c) != 0), F.lit(False)).alias(c) for c in columns]).first()
    return [c for c in columns if not flags[c]]


def value_counts_wide(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value-by-column frequency table, zero-filled: one row per value, one count column per
    input column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                        for c in columns])).alias("e")).select("e.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("value").pivot("column", list(columns)).count()
    return counts.select("value", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in columns])


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D equal-width binned counts for every ordered pair of columns (the data of a scatter
    matrix): ``(x_col, y_col, x_bin, y_bin, count)``."""
    stats = df.agg(*[F.min(c).alias(f"mn_{c}") for c in columns], *[F.max(c).alias(f"mx_{c}") for c in columns]).first()

    def binned(c: str) -> Column:
        lo, hi = stats[f"mn_{c}"], stats[f"mx_{c}"]
        width = (hi - lo) / bins if hi is not None and hi > lo else 1.0
        return F.when(F.col(c).isNotNull(), F.least(F.floor((F.col(c) - F.lit(lo)) / width), F.lit(bins - 1))).cast("int")

    pairs = [F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), binned(a).alias("x_bin"), binned(b).alias("y_bin"))
             for a in columns for b in columns if a != b]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where(
        F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return exploded.groupBy("x_col", "y_col", "x_bin", "y_bin").count()


def rolling_windows(df: DataFrame, value: str, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """Every full sliding window of ``n`` consecutive values as an array (partial windows dropped)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), 0)
    out = df.withColumn("window", F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).over(w))
    out = out.where(F.size("window") == n)
    return out.withColumn("window", F.transform(F.array_sort("window"), lambda s: s["v"]))


def path_resample(df: DataFrame, keys: Sequence[str], order: str, x: str, y: str, step: float) -> DataFrame:
    """Points every ``step`` along each path's arc length, by linear interpolation between
    the path's vertices. Each segment emits the sample points that fall on it, so no
    path is gathered in one place."""
    w = Window.partitionBy(*keys).orderBy(order)
    seg = df.select(*keys, order, x, y,
                    F.lag(x).over(w).alias("x0"), F.lag(y).over(w).alias("y0"))
    seg = seg.withColumn("len", F.coalesce(F.hypot(F.col(x) - F.col("x0"), F.col(y) - F.col("y0")), F.lit(0.0)))
    run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn("s1", F.sum("len").over(run)).withColumn("s0", F.col("s1") - F.col("len"))
    first = seg.where(F.col("x0").isNull()).select(*keys, F.lit(0).cast("long").alias("k"),
                                                    F.col(x).alias("px"), F.col(y).alias("py"))
    lo_k = F.ceil(F.col("s0") / step + F.lit(1e-12))
    hi_k = F.floor(F.col("s1") / step + F.lit(1e-12))
    body = seg.where(F.col("x0").isNotNull() & (F.col("len") > 0) & (hi_k >= F.greatest(lo_k, F.lit(1)))) \
        .withColumn("k", F.explode(F.sequence(F.greatest(lo_k, F.lit(1)).cast("long"), hi_k.cast("long"))))
    t = (F.col("k") * step - F.col("s0")) / F.col("len")
    pts = body.select(*keys, "k", (F.col("x0") + t * (F.col(x) - F.col("x0"))).alias("px"),
                      (F.col("y0") + t * (F.col(y) - F.col("y0"))).alias("py"))
    return first.unionByName(pts).dropDuplicates(list(keys) + ["k"])

