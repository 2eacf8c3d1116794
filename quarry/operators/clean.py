"""Missing data and cleaning: null flags, dropping and filling, duplicates,
recoding and outliers.

Row order is never implicit: operators that keep a "first" row or carry a value
forward take an explicit ordering that should end in a unique tie-break.
Missing means NULL (NaN is normalised to NULL where it matters).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles


def is_missing(df: DataFrame, column: str) -> Column:
    """True where ``column`` is NULL, or NaN if it is a floating column."""
    floating = df.schema[column].dataType.simpleString() in ("double", "float")
    return F.col(column).isNull() | F.isnan(column) if floating else F.col(column).isNull()


def null_flags(df: DataFrame, columns: Sequence[str], suffix: str = "_isnull") -> DataFrame:
    """A boolean missing indicator per column."""
    return df.select("*", *[is_missing(df, c).alias(c + suffix) for c in columns])


def missing_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """The names among ``columns`` that a row has no value for, in code point order."""
    return F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in sorted(columns)]))


def dropna_rows(df: DataFrame, how: str = "any", thresh: int | None = None,
                subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any (or all) values missing; ``thresh`` keeps rows with at least that many present."""
    return df.na.drop(how=how, thresh=thresh, subset=list(subset) if subset else None)


def dropna_columns(df: DataFrame) -> DataFrame:
    """Drop columns that hold no value at all (one aggregate job decides)."""
    filled = df.agg(*[F.count_if(~is_missing(df, c)) for c in df.columns]).first()
    return df.select(*[c for c, n in zip(df.columns, filled) if n])


def fillna_constant(df: DataFrame, value) -> DataFrame:
    """Fill with one constant, or a ``{column: value}`` mapping."""
    return df.na.fill(value)


def fillna_forward(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str],
                   limit: int | None = None) -> DataFrame:
    """Carry the last non-null value forward within each series, over at most ``limit`` rows."""
    lo = Window.unboundedPreceding if limit is None else -limit
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(lo, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def fillna_statistic(df: DataFrame, columns: Sequence[str], stat: str = "mean") -> DataFrame:
    """Fill each column with its mean or exact median (one aggregate; one number per column)."""
    if stat == "mean":
        vals = df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    elif stat == "median":
        vals = {}
        for c in columns:
            q = exact_quantiles(df, c, [0.5]).first()
            vals[c] = q["q0"] if q else None
    else:
        raise ValueError(f"unknown statistic {stat!r}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(vals[c])) for c in columns if vals[c] is not None})


def fillna_group_mean(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Fill each column with its group's mean: a grouped aggregate joined back on the keys
    (so a large group never becomes one window partition)."""
    means = df.groupBy(*by).agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns])
    joined = df.join(means, list(by), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in columns}).drop(
        *[f"__mean_{c}" for c in columns]
    )


def fillna_group_value(df: DataFrame, column: str, by: str, values: Mapping) -> DataFrame:
    """Fill with a preset value per group."""
    lookup = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(column, F.coalesce(F.col(column), F.try_element_at(lookup, F.col(by))))


def flag_duplicates(df: DataFrame, subset: Sequence[str], order: Sequence[str | Column],
                    out: str = "duplicated") -> DataFrame:
    """True for every row after the first of its ``subset`` values under ``order``."""
    w = Window.partitionBy(*subset).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w) > 1)


def drop_duplicates(df: DataFrame, subset: Sequence[str], order: Sequence[str | Column], keep: str = "first") -> DataFrame:
    """Keep the first (or last) row of each ``subset`` value under ``order``.

    Unlike ``dropDuplicates``, which keeps an arbitrary row, the kept row is defined.
    """
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if keep == "last":
        cols = [c.desc() for c in cols]
    w = Window.partitionBy(*subset).orderBy(*cols)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def map_values(df: DataFrame, column: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Recode through a lookup; values absent from the mapping become NULL."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out or column, F.try_element_at(lookup, F.col(column)))


def replace_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Simultaneous replacement; values not in the mapping are unchanged."""
    expr = F.col(column)
    case = None
    for old, new in mapping.items():
        cond = F.col(column).isNull() if old is None else (F.col(column) == F.lit(old))
        case = F.when(cond, F.lit(new)) if case is None else case.when(cond, F.lit(new))
    return df.withColumn(column, expr if case is None else case.otherwise(expr))


def filter_outliers(df: DataFrame, columns: Sequence[str], bound: float, any_column: bool = True) -> DataFrame:
    """Rows where any (or every) listed column exceeds ``bound`` in absolute value."""
    tests = [F.coalesce(F.abs(F.col(c)) > bound, F.lit(False)) for c in columns]
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond | t) if any_column else (cond & t)
    return df.where(cond)


def cap_outliers(c: str | Column, bound: float) -> Column:
    """Symmetric clip at +/- ``bound``; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(c) > bound, F.signum(c) * bound).otherwise(c)
