"""Reshaping: long and wide forms, pivots with margins, crosstabs, transposes and
row repetition.

Wide outputs need their column values up front. Callers pass them (``values=``)
so the plan stays lazy; otherwise one small distinct job finds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregate import to_long


def melt(df: DataFrame, ids: Sequence[str], value_vars: Sequence[str] | None = None, var_name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long, keeping missing cells. Columns of mixed types are cast to text."""
    value_vars = list(value_vars) if value_vars else [c for c in df.columns if c not in ids]
    types = {df.schema[c].dataType.simpleString() for c in value_vars}
    cast = None if len(types) == 1 else "string"
    return to_long(df, list(ids), value_vars, var_name, value_name, cast=cast)


def stack(df: DataFrame, ids: Sequence[str], value_vars: Sequence[str] | None = None, var_name: str = "variable",
          value_name: str = "value", dropna: bool = True) -> DataFrame:
    """A column level becomes rows; missing cells are dropped by default."""
    long = melt(df, ids, value_vars, var_name, value_name)
    return long.where(F.col(value_name).isNotNull()) if dropna else long


def pivot(df: DataFrame, index: Sequence[str], columns: str, values: str, column_values: Sequence | None = None,
          check_unique: bool = True) -> DataFrame:
    """Long to wide without aggregation; a duplicated (index, column) cell raises an error."""
    grouped = df.groupBy(*index).pivot(columns, list(column_values) if column_values is not None else None)
    if check_unique:
        dup = df.groupBy(*index, columns).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError("pivot: index and column values are not unique")
    return grouped.agg(F.first(values))


def unstack(df: DataFrame, index: Sequence[str], level: str, values: str, column_values: Sequence | None = None,
            fill_value=None) -> DataFrame:
    """A key level becomes columns (first value per cell), optionally zero-filled."""
    wide = df.groupBy(*index).pivot(level, list(column_values) if column_values is not None else None).agg(F.first(values))
    if fill_value is None:
        return wide
    return wide.select(*index, *[F.coalesce(F.col(c), F.lit(fill_value)).alias(c) for c in wide.columns if c not in index])


def pivot_table(df: DataFrame, index: Sequence[str], columns: str, value: str, agg: str = "avg",
                column_values: Sequence | None = None, fill_value=None) -> DataFrame:
    """Aggregating pivot (mean by default)."""
    fn = getattr(F, agg)
    wide = df.groupBy(*index).pivot(columns, list(column_values) if column_values is not None else None).agg(fn(value))
    if fill_value is None:
        return wide
    return wide.select(*index, *[F.coalesce(F.col(c), F.lit(fill_value)).alias(c) for c in wide.columns if c not in index])


def with_margins(df: DataFrame, rows: str, cols: str, aggs: Sequence[Column], label: str = "All") -> DataFrame:
    """Aggregates per (rows, cols) cell plus ``All`` margins, each computed from the raw rows
    (a cube over the two keys; no sums of cell results)."""
    c = df.cube(rows, cols).agg(*aggs, F.grouping(rows).alias("__gr"), F.grouping(cols).alias("__gc"))
    return c.select(
        F.when(F.col("__gr") == 1, F.lit(label)).otherwise(F.col(rows).cast("string")).alias(rows),
        F.when(F.col("__gc") == 1, F.lit(label)).otherwise(F.col(cols).cast("string")).alias(cols),
        *[a for a in c.columns if a not in (rows, cols, "__gr", "__gc")],
    )


def crosstab(df: DataFrame, rows: Sequence[str], column: str, column_values: Sequence, margins: bool = True,
             label: str = "All") -> DataFrame:
    """Zero-filled counts of ``column`` values per ``rows`` key, with an ``All`` column and row."""
    counts = [F.count_if(F.col(column) == F.lit(v)).alias(str(v)) for v in column_values]
    body = df.groupBy(*rows).agg(*counts, F.count(F.lit(1)).alias(label))
    if not margins:
        return body.drop(label)
    total = df.agg(*counts, F.count(F.lit(1)).alias(label)).select(*[F.lit(label).alias(r) for r in rows], "*")
    return body.select(*[F.col(r).cast("string") for r in rows], *[c for c in body.columns if c not in rows]).unionByName(total)


def row_normalize(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each cell as a share of its row total (NULL when the total is 0)."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0))
    return df.select(*keys, *[F.try_divide(F.col(c).cast("double"), total.cast("double")).alias(c) for c in columns])


def transpose_long(df: DataFrame, i: str = "i", j: str = "j") -> DataFrame:
    """Transpose a matrix held in long form ``(i, j, value)``: swap the coordinates."""
    return df.withColumnsRenamed({i: "__i", j: i}).withColumnRenamed("__i", j)


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Each row repeated ``count`` times (the inverse of counting)."""
    return df.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), F.col(count).cast("int")))).drop("__rep")
