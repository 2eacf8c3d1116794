"""Column helpers shared by the jobs.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: str | Column) -> Column:
    """An integer or text ``yyyyMMdd`` value as a date; NULL when it is no calendar date."""
    return F.try_to_date(col(c).cast("string"), "yyyyMMdd")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def missing_to_null(c: str | Column) -> Column:
    """Treat floating NaN as missing (NULL), as the analysis conventions require."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def collapse_spaces(c: str | Column) -> Column:
    """Trim outer white space (spaces, tabs, newlines) and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(col(c), r"\s+", " "), r"^ | $", "")


def strip_all(c: str | Column) -> Column:
    """Trim any white space (``trim`` only strips spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def hash_uniform(seed: int, *cols: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and row key columns.

    Unlike ``rand(seed)`` it does not depend on partitioning or task order, so a
    re-executed task draws the same numbers.
    """
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(TWO_POW_53)


def third_friday(d: str | Column) -> Column:
    """True when a date (or timestamp) is the third Friday of its month (days 15 to 21)."""
    d = col(d)
    return (F.dayofweek(d) == 6) & F.dayofmonth(d).between(15, 21)


def is_weekday(d: str | Column) -> Column:
    """Monday to Friday."""
    return ~F.dayofweek(col(d)).isin(1, 7)


def pmod_floor(a: str | Column, b: str | Column) -> Column:
    """Modulo taking the sign of the divisor: ``a - b * floor(a / b)``."""
    a, b = col(a), col(b)
    return a - b * F.floor(a / b)


def round_half_even(c: str | Column, scale: int) -> Column:
    return F.bround(col(c), scale)


def null_safe_sum(c: str | Column) -> Column:
    """Sum that gives 0 for an all-missing group (not NULL)."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast("double"))
