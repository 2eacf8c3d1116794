"""Dates, calendars, time zones, periods and resampling.

Timestamps are ``timestamp_ntz``; zones are always explicit arguments, never the
session zone. Calendars (day, weekday and month spines) are generated with
``sequence`` per series key, so their size is bounded by the time span, not by
the data. Empty bins appear by joining aggregates onto such a spine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import col, third_friday


def time_select(df: DataFrame, ts: str, period: str) -> DataFrame:
    """Rows within a year ('2001'), month ('2001-05') or day ('2001-05-03'), as a half-open
    range that the Parquet scan can push down."""
    parts = [int(p) for p in period.split("-")]
    if len(parts) == 1:
        lo, hi = _dt.datetime(parts[0], 1, 1), _dt.datetime(parts[0] + 1, 1, 1)
    elif len(parts) == 2:
        y, m = parts
        lo = _dt.datetime(y, m, 1)
        hi = _dt.datetime(y + (m == 12), m % 12 + 1, 1)
    else:
        lo = _dt.datetime(*parts)
        hi = lo + _dt.timedelta(days=1)
    t = F.col(ts)
    return df.where((t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz")))


def time_slice(df: DataFrame, ts: str, lo, hi) -> DataFrame:
    """Inclusive range; the bounds need not occur in the data."""
    return df.where(F.col(ts).between(F.lit(lo), F.lit(hi)))


def time_shift(df: DataFrame, ts: str, interval: str) -> DataFrame:
    """Move the timestamps by an interval (for example ``'2 HOURS'``), keeping the values."""
    return df.withColumn(ts, F.col(ts) + F.expr(f"INTERVAL {interval}"))


def date_range(spark: SparkSession, start, end, step: str = "1 DAY", name: str = "ts") -> DataFrame:
    """Fixed-step series from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))).alias(name))


def calendar_range(spark: SparkSession, start: _dt.date, end: _dt.date, kind: str, name: str = "day") -> DataFrame:
    """Calendar days of a kind: 'B' weekdays, 'BM' last weekday of each month, 'M' month
    ends, 'W-MON'..'W-SUN' one weekday, 'WOM-3FRI' third Friday. No holidays."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))
    d = F.col(name)
    weekday = ~F.dayofweek(d).isin(1, 7)
    names = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}
    if kind == "B":
        return days.where(weekday)
    if kind == "M":
        return days.where(d == F.last_day(d))
    if kind == "BM":
        last = F.last_day(d)
        last_weekday = F.when(F.dayofweek(last) == 1, F.date_sub(last, 2)).when(F.dayofweek(last) == 7, F.date_sub(last, 1)).otherwise(last)
        return days.where(d == last_weekday)
    if kind.startswith("W-"):
        return days.where(F.dayofweek(d) == names[kind[2:]])
    if kind == "WOM-3FRI":
        return days.where(third_friday(d))
    raise ValueError(f"unknown calendar kind {kind!r}")


def month_end_offset(d: str | Column, n: int) -> Column:
    """Move by ``n`` month ends; from a day inside a month the first forward step lands on
    its own month end, and the first backward step on the previous one."""
    d = col(d)
    if n > 0:
        return F.when(d == F.last_day(d), F.last_day(F.add_months(d, n))).otherwise(F.last_day(F.add_months(d, n - 1)))
    if n < 0:
        return F.last_day(F.add_months(d, n))
    return F.last_day(d)


def rollforward(d: str | Column) -> Column:
    """The month end at or after the date."""
    return F.last_day(col(d))


def rollback(d: str | Column) -> Column:
    """The month end at or before the date."""
    d = col(d)
    return F.when(d == F.last_day(d), d).otherwise(F.date_sub(F.trunc(d, "month"), 1))


def tz_localize(ts: str | Column, zone: str, check: bool = True) -> Column:
    """Wall-clock time in ``zone`` to the UTC instant (as ``timestamp_ntz`` in UTC).

    With ``check``, wall times that do not exist (spring gap) or occur twice (autumn
    overlap) give NULL instead of being resolved silently.
    """
    t = col(ts)
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), t)
    if not check:
        return utc
    back = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    hour_earlier = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc - F.expr("INTERVAL 1 HOUR"))
    hour_later = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc + F.expr("INTERVAL 1 HOUR"))
    ambiguous = (hour_earlier == t) | (hour_later == t)
    return F.when((back == t) & ~ambiguous, utc)


def tz_convert(ts_utc: str | Column, zone: str) -> Column:
    """A UTC instant (``timestamp_ntz`` in UTC) as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts_utc))


def quarter_ordinal(year: str | Column, quarter: str | Column) -> Column:
    """Quarterly period as an integer ordinal (``year * 4 + quarter - 1``)."""
    return col(year) * 4 + col(quarter) - 1


def period_from_text(text: str | Column) -> Column:
    """``'2001Q3'`` to its quarterly ordinal; NULL for text that names no quarter."""
    t = col(text)
    return quarter_ordinal(F.regexp_extract(t, r"^(\d{4})Q([1-4])$", 1).try_cast("int"),
                           F.regexp_extract(t, r"^(\d{4})Q([1-4])$", 2).try_cast("int"))


def quarter_start(ordinal: str | Column) -> Column:
    o = col(ordinal)
    return F.make_date(F.floor(o / 4).cast("int"), (o % 4) * 3 + 1, F.lit(1))


def quarter_end(ordinal: str | Column) -> Column:
    return F.last_day(F.add_months(quarter_start(ordinal), 2))


def resample_fixed(df: DataFrame, ts: str, seconds: int, aggs: Sequence[Column], keys: Sequence[str] = (),
                   closed: str = "left", label: str = "left", origin: str = "1970-01-01 00:00:00",
                   fill_empty: bool = True) -> DataFrame:
    """Tumbling bins of ``seconds`` from ``origin``; either edge closed, either edge as the label.

    Bins are integer arithmetic on epoch seconds. Empty bins between each key's
    first and last bin are emitted (aggregates NULL; counts should be coalesced by
    the caller).
    """
    origin_ts = F.lit(origin).cast("timestamp_ntz")
    t = F.timestamp_diff("MICROSECOND", origin_ts, F.col(ts).cast("timestamp_ntz"))
    step = seconds * 1_000_000
    b = F.floor(t / step) if closed == "left" else F.ceil(t / step) - 1
    binned = df.withColumn("__bin", b.cast("long"))
    out = binned.groupBy(*keys, "__bin").agg(*aggs)
    if fill_empty:
        spans = binned.groupBy(*keys).agg(F.min("__bin").alias("__lo"), F.max("__bin").alias("__hi"))
        spine = spans.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias("__bin"))
        out = spine.join(out, list(keys) + ["__bin"], "left")
    edge = F.col("__bin") + (0 if label == "left" else 1)
    start = F.timestamp_add("MICROSECOND", edge * step, origin_ts)
    return out.withColumn("bin_label", start).drop("__bin")


def resample_calendar_month(df: DataFrame, ts: str, aggs: Sequence[Column], keys: Sequence[str] = (),
                            fill_empty: bool = True) -> DataFrame:
    """Monthly bins labelled by month end; empty months between each key's first and last
    month are emitted."""
    binned = df.withColumn("__m", F.trunc(F.col(ts), "month"))
    out = binned.groupBy(*keys, "__m").agg(*aggs)
    if fill_empty:
        spans = binned.groupBy(*keys).agg(F.min("__m").alias("__lo"), F.max("__m").alias("__hi"))
        spine = spans.select(*keys, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 MONTH"))).alias("__m"))
        out = spine.join(out, list(keys) + ["__m"], "left")
    return out.withColumn("month_end", F.last_day("__m")).drop("__m")


def resample_ohlc(df: DataFrame, ts: str, value: str, seconds: int, keys: Sequence[str] = ()) -> DataFrame:
    """First, highest, lowest and last value per tumbling bin."""
    aggs = [F.min_by(value, ts).alias("open"), F.max(value).alias("high"), F.min(value).alias("low"),
            F.max_by(value, ts).alias("close")]
    return resample_fixed(df, ts, seconds, aggs, keys, fill_empty=False)


def upsample_ffill(df: DataFrame, keys: Sequence[str], day: str, values: Sequence[str], weekdays_only: bool = True) -> DataFrame:
    """Each key's rows on a daily (or weekday) grid from its first to its last day, values
    carried forward from the latest earlier row."""
    from pyspark.sql import Window

    spans = df.groupBy(*keys).agg(F.min(day).alias("__lo"), F.max(day).alias("__hi"))
    grid = spans.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias(day))
    j = grid.join(df.select(*keys, day, *values), list(keys) + [day], "left")
    w = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    filled = j.select(*keys, day, *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values])
    return filled.where(~F.dayofweek(day).isin(1, 7)) if weekdays_only else filled
