"""Daily market series: returns, rolling and weighted means, calendars, as-of joins
and the per ticker-year split-apply-combine against the market index.

Every window is partitioned by ticker (one series of trading days) or by day
(one cross-section of tickers). The index table has one row per trading day,
so its own windows and the day-level as-of table are bounded by the calendar,
not by the data volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import is_weekday, third_friday
from quarry.operators import arrays
from quarry.operators.aggregate import corr_from_moments, numeric_summary, ols_from_moments, pair_moments
from quarry.operators.joins import join_many
from quarry.operators.windows import (
    average_rank, ewm_mean, forward_fill, log_change, pct_change, rolling_mean, top_n_per_group,
)
from quarry.session import run_dir
from quarry.sources import sinks
from quarry.sources.tables import read_table

KEY = ["ticker"]


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Rows with a close, one per (ticker, trade_date): the one with the largest close."""
    return quotes.where(F.col("close").isNotNull()).groupBy("ticker", "trade_date").agg(
        F.max("close").alias("close")
    )


def read_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quotes(read_table(spark, data_dir, "quotes"))


def with_returns(q: DataFrame) -> DataFrame:
    return q.withColumn("ret", pct_change("close", KEY, "trade_date")).withColumn(
        "log_ret", log_change("close", KEY, "trade_date")
    )


def index_returns(index: DataFrame) -> DataFrame:
    """Index level change per trading day (one series; bounded by the calendar)."""
    w = Window.orderBy("trade_date")
    return index.select("trade_date", (F.try_divide(F.col("level"), F.lag("level").over(w)) - 1.0).alias("iret"))


def paired_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    rets = with_returns(read_clean_quotes(spark, data_dir)).where(F.col("ret").isNotNull())
    irets = index_returns(read_table(spark, data_dir, "index_levels")).where(F.col("iret").isNotNull())
    return rets.join(irets, "trade_date").withColumn("year", F.year("trade_date"))


def yearly_stats(pairs: DataFrame) -> DataFrame:
    m = pairs.groupBy("ticker", "year").agg(*pair_moments("iret", "ret"))
    beta, intercept = ols_from_moments()
    return m.select("ticker", "year", "n", corr_from_moments().alias("corr"), beta.alias("beta"),
                    intercept.alias("intercept"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and log return of each ticker's close against its previous trading row."""
    return with_returns(read_clean_quotes(spark, data_dir)).select("ticker", "trade_date", "close", "ret", "log_ret")


def yearly_index_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: correlation of daily returns with the index's returns."""
    return yearly_stats(paired_returns(spark, data_dir)).select("ticker", "year", "n", "corr")


def yearly_index_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: least-squares beta and intercept of returns on index returns."""
    return yearly_stats(paired_returns(spark, data_dir)).select("ticker", "year", "n", "beta", "intercept")


def market_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: writes the daily return table and the yearly statistics table."""
    out = run_dir(spark, "market_returns_job")
    rets = sinks.write_and_read(
        with_returns(read_clean_quotes(spark, data_dir)).select("ticker", "trade_date", "close", "ret", "log_ret"),
        out + "/daily_returns",
    )
    irets = index_returns(read_table(spark, data_dir, "index_levels")).where(F.col("iret").isNotNull())
    pairs = rets.where(F.col("ret").isNotNull()).join(irets, "trade_date").withColumn("year", F.year("trade_date"))
    return sinks.write_and_read(yearly_stats(pairs), out + "/yearly_stats")


def yearly_pair_corr(spark: SparkSession, data_dir: str, ticker_a: str | None = None,
                     ticker_b: str | None = None) -> DataFrame:
    """Per year: correlation of two tickers' daily returns (default: the two smallest tickers)."""
    quotes = read_clean_quotes(spark, data_dir)
    rets = with_returns(quotes).where(F.col("ret").isNotNull())
    if ticker_a is None or ticker_b is None:
        first_two = [r.ticker for r in quotes.select("ticker").distinct().orderBy("ticker").limit(2).collect()]
        ticker_a, ticker_b = (first_two + [None, None])[:2]
    a = rets.where(F.col("ticker") == ticker_a).select("trade_date", F.col("ret").alias("ra"))
    b = rets.where(F.col("ticker") == ticker_b).select("trade_date", F.col("ret").alias("rb"))
    pairs = a.join(b, "trade_date").withColumn("year", F.year("trade_date"))
    m = pairs.groupBy("year").agg(*pair_moments("ra", "rb"))
    return m.select("year", "n", corr_from_moments().alias("corr"))


def rolling_mean_close(spark: SparkSession, data_dir: str, n: int = 250) -> DataFrame:
    """Trailing ``n``-row mean of each ticker's close."""
    q = read_clean_quotes(spark, data_dir)
    return q.select("ticker", "trade_date", "close", rolling_mean("close", KEY, "trade_date", n).alias("ma250"))


def ewm_close(spark: SparkSession, data_dir: str, span: float = 30.0) -> DataFrame:
    """Exponentially weighted mean of each ticker's close (span 30)."""
    q = read_clean_quotes(spark, data_dir)
    return ewm_mean(q, "close", KEY, "trade_date", span, "ewm30").select("ticker", "trade_date", "ewm30")


def monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month (labelled by month end): first, highest, lowest and last close."""
    q = read_clean_quotes(spark, data_dir).withColumn("month_end", F.last_day("trade_date"))
    return q.groupBy("ticker", "month_end").agg(
        F.min_by("close", "trade_date").alias("first_close"),
        F.max("close").alias("max_close"),
        F.min("close").alias("min_close"),
        F.max_by("close", "trade_date").alias("last_close"),
    )


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, every month from its first to its last: the month's last close (NULL when
    the month has no rows) and the row count."""
    q = read_clean_quotes(spark, data_dir).withColumn("month", F.trunc("trade_date", "month"))
    monthly = q.groupBy("ticker", "month").agg(
        F.max_by("close", "trade_date").alias("close"), F.count(F.lit(1)).alias("rows")
    )
    spans = monthly.groupBy("ticker").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = spans.select("ticker", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spine.join(monthly, ["ticker", "month"], "left").select(
        "ticker", F.last_day("month").alias("month_end"), "close",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def business_day_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's closes on a Monday-to-Friday grid, carrying the last close forward."""
    q = read_clean_quotes(spark, data_dir).withColumn("day", F.to_date("trade_date"))
    spans = q.groupBy("ticker").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = spans.select("ticker", F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = grid.join(q.select("ticker", "day", "close"), ["ticker", "day"], "left")
    return joined.select(
        "ticker", "day",
        forward_fill("close", KEY, "day").alias("close"),
        F.col("close").isNull().alias("filled"),
    ).where(is_weekday("day"))


def index_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote with the level of the latest index day at or before its trade date.

    The as-of lookup is materialised per calendar day (bounded by the date span)
    and joined on the day, so the large side is never range-joined or sorted
    globally.
    """
    q = read_clean_quotes(spark, data_dir).withColumn("day", F.to_date("trade_date"))
    index = read_table(spark, data_dir, "index_levels").select(
        F.col("trade_date").alias("index_date"), "level", F.to_date("trade_date").alias("day")
    )
    lo = index.select(F.min("day")).scalar()
    hi = q.select(F.max("day")).scalar()
    days = q.sparkSession.range(1).select(F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    asof = days.join(index, "day", "left").select(
        "day",
        F.last("index_date", ignorenulls=True).over(w).alias("index_date"),
        F.last("level", ignorenulls=True).over(w).alias("level"),
    )
    return q.join(asof, "day", "left").select("ticker", "trade_date", "close", "index_date", "level")


def daily_return_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank of each ticker's return within its trading day, and rank over day size."""
    r = with_returns(read_clean_quotes(spark, data_dir)).where(F.col("ret").isNotNull())
    r = r.withColumn("rnk", average_rank("ret", ["trade_date"]))
    n = F.count(F.lit(1)).over(Window.partitionBy("trade_date"))
    return r.select("ticker", "trade_date", "ret", "rnk", (F.col("rnk") / n).alias("pct"))


def top_movers_per_day(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest returns of each trading day, ties broken by ticker."""
    r = with_returns(read_clean_quotes(spark, data_dir)).where(F.col("ret").isNotNull())
    top = top_n_per_group(r, ["trade_date"], [F.desc("ret"), F.asc("ticker")], n)
    return top.select("trade_date", "pos", "ticker", "ret")


def return_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Returns more than ``k`` sample standard deviations from their ticker's mean."""
    r = with_returns(read_clean_quotes(spark, data_dir))
    stats = r.groupBy("ticker").agg(F.avg("ret").alias("m"), F.stddev_samp("ret").alias("s"),
                                    F.count("ret").alias("n"))
    j = r.join(stats.where(F.col("n") >= 2), "ticker")
    return j.where(F.abs(F.col("ret") - F.col("m")) > F.lit(k) * F.col("s")).select(
        "ticker", "trade_date", "ret", ((F.col("ret") - F.col("m")) / F.col("s")).alias("z")
    )


def third_friday_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes on the third Friday of each month (monthly option expiry)."""
    return read_clean_quotes(spark, data_dir).where(third_friday("trade_date")).select("ticker", "trade_date", "close")


def ticker_return_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each ticker's daily returns."""
    r = with_returns(read_clean_quotes(spark, data_dir)).select("ticker", "ret")
    s = numeric_summary(r, ["ret"], by=["ticker"]).where(F.col("count") > 0)
    return s.select("ticker", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def quote_range_read(spark: SparkSession, data_dir: str, ticker_lo: str | None = None, ticker_hi: str | None = None,
                     day_lo: _dt.date = _dt.date(2019, 1, 1), day_hi: _dt.date = _dt.date(2019, 12, 31)) -> DataFrame:
    """Store quotes in one folder per year, then read back a ticker and date range.

    The year predicate derived from the date range prunes folders; the ticker and
    date predicates are pushed into the Parquet scan.
    """
    quotes = read_table(spark, data_dir, "quotes")
    path = run_dir(spark, "quote_range_read") + "/quotes_by_year"
    sinks.write_table(quotes.withColumn("year", F.year("trade_date")), path, partition_by=["year"])
    stored = spark.read.schema(quotes.schema.simpleString()[len("struct<"):-1].replace(":", " ") + ", year INT").parquet(path)
    lo_ts = _dt.datetime.combine(day_lo, _dt.time())
    hi_ts = _dt.datetime.combine(day_hi + _dt.timedelta(days=1), _dt.time())
    cond = (F.col("year").between(day_lo.year, day_hi.year)
            & (F.col("trade_date") >= F.lit(lo_ts).cast("timestamp_ntz"))
            & (F.col("trade_date") < F.lit(hi_ts).cast("timestamp_ntz")))
    if ticker_lo is not None:
        cond = cond & (F.col("ticker") >= ticker_lo)
    if ticker_hi is not None:
        cond = cond & (F.col("ticker") <= ticker_hi)
    return stored.where(cond).drop("year")


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker the days of its highest and lowest close, their range, and the volume-weighted and typical price."""
    q = read_table(spark, data_dir, "quotes").distinct().withColumn("typical", arrays.reduce_rows(["open", "high", "low", "close"], "mean"))
    by = ["ticker"]
    extremes = [arrays.arg_extreme(q, "trade_date", "close", "trade_date", by, largest) for largest in (True, False)]
    typical = q.groupBy(*by).agg(F.avg("typical").alias("typical"))
    profile = join_many([typical, *extremes, arrays.group_range(q, by, "close"), arrays.group_weighted_mean(q, by, "close", "volume")], by)
    return profile.select("ticker", F.to_date("arg_max").alias("highest_on"), F.to_date("arg_min").alias("lowest_on"),
                          "close_range", F.col("close_wmean").alias("weighted_close"), "typical")


def ticker_path_points(spark: SparkSession, data_dir: str, step: float = 50.0) -> DataFrame:
    """Points at equal distances along each ticker's price curve, for drawing long series evenly.

    The curve runs through (days since 2016, close); a distance counts days and prices alike.
    """
    q = read_clean_quotes(spark, data_dir).where("close is not null").select(
        "ticker", "trade_date", F.datediff("trade_date", F.lit("2016-01-01")).cast("double").alias("day"), "close")
    points = arrays.path_resample(q, ["ticker"], "trade_date", "day", "close", step)
    return points.select("ticker", F.col("k").alias("point"), F.col("px").alias("day"), F.col("py").alias("close"))
