"""Customer purchase analysis over the raw purchase log.

The unit of analysis is the *customer-day*: all valid records of one customer
on one order date, re-delivered copies counted once. Every later table
(daily trend, customer statistics, monthly shares and leaders, lifecycle
spans, recency) is computed from that grain.

Scale notes. The log is shuffled once, hash-partitioned on
``(cust_id, order_date)``: de-duplication (whose key extends that one) and the
customer-day sums then run in the same stage. A single customer may hold a
large share of all records, so the log is never partitioned by ``cust_id``
alone; per-customer work starts only after the roll-up, where a customer has
at most one row per day. Global totals are scalar subqueries and per-month
figures are small aggregates joined back, so no window ever spans the whole
table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import safe_div, yyyymmdd_to_date
from quarry.operators.binning import qcut
from quarry.operators.aggregate import numeric_summary
from quarry.operators.joins import aligned_arithmetic, join_many, join_nearest
from quarry.session import run_dir, stored
from quarry.sources import ordered, sinks
from quarry.sources.tables import read_table
from quarry.sources.text import parse_purchase_lines

RECORD_KEY = ["cust_id", "order_date", "qty", "amt"]
DEFAULT_AS_OF = _dt.date(2023, 1, 1)
#: Records that one task de-duplicates and sums, on average, at most.
RECORDS_PER_TASK = 1_000_000


# ---------------------------------------------------------------- building blocks

def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_log")


def fixed_parts(log: DataFrame) -> list[int]:
    """The number of parts that a log of over ``RECORDS_PER_TASK`` records a core is dealt into; none for a shorter one."""
    parts = log.count() // RECORDS_PER_TASK + 1
    return [parts] if parts > log.sparkSession.sparkContext.defaultParallelism else []


def valid_records(log: DataFrame) -> DataFrame:
    """Records with a real calendar order date, exact copies counted once (NULL equals NULL).

    Spark merges the parts of a shuffle until each core has one. A longer log gets a fixed number of
    parts, so a task's memory doesn't grow with it.
    """
    valid = log.where(yyyymmdd_to_date("order_date").isNotNull()).select(*RECORD_KEY)
    return valid.repartition(*fixed_parts(log), "cust_id", "order_date").dropDuplicates(RECORD_KEY)


def customer_days(log: DataFrame) -> DataFrame:
    """One row per customer-day: summed quantity and amount, price, date and month."""
    days = valid_records(log).groupBy("cust_id", "order_date").agg(
        F.sum("qty").alias("qty"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amt"),
    )
    day = yyyymmdd_to_date("order_date")
    return days.select(
        "cust_id",
        "order_date",
        day.alias("day"),
        F.date_format(day, "yyyyMM").alias("yearmonth"),
        "qty",
        "amt",
        safe_div("amt", "qty").alias("price"),
    )


def customer_months(days: DataFrame) -> DataFrame:
    """Per customer and month: orders, quantity and amount."""
    return days.groupBy("cust_id", "yearmonth").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("qty").alias("qty_sum"),
        F.sum("amt").alias("amt_sum"),
    )


def monthly_shares(months: DataFrame) -> DataFrame:
    """Customer-month rows with the month's total and maximum quantity attached.

    The per-month table has one row per month, so the join back is a broadcast.
    """
    per_month = months.groupBy("yearmonth").agg(
        F.sum("qty_sum").alias("month_qty"), F.max("qty_sum").alias("month_max")
    )
    return months.join(per_month, "yearmonth").withColumn(
        "monthly_qty_share", safe_div("qty_sum", "month_qty")
    )


def month_leaders(months: DataFrame) -> DataFrame:
    """Customers whose monthly quantity equals the month's largest; ties all kept."""
    shared = monthly_shares(months)
    return shared.where(F.col("qty_sum") == F.col("month_max")).select(
        "yearmonth", "cust_id", "qty_sum", "monthly_qty_share"
    )


def customer_totals(days: DataFrame) -> DataFrame:
    """Per customer: orders, sums, share of all quantity, first and last order day."""
    per_cust = days.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("qty").alias("qty_sum"),
        F.sum("amt").alias("amt_sum"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    total = days.select(F.sum("qty")).scalar()
    return per_cust.withColumn("qty_share", safe_div(F.col("qty_sum"), total))


def repeat_spans(days: DataFrame) -> DataFrame:
    spans = days.groupBy("cust_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("order_count")
    )
    return spans.where(F.col("order_count") >= 2)


# ---------------------------------------------------------------- jobs

def purchase_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records per (customer, order date), repeats and invalid dates included."""
    return read_log(spark, data_dir).groupBy("cust_id", "order_date").agg(F.count(F.lit(1)).alias("records"))


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record once, with its earliest load time and number of copies; written as a table."""
    log = read_log(spark, data_dir)
    dedup = log.groupBy(*RECORD_KEY).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )
    return sinks.write_and_read(dedup, run_dir(spark, "purchase_dedup") + "/records")


def customer_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-day table, written for the later purchase queries and read back."""
    days = customer_days(read_log(spark, data_dir)).select("cust_id", "day", "yearmonth", "qty", "amt", "price")
    return sinks.write_and_read(days, run_dir(spark, "customer_day_rollup") + "/customer_day")


def daily_sales_trend_table(days: DataFrame) -> DataFrame:
    return days.groupBy("day").agg(
        F.sum("qty").alias("qty_sum"), F.sum("amt").alias("amt_sum"), F.avg("price").alias("mean_price")
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: total quantity and amount, and the plain mean of customer-day prices."""
    return daily_sales_trend_table(customer_days(read_log(spark, data_dir)))


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders (customer-days), quantity, amount and share of all quantity."""
    totals = customer_totals(customer_days(read_log(spark, data_dir)))
    return totals.select("cust_id", "order_count", "qty_sum", "amt_sum", "qty_share")


def customer_monthly_share_table(days: DataFrame) -> DataFrame:
    return monthly_shares(customer_months(days)).select(
        "cust_id", "yearmonth", "order_count", "qty_sum", "amt_sum", "monthly_qty_share"
    )


def customer_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: orders, quantity, amount and share of the month's quantity."""
    return customer_monthly_share_table(customer_days(read_log(spark, data_dir)))


def monthly_top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers with the largest quantity in each month, ties kept."""
    return month_leaders(customer_months(customer_days(read_log(spark, data_dir))))


def top_customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of months each customer led (ties count for every tied customer)."""
    leaders = month_leaders(customer_months(customer_days(read_log(spark, data_dir))))
    return leaders.groupBy("cust_id").agg(F.count(F.lit(1)).alias("months_led"))


def largest_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` customer-days with the largest quantity (a top-k, planned as TakeOrderedAndProject)."""
    days = customer_days(read_log(spark, data_dir))
    return days.orderBy(F.desc("qty"), "cust_id", "day").limit(n).select("cust_id", "day", "qty", "amt")


def repeat_customer_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order day of customers with at least two orders."""
    return repeat_spans(customer_days(read_log(spark, data_dir))).select(
        "cust_id", "first_day", "last_day", "order_count"
    )


def acquisition_churn_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat customers counted by first order day (kind 'first') and last order day ('last')."""
    spans = repeat_spans(customer_days(read_log(spark, data_dir)))
    both = spans.select(
        F.explode(F.array(
            F.struct(F.col("first_day").alias("day"), F.lit("first").alias("kind")),
            F.struct(F.col("last_day").alias("day"), F.lit("last").alias("kind")),
        )).alias("e")
    ).select("e.day", "e.kind")
    return both.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("custs"))


def lifetime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat customers per lifetime in days (first to last order)."""
    spans = repeat_spans(customer_days(read_log(spark, data_dir)))
    life = spans.select(F.datediff("last_day", "first_day").alias("life_days"))
    return life.groupBy("life_days").agg(F.count(F.lit(1)).alias("custs"))


def customer_recency(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days from each customer's last purchase to ``as_of``."""
    days = customer_days(read_log(spark, data_dir))
    last = days.groupBy("cust_id").agg(F.max("day").alias("last_day"))
    return last.withColumn("days_since", F.datediff(F.lit(as_of), "last_day"))


def customer_purchase_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole purchase analysis: writes the customer-day, daily trend, customer-month
    and customer summary tables and returns the summary read back."""
    out = run_dir(spark, "customer_purchase_report")
    days = sinks.write_and_read(customer_days(read_log(spark, data_dir)), out + "/customer_day")
    sinks.write_table(daily_sales_trend_table(days), out + "/daily_trend")
    months = customer_months(days)
    shares = sinks.write_and_read(
        monthly_shares(months).select("cust_id", "yearmonth", "order_count", "qty_sum", "amt_sum",
                                      "monthly_qty_share", "month_max"),
        out + "/customer_month",
    )
    led = shares.where(F.col("qty_sum") == F.col("month_max")).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("months_led")
    )
    summary = customer_totals(days).join(led, "cust_id", "left").select(
        "cust_id", "order_count", "qty_sum", "amt_sum", "qty_share", "first_day", "last_day",
        F.datediff("last_day", "first_day").alias("life_days"),
        F.coalesce("months_led", F.lit(0)).cast("long").alias("months_led"),
        F.datediff(F.lit(as_of), "last_day").alias("days_since"),
    )
    return sinks.write_and_read(summary, out + "/customer_summary")


def purchase_lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per number of days between order date and first load."""
    log = read_log(spark, data_dir).where(yyyymmdd_to_date("order_date").isNotNull())
    first = log.groupBy(*RECORD_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    lag = first.select(F.datediff(F.to_date("loaded_at"), yyyymmdd_to_date("order_date")).alias("lag_days"))
    return lag.groupBy("lag_days").agg(F.count(F.lit(1)).alias("records"))


def purchase_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer-day table with one folder per month and summarise it read back."""
    path = run_dir(spark, "purchase_month_folders") + "/customer_day"
    days = customer_days(read_log(spark, data_dir)).select("cust_id", "day", "qty", "amt", "price", "yearmonth")
    sinks.write_table(days, path, partition_by=["yearmonth"])
    stored = spark.read.schema(days.schema).parquet(path)
    return stored.groupBy("yearmonth").agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty_sum"))


def read_month(spark: SparkSession, path: str, yearmonth: str) -> DataFrame:
    """Read one month of a month-partitioned customer-day store (only its folder is listed)."""
    schema = "cust_id BIGINT, day DATE, qty BIGINT, amt DOUBLE, price DOUBLE, yearmonth STRING"
    return spark.read.schema(schema).parquet(path).where(F.col("yearmonth") == yearmonth)


def purchase_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save customer-month statistics as a typed named table and read them back with SQL."""
    months = customer_months(customer_days(read_log(spark, data_dir)))
    name = sinks.save_named_table(months, "customer_month", run_dir(spark, "purchase_table_roundtrip") + "/table")
    return spark.sql(f"SELECT cust_id, yearmonth, order_count, qty_sum, amt_sum FROM {name}")


def purchase_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer-day table as '|'-separated text with a header and NULL token; read it back."""
    days = customer_days(read_log(spark, data_dir)).select("cust_id", "order_date", "qty", "amt", "price")
    path = sinks.write_delimited(days, run_dir(spark, "purchase_csv_export") + "/csv")
    return sinks.read_delimited(spark, path, days.schema)


def purchase_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-customer statistics as JSON records with explicit nulls; read them back."""
    days = customer_days(read_log(spark, data_dir))
    stats = days.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("qty").alias("qty_sum"),
        F.sum("amt").alias("amt_sum"),
        F.avg("price").alias("mean_price"),
    )
    path = sinks.write_json_records(stats, run_dir(spark, "purchase_json_export") + "/json")
    return sinks.read_json_records(spark, path, stats.schema)


def customer_value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in four equal-count bins of total amount (exact quartile edges, right-closed)."""
    days = customer_days(read_log(spark, data_dir))
    per_cust = days.groupBy("cust_id").agg(F.sum("amt").alias("amt_sum"))
    return qcut(per_cust, "amt_sum", [0.0, 0.25, 0.5, 0.75, 1.0]).select("cust_id", "amt_sum", "bin", "lo", "hi")


def month_labels(start: str, end: str) -> list[str]:
    """``yyyyMM`` labels from ``start`` to ``end`` (both ``yyyy-MM``), inclusive."""
    y, m = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def customer_month_pivot(spark: SparkSession, data_dir: str, start: str = "2021-01", end: str = "2022-12") -> DataFrame:
    """One row per customer, one zero-filled ``mYYYYMM`` quantity column per month of the span.

    A row is wide, so the customers of a long log are dealt into a fixed number of parts, too.
    """
    log = read_log(spark, data_dir)
    days = customer_days(log).repartition(*fixed_parts(log), "cust_id")
    labels = month_labels(start, end)
    wide = days.groupBy("cust_id").pivot("yearmonth", labels).agg(F.sum("qty"))
    return wide.select("cust_id", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(f"m{m}") for m in labels])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-purchase month (cohort), counted in every month they buy."""
    active = customer_days(read_log(spark, data_dir)).select("cust_id", "yearmonth").distinct()
    cohorts = active.groupBy("cust_id").agg(F.min("yearmonth").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.join(cohorts, "cust_id").groupBy("cohort", "yearmonth").agg(F.count(F.lit(1)).alias("active"))
    return counts.join(sizes, "cohort").select(
        "cohort", "yearmonth", "active", "cohort_size", safe_div("active", "cohort_size").alias("retention")
    )


def day_spine(days: DataFrame, column: str = "day") -> DataFrame:
    """Every calendar day from the first to the last value of ``column`` (a bounded calendar)."""
    bounds = days.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(column))


def daily_sales_rolling(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Daily amount over the full calendar (0 on days without orders) and its trailing mean.

    The trailing sum is a shifted self-aggregation: each day's amount is sent to
    the ``window_days`` days it contributes to and summed there, so no
    unpartitioned window is needed.
    """
    days = customer_days(read_log(spark, data_dir))
    daily = days.groupBy("day").agg(F.sum("amt").alias("amt_sum"))
    spine = day_spine(days)
    full = spine.join(daily, "day", "left").select("day", F.coalesce("amt_sum", F.lit(0.0)).alias("amt_sum"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k"), "day", "amt_sum"
    ).select(F.date_add("day", F.col("k")).alias("day"), "amt_sum")
    trailing = spread.groupBy("day").agg(F.sum("amt_sum").alias("win_sum"))
    first = spine.select(F.min("day")).scalar()
    out = full.join(trailing, "day", "left").select(
        "day",
        "amt_sum",
        F.when(F.datediff("day", first) >= window_days - 1,
               F.coalesce("win_sum", F.lit(0.0)) / F.lit(float(window_days))).alias("amt_7d"),
    )
    return out


def monthly_sales_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, quantity and amount labelled by month end, empty months as zeros."""
    days = customer_days(read_log(spark, data_dir)).withColumn("month_end", F.last_day("day"))
    monthly = days.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("qty").alias("qty_sum"), F.sum("amt").alias("amt_sum")
    )
    bounds = days.agg(F.min(F.trunc("day", "month")).alias("lo"), F.max(F.trunc("day", "month")).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.last_day("m").alias("month_end")
    )
    return spine.join(monthly, "month_end", "left").select(
        "month_end",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("qty_sum", F.lit(0)).cast("long").alias("qty_sum"),
        F.coalesce("amt_sum", F.lit(0.0)).alias("amt_sum"),
    )


def purchase_outlier_days(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Customer-days whose quantity is more than ``k`` sample standard deviations from the mean."""
    days = customer_days(read_log(spark, data_dir))
    m = days.select(F.avg("qty")).scalar()
    s = days.select(F.stddev_samp("qty")).scalar()
    return days.where(F.abs(F.col("qty") - m) > F.lit(k) * s).select(
        "cust_id", "day", "qty", ((F.col("qty") - m) / s).alias("z")
    )


def purchase_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and non-null counts and summary statistics of the raw log's numeric columns."""
    log = read_log(spark, data_dir)
    summary = numeric_summary(log, ["cust_id", "order_date", "qty", "amt"])
    return summary.select(
        "column_name", "rows", F.col("count").alias("non_null"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def purchase_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw text drop: good lines to a typed purchase table, bad lines to a
    quarantine table with their raw text; returns every non-blank line with its flag."""
    parsed = parse_purchase_lines(read_table(spark, data_dir, "purchase_text"))
    out = run_dir(spark, "purchase_text_ingest")
    good = parsed.where(~F.col("bad")).drop("bad", "line")
    bad = parsed.where(F.col("bad")).select("file_name", "line_no", "line")
    good = sinks.write_and_read(good, out + "/purchases")
    bad = sinks.write_and_read(bad, out + "/quarantine")
    typed_nulls = [F.lit(None).cast(t).alias(c) for c, t in
                   [("cust_id", "long"), ("order_date", "int"), ("qty", "long"), ("amt", "double")]]
    return good.withColumn("bad", F.lit(False)).unionByName(
        bad.select("file_name", "line_no", *typed_nulls, F.lit(True).alias("bad"))
    )


def purchase_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase-log row (source 'log') and every good text line (source 'text')."""
    log = read_log(spark, data_dir).select(*RECORD_KEY).withColumn("source", F.lit("log"))
    text = parse_purchase_lines(read_table(spark, data_dir, "purchase_text")).where(~F.col("bad"))
    text = text.select(*RECORD_KEY).withColumn("source", F.lit("text"))
    return log.unionByName(text)


def purchase_load_hours_local(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Records loaded per local day and hour in ``zone``; ``loaded_at`` is UTC wall-clock time."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("loaded_at"))
    hours = read_log(spark, data_dir).select(
        F.to_date(local).alias("local_day"), F.hour(local).alias("local_hour")
    )
    return hours.groupBy("local_day", "local_hour").agg(F.count(F.lit(1)).alias("rows"))


def purchase_incremental_merge(spark: SparkSession, data_dir: str, loads_per_commit: int = 32) -> DataFrame:
    """Merge the log's daily loads in date order into a customer-day table (upsert by key),
    never counting a record twice; returns the merged table."""
    from quarry.streaming.purchases import merge_loads

    root = run_dir(spark, "purchase_incremental_merge")
    return merge_loads(spark, read_log(spark, data_dir), root, loads_per_commit)


def purchase_source_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-days of the log, with gaps and missing days filled from the text drop; written as a table."""
    text = parse_purchase_lines(read_table(spark, data_dir, "purchase_text")).where("not bad")

    def totals(records: DataFrame, side: str) -> DataFrame:
        return valid_records(records).groupBy("cust_id", "order_date").agg(
            F.struct(F.sum("qty").alias("qty"), F.sum("amt").alias("amt")).alias(side))

    both = totals(read_log(spark, data_dir), "log").join(totals(text, "text"), ["cust_id", "order_date"], "full")
    source = F.when(F.col("text").isNull(), "log").when(F.col("log").isNull(), "text").otherwise("both")
    patched = F.col("log").isNotNull() & F.col("log.amt").isNull() & F.col("text.amt").isNotNull()
    days = both.select("cust_id", yyyymmdd_to_date("order_date").alias("day"), F.coalesce("log.qty", "text.qty").alias("qty"),
                       F.coalesce("log.amt", "text.amt").alias("amt"), source.alias("source"), patched.alias("patched"))
    return sinks.write_and_read(days, run_dir(spark, "purchase_source_patch") + "/customer_day")


def purchase_slice_read(spark: SparkSession, data_dir: str, start: int = 1000, stop: int | None = 2000, step: int = 1) -> DataFrame:
    """The log stored in load order, and the records at the given positions read back."""
    log = read_log(spark, data_dir)
    rows_per_folder = max(10_000, log.count() // 10_000)
    order = ["loaded_at", "cust_id", "order_date", "qty", F.col("amt").asc_nulls_last()]
    path = ordered.write_in_order(log, order, run_dir(spark, "purchase_slice_read") + "/log", rows_per_folder)
    return ordered.read_slice(spark, path, rows_per_folder, start, stop, step).select("position", *log.columns)


def purchase_nearest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-day with the market index of the nearest index day, before or after it."""
    days = customer_days(read_log(spark, data_dir)).select("cust_id", "day", "amt")
    levels = read_table(spark, data_dir, "index_levels").groupBy(F.to_date("trade_date").alias("day")).agg(
        F.max_by("level", "trade_date").alias("level"))
    near = join_nearest(days, levels, "day", ["level"])
    return near.select("cust_id", "day", "amt", F.col("nearest").alias("index_date"), "level",
                       F.datediff("nearest", "day").alias("gap_days"))


#: Months that one word of a customer's activity holds.
MONTHS_PER_WORD = 60


def month_pair_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in both of any two months, and their share of the first month's customers.

    A customer's active months are a row of bits. Customers with the same bits are counted
    together, so pairs of months are formed once for each pattern of activity.
    """
    day = yyyymmdd_to_date("order_date")
    active = read_log(spark, data_dir).where(day.isNotNull()).select("cust_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    first, last = active.agg(F.min("month"), F.max("month")).first()
    first, last = first or 0, last or 0
    at = F.col("month") - first
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at % MONTHS_PER_WORD)
    words = F.array(*(F.bit_or(F.when(F.floor(at / MONTHS_PER_WORD) == w, bit).otherwise(0))
                      for w in range((last - first) // MONTHS_PER_WORD + 1)))
    patterns = active.groupBy("cust_id").agg(words.alias("words")).groupBy("words").agg(F.count("*").alias("n"))
    months = F.filter(F.sequence(F.lit(0), F.lit(last - first)),
                      lambda m: F.getbit(F.get("words", F.floor(m / MONTHS_PER_WORD).cast("int")), m % MONTHS_PER_WORD) == 1)
    later = F.filter("months", lambda m: m >= F.col("a"))
    pairs = patterns.select("n", months.alias("months")).select("*", F.explode("months").alias("a")).select(
        "n", "a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.sum("n").alias("customers"))
    pairs = stored(pairs)
    sizes = pairs.where("a = b").select("a", F.col("customers").alias("size"))
    calendar = sizes.agg(F.sort_array(F.collect_list("a")).alias("months"))  # never more than a calendar has
    every = calendar.select("months", F.explode("months").alias("a")).select("a", F.explode(later).alias("b")).join(sizes, "a")
    label = lambda m: F.format_string("%04d%02d", F.floor((m + first) / 12), (m + first) % 12 + 1)
    customers = F.coalesce("customers", F.lit(0))
    return every.join(pairs, ["a", "b"], "left").select(
        label(F.col("a")).alias("month_a"), label(F.col("b")).alias("month_b"), customers.alias("customers"), (customers / F.col("size")).alias("share"))


def sales_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, market index and traded volume side by side, for every day that one of them has; written as a table."""
    sales = customer_days(read_log(spark, data_dir)).groupBy("day").agg(F.count("*").alias("customers"), F.sum("amt").alias("sales"))
    index = read_table(spark, data_dir, "index_levels").groupBy(F.to_date("trade_date").alias("day")).agg(
        F.max_by("level", "trade_date").alias("level"))
    quotes = read_table(spark, data_dir, "quotes").groupBy("ticker", F.to_date("trade_date").alias("day")).agg(F.max("volume").alias("volume"))
    market = quotes.groupBy("day").agg(F.count("*").alias("tickers"), F.sum("volume").alias("volume"))
    return sinks.write_and_read(join_many([sales, index, market], ["day"]), run_dir(spark, "sales_market_panel") + "/panel")


def sales_year_on_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Sales of every calendar day in ``year`` less those of the same day a year before; a day without sales counts 0."""
    days = customer_days(read_log(spark, data_dir))
    sales = lambda y: days.where(F.year("day") == y).groupBy(F.date_format("day", "MM-dd").alias("calendar_day")).agg(F.sum("amt").alias("change"))
    return aligned_arithmetic(sales(year), sales(year - 1), ["calendar_day"], "change", "-", fill_value=0.0)
