"""Purchase jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from quarry.plans import purchases
from quarry.plans import purchases_sql as S
from quarry.sources import ordered
from tests.conftest import assert_same_rows, duck

CASES = [
    (purchases.customer_day_rollup, S.CUSTOMER_DAY_ROLLUP_SQL),
    (purchases.daily_sales_trend, S.DAILY_SALES_TREND_SQL),
    (purchases.customer_order_stats, S.CUSTOMER_ORDER_STATS_SQL),
    (purchases.customer_monthly_share, S.CUSTOMER_MONTHLY_SHARE_SQL),
    (purchases.monthly_top_customer, S.MONTHLY_TOP_CUSTOMER_SQL),
    (purchases.top_customer_frequency, S.TOP_CUSTOMER_FREQUENCY_SQL),
    (purchases.repeat_customer_span, S.REPEAT_CUSTOMER_SPAN_SQL),
    (purchases.acquisition_churn_curves, S.ACQUISITION_CHURN_CURVES_SQL),
    (purchases.lifetime_distribution, S.LIFETIME_DISTRIBUTION_SQL),
    (purchases.customer_recency, S.CUSTOMER_RECENCY_SQL),
    (purchases.purchase_grain_check, S.PURCHASE_GRAIN_CHECK_SQL),
    (purchases.purchase_dedup, S.PURCHASE_DEDUP_SQL),
    (purchases.purchase_lateness_histogram, S.PURCHASE_LATENESS_HISTOGRAM_SQL),
    (purchases.monthly_sales_resample, S.MONTHLY_SALES_RESAMPLE_SQL),
    (purchases.daily_sales_rolling, S.DAILY_SALES_ROLLING_SQL),
    (purchases.cohort_retention, S.COHORT_RETENTION_SQL),
    (purchases.customer_value_bins, S.CUSTOMER_VALUE_BINS_SQL),
    (purchases.purchase_outlier_days, S.PURCHASE_OUTLIER_DAYS_SQL),
    (purchases.purchase_load_hours_local, S.PURCHASE_LOAD_HOURS_LOCAL_SQL),
    (purchases.purchase_source_patch, S.PURCHASE_SOURCE_PATCH_SQL),
    (purchases.purchase_slice_read, S.PURCHASE_SLICE_READ_SQL),
    (purchases.purchase_nearest_index, S.PURCHASE_NEAREST_INDEX_SQL),
    (purchases.month_pair_retention, S.MONTH_PAIR_RETENTION_SQL),
    (purchases.sales_market_panel, S.SALES_MARKET_PANEL_SQL),
    (purchases.sales_year_on_year, S.SALES_YEAR_ON_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, ["purchase_log", "purchase_text", "index_levels", "quotes"]), sql)


def test_largest_orders_are_top_quantities(spark, sf001):
    got = purchases.largest_orders(spark, sf001).collect()
    con = duck(sf001, ["purchase_log"])
    want = [r[0] for r in con.execute(f"WITH {S.CUSTOMER_DAYS_CTE} SELECT qty FROM d ORDER BY qty DESC LIMIT 5").fetchall()]
    assert sorted((r.qty for r in got), reverse=True) == want


def test_exports_round_trip(spark, sf001):
    days = purchases.customer_days(purchases.read_log(spark, sf001)).select("cust_id", "order_date", "qty", "amt", "price")
    back = purchases.purchase_csv_export(spark, sf001)
    assert back.schema.simpleString() == days.schema.simpleString()
    assert back.exceptAll(days).count() == 0 and days.exceptAll(back).count() == 0
    js = purchases.purchase_json_export(spark, sf001)
    assert js.count() == days.select("cust_id").distinct().count()


def test_month_folders_and_table(spark, sf001):
    folders = purchases.purchase_month_folders(spark, sf001)
    days = purchases.customer_days(purchases.read_log(spark, sf001))
    assert folders.groupBy().sum("rows").first()[0] == days.count()
    table = purchases.purchase_table_roundtrip(spark, sf001)
    months = purchases.customer_months(days)
    assert table.schema.simpleString() == months.schema.simpleString()
    assert table.exceptAll(months).count() == 0 and months.exceptAll(table).count() == 0


def test_report_matches_parts(spark, sf001):
    report = purchases.customer_purchase_report(spark, sf001)
    stats = purchases.customer_order_stats(spark, sf001)
    assert report.count() == stats.count()
    led = purchases.top_customer_frequency(spark, sf001)
    assert report.groupBy().sum("months_led").first()[0] == led.groupBy().sum("months_led").first()[0]


def test_text_ingest_flags(spark):
    # made-up text lines for the test
    rows = [("f", 1, "10000000610  20210210   3\t68.64"), ("f", 2, "  "), ("f", 3, "id date qty amt"),
            ("f", 4, "1 20210230 1 2.0"), ("f", 5, "007 20210101 -2 NA"), ("f", 6, "1 20210101 2.0 3"),
            ("f", 7, "1 20210101 2 3 4"), ("f", 8, "1\t20211231\t2\t1.2345")]
    from quarry.sources.text import parse_purchase_lines
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in parse_purchase_lines(df).collect()}
    assert 2 not in got
    assert not got[1].bad and got[1].cust_id == 10000000610 and got[1].amt == 68.64
    assert got[3].bad and got[4].bad and got[6].bad and got[7].bad
    assert not got[5].bad and got[5].cust_id == 7 and got[5].qty == -2 and got[5].amt is None
    assert not got[8].bad and got[8].amt == 1.2345


def test_slices_open_only_their_folders(spark, sf001, tmp_path):
    log = purchases.read_log(spark, sf001).limit(950)
    order = ["loaded_at", "cust_id", "order_date", "qty", "amt"]
    path = ordered.write_in_order(log, order, str(tmp_path / "log"), 100)
    rows = lambda *where: [r.position for r in ordered.read_slice(spark, path, 100, *where).orderBy("position").collect()]
    assert rows(0, 430) + rows(430) == list(range(950))
    assert rows(95, 310, 50) == [95, 145, 195, 245, 295] and rows(-3) == [947, 948, 949] and rows(-5000, -948) == [0, 1]
    assert rows(2000, 3000) == rows(5, 5) == rows(0, 0) == []
    files = ordered.read_slice(spark, path, 100, 95, 310).inputFiles()
    plan = ordered.read_slice(spark, path, 100, 95, 310)._jdf.queryExecution().executedPlan().toString()
    assert files and "PartitionFilters: [isnotnull(folder" in plan


def test_a_long_log_is_dealt_into_more_parts(spark, monkeypatch):
    log = spark.range(3000).selectExpr("id % 40 cust_id", "int(20210101 + id % 7) order_date", "id % 3 qty", "double(id % 2) amt")
    whole = sorted(purchases.customer_days(log).collect())
    monkeypatch.setattr(purchases, "RECORDS_PER_TASK", 100)
    assert purchases.valid_records(log).rdd.getNumPartitions() == 31
    assert sorted(purchases.customer_days(log).collect()) == whole


def test_a_task_sums_no_more_records_however_many_parts_the_session_has(spark, monkeypatch):
    log = spark.range(3000).selectExpr("id % 40 cust_id", "int(20210101 + id % 7) order_date", "id % 3 qty", "double(id % 2) amt")
    monkeypatch.setattr(purchases, "RECORDS_PER_TASK", 100)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert purchases.valid_records(log).rdd.getNumPartitions() == 31
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)


def test_wide_rows_of_a_long_log_are_dealt_into_more_parts(spark, monkeypatch, tmp_path):
    log = spark.range(3000).selectExpr("id % 40 cust_id", "int(20210101 + id % 7) order_date", "id % 3 qty", "double(id % 2) amt",
                                       "timestamp_ntz'2021-02-01' loaded_at")
    log.write.parquet(str(tmp_path / "purchase_log.parquet"))
    whole = sorted(purchases.customer_month_pivot(spark, str(tmp_path)).collect())
    monkeypatch.setattr(purchases, "RECORDS_PER_TASK", 100)
    wide = purchases.customer_month_pivot(spark, str(tmp_path))
    assert wide.rdd.getNumPartitions() == 31
    assert sorted(wide.collect()) == whole and len(whole) == 40
