"""Reference SQL (DuckDB dialect) for the purchase jobs, used to test them.

Each constant states in plain SQL what the matching job returns, over a view
named ``purchase_log``.
"""

# The customer-day grain: valid dates, copies counted once, sums per customer-day.
CUSTOMER_DAYS_CTE = """
p AS (
  SELECT DISTINCT cust_id, order_date, qty, amt FROM purchase_log
  WHERE length(CAST(order_date AS VARCHAR)) = 8
    AND try_strptime(CAST(order_date AS VARCHAR), '%Y%m%d') IS NOT NULL
),
d AS (
  SELECT cust_id, order_date,
         CAST(strptime(CAST(order_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         substr(CAST(order_date AS VARCHAR), 1, 6) AS yearmonth,
         SUM(qty) AS qty, COALESCE(SUM(amt), 0.0) AS amt,
         CASE WHEN SUM(qty) = 0 THEN NULL ELSE COALESCE(SUM(amt), 0.0) / SUM(qty) END AS price
  FROM p GROUP BY cust_id, order_date
)
"""

CUSTOMER_DAY_ROLLUP_SQL = f"WITH {CUSTOMER_DAYS_CTE} SELECT cust_id, day, yearmonth, qty, amt, price FROM d"

DAILY_SALES_TREND_SQL = f"""WITH {CUSTOMER_DAYS_CTE}
SELECT day, SUM(qty) AS qty_sum, SUM(amt) AS amt_sum, AVG(price) AS mean_price FROM d GROUP BY day"""

CUSTOMER_ORDER_STATS_SQL = f"""WITH {CUSTOMER_DAYS_CTE}
SELECT cust_id, COUNT(*) AS order_count, SUM(qty) AS qty_sum, SUM(amt) AS amt_sum,
       SUM(qty) / NULLIF((SELECT SUM(qty) FROM d), 0) AS qty_share
FROM d GROUP BY cust_id"""

CUSTOMER_MONTHLY_SHARE_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
m AS (SELECT cust_id, yearmonth, COUNT(*) AS order_count, SUM(qty) AS qty_sum, SUM(amt) AS amt_sum
      FROM d GROUP BY cust_id, yearmonth)
SELECT cust_id, yearmonth, order_count, qty_sum, amt_sum,
       qty_sum / NULLIF(SUM(qty_sum) OVER (PARTITION BY yearmonth), 0) AS monthly_qty_share
FROM m"""

MONTHLY_TOP_CUSTOMER_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
m AS (SELECT cust_id, yearmonth, SUM(qty) AS qty_sum FROM d GROUP BY cust_id, yearmonth),
s AS (SELECT *, MAX(qty_sum) OVER (PARTITION BY yearmonth) AS mx,
             SUM(qty_sum) OVER (PARTITION BY yearmonth) AS tot FROM m)
SELECT yearmonth, cust_id, qty_sum, qty_sum / NULLIF(tot, 0) AS monthly_qty_share FROM s WHERE qty_sum = mx"""

TOP_CUSTOMER_FREQUENCY_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
m AS (SELECT cust_id, yearmonth, SUM(qty) AS qty_sum FROM d GROUP BY cust_id, yearmonth),
s AS (SELECT *, MAX(qty_sum) OVER (PARTITION BY yearmonth) AS mx FROM m)
SELECT cust_id, COUNT(*) AS months_led FROM s WHERE qty_sum = mx GROUP BY cust_id"""

REPEAT_CUSTOMER_SPAN_SQL = f"""WITH {CUSTOMER_DAYS_CTE}
SELECT cust_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS order_count
FROM d GROUP BY cust_id HAVING COUNT(*) >= 2"""

ACQUISITION_CHURN_CURVES_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
s AS (SELECT cust_id, MIN(day) AS f, MAX(day) AS l FROM d GROUP BY cust_id HAVING COUNT(*) >= 2)
SELECT day, kind, COUNT(*) AS custs FROM (
  SELECT f AS day, 'first' AS kind FROM s UNION ALL SELECT l AS day, 'last' AS kind FROM s
) GROUP BY day, kind"""

LIFETIME_DISTRIBUTION_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
s AS (SELECT cust_id, MIN(day) AS f, MAX(day) AS l FROM d GROUP BY cust_id HAVING COUNT(*) >= 2)
SELECT CAST(l - f AS INTEGER) AS life_days, COUNT(*) AS custs FROM s GROUP BY 1"""

CUSTOMER_RECENCY_SQL = f"""WITH {CUSTOMER_DAYS_CTE}
SELECT cust_id, MAX(day) AS last_day, CAST(DATE '2023-01-01' - MAX(day) AS INTEGER) AS days_since
FROM d GROUP BY cust_id"""

PURCHASE_GRAIN_CHECK_SQL = """
SELECT cust_id, order_date, COUNT(*) AS records FROM purchase_log GROUP BY cust_id, order_date"""

PURCHASE_DEDUP_SQL = """
SELECT cust_id, order_date, qty, amt, MIN(loaded_at) AS loaded_at, COUNT(*) AS copies
FROM purchase_log GROUP BY cust_id, order_date, qty, amt"""

PURCHASE_LATENESS_HISTOGRAM_SQL = """
WITH r AS (
  SELECT cust_id, order_date, qty, amt, MIN(loaded_at) AS first_load FROM purchase_log
  WHERE length(CAST(order_date AS VARCHAR)) = 8
    AND try_strptime(CAST(order_date AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY cust_id, order_date, qty, amt
)
SELECT CAST(CAST(first_load AS DATE) - CAST(strptime(CAST(order_date AS VARCHAR), '%Y%m%d') AS DATE) AS INTEGER)
       AS lag_days, COUNT(*) AS records
FROM r GROUP BY 1"""

MONTHLY_SALES_RESAMPLE_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
b AS (SELECT date_trunc('month', MIN(day)) AS lo, date_trunc('month', MAX(day)) AS hi FROM d),
spine AS (SELECT CAST(last_day(CAST(g AS DATE)) AS DATE) AS month_end
          FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS t(g)),
m AS (SELECT CAST(last_day(day) AS DATE) AS month_end, COUNT(*) AS orders, SUM(qty) AS qty_sum,
             SUM(amt) AS amt_sum FROM d GROUP BY 1)
SELECT s.month_end, COALESCE(orders, 0) AS orders, COALESCE(qty_sum, 0) AS qty_sum,
       COALESCE(amt_sum, 0.0) AS amt_sum
FROM spine s LEFT JOIN m USING (month_end)"""

DAILY_SALES_ROLLING_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
b AS (SELECT MIN(day) AS lo, MAX(day) AS hi FROM d),
spine AS (SELECT CAST(g AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g)),
daily AS (SELECT day, SUM(amt) AS amt_sum FROM d GROUP BY day),
f AS (SELECT s.day, COALESCE(amt_sum, 0.0) AS amt_sum FROM spine s LEFT JOIN daily USING (day))
SELECT day, amt_sum,
       CASE WHEN ROW_NUMBER() OVER (ORDER BY day) >= 7
            THEN AVG(amt_sum) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS amt_7d
FROM f"""

COHORT_RETENTION_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
a AS (SELECT DISTINCT cust_id, yearmonth FROM d),
c AS (SELECT cust_id, MIN(yearmonth) AS cohort FROM a GROUP BY cust_id),
z AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, a.yearmonth, COUNT(*) AS active, z.cohort_size, COUNT(*) / z.cohort_size AS retention
FROM a JOIN c USING (cust_id) JOIN z USING (cohort) GROUP BY c.cohort, a.yearmonth, z.cohort_size"""

CUSTOMER_VALUE_BINS_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
c AS (SELECT cust_id, SUM(amt) AS amt_sum FROM d GROUP BY cust_id),
e AS (SELECT list_sort(list_distinct([quantile_cont(amt_sum, 0.0), quantile_cont(amt_sum, 0.25),
             quantile_cont(amt_sum, 0.5), quantile_cont(amt_sum, 0.75), quantile_cont(amt_sum, 1.0)])) AS edges FROM c),
b AS (SELECT cust_id, amt_sum, edges,
             CASE WHEN amt_sum = edges[1] THEN 0
                  ELSE len(list_filter(edges, lambda x: x < amt_sum)) - 1 END AS bin FROM c, e)
SELECT cust_id, amt_sum, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lo, edges[bin + 2] AS hi FROM b"""

PURCHASE_OUTLIER_DAYS_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
s AS (SELECT AVG(qty) AS m, STDDEV_SAMP(qty) AS sd FROM d)
SELECT cust_id, day, qty, (qty - m) / sd AS z FROM d, s WHERE abs(qty - m) > 3 * sd"""

PURCHASE_LOAD_HOURS_LOCAL_SQL = """
WITH l AS (SELECT timezone('America/New_York', timezone('UTC', loaded_at)) AS t FROM purchase_log)
SELECT CAST(t AS DATE) AS local_day, CAST(hour(t) AS INTEGER) AS local_hour, COUNT(*) AS rows FROM l GROUP BY 1, 2"""

TEXT_RECORDS_CTE = """
f AS (SELECT string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '[ \\t]+') AS f FROM purchase_text),
t AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS cust_id, CAST(f[2] AS INTEGER) AS order_date, CAST(f[3] AS BIGINT) AS qty,
    CASE WHEN f[4] NOT IN ('NA', '-', 'n/a', 'NULL') THEN CAST(f[4] AS DOUBLE) END AS amt
  FROM f WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]{8}')
    AND try_strptime(f[2], '%Y%m%d') IS NOT NULL AND regexp_full_match(f[3], '-?[0-9]+')
    AND (f[4] IN ('NA', '-', 'n/a', 'NULL') OR regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
)
"""

PURCHASE_SOURCE_PATCH_SQL = f"""WITH {CUSTOMER_DAYS_CTE}, {TEXT_RECORDS_CTE},
a AS (SELECT cust_id, order_date, SUM(qty) AS qty, SUM(amt) AS amt, true AS here FROM p GROUP BY ALL),
b AS (SELECT cust_id, order_date, SUM(qty) AS qty, SUM(amt) AS amt, true AS here FROM t GROUP BY ALL)
SELECT cust_id, CAST(strptime(CAST(order_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
  CASE WHEN a.here THEN a.qty ELSE b.qty END AS qty, COALESCE(a.amt, b.amt) AS amt,
  CASE WHEN b.here IS NULL THEN 'log' WHEN a.here IS NULL THEN 'text' ELSE 'both' END AS source,
  COALESCE(a.here AND a.amt IS NULL AND b.amt IS NOT NULL, false) AS patched
FROM a FULL JOIN b USING (cust_id, order_date)"""

PURCHASE_SLICE_READ_SQL = """
WITH placed AS (
  SELECT row_number() OVER (ORDER BY loaded_at, cust_id, order_date, qty, amt NULLS LAST) - 1 AS position, * FROM purchase_log)
SELECT * FROM placed WHERE position >= 1000 AND position < 2000"""

PURCHASE_NEAREST_INDEX_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
i AS (SELECT CAST(trade_date AS DATE) AS index_date, arg_max(level, trade_date) AS level FROM index_levels GROUP BY ALL),
near AS (
  SELECT day, arg_min(i, 2 * abs(index_date - day) + CAST(index_date > day AS INTEGER)) AS i
  FROM (SELECT DISTINCT day FROM d), i GROUP BY day)
SELECT cust_id, day, amt, i.index_date AS index_date, i.level AS level, i.index_date - day AS gap_days FROM d LEFT JOIN near USING (day)"""

MONTH_PAIR_RETENTION_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
m AS (SELECT DISTINCT cust_id, yearmonth FROM d),
sizes AS (SELECT yearmonth, count(*) AS n FROM m GROUP BY ALL),
pairs AS (SELECT a.yearmonth AS a, b.yearmonth AS b, count(*) AS n FROM m a JOIN m b USING (cust_id) GROUP BY ALL)
SELECT x.yearmonth AS month_a, y.yearmonth AS month_b, COALESCE(pairs.n, 0) AS customers, COALESCE(pairs.n, 0) / x.n AS share
FROM sizes x JOIN sizes y ON x.yearmonth <= y.yearmonth LEFT JOIN pairs ON a = x.yearmonth AND b = y.yearmonth"""

SALES_MARKET_PANEL_SQL = f"""WITH {CUSTOMER_DAYS_CTE},
s AS (SELECT day, count(DISTINCT cust_id) AS customers, sum(amt) AS sales FROM d GROUP BY day),
i AS (SELECT CAST(trade_date AS DATE) AS day, arg_max(level, trade_date) AS level FROM index_levels GROUP BY ALL),
q AS (SELECT ticker, CAST(trade_date AS DATE) AS day, max(volume) AS volume FROM quotes GROUP BY ALL),
m AS (SELECT day, count(*) AS tickers, sum(volume) AS volume FROM q GROUP BY day)
SELECT day, customers, sales, level, tickers, volume FROM s FULL JOIN i USING (day) FULL JOIN m USING (day)"""

SALES_YEAR_ON_YEAR_SQL = f"""WITH {CUSTOMER_DAYS_CTE}
SELECT strftime(day, '%m-%d') AS calendar_day, sum(CASE WHEN year(day) = 2022 THEN amt ELSE -amt END) AS change
FROM d WHERE year(day) IN (2021, 2022) GROUP BY ALL"""
