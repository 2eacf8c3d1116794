"""Reference SQL (DuckDB dialect) for the bills jobs, over a view named ``tips``."""

# Bills with the normalised day and tip percentage.
BILLS_CTE = """
b AS (
  SELECT bill_id, total_bill, tip, smoker, time, size,
         CASE lower(trim(day, ' \t\n\r'))
              WHEN 'thur' THEN 'Thur' WHEN 'fri' THEN 'Fri' WHEN 'sat' THEN 'Sat' WHEN 'sun' THEN 'Sun'
              ELSE trim(day, ' \t\n\r') END AS day,
         CASE WHEN tip IS NOT NULL AND total_bill > 0 THEN tip / total_bill END AS tip_pct
  FROM tips
)
"""

TIPS_PIVOT_MARGINS_SQL = f"""WITH {BILLS_CTE}
SELECT CASE WHEN grouping(day) = 1 THEN 'All' ELSE day END AS day,
       CASE WHEN grouping(time) = 1 THEN 'All' ELSE time END AS time,
       AVG(tip_pct) AS mean_tip_pct, COUNT(*) AS n
FROM b WHERE tip_pct IS NOT NULL GROUP BY CUBE (day, time)"""

TIPS_CROSSTAB_SQL = f"""WITH {BILLS_CTE}
SELECT CASE WHEN grouping(time) = 1 THEN 'All' ELSE time END AS time,
       CASE WHEN grouping(day) = 1 THEN 'All' ELSE day END AS day,
       COUNT(*) FILTER (WHERE smoker = 'Yes') AS yes, COUNT(*) FILTER (WHERE smoker = 'No') AS no,
       COUNT(*) AS total
FROM b WHERE smoker IS NOT NULL GROUP BY GROUPING SETS ((time, day), ())"""

TIPS_GROUP_MULTI_AGG_SQL = f"""WITH {BILLS_CTE}
SELECT day, smoker, COUNT(*) AS n, AVG(tip_pct) AS tip_pct_mean, STDDEV_SAMP(tip_pct) AS tip_pct_std,
       MIN(tip_pct) AS tip_pct_min, MAX(tip_pct) AS tip_pct_max, SUM(total_bill) AS bill_sum
FROM b WHERE smoker IS NOT NULL GROUP BY day, smoker"""

TIPS_TOP_BY_GROUP_SQL = f"""WITH {BILLS_CTE},
r AS (SELECT smoker, CAST(ROW_NUMBER() OVER (PARTITION BY smoker ORDER BY tip_pct DESC, bill_id) AS INTEGER) AS pos,
             bill_id, tip_pct, total_bill FROM b WHERE tip_pct IS NOT NULL AND smoker IS NOT NULL)
SELECT * FROM r WHERE pos <= 5"""

TIPS_GROUP_ZSCORE_SQL = f"""WITH {BILLS_CTE},
s AS (SELECT day, AVG(tip_pct) AS m, STDDEV_SAMP(tip_pct) AS sd, AVG(total_bill) AS mb FROM b GROUP BY day)
SELECT bill_id, day, CASE WHEN sd <> 0 THEN (tip_pct - m) / sd END AS z, total_bill - mb AS bill_demeaned
FROM b JOIN s USING (day)"""

TIPS_FILLNA_GROUP_MEAN_SQL = f"""WITH {BILLS_CTE},
s AS (SELECT day, AVG(tip) AS dm FROM b GROUP BY day)
SELECT bill_id, day, COALESCE(tip, dm) AS tip_filled, tip IS NULL AS filled FROM b JOIN s USING (day)"""

TIPS_REGRESSION_LINE_SQL = """
WITH p AS (SELECT total_bill AS x, tip AS y FROM tips WHERE total_bill IS NOT NULL AND tip IS NOT NULL)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND regr_sxx(y, x) > 0 THEN COALESCE(regr_r2(y, x), 0.0) END AS r2
FROM p"""

TIPS_BOX_STATS_SQL = f"""WITH {BILLS_CTE},
q AS (SELECT day, quantile_cont(tip_pct, 0.25) AS q1, quantile_cont(tip_pct, 0.5) AS median,
             quantile_cont(tip_pct, 0.75) AS q3 FROM b WHERE tip_pct IS NOT NULL GROUP BY day)
SELECT day, q1, median, q3,
       MIN(tip_pct) FILTER (WHERE tip_pct >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       MAX(tip_pct) FILTER (WHERE tip_pct <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       COUNT(*) FILTER (WHERE tip_pct < q1 - 1.5 * (q3 - q1) OR tip_pct > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM b JOIN q USING (day) WHERE tip_pct IS NOT NULL GROUP BY day, q1, median, q3"""

BILL_RECODE_SQL = f"""WITH {BILLS_CTE},
k AS (SELECT bill_id, total_bill, CASE WHEN tip <> 0 THEN tip END AS tip, smoker, day, time, size FROM b WHERE total_bill >= 1),
f AS (SELECT * REPLACE (coalesce(smoker, CASE time WHEN 'Lunch' THEN 'No' WHEN 'Dinner' THEN 'Yes' END) AS smoker), smoker IS NULL AS gap FROM k
  WHERE 1 + (tip IS NOT NULL)::INT + (smoker IS NOT NULL)::INT + (day IS NOT NULL)::INT >= 3)
SELECT bill_id, total_bill, tip, smoker,
  CASE WHEN day IN ('Thur', 'Fri') THEN 'weekday' WHEN day IN ('Sat', 'Sun') THEN 'weekend' END AS day_kind,
  tip IS NULL AS tip_isnull, gap AS smoker_isnull,
  row_number() OVER (PARTITION BY total_bill, tip, smoker, day, time, size ORDER BY bill_id) > 1 AS repeated
FROM f"""

GUESTS_PER_WEEKDAY_SQL = f"""WITH {BILLS_CTE},
w AS (SELECT unnest(['Mon', 'Tue', 'Wed', 'Thur', 'Fri', 'Sat', 'Sun']) AS day)
SELECT w.day, coalesce(sum(size) FILTER (size <> 1), 0) AS guests FROM w LEFT JOIN b ON w.day = b.day GROUP BY ALL"""
