"""Reference SQL (DuckDB dialect) for the market jobs, over views ``quotes`` and ``index_levels``."""

# Clean quotes (one row per ticker-day, largest close) with simple and log returns.
RETURNS_CTE = """
q AS (SELECT ticker, trade_date, MAX(close) AS close FROM quotes WHERE close IS NOT NULL GROUP BY ticker, trade_date),
r AS (SELECT ticker, trade_date, close,
             close / LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS ret,
             CASE WHEN close / LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date) > 0
                  THEN ln(close / LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date)) END AS log_ret
      FROM q),
i AS (SELECT trade_date, level / LAG(level) OVER (ORDER BY trade_date) - 1 AS iret FROM index_levels)
"""

DAILY_RETURNS_SQL = f"WITH {RETURNS_CTE} SELECT ticker, trade_date, close, ret, log_ret FROM r"

YEARLY_STATS_SQL = f"""WITH {RETURNS_CTE},
p AS (SELECT r.ticker, CAST(year(r.trade_date) AS INTEGER) AS year, r.ret, i.iret FROM r JOIN i USING (trade_date)
      WHERE r.ret IS NOT NULL AND i.iret IS NOT NULL),
m AS (SELECT ticker, year, COUNT(*) AS n, regr_sxx(ret, iret) AS sxx, regr_syy(ret, iret) AS syy,
             regr_sxy(ret, iret) AS sxy, AVG(iret) AS mx, AVG(ret) AS my FROM p GROUP BY ticker, year)
SELECT ticker, year, n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS beta,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept
FROM m"""

MONTHLY_OHLC_SQL = f"""WITH {RETURNS_CTE}
SELECT ticker, CAST(last_day(trade_date) AS DATE) AS month_end, arg_min(close, trade_date) AS first_close,
       MAX(close) AS max_close, MIN(close) AS min_close, arg_max(close, trade_date) AS last_close
FROM q GROUP BY 1, 2"""

DAILY_RETURN_RANK_SQL = f"""WITH {RETURNS_CTE},
x AS (SELECT * FROM r WHERE ret IS NOT NULL)
SELECT ticker, trade_date, ret,
       CAST(RANK() OVER (PARTITION BY trade_date ORDER BY ret)
            + (COUNT(*) OVER (PARTITION BY trade_date, ret) - 1) / 2.0 AS DOUBLE) AS rnk,
       (RANK() OVER (PARTITION BY trade_date ORDER BY ret)
            + (COUNT(*) OVER (PARTITION BY trade_date, ret) - 1) / 2.0) / COUNT(*) OVER (PARTITION BY trade_date) AS pct
FROM x"""

TOP_MOVERS_PER_DAY_SQL = f"""WITH {RETURNS_CTE},
x AS (SELECT trade_date, CAST(ROW_NUMBER() OVER (PARTITION BY trade_date ORDER BY ret DESC, ticker) AS INTEGER) AS pos,
             ticker, ret FROM r WHERE ret IS NOT NULL)
SELECT * FROM x WHERE pos <= 3"""

THIRD_FRIDAY_CLOSES_SQL = f"""WITH {RETURNS_CTE}
SELECT ticker, trade_date, close FROM q WHERE dayofweek(trade_date) = 5 AND day(trade_date) BETWEEN 15 AND 21"""

INDEX_ASOF_JOIN_SQL = f"""WITH {RETURNS_CTE}
SELECT q.ticker, q.trade_date, q.close, x.trade_date AS index_date, x.level
FROM q ASOF LEFT JOIN index_levels x ON q.trade_date >= x.trade_date"""

ROLLING_MEAN_CLOSE_SQL = f"""WITH {RETURNS_CTE}
SELECT ticker, trade_date, close,
       CASE WHEN COUNT(close) OVER w >= 250 THEN AVG(close) OVER w END AS ma250
FROM q WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)"""

RETURN_OUTLIERS_SQL = f"""WITH {RETURNS_CTE},
s AS (SELECT ticker, AVG(ret) AS m, STDDEV_SAMP(ret) AS sd, COUNT(ret) AS n FROM r GROUP BY ticker)
SELECT r.ticker, r.trade_date, r.ret, (r.ret - m) / sd AS z FROM r JOIN s USING (ticker)
WHERE n >= 2 AND abs(r.ret - m) > 3 * sd"""

TICKER_RETURN_DESCRIBE_SQL = f"""WITH {RETURNS_CTE}
SELECT ticker, COUNT(ret) AS count, AVG(ret) AS mean, STDDEV_SAMP(ret) AS std, MIN(ret) AS min,
       quantile_cont(ret, 0.25) AS q25, quantile_cont(ret, 0.5) AS q50, quantile_cont(ret, 0.75) AS q75,
       MAX(ret) AS max
FROM r WHERE ret IS NOT NULL GROUP BY ticker"""

TICKER_PROFILE_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT ticker, (arg_min(trade_date, {'c': -close, 'd': trade_date}) FILTER (close IS NOT NULL))::DATE AS highest_on,
  (arg_min(trade_date, {'c': close, 'd': trade_date}) FILTER (close IS NOT NULL))::DATE AS lowest_on, max(close) - min(close) AS close_range,
  sum(close * volume) / sum(volume) FILTER (close IS NOT NULL) AS weighted_close,
  avg((open + high + low + coalesce(close, 0)) / (3 + (close IS NOT NULL)::INT)) AS typical
FROM q GROUP BY ticker"""
