"""Reference SQL (DuckDB dialect) for the simpler applicant jobs, over a view named ``applicants``."""

# Stand-in rule metrics: prediction is score_ext < 600 (missing scores predict 0).
CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE status = 1 AND coalesce(score_ext < 600, false)) AS tp,
         COUNT(*) FILTER (WHERE status <> 1 AND coalesce(score_ext < 600, false)) AS fp,
         COUNT(*) FILTER (WHERE status <> 1 AND NOT coalesce(score_ext < 600, false)) AS tn,
         COUNT(*) FILTER (WHERE status = 1 AND NOT coalesce(score_ext < 600, false)) AS fn
  FROM applicants
), r AS (
  SELECT n, tp, fp, tn, fn,
         CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
         CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall,
         CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0) AS tnr
  FROM c
)
SELECT n, CAST(tp + tn AS DOUBLE) / NULLIF(n, 0) AS accuracy, precision, recall,
       2 * precision * recall / NULLIF(precision + recall, 0) AS f1, (recall + tnr) / 2 AS auc
FROM r"""

ENSEMBLE_COMBINE_SQL = """
WITH p AS (
  SELECT custid,
         CAST(coalesce(n_queries_6m >= 6, false) AS INTEGER) AS p1,
         CAST(coalesce(util_rate > 0.7, false) AS INTEGER) AS p2,
         CAST(coalesce(max_overdue_days > 30, false) AS INTEGER) AS p3
  FROM applicants
)
SELECT custid, (p1 + p2 + p3) / 3.0 AS mean_vote, CAST(p1 + p2 + p3 >= 2 AS INTEGER) AS majority FROM p"""

FEATURE_OUTLIER_CAP_SQL = """
SELECT custid,
       CASE WHEN abs(rate_jump) > 3 THEN sign(rate_jump) * 3.0 ELSE rate_jump END AS rate_jump_capped,
       coalesce(abs(rate_jump) > 3, false) AS capped
FROM applicants"""

APPLICANT_ONE_HOT_SQL = """
SELECT custid,
       CAST(coalesce(reg_channel = 'app', false) AS INTEGER) AS reg_channel_app,
       CAST(coalesce(reg_channel = 'web', false) AS INTEGER) AS reg_channel_web,
       CAST(coalesce(reg_channel = 'branch', false) AS INTEGER) AS reg_channel_branch,
       CAST(coalesce(reg_channel = 'agent', false) AS INTEGER) AS reg_channel_agent,
       CAST(reg_channel IS NOT NULL AND reg_channel NOT IN ('app', 'web', 'branch', 'agent') AS INTEGER) AS reg_channel_other,
       CAST(reg_channel IS NULL AS INTEGER) AS reg_channel_null
FROM applicants"""

CITY_VALUE_COUNTS_SQL = """
WITH c AS (SELECT lower(trim(city, ' \t\n\r')) AS city FROM applicants WHERE city IS NOT NULL)
SELECT city, COUNT(*) AS applicants, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM c GROUP BY city"""

APPLICANT_COUNT_TABLE_SQL = """
WITH c AS (UNPIVOT applicants ON n_cards, n_loans, n_loans_closed, n_queries_1m, n_queries_6m, n_dependents, n_addr_changes INTO NAME f VALUE value)
SELECT value, count_if(f = 'n_cards') AS n_cards, count_if(f = 'n_loans') AS n_loans, count_if(f = 'n_loans_closed') AS n_loans_closed,
    count_if(f = 'n_queries_1m') AS n_queries_1m, count_if(f = 'n_queries_6m') AS n_queries_6m,
    count_if(f = 'n_dependents') AS n_dependents, count_if(f = 'n_addr_changes') AS n_addr_changes
FROM c GROUP BY value
"""
