"""Reference SQL for the trade jobs, over views named after the tables."""

ORDERS_PIVOT_MARGINS_SQL = """
SELECT coalesce(o_orderpriority, 'All') AS priority, coalesce(o_orderstatus, 'All') AS status, count(*) AS n, avg(o_totalprice) AS mean_price
FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderstatus IS NOT NULL GROUP BY CUBE (o_orderpriority, o_orderstatus)
"""

CUSTOMER_BALANCE_RANKS_SQL = """
WITH c AS (SELECT c_custkey, c_acctbal, rank() OVER (ORDER BY c_acctbal) AS low, count(*) OVER (PARTITION BY c_acctbal) AS ties,
    row_number() OVER (ORDER BY c_acctbal, c_custkey) AS place, count(*) OVER () AS total FROM customer WHERE c_acctbal IS NOT NULL)
SELECT c_custkey, c_acctbal, low + (ties - 1) / 2 AS rank_average, place AS rank_first, total - low + 1 AS rank_top_max FROM c
UNION ALL SELECT c_custkey, c_acctbal, NULL, NULL, NULL FROM customer WHERE c_acctbal IS NULL
"""

CUSTOMER_NATION_JOIN_SQL = """
SELECT c_nationkey AS nationkey, c_custkey AS custkey, c_name AS name_left, c_acctbal AS acctbal_left, c_mktsegment AS mktsegment,
    s_suppkey AS suppkey, s_name AS name_right, s_acctbal AS acctbal_right
FROM customer JOIN supplier ON c_nationkey = s_nationkey
"""

NATION_TRADE_REPORT_SQL = """
WITH places AS (SELECT n_nationkey AS nationkey, n_name AS nation, r_name AS region FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
    UNION ALL SELECT NULL, NULL, NULL),
cust AS (SELECT c_custkey, n_nationkey AS k FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey),
supp AS (SELECT s_suppkey, n_nationkey AS k FROM supplier LEFT JOIN nation ON s_nationkey = n_nationkey),
lines AS (SELECT coalesce(l_extendedprice * (1 - l_discount), 0) AS r, cust.k AS buyer, supp.k AS seller FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN cust ON o_custkey = c_custkey LEFT JOIN supp ON l_suppkey = s_suppkey)
SELECT nationkey, nation, region,
    (SELECT count(*) FROM cust WHERE k IS NOT DISTINCT FROM nationkey) AS customers,
    (SELECT count(*) FROM supp WHERE k IS NOT DISTINCT FROM nationkey) AS suppliers,
    (SELECT count(*) FROM orders LEFT JOIN cust ON o_custkey = c_custkey WHERE k IS NOT DISTINCT FROM nationkey) AS orders,
    (SELECT coalesce(sum(r), 0) FROM lines WHERE buyer IS NOT DISTINCT FROM nationkey) AS bought,
    (SELECT coalesce(sum(r), 0) FROM lines WHERE seller IS NOT DISTINCT FROM nationkey) AS sold
FROM places
"""

EVENTS_RESAMPLE_GROUPED_SQL = """
WITH e AS (SELECT event_type, time_bucket(INTERVAL 5 MINUTES, ts::TIMESTAMP) AS b, value FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL),
spine AS (SELECT event_type, unnest(generate_series(min(b), max(b), INTERVAL 5 MINUTES)) AS b FROM e GROUP BY event_type)
SELECT spine.event_type, spine.b AS bin_start, count(e.b) AS n, coalesce(sum(value), 0) AS total
FROM spine LEFT JOIN e ON spine.event_type = e.event_type AND spine.b = e.b GROUP BY ALL
"""

QUOTE_GAP_REPORT_SQL = """
WITH q AS (SELECT DISTINCT ticker, trade_date::DATE AS d FROM quotes), i AS (SELECT DISTINCT trade_date::DATE AS d FROM index_levels),
s AS (SELECT ticker, min(d) AS first_day, max(d) AS last_day FROM q GROUP BY ticker)
SELECT s.ticker, first_day, last_day, count(i.d) AS expected, count(i.d) - count(q.d) AS missing,
    coalesce(list(i.d ORDER BY i.d) FILTER (i.d IS NOT NULL AND q.d IS NULL), []) AS missing_days
FROM s LEFT JOIN i ON i.d BETWEEN first_day AND last_day LEFT JOIN q ON q.ticker = s.ticker AND q.d = i.d GROUP BY ALL
"""

APPLICANT_EDUCATION_LEVELS_SQL = """
WITH levels AS (SELECT unnest(['primary', 'secondary', 'bachelor', 'master', 'doctorate']) AS level, unnest([1, 2, 3, 4, 5]) AS place),
a AS (SELECT custid, lower(trim(education)) AS e FROM applicants),
present AS (SELECT level, row_number() OVER (ORDER BY place) - 1 AS code FROM levels WHERE level IN (SELECT e FROM a))
SELECT custid, level, coalesce(code, -1) AS code FROM a LEFT JOIN present ON e = level
"""

ORDER_RECONCILIATION_SQL = """
WITH l AS (SELECT l_orderkey AS k, count(*) AS n, sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS price FROM lineitem GROUP BY ALL)
SELECT coalesce(o_orderkey, k) AS orderkey, o_totalprice AS total_price, coalesce(n, 0) AS n_lines, price AS lines_price,
    CASE WHEN k IS NULL THEN 'no lines' WHEN o_orderkey IS NULL THEN 'no order' WHEN o_totalprice IS NULL OR price IS NULL THEN 'unknown'
    WHEN abs(o_totalprice - price) < 0.01 THEN 'equal' ELSE 'different' END AS result
FROM orders FULL JOIN l ON o_orderkey = k
"""

SEGMENT_PRIORITY_SHARES_SQL = """
SELECT c_mktsegment AS segment, avg((o_orderpriority = '1-URGENT')::INT) AS share_urgent, avg((o_orderpriority = '2-HIGH')::INT) AS share_high,
    avg((o_orderpriority = '3-MEDIUM')::INT) AS share_medium, avg((o_orderpriority = '4-NOT SPECIFIED')::INT) AS share_not_specified,
    avg((o_orderpriority = '5-LOW')::INT) AS share_low, avg((o_orderpriority IN ('1-URGENT', '2-HIGH'))::INT) AS pressing
FROM orders JOIN customer ON o_custkey = c_custkey WHERE o_orderpriority IS NOT NULL GROUP BY ALL
"""

NATION_TRADE_MATRIX_SQL = """
WITH t AS (SELECT s_nationkey AS i, c_nationkey AS j, l_extendedprice * (1 - l_discount) AS v FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
    JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey WHERE s_nationkey IS NOT NULL AND c_nationkey IS NOT NULL)
SELECT i AS nation_a, j AS nation_b, sum(v) AS revenue FROM (SELECT i, j, v FROM t UNION ALL SELECT j, i, v FROM t WHERE i <> j) GROUP BY ALL
"""

LAPSED_CUSTOMERS_SQL = """
SELECT c_custkey AS custkey, c_mktsegment AS segment FROM customer
WHERE c_custkey IN (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997)
    AND c_custkey NOT IN (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1998 AND o_custkey IS NOT NULL)
"""

EVENT_LOAD_WINDOWS_SQL = """
WITH e AS (SELECT event_type, date_trunc('hour', ts) AS h FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL),
spine AS (SELECT event_type, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM e GROUP BY event_type),
n AS (SELECT event_type, h, count(e.h) AS n FROM spine LEFT JOIN e USING (event_type, h) GROUP BY ALL),
w AS (SELECT event_type, h AS hour, n, list(n) OVER (PARTITION BY event_type ORDER BY h ROWS 5 PRECEDING) AS last_hours FROM n)
SELECT * FROM w WHERE len(last_hours) = 6
"""
