"""Reference SQL (DuckDB dialect) for the catalogue jobs, over views ``movies`` and ``macro_quarterly``."""

# Distinct trimmed tags per movie, placeholders and empty tags removed.
MOVIE_TAGS_CTE = """
t AS (
  SELECT DISTINCT movie_id, trim(g, ' \t\n\r') AS genre
  FROM movies, unnest(string_split(genres, '|')) AS u(g)
  WHERE genres IS NOT NULL AND trim(g, ' \t\n\r') <> '' AND trim(g, ' \t\n\r') <> '(no genres listed)'
)
"""

MOVIE_GENRE_PAIRS_SQL = f"WITH {MOVIE_TAGS_CTE} SELECT movie_id, genre FROM t"

GENRE_COUNTS_SQL = f"""WITH {MOVIE_TAGS_CTE},
c AS (SELECT genre, COUNT(*) AS movies FROM t GROUP BY genre)
SELECT genre, movies, CAST(ROW_NUMBER() OVER (ORDER BY movies DESC, genre) AS INTEGER) AS rnk FROM c"""

GENRE_COOCCURRENCE_SQL = f"""WITH {MOVIE_TAGS_CTE}
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS movies
FROM t a JOIN t b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2"""

MACRO_LONG_FORM_SQL = """
SELECT year, quarter, 'realgdp' AS item, realgdp AS value FROM macro_quarterly
UNION ALL
SELECT year, quarter, 'infl' AS item, infl AS value FROM macro_quarterly
UNION ALL
SELECT year, quarter, 'unemp' AS item, unemp AS value FROM macro_quarterly
UNION ALL
SELECT year, quarter, 'cpi' AS item, cpi AS value FROM macro_quarterly
UNION ALL
SELECT year, quarter, 'm1' AS item, m1 AS value FROM macro_quarterly
UNION ALL
SELECT year, quarter, 'tbilrate' AS item, tbilrate AS value FROM macro_quarterly"""

# Release-year bins with fixed right-closed edges; empty bins kept.
MOVIES_BY_DECADE_SQL = """
WITH y AS (
  SELECT CAST(NULLIF(regexp_extract(trim(title, ' \t\n\r'), '\\(([0-9]{4})\\)$', 1), '') AS INTEGER) AS year FROM movies
), e AS (
  SELECT * FROM (VALUES (0, 1900, 1930), (1, 1930, 1960), (2, 1960, 1990), (3, 1990, 2010), (4, 2010, 2030))
  AS t(bin, lo, hi)
)
SELECT CAST(e.bin AS INTEGER) AS bin, CAST(e.lo AS INTEGER) AS lo, CAST(e.hi AS INTEGER) AS hi,
       COUNT(y.year) AS movies
FROM e LEFT JOIN y ON y.year > e.lo AND y.year <= e.hi
GROUP BY e.bin, e.lo, e.hi"""

MACRO_PERIOD_TABLE_SQL = """
WITH m AS (SELECT *, year * 4 + quarter - 1 AS o FROM macro_quarterly)
SELECT CAST(m.year AS VARCHAR) || 'Q' || CAST(m.quarter AS VARCHAR) AS period,
       make_date(m.year, m.quarter * 3 - 2, 1) AS start_day,
       CAST(last_day(make_date(m.year, m.quarter * 3, 1)) AS DATE) AS end_day,
       m.realgdp,
       m.realgdp / NULLIF(p.realgdp, 0) - 1 AS gdp_yoy,
       m.cpi / NULLIF(q.cpi, 0) - 1 AS cpi_qoq
FROM m LEFT JOIN m p ON p.o = m.o - 4 LEFT JOIN m q ON q.o = m.o - 1"""

MACRO_SEASONAL_RESIDUALS_SQL = """
WITH c AS (UNPIVOT (SELECT year, quarter, realgdp, infl, unemp, cpi, m1, tbilrate FROM macro_quarterly)
    ON realgdp, infl, unemp, cpi, m1, tbilrate INTO NAME item VALUE v)
SELECT year, quarter, item, v - avg(v) OVER (PARTITION BY item, year) - avg(v) OVER (PARTITION BY item, quarter)
    + avg(v) OVER (PARTITION BY item) AS residual
FROM c
"""

MOVIE_TITLE_SEARCH_SQL = """
WITH y AS (SELECT *, nullif(regexp_extract(title, '\\([0-9]{4}\\)'), '') AS year FROM movies)
SELECT movie_id, year, CASE WHEN year IS NULL THEN -1 ELSE instr(title, year) - 1 END AS year_start,
    CASE WHEN year IS NULL THEN -1 ELSE instr(title, year) + 5 END AS year_end, instr(title, ', The') - 1 AS article_at,
    len(string_split(lower(title), 'the')) - 1 AS n_the, movie_id || '. ' || replace(title, '&', 'and') AS line
FROM y
"""
