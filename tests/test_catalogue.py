"""Film catalogue, macro series and embedding jobs."""

from __future__ import annotations

import numpy as np
import pytest
from quarry.operators.timeseries import period_from_text
from quarry.plans import catalogue
from quarry.plans import catalogue_sql as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (catalogue.movie_genre_pairs, S.MOVIE_GENRE_PAIRS_SQL),
    (catalogue.genre_counts, S.GENRE_COUNTS_SQL),
    (catalogue.genre_cooccurrence, S.GENRE_COOCCURRENCE_SQL),
    (catalogue.macro_long_form, S.MACRO_LONG_FORM_SQL),
    (catalogue.movies_by_decade, S.MOVIES_BY_DECADE_SQL),
    (catalogue.macro_period_table, S.MACRO_PERIOD_TABLE_SQL),
    (catalogue.macro_seasonal_residuals, S.MACRO_SEASONAL_RESIDUALS_SQL),
    (catalogue.movie_title_search, S.MOVIE_TITLE_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, ["movies", "macro_quarterly"]), sql)


def test_title_year(spark):
    # made-up titles for the test
    rows = [(1, "Toy Story (1995)", "a"), (2, "Shining, The (1980) ", "a"), (3, "Amélie", None),
            (4, "Heat(1995)", "a")]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    import quarry.plans.catalogue as c
    orig = c.read_table
    c.read_table = lambda spark, d, n: df
    try:
        got = {r.movie_id: (r.name, r.year) for r in c.movie_title_year(spark, "unused").collect()}
        decades = {r.bin: r.movies for r in c.movies_by_decade(spark, "unused").collect()}
    finally:
        c.read_table = orig
    assert got == {1: ("Toy Story", 1995), 2: ("The Shining", 1980), 3: ("Amélie", None), 4: ("Heat(1995)", None)}
    assert decades == {0: 0, 1: 0, 2: 1, 3: 2, 4: 0}


def test_macro_corr_and_periods(spark, sf001):
    m = catalogue.macro_corr_matrix(spark, sf001).toPandas()
    assert len(m) == 36
    diag = m[m.a == m.b]
    assert (diag["corr"] == 1.0).all()
    raw = catalogue.read_table(spark, sf001, "macro_quarterly").toPandas()
    r = raw[["realgdp", "cpi"]].corr().loc["realgdp", "cpi"]
    got = m[(m.a == "realgdp") & (m.b == "cpi")]["corr"].iloc[0]
    assert abs(got - r) < 1e-9
    p = catalogue.macro_period_table(spark, sf001).toPandas()
    assert p["period"].str.match(r"^\d{4}Q[1-4]$").all()


def test_embeddings_against_numpy(spark, sf001):
    emb = catalogue.read_table(spark, sf001, "embeddings").toPandas()
    x = np.stack(emb["embedding"].to_numpy()).astype(float)
    sv = catalogue.embedding_singular_values(spark, sf001).orderBy("i").toPandas()
    assert np.allclose(sv["value"], np.linalg.svd(x, compute_uv=False), rtol=1e-9)
    assert sv["rank"].iloc[0] == np.linalg.matrix_rank(x)
    d = catalogue.embedding_pairwise_distance(spark, sf001)
    n = len(x)
    assert d.count() == n * (n - 1) // 2
    r = d.orderBy("vec_id_a", "vec_id_b").first()
    ids = emb["vec_id"].tolist()
    want = np.linalg.norm(x[ids.index(r.vec_id_a)] - x[ids.index(r.vec_id_b)])
    assert abs(r.distance - want) < 1e-6


def test_text_without_a_quarter_has_no_period(spark):
    df = spark.createDataFrame([("2011Q3",), ("2011Q7",), ("soon",), (None,)], "t string")
    assert [r[0] for r in df.select(period_from_text("t")).collect()] == [2011 * 4 + 2, None, None, None]


def test_embedding_overviews_match_numpy(spark, odd):
    rows = [r for r in catalogue.read_table(spark, odd, "embeddings").orderBy("vec_id").collect() if r.embedding is not None]
    m = np.array([[np.nan if v is None else v for v in r.embedding] for r in rows], float)
    padded = np.pad(np.nan_to_num(m), ((0, -len(m) % 8), (0, -m.shape[1] % 8)))
    tiles = padded.reshape(len(padded) // 8, 8, -1, 8).sum(axis=(1, 3))
    found = {(r.tile_row, r.tile_column): r.total for r in catalogue.embedding_heat_map(spark, odd).collect()}
    assert found.keys() == set(np.ndindex(tiles.shape)) and all(abs(found[at] - tiles[at]) < 1e-6 for at in found)
    shapes = {r.vec_id: r for r in catalogue.embedding_shape(spark, odd).collect()}
    assert len(shapes) == sum(not np.isnan(v).any() and len(set(v)) > 1 for v in m)
    for r, v in zip(rows, m):
        if s := shapes.get(r.vec_id):
            want = [np.linalg.norm(v), v.std(), np.hypot(v[0], v[1]), np.arctan2(v[1], v[0]), v @ v[::-1], v @ np.roll(v, 1), abs(v[0] - v[1]) / 2 ** 0.5]
            assert np.allclose([s.length, s.spread, s.radius, s.angle, s.mirrored, s.shifted, s.off_diagonal], want, atol=1e-6)


def test_pair_grid_counts_every_complete_pair(spark, odd):
    series = catalogue.read_table(spark, odd, "macro_quarterly").toPandas()
    grid = catalogue.macro_pair_grid(spark, odd).toPandas()
    for (a, b), cells in grid.groupby(["x_col", "y_col"]):
        both = series[[a, b]].dropna()
        want, _, _ = np.histogram2d(both[a], both[b], bins=10, range=[(series[c].min(), series[c].max()) for c in (a, b)])
        assert cells["count"].sum() == len(both) and np.abs(np.bincount(cells["x_bin"], cells["count"], 10) - want.sum(axis=1)).sum() <= 2
