"""Bills jobs against reference SQL, plus checks of the chart statistics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.plans import tips
from quarry.plans import tips_sql as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (tips.tips_pivot_margins, S.TIPS_PIVOT_MARGINS_SQL),
    (tips.tips_crosstab, S.TIPS_CROSSTAB_SQL),
    (tips.tips_group_multi_agg, S.TIPS_GROUP_MULTI_AGG_SQL),
    (tips.tips_top_by_group, S.TIPS_TOP_BY_GROUP_SQL),
    (tips.tips_group_zscore, S.TIPS_GROUP_ZSCORE_SQL),
    (tips.tips_fillna_group_mean, S.TIPS_FILLNA_GROUP_MEAN_SQL),
    (tips.tips_regression_line, S.TIPS_REGRESSION_LINE_SQL),
    (tips.tips_box_stats, S.TIPS_BOX_STATS_SQL),
    (tips.bill_recode, S.BILL_RECODE_SQL),
    (tips.guests_per_weekday, S.GUESTS_PER_WEEKDAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, ["tips"]), sql)


def test_histogram_matches_numpy(spark, sf001):
    got = tips.tips_histogram(spark, sf001).orderBy("bin").toPandas()
    x = tips.bills(spark, sf001).where("tip_pct is not null").toPandas()["tip_pct"].to_numpy()
    counts, edges = np.histogram(x, bins=50)
    assert got["count"].tolist() == counts.tolist()
    assert np.allclose(got["lo"], edges[:-1]) and np.allclose(got["hi"], edges[1:])


def test_kernel_density_brute_force(spark, sf001):
    got = tips.tips_kernel_density(spark, sf001).orderBy("i").toPandas()
    x = tips.bills(spark, sf001).where("tip_pct is not null").toPandas()["tip_pct"].to_numpy()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["density"], want, rtol=1e-9)


def test_bucket_and_decile_stats(spark, sf001):
    buckets = tips.tips_bucket_stats(spark, sf001).orderBy("bin").toPandas()
    assert buckets["bin"].tolist() == [0, 1, 2, 3]
    t = tips.read_table(spark, sf001, "tips").where("total_bill is not null")
    assert buckets["n"].sum() == t.where("tip is not null").count()
    deciles = tips.tips_decile_stats(spark, sf001).toPandas()
    assert deciles["n"].sum() == t.where("tip is not null").count()


def test_bar_estimates_near_normal_bounds(spark, sf001):
    got = tips.tips_bar_estimates(spark, sf001).toPandas()
    b = tips.bills(spark, sf001).where("tip_pct is not null").toPandas()
    for _, r in got.iterrows():
        g = b[(b.day == r.day) & (b.time == r.time)]["tip_pct"]
        # For a handful of bills even exact resampling sits about one standard error
        # from the normal-theory bounds, so they are no reference there.
        if len(g) < 10:
            continue
        se = g.std(ddof=1) / math.sqrt(len(g))
        assert r.lo <= r.hi
        assert abs(r.lo - (g.mean() - 1.96 * se)) <= 0.5 * se + 0.2 * 1.96 * se
        assert abs(r.hi - (g.mean() + 1.96 * se)) <= 0.5 * se + 0.2 * 1.96 * se


def test_describe_and_regressor(spark, sf001):
    d = {r.column_name: r for r in tips.tips_describe(spark, sf001).collect()}
    assert set(d) == {"total_bill", "tip", "size", "smoker", "day", "time"}
    assert d["smoker"].unique is not None and d["tip"].mean is not None
    pred = tips.boosted_regressor(spark, sf001).toPandas()
    assert np.isfinite(pred["pred"]).all()
