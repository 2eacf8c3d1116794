"""Market jobs against reference SQL and, for the weighted mean, against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.plans import market
from quarry.plans import market_sql as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (market.daily_returns, S.DAILY_RETURNS_SQL),
    (market.market_returns_job, S.YEARLY_STATS_SQL),
    (market.monthly_ohlc, S.MONTHLY_OHLC_SQL),
    (market.daily_return_rank, S.DAILY_RETURN_RANK_SQL),
    (market.top_movers_per_day, S.TOP_MOVERS_PER_DAY_SQL),
    (market.third_friday_closes, S.THIRD_FRIDAY_CLOSES_SQL),
    (market.index_asof_join, S.INDEX_ASOF_JOIN_SQL),
    (market.rolling_mean_close, S.ROLLING_MEAN_CLOSE_SQL),
    (market.return_outliers, S.RETURN_OUTLIERS_SQL),
    (market.ticker_return_describe, S.TICKER_RETURN_DESCRIBE_SQL),
    (market.ticker_profile, S.TICKER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, ["quotes", "index_levels"]), sql)


def test_ewm_matches_pandas(spark, sf001):
    got = market.ewm_close(spark, sf001).toPandas().sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    q = market.read_clean_quotes(spark, sf001).toPandas().sort_values(["ticker", "trade_date"])
    want = q.groupby("ticker")["close"].transform(lambda s: s.ewm(span=30, adjust=True).mean()).reset_index(drop=True)
    pd.testing.assert_series_equal(got["ewm30"], want, check_names=False, rtol=1e-9)


def test_business_day_grid(spark, sf001):
    got = market.business_day_ffill(spark, sf001).toPandas()
    assert got["close"].notna().all()
    assert (pd.to_datetime(got["day"]).dt.dayofweek < 5).all()


def test_month_end_close_covers_span(spark, sf001):
    got = market.month_end_close(spark, sf001).toPandas()
    per = got.groupby("ticker")["month_end"].agg(["min", "max", "count"])
    months = (pd.to_datetime(per["max"]).dt.to_period("M") - pd.to_datetime(per["min"]).dt.to_period("M")).apply(lambda x: x.n) + 1
    assert (months.values == per["count"].values).all()


def test_path_points_lie_at_equal_distances(spark, sf001):
    step = 50.0
    points = market.ticker_path_points(spark, sf001, step).toPandas()
    quotes = market.read_clean_quotes(spark, sf001).where("close is not null").toPandas().sort_values("trade_date")
    for ticker, q in quotes.groupby("ticker"):
        day = (q["trade_date"] - pd.Timestamp("2016-01-01")).dt.days.to_numpy(float)
        along = np.concatenate([[0], np.cumsum(np.hypot(np.diff(day), np.diff(q["close"])))])
        found = points[points["ticker"] == ticker].sort_values("point")
        at = np.arange(int(along[-1] / step) + 1) * step
        assert np.allclose(found["day"], np.interp(at, along, day)) and np.allclose(found["close"], np.interp(at, along, q["close"]))
