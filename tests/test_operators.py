"""Generic operators on small literal inputs with hand-worked expected values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import clean, reshape, sampling, timeseries, windows
from quarry.operators.aggregate import text_summary
from quarry.operators.binning import category_codes, cut_edges
from quarry.operators.quantiles import exact_quantiles


def test_tied_values_share_their_mean_rank(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([30, 10, 30, 30, 20, 10])], "pos long, v long")
    got = df.withColumn("g", F.lit(1)).withColumn("r", windows.average_rank("v", ["g"])).orderBy("pos")
    assert [r.r for r in got.collect()] == [5, 1.5, 5, 5, 3, 1.5]


def test_duplicates_keep_first_and_last(spark):
    rows = [("red", 5), ("blue", 5), ("red", 5), ("red", 6), ("blue", 5)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "pos long, colour string, size long")
    flagged = clean.flag_duplicates(df, ["colour", "size"], ["pos"]).orderBy("pos").collect()
    assert [r.duplicated for r in flagged] == [False, False, True, False, True]
    first = clean.drop_duplicates(df, ["colour"], ["pos"])
    assert {r.pos for r in first.collect()} == {0, 1}
    last = clean.drop_duplicates(df, ["colour", "size"], ["pos"], keep="last")
    assert {r.pos for r in last.collect()} == {2, 3, 4}


def test_fixed_edges_leave_out_the_lowest(spark):
    depths = [0.0, 0.5, 10.0, 10.5, 200.0, 200.5, None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(depths)], "pos long, depth double")
    right = cut_edges(df, "depth", [0, 10, 50, 200]).orderBy("pos")
    assert [r.bin for r in right.collect()] == [None, 0, 0, 1, 2, None, None]
    left = cut_edges(df, "depth", [0, 10, 50, 200], right=False).orderBy("pos")
    assert [r.bin for r in left.collect()] == [0, 0, 1, 1, None, None, None]


@pytest.mark.parametrize("span", [1.0, 1.5, 30.0, 1000.0])
def test_ewm_matches_pandas(spark, span):
    values = np.random.default_rng(5).normal(50, 9, 1700)
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "g long, t long, v double")
    got = windows.ewm_mean(df, "v", ["g"], "t", span, "m").orderBy("t").toPandas()
    assert np.allclose(got["m"], pd.Series(values).ewm(span=span).mean(), rtol=1e-9)


def test_weekday_grid_carries_weekend_values(spark):
    df = spark.createDataFrame([("k", dt.date(2024, 3, 1), 1.0), ("k", dt.date(2024, 3, 2), 2.0), ("k", dt.date(2024, 3, 5), 3.0)],
                               "key string, day date, v double")  # Friday, Saturday, Tuesday
    got = timeseries.upsample_ffill(df, ["key"], "day", ["v"]).orderBy("day").collect()
    assert [(r.day.day, r.v) for r in got] == [(1, 1.0), (4, 2.0), (5, 3.0)]


def test_text_summary_keeps_columns_without_values(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("y", None)], "a string, b string")
    got = {r.column_name: (r["count"], r.unique, r.top, r.freq) for r in text_summary(df, ["a", "b"]).collect()}
    assert got == {"a": (3, 2, "x", 2), "b": (0, 0, None, None)}


def test_crosstab_and_margins(spark):
    rows = [("north", "wet"), ("north", "dry"), ("north", "dry"), ("south", "wet")]
    df = spark.createDataFrame(rows, "side string, ground string")
    got = {r.side: (r.dry, r.wet, r.All) for r in reshape.crosstab(df, ["side"], "ground", ["dry", "wet"]).collect()}
    assert got == {"north": (2, 1, 3), "south": (0, 1, 1), "All": (2, 2, 4)}
    m = reshape.with_margins(df, "side", "ground", [F.count(F.lit(1)).alias("n")])
    assert {(r.side, r.ground): r.n for r in m.collect()}[("All", "All")] == 4


def test_melt_round_trip(spark):
    df = spark.createDataFrame([("mon", 12, 31), ("tue", 15, 28)], "key string, low long, high long")
    long = reshape.melt(df, ["key"])
    assert long.count() == 4
    back = reshape.pivot(long, ["key"], "variable", "value", ["low", "high"])
    assert back.exceptAll(df).count() == 0


def test_group_zscore(spark):
    df = spark.createDataFrame([("p", 1.0), ("p", 3.0), ("p", 5.0), ("q", 7.0), ("q", 7.0)], "key string, value double")
    z = [(r.key, r.z) for r in df.withColumn("z", windows.group_zscore("value", ["key"])).orderBy("key", "value").collect()]
    assert z == [("p", -1.0), ("p", 0.0), ("p", 1.0), ("q", None), ("q", None)]


def test_resample_seconds(spark):
    start = dt.datetime(2023, 6, 5, 9, 0)
    df = spark.createDataFrame([(start + dt.timedelta(seconds=20 * i), 10 * i) for i in range(7)], "ts timestamp_ntz, v long")
    right = timeseries.resample_fixed(df, "ts", 60, [F.sum("v").alias("s")], closed="right", label="left").orderBy("bin_label").collect()
    assert [(r.bin_label.minute, r.s) for r in right] == [(59, 0), (0, 60), (1, 150)]
    ohlc = timeseries.resample_ohlc(df, "ts", "v", 60).orderBy("bin_label").collect()
    assert [(r.open, r.high, r.low, r.close) for r in ohlc] == [(0, 20, 0, 20), (30, 50, 30, 50), (60, 60, 60, 60)]


def test_month_ends_third_fridays_and_dst(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 10),)], "d date")
    r = df.select(timeseries.month_end_offset("d", 2).alias("a"), timeseries.rollforward("d").alias("b"),
                  timeseries.rollback("d").alias("c")).first()
    assert (r.a, r.b, r.c) == (dt.date(2024, 2, 29), dt.date(2024, 1, 31), dt.date(2023, 12, 31))
    fr = timeseries.calendar_range(spark, dt.date(2024, 1, 1), dt.date(2024, 4, 1), "WOM-3FRI").orderBy("day")
    assert [x.day.day for x in fr.collect()] == [19, 16, 15]
    t = spark.createDataFrame([(dt.datetime(2024, 11, 3, 0, 15),), (dt.datetime(2024, 3, 10, 2, 15),),
                               (dt.datetime(2024, 11, 3, 1, 15),)], "ts timestamp_ntz")
    utc = [x.u for x in t.select(timeseries.tz_localize("ts", "America/New_York").alias("u")).collect()]
    assert utc == [dt.datetime(2024, 11, 3, 4, 15), None, None]


def test_moving_average(spark):
    v = spark.createDataFrame([(1, i, float(i * i)) for i in range(6)], "g long, pos long, v double")
    ma = v.withColumn("m", windows.rolling_mean("v", ["g"], "pos", 2)).where("m is not null").orderBy("pos")
    assert [r.m for r in ma.collect()] == [0.5, 2.5, 6.5, 12.5, 20.5]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=500), np.zeros(100), [np.nan] * 0])
    df = spark.createDataFrame([(i % 3, float(x)) for i, x in enumerate(vals)] + [(0, None)], "g long, x double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in range(3):
        sub = vals[np.arange(len(vals)) % 3 == g]
        assert np.allclose(got[g], np.quantile(sub, [0.1, 0.5, 0.9]))


def test_codes_sampling_and_row_index(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["c", "a", "b", "b", "c", "a", None])], "pos long, v string")
    coded = category_codes(df.withColumn("f", F.lit("v")), "f", "v").orderBy("pos")
    assert [r.code for r in coded.collect()] == [2, 0, 1, 1, 2, 0, -1]
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert sampling.sample_rows(big, 17, ["k"], seed=5).count() == 17
    strat = sampling.group_sample(big.withColumn("g", F.col("k") % 3), ["g"], 4, ["k"], seed=1)
    assert sorted(r["count"] for r in strat.groupBy("g").count().collect()) == [4, 4, 4]
    idx = sampling.row_index(big.withColumn("neg", -F.col("k")), ["neg"], partitions=4)
    assert sorted((r.k, r.pos) for r in idx.collect()) == [(k, 999 - k) for k in range(1000)]


def test_draws_with_replacement_are_even_and_repeatable(spark):
    rows = spark.range(40).withColumnRenamed("id", "k")
    draws = sampling.sample_replace(rows, ["k"], 20_000, seed=2).orderBy("draw").collect()
    assert [r.draw for r in draws] == list(range(20_000))
    counts = np.bincount([r.k for r in draws], minlength=40)
    assert ((counts - 500) ** 2 / 500).sum() < 80  # chi-squared with 39 degrees of freedom: 1 in 10,000
    again = sampling.sample_replace(rows.orderBy(F.desc("k")).repartition(7), ["k"], 20_000, seed=2)
    assert again.orderBy("draw").collect() == draws
    assert sampling.sample_replace(rows, ["k"], seed=3).count() == 40
    assert sampling.sample_replace(rows.limit(0), ["k"], 5).count() == 0


def test_ewm_long_series_matches_pandas(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    n = 2600
    x = np.cumsum(rng.normal(size=n)) + 100
    df = spark.createDataFrame([(int(k), i, float(v)) for k in (1, 2) for i, v in enumerate(x[: n - 300 * k])],
                               "k long, t long, x double")
    got = windows.ewm_mean(df, "x", ["k"], "t", 30.0, "e", block=256).toPandas().sort_values(["k", "t"])
    for k in (1, 2):
        want = pd.Series(x[: n - 300 * k]).ewm(span=30, adjust=True).mean().to_numpy()
        assert np.allclose(got[got.k == k]["e"].to_numpy(), want, rtol=1e-10)
