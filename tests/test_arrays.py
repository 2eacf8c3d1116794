"""Array and small numeric helpers against NumPy on literal inputs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import arrays


def test_array_editing_and_products(spark):
    df = spark.createDataFrame([([1.0, 2.0, 0.0, 4.0], [2.0, 0.5, 3.0, 1.0])], "a array<double>, b array<double>")
    r = df.select(
        arrays.reverse("a").alias("rev"), arrays.rotate("a", 1).alias("rot"),
        arrays.interleave_zeros("a", 2).alias("inter"), arrays.nonzero_positions("a").alias("nz"),
        arrays.center("a").alias("cen"), arrays.vector_sum("a").alias("s"), arrays.inner("a", "b").alias("dot"),
        arrays.outer("a", "b").alias("out"), arrays.non_constant("a").alias("nc"),
        arrays.integer_row_summing_to("a", 7).alias("int7"),
    ).first()
    a, b = np.array([1.0, 2.0, 0.0, 4.0]), np.array([2.0, 0.5, 3.0, 1.0])
    assert r.rev == list(a[::-1]) and r.rot == list(np.roll(a, 1))
    assert r.inter == [1.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0]
    assert r.nz == [0, 1, 3] and np.allclose(r.cen, a - a.mean())
    assert r.s == 7.0 and r.dot == float(a @ b) and np.allclose(r.out, np.outer(a, b))
    assert r.nc and r.int7


def test_coordinates_geometry_and_groups(spark):
    df = spark.range(12).select(F.col("id").alias("p"))
    coords = df.select("p", *[c.alias(n) for c, n in zip(arrays.flat_to_coords("p", [3, 4]), ["i", "j"])])
    back = coords.select("p", arrays.coords_to_flat(["i", "j"], [3, 4]).alias("q")).collect()
    assert all(r.p == r.q for r in back)
    assert [(r.i, r.j) for r in coords.orderBy("p").collect()] == [np.unravel_index(k, (3, 4)) for k in range(12)]
    pt = spark.createDataFrame([(3.0, 4.0)], "x double, y double")
    r, th = arrays.to_polar("x", "y")
    got = pt.select(r.alias("r"), th.alias("t")).first()
    assert got.r == 5.0 and math.isclose(got.t, math.atan2(4, 3))
    line = spark.createDataFrame([(1.0, 1.0, 0.0, 0.0, 2.0, 0.0)], "px double, py double, x0 double, y0 double, x1 double, y1 double")
    assert line.select(arrays.point_line_distance("px", "py", "x0", "y0", "x1", "y1").alias("d")).first().d == 1.0
    vals = spark.createDataFrame([(0, "a", 3.0), (1, "b", 7.0), (2, "c", 7.0), (3, "d", None)], "pos long, k string, v double")
    assert arrays.arg_extreme(vals, "k", "v", "pos").first()[0] == "b"
    assert arrays.nearest_value(vals, "v", 6.0, "pos").first()[0] == 7.0
    wide = spark.createDataFrame([(1, 1.0, None, 3.0)], "id long, a double, b double, c double")
    rr = wide.select(arrays.reduce_rows(["a", "b", "c"]).alias("s"), arrays.reduce_rows(["a", "b", "c"], "mean").alias("m"),
                     arrays.reduce_rows(["a", "b", "c"], skipna=False).alias("strict")).first()
    assert (rr.s, rr.m, rr.strict) == (4.0, 2.0, None)
    grouped = arrays.group_columns(wide, ["id"], {"a": "red", "b": "red", "c": "blue", "zz": "red"}).first()
    assert (grouped.red, grouped.blue) == (1.0, 3.0)
    assert arrays.empty_columns(spark.createDataFrame([(0, 1), (0, 2)], "a long, b long"), ["a", "b"]) == ["a"]
    vc = {r.value: (r.a, r.b) for r in arrays.value_counts_wide(
        spark.createDataFrame([(1, 2), (1, 1), (3, 1)], "a long, b long"), ["a", "b"]).collect()}
    assert vc == {"1": (2, 2), "2": (0, 1), "3": (1, 0)}


def test_windows_grid_and_path(spark):
    s = spark.createDataFrame([(i, float(i)) for i in range(6)], "t long, v double").withColumn("g", F.lit(0))
    w = arrays.rolling_windows(s, "v", ["g"], "t", 3).orderBy("t").collect()
    assert [r.window for r in w] == [[0.0, 1.0, 2.0], [1.0, 2.0, 3.0], [2.0, 3.0, 4.0], [3.0, 4.0, 5.0]]
    grid = arrays.pair_grid(spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (0.5, 0.2)], "x double, y double"), ["x", "y"], 2)
    assert grid.groupBy().sum("count").first()[0] == 6
    path = spark.createDataFrame([(0, 0.0, 0.0), (1, 3.0, 0.0), (2, 3.0, 4.0)], "o long, x double, y double").withColumn("g", F.lit(1))
    pts = arrays.path_resample(path, ["g"], "o", "x", "y", 1.0).orderBy("k").collect()
    assert len(pts) == 8 and (pts[3].px, pts[3].py) == (3.0, 0.0) and (pts[-1].px, pts[-1].py) == (3.0, 4.0)
