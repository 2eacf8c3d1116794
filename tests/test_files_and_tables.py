"""File readers, stores and the small table operators, on inputs the tests write."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.sources import files


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_delimited_dialects_and_null_tokens(spark):
    d = tempfile.mkdtemp(prefix="quarry-files-")
    p = _write(d, "a.csv", "a,b,c,d,message\n1,2,3,4,hello\n5,6,NA,8,world\n9,10,11,12,foo\n")
    df = files.csv_scan(spark, p, "a int, b int, c string, d int, message string")
    cleaned = files.apply_null_tokens(df, {"c": ["NA"], "message": ["foo"]}, casts={"c": "int"})
    rows = cleaned.orderBy("a").collect()
    assert rows[1].c is None and rows[2].message is None and rows[0].c == 3
    m = _write(d, "m.dat", "1::Paper Boats (2011)::Animation|Comedy\n2::Jumanji (1995)::Adventure\n")
    movies = files.csv_scan(spark, m, "movie_id long, title string, genres string", header=False, sep="::")
    assert movies.count() == 2 and movies.orderBy("movie_id").first().title == "Paper Boats (2011)"
    w = _write(d, "w.txt", "  10  20210101 2\t3.5\n\n11 20210102   1 NA\n")
    ws = files.whitespace_scan(spark, w, ["id", "date", "qty", "amt"], ["long", "int", "long", "double"])
    got = ws.orderBy("id").collect()
    assert [(r.id, r.qty, r.amt) for r in got] == [(10, 2, 3.5), (11, 1, None)]


def test_white_space_header_is_left_out_and_bad_rows_stay(spark):
    d = tempfile.mkdtemp(prefix="quarry-files-")
    p = _write(d, "h.txt", 'code  weight\n x7 "4"\n 12\t5\n')
    typed = files.whitespace_scan(spark, p, ["code", "weight"], ["long", "long"], header=True)
    assert sorted(map(tuple, typed.collect()), key=str) == [(12, 5), (None, None)]
    plain = files.whitespace_scan(spark, p, ["code", "weight"], header=True)
    assert sorted(map(tuple, plain.collect())) == [("12", "5"), ("x7", '"4"')]


def test_json_xml_and_store(spark):
    d = tempfile.mkdtemp(prefix="quarry-files-")
    # invented shipment with nested parcels
    doc = '{"ship": "Aurora", "parcels": [{"code": "P7", "kilos": 12, "marks": ["dry"]}, {"code": "P9", "kilos": 3, "marks": []}]}'
    shape = "array<struct<code: string, kilos: long>>"
    src = spark.createDataFrame([(doc, '[{"code": "P7", "kilos": 12}, {"code": "P9", "kilos": 3}]')], "doc string, payload string")
    flat = files.json_flatten(src.select("payload"), "payload", shape, ["code", "kilos"])
    assert sorted((r.code, r.kilos) for r in flat.collect()) == [("P7", 12), ("P9", 3)]
    parsed = src.select(F.inline(F.from_json(F.get_json_object("doc", "$.parcels"), shape)))
    assert sorted((r.code, r.kilos) for r in parsed.collect()) == [("P7", 12), ("P9", 3)]
    x = _write(d, "f.xml", "<ROOT><ROW><A>1</A><B>x &amp; y</B><SKIP>9</SKIP></ROW><ROW><A>2</A><B></B><SKIP>8</SKIP></ROW></ROOT>")
    xs = files.xml_scan(spark, x, "ROW", "A long, B string, SKIP long", skip=["SKIP"])
    assert xs.columns == ["A", "B"] and xs.orderBy("A").first().B == "x & y"
    data = spark.range(100).select(F.col("id"), (F.col("id") % 4).alias("part"))
    path = files.store_write(data, os.path.join(d, "store"), ["part"])
    back = files.store_read(spark, path, "id long, part long", F.col("part") == 2)
    assert back.count() == 25
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan


def test_sources_and_table_operators(spark):
    r = files.range_source(spark, 0.0, 1.0, num=5).collect()
    assert [x.x for x in r] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert [x.x for x in files.range_source(spark, 0, 5, step=2).collect()] == [0, 2, 4]
    u = files.random_source(spark, 1000, seed=3)
    assert u.agg(F.min("x"), F.max("x")).first()[0] >= 0.0
    assert u.exceptAll(files.random_source(spark, 1000, seed=3)).count() == 0
    g = files.grid_source(spark, 4, 4, "identity")
    assert g.agg(F.sum("v")).first()[0] == 4
    df = spark.createDataFrame([(i, v) for i, v in enumerate([3, 1, 3, 2, 1, 3])], "pos long, v long")
    assert tables.mode(df, "v").first()["mode"] == 3
    bins = tables.bincount(df, "v").orderBy("slot").collect()
    assert [b.v for b in bins] == [0, 2, 1, 3]
    firsts = {x.v: x.first_seen for x in tables.unique_values(df, "v", "pos").collect()}
    assert firsts == {3: 0, 1: 1, 2: 3}
    tri = spark.createDataFrame([(1, 2, 3), (3, 2, 4)], "a long, b long, c long")
    assert tables.unique_edges(tri, "a", "b", "c").count() == 5
    assert tables.tables_equal(df, df.orderBy(F.desc("pos")))
    close = df.withColumn("v", F.col("v") + 1e-9)
    assert tables.tables_equal(df.withColumn("v", F.col("v").cast("double")), close, keys=["pos"])
    both = tables.concat_rows([df, df.select("pos")], tags=["a", "b"])
    assert both.count() == 12 and both.where("v is null").count() == 6
    dec = tables.category_decode(spark.createDataFrame([(0,), (2,), (-1,)], "c int"), "c", ["x", "y", "z"]).collect()
    assert [x.value for x in dec] == ["x", "z", None]
    counts = {x.v: x["count"] for x in tables.category_counts(df.select(F.col("v").cast("string").alias("v")), "v",
                                                              ["1", "2", "3", "4"]).collect()}
    assert counts == {"1": 2, "2": 1, "3": 3, "4": 0}
    run = df.withColumn("k", F.lit(1)).withColumn("c", tables.cumulative_sum("v", ["k"], ["pos"])).orderBy("pos")
    assert [x.c for x in run.collect()] == [3, 4, 7, 9, 10, 13]
    scaled = tables.minmax_scale(df, "v").orderBy("pos").collect()
    assert scaled[0].v == 1.0 and scaled[1].v == 0.0
    out = tables.pipe(df, lambda t: t.where("v > 1"), lambda t: t.select("v"))
    assert out.count() == 4
