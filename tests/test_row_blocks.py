"""Matrix work on blocks of rows, group regression and delimited records, against NumPy and plain Python."""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import StructType

from quarry.operators import row_blocks
from quarry.operators.clean import dropna_columns
from quarry.plans import catalogue, credit
from quarry.sources.records import read_dialect, read_records


def test_neighbour_sums_across_blocks(spark):
    rng = np.random.default_rng(4)
    cells = rng.normal(size=(530, 7))
    cells[rng.random(cells.shape) < 0.05] = np.nan
    rows = [(3 * i - 50, [None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(cells)]
    table = spark.createDataFrame([*rows[::-1], (-10**6, None)], "k long, v array<double>")
    filled = np.nan_to_num(cells)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = row_blocks.neighbour_sums(table, "k", "v").collect()
        few = [row_blocks.neighbour_sums(table.where(f"k > {3 * 530 - 50 - 3 * n - 1}"), "k", "v").count() for n in (3, 2, 1, 0)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert few == [5, 0, 0, 0]
    assert {(r.row, r.position) for r in found} == {(i, j) for i in range(1, 529) for j in range(1, 6)} and len(found) == 528 * 5
    for r in found:
        i, j = r.row, r.position
        assert r.id == 3 * i - 50 and (r.value is None) == bool(np.isnan(cells[i, j]))
        assert abs(r.neighbour_sum - (filled[i - 1:i + 2, j - 1:j + 2].sum() - filled[i, j])) < 1e-9


def test_row_products_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(70, 5)), rng.normal(size=(40, 5))
    table = lambda m: spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(m)] + [(999, None)], "i long, v array<double>")
    found = {(r.a, r.b): r.product for r in row_blocks.row_products(table(a), table(b)).collect()}
    assert found.keys() == {(i, j) for i in range(70) for j in range(40)}
    assert all(abs(found[i, j] - (a @ b.T)[i, j]) < 1e-9 for i, j in found)
    assert row_blocks.row_products(table(a), table(b).limit(0)).count() == 0


def test_similarity_to_mean_vectors(spark, sf001):
    vectors = [r for r in catalogue.read_table(spark, sf001, "embeddings").collect() if r.embedding is not None]
    labels = {r.label for r in vectors if r.label is not None}
    means = {label: np.mean([r.embedding for r in vectors if r.label == label], axis=0) for label in labels}
    found = {(r.vec_id, r.label): r.similarity for r in catalogue.embedding_label_similarity(spark, sf001).collect()}
    assert len(found) == len(vectors) * len(labels)
    assert all(abs(found[r.vec_id, label] - np.dot(r.embedding, means[label])) < 1e-6 for r in vectors for label in labels)


def test_quality_gate_counts_filled_features(spark, odd):
    table = credit.applicants(spark, odd)
    features = [c for c in table.columns if c not in ("custid", "rec_no", "status")]
    rows = table.toPandas()
    filled = [c for c in features if rows[c].notna().any()]
    want = {r.custid: sorted(c for c in filled if rows[c].isna()[i]) for i, r in enumerate(rows.itertuples())}
    found = credit.applicant_quality_gate(spark, odd).collect()
    assert {r.custid: r.missing for r in found} == want
    assert all(r.n_missing == len(r.missing) and r.passed == (1 - r.n_missing / len(filled) >= 0.9 - 1e-12) for r in found)
    assert {r.passed for r in found} == {True, False}
    empty = spark.createDataFrame([(1, None, float("nan")), (2, None, float("nan"))], "a int, b string, c double")
    assert dropna_columns(empty).columns == ["a"]


def test_scorecard_adds_up_the_points_of_each_bin(spark, sf001):
    kept = {r.feature for r in credit.drop_correlated(spark, sf001).where("kept").collect()}
    woe = {(r.feature, r.bin): r.woe for r in credit.woe_table(spark, sf001).collect()}
    want = {}
    for r in credit.bin_features(spark, sf001).collect():
        points = woe.get((r.feature, r.bin)) if r.feature in kept else 0.0
        want[r.custid] = want.get(r.custid, 0.0) + (points if points is not None and np.isfinite(points) else 0.0)
    found = {r.custid: r.score for r in credit.credit_scorecard(spark, sf001).collect()}
    assert found.keys() == want.keys() and all(abs(found[c] - want[c]) < 1e-3 for c in want)


def test_records_over_several_lines_and_blocks(spark, tmp_path):
    # made-up file for the test
    values = [(i, [None, "", f'a "b"; {i}', "two\nlines", "\n\n x \r\n", "é;", "NA"][i % 7], [None, 1.5, -0.1][i % 3]) for i in range(900)]
    quoted = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    head = 'a "note"\nid;text;amount\nanother; note\n'
    body = "".join(f"{i};{quoted(t)};{'-' if a is None else a}\n" for i, t, a in values)
    for part in ("one", "two"):
        (tmp_path / part).write_bytes((head + body).encode())
    schema = StructType.fromDDL("id long, text string, amount double")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for block in (size, "700b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b" if block == "700b" else "4m")
        try:
            rows = read_dialect(spark, str(tmp_path), schema, ";", (1, 2, 3), {"amount": "-"}).collect()
            records = read_records(spark, str(tmp_path), (1, 2, 3)).where("record like '0;%'").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert sorted(map(tuple, rows), key=lambda r: r[0]) == [v for v in values for _ in range(2)]
        assert [r.line for r in records] == [4, 4]
