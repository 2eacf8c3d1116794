"""Matrices whose rows are table rows with an array of cells, worked on in blocks of rows.

A block is an Arrow batch or a bounded group of rows, so NumPy sees whole matrices
while Spark keeps the blocks apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sampling import row_index
from quarry.session import stored

#: Rows of the second matrix that are multiplied at once.
BLOCK_ROWS = 1024


def _cells(rows: pa.Array) -> np.ndarray:
    """The arrays of a column as one matrix, null cells as 0."""
    return rows.flatten().fill_null(0.0).to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _sums_in_batch(batches):
    """Neighbour sums of rows that follow each other, without what the batch's first and last row miss.

    Besides its own rows, a batch sends the sums its border rows add to the rows beyond them.
    """
    for batch in batches:
        row, vec_id, cells = batch.columns
        if not len(row):
            continue
        x = np.pad(_cells(cells), ((1, 1), (1, 1)))
        wide = x[:, :-2] + x[:, 1:-1] + x[:, 2:]
        sums = wide[:-2] + wide[2:] + wide[1:-1] - x[1:-1, 1:-1]
        at = row.to_numpy()
        border = np.isin(at, (at[0], at[-1]))
        arrays = pa.array(list(sums), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([row, vec_id, cells, arrays, pa.array(border)], ["row", "id", "cells", "sums", "border"])
        yield pa.RecordBatch.from_arrays([
            pa.array([at[0] - 1, at[-1] + 1]), pa.nulls(2, vec_id.type), pa.nulls(2, cells.type),
            pa.array([wide[1], wide[-2]], pa.list_(pa.float64())), pa.array([True, True]),
        ], ["row", "id", "cells", "sums", "border"])


def neighbour_sums(df: DataFrame, order: str, cells: str) -> DataFrame:
    """``row, position, id, value, neighbour_sum`` of every interior cell of the matrix of ``cells``.

    Its rows are those of ``df`` with an array, by ascending ``order`` (the ``id``), which should be
    unique; all arrays are equally long. ``neighbour_sum`` adds up the eight cells around a cell,
    null ones as 0. Once the rows are in order, only those at the borders of blocks are shuffled.
    """
    matrix = row_index(df.where(F.col(cells).isNotNull()).select(
        F.col(order).cast("long").alias("id"), F.col(cells).cast("array<double>").alias("cells")), ["id"], "row")
    parts = stored(matrix.select("row", "id", "cells").mapInArrow(
        _sums_in_batch, "row long, id long, cells array<double>, sums array<double>, border boolean"))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    borders = parts.where("border").groupBy("row").agg(
        F.max("id").alias("id"), F.max("cells").alias("cells"), F.collect_list("sums").alias("sums")).select(
        "row", "id", "cells", F.reduce(F.slice("sums", F.lit(2), F.size("sums")), F.col("sums")[0], add).alias("sums"))
    last = parts.agg(F.max(F.when(F.col("id").isNotNull(), F.col("row")))).first()[0] or 0
    rows = parts.where("not border").drop("border").union(borders).where(F.col("row").between(1, last - 1))
    return rows.select("row", "id", F.size("cells").alias("width"), F.posexplode(F.arrays_zip("cells", "sums")).alias("position", "cell")).where(
        F.col("position").between(1, F.col("width") - 2)).select(
        "row", "position", "id", F.col("cell.cells").alias("value"), F.col("cell.sums").alias("neighbour_sum"))


def mean_rows(df: DataFrame, by: str, cells: str) -> DataFrame:
    """``by, cells``: the mean array of each non-null value of ``by``, position by position, null cells left out."""
    each = df.where(F.col(by).isNotNull()).select(by, F.posexplode(F.col(cells).cast("array<double>")).alias("at", "cell"))
    means = each.groupBy(by, "at").agg(F.avg("cell").alias("cell"))
    return means.groupBy(by).agg(F.sort_array(F.collect_list(F.struct("at", "cell"))).alias("row")).select(by, F.col("row.cell").alias("cells"))


def _pack(batches):
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            ids, cells = batch.slice(start, BLOCK_ROWS).columns
            yield pa.RecordBatch.from_arrays([pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                                              pa.array([_cells(cells).ravel()], pa.list_(pa.float64()))], ["ids", "cells"])


def _multiply(batches):
    for batch in batches:
        for ids, cells, other_ids, others in zip(*batch.columns):
            left = cells.values.to_numpy().reshape(len(ids), -1)
            right = others.values.flatten().fill_null(0.0).to_numpy(zero_copy_only=False).reshape(len(other_ids), -1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids.values.to_numpy(zero_copy_only=False), len(other_ids))),
                pa.array(np.tile(other_ids.values.to_numpy(zero_copy_only=False), len(ids))), pa.array((left @ right.T).ravel()),
            ], ["a", "b", "product"])


def row_products(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a, b, product``: the inner product of every row of ``a`` with every row of ``b``.

    Both have two columns, a non-null integer id and an array, all equally long; null cells count as 0.
    The result has a row for each pair by definition. ``b`` should be the shorter one: ``a`` is copied
    once for every ``BLOCK_ROWS`` rows of it.
    """
    names = ["id", "cells"]
    kinds = (F.col("id").cast("long").alias("id"), F.col("cells").cast("array<double>").alias("cells"))
    a, b = (side.toDF(*names).where("cells is not null").select(*kinds) for side in (a, b))
    blocks = stored(row_index(b, ["id"], "row").groupBy(F.floor(F.col("row") / BLOCK_ROWS).alias("block")).agg(
        F.collect_list(F.struct("id", "cells")).alias("rows")))
    count = blocks.count()
    if not count:
        return a.limit(0).select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("product"))
    packed = a.mapInArrow(_pack, "ids array<long>, cells array<double>")
    copies = packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    pairs = copies.join(blocks, "block").select("ids", "cells", F.col("rows.id").alias("other_ids"), F.col("rows.cells").alias("others"))
    return pairs.mapInArrow(_multiply, "a long, b long, product double")
