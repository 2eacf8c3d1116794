"""Tables stored in a fixed row order and read back by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sampling import row_index


def write_in_order(df: DataFrame, order: Sequence[str | Column], path: str, rows_per_folder: int) -> str:
    """Store ``df`` under ``path`` with each row's ``position`` under ``order``, so many rows to a folder."""
    placed = row_index(df, order, "position")
    placed.withColumn("folder", F.floor(F.col("position") / rows_per_folder)).write.partitionBy("folder").parquet(path)
    return path


def read_slice(spark: SparkSession, path: str, rows_per_folder: int, start: int = 0, stop: int | None = None, step: int = 1) -> DataFrame:
    """The rows at ``start``, ``start + step`` and so on before ``stop`` of a table kept by ``write_in_order``.

    Negative bounds count from the end, which takes a count of the rows; no ``stop`` means the end.
    Only folders that hold rows of the slice are opened.
    """
    table = spark.read.parquet(path)
    if start < 0 or (stop is not None and stop < 0):
        total = table.count()
        start = max(0, total + start) if start < 0 else start
        stop = max(0, total + stop) if stop is not None and stop < 0 else stop
    wanted = (F.col("folder") >= start // rows_per_folder) & (F.col("position") >= start)
    if stop is not None:
        wanted &= (F.col("folder") <= (stop - 1) // rows_per_folder) & (F.col("position") < stop)
    return table.where(wanted & ((F.col("position") - start) % step == 0)).drop("folder")
