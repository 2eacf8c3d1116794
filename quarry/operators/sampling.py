"""Sorting positions, running sums, exact-size samples and shuffles.

Random draws come from a hash of a seed and each row's key
(``functions.columns.hash_uniform``), so they do not depend on partitioning and
a re-run task draws the same rows. Positions over a global order come from range
partitions: each row counts on from the rows of the partitions before its own, whose
sizes are a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import hash_uniform
from quarry.session import stored

#: Rows of a partition that ``monotonically_increasing_id`` can number; its partition's number lies above.
_PARTITION_ROWS = 2 ** 33


def _in_order(df: DataFrame, order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """``df`` sorted by range partitions and stored, with each row's partition and place in it."""
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    kept = stored(ranged.sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id()))
    return kept.withColumn("__part", F.floor(F.col("__id") / _PARTITION_ROWS))


def prefix_sums(df: DataFrame, order: Sequence[str], values: Sequence[str], descending: bool = False,
                prefix: str = "cum_", partitions: int | None = None) -> DataFrame:
    """Running sums of ``values`` over a global order (inclusive of each row), distributed.

    Every range partition is summed on its own and starts from the totals of the partitions
    before it. ``descending`` sums from the largest key down.
    """
    rows = _in_order(df, order, partitions)
    earlier = Window.orderBy(F.desc("__part") if descending else F.asc("__part")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("__part").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    offsets = totals.select("__part", *[F.coalesce(F.sum(f"__t_{v}").over(earlier), F.lit(0)).alias(f"__o_{v}") for v in values])
    so_far = Window.partitionBy("__part").orderBy(F.desc("__id") if descending else F.asc("__id")).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.withColumns({f"{prefix}{v}": F.sum(v).over(so_far) for v in values}).join(F.broadcast(offsets), "__part")
    return sums.withColumns({f"{prefix}{v}": F.col(f"{prefix}{v}") + F.col(f"__o_{v}") for v in values}).drop(
        "__part", "__id", *[f"__o_{v}" for v in values])


def row_index(df: DataFrame, order: Sequence[str | Column], out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Dense 0-based position of each row under ``order`` (which should be unique).

    The result keeps the sorted partitions; nothing but their sizes is shuffled after the sort.
    """
    rows = _in_order(df, order, partitions)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("__part").agg(F.count("*").alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return rows.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__offset") + F.col("__id") % _PARTITION_ROWS).alias(out))


def shuffle_rows(df: DataFrame, key: Sequence[str], seed: int = 0) -> DataFrame:
    """Rows in a repeatable random order (sorted by a seeded hash of the key)."""
    return df.orderBy(hash_uniform(seed, *key), *key)


def sample_rows(df: DataFrame, n: int, key: Sequence[str], seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows (all if fewer) without replacement: the smallest seeded hashes."""
    return df.orderBy(hash_uniform(seed, *key), *key).limit(n)


def group_sample(df: DataFrame, by: Sequence[str], n: int, key: Sequence[str], seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows per group (all if fewer); planned as a window group limit, so each
    task keeps only its local first ``n`` per group before the shuffle."""
    w = Window.partitionBy(*by).orderBy(hash_uniform(seed, *key), *key)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def sample_replace(df: DataFrame, order: Sequence[str], n: int | None = None, seed: int = 0) -> DataFrame:
    """``n`` draws with replacement (by default as many as rows), numbered in ``draw`` from 0.

    Each draw takes the row at its own hashed position under ``order``, so all rows are equally
    likely whatever the other draws took, and the result depends on ``seed`` and the rows alone.
    Rows that ``order`` doesn't tell apart should be equal. No rows give no draws.
    """
    placed = row_index(df, order, "__pos")
    total = placed.count()
    draws = df.sparkSession.range(n if n is not None else total).select(
        F.col("id").alias("draw"), F.floor(hash_uniform(seed, "id") * total).alias("__pos"))
    return draws.join(placed, "__pos").drop("__pos")


def split_by_hash(df: DataFrame, key: Sequence[str], share: float, seed: int = 0, names=("test", "train"),
                  out: str = "split") -> Column:
    """Assign rows to two sets by a seeded hash threshold (unstratified)."""
    return df.withColumn(out, F.when(hash_uniform(seed, *key) < share, names[0]).otherwise(names[1]))
