"""Exact, linearly interpolated quantiles that stay distributed.

The quantile at probability ``p`` of ``n`` sorted values is taken at position
``p * (n - 1)`` and interpolated linearly between its neighbours (the usual
``type 7`` definition).

Spark's ``percentile`` is exact but merges every distinct value of a group into
one buffer, which one task must hold. Here the values are first reduced to
distinct ``(value, count)`` pairs (map-side combined) and their counts summed up in
order over range partitions. Only the values that hold a wanted position are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sampling import prefix_sums
from quarry.session import stored


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """One row per group of ``by`` with ``n`` and one column per probability.

    Column names are ``f"{prefix}{i}"`` for the i-th probability. NULL values are
    ignored; a group without values gives no row.
    """
    by = list(by)
    values = df.select(*by, F.col(value).cast("double").alias("v")).where("v is not null")
    counted = stored(prefix_sums(values.groupBy(*by, "v").agg(F.count("*").alias("c")), [*by, "v"], ["c"]))
    before = F.col("cum_c") - F.col("c")
    if by:
        groups = counted.groupBy(*by).agg(F.sum("c").alias("n"), F.min(before).alias("start"))
        placed = counted.join(groups, by)
    else:
        placed = counted.withColumns({"n": F.lit(counted.agg(F.sum("c")).first()[0]).cast("long"), "start": F.lit(0)})

    spots = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    wanted = F.array_distinct(F.array(*[F.floor(x) for x in spots], *[F.ceil(x) for x in spots]))
    held = F.filter(wanted, lambda k: (k >= before - F.col("start")) & (k < F.col("cum_c") - F.col("start")))
    picked = placed.select(*by, "n", "v", F.explode(held).alias("k")).groupBy(*by, "n").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("at"))

    def between(x):
        low, high = F.element_at("at", F.floor(x)), F.element_at("at", F.ceil(x))
        return low + F.when(low == high, 0.0).otherwise((high - low) * (x - F.floor(x)))

    return picked.select(*by, "n", *[between(x).alias(f"{prefix}{i}") for i, x in enumerate(spots)])


def quantile_edges(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Quantile edges as one sorted, de-duplicated ``edges`` array per group."""
    q = exact_quantiles(df, value, probs, by)
    return q.select(*by, "n", F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(len(probs))])).alias("edges"))
