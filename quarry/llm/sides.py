"""Joining large tables of texts with small results about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Rows of a few numbers each that may be sent to every executor.
SMALL = 1_000_000


def small_side(rows: DataFrame, weight: str = "1") -> DataFrame:
    """``rows`` stored, and sent to every executor if they are few enough to fit there.

    ``weight`` is an SQL expression for how many plain rows one of them is worth. A larger
    table is joined by shuffling, whatever size Spark expects, with the same result.
    """
    kept = stored(rows)
    total = kept.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(kept) if total <= SMALL else kept.hint("merge")
