"""Feature engineering for scorecards: typed imputation, quantile bins, weight of
evidence, information value and correlation-based selection.

All features are handled together in long form ``(id, feature, value)``, so a
statistic over every feature is one grouped aggregate, not one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

from quarry.operators.aggregate import to_long
from quarry.operators.binning import qcut


def column_kinds(df: DataFrame) -> dict[str, str]:
    """``int``, ``float`` or ``string`` per column, read from the schema (no job)."""
    kinds = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (LongType, IntegerType, ShortType)):
            kinds[f.name] = "int"
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            kinds[f.name] = "float"
        elif isinstance(f.dataType, StringType):
            kinds[f.name] = "string"
    return kinds


def impute_by_type(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Float features take their column mean, integer features 0, strings the text ``null``.

    The means come from one aggregate job; only one number per column reaches the
    driver.
    """
    kinds = column_kinds(df)
    floats = [c for c in features if kinds.get(c) == "float"]
    means = df.agg(*[F.avg(c).alias(c) for c in floats]).first().asDict() if floats else {}
    out = []
    for c in df.columns:
        if c not in features:
            out.append(F.col(c))
        elif kinds.get(c) == "float":
            fill = F.lit(means[c]).cast("double") if means[c] is not None else F.lit(None).cast("double")
            out.append(F.coalesce(F.col(c), fill).alias(c))
        elif kinds.get(c) == "int":
            out.append(F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c))
        elif kinds.get(c) == "string":
            out.append(F.coalesce(F.col(c), F.lit("null")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def quantile_bins_long(df: DataFrame, id_col: str, features: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(id, feature, value, bin, lo, hi)``: every feature binned at its own quantile edges."""
    long = to_long(df, [id_col], features, "feature", "value")
    return qcut(long, "value", probs, by=["feature"])


def woe_table(binned: DataFrame, label: str, bad: int = 1) -> DataFrame:
    """Weight of evidence per (feature, bin) against a binary label.

    ``woe = round_half_even(ln(bad_dist / good_dist), 4)`` with explicit +/- infinity
    when a class is absent from the bin, and ``iv_part = (bad_dist - good_dist) * woe``.
    """
    is_bad = (F.col(label) == bad).cast("long")
    counts = binned.groupBy("feature", "bin").agg(
        F.sum(is_bad).alias("bad_count"), F.sum(1 - is_bad).alias("good_count"), F.count(F.lit(1)).alias("total")
    )
    # Class totals over all rows: any one feature covers every row once.
    first = counts.select(F.min("feature")).first()[0]
    totals = counts.where(F.col("feature") == first).agg(F.sum("bad_count"), F.sum("total")).first()
    B, N = int(totals[0] or 0), int(totals[1] or 0)
    G = N - B
    bad_dist = F.col("bad_count") / B
    good_dist = F.col("good_count") / G
    woe = (F.when((F.col("bad_count") == 0) & (F.col("good_count") == 0), F.lit(None).cast("double"))
           .when(F.col("good_count") == 0, F.lit(float("inf")))
           .when(F.col("bad_count") == 0, F.lit(float("-inf")))
           .otherwise(F.bround(F.ln(bad_dist / good_dist), 4)))
    t = counts.select(
        "feature", "bin", "good_count", "bad_count", "total",
        (F.col("total") / N).alias("bin_pct"),
        (F.col("bad_count") / F.col("total")).alias("bad_rate"),
        F.lit(B / N if N else None).cast("double").alias("sample_bad_rate"),
        woe.alias("woe"), bad_dist.alias("bad_dist"), good_dist.alias("good_dist"),
    )
    return t.withColumn("iv_part", (F.col("bad_dist") - F.col("good_dist")) * F.col("woe")).drop("bad_dist", "good_dist")


def information_value(woe: DataFrame) -> DataFrame:
    """IV per feature: the sum of its bins' ``iv_part`` (infinite if any bin holds one class)."""
    return woe.groupBy("feature").agg(F.sum("iv_part").alias("iv"))


def rank_by_iv(iv: DataFrame) -> DataFrame:
    """``iv_rank`` from 1 by IV descending, ties by feature name (one row per feature)."""
    from pyspark.sql import Window

    return iv.withColumn("iv_rank", F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("feature"))).cast("int"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Pearson matrix of complete numeric columns, via MLlib's distributed Gram-matrix
    aggregation; the k x k result (schema-sized) is returned to the driver. Constant
    or missing columns give NaN entries."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=list(columns), outputCol="__v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in columns])
    )
    return Correlation.corr(vec, "__v").first()[0].toArray().tolist()


def drop_correlated(df: DataFrame, ranked: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``kept`` is false when any feature of smaller rank (kept or not) has ``|r| >= threshold``.

    ``ranked`` holds ``(feature, iv_rank)``. A constant feature's correlations are
    undefined and count as below the threshold.
    """
    import math

    order = [(r.feature, r.iv_rank) for r in ranked.orderBy("iv_rank").collect()]
    names = [f for f, _ in order]
    m = correlation_matrix(df, names) if names else []
    rows = []
    for j, (name, rank) in enumerate(order):
        hit = any(not math.isnan(m[i][j]) and abs(m[i][j]) >= threshold for i in range(j))
        rows.append((name, int(rank), not hit))
    return df.sparkSession.createDataFrame(rows, "feature string, iv_rank int, kept boolean")
