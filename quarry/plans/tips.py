"""Restaurant bills: split-apply-combine, pivots with margins, crosstabs, chart
statistics and a boosted regression of the tip.

Group statistics needed on every row (group means, deviations) are computed
as small grouped aggregates and joined back, instead of windows partitioned by
a low-cardinality key such as the weekday, which would put a whole weekday's
rows into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.columns import hash_uniform, strip_all
from quarry.operators import chartstats, clean
from quarry.operators.aggregate import numeric_summary, text_summary
from quarry.operators.binning import bin_bounds, bin_index, equal_width_edges, qcut
from quarry.operators.reshape import repeat_rows
from quarry.operators.tables import category_counts, drop_labels
from quarry.operators.windows import top_n_per_group
from quarry.sources.records import read_dialect
from quarry.sources.tables import SCHEMAS, read_table

# Canonical weekday labels of the bills table.
DAY_LABELS = ["Thur", "Fri", "Sat", "Sun"]


def normalise_day(c: str = "day"):
    """Trim white space and map case-insensitive matches to Thur, Fri, Sat or Sun."""
    t = strip_all(c)
    out = t
    for label in reversed(DAY_LABELS):
        out = F.when(F.lower(t) == label.lower(), F.lit(label)).otherwise(out)
    return out


def bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with the normalised day and ``tip_pct = tip / total_bill`` (NULL when the tip is
    missing or the bill is not positive)."""
    t = read_table(spark, data_dir, "tips")
    return t.withColumn("day", normalise_day("day")).withColumn(
        "tip_pct", F.when(F.col("tip").isNotNull() & (F.col("total_bill") > 0), F.col("tip") / F.col("total_bill"))
    )


def tips_pivot_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage by day and time with 'All' margins from the raw rows (a cube)."""
    b = bills(spark, data_dir).where(F.col("tip_pct").isNotNull())
    c = b.cube("day", "time").agg(
        F.avg("tip_pct").alias("mean_tip_pct"), F.count(F.lit(1)).alias("n"),
        F.grouping("day").alias("gd"), F.grouping("time").alias("gt"),
    )
    return c.select(
        F.when(F.col("gd") == 1, F.lit("All")).otherwise(F.col("day")).alias("day"),
        F.when(F.col("gt") == 1, F.lit("All")).otherwise(F.col("time")).alias("time"),
        "mean_tip_pct", "n",
    )


def tips_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoker and non-smoker counts by time and day, zero-filled, plus an All/All total row."""
    b = bills(spark, data_dir).where(F.col("smoker").isNotNull())
    c = b.cube("time", "day").agg(
        F.count(F.when(F.col("smoker") == "Yes", 1)).alias("yes"),
        F.count(F.when(F.col("smoker") == "No", 1)).alias("no"),
        F.count(F.lit(1)).alias("total"),
        F.grouping_id("time", "day").alias("gid"),
    )
    c = c.where(F.col("gid").isin(0, 3))
    return c.select(
        F.when(F.col("gid") == 3, F.lit("All")).otherwise(F.col("time")).alias("time"),
        F.when(F.col("gid") == 3, F.lit("All")).otherwise(F.col("day")).alias("day"),
        "yes", "no", "total",
    )


def tips_group_multi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, smoker): bills, mean, sample std, min and max tip percentage, and bill total."""
    b = bills(spark, data_dir).where(F.col("smoker").isNotNull())
    return b.groupBy("day", "smoker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("tip_pct").alias("tip_pct_mean"),
        F.stddev_samp("tip_pct").alias("tip_pct_std"),
        F.min("tip_pct").alias("tip_pct_min"),
        F.max("tip_pct").alias("tip_pct_max"),
        F.sum("total_bill").alias("bill_sum"),
    )


def tips_top_by_group(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` bills with the highest tip percentage per smoker value (ties by bill id)."""
    b = bills(spark, data_dir).where(F.col("tip_pct").isNotNull() & F.col("smoker").isNotNull())
    top = top_n_per_group(b, ["smoker"], [F.desc("tip_pct"), F.asc("bill_id")], n)
    return top.select("smoker", "pos", "bill_id", "tip_pct", "total_bill")


def _bin_tip_stats(binned: DataFrame) -> DataFrame:
    return binned.groupBy("bin").agg(
        F.count("tip").alias("n"), F.min("tip").alias("min"), F.max("tip").alias("max"), F.avg("tip").alias("mean")
    )


def tips_bucket_stats(spark: SparkSession, data_dir: str, bins: int = 4) -> DataFrame:
    """Tip statistics per equal-width bill bin; empty bins are kept with count 0."""
    t = read_table(spark, data_dir, "tips").where(F.col("total_bill").isNotNull())
    edges = equal_width_edges(t, "total_bill", bins).select("edges")
    binned = t.withColumn("edges", edges.scalar()).withColumn("bin", bin_index("total_bill", "edges"))
    stats = _bin_tip_stats(binned)
    spine = edges.select("edges", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo, hi = bin_bounds("bin", "edges")
    spine = spine.select(F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"))
    return spine.join(stats, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "min", "max", "mean"
    )


def tips_decile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip statistics per decile bin of the bill (exact decile edges, right-closed)."""
    t = read_table(spark, data_dir, "tips").where(F.col("total_bill").isNotNull())
    binned = qcut(t, "total_bill", [i / 10 for i in range(11)])
    return binned.groupBy("bin", "lo", "hi").agg(
        F.count("tip").alias("n"), F.min("tip").alias("min"), F.max("tip").alias("max"), F.avg("tip").alias("mean")
    )


def tips_bar_estimates(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """Mean tip percentage per day and time with a 95% bootstrap interval."""
    b = bills(spark, data_dir).where(F.col("tip_pct").isNotNull())
    return chartstats.bootstrap_mean_ci(b, "tip_pct", ["day", "time"], ["bill_id"], replicates, seed)


def tips_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of tip percentage per day."""
    return chartstats.box_stats(bills(spark, data_dir), "tip_pct", ["day"]).select(
        "day", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


def tips_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of tip percentage."""
    return chartstats.histogram(bills(spark, data_dir), "tip_pct", bins)


def tips_kernel_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of tip percentage on an even grid."""
    return chartstats.kernel_density(bills(spark, data_dir), "tip_pct", points)


def tips_regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of tip on bill amount, with r squared."""
    return chartstats.regression_line(read_table(spark, data_dir, "tips"), "total_bill", "tip")


def tips_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summaries of total_bill, tip and size; count, unique, top and freq of the text columns."""
    t = read_table(spark, data_dir, "tips")
    num = numeric_summary(t, ["total_bill", "tip", "size"]).select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
        F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("freq"),
    )
    txt = text_summary(t, ["smoker", "day", "time"]).select(
        "column_name", "count", *[F.lit(None).cast("double").alias(c) for c in
                                  ["mean", "std", "min", "q25", "q50", "q75", "max"]],
        "unique", "top", "freq",
    )
    return num.unionByName(txt)


def tips_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip percentage standardised within the day, and the bill minus the day's mean bill."""
    b = bills(spark, data_dir)
    per_day = b.groupBy("day").agg(
        F.avg("tip_pct").alias("m"), F.stddev_samp("tip_pct").alias("s"), F.avg("total_bill").alias("mb")
    )
    j = b.join(per_day, "day")
    return j.select(
        "bill_id", "day",
        F.when(F.col("s") != 0, (F.col("tip_pct") - F.col("m")) / F.col("s")).alias("z"),
        (F.col("total_bill") - F.col("mb")).alias("bill_demeaned"),
    )


def tips_fillna_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tips filled with the mean tip of the same (normalised) day."""
    b = bills(spark, data_dir)
    per_day = b.groupBy("day").agg(F.avg("tip").alias("day_mean"))
    return b.join(per_day, "day").select(
        "bill_id", "day", F.coalesce("tip", "day_mean").alias("tip_filled"), F.col("tip").isNull().alias("filled")
    )


def boosted_regressor(spark: SparkSession, data_dir: str, seed: int = 42, holdout: float = 0.2) -> DataFrame:
    """Gradient-boosted regression trees (squared loss) predicting the tip.

    Bills without a tip are scored; the rest are split by a seeded hash into fit
    and holdout rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    b = bills(spark, data_dir).withColumn("u", hash_uniform(seed, "bill_id"))
    b = b.withColumn("set", F.when(F.col("tip").isNull(), "score").when(F.col("u") < holdout, "holdout").otherwise("fit"))
    b = b.withColumn("size_d", F.col("size").cast("double"))
    cats = ["day", "time", "smoker"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["total_bill", "size_d"] + [f"{c}_oh" for c in cats],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(GBTRegressor(labelCol="tip", featuresCol="features", maxIter=40, maxDepth=3, stepSize=0.1,
                               subsamplingRate=0.8, lossType="squared", seed=seed))
    model = Pipeline(stages=stages).fit(b.where(F.col("set") == "fit"))
    scored = model.transform(b.where(F.col("set") != "fit"))
    return scored.select("bill_id", "set", F.col("prediction").alias("pred"))


#: The dialects in which bills are delivered, by folder, as ``read_dialect`` takes them.
BILL_DIALECTS = {
    "notes": {"sep": ";", "skip_lines": (1, 2, 3, 4)},  # the second line is the header
    "plain": {"sep": "::"},
    "tokens": {"sep": "|", "skip_lines": (1,), "null_tokens": {"tip": "-", "smoker": "NA"}},
}


def read_bill_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """All bills delivered below ``folder``, which holds one folder per dialect."""
    schema = StructType.fromDDL(SCHEMAS["tips"])
    return reduce(DataFrame.union, (read_dialect(spark, f"{folder}/{name}", schema, **how) for name, how in BILL_DIALECTS.items()))


WEEK = ["Mon", "Tue", "Wed", "Thur", "Fri", "Sat", "Sun"]


def bill_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills made ready for modelling: recoded days, missing values filled or flagged, repeated contents marked.

    Bills of under one dollar are left out, as are those with fewer than three of amount, tip, smoker and day.
    A tip of 0 counts as missing; a missing smoker is taken as 'No' at lunch and 'Yes' at dinner.
    """
    raw = bills(spark, data_dir).drop("tip_pct").where("total_bill >= 1")
    known = clean.dropna_rows(clean.replace_values(raw, "tip", {0.0: None}), thresh=3, subset=["total_bill", "tip", "smoker", "day"])
    days = clean.map_values(known, "day", {"Thur": "weekday", "Fri": "weekday", "Sat": "weekend", "Sun": "weekend"}, "day_kind")
    flagged = clean.null_flags(days, ["tip", "smoker"])
    filled = clean.fillna_group_value(flagged, "smoker", "time", {"Lunch": "No", "Dinner": "Yes"})
    marked = clean.flag_duplicates(filled, ["total_bill", "tip", "smoker", "day", "time", "size"], ["bill_id"], "repeated")
    return marked.select("bill_id", "total_bill", "tip", "smoker", "day_kind", "tip_isnull", "smoker_isnull", "repeated")


def guests_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests served on every day of the week, days without bills included; takeaways (parties of one) are left out."""
    guests = repeat_rows(drop_labels(bills(spark, data_dir), "size", [1]), "size")
    return category_counts(guests, "day", WEEK).select("day", F.col("count").alias("guests"))
