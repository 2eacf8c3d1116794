"""Parsing of whitespace-separated purchase text drops.

A drop is a set of text files; each line should hold a customer id, a
``yyyyMMdd`` date, a quantity and an amount, separated by runs of spaces and/or
tabs. Parsing is pure column expressions (``split`` plus regex checks), so it
runs in the scan's codegen stage with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import strip_all, yyyymmdd_to_date

# Amount tokens that stand for a missing amount (case matters).
NULL_AMOUNT_TOKENS = ["NA", "-", "n/a", "NULL"]

DIGITS = r"^[0-9]+$"
DATE8 = r"^[0-9]{8}$"
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file_name, line_no, line)`` with 1-based line numbers.

    Each file is read whole (``wholetext``) so numbering is exact per file;
    files are split across tasks, lines of one file are not.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    lines = files.select(
        "file_name", F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("pos", "line")
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Typed purchase records from ``(file_name, line_no, line)``.

    Blank lines are dropped. Every other line gives one row; ``bad`` is true
    when the line does not have exactly the four valid fields, and then all
    four values are NULL.
    """
    trimmed = strip_all("line")
    fields = F.split(trimmed, r"[ \t]+")
    f = [F.get(F.col("f"), i) for i in range(4)]
    amt_null = f[3].isin(*NULL_AMOUNT_TOKENS)
    cust = F.when(f[0].rlike(DIGITS), f[0].try_cast("long"))
    day = F.when(f[1].rlike(DATE8), yyyymmdd_to_date(f[1]))
    qty = F.when(f[2].rlike(INTEGER), f[2].try_cast("long"))
    amt_ok = amt_null | f[3].rlike(DECIMAL)
    good: Column = (F.size("f") == 4) & cust.isNotNull() & day.isNotNull() & qty.isNotNull() & amt_ok
    parsed = (
        lines.withColumn("t", trimmed)
        .where(F.col("t") != "")
        .withColumn("f", fields)
        .withColumn("good", F.coalesce(good, F.lit(False)))
    )
    return parsed.select(
        "file_name",
        "line_no",
        F.when(F.col("good"), cust).alias("cust_id"),
        F.when(F.col("good"), f[1].cast("int")).alias("order_date"),
        F.when(F.col("good"), qty).alias("qty"),
        F.when(F.col("good") & ~amt_null, f[3].try_cast("double")).alias("amt"),
        (~F.col("good")).alias("bad"),
        "line",
    )
