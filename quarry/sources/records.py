"""Delimited text with notes between its lines and line breaks inside its values.

Spark reads such files line by line, in blocks spread over tasks. Lines get their
position in the file from the line counts of the blocks before theirs, and are put
together again where a quoted value runs over several of them, even across blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import stored

_BLOCK = ["file", "block"]


def _over_earlier_blocks(value: Column) -> Column:
    return value.over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, line, text`` of every line below ``path``; ``line`` counts from 1 in its file.

    Lines end with a line feed only, so a carriage return stays part of the text.
    """
    lines = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("text")))
    blocks = lines.groupBy(*_BLOCK).agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        *_BLOCK, (F.coalesce(_over_earlier_blocks(F.sum("n")), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, _BLOCK).select(*_BLOCK, (F.col("id") + F.col("shift")).alias("line"), "text")


def read_records(spark: SparkSession, path: str, skip_lines: Sequence[int] = (), quote: str = '"') -> DataFrame:
    """``file, line, record``: each record's text, line breaks inside quotes included, and its first line.

    ``skip_lines`` of every file, counted from 1, belong to no record. A quote inside a quoted
    value is doubled, and values without quotes hold none.
    """
    lines = read_lines(spark, path).where(~F.col("line").isin(list(skip_lines))).withColumn(
        "quotes", F.length("text") - F.length(F.replace("text", F.lit(quote), F.lit(""))))
    before = lines.groupBy(*_BLOCK).agg(F.sum("quotes").alias("quotes")).select(
        *_BLOCK, F.coalesce(_over_earlier_blocks(F.sum("quotes")), F.lit(0)).alias("before"))
    so_far = Window.partitionBy(*_BLOCK).orderBy("line")
    earlier = F.coalesce(F.sum("quotes").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = lines.join(before, _BLOCK).withColumn("begins", (F.col("before") + earlier) % 2 == 0)
    starts = stored(starts.withColumn("first", F.last(F.when(F.col("begins"), F.col("line")), ignorenulls=True).over(so_far)))

    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    carried = starts.groupBy(*_BLOCK).agg(F.max("first").alias("last")).select(
        *_BLOCK, _over_earlier_blocks(F.max("last")).alias("carried"))
    parts = starts.where(~whole).join(carried, _BLOCK).groupBy("file", F.coalesce("first", "carried").alias("line")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("line").alias("at"), "text"))).alias("parts"))
    return starts.where(whole).select("file", "line", F.col("text").alias("record")).union(
        parts.select("file", "line", F.array_join("parts.text", "\n")))


def read_dialect(spark: SparkSession, path: str, schema: StructType, sep: str = ",", skip_lines: Sequence[int] = (),
                 null_tokens: Mapping[str, str] | None = None, quote: str = '"') -> DataFrame:
    """Typed rows of the delimited files below ``path``, whose fields are those of ``schema`` in order.

    ``skip_lines`` are notes and headers (see ``read_records``). An empty field without quotes is
    null, one in quotes an empty text; ``null_tokens`` gives columns a text that means null there
    only. A value that doesn't fit its column's type is an error.
    """
    texts = ", ".join(f"`{field.name}` string" for field in schema)
    options = {"sep": sep, "quote": quote, "escape": quote, "nullValue": "\0", "emptyValue": "", "mode": "FAILFAST", "multiLine": "true"}
    rows = read_records(spark, path, skip_lines, quote).select(F.from_csv("record", texts, options).alias("r")).select("r.*")
    tokens = null_tokens or {}

    def value(name: str):
        text = F.col(f"`{name}`")
        return F.when(text != tokens[name], text) if name in tokens else text

    return rows.select(*(value(field.name).cast(field.dataType).alias(field.name) for field in schema))
