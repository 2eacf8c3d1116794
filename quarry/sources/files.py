"""File readers and stores: delimited text in its common dialects, JSON, XML,
Parquet stores with pruned range reads, and named tables queried with SQL.

Every reader takes an explicit schema (inference is an opt-in), so a job's types
never depend on the sampled data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Tokens read as missing by default, besides the empty field.
DEFAULT_NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "n/a", "nan", "null", "-NaN", "-nan", "#N/A"]


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             sep: str = ",", quote: str = '"', escape: str = "\\", line_sep: str | None = None,
             encoding: str = "UTF-8", comment: str | None = None) -> DataFrame:
    """Delimited text (multi-character separators allowed) with a header or supplied names."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("quote", quote)
    reader = reader.option("escape", escape).option("encoding", encoding)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if comment:
        reader = reader.option("comment", comment)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def whitespace_scan(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str] | None = None,
                    header: bool = False) -> DataFrame:
    """Fields separated by runs of white space; values are cast with ``try_cast`` (bad -> NULL).

    With ``header``, the first line of every file is left out.
    """
    # One column per line: the separator is a character that text files do not hold.
    whole = spark.read.schema("value string").csv(path, sep="\x01", quote="", escape="", header=header)
    lines = whole.select(F.regexp_replace("value", r"^\s+|\s+$", "").alias("line"))
    lines = lines.where(F.col("line") != "")
    parts = F.split(F.col("line"), r"\s+")
    cols = []
    for i, n in enumerate(names):
        v = F.get(parts, i)
        cols.append(v.try_cast(types[i]).alias(n) if types else v.alias(n))
    return lines.select(*cols)


def apply_null_tokens(df: DataFrame, tokens: Sequence[str] | Mapping[str, Sequence[str]] = DEFAULT_NULL_TOKENS,
                      casts: Mapping[str, str] | None = None) -> DataFrame:
    """Turn missing-value tokens into NULL, globally or per column, then cast.

    Read the text columns as strings first; ``tokens`` is either one list for every
    column or a ``{column: tokens}`` mapping added to the empty field.
    """
    out = []
    for c in df.columns:
        toks = tokens.get(c, [""]) if isinstance(tokens, Mapping) else tokens
        v = F.when(F.col(c).cast("string").isin(*toks), F.lit(None)).otherwise(F.col(c)) if toks else F.col(c)
        if casts and c in casts:
            v = v.try_cast(casts[c])
        out.append(v.alias(c))
    return df.select(*out)


def json_scan(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """JSON records (one per line, or whole files with ``multiline``) with an explicit schema."""
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def json_flatten(df: DataFrame, column: str, schema: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse a JSON text column holding an array of objects into one row per element."""
    parsed = df.select("*", F.inline(F.from_json(F.col(column), schema))).drop(column)
    return parsed.select(*fields) if fields else parsed


def xml_scan(spark: SparkSession, path: str, row_tag: str, schema: StructType | str,
             skip: Sequence[str] = ()) -> DataFrame:
    """Repeated XML elements as rows, children as typed columns, with a skip list."""
    df = spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)
    return df.drop(*skip)


def store_write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Save a table with its types (Parquet), optionally one folder per partition value."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def store_read(spark: SparkSession, path: str, schema: StructType | str, where=None) -> DataFrame:
    """Read a stored table back; a predicate on partition columns prunes folders and other
    predicates are pushed into the Parquet scan."""
    df = spark.read.schema(schema).parquet(path)
    return df.where(where) if where is not None else df


def table_scan(spark: SparkSession, sql: str) -> DataFrame:
    """A query over named tables, with its column names."""
    return spark.sql(sql)


def range_source(spark: SparkSession, start: float, stop: float, num: int | None = None, step: float = 1.0,
                 name: str = "x") -> DataFrame:
    """Evenly spaced values: ``num`` points from start to stop inclusive, or every ``step`` below stop."""
    if num is not None:
        width = (stop - start) / (num - 1) if num > 1 else 0.0
        return spark.range(num).select((F.lit(start) + F.col("id") * width).alias(name))
    n = math.ceil((stop - start) / step)
    return spark.range(max(n, 0)).select((F.lit(start) + F.col("id") * step).alias(name))


def random_source(spark: SparkSession, n: int, seed: int, kind: str = "uniform", low: float = 0.0,
                  high: float = 1.0, name: str = "x") -> DataFrame:
    """Repeatable random column of ``n`` rows: uniform or integer in [low, high), or normal
    with mean ``low`` and standard deviation ``high`` (Box-Muller). Draws come from hashes
    of the row id, not from task order."""
    from quarry.functions.columns import hash_uniform

    ids = spark.range(n)
    u1 = hash_uniform(seed, "id")
    if kind == "uniform":
        return ids.select("id", (F.lit(low) + u1 * (high - low)).alias(name))
    if kind == "integer":
        return ids.select("id", F.floor(F.lit(low) + u1 * (high - low)).cast("long").alias(name))
    if kind == "normal":
        u2 = hash_uniform(seed + 1, "id")
        z = F.sqrt(-2.0 * F.log(F.greatest(u1, F.lit(1e-300)))) * F.cos(2.0 * 3.141592653589793 * u2)
        return ids.select("id", (F.lit(low) + z * high).alias(name))
    raise ValueError(f"unknown kind {kind!r}")


def grid_source(spark: SparkSession, rows: int, cols: int, kind: str = "identity") -> DataFrame:
    """Coordinate grids ``(i, j, v)``: identity, checkerboard, border, row ramp or sub-diagonal."""
    g = spark.range(rows * cols).select((F.col("id") / cols).cast("long").alias("i"),
                                        F.pmod("id", F.lit(cols)).alias("j"))
    i, j = F.col("i"), F.col("j")
    v = {
        "identity": (i == j).cast("int"),
        "checkerboard": F.pmod(i + j, F.lit(2)).cast("int"),
        "border": ((i == 0) | (j == 0) | (i == rows - 1) | (j == cols - 1)).cast("int"),
        "ramp": j.cast("int"),
        "subdiagonal": F.when(i == j + 1, i).otherwise(0).cast("int"),
    }[kind]
    return g.withColumn("v", v)
