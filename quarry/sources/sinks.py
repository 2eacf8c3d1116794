"""Sinks: Parquet tables, partitioned stores, delimited text, JSON and named tables.

Each writer returns what a later step needs to read the data back, and every
read-back passes an explicit schema, so types survive the round trip.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet (optionally one folder per value of ``partition_by``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Persist ``df`` and return it read back from storage (this also cuts the lineage)."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CSV_OPTIONS = {"header": "true", "sep": "|", "nullValue": "NULL", "emptyValue": ""}


def write_delimited(df: DataFrame, path: str, options: dict | None = None) -> str:
    opts = dict(CSV_OPTIONS, **(options or {}))
    df.write.options(**opts).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, options: dict | None = None) -> DataFrame:
    opts = dict(CSV_OPTIONS, **(options or {}))
    return spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(path)


def write_json_records(df: DataFrame, path: str, keep_nulls: bool = True) -> str:
    """One JSON object per row; NULL fields are written as ``null`` when ``keep_nulls``."""
    df.write.option("ignoreNullFields", str(not keep_nulls).lower()).json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def save_named_table(df: DataFrame, name_hint: str, location: str) -> str:
    """Create a typed named Parquet table at ``location``, append ``df`` and return its name."""
    spark = df.sparkSession
    name = f"{name_hint}_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    df.write.insertInto(name)
    return name
