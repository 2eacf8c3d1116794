"""Incremental processing of the purchase log as it arrives.

* ``running_record_counts`` - a Structured Streaming count of raw records per
  customer over arriving files (complete mode), checkpointed so a restart
  resumes without loss or double counting.
* ``customer_day_totals_stream`` - streaming customer-day totals with late rows:
  de-duplication and sums keyed by the order day, a 121-day event-time
  watermark bounding the state; ``foreachBatch`` adds the updated totals to a sink
  table, where the newest row of a key counts.
* ``merge_loads`` - batch upserts of daily loads into a customer-day table with a
  store of merged record keys and a commit log, so re-running a load is
  harmless and a stopped run resumes at the first load not merged.

Sink tables are folders of versions ``v=<n>.<attempt>``, each written once; readers
take complete ones only, so a half-written version is never read and nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import yyyymmdd_to_date
from quarry.plans.purchases import fixed_parts
from quarry.sources.tables import SCHEMAS

RECORD_KEY = ["cust_id", "order_date", "qty", "amt"]
DAY_TABLE_SCHEMA = "cust_id BIGINT, day DATE, qty BIGINT, amt DOUBLE"


# ---------------------------------------------------------------- versioned tables
# A version is written once into a new folder ``v=<n>.<attempt>``; it counts only when
# its ``_SUCCESS`` marker exists. A retried write takes a new attempt name, so nothing
# is ever overwritten or removed, and readers take the highest complete version.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete_children(spark: SparkSession, root: str) -> list[str]:
    """Names of the child folders of ``root`` that hold a ``_SUCCESS`` marker."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Complete versions of a table: version number -> folder name."""
    out = {}
    for name in _complete_children(spark, root):
        if name.startswith("v="):
            n = int(name[2:].split(".")[0])
            out.setdefault(n, name)
    return out


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The highest complete version of a versioned table, or None when there is none."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/{versions[max(versions)]}")


def read_day_totals(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest row of every customer-day among all complete versions, or None when there is none."""
    versions = _versions(spark, root)
    if not versions:
        return None
    rows = spark.read.schema(DAY_TABLE_SCHEMA).parquet(*(f"{root}/{name}" for name in versions.values())).withColumn(
        "version", F.regexp_extract("_metadata.file_path", r"/v(?:=|%3D)(\d+)\.[^/]*/[^/]*$", 1).cast("int"))
    return rows.repartition(*fixed_parts(rows), "cust_id", "day").groupBy("cust_id", "day").agg(
        F.max_by("qty", "version").alias("qty"), F.max_by("amt", "version").alias("amt"))


def _write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one version and return its folder's name."""
    name = f"v={version:08d}.{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{root}/{name}")
    return name


# ---------------------------------------------------------------- running counts

def running_record_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_trigger: int = 1) -> StreamingQuery:
    """Start a stream counting raw records per customer over the files arriving in ``source``.

    Each micro-batch (at most ``files_per_trigger`` new files) emits the complete
    counts, which replace the sink's content as a new version numbered by the batch.
    """
    stream = spark.readStream.schema(SCHEMAS["purchase_log"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    counts = stream.groupBy("cust_id").agg(F.count(F.lit(1)).alias("records"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, sink, batch_id)

    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


# ---------------------------------------------------------------- customer-day totals

def customer_day_totals_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               lateness: str = "121 days", files_per_trigger: int = 1) -> StreamingQuery:
    """Start a stream of customer-day totals over purchase files arriving in load order.

    Copies of a record are dropped with state kept until the watermark passes its
    order day; totals are then kept per (customer, order day). Rows arriving
    within ``lateness`` of the newest order day still count. Each batch writes the totals
    that it updated, and no others; ``read_day_totals`` returns the whole table.
    """
    stream = spark.readStream.schema(SCHEMAS["purchase_log"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    valid = stream.withColumn("day", yyyymmdd_to_date("order_date")).where(F.col("day").isNotNull())
    valid = valid.withColumn("event_ts", F.col("day").cast("timestamp")).withWatermark("event_ts", lateness)
    unique = valid.dropDuplicates(RECORD_KEY + ["event_ts"])
    totals = unique.groupBy("cust_id", "event_ts").agg(
        F.sum("qty").alias("qty"), F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amt")
    ).select("cust_id", F.to_date("event_ts").alias("day"), "qty", "amt")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in _versions(spark, sink):
            _write_version(batch, sink, batch_id)

    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(upsert).trigger(availableNow=True).start())


# ---------------------------------------------------------------- batch merges of daily loads

def load_dates(log: DataFrame) -> list:
    """Calendar dates of ``loaded_at`` present in the log, in order (one per load; a calendar-sized list)."""
    return [r[0] for r in log.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def merge_loads(spark: SparkSession, log: DataFrame, root: str, loads_per_commit: int = 32) -> DataFrame | None:
    """Merge the log's daily loads, in date order, into the customer-day table under ``root``.

    The valid records not merged before (NULL equals NULL) are looked up once per run, and each
    belongs to the first load that has it. A commit sums those of up to ``loads_per_commit``
    loads per (customer, day). The last one of a run adds all sums to the table and writes it
    anew; the others only write their own. The commit, written last, names every load date it
    merged and the folders it wrote. Only what a commit names is ever read again, so a run
    stopped at any point leaves nothing behind that counts, and later runs merge exactly the
    missing dates, new ones between old ones included. Returns the table, or None before any load.
    """
    commits, records, table = (f"{root}/{name}" for name in ("_commits", "records", "customer_day"))
    done = _commits(spark, commits)
    merged = {day for c in done for day in c.loads}
    pending = [day for day in load_dates(log) if day not in merged]
    groups = [pending[start:start + loads_per_commit] for start in range(0, len(pending), loads_per_commit)]
    if groups:
        parts = fixed_parts(log)
        attempt = uuid.uuid4().hex
        _new_records(spark, log, groups, [f"{records}/{c.records}" for c in done], parts).write.partitionBy("part").parquet(f"{records}/{attempt}")
    for number, group in enumerate(groups):
        folder, whole = f"{attempt}/part={number}", number == len(groups) - 1
        # A load that only repeats records has no folder.
        added = spark.read.schema(f"{RECORD_SCHEMA}, part INT").parquet(f"{records}/{attempt}").where(F.col("part") == number).groupBy(
            "cust_id", yyyymmdd_to_date("order_date").alias("day")
        ).agg(F.sum("qty").alias("qty"), F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amt"))
        if whole and done:
            added = _summed(_sums(spark, table, done).unionByName(added), parts)
        version = len(done) + 1
        written = _write_version(added, table, version)
        spark.createDataFrame([(version, group, folder, written, whole)], COMMIT_SCHEMA).coalesce(1).write.json(f"{commits}/{uuid.uuid4().hex}")
        done = _commits(spark, commits)
    if not done:
        return None
    sums = _sums(spark, table, done)
    return sums if done[-1].whole is not False else _summed(sums, fixed_parts(sums))


RECORD_SCHEMA = "cust_id BIGINT, order_date INT, qty BIGINT, amt DOUBLE"
COMMIT_SCHEMA = "version INT, loads ARRAY<DATE>, records STRING, folder STRING, whole BOOLEAN"


def _new_records(spark: SparkSession, log: DataFrame, groups: list[list], seen: list[str], parts: list[int]) -> DataFrame:
    """Each valid record of the load dates in ``groups`` that isn't in the folders ``seen``, and the first group that has it (``part``)."""
    part_of = spark.createDataFrame([(day, i) for i, group in enumerate(groups) for day in group], "load DATE, part INT")
    loads = log.where(yyyymmdd_to_date("order_date").isNotNull()).join(F.broadcast(part_of), F.to_date("loaded_at") == F.col("load"))
    fresh = loads.select(*RECORD_KEY, "part").repartition(*parts, "cust_id", "order_date").groupBy(*RECORD_KEY).agg(F.min("part").alias("part"))
    if not seen:
        return fresh
    known = spark.read.schema(RECORD_SCHEMA).parquet(*seen)
    return fresh.join(known, [fresh[c].eqNullSafe(known[c]) for c in RECORD_KEY], "left_anti")


def _commits(spark: SparkSession, commits: str) -> list[Row]:
    """All complete commits in order: load dates, record folder, table folder and whether that holds the whole table."""
    names = _complete_children(spark, commits)
    if not names:
        return []
    return spark.read.schema(COMMIT_SCHEMA).json([f"{commits}/{n}" for n in names]).orderBy("version").collect()


def _sums(spark: SparkSession, table: str, done: list[Row]) -> DataFrame:
    """The last whole table and the sums of the commits after it."""
    last = max((i for i, c in enumerate(done) if c.whole is not False), default=0)
    return spark.read.schema(DAY_TABLE_SCHEMA).parquet(*(f"{table}/{c.folder}" for c in done[last:]))


def _summed(sums: DataFrame, parts: list[int]) -> DataFrame:
    return sums.repartition(*parts, "cust_id", "day").groupBy("cust_id", "day").agg(F.sum("qty").alias("qty"), F.sum("amt").alias("amt"))
