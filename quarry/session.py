"""Session helpers: building a session and choosing where jobs write.

Jobs that persist intermediate tables write below a shared folder, which comes
from the session: ``quarry.output.dir`` if set, otherwise a ``quarry`` folder
under ``spark.checkpoint.dir``, otherwise one under the SQL warehouse. All three
are folders that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "quarry.output.dir"


def build_session(app_name: str = "quarry", master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Return a session tuned for these jobs (AQE on, UI off, UTC clock)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return shared.rstrip("/") + "/quarry"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; keep the cluster's if it names one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    The result survives lost executors and is not computed again by later jobs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or delete folders."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
