"""Daily loads merged into the customer-day table: late days and stopped runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.streaming import purchases

SCHEMA = "cust_id long, order_date int, qty long, amt double, loaded_at timestamp_ntz"


def log(spark, days):
    return spark.createDataFrame([(1, 20210100 + d, d, 1.0, dt.datetime(2021, 1, d)) for d in days], SCHEMA)


def totals(table):
    return {r.day.day: r.qty for r in table.collect()}


def test_a_new_day_between_merged_days_is_merged(spark):
    root = run_dir(spark, "merge-late")
    purchases.merge_loads(spark, log(spark, [1, 2, 5]), root)
    assert totals(purchases.merge_loads(spark, log(spark, [1, 2, 3, 5]), root)) == {1: 1, 2: 2, 3: 3, 5: 5}


def test_a_run_stopped_before_its_commit_counts_nothing_twice(spark, monkeypatch):
    root = run_dir(spark, "merge-stop")
    purchases.merge_loads(spark, log(spark, [1]), root)
    write = purchases._write_version

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(purchases, "_write_version", stop)
    with pytest.raises(RuntimeError):
        purchases.merge_loads(spark, log(spark, [1, 2]), root)
    monkeypatch.undo()
    assert totals(purchases.merge_loads(spark, log(spark, [1, 2]), root)) == {1: 1, 2: 2}


def test_a_backlog_rewrites_the_table_once(spark):
    root = run_dir(spark, "merge-backlog")
    assert totals(purchases.merge_loads(spark, log(spark, [1, 2, 3, 4]), root, loads_per_commit=1)) == {d: d for d in range(1, 5)}
    written = [spark.read.parquet(f"{root}/customer_day/{name}").count() for _, name in sorted(purchases._versions(spark, f"{root}/customer_day").items())]
    assert written == [1, 1, 1, 4]


def test_a_run_stopped_between_commits_resumes(spark, monkeypatch):
    root = run_dir(spark, "merge-resume")
    write, days = purchases._write_version, log(spark, [1, 2, 2, 3])

    def stop(rows, folder, version):
        if version == 3:
            raise RuntimeError("stopped")
        return write(rows, folder, version)

    monkeypatch.setattr(purchases, "_write_version", stop)
    with pytest.raises(RuntimeError):
        purchases.merge_loads(spark, days, root, loads_per_commit=1)
    monkeypatch.undo()
    assert totals(purchases.merge_loads(spark, log(spark, [1, 2]), root)) == {1: 1, 2: 2}
    assert totals(purchases.merge_loads(spark, days, root)) == {1: 1, 2: 2, 3: 3}


def test_a_batch_of_the_stream_writes_only_updated_totals(spark):
    root = run_dir(spark, "stream-updates")
    for days in ([1, 2], [2, 3]):  # the second file repeats a record of the first one
        log(spark, days).unionByName(log(spark, [1]).withColumn("qty", F.lit(10 * len(days) + days[0]).cast("long"))).coalesce(1).write.mode(
            "append").parquet(f"{root}/source")
    purchases.customer_day_totals_stream(spark, f"{root}/source", f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    assert totals(purchases.read_day_totals(spark, f"{root}/sink")) == {1: 1 + 21 + 22, 2: 2, 3: 3}
    second = purchases._versions(spark, f"{root}/sink")[1]
    assert {1, 3} == set(totals(spark.read.parquet(f"{root}/sink/{second}")))
