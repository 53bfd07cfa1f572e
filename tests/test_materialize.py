"""A materialized result keeps its rows when the shuffle files behind it are dropped."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from lockstep.workspace import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}


def test_shuffle_files_are_dropped_with_the_write(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    kept = materialize(counts)
    assert shuffle_files(spark) - before
    before = shuffle_files(spark)
    dropped = materialize(counts.where("key > 2"), drop_shuffles=True)
    until = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert sorted(dropped.collect()) == sorted(r for r in kept.collect() if r["key"] > 2)
