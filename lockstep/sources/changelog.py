"""Trigger change logs and the change feed built from them.

The after log holds new images (INSERT, UPDATE), the before log old images (UPDATE, DELETE).
Deletes only reach the before log, so the feed is the after log plus the before log's deletes.
Feed order is ``(log_timestamp, before-log rows first, log_id)``: an update writes one row to
each log with the same time, and a delete followed by a re-insert at the same time must apply
the delete first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.contracts import CHANGE_STATES, DELETE, LOG_COLUMNS

AFTER, BEFORE = "after", "before"


def change_feed(after: DataFrame, before: DataFrame) -> DataFrame:
    """``source_log`` plus the eight log columns; nothing is deduplicated."""
    a = after.select(F.lit(AFTER).alias("source_log"), *LOG_COLUMNS)
    b = before.where(F.col("state") == DELETE).select(F.lit(BEFORE).alias("source_log"), *LOG_COLUMNS)
    return a.unionByName(b)


def feed_rank(source_log: Column) -> Column:
    """0 for before-log rows, 1 for after-log rows: the tie-break inside one timestamp."""
    return F.when(source_log == BEFORE, F.lit(0)).otherwise(F.lit(1))


def feed_order(df: DataFrame) -> list[Column]:
    """The feed order columns of a feed DataFrame."""
    return [F.col("log_timestamp"), feed_rank(F.col("source_log")), F.col("log_id")]


def known_states(feed: DataFrame) -> DataFrame:
    """Feed rows whose state is exactly INSERT, UPDATE or DELETE."""
    return feed.where(F.col("state").isin(*CHANGE_STATES))


def changes_since(log: DataFrame, cursor: tuple[datetime, int] | None) -> DataFrame:
    """Log rows strictly after the cursor ``(t, n)``: later time, or the same time and a greater
    log id; every row when there is no cursor. The filter is on the raw columns, so it reaches
    the scan (parquet row-group statistics, or the database through JDBC)."""
    if cursor is None:
        return log
    t, n = cursor
    ts = F.col("log_timestamp")
    return log.where((ts > F.lit(t)) | ((ts == F.lit(t)) & (F.col("log_id") > F.lit(n))))
