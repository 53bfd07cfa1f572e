"""Delivery audit of a change topic: what was sent against what arrived."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.times import utc_hour
from lockstep.operators.sequence import previous_within


def _null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def missing_messages(sent: DataFrame, received: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sent rows equal to no received row on ``cols`` (nulls equal). One received copy covers
    any number of equal sent rows; repeated sent rows each stay."""
    recv = received.select(*cols).distinct()
    return sent.join(recv, _null_safe_equal(sent, recv, cols), "left_anti")


def compare_positions(sent: DataFrame, received: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pair numbered messages on ``(partition, position)``: 'match' when all ``cols`` are equal
    (nulls equal), 'differs' otherwise, 'sent_only' or 'received_only' when unpaired."""
    s = sent.select("partition", "position", F.struct(*cols).alias("_s"))
    r = received.select("partition", "position", F.struct(*cols).alias("_r"))
    pairs = s.join(r, ["partition", "position"], "full_outer")
    status = (
        F.when(F.col("_r").isNull(), F.lit("sent_only"))
        .when(F.col("_s").isNull(), F.lit("received_only"))
        .when(F.col("_s").eqNullSafe(F.col("_r")), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return pairs.select("partition", "position", status.alias("status"))


def drop_redeliveries(messages: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Messages that are not copies: a copy has an earlier message (by timestamp, partition,
    offset) with equal key and value bytes that arrived at most ``within_seconds`` before it.

    Only the immediately preceding equal message needs checking, because it is the latest of
    the earlier ones. One message may be redelivered very many times, so the previous copy is
    found with ``previous_within``, which never puts a whole group of copies in one task.
    """
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    linked = previous_within(messages, ["key", "value"], order, ["timestamp"])
    gap = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("prev_timestamp"))
    is_copy = F.col("prev_timestamp").isNotNull() & (gap <= F.lit(within_seconds * 1_000_000))
    return linked.where(~is_copy).drop("prev_timestamp")


def latency_by_hour(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of log time: message count and approximate 50th, 95th and 99th percentile
    of ``latency_ms``. ``percentile_approx`` keeps a bounded summary per hour (rank error at
    most 1/accuracy of the count) and merges summaries map-side."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return messages.groupBy(utc_hour(F.col("log_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")
    ).select("hour", "messages", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
             F.col("_q")[2].alias("p99_ms"))
