"""The relay cursor over a change log: the greatest ``(log_timestamp, log_id)`` polled so far."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def advance_cursor(poll: DataFrame, previous: tuple[datetime, int] | None) -> DataFrame:
    """One row ``(cursor_ts, cursor_id)``: the poll's greatest timestamp and the greatest log id
    at that timestamp, or the previous cursor when the poll is empty. A global ``max`` of a
    struct, so the poll is reduced map-side and never gathered."""
    top = poll.agg(F.max(F.struct("log_timestamp", "log_id")).alias("c"))
    prev_ts = F.lit(previous[0] if previous else None).cast("timestamp")
    prev_id = F.lit(previous[1] if previous else None).cast("bigint")
    return top.select(
        F.coalesce(F.col("c.log_timestamp"), prev_ts).alias("cursor_ts"),
        F.coalesce(F.col("c.log_id"), prev_id).alias("cursor_id"),
    )
