"""Change capture from two keyed snapshots of a table.

Spark has no row triggers, so inserts, updates and deletes are derived by comparing an old and
a new snapshot on the key: a key only in the new one is an INSERT, only in the old one a DELETE,
and in both with any other field different (nulls equal, text exact) an UPDATE. This yields net
changes only. A snapshot must have one row per key: exact copies are collapsed, conflicting
rows make the job fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.contracts import DELETE, INSERT, UPDATE, USER_FIELDS


def unique_rows(rows: DataFrame, key: str = "user_id", fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """One row per non-null key; exact copies collapse, and two different rows for one key
    raise an error when the job runs.

    One aggregation both deduplicates and checks: the smallest and greatest row of each key must
    be equal. min and max combine map-side, so a key with many copies costs no skew.
    """
    values = [f for f in fields if f != key]
    row = F.struct(*[F.col(f) for f in values])
    agg = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    checked = agg.where(
        F.when(conflict, F.raise_error(F.concat(F.lit(f"conflicting rows for {key} "), F.col(key).cast("string"))))
        .otherwise(F.lit(True))
    )
    return checked.select(key, *[F.col("_lo")[f].alias(f) for f in values])


def snapshot_at(snapshots: DataFrame, taken_at: datetime, fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """The snapshot taken at ``taken_at``, one row per user (see ``unique_rows``)."""
    return unique_rows(snapshots.where(F.col("taken_at") == F.lit(taken_at)), "user_id", fields)


def _differs(fields: Sequence[str]) -> Column:
    return ~F.struct(*[F.col(f"o.{f}") for f in fields]).eqNullSafe(F.struct(*[F.col(f"n.{f}") for f in fields]))


def _paired(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    return old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")


def capture_after_images(
    old: DataFrame, new: DataFrame, at: datetime, key: str = "user_id", fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """New images of inserted and updated keys, ``state`` and ``log_timestamp = at``."""
    values = [f for f in fields if f != key]
    pairs = _paired(old, new, key).where(F.col(f"n.{key}").isNotNull())
    state = F.when(F.col(f"o.{key}").isNull(), F.lit(INSERT)).when(_differs(values), F.lit(UPDATE))
    return pairs.select(*[F.col(f"n.{f}").alias(f) for f in fields], state.alias("state")).where(
        F.col("state").isNotNull()
    ).withColumn("log_timestamp", F.lit(at).cast("timestamp"))


def capture_before_images(
    old: DataFrame, new: DataFrame, at: datetime, key: str = "user_id", fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Old images of updated and deleted keys, ``state`` and ``log_timestamp = at``."""
    values = [f for f in fields if f != key]
    pairs = _paired(old, new, key).where(F.col(f"o.{key}").isNotNull())
    state = F.when(F.col(f"n.{key}").isNull(), F.lit(DELETE)).when(_differs(values), F.lit(UPDATE))
    return pairs.select(*[F.col(f"o.{f}").alias(f) for f in fields], state.alias("state")).where(
        F.col("state").isNotNull()
    ).withColumn("log_timestamp", F.lit(at).cast("timestamp"))


def replay_capture(
    old: DataFrame, before: DataFrame, after: DataFrame, key: str = "user_id", fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Apply captured images to ``old``: drop deleted keys, then set keys with an after image."""
    deleted = before.where(F.col("state") == DELETE).select(key)
    kept = old.join(deleted, key, "left_anti").join(after.select(key), key, "left_anti")
    return kept.select(*fields).unionByName(after.select(*fields))
