"""Jobs over captured changes: capture from snapshots, the change feed, replica apply."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import INSERT, LOG_COLUMNS, UPDATE, USER_FIELDS
from lockstep.functions.times import utc_hour
from lockstep.operators import capture as cap
from lockstep.operators.bags import bag_difference
from lockstep.operators.cursor import advance_cursor as cursor_after
from lockstep.operators.replicas import ORDER, live_rows, replica_state
from lockstep.operators.sequence import previous_within, running_max_before
from lockstep.plans.defaults import NEW_SNAPSHOT, OLD_SNAPSHOT, RELAY_CURSOR
from lockstep.sources import changelog as cl
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import materialize, run_folder

CHANGE_COLUMNS = USER_FIELDS + ("state", "log_timestamp")


def _snapshots(spark: SparkSession, root: str, old_at: datetime, new_at: datetime):
    snaps = Tables(spark, root).user_snapshots()
    return cap.snapshot_at(snaps, old_at), cap.snapshot_at(snaps, new_at)


def capture_after_images(spark: SparkSession, root: str, old_at: datetime = OLD_SNAPSHOT,
                         new_at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """Inserted and updated users between two snapshots, with their new values."""
    old, new = _snapshots(spark, root, old_at, new_at)
    return cap.capture_after_images(old, new, new_at).select(*CHANGE_COLUMNS)


def capture_before_images(spark: SparkSession, root: str, old_at: datetime = OLD_SNAPSHOT,
                          new_at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """Updated and deleted users between two snapshots, with their old values."""
    old, new = _snapshots(spark, root, old_at, new_at)
    return cap.capture_before_images(old, new, new_at).select(*CHANGE_COLUMNS)


def verify_capture_replay(spark: SparkSession, root: str, old_at: datetime = OLD_SNAPSHOT,
                          new_at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """Rows where replaying the captured images on the old snapshot differs from the new one;
    empty when capture is correct.

    Both snapshots are used four times (capture twice, replay, comparison), so their
    deduplicated forms are checkpointed once instead of being rescanned and re-aggregated.
    """
    old, new = (materialize(s) for s in _snapshots(spark, root, old_at, new_at))
    before = cap.capture_before_images(old, new, new_at)
    after = cap.capture_after_images(old, new, new_at)
    replay = cap.replay_capture(old, before, after)
    diff = bag_difference(replay, new.select(*USER_FIELDS), USER_FIELDS)
    side = F.when(F.col("side") == "missing", F.lit("replay_only")).otherwise(F.lit("snapshot_only"))
    return diff.select(*USER_FIELDS, side.alias("side"))


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The change feed of the tables under ``root``."""
    t = Tables(spark, root)
    return cl.change_feed(t.log_after(), t.log_before())


def change_feed_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """The after log plus the before log's deletes, as one feed."""
    return feed(spark, root)


def state_after_feed(spark: SparkSession, root: str, base_at: datetime = OLD_SNAPSHOT) -> DataFrame:
    """The replica state of the base snapshot with the whole feed applied; nothing is written."""
    f = feed(spark, root)
    return replica_state(cap.snapshot_at(Tables(spark, root).user_snapshots(), base_at), f, cl.feed_order(f))


def apply_changes_to_snapshot(spark: SparkSession, root: str, base_at: datetime = OLD_SNAPSHOT) -> DataFrame:
    """Apply the whole feed to the base snapshot; one row per user alive at the end.

    The replica state (winning change, order and tombstone per user) is written as a new
    complete version and the live rows are read back from it.
    """
    version = Target("parquet", f"{run_folder(spark, 'user_replica')}/state").refreshed(state_after_feed(spark, root, base_at))
    return live_rows(version.read(spark))


def user_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Each inserted or updated image with the time it stayed valid and what ended it.

    The next change of a user is the previous one in reverse feed order; no task holds all the
    changes of one user.
    """
    f = cl.known_states(feed(spark, root))
    newest_first = [c.desc() for c in cl.feed_order(f)]
    linked = previous_within(f, ["user_id"], newest_first, ["log_timestamp", "state"], prefix="next_")
    versions = linked.where((F.col("source_log") == cl.AFTER) & F.col("state").isin(INSERT, UPDATE))
    return versions.select(
        "log_id", *USER_FIELDS,
        F.col("log_timestamp").alias("valid_from"),
        F.col("next_log_timestamp").alias("valid_to"),
        F.col("next_state").alias("ended_by"),
    )


def change_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per UTC hour and state."""
    f = feed(spark, root)
    return f.groupBy(utc_hour(F.col("log_timestamp")).alias("hour"), "state").agg(
        F.count(F.lit(1)).alias("changes")
    )


def compact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The last change per user and UTC hour, in feed order; combined map-side."""
    f = feed(spark, root)
    order = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cl.feed_order(f))])
    keep = ["source_log", *LOG_COLUMNS]
    last = F.max(F.struct(order.alias(ORDER), *[F.col(c) for c in keep])).alias("_w")
    return f.groupBy("user_id", utc_hour(F.col("log_timestamp")).alias("_hour")).agg(last).select(
        *[F.col(f"_w.{c}").alias(c) for c in keep]
    )


def changes_since_cursor(spark: SparkSession, root: str, cursor=RELAY_CURSOR) -> DataFrame:
    """After-log rows strictly after the cursor ``(timestamp, log_id)``."""
    return cl.changes_since(Tables(spark, root).log_after(), cursor).select(*LOG_COLUMNS)


def advance_cursor(spark: SparkSession, root: str, previous=RELAY_CURSOR) -> DataFrame:
    """The cursor after one poll from ``previous``."""
    poll = cl.changes_since(Tables(spark, root).log_after(), previous)
    return cursor_after(poll, previous)


def late_commits(spark: SparkSession, root: str) -> DataFrame:
    """Log rows committed after a row with a later timestamp (``log_id`` is commit order).

    A relay cursor on the timestamp alone skips exactly these rows; ``seen_before`` is the
    latest timestamp committed earlier in the same log and ``lag_ms`` how far behind it the row
    is stamped.
    """
    f = feed(spark, root).select("source_log", "log_id", "user_id", "state", "log_timestamp")
    with_max = running_max_before(f, ["source_log"], [F.col("log_id")], "log_timestamp", "seen_before")
    lag = (F.unix_micros("seen_before") - F.unix_micros("log_timestamp")) / F.lit(1000)
    return with_max.where(F.col("log_timestamp") < F.col("seen_before")).select(
        "source_log", "log_id", "user_id", "state", "log_timestamp", "seen_before", lag.cast("bigint").alias("lag_ms")
    )
