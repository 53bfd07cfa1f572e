"""Jobs that change the user table itself: bring it up to date from activity, or undo a faulty run.

Both write the table as a new version and log what they changed, the new values and the old ones, so
that a relay carries the changes on to the copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import DELETE, INSERT, MAX_TEXT, UPDATE, USER_FIELDS, USER_VALUE_FIELDS
from lockstep.functions.json import as_text
from lockstep.operators.capture import capture_after_images, capture_before_images, snapshot_at
from lockstep.operators.replicas import latest_per_key, live_rows, replica_state
from lockstep.plans.activity import ACTOR_COLUMNS, created_time
from lockstep.plans.defaults import FAULTY_FROM, OLD_SNAPSHOT
from lockstep.sources import activity as act
from lockstep.sources import changelog as cl
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import materialize, run_folder


def replace_users(old: DataFrame, new: DataFrame, users: Target, after: Target, before: Target, at: datetime) -> None:
    """Write a new version of the user table, and log the new and old values of the users that differ."""
    after.append(capture_after_images(old, new, at))
    before.append(capture_before_images(old, new, at))
    users.refreshed(new)


def latest_actors(lines: DataFrame, since: datetime) -> DataFrame:
    """Each user's newest acceptable values in events created after ``since``.

    The time of the event counts, not the archive it was filed in; of events at the same time, the
    last line does.
    """
    events = act.with_event(lines, "body", ("actor", "created_at"))
    actor = act.actor_of(F.col(act.EVENT))
    rows = events.select(
        "line_id", created_time(as_text(F.col(act.EVENT)["created_at"])).alias("created_at"), *[actor[a].alias(b) for a, b in ACTOR_COLUMNS]
    )
    fits = [F.coalesce(F.length(f), F.lit(0)) <= MAX_TEXT for f in USER_VALUE_FIELDS]
    usable = F.col("user_id").isNotNull() & F.col("login").isNotNull() & (F.col("created_at") > F.lit(since))
    for fit in fits:
        usable = usable & fit
    return latest_per_key(rows.where(usable), "user_id", F.struct("created_at", "line_id"), USER_VALUE_FIELDS).select(*USER_FIELDS)


def merged_users(base: DataFrame, news: DataFrame) -> DataFrame:
    """One row per user of either side, the news winning, with ``change``: inserted, updated or unchanged."""
    old, new = (rows.select("user_id", F.struct(*USER_VALUE_FIELDS).alias(side)) for rows, side in ((base, "old"), (news, "new")))
    both = old.join(new, "user_id", "full_outer")
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")), "updated")
        .otherwise("unchanged")
    )
    return both.select("user_id", F.coalesce("new", "old").alias("now"), change.alias("change")).select("user_id", "now.*", "change")


def merge_activity(base: DataFrame, lines: DataFrame, users: Target, after: Target, before: Target, since: datetime,
                   at: datetime | None = None) -> DataFrame:
    """Merge the activity since a time into the user table and log what changed; the merged rows.

    Run again on its own result, it changes no user.
    """
    merged = materialize(merged_users(base, latest_actors(lines, since)))
    replace_users(base, merged.select(*USER_FIELDS), users, after, before, at or datetime.now().astimezone())
    return merged


def merge_activity_into_users(spark: SparkSession, root: str, since: datetime = OLD_SNAPSHOT) -> DataFrame:
    """The user table of ``since`` brought up to date from the archives, with what became of each user."""
    t, folder = Tables(spark, root), run_folder(spark, "merge_activity_into_users")
    users, after, before = (Target("parquet", f"{folder}/{name}") for name in ("users", "log_after", "log_before"))
    return merge_activity(snapshot_at(t.user_snapshots(), since), t.event_lines(), users, after, before, since)


def undo_plan(after: DataFrame, before: DataFrame, since: datetime) -> DataFrame:
    """What takes each user back to the moment before ``since``: ``user_id, action`` and the old values.

    The user's first changes from then on decide. An insert without a delete means that the user
    didn't exist before (``remove``). Otherwise the first old image is restored; without one the old
    values are ``unknown``. Changes are added up per time first, so a user with very many costs no more.
    """
    new = after.where(F.col("state").isin(INSERT, UPDATE)).select("user_id", "log_timestamp", "state", F.lit(None).cast("bigint").alias("log_id"), *USER_VALUE_FIELDS)
    old = before.where(F.col("state").isin(UPDATE, DELETE)).select("user_id", "log_timestamp", "state", "log_id", *USER_VALUE_FIELDS)
    late = new.unionByName(old).where(F.col("user_id").isNotNull() & (F.col("log_timestamp") >= F.lit(since)))
    image = F.when(F.col("log_id").isNotNull(), F.struct("log_id", *USER_VALUE_FIELDS))
    moments = late.groupBy("user_id", "log_timestamp").agg(
        (F.max(F.col("state") == INSERT) & ~F.max(F.col("state") == DELETE)).alias("created"), F.min(image).alias("image")
    )
    first = moments.groupBy("user_id").agg(F.min(F.struct("log_timestamp", "created", "image")).alias("first"))
    action = F.when(F.col("first.created"), "remove").when(F.col("first.image").isNotNull(), "restore").otherwise("unknown")
    return first.select("user_id", action.alias("action"), *[F.when(action == "restore", F.col(f"first.image.{f}")).alias(f) for f in USER_VALUE_FIELDS])


def undo_changes(plan: DataFrame, current: DataFrame, users: Target, after: Target, before: Target, unknown: Target,
                 at: datetime | None = None) -> None:
    """Apply an ``undo_plan`` to the user table and log its changes; users with unknown old values are
    reported to ``unknown`` and keep what they have."""
    known = plan.where(F.col("action") != "unknown")
    kept = current.select(*USER_FIELDS).join(known.select("user_id"), "user_id", "left_anti")
    restored = known.where(F.col("action") == "restore").select(*USER_FIELDS)
    replace_users(current, materialize(kept.unionByName(restored)), users, after, before, at or datetime.now().astimezone())
    unknown.append(plan.where(F.col("action") == "unknown").select("user_id"))


def undo_user_changes(spark: SparkSession, root: str, since: datetime = FAULTY_FROM) -> DataFrame:
    """Take all logged users back to the moment before a faulty run; what was done to each of them."""
    t, folder = Tables(spark, root), run_folder(spark, "undo_user_changes")
    plan = materialize(undo_plan(t.log_after(), t.log_before(), since))
    feed = cl.change_feed(t.log_after(), t.log_before())
    current = materialize(live_rows(replica_state(None, feed, cl.feed_order(feed))))
    undo_changes(plan, current, *(Target("parquet", f"{folder}/{name}") for name in ("users", "log_after", "log_before", "unknown")))
    return plan
