"""Jobs that build, change and check the key-value replica of users."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import USER_VALUE_FIELDS
from lockstep.operators import keyvalue as kv
from lockstep.operators.capture import snapshot_at
from lockstep.operators.replicas import latest_per_key
from lockstep.plans.defaults import NEW_SNAPSHOT
from lockstep.sources import changelog as cl
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import run_folder


def _latest(spark: SparkSession, root: str, at: datetime) -> DataFrame:
    return snapshot_at(Tables(spark, root).user_snapshots(), at)


def user_key_values(spark: SparkSession, root: str, at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """One entry per user and non-null field of the latest snapshot."""
    return kv.to_key_values(_latest(spark, root, at))


def user_key_index(spark: SparkSession, root: str, at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """The index set members of the latest snapshot's users."""
    return kv.to_key_index(_latest(spark, root, at))


def feed_winners(feed: DataFrame) -> DataFrame:
    """Each user's last change in feed order (known states only), combined map-side."""
    known = cl.known_states(feed)
    order = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cl.feed_order(known))])
    return latest_per_key(known, "user_id", order, [*USER_VALUE_FIELDS, "state"])


def key_value_mutations(spark: SparkSession, root: str) -> DataFrame:
    """The writes that bring each user's entries and membership to its latest change."""
    t = Tables(spark, root)
    return kv.mutations_from_winners(feed_winners(cl.change_feed(t.log_after(), t.log_before())))


def apply_kv_mutations(spark: SparkSession, root: str) -> DataFrame:
    """The key-value replica after applying the feed's mutations, as entries and members."""
    t = Tables(spark, root)
    muts = kv.mutations_from_winners(feed_winners(cl.change_feed(t.log_after(), t.log_before())))
    pairs, members = kv.apply_mutations(t.kv_pairs(), t.kv_members(), muts)
    return kv.replica_rows(pairs, members)


def rebuild_key_value_replica(spark: SparkSession, root: str, at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """Rebuild the replica from the latest snapshot into an empty store; its contents."""
    users = _latest(spark, root, at)
    store = Target("parquet", f"{run_folder(spark, 'kv_replica')}/replica").refreshed(
        kv.replica_rows(kv.to_key_values(users), kv.to_key_index(users))
    )
    return store.read(spark).select("kind", "name", "value")


def verify_kv_replica(spark: SparkSession, root: str, at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """Every drift between the replica and what the latest snapshot says it should hold."""
    t = Tables(spark, root)
    users = _latest(spark, root, at)
    actual_pairs = t.kv_pairs().where(F.col("key").startswith(f"{kv.PREFIX}:"))
    actual_members = t.kv_members().where(F.col("set_name") == kv.INDEX_SET)
    return kv.replica_drift(kv.to_key_values(users), kv.to_key_index(users), actual_pairs, actual_members)


def repair_kv_replica(spark: SparkSession, root: str, at: datetime = NEW_SNAPSHOT) -> DataFrame:
    """Bring the key-value replica back in line with the latest snapshot, writing only the
    drifted keys and members; keys of other prefixes and other sets are left alone.

    Returns the replica's contents after the repair; a drift check afterwards finds nothing.
    """
    t = Tables(spark, root)
    users = _latest(spark, root, at)
    pairs, members = t.kv_pairs(), t.kv_members()
    drift = kv.replica_drift(
        kv.to_key_values(users), kv.to_key_index(users),
        pairs.where(F.col("key").startswith(f"{kv.PREFIX}:")), members.where(F.col("set_name") == kv.INDEX_SET),
    )
    new_pairs, new_members = kv.apply_mutations(pairs, members, kv.repair_mutations(drift))
    return kv.replica_rows(new_pairs, new_members)
