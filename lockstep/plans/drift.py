"""Which users' copies have drifted from the primary user table, over all stores at once, and their repair."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import DELETE, UPDATE, USER_VALUE_FIELDS
from lockstep.operators import keyvalue as kv
from lockstep.operators.replicas import live_rows
from lockstep.plans.changes import state_after_feed
from lockstep.plans.messages import wire_text
from lockstep.plans.stores import live_documents
from lockstep.sources.documents import document_users, write_documents
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import materialize, run_folder


def key_value_users(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The key-value replica as one row per user: ``user_id``, ``listed`` and ``entries``.

    ``entries`` has one field per user field: a struct with the stored value, or null without a key.
    Names whose id is not plain decimal text belong to no user.
    """
    fields = "|".join(USER_VALUE_FIELDS)
    parts = pairs.select(
        F.regexp_extract("key", rf"^{kv.PREFIX}:([^:]+):({fields})\z", 1).alias("id"),
        F.regexp_extract("key", rf"^{kv.PREFIX}:([^:]+):({fields})\z", 2).alias("field"),
        "value",
    )
    listed = members.where(F.col("set_name") == kv.INDEX_SET).select(
        F.regexp_extract("member", rf"^{kv.PREFIX}:([^:]+)\z", 1).alias("id"),
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
    )
    rows = parts.where(F.col("field") != "").unionByName(listed).withColumn("user_id", F.col("id").try_cast("bigint"))
    plain = rows.where(F.col("user_id").cast("string") == F.col("id"))
    return plain.groupBy("user_id").agg(
        F.max(F.col("field").isNull()).alias("listed"),
        *[F.max(F.when(F.col("field") == f, F.struct("value"))).alias(f) for f in USER_VALUE_FIELDS],
    ).select("user_id", "listed", F.struct(*USER_VALUE_FIELDS).alias("entries"))


def status(primary: Column, copy: Column, equal: Column) -> Column:
    """How a copy of a user stands to the primary row: missing, surplus, different or ok."""
    return (
        F.when(primary & ~copy, "missing").when(~primary & copy, "surplus").when(primary & copy & ~equal, "different")
        .otherwise("ok")
    )


def drifted_users(primary: DataFrame, documents: DataFrame, key_values: DataFrame) -> DataFrame:
    """Users whose document or key-value copy differs from the primary: a status per store, and what each
    store holds (``wanted``, ``document``, ``listed``, ``entries``).

    ``primary`` and ``documents`` hold one row per user; ``key_values`` comes from ``key_value_users``.
    """
    values = F.struct(*USER_VALUE_FIELDS)
    p = primary.where(F.col("user_id").isNotNull()).select("user_id", values.alias("wanted"))
    joined = p.join(documents.select("user_id", values.alias("document")), "user_id", "full_outer").join(
        key_values, "user_id", "full_outer"
    )
    wanted = F.col("wanted")
    entries = F.struct(*[F.when(wanted[f].isNotNull(), F.struct(wanted[f].alias("value"))).alias(f) for f in USER_VALUE_FIELDS])
    known = wanted.isNotNull()
    judged = joined.select(
        "*",
        status(known, F.col("document").isNotNull(), F.col("document").eqNullSafe(wanted)).alias("document_status"),
        status(known, F.col("listed").isNotNull(), F.col("listed") & F.col("entries").eqNullSafe(entries)).alias("key_value_status"),
    )
    return judged.where((F.col("document_status") != "ok") | (F.col("key_value_status") != "ok"))


def store_drift(primary: DataFrame, documents: DataFrame, key_values: DataFrame) -> DataFrame:
    """Users whose document or key-value copy differs from the primary, with a status per store."""
    return drifted_users(primary, documents, key_values).select("user_id", "document_status", "key_value_status")


def document_repairs(drifted: DataFrame) -> DataFrame:
    """``user_id``, the user fields and ``state`` of the documents that end the drift once appended.

    A surplus document is followed by a deleted one. A user without a login can't have a document.
    """
    gone = F.col("document_status") == "surplus"
    row = F.when(gone, F.col("document")).otherwise(F.col("wanted")).alias("row")
    repairs = drifted.where("document_status != 'ok'").select("user_id", row, F.when(gone, DELETE).otherwise(UPDATE).alias("state"))
    return repairs.where("row.login IS NOT NULL").select("user_id", "row.*", "state")


def key_value_repairs(drifted: DataFrame) -> DataFrame:
    """``action, target, member, value``: only the keys and members that differ are written."""
    name = F.concat_ws(":", F.lit(kv.PREFIX), F.col("user_id"))
    nothing = F.lit(None).cast("string")

    def write(action: Column, target: Column, member: Column, value: Column) -> Column:
        return F.struct(action.alias("action"), target.alias("target"), member.alias("member"), value.alias("value"))

    writes = []
    for f in USER_VALUE_FIELDS:
        wanted, stored = F.col("wanted")[f], F.col("entries")[f]
        held = F.when(stored.isNotNull(), stored["value"])
        action = F.when(wanted.isNotNull() & ~wanted.eqNullSafe(held), kv.SET).when(wanted.isNull() & stored.isNotNull(), kv.DEL)
        writes.append(write(action, F.concat_ws(":", name, F.lit(f)), nothing, wanted))
    known, listed = F.col("wanted").isNotNull(), F.coalesce("listed", F.lit(False))
    writes.append(write(F.when(known & ~listed, kv.SADD).when(~known & listed, kv.SREM), F.lit(kv.INDEX_SET), name, nothing))
    return drifted.select(F.explode(F.array(*writes)).alias("w")).select("w.*").where("action IS NOT NULL")


def repair_copies(drifted: DataFrame, documents: Target, send: Callable[[DataFrame], None], at: datetime | None = None) -> DataFrame:
    """Send each copy only the writes that end its drift; the writes, as ``store, action, target, member, value``.

    Documents are appended to the collection with the log time ``at`` (now, if not given), which must be
    later than those it holds. ``send`` takes the key-value writes, for instance to pass them to
    ``send_mutations``. Repeating a repair that was cut short does no harm.
    """
    drifted = materialize(drifted)
    repairs, mutations = document_repairs(drifted), key_value_repairs(drifted)
    time = wire_text(drifted.sparkSession, F.lit(at or datetime.now().astimezone()))
    write_documents(repairs.withColumn("log_timestamp", time), documents, "repair")
    send(mutations)
    body = F.to_json(F.struct(*USER_VALUE_FIELDS), {"ignoreNullFields": "false"})
    appended = repairs.select(
        F.lit("documents").alias("store"), F.lower("state").alias("action"), F.col("user_id").cast("string").alias("target"),
        F.lit(None).cast("string").alias("member"), body.alias("value"),
    )
    return appended.unionByName(mutations.select(F.lit("key_values").alias("store"), "*"))


def _stores(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, root)
    primary, documents = live_rows(state_after_feed(spark, root)), document_users(live_documents(t.user_docs()))
    return primary, documents, key_value_users(t.kv_pairs(), t.kv_members())


def audit_users_across_stores(spark: SparkSession, root: str) -> DataFrame:
    """Every user whose document or key-value copy is out of step with the primary table."""
    return store_drift(*_stores(spark, root))


def repair_drifted_copies(spark: SparkSession, root: str) -> DataFrame:
    """The writes that bring the document and key-value copies back in step with the primary table."""
    folder = run_folder(spark, "repair_drifted_copies")
    documents, key_values = (Target("parquet", f"{folder}/{name}") for name in ("documents", "key_values"))
    return repair_copies(drifted_users(*_stores(spark, root)), documents, key_values.append)
