"""The key-value replica: one string entry per user field and a set indexing the users.

Layout: entry ``user:<id>:<field>`` holds the field's text (an empty string is stored, a null
field has no entry) and set ``user_id`` holds member ``user:<id>``. Rows become entries with
``unpivot``, a changed user becomes set/del and sadd/srem mutations, and mutations are applied
with one keyed join per kind, so only the touched keys change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import DELETE, USER_VALUE_FIELDS
from lockstep.workspace import materialize

PREFIX = "user"
INDEX_SET = "user_id"
SET, DEL, SADD, SREM = "set", "del", "sadd", "srem"


def member_of(key_col: str = "user_id", prefix: str = PREFIX):
    """The index member of a user, ``<prefix>:<id>``; entry keys extend it with the field."""
    return F.concat_ws(":", F.lit(prefix), F.col(key_col).cast("string"))


def _field_values(users: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    return users.unpivot([key], list(fields), "field", "value")


def to_key_values(users: DataFrame, key: str = "user_id", fields: Sequence[str] = USER_VALUE_FIELDS,
                  prefix: str = PREFIX) -> DataFrame:
    """One ``(key, value)`` entry per user and non-null field."""
    cells = _field_values(users.where(F.col(key).isNotNull()), key, fields).where(F.col("value").isNotNull())
    return cells.select(F.concat_ws(":", member_of(key, prefix), F.col("field")).alias("key"), "value")


def to_key_index(users: DataFrame, key: str = "user_id", prefix: str = PREFIX, set_name: str = INDEX_SET) -> DataFrame:
    """One ``(set_name, member)`` row per distinct user."""
    return users.where(F.col(key).isNotNull()).select(
        F.lit(set_name).alias("set_name"), member_of(key, prefix).alias("member")
    ).distinct()


def mutations_from_winners(winners: DataFrame, key: str = "user_id", fields: Sequence[str] = USER_VALUE_FIELDS,
                           prefix: str = PREFIX, set_name: str = INDEX_SET) -> DataFrame:
    """Key-value writes for each key's winning change (``state`` and the fields).

    DELETE removes every field entry and the index member; INSERT and UPDATE set the non-null
    fields, remove the null ones and add the member. Columns: action, target, member, value.
    All writes of a winner come from one pass over it (an array of writes, exploded).
    """
    deleted = F.col("state") == DELETE
    member = member_of(key, prefix)
    writes = [
        F.struct(
            F.when(deleted | F.col(f).isNull(), F.lit(DEL)).otherwise(F.lit(SET)).alias("action"),
            F.concat_ws(":", member, F.lit(f)).alias("target"),
            F.lit(None).cast("string").alias("member"),
            F.when(deleted, F.lit(None)).otherwise(F.col(f)).alias("value"),
        )
        for f in fields
    ]
    writes.append(
        F.struct(
            F.when(deleted, F.lit(SREM)).otherwise(F.lit(SADD)).alias("action"),
            F.lit(set_name).alias("target"),
            member.alias("member"),
            F.lit(None).cast("string").alias("value"),
        )
    )
    return winners.where(F.col(key).isNotNull()).select(F.explode(F.array(*writes)).alias("w")).select("w.*")


def apply_mutations(pairs: DataFrame, members: DataFrame, mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The replica after applying mutations: new ``(key, value)`` and ``(set_name, member)``.

    Entries and members no mutation touches are kept as they are; applying the same mutations
    twice gives the same replica.
    """
    entry_m = mutations.where(F.col("action").isin(SET, DEL)).select(
        F.col("target").alias("key"), F.col("action").alias("_a"), F.col("value").alias("_v")
    )
    new_pairs = (
        pairs.join(entry_m, "key", "full_outer")
        .select("key", F.when(F.col("_a") == SET, F.col("_v")).when(F.col("_a") == DEL, F.lit(None))
                .otherwise(F.col("value")).alias("value"))
        .where(F.col("value").isNotNull())
    )
    member_m = mutations.where(F.col("action").isin(SADD, SREM)).select(
        F.col("target").alias("set_name"), "member", F.col("action").alias("_a")
    )
    new_members = (
        members.withColumn("_present", F.lit(True))
        .join(member_m, ["set_name", "member"], "full_outer")
        .where((F.col("_a") == SADD) | (F.col("_a").isNull() & F.col("_present")))
        .select("set_name", "member")
        .distinct()
    )
    return new_pairs, new_members


def replica_rows(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """A key-value replica as rows ``(kind, name, value)``: entries and set members."""
    return pairs.select(F.lit("entry").alias("kind"), F.col("key").alias("name"), "value").unionByName(
        members.select(F.lit("member").alias("kind"), F.col("set_name").alias("name"), F.col("member").alias("value"))
    )


def replica_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inverse of ``replica_rows``: entries ``(key, value)`` and members ``(set_name, member)``."""
    entries = rows.where(F.col("kind") == "entry").select(F.col("name").alias("key"), "value")
    members = rows.where(F.col("kind") == "member").select(F.col("name").alias("set_name"), F.col("value").alias("member"))
    return entries, members


def unapplied(mutations: DataFrame, pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The mutations whose effect a replica does not show."""
    stored = pairs.select(F.col("key").alias("target"), F.col("value").alias("_stored"))
    entries = mutations.where(F.col("action").isin(SET, DEL)).join(stored, "target", "left")
    wrong = entries.where(~F.col("value").eqNullSafe(F.col("_stored"))).select(mutations.columns)
    listed = members.select(F.col("set_name").alias("target"), "member", F.lit(True).alias("_listed")).distinct()
    in_sets = mutations.where(F.col("action").isin(SADD, SREM)).join(listed, ["target", "member"], "left")
    off = in_sets.where((F.col("action") == SADD) != F.coalesce("_listed", F.lit(False))).select(mutations.columns)
    return wrong.unionByName(off)


def replica_drift(expected_pairs: DataFrame, expected_members: DataFrame,
                  actual_pairs: DataFrame, actual_members: DataFrame) -> DataFrame:
    """Every difference between an expected and an actual replica.

    Columns: kind ('entry' or 'member'), name (key or member), problem ('missing',
    'different', 'surplus'), expected_value, actual_value.
    """
    e = expected_pairs.select("key", F.col("value").alias("expected_value"))
    a = actual_pairs.select("key", F.col("value").alias("actual_value"), F.lit(True).alias("_in_a"))
    e = e.withColumn("_in_e", F.lit(True))
    pairs = e.join(a, "key", "full_outer")
    problem = (
        F.when(F.col("_in_a").isNull(), F.lit("missing"))
        .when(F.col("_in_e").isNull(), F.lit("surplus"))
        .when(F.col("expected_value") != F.col("actual_value"), F.lit("different"))
    )
    entries = pairs.select(
        F.lit("entry").alias("kind"), F.col("key").alias("name"), problem.alias("problem"),
        "expected_value", "actual_value",
    ).where(F.col("problem").isNotNull())
    em = expected_members.select("member", F.col("member").alias("expected_value"))
    am = actual_members.select("member", F.col("member").alias("actual_value"))
    mem = em.join(am, "member", "full_outer")
    mproblem = F.when(F.col("actual_value").isNull(), F.lit("missing")).when(
        F.col("expected_value").isNull(), F.lit("surplus")
    )
    members = mem.select(
        F.lit("member").alias("kind"), F.col("member").alias("name"), mproblem.alias("problem"),
        "expected_value", "actual_value",
    ).where(F.col("problem").isNotNull())
    return entries.unionByName(members)


def send_mutations(mutations: DataFrame, connect, batch_size: int = 1000) -> None:
    """Send key-value writes (``action, target, member, value``) to a key-value server: one
    connection per partition, commands pipelined and flushed every ``batch_size``.

    ``connect()`` runs on the executors and returns a client whose ``pipeline()`` offers
    ``set``, ``delete``, ``sadd``, ``srem`` and ``execute()``. Every write is idempotent, so a
    retried task or a replayed batch sends them again without changing the result.
    """

    def run(rows) -> None:
        pipe = connect().pipeline()
        pending = 0
        for row in rows:
            action = row["action"]
            if action == SET:
                pipe.set(row["target"], row["value"])
            elif action == DEL:
                pipe.delete(row["target"])
            elif action == SADD:
                pipe.sadd(row["target"], row["member"])
            else:
                pipe.srem(row["target"], row["member"])
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        pipe.execute()

    mutations.select("action", "target", "member", "value").foreachPartition(run)


def clear_key_values(spark: SparkSession, connect, fields: Sequence[str] = USER_VALUE_FIELDS, prefix: str = PREFIX,
                     set_name: str = INDEX_SET, batch_size: int = 1000) -> None:
    """Delete the replica's own entries (``<prefix>:<id>:<field>``) and its index set from a server.

    Other keys stay. The client also needs ``scan_iter(match=...)``. Each field is one task, which
    holds one batch of keys at a time.
    """

    def run(names) -> None:
        for name in names:
            client = connect()
            pipe = client.pipeline()
            for n, key in enumerate(client.scan_iter(match=f"{prefix}:*:{name}"), 1):
                pipe.delete(key)
                if n % batch_size == 0:
                    pipe.execute()
            pipe.delete(set_name)
            pipe.execute()

    spark.sparkContext.parallelize(list(fields), len(fields)).foreachPartition(run)


def rebuild_key_values(pairs: DataFrame, members: DataFrame, connect, batch_size: int = 1000) -> None:
    """Replace the replica on a live key-value server, so that nothing of deleted users remains.

    The new content is computed before the old is cleared, as it may come from the same server.
    """
    pairs, members = materialize(pairs), materialize(members)
    clear_key_values(pairs.sparkSession, connect, batch_size=batch_size)
    write_key_values(pairs, members, connect, batch_size)


def write_key_values(pairs: DataFrame, members: DataFrame, connect, batch_size: int = 1000) -> None:
    """Send entries and set members to a key-value server (see ``send_mutations``); what it already
    holds stays (``rebuild_key_values`` replaces it)."""
    sets = pairs.select(F.lit(SET).alias("action"), F.col("key").alias("target"),
                        F.lit(None).cast("string").alias("member"), "value")
    adds = members.select(F.lit(SADD).alias("action"), F.col("set_name").alias("target"), "member",
                          F.lit(None).cast("string").alias("value"))
    send_mutations(sets.unionByName(adds), connect, batch_size)


def repair_mutations(drift: DataFrame, set_name: str = INDEX_SET) -> DataFrame:
    """The writes that remove every drift reported by ``replica_drift``: set missing or
    different entries, delete surplus ones, add missing members and remove surplus ones."""
    entries = drift.where(F.col("kind") == "entry").select(
        F.when(F.col("problem") == "surplus", F.lit(DEL)).otherwise(F.lit(SET)).alias("action"),
        F.col("name").alias("target"),
        F.lit(None).cast("string").alias("member"),
        F.when(F.col("problem") == "surplus", F.lit(None)).otherwise(F.col("expected_value")).alias("value"),
    )
    members = drift.where(F.col("kind") == "member").select(
        F.when(F.col("problem") == "surplus", F.lit(SREM)).otherwise(F.lit(SADD)).alias("action"),
        F.lit(set_name).alias("target"),
        F.col("name").alias("member"),
        F.lit(None).cast("string").alias("value"),
    )
    return entries.unionByName(members)
