"""A list of users whose copies are out of step with the user table, kept current by streams.

Three copies of every user are compared: the primary row, the document and the key-value entries. The
state store holds the latest version of each; a change of the table or a write that a store reports
replaces one of them. Every batch then judges only the users that it touched and corrects the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lockstep.contracts import CHANGE_STATES, DELETE, USER_VALUE_FIELDS
from lockstep.operators.capture import snapshot_at
from lockstep.plans.defaults import NEW_SNAPSHOT
from lockstep.plans.drift import key_value_users, status
from lockstep.plans.stores import collapse_user_documents
from lockstep.sources.tables import Tables
from lockstep.streaming.jobs import file_stream, table_stream
from lockstep.streaming.sinks import CATCH_UP, carry_over, open_rows, run_to_end
from lockstep.workspace import run_folder

PRIMARY, DOCUMENT, KEY_VALUE = PLACES = ("primary", "document", "key_value")
STATUSES = ("document_status", "key_value_status")
PUT, REMOVE = "put", "remove"
# Versions from before the streams sort first.
BEFORE_ALL = -(1 << 63)


def _versions(rows: DataFrame, place: Column, order: Column, here: Column, whole: Column) -> DataFrame:
    """``place, user_id`` and a ``version``: its order, whether the user is there, whether the copy is
    complete, and the values."""
    version = F.struct(order.alias("order"), here.alias("here"), whole.alias("whole"), *USER_VALUE_FIELDS)
    return rows.where(F.col("user_id").isNotNull()).select(place.alias("place"), "user_id", version.alias("version"))


def first_versions(primary: DataFrame, documents: DataFrame, key_values: DataFrame) -> DataFrame:
    """Every user's copies at the start; ``key_values`` comes from ``plans.drift.key_value_users``."""
    entries = key_values.select("user_id", "listed", *[F.col(f"entries.{f}.value").alias(f) for f in USER_VALUE_FIELDS])
    start, yes = F.lit(BEFORE_ALL), F.lit(True)
    return (
        _versions(primary, F.lit(PRIMARY), start, yes, yes)
        .unionByName(_versions(documents, F.lit(DOCUMENT), start, yes, yes))
        .unionByName(_versions(entries, F.lit(KEY_VALUE), start, yes, F.col("listed")))
    )


def table_changes(sent: DataFrame) -> DataFrame:
    """The relay's numbered changes as versions of the primary row."""
    known = sent.where((F.col("kind") == "change") & F.col("state").isin(*CHANGE_STATES))
    return _versions(known, F.lit(PRIMARY), F.col("seq"), F.col("state") != DELETE, F.lit(True))


def store_writes(writes: DataFrame) -> DataFrame:
    """The writes that the stores report as versions of the copies."""
    known = writes.where(F.col("store").isin(DOCUMENT, KEY_VALUE) & F.col("action").isin(PUT, REMOVE))
    users = known.withColumn("user_id", F.col("user_id").try_cast("bigint"))
    return _versions(users, F.col("store"), F.col("write_id"), F.col("action") == PUT, F.lit(True))


def judged(versions: DataFrame) -> DataFrame:
    """``user_id`` and the status of each copy, from the latest versions. On a stream, each batch
    gives the users that it touched."""
    latest = [F.max(F.when(F.col("place") == place, F.col("version"))).alias(place) for place in PLACES]
    users = versions.groupBy("user_id").agg(*latest)

    def values(place: str) -> Column:
        return F.struct(*[F.col(f"{place}.{f}") for f in USER_VALUE_FIELDS])

    def here(place: str) -> Column:
        return F.coalesce(F.col(f"{place}.here"), F.lit(False))

    statuses = [
        status(here(PRIMARY), here(place), F.col(f"{place}.whole") & values(place).eqNullSafe(values(PRIMARY))).alias(name)
        for place, name in zip((DOCUMENT, KEY_VALUE), STATUSES)
    ]
    return users.select("user_id", *statuses)


def corrected(batch: DataFrame) -> dict[str, DataFrame]:
    """The list after a batch: what the batch says of a user replaces what the list said."""
    latest = batch.groupBy("user_id").agg(F.max(F.struct("news", *STATUSES)).alias("latest")).select("user_id", "latest.*")
    drifted = latest.where((F.col(STATUSES[0]) != "ok") | (F.col(STATUSES[1]) != "ok"))
    return {"open": drifted.withColumn("news", F.lit(False)).select(batch.columns)}


def track_drift(versions: DataFrame, folder: str, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Start keeping the list of drifted users in ``folder`` from streamed versions; it can be stopped
    and started again. The order in which versions arrive makes no difference. ``<folder>/judged``
    keeps what each batch found."""
    news = judged(versions).withColumn("news", F.lit(True))
    return carry_over(news, folder, corrected, trigger, updates="judged")


def drifted_users(spark: SparkSession, folder: str) -> DataFrame:
    """The list as the last batch left it."""
    columns = ", ".join(f"{name} string" for name in STATUSES)
    schema = spark.createDataFrame([], f"user_id bigint, {columns}, news boolean").schema
    return open_rows(spark, folder, schema).drop("news")


def stream_store_drift(spark: SparkSession, root: str) -> DataFrame:
    """Users whose document or key-value copy is out of step after all changes and writes came in."""
    t, folder = Tables(spark, root), run_folder(spark, "stream_store_drift")
    start = first_versions(
        snapshot_at(t.user_snapshots(), NEW_SNAPSHOT), collapse_user_documents(spark, root), key_value_users(t.kv_pairs(), t.kv_members())
    )
    start.write.parquet(f"{folder}/start")
    streams = [
        file_stream(spark, f"{folder}/start", start.schema),
        table_changes(table_stream(spark, root, "relay_sent")),
        store_writes(table_stream(spark, root, "copy_writes")),
    ]
    run_to_end(track_drift(streams[0].unionByName(streams[1]).unionByName(streams[2]), f"{folder}/drift"))
    return drifted_users(spark, f"{folder}/drift")
