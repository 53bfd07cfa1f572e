"""Streams over the relay's numbered changes: a delivery audit, and the live document collection.

Each change carries ``seq``, its place in the order of changes. Both sides end every partition with
a closing event, which moves the partition's time past the last change.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lockstep.contracts import CHANGE_FIELDS, CHANGE_STATES, DELETE, USER_FIELDS
from lockstep.functions import wire
from lockstep.functions.json import as_long, as_text, is_object, object_fields, parse_json_text, unwrap_json_string, with_parsed
from lockstep.operators.replicas import winners
from lockstep.plans.defaults import TOPIC_PARTITIONS
from lockstep.plans.messages import received_messages, sent_messages
from lockstep.sources.documents import document_users
from lockstep.sources.tables import Tables
from lockstep.streaming.jobs import feed_stream, table_stream
from lockstep.streaming.sinks import CATCH_UP, append_rows, carry_over, current_winners, open_rows, run_to_end, save_winners
from lockstep.workspace import run_folder

NUMBERED_FIELDS = ("seq", *CHANGE_FIELDS)
# A change is delivered when it arrives within this time after it was sent.
DELIVERY_BOUND = "1 hour"


def numbered_changes(topic: DataFrame) -> DataFrame:
    """Messages with their typed fields, ``seq`` included; ``readable`` is false for other values."""
    kept = ["partition", "offset", "timestamp", "value"]
    text = wire.utf8_text(F.col("value"))
    parsed = with_parsed(with_parsed(topic.select(*kept), "_outer", parse_json_text(text)), "_inner", unwrap_json_string(F.col("_outer")))
    node = object_fields(F.col("_inner"), NUMBERED_FIELDS)
    typed = [(as_long if f in ("seq", "user_id") else as_text)(node[f]).alias(f) for f in NUMBERED_FIELDS]
    return parsed.select(*kept, *typed, F.coalesce(is_object(F.col("_inner")), F.lit(False)).alias("readable"))


def delivery_events(sent: DataFrame, received: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Both sides as ``partition, at, is_sent, change``, from rows with a ``partition``, a time ``at``
    and the ``fields`` of a change. Rows whose ``counts`` is false move the time on, but are no changes."""

    def side(rows: DataFrame, is_sent: bool) -> DataFrame:
        return rows.select("partition", "at", F.lit(is_sent).alias("is_sent"), F.when(F.col("counts"), F.struct(*fields)).alias("change"))

    return side(sent, True).unionByName(side(received, False))


def numbered_events(sent: DataFrame, topic: DataFrame) -> DataFrame:
    """The relay's own record and its topic as delivery events; closing events are no changes."""
    out = sent.withColumns({"at": F.col("sent_at"), "counts": F.col("kind") == "change"})
    back = numbered_changes(topic).withColumnsRenamed({"timestamp": "at", "readable": "counts"})
    return delivery_events(out, back, NUMBERED_FIELDS)


def settle(events: DataFrame, clock: str | None = "partition") -> dict[str, DataFrame]:
    """Split events into changes that are ``lost`` and events that later ones may still match (``open``).

    Times never decrease within a partition of either side. So once both sides of a partition are more
    than ``DELIVERY_BOUND`` past a change, no message can match it any more. A partition that lags
    behind only delays its own reports. Without a ``clock`` column all partitions share one time, as
    they do when there is nothing more to come.
    """
    newest = [F.max(F.when(side, F.col("at"))) for side in (F.col("is_sent"), ~F.col("is_sent"))]
    both = newest[0].isNotNull() & newest[1].isNotNull()
    events = events.withColumn("clock", F.col(clock) if clock else F.lit(0))
    reached = events.groupBy("clock").agg(F.when(both, F.least(*newest)).alias("reached"))
    end = F.col("at") + F.expr(f"INTERVAL {DELIVERY_BOUND}")
    # One row per partition of the topic.
    timed = events.join(F.broadcast(reached), "clock").withColumn("over", F.coalesce(end < F.col("reached"), F.lit(False)))
    due = timed.where(F.col("over") & F.col("is_sent") & F.col("change").isNotNull()).select(
        "partition", F.col("at").alias("sent_at"), F.col("change").alias("sent"), end.alias("until")
    )
    received = events.where(~F.col("is_sent") & F.col("change").isNotNull()).select("at", "change")
    in_time = F.col("at").between(F.col("sent_at"), F.col("until"))
    lost = due.join(received, F.col("sent").eqNullSafe(F.col("change")) & in_time, "left_anti")
    return {"lost": lost.select("partition", "sent_at", "sent.*"), "open": timed.where(~F.col("over")).drop("clock", "reached", "over")}


def audit_delivery(events: DataFrame, folder: str, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Start the audit of streamed ``delivery_events``; each loss is written once, to ``<folder>/lost``.

    A partition from which nothing comes keeps its changes open; ``lost_changes`` reports those too.
    """
    return carry_over(events, folder, settle, trigger)


def lost_changes(spark: SparkSession, folder: str, events: DataFrame) -> DataFrame:
    """Every change that an audit of ``events`` found to be lost, if nothing more is to come.

    These are the losses written so far, and those among the open changes. A partition that has
    delivered nothing has no time of its own, so the other partitions' times count for it. If the
    audit goes on later, it settles these changes itself, and each is still reported once.
    """
    last = settle(open_rows(spark, folder, events.schema), clock=None)["lost"]
    return spark.read.schema(last.schema).parquet(f"{folder}/lost/batch=*").unionByName(last)


def stream_audit_with_end_marker(spark: SparkSession, root: str) -> DataFrame:
    """Every change that was lost on its way, reported while both sides flow."""
    folder = run_folder(spark, "stream_audit_with_end_marker")
    events = numbered_events(table_stream(spark, root, "relay_sent"), table_stream(spark, root, "relay_topic"))
    run_to_end(audit_delivery(events, folder))
    return lost_changes(spark, folder, events).select("seq", "partition", "sent_at", *CHANGE_FIELDS)


def stream_delivery_audit(spark: SparkSession, root: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Changes of the trigger logs that didn't reach the change topic within the bound."""
    folder = run_folder(spark, "stream_delivery_audit")
    number = F.coalesce(F.pmod(F.col("user_id"), F.lit(partitions)), F.lit(0)).cast("int")
    sent = sent_messages(spark, feed_stream(spark, root)).withColumns({"partition": number, "at": F.col("log_time"), "counts": F.lit(True)})
    back = received_messages(table_stream(spark, root, "change_topic"), keep=("partition", "timestamp"))
    events = delivery_events(sent, back.withColumns({"at": F.col("timestamp"), "counts": ~F.col("corrupt")}), CHANGE_FIELDS)
    run_to_end(audit_delivery(events, folder))
    return lost_changes(spark, folder, events).select(F.col("sent_at").alias("log_time"), *CHANGE_FIELDS)


def send_documents(changes: DataFrame, connect, batch_size: int = 1000) -> None:
    """Apply winning changes to a document collection: a user's documents go, and a live user gets one.

    ``connect()`` runs on the executors and returns a collection with ``delete_many`` and
    ``insert_many``. A retried task sends the same again and leaves the same documents.
    """

    def run(rows) -> None:
        collection = connect()
        while chunk := list(islice(rows, batch_size)):
            collection.delete_many({"user_id": {"$in": [row["user_id"] for row in chunk]}})
            alive = [{f: row[f] for f in USER_FIELDS} for row in chunk if row["state"] != DELETE]
            if alive:
                collection.insert_many(alive)

    changes.foreachPartition(run)


def _usable() -> Column:
    known = F.coalesce(F.col("state").isin(*CHANGE_STATES), F.lit(False))
    return F.col("seq").isNotNull() & F.col("user_id").isNotNull() & F.col("login").isNotNull() & known


def latest_changes(topic: DataFrame) -> DataFrame:
    """Each user's change with the greatest ``seq``, deletes included."""
    order = [F.col("seq"), F.col("offset"), F.col("partition")]
    return winners(numbered_changes(topic).where(_usable()), order)


def sync_documents(topic: DataFrame, folder: str, connect=None, trigger: dict = CATCH_UP) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two streams: changes to the document collection, and messages that are no changes.

    The state store keeps every user's last applied change, so each batch emits only the users that it
    changed. They are kept under ``folder`` and, with ``connect``, sent to a live collection.
    """

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        save_winners(batch, batch_id, folder)
        if connect is not None:
            send_documents(batch, connect)
        batch.unpersist()

    changes = (
        latest_changes(topic).writeStream.outputMode("update").foreachBatch(save)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()
    )
    others = numbered_changes(topic).where(~_usable()).select("partition", "offset", "timestamp", "value")
    return changes, append_rows(others, f"{folder}/set_aside", f"{folder}/checkpoint_set_aside", trigger)


def synced_documents(user_docs: DataFrame, changes: DataFrame) -> DataFrame:
    """The collection after the winning changes: one document per live user, all others as they were."""
    stored = document_users(user_docs, keep=()).select(*USER_FIELDS)
    kept = stored.join(changes.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(changes.where(F.col("state") != DELETE).select(*USER_FIELDS))


def stream_document_sync(spark: SparkSession, root: str) -> DataFrame:
    """The document collection after the relay's topic is applied to it as a stream."""
    folder = run_folder(spark, "stream_document_sync")
    tables = Tables(spark, root)
    run_to_end(*sync_documents(table_stream(spark, root, "relay_topic"), folder))
    schema = latest_changes(tables.relay_topic()).schema
    return synced_documents(tables.user_docs(), current_winners(spark, folder, schema))
