"""Streaming versions of the change pipeline's jobs, over tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lockstep.contracts import CHANGE_FIELDS, USER_FIELDS
from lockstep.functions.times import parse_wire_time
from lockstep.operators import keyvalue as kv
from lockstep.operators.capture import snapshot_at
from lockstep.operators.delivery import drop_redeliveries
from lockstep.operators.replicas import combine_states, live_rows, merge_into_table, replica_state, winners
from lockstep.plans.defaults import OLD_SNAPSHOT, REDELIVERY_SECONDS
from lockstep.plans.messages import received_messages, routed_messages, sent_messages
from lockstep.plans.relay import in_send_order
from lockstep.sources import changelog as cl
from lockstep.sources.tables import Tables
from lockstep.sources.topic import TOPIC_COLUMNS
from lockstep.streaming.sinks import CATCH_UP, append_rows, carry_over, current_winners, run_to_end, save_winners
from lockstep.workspace import run_folder

# The monitor keeps every window by default, so no message is dropped as late.
MONITOR_LATENESS = None


def file_stream(spark: SparkSession, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over ``pattern`` (a folder or a glob of parquet files)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of ``root`` read as a stream; the glob matches the table as a file or folder."""
    t = Tables(spark, root)
    return file_stream(spark, t.path(name)[:-1] + "[t]", t.read(name).schema)


# --- append every decoded message to the document collection --------------------------------

def decoded_for_documents(topic: DataFrame) -> DataFrame:
    """Each message as a document row: position and the seven decoded fields, time as text."""
    rec = received_messages(topic)
    return rec.select("partition", "offset", *CHANGE_FIELDS)


def stream_changes_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """Append each decoded message (state not interpreted) to the document sink; its contents.

    The parquet file sink commits each micro-batch once in its log, so a restart from the
    checkpoint neither skips nor repeats a message.
    """
    folder = run_folder(spark, "stream_changes_to_documents")
    stream = table_stream(spark, root, "change_topic")
    run_to_end(append_to_documents(stream, f"{folder}/documents", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/documents")


def append_to_documents(topic: DataFrame, sink: str, checkpoint: str, trigger: dict = CATCH_UP):
    """Start the append of decoded messages to a document sink folder."""
    return append_rows(decoded_for_documents(topic), sink, checkpoint, trigger)


# --- running per-minute counts ----------------------------------------------------------------

def minute_counts(topic: DataFrame, lateness: str | None = MONITOR_LATENESS) -> DataFrame:
    """Running counts per minute of log time and state.

    Without ``lateness`` no message is ever dropped as late: the state is one row per minute
    and state (about 7,200 rows a day), so keeping every window is cheap. With a lateness such
    as ``"2 hours"`` a watermark evicts old windows and drops messages older than that.
    """
    rec = received_messages(topic).where(~F.col("corrupt"))
    timed = rec.select(parse_wire_time(F.col("log_timestamp")).alias("log_time"), "state").where(
        F.col("log_time").isNotNull()
    )
    if lateness:
        timed = timed.withWatermark("log_time", lateness)
    return (
        timed.groupBy(F.window("log_time", "1 minute"), "state")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("window.start").alias("window_start"), "state", "messages")
    )


def stream_change_counts_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's final counts: every update is appended with its batch id and the latest
    count per window and state is the result."""
    folder = run_folder(spark, "stream_change_counts_by_minute")
    counts = minute_counts(table_stream(spark, root, "change_topic"))
    run_to_end(write_counts(counts, f"{folder}/updates", f"{folder}/checkpoint"))
    return latest_counts(spark, f"{folder}/updates")


def write_counts(counts: DataFrame, sink: str, checkpoint: str, trigger: dict = CATCH_UP):
    """Start writing every batch's changed counts to a folder. A replayed batch adds equal rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{sink}/batch={batch_id}")

    return (
        counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count per window and state."""
    latest = F.max(F.struct("batch", "messages")).alias("_w")
    return spark.read.parquet(sink).groupBy("window_start", "state").agg(latest).select(
        "window_start", "state", F.col("_w.messages").alias("messages")
    )


# --- relay a file change log to the topic ---------------------------------------------------

def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The change feed of ``root``'s two logs, read as streams."""
    after = table_stream(spark, root, "user_log_after")
    before = table_stream(spark, root, "user_log_before")
    return cl.change_feed(after, before)


def stream_relay_file_log(spark: SparkSession, root: str) -> DataFrame:
    """Publish every feed row arriving as files, keyed by user; the published messages."""
    folder = run_folder(spark, "stream_relay_file_log")
    run_to_end(publish_feed(feed_stream(spark, root), f"{folder}/topic", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/topic").select(*CHANGE_FIELDS, "key", "value")


def publish_feed(feed: DataFrame, topic: str, checkpoint: str, trigger: dict = CATCH_UP):
    """Start publishing a streamed change feed to a topic folder.

    Each micro-batch is written once per batch id: a replayed batch overwrites its own output.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        msgs = in_send_order(sent_messages(batch.sparkSession, batch)).select(*CHANGE_FIELDS, "key", "value")
        msgs.write.mode("overwrite").parquet(f"{topic}/batch={batch_id}")

    return feed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# --- drop redeliveries in the stream --------------------------------------------------------

def unique_messages(messages: DataFrame, within_seconds: int) -> dict[str, DataFrame]:
    """Split a batch, earlier arrivals included, into new messages that are no copies and the arrivals
    that a later message may still repeat: the last one of each message, while it is recent."""
    new = drop_redeliveries(messages, within_seconds).where(~F.col("known"))
    newest = messages.groupBy("partition").agg(F.max("timestamp").alias("newest"))
    others = [c for c in messages.columns if c not in ("key", "value", "timestamp", "partition", "offset", "known")]
    last = F.max(F.struct("timestamp", "partition", "offset", *others)).alias("last")
    arrivals = messages.groupBy("key", "value").agg(last).select("key", "value", "last.*", F.lit(True).alias("known"))
    recent = F.unix_micros(F.col("timestamp")) + within_seconds * 1_000_000 >= F.unix_micros(F.col("newest"))
    # One row per partition of the topic.
    return {
        "unique": new.drop("known"),
        "open": arrivals.join(F.broadcast(newest), "partition").where(recent).select(messages.columns),
    }


def dedup_stream(topic: DataFrame, folder: str, within_seconds: int = REDELIVERY_SECONDS, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Start writing a topic without redelivered copies to ``<folder>/unique``.

    The result equals that of ``operators.delivery.drop_redeliveries``, wherever the batches begin
    and however far one partition lags behind another. It needs what a broker promises: messages of
    a partition come in the order of their offsets, and equal keys go to the same partition.
    """
    messages = topic.select(*TOPIC_COLUMNS, F.lit(False).alias("known"))
    return carry_over(messages, folder, lambda batch: unique_messages(batch, within_seconds), trigger)


def stream_drop_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """The topic without redelivered copies, read as a stream."""
    folder = run_folder(spark, "stream_drop_redeliveries")
    run_to_end(dedup_stream(table_stream(spark, root, "change_topic"), folder))
    return spark.read.parquet(f"{folder}/unique").select(*TOPIC_COLUMNS)


# --- keep replicas in step with the validated change stream ---------------------------------

def valid_changes(topic: DataFrame) -> DataFrame:
    """The messages that pass validation, as changes with their topic position."""
    routed = routed_messages(topic).where(F.col("status") == "valid")
    return routed.select(*USER_FIELDS, "state", "log_timestamp", "offset", "partition")


def replica_order():
    """Order of changes from the topic: log time, then offset, then partition."""
    return [F.col("log_timestamp"), F.col("offset"), F.col("partition")]


def sync_winners(changes: DataFrame, folder: str, connect=None, trigger: dict = CATCH_UP, table: str | None = None):
    """Start the replica sync: a stateful aggregation keeps each user's winning change (order
    and tombstone) in the state store, and each micro-batch emits only the users it changed.

    The winners are kept under ``folder``; with ``connect`` their key-value writes also go to the live
    store, and with ``table`` they are merged into a replica state table of a format that supports
    it. Work per batch grows with the batch, not with the replica.
    """

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        save_winners(batch, batch_id, folder)
        if connect is not None:
            kv.send_mutations(kv.mutations_from_winners(batch), connect)
        if table is not None:
            merge_into_table(batch, table)
        batch.unpersist()

    return (
        winners(changes, replica_order()).writeStream.outputMode("update").foreachBatch(save)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()
    )


def winners_schema(spark: SparkSession, changes: DataFrame):
    """Schema of the per-user winners built from ``changes`` (for reading an empty sink)."""
    return winners(spark.createDataFrame([], changes.schema), replica_order()).schema


def sync_replicas_stream(spark: SparkSession, root: str) -> DataFrame:
    """The document replica after the validated change stream is applied to the base snapshot."""
    folder = run_folder(spark, "sync_replicas_stream")
    base = snapshot_at(Tables(spark, root).user_snapshots(), OLD_SNAPSHOT)
    changes = valid_changes(table_stream(spark, root, "change_topic"))
    schema = winners_schema(spark, changes)
    run_to_end(sync_winners(changes, folder))
    base_state = replica_state(base, spark.createDataFrame([], changes.schema), replica_order())
    return live_rows(combine_states(base_state, current_winners(spark, folder, schema)))


def stream_key_value_sync(spark: SparkSession, root: str) -> DataFrame:
    """The key-value replica after the validated change stream is applied to it."""
    folder = run_folder(spark, "stream_key_value_sync")
    t = Tables(spark, root)
    changes = valid_changes(table_stream(spark, root, "change_topic"))
    schema = winners_schema(spark, changes)
    run_to_end(sync_winners(changes, folder))
    muts = kv.mutations_from_winners(current_winners(spark, folder, schema))
    pairs, members = kv.apply_mutations(t.kv_pairs(), t.kv_members(), muts)
    return kv.replica_rows(pairs, members)


# --- validate and route a live topic --------------------------------------------------------

def route_stream(topic: DataFrame, valid_path: str, rejected_path: str, checkpoint: str,
                 trigger: dict = CATCH_UP):
    """Check every message of a topic stream; forward valid ones and quarantine the rest.

    Each micro-batch is routed once (its rows are checked in one pass and cached for the two
    writes) and written to ``batch=<id>`` folders of both outputs, so a batch replayed after a
    restart overwrites its own output instead of adding to it.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        routed = routed_messages(batch).persist()
        routed.where(F.col("status") == "valid").select("key", "value", "partition", "offset", *CHANGE_FIELDS).write.mode(
            "overwrite").parquet(f"{valid_path}/batch={batch_id}")
        routed.where(F.col("status") == "rejected").select("partition", "offset", "value", "timestamp", "reasons").write.mode(
            "overwrite").parquet(f"{rejected_path}/batch={batch_id}")
        routed.unpersist()

    return (
        topic.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def stream_validate_and_route(spark: SparkSession, root: str) -> DataFrame:
    """Route the topic stream: every message once, with ``status`` and ``reasons``, read back
    from the forwarded and quarantined outputs."""
    folder = run_folder(spark, "stream_validate_and_route")
    stream = table_stream(spark, root, "change_topic")
    run_to_end(route_stream(stream, f"{folder}/valid", f"{folder}/rejected", f"{folder}/checkpoint"))
    valid = spark.read.parquet(f"{folder}/valid").select(
        "partition", "offset", F.lit("valid").alias("status"), F.array().cast("array<string>").alias("reasons")
    )
    rejected = spark.read.parquet(f"{folder}/rejected").select(
        "partition", "offset", F.lit("rejected").alias("status"), "reasons"
    )
    return valid.unionByName(rejected)
