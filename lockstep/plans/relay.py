"""Relay of the change logs to the change topic, with a stored cursor per log.

Each poll publishes the feed rows after the stored cursor and stores the new cursor only after
the publish succeeded. The cursor is each log's greatest published ``log_id``: ids follow
commit order, so a row that commits late with an older timestamp still lies after the cursor
and is never skipped (``changes.late_commits`` lists the rows a timestamp cursor would miss).
A poll that fails before storing its cursor is published again by the next poll (at least
once); readers drop such redeliveries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import CHANGE_FIELDS
from lockstep.plans.defaults import RELAY_CURSOR, TOPIC_PARTITIONS
from lockstep.plans.messages import received_messages, sent_messages
from lockstep.sources import changelog as cl
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import materialize, run_folder

TOPIC_NAME = "user-changes"


def stored_cursor(spark: SparkSession, cursors: Target) -> dict[str, int]:
    """The greatest published log id per log (one value per log, so a handful of rows)."""
    try:
        rows = cursors.read(spark).groupBy("source_log").agg(F.max("log_id").alias("log_id")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.source_log: r.log_id for r in rows}


def after_cursor(feed: DataFrame, cursor: dict[str, int]) -> DataFrame:
    """Feed rows after the cursor; one literal filter per log, pushed to the log's scan."""
    cond = F.lit(False)
    for log in (cl.AFTER, cl.BEFORE):
        mine = F.col("source_log") == log
        if log in cursor:
            mine = mine & (F.col("log_id") > cursor[log])
        cond = cond | mine
    return feed.where(cond)


def topic_rows(spark: SparkSession, msgs: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Messages as a file topic's rows; a user's messages share a partition and keep order."""
    part = F.coalesce(F.pmod(F.col("user_id"), F.lit(partitions)), F.lit(0)).cast("int")
    return msgs.select("key", "value", F.lit(TOPIC_NAME).alias("topic"), part.alias("partition"),
                       "source_log", "log_id")


def in_send_order(msgs: DataFrame) -> DataFrame:
    """Messages arranged so each user's changes are sent by one task, in feed order.

    Hash partitioning on the key spreads users over all tasks (not just one per topic
    partition); only the changes of a single user are serialised, which per-key order needs.
    Changes without a user have no order to keep and are spread by their log id.
    """
    rank = cl.feed_rank(F.col("source_log"))
    return msgs.repartition(F.coalesce("key", F.encode(F.col("log_id").cast("string"), "UTF-8"))).sortWithinPartitions("key", "log_time", rank, "log_id")


def publish_changes(spark: SparkSession, changes: DataFrame, topic: Target, poll: int | None = None) -> None:
    """Publish feed rows to a topic: encoded, keyed by user and sent per user in feed order.
    A Kafka target takes ``key`` and ``value``; a file topic gets the Kafka source's columns."""
    msgs = in_send_order(sent_messages(spark, changes))
    if topic.format == "kafka":
        topic.append(msgs)
        return
    rows = topic_rows(spark, msgs)
    topic.append(rows.withColumn("poll", F.lit(poll)) if poll is not None else rows)


def relay_poll(spark: SparkSession, feed: DataFrame, topic: Target, cursors: Target, poll: int) -> int:
    """Publish the feed rows after the stored cursor, then store the new cursor; rows sent."""
    new = materialize(after_cursor(feed, stored_cursor(spark, cursors)))
    sent = new.count()
    if sent:
        publish_changes(spark, new, topic, poll)
        cursors.append(new.groupBy("source_log").agg(F.max("log_id").alias("log_id")).withColumn("poll", F.lit(poll)))
    return sent


def published(spark: SparkSession, topic: Target) -> DataFrame:
    """The relayed messages read back: decoded seven fields (time as text), key and value."""
    return received_messages(topic.read(spark), keep=("key", "value", "poll")).select(*CHANGE_FIELDS, "key", "value", "poll")


def relay_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Relay the whole feed: a first poll publishes every row, a second poll finds nothing."""
    t = Tables(spark, root)
    feed = cl.change_feed(t.log_after(), t.log_before())
    folder = run_folder(spark, "relay_change_log")
    topic, cursors = Target("parquet", f"{folder}/topic"), Target("parquet", f"{folder}/cursor")
    relay_poll(spark, feed, topic, cursors, 1)
    relay_poll(spark, feed, topic, cursors, 2)
    return published(spark, topic).drop("poll")


def resume_relay_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Relay, stop, resume: the first poll sees the log as committed up to the stop (the rows
    up to the last one logged before the cursor time), the resumed poll sees all of it.
    Every feed row is published exactly once; ``poll`` tells which run sent it."""
    t = Tables(spark, root)
    feed = cl.change_feed(t.log_after(), t.log_before())
    stop_time = RELAY_CURSOR[0]
    cuts = {
        r.source_log: r.cut
        for r in feed.where(F.col("log_timestamp") < F.lit(stop_time))
        .groupBy("source_log").agg(F.max("log_id").alias("cut")).collect()
    }
    visible = F.lit(False)
    for log, cut in cuts.items():
        visible = visible | ((F.col("source_log") == log) & (F.col("log_id") <= cut))
    committed = feed.where(visible)
    folder = run_folder(spark, "resume_relay_after_stop")
    topic, cursors = Target("parquet", f"{folder}/topic"), Target("parquet", f"{folder}/cursor")
    relay_poll(spark, committed, topic, cursors, 1)
    relay_poll(spark, feed, topic, cursors, 2)
    return published(spark, topic)
