"""Jobs over change messages: the wire format, the topic as received, and delivery audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import CHANGE_FIELDS, CHANGE_MESSAGE
from lockstep.functions import wire
from lockstep.functions.json import parse_json_text, unwrap_json_string, with_parsed
from lockstep.functions.times import format_wire_time, parse_wire_time
from lockstep.operators import delivery
from lockstep.operators.sequence import number_by_integer, number_within
from lockstep.operators.validate import violations
from lockstep.plans.defaults import REDELIVERY_SECONDS, TOPIC_PARTITIONS
from lockstep.sources import changelog as cl
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.sources.topic import TOPIC_COLUMNS, append_messages, offset_range
from lockstep.workspace import materialize, run_folder

TEXT_FIELDS = CHANGE_FIELDS[1:]


def session_tz(spark: SparkSession) -> str:
    """The session time zone, which the UTC rendering of times converts from."""
    return spark.conf.get("spark.sql.session.timeZone")


def wire_text(spark: SparkSession, ts: Column) -> Column:
    """A log time as wire text, whatever the session time zone."""
    return format_wire_time(ts, session_tz(spark))


def sent_messages(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """The messages a relay builds from feed rows: the seven fields with the time as wire text,
    plus ``key`` and ``value`` bytes and the feed's own columns for bookkeeping."""
    text = wire_text(spark, F.col("log_timestamp"))
    return feed.select(
        "source_log", "log_id", F.col("log_timestamp").alias("log_time"),
        *[F.col(c) for c in CHANGE_FIELDS[:6]], text.alias("log_timestamp"),
        wire.encode_key(F.col("user_id")).alias("key"),
        wire.encode_change(text).alias("value"),
    )


def received_messages(topic: DataFrame, keep: Sequence[str] = TOPIC_COLUMNS) -> DataFrame:
    """Topic rows (the columns ``keep``) with their decoded seven fields (time as text) and ``corrupt``."""
    parsed = with_parsed(topic, "_v1", parse_json_text(wire.utf8_text(F.col("value"))))
    parsed = with_parsed(parsed, "_v", unwrap_json_string(F.col("_v1")))
    return parsed.select(*keep, wire.decode_variant(F.col("_v")).alias("m")).select(
        *keep, *[F.col(f"m.{f}").alias(f) for f in CHANGE_FIELDS], F.col("m.corrupt").alias("corrupt")
    )


def routed_messages(topic: DataFrame) -> DataFrame:
    """Each message with typed fields, parsed time, ``status`` and ordered ``reasons``."""
    rec = received_messages(topic).withColumn("log_timestamp", parse_wire_time(F.col("log_timestamp")))
    reasons = F.when(F.col("corrupt"), F.array(F.lit("unreadable"))).otherwise(violations(CHANGE_MESSAGE))
    return rec.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    )


def format_log_times(spark: SparkSession, root: str) -> DataFrame:
    """Each after-log time as wire text."""
    log = Tables(spark, root).log_after()
    return log.select("log_id", wire_text(spark, F.col("log_timestamp")).alias("log_text"))


def encode_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row as a UTF-8 JSON message value that keeps null fields."""
    t = Tables(spark, root)
    msgs = sent_messages(spark, cl.change_feed(t.log_after(), t.log_before()))
    return msgs.select("source_log", "log_id", "value")


def unwrap_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Message values as JSON text, one layer of string encoding undone, escapes intact."""
    topic = Tables(spark, root).change_topic()
    return topic.select("partition", "offset", wire.unwrap_payload(F.col("value")).alias("payload"))


def unwrap_payloads_strip(spark: SparkSession, root: str) -> DataFrame:
    """Message values cleaned the legacy way (backslashes deleted, outer quotes stripped)."""
    topic = Tables(spark, root).change_topic()
    return topic.select("partition", "offset", wire.strip_payload(F.col("value")).alias("payload"))


def decode_changes(spark: SparkSession, root: str) -> DataFrame:
    """Messages parsed into typed columns, with unreadable ones flagged."""
    rec = received_messages(Tables(spark, root).change_topic())
    return rec.select(
        "partition", "offset", *CHANGE_FIELDS[:6],
        parse_wire_time(F.col("log_timestamp")).alias("log_timestamp"), "corrupt",
    )


ROUTED_COLUMNS = ("partition", "offset", *CHANGE_FIELDS, "status", "reasons")


def validate_and_route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Check every message; forward valid ones to a second topic and quarantine the rest.

    The routed table is checkpointed once, so both writes and the returned result agree.
    """
    routed = materialize(routed_messages(Tables(spark, root).change_topic()))
    folder = run_folder(spark, "validate_and_route_changes")
    valid = routed.where(F.col("status") == "valid")
    Target("parquet", f"{folder}/valid_topic").append(
        valid.select("key", "value", F.lit("user-changes-valid").alias("topic"), "partition")
    )
    Target("parquet", f"{folder}/quarantine").append(
        routed.where(F.col("status") == "rejected").select("partition", "offset", "value", "timestamp", "reasons")
    )
    return routed.select(*ROUTED_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages with their raw bytes, arrival time and reasons."""
    routed = routed_messages(Tables(spark, root).change_topic())
    return routed.where(F.col("status") == "rejected").select("partition", "offset", "value", "timestamp", "reasons")


def read_topic_offsets(spark: SparkSession, root: str, start: dict[int, int] | None = None,
                       end: dict[int, int] | None = None) -> DataFrame:
    """A bounded range of the topic per partition (by default the whole topic)."""
    return offset_range(Tables(spark, root).change_topic(), start, end)


def number_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each received message's running number within its partition, in offset order."""
    topic = Tables(spark, root).change_topic().select("partition", "offset")
    return number_by_integer(topic, ["partition"], "offset", "position")


def compare_by_position(spark: SparkSession, root: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Pair the nth change sent with the nth message received in each partition."""
    t = Tables(spark, root)
    f = cl.change_feed(t.log_after(), t.log_before())
    sent = sent_messages(spark, f).withColumn(
        "partition", F.coalesce(F.pmod(F.col("user_id"), F.lit(partitions)), F.lit(0)).cast("int")
    ).withColumn("_rank", cl.feed_rank(F.col("source_log")))
    sent = number_within(sent, ["partition"], [F.col("log_time"), F.col("_rank"), F.col("log_id")], "position")
    # Numbered before they are parsed: the numbering looks at the rows twice.
    numbered = number_by_integer(t.change_topic().select("partition", "offset", "value"), ["partition"], "offset", "position")
    received = received_messages(numbered, keep=("partition", "position"))
    return delivery.compare_positions(sent, received, CHANGE_FIELDS)


def undelivered(spark: SparkSession, feed: DataFrame, topic: DataFrame) -> DataFrame:
    """The messages of the feed rows that equal no readable message of the topic on all seven fields."""
    received = received_messages(topic, keep=()).where(~F.col("corrupt"))
    return delivery.missing_messages(sent_messages(spark, feed), received, CHANGE_FIELDS)


def unsent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sent changes that never arrived on the change topic."""
    t = Tables(spark, root)
    return undelivered(spark, cl.change_feed(t.log_after(), t.log_before()), t.change_topic())


def audit_and_resend(spark: SparkSession, feed: DataFrame, topic: Target, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Find the changes of ``feed`` that never arrived on ``topic`` and publish them there again.

    Returns what was missing. They go to the topic that was audited, so the next audit finds them.
    """
    missing = materialize(undelivered(spark, feed, topic.read(spark)))
    part = F.coalesce(F.pmod(F.col("user_id"), F.lit(partitions)), F.lit(0)).cast("int")
    order = [F.col("log_time"), cl.feed_rank(F.col("source_log")), F.col("log_id")]
    append_messages(missing.withColumn("partition", part), topic, order)
    return missing.select(*CHANGE_FIELDS)


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changes sent and messages received per state, and distinct received messages."""
    t = Tables(spark, root)
    sent = cl.change_feed(t.log_after(), t.log_before()).groupBy("state").agg(F.count(F.lit(1)).alias("sent"))
    rec = received_messages(t.change_topic())
    per_msg = rec.groupBy("state", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    received = per_msg.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("received"), F.count(F.lit(1)).alias("received_distinct")
    )
    s, r = sent.alias("s"), received.alias("r")
    joined = s.join(r, F.col("s.state").eqNullSafe(F.col("r.state")), "full_outer")
    return joined.select(
        F.coalesce(F.col("s.state"), F.col("r.state")).alias("state"),
        F.coalesce(F.col("sent"), F.lit(0)).alias("sent"),
        F.coalesce(F.col("received"), F.lit(0)).alias("received"),
        F.coalesce(F.col("received_distinct"), F.lit(0)).alias("received_distinct"),
    )


def drop_redeliveries(spark: SparkSession, root: str, within_seconds: int = REDELIVERY_SECONDS) -> DataFrame:
    """The topic without redelivered copies (equal key and value bytes within the delay)."""
    return delivery.drop_redeliveries(Tables(spark, root).change_topic(), within_seconds).select(*TOPIC_COLUMNS)


def delivery_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of log time: approximate median, 95th and 99th percentile delivery delay."""
    rec = received_messages(Tables(spark, root).change_topic())
    timed = rec.select(F.col("timestamp"), parse_wire_time(F.col("log_timestamp")).alias("log_time")).where(
        F.col("log_time").isNotNull()
    )
    lat = (F.unix_micros("timestamp") - F.unix_micros("log_time")).cast("double") / F.lit(1000.0)
    return delivery.latency_by_hour(timed.withColumn("latency_ms", lat))
