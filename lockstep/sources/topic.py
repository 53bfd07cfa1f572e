"""Change topics: Kafka, or a parquet folder with the Kafka source's columns offline.

Rows carry ``key, value, topic, partition, offset, timestamp, timestampType``. Bounded reads
take per-partition offset ranges, as Kafka's batch source does with ``startingOffsets`` and
``endingOffsets``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.operators.sequence import number_within
from lockstep.sources.targets import Target

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def offset_range(
    messages: DataFrame,
    start: dict[int, int] | None = None,
    end: dict[int, int] | None = None,
) -> DataFrame:
    """Messages with ``start[p] <= offset < end[p]`` per partition ``p``.

    A partition without a start begins at its earliest offset, one without an end runs to its
    latest. The bounds become one filter on raw columns, so a file topic prunes row groups.
    """
    start, end = start or {}, end or {}
    cond = F.lit(True)
    for p, s in start.items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") >= s))
    for p, e in end.items():
        cond = cond & ((F.col("partition") != p) | (F.col("offset") < e))
    return messages.where(cond).select(*TOPIC_COLUMNS)


def append_messages(messages: DataFrame, topic: Target, order: Sequence[Column]) -> None:
    """Publish ``messages(key, value, partition, ...)`` to a topic, each partition in ``order``.

    A broker numbers them itself. In a file topic they get the offsets after the last one of their
    partition, so that reading by offset and numbering by position go on working.
    """
    if not topic.is_file:
        topic.append(messages.repartition("key").sortWithinPartitions("key", *order))
        return
    stored = topic.read(messages.sparkSession)
    ends = stored.groupBy("partition").agg((F.max("offset") + 1).alias("_next"), F.max("topic").alias("topic"))
    numbered = number_within(messages, ["partition"], order, "_position").join(ends, "partition", "left")
    topic.append(
        numbered.select(
            "key",
            "value",
            "topic",
            "partition",
            (F.coalesce("_next", F.lit(0)) + F.col("_position") - 1).alias("offset"),
            F.current_timestamp().cast(stored.schema["timestamp"].dataType).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
    )


def read_kafka_range(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: dict[int, int] | None = None,
    end: dict[int, int] | None = None,
) -> DataFrame:
    """The same bounded read against a Kafka broker, with Spark's Kafka batch source."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "subscribe", topic
    )
    if start:
        reader = reader.option("startingOffsets", json.dumps({topic: {str(p): o for p, o in start.items()}}))
    if end:
        reader = reader.option("endingOffsets", json.dumps({topic: {str(p): o for p, o in end.items()}}))
    return reader.load().select(*TOPIC_COLUMNS)


def kafka_stream_options(servers: str, topic: str, start: str = "earliest", partitions: Sequence[int] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka stream source: the whole topic, or only the given partitions of it."""
    chosen = {"subscribe": topic} if partitions is None else {"assign": json.dumps({topic: list(partitions)})}
    return {"kafka.bootstrap.servers": servers, "startingOffsets": start, **chosen}


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                      partitions: Sequence[int] | None = None) -> DataFrame:
    """The change topic as a stream from Kafka, from its earliest offset by default; the columns
    are the same as the file stand-in's, so every stream job runs on either. With ``partitions``, the
    stream reads only those, so that several streams can share a large topic."""
    options = kafka_stream_options(servers, topic, start, partitions)
    return spark.readStream.format("kafka").options(**options).load().select(*TOPIC_COLUMNS)


def kafka_target(servers: str, topic: str):
    """A Kafka topic as a write target: rows with ``key`` and ``value`` become messages, and
    Kafka's partitioner keeps every key on one partition, in send order."""
    return Target("kafka", None, {"kafka.bootstrap.servers": servers, "topic": topic})
