"""Reading and writing at the edges: JSON text, refreshed stores, and topics in any batch split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lockstep.functions.json import as_long, object_fields, parse_json_text
from lockstep.functions.wire import strip_payload, unwrap_payload
from lockstep.operators.delivery import drop_redeliveries
from lockstep.plans import relay
from lockstep.sources.activity import is_blank
from lockstep.sources.targets import Target, jdbc_target
from lockstep.sources.topic import kafka_stream_options
from lockstep.streaming import jobs as streams


@pytest.mark.parametrize(
    ("text", "user"),
    [('{"id": 7}', 7), (' {"id": 7} \n', 7), ('{"id": 7} trailing', None), ('{"id": 7}{"id": 8}', None),
     ('{"id": 7},{"id": 8}', None), ("", None), ('{"id": 7}] x', None), ('{"id": 7}],[{"id": 8}', None), ('{"id": 7}]', None),
     ('{"id": 7},"x"]', None), (None, None), ('{"id": 7', None)],
)
def test_only_a_single_json_value_is_readable(spark, text, user):
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(as_long(object_fields(parse_json_text(F.col("text")), ["id"])["id"])).first()[0] == user


def test_payload_with_text_after_a_string_is_unchanged(spark):
    rows = spark.createDataFrame([(b'"abc" def',), (b'"abc"',), (b'"abc"] def',)], "value binary")
    assert [r[0] for r in rows.select(unwrap_payload(F.col("value"))).collect()] == ['"abc" def', "abc", '"abc"] def']


def test_legacy_cleanup_keeps_a_quote_before_a_final_newline(spark):
    rows = spark.createDataFrame([(b'"abc"\n',)], "value binary")
    assert rows.select(strip_payload(F.col("value"))).first()[0] == 'abc"\n'


def test_unicode_white_space_is_blank(spark):
    assert spark.createDataFrame([("　",)], "t string").select(is_blank(F.col("t"))).first()[0]


def test_named_store_holds_only_its_last_refresh(spark, scratch):
    store = Target("parquet", f"{scratch}/users")
    for n in (1, 2):
        store.refreshed(spark.range(n).withColumn("round", F.lit(n)))
    store.append(spark.range(5, 6).withColumn("round", F.lit(3)))
    assert sorted(map(tuple, store.read(spark).collect())) == [(0, 2), (1, 2), (5, 3)]


def test_relay_reports_an_unreadable_cursor(spark, scratch):
    assert relay.stored_cursor(spark, Target("parquet", f"{scratch}/none")) == {}
    broken = Target("parquet", f"{scratch}/cursor")
    broken.append(spark.range(1))
    with pytest.raises(AnalysisException):
        relay.stored_cursor(spark, broken)


def test_reads_open_the_current_generation_only(spark, scratch):
    store = Target("parquet", f"{scratch}/users")
    for n in range(4):
        store.refreshed(spark.range(n, n + 1))
    # An unfinished refresh: its rows are there, but not marked as current.
    Target("parquet", f"{scratch}/users/store_generation=z").append(spark.range(9, 10))
    assert [r.id for r in store.read(spark).collect()] == [3] and store.exists(spark)
    assert len({f.rsplit("/", 2)[1] for f in store.read(spark).inputFiles()}) == 1
    assert not Target("parquet", f"{scratch}/none").exists(spark)


TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def delivered_twice(partition: int) -> list[tuple]:
    """Made-up messages over ten hours: each comes again after 30 minutes, and the first one also hours later."""
    start = dt.datetime(2024, 3, 1)
    rows = [(n // 2, n) for n in range(20)] + [(0, 30), (0, 31)]
    return [(b"k", f"{partition}-{name}".encode(), "t", partition, n, start + dt.timedelta(minutes=30 * n), 0) for name, n in rows]


def batches_of(split: str) -> list[list[tuple]]:
    """The messages of eight partitions in batches; each partition keeps its order."""
    parts = [delivered_twice(p) for p in range(8)]
    if split == "one":
        return [[m for part in parts for m in part]]
    if split == "partitions":  # A partition's turn comes after the others are ten hours ahead.
        return parts
    return [[m for p, part in enumerate(parts) for m in part[cut * (p + 1) : (cut + 1) * (p + 1)]] for cut in range(22)]


@pytest.mark.parametrize("split", ["one", "partitions", "uneven"])
def test_streamed_deduplication_equals_the_batch_job(spark, scratch, split):
    batches = batches_of(split)
    for at, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        if at == len(batches) // 2:  # The stream stops here and goes on later.
            streams.run_to_end(streams.dedup_stream(read_stream(spark, scratch), f"{scratch}/out"))
    streams.run_to_end(streams.dedup_stream(read_stream(spark, scratch), f"{scratch}/out"))
    kept = {(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out/unique").collect()}
    expected = drop_redeliveries(spark.read.parquet(f"{scratch}/topic"), 3600)
    assert kept == {(r.partition, r.offset) for r in expected.collect()} == {(p, n) for p in range(8) for n in [*range(0, 20, 2), 30]}


def read_stream(spark, scratch):
    topic = streams.file_stream(spark, f"{scratch}/topic", spark.read.parquet(f"{scratch}/topic").schema, max_files=1)
    return topic


def test_only_recent_arrivals_are_carried_on(spark):
    rows = spark.createDataFrame([(*m, False) for m in delivered_twice(0) + delivered_twice(1)[:4]], TOPIC + ", known boolean")
    left = streams.unique_messages(rows, 3600)["open"].collect()
    assert sorted((r.partition, r.offset) for r in left) == [(0, 31), (1, 1), (1, 3)] and all(r.known for r in left)


def test_kafka_streams_can_read_chosen_partitions():
    assert kafka_stream_options("b:9092", "changes")["subscribe"] == "changes"
    chosen = kafka_stream_options("b:9092", "changes", partitions=[0, 5])
    assert chosen["assign"] == '{"changes": [0, 5]}' and "subscribe" not in chosen


def test_rows_are_appended_to_a_database():
    """A stand-in for a frame and its writer; nothing is contacted."""
    calls = []

    class Frame:
        def __getattr__(self, name):
            return self if name in ("write", "sparkSession") else lambda *a, **k: calls.append((name, a, k)) or self

    jdbc_target("jdbc:mysql://db:3306/sync", "Users").append(Frame())
    options = {"url": "jdbc:mysql://db:3306/sync", "dbtable": "Users"}
    assert calls == [("format", ("jdbc",), {}), ("mode", ("append",), {}), ("options", (), options), ("save", (), {})]
