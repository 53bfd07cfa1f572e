"""The delivery audit and the document sync give the same result for any split into batches."""

import json
import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lockstep.contracts import CHANGE_FIELDS
from lockstep.plans import loads
from lockstep.sources.targets import Target
from lockstep.streaming import relay, sinks
from lockstep.streaming.jobs import file_stream
from tests import oracle


def partition_files(table, folder, first, last):
    """One file per topic partition, so that each batch runs ahead of the partitions after it."""
    for p in range(first, last):
        table.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(folder)


def test_audit_survives_lagging_partitions_and_a_restart(spark, scratch):
    root = oracle.data_root("sf0.01")
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in ("relay_sent", "relay_topic")}
    for first, last in ((0, 2), (2, 4)):
        for name, table in tables.items():
            partition_files(table, f"{scratch}/{name}", first, last)
        sent, topic = (file_stream(spark, f"{scratch}/{n}", t.schema, max_files=1) for n, t in tables.items())
        sinks.run_to_end(relay.audit_delivery(relay.numbered_events(sent, topic), f"{scratch}/audit"))
    found = relay.lost_changes(spark, f"{scratch}/audit", relay.numbered_events(sent, topic))
    rows = found.select("seq", "partition", "sent_at", *CHANGE_FIELDS).collect()
    expected = oracle.duckdb_rows(oracle.sql_of("stream_audit_with_end_marker"), root)
    assert oracle.bag(rows) == oracle.bag(expected), oracle.diff_report(rows, expected)


def test_a_partition_that_delivers_nothing_is_reported(spark, scratch):
    root = oracle.data_root("sf0.01")
    sent, topic = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("relay_sent", "relay_topic"))
    sent.write.parquet(f"{scratch}/sent")
    topic.where("partition != 1").write.parquet(f"{scratch}/topic")

    def audit():
        events = relay.numbered_events(*(file_stream(spark, f"{scratch}/{n}", t.schema) for n, t in (("sent", sent), ("topic", topic))))
        sinks.run_to_end(relay.audit_delivery(events, f"{scratch}/audit"))
        return [r.seq for r in relay.lost_changes(spark, f"{scratch}/audit", events).collect()]

    before = audit()
    silent = {r.seq for r in sent.where("partition = 1 AND kind = 'change'").collect()}
    assert silent and silent <= set(before) and len(before) == len(set(before))
    # The partition wakes up: what was only late is no loss any more, and nothing is reported twice.
    topic.where("partition = 1").write.mode("append").parquet(f"{scratch}/topic")
    expected = [row[0] for row in oracle.duckdb_rows(oracle.sql_of("stream_audit_with_end_marker"), root)]
    assert sorted(audit()) == sorted(expected)


def stand_in_collection(folder):
    """A stand-in for a document store: it logs its calls to files, in order of time."""

    def connect():
        class Collection:
            def log(self, call, value):
                Path(folder, f"{time.time_ns()}-{uuid.uuid4().hex}").write_text(json.dumps([call, value]))

            def delete_many(self, match):
                self.log("delete", match["user_id"]["$in"])

            def insert_many(self, documents):
                self.log("insert", documents)

        return Collection()

    return connect


def test_document_sync_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    root = oracle.data_root("sf0.01")
    topic = spark.read.parquet(f"{root}/relay_topic.parquet")
    topic.repartition(5, "offset").write.parquet(f"{scratch}/topic")
    calls = Path(scratch, "calls")
    calls.mkdir()
    stream = file_stream(spark, f"{scratch}/topic", topic.schema, max_files=1)
    sinks.run_to_end(*relay.sync_documents(stream, f"{scratch}/sync", stand_in_collection(str(calls))))
    changes = sinks.current_winners(spark, f"{scratch}/sync", relay.latest_changes(topic).schema)
    docs = spark.read.parquet(f"{root}/user_docs.parquet")
    rows = relay.synced_documents(docs, changes).collect()
    expected = oracle.duckdb_rows(oracle.sql_of("stream_document_sync"), root)
    assert oracle.bag(rows) == oracle.bag(expected), oracle.diff_report(rows, expected)
    assert {r.upto for r in spark.read.parquet(f"{scratch}/sync/compacted").select("upto").distinct().collect()} == {1, 3}

    live = {}
    for call in sorted(calls.iterdir()):
        kind, value = json.loads(call.read_text())
        for item in value:
            if kind == "delete":
                live.pop(item, None)
            else:
                live[item["user_id"]] = item["login"]
    assert live == {r.user_id: r.login for r in changes.where("state != 'DELETE'").collect()}
    aside = spark.read.parquet(f"{scratch}/sync/set_aside").count()
    assert aside == relay.numbered_changes(topic).where(~relay._usable()).count() > 0


@pytest.mark.parametrize("kept", [0, 3])
def test_three_store_load_restores_lost_rows(spark, scratch, kept):
    # Made-up archive lines; the stores already hold some rows of a load that stopped half-way.
    actor = {"id": 7, "login": "a", "gravatar_id": "", "avatar_url": None, "url": "u"}
    bodies = [json.dumps({"actor": actor | {"login": name}}) for name in ("a", "a", "b", "a", "c")] + ['{"actor": null}']
    lines = spark.createDataFrame([(i, "2024-03-04-1.json", i, b) for i, b in enumerate(bodies)],
                                  "line_id bigint, archive string, line_no int, body string")
    relational, documents, pairs, report = (Target("parquet", f"{scratch}/{n}") for n in ("r", "d", "k", "report"))
    others = set()
    if kept:
        others = {("member", "online", "x")}
        pairs.refreshed(spark.createDataFrame([("entry", "user:7:avatar_url", "old"), *others],
                                              "kind string, name string, value string"))
        loads.append_relational(loads.relational_source(lines, "2024-03-04").limit(kept), relational)
    for _ in range(2):
        loads.load_three_stores(spark, lines, relational, documents, pairs, report)
        assert sorted(r.login for r in loads.tagged_rows(relational.read(spark)).collect()) == ["a", "a", "a", "b", "c"]
        assert documents.read(spark).select("oid").distinct().count() == 5
        assert {tuple(r) for r in pairs.read(spark).select("kind", "name", "value").collect()} == {
            ("entry", "user:7:login", "c"), ("entry", "user:7:gravatar_id", ""), ("entry", "user:7:url", "u"),
            ("member", "user_id", "user:7")} | others
    assert {(r.source_rows, r.target_rows) for r in report.read(spark).collect()} == {(5, 5)}
