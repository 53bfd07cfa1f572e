"""Merging activity, undoing a run, restoring documents and tracking drift, on made-up rows."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lockstep.contracts import USER_FIELDS
from lockstep.plans import restore, users
from lockstep.plans.messages import wire_text
from lockstep.sources.changelog import change_feed
from lockstep.sources.targets import Target
from lockstep.streaming import drift
from lockstep.streaming.jobs import file_stream
from lockstep.streaming.sinks import run_to_end
from tests import oracle

USER_DDL = "user_id bigint, login string, gravatar_id string, avatar_url string, url string"
LOG_DDL = f"log_id bigint, {USER_DDL}, state string, log_timestamp timestamp"
START = datetime(2024, 3, 5, tzinfo=timezone.utc)


def stores(scratch, *names):
    return [Target("parquet", f"{scratch}/{name}") for name in names]


def logins(df):
    return {r.user_id: r.login for r in df.collect()}


def test_merging_activity_twice_changes_nothing_more(spark, scratch):
    def line(number, user, login, created, archive="2024-03-05-1.json", **more):
        actor = {"id": user, "login": login, "gravatar_id": None, "avatar_url": "", "url": "u"} | more
        return number, archive, number, json.dumps({"actor": actor, "created_at": created})

    lines = spark.createDataFrame([
        line(1, 1, "new", "2024-03-05T01:00:00Z"), line(2, 1, "older", "2024-03-05T00:30:00Z", "2024-03-07-9.json"),
        line(3, 2, "b", "2024-03-05T01:00:00Z"), line(4, 3, "first", "2024-03-05T01:00:00Z"), line(5, 3, "tied", "2024-03-05T01:00:00Z"),
        line(6, 4, "too early", "2024-03-05T00:00:00Z"), line(7, 5, "long", "2024-03-06T00:00:00Z", url="x" * 256), line(8, None, "c", "2024-03-06T00:00:00Z"),
    ], "line_id bigint, archive string, line_no int, body string")
    base = spark.createDataFrame([(1, "old", "", "", "u"), (2, "b", None, "", "u"), (4, "d", None, "", "u")], USER_DDL)
    table, after, before = stores(scratch, "users", "after", "before")
    merged = users.merge_activity(base, lines, table, after, before, START)
    assert {r.user_id: r.change for r in merged.collect()} == {1: "updated", 2: "unchanged", 3: "inserted", 4: "unchanged"}
    assert logins(table.read(spark)) == {1: "new", 2: "b", 3: "tied", 4: "d"}
    assert logins(after.read(spark)) == {1: "new", 3: "tied"} and logins(before.read(spark)) == {1: "old"}
    again = users.merge_activity(table.read(spark), lines, table, after, before, START)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert after.read(spark).count() == 2 and logins(table.read(spark)) == {1: "new", 2: "b", 3: "tied", 4: "d"}


def test_undo_restores_the_table_and_logs_it(spark, scratch):
    def row(log_id, user, login, state, hours):
        return log_id, user, login, None, "u", "v", state, START + timedelta(hours=hours)

    after = spark.createDataFrame([
        row(1, 1, "a", "INSERT", -9), row(2, 1, "bad", "UPDATE", 1), row(3, 1, "worse", "UPDATE", 2), row(4, 2, "created", "INSERT", 0),
        row(5, 3, "back", "INSERT", 3), row(6, 4, "no old image", "UPDATE", 1), row(7, 6, "kept", "INSERT", -1), row(8, None, "x", "INSERT", 1),
    ], LOG_DDL)
    before = spark.createDataFrame([
        row(1, 1, "a", "UPDATE", 1), row(2, 1, "bad", "UPDATE", 2), row(3, 3, "gone", "DELETE", 3), row(4, 5, "lost", "DELETE", 1), row(5, 5, "also", "DELETE", 1),
    ], LOG_DDL)
    plan = users.undo_plan(after, before, START)
    assert {r.user_id: (r.action, r.login) for r in plan.collect()} == {
        1: ("restore", "a"), 2: ("remove", None), 3: ("restore", "gone"), 4: ("unknown", None), 5: ("restore", "lost")}
    current = spark.createDataFrame([(i, n, None, "u", "v") for i, n in ((1, "worse"), (2, "created"), (3, "back"), (4, "no old image"), (6, "kept"))], USER_DDL)
    table, new, old, unknown = stores(scratch, "users", "after", "before", "unknown")
    users.undo_changes(plan, current, table, new, old, unknown)
    assert logins(table.read(spark)) == {1: "a", 3: "gone", 4: "no old image", 5: "lost", 6: "kept"}
    assert {(r.user_id, r.state) for r in new.read(spark).collect()} == {(1, "UPDATE"), (3, "UPDATE"), (5, "INSERT")}
    assert {(r.user_id, r.state) for r in old.read(spark).collect()} == {(1, "UPDATE"), (2, "DELETE"), (3, "UPDATE")}
    assert [r.user_id for r in unknown.read(spark).collect()] == [4]


TEXTS = ["plain / ok", 'a"b\\c', "é̈ ß", "\U0001f600!", "tab\tline\nfeed\r\b\f\x7f\x01", "", None, "u00e9"]


def test_damaged_texts_are_escapes_without_backslashes(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select(restore.damaged_text(F.col("t"))).collect()
    expected = [None if t is None else json.dumps(t).replace("\x7f", "\\u007f")[1:-1].replace("\\", "") for t in TEXTS]
    assert [r[0] for r in rows] == expected


def test_restored_documents_keep_their_other_fields(spark, scratch):
    when = "2024-03-05 00:00:00.000000"

    def document(login, **more):
        return json.dumps({"_id": "x", "user_id": 1, "login": login, "gravatar_id": None, "avatar_url": "", "url": "v", "state": "UPDATE", "log_timestamp": when} | more)

    docs = spark.createDataFrame([
        ("1", document("u00e9", note={"n": [1, None]})), ("2", document("é")), ("3", document("u00e9", user_id=2)),
        ("4", document("u00e9", user_id="1")), ("5", "no json"), ("6", document("u00e9")),
    ], "oid string, doc string")
    feed = [(1, 1, "é", None, "", "v", "UPDATE", START), (2, 2, "é", None, "", "v", "UPDATE", START), (3, 2, "\\u00e9", None, "", "v", "UPDATE", START)]
    log = spark.createDataFrame(feed, LOG_DDL)
    changes = change_feed(log, log.limit(0)).withColumn("log_text", wire_text(spark, F.col("log_timestamp")))
    (collection,) = stores(scratch, "docs")
    found = restore.restore_documents(docs, changes, collection)
    assert {tuple(r) for r in found.collect()} == {(oid, 1, "é", None, "", "v") for oid in "16"}
    stored = {r.oid: r.doc for r in collection.read(spark).collect()}
    assert json.loads(stored["1"]) == json.loads(document("é", note={"n": [1, None]}))
    assert {o: stored[o] for o in "2345"} == {r.oid: r.doc for r in docs.where("oid IN ('2', '3', '4', '5')").collect()}
    assert restore.damaged_documents(collection.read(spark), changes).isEmpty()


@pytest.mark.parametrize("stop", [False, True])
def test_drift_is_the_same_for_any_order_and_after_a_stop(spark, scratch, stop):
    root = oracle.data_root("sf0.001")
    start = drift.first_versions(*(spark.createDataFrame([], USER_DDL),) * 2, drift.key_value_users(
        *(spark.read.parquet(f"{root}/{t}.parquet").limit(0) for t in ("kv_pairs", "kv_members"))))
    sent, writes = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("relay_sent", "copy_writes"))
    versions = start.unionByName(drift.table_changes(sent)).unionByName(drift.store_writes(writes))
    expected = Counter(map(tuple, drift.judged(versions).where("document_status != 'ok' OR key_value_status != 'ok'").collect()))
    parts = versions.repartition(4).persist()
    parts.count()
    for number in range(4):
        parts.where(F.spark_partition_id() == 3 - number).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if stop and number == 1:
            run_to_end(drift.track_drift(file_stream(spark, f"{scratch}/in", versions.schema, max_files=1), f"{scratch}/out"))
    run_to_end(drift.track_drift(file_stream(spark, f"{scratch}/in", versions.schema, max_files=1), f"{scratch}/out"))
    assert Counter(map(tuple, drift.drifted_users(spark, f"{scratch}/out").collect())) == expected and expected


def test_drift_ends_when_the_copies_catch_up(spark, scratch):
    user = dict(zip(USER_FIELDS, (7, "a", None, "", "u")))
    sent = spark.createDataFrame([(1, "change", "INSERT", *user.values())], f"seq bigint, kind string, state string, {USER_DDL}")
    steps = [drift.table_changes(sent)]
    for number, store in enumerate(("document", "key_value")):
        write = spark.createDataFrame([(number, store, "put", *user.values())], f"write_id bigint, store string, action string, {USER_DDL}")
        steps.append(drift.store_writes(write))
    seen = []
    for step in steps:
        step.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(drift.track_drift(file_stream(spark, f"{scratch}/in", step.schema), f"{scratch}/out"))
        seen.append([tuple(r) for r in drift.drifted_users(spark, f"{scratch}/out").collect()])
    assert seen == [[(7, "missing", "missing")], [(7, "ok", "missing")], []]
