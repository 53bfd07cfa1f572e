"""Jobs with side effects: repeated repair, relay restart, and stream against batch."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lockstep.contracts import USER_FIELDS
from lockstep.operators.replicas import live_rows, replica_state
from lockstep.plans import loads, relay
from lockstep.sources.targets import Target
from lockstep.sources.changelog import change_feed
from lockstep.streaming import jobs
from tests import oracle

USER_DDL = "user_id bigint, login string, gravatar_id string, avatar_url string, url string"
LOG_DDL = "log_id bigint, " + USER_DDL + ", state string, log_timestamp timestamp"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_second_repair_appends_nothing(spark, scratch):
    # Made-up load rows and a made-up damaged target.
    row, other = (1, "a", None, "u", "v"), (2, "b", "", "u", "v")
    source = spark.createDataFrame([row, row, row, other], USER_DDL)
    target = Target("parquet", f"{scratch}/users")
    target.append(spark.createDataFrame([row + ("spark_write",), (2, "B", "", "u", "v", "spark_write"),
                                         (3, "old", None, "u", "v", None)], USER_DDL + ", spark_temp string"))
    first = loads.repair_relational(spark, source, target)
    assert (first.source_rows, first.target_rows, first.missing_rows, first.surplus_rows) == (4, 2, 3, 1)
    second = loads.repair_relational(spark, source, target)
    assert second.missing_rows == 0 and second.surplus_rows == 1
    tagged = bag(loads.tagged_rows(target.read(spark)))
    assert tagged == Counter({row: 3, other: 1, (2, "B", "", "u", "v"): 1})
    assert target.read(spark).where(F.col("spark_temp").isNull()).count() == 1


def test_relay_resume_publishes_late_commits_once(spark, scratch):
    # Made-up change-log rows.
    t0 = datetime(2024, 3, 4, tzinfo=timezone.utc)
    after = spark.createDataFrame([
        (1, 10, "a", None, "u", "v", "INSERT", t0),
        (2, 11, "b", None, "u", "v", "INSERT", t0 + timedelta(seconds=5)),
        (3, 12, "c", None, "u", "v", "INSERT", t0 + timedelta(seconds=2)),  # committed late, older time
    ], LOG_DDL)
    before = spark.createDataFrame([(500, 10, "a", None, "u", "v", "DELETE", t0 + timedelta(seconds=9))], LOG_DDL)
    feed = change_feed(after, before)
    topic, cursors = Target("parquet", f"{scratch}/topic"), Target("parquet", f"{scratch}/cursor")
    assert relay.relay_poll(spark, feed.where(F.col("log_id") <= 2), topic, cursors, 1) == 2
    assert relay.relay_poll(spark, feed, topic, cursors, 2) == 2
    assert relay.relay_poll(spark, feed, topic, cursors, 3) == 0
    out = relay.published(spark, topic)
    assert sorted(r.login for r in out.collect()) == ["a", "a", "b", "c"]
    keys = {bytes(r.key) for r in out.collect()}
    assert keys == {b"10", b"11", b"12"}


def test_stream_sync_equals_batch_over_many_batches(spark, scratch):
    root = oracle.data_root("sf0.01")
    topic = spark.read.parquet(f"{root}/change_topic.parquet")
    topic.repartition(5, "offset").write.parquet(f"{scratch}/topic_files")
    changes = jobs.valid_changes(jobs.file_stream(spark, f"{scratch}/topic_files", topic.schema, max_files=1))
    schema = jobs.winners_schema(spark, changes)
    jobs.run_to_end(jobs.sync_winners(changes, f"{scratch}/sync"))
    streamed = live_rows(jobs.current_winners(spark, f"{scratch}/sync", schema))
    batch = live_rows(replica_state(None, jobs.valid_changes(topic), jobs.replica_order()))
    assert bag(streamed) == bag(batch.select(*USER_FIELDS))
    emitted = spark.read.parquet(f"{scratch}/sync/winners")
    assert emitted.select("batch").distinct().count() == 5
    assert emitted.count() < 5 * batch.count()


def test_streams_resume_without_skipping_or_repeating(spark, scratch):
    root = oracle.data_root("sf0.01")
    topic = spark.read.parquet(f"{root}/change_topic.parquet")
    parts = [topic.where(F.col("partition") == p) for p in range(4)]
    src = f"{scratch}/incoming"
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(src)

    def stream():
        return jobs.file_stream(spark, src, topic.schema, max_files=1)

    jobs.run_to_end(jobs.append_to_documents(stream(), f"{scratch}/docs", f"{scratch}/docs_ck"))
    jobs.run_to_end(jobs.sync_winners(jobs.valid_changes(stream()), f"{scratch}/sync"))
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(src)
    jobs.run_to_end(jobs.append_to_documents(stream(), f"{scratch}/docs", f"{scratch}/docs_ck"))
    changes = jobs.valid_changes(stream())
    jobs.run_to_end(jobs.sync_winners(changes, f"{scratch}/sync"))
    docs = spark.read.parquet(f"{scratch}/docs")
    assert docs.count() == topic.count()
    assert docs.select("partition", "offset").distinct().count() == topic.count()
    streamed = live_rows(jobs.current_winners(spark, f"{scratch}/sync", jobs.winners_schema(spark, changes)))
    batch = live_rows(replica_state(None, jobs.valid_changes(topic), jobs.replica_order()))
    assert bag(streamed) == bag(batch.select(*USER_FIELDS))


def test_audit_after_resend_reports_nothing(spark, scratch):
    from lockstep.plans import messages

    root = oracle.data_root("sf0.01")
    logs = [spark.read.parquet(f"{root}/user_log_{side}.parquet") for side in ("after", "before")]
    given = spark.read.parquet(f"{root}/change_topic.parquet")
    topic = Target("parquet", f"{scratch}/topic")
    topic.append(given)
    missing = messages.audit_and_resend(spark, change_feed(*logs), topic)
    assert bag(missing) == bag(messages.unsent_changes(spark, root).select(missing.columns)) and not missing.isEmpty()
    assert messages.audit_and_resend(spark, change_feed(*logs), topic).isEmpty()
    # The topic goes on where it ended: no offset is used twice, and the new ones have no gaps.
    ends = {r.partition: r.last for r in given.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    whole = topic.read(spark)
    assert whole.schema == given.schema and whole.count() == given.count() + missing.count()
    new = [r for r in whole.collect() if r.offset > ends[r.partition]]
    for p, last in ends.items():
        offsets = sorted(r.offset for r in new if r.partition == p)
        assert offsets == list(range(last + 1, last + 1 + len(offsets)))
    assert len(new) == missing.count()


def test_stream_routing_matches_batch_and_adds_up(spark, scratch):
    from lockstep.plans.messages import routed_messages

    root = oracle.data_root("sf0.01")
    topic = spark.read.parquet(f"{root}/change_topic.parquet")
    topic.repartition(3, "offset").write.parquet(f"{scratch}/topic_files")
    stream = jobs.file_stream(spark, f"{scratch}/topic_files", topic.schema, max_files=1)
    jobs.run_to_end(jobs.route_stream(stream, f"{scratch}/valid", f"{scratch}/rejected", f"{scratch}/ck"))
    valid = spark.read.parquet(f"{scratch}/valid")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert valid.count() + rejected.count() == topic.count()
    batch = routed_messages(topic)
    def keyed(df):
        return Counter((r.partition, r.offset, tuple(r.reasons)) for r in df.collect())

    assert keyed(rejected) == keyed(batch.where(F.col("status") == "rejected"))
    assert valid.select("batch").distinct().count() == 3


def test_split_lines_add_up(spark, scratch):
    from lockstep.plans.activity import activity_users, split_event_lines

    root = oracle.data_root("sf0.01")
    lines = spark.read.parquet(f"{root}/event_lines.parquet")
    split_event_lines(lines, Target("parquet", f"{scratch}/lines"))
    out = spark.read.parquet(f"{scratch}/lines")
    assert out.count() == lines.count()
    assert out.select("line_id").distinct().count() == lines.count()
    loaded = out.where(F.col("outcome") == "loaded").select("line_id", *USER_FIELDS)
    users = activity_users(lines).where(F.col("user_id").isNotNull() & F.col("login").isNotNull())
    assert bag(loaded) == bag(users)


def test_json_lines_document_store_round_trip(spark, scratch):
    from lockstep.sources.documents import read_documents, write_documents

    # Made-up user rows with awkward text.
    rows = spark.createDataFrame([(1, "a", None, "x", "u", "spark_write"), (2147483648, "é\"\\", "", None, "u", None)],
                                 USER_DDL + ", spark_temp string")
    store = Target("json", f"{scratch}/docs")
    write_documents(rows, store, "b1")
    write_documents(rows.limit(1), store, "b2")
    back = read_documents(spark, store)
    assert bag(back.drop("oid")) == Counter({(1, "a", None, "x", "u", "spark_write"): 2,
                                             (2147483648, "é\"\\", "", None, "u", None): 1})
    tagged = read_documents(spark, store, match=F.col("spark_temp") == "spark_write")
    assert tagged.count() == 2


def test_minute_monitor_over_many_batches_equals_batch_counts(spark, scratch):
    from lockstep.plans.messages import decode_changes

    root = oracle.data_root("sf0.01")
    topic = spark.read.parquet(f"{root}/change_topic.parquet")
    topic.repartition(4).write.parquet(f"{scratch}/topic_files")
    stream = jobs.file_stream(spark, f"{scratch}/topic_files", topic.schema, max_files=1)
    updates = f"{scratch}/updates"
    jobs.run_to_end(jobs.write_counts(jobs.minute_counts(stream), updates, f"{scratch}/ck"))
    got = jobs.latest_counts(spark, updates)
    dec = decode_changes(spark, root).where(~F.col("corrupt") & F.col("log_timestamp").isNotNull())
    expected = dec.groupBy(F.window("log_timestamp", "1 minute").start.alias("window_start"), "state").count()
    assert bag(got) == bag(expected)
    assert spark.read.parquet(updates).select("batch").distinct().count() == 4


def test_file_log_relay_over_many_batches_equals_batch_relay(spark, scratch):
    from lockstep.plans.messages import sent_messages

    root = oracle.data_root("sf0.01")
    after = spark.read.parquet(f"{root}/user_log_after.parquet")
    before = spark.read.parquet(f"{root}/user_log_before.parquet")
    after.repartition(3, "log_id").write.parquet(f"{scratch}/after")
    before.repartition(2, "log_id").write.parquet(f"{scratch}/before")
    feed = change_feed(jobs.file_stream(spark, f"{scratch}/after", after.schema, max_files=1),
                       jobs.file_stream(spark, f"{scratch}/before", before.schema, max_files=1))
    topic = f"{scratch}/topic"
    jobs.run_to_end(jobs.publish_feed(feed, topic, f"{scratch}/ck"))
    streamed = spark.read.parquet(topic).select("key", "value")
    expected = sent_messages(spark, change_feed(after, before)).select("key", "value")
    assert bag(streamed) == bag(expected)


def test_seed_check_fails_without_the_seed(spark, scratch):
    from lockstep.plans.stores import verify_seed_user

    root = oracle.data_root("sf0.001")
    assert {r.store: r.found for r in verify_seed_user(spark, root).collect()} == {
        "relational": True, "document": True, "key_value": True}
    # A copy of the stores with the seed user removed from the relational table.
    for name in ("user_docs", "kv_pairs", "kv_members"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{root}/user_rows.parquet")
    rows.where(F.col("user_id").isNull() | (F.col("user_id") != 1)).write.parquet(f"{scratch}/user_rows.parquet")
    with pytest.raises(Exception, match="seed user missing from relational"):
        verify_seed_user(spark, scratch).collect()


def test_refresh_replaces_contents(spark, scratch):
    # Made-up rows for two generations of a target.
    old = spark.createDataFrame([(1, "a", None, "u", "v")], USER_DDL)
    new = spark.createDataFrame([(2, "b", "", "u", "v"), (2, "b", "", "u", "v")], USER_DDL)
    first = Target("parquet", f"{scratch}/users").refreshed(old)
    second = Target("parquet", f"{scratch}/users").refreshed(new)
    assert bag(first.read(spark)) == Counter({(1, "a", None, "u", "v"): 1})
    assert bag(second.read(spark)) == Counter({(2, "b", "", "u", "v"): 2})


def made_up_day(spark):
    actor = '{"actor": {"id": %d, "login": "%s", "gravatar_id": "", "avatar_url": null, "url": "u"}}'
    bodies = [actor % (1, "a"), actor % (1, "a"), actor % (2, "b"), '{"actor": null}']
    return spark.createDataFrame([(i, "2024-03-04-1.json", i, b) for i, b in enumerate(bodies)],
                                 "line_id bigint, archive string, line_no int, body string")


@pytest.mark.parametrize("stored", [0, 1])
def test_daily_load_writes_both_stores_and_hides_the_tag(spark, scratch, stored):
    relational, documents = Target("parquet", f"{scratch}/users"), Target("parquet", f"{scratch}/docs")
    lines = made_up_day(spark)
    if stored:  # A load that stopped after its first row.
        loads.append_relational(loads.relational_source(lines, "2024-03-04").limit(1), relational)
    view = f"loaded_{stored}"
    report = {r.store: r for r in loads.load_both_stores(spark, lines, relational, documents, view=view).collect()}
    assert (report["relational"].target_rows, report["relational"].missing_rows) == (stored, 3 - stored)
    assert (report["document"].source_rows, report["document"].missing_rows) == (3, 3)
    assert Counter(r.login for r in loads.tagged_rows(relational.read(spark)).collect()) == {"a": 2, "b": 1}
    for name in (view, f"{view}_documents"):
        assert "spark_temp" not in spark.table(name).columns and spark.table(name).count() == 3
    again = loads.load_both_stores(spark, lines, relational, documents, view=view)
    assert {(r.missing_rows, r.counts_match) for r in again.collect()} == {(0, True)}


def test_an_incomplete_load_is_not_shown(spark, scratch):
    class Lossy(Target):  # A store that accepts writes but keeps none of their rows.
        def append(self, df, partition_by=None):
            super().append(df.limit(0), partition_by)

    stores = Lossy("parquet", f"{scratch}/users"), Target("parquet", f"{scratch}/docs")
    loads.load_both_stores(spark, made_up_day(spark), *stores, view="incomplete")
    assert not spark.catalog.tableExists("incomplete")


def test_reconciliations_report_row_counts(spark, scratch):
    lines, report = made_up_day(spark), Target("parquet", f"{scratch}/report")
    users, docs = Target("parquet", f"{scratch}/users"), Target("parquet", f"{scratch}/docs")
    loads.append_relational(loads.relational_source(lines, "2024-03-04").limit(2), users)
    loads.append_documents(loads.document_source(lines, "2024-03-04").limit(1), docs)
    assert loads.reconcile_relational(spark, lines, users, report).agg(F.sum("copies")).first()[0] == 1
    assert loads.reconcile_documents(spark, lines, docs, report).agg(F.sum("copies")).first()[0] == 2
    counts = {r.store: (r.source_rows, r.target_rows, r.missing_rows) for r in report.read(spark).collect()}
    assert counts == {"relational": (3, 2, 1), "document": (3, 1, 2)}


def test_fanout_counts_rows_while_writing(spark, scratch):
    rows = loads.load_rows(made_up_day(spark), "2024-03-04")
    written = loads.write_fanout(rows, Target("parquet", f"{scratch}/a"), Target("parquet", f"{scratch}/b"), "x")
    assert written == {"relational": 4, "document": 4}


def test_row_level_merge_keeps_the_later_change():
    """A stand-in for a frame records the merge; file formats here have none."""
    from lockstep.operators import replicas

    calls = []

    class Frame:
        def __getattr__(self, name):
            return lambda *given: calls.append((name, *map(str, given))) or self

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replicas.F, "expr", str)
        replicas.merge_into_table(Frame(), "state")
    assert calls == [
        ("alias", "changes"), ("mergeInto", "state", "state.user_id = changes.user_id"), ("whenMatched", "changes._order > state._order"),
        ("updateAll",), ("whenNotMatched",), ("insertAll",), ("merge",),
    ]
