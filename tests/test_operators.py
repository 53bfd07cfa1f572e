"""Hand-made inputs for the operators, including odd rows (nulls, repeats, awkward text)."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lockstep.contracts import USER_FIELDS, USERS_DOCUMENT_32BIT, USERS_RELATIONAL
from lockstep.functions import wire
from lockstep.functions.times import format_wire_time, parse_wire_time
from lockstep.operators import bags, capture, keyvalue as kv, replicas, validate
from lockstep.operators.sequence import number_within
from lockstep.sources.activity import parse_event_lines
from lockstep.sources.documents import document_users

USER_DDL = "user_id bigint, login string, gravatar_id string, avatar_url string, url string"
UTC = timezone.utc


def users(spark, rows):
    return spark.createDataFrame(rows, USER_DDL)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_bag_difference_keeps_multiplicity_and_nulls(spark):
    row = (1, "a", None, "x", "y")
    source = users(spark, [row, row, row, (2, "b", "", "x", "y")])
    target = users(spark, [row, (2, "B", "", "x", "y")])
    diff = bag(bags.bag_difference(source, target, USER_FIELDS))
    assert diff == Counter({
        (1, "a", None, "x", "y", "missing", 2): 1,
        (2, "b", "", "x", "y", "missing", 1): 1,
        (2, "B", "", "x", "y", "surplus", 1): 1,
    })


def test_expand_copies_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1)], "k string, copies bigint")
    out = bag(bags.expand_copies(df, chunk=3))
    assert out == Counter({("a",): 7, ("b",): 1})


def test_missing_rows_equal_counts_one_altered(spark):
    source = users(spark, [(1, "a", None, "u", "v"), (2, "b", None, "u", "v")])
    target = users(spark, [(1, "a", None, "u", "v"), (2, "B", None, "u", "v")])
    assert bag(bags.missing_rows(source, target, USER_FIELDS)) == Counter({(2, "b", None, "u", "v"): 1})


def test_login_length_rules(spark):
    rows = users(spark, [(1, "x" * 255, None, None, None), (2, "x" * 256, None, None, None),
                         (3, "", None, None, None), (4, None, None, None, None),
                         (5, "é" * 255, None, None, "u" * 256)])
    out = {r.user_id: r.violations for r in validate.check_contract(rows, USERS_RELATIONAL).collect()}
    assert out == {1: [], 2: ["login_length"], 3: [], 4: ["login_null"], 5: ["field_length"]}


def test_32bit_contract(spark):
    rows = users(spark, [(2147483647, "a", None, None, None), (2147483648, "a", None, None, None),
                         (None, None, None, None, None)])
    out = {r.user_id: r.violations for r in validate.check_contract(rows, USERS_DOCUMENT_32BIT).collect()}
    assert out == {2147483647: [], 2147483648: ["user_id_range"], None: ["user_id_null", "login_null"]}


def test_event_line_typing(spark):
    # Made-up archive lines for the test: typed, mistyped, escaped, truncated and blank.
    lines = spark.createDataFrame([
        (1, '{"actor":{"id":7,"login":"caf\\u00e9","url":"u"}}'),
        (2, '{"actor":{"id":"7","login":7},"repo":{"id":3000000000,"name":"r"}}'),
        (3, '{"actor":null}'),
        (4, '{"actor":{"id":1'),
        (5, "   "),
        (6, '{"actor":{"id":9223372036854775808,"login":"café"}}'),
        (7, "[1, 2]"),
    ], "line_id bigint, body string")
    out = {r.line_id: r for r in parse_event_lines(lines).collect()}
    assert set(out) == {1, 2, 3, 4, 6, 7}
    assert out[1].actor.id == 7 and out[1].actor.login == "café" and not out[1].corrupt
    assert out[2].actor.id is None and out[2].actor.login is None and out[2].repo.id == 3000000000
    assert out[3].actor is None and not out[3].corrupt
    assert out[4].corrupt and out[4].actor is None
    assert out[6].actor.id is None and out[6].actor.login == "café"
    assert out[7].corrupt


def test_document_typing(spark):
    # Made-up documents: a string id, a numeric login, an extra field.
    docs = spark.createDataFrame([
        ("a", '{"_id":1,"user_id":"1","login":"x"}'),
        ("b", '{"user_id":1,"login":7}'),
        ("c", '{"user_id":1,"login":"x","note":"extra","gravatar_id":null}'),
    ], "oid string, doc string")
    out = {r.oid: r for r in document_users(docs).collect()}
    assert out["a"].user_id is None and out["a"].login == "x"
    assert out["b"].user_id == 1 and out["b"].login is None
    assert out["c"].user_id == 1 and out["c"].login == "x" and out["c"].gravatar_id is None


def test_snapshot_refuses_conflicting_rows(spark):
    snap = users(spark, [(1, "a", None, "u", "v"), (1, "a", None, "u", "v"), (2, "b", None, "u", "v")])
    assert capture.unique_rows(snap).count() == 2
    bad = users(spark, [(1, "a", None, "u", "v"), (1, "b", None, "u", "v")])
    with pytest.raises(Exception, match="conflicting rows"):
        capture.unique_rows(bad).collect()


def test_capture_and_replay(spark):
    old = capture.unique_rows(users(spark, [(1, "a", "", "u", "v"), (2, "b", None, "u", "v"), (3, "c", "g", "u", "v")]))
    new = capture.unique_rows(users(spark, [(1, "a", None, "u", "v"), (3, "c", "g", "u", "v"), (4, "d", "", "u", "v")]))
    at = datetime(2024, 3, 6, tzinfo=UTC)
    after = capture.capture_after_images(old, new, at)
    before = capture.capture_before_images(old, new, at)
    assert {(r.user_id, r.state) for r in after.collect()} == {(1, "UPDATE"), (4, "INSERT")}
    assert {(r.user_id, r.state) for r in before.collect()} == {(1, "UPDATE"), (2, "DELETE")}
    assert bag(capture.replay_capture(old, before, after)) == bag(new.select(*USER_FIELDS))


def _changes(spark, rows):
    return spark.createDataFrame(rows, USER_DDL + ", state string, ts bigint")


def test_apply_changes_late_update_after_delete(spark):
    base = users(spark, [(1, "a", None, "u", "v")])
    first = _changes(spark, [(1, "a2", None, "u", "v", "UPDATE", 10), (1, None, None, None, None, "DELETE", 20),
                             (2, "x", None, "u", "v", "INSERT", 5), (2, None, None, None, None, "DELETE", 6),
                             (2, "y", None, "u", "v", "INSERT", 7), (3, "z", None, "u", "v", "UPSERT", 1)])
    state = replicas.replica_state(base, first, [F.col("ts")])
    assert bag(replicas.live_rows(state)) == Counter({(2, "y", None, "u", "v"): 1})
    late = _changes(spark, [(1, "old", None, "u", "v", "UPDATE", 15)])
    again = replicas.merge_state(state, late, [F.col("ts")])
    assert bag(replicas.live_rows(again)) == Counter({(2, "y", None, "u", "v"): 1})
    replay = replicas.merge_state(again, first, [F.col("ts")])
    assert bag(replay) == bag(again)


def test_key_values_and_mutations(spark):
    rows = users(spark, [(1, "a", "", None, "u")])
    assert bag(kv.to_key_values(rows)) == Counter({("user:1:login", "a"): 1, ("user:1:gravatar_id", ""): 1,
                                                   ("user:1:url", "u"): 1})
    winners = spark.createDataFrame([(1, "a", None, "x", "u", "UPDATE"), (2, None, None, None, None, "DELETE")],
                                    "user_id bigint, login string, gravatar_id string, avatar_url string, url string, state string")
    muts = kv.mutations_from_winners(winners)
    pairs = spark.createDataFrame([("user:1:gravatar_id", ""), ("user:2:login", "b"), ("session:9", "s")], "key string, value string")
    members = spark.createDataFrame([("user_id", "user:2"), ("online", "user:2")], "set_name string, member string")
    p, m = kv.apply_mutations(pairs, members, muts)
    assert bag(p) == Counter({("user:1:login", "a"): 1, ("user:1:avatar_url", "x"): 1, ("user:1:url", "u"): 1,
                              ("session:9", "s"): 1})
    assert bag(m) == Counter({("user_id", "user:1"): 1, ("online", "user:2"): 1})
    p2, m2 = kv.apply_mutations(p, m, muts)
    assert bag(p2) == bag(p) and bag(m2) == bag(m)


def test_wire_round_trip_keeps_text(spark):
    # Made-up change rows with awkward text: escapes, quotes, newlines, non-ASCII and nulls.
    ts = datetime(2024, 3, 1, 0, 2, 57, 215123, tzinfo=UTC)
    rows = spark.createDataFrame([(9, 'a"b\\c\nd é 😀', None, "", "u", "INSERT", ts),
                                  (2147483648, "x", "g", "a", "u", None, ts)],
                                 USER_DDL + ", state string, log_timestamp timestamp")
    text = format_wire_time(F.col("log_timestamp"), "UTC")
    enc = rows.select("*", text.alias("t"), wire.encode_change(text).alias("value"))
    dec = enc.select("login", "gravatar_id", "state", "t", wire.decode_message(F.col("value")).alias("m"))
    for r in dec.collect():
        assert r.m.login == r.login and r.m.gravatar_id == r.gravatar_id and r.m.state == r.state
        assert r.m.log_timestamp == r.t and r.t.endswith("215000") and not r.m.corrupt


def test_double_encoded_and_broken_values(spark):
    inner = '{"user_id": 1, "login": "caf\\u00e9", "state": "INSERT", "log_timestamp": "2024-03-01 00:00:00.5"}'
    import json
    vals = [(json.dumps(inner).encode(),), (inner.encode(),), (b"",), (None,), (b'{"user_id": 1',), (b'"just text"',)]
    df = spark.createDataFrame(vals, "value binary")
    out = df.select(wire.decode_message(F.col("value")).alias("m"), wire.unwrap_payload(F.col("value")).alias("p"),
                    wire.strip_payload(F.col("value")).alias("s")).collect()
    assert [r.m.corrupt for r in out] == [False, False, True, True, True, True]
    assert out[0].m.login == "café" and out[0].p == inner and out[1].p == inner
    assert out[2].p == "" and out[3].p is None and out[4].p == '{"user_id": 1'
    assert "u00e9" in out[1].s and "\\" not in out[1].s


def test_parse_wire_time(spark):
    df = spark.createDataFrame([("2024-03-01 00:00:01.123456",), ("2024-03-01 00:00:01",), ("2024-03-01T00:00:01",),
                                ("2024-02-30 00:00:01",), ("2024-03-01 00:00:01.1234567",)], "t string")
    got = [r.p for r in df.select(parse_wire_time(F.col("t")).alias("p")).collect()]
    assert got[0] == datetime(2024, 3, 1, 0, 0, 1, 123456) and got[1] == datetime(2024, 3, 1, 0, 0, 1)
    assert got[2:] == [None, None, None]


def test_number_within_spans_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("o"))
    numbered = number_within(df.repartition(13), ["g"], [F.col("o")], "pos")
    rows = numbered.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append((r.o, r.pos))
    for items in by_group.values():
        items.sort()
        assert [p for _, p in items] == list(range(1, len(items) + 1))


def test_read_activity_files(spark, scratch):
    from lockstep.sources.activity import read_activity

    # Made-up archive file: a good event, an event without an actor and a broken line.
    path = f"{scratch}/2024-03-04-7.json"
    with open(path, "w") as f:
        f.write('{"id":"1","actor":{"id":5,"login":"a","gravatar_id":"","url":"u","avatar_url":"v"},"repo":{"id":9,"name":"r","url":"w"}}\n')
        f.write('{"id":"2","repo":{"id":9,"name":"r","url":"w"}}\n')
        f.write('{"id":"3","actor":\n')
    rows = read_activity(spark, path).select("id", "actor.id", "actor.login", "repo.id").collect()
    assert [tuple(r) for r in rows] == [("1", 5, "a", 9), ("2", None, None, 9), (None, None, None, None)]


def test_batches_align_and_lookup(spark):
    from lockstep.contracts import USER_SCHEMA
    from lockstep.operators.batches import align_columns, lookup, select_batch, tag_batch, untag_batch

    # Read-back rows in another column order, as a document store may return them.
    swapped = spark.createDataFrame([("u", "a", 1, "x", None), ("u", "b", 2, "y", "g")],
                                    "url string, avatar_url string, user_id int, login string, gravatar_id string")
    aligned = align_columns(swapped, USER_SCHEMA)
    assert aligned.columns == list(USER_FIELDS) and aligned.schema["user_id"].dataType.typeName() == "long"
    tagged = tag_batch(aligned, "b1").unionByName(tag_batch(aligned.limit(1), "b0"))
    assert select_batch(tagged, "b1").count() == 2 and untag_batch(tagged).columns == list(USER_FIELDS)
    first = lookup(aligned, F.col("user_id") > 0, [F.col("login").desc()], 1).collect()
    assert [r.login for r in first] == ["y"]


def test_document_rules(spark):
    from lockstep.plans.stores import document_violations

    # Made-up documents covering each rule.
    docs = spark.createDataFrame([
        ("ok", '{"user_id": 1, "login": "x", "note": "extra", "url": null}'),
        ("string_id", '{"user_id": "1", "login": "x"}'),
        ("number_login", '{"user_id": 1, "login": 7}'),
        ("bad_optional", '{"user_id": 1, "login": "x", "avatar_url": 5}'),
        ("missing", '{"gravatar_id": "g"}'),
        ("broken", '{"user_id": 1,'),
    ], "oid string, doc string")
    out = {r.oid: r.violations for r in document_violations(docs).collect()}
    assert out == {"ok": [], "string_id": ["user_id"], "number_login": ["login"], "bad_optional": ["optional_type"],
                   "missing": ["user_id", "login"], "broken": ["unreadable"]}


def test_message_reasons(spark):
    from lockstep.plans.messages import routed_messages

    # Made-up topic rows: good, null, empty, truncated, unknown state, malformed time, long login.
    good = '{"user_id": 1, "login": "a", "gravatar_id": null, "avatar_url": "v", "url": "u", "state": "INSERT", "log_timestamp": "2024-03-01 00:00:00.123000"}'
    rows = [
        (0, good.encode()),
        (1, None),
        (2, b""),
        (3, good[:30].encode()),
        (4, good.replace("INSERT", "UPSERT").encode()),
        (5, good.replace("2024-03-01 00:00:00.123000", "2024-03-01T00:00:00Z").encode()),
        (6, good.replace('"login": "a"', '"login": "' + "x" * 256 + '"').replace('"user_id": 1', '"user_id": "1"').encode()),
    ]
    topic = spark.createDataFrame(
        [(None, v, "t", 0, o, datetime(2024, 3, 1, tzinfo=UTC), 0) for o, v in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    out = {r.offset: (r.status, r.reasons) for r in routed_messages(topic).collect()}
    assert out == {0: ("valid", []), 1: ("rejected", ["unreadable"]), 2: ("rejected", ["unreadable"]),
                   3: ("rejected", ["unreadable"]), 4: ("rejected", ["state"]), 5: ("rejected", ["log_timestamp"]),
                   6: ("rejected", ["user_id", "login"])}


def test_sent_twice_received_once(spark):
    from lockstep.operators.delivery import missing_messages

    cols = ["user_id", "login", "state"]
    sent = spark.createDataFrame([(1, None, "INSERT"), (1, None, "INSERT"), (2, "b", "DELETE")], "user_id bigint, login string, state string")
    received = spark.createDataFrame([(1, None, "INSERT")], "user_id bigint, login string, state string")
    assert bag(missing_messages(sent, received, cols)) == Counter({(2, "b", "DELETE"): 1})
    assert bag(bags.missing_rows(sent, received, cols)) == Counter({(1, None, "INSERT"): 1, (2, "b", "DELETE"): 1})


def test_empty_poll_keeps_cursor(spark):
    from lockstep.operators.cursor import advance_cursor

    t = datetime(2024, 3, 4, tzinfo=UTC)
    empty = spark.createDataFrame([], "log_id bigint, log_timestamp timestamp")
    r = advance_cursor(empty, (t, 7)).first()
    assert r.cursor_id == 7 and r.cursor_ts == datetime(2024, 3, 4)
    poll = spark.createDataFrame([(3, t), (9, t), (5, t - timedelta(seconds=1))], "log_id bigint, log_timestamp timestamp")
    r = advance_cursor(poll, None).first()
    assert (r.cursor_ts, r.cursor_id) == (datetime(2024, 3, 4), 9)


def test_invalid_bytes_and_impossible_hours_do_not_stop_a_job(spark):
    from lockstep.plans.activity import archive_hour

    # Made-up broken inputs: a value that is not UTF-8 and an archive name with hour 25.
    df = spark.createDataFrame([(bytearray(b"\xff\xfe{}"),), (bytearray('{"login": "é"}'.encode()),)], "value binary")
    out = df.select(wire.decode_message(F.col("value")).alias("m"), wire.unwrap_payload(F.col("value")).alias("p"),
                    wire.strip_payload(F.col("value")).alias("s")).collect()
    assert out[0].m.corrupt and out[0].p is None and out[0].s is None
    assert not out[1].m.corrupt and out[1].m.login == "é"
    names = spark.createDataFrame([("2024-03-01-25.json",), ("2024-03-01-7.json",), ("notes.txt",)], "archive string")
    hours = [r.h for r in names.select(archive_hour(F.col("archive")).alias("h")).collect()]
    assert hours == [None, datetime(2024, 3, 1, 7), None]


def test_previous_within_spans_a_hot_group(spark):
    from lockstep.operators.sequence import previous_within

    # One group holds most rows and spreads over many partitions; another group is tiny.
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") * 7919 % 3000).alias("o"))
    cold = spark.createDataFrame([("cold", 5), ("cold", 2), (None, 1), (None, 9)], "g string, o bigint")
    df = hot.unionByName(cold).repartition(11)
    out = previous_within(df, ["g"], [F.col("o")], ["o"]).collect()
    got = {(r.g, r.o): r.prev_o for r in out}
    assert len(got) == 3004
    assert all(got[("hot", o)] == (o - 1 if o > 0 else None) for o in range(3000))
    assert got[("cold", 2)] is None and got[("cold", 5)] == 2
    assert got[(None, 1)] is None and got[(None, 9)] == 1


def test_number_by_integer_matches_ranks(spark):
    from lockstep.operators.sequence import number_by_integer

    # Offsets with gaps, several groups, one group far larger than a block.
    df = spark.range(0, 4000).select((F.col("id") % 3).alias("g"), (F.col("id") * 5 + F.col("id") % 3).alias("o"))
    out = number_by_integer(df.repartition(7), ["g"], "o", "pos", block=64).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.o, r.pos))
    for items in by_group.values():
        items.sort()
        assert [p for _, p in items] == list(range(1, len(items) + 1))


def test_jdbc_targets_carry_partitioned_read_options():
    from lockstep.sources.targets import jdbc_read_options, jdbc_target
    from lockstep.sources.topic import kafka_target

    # Made-up connection settings; nothing is contacted.
    users = jdbc_target("jdbc:mysql://db:3306/sync", "Users", user="sync", password="secret")
    opts = jdbc_read_options(users, ("user_id", 0, 40_000_000, 64))
    assert opts["dbtable"] == "Users" and opts["partitionColumn"] == "user_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("0", "40000000", "64")
    assert "partitionColumn" not in jdbc_read_options(users)
    topic = kafka_target("broker:9092", "user-changes")
    assert topic.format == "kafka" and topic.options["topic"] == "user-changes" and not topic.is_file


def test_objects_with_repeated_keys_are_readable_where_allowed(spark):
    from lockstep.functions.json import REPEATED_KEYS, as_long, object_fields, parse_json_text

    # Made-up text with a repeated key in a part that is not read.
    rows = spark.createDataFrame([('{"id": 7, "payload": {"a": 1, "a": 2}}',)], "body string")
    got = {}
    before = spark.conf.get(REPEATED_KEYS)
    for allowed in ("false", "true"):
        spark.conf.set(REPEATED_KEYS, allowed)
        got[allowed] = rows.select(as_long(object_fields(parse_json_text(F.col("body")), ["id"])["id"])).first()[0]
    spark.conf.set(REPEATED_KEYS, before)
    assert got == {"false": None, "true": 7}
