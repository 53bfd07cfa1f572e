"""Property tests: laws that must hold for any input, on generated rows."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lockstep.contracts import USER_FIELDS
from lockstep.functions import wire
from lockstep.functions.times import format_wire_time
from lockstep.operators import bags, capture, replicas

USER_DDL = "user_id bigint, login string, gravatar_id string, avatar_url string, url string"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.just(""), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
small_text = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "é", "x\"y", "b\\c"]))
row = st.tuples(st.integers(0, 6), small_text, small_text, small_text, small_text)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_bag_difference_is_multiset_arithmetic(spark, left, right):
    source = spark.createDataFrame(left, USER_DDL)
    target = spark.createDataFrame(right, USER_DDL)
    got = bag(bags.bag_difference(source, target, USER_FIELDS))
    a, b = Counter(left), Counter(right)
    expected = Counter({r + ("missing", n): 1 for r, n in (a - b).items()})
    expected.update({r + ("surplus", n): 1 for r, n in (b - a).items()})
    assert got == expected
    assert bag(bags.missing_rows(source, target, USER_FIELDS)) == a - b


snapshot = st.dictionaries(st.integers(0, 9), st.tuples(small_text.filter(lambda x: x is not None), small_text,
                                                        small_text, small_text), max_size=8)


@SETTINGS
@given(snapshot, snapshot)
def test_capture_then_replay_gives_new_snapshot(spark, old_map, new_map):
    old = spark.createDataFrame([(k,) + v for k, v in old_map.items()], USER_DDL)
    new = spark.createDataFrame([(k,) + v for k, v in new_map.items()], USER_DDL)
    at = datetime(2024, 3, 6, tzinfo=timezone.utc)
    after = capture.capture_after_images(old, new, at)
    before = capture.capture_before_images(old, new, at)
    assert bag(capture.replay_capture(old, before, after)) == bag(new)
    changed = {k for k in new_map if old_map.get(k) != new_map[k]}
    assert {r.user_id for r in after.collect()} == changed


@SETTINGS
@given(st.lists(st.tuples(st.integers(-2**63, 2**63 - 1), text, text, text, text,
                          st.one_of(st.none(), st.sampled_from(["INSERT", "UPDATE", "DELETE", "upsert"])),
                          st.integers(0, 10**9)), min_size=1, max_size=10))
def test_decoding_undoes_encoding(spark, rows):
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    data = [r[:6] + (base + timedelta(microseconds=r[6]),) for r in rows]
    df = spark.createDataFrame(data, USER_DDL + ", state string, log_timestamp timestamp")
    t = format_wire_time(F.col("log_timestamp"), "UTC")
    enc = df.select("*", t.alias("t"), wire.encode_change(t).alias("value"))
    out = enc.select(F.struct(*USER_FIELDS, "state", "t").alias("a"), wire.decode_message(F.col("value")).alias("m"))
    for r in out.collect():
        m = r.m
        assert not m.corrupt
        assert (m.user_id, m.login, m.gravatar_id, m.avatar_url, m.url, m.state, m.log_timestamp) == tuple(r.a)


change = st.tuples(st.integers(0, 4), small_text, st.sampled_from(["INSERT", "UPDATE", "DELETE", "UPSERT"]),
                   st.integers(0, 50))


@SETTINGS
@given(st.lists(change, max_size=14), st.integers(0, 14))
def test_replica_state_ignores_batch_split(spark, changes, cut):
    rows = [(k, login, None, "a", "u", state, ts * 10 + i % 10) for i, (k, login, state, ts) in enumerate(changes)]
    df = spark.createDataFrame(rows, USER_DDL + ", state string, ts bigint")
    base = spark.createDataFrame([(0, "b0", None, "a", "u"), (3, "b3", "", "a", "u")], USER_DDL)
    order = [F.col("ts")]
    whole = replicas.replica_state(base, df, order)
    first = spark.createDataFrame(rows[:cut], df.schema)
    second = spark.createDataFrame(rows[cut:], df.schema)
    split = replicas.merge_state(replicas.replica_state(base, first, order), second, order)
    assert bag(replicas.live_rows(split)) == bag(replicas.live_rows(whole))
    replay = replicas.merge_state(split, second, order)
    assert bag(replicas.live_rows(replay)) == bag(replicas.live_rows(whole))


keyed_rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 10**6)), max_size=60,
                      unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(keyed_rows, st.integers(1, 9))
def test_sequence_operators_match_brute_force(spark, rows, parts):
    from lockstep.operators.sequence import number_by_integer, number_within, previous_within, running_max_before

    df = spark.createDataFrame(rows, "g string, o bigint").repartition(parts)
    expected_pos, expected_prev = {}, {}
    for g in {r[0] for r in rows}:
        ordered = sorted(o for gg, o in rows if gg == g)
        for i, o in enumerate(ordered):
            expected_pos[(g, o)] = i + 1
            expected_prev[(g, o)] = ordered[i - 1] if i else None
    got = {(r.g, r.o): r.p for r in number_within(df, ["g"], [F.col("o")], "p").collect()}
    assert got == expected_pos
    got = {(r.g, r.o): r.p for r in number_by_integer(df, ["g"], "o", "p", block=1000).collect()}
    assert got == expected_pos
    got = {(r.g, r.o): r.prev_o for r in previous_within(df, ["g"], [F.col("o")], ["o"]).collect()}
    assert got == expected_prev
    valued = df.withColumn("v", (F.col("o") * 7919) % 101)
    expected_max = {}
    for g in {r[0] for r in rows}:
        best = None
        for o in sorted(o for gg, o in rows if gg == g):
            expected_max[(g, o)] = best
            v = (o * 7919) % 101
            best = v if best is None else max(best, v)
    got = {(r.g, r.o): r.m for r in running_max_before(valued, ["g"], [F.col("o")], "v", "m").collect()}
    assert got == expected_max


@SETTINGS
@given(st.lists(row, max_size=10), st.lists(row, max_size=10))
def test_repair_converges_in_one_pass(spark, source_rows, target_rows):
    import tempfile

    from lockstep.plans import loads
    from lockstep.sources.targets import Target

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = Target("parquet", f"{folder}/users")
    target.append(spark.createDataFrame([r + ("spark_write",) for r in target_rows], USER_DDL + ", spark_temp string"))
    source = spark.createDataFrame(source_rows, USER_DDL)
    first = loads.repair_relational(spark, source, target)
    second = loads.repair_relational(spark, source, target)
    a, b = Counter(source_rows), Counter(target_rows)
    assert first.missing_rows == sum((a - b).values()) and second.missing_rows == 0
    final = bag(loads.tagged_rows(target.read(spark)))
    assert final == Counter({r: max(a[r], b[r]) for r in set(a) | set(b)})
