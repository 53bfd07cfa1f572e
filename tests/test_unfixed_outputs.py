"""Jobs whose output is approximate or has no reference SQL, checked against brute force."""

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lockstep.plans import activity, changes, loads, messages, relay
from lockstep.streaming import jobs
from lockstep.streaming.relay import stream_delivery_audit
from tests import oracle

ROOT_SCALE = "sf0.01"


def test_distinct_users_within_tolerance(spark):
    root = oracle.data_root(ROOT_SCALE)
    got = {r.archive: (r.lines, r.users) for r in activity.approx_distinct_users_per_archive(spark, root).collect()}
    exact = {}
    lines = spark.read.parquet(f"{root}/event_lines.parquet")
    users = activity.activity_users(lines).join(lines.select("line_id", "archive"), "line_id")
    for r in users.groupBy("archive").agg(F.countDistinct("user_id").alias("n")).collect():
        exact[r.archive] = r.n
    counts = {r.archive: r["count"] for r in lines.groupBy("archive").count().collect()}
    assert set(got) == set(counts)
    for archive, (n_lines, est) in got.items():
        assert n_lines == counts[archive]
        true = exact.get(archive, 0)
        assert est == true if true <= 100 else abs(est - true) <= 0.05 * true


def test_latency_quantiles_rank_within_one_percent(spark):
    root = oracle.data_root(ROOT_SCALE)
    dec = messages.decode_changes(spark, root).where(F.col("log_timestamp").isNotNull())
    topic = spark.read.parquet(f"{root}/change_topic.parquet").select("partition", "offset", "timestamp")
    per_hour = defaultdict(list)
    for r in dec.join(topic, ["partition", "offset"]).collect():
        ms = (r.timestamp - r.log_timestamp).total_seconds() * 1000.0
        hour = r.log_timestamp.replace(minute=0, second=0, microsecond=0)
        per_hour[hour].append(ms)
    out = messages.delivery_latency_quantiles(spark, root).collect()
    assert {r.hour for r in out} == set(per_hour)
    for r in out:
        values = sorted(per_hour[r.hour])
        n = len(values)
        assert r.messages == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _feed_rows(spark, root):
    return changes.change_feed_from_logs(spark, root)


def test_encoded_values_decode_to_feed_rows(spark):
    root = oracle.data_root(ROOT_SCALE)
    feed = {(r.source_log, r.log_id): r for r in _feed_rows(spark, root).collect()}
    enc = messages.encode_changes(spark, root).collect()
    assert len(enc) == len(feed)
    for r in enc:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        row = feed[(r.source_log, r.log_id)]
        assert set(obj) == {"user_id", "login", "gravatar_id", "avatar_url", "url", "state", "log_timestamp"}
        assert (obj["user_id"], obj["login"], obj["gravatar_id"], obj["avatar_url"], obj["url"], obj["state"]) == (
            row.user_id, row.login, row.gravatar_id, row.avatar_url, row.url, row.state)
        assert obj["log_timestamp"] == row.log_timestamp.strftime("%Y-%m-%d %H:%M:%S.") + f"{row.log_timestamp.microsecond // 1000:03d}000"


def _relayed(df):
    return Counter((r.user_id, r.login, r.gravatar_id, r.avatar_url, r.url, r.state, r.log_timestamp, bytes(r.key), bytes(r.value))
                   for r in df.collect())


def test_relays_publish_every_feed_row_once(spark):
    root = oracle.data_root(ROOT_SCALE)
    batch = relay.relay_change_log(spark, root)
    n_feed = _feed_rows(spark, root).count()
    relayed = _relayed(batch)
    assert sum(relayed.values()) == n_feed
    streamed = _relayed(jobs.stream_relay_file_log(spark, root))
    assert streamed == relayed
    resumed = relay.resume_relay_after_stop(spark, root)
    assert resumed.count() == n_feed
    assert {r.poll for r in resumed.select("poll").distinct().collect()} == {1, 2}
    assert _relayed(resumed.drop("poll")) == relayed


def test_sampled_estimate_with_everything_sampled_is_exact(spark):
    root = oracle.data_root(ROOT_SCALE)
    est = loads.sampled_reconcile_estimate(spark, root, fraction=1.0).first()
    diff = loads.relational_load_difference(spark, root)
    missing = diff.where(F.col("side") == "missing").agg(F.sum("copies")).first()[0]
    lines = spark.read.parquet(f"{root}/event_lines.parquet")
    source_rows = loads.relational_source(lines, loads.DEFAULT_LOAD_DAY).count()
    assert est.sampled_missing_rows == missing and est.sampled_source_rows == source_rows
    assert abs(est.estimated_missing_share - missing / source_rows) < 1e-12


def test_repaired_kv_replica_has_no_drift(spark):
    from lockstep.operators import keyvalue as kv
    from lockstep.plans import keyvalue as kvp

    root = oracle.data_root(ROOT_SCALE)
    repaired = kvp.repair_kv_replica(spark, root)
    pairs = repaired.where(F.col("kind") == "entry").select(F.col("name").alias("key"), "value")
    members = repaired.where(F.col("kind") == "member").select(F.col("name").alias("set_name"), F.col("value").alias("member"))
    expected_pairs = kvp.user_key_values(spark, root)
    expected_members = kvp.user_key_index(spark, root)
    drift = kv.replica_drift(expected_pairs, expected_members, pairs.where(F.col("key").startswith("user:")),
                             members.where(F.col("set_name") == "user_id"))
    assert drift.count() == 0
    before = spark.read.parquet(f"{root}/kv_pairs.parquet").where(~F.col("key").startswith("user:"))
    assert pairs.where(~F.col("key").startswith("user:")).exceptAll(before).count() == 0


def test_stream_audit_reports_only_real_losses(spark):
    root = oracle.data_root(ROOT_SCALE)
    fields = ["user_id", "login", "gravatar_id", "avatar_url", "url", "state", "log_timestamp"]
    lost = Counter(tuple(r) for r in stream_delivery_audit(spark, root).select(*fields).collect())
    batch = Counter(tuple(r) for r in messages.unsent_changes(spark, root).select(*fields).collect())
    assert sum(lost.values()) > 0
    assert not (lost - batch)


def test_empty_sample_gives_no_estimate(spark):
    root = oracle.data_root(ROOT_SCALE)
    est = loads.sampled_reconcile_estimate(spark, root, fraction=0.0).first()
    assert est.sampled_source_rows in (0, None) and est.estimated_missing_share is None
