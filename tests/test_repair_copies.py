"""Repairing drifted copies: afterwards nothing differs, and a second repair writes nothing."""

import json

from pyspark.sql import functions as F

from lockstep.operators import keyvalue as kv
from lockstep.plans import drift
from lockstep.plans.changes import apply_changes_to_snapshot
from lockstep.plans.stores import live_documents
from lockstep.sources.documents import document_users
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from tests import oracle


def alive(docs):
    return document_users(live_documents(docs))


def repaired_twice(primary, docs, pairs, members, scratch):
    """The writes of a repair, and of another one after it."""
    writes = []
    for n in range(2):
        found = drift.drifted_users(primary, alive(docs), drift.key_value_users(pairs, members))
        target, sent = Target("parquet", f"{scratch}/documents{n}"), []
        writes.append(drift.repair_copies(found, target, sent.append).collect())
        docs = docs.select("oid", "doc").unionByName(target.read(primary.sparkSession).select("oid", "doc"))
        pairs, members = kv.apply_mutations(pairs, members, sent[0])
    return writes


def test_only_what_differs_is_written(spark, scratch):
    primary = spark.createDataFrame(
        [(1, "same", None, "a", "u"), (2, "new", "g", None, "u"), (3, "absent", None, None, None)],
        "user_id bigint, login string, gravatar_id string, avatar_url string, url string",
    )

    def doc(oid, user, login, gravatar, avatar, url):
        fields = dict(user_id=user, login=login, gravatar_id=gravatar, avatar_url=avatar, url=url, state="INSERT")
        return oid, json.dumps(fields | {"log_timestamp": "2024-03-02 00:00:00.000000"})

    docs = spark.createDataFrame(
        [doc("a", 1, "same", None, "a", "u"), doc("b", 2, "old", "g", None, "u"), doc("c", 4, "gone", None, None, None)], "oid string, doc string"
    )
    pairs = spark.createDataFrame(
        [("user:1:login", "same"), ("user:1:avatar_url", "a"), ("user:1:url", "u"), ("user:2:login", "new"),
         ("user:2:avatar_url", "x"), ("user:2:url", "u"), ("user:4:login", "gone"), ("other:4", "kept")], "key string, value string",
    )
    members = spark.createDataFrame([("user_id", "user:1"), ("user_id", "user:4"), ("other", "user:4")], "set_name string, member string")
    first, second = repaired_twice(primary, docs, pairs, members, scratch)
    assert {(r.store, r.action, r.target, r.member) for r in first} == {
        ("documents", "update", "2", None), ("documents", "update", "3", None), ("documents", "delete", "4", None),
        ("key_values", "set", "user:2:gravatar_id", None), ("key_values", "del", "user:2:avatar_url", None),
        ("key_values", "sadd", "user_id", "user:2"), ("key_values", "set", "user:3:login", None),
        ("key_values", "sadd", "user_id", "user:3"), ("key_values", "del", "user:4:login", None), ("key_values", "srem", "user_id", "user:4"),
    }
    assert len(first) == 10 and second == []


def test_a_repair_ends_all_drift_of_the_tables(spark, scratch):
    root = oracle.data_root("sf0.001")
    t = Tables(spark, root)
    primary = apply_changes_to_snapshot(spark, root).where(F.col("login").isNotNull())
    first, second = repaired_twice(primary, t.user_docs(), t.kv_pairs(), t.kv_members(), scratch)
    assert first and second == []
