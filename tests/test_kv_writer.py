"""The key-value writer sends every entry and member through per-partition pipelines."""

import fnmatch
import glob
import os
import uuid

from lockstep.operators.keyvalue import mutations_from_winners, rebuild_key_values, send_mutations, write_key_values


class FileClient:
    """A made-up stand-in for a key-value client: commands are appended to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.log")

    def pipeline(self):
        return self

    def set(self, key, value):
        with open(self.path, "a") as f:
            f.write(f"set\t{key}\t{value}\n")

    def sadd(self, name, member):
        with open(self.path, "a") as f:
            f.write(f"sadd\t{name}\t{member}\n")

    def delete(self, key):
        with open(self.path, "a") as f:
            f.write(f"del\t{key}\t\n")

    def srem(self, name, member):
        with open(self.path, "a") as f:
            f.write(f"srem\t{name}\t{member}\n")

    def execute(self):
        return None


def test_writer_sends_everything(spark, scratch):
    pairs = spark.createDataFrame([(f"user:{i}:login", f"u{i}") for i in range(50)], "key string, value string")
    members = spark.createDataFrame([("user_id", f"user:{i}") for i in range(50)], "set_name string, member string")
    folder = scratch
    write_key_values(pairs.repartition(4), members.repartition(3), lambda: FileClient(folder), batch_size=7)
    lines = [ln.rstrip("\n").split("\t") for p in glob.glob(f"{folder}/*.log") for ln in open(p)]
    assert sorted(tuple(x) for x in lines if x[0] == "set") == sorted(("set", f"user:{i}:login", f"u{i}") for i in range(50))
    assert sorted(tuple(x) for x in lines if x[0] == "sadd") == sorted(("sadd", "user_id", f"user:{i}") for i in range(50))


def test_mutations_reach_the_store(spark, scratch):
    winners = spark.createDataFrame(
        [(1, "a", None, "x", "u", "UPDATE"), (2, None, None, None, None, "DELETE")],
        "user_id bigint, login string, gravatar_id string, avatar_url string, url string, state string",
    )
    send_mutations(mutations_from_winners(winners).repartition(3), lambda: FileClient(scratch), batch_size=2)
    lines = sorted(tuple(ln.rstrip("\n").split("\t")) for p in glob.glob(f"{scratch}/*.log") for ln in open(p))
    assert lines == sorted([
        ("set", "user:1:login", "a"), ("del", "user:1:gravatar_id", ""), ("set", "user:1:avatar_url", "x"),
        ("set", "user:1:url", "u"), ("sadd", "user_id", "user:1"),
        ("del", "user:2:login", ""), ("del", "user:2:gravatar_id", ""), ("del", "user:2:avatar_url", ""),
        ("del", "user:2:url", ""), ("srem", "user_id", "user:2"),
    ])


class StoreClient:
    """A made-up stand-in for a live key-value server: a folder with a file per entry or set member."""

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return self

    def scan_iter(self, match):
        return iter(fnmatch.filter({name.split("=")[0] for name in os.listdir(self.folder)}, match))

    def set(self, key, value):
        with open(os.path.join(self.folder, key), "w") as f:
            f.write(value)

    def sadd(self, name, member):
        self.set(f"{name}={member}", "")

    def delete(self, key):
        for path in [os.path.join(self.folder, key), *glob.glob(f"{self.folder}/{key}=*")]:
            try:
                os.remove(path)
            except FileNotFoundError:
                pass  # Another task was faster.

    def execute(self):
        return None


def test_rebuild_leaves_nothing_of_deleted_users(spark, scratch):
    old = StoreClient(scratch)
    for key in ("user:1:login", "user:2:login", "user:2:url", "user:2:session", "other:2:login"):
        old.set(key, "old")
    for member in ("user:1", "user:2"):
        old.sadd("user_id", member)
    pairs = spark.createDataFrame([("user:1:login", "new")], "key string, value string")
    members = spark.createDataFrame([("user_id", "user:1")], "set_name string, member string")
    rebuild_key_values(pairs, members, lambda: StoreClient(scratch), batch_size=1)
    assert sorted(os.listdir(scratch)) == ["other:2:login", "user:1:login", "user:2:session", "user_id=user:1"]
    with open(f"{scratch}/user:1:login") as f:
        assert f.read() == "new"
