"""Jobs that read the stores as they are: load batches, documents, comparisons and probes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import (
    DEFAULT_LOAD_TAG,
    DELETE,
    LOAD_TAG_COLUMN,
    USERS_RELATIONAL,
    USER_FIELDS,
    USER_VALUE_FIELDS,
)
from lockstep.functions.json import as_long, as_text, json_type
from lockstep.functions.times import parse_wire_time
from lockstep.operators.bags import copy_counts
from lockstep.operators.batches import lookup
from lockstep.operators.replicas import ORDER, latest_per_key
from lockstep.operators.validate import check_contract, split_checked
from lockstep.plans.defaults import NEW_SNAPSHOT
from lockstep.plans.loads import tagged_rows, untagged
from lockstep.sources import documents as docs
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import run_folder

# Buckets of the checksum comparison; a null user id goes to bucket -1.
CHECKSUM_BUCKETS = 64
# The seed user every store is created with.
SEED_USER_ID, SEED_LOGIN = 1, "origin-keeper"
# The user the lookup probe fetches.
LOOKUP_USER_ID = 777


def select_load_batch(spark: SparkSession, root: str, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """The rows of one load in the relational table, without the tag; the tag filter is pushed
    into the store's read."""
    return tagged_rows(Tables(spark, root).user_rows(), tag)


def untag_target_rows(spark: SparkSession, root: str) -> DataFrame:
    """The relational table as readers see it once a load is validated."""
    return untagged(Tables(spark, root).user_rows())


def align_read_back(spark: SparkSession, root: str) -> DataFrame:
    """Documents as typed columns in the source's order, with their object id."""
    return docs.document_users(Tables(spark, root).user_docs())


def read_user_documents(spark: SparkSession, root: str, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """The user documents of one load, as the five typed user columns."""
    return docs.read_user_documents(Tables(spark, root).user_docs(), tag)


def _both_sides(spark: SparkSession, root: str, tag: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return tagged_rows(t.user_rows(), tag), docs.read_user_documents(t.user_docs(), tag)


def compare_document_and_relational(spark: SparkSession, root: str, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Rows of one load whose copy counts differ between the two stores."""
    rel, doc = _both_sides(spark, root, tag)
    counts = copy_counts(rel, doc, USER_FIELDS)
    return counts.where(F.col("left_copies") != F.col("right_copies")).select(
        *USER_FIELDS, F.col("left_copies").alias("relational_copies"), F.col("right_copies").alias("document_copies")
    )


def _bucket_sums(rows: DataFrame) -> DataFrame:
    """Per user-id bucket: row count and two order-independent checksums of the bag of rows.

    A row hashes with its null mask, so moving a null between fields changes the hash. The sums
    are DECIMAL, which cannot overflow; they combine map-side into at most 65 groups.
    """
    cols = [F.col(c) for c in USER_FIELDS]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    bucket = F.when(F.col("user_id").isNull(), F.lit(-1)).otherwise(
        F.pmod(F.col("user_id"), F.lit(CHECKSUM_BUCKETS))
    ).cast("int")
    return rows.select(
        bucket.alias("bucket"),
        F.xxhash64(*cols, mask).cast("decimal(20,0)").alias("h1"),
        F.hash(mask, *cols).cast("decimal(20,0)").alias("h2"),
    ).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2")
    )


def bucket_checksum_compare(spark: SparkSession, root: str, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """User-id buckets whose bags of rows differ between the stores, with each side's rows.

    Only 65 small aggregates are shuffled, so this narrows a reconciliation of any size to the
    buckets worth comparing row by row.
    """
    rel, doc = _both_sides(spark, root, tag)
    a = _bucket_sums(rel).alias("a")
    b = _bucket_sums(doc).alias("b")
    joined = a.join(b, F.col("a.bucket") == F.col("b.bucket"), "full_outer")
    same = (
        F.coalesce(F.col("a.n"), F.lit(0)) == F.coalesce(F.col("b.n"), F.lit(0))
    ) & F.col("a.h1").eqNullSafe(F.col("b.h1")) & F.col("a.h2").eqNullSafe(F.col("b.h2"))
    return joined.where(~same).select(
        F.coalesce(F.col("a.bucket"), F.col("b.bucket")).alias("bucket"),
        F.coalesce(F.col("a.n"), F.lit(0)).alias("relational_rows"),
        F.coalesce(F.col("b.n"), F.lit(0)).alias("document_rows"),
    )


def lookup_user(spark: SparkSession, root: str, user_id: int = LOOKUP_USER_ID) -> DataFrame:
    """The first stored row of one user in a fixed order (at most one row).

    ``orderBy(...).limit(1)`` plans as a per-partition top-1, never a full sort.
    """
    order = [F.col(c).asc_nulls_first() for c in USER_FIELDS[1:] + (LOAD_TAG_COLUMN,)]
    rows = lookup(Tables(spark, root).user_rows(), F.col("user_id") == user_id, order, 1)
    return rows.select(*USER_FIELDS, LOAD_TAG_COLUMN)


def seed_presence(user_rows: DataFrame, user_docs: DataFrame, kv_pairs: DataFrame, kv_members: DataFrame,
                  user_id: int = SEED_USER_ID, login: str = SEED_LOGIN) -> DataFrame:
    """Per store: how many rows hold the seed user and whether it is found."""
    rel = user_rows.where((F.col("user_id") == user_id) & (F.col("login") == login)).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("relational").alias("store"), "rows", (F.col("rows") > 0).alias("found"))
    d = docs.document_users(user_docs, keep=())
    doc = d.where((F.col("user_id") == user_id) & (F.col("login") == login)).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("document").alias("store"), "rows", (F.col("rows") > 0).alias("found"))
    entry = kv_pairs.where((F.col("key") == f"user:{user_id}:login") & (F.col("value") == login)).select(
        F.lit(1).alias("e"), F.lit(0).alias("m")
    )
    member = kv_members.where((F.col("set_name") == "user_id") & (F.col("member") == f"user:{user_id}")).select(
        F.lit(0).alias("e"), F.lit(1).alias("m")
    )
    counts = entry.unionByName(member).agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("e"), F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("m")
    )
    kv = counts.select(
        F.lit("key_value").alias("store"), (F.col("e") + F.col("m")).alias("rows"),
        ((F.col("e") > 0) & (F.col("m") > 0)).alias("found"),
    )
    return rel.unionByName(doc).unionByName(kv)


def verify_seed_user(spark: SparkSession, root: str) -> DataFrame:
    """The seed user's presence in every store; the job fails when a store lacks it."""
    t = Tables(spark, root)
    presence = seed_presence(t.user_rows(), t.user_docs(), t.kv_pairs(), t.kv_members())
    guard = F.when(~F.col("found"), F.raise_error(F.concat(F.lit("seed user missing from "), F.col("store"))))
    return presence.where(guard.isNull())


def document_violations(user_docs: DataFrame) -> DataFrame:
    """Raw documents ``(oid, doc)`` against the document contract: ``violations`` in rule order
    ('unreadable' alone, else 'user_id', 'login', 'optional_type') and ``valid``."""
    parsed = docs.with_document(user_docs, keys=("user_id", "login", "gravatar_id", "avatar_url", "url"))
    readable = parsed.select("oid", F.col(docs.DOC).alias("d"))

    def t(field: str):
        return json_type(F.col("d")[field])

    bad_optional = reduce(
        lambda a, b: a | b,
        [F.col("d")[f].isNotNull() & ~t(f).isin("STRING", "VOID") for f in ("gravatar_id", "avatar_url", "url")],
    )
    rules = F.when(F.col("d").isNull(), F.array(F.lit("unreadable"))).otherwise(
        F.array_compact(F.array(
            F.when(F.coalesce(t("user_id"), F.lit("")) != "BIGINT", F.lit("user_id")),
            F.when(F.coalesce(t("login"), F.lit("")) != "STRING", F.lit("login")),
            F.when(bad_optional, F.lit("optional_type")),
        ))
    )
    return readable.select("oid", rules.alias("violations")).withColumn("valid", F.size("violations") == 0)


def check_user_documents(spark: SparkSession, root: str) -> DataFrame:
    """Raw documents against the document contract: required fields and value types."""
    return document_violations(Tables(spark, root).user_docs())


def refresh_user_target(spark: SparkSession, root: str) -> DataFrame:
    """Fully refresh a relational user target from the latest snapshot; returns its contents.

    Rows the relational contract rejects are written beside it with their reasons.
    """
    t = Tables(spark, root)
    rows = t.user_snapshots().where(F.col("taken_at") == F.lit(NEW_SNAPSHOT)).select(*USER_FIELDS)
    accepted, rejected = split_checked(check_contract(rows, USERS_RELATIONAL))
    folder = run_folder(spark, "refresh_user_target")
    target = Target("parquet", f"{folder}/users").refreshed(accepted.select(*USER_FIELDS))
    Target("parquet", f"{folder}/users_rejected").append(rejected)
    return target.read(spark).select(*USER_FIELDS)


def current_documents(user_docs: DataFrame) -> DataFrame:
    """Each user's latest document (by log time, then object id), as ``user_id, oid, doc, state``.

    Documents without a valid log time come before all others. Documents without an integer
    ``user_id`` or a text ``login`` belong to no user and are left out.
    """
    parsed = docs.with_document(user_docs, keys=("user_id", "login", "state", "log_timestamp"))
    node = F.col(docs.DOC)
    typed = parsed.select(
        "oid", "doc", as_long(node["user_id"]).alias("user_id"), as_text(node["login"]).alias("login"),
        as_text(node["state"]).alias("state"), parse_wire_time(as_text(node["log_timestamp"])).alias("log_time"),
    )
    usable = typed.where(F.col("user_id").isNotNull() & F.col("login").isNotNull())
    latest = latest_per_key(usable, "user_id", F.struct("log_time", "oid"), ["doc", "state"])
    return latest.select("user_id", F.col(f"{ORDER}.oid").alias("oid"), "doc", "state")


def live_documents(user_docs: DataFrame) -> DataFrame:
    """The current documents of users that are not deleted, as ``oid, doc``."""
    return current_documents(user_docs).where(~F.col("state").eqNullSafe(DELETE)).select("oid", "doc")


def collapse_user_documents(spark: SparkSession, root: str) -> DataFrame:
    """One current document per user, so that ``user_id`` can become unique; deleted users go.

    The reduced collection is written as a new complete version. Documents without a usable user id
    or login are set aside beside it.
    """
    user_docs = Tables(spark, root).user_docs()
    folder = run_folder(spark, "collapse_user_documents")
    collection = Target("parquet", f"{folder}/users").refreshed(live_documents(user_docs))
    typed = docs.document_users(user_docs, keep=("oid", "doc"))
    Target("parquet", f"{folder}/unusable").append(
        typed.where(F.col("user_id").isNull() | F.col("login").isNull()).select("oid", "doc")
    )
    return docs.document_users(collection.read(spark)).select("user_id", "oid", *USER_VALUE_FIELDS)
