"""The daily bulk load of users and its reconciliation against each store.

A load flattens one day's archive lines into user rows, tags them with a batch id and writes
them to the relational table and then the document collection (no transaction spans both).
Reconciliation reads the tagged rows back from each store, compares them with the source as
bags, appends the missing copies and reports surplus rows without deleting them. Repair appends
only what is missing, so a second run appends nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.contracts import (
    DEFAULT_LOAD_TAG,
    LOAD_TAG_COLUMN,
    MAX_TEXT,
    REPO_FIELDS,
    REPO_SCHEMA,
    UPDATE,
    USER_FIELDS,
    USER_SCHEMA,
    USER_VALUE_FIELDS,
)
from lockstep.operators import keyvalue as kv
from lockstep.operators.bags import MISSING, SURPLUS, copy_counts, expand_copies
from lockstep.operators.batches import align_columns, select_batch, tag_batch, untag_batch
from lockstep.operators.replicas import latest_per_key
from lockstep.plans.activity import activity_repos, activity_users
from lockstep.sources.documents import document_users, read_repo_documents, read_user_documents, write_documents
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import materialize, run_folder

# The day whose archives the daily load covers, in the bundled deployment.
DEFAULT_LOAD_DAY = "2024-03-04"

DocumentReader = Callable[[DataFrame, str], DataFrame]


def day_lines(lines: DataFrame, day: str) -> DataFrame:
    """Archive lines of one day; the prefix test reaches the parquet scan as a pushed filter."""
    return lines.where(F.col("archive").startswith(f"{day}-"))


def load_rows(lines: DataFrame, day: str, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """The user rows of one day's load, tagged: a bag, never deduplicated."""
    users = activity_users(day_lines(lines, day)).select(*USER_FIELDS)
    return tag_batch(users, tag)


def relational_rows(users: DataFrame) -> DataFrame:
    """User rows the relational table can hold: login present and within VARCHAR(255)."""
    return users.select(*USER_FIELDS).where(F.col("login").isNotNull() & (F.length("login") <= MAX_TEXT))


def document_rows(users: DataFrame) -> DataFrame:
    """User rows the document validator accepts: user id and login present."""
    return users.select(*USER_FIELDS).where(F.col("user_id").isNotNull() & F.col("login").isNotNull())


def relational_source(lines: DataFrame, day: str) -> DataFrame:
    """One day's load as the relational table should hold it."""
    return relational_rows(activity_users(day_lines(lines, day)))


def document_source(lines: DataFrame, day: str) -> DataFrame:
    """One day's load as the document collection should hold it."""
    return document_rows(activity_users(day_lines(lines, day)))


def tagged_rows(table: DataFrame, tag: str = DEFAULT_LOAD_TAG, schema: StructType = USER_SCHEMA) -> DataFrame:
    """The rows of one load in a relational table, matched by column name, without the tag."""
    return align_columns(select_batch(table, tag), schema)


def untagged(table: DataFrame) -> DataFrame:
    """The table as readers see it once a load is validated: the tag column hidden."""
    return align_columns(untag_batch(table), USER_SCHEMA)


@dataclass
class Reconciliation:
    """A load compared with one store: the differing rows and the row counts."""

    diff: DataFrame
    source_rows: int
    target_rows: int
    missing_rows: int
    surplus_rows: int

    @property
    def counts_match(self) -> bool:
        return self.source_rows == self.target_rows


def compare_load(source: DataFrame, target: DataFrame, fields: Sequence[str] = USER_FIELDS) -> Reconciliation:
    """Compare two bags of rows in one aggregation and keep the result fixed.

    The per-row counts are checkpointed: the repair appends to the very table the target rows
    were read from, and a recomputed difference would then be empty.
    """
    counts = materialize(copy_counts(source, target, fields))
    diff_n = F.col("left_copies") - F.col("right_copies")
    totals = counts.agg(
        F.sum("left_copies").alias("s"),
        F.sum("right_copies").alias("t"),
        F.sum(F.when(diff_n > 0, diff_n).otherwise(0)).alias("m"),
        F.sum(F.when(diff_n < 0, -diff_n).otherwise(0)).alias("x"),
    ).first()
    diff = counts.where(diff_n != 0).select(
        *fields,
        F.when(diff_n > 0, F.lit(MISSING)).otherwise(F.lit(SURPLUS)).alias("side"),
        F.abs(diff_n).alias("copies"),
    )
    return Reconciliation(diff, int(totals.s or 0), int(totals.t or 0), int(totals.m or 0), int(totals.x or 0))


def missing_copies(diff: DataFrame) -> DataFrame:
    """The rows to append: each missing row repeated by its missing copy count."""
    return expand_copies(diff.where(F.col("side") == MISSING).drop("side"))


def append_relational(rows: DataFrame, target: Target, tag: str = DEFAULT_LOAD_TAG) -> None:
    """Append rows to a relational table, tagged with the load's batch id."""
    target.append(tag_batch(rows, tag))


def append_documents(rows: DataFrame, target: Target, tag: str = DEFAULT_LOAD_TAG, batch: str = "") -> None:
    """Append rows to a document collection as tagged documents."""
    write_documents(tag_batch(rows, tag), target, batch or tag)


def repair_relational(spark: SparkSession, source: DataFrame, target: Target,
                      tag: str = DEFAULT_LOAD_TAG, schema: StructType = USER_SCHEMA) -> Reconciliation:
    """Reconcile one load with a relational table and append its missing copies."""
    result = compare_load(source, tagged_rows(target.read(spark), tag, schema), schema.names)
    if result.missing_rows:
        append_relational(missing_copies(result.diff), target, tag)
    return result


def repair_documents(spark: SparkSession, source: DataFrame, target: Target,
                     tag: str = DEFAULT_LOAD_TAG, read: DocumentReader = read_user_documents) -> Reconciliation:
    """Reconcile one load with a document collection and append its missing copies.

    ``read`` turns the collection into the load's typed rows.
    """
    stored = read(target.read(spark), tag)
    result = compare_load(source, stored, stored.columns)
    if result.missing_rows:
        append_documents(missing_copies(result.diff), target, tag, batch=f"{tag}-repair-{uuid.uuid4().hex}")
    return result


def repair_until_converged(spark: SparkSession, source: DataFrame, target: Target,
                           tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Repeat reconcile-and-append until a pass finds nothing missing; the repaired load."""
    fixed = materialize(source)
    while repair_relational(spark, fixed, target, tag).missing_rows:
        pass
    return tagged_rows(target.read(spark), tag)


def report_rows(spark: SparkSession, results: dict[str, Reconciliation]) -> DataFrame:
    """One row per store with its counts, in the load report's columns."""
    rows = [(k, r.source_rows, r.target_rows, r.missing_rows, r.surplus_rows, r.counts_match) for k, r in results.items()]
    return spark.createDataFrame(
        rows,
        "store string, source_rows bigint, target_rows bigint, missing_rows bigint, surplus_rows bigint, "
        "counts_match boolean",
    )


def write_fanout(rows: DataFrame, relational: Target, documents: Target, batch: str) -> dict[str, int]:
    """Write one load to the relational table, then the document collection; rows written per store.

    The rows are checkpointed once so both writes see the same bag without parsing the
    archives twice, and counted while they are written. Not atomic: a failure between the writes
    leaves the second store behind, which the reconciliation then repairs.
    """
    fixed, written = materialize(rows), {}
    for store, write in (("relational", relational.append), ("document", lambda r: write_documents(r, documents, batch))):
        seen = Observation()
        write(fixed.observe(seen, F.count(F.lit(1)).alias("rows")))
        written[store] = seen.get["rows"]
    return written


def relational_load_difference(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY,
                               tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Rows of one load missing from, or surplus in, the relational table (no repair)."""
    t = Tables(spark, root)
    return compare_load(relational_source(t.event_lines(), day), tagged_rows(t.user_rows(), tag)).diff


def activity_load_users(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY,
                        tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Flatten one day's actors, write them to fresh relational and document targets and
    return the relational target's contents as read back."""
    folder = run_folder(spark, "activity_load_users")
    relational = Target("parquet", f"{folder}/relational/users")
    documents = Target("parquet", f"{folder}/documents/users")
    write_fanout(load_rows(Tables(spark, root).event_lines(), day, tag), relational, documents, f"{tag}-{day}")
    return relational.read(spark).select(*USER_FIELDS, LOAD_TAG_COLUMN)


def activity_load_repositories(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """Flatten one day's repositories, write them to both repository stores and return the
    relational store's contents as read back."""
    folder = run_folder(spark, "activity_load_repositories")
    relational = Target("parquet", f"{folder}/relational/repositories")
    documents = Target("parquet", f"{folder}/documents/repositories")
    rows = activity_repos(day_lines(Tables(spark, root).event_lines(), day)).select(*REPO_FIELDS)
    write_fanout(rows, relational, documents, f"repos-{day}")
    return relational.read(spark).select(*REPO_FIELDS)


def reconcile_relational(spark: SparkSession, lines: DataFrame, target: Target, report: Target,
                         day: str = DEFAULT_LOAD_DAY, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Rows of one day's load that are missing from or surplus in the relational table.

    The missing copies are appended, and ``report`` gets the row counts of both sides.
    """
    result = repair_relational(spark, relational_source(lines, day), target, tag)
    report.append(report_rows(spark, {"relational": result}))
    return result.diff


def reconcile_documents(spark: SparkSession, lines: DataFrame, target: Target, report: Target,
                        day: str = DEFAULT_LOAD_DAY, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """The same as ``reconcile_relational`` for the document collection."""
    result = repair_documents(spark, document_source(lines, day), target, tag)
    report.append(report_rows(spark, {"document": result}))
    return result.diff


def complete_load(spark: SparkSession, users: DataFrame, relational: Target, documents: Target,
                  tag: str) -> tuple[dict[str, Reconciliation], dict[str, Reconciliation]]:
    """Write one load to the relational table, then the document collection, and read both back.

    Each store gets the copies that it lacks of the rows its contract accepts: the whole load if it
    is new, the rest if a load stopped half-way or lost rows. Returns each store's state as found
    and as left.
    """
    found, left = {}, {}
    for name, target, rows, append, repair in (
        ("relational", relational, relational_rows(users), append_relational, repair_relational),
        ("document", documents, document_rows(users), append_documents, repair_documents),
    ):
        if not target.exists(spark):
            append(rows.limit(0), target, tag)  # A new store gets its columns before it is read.
        found[name] = repair(spark, rows, target, tag)
        left[name] = repair(spark, rows, target, tag) if found[name].missing_rows else found[name]
    return found, left


def publish_views(spark: SparkSession, relational: Target, documents: Target, view: str) -> None:
    """Show readers both stores without the load tag, as ``<view>`` and ``<view>_documents``."""
    untagged(relational.read(spark)).createOrReplaceTempView(view)
    document_users(documents.read(spark)).drop(LOAD_TAG_COLUMN).createOrReplaceTempView(f"{view}_documents")


def load_both_stores(spark: SparkSession, lines: DataFrame, relational: Target, documents: Target,
                     day: str = DEFAULT_LOAD_DAY, tag: str = DEFAULT_LOAD_TAG, view: str = "users") -> DataFrame:
    """The whole daily load: write both stores, read them back, and report what each one held and lacked.

    The archives are parsed once. Readers see the load, through views without its tag, once both
    stores hold all of it.
    """
    users = materialize(activity_users(day_lines(lines, day)).select(*USER_FIELDS))
    found, left = complete_load(spark, users, relational, documents, tag)
    if not any(result.missing_rows for result in left.values()):
        publish_views(spark, relational, documents, view)
    return report_rows(spark, found)


def repair_repositories(spark: SparkSession, lines: DataFrame, relational: Target, documents: Target, report: Target,
                        day: str = DEFAULT_LOAD_DAY, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Reconcile one day's repository rows with both repository stores and append what is missing.

    Returns the rows that differed, per store. Surplus rows are reported and stay. ``report`` gets
    the row counts of both sides per store.
    """
    repos = materialize(activity_repos(day_lines(lines, day)).select(*REPO_FIELDS))
    short = (F.length("name") <= MAX_TEXT) & (F.coalesce(F.length("url"), F.lit(0)) <= MAX_TEXT)
    named = repos.where(F.col("name").isNotNull())
    results = {
        "relational": repair_relational(spark, named.where(short), relational, tag, REPO_SCHEMA),
        "document": repair_documents(spark, named.where(F.col("repo_id").isNotNull()), documents, tag, read_repo_documents),
    }
    report.append(report_rows(spark, results))
    diffs = [r.diff.select(F.lit(store).alias("store"), "*") for store, r in results.items()]
    return diffs[0].unionByName(diffs[1])


def load_key_values(spark: SparkSession, users: DataFrame, store: Target) -> Reconciliation:
    """Write each user's newest row (by ``line_id``) to a key-value store and read it back.

    The store is a refreshed table of ``kind, name, value``. Writes that the read-back does not
    show are sent once more. The counts returned are key-value writes.
    """
    accepted = users.where(F.col("user_id").isNotNull() & F.col("login").isNotNull())
    newest = latest_per_key(accepted, "user_id", F.struct("line_id"), USER_VALUE_FIELDS)
    writes = materialize(kv.mutations_from_winners(newest.withColumn("state", F.lit(UPDATE))))
    if not store.exists(spark):
        store.refreshed(spark.createDataFrame([], "kind string, name string, value string"))

    def send(pending: DataFrame) -> DataFrame:
        pairs, members = kv.replica_tables(store.read(spark))
        store.refreshed(kv.replica_rows(*kv.apply_mutations(pairs, members, pending)))
        return materialize(kv.unapplied(writes, *kv.replica_tables(store.read(spark))))

    lost = send(writes)
    expected, missing = writes.count(), lost.count()
    if missing:
        send(lost)
    return Reconciliation(lost, expected, expected - missing, missing, 0)


def load_three_stores(spark: SparkSession, lines: DataFrame, relational: Target, documents: Target, key_values: Target,
                      report: Target, day: str = DEFAULT_LOAD_DAY, tag: str = DEFAULT_LOAD_TAG) -> None:
    """Load one day's users into all three stores and check that none lacks a row.

    The archives are parsed once. The relational table and the document collection get the copies
    they lack of every row that their contract accepts; a second pass reads them back and appends
    what is still missing. So a load that stopped half-way can simply run again. ``report`` takes
    the expected and found counts per store.
    """
    users = materialize(activity_users(day_lines(lines, day)))
    _, results = complete_load(spark, users, relational, documents, tag)
    results["key_value"] = load_key_values(spark, users, key_values)
    report.append(report_rows(spark, results))


def load_users_to_three_stores(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY,
                               tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Load one day's users into fresh relational and document stores and a copy of the key-value
    store; returns the key-value store's contents after the load."""
    t = Tables(spark, root)
    folder = run_folder(spark, "load_users_to_three_stores")
    relational, documents, key_values, report = (
        Target("parquet", f"{folder}/{name}") for name in ("relational", "documents", "key_values", "report")
    )
    key_values.refreshed(kv.replica_rows(t.kv_pairs(), t.kv_members()))
    load_three_stores(spark, t.event_lines(), relational, documents, key_values, report, day, tag)
    return key_values.read(spark).select("kind", "name", "value")


# Share of user ids the reconciliation estimate samples.
SAMPLE_FRACTION = 0.1


def sample_users(rows: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """The rows of a deterministic sample of user ids: the same ids on every side and in every
    run, so sampled source and target rows stay comparable."""
    slot = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1_000_000))
    return rows.where(slot < F.lit(int(round(fraction * 1_000_000))))


def sampled_reconcile_estimate(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                               day: str = DEFAULT_LOAD_DAY, tag: str = DEFAULT_LOAD_TAG) -> DataFrame:
    """Estimate the share of a load missing from the relational table from a sample of users.

    Whole users are sampled, so every copy of a sampled row is on both sides. Returns the
    sampled counts, the estimated missing share and a 95% interval (normal approximation over
    sampled rows), before paying for the full reconciliation. An empty sample gives a null
    share rather than an error.
    """
    t = Tables(spark, root)
    source = sample_users(relational_source(t.event_lines(), day), fraction)
    target = sample_users(tagged_rows(t.user_rows(), tag), fraction)
    counts = copy_counts(source, target, USER_FIELDS)
    d = F.col("left_copies") - F.col("right_copies")
    agg = counts.agg(
        F.sum("left_copies").cast("bigint").alias("sampled_source_rows"),
        F.sum("right_copies").cast("bigint").alias("sampled_target_rows"),
        F.sum(F.when(d > 0, d).otherwise(0)).cast("bigint").alias("sampled_missing_rows"),
    )
    share = F.try_divide(F.col("sampled_missing_rows"), F.col("sampled_source_rows"))
    err = F.lit(1.96) * F.sqrt(F.try_divide(share * (F.lit(1) - share), F.col("sampled_source_rows")))
    return agg.select(
        F.lit(fraction).alias("sample_fraction"), "sampled_source_rows", "sampled_target_rows",
        "sampled_missing_rows", share.alias("estimated_missing_share"),
        F.greatest(share - err, F.lit(0.0)).alias("share_low"), F.least(share + err, F.lit(1.0)).alias("share_high"),
    )
