"""Jobs over the hourly activity archives (``event_lines``): parse, flatten, check, inspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import REPOS_DOCUMENT, REPOS_RELATIONAL, USERS_DOCUMENT_32BIT, USERS_RELATIONAL, USER_FIELDS
from lockstep.functions.json import as_text, is_object
from lockstep.functions.times import utc_hour
from lockstep.operators.validate import check_contract, violations
from lockstep.sources import activity as act
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import run_folder

# Actor keys and the user columns they become.
ACTOR_COLUMNS = (("id", "user_id"), ("login", "login"), ("gravatar_id", "gravatar_id"),
                 ("avatar_url", "avatar_url"), ("url", "url"))

# Distinct users are estimated with a theta sketch of 2^14 nominal entries: exact up to 16,384
# distinct values, about 0.8% relative standard error beyond, merged map-side.
THETA_LG_ENTRIES = 14


def _non_blank(lines: DataFrame, key: str) -> DataFrame:
    return act.with_event(lines.where(~act.is_blank(F.col("body"))), "body", (key,))


def activity_users(lines: DataFrame) -> DataFrame:
    """``line_id`` and the five user columns of every non-blank line (duplicates kept)."""
    actor = act.actor_of(F.col(act.EVENT))
    return _non_blank(lines, "actor").select(
        "line_id", *[actor[src].alias(dst) for src, dst in ACTOR_COLUMNS]
    )


def activity_repos(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``repo_id, name, url`` of every non-blank line (duplicates kept)."""
    repo = act.repo_of(F.col(act.EVENT))
    return _non_blank(lines, "repo").select(
        "line_id", repo["id"].alias("repo_id"), repo["name"].alias("name"), repo["url"].alias("url")
    )


def quarantine_reason(lines: DataFrame, with_actor: bool = False) -> DataFrame:
    """Each line with ``reason``: the first failed check among blank, not_json, no_actor,
    bad_user_id and no_login, or null for a line that yields a user row; with ``with_actor``
    also the typed ``actor`` struct."""
    parsed = act.with_event(lines, "body", ("actor",))
    event = F.col(act.EVENT)
    actor_node = event["actor"]
    actor = act.actor_of(event)
    reason = (
        F.when(act.is_blank(F.col("body")), F.lit("blank"))
        .when(event.isNull(), F.lit("not_json"))
        .when(~F.coalesce(is_object(actor_node), F.lit(False)), F.lit("no_actor"))
        .when(actor["id"].isNull(), F.lit("bad_user_id"))
        .when(actor["login"].isNull(), F.lit("no_login"))
    )
    out = parsed.withColumn("reason", reason)
    if with_actor:
        out = out.withColumn("actor", actor)
    return out.drop(act.EVENT)


def split_event_lines(lines: DataFrame, target: Target) -> None:
    """Write every line once: under ``outcome=loaded`` its user row, under
    ``outcome=quarantined`` the raw line and its reason. One pass over the archives; loaded
    and quarantined lines add up to all lines."""
    checked = quarantine_reason(lines, with_actor=True)
    loaded = F.col("reason").isNull()
    rows = checked.select(
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("outcome"),
        "line_id", "archive", "line_no",
        F.when(~loaded, F.col("body")).alias("body"), "reason",
        *[F.when(loaded, F.col(f"actor.{src}")).alias(dst) for src, dst in ACTOR_COLUMNS],
    )
    target.append(rows, partition_by=["outcome"])


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank archive line parsed with the declared actor/repo schema."""
    return act.parse_event_lines(Tables(spark, root).event_lines())


def flatten_actors(spark: SparkSession, root: str) -> DataFrame:
    """One user row per non-blank line, repeats kept."""
    return activity_users(Tables(spark, root).event_lines())


def flatten_repos(spark: SparkSession, root: str) -> DataFrame:
    """One repository row per non-blank line, repeats kept."""
    return activity_repos(Tables(spark, root).event_lines())


def quarantine_bad_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot yield a user row, with the raw line and the first reason.

    The lines are split into the load and the quarantine in one written pass; the quarantine
    is read back from beside the load.
    """
    folder = run_folder(spark, "quarantine_bad_event_lines")
    split_event_lines(Tables(spark, root).event_lines(), Target("parquet", f"{folder}/lines"))
    quarantined = spark.read.parquet(f"{folder}/lines").where(F.col("outcome") == "quarantined")
    return quarantined.select("line_id", "archive", "line_no", "body", "reason")


def repeated_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids found on two or more lines, with copies, first/last line and archive count.

    Aggregates per (event, archive) first, then per event, so the distinct archive count needs
    no separate distinct aggregation.
    """
    lines = act.with_event(Tables(spark, root).event_lines(), "body", ("id",))
    ids = lines.select("line_id", "archive", as_text(F.col(act.EVENT)["id"]).alias("event_id")).where(
        F.col("event_id").isNotNull()
    )
    per_archive = ids.groupBy("event_id", "archive").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("lo"), F.max("line_id").alias("hi")
    )
    return (
        per_archive.groupBy("event_id")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.min("lo").alias("first_line_id"),
            F.max("hi").alias("last_line_id"),
            F.count(F.lit(1)).alias("archives"),
        )
        .where(F.col("copies") >= 2)
    )


def archive_hour(archive):
    """The UTC hour named by an archive file ``YYYY-MM-DD-H.json``."""
    m = r"^(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json$"

    def part(i):
        return F.regexp_extract(archive, m, i).try_cast("int")

    ok = archive.rlike(m)
    return F.when(ok, F.try_make_timestamp(part(1), part(2), part(3), part(4), F.lit(0), F.lit(0), F.lit("UTC")))


def created_time(text):
    """``created_at`` text ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC time, null when malformed."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def late_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines filed in an hourly archive later than the hour their event was created in."""
    lines = act.with_event(Tables(spark, root).event_lines(), "body", ("created_at",))
    rows = lines.select(
        "line_id",
        "archive",
        created_time(as_text(F.col(act.EVENT)["created_at"])).alias("created_at"),
        archive_hour(F.col("archive")).alias("_hour"),
    )
    lag = (F.unix_micros("_hour") - F.unix_micros(utc_hour(F.col("created_at")))) / F.lit(3_600_000_000)
    return rows.where(F.col("created_at") < F.col("_hour")).select(
        "line_id", "archive", "created_at", F.floor(lag).cast("bigint").alias("lag_hours")
    )


def approx_distinct_users_per_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: exact line count and a sketch estimate of distinct non-null user ids."""
    lines = Tables(spark, root).event_lines()
    users = act.with_event(lines, "body", ("actor",)).select(
        "archive", act.actor_of(F.col(act.EVENT))["id"].alias("user_id")
    )
    return users.groupBy("archive").agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", THETA_LG_ENTRIES)).cast("bigint").alias("users"),
    )


def _checked_users(spark: SparkSession, root: str, contract) -> DataFrame:
    rows = activity_users(Tables(spark, root).event_lines())
    return check_contract(rows, contract).select("line_id", *USER_FIELDS, "violations", "valid")


def check_user_contract(spark: SparkSession, root: str) -> DataFrame:
    """Flattened user rows against the relational contract, with the rules each breaks.

    Accepted and rejected rows are written in one pass, partitioned by ``valid``, and read back.
    """
    folder = run_folder(spark, "check_user_contract")
    Target("parquet", f"{folder}/rows").append(_checked_users(spark, root, USERS_RELATIONAL), partition_by=["valid"])
    rows = spark.read.parquet(f"{folder}/rows")
    return rows.select("line_id", *USER_FIELDS, "violations", F.col("valid").cast("boolean").alias("valid"))


def check_user_contract_32bit(spark: SparkSession, root: str) -> DataFrame:
    """Flattened user rows against the document contract with 32-bit ids."""
    return _checked_users(spark, root, USERS_DOCUMENT_32BIT)


def check_repo_contract(spark: SparkSession, root: str) -> DataFrame:
    """Flattened repository rows against the relational and document repository contracts."""
    rows = activity_repos(Tables(spark, root).event_lines())
    return rows.select(
        "line_id", "repo_id", "name", "url",
        (F.size(violations(REPOS_RELATIONAL)) == 0).alias("relational_ok"),
        (F.size(violations(REPOS_DOCUMENT)) == 0).alias("document_ok"),
    )


QUARANTINE_REASONS = ("blank", "not_json", "no_actor", "bad_user_id", "no_login")


def load_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per archive day: all lines, lines that yield a user row, and lines set aside per reason.

    A monitoring report for the daily load: one aggregation over the day's lines, combined
    map-side, with the same checks as the quarantine.
    """
    lines = quarantine_reason(Tables(spark, root).event_lines())
    day = F.regexp_extract(F.col("archive"), r"^(\d{4}-\d{2}-\d{2})-", 1)
    reason = F.col("reason")
    return lines.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("loaded"),
        *[F.count_if(reason == r).alias(r) for r in QUARANTINE_REASONS],
    )
