"""Restore user documents that an older consumer damaged by deleting backslashes.

That consumer took the JSON text of a change and deleted every backslash, so an escaped ``é`` became
``u00e9``. The deleted characters can't be told from the text alone, but the change logs still hold
the original values: a document is restored if its damaged texts are what that consumer would have
made of one logged change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.contracts import USER_FIELDS, USER_VALUE_FIELDS
from lockstep.functions.json import as_long, as_text, object_fields, parse_json_text, with_parsed
from lockstep.plans.messages import wire_text
from lockstep.sources.changelog import change_feed
from lockstep.sources.tables import Tables
from lockstep.sources.targets import Target
from lockstep.workspace import materialize, run_folder

# Characters that JSON escapes with one letter, and those letters; the last one is deleted.
SHORT, LETTERS = "\n\r\t\b\f\\", "nrtbf"


def damaged_text(text: Column) -> Column:
    """A text escaped as in a JSON string of printable ASCII, then without its backslashes."""

    def letter(char: Column) -> Column:
        units = F.lower(F.hex(F.encode(char, "UTF-16BE")))
        return F.when(F.rlike(char, F.lit("[\\x20-\\x7e]")), char).otherwise(F.regexp_replace(units, "(.{4})", "u$1"))

    short = F.translate(text, SHORT, LETTERS)
    spelled = F.array_join(F.transform(F.regexp_extract_all(short, F.lit("(?s)."), F.lit(0)), letter), "")
    return F.when(F.rlike(short, F.lit("[^\\x20-\\x7e]")), spelled).otherwise(short)


def damaged_documents(docs: DataFrame, feed: DataFrame) -> DataFrame:
    """``oid`` and the logged user fields of every document that holds a damaged copy of them.

    ``feed`` holds changes with ``log_text``, their time as written in messages. A document that
    several different changes could have become is left out.
    """
    keys = (*USER_FIELDS, "state", "log_timestamp")
    node = F.col("_doc")
    stored = with_parsed(docs, "_doc", object_fields(parse_json_text(F.col("doc")), keys)).select(
        "oid",
        as_long(node["user_id"]).alias("user_id"),
        as_text(node["state"]).alias("state"),
        as_text(node["log_timestamp"]).alias("log_text"),
        F.struct(*[as_text(node[f]).alias(f) for f in USER_VALUE_FIELDS]).alias("stored"),
    )
    logged = feed.select(
        "user_id",
        "state",
        "log_text",
        F.struct(*USER_VALUE_FIELDS).alias("logged"),
        F.struct(*[damaged_text(F.col(f)).alias(f) for f in USER_VALUE_FIELDS]).alias("damaged"),
    )
    fits = F.when(F.col("stored").eqNullSafe(F.col("damaged")), F.col("logged"))
    found = stored.join(logged, ["user_id", "state", "log_text"]).groupBy("oid", "user_id").agg(
        F.max(F.col("stored").eqNullSafe(F.col("logged"))).alias("intact"), F.min(fits).alias("least"), F.max(fits).alias("most")
    )
    sure = ~F.col("intact") & F.col("least").isNotNull() & F.col("least").eqNullSafe(F.col("most"))
    return found.where(sure).select("oid", "user_id", "least.*")


def with_restored(docs: DataFrame, restored: DataFrame) -> DataFrame:
    """The collection with the restored texts written into their documents; other fields stay as they are."""
    changed = docs.join(restored.drop("user_id"), "oid")
    fields = F.try_variant_get(parse_json_text(F.col("doc")), "$", "map<string,variant>")
    others = F.map_filter(fields, lambda name, _: ~name.isin(*USER_VALUE_FIELDS))
    own = F.create_map(*[c for f in USER_VALUE_FIELDS for c in (F.lit(f), F.col(f).cast("variant"))])
    mended = changed.select("oid", F.to_json(F.map_concat(others, own), {"ignoreNullFields": "false"}).alias("doc"))
    return docs.select("oid", "doc").join(restored.select("oid"), "oid", "left_anti").unionByName(mended)


def restore_documents(docs: DataFrame, feed: DataFrame, collection: Target) -> DataFrame:
    """Write the collection with its damaged documents restored; what was restored."""
    restored = materialize(damaged_documents(docs, feed))
    collection.refreshed(with_restored(docs, restored))
    return restored


def restore_damaged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The user documents that lost their backslashes, with their values as the change logs hold them."""
    t = Tables(spark, root)
    feed = change_feed(t.log_after(), t.log_before()).withColumn("log_text", wire_text(spark, F.col("log_timestamp")))
    return restore_documents(t.user_docs(), feed, Target("parquet", f"{run_folder(spark, 'restore_damaged_documents')}/users"))
