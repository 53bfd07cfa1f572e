"""Activity archives: hourly files of JSON lines, one event per line.

Each line is parsed once into a VARIANT and only the fields the pipeline needs are cut out of
it (the event id, creation time, actor and repository). Ids count only as JSON integers within
64 bits and text only as JSON strings, so a wrongly typed value becomes null while the rest of
the line survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lockstep.functions.json import as_long, as_text, object_fields, parse_json_text, with_parsed

ACTOR_KEYS = ("id", "login", "gravatar_id", "url", "avatar_url")
REPO_KEYS = ("id", "name", "url")
EVENT_KEYS = ("id", "created_at", "actor", "repo")

ACTOR_TYPE = StructType(
    [StructField("id", LongType())] + [StructField(k, StringType()) for k in ACTOR_KEYS[1:]]
)
REPO_TYPE = StructType(
    [StructField("id", LongType()), StructField("name", StringType()), StructField("url", StringType())]
)
# The declared nested schema of an activity event, for reading JSON-lines archives directly.
ACTIVITY_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("created_at", StringType()),
        StructField("actor", ACTOR_TYPE),
        StructField("repo", REPO_TYPE),
    ]
)

EVENT = "_event"  # struct of VARIANT top-level fields; null when the line is not a JSON object


def is_blank(text: Column) -> Column:
    """True for a null line, an empty line or one of white space only."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def with_event(lines: DataFrame, body: str = "body", keys: tuple[str, ...] = EVENT_KEYS) -> DataFrame:
    """Add the parsed event (``_event``, the top-level ``keys`` as VARIANTs) to each line; a
    line's body is parsed exactly once and only the requested fields are copied out."""
    return with_parsed(lines, EVENT, object_fields(parse_json_text(F.col(body)), keys))


def _typed_struct(node: Column, keys: tuple[str, ...], long_keys: tuple[str, ...]) -> Column:
    fields = object_fields(node, keys)
    typed = [
        (as_long(fields[k]) if k in long_keys else as_text(fields[k])).alias(k) for k in keys
    ]
    return F.when(fields.isNotNull(), F.struct(*typed))


def actor_of(event: Column) -> Column:
    """The actor struct of a parsed event, null when absent, null or not an object."""
    return _typed_struct(event["actor"], ACTOR_KEYS, ("id",))


def repo_of(event: Column) -> Column:
    """The repository struct of a parsed event, null when absent, null or not an object."""
    return _typed_struct(event["repo"], REPO_KEYS, ("id",))


def parse_event_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """One row per non-blank line: ``line_id``, typed ``actor`` and ``repo``, and ``corrupt``.

    ``corrupt`` is true when the body is not a JSON object (truncated, not JSON, or another
    JSON value); such lines keep their row with null structs, like Spark's permissive mode.
    """
    parsed = with_event(lines.where(~is_blank(F.col(body))), body, ("actor", "repo"))
    event = F.col(EVENT)
    return parsed.select(
        "line_id",
        actor_of(event).alias("actor"),
        repo_of(event).alias("repo"),
        event.isNull().alias("corrupt"),
    )


def read_activity(spark: SparkSession, path: str, schema: StructType = ACTIVITY_SCHEMA) -> DataFrame:
    """Read JSON-lines archive files with a declared schema in Spark's permissive mode.

    This is the fast path for archives whose typing can be trusted; ``parse_event_lines``
    applies the strict JSON typing to lines already loaded as text.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)

