"""Declared shapes and rules of the synchronised entities.

One contract per entity and store: the column types, the key and the rules a row must pass.
Stores enforce different rules: the relational table allows a null user id and checks text
lengths, the document validator requires an id and a login. ``operators.validate`` applies them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

USER_FIELDS = ("user_id", "login", "gravatar_id", "avatar_url", "url")
USER_VALUE_FIELDS = ("login", "gravatar_id", "avatar_url", "url")
REPO_FIELDS = ("repo_id", "name", "url")
CHANGE_FIELDS = USER_FIELDS + ("state", "log_timestamp")
LOG_COLUMNS = ("log_id",) + CHANGE_FIELDS

# The column that marks the rows of one bulk load, and its value in the loads this job runs.
LOAD_TAG_COLUMN = "spark_temp"
DEFAULT_LOAD_TAG = "spark_write"

# Change states a replica understands.
INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
CHANGE_STATES = (INSERT, UPDATE, DELETE)

MAX_TEXT = 255  # VARCHAR(255) in the relational schema
INT32_MIN, INT32_MAX = -2_147_483_648, 2_147_483_647

USER_SCHEMA = StructType(
    [StructField("user_id", LongType())] + [StructField(f, StringType()) for f in USER_VALUE_FIELDS]
)
TAGGED_USER_SCHEMA = StructType(USER_SCHEMA.fields + [StructField(LOAD_TAG_COLUMN, StringType())])
REPO_SCHEMA = StructType(
    [StructField("repo_id", LongType()), StructField("name", StringType()), StructField("url", StringType())]
)
LOG_SCHEMA = StructType(
    [StructField("log_id", LongType())]
    + USER_SCHEMA.fields
    + [StructField("state", StringType()), StructField("log_timestamp", TimestampType())]
)


@dataclass(frozen=True)
class Rule:
    """A named rule; ``broken`` builds the column that is true when a row breaks it."""

    name: str
    broken: Callable[[], Column]


@dataclass(frozen=True)
class Contract:
    """An entity's declared shape in one store: schema, key columns and rules."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    rules: tuple[Rule, ...]


def _too_long(*cols: str) -> Callable[[], Column]:
    # Spark's length() counts characters (code points), not bytes.
    def broken() -> Column:
        checks = [F.coalesce(F.length(c) > MAX_TEXT, F.lit(False)) for c in cols]
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out

    return broken


def _null(col: str) -> Callable[[], Column]:
    return lambda: F.col(col).isNull()


def _outside_int32(col: str) -> Callable[[], Column]:
    return lambda: ~F.col(col).between(INT32_MIN, INT32_MAX)


USERS_RELATIONAL = Contract(
    "users_relational",
    USER_SCHEMA,
    ("user_id",),
    (
        Rule("login_null", _null("login")),
        Rule("login_length", _too_long("login")),
        Rule("field_length", _too_long("gravatar_id", "avatar_url", "url")),
    ),
)

USERS_DOCUMENT_32BIT = Contract(
    "users_document_32bit",
    USER_SCHEMA,
    ("user_id",),
    (
        Rule("user_id_null", _null("user_id")),
        Rule("user_id_range", _outside_int32("user_id")),
        Rule("login_null", _null("login")),
    ),
)

USERS_DOCUMENT = Contract(
    "users_document",
    USER_SCHEMA,
    ("user_id",),
    (Rule("user_id_null", _null("user_id")), Rule("login_null", _null("login"))),
)

REPOS_RELATIONAL = Contract(
    "repos_relational",
    REPO_SCHEMA,
    ("repo_id",),
    (Rule("name_null", _null("name")), Rule("name_length", _too_long("name", "url"))),
)

REPOS_DOCUMENT = Contract(
    "repos_document",
    REPO_SCHEMA,
    ("repo_id",),
    (Rule("repo_id_null", _null("repo_id")), Rule("name_null", _null("name"))),
)

# Checks on a decoded change message before it may reach a replica, in reporting order.
CHANGE_MESSAGE = Contract(
    "change_message",
    USER_SCHEMA,
    ("user_id",),
    (
        Rule("user_id", _null("user_id")),
        Rule("login", lambda: F.col("login").isNull() | _too_long("login")()),
        Rule("field_length", _too_long("gravatar_id", "avatar_url", "url")),
        Rule("state", lambda: ~F.coalesce(F.col("state").isin(*CHANGE_STATES), F.lit(False))),
        Rule("log_timestamp", _null("log_timestamp")),
    ),
)
