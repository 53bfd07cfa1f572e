"""The document collection of users, as exported documents ``(oid, doc)`` with JSON text.

A document store's schema is open: fields may be absent, null or of another JSON type, and
extra fields are allowed. Reading parses each document once into a VARIANT and cuts out the
declared fields with strict typing: ``user_id`` only as a JSON integer within 64 bits, text
fields only as JSON strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.contracts import LOAD_TAG_COLUMN, REPO_FIELDS, USER_FIELDS
from lockstep.functions.json import as_long, as_text, object_fields, parse_json_text, with_parsed

DOC = "_doc"
DOCUMENT_KEYS = USER_FIELDS + (LOAD_TAG_COLUMN,)


def with_document(docs: DataFrame, doc: str = "doc", keys: tuple[str, ...] = DOCUMENT_KEYS) -> DataFrame:
    """Add ``_doc``: the named top-level fields as VARIANTs, null when the text is no object."""
    return with_parsed(docs, DOC, object_fields(parse_json_text(F.col(doc)), keys))


def typed_user_fields(node: Column, with_tag: bool = True) -> list[Column]:
    """The user columns (and the tag) cut out of a parsed document with strict typing."""
    cols = [as_long(node["user_id"]).alias("user_id")]
    cols += [as_text(node[f]).alias(f) for f in USER_FIELDS[1:]]
    if with_tag:
        cols.append(as_text(node[LOAD_TAG_COLUMN]).alias(LOAD_TAG_COLUMN))
    return cols


def document_users(docs: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ("oid",)) -> DataFrame:
    """Each document as typed user columns plus its tag, with ``keep`` columns in front."""
    parsed = with_document(docs, doc)
    return parsed.select(*keep, *typed_user_fields(F.col(DOC)))


def read_repo_documents(docs: DataFrame, tag: str) -> DataFrame:
    """The repository documents of one load as typed columns, repeats kept."""
    parsed = with_document(docs, keys=REPO_FIELDS + (LOAD_TAG_COLUMN,))
    node = F.col(DOC)
    typed = [as_long(node["repo_id"]).alias("repo_id"), *[as_text(node[f]).alias(f) for f in REPO_FIELDS[1:]]]
    return parsed.where(as_text(node[LOAD_TAG_COLUMN]) == F.lit(tag)).select(*typed)


def read_user_documents(docs: DataFrame, tag: str | None, doc: str = "doc") -> DataFrame:
    """The five user columns of the documents whose top-level tag is exactly the string ``tag``.

    The tag filter runs on the typed tag, so a document whose tag is not a string never
    matches. ``_id`` and other fields are not returned; repeated documents stay repeated.
    """
    rows = document_users(docs, doc, keep=())
    if tag is not None:
        rows = rows.where(F.col(LOAD_TAG_COLUMN) == F.lit(tag))
    return rows.select(*USER_FIELDS)


def to_documents(rows: DataFrame, batch: str) -> DataFrame:
    """Render rows as documents ``(oid, doc)``; nulls are written as JSON null.

    ``oid`` is a 24-hex id derived from the batch and the row's position in its Spark
    partition, unique within the batch (identical rows of a bag get different ids). A document
    database reached through its connector assigns its own ids instead.
    """
    fields = [c for c in rows.columns]
    ids = F.substring(
        F.sha2(F.concat_ws(":", F.lit(batch), F.spark_partition_id(), F.monotonically_increasing_id()), 256),
        1,
        24,
    )
    body = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return rows.select(ids.alias("oid"), body.alias("doc"))


def read_documents(spark, target, schema=None, match=None) -> DataFrame:
    """Read a document collection as typed user columns; ``match`` filters the rows.

    A JSON-lines folder is read as text, one document per line, and typed strictly like an
    exported ``(oid, doc)`` table; a connector format is read with the declared ``schema``.
    """
    if target.format == "json":
        raw = spark.read.text(target.path).select(F.lit(None).cast("string").alias("oid"), F.col("value").alias("doc"))
    else:
        raw = target.read(spark, schema if target.format not in ("parquet", "orc") else None)
    rows = document_users(raw) if "doc" in raw.columns else raw
    return rows.where(match) if match is not None else rows


def write_documents(df: DataFrame, target, batch: str) -> None:
    """Write one document per row: as JSON lines or exported ``(oid, doc)`` rows for file
    targets, or through a connector as the row's fields."""
    if target.format == "json":
        to_documents(df, batch).select("doc").write.mode("append").text(target.path)
    elif target.is_file:
        target.append(to_documents(df, batch))
    else:
        target.append(df)
