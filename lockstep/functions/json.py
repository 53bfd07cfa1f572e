"""Typed access to JSON text through Spark's VARIANT type.

``from_json`` coerces values to the declared type: the number ``7`` becomes the string ``"7"``
and the string ``"7"`` becomes the integer ``7``. Contracts here are stricter: an id counts only
when it is a JSON integer within 64 bits, a text field only when it is a JSON string. Parsing
the text once into a VARIANT keeps each value's JSON type, decodes escapes (``\\u00e9`` and a raw
``é`` read the same) and stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.functions.arrays import let


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse_json_text(text: Column) -> Column:
    """VARIANT of a JSON text, or null when the text is null, empty or not exactly one JSON value.

    Objects with a repeated key are readable (the last value counts) only in sessions that set
    ``REPEATED_KEYS`` to true; Spark fixes this when a query is analysed.

    Spark's parser stops after the first value and ignores what follows. So the text is parsed as the
    first element of an array, with its own hash as the second. Only if the text is one whole value
    does the parser find the hash there: a bracket in the text would end the array before it, and
    a comma would put another element in its place.
    """
    mark = F.hex(F.xxhash64(text))
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))

    def first_element(row: Column) -> Column:
        whole = F.try_variant_get(row["array"], "$[1]", "string") == row["mark"]
        return F.when(whole, F.try_variant_get(row["array"], "$[0]", "variant"))

    return let(F.struct(array.alias("array"), mark.alias("mark")), first_element)


def object_fields(value: Column, fields: Iterable[str], path: str = "$") -> Column:
    """The named fields of the JSON object at ``path``, each as a VARIANT.

    The result is a struct with one VARIANT field per name. It is null when the node is absent,
    JSON null or not an object; a field is null when its key is absent. Only the named fields
    are copied out of the document, so large payloads are not touched again.
    """
    ddl = "struct<" + ",".join(f"`{name}`:variant" for name in fields) + ">"
    return F.try_variant_get(value, path, ddl)


def json_type(node: Column) -> Column:
    """The JSON type of a VARIANT node: BIGINT for integers in 64 bits, STRING, OBJECT<...> ..."""
    return F.schema_of_variant(node)


def as_long(node: Column) -> Column:
    """The node as BIGINT when it is a JSON integer within 64 bits, else null."""
    return F.when(json_type(node) == "BIGINT", F.variant_get(node, "$", "bigint"))


def as_text(node: Column) -> Column:
    """The node as STRING when it is a JSON string, else null."""
    return F.when(json_type(node) == "STRING", F.variant_get(node, "$", "string"))


def is_object(node: Column) -> Column:
    """True when the node is a JSON object (false for other values, null for a missing node)."""
    return json_type(node).startswith("OBJECT")


def unwrap_json_string(value: Column) -> Column:
    """Undo one layer of JSON string encoding: a JSON string literal is replaced by the VARIANT
    parsed from its content; any other VARIANT is returned as it is."""
    inner = F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))
    return F.when(inner.isNotNull(), parse_json_text(inner)).otherwise(value)


def with_parsed(df, name: str, parsed: Column):
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    A filter on a derived column is normally pushed below the projection and every reference
    to ``name`` is replaced by its expression, so the JSON text would be parsed once per
    reference. Emitting the value through a one-element generator (``inline``) keeps it a
    computed column: later filters and projections read it instead of re-parsing.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))
