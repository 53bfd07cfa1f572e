"""Load batches in a store: tag a load's rows, select them back, hide the tag, align columns.

A bulk load marks its rows with a batch id in a tag column, so that validation compares only
that load's rows and older rows stay out. Column alignment puts read-back rows into the
source's order and types, because positional comparisons (and ``exceptAll``) match by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.contracts import LOAD_TAG_COLUMN


def tag_batch(df: DataFrame, batch_id: str, column: str = LOAD_TAG_COLUMN) -> DataFrame:
    """Mark every row of a load with its batch id."""
    return df.withColumn(column, F.lit(batch_id))


def select_batch(df: DataFrame, batch_id: str, column: str = LOAD_TAG_COLUMN) -> DataFrame:
    """Keep one load's rows; an equality on the raw column, so it reaches the store's scan."""
    return df.where(F.col(column) == F.lit(batch_id))


def untag_batch(df: DataFrame, column: str = LOAD_TAG_COLUMN) -> DataFrame:
    """The rows as readers see them once the load is validated: without the tag column."""
    return df.drop(column)


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def lookup(df: DataFrame, predicate: Column, order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows matching ``predicate`` in a fixed order; a per-partition top-n,
    never a full sort."""
    return df.where(predicate).orderBy(*order).limit(n)
