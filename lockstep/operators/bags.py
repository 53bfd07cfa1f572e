"""Bag (multiset) comparison of two tables, and repair by appending missing copies.

Every table here is a bag: a bulk load writes one user row per event and never deduplicates.
Two bags are compared in one aggregation: each row gets +1 on the source side and -1 on the
target side and the signs are summed per distinct row. The partial (map-side) aggregation
collapses a hot row, such as a bot account with a tenth of all events, before the shuffle, so no
task receives more than one row per distinct value from each map task. Grouping compares nulls
as equal and text byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, SURPLUS = "missing", "surplus"

# Copies of one row are generated in chunks of this many, spread over tasks before expansion.
COPY_CHUNK = 100_000


def copy_counts(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct row of either side: ``cols``, ``left_copies``, ``right_copies``."""
    cols = list(cols)
    both = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return both.groupBy(*cols).agg(
        F.sum("_l").cast("bigint").alias("left_copies"),
        F.sum("_r").cast("bigint").alias("right_copies"),
    )


def bag_difference(source: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose copy counts differ: ``side`` 'missing' (source has more) or 'surplus'
    (target has more) and ``copies`` the difference."""
    counts = copy_counts(source, target, cols)
    diff = F.col("left_copies") - F.col("right_copies")
    return counts.where(diff != 0).select(
        *cols,
        F.when(diff > 0, F.lit(MISSING)).otherwise(F.lit(SURPLUS)).alias("side"),
        F.abs(diff).alias("copies"),
    )


def expand_copies(rows: DataFrame, copies: str = "copies", chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times (the column is dropped).

    A row with millions of copies is first cut into chunks of at most ``chunk`` copies, and the
    chunks are spread over partitions before they are expanded, so no single task generates an
    unbounded number of rows.
    """
    n = F.col(copies)
    chunks = rows.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), F.floor((n - F.lit(1)) / F.lit(chunk)).cast("bigint"))),
    )
    size = F.least(F.lit(chunk), n - F.col("_chunk") * F.lit(chunk))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in rows.columns], F.col("_chunk")))
    out = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), size)))
    return out.drop(copies, "_chunk", "_copy")


def missing_rows(source: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The copies to append so the target holds at least the source's copies of every row:
    ``m`` source copies and ``n`` target copies give ``max(m - n, 0)`` rows."""
    diff = bag_difference(source, target, cols).where(F.col("side") == MISSING)
    return expand_copies(diff.drop("side"))
