"""Running numbers, previous rows and running maxima within a group, without putting a whole
group in one task.

``row_number() / lag() / max() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task, and a group here can be huge: a topic partition, a very active user, or all copies of
one redelivered message. Two techniques replace that window:

* ``number_by_integer``: for a unique integer order key (topic offsets), fixed key blocks bound
  every block's size; rows are numbered per block and a small per-block count table gives each
  block its start. One shuffle, nothing written out.
* ``number_within``, ``previous_within``, ``running_max_before``: rows are range-partitioned on
  ``(g, o)`` so a large group spreads over many tasks, each range segment is handled locally,
  and a small table with one row per group and segment links the segments. The ranged rows are
  checkpointed first, because the ranges come from sampling and must not change between uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.workspace import materialize


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name`` = 1 + the number of rows of the same group before it in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed way; pass a unique order.
    """
    keys = [F.col(g) for g in group] + list(order)
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seg", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    segs = ranged.groupBy(*group, "_seg").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_seg").alias("_s"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)] + [F.col("_seg") == F.col("_s")],
    )
    joined = ranged.join(segs, cond)
    position = F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, position).drop("_seg", "_mid", "_s", "_first", "_before",
                                                    *[f"_g{i}" for i in range(len(group))])


def previous_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], carry: Sequence[str],
                    prefix: str = "prev_") -> DataFrame:
    """Attach to each row the ``carry`` columns of the row just before it in its group.

    ``lag() OVER (PARTITION BY group ...)`` needs a whole group in one task, and a single group
    (one message and all its redelivered copies, say) may hold a large share of all rows. Here
    rows are range-partitioned on ``(group, order)`` and checkpointed, and the lag is taken
    inside each range segment. Only the first row of a segment can continue a group from before,
    and then from the last row of the segment where that group was last seen, so a table with one
    row per segment links them. Pass a unique ``order``; a descending one gives the next row.
    """
    keys = [F.col(g) for g in group] + list(order)
    ranged = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seg", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    row = F.struct(F.struct(*group).alias("group"), F.struct(*carry).alias("carried"))
    ends = ranged.groupBy("_seg").agg(F.min_by(row, "_mid").alias("first"), F.max_by(row, "_mid").alias("last"))
    edges = ends.select("_seg", F.posexplode(F.array("first", "last")).alias("_end", "_row"))
    earlier = F.lag("_row").over(Window.partitionBy("_row.group").orderBy("_seg", "_end"))
    links = edges.withColumn("_edge", earlier).where(F.col("_end") == 0).select("_seg", "_edge")
    # One row per partition of the shuffle above, whatever the data.
    joined = ranged.join(F.broadcast(links), "_seg")
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_seg").orderBy("_mid")), F.col("_edge"))
    linked = joined.withColumn("_before", before)
    same = F.col("_before.group").eqNullSafe(F.struct(*group)) & F.col("_before").isNotNull()
    return linked.select(*df.columns, *[F.when(same, F.col(f"_before.carried.{c}")).alias(prefix + c) for c in carry])


# Rows per block when numbering by an integer key such as a topic offset.
NUMBER_BLOCK = 1 << 20


def number_by_integer(df: DataFrame, group: Sequence[str], key: str, name: str = "position",
                      block: int = NUMBER_BLOCK) -> DataFrame:
    """``df`` plus ``name`` = 1 + the number of rows of the same group with a smaller ``key``,
    for an integer key that is unique within its group (a topic partition's offsets).

    Keys fall into fixed blocks of ``block`` values, so every block holds at most ``block`` rows
    of a group however large the group is. Rows are numbered inside their block, and a small
    table of per-block counts (one row per non-empty block) gives each block its start. Both the
    numbering window and the join use the same ``(group, block)`` partitioning, so the rows are
    shuffled once and nothing is written out.
    """
    blk = F.floor(F.col(key) / F.lit(block)).cast("bigint")
    rows = df.withColumn("_b", blk)
    local = rows.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(key)))
    counts = rows.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_b").alias("_bb"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)] + [F.col("_b") == F.col("_bb")],
    )
    joined = local.join(starts, cond)
    return joined.withColumn(name, F.col("_before") + F.col("_r")).drop(
        "_b", "_r", "_bb", "_before", *[f"_g{i}" for i in range(len(group))]
    )


def running_max_before(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str,
                       name: str = "max_before") -> DataFrame:
    """``df`` plus ``name`` = the greatest ``value`` among earlier rows of the same group in
    ``order`` (null for the first row).

    A running maximum over a whole group would be one window in one task; here rows are
    range-partitioned on ``(group, order)`` and checkpointed, each segment takes its own running
    maximum, and a table with one row per group and segment carries the maximum of all earlier
    segments. Pass a unique ``order``.
    """
    keys = [F.col(g) for g in group] + list(order)
    ranged = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seg", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy(*group, "_seg").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(earlier))
    segs = ranged.groupBy(*group, "_seg").agg(F.max(value).alias("_segmax"))
    prior = Window.partitionBy(*group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_seg").alias("_s"),
        F.max("_segmax").over(prior).alias("_prior"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)] + [F.col("_seg") == F.col("_s")],
    )
    joined = local.join(segs, cond)
    return joined.withColumn(name, F.greatest("_local", "_prior")).drop(
        "_seg", "_mid", "_local", "_s", "_prior", *[f"_g{i}" for i in range(len(group))]
    )
