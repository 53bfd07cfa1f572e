"""Applying a change feed to a replica: the latest change per key wins.

Each key's winner is ``max(struct(order, payload))``. The maximum is associative, so Spark
combines it map-side and a key with a third of all changes costs no more than any other key:
no task ever holds a whole group. Rows of the starting snapshot carry phase 0 and sort before
every change (phase 1). A DELETE wins like any other change and leaves a tombstone; the replica
state keeps each key's order and its tombstone, so a late, older change applied afterwards
cannot bring a deleted row back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.contracts import CHANGE_STATES, DELETE, USER_FIELDS

ORDER = "_order"
BASE = "BASE"


def latest_per_key(rows: DataFrame, key: str, order: Column, payload: Sequence[str]) -> DataFrame:
    """One row per key: the ``order`` struct (as ``_order``) and payload of its greatest row."""
    winner = F.max(F.struct(order.alias(ORDER), *[F.col(p) for p in payload])).alias("_w")
    return rows.groupBy(key).agg(winner).select(key, F.col("_w.*"))


def change_order(order: Sequence[Column]) -> Column:
    """The order struct of a change: phase 1 (after every base row), then the order columns."""
    return F.struct(F.lit(1).alias("phase"), *[c.alias(f"k{i}") for i, c in enumerate(order)])


def replica_state(
    base: DataFrame | None,
    changes: DataFrame,
    order: Sequence[Column],
    key: str = "user_id",
    fields: Sequence[str] = USER_FIELDS,
) -> DataFrame:
    """The state after applying ``changes`` to ``base``: one row per key with ``_order``, the
    fields and the winning ``state`` (``BASE`` for untouched base rows, tombstones included).

    ``changes`` carries the fields and ``state``; rows whose state is not exactly INSERT,
    UPDATE or DELETE are ignored, and so are changes without a key. ``order`` lists the columns that order the changes.
    """
    values = [f for f in fields if f != key]
    changes = changes.where(F.col("state").isin(*CHANGE_STATES) & F.col(key).isNotNull()).select(
        change_order(order).alias(ORDER), key, *values, "state"
    )
    rows = changes
    if base is not None:
        order_type = changes.schema[ORDER].dataType
        base_order = F.struct(
            F.lit(0).alias("phase"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in order_type.fields[1:]],
        )
        rows = base.select(base_order.alias(ORDER), key, *values, F.lit(BASE).alias("state")).unionByName(changes)
    return latest_per_key(rows, key, F.col(ORDER), list(values) + ["state"])


def merge_state(
    state: DataFrame,
    changes: DataFrame,
    order: Sequence[Column],
    key: str = "user_id",
    fields: Sequence[str] = USER_FIELDS,
) -> DataFrame:
    """Fold one more batch of changes into a replica state.

    The result does not depend on how changes are split into batches, and replaying a batch
    changes nothing, because every key keeps the order of the change that won.
    """
    values = [f for f in fields if f != key]
    new = changes.where(F.col("state").isin(*CHANGE_STATES) & F.col(key).isNotNull()).select(
        change_order(order).cast(state.schema[ORDER].dataType).alias(ORDER), key, *values, "state"
    )
    both = state.select(ORDER, key, *values, "state").unionByName(new)
    return latest_per_key(both, key, F.col(ORDER), list(values) + ["state"])


def merge_into_table(winners: DataFrame, table: str, key: str = "user_id") -> None:
    """Fold winning changes into a replica state kept in a catalog table, rewriting only changed rows.

    For table formats with row-level ``MERGE INTO``. The table has the columns of ``winners``. Like
    ``combine_states``, it keeps the later change of each key, so late or repeated batches do no harm.
    """
    same, later = F.expr(f"{table}.{key} = changes.{key}"), F.expr(f"changes.{ORDER} > {table}.{ORDER}")
    winners.alias("changes").mergeInto(table, same).whenMatched(later).updateAll().whenNotMatched().insertAll().merge()


def live_rows(state: DataFrame, fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """The rows of a replica state that are alive (not deleted)."""
    return state.where(F.col("state") != DELETE).select(*fields)


def combine_states(*states: DataFrame, key: str = "user_id", fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """One state from several (a base and the winners of later changes): per key, the row
    with the greatest order."""
    values = [f for f in fields if f != key]
    cols = [ORDER, key, *values, "state"]
    rows = states[0].select(*cols)
    for s in states[1:]:
        rows = rows.unionByName(s.select(*cols))
    return latest_per_key(rows, key, F.col(ORDER), list(values) + ["state"])


def winners(changes: DataFrame, order: Sequence[Column], key: str = "user_id",
            fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """Each key's winning change so far, with its order; on a stream this is a stateful
    aggregation whose state holds one row per key (its order and tombstone)."""
    values = [f for f in fields if f != key]
    known = changes.where(F.col("state").isin(*CHANGE_STATES))
    return latest_per_key(known, key, change_order(order), list(values) + ["state"])
