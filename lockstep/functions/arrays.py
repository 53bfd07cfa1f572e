"""A helper for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    A column used inside a lambda may be replaced by its definition when the query is optimised,
    and is then computed again for every element. A lambda's own argument never is.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
