"""Contract checks: every row comes back with the names of the rules it breaks, in rule order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.contracts import Contract


def violations(contract: Contract):
    """ARRAY<STRING> of the broken rules' names, empty for a passing row."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(r.broken(), F.lit(False)), F.lit(r.name)) for r in contract.rules])
    )


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """``df`` plus ``violations`` and ``valid`` (true exactly when no rule is broken)."""
    return df.withColumn("violations", violations(contract)).withColumn(
        "valid", F.size("violations") == 0
    )


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a checked frame; together they are the whole input."""
    return checked.where(F.col("valid")), checked.where(~F.col("valid"))
