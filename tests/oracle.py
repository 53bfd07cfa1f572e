"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parent.parent / "lockstep"
SQL_DIRS = (LIBRARY / "plans", LIBRARY / "streaming")

TABLES = (
    "event_lines user_rows user_docs user_snapshots user_log_after user_log_before change_topic "
    "kv_pairs kv_members repo_rows repo_docs relay_sent relay_topic copy_writes"
).split()


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sql_of(name: str) -> str | None:
    for d in SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def duckdb_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff_report(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = bag(spark_rows), bag(sql_rows)
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
