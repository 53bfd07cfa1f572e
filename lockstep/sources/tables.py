"""The raw tables of a sync deployment: one parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Reads ``<root>/<name>.parquet``; column pruning and filters reach the parquet scan.

    ``parse_tasks`` deals the tables that hold JSON text over that many tasks before they are parsed.
    It is worth its shuffle only for tables that are stored in a few row groups.
    """

    def __init__(self, spark: SparkSession, root: str, parse_tasks: int | None = None):
        self.spark = spark
        self.parse_tasks = parse_tasks
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _dealt(self, name: str) -> DataFrame:
        rows = self.read(name)
        return rows.repartition(self.parse_tasks) if self.parse_tasks else rows

    def event_lines(self) -> DataFrame:
        return self._dealt("event_lines")

    def user_rows(self) -> DataFrame:
        return self.read("user_rows")

    def user_docs(self) -> DataFrame:
        return self._dealt("user_docs")

    def user_snapshots(self) -> DataFrame:
        return self.read("user_snapshots")

    def log_after(self) -> DataFrame:
        return self.read("user_log_after")

    def log_before(self) -> DataFrame:
        return self.read("user_log_before")

    def change_topic(self) -> DataFrame:
        return self._dealt("change_topic")

    def kv_pairs(self) -> DataFrame:
        return self.read("kv_pairs")

    def kv_members(self) -> DataFrame:
        return self.read("kv_members")

    def repo_rows(self) -> DataFrame:
        return self.read("repo_rows")

    def repo_docs(self) -> DataFrame:
        return self._dealt("repo_docs")

    def relay_sent(self) -> DataFrame:
        return self.read("relay_sent")

    def relay_topic(self) -> DataFrame:
        return self._dealt("relay_topic")
