"""Stores as Spark data sources.

A ``Target`` is a Spark format name with its options and, for file formats, a path. The same
job therefore runs against a database through ``jdbc``, a document database through its
connector, or files (parquet, json) here. Writes only ever add data: appends, or a full refresh
written as a new version folder, so no job removes a folder it did not create.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from lockstep.workspace import listed

# Folders of a refreshed file store, named in the order of the refreshes, and the folder of their marks.
GENERATION, GENERATIONS = "store_generation", "_generations"
FILE_FORMATS = ("parquet", "json", "orc", "csv", "text")


@dataclass(frozen=True)
class Target:
    """A store: Spark format, options and, for files, a path."""

    format: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_file(self) -> bool:
        return self.format in FILE_FORMATS

    def current(self, spark: SparkSession) -> "Target":
        """The target itself, or its newest generation if it was ever refreshed."""
        names = listed(spark, f"{self.path}/{GENERATIONS}") if self.is_file else []
        return replace(self, path=self._generation(max(names))) if names else self

    def _generation(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{GENERATION}={name}"

    def exists(self, spark: SparkSession) -> bool:
        """False for a file store that was never written; tables of a database must exist."""
        return not self.is_file or bool(listed(spark, self.path))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The store's rows; of a refreshed file store, those since the last refresh."""
        return self.current(spark)._read(spark, schema)

    def _read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self.format == "parquet":
            # Files written before a load added the tag column lack it; merge the file schemas.
            reader = reader.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path) if self.path else reader.load()

    def append(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if self.format == "kafka":
            df = df.select("key", "value")
        self.current(df.sparkSession)._write(df, "append", partition_by)

    def _write(self, df: DataFrame, mode: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.format(self.format).mode(mode).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.path:
            writer.save(self.path)
        else:
            writer.save()

    def refreshed(self, df: DataFrame) -> "Target":
        """Replace the store's contents with ``df`` and return the target to read from now on.

        Files: the rows go to a new generation folder under the path. Once it is complete, an empty
        file with its name marks it as current. So readers never see a half-written store, and reading
        opens no older generation; those stay until their owner removes them. Databases: the named
        table is dropped, recreated with the frame's schema and filled (``overwrite``).
        """
        if self.is_file:
            spark, name = df.sparkSession, f"g{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
            new = replace(self, path=self._generation(name))
            new._write(df, "errorifexists")
            mark = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/{GENERATIONS}/{name}")
            mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(mark).close()
            return new
        self._write(df, "overwrite")
        return self


def jdbc_target(url: str, table: str, user: str | None = None, password: str | None = None,
                **options: str) -> Target:
    """A relational table reached through Spark's JDBC source."""
    opts = {"url": url, "dbtable": table, **options}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    return Target("jdbc", None, opts)


def jdbc_read_options(target: Target, partitioning: tuple[str, int, int, int] | None = None) -> dict[str, str]:
    """The JDBC source options for a read, split into ``partitions`` range queries on
    ``column`` between ``lower`` and ``upper`` when ``partitioning`` is given."""
    opts = dict(target.options)
    if partitioning is not None:
        column, lower, upper, partitions = partitioning
        opts.update(partitionColumn=column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(partitions))
    return opts


def read_jdbc(spark: SparkSession, target: Target, predicate=None,
              partitioning: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read a relational table, in parallel when ``partitioning`` is
    ``(column, lower, upper, partitions)``; ``predicate`` is a plain ``where`` that Spark
    pushes into the database's query."""
    df = Target(target.format, target.path, jdbc_read_options(target, partitioning)).read(spark)
    return df.where(predicate) if predicate is not None else df
