"""Where streams write: restartable file sinks, and the current winners of a keyed replica.

Every function takes the folder to write and the checkpoint folder, so a stream that is started
again with the same two goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lockstep.operators.replicas import combine_states
from lockstep.workspace import listed

# Runs a stream until it has caught up with its input, then stops; pass e.g.
# {"processingTime": "1 minute"} to keep a stream running on live input.
CATCH_UP = {"availableNow": True}
# Batches of winners between two compactions.
COMPACT_EVERY = 50


def append_rows(rows: DataFrame, sink: str, checkpoint: str, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Append a stream to a folder. The file sink commits each batch once, so a restart from the
    checkpoint neither skips nor repeats a row."""
    return (
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**trigger).start()
    )


def carry_over(events: DataFrame, folder: str, work: Callable[[DataFrame], dict[str, DataFrame]],
               trigger: dict = CATCH_UP, updates: str | None = None) -> StreamingQuery:
    """Start a stream whose batches hand rows on to the next one.

    ``work`` gets a batch with the ``open`` rows of the batch before it, and returns the rows to write
    by the name of their folder, ``open`` among them. So the work per batch does not grow with the
    length of the stream. A replayed batch reads the same rows again and overwrites its own output.
    A stream of changed results (an aggregation) names a folder for its ``updates``, which are then
    read from there.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if updates:
            batch.write.mode("overwrite").parquet(f"{folder}/{updates}/batch={batch_id}")
            rows = batch.sparkSession.read.schema(batch.schema).parquet(f"{folder}/{updates}/batch={batch_id}")
        else:
            rows = batch.persist()
        if batch_id:
            rows = rows.unionByName(open_rows(batch.sparkSession, folder, batch.schema, batch_id - 1))
        for name, rows in work(rows).items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        batch.unpersist()

    return events.writeStream.outputMode("update" if updates else "append").foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()


def open_rows(spark: SparkSession, folder: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
    """The rows that a batch of ``carry_over`` handed on, by default the last batch."""
    if batch_id is None:
        batches = [int(name.partition("=")[2]) for name in listed(spark, f"{folder}/open") if name.startswith("batch=")]
        if not batches:
            return spark.createDataFrame([], schema)
        batch_id = max(batches)
    return spark.read.schema(schema).parquet(f"{folder}/open/batch={batch_id}")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries and surface their errors, if any."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_winners(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Keep one batch of per-user winners; every ``COMPACT_EVERY`` batches, merge the earlier ones.

    A replayed batch adds equal rows, which change nothing: the greatest order per user counts.
    """
    if batch_id and batch_id % COMPACT_EVERY == 0:
        merged = current_winners(batch.sparkSession, folder, batch.schema)
        merged.write.mode("append").parquet(f"{folder}/compacted/upto={batch_id - 1}")
    batch.write.mode("append").parquet(f"{folder}/winners/batch={batch_id}")


def current_winners(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Each user's winning change: the newest complete compaction and the batches after it.

    A compaction is complete once the batch after it exists, since that one is written later.
    """
    rows = _existing(spark, f"{folder}/winners")
    if rows is None:
        return spark.createDataFrame([], schema)
    compacted = _existing(spark, f"{folder}/compacted")
    if compacted is not None:
        newest = rows.agg(F.max("batch")).first()[0]
        upto = compacted.where(F.col("upto") < newest).agg(F.max("upto")).first()[0]
        if upto is not None:
            later = rows.where(F.col("batch") > upto).drop("batch")
            return combine_states(compacted.where(F.col("upto") == upto).drop("upto"), later)
    return combine_states(rows.drop("batch"))
