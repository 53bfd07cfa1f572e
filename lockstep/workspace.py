"""Where jobs put the data they write: a folder under the cluster's shared checkpoint folder.

The shared folder is the one the session names in ``spark.checkpoint.dir`` (or one already
set on the SparkContext). On a cluster a job refuses to run without it rather than pick a
machine-local folder; only a local-mode session, whose tasks all run in one process, falls back
to a private temporary folder. Every run gets its own sub-folder, so nothing a job writes can
collide with another run, and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registering it on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        # Local mode runs every task in this process, so a private local folder is shared.
        configured = tempfile.mkdtemp(prefix="lockstep-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/lockstep/{job}-{uuid.uuid4().hex[:12]}"


def listed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, none if it doesn't exist. No file is opened."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def materialize(df: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result must not change between two uses (a difference that is about to be
    appended to the table it was computed from, or numbers that depend on a partitioning).
    A reliable checkpoint survives the loss of the executors that computed it.

    With ``drop_shuffles`` Spark deletes the shuffle files of this write when it ends, and not at some
    later garbage collection, so they don't add to those of the steps that follow.
    """
    shared_dir(df.sparkSession)
    if not drop_shuffles:
        return df.checkpoint(eager=True)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A query takes the setting when it is defined.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
