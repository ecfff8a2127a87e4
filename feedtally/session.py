"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Jobs that cut lineage or keep streaming
    state write below it, so that a lost executor never loses their data.  A
    session on one machine that names none uses its warehouse folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and spark.sparkContext.master.partition("[")[0] == "local":
        found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return found.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """The path of a folder below the checkpoint folder that nothing has used yet."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def computed_once(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the session's checkpoint folder when one is set.

    For an intermediate result that a plan reads more than once: without it,
    each reader recomputes ``df`` from the source tables.  The checkpoint is
    reliable (it survives the loss of executors).  Streaming frames, and
    sessions without a checkpoint folder, get ``df`` back unchanged, which is
    slower but gives the same rows.
    """
    spark = df.sparkSession
    if df.isStreaming or not (
        spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    ):
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)
