"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from feedtally.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table below ``spark.checkpoint.dir`` and read it back.

    The table survives the loss of executors, cuts the lineage, and gives the planner measured
    sizes.  Tables stay in the checkpoint folder, like Spark's own checkpoints.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
