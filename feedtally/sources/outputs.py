"""Result tables of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedtally.session import new_folder


def written(df: DataFrame, output: str | None = None, *partitions: str) -> DataFrame:
    """Write ``df`` as a new Parquet table, one folder per value of ``partitions``, and read it back.

    Rows that pass a check and rows that fail it thus part in one pass over the input.  The folder
    must not hold a table yet.  Without ``output`` the table goes below the checkpoint folder.
    """
    spark = df.sparkSession
    output = output or new_folder(spark, "results")
    df.write.partitionBy(*partitions).parquet(output)
    return spark.read.schema(df.schema).parquet(output)
