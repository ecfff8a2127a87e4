"""Idempotent micro-batch outputs and their readers.

Update-mode results (totals that change over time) are written per micro-batch
with ``foreachBatch``: epoch ``N`` goes to ``<folder>/epoch=N/attempt=<id>``.
An epoch already committed (its ``_SUCCESS`` marker exists) is skipped, so a
micro-batch replayed after a restart changes nothing; nothing is ever deleted.
Readers take one committed attempt per epoch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def noted(spark: SparkSession, path: str) -> bool:
    """Whether :func:`note` has left a file at ``path``."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def note(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    fs, p = _fs(spark, path)
    fs.createNewFile(p)


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Committed attempt folders below ``folder/epoch=N``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for epoch in fs.listStatus(p):
        name = epoch.getPath().getName()
        if not (epoch.isDirectory() and name.startswith("epoch=")):
            continue
        for attempt in fs.listStatus(epoch.getPath()):
            if attempt.isDirectory() and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
            ):
                found.append(attempt.getPath().toString())
    return found


def epoch_committed(spark: SparkSession, folder: str, epoch: int) -> bool:
    fs, p = _fs(spark, f"{folder}/epoch={epoch}")
    if not fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    return any(
        fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")) for a in fs.listStatus(p)
    )


def write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write one micro-batch result once; a replay of a committed epoch is a no-op."""
    spark = df.sparkSession
    if epoch_committed(spark, folder, epoch):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/epoch={epoch}/attempt=a{uuid.uuid4().hex}")


def made_folder(spark: SparkSession, path: str) -> str:
    """``path``, with a folder there."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
    return path


def hand_on(df: DataFrame, folder: str, epoch: int | str) -> None:
    """Write one micro-batch for streams that read ``folder`` with its subfolders.

    Its files appear together, so no reader meets a part of them; a replay of an epoch already there
    is a no-op.
    """
    spark = df.sparkSession
    fs, there = _fs(spark, f"{folder}/{epoch}")
    if fs.exists(there):
        return
    hidden = f"{folder}/_{uuid.uuid4().hex}"
    df.write.parquet(hidden)
    if not fs.rename(_fs(spark, hidden)[1], there):
        raise OSError(f"could not rename {hidden} to {folder}/{epoch}")


def append_once(df: DataFrame, folder: str, epoch: int) -> None:
    """Append one micro-batch to the table at ``folder``, as its partition ``epoch``.

    All of its files appear together.  A replay adds nothing, but still runs the micro-batch, whose
    state would otherwise not be stored.
    """
    fs, there = _fs(df.sparkSession, f"{folder}/epoch={epoch}")
    if fs.exists(there):
        df.write.format("noop").mode("overwrite").save()
    else:
        hand_on(df, folder, f"epoch={epoch}")


def read_epochs(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed epochs of ``folder`` with an ``epoch`` column, one attempt per epoch.

    The attempt to read is chosen from the folder listing (the first committed
    one of each epoch), so only those files are scanned.
    """
    chosen: dict[int, str] = {}
    for path in committed_attempts(spark, folder):
        n = _epoch_of(path)
        if n not in chosen or path < chosen[n]:
            chosen[n] = path
    if not chosen:
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("long"))
    rows = spark.read.schema(schema).option("basePath", folder).parquet(*sorted(chosen.values()))
    return rows.drop("attempt").withColumn("epoch", F.col("epoch").cast("long"))


def latest_per_key(emissions: DataFrame, keys: list[str], epoch: str = "epoch") -> DataFrame:
    """The row of the latest epoch for each key."""
    value_cols = [c for c in emissions.columns if c not in keys and c != epoch]
    latest = emissions.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(epoch)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


def _epoch_of(attempt_path: str) -> int:
    return int(attempt_path.rstrip("/").split("/")[-2].split("=", 1)[1])


def _committed_attempt(spark: SparkSession, folder: str, epoch: int) -> str | None:
    fs, p = _fs(spark, f"{folder}/epoch={epoch}")
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    done = sorted(
        a.getPath().toString() for a in fs.listStatus(p)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
    )
    return done[0] if done else None


def latest_before(spark: SparkSession, folder: str, epoch: int, schema) -> DataFrame | None:
    """The committed rows of the newest epoch of ``folder`` below ``epoch``, or None.

    Used for a small value carried from one micro-batch to the next (one row
    per epoch).  Micro-batch ids run consecutively, so epoch ``epoch - 1`` is
    read directly; only when it is missing are the epoch folders listed.
    """
    if epoch <= 0:
        return None
    direct = _committed_attempt(spark, folder, epoch - 1)
    if direct is not None:
        return spark.read.schema(schema).parquet(direct)
    found: dict[int, str] = {}
    for path in committed_attempts(spark, folder):
        n = _epoch_of(path)
        if n < epoch and (n not in found or path < found[n]):
            found[n] = path
    if not found:
        return None
    return spark.read.schema(schema).parquet(found[max(found)])
