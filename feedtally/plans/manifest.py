"""File-manifest jobs: name audits and the current state of every file.

A file keeps its folder and name across listings; rows equal in
``(file_id, listed_at)`` are copies of one listing.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedtally.functions.filenames import is_valid_filename
from feedtally.session import new_folder
from feedtally.sources.tables import FILE_MANIFEST, read_table
from feedtally.streaming.sinks import latest_before, read_epochs, write_epoch

LISTING_COLUMNS = ["listed_at", "folder", "name", "size_bytes", "deleted"]


def audit_filenames(spark: SparkSession, root: str) -> DataFrame:
    """One row per file with whether its name avoids the reserved characters.

    A listing can lack the name or folder that other listings of the file have; the known one counts.
    """
    files = read_table(spark, root, "file_manifest").groupBy("file_id").agg(F.max("folder").alias("folder"), F.max("name").alias("name"))
    return files.withColumn("valid", is_valid_filename(F.col("name")))


def filename_violations_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Per folder: files, files with reserved characters, files without a name."""
    return audit_filenames(spark, root).groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("name").isNull()).alias("unnamed"),
    )


CURRENT_STATE = StructType([*FILE_MANIFEST.fields, StructField("listings", LongType())])


def merge_listings(spark: SparkSession, table: str, listings: DataFrame, step: int) -> None:
    """Merge listings into the current-state table at ``table``; ``step`` counts the merges from 0.

    ``table/listings`` gets the listings not merged before, found by an anti-join on file and time;
    ``table/current`` gets a new version with each file's latest listing and its number of listings.
    A later ``listed_at`` replaces the row and an equal one changes nothing, so listings can come in
    any order and more than once.  A step repeated after a failure writes only what is missing.
    """
    seen = read_epochs(spark, f"{table}/listings", FILE_MANIFEST).where(F.col("epoch") < step).alias("seen")
    incoming = _latest(listings, "file_id", "listed_at").alias("new")
    known = F.col("new.file_id").eqNullSafe(F.col("seen.file_id")) & F.col("new.listed_at").eqNullSafe(F.col("seen.listed_at"))
    write_epoch(incoming.join(seen, known, "left_anti"), f"{table}/listings", step)

    added = read_epochs(spark, f"{table}/listings", FILE_MANIFEST).where(F.col("epoch") == step)
    rows = added.drop("epoch").withColumn("listings", F.lit(1).cast("long"))
    before = latest_before(spark, f"{table}/current", step, CURRENT_STATE)
    write_epoch(
        _latest(rows if before is None else rows.unionByName(before), "file_id", total="listings"),
        f"{table}/current", step,
    )


def _latest(rows: DataFrame, *keys: str, total: str | None = None) -> DataFrame:
    """Per ``keys``, the listing with the largest ``listed_at``, and the sum of ``total`` if named."""
    sums = [F.sum(total).alias(total)] if total else []
    grouped = rows.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.max(F.struct(*LISTING_COLUMNS)).alias("__latest"), *sums
    )
    latest = [F.col(f"__latest.{c}").alias(c) for c in LISTING_COLUMNS]
    return grouped.select(F.col("__file_id").alias("file_id"), *latest, *([total] if total else []))


def current_files(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of the current-state table: one row per file."""
    newest = latest_before(spark, f"{table}/current", sys.maxsize, CURRENT_STATE)
    return spark.createDataFrame([], CURRENT_STATE) if newest is None else newest


def manifest_latest_state(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One current row per file: its latest listing and how many distinct listings it had."""
    table = table or new_folder(spark, "manifest")
    merge_listings(spark, table, read_table(spark, root, "file_manifest"), 0)
    return current_files(spark, table)


def manifest_folder_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Current bytes and files per folder, deleted files left out."""
    live = manifest_latest_state(spark, root).where(~F.col("deleted"))
    return live.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("unknown_size"),
    )


AUDIT_FILENAMES_SQL = """
WITH l AS (SELECT file_id, max(folder) AS folder, max(name) AS name FROM file_manifest GROUP BY file_id)
SELECT file_id, folder, name, NOT regexp_matches(name, '[\\\\/:*?"<>|]') AS valid FROM l"""

FILENAME_VIOLATIONS_BY_FOLDER_SQL = f"""
WITH f AS ({AUDIT_FILENAMES_SQL})
SELECT folder, count(*)::BIGINT AS files, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid,
       count(*) FILTER (WHERE name IS NULL)::BIGINT AS unnamed
FROM f GROUP BY folder"""

MANIFEST_LATEST_STATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM file_manifest),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC) AS rn,
             count(*) OVER (PARTITION BY file_id) AS listings FROM l)
SELECT file_id, listed_at, folder, name, size_bytes, deleted, listings::BIGINT AS listings FROM r WHERE rn = 1"""

MANIFEST_FOLDER_SIZES_SQL = f"""
WITH s AS ({MANIFEST_LATEST_STATE_SQL})
SELECT folder, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE size_bytes IS NULL)::BIGINT AS unknown_size
FROM s WHERE NOT deleted GROUP BY folder"""
