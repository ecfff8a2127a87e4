"""Declared schemas of the input tables and readers that enforce them.

Every table is read with its declared schema, never an inferred one.  A file
whose columns or types differ from the declaration is rejected with
:class:`SchemaMismatch` instead of being silently coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINE_FEED = _schema(
    ("line_id", LongType()),
    ("channel", StringType()),
    ("sent_at", TimestampType()),
    ("received_at", TimestampType()),
    ("batch_no", LongType()),
    ("line", StringType()),
)

TALLY_RECORDS = _schema(
    ("record_id", LongType()),
    ("received_at", TimestampType()),
    ("batch_no", LongType()),
    ("word", StringType()),
    ("count", IntegerType()),
)

REQUEST_LOG = _schema(
    ("req_id", LongType()),
    ("logged_at", TimestampType()),
    ("client_ip", StringType()),
    ("method", StringType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("latency_ms", LongType()),
)

REQUEST_BODIES = _schema(
    ("body_id", LongType()),
    ("received_at", TimestampType()),
    ("route", StringType()),
    ("content_type", StringType()),
    ("body", StringType()),
)

FILE_MANIFEST = _schema(
    ("file_id", LongType()),
    ("listed_at", TimestampType()),
    ("folder", StringType()),
    ("name", StringType()),
    ("size_bytes", LongType()),
    ("deleted", BooleanType()),
)

METRIC_POINTS = _schema(
    ("point_id", LongType()),
    ("recorded_at", TimestampType()),
    ("node_id", LongType()),
    ("name", StringType()),
    ("kind", StringType()),
    ("value", LongType()),
)

NODE_SETTINGS = _schema(
    ("node_id", LongType()),
    ("host", StringType()),
    ("zone", StringType()),
    ("metrics_enabled", BooleanType()),
    ("configured_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "line_feed": LINE_FEED,
    "tally_records": TALLY_RECORDS,
    "request_log": REQUEST_LOG,
    "request_bodies": REQUEST_BODIES,
    "file_manifest": FILE_MANIFEST,
    "metric_points": METRIC_POINTS,
    "node_settings": NODE_SETTINGS,
}


class SchemaMismatch(ValueError):
    """An input file's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has the declared columns and types."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{where}: columns {_shape(found)} differ from the declared {_shape(declared)}"
        )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    With ``verify`` the file footer is compared with the declaration first
    (a metadata read, no data is scanned).
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Read a folder of delivery files as a stream, oldest file first.

    Each trigger takes ``files_per_trigger`` new files, so with one delivery
    batch per file a micro-batch is one delivery batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )
