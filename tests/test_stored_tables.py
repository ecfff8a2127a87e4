"""Jobs that write tables: merged listings, typed request bodies, key changes, usage and scheduled reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedtally.plans import bodies as B
from feedtally.plans import manifest, metrics
from feedtally.sources.tables import FILE_MANIFEST
from tests.compare import assert_same_rows, duck


def _as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_listings_merged_in_any_order_and_repeatedly(spark, scratch_dir):
    def listing(file_id, hour, name, deleted=False):
        return (file_id, dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc), "/in", name, 10 * hour, deleted)

    def frame(*rows):
        values = [dict(zip(["file_id", "listed_at", "folder", "name", "size_bytes", "deleted"], r)) for r in rows]
        return spark.createDataFrame([tuple(v[f.name] for f in FILE_MANIFEST) for v in values], FILE_MANIFEST)

    late, early, gone = listing(1, 5, "b"), listing(1, 2, "a"), listing(2, 3, None, True)
    table = f"{scratch_dir}/files"
    manifest.merge_listings(spark, table, frame(late, late), 0)
    manifest.merge_listings(spark, table, frame(early, late, gone), 1)
    expected = [(1, "b", 50, False, 2), (2, None, 30, True, 1)]
    columns = ["file_id", "name", "size_bytes", "deleted", "listings"]
    assert _as_rows(manifest.current_files(spark, table).select(columns)) == expected
    manifest.merge_listings(spark, table, frame(early, late, gone), 1)
    manifest.merge_listings(spark, table, frame(gone, early), 2)
    assert _as_rows(manifest.current_files(spark, table).select(columns)) == expected


def test_bodies_load_into_the_records_of_their_routes(spark, sf0001, scratch_dir):
    loaded = B.request_body_load_job(spark, sf0001, output=f"{scratch_dir}/all")
    assert loaded.columns == ["body_id", "route", "status", "crypt", "a", "b", "c"]
    echo = loaded.where(F.col("route") == B.ECHO_ROUTE).select("body_id", "a", "b", "c", "status")
    assert _as_rows(echo) == _as_rows(B.echo_endpoint_batch(spark, sf0001).drop("json"))

    record = {"c": "string", "extra": "int"}
    B.request_body_load_job(spark, sf0001, {B.ECHO_ROUTE: record}, f"{scratch_dir}/echo")
    table = B.read_loaded_bodies(spark, f"{scratch_dir}/echo", B.ECHO_ROUTE, record)
    assert table.dtypes == [("body_id", "bigint"), ("c", "string"), ("extra", "int")]
    assert table.where("c = 'true'").count() > 0
    with pytest.raises(ValueError, match="two types"):
        B.request_body_load_job(spark, sf0001, {"/x": {"a": "int"}, "/y": {"a": "string"}})


def test_scheduled_reports(spark, sf001):
    reports = metrics.metric_scheduled_reports_job(spark, sf001)
    assert assert_same_rows(reports, duck(sf001), metrics.METRIC_SCHEDULED_REPORTS_SQL) > 0
