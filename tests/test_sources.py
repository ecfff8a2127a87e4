"""Table readers apply the declared schema and refuse files of another shape (made-up rows)."""

from __future__ import annotations

import pytest

from feedtally.sources.tables import LINE_FEED, SchemaMismatch, read_table


def test_read_table_keeps_the_declared_schema(spark, scratch_dir):
    rows = [(1, "c1", None, None, 1, "a b")]
    spark.createDataFrame(rows, LINE_FEED).write.parquet(f"{scratch_dir}/line_feed.parquet")
    df = read_table(spark, scratch_dir, "line_feed")
    assert df.schema == LINE_FEED
    assert df.count() == 1


def test_read_table_refuses_another_shape(spark, scratch_dir):
    spark.createDataFrame([("1", "c1")], "line_id string, channel string").write.parquet(
        f"{scratch_dir}/line_feed.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "line_feed")
