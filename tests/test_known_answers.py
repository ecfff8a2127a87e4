"""Sessions, running totals and written tables on small rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedtally.operators.counting import running_total
from feedtally.plans import metrics, tally

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def timed(spark, rows):
    times = [(word, None if s is None else START + dt.timedelta(seconds=s)) for word, s in rows]
    return spark.createDataFrame(times, "word string, at timestamp")


def seconds(column):
    return ((F.unix_micros(column) - F.unix_micros(F.lit(START))) / 1_000_000).alias(column)


@pytest.mark.parametrize("slices", [["n div 50"], ["n div 50", "n div 10"], ["n div 50", "n div 10", "n div 5"]])
def test_running_total_over_nested_slices(spark, slices):
    rows = spark.range(200).select(F.col("id").alias("n"), F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("word"))
    got = running_total(rows, "word", ["n"], [F.expr(s) for s in slices], weight="n", key_total="every")
    want, sums = set(), {"hot": 0, "cold": 0}
    for n in range(200):
        word = "hot" if n % 3 else "cold"
        sums[word] += n
        want.add((n, word, sums[word]))
    rows = got.select("n", "word", "total", "every").collect()
    assert {tuple(r)[:3] for r in rows} == want and len(rows) == 200
    assert {(r.word, r.every) for r in rows} == set(sums.items())


@pytest.mark.parametrize("job,part", [
    (tally.tally_records_validate, "valid"), (metrics.metric_points_validate, "valid"),
])
def test_checked_rows_are_written_apart(spark, sf0001, scratch_dir, job, part):
    output = f"{scratch_dir}/checked"
    returned = job(spark, sf0001, output=output)
    counts = {str(r[0]).lower(): r[1] for r in returned.groupBy(part).count().collect()}
    assert len(counts) > 1
    for value, n in counts.items():
        assert spark.read.parquet(f"{output}/{part}={value}").count() == n


def test_snapshot_is_written(spark, sf0001, scratch_dir):
    returned = metrics.metric_snapshot_job(spark, sf0001, output=f"{scratch_dir}/snapshot")
    stored = spark.read.parquet(f"{scratch_dir}/snapshot")
    assert stored.count() == returned.count() > 0 and stored.columns == returned.columns
