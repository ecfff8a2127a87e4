"""Rows that once were lost, doubled or stalled a job.  All bodies and lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from feedtally.functions.json_records import bind_echo
from feedtally.plans.bodies import decrypt_responses
from feedtally.plans.manifest import audit_filenames
from feedtally.sources.tables import LINE_FEED
from feedtally.streaming import jobs

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_echo_bodies_with_huge_numbers_and_lone_surrogates(spark):
    bodies = ['{"b":1e999999999}', '{"a":"\\ud800x"}', '{"a":"\\ud83d\\ude00","b":"7"}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(bind_echo("body").alias("r")).select("r.*").collect()
    assert [tuple(r) for r in rows] == [(None, None, None, "bad_field"), ("�x", None, None, "ok"), ("\U0001f600", 7, None, "ok")]


@pytest.mark.parametrize(
    ("body", "crypt"),
    [
        ('{"crypt":"x"}', "x"),
        (' {"crypt":"x","n":[1]} ', "x"),
        ('{"crypt":"x"} junk', None),
        ('{"crypt":"x"},{"crypt":"y"}', None),
        ("{'crypt':'x'}", None),
        ('{"crypt":"x"', None),
        ('"crypt"', None),
        (None, None),
    ],
)
def test_only_one_whole_object_is_decoded(spark, body, crypt):
    assert decrypt_responses(spark.createDataFrame([(body,)], "body string")).first()["crypt"] == crypt


def test_a_file_listed_without_its_name_is_one_file(spark, scratch_dir):
    rows = [(1, DAY, "/a", "x.txt", 1, False), (1, DAY, "/a", None, 1, False), (2, DAY, "/a", None, 1, False)]
    schema = "file_id long, listed_at timestamp, folder string, name string, size_bytes long, deleted boolean"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/file_manifest.parquet")
    found = audit_filenames(spark, scratch_dir).orderBy("file_id").collect()
    assert [tuple(r) for r in found] == [(1, "/a", "x.txt", True), (2, "/a", None, None)]


def test_a_line_hours_late_is_counted(spark, scratch_dir):
    def deliver(number: int, hour: int, word: str) -> None:
        at = DAY + dt.timedelta(hours=hour)
        row = spark.createDataFrame([(number, "c", at, at, number, word)], LINE_FEED)
        row.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    folders = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    deliver(1, 9, "noon")
    jobs.stream_word_count(spark, *folders)
    deliver(2, 10, "noon")
    jobs.stream_word_count(spark, *folders)
    deliver(3, 5, "early")
    jobs.stream_word_count(spark, *folders)
    totals = jobs.read_word_totals(spark, f"{scratch_dir}/out").collect()
    assert {r["word"]: r["total"] for r in totals} == {"noon": 2, "early": 1}
