"""Streaming jobs on small delivery folders built here, checked against brute force.

Every input line below is made up for the test.  Deliveries are written as one
parquet file each, with rising modification times, and each job is run once per
delivery on the same checkpoint, so every test also covers a stop and restart.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pytest

from feedtally.sources.tables import LINE_FEED, TALLY_RECORDS
from feedtally.streaming import jobs
from feedtally.streaming.lines import end_marker

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def deliver(spark, folder: str, rows, schema, stamp: int) -> None:
    """Append ``rows`` to ``folder`` as one parquet file with modification time ``stamp``."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (stamp, stamp))


def line(line_id, seconds, batch, text, channel="c1"):
    return (line_id, channel, at(seconds), at(seconds), batch, text)


# Two deliveries of made-up lines with odd rows: a redelivered copy, an empty
# line, a line of spaces, a null line, a tab, a leading space, a trailing space.
FIRST = [
    line(1, 0.0, 1, "a b a"),
    line(2, 0.5, 1, ""),
    line(3, 1.0, 1, "   "),
    line(4, 1.5, 1, None),
    line(5, 2.0, 1, " b\tc "),
    line(5, 2.0, 1, " b\tc "),
]
SECOND = [
    line(6, 11.0, 2, "a  a"),
    line(7, 1.2, 2, "c a"),
    line(8, 30.0, 2, "b"),
]


def split_java(text):
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return stripped.split(" ") if stripped else []


def running_brute(rows, blank_filter):
    out, totals = {}, {}
    ordered = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[4], r[3], r[0]))
    for r in ordered:
        text = r[5]
        if blank_filter and (text is None or text.strip() == ""):
            continue
        for pos, word in enumerate(split_java(text)):
            totals[word] = totals.get(word, 0) + 1
            out[(r[0], pos)] = (word, totals[word])
    return out


def test_stateful_word_count_restarts(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    jobs.stateful_word_count_job(spark, inp, out, cp)
    deliver(spark, inp, SECOND, LINE_FEED, 1_700_000_100)
    jobs.stateful_word_count_job(spark, inp, out, cp)
    jobs.stateful_word_count_job(spark, inp, out, cp)  # nothing new: nothing doubled
    got = {(r.line_id, r.pos): (r.word, r.total) for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == len(got)
    assert got == running_brute(FIRST + SECOND, blank_filter=False)
    assert got[(2, 0)] == ("", 1)


def test_tally_running_totals_in_64_bits(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    big = 2**31 - 1
    first = [(1, at(0), 1, "w", 5), (2, at(1), 1, "w", -2), (3, at(1), 1, None, 4), (4, at(2), 1, "v", None)]
    second = [(5, at(3), 2, "w", 4), (6, at(4), 2, "w", big), (7, at(5), 2, "w", big)]
    deliver(spark, inp, first, TALLY_RECORDS, 1_700_000_000)
    jobs.tally_running_totals_job(spark, inp, out, cp)
    deliver(spark, inp, second, TALLY_RECORDS, 1_700_000_100)
    jobs.tally_running_totals_job(spark, inp, out, cp)
    got = {r.record_id: r.total for r in spark.read.parquet(out).collect()}
    assert got == {1: 5, 2: 3, 5: 7, 6: 7 + big, 7: 7 + 2 * big}


def test_new_words_reported_once(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    jobs.new_words_job(spark, inp, out, cp)
    deliver(spark, inp, SECOND, LINE_FEED, 1_700_000_100)
    jobs.new_words_job(spark, inp, out, cp)
    got = {r.word: (r.first_batch, r.first_batch_tokens) for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == len(got)
    # Batch 1 keeps lines 1 and 5 (the empty, spaces-only and null lines are
    # blank); line 5 splits into "" and "b\tc".  Only "c" is new in batch 2.
    assert got == {"a": (1, 2), "b": (1, 1), "": (1, 1), "b\tc": (1, 1), "c": (2, 1)}


def test_late_drop_uses_the_watermark_of_each_batch(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    # Batch 1 reaches 100 s, so batch 2's watermark is 40 s with a 60 s delay:
    # a line at 25 s (window ends 30 s) is late, one at 35 s (window ends 40 s)
    # is late, one at 41 s (window ends 50 s) counts.  Batch 3's watermark is
    # 140 s, reached by batch 2's line at 200 s.
    b1 = [line(1, 100.0, 1, "x"), line(2, 5.0, 1, "y")]
    b2 = [line(3, 25.0, 2, "x"), line(4, 35.0, 2, "x"), line(5, 41.0, 2, "x y"), line(6, 200.0, 2, "z")]
    b3 = [line(7, 139.0, 3, "x"), line(8, 150.0, 3, "x")]
    deliver(spark, inp, b1, LINE_FEED, 1_700_000_000)
    jobs.stream_tumbling_late_drop(spark, inp, out, cp)
    deliver(spark, inp, b2 + b3, LINE_FEED, 1_700_000_100)  # two batches in one micro-batch
    jobs.stream_tumbling_late_drop(spark, inp, out, cp)
    got = {(int(r.window_start.timestamp() - T0.timestamp()), r.word): r.total
           for r in jobs.read_late_drop_counts(spark, out).collect()}
    assert got == {(100, "x"): 1, (0, "y"): 1, (40, "x"): 1, (40, "y"): 1, (200, "z"): 1, (150, "x"): 1}


def test_tumbling_windows_close_at_end_marker(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    jobs.stream_windows(spark, inp, out, cp, "tumbling")
    deliver(spark, inp, SECOND, LINE_FEED, 1_700_000_100)
    jobs.stream_windows(spark, inp, out, cp, "tumbling")
    end_marker(spark).coalesce(1).write.mode("append").parquet(inp)
    jobs.stream_windows(spark, inp, out, cp, "tumbling")
    got = {(int(r.window_start.timestamp() - T0.timestamp()), r.word): r.total
           for r in spark.read.parquet(out).collect()}
    assert got == {(0, "a"): 3, (0, "b"): 1, (0, ""): 1, (0, "b\tc"): 1, (0, "c"): 1, (10, "a"): 2,
                   (10, ""): 1, (30, "b"): 1}


def test_windows_refuse_lines_after_end_marker_and_totals_count_them(spark, scratch_dir):
    inp = f"{scratch_dir}/in"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    end_marker(spark).coalesce(1).write.mode("append").parquet(inp)
    jobs.stream_windows(spark, inp, f"{scratch_dir}/windows", f"{scratch_dir}/cp-windows", "tumbling")
    jobs.stream_word_count(spark, inp, f"{scratch_dir}/totals", f"{scratch_dir}/cp-totals")
    deliver(spark, inp, SECOND, LINE_FEED, int(time.time()) + 10)
    for _ in range(2):  # trying again must not pass over the refused lines
        with pytest.raises(jobs.InputClosed):
            jobs.stream_windows(spark, inp, f"{scratch_dir}/windows", f"{scratch_dir}/cp-windows", "tumbling")
    jobs.stream_word_count(spark, inp, f"{scratch_dir}/totals", f"{scratch_dir}/cp-totals")
    totals = {r.word: r.total for r in jobs.read_word_totals(spark, f"{scratch_dir}/totals").collect()}
    assert totals["a"] == 5 and totals["b"] == 2


@pytest.mark.parametrize("kind", ["running", "tumbling", "sessionWindowAll"])
def test_windowed_job_totals_add_up(spark, scratch_dir, kind):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST + SECOND, LINE_FEED, 1_700_000_000)
    end_marker(spark).coalesce(1).write.mode("append").parquet(inp)
    jobs.windowed_word_count_job(spark, inp, out, cp)
    result = jobs.read_windowed_word_count(spark, out).where(f"kind = '{kind}'")
    tokens = sum(len(split_java(r[5])) for r in {r[0]: r for r in FIRST + SECOND}.values()
                 if r[5] is not None and r[5].strip() != "")
    if kind == "running":
        assert result.count() == tokens
    else:
        assert result.agg({"total": "sum"}).first()[0] == tokens
        assert result.where("label IS NULL").count() == 0


def test_windowed_job_takes_in_waiting_deliveries_one_by_one(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    deliver(spark, inp, SECOND, LINE_FEED, 1_700_000_100)
    jobs.windowed_word_count_job(spark, inp, out, cp)  # two deliveries wait
    for kind in ("running", *jobs.WINDOW_KINDS):
        taken = [name for name in os.listdir(f"{cp}/{kind}/sources/0") if name.isdigit()]
        assert len(taken) == 2, kind
    end_marker(spark).coalesce(1).write.mode("append").parquet(inp)
    jobs.windowed_word_count_job(spark, inp, out, cp)
    result = jobs.read_windowed_word_count(spark, out)
    got = {(r.line_id, r.pos): (r.word, r.total) for r in result.where("kind = 'running'").collect()}
    assert got == running_brute(FIRST + SECOND, blank_filter=True)
    totals = {r.kind: r.t for r in result.where("kind != 'running'").groupBy("kind").agg({"total": "sum"}).toDF("kind", "t").collect()}
    assert totals == {kind: len(got) for kind in jobs.WINDOW_KINDS}
    deliver(spark, inp, [line(9, 40.0, 3, "late")], LINE_FEED, int(time.time()) + 10)
    for _ in range(2):
        with pytest.raises(jobs.InputClosed):
            jobs.windowed_word_count_job(spark, inp, out, cp)


def test_live_clock_windows_fire_every_token_once(spark, scratch_dir):
    from pyspark.sql import functions as F

    from feedtally.sources.tables import read_stream
    from feedtally.streaming import live

    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    deliver(spark, inp, SECOND, LINE_FEED, 1_700_000_100)
    lines = read_stream(spark, inp, LINE_FEED, files_per_trigger=1).select("line")
    live.live_clock_word_count_job(spark, lines, out, cp, size="2 seconds", keyed_gap="1 second",
                                   global_gap="1 second", trigger="500 milliseconds")
    fired = spark.read.parquet(out)
    tokens = sum(len(split_java(r[5])) for r in FIRST + SECOND if r[5] is not None and r[5].strip() != "")
    totals = {r.kind: r.t for r in fired.groupBy("kind").agg(F.sum("total").alias("t")).collect()}
    assert totals == {k: tokens for k in live.KINDS}
    tumbling = fired.where("kind LIKE 'tumbling%'")
    assert tumbling.where("window_end - window_start != INTERVAL 2 SECONDS").count() == 0
    keyed = fired.where("kind IN ('tumbling', 'session')")
    assert keyed.where("word IS NULL OR words IS NOT NULL").count() == 0
    overall = fired.where("kind IN ('tumblingWindowAll', 'sessionWindowAll')")
    assert overall.where("word IS NOT NULL OR size(words) = 0").count() == 0
    assert fired.where("label IS NULL OR NOT startswith(label, kind || '_[')").count() == 0


def test_late_drop_matches_reference_sql_on_a_replayed_table(spark, scratch_dir, sf0001):
    from feedtally.sources.tables import read_table
    from tests.compare import assert_same_rows, duck

    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    feed = read_table(spark, sf0001, "line_feed")
    bounds = [r[0] for r in feed.select("batch_no").distinct().orderBy("batch_no").collect()]
    cuts = [bounds[len(bounds) * i // 3] for i in range(3)] + [bounds[-1] + 1]
    for i in range(3):
        part = feed.where((feed.batch_no >= cuts[i]) & (feed.batch_no < cuts[i + 1])).collect()
        deliver(spark, inp, part, LINE_FEED, 1_700_000_000 + 100 * i)
        jobs.stream_tumbling_late_drop(spark, inp, out, cp)  # one run per delivery: stop and restart
    got = jobs.read_late_drop_counts(spark, out).select("window_start", "window_end", "word", "total")
    assert_same_rows(got, duck(sf0001), jobs.LATE_DROP_TUMBLING_SQL)


def test_late_line_audit_lists_lines_behind_their_batch_watermark(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    b1 = [line(1, 100.0, 1, "x"), line(2, 5.0, 1, "y")]
    b2 = [line(3, 25.0, 2, "x"), line(4, 35.0, 2, ""), line(5, 41.0, 2, "x y"), line(6, 200.0, 2, "z")]
    b3 = [line(7, 139.0, 3, None), line(8, 150.0, 3, "x"), line(7, 139.0, 3, None)]
    deliver(spark, inp, b1, LINE_FEED, 1_700_000_000)
    jobs.stream_late_line_audit(spark, inp, out, cp)
    deliver(spark, inp, b2 + b3, LINE_FEED, 1_700_000_100)
    jobs.stream_late_line_audit(spark, inp, out, cp)
    got = {r.line_id: (r.batch_no, r.behind_ms) for r in jobs.read_late_lines(spark, out).collect()}
    # Watermarks: batch 2 at 100 - 60 = 40 s, batch 3 at 200 - 60 = 140 s; blank
    # and null lines are lines too, and the repeated line 7 is listed once.
    assert got == {3: (2, 15_000), 4: (2, 5_000), 7: (3, 1_000)}


def test_ingest_rejects_files_of_another_shape(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    deliver(spark, inp, FIRST, LINE_FEED, 1_700_000_000)
    # Made-up bad deliveries: line_id written as text, and a file without the line column.
    wrong_type = [("6", "c1", at(11.0), at(11.0), 2, "a  a")]
    deliver(spark, inp, wrong_type,
            "line_id string, channel string, sent_at timestamp, received_at timestamp, batch_no long, line string",
            1_700_000_050)
    missing = [(7, "c1", at(1.2), at(1.2), 2)]
    deliver(spark, inp, missing,
            "line_id long, channel string, sent_at timestamp, received_at timestamp, batch_no long", 1_700_000_060)
    deliver(spark, inp, SECOND, LINE_FEED, 1_700_000_100)
    jobs.line_feed_ingest(spark, inp, out, cp)
    jobs.line_feed_ingest(spark, inp, out, cp)  # nothing new: nothing doubled
    clean = jobs.read_clean_lines(spark, out)
    assert sorted(r.line_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert {r.line_id: r.line for r in clean.collect()}[6] == "a  a"
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert len(rejected) == 2 and all("differ from the declared" in r.reason for r in rejected)


def test_count_batches_emit_complete_batches_across_restarts(spark, scratch_dir):
    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    first = [(i, at(i), 1, "w", i) for i in range(1, 5)] + [(10, at(1), 1, "v", 7), (11, at(2), 1, None, 1)]
    second = [(i, at(i), 2, "w", i) for i in range(5, 8)] + [(12, at(9), 2, "v", None), (13, at(9), 2, "v", 2)]
    deliver(spark, inp, first, TALLY_RECORDS, 1_700_000_000)
    jobs.stream_count_batches(spark, inp, out, cp)
    deliver(spark, inp, second, TALLY_RECORDS, 1_700_000_100)
    jobs.stream_count_batches(spark, inp, out, cp)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "word", "batch_index", "size", "total", "first_record_id").collect())
    # w: records 1-3 and 4-6 make two batches (the second completes after the
    # restart); record 7 waits.  v has two usable records: no batch yet.
    assert got == [("w", 0, 3, 6, 1), ("w", 1, 3, 15, 4)]


def test_weighted_record_windows_close_at_end_marker(spark, scratch_dir):
    from feedtally.streaming.lines import record_end_marker

    inp, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    big = 2**31 - 1
    first = [(1, at(1), 1, "w", big), (2, at(2), 1, "w", big), (3, at(3), 1, None, 5), (4, at(4), 1, "v", None)]
    second = [(5, at(12), 2, "w", -3), (6, at(5), 2, "v", 2)]
    deliver(spark, inp, first, TALLY_RECORDS, 1_700_000_000)
    jobs.stream_tally_tumbling_weighted(spark, inp, out, cp)
    deliver(spark, inp, second, TALLY_RECORDS, 1_700_000_100)
    jobs.stream_tally_tumbling_weighted(spark, inp, out, cp)
    record_end_marker(spark).coalesce(1).write.mode("append").parquet(inp)
    jobs.stream_tally_tumbling_weighted(spark, inp, out, cp)
    got = {(int(r.window_start.timestamp() - T0.timestamp()), r.word): (r.total, r.records)
           for r in spark.read.parquet(out).collect()}
    assert got == {(0, "w"): (2 * big, 2), (0, "v"): (2, 1), (10, "w"): (-3, 1)}


class Stored:
    """The state of one group."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True
