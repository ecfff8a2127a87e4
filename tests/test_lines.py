"""Word-count jobs over the line feed, checked against their reference SQL."""

from __future__ import annotations

import re

import pytest

from feedtally.plans import lines as L
from tests.compare import assert_same_rows, duck

CASES = [
    (L.filter_non_blank_lines, L.FILTER_NON_BLANK_LINES_SQL),
    (L.tokenize_lines, L.TOKENIZE_LINES_SQL),
    (L.mark_unit_counts, L.MARK_UNIT_COUNTS_SQL),
    (L.word_count, L.WORD_COUNT_SQL),
    (L.running_word_totals, L.RUNNING_WORD_TOTALS_SQL),
    (L.bounded_word_running_totals, L.BOUNDED_WORD_RUNNING_TOTALS_SQL),
    (L.bounded_token_total, L.BOUNDED_TOKEN_TOTAL_SQL),
    (L.word_count_by_channel, L.WORD_COUNT_BY_CHANNEL_SQL),
    (L.top_words_by_channel, L.TOP_WORDS_BY_CHANNEL_SQL),
    (L.daily_word_counts, L.DAILY_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def feed(spark, folder, rows):
    """A line feed of ``(line_id, batch_no, second, line)`` rows below ``folder``."""
    lines = spark.createDataFrame(rows, "line_id long, batch_no long, second long, line string")
    lines.selectExpr(
        "line_id", "'c' AS channel", "timestamp_seconds(second) AS sent_at", "timestamp_seconds(second) AS received_at",
        "batch_no", "line",
    ).write.parquet(f"{folder}/line_feed.parquet")
    return folder


def counted_so_far(rows):
    totals, expected = {}, []
    for batch, second, line_id, line in sorted({(b, s, i, l) for i, b, s, l in rows}):
        for pos, word in enumerate(line.split(" ")):
            totals[word] = totals.get(word, 0) + 1
            expected.append((line_id, pos, word, totals[word]))
    return sorted(expected)


def word_keyed_exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\(word#[^)]*\)", plan.split("== Initial Plan ==")[-1])


def test_running_totals_deal_out_lines_and_not_tokens(spark, scratch_dir):
    # Nearly all lines are in one batch, which is cut by time; every fifth line is delivered twice.
    rows = [(i, 7 if i % 40 else i * 100, i * 37 % 900, f"a b{i % 3} a") for i in range(400)]
    root = feed(spark, scratch_dir, rows + rows[::5])
    totals = L.running_word_totals(spark, root)
    assert sorted(map(tuple, totals.collect())) == counted_so_far(rows)
    assert len(word_keyed_exchanges(totals)) == 1  # the counts per piece


def test_running_totals_without_blank_filter_deal_out_lines_and_not_tokens(spark, scratch_dir):
    rows = [(i, i // 9, i * 37 % 900, "x  y" if i % 5 else " y x") for i in range(200)]
    totals = L.bounded_word_running_totals(spark, feed(spark, scratch_dir, rows + rows[::4]))
    assert sorted(map(tuple, totals.collect())) == counted_so_far(rows)
    assert len(word_keyed_exchanges(totals)) == 1  # the counts per piece
