"""Delivery audits and estimates over the received line feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions.text import bean_record, pair_record
from feedtally.functions.timecols import floor_time, millis_between, seconds_of, utc_day
from feedtally.operators.distribution import nearest_rank
from feedtally.plans.lines import (
    ORDER_COLUMNS,
    TIMED_COLUMNS,
    TOKENS_NONBLANK_SQL,
    line_tokens,
    received_lines,
    word_count,
)
from feedtally.session import checkpoint_root
from feedtally.sources.tables import read_table


def sent_received_skew_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, receipt minus sender time in ms: count, extremes and nearest-rank median."""
    lines = received_lines(spark, root, ["line_id", "channel", "sent_at", "received_at"])
    lags = lines.where(F.col("sent_at").isNotNull()).select(
        "channel", millis_between(F.col("received_at"), F.col("sent_at")).alias("lag_ms")
    )
    stats = lags.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    median = nearest_rank(lags, ["channel"], "lag_ms", {"p50_lag_ms": 500})
    return stats.join(median, "channel").select("channel", "lines", "min_lag_ms", "max_lag_ms", "p50_lag_ms")


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and UTC day: delivered rows, distinct lines and redelivered copies.

    Copies are counted per ``line_id`` first (partial aggregation), so the
    distinct count never gathers a channel's ids in one task.
    """
    feed = read_table(spark, root, "line_feed")
    per_line = feed.groupBy("channel", utc_day(F.col("received_at")).alias("day"), "line_id").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return per_line.groupBy("channel", "day").agg(
        F.sum("__rows").alias("rows"), F.count(F.lit(1)).alias("lines")
    ).withColumn("copies", F.col("rows") - F.col("lines"))


def batch_watermarks(
    lines: DataFrame, delay: str | float = "60 seconds", carried_us: int | None = None
) -> DataFrame:
    """Per delivery batch, the largest receipt time of all earlier batches minus ``delay``.

    One row per batch: the ordered pass runs over batch maxima only, so its
    single task holds as many rows as there are delivery batches, never the
    lines themselves.  ``carried_us`` is the newest receipt time (epoch
    microseconds) of batches seen before ``lines``, as a stream carries it
    from one micro-batch to the next; the first batch ever has no watermark.
    """
    delay_us = int(round(seconds_of(delay) * 1_000_000))
    per_batch = lines.groupBy("batch_no").agg(F.max(F.unix_micros("received_at")).alias("__max"))
    earlier = F.max("__max").over(Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1))
    if carried_us is not None:
        earlier = F.greatest(earlier, F.lit(int(carried_us)))
    return per_batch.select("batch_no", F.timestamp_micros(earlier - delay_us).alias("watermark"))


def late_line_audit(spark: SparkSession, root: str, delay: str = "60 seconds") -> DataFrame:
    """Lines received behind the watermark of their delivery batch."""
    lines = received_lines(spark, root, ["line_id", "channel", "batch_no", "received_at"])
    marks = batch_watermarks(lines, delay)
    return (
        lines.join(marks, "batch_no")
        .where(F.col("received_at") < F.col("watermark"))
        .select(
            "line_id", "channel", "batch_no", "received_at", "watermark",
            millis_between(F.col("watermark"), F.col("received_at")).alias("behind_ms"),
        )
    )


def new_words_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each word at the first delivery batch holding one of its tokens."""
    tokens = line_tokens(spark, root, columns=ORDER_COLUMNS)
    per_batch = tokens.groupBy("word", "batch_no").agg(
        F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("first_batch_tokens")
    )
    first = per_batch.groupBy("word").agg(
        F.min(F.struct("batch_no", "first_received", "first_batch_tokens")).alias("f")
    )
    return first.select(
        "word",
        F.col("f.batch_no").alias("first_batch"),
        F.col("f.first_received").alias("first_received"),
        F.col("f.first_batch_tokens").alias("first_batch_tokens"),
    )


def approx_distinct_words_per_hour(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per UTC hour (relative standard deviation ``rsd``)."""
    tokens = line_tokens(spark, root, columns=TIMED_COLUMNS).select("received_at", "word")
    return tokens.groupBy(floor_time(F.col("received_at"), 3600).alias("hour")).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )


def approx_top_words(spark: SparkSession, root: str, share: float = 0.0045) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts.

    Counts come from the partial-aggregated word count; the token total is a
    scalar subquery, so no row set passes through the driver.
    """
    counts = word_count(spark, root)
    n = counts.select(F.sum("total")).scalar()
    return counts.where(F.col("total") >= F.lit(share) * n).select("word", F.col("total").alias("estimate"))


def word_count_records(spark: SparkSession, root: str, style: str = "pair") -> DataFrame:
    """Final word counts as printed records: ``(word,total)`` or, with ``style="bean"``, ``WordCount{word='w', count=n}``."""
    fmt = {"pair": pair_record, "bean": bean_record}[style]
    return word_count(spark, root).select("word", fmt(F.col("word"), F.col("total")).alias("record"))


def write_records(records: DataFrame, folder: str) -> None:
    """Write the ``record`` column as text lines (``\\n``-terminated) into ``folder``."""
    records.select("record").write.mode("errorifexists").option("lineSep", "\n").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read printed ``(word,total)`` records back into ``word, record``."""
    text = spark.read.option("lineSep", "\n").text(folder)
    inner = F.expr("substring(value, 2, length(value) - 2)")
    return text.select(
        F.regexp_extract(inner, r"(?s)^(.*),-?[0-9]+$", 1).alias("word"), F.col("value").alias("record")
    )


def word_count_text_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the word-count records to ``folder`` (a new folder below the checkpoint root by default) and read them back."""
    folder = folder or f"{checkpoint_root(spark)}/word-count-text-{uuid.uuid4().hex}"
    write_records(word_count_records(spark, root), folder)
    return read_records(spark, folder)


_LINES_ONCE = "(SELECT DISTINCT line_id, channel, sent_at, received_at, batch_no, line FROM line_feed)"

SENT_RECEIVED_SKEW_BY_CHANNEL_SQL = f"""
WITH lags AS (
  SELECT channel, floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000)::BIGINT AS lag_ms
  FROM {_LINES_ONCE} WHERE sent_at IS NOT NULL),
ranked AS (SELECT channel, lag_ms, row_number() OVER (PARTITION BY channel ORDER BY lag_ms) AS r,
                  count(*) OVER (PARTITION BY channel) AS n FROM lags)
SELECT channel, max(n)::BIGINT AS lines, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       max(lag_ms) FILTER (WHERE r = (n + 1) // 2) AS p50_lag_ms
FROM ranked GROUP BY channel"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT channel, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS rows,
       count(DISTINCT line_id)::BIGINT AS lines, (count(*) - count(DISTINCT line_id))::BIGINT AS copies
FROM line_feed GROUP BY ALL"""

LATE_LINE_AUDIT_SQL = f"""
WITH lines AS {_LINES_ONCE},
per_batch AS (SELECT batch_no, max(received_at) AS mx FROM lines GROUP BY batch_no),
marks AS (SELECT batch_no, max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 60 SECOND AS watermark FROM per_batch)
SELECT line_id, channel, l.batch_no, received_at, watermark,
       floor((epoch_us(watermark) - epoch_us(received_at)) / 1000)::BIGINT AS behind_ms
FROM lines l JOIN marks m ON l.batch_no = m.batch_no
WHERE received_at < watermark"""

NEW_WORDS_PER_BATCH_SQL = TOKENS_NONBLANK_SQL + """,
per_batch AS (SELECT word, batch_no, min(received_at) AS first_received, count(*)::BIGINT AS n FROM tokens GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_no) AS r FROM per_batch)
SELECT word, batch_no AS first_batch, first_received, n AS first_batch_tokens FROM ranked WHERE r = 1"""

WORD_COUNT_TEXT_SINK_SQL = TOKENS_NONBLANK_SQL + """
SELECT word, '(' || word || ',' || count(*)::VARCHAR || ')' AS record FROM tokens GROUP BY word"""
