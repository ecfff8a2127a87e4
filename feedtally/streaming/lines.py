"""Line and token streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.text import split_tokens
from feedtally.functions.timecols import floor_time, seconds_of
from feedtally.operators.text import filter_non_blank, tokenize
from feedtally.sources.tables import LINE_FEED, METRIC_POINTS, TALLY_RECORDS, read_stream

DEFAULT_DELAY = "1 hour"
END_TIME = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
END_TEXT = "end-of-input"


def end_marker(spark: SparkSession) -> DataFrame:
    """The end-of-input marker row of a line feed (null ``line_id``, far-future time)."""
    return spark.createDataFrame(
        [(None, None, None, END_TIME, None, END_TEXT)], LINE_FEED
    )


def record_end_marker(spark: SparkSession) -> DataFrame:
    """The end-of-input marker of a record stream: a null ``record_id``, a far-future time and weight 0.

    It carries a word and a count so that filters on those columns, which
    Spark may push below the watermark, keep it.
    """
    return spark.createDataFrame([(None, END_TIME, None, END_TEXT, 0)], TALLY_RECORDS)


def point_end_marker(spark: SparkSession, node_id: int) -> DataFrame:
    """The end-of-input marker of an observation stream: a null ``point_id`` and a far-future time.

    It names an enabled node, so that no filter or join that Spark moves below the watermark drops it.
    """
    return spark.createDataFrame([(None, END_TIME, node_id, END_TEXT, END_TEXT, 0)], METRIC_POINTS)


def line_stream(
    spark: SparkSession,
    folder: str,
    delay: str = DEFAULT_DELAY,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Received lines, each ``line_id`` once, with a watermark ``delay`` behind the newest receipt time.

    Copies are removed before the watermark applies, so a line counts however late it arrives;
    only windows that have closed leave late lines out.  The state holds every ``line_id`` seen.
    """
    return (
        read_stream(spark, folder, LINE_FEED, files_per_trigger)
        .dropDuplicates(["line_id"])
        .withWatermark("received_at", delay)
    )


def closed_lines(
    spark: SparkSession, folder: str, window: str, part: str | None = None,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> DataFrame:
    """Non-blank lines per ``window``, handed on as a list once no later line can join them.

    So the state holds lines of open windows, and their words are counted after it, all at once.
    With ``part``, a shorter time that divides the window, there is one list per part of a window.
    Lists may hold copies of a line, which :func:`tokens_of_closed` leaves out.
    """
    lines = filter_non_blank(read_stream(spark, folder, LINE_FEED, files_per_trigger)).withWatermark("received_at", delay)
    keys = [F.window("received_at", window).alias("window")]
    if part:
        keys.append(floor_time(F.col("received_at"), seconds_of(part)).alias("part"))
    return lines.groupBy(*keys).agg(F.collect_list(F.struct("line_id", "received_at", "line")).alias("lines"))


def tokens_of_closed(closed: DataFrame) -> DataFrame:
    """The words of closed windows, each line once, with the columns that name the window.

    Lines are dealt out by window, so that neither leaving out copies nor counting words per window
    shuffles anything again.
    """
    names = [c for c in closed.columns if c != "lines"]
    lines = closed.repartition(*names).select(*names, F.explode("lines").alias("l")).select(*names, "l.*").where("line_id is not null").distinct()
    return lines.select(*names, "received_at", F.explode(split_tokens(F.col("line"))).alias("word"))


def real_lines(lines: DataFrame) -> DataFrame:
    """Drop end-of-input markers."""
    return lines.where(F.col("line_id").isNotNull())


def token_stream(lines: DataFrame, blank_filter: bool = True) -> DataFrame:
    """Tokens of a line stream with ``line_id, channel, received_at, batch_no, pos, word``."""
    if blank_filter:
        lines = filter_non_blank(lines)
    return tokenize(lines.drop("sent_at"))
