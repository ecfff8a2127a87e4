"""A stored table of word sessions that late lines can change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions.timecols import MICROS_PER_SECOND, seconds_of, time_bucket
from feedtally.operators.text import filter_non_blank, tokenize, unique_rows
from feedtally.session import computed_once
from feedtally.sources.slices import SlicedTables
from feedtally.sources.tables import LINE_FEED, read_stream
from feedtally.streaming.jobs import run_available_now

HOUR_US = 3600 * MICROS_PER_SECOND
BATCHES_PER_SLICE = 10_000
#: Times are in microseconds; ``reach`` is the hour of a session's end.
SESSIONS = (
    "kind string, word string, first long, until long, total long, last_batch long, words array<string>, "
    "slice long, reach long"
)
MERGED = "batch_no long, slice long"


def _tables(spark: SparkSession, folder: str) -> SlicedTables:
    return SlicedTables(spark, folder, sessions=SESSIONS, batches=MERGED)


def _pieces(tokens: DataFrame, kind: str, gap: str) -> DataFrame:
    """Tokens summed up in time buckets as wide as the gap; all tokens of a bucket share a session."""
    keyed = kind == "session"
    time = F.unix_micros("received_at")
    counts = tokens.groupBy(time_bucket(F.col("received_at"), seconds_of(gap)).alias("bucket"), "word").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("total"), F.max("batch_no").alias("last_batch")
    )
    if not keyed:
        counts = counts.groupBy("bucket").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("total").alias("total"),
            F.max("last_batch").alias("last_batch"), F.collect_list("word").alias("words"),
        )
    until = F.col("last") + int(seconds_of(gap) * MICROS_PER_SECOND)
    none = F.lit(None)
    return counts.select(
        F.lit(kind).alias("kind"), F.col("word") if keyed else none.cast("string").alias("word"), "first", until.alias("until"),
        "total", "last_batch", none.cast("array<string>").alias("words") if keyed else F.col("words"),
    )


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Join pieces of one kind and word wherever one begins no later than another ends."""
    order = Window.partitionBy("kind", "word").orderBy("first", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.withColumn("new", F.when(F.col("first") <= before, 0).otherwise(1)).withColumn("number", F.sum("new").over(order))
    sessions = numbered.groupBy("kind", "word", "number").agg(
        F.min("first").alias("first"), F.max("until").alias("until"), F.sum("total").alias("total"), F.max("last_batch").alias("last_batch")
    )
    # Only sessions over all words, which have no word of their own, list the words in them.
    members = numbered.where("word is null").select("number", F.explode("words").alias("member")).distinct()
    words = members.groupBy("number").agg(F.sort_array(F.collect_list("member")).alias("words"))
    overall = sessions.where("word is null").join(words, "number")
    hour = [F.floor(F.col(c) / HOUR_US).alias(name) for c, name in (("first", "slice"), ("until", "reach"))]
    return sessions.where("word is not null").withColumn("words", F.lit(None).cast("array<string>")).unionByName(overall).select(
        "kind", "word", "first", "until", "total", "last_batch", "words", *hour
    )


def merge_sessions(spark: SparkSession, folder: str, lines: DataFrame, word_gap: str = "3 seconds", all_gap: str = "5 seconds") -> None:
    """Merge a delivery of whole batches into the session table at ``folder``.

    Batches merged before are passed over.  Only hours are rewritten that new tokens fall into, and
    earlier ones with sessions that last until then.
    """
    tables = _tables(spark, folder)
    batches = lines.select("batch_no", F.floor(F.col("batch_no") / BATCHES_PER_SLICE).alias("slice")).distinct()
    ranges = [r[0] for r in batches.select("slice").distinct().collect()]
    known = tables.read("batches", ranges)
    new = computed_once(batches.join(known, "batch_no", "anti"))
    tokens = tokenize(filter_non_blank(unique_rows(lines.drop("sent_at")).join(new.select("batch_no"), "batch_no", "semi")))
    pieces = computed_once(_pieces(tokens, "session", word_gap).unionAll(_pieces(tokens, "sessionWindowAll", all_gap)))
    # A piece can join sessions up to one gap before and after it.
    gap_us = int(max(seconds_of(word_gap), seconds_of(all_gap)) * MICROS_PER_SECOND)
    span = F.sequence(F.floor((F.col("first") - gap_us) / HOUR_US), F.floor(F.col("until") / HOUR_US))
    hours = {r[0] for r in pieces.select(F.explode(span)).distinct().collect()}
    touched = [
        r["slice"] for r in tables.contents()
        if r["table"] == "sessions" and any(h in hours for h in range(r["slice"], r["reach"] + 1))
    ]
    stored = tables.read("sessions", touched).drop("slice", "reach")
    tables.replace(sessions=(joined_sessions(stored.unionAll(pieces)), touched), batches=(known.unionAll(new), ranges))


def session_table_job(
    spark: SparkSession, input_dir: str, table: str, checkpoint: str,
    word_gap: str = "3 seconds", all_gap: str = "5 seconds", files_per_trigger: int = 1,
) -> None:
    """Keep the session table current as deliveries arrive.

    A late line starts a session, extends one, or joins two; however late, it is never left out.  The
    order of deliveries doesn't matter, and a repeated one changes nothing.
    """
    source = read_stream(spark, input_dir, LINE_FEED, files_per_trigger).where("line_id is not null")
    merge = lambda lines, epoch: merge_sessions(spark, table, lines, word_gap, all_gap)
    run_available_now(source.writeStream.foreachBatch(merge), checkpoint)


def read_session_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per session per word (kind 'session') and over all words ('sessionWindowAll')."""
    return _tables(spark, table).read("sessions").select(
        "kind", "word", F.timestamp_micros("first").alias("window_start"), F.timestamp_micros("until").alias("window_end"),
        "total", "words", "last_batch",
    )
