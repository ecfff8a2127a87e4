"""Streaming jobs.  Each takes input, output and checkpoint locations and runs available-now.

Run a job again on the same checkpoint after new delivery files arrive (or
after a stop) and it resumes where it left off: checkpointed offsets and state
plus exactly-once sinks mean no row is lost or doubled.

An end-of-input marker closes all windows for good.  A windowed job that meets later deliveries on
the same checkpoint fails with :class:`InputClosed`.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedtally.functions.text import is_non_blank, split_tokens
from feedtally.functions.timecols import MICROS_PER_SECOND, millis_between, seconds_of
from feedtally.operators.joins import broadcast_if_small
from feedtally.operators.text import filter_non_blank, tokenize
from feedtally.operators.windows import key_set_text, tumbling_keyed, window_label
from feedtally.plans.feed_audit import batch_watermarks
from feedtally.plans.lines import TOKENS_NONBLANK_SQL
from feedtally.plans.requests import LOG_IV, LOG_KEY, PARAM, decode_requests
from feedtally.sources.tables import (
    LINE_FEED,
    METRIC_POINTS,
    REQUEST_LOG,
    TALLY_RECORDS,
    SchemaMismatch,
    check_schema,
    read_stream,
)
from feedtally.streaming import state as st
from feedtally.streaming.lines import (
    DEFAULT_DELAY,
    END_TIME,
    closed_lines,
    line_stream,
    real_lines,
    token_stream,
    tokens_of_closed,
)
from feedtally.streaming.sinks import (
    append_once,
    epoch_committed,
    hand_on,
    latest_before,
    latest_per_key,
    made_folder,
    note,
    noted,
    read_epochs,
    write_epoch,
)

LINE_ORDER = ["batch_no", "received_at", "line_id", "pos"]
TALLY_ORDER = ["batch_no", "received_at", "record_id"]


def _duration(value: str | float) -> str:
    return f"{int(round(seconds_of(value) * MICROS_PER_SECOND))} microseconds"


def run_available_now(writer, checkpoint: str) -> None:
    """Start a stream writer on ``checkpoint``, process everything available, and wait."""
    run_all_available_now([(writer, checkpoint)])


class InputClosed(RuntimeError):
    """Rows came after the end-of-input marker and are in no window."""


def run_all_available_now(writers) -> None:
    """Start every ``(writer, checkpoint)`` at once, each processing what is available, and wait for all.

    If one fails, the others are stopped and its error is raised.  Rows that meet windows closed by an
    end-of-input marker are in no window: this run fails, and leaves a note in the checkpoint, so that
    later runs fail too instead of passing over the rows that are by then marked as read.
    """
    with _running(writers, {"availableNow": True}) as (queries, _):
        for query in queries:
            query.awaitTermination()


@contextmanager
def taking_in(writers) -> Iterator[Callable[[], None]]:
    """Keep every ``(writer, checkpoint)`` running; the function given waits until all have taken in what is there.

    Their state stays loaded in between.  Errors are those of :func:`run_all_available_now`, with
    :class:`InputClosed` raised at the end.
    """
    with _running(writers, {"processingTime": "200 milliseconds"}) as (queries, look):

        def take_in() -> None:
            for query in queries:
                query.processAllAvailable()
            look()

        yield take_in


@contextmanager
def _running(writers, trigger: dict) -> Iterator[tuple[list, Callable[[], None]]]:
    """Started queries, and a function that looks for rows after an end marker in their latest progress."""
    spark = SparkSession.active()
    for _, checkpoint in writers:
        _refuse(noted(spark, f"{checkpoint}/rows-after-end"), checkpoint)
    queries, late = [], []

    def look() -> None:
        for query, (_, checkpoint) in zip(queries, writers):
            if checkpoint not in late and _dropped_after_end(query):
                note(spark, f"{checkpoint}/rows-after-end")
                late.append(checkpoint)

    try:
        for writer, checkpoint in writers:
            queries.append(writer.option("checkpointLocation", checkpoint).trigger(**trigger).start())
        yield queries, look
    finally:
        for query in queries:
            query.stop()
        look()
    _refuse(bool(late), *late[:1])


def _refuse(closed: bool, checkpoint: str = "") -> None:
    if closed:
        raise InputClosed(
            f"rows were delivered after the end-of-input marker, when all windows of {checkpoint} had closed; "
            "run the job over all deliveries with a new checkpoint and output"
        )


def _dropped_after_end(query) -> bool:
    closed = (END_TIME - dt.timedelta(days=366)).isoformat()
    return any(
        progress.eventTime.get("watermark", "") > closed and any(s.numRowsDroppedByWatermark for s in progress.stateOperators)
        for progress in query.recentProgress
    )


def _append_parquet(df: DataFrame, output: str):
    return df.writeStream.outputMode("append").format("parquet").option("path", output)


# ---------------------------------------------------------------- word totals


def word_total_updates(tokens: DataFrame, keys=("word",)) -> DataFrame:
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))


def stream_word_count(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1, keys=("word",),
) -> None:
    """Keep token totals per ``keys`` current; each micro-batch writes the totals it changed.

    ``keys`` is ``("word",)`` for word totals or, say, ``("channel", "word")``
    for totals per sender channel.
    """
    tokens = token_stream(real_lines(line_stream(spark, input_dir, delay, files_per_trigger)))
    writer = (
        word_total_updates(tokens, keys)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: write_epoch(df, output, epoch))
    )
    run_available_now(writer, checkpoint)


def read_word_totals(spark: SparkSession, output: str, keys=("word",)) -> DataFrame:
    """Latest emitted total of every key."""
    schema = StructType([*[StructField(k, StringType()) for k in keys], StructField("total", LongType())])
    return latest_per_key(read_epochs(spark, output, schema), list(keys))


# ---------------------------------------------------------------- windows


def window_aggregate(tokens: DataFrame, kind: str, size: str = "10 seconds", gap: str | None = None) -> DataFrame:
    """One windowed output of a watermarked token stream.

    ``kind`` is 'tumbling' (per word), 'tumblingWindowAll' (all words, with the
    word set), 'session' (per word) or 'sessionWindowAll' (all words, with the
    word set).  Global sessions group by a constant key, which Spark requires
    for session windows on a stream; sessions are pre-merged inside each input
    partition before the shuffle.
    """
    if kind == "tumbling":
        w = F.window("received_at", _duration(size))
        out = tokens.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("total"))
        return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "total")
    if kind == "tumblingWindowAll":
        w = F.window("received_at", _duration(size))
        out = tokens.groupBy(w.alias("w")).agg(
            F.count(F.lit(1)).alias("total"), F.sort_array(F.collect_set("word")).alias("words")
        )
        return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "words")
    if kind == "session":
        w = F.session_window("received_at", _duration(gap or "3 seconds"))
        out = tokens.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("total"))
        return out.select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    if kind == "sessionWindowAll":
        w = F.session_window("received_at", _duration(gap or "5 seconds"))
        out = tokens.withColumn("__all", F.lit(0)).groupBy(w.alias("w"), "__all").agg(
            F.count(F.lit(1)).alias("total"), F.sort_array(F.collect_set("word")).alias("words")
        )
        return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "words")
    raise ValueError(f"unknown window kind {kind!r}")


def _window_counts(closed: DataFrame) -> DataFrame:
    counts = tokens_of_closed(closed).groupBy("window", "word").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "total")


def stream_windows(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str, kind: str,
    size: str = "10 seconds", gap: str | None = None, delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """Write each closed window of ``kind`` once (append mode) as the watermark passes it.

    Words in tumbling windows are counted when their window closes, and appended with the number of
    the micro-batch as a further column, ``epoch``.
    """
    if kind == "tumbling":
        closed = closed_lines(spark, input_dir, _duration(size), None, delay, files_per_trigger)
        run_available_now(closed.writeStream.foreachBatch(
            lambda batch, epoch: append_once(_window_counts(batch), output, epoch)
        ), checkpoint)
        return
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    tokens = token_stream(line_stream(spark, input_dir, delay, files_per_trigger))
    run_available_now(_append_parquet(window_aggregate(tokens, kind, size, gap), output), checkpoint)


def stream_channel_sessions(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    gap: str = "3 seconds", delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """Activity sessions of each sender channel on the line stream, each written once when it closes.

    Every received line counts, blank ones too, with its number of tokens (0
    for a blank line); a session ends after ``gap`` without a line from its
    channel.  Output: channel, session_start, session_end, lines, tokens.
    """
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    lines = line_stream(spark, input_dir, delay, files_per_trigger)
    tokens = F.when(is_non_blank(F.col("line")), F.size(split_tokens(F.col("line")))).otherwise(0)
    out = (
        lines.select("channel", "received_at", tokens.cast("long").alias("__tokens"))
        .groupBy(F.session_window("received_at", _duration(gap)).alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("__tokens").alias("tokens"))
        .select("channel", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
                "lines", "tokens")
    )
    run_available_now(_append_parquet(out, output), checkpoint)


def stream_tally_tumbling_weighted(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    size: str = "10 seconds", delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """Weighted per-word tumbling windows of the record stream, each written once when it closes.

    Records with a null word or count are skipped.  Output: window_start,
    window_end, word, total (64-bit sum of count) and records.  To close the
    last windows of a finite replay, deliver :func:`record_end_marker`.
    """
    records = read_stream(spark, input_dir, TALLY_RECORDS, files_per_trigger).withWatermark("received_at", delay)
    usable = records.where(F.col("word").isNotNull() & F.col("count").isNotNull())
    out = (
        usable.groupBy(F.window("received_at", _duration(size)).alias("w"), "word")
        .agg(F.sum(F.col("count").cast("long")).alias("total"), F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "total", "records")
    )
    run_available_now(_append_parquet(out, output), checkpoint)


# ---------------------------------------------------------------- keyed state

RUNNING_LINE = StructType(
    [StructField("line_id", LongType()), StructField("pos", IntegerType()),
     StructField("word", StringType()), StructField("total", LongType())]
)


RUNNING_STATE = StructType(
    [StructField("keys", ArrayType(StringType())), StructField("totals", ArrayType(LongType()))]
)


def running_word_totals_stream(tokens: DataFrame, buckets: int = st.STATE_BUCKETS) -> DataFrame:
    """Per token, its word's stored total so far (checkpointed per-word state, grouped in hash buckets)."""
    timed = tokens.withColumn("received_at", F.unix_micros("received_at"))
    return st.unpacked(st.dealt_out(timed, "word", LINE_ORDER, buckets).applyInPandasWithState(
        st.bucket_running_totals("word", LINE_ORDER, None, ["line_id", "pos", "word"]),
        st.packed_schema(RUNNING_LINE), RUNNING_STATE, "append", GroupStateTimeout.NoTimeout,
    ))


def stateful_word_count_job(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1, buckets: int = st.STATE_BUCKETS,
) -> None:
    """Every token of every non-null line (no blank filter) with its word's running total."""
    tokens = token_stream(real_lines(line_stream(spark, input_dir, delay, files_per_trigger)), blank_filter=False)
    run_available_now(_append_parquet(running_word_totals_stream(tokens, buckets), output), checkpoint)


RUNNING_RECORD = StructType(
    [StructField("record_id", LongType()), StructField("word", StringType()), StructField("total", LongType())]
)


def tally_running_totals_job(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str, files_per_trigger: int = 1,
    buckets: int = st.STATE_BUCKETS,
) -> None:
    """Every usable tally record with its word's 64-bit running total."""
    records = read_stream(spark, input_dir, TALLY_RECORDS, files_per_trigger).where(
        F.col("word").isNotNull() & F.col("count").isNotNull()
    )
    timed = records.withColumn("received_at", F.unix_micros("received_at"))
    out = st.unpacked(st.dealt_out(timed, "word", [*TALLY_ORDER, "count"], buckets).applyInPandasWithState(
        st.bucket_running_totals("word", TALLY_ORDER, "count", ["record_id", "word"]),
        st.packed_schema(RUNNING_RECORD), RUNNING_STATE, "append", GroupStateTimeout.NoTimeout,
    ))
    run_available_now(_append_parquet(out, output), checkpoint)


BATCH_ROW = StructType(
    [StructField("word", StringType()), StructField("batch_index", LongType()), StructField("size", IntegerType()),
     StructField("total", LongType()), StructField("first_record_id", LongType())]
)
BATCH_STATE = StructType(
    [StructField("keys", ArrayType(StringType())), StructField("emitted", ArrayType(LongType())),
     StructField("pending_ids", ArrayType(ArrayType(LongType()))),
     StructField("pending_weights", ArrayType(ArrayType(LongType())))]
)


def stream_count_batches(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str, n: int = 3, files_per_trigger: int = 1,
    buckets: int = st.STATE_BUCKETS,
) -> None:
    """Emit each word's batches of ``n`` records once they are complete; partial batches stay in state."""
    records = read_stream(spark, input_dir, TALLY_RECORDS, files_per_trigger).where(
        F.col("word").isNotNull() & F.col("count").isNotNull()
    )
    out = records.withColumn("__bucket", st.hash_bucket(F.col("word"), buckets)).groupBy(
        "__bucket"
    ).applyInPandasWithState(
        st.bucket_count_batches("word", TALLY_ORDER, "count", "record_id", n),
        BATCH_ROW, BATCH_STATE, "append", GroupStateTimeout.NoTimeout,
    )
    run_available_now(_append_parquet(out, output), checkpoint)


FIRST_SIGHTING = StructType(
    [StructField("word", StringType()), StructField("first_batch", LongType()),
     StructField("first_received", TimestampType()), StructField("first_batch_tokens", LongType())]
)


def new_words_job(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1, buckets: int = st.STATE_BUCKETS,
) -> None:
    """Report each word once, at the first delivery batch holding it; seen words live in checkpointed state."""
    tokens = token_stream(real_lines(line_stream(spark, input_dir, delay, files_per_trigger)))
    out = tokens.select(
        "word", "batch_no", "received_at", st.hash_bucket(F.col("word"), buckets).alias("__bucket")
    ).groupBy("__bucket").applyInPandasWithState(
        st.bucket_first_sightings("word", "batch_no", "received_at"),
        FIRST_SIGHTING, StructType([StructField("seen", ArrayType(StringType()))]), "append",
        GroupStateTimeout.NoTimeout,
    )
    run_available_now(_append_parquet(out, output), checkpoint)


# ---------------------------------------------------------------- upsert


def word_totals_upsert(
    spark: SparkSession, input_dir: str, table: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """Merge each delivery batch's word counts into the totals table at ``table``.

    Each micro-batch writes a new version of the table with one row per word:
    the version before it, plus the batch's counts and largest ``batch_no``.
    A replayed micro-batch finds its version written and changes nothing, and a
    restart resumes from the checkpoint.  Only the newest version is read; older
    ones can be removed.
    """
    tokens = token_stream(real_lines(line_stream(spark, input_dir, delay, files_per_trigger)))

    def merge(batch: DataFrame, epoch: int) -> None:
        delta = batch.groupBy("word").agg(
            F.count(F.lit(1)).alias("total"), F.max("batch_no").alias("last_batch")
        )
        before = latest_before(spark, table, epoch, WORD_TOTAL)
        merged = delta if before is None else delta.unionByName(before).groupBy("word").agg(
            F.sum("total").alias("total"), F.max("last_batch").alias("last_batch")
        )
        write_epoch(merged, table, epoch)

    run_available_now(tokens.writeStream.foreachBatch(merge), checkpoint)


WORD_TOTAL = StructType(
    [StructField("word", StringType()), StructField("total", LongType()), StructField("last_batch", LongType())]
)


def read_word_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest version: tokens of each word so far, and the last batch that changed it."""
    newest = latest_before(spark, table, sys.maxsize, WORD_TOTAL)
    return spark.createDataFrame([], WORD_TOTAL) if newest is None else newest


# ---------------------------------------------------------------- requests, metrics


def stream_request_decrypt(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    key: str = LOG_KEY, iv: str = LOG_IV, param: str = PARAM, files_per_trigger: int = 1,
) -> None:
    """Decode requests as they arrive: ``output/decoded`` gets ok rows, ``output/quarantine`` the rest with their URL."""
    decoded = decode_requests(read_stream(spark, input_dir, REQUEST_LOG, files_per_trigger), key, iv, param)

    def deliver(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(batch.where(F.col("status") == "ok").select("req_id", "payload", "plaintext", "status"),
                        f"{output}/decoded", epoch)
            write_epoch(batch.where(F.col("status") != "ok").select("req_id", "url", "payload", "plaintext", "status"),
                        f"{output}/quarantine", epoch)
        finally:
            batch.unpersist()

    run_available_now(decoded.writeStream.foreachBatch(deliver), checkpoint)


DECODED = StructType(
    [StructField("req_id", LongType()), StructField("payload", StringType()),
     StructField("plaintext", StringType()), StructField("status", StringType())]
)


def read_decoded_requests(spark: SparkSession, output: str) -> DataFrame:
    """Decoded and quarantined requests together, one row per request."""
    ok = read_epochs(spark, f"{output}/decoded", DECODED).drop("epoch")
    bad = read_epochs(spark, f"{output}/quarantine", DECODED).drop("epoch")
    return ok.unionByName(bad)


def stream_metric_counters(
    spark: SparkSession, input_dir: str, nodes: DataFrame, output: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Counter totals of enabled nodes kept current; each micro-batch writes the totals it changed."""
    enabled = broadcast_if_small(nodes.where(F.col("metrics_enabled")).select("node_id"), 100_000)
    points = read_stream(spark, input_dir, METRIC_POINTS, files_per_trigger)
    counters = (
        points.where(F.col("value").isNotNull() & (F.col("kind") == "counter"))
        .join(enabled, "node_id")
        .groupBy("name")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("observations"))
    )
    writer = counters.writeStream.outputMode("update").foreachBatch(lambda df, epoch: write_epoch(df, output, epoch))
    run_available_now(writer, checkpoint)


COUNTER_TOTAL = StructType(
    [StructField("name", StringType()), StructField("total", LongType()), StructField("observations", LongType())]
)


def read_metric_counters(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, output, COUNTER_TOTAL), ["name"])


def stream_metric_minute_rollup(
    spark: SparkSession, input_dir: str, nodes: DataFrame, output: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """Per minute, name and kind: observations of enabled nodes, their sum and extremes, written when the minute closes.

    A minute closes ``delay`` after its end.  To close the last ones of a finite replay, deliver
    :func:`feedtally.streaming.lines.point_end_marker`.
    """
    enabled = broadcast_if_small(nodes.where(F.col("metrics_enabled")).select("node_id"), 100_000)
    points = read_stream(spark, input_dir, METRIC_POINTS, files_per_trigger).withWatermark("recorded_at", delay)
    minutes = (
        points.where(F.col("value").isNotNull())
        .join(enabled, "node_id")
        .groupBy(F.window("recorded_at", "1 minute").alias("w"), "name", "kind")
        .agg(F.count(F.lit(1)).alias("observations"), F.sum("value").alias("total"),
             F.min("value").alias("min"), F.max("value").alias("max"))
        .select(F.col("w.start").alias("minute"), "name", "kind", "observations", "total", "min", "max")
    )
    run_available_now(_append_parquet(minutes, output), checkpoint)


# ---------------------------------------------------------------- ingest


def _conforming(spark: SparkSession, path: str, schema: StructType) -> str | None:
    try:
        check_schema(spark.read.parquet(path).schema, schema, path)
    except SchemaMismatch as err:
        return str(err)
    return None


def land_line_files(
    spark: SparkSession, input_dir: str, landing: str, rejected: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Append rows of delivery files whose columns and types match the declared schema to ``landing``.

    Each micro-batch collects only its file paths, compares every file's
    footer with the declaration, and reads the conforming files with the
    declared schema; a file that differs is never decoded, and its path and
    the mismatch go to ``rejected``.  A landed micro-batch leaves a marker
    (``landing/_epochs``), so a replay of it lands nothing; only a failure
    between the landing and its marker can land rows twice, and the
    de-duplication downstream removes such exact copies.
    """
    raw = read_stream(spark, input_dir, LINE_FEED, files_per_trigger).select(
        F.col("_metadata.file_path").alias("__file")
    )
    markers = f"{landing}/_epochs"

    def land(batch: DataFrame, epoch: int) -> None:
        if epoch_committed(spark, markers, epoch):
            return
        files = sorted(r[0] for r in batch.distinct().collect())
        bad = {f: why for f in files if (why := _conforming(spark, f, LINE_FEED)) is not None}
        if bad:
            write_epoch(spark.createDataFrame(sorted(bad.items()), "file string, reason string"), rejected, epoch)
        good = [f for f in files if f not in bad]
        if good:
            spark.read.schema(LINE_FEED).parquet(*good).write.mode("append").parquet(landing)
        write_epoch(spark.createDataFrame([(len(good), len(bad))], "landed int, rejected int"), markers, epoch)

    run_available_now(raw.writeStream.foreachBatch(land), checkpoint)


def line_feed_ingest(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """Land conforming delivery files, then write each line once to ``output/lines``.

    Two checkpointed queries: a schema gate into ``output/landing`` and
    de-duplication by ``line_id`` into a parquet table written exactly once per
    micro-batch.  Rejected files are listed in ``output/rejected``.
    """
    landing, rejected = f"{output}/landing", f"{output}/rejected"
    land_line_files(spark, input_dir, landing, rejected, f"{checkpoint}/landing", files_per_trigger)
    clean = line_stream(spark, landing, delay, files_per_trigger=1_000_000)
    run_available_now(_append_parquet(clean, f"{output}/lines"), f"{checkpoint}/lines")


def read_clean_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(LINE_FEED).parquet(f"{output}/lines")


# ---------------------------------------------------------------- late lines

WINDOW_COUNT = StructType(
    [StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
     StructField("word", StringType()), StructField("total", LongType())]
)
HIGH_MARK = StructType([StructField("high_us", LongType())])
MAX_BATCHES_PER_TRIGGER = 100_000


def with_batch_watermarks(
    spark: SparkSession, input_dir: str, marks: str, checkpoint: str, handle,
    delay: str = "60 seconds", files_per_trigger: int = 1,
) -> None:
    """Run ``handle(lines, watermarks, epoch)`` on every micro-batch of a line stream.

    ``lines`` are the micro-batch's lines, copies removed; ``watermarks`` has
    one row per delivery batch: ``batch_no`` and its ``watermark``, the newest
    receipt time of all earlier batches minus ``delay`` (null for the first
    batch).  A micro-batch may hold several whole delivery batches: their
    watermarks come from the per-batch maxima inside the micro-batch plus the
    high-water mark carried from earlier micro-batches (one row per epoch in
    ``marks``), so results do not depend on how delivery batches are grouped
    into micro-batches.  Redelivered copies are exact and travel in the same
    delivery batch, so ``distinct`` inside the micro-batch removes them.
    ``handle`` should write with :func:`write_epoch`, so a replayed epoch is skipped.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        prior = latest_before(spark, marks, epoch, HIGH_MARK)
        carried = prior.first()[0] if prior is not None else None
        lines = batch.where(F.col("line_id").isNotNull()).drop("sent_at").distinct().persist()
        try:
            watermarks = broadcast_if_small(batch_watermarks(lines, delay, carried), MAX_BATCHES_PER_TRIGGER)
            handle(lines, watermarks, epoch)
            newest = lines.agg(F.max(F.unix_micros("received_at"))).first()[0]
            seen = [v for v in (carried, newest) if v is not None]
            write_epoch(spark.createDataFrame([(max(seen) if seen else None,)], HIGH_MARK), marks, epoch)
        finally:
            lines.unpersist()

    source = read_stream(spark, input_dir, LINE_FEED, files_per_trigger)
    run_available_now(source.writeStream.foreachBatch(merge), checkpoint)


def stream_tumbling_late_drop(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    size: str = "10 seconds", delay: str = "60 seconds", files_per_trigger: int = 1,
) -> None:
    """Per-word tumbling window counts that leave out tokens behind their delivery batch's watermark.

    A token whose window ends at or before its delivery batch's watermark
    (:func:`with_batch_watermarks`) is late and not counted.  Each micro-batch
    writes its window counts as one epoch of ``output/counts``;
    :func:`read_late_drop_counts` sums the epochs per window and word.
    """
    step_us = int(round(seconds_of(size) * MICROS_PER_SECOND))

    def handle(lines: DataFrame, watermarks: DataFrame, epoch: int) -> None:
        tokens = tokenize(filter_non_blank(lines)).join(watermarks, "batch_no")
        window_end = F.floor(F.unix_micros("received_at") / step_us) * step_us + step_us
        kept = tokens.where(F.col("watermark").isNull() | (window_end > F.unix_micros("watermark")))
        write_epoch(tumbling_keyed(kept, "received_at", "word", size=size), f"{output}/counts", epoch)

    with_batch_watermarks(spark, input_dir, f"{output}/marks", checkpoint, handle, delay, files_per_trigger)


def stream_late_line_audit(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    delay: str = "60 seconds", files_per_trigger: int = 1,
) -> None:
    """List each line received before its delivery batch's watermark, as its batch arrives.

    Each micro-batch appends its late lines (line_id, channel, batch_no,
    received_at, watermark, behind_ms) as one epoch of ``output/late``.
    """

    def handle(lines: DataFrame, watermarks: DataFrame, epoch: int) -> None:
        late = lines.join(watermarks, "batch_no").where(F.col("received_at") < F.col("watermark")).select(
            "line_id", "channel", "batch_no", "received_at", "watermark",
            millis_between(F.col("watermark"), F.col("received_at")).alias("behind_ms"),
        )
        write_epoch(late, f"{output}/late", epoch)

    with_batch_watermarks(spark, input_dir, f"{output}/marks", checkpoint, handle, delay, files_per_trigger)


LATE_LINE = StructType(
    [StructField("line_id", LongType()), StructField("channel", StringType()), StructField("batch_no", LongType()),
     StructField("received_at", TimestampType()), StructField("watermark", TimestampType()),
     StructField("behind_ms", LongType())]
)


def read_late_lines(spark: SparkSession, output: str) -> DataFrame:
    """Every late line listed by :func:`stream_late_line_audit`."""
    return read_epochs(spark, f"{output}/late", LATE_LINE).drop("epoch")


# Reference SQL (DuckDB) for the late-drop counts over the whole table, with
# the default 10-second windows and 60-second delay.
LATE_DROP_TUMBLING_SQL = TOKENS_NONBLANK_SQL + """,
per_batch AS (SELECT batch_no, max(received_at) AS mx FROM lines GROUP BY batch_no),
marks AS (SELECT batch_no, max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 60 SECOND AS watermark FROM per_batch)
SELECT make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 10000000 * 10000000 + 10000000) AS window_end,
       word, count(*)::BIGINT AS total
FROM tokens t JOIN marks m ON t.batch_no = m.batch_no
WHERE m.watermark IS NULL OR epoch_us(received_at) // 10000000 * 10000000 + 10000000 > epoch_us(m.watermark)
GROUP BY ALL"""


def read_late_drop_counts(spark: SparkSession, output: str) -> DataFrame:
    """Counted tokens per window and word, summed over every committed micro-batch."""
    return read_epochs(spark, f"{output}/counts", WINDOW_COUNT).groupBy(
        "window_start", "window_end", "word"
    ).agg(F.sum("total").alias("total"))


# ---------------------------------------------------------------- five outputs from one read

TOKEN_STAGE = StructType(
    [StructField("line_id", LongType()), StructField("channel", StringType()),
     StructField("received_at", TimestampType()), StructField("batch_no", LongType()),
     StructField("pos", IntegerType()), StructField("word", StringType())]
)
WINDOW_KINDS = ("tumbling", "tumblingWindowAll", "session", "sessionWindowAll")


def windowed_word_count_job(
    spark: SparkSession, input_dir: str, output: str, checkpoint: str,
    size: str = "10 seconds", keyed_gap: str = "3 seconds", global_gap: str = "5 seconds",
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1,
) -> None:
    """The streaming word-count job: one read of the line stream feeds five outputs.

    The line stream is read once: copies dropped, blank lines filtered and
    tokenized into the stage ``output/staged``.  Five queries consume the stage
    concurrently, each with its own checkpoint below ``checkpoint``: running
    totals per token (``output/running``), per-word and all-words tumbling
    windows of ``size``, per-word sessions with ``keyed_gap`` and all-words
    sessions with ``global_gap`` (``output/<kind>``).  Windows are written once,
    when the watermark (``delay`` behind the newest receipt time) passes them.
    Running again on the same locations resumes every query where it stopped.

    The consumers take in each micro-batch of the stage before the next one is
    read.  So their state holds the windows of one micro-batch and those still
    open before it, however much input waits, and running totals keep arrival order.
    """
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    stage = made_folder(spark, f"{output}/staged")
    tokens = token_stream(line_stream(spark, input_dir, delay, files_per_trigger))
    with taking_in(_token_consumers(spark, stage, output, checkpoint, size, keyed_gap, global_gap, delay)) as take_in:

        def deliver(batch: DataFrame, epoch: int) -> None:
            hand_on(batch, stage, epoch)
            take_in()

        run_available_now(tokens.writeStream.foreachBatch(deliver), f"{checkpoint}/tokens")
        take_in()


def _token_consumers(
    spark: SparkSession, stage: str, output: str, checkpoint: str, size: str, keyed_gap: str, global_gap: str, delay: str
) -> list:
    """Writers and checkpoints of the five queries that read staged tokens."""
    staged = spark.readStream.schema(TOKEN_STAGE).option("recursiveFileLookup", True).parquet(stage)
    running = running_word_totals_stream(real_lines(staged))
    consumers = [(_append_parquet(running, f"{output}/running"), f"{checkpoint}/running")]

    timed = staged.withWatermark("received_at", delay)
    settings = {
        "tumbling": {"size": size},
        "tumblingWindowAll": {"size": size},
        "session": {"gap": keyed_gap},
        "sessionWindowAll": {"gap": global_gap},
    }
    for kind in WINDOW_KINDS:
        out = window_aggregate(timed, kind, **settings[kind])
        consumers.append((_append_parquet(out, f"{output}/{kind}"), f"{checkpoint}/{kind}"))
    return consumers


def read_windowed_word_count(spark: SparkSession, output: str) -> DataFrame:
    """The five outputs of :func:`windowed_word_count_job` as one table told apart by ``kind``.

    Columns: kind, line_id, pos, word, window_start, window_end, words, total,
    label.  Columns a kind does not use are null; windows carry their text label.
    """
    def nulls(**types):
        return [F.lit(None).cast(t).alias(n) for n, t in types.items()]

    running = spark.read.parquet(f"{output}/running").select(
        F.lit("running").alias("kind"), "line_id", "pos", "word",
        *nulls(window_start="timestamp", window_end="timestamp", words="array<string>"),
        "total", *nulls(label="string"),
    )
    parts = [running]
    for kind in WINDOW_KINDS:
        df = spark.read.parquet(f"{output}/{kind}")
        keyed = "word" in df.columns
        keys = F.col("word") if keyed else key_set_text(F.col("words"))
        parts.append(df.select(
            F.lit(kind).alias("kind"), *nulls(line_id="bigint", pos="int"),
            (F.col("word") if keyed else F.lit(None).cast("string")).alias("word"),
            "window_start", "window_end",
            (F.lit(None).cast("array<string>") if keyed else F.col("words")).alias("words"),
            "total",
            window_label(kind, F.col("window_start"), F.col("window_end"), keys).alias("label"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
