"""Word counts in windows fired by the job's own wall clock.

Rows carry no time: a line belongs to the processing time of the micro-batch
that reads it, and windows close when the wall clock passes their end, even
while no line arrives.  Spark's watermark moves only with data, so the windows
here are kept as per-key state with a processing-time timeout: every group sets
its timeout to its next window end, and the engine calls it back then.

One read of the line stream feeds all four kinds in one stateful query: each
token goes to a per-word tumbling window, an all-words tumbling window, a
per-word session and an all-words session.  Per-word kinds are grouped by a
hash bucket of the word; all-words kinds hold one group each, as an
all-words window must see every word.  Tokens are counted in each input
partition first, so a group receives one row per partition and word.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from feedtally.functions.timecols import seconds_of
from feedtally.operators.text import filter_non_blank, tokenize
from feedtally.operators.windows import key_set_text, window_label
from feedtally.streaming.state import STATE_BUCKETS, hash_bucket

KINDS = ("tumbling", "tumblingWindowAll", "session", "sessionWindowAll")
KEYED = {"tumbling": True, "tumblingWindowAll": False, "session": True, "sessionWindowAll": False}

FIRED = StructType(
    [StructField("kind", StringType()), StructField("word", StringType()),
     StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
     StructField("words", ArrayType(StringType())), StructField("total", LongType())]
)
OPEN_WINDOWS = StructType(
    [StructField("keys", ArrayType(StringType())), StructField("starts", ArrayType(LongType())),
     StructField("lasts", ArrayType(LongType())), StructField("counts", ArrayType(LongType())),
     StructField("sets", ArrayType(ArrayType(StringType())))]
)
_COLUMNS = ["key", "start", "last", "count", "words"]
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 1 << 18


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket as a stream of ``line``."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
        .select(F.col("value").alias("line"))
    )


def _open(state) -> pd.DataFrame:
    if not state.exists:
        return pd.DataFrame({c: pd.Series(dtype=object if c in ("key", "words") else "int64") for c in _COLUMNS})
    keys, starts, lasts, counts, sets = state.get
    return pd.DataFrame({
        "key": list(keys), "start": np.asarray(starts, dtype="int64"), "last": np.asarray(lasts, dtype="int64"),
        "count": np.asarray(counts, dtype="int64"), "words": [list(s) for s in sets],
    })


def _fired(kind: str, keyed: bool, rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({
        "kind": kind,
        "word": rows["key"].tolist() if keyed else [None] * len(rows),
        "window_start": pd.to_datetime(rows["start"].to_numpy(), unit="ms", utc=True),
        "window_end": pd.to_datetime(ends, unit="ms", utc=True),
        "words": [None] * len(rows) if keyed else [sorted(w) for w in rows["words"]],
        "total": rows["count"].to_numpy(dtype="int64"),
    })


def _union(lists) -> list:
    return sorted(set().union(*lists))


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of one input partition with how often each occurs, ``n``."""
    held = None
    for batch in batches:
        found = pa.table({"word": batch.column("word"), "n": np.ones(batch.num_rows, np.int64)})
        counts = pa.concat_tables([found] if held is None else [held, found]).group_by("word").aggregate([("n", "sum")])
        held = counts.select(["word", "n_sum"]).rename_columns(["word", "n"])
        if len(held) > HELD_WORDS:
            yield from held.to_batches()
            held = None
    if held is not None:
        yield from held.to_batches()


def _merge(windows: pd.DataFrame, pdf: pd.DataFrame, keyed: bool, session: bool, start: int, now: int) -> pd.DataFrame:
    """Add this micro-batch's word counts (all arriving at ``now``) to the open windows."""
    keys = pdf["word"] if keyed else pd.Series("", index=pdf.index)
    counts = pdf["n"].groupby(keys, sort=False).sum()
    if keyed:
        words = [[] for _ in range(len(counts))]
    else:
        words = [sorted(set(pdf["word"]))]
    new = pd.DataFrame({
        "key": counts.index.tolist(), "start": np.int64(start), "last": np.int64(now),
        "count": counts.to_numpy(dtype="int64"), "words": words,
    })
    both = pd.concat([windows, new], ignore_index=True)
    # Open sessions of a key are never due here, so a key has at most one and
    # new tokens extend it; tumbling windows match on key and start.
    by = ["key"] if session else ["key", "start"]
    merged = both.groupby(by, sort=False).agg(
        **({"start": ("start", "min")} if session else {}),
        last=("last", "max"), count=("count", "sum"), words=("words", _union),
    ).reset_index()
    return merged[_COLUMNS]


def clock_windows(size_ms: int, keyed_gap_ms: int, global_gap_ms: int):
    """State function for one (kind, bucket) group of word counts ``(kind, word, n)``.

    State: the group's open windows as parallel arrays — key (the word, or ''
    for all-words kinds), start, last arrival, count and word set (all-words
    kinds), times in epoch milliseconds.  A tumbling window
    ``[start, start + size)`` fires once the clock reaches its end.  A session
    grows while its key arrives within the gap of its last arrival (arrivals
    exactly one gap apart share it) and fires once the clock is past
    ``last + gap``; its end is ``last + gap``.
    """

    def fn(group, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kind = group[0]
        keyed = KEYED[kind]
        session = kind.startswith("session")
        gap = keyed_gap_ms if kind == "session" else global_gap_ms
        now = int(state.getCurrentProcessingTimeMs())
        windows = _open(state)

        ends = windows["last"] + gap if session else windows["start"] + size_ms
        due = (ends < now) if session else (ends <= now)
        fired = _fired(kind, keyed, windows[due], ends[due].to_numpy())
        windows = windows[~due].reset_index(drop=True)

        if not state.hasTimedOut:
            pdf = pd.concat(list(frames), ignore_index=True)
            if not pdf.empty:
                windows = _merge(windows, pdf, keyed, session, now - (0 if session else now % size_ms), now)

        if windows.empty:
            state.remove()
        else:
            state.update((
                windows["key"].tolist(), windows["start"].astype("int64").tolist(),
                windows["last"].astype("int64").tolist(), windows["count"].astype("int64").tolist(),
                [list(w) for w in windows["words"]],
            ))
            next_end = (windows["last"] + gap + 1).min() if session else (windows["start"] + size_ms).min()
            state.setTimeoutDuration(max(int(next_end) - now, 1))
        yield fired

    return fn


def live_clock_windows(
    lines: DataFrame,
    line: str = "line",
    size: str = "10 seconds",
    keyed_gap: str = "3 seconds",
    global_gap: str = "5 seconds",
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Window and session word counts of a line stream, fired by the wall clock.

    Blank lines are dropped and the rest split on single spaces.  Returns a
    stream of fired windows: kind, word (null for all-words kinds),
    window_start, window_end, words (sorted, all-words kinds only), total and
    the text label.  Run it with a processing-time trigger; the trigger
    interval is the resolution of the clock.
    """
    size_ms = int(round(seconds_of(size) * 1000))
    keyed_ms = int(round(seconds_of(keyed_gap) * 1000))
    global_ms = int(round(seconds_of(global_gap) * 1000))
    tokens = tokenize(filter_non_blank(lines.select(line)), line=line, keep=[]).select("word")
    kinds = F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind")
    fanned = tokens.mapInArrow(partial_counts, "word string, n long").select(kinds, "word", "n")
    group = F.when(F.col("kind").isin("tumbling", "session"), hash_bucket(F.col("word"), buckets)).otherwise(
        F.lit(0).cast("long")
    )
    fired = fanned.withColumn("__bucket", group).groupBy("kind", "__bucket").applyInPandasWithState(
        clock_windows(size_ms, keyed_ms, global_ms), FIRED, OPEN_WINDOWS, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    keys_text = F.when(F.col("word").isNotNull(), F.col("word")).otherwise(key_set_text(F.col("words")))
    label = F.concat(F.col("kind"), window_label("", F.col("window_start"), F.col("window_end"), keys_text))
    return fired.withColumn("label", label)


def run_until_drained(writer, checkpoint: str, trigger: str = "1 second", idle_seconds: float = 300) -> None:
    """Run a clock-driven query on a bounded input until every line is read and every window has fired.

    It fails when for ``idle_seconds`` no line is read, the state does not change and no micro-batch runs.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
    seen, since = None, time.monotonic()
    try:
        while time.monotonic() - since < idle_seconds or query.status["isTriggerActive"]:
            query.awaitTermination(1)
            if query.exception() is not None:
                raise RuntimeError(f"streaming query failed: {query.exception()}")
            progress = query.lastProgress
            if not progress:
                continue
            held = [op["numRowsTotal"] for op in progress["stateOperators"]]
            if progress["numInputRows"] == 0 and not query.status["isDataAvailable"] and not any(held):
                return
            state = held, progress["batchId"] if progress["numInputRows"] else None
            if state != seen:
                seen, since = state, time.monotonic()
        raise TimeoutError(f"windows still open after {idle_seconds} s without progress")
    finally:
        query.stop()


def live_clock_word_count_job(
    spark: SparkSession, lines: DataFrame, output: str, checkpoint: str,
    size: str = "10 seconds", keyed_gap: str = "3 seconds", global_gap: str = "5 seconds",
    trigger: str = "1 second",
) -> None:
    """Write every fired window of ``lines`` to ``output`` until the bounded input is drained.

    For a socket (``socket_lines``) the input never ends: start the same
    writer and wait on it instead.
    """
    fired = live_clock_windows(lines, size=size, keyed_gap=keyed_gap, global_gap=global_gap)
    writer = fired.writeStream.outputMode("append").format("parquet").option("path", output)
    run_until_drained(writer, checkpoint, trigger)
