"""Per-word totals kept in a state store that can start from a saved table.

Words are grouped by a fixed hash bucket, and each bucket keeps the totals of its words as one value:
the store is asked once per bucket and micro-batch, not once per word.  The store is RocksDB, which keeps
state larger than memory on local disk and uploads only changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from feedtally.operators.counting import keyed_sum
from feedtally.operators.text import tokenize, unique_rows
from feedtally.sources.outputs import written
from feedtally.streaming.jobs import LINE_ORDER, RUNNING_LINE, run_available_now
from feedtally.streaming.lines import DEFAULT_DELAY, line_stream, real_lines, token_stream
from feedtally.streaming.state import STATE_BUCKETS, add_up, dealt_out, hash_bucket, packed, packed_schema, unpacked

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RunningTotals(StatefulProcessor):
    """Every token with its word's stored total so far, in packed form."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("totals", "words array<string>, totals array<long>")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        row = initialState.iloc[0]
        self.stored.update((list(row["words"]), [int(n) for n in row["totals"]]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        tokens, stored = add_up(rows, self.stored.get() if self.stored.exists() else ([], []), "word", LINE_ORDER)
        self.stored.update(stored)
        yield packed(tokens[["line_id", "pos", "word", "total"]])


def save_word_totals(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write the number of tokens of every word in a bounded set of lines; copies of a line count once."""
    return written(keyed_sum(tokenize(unique_rows(lines, ["line_id", "line"])), "word"), output)


def stateful_word_count_from_totals(
    spark: SparkSession, totals: DataFrame, input_dir: str, output: str, checkpoint: str,
    delay: str = DEFAULT_DELAY, files_per_trigger: int = 1, buckets: int = STATE_BUCKETS,
) -> None:
    """The stateful word count of a line stream, each word starting from its row in ``totals``.

    ``totals`` (``word``, ``total``) counts earlier deliveries, which ``input_dir`` must not hold again.
    It fills the state when the checkpoint is new; later runs on the checkpoint keep their own totals.
    Every token of every non-null line is written with its word's total, earlier deliveries included.
    """
    tokens = token_stream(real_lines(line_stream(spark, input_dir, delay, files_per_trigger)), blank_filter=False)
    bucket = hash_bucket(F.col("word"), buckets).alias("bucket")
    saved = totals.groupBy(bucket).agg(F.collect_list("word").alias("words"), F.collect_list("total").alias("totals"))
    timed = tokens.withColumn("received_at", F.unix_micros("received_at"))
    running = unpacked(dealt_out(timed, "word", LINE_ORDER, buckets).transformWithStateInPandas(
        statefulProcessor=RunningTotals(), outputStructType=packed_schema(RUNNING_LINE), outputMode="Append", timeMode="None",
        initialState=saved.groupBy("bucket"),
    ))
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        run_available_now(running.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    finally:
        spark.conf.set(STORE, before)
