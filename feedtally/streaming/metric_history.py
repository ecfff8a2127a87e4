"""Histories of metrics kept from the stream of observations: rates by the minute, value summaries by the hour, recent samples."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.timecols import MICROS_PER_SECOND, seconds_of, time_bucket
from feedtally.plans.metrics import AS_OF, DECAY_ALPHA, RESERVOIR_SIZE, TICK_SECONDS, recent_sample, usable_points
from feedtally.sources.slices import SlicedTables
from feedtally.sources.tables import METRIC_POINTS, read_stream
from feedtally.streaming.jobs import run_available_now
from feedtally.streaming.sinks import latest_before, read_epochs, write_epoch

VALUE_KINDS = ("histogram", "timer")
HOUR = dt.timedelta(hours=1)

# ---------------------------------------------------------------- rates

#: ``first`` is the first observation's time in microseconds, ``started`` what the tick under way holds so far.
REPORT = (
    "report_at timestamp, name string, count long, mean_rate double, rate_1m double, rate_5m double, rate_15m double, "
    "first long, started long"
)
COUNTED = "name string, first long, tick long, slot long, n long"
PENDING = "name string, recorded_at timestamp"
TICK_US = TICK_SECONDS * MICROS_PER_SECOND
DECAY = np.exp(-TICK_SECONDS / (60.0 * np.array([1, 5, 15])))


def name_reports(last: int | None, upto: int, every: int):
    """Reports of one timer after ``last`` and up to ``upto``, from its last report and its new counts per tick."""

    def fn(state: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if len(state):
            at = state.iloc[0]
            first, total, started = int(at["first"]), int(at["count"]), int(at["started"])
            done, rates = (last - first) // TICK_US, at[["rate_1m", "rate_5m", "rate_15m"]].to_numpy(float)
            begin = last + every
        else:
            first, total, started, done, rates = int(counts["first"].iloc[0]), 0, 0, 0, np.zeros(3)
            begin = (first // every + 1) * every
        reports = np.arange(begin, upto + 1, every)
        ticks = counts.groupby("tick")["n"].sum()
        ticks = ticks.add(pd.Series({done: started}), fill_value=0).sort_index()
        arrived = counts.groupby("slot")["n"].sum().reindex(reports // every - 1, fill_value=0).to_numpy().cumsum() + total
        filled, sizes, at, rows = ticks.index.to_numpy("int64"), ticks.to_numpy(float), 0, []
        for report in reports:
            whole = (report - first) // TICK_US
            while at < len(filled) and filled[at] < whole:
                share = 1 if filled[at] == 0 else 1 - DECAY
                rates = rates * DECAY ** (filled[at] + 1 - done) + share * sizes[at] / TICK_SECONDS
                done, at = filled[at] + 1, at + 1
            rates, done = rates * DECAY ** (whole - done), whole
            rows.append(rates)
        out = pd.DataFrame(np.reshape(rows, (-1, 3)), columns=["rate_1m", "rate_5m", "rate_15m"])
        out["report_at"], out["count"] = pd.to_datetime(reports, unit="us", utc=True), arrived
        out["mean_rate"] = arrived / ((reports - first) / MICROS_PER_SECOND)
        out["name"], out["first"], out["started"] = (state if len(state) else counts)["name"].iloc[0], first, 0
        if len(out) and at < len(filled):  # only the tick that the last report falls into is left
            out.loc[out.index[-1], "started"] = int(sizes[at])
        return out[["report_at", "name", "count", "mean_rate", "rate_1m", "rate_5m", "rate_15m", "first", "started"]]

    return fn


def metric_rate_history_job(
    spark: SparkSession, input_dir: str, nodes: DataFrame, output: str, checkpoint: str,
    every: str = "1 minute", as_of: dt.datetime = AS_OF, files_per_trigger: int = 1,
) -> None:
    """Report each timer's count and rates at every multiple of ``every`` up to ``as_of``, also while it is idle.

    Observations must arrive in order of ``recorded_at``.  A report is written once, when one with a
    later time has arrived; an end marker (:func:`feedtally.streaming.lines.point_end_marker`) brings
    the reports up to ``as_of``.  Observations after the last report wait for the next micro-batch.
    Counts per five-second tick are summed in Spark; only they reach a timer's decaying rates.
    """
    step, end = int(seconds_of(every) * MICROS_PER_SECOND), int(as_of.timestamp() * MICROS_PER_SECOND)

    def report(batch: DataFrame, epoch: int) -> None:
        waiting = latest_before(spark, f"{output}/waiting", epoch, PENDING)
        before = latest_before(spark, f"{output}/reports", epoch, REPORT)
        last = before.agg(F.max(F.unix_micros("report_at"))).first()[0] if before is not None else None
        newest = batch.agg(F.max(F.unix_micros("recorded_at"))).first()[0]
        timers = usable_points(batch, nodes).where("kind = 'timer' and point_id is not null").select("name", "recorded_at")
        points = timers if waiting is None else timers.unionAll(waiting)
        upto = min(newest if newest is not None else 0, end) // step * step
        if last is not None and upto <= last:
            write_epoch(points, f"{output}/waiting", epoch)
            return
        time = F.unix_micros("recorded_at")
        ready = points.where(time < upto)
        write_epoch(points.where(time >= upto), f"{output}/waiting", epoch)
        state = spark.createDataFrame([], REPORT) if before is None else before.where(F.unix_micros("report_at") == last)
        firsts = ready.groupBy("name").agg(F.min(time).alias("earliest")).join(state.select("name", "first"), "name", "left")
        firsts = firsts.select("name", F.coalesce("first", "earliest").alias("first"))
        tick, slot = F.floor((time - F.col("first")) / TICK_US), F.floor(time / step)
        counts = ready.join(firsts, "name").groupBy("name", "first", tick.alias("tick"), slot.alias("slot")).agg(F.count("*").alias("n"))
        reports = state.groupBy("name").cogroup(counts.groupBy("name")).applyInPandas(name_reports(last, upto, step), REPORT)
        write_epoch(reports, f"{output}/reports", epoch)

    run_available_now(read_stream(spark, input_dir, METRIC_POINTS, files_per_trigger).writeStream.foreachBatch(report), checkpoint)


def read_metric_rates(spark: SparkSession, output: str) -> DataFrame:
    """Every report; rates that have all but faded are 0."""
    faded = {rate: F.when(F.col(rate) >= 1e-9, F.col(rate)).otherwise(0.0) for rate in ("rate_1m", "rate_5m", "rate_15m")}
    return read_epochs(spark, f"{output}/reports", REPORT).withColumns(faded).drop("first", "started", "epoch")


# ---------------------------------------------------------------- value summaries

#: A sketch of this size misses the rank of a percentile by about 0.2 % of the values.
SKETCH_SIZE = 1600
SUMMARY = "slice long, name string, kind string, count long, min long, max long, sketch binary"


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys, "name", "kind").agg(
        F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )


def metric_quantile_history_job(
    spark: SparkSession, input_dir: str, nodes: DataFrame, table: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Keep one summary of the values of every histogram and timer per UTC hour, adding late observations to theirs."""
    tables = SlicedTables(spark, table, summaries=SUMMARY)

    def add(batch: DataFrame, epoch: int) -> None:
        delivery = f"{checkpoint}#{epoch}"
        if tables.holds(delivery):
            return
        points = usable_points(batch, nodes).where(F.col("kind").isin(*VALUE_KINDS))
        hour = time_bucket(F.col("recorded_at"), HOUR.total_seconds()).alias("slice")
        new = points.groupBy(hour, "name", "kind").agg(
            F.count("*").alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
            F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"),
        )
        hours = [r[0] for r in points.select(hour).distinct().collect()]
        tables.replace(delivery, summaries=(_merged(tables.read("summaries", hours).unionAll(new), "slice"), hours))

    run_available_now(read_stream(spark, input_dir, METRIC_POINTS, files_per_trigger).writeStream.foreachBatch(add), checkpoint)


def read_metric_quantiles(spark: SparkSession, table: str, ranges: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Count, extremes and percentiles of each metric in each range of whole hours (the end is not included)."""
    hours = [(start, end, h) for start, end in ranges for h in range(int(start.timestamp()) // 3600, int(end.timestamp()) // 3600)]
    wanted = spark.createDataFrame(hours, "range_start timestamp, range_end timestamp, slice long")
    summaries = SlicedTables(spark, table, summaries=SUMMARY).read("summaries", {h for *_, h in hours})
    merged = _merged(summaries.join(F.broadcast(wanted), "slice"), "range_start", "range_end")
    quantiles = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))}
    return merged.withColumns(quantiles).drop("sketch")


# ---------------------------------------------------------------- recent samples

SAMPLE = "point_id long, name string, kind string, recorded_at timestamp, value long"


def metric_recent_sample_job(
    spark: SparkSession, input_dir: str, nodes: DataFrame, table: str, checkpoint: str,
    size: int = RESERVOIR_SIZE, decay: float = DECAY_ALPHA, files_per_trigger: int = 1,
) -> None:
    """Keep a random sample of ``size`` mostly recent values of every histogram and timer.

    A new delivery is merged with the stored sample alone.  The draw depends on the observation, so the
    order of deliveries doesn't matter, and a repeated one changes nothing.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        points = usable_points(batch, nodes).where(F.col("kind").isin(*VALUE_KINDS)).select(*SAMPLE_COLUMNS)
        before = latest_before(spark, table, epoch, SAMPLE)
        merged = points if before is None else points.unionAll(before).distinct()
        write_epoch(recent_sample(merged, size, decay).select(*SAMPLE_COLUMNS), table, epoch)

    run_available_now(read_stream(spark, input_dir, METRIC_POINTS, files_per_trigger).writeStream.foreachBatch(merge), checkpoint)


SAMPLE_COLUMNS = [column.split()[0] for column in SAMPLE.split(", ")]


def read_recent_sample(spark: SparkSession, table: str) -> DataFrame:
    """The sample after the last delivery."""
    newest = latest_before(spark, table, sys.maxsize, SAMPLE)
    return spark.createDataFrame([], SAMPLE) if newest is None else newest
