"""Metric roll-ups over recorded observations ``(recorded_at, node_id, name, kind, value)``.

Observations count only when their node has metrics enabled and their value is
not null.  Counters sum increments; histograms and timers report exact
distributions (nearest-rank percentiles over all values); timers add a mean
rate and exponentially weighted 1, 5 and 15-minute rates.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions.timecols import MICROS_PER_SECOND, floor_time, seconds_of
from feedtally.operators.distribution import PERCENTILES, distribution
from feedtally.operators.joins import broadcast_if_small
from feedtally.sources.outputs import written
from feedtally.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
TICK_SECONDS = 5
NODE_LIMIT = 100_000
KINDS = ("counter", "histogram", "timer")


def nodes(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, root, "node_settings"), NODE_LIMIT)


def recorded_points(spark: SparkSession, root: str) -> DataFrame:
    """Observations of enabled nodes with a value, tagged with the node's host."""
    return usable_points(read_table(spark, root, "metric_points"), read_table(spark, root, "node_settings"))


def usable_points(points: DataFrame, node_table: DataFrame) -> DataFrame:
    """Those of ``points`` that have a value and come from an enabled node, tagged with the node's host."""
    enabled = broadcast_if_small(node_table, NODE_LIMIT).where(F.col("metrics_enabled")).select("node_id", "host")
    return points.where(F.col("value").isNotNull()).join(enabled, "node_id")


def _as_of_micros(as_of: dt.datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(round(as_of.timestamp() * 1_000_000))


def counters(points: DataFrame, keys=("name",)) -> DataFrame:
    return points.where(F.col("kind") == "counter").groupBy(*keys).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("observations")
    )


def metric_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counter totals per name."""
    return counters(recorded_points(spark, root))


def metric_counters_by_node(spark: SparkSession, root: str) -> DataFrame:
    """Counter totals per node host and name."""
    return counters(recorded_points(spark, root), ("host", "name"))


def metric_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Exact size distribution per histogram name."""
    points = recorded_points(spark, root).where(F.col("kind") == "histogram")
    return distribution(points, ["name"], "value")


def mean_rates(points: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per name: observations per second from its first observation to ``as_of``."""
    span = (F.lit(_as_of_micros(as_of)) - F.unix_micros(F.min("recorded_at"))) / 1_000_000
    return points.groupBy("name").agg(
        F.when(span > 0, F.count(F.lit(1)) / span).otherwise(F.lit(0.0)).alias("mean_rate")
    )


def metric_timers(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Exact latency distribution and mean rate per timer name."""
    points = recorded_points(spark, root).where(F.col("kind") == "timer")
    return distribution(points, ["name"], "value").join(mean_rates(points, as_of), "name")


def moving_rates(points: DataFrame, as_of: dt.datetime = AS_OF, minutes=(1, 5, 15)) -> DataFrame:
    """Exponentially weighted moving rates per name, as a meter ticking every 5 s reports them at ``as_of``.

    With ``T`` whole ticks from the name's first observation to ``as_of`` and
    ``r_i`` the observations of tick ``i`` per second, the rate for ``m``
    minutes is ``r_0 (1-a)^(T-1) + sum_{1<=i<T} a r_i (1-a)^(T-1-i)`` with
    ``a = 1 - exp(-5 / (60 m))``.  Empty ticks add nothing, so this is a
    grouped sum over (name, tick) counts.
    """
    tick_us = TICK_SECONDS * 1_000_000
    first = points.groupBy("name").agg(F.min("recorded_at").alias("__first"))
    first = first.withColumn(
        "__T",
        F.greatest(F.floor((F.lit(_as_of_micros(as_of)) - F.unix_micros("__first")) / tick_us), F.lit(0)),
    )
    ticks = (
        points.join(first, "name")
        .withColumn("__tick", F.floor((F.unix_micros("recorded_at") - F.unix_micros("__first")) / tick_us))
        .where(F.col("__tick") < F.col("__T"))
        .groupBy("name", "__T", "__tick")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    terms = []
    for m in minutes:
        a = 1.0 - math.exp(-TICK_SECONDS / (60.0 * m))
        rate = F.col("__c") / TICK_SECONDS
        decay = F.pow(F.lit(1.0 - a), F.col("__T") - 1 - F.col("__tick"))
        term = F.when(F.col("__tick") == 0, rate * decay).otherwise(F.lit(a) * rate * decay)
        terms.append(F.sum(term).alias(f"rate_{m}m"))
    rates = ticks.groupBy("name").agg(*terms)
    return first.select("name").join(rates, "name", "left").select(
        "name", *[F.coalesce(F.col(f"rate_{m}m"), F.lit(0.0)).alias(f"rate_{m}m") for m in minutes]
    )


def metric_timer_rates(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """1, 5 and 15-minute moving rates per timer name."""
    points = recorded_points(spark, root).where(F.col("kind") == "timer")
    return moving_rates(points, as_of)


def metric_kind_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names recorded under two or more kinds, one row per (name, kind)."""
    per_kind = recorded_points(spark, root).groupBy("name", "kind").agg(
        F.count(F.lit(1)).alias("observations"), F.min("recorded_at").alias("first_seen")
    )
    kinds = F.count(F.lit(1)).over(Window.partitionBy("name"))
    return per_kind.withColumn("__kinds", kinds).where(F.col("__kinds") >= 2).drop("__kinds")


def metric_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC minute, name and kind: observations, sum, minimum and maximum."""
    points = recorded_points(spark, root)
    return points.groupBy(floor_time(F.col("recorded_at"), 60).alias("minute"), "name", "kind").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def metric_scheduled_reports_job(
    spark: SparkSession, root: str, every: str = "1 hour", as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Running count of every metric of every node at each multiple of ``every`` up to ``as_of``.

    A report covers what was recorded before it.  Once seen, a metric stays in every later report;
    ``added`` is what it gained since the one before.  Counters count their values, others observations.
    """
    step, end = int(round(seconds_of(every) * MICROS_PER_SECOND)), _as_of_micros(as_of)
    report = (F.floor(F.unix_micros("recorded_at") / step) + 1) * step
    gains = recorded_points(spark, root).withColumn("__at", report).where(F.col("__at") <= end).groupBy(
        "node_id", "host", "name", "kind", "__at"
    ).agg(F.sum(F.when(F.col("kind") == "counter", F.col("value")).otherwise(1)).alias("__gain"))
    by_metric = Window.partitionBy("node_id", "host", "name", "kind").orderBy("__at")
    until = F.coalesce(F.lead("__at").over(by_metric) - step, F.lit(end))
    spans = gains.select("*", F.sum("__gain").over(by_metric).alias("count"), until.alias("__until"))
    reports = spans.withColumn("__report", F.explode(F.sequence("__at", "__until", F.lit(step).cast("long"))))
    return reports.select(
        F.timestamp_micros("__report").alias("report_at"), "node_id", "host", "name", "kind", "count",
        F.when(F.col("__report") == F.col("__at"), F.col("__gain")).otherwise(0).alias("added"),
    )


def point_problems(points: DataFrame, node_table: DataFrame) -> DataFrame:
    """Add ``reason`` (first match wins) and ``valid`` to raw observations."""
    joined = points.join(
        node_table.select("node_id", F.col("metrics_enabled").alias("__enabled"), F.lit(True).alias("__known")),
        "node_id",
        "left",
    )
    reason = (
        F.when(F.col("__known") & ~F.col("__enabled"), F.lit("node_disabled"))
        .when(F.col("__known").isNull(), F.lit("unknown_node"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("kind").isin(*KINDS), F.lit("unknown_kind"))
    )
    return joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop(
        "__enabled", "__known"
    )


def metric_points_validate(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the observations to ``output``, usable and quarantined ones apart; return each one's validity and reason.

    ``output/valid=true`` is the clean table, ``output/valid=false`` the quarantine.
    """
    checked = point_problems(read_table(spark, root, "metric_points"), nodes(spark, root))
    return written(checked, output, "valid").select("point_id", "valid", "reason")


def metric_snapshot(points: DataFrame, as_of: dt.datetime = AS_OF, enabled: bool = True) -> DataFrame:
    """All metrics by (name, kind) as a registry snapshot exposes them."""
    stats_cols = ["count", "min", "max", "mean", "stddev", *PERCENTILES]
    timer_cols = ["mean_rate", "rate_1m", "rate_5m", "rate_15m"]
    counter_rows = counters(points).select(
        "name", F.lit("counter").alias("kind"), "total",
        *[F.lit(None).cast(t).alias(c) for c, t in _STAT_TYPES.items()],
        *[F.lit(None).cast("double").alias(c) for c in timer_cols],
    )
    timers = points.where(F.col("kind") == "timer")
    rates = mean_rates(timers, as_of).join(moving_rates(timers, as_of), "name").withColumn("kind", F.lit("timer"))
    value_rows = (
        distribution(points.where(F.col("kind").isin("histogram", "timer")), ["name", "kind"], "value")
        .join(rates, ["name", "kind"], "left")
        .select("name", "kind", F.lit(None).cast("long").alias("total"), *stats_cols, *timer_cols)
    )
    out = counter_rows.unionByName(value_rows)
    return out if enabled else out.where(F.lit(False))


_STAT_TYPES = {
    "count": "long", "min": "long", "max": "long", "mean": "double", "stddev": "double",
    **{p: "long" for p in PERCENTILES},
}


def metric_snapshot_job(
    spark: SparkSession, root: str, enabled: bool = True, as_of: dt.datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the registry snapshot of all metrics to ``output`` and return it; empty when metrics are disabled.

    The usable observations are written once, because counts, distributions and rates all read them.
    """
    points = written(recorded_points(spark, root).select("name", "kind", "recorded_at", "value"))
    return written(metric_snapshot(points, as_of, enabled), output)


def approx_metric_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """p50, p95 and p99 per histogram and timer name with rank error about 1/``accuracy``.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory stays
    bounded for names with very many observations.
    """
    points = recorded_points(spark, root).where(F.col("kind").isin("histogram", "timer"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return points.groupBy("name", "kind").agg(F.count(F.lit(1)).alias("count"), q.alias("__q")).select(
        "name", "kind", "count",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"),
    )


# Sampling parameters of an exponentially decaying reservoir.
RESERVOIR_SIZE = 1028
DECAY_ALPHA = 0.015
SALTS = 64


def _uniform(seed_col: Column, seed: int) -> Column:
    """A deterministic uniform number in (0, 1] per row, from a 64-bit hash."""
    h = F.xxhash64(seed_col, F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)) + 1) / float(1 << 53)


def recent_sample(points: DataFrame, size: int = RESERVOIR_SIZE, alpha: float = DECAY_ALPHA, seed: int = 17) -> DataFrame:
    """The ``size`` observations of highest priority (column ``__prio``) of every (name, kind).

    The priority depends on the observation alone, so the sample of several samples is the sample of
    all their observations.  Each of ``SALTS`` parts of a name is cut down first.
    """
    t = F.unix_micros("recorded_at") / 1_000_000.0
    keyed = points.withColumns({
        "__prio": F.lit(alpha) * t - F.log(_uniform(F.col("point_id"), seed)),
        "__salt": F.pmod(F.xxhash64("point_id"), F.lit(SALTS)),
    })
    for keys in (["name", "kind", "__salt"], ["name", "kind"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("__prio"), "point_id"))
        keyed = keyed.withColumn("__rank", rank).where(F.col("__rank") <= size)
    return keyed.drop("__rank", "__salt")


def metric_sampled_quantiles(
    spark: SparkSession,
    root: str,
    size: int = RESERVOIR_SIZE,
    alpha: float = DECAY_ALPHA,
    seed: int = 17,
) -> DataFrame:
    """Percentiles from a forward-decaying priority sample of about ``size`` values per (name, kind).

    Each observation gets the priority ``exp(alpha * t) / u`` (``u`` uniform in
    (0, 1], from a hash of ``point_id``); each (name, kind) keeps its ``size``
    highest priorities.  They are picked from the highest of each of ``SALTS``
    parts, so a hot name is sorted in many tasks.
    Quantiles are read off the sample sorted by value, each value weighted by
    ``exp(alpha * t)``: ``pq`` is the value at the last position whose share of
    the weight before it is at most ``q``.
    """
    points = recorded_points(spark, root).where(F.col("kind").isin("histogram", "timer"))
    sample = recent_sample(points, size, alpha, seed).withColumn("__t", F.unix_micros("recorded_at") / 1_000_000.0)
    newest = F.max("__t").over(Window.partitionBy("name", "kind"))
    weighted = sample.withColumn("__w", F.exp(F.lit(alpha) * (F.col("__t") - newest)))
    by_value = Window.partitionBy("name", "kind").orderBy("value", "__prio").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shares = weighted.withColumn(
        "__before", F.coalesce(F.sum("__w").over(by_value), F.lit(0.0)) / F.sum("__w").over(Window.partitionBy("name", "kind"))
    )
    picks = [
        F.max(F.when(F.col("__before") <= q / 1000.0, F.struct("__before", "value")))["value"].alias(name)
        for name, q in PERCENTILES.items()
    ]
    return shares.groupBy("name", "kind").agg(
        F.count(F.lit(1)).alias("sample_size"),
        (F.sum(F.col("__w") * F.col("value")) / F.sum("__w")).alias("mean"),
        *picks,
    )


_KEPT = """(SELECT p.*, n.host FROM metric_points p JOIN node_settings n ON p.node_id = n.node_id
            WHERE n.metrics_enabled AND p.value IS NOT NULL)"""


def _dist_sql(kind: str) -> str:
    return f"""
WITH ranked AS (SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) AS r,
                       count(*) OVER (PARTITION BY name) AS n
                FROM {_KEPT} WHERE kind = '{kind}')
SELECT name, max(n)::BIGINT AS count, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_pop(value) AS stddev,
       max(value) FILTER (WHERE r = (n * 500 + 999) // 1000) AS p50,
       max(value) FILTER (WHERE r = (n * 750 + 999) // 1000) AS p75,
       max(value) FILTER (WHERE r = (n * 950 + 999) // 1000) AS p95,
       max(value) FILTER (WHERE r = (n * 980 + 999) // 1000) AS p98,
       max(value) FILTER (WHERE r = (n * 990 + 999) // 1000) AS p99,
       max(value) FILTER (WHERE r = (n * 999 + 999) // 1000) AS p999
FROM ranked GROUP BY name"""


METRIC_COUNTERS_SQL = f"""
SELECT name, sum(value)::BIGINT AS total, count(*)::BIGINT AS observations FROM {_KEPT} WHERE kind = 'counter' GROUP BY name"""

METRIC_COUNTERS_BY_NODE_SQL = f"""
SELECT host, name, sum(value)::BIGINT AS total, count(*)::BIGINT AS observations FROM {_KEPT}
WHERE kind = 'counter' GROUP BY host, name"""

METRIC_HISTOGRAMS_SQL = _dist_sql("histogram")

METRIC_TIMERS_SQL = f"""
WITH d AS ({_dist_sql('timer')}),
r AS (SELECT name, (epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00') - epoch_us(min(recorded_at))) / 1e6 AS span,
             count(*) AS n FROM {_KEPT} WHERE kind = 'timer' GROUP BY name)
SELECT d.*, CASE WHEN span > 0 THEN n / span ELSE 0 END AS mean_rate FROM d JOIN r USING (name)"""

METRIC_KIND_CONFLICTS_SQL = f"""
WITH per_kind AS (SELECT name, kind, count(*)::BIGINT AS observations, min(recorded_at) AS first_seen
                  FROM {_KEPT} GROUP BY name, kind)
SELECT * FROM per_kind WHERE name IN (SELECT name FROM per_kind GROUP BY name HAVING count(*) >= 2)"""

METRIC_MINUTE_ROLLUP_SQL = f"""
SELECT make_timestamp(epoch_us(recorded_at) // 60000000 * 60000000) AS minute, name, kind,
       count(*)::BIGINT AS observations, sum(value)::BIGINT AS total, min(value) AS min, max(value) AS max
FROM {_KEPT} GROUP BY ALL"""

METRIC_POINTS_VALIDATE_SQL = """
SELECT point_id, reason IS NULL AS valid, reason FROM (
  SELECT p.point_id,
         CASE WHEN n.node_id IS NOT NULL AND NOT n.metrics_enabled THEN 'node_disabled'
              WHEN n.node_id IS NULL THEN 'unknown_node'
              WHEN p.value IS NULL THEN 'null_value'
              WHEN p.kind NOT IN ('counter', 'histogram', 'timer') THEN 'unknown_kind' END AS reason
  FROM metric_points p LEFT JOIN node_settings n ON p.node_id = n.node_id)"""

METRIC_TIMER_RATES_SQL = f"""
WITH pts AS (SELECT * FROM {_KEPT} WHERE kind = 'timer'),
f AS (SELECT name, min(recorded_at) AS first FROM pts GROUP BY name),
g AS (SELECT name, greatest((epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00') - epoch_us(first)) // 5000000, 0) AS T,
             first FROM f),
ticks AS (SELECT p.name, g.T, (epoch_us(p.recorded_at) - epoch_us(g.first)) // 5000000 AS tick, count(*) AS c
          FROM pts p JOIN g USING (name) GROUP BY ALL),
terms AS (SELECT name, tick, T AS tt, c / 5.0 AS r,
                 1 - exp(-5 / 60.0) AS a1, 1 - exp(-5 / 300.0) AS a5, 1 - exp(-5 / 900.0) AS a15
          FROM ticks WHERE tick < T)
SELECT g.name,
  coalesce(sum(CASE WHEN tick = 0 THEN r * pow(1 - a1, tt - 1) ELSE a1 * r * pow(1 - a1, tt - 1 - tick) END), 0) AS rate_1m,
  coalesce(sum(CASE WHEN tick = 0 THEN r * pow(1 - a5, tt - 1) ELSE a5 * r * pow(1 - a5, tt - 1 - tick) END), 0) AS rate_5m,
  coalesce(sum(CASE WHEN tick = 0 THEN r * pow(1 - a15, tt - 1) ELSE a15 * r * pow(1 - a15, tt - 1 - tick) END), 0) AS rate_15m
FROM g LEFT JOIN terms USING (name) GROUP BY g.name"""


# The default schedule: every hour up to 2026-03-04 00:00 UTC.
METRIC_SCHEDULED_REPORTS_SQL = """
WITH kept AS (
  SELECT p.*, n.host FROM metric_points p JOIN node_settings n ON p.node_id = n.node_id
  WHERE n.metrics_enabled AND p.value IS NOT NULL),
gains AS (
  SELECT node_id, host, name, kind, epoch_us(recorded_at) // 3600000000 + 1 AS hour,
         sum(CASE WHEN kind = 'counter' THEN value ELSE 1 END) AS gain
  FROM kept GROUP BY ALL),
metrics AS (SELECT node_id, host, name, kind, min(hour) AS first_hour FROM gains GROUP BY ALL),
last AS (SELECT epoch_us(TIMESTAMP '2026-03-04 00:00:00') // 3600000000 AS hour),
due AS (SELECT m.*, unnest(range(m.first_hour, last.hour + 1)) AS hour FROM metrics m, last)
SELECT make_timestamp(d.hour * 3600000000) AS report_at, d.node_id, d.host, d.name, d.kind,
       sum(coalesce(g.gain, 0)) OVER (PARTITION BY d.node_id, d.host, d.name, d.kind ORDER BY d.hour)::BIGINT AS count,
       coalesce(g.gain, 0)::BIGINT AS added
FROM due d LEFT JOIN gains g ON g.hour = d.hour AND g.node_id = d.node_id AND g.host IS NOT DISTINCT FROM d.host
     AND g.name IS NOT DISTINCT FROM d.name AND g.kind IS NOT DISTINCT FROM d.kind"""
