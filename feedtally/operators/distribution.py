"""Exact distributions per group: extremes, moments and nearest-rank percentiles.

Percentiles are computed without gathering a group's values in memory: values
are first counted per (group, value) — a partial-aggregated shuffle — and a
running sum of those counts, ordered by value within the group, finds the
value at each rank.  The ordered pass holds one row per distinct value and is
sliced by value range, so a hot group is ranked in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.counting import running_total

# Percentiles reported by distribution(): output name -> q in thousandths.
PERCENTILES = {"p50": 500, "p75": 750, "p95": 950, "p98": 980, "p99": 990, "p999": 999}


def value_slice(value: Column, steps_per_octave: int = 16) -> Column:
    """A coarse slice of ``value`` that never decreases as ``value`` grows.

    ``sign(v) * floor(log2(|v| + 1) * steps)``: about a thousand slices over
    the whole 64-bit range, finer near zero, so even a group whose values are
    all close together spreads over several slices.
    """
    v = F.col(value).cast("double") if isinstance(value, str) else value.cast("double")
    return (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * steps_per_octave)).cast("long")


def nearest_rank(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: dict[str, int]
) -> DataFrame:
    """Per group, the ceil(q * count)-th smallest non-null ``value`` for each q (in thousandths).

    Values are counted per (group, value), then ranked by a running sum of
    those counts that is sliced by :func:`value_slice`, so no group's
    distinct values are ordered in a single task.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_total(
        counts, keys, [value], [value_slice(value)], weight="__c", total="__cum", key_total="__n"
    )
    picks = []
    for name, q in percentiles.items():
        rank = F.floor((F.col("__n") * q + 999) / 1000)
        hit = (F.col("__cum") - F.col("__c") < rank) & (F.col("__cum") >= rank)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*picks)


def distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, int] = PERCENTILES,
) -> DataFrame:
    """count, min, max, mean, population stddev and nearest-rank percentiles of ``value`` per group."""
    keys = list(keys)
    kept = df.where(F.col(value).isNotNull())
    stats = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"),
    )
    picks = nearest_rank(kept, keys, value, percentiles)
    picks = picks.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], *percentiles)
    # Null-safe key match: a null group (say, an unparsable path) is a group too.
    match = [F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    return stats.join(picks, match).select(*keys, "count", "min", "max", "mean", "stddev", *percentiles)
