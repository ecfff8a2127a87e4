"""Keyed and global sums, and running totals that stay balanced under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def keyed_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    weight: str | None = None,
    total: str = "total",
    rows: str | None = None,
) -> DataFrame:
    """Sum ``weight`` (or count rows) per key, in 64 bits.

    Plans as partial aggregate -> exchange on the keys -> final aggregate, so
    a hot key costs one partial row per input partition, not one per record.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    aggs = [measure.alias(total)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def global_sum(df: DataFrame, weight: str | None = None, total: str = "total") -> DataFrame:
    """One row: the sum of ``weight`` (or the row count) over all rows, 0 when empty."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    return df.agg(F.coalesce(measure, F.lit(0)).cast("long").alias(total))


def _slice_offsets(per_slice: DataFrame, keys: list[str], slices: list[str], key_total: str | None = None) -> DataFrame:
    """Per (key, slice), the total of the key's earlier slices (``__offset``)."""
    totals = per_slice.groupBy(*keys, *slices).agg(F.sum("__slice_total").alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    every = [F.sum("__n").over(Window.partitionBy(*keys)).alias(key_total)] if key_total else []
    return totals.select(*keys, *slices, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"), *every)


def running_total(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column],
    slices: Sequence[Column],
    weight: str | None = None,
    total: str = "total",
    key_total: str | None = None,
) -> DataFrame:
    """Per key, the sum of ``weight`` over the rows up to and including each row.

    ``order_by`` must order each key's rows totally.  ``slices`` are columns,
    from coarse to fine, that together never decrease along ``order_by`` (for
    example a range of delivery batches, the batch and a time bucket).  Each
    (key, slice) is ordered in its own task and offset by the totals of the
    key's earlier slices, so a key holding a third of all rows is still spread
    over as many tasks as it has slices.  The offsets are summed in two levels,
    over the coarse slices and inside each of them, so that no task orders all
    the fine slices of a key either.  With ``key_total`` each row also gets its
    key's sum over all rows.
    """
    keys = _cols(keys)
    slice_names = [f"__slice{i}" for i in range(len(slices))]
    sliced = df.select("*", *[s.alias(n) for s, n in zip(slices, slice_names)])
    part = keys + slice_names
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")

    per_slice = sliced.groupBy(*part).agg(F.sum(w).alias("__slice_total"))
    offsets = _slice_offsets(per_slice, keys, slice_names[:1], key_total)
    if len(slices) > 1:
        coarse = [F.col(c).alias(f"__c{i}") for i, c in enumerate(part[: len(keys) + 1])]
        before = offsets.select(*coarse, F.col("__offset").alias("__before"), *([key_total] if key_total else []))
        inside = _slice_offsets(per_slice, keys + slice_names[:1], slice_names[1:])
        same = [F.col(c).eqNullSafe(F.col(f"__c{i}")) for i, c in enumerate(part[: len(keys) + 1])]
        offsets = inside.join(before, same).withColumn("__offset", F.col("__offset") + F.col("__before"))
    within = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A null-safe match infers no not-null filter on one side only, so both
    # sides keep the same plan below the aggregate and share one shuffle.
    renamed = offsets.select(
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(part)], "__offset", *([key_total] if key_total else [])
    )
    match = [F.col(c).eqNullSafe(F.col(f"__o{i}")) for i, c in enumerate(part)]
    return (
        sliced.join(renamed, match, "inner")
        .withColumn(total, F.col("__offset") + F.sum(w).over(within))
        .drop("__offset", *slice_names, *[f"__o{i}" for i in range(len(part))])
    )


def row_numbers(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column],
    slices: Sequence[Column],
    number: str = "r",
) -> DataFrame:
    """Per key, the 1-based position of each row along ``order_by``; skew-safe like :func:`running_total`."""
    return running_total(df, keys, order_by, slices, weight=None, total=number)
