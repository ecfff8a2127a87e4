"""Importance resampling: draw documents whose n-grams look like those of a target text collection.

Every run of one to three words is a feature, hashed into a fixed number of buckets by its CRC-32.
A bucket's gain is the log ratio of its share in the target texts to its share in the documents.  A
document's weight is the sum of gains over its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, in proportion to ``exp(weight)``.

Features are found by one overlapped regular-expression scan over each text, after its separators
have been collapsed to single spaces.  Bucket numbers are stored once, two bytes a feature, so that
the corpus totals and the weights need no second scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved
from feedtally.llm.words import slices

BUCKETS = 10_000

_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: At every word's start: the runs of one, two and three words that begin there.
_RUNS = regex.compile(rb"(?<![^ ])(?:(([^ ]++) [^ ]++) [^ ]++|([^ ]++) [^ ]++|[^ ]++)(?![^ ])")


def feature_buckets(text: str) -> np.ndarray:
    """The bucket of every run of one to three consecutive words, in no set order."""
    plain = _SEPARATORS.sub(b" ", text.encode().lower()).strip(b" ")
    hashes = (
        crc32(run)
        for found in _RUNS.finditer(plain, overlapped=True)
        for run in found.group(0, 1, 2, 3)
        if run is not None
    )
    return (np.fromiter(hashes, np.uint32) % BUCKETS).astype("<u2")


def bucketed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``n_features`` and ``features`` (two bytes a feature) in place of ``text``."""
    kept = texts.drop("text")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [feature_buckets(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(name) for name in names),
                        pa.array([len(f) for f in found], pa.int64()),
                        pa.array([f.tobytes() for f in found], pa.binary()),
                    ],
                    [*names, "n_features", "features"],
                )

    schema = kept.withColumns({"n_features": F.lit(0).cast("long"), "features": F.lit(b"")}).schema
    return texts.select(*names, "text").mapInArrow(run, schema)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share, rounded down."""
    ratio = (target + 1.0) * (documents.sum() + BUCKETS) / ((documents + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``features`` with the sum of gains as ``weight`` in place of the features."""
    kept = features.drop("features")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gain[np.frombuffer(row.as_buffer(), "<u2")].sum()) for row in batch.column("features")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(sums, pa.int64())], [*names, "weight"]
            )

    schema = kept.withColumn("weight", F.lit(0).cast("long")).schema
    return features.select(*names, "features").mapInArrow(run, schema)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and ``doc_id`` alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with a ``number`` that counts them from 1 in the given order over the whole table.

    Rows are dealt into ranges of that order, each numbered on its own and moved up by the size of the
    ranges before it.
    """
    ranges = saved(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = ranges.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranges.join(before, "part").withColumn("number", F.col("before") + within).drop("part", "before")


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, by likeness to ``target``.

    ``documents`` has ``doc_id`` and ``text``; ``target`` has ``text``.  Returns one row per document
    row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 is drawn first; null when
    not drawn).  Null and wordless texts have no features and weight 0.  Equal scores are ranked by
    ``doc_id``; rows that repeat one are ranked one after the other.  A null ``doc_id`` has no score
    and comes last.
    """
    features = saved(bucketed(documents.select("doc_id", "text")))
    gain = gains(bucket_counts(features), bucket_counts(bucketed(target.select("text"))))
    # n words start n runs of one word, n - 1 of two and n - 2 of three.
    eligible = F.col("n_features") >= max(3 * min_words - 3, min(min_words, 1))
    scored = saved(weighted(features, gain).withColumns({"score": F.col("weight") + gumbel_noise(seed), "eligible": eligible}))
    draws = scored.where("eligible").count() * percent // 100
    ranked = numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") <= draws, F.col("number")).alias("rank"))
