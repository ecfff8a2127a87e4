"""Near-duplicate documents: HyperMinHash sketches, banding, and exact confirmation.

A document's shingles are spread over 128 buckets.  Each bucket keeps its smallest hash in two
bytes: the count of leading zeros and ten mantissa bits.  Documents whose registers agree in one
band are candidates; the Jaccard estimate of the two sketches, corrected for registers that
collide by chance, weeds candidates out, and the full shingle sets decide.

With bands of five registers, a pair at similarity 0.85 is missed by all 25 bands once in two
million times, and a pair at 0.8 once in sixty thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.components import components
from feedtally.llm.rare_prefixes import keyed_by_rare_prefixes
from feedtally.llm.scratch import saved
from feedtally.llm.words import mix, shingles, slices, word_hashes

REGISTERS = 128
MANTISSA_BITS = 10
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
EMPTY = np.uint16(0xFFFF)

_BUCKET_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)
#: For an empty bucket, the order in which the other buckets are asked for a value.
_LENDERS = np.argsort(mix(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, -1), axis=1).argsort(axis=1).astype(np.int16)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of 64-bit hashes, given in rising order."""
    first = np.searchsorted(hashes, _BUCKET_STARTS)
    filled = np.diff(np.append(first, len(hashes))) > 0
    lowest = hashes[first[filled]] << np.uint64(7) | np.uint64(1)
    zeros = np.uint64(64) - np.frexp(lowest.astype(np.float64))[1].astype(np.uint64)
    mantissa = (lowest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.full(REGISTERS, EMPTY)
    out[filled] = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; an empty bucket borrows from a filled one chosen by a fixed order."""
    filled = np.flatnonzero(sketch != EMPTY)
    lent = sketch.astype(np.uint64)
    if len(filled) < REGISTERS:
        empty = np.flatnonzero(sketch == EMPTY)
        lent[empty] = sketch[filled[_LENDERS[empty][:, filled].argmin(axis=1)]]
    rows = lent[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(65537) + rows[:, k])
    return keys


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates for rows of registers, and how many buckets each rests on.

    Unrelated sets agree in a register when both minima fall into the same leading-zero level and
    the same mantissa cell; the expected number of such registers is taken off the matches.
    """
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    same = ((a == b) & (a != EMPTY)).sum(axis=1)
    edges = np.append(2.0 ** -np.arange(0, 58), 0.0) / REGISTERS
    level_a, level_b = (np.diff(np.exp(np.outer(n, np.log1p(-edges))), axis=1) for n in (size_a, size_b))
    chance = REGISTERS * (level_a * level_b).sum(axis=1) / 2**MANTISSA_BITS
    return np.maximum(same - chance, 0) / np.maximum(used - chance, 1), used


def _sketcher(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = word_hashes(part.column("text"))
                sizes, sets, sketches, bands = [], [], [], []
                for start, end in zip(first[:-1], first[1:]):
                    found = np.unique(shingles(words[start:end], shingle_words))
                    sizes.append(len(found))
                    sets.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    sketch = registers(found) if len(found) else None
                    sketches.append(sketch.tobytes() if len(found) else None)
                    bands.append(band_keys(sketch).view(np.int64) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(sets, pa.binary()),
                        pa.array(sketches, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "registers", "bands"],
                )

    return run


def _likely(threshold: float):
    """Keep pairs whose estimate is within five standard errors of the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            sizes = (batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b"))
            estimate, used = estimated_jaccard(a, b, *sizes)
            keep = estimate + 5 * np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1)) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(shingle_words: int, percent: int):
    """Pairs whose full shingle sets reach the threshold; ``text_b`` repeats over neighbouring rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            for part in slices(batch, "text_a"):
                words, first = word_hashes(part.column("text_a"))
                keep = []
                for k, (start, end) in enumerate(zip(first[:-1], first[1:])):
                    a = np.unique(shingles(words[start:end], shingle_words))
                    if last is None or part.column("b")[k].as_py() != last:
                        last = part.column("b")[k].as_py()
                        known = np.unique(shingles(word_hashes(part.column("text_b").slice(k, 1))[0], shingle_words))
                    both = int(np.isin(a, known, assume_unique=True).sum())
                    keep.append(100 * both >= percent * (len(a) + len(known) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _across_components(keyed: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` on opposite sides of a key that lie in different components.

    Within a key only members outside its largest component look for partners, and only pairs whose
    sets can still overlap enough from this key on are made.
    """
    largest = (
        keyed.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"))
        .where("parts > 1").select("key", F.col("most.component").alias("largest"))
    )
    split = saved(keyed.join(largest, "key"))
    others = split.select(
        F.col("key").alias("_key"), (-F.col("side")).alias("_side"), F.col("left").alias("other_left"), F.col("size").alias("other_size"),
        F.col("doc_id").alias("other"), F.col("component").alias("other_component"),
    )
    enough = F.least("left", "other_left") + 1e-6 >= (F.col("size") + F.col("other_size")) * (threshold / (1 + threshold))
    return (
        split.where("component != largest")
        .join(others, (F.col("key") == F.col("_key")) & (F.col("side") == F.col("_side")) & (F.col("component") != F.col("other_component")) & enough)
        .select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``documents`` (columns ``doc_id``, ``text``; others are ignored):
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links) and
    ``kept`` (true for the document that stands for its group).

    - A text with fewer words than a shingle counts as one shingle.  Null, empty and blank texts
      have none, and are linked with nothing.
    - Rows that share a ``doc_id`` are looked up together.  A row without one gets a null
      ``component_id`` unless other documents have its shingles, and is kept only if it has none.
    - Documents with equal shingle sets are one class, compared once.

    Classes that share a band are linked in two rounds.  First each is compared with the smallest
    class in the band, which joins up large groups at a cost of one pair per member.  Then classes
    in bands that still hold several components are keyed by their rarest shingles
    (``rare_prefixes``), and compared where they share a key across components, so that no link
    between components is lost.
    """
    texts = documents.select("doc_id", "text")
    sketches = saved(
        texts.mapInArrow(
            _sketcher(shingle_words),
            "doc_id long, n_shingles long, set_id binary, registers binary, bands array<long>",
        )
    )
    classes = saved(
        sketches.where("doc_id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers", "bands")).alias("first"))
        .select("set_id", "first.*")
    )
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1"))
    members = saved(banded.join(shared.select("band", "b"), "band"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        sketch = classes.select("doc_id", "registers", F.col("n_shingles").alias("size"))
        likely = (
            pairs.join(sketch.toDF("a", "registers_a", "size_a"), "a")
            .join(sketch.toDF("b", "registers_b", "size_b"), "b")
            .mapInArrow(_likely(percent / 100), "a long, b long")
        )
        return saved(
            saved(likely)
            .join(texts.toDF("a", "text_a"), "a")
            .join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(_confirmed(shingle_words, percent), "a long, b long")
        )

    stars = saved(members.select(F.col("doc_id").alias("a"), "b").where("a != b").distinct())
    links = confirmed(stars)
    groups = components(links)

    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = saved(placed.join(split.select("band"), "band").select("doc_id", "component").distinct())
    keyed = saved(keyed_by_rare_prefixes(saved(texts.join(apart, "doc_id")), shingle_words, percent / 100))
    bridges = saved(_across_components(keyed, percent / 100).join(stars, ["a", "b"], "anti"))
    groups = components(links.unionByName(confirmed(bridges)))

    named = saved(
        classes.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
    )
