"""Keys that any two similar sets share, made of their rarest members.

If two sets overlap enough, the first few members of each, in one common order, overlap too.  With
rare members first, sets that differ from a common template by their own edits share no key, so
large families of texts that are alike, but not alike enough, give few candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.words import mix, shingles, slices, word_hashes

CELLS_BITS = 18
#: Sets are keyed for partners of each size class; a class spans sizes up to this factor apart.
CLASS_WIDTH = 1.04


def _size_class(size: float) -> int:
    return math.floor(math.log(size) / math.log(CLASS_WIDTH) + 1e-9)


def prefix_keys(hashes: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a set of hashes, the side it takes in each, and how many members follow, this one counted.

    Two sets with a Jaccard similarity of ``threshold`` share at least one key, in which they take
    opposite sides: -1 and 1 for the class of smaller and of larger sets, or both 0 within a class.
    ``counts`` gives the order: how many hashes fall into each of ``2**CELLS_BITS`` cells.
    """
    size, keys, sides = len(hashes), [], []
    if not size:
        return hashes, hashes.astype(np.int8), hashes.astype(np.int64)
    ordered = hashes[np.lexsort((hashes, counts[hashes >> np.uint64(64 - CELLS_BITS)]))]
    own = _size_class(size)
    for other in range(_size_class(max(1, size * threshold)) - 1, _size_class(size / threshold) + 2):
        partner = max(CLASS_WIDTH**other, size * threshold)
        shared = math.ceil(threshold / (1 + threshold) * (size + partner) - 1e-6)
        classes = np.uint64(min(own, other) + 2 << 32 | max(own, other) + 2)
        keys.append(mix(ordered[: max(0, size - shared + 1)] ^ mix(classes)))
        sides.append(np.full(len(keys[-1]), np.sign(own - other), np.int8))
    return np.concatenate(keys), np.concatenate(sides), np.concatenate([size - np.arange(len(k)) for k in keys])


def keyed_by_rare_prefixes(documents: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """``key, side, left, size, doc_id, component`` for the shingle sets of ``documents``.

    ``documents`` has ``doc_id, component, text``.  ``left`` counts the members of the set from this
    key on, in the common order: the first key that two sets share bounds their overlap by it.
    """

    def sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        words, first = word_hashes(part.column("text"))
        return (np.unique(shingles(words[a:b], shingle_words)) for a, b in zip(first[:-1], first[1:]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELLS_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for found in sets(part):
                    np.add.at(total, found >> np.uint64(64 - CELLS_BITS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    counts = np.zeros(1 << CELLS_BITS, np.int64)
    cells = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, sides, left = zip(*(prefix_keys(found, shared.value, threshold) for found in sets(part)))
                sizes = np.repeat([n[0] if len(n) else 0 for n in left], [len(k) for k in keys])
                owner = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (sides, left)), pa.array(sizes), part.column("doc_id").take(owner), part.column("component").take(owner)],
                    ["key", "side", "left", "size", "doc_id", "component"],
                )

    return documents.select("doc_id", "component", "text").mapInArrow(run, "key long, side byte, left long, size long, doc_id long, component long")
