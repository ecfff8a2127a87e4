"""Benchmark items that reappear in documents, found up to a bounded edit distance.

Items and documents are compared as word sequences.  A CGK random walk copies a sequence into a
longer string: at each step one random bit per (step, word) says whether to move on, so that two
sequences few edits apart fall back into step and differ in few positions.  Sampling positions of
these strings and comparing the samples is then a locality-sensitive hash for edit distance, and
Sellers' algorithm decides on the words themselves.

Walks start only where a match can lie.  An item of ``n`` words with at most ``k`` edits, cut into
``k + 1`` pieces, keeps one piece whole, so windows are placed around exact copies of such pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedtally.llm.words import hash_spans, mix, shingles, slices, text_bytes, word_spans

WALKS = 16
SAMPLES = 16
SAMPLE_SIZE = 2
STRETCH = 3
BLOCK_ITEMS = 20_000

_PUNCTUATION = np.arange(256, dtype=np.uint8)
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without regard to A-Z case and ASCII punctuation, and each text's first word."""
    data, offsets = text_bytes(column)
    data = _PUNCTUATION[data]
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def embed(windows: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of rows of word hashes (0 pads) by the random walk number ``walk``."""
    rows, length = windows.shape
    padded = np.column_stack([windows, np.zeros(rows, np.uint64)])
    at, out = np.zeros(rows, np.int64), np.empty((rows, STRETCH * length), np.uint64)
    for step in range(STRETCH * length):
        symbol = padded[np.arange(rows), at]
        out[:, step] = symbol
        moves = mix(symbol ^ np.uint64((walk << 32 | step) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(63)
        at = np.minimum(at + moves.astype(np.int64), length)
    return out


def collides(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which item-sized windows share a bit sample with the item under one of the walks.

    Steps after the end of a walk agree in all strings and so do not count.
    """
    found = np.zeros(len(windows), bool)
    for walk in range(WALKS):
        strings = embed(np.vstack([item[None, :], windows[~found]]), walk)
        picks = np.random.default_rng(walk).integers(0, strings.shape[1], (SAMPLES, SAMPLE_SIZE))
        hit = np.zeros(len(strings) - 1, bool)
        for pick in picks:
            hit |= ((strings[1:, pick] == strings[0, pick]) & (strings[0, pick] != 0)).all(axis=1)
        found[np.flatnonzero(~found)[hit]] = True
        if found.all():
            break
    return found


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least edits that turn the item into some run of ``words``, and where that run ends."""
    row = np.zeros(len(words) + 1, np.int64)
    steps = np.arange(len(words) + 1)
    for n, symbol in enumerate(item, 1):
        change = np.append(n, np.minimum(row[:-1] + (words != symbol), row[1:] + 1))
        row = np.minimum.accumulate(change - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class Items(NamedTuple):
    """A block of benchmark items, with the pieces that a match must keep whole."""

    ids: list[int]
    words: list[np.ndarray]
    edits: list[int]
    #: By number of words, then by hash: the items with this piece, and where it stands in them.
    pieces: dict[int, dict[int, list[tuple[int, int]]]]

    @classmethod
    def cut(cls, ids: list[int], words: list[np.ndarray], similarity: float) -> Items:
        most = [int(len(w) * (1 - similarity) + 1e-9) for w in words]
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item, (sequence, edits) in enumerate(zip(words, most)):
            width = len(sequence) // (edits + 1)
            for at in range(0, width * (edits + 1), width) if width else ():
                pieces[width][int(shingles(sequence[at : at + width], width)[0])].append((item, at))
        return cls(ids, words, most, {width: dict(found) for width, found in pieces.items()})

    def find(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, end)`` for every text and item that match; ``end`` is a word number."""
        around: dict[tuple[int, int], set[int]] = defaultdict(set)
        for width, pieces in self.pieces.items():
            if len(words) < width:
                continue
            runs, wanted = shingles(words, width), np.array(sorted(pieces), np.uint64)
            likely = np.zeros(1 << 16, bool)
            likely[wanted >> np.uint64(48)] = True
            at = np.flatnonzero(likely[runs >> np.uint64(48)])
            at = at[wanted[np.minimum(np.searchsorted(wanted, runs[at]), len(wanted) - 1)] == runs[at]]
            text = np.searchsorted(first, at, side="right") - 1
            whole = at + width <= first[text + 1]
            for position, owner in zip(at[whole].tolist(), text[whole].tolist()):
                for item, offset in pieces[int(runs[position])]:
                    around[owner, item].add(position - offset)
        for (owner, item), starts in around.items():
            sequence, edits = self.words[item], self.edits[item]
            low, high = int(first[owner]), int(first[owner + 1])
            text = np.concatenate([words[low:high], np.zeros(len(sequence), np.uint64)])
            places = sorted({p - low for s in starts for p in range(s - edits, s + edits + 1) if low <= p < high})
            if not places:
                continue
            windows = text[np.add.outer(places, np.arange(len(sequence)))]
            close = np.array(places)[collides(sequence, windows)]
            if len(close):
                yield from self._verified(owner, item, words[low:high], close)

    def _verified(self, owner: int, item: int, words: np.ndarray, close: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        sequence, edits = self.words[item], self.edits[item]
        best = None
        for run in np.split(close, np.flatnonzero(np.diff(close) > len(sequence)) + 1):
            start = max(0, int(run[0]) - edits)
            found, end = best_match(sequence, words[start : int(run[-1]) + len(sequence) + edits])
            if best is None or found < best[0]:
                best = found, start + end
        if best and best[0] <= edits:
            yield owner, item, *best


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item with at most ``1 - similarity`` edits per item word.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns
    one row per document row and item found: ``doc_id``, ``item_id``, ``edits`` (words added, lost
    or replaced, at the best place) and ``end_word`` (the number of document words up to the end of
    that place).  Null, empty and wordless texts match nothing; nulls among the ids are carried.

    The benchmark is taken in blocks of bounded size, each compared with all documents.
    """
    return reduce(DataFrame.unionAll, [_search(documents, items) for items in _blocks(benchmark, similarity)])


def decontaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``documents``, all columns kept, in which ``contaminated`` finds no item."""
    for items in _blocks(benchmark, similarity):
        documents = _clean(documents, items)
    return documents


def _blocks(benchmark: DataFrame, similarity: float) -> Iterator[Items]:
    """The benchmark's items, ``BLOCK_ITEMS`` at a time; one empty block if there are none."""
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    block = list(islice(rows, BLOCK_ITEMS))
    while True:
        words, first = plain_words(pa.array([r["text"] for r in block], pa.string()))
        yield Items.cut([r["item_id"] for r in block], np.split(words, first[1:-1]) if block else [], similarity)
        block = list(islice(rows, BLOCK_ITEMS))
        if not block:
            return


def _clean(documents: DataFrame, items: Items) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(tuple(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Items(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                keep = np.ones(part.num_rows, bool)
                keep[[hit[0] for hit in block.find(*plain_words(part.column("text")))]] = False
                yield part.filter(pa.array(keep))

    return documents.mapInArrow(run, documents.schema)


def _search(documents: DataFrame, items: Items) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(tuple(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Items(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                hits = list(block.find(*plain_words(part.column("text"))))
                owners, found, edits, ends = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owners, pa.int64())),
                        pa.array([block.ids[i] for i in found], pa.int64()),
                        pa.array(edits, pa.int64()),
                        pa.array(ends, pa.int64()),
                    ],
                    ["doc_id", "item_id", "edits", "end_word"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits long, end_word long")
