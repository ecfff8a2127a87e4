"""Words of whole texts as arrays: spans and 64-bit hashes for a batch of texts at once.

A word is a run of bytes without ASCII white space (``[^\\x20\\x09-\\x0D]+``).  Hashes ignore the
case of A-Z, so ``The`` and ``the`` are one word.  Work arrays stay small: batches are cut into
slices of a few megabytes, and only a text longer than a slice is handled alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 15

_BASE = 0x9E3779B97F4A7C15 | 1


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES, max_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece add up to ``max_bytes``, or to one longer text.

    With ``max_rows`` short texts count for their share of that number of rows.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    lengths = lengths.to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(np.maximum(lengths, -(-max_bytes // max_rows)) if max_rows else lengths) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (one more entry for the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses from one text into the next."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    gaps = ~inside
    gaps[offsets] = True
    ends = np.flatnonzero(gaps)
    return starts, ends[np.searchsorted(ends, starts, side="right")]


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_BYTE = _byte_values()
_POWER = _powers(_BASE, BLOCK_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; spans are in order of their start.

    A polynomial over the bytes is summed once per block, and each span's part is taken as a
    difference of running sums, so the cost does not depend on how many spans there are.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + BLOCK_BYTES, side="left"))
        if last <= first:  # one span longer than a block
            out[first] = _long_hash(data[origin : ends[first]])
            first += 1
            continue
        begin, end = starts[first:last] - origin, ends[first:last] - origin
        size = int(end[-1])
        running = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[origin : origin + size]] * _POWER[:size], out=running[1:])
        out[first:last] = (running[end] - running[begin]) * _INVERSE[begin] + (end - begin).astype(np.uint64)
        first = last
    return mix(out)


def _long_hash(span: np.ndarray) -> np.uint64:
    total = np.uint64(len(span))
    for at in range(0, len(span), BLOCK_BYTES):
        part = span[at : at + BLOCK_BYTES]
        scale = np.uint64(pow(_BASE, at, 1 << 64))
        total = total + np.sum(_BYTE[part] * _POWER[: len(part)], dtype=np.uint64) * scale
    return total


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the index of each text's first word (plus the end)."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; fewer words make one shingle, no words none."""
    width = min(size, len(words))
    if width == 0:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[k : len(words) - width + 1 + k]
    return mix(total)
