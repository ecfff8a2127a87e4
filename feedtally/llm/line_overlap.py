"""Passages repeated across documents: pairwise alignment of lines by patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved
from feedtally.llm.words import mix

_LINES = "split(text, '\\n', -1)"
FILTER_BITS = 1 << 25
_STEP = 0x9E3779B97F4A7C15


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching positions of two sequences by patience diff, in rising order.

    Equal ends are matched first.  Items that occur once in both are anchors; the longest rising
    run of anchors is kept, and the stretches between them are aligned in the same way.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a_low, a_high, b_low, b_high = todo.pop()
        while a_low < a_high and b_low < b_high and a[a_low] == b[b_low]:
            out.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while a_low < a_high and b_low < b_high and a[a_high - 1] == b[b_high - 1]:
            a_high, b_high = a_high - 1, b_high - 1
            out.append((a_high, b_high))
        if a_low == a_high or b_low == b_high:
            continue
        count_a, count_b = Counter(a[a_low:a_high]), Counter(b[b_low:b_high])
        place = {x: i for i, x in enumerate(b[b_low:b_high], b_low) if count_b[x] == 1}
        anchors = _rising([(i, place[x]) for i, x in enumerate(a[a_low:a_high], a_low) if count_a[x] == 1 and x in place])
        if not anchors:
            continue
        edges = [(a_low - 1, b_low - 1), *anchors, (a_high, b_high)]
        out += anchors
        todo += [(p + 1, i, q + 1, j) for (p, q), (i, j) in zip(edges, edges[1:])]
    return sorted(out)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose second items rise."""
    tops, last, before = [], [], []
    for n, (_, at) in enumerate(pairs):
        pile = bisect_left(tops, at)
        before.append(last[pile - 1] if pile else None)
        tops[pile : pile + 1], last[pile : pile + 1] = [at], [n]
    found, n = [], last[-1] if last else None
    while n is not None:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def shortest_runs(words: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the shortest runs of ``min_words`` words from, and up to, each line.

    Every line of a longer run is in one of these.  ``offsets`` says where the lines of each text
    begin (plus the end); a run never crosses from one text into the next.
    """
    min_words, line = max(min_words, 1), np.arange(len(words))
    total = np.append(0, np.cumsum(words, dtype=np.int64))
    first = np.append(line, np.searchsorted(total, total[1:] - min_words, side="right") - 1)
    last = np.append(np.searchsorted(total, total[:-1] + min_words) - 1, line)
    inside = (first >= 0) & (last < len(words))
    first, last = first[inside], last[inside]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return first[text[first] == text[last]], last[text[first] == text[last]]


def run_hashes(lines: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``lines``, by differences of one running sum."""
    power, inverse = (np.full(len(lines) + 1, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    power[0] = inverse[0] = 1
    power, inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
    running = np.append(np.uint64(0), np.cumsum(mix(lines.view(np.uint64)) * power[:-1], dtype=np.uint64))
    return mix((running[last + 1] - running[first]) * inverse[first] + (last - first).astype(np.uint64))


def common_blocks(a: list[int], b: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Stretches of ``a`` (first, last) made of runs of ``min_words`` that stand together in ``b`` too.

    Aligned runs are taken first.  An alignment uses a line once and keeps the order, so if shared
    lines are left over, runs that ``b`` holds at any other place are looked up by their hash.
    """
    pairs, cut, start = aligned(a, b), np.zeros(len(a), bool), 0
    for n in range(1, len(pairs) + 1):
        if n == len(pairs) or pairs[n] != (pairs[n - 1][0] + 1, pairs[n - 1][1] + 1):
            first, last = pairs[start][0], pairs[n - 1][0]
            if sum(words[first : last + 1]) >= min_words:
                cut[first : last + 1] = True
            start = n
    shared = set(b)
    if any(n and not done and x in shared for x, n, done in zip(a, words, cut.tolist())):
        size = dict(zip(a, words))
        runs = [shortest_runs(np.array(n), np.array([0, len(n)]), min_words) for n in (words, [size.get(x, 0) for x in b])]
        mine, other = (run_hashes(np.array(x, np.int64), *run) for x, run in zip((a, b), runs))
        found = np.isin(mine, other)
        for first, last in zip(*(x[found].tolist() for x in runs[0])):
            cut[first : last + 1] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], cut, [False]]).astype(np.int8))).tolist()
    return [(first, end - 1) for first, end in zip(edges[::2], edges[1::2])]


def _document_runs(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the different shortest runs of each document; none begins or ends with a blank line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words = (batch.column(c).flatten().to_numpy() for c in ("hashes", "words"))
            offsets = np.append(0, np.cumsum(pc.list_value_length(batch.column("words")).to_numpy()))
            first, last = shortest_runs(words, offsets, min_words)
            filled = (words[first] > 0) & (words[last] > 0)
            first, last = first[filled], last[filled]
            found, text = run_hashes(hashes, first, last), np.searchsorted(offsets, first, side="right") - 1
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[: len(found)]
            at = pa.array(text[new])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("key").take(at), pa.array(found[new].view(np.int64))], ["doc_id", "key", "run"]
            )

    return run


def repeated_blocks(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``key`` and ``blocks`` (first and last line numbers) for documents that repeat earlier ones.

    ``key`` identifies a document by its id and text (``document_key``).  The shortest runs of lines
    with ``min_words`` words are looked up by their hash.  A run's owner is the document with the
    smallest ``doc_id`` that has it.  Every other document with the run is aligned with the owner,
    so that a run in a third of all documents costs one pair for each, and the first copy of a
    passage is never part of a block.
    """
    lines = saved(
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", document_key().alias("key"), F.expr(_LINES).alias("lines"))
        .select(
            "doc_id", "key",
            F.expr("transform(lines, x -> xxhash64(x))").alias("hashes"),
            F.expr("transform(lines, x -> size(regexp_extract_all(x, '[^\\\\x20\\\\x09-\\\\x0D]+', 0)))").alias("words"),
        )
        .dropDuplicates(["key"])
    )
    each = lines.select("doc_id", "key", "hashes", "words").mapInArrow(_document_runs(min_words), "doc_id long, key long, run long")
    owners = each.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("run", "owner")
    pairs = each.join(saved(owners), "run").where("owner < doc_id").select("key", "owner").distinct()
    pairs = saved(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, blocks = [], []
            columns = (batch.column(c).to_pylist() for c in ("key", "hashes", "words", "other"))
            for key, hashes, words, other in zip(*columns):
                if found := common_blocks(hashes, other, words, min_words):
                    keys.append(key)
                    blocks.append([{"first": a, "last": b} for a, b in found])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(blocks, kind)], ["key", "blocks"])

    aligned_pairs = (
        pairs.join(lines.select("key", "hashes", "words"), "key")
        .join(lines.select(F.col("doc_id").alias("owner"), F.col("hashes").alias("other")), "owner")
        .select("key", "hashes", "words", "other")
        .mapInArrow(run, "key long, blocks array<struct<first: int, last: int>>")
    )
    return saved(aligned_pairs.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")))


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def without_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with passages of ``min_words`` words or more left only in their first document.

    A passage is a run of whole lines that stands in the same order in an earlier document, that
    is one with a smaller ``doc_id``.  All columns are kept; ``removed_lines`` counts the lines cut
    from ``text``.  A document that repeats others entirely is left with an empty text.  Null and
    empty texts, and rows without a ``doc_id``, come back as they are.  Rows equal in ``doc_id``
    and text are one document and are cut alike.
    """
    blocks = repeated_blocks(documents, min_words).withColumnRenamed("key", "_key").withColumnRenamed("blocks", "_blocks")
    keyed, likely = documents.withColumn("_key", document_key()), _likely_among(blocks)
    # Only texts that may have a block are dealt out to meet it; the others stay where they were read.
    joined = keyed.where(likely(F.col("_key"))).join(blocks, "_key", "left")
    keep = f"filter({_LINES}, (x, i) -> not exists(_blocks, b -> i between b.first and b.last))"
    cut = joined.withColumn("_kept", F.when(F.col("_blocks").isNotNull(), F.expr(keep))).withColumns(
        {
            "removed_lines": F.when(F.col("_kept").isNull(), 0).otherwise(F.expr(f"size({_LINES}) - size(_kept)")),
            "text": F.coalesce(F.array_join("_kept", "\n"), "text"),
        }
    )
    whole = keyed.where(~likely(F.col("_key"))).withColumn("removed_lines", F.lit(0))
    return whole.drop("_key").unionByName(cut.drop("_key", "_blocks", "_kept"))


def _likely_among(blocks: DataFrame) -> Callable[[Column], Column]:
    """A test that is true of all keys in ``blocks``, and of few others while those are under ``FILTER_BITS`` / 10.

    It is one bit per remainder of a key, so its size is fixed.
    """
    place = F.pmod("_key", F.lit(FILTER_BITS)) + 1
    words = blocks.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for n, part in words.collect():
        bits[(n - 1) * len(part) : n * len(part)] = np.frombuffer(part, np.uint8)
    shared = blocks.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def likely(keys: pd.Series) -> pd.Series:
        at = keys.to_numpy() % FILTER_BITS
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return likely
