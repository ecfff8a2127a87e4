"""Ranked search for the documents that share the most telling words with each query text.

A pass over the texts writes a partial inverted index: posting lists of the words that queries hold,
in shards of bounded size.  A list is packed in blocks, and each block keeps the highest count and the
least document length among its postings, which bound every score within it.

Shards are searched by MaxScore with block maxima.  Lists whose bounds together can't lift a document
into a query's best results are not essential: they bring in no candidates, and are only looked up for
candidates from the other lists.  A block's maximum then turns down most candidates before the block is
unpacked.  Every shard returns its best documents for each query, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.decontamination import plain_words
from feedtally.llm.scratch import saved
from feedtally.llm.words import slices

SHARD_POSTINGS = 1 << 20
SHARD_DOCUMENTS = 1 << 16
BLOCK = 64
#: Documents that a query looks at before its lists are sorted anew into essential and others.
STRIDE = 1 << 12
BLOCK_WORDS = 1 << 20

_ARROW_SHARD = pa.schema(
    {
        "documents": pa.int64(), "words": pa.int64(), "ids": pa.binary(), "lengths": pa.binary(),
        "lists": pa.list_(pa.struct({"term": pa.int32(), "size": pa.int64(), "blocks": pa.binary(), "packed": pa.binary()})),
    }
)
_SHARD = "documents long, words long, ids binary, lengths binary, lists array<struct<term: int, size: long, blocks: binary, packed: binary>>"
#: What is known of a block before it is unpacked; ``at`` and ``end`` are byte offsets, ``wide`` the bytes of a number.
_HEAD = np.dtype([("first", "<u2"), ("last", "<u2"), ("most", "<i8"), ("least", "<i8"), ("at", "<u4"), ("end", "<u4"), ("wide", "u1")])


class Queries(NamedTuple):
    """A block of query texts: the terms in them, and each text's terms with how often it has them."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], words: list[np.ndarray]) -> Queries:
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        return cls(ids, vocabulary, [np.unique(np.searchsorted(vocabulary, w), return_counts=True) for w in words])


class Statistics(NamedTuple):
    """Corpus totals that scores depend on, and the weight of every query term."""

    documents: int
    words: int
    weights: np.ndarray

    def gain(self, term: int, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to a document's score: more for a higher count, less for a longer document."""
        norm = 25 + 75 * length * self.documents // self.words
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm))


def pack(places: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Heads and packed postings of one list: gaps between documents, then counts, as narrow as they fit."""
    heads, packed, at = np.zeros(-(-len(places) // BLOCK), _HEAD), [], 0
    for n, head in enumerate(heads):
        cut = slice(n * BLOCK, (n + 1) * BLOCK)
        block = np.concatenate([np.diff(places[cut], prepend=places[cut][:1]), counts[cut]])
        wide = np.min_scalar_type(block.max()).itemsize
        packed.append(block.astype(f"<u{wide}").tobytes())
        heads[n] = (places[cut][0], places[cut][-1], counts[cut].max(), lengths[places[cut]].min(), at, at + len(packed[-1]), wide)
        at += len(packed[-1])
    return heads.tobytes(), b"".join(packed)


class PostingList:
    """One term's documents in a shard; blocks are unpacked when first needed."""

    def __init__(self, term: int, heads: bytes, packed: bytes, statistics: Statistics):
        self.heads, self.packed, self.blocks = np.frombuffer(heads, _HEAD), packed, {}
        self.bounds = np.append(statistics.gain(term, self.heads["most"], self.heads["least"]), 0)  # 0: past the last block
        self.bound = int(self.bounds.max())
        self.last = self.heads["last"].astype(np.int64)

    def block(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n not in self.blocks:
            head = self.heads[n]
            values = np.frombuffer(self.packed[head["at"] : head["end"]], f"<u{head['wide']}").astype(np.int64)
            half = len(values) // 2
            self.blocks[n] = int(head["first"]) + np.cumsum(values[:half]), values[half:]
        return self.blocks[n]

    def postings(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and counts of the blocks with these numbers, in order."""
        found = [self.block(n) for n in numbers.tolist()]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Shard:
    """The posting lists of a bounded number of documents."""

    def __init__(self, ids: bytes, lengths: bytes, lists: list[dict], statistics: Statistics):
        self.ids, self.lengths, self.statistics = np.frombuffer(ids, "<i8"), np.frombuffer(lengths, "<i8"), statistics
        self.lists = {x["term"]: PostingList(x["term"], x["blocks"], x["packed"], statistics) for x in lists}

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, equal scores by id."""
        lists = sorted(
            ((self.lists[t], t, r) for t, r in zip(terms.tolist(), repeats.tolist()) if t in self.lists and self.statistics.weights[t]),
            key=lambda x: x[0].bound * x[2],
        )
        below = np.cumsum([x.bound * r for x, _, r in lists])  # what the list and all before it can add
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(self.ids) if lists else 0, STRIDE):
            needed = int(scores[-1]) if len(scores) == k else 1
            found, total = self._stride(lists, below, needed, start, start + STRIDE)
            ids, scores = np.append(ids, self.ids[found]), np.append(scores, total)
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores

    def _stride(self, lists: list, below: np.ndarray, needed: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``start`` to ``end`` that score at least ``needed``, with their scores."""
        essential = int(np.searchsorted(below, needed))
        sums = np.zeros(end - start, np.int64)
        for postings, term, repeat in lists[essential:]:
            blocks = np.arange(np.searchsorted(postings.last, start), min(np.searchsorted(postings.last, end) + 1, len(postings.last)))
            if len(blocks):
                places, counts = postings.postings(blocks)
                inside = (places >= start) & (places < end)
                sums[places[inside] - start] += repeat * self.statistics.gain(term, counts[inside], self.lengths[places[inside]])
        found = np.flatnonzero(sums)
        total, found = sums[found], found + start
        for n in range(essential - 1, -1, -1):
            postings, term, repeat = lists[n]
            keep = total + below[n] >= needed
            found, total = found[keep], total[keep]
            block = np.searchsorted(postings.last, found)
            keep = total + repeat * postings.bounds[block] + (below[n - 1] if n else 0) >= needed
            found, total, block = found[keep], total[keep], np.unique(block[keep])
            block = block[block < len(postings.last)]
            if len(block):
                places, counts = postings.postings(block)
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                hit = places[at] == found
                total[hit] += repeat * self.statistics.gain(term, counts[at[hit]], self.lengths[found[hit]])
        keep = total >= needed
        return found[keep], total[keep]


def build_index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Posting lists of the terms in ``vocabulary`` over all rows of ``documents``, one row a shard."""

    def shard(totals: np.ndarray, ids: list, lengths: list, found: list) -> pa.RecordBatch:
        places, terms, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(terms, kind="stable")
        places, terms, counts = places[order], terms[order], counts[order]
        lengths, cuts, lists = np.concatenate(lengths), np.flatnonzero(np.diff(terms, prepend=-1)), []
        for start, end in zip(cuts, np.append(cuts[1:], len(terms))):
            heads, packed = pack(places[start:end], counts[start:end], lengths)
            lists.append({"term": int(terms[start]), "size": int(end - start), "blocks": heads, "packed": packed})
        row = {"documents": int(totals[0]), "words": int(totals[1]), "ids": np.concatenate(ids).tobytes(), "lengths": lengths.tobytes(), "lists": lists}
        return pa.RecordBatch.from_pylist([row], _ARROW_SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        new = lambda: (np.zeros(2, np.int64), [empty], [empty], [(empty, empty, empty)])
        totals, ids, lengths, found = new()
        held = postings = 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = plain_words(part.column("text"))
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == words) if len(vocabulary) else empty
                owner = np.searchsorted(first, hit, side="right") - 1
                pairs, counts = np.unique(owner * len(vocabulary) + at[hit], return_counts=True)
                rows, place = np.unique(pairs // max(len(vocabulary), 1), return_inverse=True)
                if held + len(rows) > SHARD_DOCUMENTS or postings + len(pairs) > SHARD_POSTINGS and held:
                    yield shard(totals, ids, lengths, found)
                    totals, ids, lengths, found = new()
                    held = postings = 0
                size = np.diff(first)
                totals += (np.count_nonzero(size), size.sum())
                ids.append(part.column("doc_id").to_numpy(zero_copy_only=False)[rows].astype("<i8"))
                lengths.append(size[rows].astype("<i8"))
                found.append((place + held, pairs % max(len(vocabulary), 1), counts))
                held, postings = held + len(rows), postings + len(pairs)
        yield shard(totals, ids, lengths, found)

    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, _SHARD)


def statistics(index: DataFrame, terms: int) -> Statistics:
    """Corpus totals and term weights, from the sizes kept in the index."""
    documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
    holders = np.zeros(terms, np.int64)
    sizes = index.select(F.explode(F.arrays_zip("lists.term", "lists.size")).alias("x")).groupBy("x.term").agg(F.sum("x.size"))
    for term, size in sizes.collect():
        holders[term] = size
    weights = np.floor(1000 * np.log((2 * (documents or 0) + 2) / (2 * holders + 1))).astype(np.int64)
    return Statistics(documents or 0, words or 0, weights)


def _search(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    index = saved(build_index(documents, queries.vocabulary))
    known = tuple(statistics(index, len(queries.vocabulary)))
    ids, terms = queries.ids, queries.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Statistics(*known)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["ids"], row["lengths"], row["lists"], totals)
                best = [shard.best(*x, k) for x in terms]
                query = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(query),
                        pa.array([ids[q] for q in query], pa.int64()),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *(b[0] for b in best)])),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *(b[1] for b in best)])),
                    ],
                    ["query", "item_id", "doc_id", "score"],
                )

    found = index.select("ids", "lengths", "lists").mapInArrow(run, "query long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The query texts in blocks of up to ``BLOCK_WORDS`` words, or of one longer text."""
    ids, texts, held = [], [], 0
    for item, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        words = plain_words(pa.array([text], pa.string()))[0]
        if ids and held + len(words) > BLOCK_WORDS:
            yield Queries.of(ids, texts)
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(words)
        held += len(words)
    yield Queries.of(ids, texts)


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text in ``items``, out of all ``documents``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Words are runs
    of ASCII letters and digits and of all other characters beyond ASCII; the case of A-Z is ignored.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: best first, equal scores by
    ``doc_id``, and only documents that share a word with the item.  Null and wordless texts find
    nothing and are not found; rows without a ``doc_id`` are left out.  A repeated item row is answered
    again, and a repeated document row is a document of its own.
    """
    return reduce(DataFrame.unionAll, [_search(documents, queries, k) for queries in _blocks(items)])
