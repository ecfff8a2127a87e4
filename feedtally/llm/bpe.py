"""Byte-pair encoding and decoding of whole texts with a tokenizer file.

A word's symbols form a doubly linked list.  A priority queue holds the merge rank of each
neighbouring pair; an entry whose pair has changed since it was queued is skipped.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from feedtally.llm.words import slices

#: Texts repeat most of their words, so encoded words are kept up to this many at a time.
REMEMBERED_WORDS = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordPairEncoding:
    """A BPE model whose words end in a suffix, read from a tokenizer file's JSON.

    Handles files that compose characters (NFC), collapse white space, lower the case, cut texts
    with one split pattern and map bytes to characters.  Special tokens written in a text become
    their own ids.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        splits = [x["pattern"]["Regex"] for x in definition["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or len(splits) != 1 or definition["decoder"]:
            raise ValueError("not a lower-case word BPE tokenizer file")
        vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in definition["added_tokens"]}
        self.strings = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for text, number in chain(vocabulary.items(), self.special.items()):
            self.strings[number] = text
        characters = byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.last = [vocabulary[c + self.suffix] for c in characters]
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.rank = {vocabulary[a] << 32 | vocabulary[b]: i for i, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.words = regex.compile(splits[0])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        end = len(symbols)
        if end == 1:
            return (symbols[0],)
        rank, merged = self.rank, self.merged
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [
            (r, at) for at in range(end - 1) if (r := rank.get(symbols[at] << 32 | symbols[at + 1])) is not None
        ]
        heapq.heapify(queue)
        while queue:
            r, at = heapq.heappop(queue)
            right = after[at]
            if right >= end or symbols[at] < 0 or rank.get(symbols[at] << 32 | symbols[right]) != r:
                continue
            symbols[at] = merged[r]
            symbols[right] = -1
            following = after[at] = after[right]
            if following < end:
                before[following] = at
                if (r := rank.get(symbols[at] << 32 | symbols[following])) is not None:
                    heapq.heappush(queue, (r, at))
            previous = before[at]
            if previous >= 0 and (r := rank.get(symbols[previous] << 32 | symbols[at])) is not None:
                heapq.heappush(queue, (r, previous))
        return tuple(s for s in symbols if s >= 0)

    def normalized(self, text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str, known: dict[str, tuple[int, ...]]) -> list[int]:
        """Ids of a text; ``known`` maps words to their ids and is filled on the way."""
        if self.cut and "<" in text and self.cut.search(text):
            parts = self.cut.split(text)
            return [i for x in parts if x for i in ((self.special[x],) if x in self.special else self.encode(x, known))]
        words = self.words.findall(self.normalized(text))
        for word in set(words).difference(known):
            known[word] = self.encode_word(word)
        return list(chain.from_iterable(map(known.__getitem__, words)))


def load_tokenizer(path: str) -> dict:
    """Read a tokenizer file where the session runs; its content travels with the tasks."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def encode(documents: DataFrame, tokenizer: dict) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text.

    Null and empty texts, and texts of white space only, get an empty list.  Rows come back as
    often as they are given; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(json.dumps(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = WordPairEncoding(json.loads(shared.value)), {}
        for batch in batches:
            for part in slices(batch, "text"):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                found = [np.array(model.encode(t or "", known), np.int32) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer: dict) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with the column ``decoded``.

    The file has no decoder, so the vocabulary strings, word ends included, are joined by spaces.
    """
    strings = vocabulary_strings(tokenizer)
    shared = encoded.sparkSession.sparkContext.broadcast(strings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("token_ids")
                ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), vocabulary.take(ids.flatten()))
                text = pc.binary_join(words, " ")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, text], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def vocabulary_strings(tokenizer: dict) -> list[str]:
    return WordPairEncoding(tokenizer).strings
