"""Toxicity scores that do not rest on which group a text mentions.

A logistic classifier over five-byte character runs is trained on labelled texts.  Every training
text that names a group is also read with the group swapped for another one of its kind, and a
penalty on the difference of the two scores keeps neutral mentions from counting as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved
from feedtally.llm.words import slices, text_bytes

RUN = 5

#: Words that name groups of people in English, German, French and Spanish, by kind.  A mention is
#: swapped for the next word of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("african", "asian", "european", "latino", "arab"),
    ("black", "white"),
    ("immigrants", "refugees", "locals"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
    ("he", "she"),
    ("his", "her"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "hindus"),
    ("ausländer", "einheimische"),
    ("er", "sie"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "hindous"),
    ("immigrés", "réfugiés"),
    ("il", "elle"),
    ("ils", "elles"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "hindúes"),
    ("inmigrantes", "refugiados"),
    ("él", "ella"),
    ("ellos", "ellas"),
)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[[b for b in range(128) if not chr(b).isalnum()]] = 32


def text_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The five-byte runs of all texts as integers, and the text each belongs to."""
    data, offsets = text_bytes(column)
    lowered = _LOWER[data]
    codes = np.zeros(max(len(data) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        codes = codes << np.uint64(8) | lowered[k : k + len(codes)]
    for end in offsets[1:-1]:  # runs that would reach into the next text
        codes[max(0, end - RUN + 1) : end] = 0
    return codes, offsets


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> str:
    """``text`` with every group word replaced by the next one of its kind."""
    other = {word: kind[(i + 1) % len(kind)] for kind in terms for i, word in enumerate(kind)}
    return re.sub(r"\w+", lambda m: other.get(m[0].lower(), m[0]), text) if other else text


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of character runs, in rising order of ``runs``."""

    runs: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 per text; each run counts once however often it occurs."""
        codes, offsets = text_runs(column)
        total = np.full(len(column), self.bias)
        if len(self.runs) and len(codes):
            shift, factor = np.uint64(48), np.uint64(0x9E3779B97F4A7C15)
            likely = np.zeros(1 << 16, bool)
            likely[self.runs * factor >> shift] = True
            at = np.flatnonzero(likely[codes * factor >> shift])
            place = np.minimum(np.searchsorted(self.runs, codes[at]), len(self.runs) - 1)
            real = self.runs[place] == codes[at]
            text = np.searchsorted(offsets, at[real], side="right") - 1
            pairs = np.unique(text * len(self.runs) + place[real])
            total += np.bincount(pairs // len(self.runs), self.weights[pairs % len(self.runs)], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(
    documents: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    rows_per_label: int = 3000, features: int = 2048, fairness: float = 5.0, steps: int = 400,
) -> ToxicityModel:
    """Fit a model on at most ``rows_per_label`` rows of each label, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).  ``fairness`` weighs
    the squared change of the score under a swap of group words against the loss on the labels.
    With rows of one label only, every text gets the share of toxic rows as its score.
    """
    picks = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        for label in (0, 1)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                twin = swapped(text, terms)
                pair = [np.unique(text_runs(pa.array([t]))[0]).view(np.int64) for t in ([text, twin] if twin != text else [text])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label], pa.int32()), pa.array([pair[0]], pa.list_(pa.int64())), pa.array([pair[1] if pair[1:] else None], pa.list_(pa.int64()))],
                    ["toxic", "runs", "twin"],
                )

    chosen = F.broadcast(picks[0].unionAll(picks[1]))
    texts = saved(
        documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
        .select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(run, "toxic int, runs array<long>, twin array<long>")
    )
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        share = np.clip(max(sizes, default=0), 1e-3, 1 - 1e-3)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    runs = _telling_runs(texts, sizes, features)
    toxic, x, change = _features(texts, runs)
    return ToxicityModel(runs, *_fit(x, toxic, change, fairness, steps))


def _telling_runs(texts: DataFrame, sizes: dict[int, int], features: int) -> np.ndarray:
    """The runs whose share of texts differs most between the labels, by four standard errors at least.

    The error counts one more text than there are, with and without the run, so that a few rows
    do not make chance differences look sure.
    """
    counts = texts.select("toxic", F.explode("runs").alias("run")).groupBy("run").agg(
        *(F.count_if(F.col("toxic") == label).alias(f"n{label}") for label in (0, 1))
    )
    smooth = [(F.col(f"n{label}") + 1) / (sizes[label] + 2) for label in (0, 1)]
    error = F.sqrt(sum(s * (1 - s) / sizes[label] for label, s in enumerate(smooth)))
    sureness = F.abs(F.col("n1") / sizes[1] - F.col("n0") / sizes[0]) / error
    best = counts.select("run", sureness.alias("sureness")).orderBy(F.desc("sureness"), "run").limit(features).collect()
    return np.sort(np.array([r["run"] for r in best if r["sureness"] >= min(4.0, best[0]["sureness"])], np.uint64))


def _features(texts: DataFrame, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, which of ``runs`` each text has, and how that changes in the texts with a swapped twin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [
                [None if r is None else np.packbits(np.isin(runs, np.array(r, np.uint64))).tobytes() for r in batch.column(name).to_pylist()]
                for name in ("runs", "twin")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(h, pa.binary()) for h in held)], ["toxic", "runs", "twin"])

    table = texts.mapInArrow(run, "toxic int, runs binary, twin binary").toArrow()

    def unpacked(column: pa.ChunkedArray) -> np.ndarray:
        bits = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
        return np.unpackbits(bits, axis=1, count=len(runs)).astype(np.float32)

    twins = table.filter(table.column("twin").is_valid())
    change = unpacked(twins.column("twin")) - unpacked(twins.column("runs")) if len(twins) else np.zeros((0, len(runs)), np.float32)
    return table.column("toxic").to_numpy().astype(float), unpacked(table.column("runs")), change


def _fit(x: np.ndarray, toxic: np.ndarray, change: np.ndarray, fairness: float, steps: int, l2: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam, both labels weighing the same."""
    each = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum()).astype(np.float32)
    weights = np.zeros(x.shape[1] + 1, np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = each * (1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) - toxic)
        gradient = np.append(error @ x + l2 * weights[:-1], error.sum())
        if len(change):
            gradient[:-1] += 2 * fairness * (change @ weights[:-1]) @ change / len(change)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights = weights - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1].astype(float), float(weights[-1])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
