"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed byte n-grams.  Follow-the-regularised-leader with an elastic
net trains the weights, and a temperature fitted on rows set aside calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.words import slices, text_bytes

FEATURES = 1 << 13
#: Texts counted at once; each takes a row of ``FEATURES`` numbers.
SLICE_ROWS = 512
GRAMS = (1, 2, 3)

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Only letters tell languages apart: other ASCII bytes count as one separator.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return softmax(vectors @ self.weights / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    spread = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return spread / spread.sum(axis=-1, keepdims=True)


def gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of the hashed n-grams of each text, one array of ``FEATURES`` per text."""
    data, offsets = text_bytes(column)
    grams, lowered = [], _LOWER[data]
    for size in GRAMS:
        code = np.zeros(max(len(data) - size + 1, 0), np.uint32)
        for k in range(size):
            code = code << np.uint32(8) | lowered[k : k + len(code)]
        grams.append((code * np.uint32(2654435761) + np.uint32(size * 40503)) * np.uint32(2246822519) >> np.uint32(32 - 13))
    for start, end in zip(offsets[:-1], offsets[1:]):
        counts = np.zeros(FEATURES, np.int64)
        for size, codes in zip(GRAMS, grams):
            counts += np.bincount(codes[start : max(start, end - size + 1)], minlength=FEATURES)
        yield counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / (np.linalg.norm(weighted) or 1.0)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold each feature; the last entry counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for part in slices(batch, "text", max_rows=SLICE_ROWS):
                for counts in gram_counts(part.column("text")):
                    total[:-1] += counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["feature", "n"])

    out = np.zeros(FEATURES + 1)
    for feature, n in texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[feature] = n
    return out


def train(documents: DataFrame, rows_per_language: int = 1000, passes: int = 3, seed: int = 7) -> LanguageModel:
    """Fit a model to ``documents`` (``doc_id``, ``text``, ``lang``).

    Document frequencies cover every labelled text.  The classifier is fitted on at most
    ``rows_per_language`` rows of each language, chosen by a hash of ``doc_id``; a fifth of them
    only calibrates.  Rows with a null ``lang`` or ``text`` are left out.  A model without any
    labelled row knows no language: every text is ``und``.
    """
    labelled = documents.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    frequencies = _document_frequencies(labelled)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)))
    chosen = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_rows=SLICE_ROWS):
                found = [(np.flatnonzero(c), c[c > 0]) for c in gram_counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), part.column("nth"), *(pa.array([x[k] for x in found], pa.list_(pa.int32())) for k in (0, 1))],
                    ["lang", "nth", "features", "counts"],
                )

    rows = (
        labelled.join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("text", "lang", "nth")
        .mapInArrow(counted, "lang string, nth int, features array<int>, counts array<int>")
        .toArrow().to_pylist()
    )
    if not rows:
        return LanguageModel(["und"], idf, np.zeros((FEATURES, 1)), 1.0)
    rows.sort(key=lambda r: (r["nth"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    vectors = []
    for r in rows:
        counts = np.zeros(FEATURES)
        counts[r["features"]] = r["counts"]
        vectors.append(_vector(counts, idf).astype(np.float32))
    labels = np.array([languages.index(r["lang"]) for r in rows])
    aside = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader([vectors[i] for i in np.flatnonzero(~aside)], labels[~aside], len(languages), passes)
    held = aside if aside.any() else ~aside
    scores = np.array([vectors[i] for i in np.flatnonzero(held)]) @ weights
    return LanguageModel(languages, idf, weights, calibrated_temperature(scores, labels[held]))


def follow_the_leader(
    vectors: list[np.ndarray], labels: np.ndarray, classes: int, passes: int,
    rate: float = 1.0, smooth: float = 1.0, l1: float = 0.01, l2: float = 0.01,
) -> np.ndarray:
    """FTRL-proximal weights, one column per class; ``l1`` keeps them sparse, ``l2`` small."""
    pull = np.zeros((FEATURES, classes))
    squares = np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        step = (smooth + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(pull[at]) <= l1, 0.0, (np.sign(pull[at]) * l1 - pull[at]) / step)

    for _ in range(passes):
        for vector, label in zip(vectors, labels):
            at = np.flatnonzero(vector)
            now = weights(at)
            error = softmax(vector[at] @ now)
            error[label] -= 1
            gradient = np.outer(vector[at], error)
            change = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / rate
            pull[at] += gradient - change * now
            squares[at] += gradient**2
    return weights(slice(None))


def calibrated_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    grid = np.geomspace(0.05, 10, 60)
    right = np.arange(len(labels)), labels
    return float(min(grid, key=lambda t: -np.log(softmax(scores / t)[right] + 1e-12).mean()))


def _guess(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    chances = model.probabilities(np.array([_vector(c, model.idf) for c in gram_counts(texts)]))
    known = [has_letter(t) for t in texts.to_pylist()]
    named = [model.languages[b] if k else "und" for b, k in zip(chances.argmax(axis=1), known)]
    return named, np.where(known, chances.max(axis=1), 1.0)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its calibrated probability) of every whole text.

    Null texts and texts without a letter, empty ones included, are ``und`` with score 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_rows=SLICE_ROWS):
                named, score = _guess(part.column("text"), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(named, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_known_language(documents: DataFrame, model: LanguageModel, least_score: float = 0.4) -> DataFrame:
    """The rows of ``documents``, all columns kept, whose language the model can name.

    Rows that ``predict`` calls ``und``, or scores below ``least_score``, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_rows=SLICE_ROWS):
                named, score = _guess(part.column("text"), model)
                yield part.filter(pa.array((np.array(named) != "und") & (score >= least_score)))

    return documents.mapInArrow(run, documents.schema)
