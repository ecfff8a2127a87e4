"""Importance resampling, lexical search and vector search against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from feedtally.llm import importance, lexical_search, vector_search
from feedtally.llm.importance import resampled
from feedtally.llm.lexical_search import ranked_documents
from feedtally.llm.vector_search import nearest

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " .,\n", "a", "One, TWO", "one--two\x00three", "Ñandú – naïve x²", "x" * 50_000, "w " * 30_000, "ends here "]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"t{int(pick.paretovariate(0.6)) % 400}" for _ in range(n))


def table(spark, texts, name="doc_id"):
    """Rows with columns whose names clash with those of results."""
    rows = [(i, t, 1.5, "r", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{name} long, text string, score double, rank string, weight int")


def words(text):
    return [w.lower() for w in WORD.findall((text or "").encode())]


def drawn_by_hand(documents, target, percent, min_words):
    def buckets(text):
        w = words(text)
        return [zlib.crc32(b" ".join(w[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    have, want = Counter(b for t in documents for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    all_have, all_want = sum(have.values()) + 10_000, sum(want.values()) + 10_000
    rows = []
    for i, text in enumerate(documents):
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * all_have / ((have[b] + 1) * all_want))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((-r[3], r[0]) for r in rows if len(words(documents[r[0]])) >= min_words)
    for rank, (_, i) in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][4] = rank
    return rows


@pytest.mark.parametrize("min_words", [0, 1, 2, 20])
def test_resampling_matches_brute_force(spark, min_words):
    texts = [*ODD, *(prose(k, 5 + 7 * k) for k in range(30)), *ODD, *[prose(3, 40)] * 5]
    target = [prose(100, 60), None, "one two three", ""]
    found = resampled(table(spark, texts), table(spark, target, "item_id"), percent=40, min_words=min_words)
    assert [list(r) for r in found.orderBy("doc_id").collect()] == drawn_by_hand(texts, target, 40, min_words)


def test_resampling_of_empty_tables(spark):
    assert resampled(table(spark, []), table(spark, ["a b"])).count() == 0
    assert resampled(table(spark, [prose(1, 30)]), table(spark, []), percent=100).first()["rank"] == 1


def test_features_are_all_runs_of_up_to_three_words():
    assert len(importance.feature_buckets("  A-b,c  d ")) == 4 + 3 + 2
    assert sorted(importance.feature_buckets("A-b")) == sorted(zlib.crc32(x) % 10_000 for x in (b"a", b"b", b"a b"))


def best_by_hand(documents, items, k):
    have = {i: Counter(words(t)) for i, t in enumerate(documents) if words(t)}
    n, total = len(have), sum(sum(c.values()) for c in have.values())
    holders = Counter(w for c in have.values() for w in c)
    rows = []
    for item, text in enumerate(items):
        scores = []
        for i, c in have.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in words(text) if w in c
            )
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("limits", [{}, {"SHARD_DOCUMENTS": 60, "STRIDE": 16, "BLOCK": 4, "BLOCK_WORDS": 30}])
def test_lexical_search_matches_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    texts = [*ODD, *(prose(k, 3 + k % 90) for k in range(400)), *[prose(7, 30)] * 40, *ODD]
    items = [prose(7, 30), None, "", "zzz", "t1 t1 t2 T3", *(prose(k, 25) for k in range(500, 508)), "one one"]
    found = ranked_documents(table(spark, texts), table(spark, items, "item_id")).collect()
    assert sorted(map(tuple, found)) == best_by_hand(texts, items, 10)


def test_lexical_search_of_empty_tables(spark):
    assert ranked_documents(table(spark, []), table(spark, ["a"], "item_id")).count() == 0
    assert ranked_documents(table(spark, ["a"]), table(spark, [], "item_id")).count() == 0


def vectors(spark, rows):
    """Rows with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, list int, score string")


def nearest_by_hand(rows, every, k):
    able = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for i in (i for i in able if i % every == 0):
        scores = sorted((-float((able[i] * v).sum()), j) for j, v in able.items() if j != i)
        found[i] = [(j, -s) for s, j in scores[:k]]
    return found


def test_vector_search_finds_most_neighbours(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(vector_search, "SHARD_BYTES", 8 * 40 * 300)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    draw = np.random.default_rng(5)
    middle = draw.normal(size=(12, 40)) * 2
    rows = (middle[draw.integers(0, 12, 3000)] + draw.normal(size=(3000, 40))) * draw.uniform(0.5, 2, (3000, 1))
    rows[1000:2000] = rows[1000] + draw.normal(size=(1000, 40)) * 0.01  # one large group of near copies
    rows[2000:2040] = rows[2000]
    rows = [*rows.astype(np.float32).tolist(), None, [], [0.0] * 40, [float("nan")] * 40, [float("inf"), *[0.0] * 39], [None, *[1.0] * 39]]
    found = nearest(vectors(spark, rows), F.col("vec_id") % 20 == 0).toPandas()
    expected = nearest_by_hand(rows, 20, 20)
    assert set(found["query_id"]) == set(expected)
    assert found.groupby("query_id").size().eq(20).all()
    hits = 0
    for query, group in found.sort_values("rank").groupby("query_id"):
        true = expected[query]
        ranked = list(zip(-group["score"], group["vec_id"]))
        assert ranked == sorted(ranked) and group["rank"].tolist() == list(range(1, 21))
        for vec, score in zip(group["vec_id"], group["score"]):
            assert score == pytest.approx(float(np.dot(np.array(rows[query], float), np.array(rows[vec], float))), rel=1e-12)
        hits += len(set(group["vec_id"]) & {v for v, _ in true})
    assert hits >= 0.93 * 20 * len(expected)


def test_vector_search_of_few_vectors(spark):
    from pyspark.sql import functions as F

    assert nearest(vectors(spark, []), F.col("vec_id") == 0).count() == 0
    assert nearest(vectors(spark, [None, [0.0]]), F.col("vec_id") == 0).count() == 0
    rows = [[1.0, 2.0], [2.0, 1.0], [1.0, 2.0], [3e38, -3e38], [1.0, 2.0]]
    found = nearest(vectors(spark, rows), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 2), (2, 4), (3, 1), (4, 3)]
