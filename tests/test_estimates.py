"""Estimating jobs checked against exact answers computed by DuckDB, within their stated error bounds."""

from __future__ import annotations

import math

from feedtally.plans import feed_audit as A
from feedtally.plans import lines as L
from feedtally.plans import metrics as M
from tests.compare import duck

_KEPT = """(SELECT p.* FROM metric_points p JOIN node_settings n ON p.node_id = n.node_id
            WHERE n.metrics_enabled AND p.value IS NOT NULL AND p.kind IN ('histogram', 'timer'))"""


def test_approx_top_words_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(L.WORD_COUNT_SQL).fetchall())
    n = sum(exact.values())
    got = {r.word: r.estimate for r in A.approx_top_words(spark, sf001).collect()}
    must = {w for w, c in exact.items() if c >= 0.005 * n}
    assert must <= set(got)
    assert all(exact.get(w, 0) >= 0.004 * n for w in got)
    assert all(abs(est - exact.get(w, 0)) <= 0.0005 * n for w, est in got.items())


def test_approx_distinct_words_per_hour_bounds(spark, sf001):
    sql = L.TOKENS_NONBLANK_SQL + """
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, count(DISTINCT word) AS n FROM tokens GROUP BY 1"""
    exact = {h.replace(tzinfo=None): n for h, n in duck(sf001).execute(sql).fetchall()}
    got = {r.hour.replace(tzinfo=None): r.distinct_words for r in A.approx_distinct_words_per_hour(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - n) <= max(0.05 * n, 2) for h, n in exact.items())


def test_approx_metric_quantiles_rank_error(spark, sf001):
    rows = duck(sf001).execute(f"SELECT name, kind, list(value ORDER BY value) FROM {_KEPT} GROUP BY ALL").fetchall()
    values = {(name, kind): v for name, kind, v in rows}
    got = M.approx_metric_quantiles(spark, sf001).collect()
    assert {(r.name, r.kind) for r in got} == set(values)
    for r in got:
        v = values[(r.name, r.kind)]
        assert r["count"] == len(v)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v)


def test_sampled_quantiles_come_from_a_bounded_sample(spark, sf001):
    rows = duck(sf001).execute(f"SELECT name, kind, count(*), list(DISTINCT value) FROM {_KEPT} GROUP BY ALL").fetchall()
    counts = {(name, kind): (n, set(v)) for name, kind, n, v in rows}
    got = M.metric_sampled_quantiles(spark, sf001).collect()
    assert {(r.name, r.kind) for r in got} == set(counts)
    for r in got:
        n, seen = counts[(r.name, r.kind)]
        assert r.sample_size == min(n, M.RESERVOIR_SIZE)
        picks = [r[p] for p in ("p50", "p75", "p95", "p98", "p99", "p999")]
        assert all(p in seen for p in picks)
        assert picks == sorted(picks)
