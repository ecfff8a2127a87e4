"""Tables and reports kept current from streams, against brute force.

All lines, observations and requests below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from feedtally.plans import bodies
from feedtally.sources.tables import LINE_FEED, METRIC_POINTS, REQUEST_BODIES
from feedtally.streaming import kept, metric_history, session_table
from feedtally.streaming.lines import END_TIME, end_marker
from tests.test_streaming import T0, at, deliver, line, split_java

STAMP = 1_700_000_000


def made_up_lines(seed=1, n=160, batches=8, span=9000):
    """Lines over a few hours in batches, some far behind the others, some redelivered, some without words."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        batch = i * batches // n
        late = pick.random() < 0.2
        seconds = pick.randrange(0, span) if late else batch * span // batches + pick.choice([0, 1, 2.5, 3, 4, 7, 11, 300])
        text = pick.choice([None, "", "  ", *[" ".join(pick.choices(["a", "b", "", "Ä", "c\td", "e"], k=pick.randrange(1, 6))) for _ in range(12)]])
        rows += [line(i, seconds, batch, text)] * pick.choice([1, 1, 1, 2])
    return rows


def tokens_of(rows, blank=False):
    """``(line_id, pos, word, seconds, batch)`` of distinct lines."""
    return [
        (r[0], pos, word, (r[3] - T0).total_seconds(), r[4])
        for r in sorted(set(rows), key=lambda r: r[0]) if blank or (r[5] or "").strip()
        for pos, word in enumerate(split_java(r[5]))
    ]


def deliver_and_run(spark, folder, rows, job, batches=((0, 1, 2), (3, 4), (5, 6, 7)), end=False):
    """Deliver groups of batches one by one and run the job after each."""
    for k, group in enumerate(batches):
        deliver(spark, f"{folder}/in", [r for r in rows if r[4] in group], LINE_FEED, STAMP + 100 * k)
        if end and k == len(batches) - 1:
            job(f"{folder}/in", f"{folder}/out", f"{folder}/cp")
            end_marker(spark).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        job(f"{folder}/in", f"{folder}/out", f"{folder}/cp")
    return f"{folder}/out"


def test_word_count_starts_from_saved_totals(spark, scratch_dir):
    rows = made_up_lines()
    history = spark.createDataFrame([r for r in rows if r[4] < 3], LINE_FEED)
    totals = kept.save_word_totals(history)
    out = deliver_and_run(spark, scratch_dir, rows, lambda i, o, c: kept.stateful_word_count_from_totals(spark, totals, i, o, c), ((3, 4), (5,), (6, 7)))
    seen, expected = Counter(), {}
    for line_id, pos, word, _, batch in sorted(tokens_of(rows, blank=True), key=lambda t: (t[4], t[3], t[0], t[1])):
        seen[word] += 1
        if batch >= 3:
            expected[line_id, pos] = (word, seen[word])
    assert {(r.line_id, r.pos): (r.word, r.total) for r in spark.read.parquet(out).collect()} == expected


def sessions_by_hand(rows):
    found = []
    for kind, gap in (("session", 3), ("sessionWindowAll", 5)):
        groups = defaultdict(list)
        for _, _, word, seconds, batch in tokens_of(rows):
            groups[word if kind == "session" else None].append((seconds, word, batch))
        for word, tokens in groups.items():
            tokens.sort()
            start = 0
            for k in range(1, len(tokens) + 1):
                if k == len(tokens) or tokens[k][0] - tokens[k - 1][0] > gap:
                    part = tokens[start:k]
                    words = None if word is not None else sorted({t[1] for t in part}, key=str.encode)
                    found.append((kind, word, part[0][0], part[-1][0] + gap, len(part), words, max(t[2] for t in part)))
                    start = k
    return sorted(found, key=repr)


@pytest.mark.parametrize("batches", [((0, 1, 2), (3, 4), (5, 6, 7)), ((5, 6, 7), (0, 1, 2), (0, 1, 2), (3, 4))])
def test_session_table_in_any_order_of_deliveries(spark, scratch_dir, batches):
    rows = made_up_lines(3) + [line(1000 + k, 3590 + 4 * k, 2 + k % 4, "long x") for k in range(6)]  # a session over the hour
    out = deliver_and_run(spark, scratch_dir, rows, lambda i, o, c: session_table.session_table_job(spark, i, o, c), batches)
    got = [
        (r.kind, r.word, r.window_start.timestamp() - T0.timestamp(), r.window_end.timestamp() - T0.timestamp(), r.total, r.words, r.last_batch)
        for r in session_table.read_session_table(spark, out).collect()
    ]
    assert sorted(got, key=repr) == sessions_by_hand(rows)


def observations(seed=1, n=600, span=4000):
    pick = random.Random(seed)
    names = [("t.hot", "timer"), ("t.hot", "timer"), ("t.hot", "timer"), ("T.hot", "timer"), ("size", "histogram"), ("size", "timer"), ("c", "counter")]
    rows = []
    for i in range(n):
        name, kind = pick.choice(names)
        seconds = pick.choice([pick.uniform(0, span / 4), pick.randrange(0, span)])
        rows.append((i, at(seconds), pick.choice([1, 1, 1, 2, 3]), name, kind, pick.choice([None, *range(50), 10**9])))
    return sorted(rows, key=lambda r: r[1])


NODES = "node_id int, host string, metrics_enabled boolean"


def observed(spark, folder, rows, job, parts=3, end=None):
    nodes = spark.createDataFrame([(1, "n1", True), (2, "n2", False)], NODES).select(
        F.col("node_id").cast(METRIC_POINTS["node_id"].dataType), "host", "metrics_enabled"
    )
    size = -(-len(rows) // parts)
    pieces = [rows[k : k + size] for k in range(0, len(rows), size)] + ([end] if end else [])
    for k, piece in enumerate(pieces):
        deliver(spark, f"{folder}/in", piece, METRIC_POINTS, STAMP + 100 * k)
        job(f"{folder}/in", nodes, f"{folder}/out", f"{folder}/cp")
    return f"{folder}/out", [r for r in rows if r[2] == 1 and r[5] is not None]


def test_rates_fall_while_a_timer_is_idle(spark, scratch_dir):
    as_of = at(7200)
    end = [(None, END_TIME, 1, "end", "end", 0)]
    job = lambda i, n, o, c: metric_history.metric_rate_history_job(spark, i, n, o, c, as_of=as_of)
    out, usable = observed(spark, scratch_dir, observations(), job, parts=7, end=end)
    times = defaultdict(list)
    for r in usable:
        if r[4] == "timer":
            times[r[3]].append((r[1] - T0).total_seconds())
    expected = {}
    for name, seen in times.items():
        first = min(seen)
        for report in range(int(first // 60 + 1) * 60, 7201, 60):
            ticks = int((report - first) / 5 + 1e-9)
            per_tick = Counter(int((s - first) / 5 + 1e-9) for s in seen if s < report)
            rates = []
            for minutes in (1, 5, 15):
                a = 1 - math.exp(-5 / (60 * minutes))
                rates.append(sum((1 if t == 0 else a) * n / 5 * (1 - a) ** (ticks - 1 - t) for t, n in per_tick.items() if t < ticks))
            n = sum(s < report for s in seen)
            expected[name, report] = (n, n / (report - first), *(r if r >= 1e-9 else 0 for r in rates))
    got = {
        (r.name, int(r.report_at.timestamp() - T0.timestamp())): (r["count"], r.mean_rate, r.rate_1m, r.rate_5m, r.rate_15m)
        for r in metric_history.read_metric_rates(spark, out).collect()
    }
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-6, abs=1e-9) for k in got)


def test_quantiles_of_any_hours_come_from_their_summaries(spark, scratch_dir):
    job = lambda i, n, o, c: metric_history.metric_quantile_history_job(spark, i, n, o, c)
    out, usable = observed(spark, scratch_dir, observations(2, 900, 12_000), job)
    hour = dt.timedelta(hours=1)
    ranges = [(T0, T0 + 2 * hour), (T0 + hour, T0 + 4 * hour), (T0 + 9 * hour, T0 + 10 * hour)]
    got = {(r.range_start.timestamp(), r.name, r.kind): r for r in metric_history.read_metric_quantiles(spark, out, ranges).collect()}
    expected = defaultdict(list)
    for r in usable:
        for start, end in ranges:
            if r[4] != "counter" and start <= r[1] < end:
                expected[start.timestamp(), r[3], r[4]].append(r[5])
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        values.sort()
        row = got[key]
        assert (row["count"], row["min"], row["max"]) == (len(values), values[0], values[-1])
        for share, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            places = [k for k, v in enumerate(values, 1) if v == value]
            assert min(abs(k - math.ceil(share * len(values))) for k in places) <= max(1, 0.01 * len(values))


def test_samples_merge_into_the_sample_of_all(spark, scratch_dir):
    rows = observations(3)
    job = lambda i, n, o, c: metric_history.metric_recent_sample_job(spark, i, n, o, c, size=20)
    daily, usable = observed(spark, f"{scratch_dir}/a", rows, job, parts=4)
    once, _ = observed(spark, f"{scratch_dir}/b", rows[::-1], job, parts=1)
    one, other = (sorted(metric_history.read_recent_sample(spark, x).collect()) for x in (daily, once))
    assert one == other
    sizes = Counter((r[3], r[4]) for r in usable if r[4] != "counter")
    assert Counter((r.name, r.kind) for r in one) == {k: min(20, n) for k, n in sizes.items()}


def test_malformed_bodies_are_recovered_once(spark, scratch_dir):
    echo, decrypt = bodies.ECHO_ROUTE, bodies.DECRYPT_ROUTE
    texts = [
        (echo, r'{\"a\":\"x\",\"b\":1,\"c\":true}'), (echo, r'{\"b\":\"many\"}'), (echo, '{"a":"fine"}'), (echo, "{"), (decrypt, r'{\"crypt\":\"a\nb\"}'),
        (decrypt, None), ("/other", r"\{"),
    ]
    rows = [(i, T0, route, "application/json", text) for i, (route, text) in enumerate(texts)]
    named = dict(zip(["body_id", "received_at", "route", "content_type", "body"], zip(*rows)))
    spark.createDataFrame([tuple(named[c][i] for c in REQUEST_BODIES.names) for i in range(len(rows))], REQUEST_BODIES).write.parquet(f"{scratch_dir}/request_bodies.parquet")
    loaded = f"{scratch_dir}/loaded"
    bodies.request_body_load_job(spark, scratch_dir, output=loaded)
    for _ in range(2):
        got = {r.body_id: (r.status, r.crypt, r.a, r.b, r.c) for r in bodies.malformed_body_recovery_job(spark, scratch_dir, loaded=loaded).collect()}
        none = (None,) * 4
        assert got == {0: ("recovered", None, "x", 1, True), 1: ("bad_field", *none), 3: ("malformed", *none), 4: ("recovered", "anb", None, None, None), 5: ("malformed", *none)}
        assert sorted(map(tuple, bodies.read_loaded_bodies(spark, loaded, echo, bodies.ECHO_RECORD).collect())) == [(0, "x", 1, True), (2, "fine", None, None)]


@pytest.mark.parametrize("body, fits", [('{"crypt":""}', True), ('{"crypt":""}]', False), ('{"crypt":""}] junk', False), ('{"crypt":"","n":NaN}', False), ('[{"crypt":""}]', False)])
def test_decrypt_answers_one_json_object_only(spark, body, fits):
    row = bodies.decrypt_responses(spark.createDataFrame([(body,)], "body string")).first()
    assert (row.crypt, row.response) == (("", '{"result":""}') if fits else (None, '{"result":null}'))


def test_totals_from_a_saved_table_pass_tokens_in_lists():
    class Value:
        """A stored value that exists from the start."""

        value = (["a"], [10])
        exists = lambda self: True
        get = lambda self: self.value

        def update(self, value):
            self.value = value

    counter = kept.RunningTotals()
    counter.stored = Value()
    tokens = pd.DataFrame({
        "bucket": [0, 0], "word": [["a", "b"], ["a"]], "batch_no": [[2, 1], [1]], "received_at": [[5, 5], [5]],
        "line_id": [[3, 2], [1]], "pos": [[0, 0], [0]],
    })
    (rows,) = counter.handleInputRows((0,), iter([tokens]), None)
    assert [list(lists) for lists in rows.iloc[0]] == [[1, 2, 3], [0, 0, 0], ["a", "b", "a"], [11, 1, 12]]
    assert len(rows) == 1 and dict(zip(*counter.stored.value)) == {"a": 12, "b": 1}
