"""Request, body and snapshot jobs checked by exact round trips and brute-force recomputation in Python."""

from __future__ import annotations

import math
from collections import Counter
from feedtally.functions.json_records import bind_echo_record, parses_strict
from feedtally.plans import bodies as B
from feedtally.plans import metrics as M
from feedtally.sources.tables import read_table


def _host_path(url):
    if url is None:
        return None, None
    text = url.strip("".join(chr(c) for c in range(0x21)))
    for scheme in ("http://", "https://"):
        if text.startswith(scheme):
            rest = text[len(scheme):]
            cut = min([i for i in (rest.find("/"), rest.find("?")) if i >= 0], default=len(rest))
            host, tail = rest[:cut], rest[cut:]
            path = tail.split("?", 1)[0] if tail.startswith("/") else ""
            return host, path
    return None, None


def test_repair_escaped_json_brute_force(spark, sf001):
    rows = B.repair_escaped_json(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "request_bodies").count()
    for r in rows:
        repaired = None if r.body is None else r.body.replace("\\", "")
        assert r.repaired == repaired
        assert r.parses == (None if repaired is None else parses_strict(repaired))


def test_echo_and_outcomes_brute_force(spark, sf001):
    bodies = read_table(spark, sf001, "request_bodies").collect()
    echo = {r.body_id: (r.a, r.b, r.c, r.status) for r in B.echo_endpoint_batch(spark, sf001).collect()}
    assert echo == {r.body_id: bind_echo_record(r.body) for r in bodies if r.route == B.ECHO_ROUTE}
    decoded = {
        r.body_id: '"result":null' not in r.response for r in B.decrypt_endpoint_batch(spark, sf001).collect()
    }
    want = Counter()
    for r in bodies:
        if r.route == B.ECHO_ROUTE:
            want[(r.route, echo[r.body_id][3])] += 1
        elif r.route == B.DECRYPT_ROUTE:
            want[(r.route, "decoded" if decoded[r.body_id] else "no_result")] += 1
        else:
            want[(r.route, "ignored")] += 1
    got = {(r.route, r.outcome): r.bodies for r in B.request_body_outcomes(spark, sf001).collect()}
    assert got == dict(want)


def test_metric_snapshot_counters_and_disabled(spark, sf001):
    snap = M.metric_snapshot_job(spark, sf001)
    counters = {r.name: r.total for r in snap.where("kind = 'counter'").collect()}
    assert counters == {r.name: r.total for r in M.metric_counters(spark, sf001).collect()}
    assert M.metric_snapshot_job(spark, sf001, enabled=False).count() == 0
