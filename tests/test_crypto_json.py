"""Known answers for encryption, payload extraction and the JSON endpoints."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from feedtally.functions.json_records import bind_echo_record, parses_strict
from feedtally.functions.urls import url_host, url_path
from feedtally.plans.bodies import decrypt_responses, echo_records

# Test-only key and IV, made up for these tests.
KEY = "fixture-key     "
IV = "0123456789abcdef"
CT = "WsriUZWJdyBsDvX1AJRo9Q=="
KNOWN = [
    ("", "9o2RpqfP9t82xXSwY+PdOw=="),
    ("id=7&page=2", CT),
    ("héllo 世界", "lbaL9BAIClPftmAAUNpFFA=="),
    (
        "x" * 64,
        "uCj7fEMVdEejUIyGf5eg/8RYd1LhWdtVBUfCBUPelUI709XMKo4nBXSc40D8XSdYuZRPNsep0ZaE"
        "YOmxqiatkBodYBpDqGuaOwQBP2/CxCg=",
    ),
]


def test_host_and_path(spark):
    df = spark.createDataFrame(
        [(" https://h.example/a/b?x=1",), ("http://h2?q",), ("ftp://x/y",), ("https://h3",), (None,)], "url string"
    )
    got = [tuple(r) for r in df.select(url_host(F.col("url")), url_path(F.col("url"))).collect()]
    assert got == [("h.example", "/a/b"), ("h2", ""), (None, None), ("h3", ""), (None, None)]


def test_decrypt_endpoint_answers(spark):
    bodies = spark.createDataFrame(
        [(1, '{"crypt":"p=' + CT + '"}'), (2, '{"crypt":"!!!"}'), (3, "{}"), (4, None),
         (5, '{"crypt":"x","crypt":"' + CT + '"}'), (6, '["crypt"]')],
        "body_id long, body string",
    )
    got = {r.body_id: r.response for r in decrypt_responses(bodies, KEY, IV, "p").collect()}
    assert json.loads(got[1]) == {"result": "id=7&page=2"}
    assert got[2] == '{"result":null}'
    assert got[3] == '{"result":null}'
    assert got[4] == '{"result":null}'
    assert json.loads(got[5]) == {"result": "id=7&page=2"}
    assert got[6] == '{"result":null}'


@pytest.mark.parametrize(
    "body,expected",
    [
        ('{"a":"x","b":1,"c":true}', ("x", 1, True, "ok")),
        ('{"a":"x","z":1}', ("x", None, None, "ok")),
        ('{"a":5,"b":"7","c":"true"}', ("5", 7, True, "ok")),
        ('{"b":1.9}', (None, 1, None, "ok")),
        ('{"b":-1.9}', (None, -1, None, "ok")),
        ('{"b":3000000000}', (None, None, None, "bad_field")),
        ('{"a":{"x":1}}', (None, None, None, "bad_field")),
        ('{"c":"yes"}', (None, None, None, "bad_field")),
        ('{"a":"x","a":"y"}', ("y", None, None, "ok")),
        ("{bad", (None, None, None, "malformed")),
        ("[1]", (None, None, None, "malformed")),
        ('{"a":"x",}', (None, None, None, "malformed")),
        ("null", (None, None, None, "malformed")),
        ("", (None, None, None, "malformed")),
        (None, (None, None, None, "malformed")),
    ],
)
def test_echo_binding(body, expected):
    assert bind_echo_record(body) == expected


def test_echo_json_written_back(spark):
    bodies = spark.createDataFrame([(1, '{"c":false,"a":"é"}'), (2, "{bad")], "body_id long, body string")
    got = {r.body_id: (r.status, r.json) for r in echo_records(bodies).collect()}
    assert got[1] == ("ok", '{"a":"é","b":null,"c":false}')
    assert got[2] == ("malformed", None)


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"a":"x","b":1}', True),
        ('{"a":"xny"}', True),
        ('{"a":"x"y"}', False),
        (' {"a":1,"a":2} ', True),
        ('{"a":"x"} x', False),
        ("NaN", False),
        ('"s"', True),
        ("", False),
    ],
)
def test_strict_json(text, ok):
    assert parses_strict(text) is ok
