"""Strict JSON checks and record binding for request bodies.

Spark's JSON parsers are lenient where these jobs must be strict (trailing
text after a value is ignored) and strict where they must be lenient (a
repeated key is an error).  These two Arrow-batched pandas UDFs parse each body
once with Python's ``json`` module under RFC 8259 rules, a repeated key keeping
its last value.  They are per-row helpers; grouping and output stay in Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class _Number(str):
    """A JSON number kept as its source text."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _loads(text: str):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)


def parses_strict(text: str | None) -> bool | None:
    """True when ``text`` is exactly one RFC 8259 JSON value (surrounding whitespace allowed)."""
    if text is None:
        return None
    try:
        _loads(text)
    except (ValueError, RecursionError):
        return False
    return True


@F.pandas_udf(BooleanType())
def json_parses(texts: pd.Series) -> pd.Series:
    """Vectorized :func:`parses_strict`."""
    return texts.map(parses_strict, na_action="ignore").astype("boolean")


_NUMBER_TEXT = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _as_int(value) -> int | None:
    if isinstance(value, _Number) or (isinstance(value, str) and re.fullmatch(_NUMBER_TEXT, value)):
        try:
            exact = Decimal(value)
            if exact.adjusted() > 10:  # expanding a huge exponent could take hours
                raise ValueError("out of range")
            number = int(exact)
        except (InvalidOperation, ValueError, OverflowError):
            raise ValueError("not a number") from None
        if INT_MIN <= number <= INT_MAX:
            return number
    raise ValueError("not a 32-bit integer")


def _to_string(value) -> str:
    if isinstance(value, (dict, list)):
        raise ValueError("not a scalar")
    if isinstance(value, bool):
        return "true" if value else "false"
    return _encodable(str(value))


def _to_int(value) -> int:
    if isinstance(value, (bool, dict, list)):
        raise ValueError("not a number")
    return _as_int(value)


def _to_boolean(value) -> bool:
    if isinstance(value, bool):
        return value
    if type(value) is str and value in ("true", "false"):
        return value == "true"
    raise ValueError("not a boolean")


# Field types of a record: how a JSON value is read, the Spark type and the pandas type.
FIELD_TYPES = {
    "string": (_to_string, StringType(), "object"),
    "int": (_to_int, IntegerType(), "Int32"),
    "boolean": (_to_boolean, BooleanType(), "boolean"),
}
ECHO_RECORD = {"a": "string", "b": "int", "c": "boolean"}


def bind_record(text: str | None, record: Mapping[str, str]) -> tuple[dict, str]:
    """The fields of ``record`` read from a body, and a status.

    ``malformed`` unless the body is one JSON object; ``bad_field`` when a value cannot take its
    field's type; else ``ok``.  Only ``ok`` bodies give values; missing and null fields are null.
    """
    if text is None:
        return {}, "malformed"
    try:
        obj = _loads(text)
    except (ValueError, RecursionError):
        return {}, "malformed"
    if not isinstance(obj, dict):
        return {}, "malformed"
    values = {}
    for field, kind in record.items():
        value = obj.get(field)
        try:
            values[field] = None if value is None else FIELD_TYPES[kind][0](value)
        except ValueError:
            return {}, "bad_field"
    return values, "ok"


def bind_echo_record(text: str | None) -> tuple:
    """``(a, b, c, status)`` of a body bound to :data:`ECHO_RECORD`."""
    values, status = bind_record(text, ECHO_RECORD)
    return (*(values.get(field) for field in ECHO_RECORD), status)


def _encodable(text: str) -> str:
    """``text`` with lone surrogates, which UTF-8 cannot hold, replaced by U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def bind_by_route(route: Column, body: Column, records: Mapping[str, Mapping[str, str]]) -> Column:
    """Bind each body to the record of its route: a struct of all records' fields and ``status``.

    A route without a record gives ``no_record``.  Routes may share a field if they give it one type.
    """
    kinds: dict[str, str] = {}
    for record in records.values():
        for field, kind in record.items():
            if kind not in FIELD_TYPES:
                raise ValueError(f"field {field!r} has the unknown type {kind!r}")
            if kinds.setdefault(field, kind) != kind:
                raise ValueError(f"field {field!r} has two types: {kinds[field]} and {kind}")
    if "status" in kinds:
        raise ValueError("a record cannot have a field named status")
    records = {name: dict(record) for name, record in records.items()}
    fields = [StructField(field, FIELD_TYPES[kind][1]) for field, kind in kinds.items()]

    @F.pandas_udf(StructType([*fields, StructField("status", StringType())]))
    def bound(routes: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(routes, texts):
            record = records.get(name)
            values, status = ({}, "no_record") if record is None else bind_record(text, record)
            rows.append([*(values.get(field) for field in kinds), status])
        out = pd.DataFrame(rows, columns=[*kinds, "status"], dtype="object")
        return out.astype({field: FIELD_TYPES[kind][2] for field, kind in kinds.items()})

    return bound(route, body)


def bind_echo(body: Column) -> Column:
    """Struct ``(a, b, c, status)`` for each request body."""
    return bind_by_route(F.lit("echo"), body, {"echo": ECHO_RECORD})
