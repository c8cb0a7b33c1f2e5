"""Strict JSON text checks, a few records at a time.

Broker payloads follow Python's ``json`` rules: exactly one JSON value with
optional surrounding white space; ``NaN`` and ``Infinity`` are accepted; a
repeated object key keeps its last value; a byte-order mark or trailing text
fails. Spark's own JSON parsers differ on each of those points, so this one
step runs in Python. It only classifies and canonicalises the text; every field
is then read on the JVM from a ``VARIANT``.

A page may hold megabytes, so these are plain UDFs: Spark hands their rows to
Python a hundred at a time. An Arrow batch would hold ten thousand pages, with
several copies of each while it is decoded.

Canonical text is plain JSON: non-finite numbers become the strings ``"NaN"``,
``"Infinity"`` and ``"-Infinity"`` (as Spark itself writes an overflowing
number), so later numeric reads treat them as not numbers.
"""

from __future__ import annotations

import json
import math
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

DECODE_TYPE = StructType([StructField("status", StringType()),
                          StructField("is_object", BooleanType()),
                          StructField("text", StringType())])

# Ship these helpers to Python workers by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _finite(value):
    if isinstance(value, int) and abs(value) >= 10 ** 38:  # more digits than a decimal holds
        try:
            value = float(value)
        except OverflowError:
            return "Infinity" if value > 0 else "-Infinity"
    if isinstance(value, float) and not math.isfinite(value):
        return "NaN" if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity")
    if isinstance(value, dict):
        return {k: _finite(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_finite(v) for v in value]
    return value


def _written(value, **options) -> str:
    """JSON text; with ASCII escapes if it holds half of a character pair, which UTF-8 has no bytes for."""
    text = json.dumps(value, ensure_ascii=False, **options)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        text = json.dumps(value, **options)
    return text


def classify_bytes(raw) -> tuple[str, bool, str | None]:
    """(status, is_object, canonical JSON of an object) for one payload."""
    if raw is None:
        return "null_value", False, None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", False, None
    return classify_text(text)


def classify_text(text) -> tuple[str, bool, str | None]:
    """As ``classify_bytes``; an object nested too deeply to be read later has no canonical text."""
    if text is None:
        return "null_value", False, None
    if not text.strip():
        return "blank", False, None
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return "bad_json", False, None
    if value is None:
        return "json_null", False, None
    if isinstance(value, dict):
        try:
            return "ok", True, _written(_finite(value), allow_nan=False)
        except RecursionError:
            return "ok", True, None
    return "ok", False, None


def tag_text(text, currency) -> str | None:
    """The JSON object in ``text`` with key ``currency`` set, as JSON text; else None.

    Values are written back as Python's ``json`` writes them, so numbers keep
    their spelling and ``NaN`` stays a number.
    """
    status, is_object, _ = classify_text(text)
    if not is_object:
        return None
    doc = json.loads(text)
    doc["currency"] = currency
    return _written(doc)


_decode_bytes = udf(classify_bytes, DECODE_TYPE, useArrow=False)
_decode_text = udf(classify_text, DECODE_TYPE, useArrow=False)
_tag_objects = udf(tag_text, StringType(), useArrow=False)


def tag_objects(body: Column, currency: Column) -> Column:
    """``body`` with ``currency`` set when it is one JSON object, else NULL."""
    return _tag_objects(body, currency)


def decode_payload(value: Column) -> Column:
    """Struct ``(status, is_object, text)`` for a BINARY payload column."""
    return _decode_bytes(value)


def decode_body(body: Column) -> Column:
    """Struct ``(status, is_object, text)`` for a STRING body column."""
    return _decode_text(body)
