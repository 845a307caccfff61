"""Request decoding against a plain-Python reading of every logged body
(sf0.01): the JSON decoder of the standard library (which, like the
service, accepts NaN and Infinity tokens and keeps the last of repeated
keys) and URL form decoding."""

import json
import math
import re
from urllib.parse import unquote_plus

from barforge import catalog
from barforge.sources.tables import LandingTables

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        try:
            out = float(value)
        except OverflowError:
            return None
    elif isinstance(value, str):
        text = value.strip()
        if not DECIMAL.fullmatch(text):
            return None
        out = float(text)
    else:
        return None
    return out if math.isfinite(out) else None


def decode_json(body):
    try:
        doc = json.loads(body.strip()) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, None, "invalid_json"
    if "moving_average" not in doc or "rolling_median" not in doc:
        return None, None, "missing_field"
    ma, rm = _number(doc["moving_average"]), _number(doc["rolling_median"])
    if ma is None or rm is None:
        return None, None, "invalid_value"
    return ma, rm, None


def decode_form(body):
    fields = {}
    for piece in (body or "").split("&"):
        name, _, value = piece.partition("=")
        fields.setdefault(unquote_plus(name), unquote_plus(value))
    ma, aj = fields.get("MA"), fields.get("AJ")
    if ma is None or aj is None:
        return ma, aj, None, None, "missing_field"
    a, b = _number(ma), _number(aj)
    if a is None or b is None:
        return ma, aj, None, None, "invalid_value"
    return ma, aj, a, b, None


def _bodies(spark, folder, route):
    rows = LandingTables(spark, folder).scoring_requests().where(
        f"route = '{route}' AND method = 'POST'"
    ).select("request_id", "received_at", "body").collect()
    return rows


def test_json_decoding_matches_standard_library(spark, sf001):
    want = sorted(
        ((r["request_id"], r["received_at"], *decode_json(r["body"])) for r in _bodies(spark, sf001, "/volume_prediction")),
        key=repr,
    )
    got = sorted((tuple(r) for r in catalog.parse_json_requests(spark, sf001).collect()), key=repr)
    assert got == want


def test_form_decoding_matches_url_decoding(spark, sf001):
    want = sorted(
        ((r["request_id"], r["received_at"], *decode_form(r["body"])) for r in _bodies(spark, sf001, "/predict")),
        key=repr,
    )
    got = sorted((tuple(r) for r in catalog.parse_form_requests(spark, sf001).collect()), key=repr)
    assert got == want
