import json
import math
import os

import pandas as pd
import pytest

from fleetpulse.operators import ingest
from tests.helpers import records, sample

BASE = '{"host":"h","metric_name":"m","value":1}'

# Made-up records for the test, several deliberately broken. Each case changes one thing in BASE;
# expected (parsed, accepted reason).
CASES = [
    ('{"host":"h","metric_name":"m","value":1,"valid":true}', True, None),
    ('{"host":"h","metric_name":"m","value":-5}', True, None),
    ('{"host":"h","metric_name":"m","value":"42.5"}', True, None),
    ('{"host":7,"metric_name":"m","value":1}', True, None),
    ('{"host":"h","metric_name":"m","value":1,"timestamp":1.5}', True, None),
    ('{"host":"h","metric_name":"m","value":1,"value":2}', True, None),
    ('{"host":"h","metric_name":"m","value":1} trailing text', True, None),
    ('{"host":"\\u00a0","metric_name":"m","value":1}', True, None),
    ('{"metric_name":"m","value":1}', True, "invalid"),
    ('{"host":null,"metric_name":"m","value":1}', True, "invalid"),
    ('{"host":"","metric_name":"m","value":1}', True, "invalid"),
    ('{"host":"\\t\\n","metric_name":"m","value":1}', True, "invalid"),
    ('{"host":"\\u2003","metric_name":"m","value":1}', True, "invalid"),
    ('{"host":"h","metric_name":"m"}', True, "invalid"),
    ('{"host":"h","metric_name":"m","value":null}', True, "invalid"),
    ('{"host":"h","metric_name":"m","value":"NaN"}', True, "invalid"),
    ('{"host":"h","metric_name":"m","value":1e999}', True, "invalid"),
    ("null", True, "invalid"),
    ('{"host":"h","metric_name":"m","value":NaN}', False, "malformed"),
    ("{'host':'h','metric_name':'m','value':1}", False, "malformed"),
    ('{"host":"h","metric_name":"m","value":true}', False, "malformed"),
    ('{"host":"h","metric_name":"m","value":1,"timestamp":"abc"}', False, "malformed"),
    ('{"host":{"a":1},"metric_name":"m","value":1}', False, "malformed"),
    ('[{"host":"h","metric_name":"m","value":1}]', False, "malformed"),
    ('{"host":"h","metric_name":"m","val', False, "malformed"),
    ("", False, "malformed"),
    (None, False, "malformed"),
]


def test_binding_cases(spark):
    rows = [("k", text, 0, 0, i) for i, (text, _, _) in enumerate(CASES)]
    parsed = ingest.with_reason(ingest.parse_metrics(records(spark, rows))).toPandas().set_index("offset")
    for i, (text, ok, reason) in enumerate(CASES):
        row = parsed.loc[i]
        assert bool(row["parsed"]) is ok, text
        assert (row["reason"] if isinstance(row["reason"], str) else None) == reason, text


def test_binding_values(spark):
    rows = [
        ("k", '{"host":7,"metric_name":"m","value":"42.5","timestamp":1.5}', 0, 0, 0),
        ("k", '{"host":"h","metric_name":"m","value":1,"value":2} x', 0, 0, 1),
        ("k", '{"metric_name":"m","value":1,"host":"a\\"b"}', 0, 0, 2),
    ]
    got = ingest.parse_metrics(records(spark, rows)).orderBy("offset").collect()
    assert (got[0]["host"], got[0]["value"], got[0]["timestamp"]) == ("7", 42.5, 1)
    assert got[1]["value"] == 2.0
    assert got[2]["host"] == 'a"b'


def test_null_key_is_set_aside(spark):
    rows = [(None, BASE, 0, 0, 0), ("k", BASE, 0, 0, 1)]
    assert ingest.accepted_records(records(spark, rows)).count() == 1
    rejected = ingest.rejected_records(records(spark, rows)).collect()
    assert [(r["offset"], r["reason"]) for r in rejected] == [(0, "null_key")]


def _brute_force(text):
    """Independent binding of one record, following the documented rules."""
    if text is None or text == "":
        return False, None
    try:
        doc, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return False, None
    if doc is None:
        return True, None
    if not isinstance(doc, dict):
        return False, None

    def label(v):
        if v is None:
            return None
        if isinstance(v, (dict, list)):
            raise ValueError
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    try:
        host, name = label(doc.get("host")), label(doc.get("metric_name"))
        value = doc.get("value")
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            raise ValueError
        if isinstance(value, str):
            value = None if value.strip() in ("", "null") else float(value)
        value = None if value is None else float(value)
        ts = doc.get("timestamp")
        if isinstance(ts, bool) or isinstance(ts, (dict, list)):
            raise ValueError
        if isinstance(ts, str):
            ts = None if ts.strip() in ("", "null") else float(ts)
        ts = None if ts is None else int(ts)
    except (ValueError, OverflowError):
        return False, None
    return True, (host, name, value, ts)


def _reject(name):
    raise ValueError(name)


def test_labels(spark):
    rows = [("k", sample("web 1", "cpu", 1.005), 0, 0, 0), ("k", sample("h", "m", -0.001), 0, 0, 1)]
    accepted = ingest.accepted_records(records(spark, rows))
    labels = accepted.select("offset", ingest.metric_label(accepted.host, accepted.metric_name, accepted.value)
                             .alias("label")).orderBy("offset").collect()
    assert [r["label"] for r in labels] == ["[web 1] cpu: 1.01", "[h] m: -0.00"]
