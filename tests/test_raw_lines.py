"""Exported JSON lines: parsing, typing and rejection against a plain-Python reading.

The reference reading uses Python's json module with numbers kept as the
text written in the line.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables
from wifisets.plans import collections, ingest, steps
from wifisets.sources.raw import parse_lines, reject_reason, scalar_text

FIELDS = ("apMac", "proto", "url", "clientMac")
HEX24 = re.compile(r"[0-9A-Fa-f]{24}\Z")
APS = ("00:21:26:00:10:A3", "00:21:26:00:14:C3")


class Number(str):
    """A JSON number, held as the text written in the line."""


def load(line: str):
    """Parsed object or a marker; numbers stay as their written text."""
    s = line.strip()
    if not s:
        return "not_json"
    try:
        return json.loads(s, parse_int=Number, parse_float=Number)
    except ValueError:
        return "not_json"


def text_of(v):
    """A string as is, a number as written; anything else gives no value."""
    return str(v) if isinstance(v, str) else None


def is_text(v):
    return isinstance(v, str) and not isinstance(v, Number)


def classify(line: str):
    v = load(line)
    if v == "not_json":
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    i = v.get("_id")
    if isinstance(i, dict):
        i = i.get("$oid")
    if not (is_text(i) and HEX24.match(i)):
        return "bad_id", None
    if any(isinstance(v.get(f), (dict, list)) for f in FIELDS):
        return "bad_type", None
    return None, v


def raw_rows(table_set):
    return pq.read_table(f"{tables(table_set)}/wifi_audit_raw.parquet").to_pylist()


def id_text(v):
    i = v.get("_id")
    if isinstance(i, dict):
        i = i.get("$oid")
    return str(i) if is_text(i) else None


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_rejects(spark, table_set):
    want = Counter()
    for r in raw_rows(table_set):
        reason, _ = classify(r["doc"])
        if reason:
            want[(r["line_id"], r["batch"], reason)] += 1
    got = Counter(tuple(r) for r in reference_rejects(spark, table_set))
    assert got == want


def reference_rejects(spark, table_set):
    return ingest.raw_audit_rejects_query(spark, tables(table_set)).collect()


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_ingest_keeps_earliest_line_per_id(spark, table_set):
    best = {}
    for r in sorted(raw_rows(table_set), key=lambda r: r["line_id"]):
        reason, v = classify(r["doc"])
        if reason:
            continue
        key = id_text(v).lower()
        if key not in best:
            best[key] = (key, *[text_of(v.get(f)) for f in FIELDS])
    got = Counter(tuple(r) for r in ingest.ingest_raw_audit_query(spark, tables(table_set)).collect())
    assert got == Counter(best.values())


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_scan_keyed(spark, table_set):
    want = Counter()
    for r in raw_rows(table_set):
        v = load(r["doc"])
        if not isinstance(v, dict):
            continue
        i = id_text(v)
        if i is None:
            continue
        want[(r["line_id"], i, *[text_of(v.get(f)) for f in FIELDS])] += 1
    got = Counter(tuple(r) for r in steps.scan_keyed_query(spark, tables(table_set)).collect())
    assert got == want


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_job_clients_from_raw(spark, table_set):
    sets = {}
    for r in raw_rows(table_set):
        v = load(r["doc"])
        if not isinstance(v, dict) or not is_text(v.get("apMac")) or v.get("apMac") not in APS:
            continue
        members = sets.setdefault(v["apMac"], set())
        c = v.get("clientMac")
        if isinstance(c, str):
            members.add(c)
    got = {r["_id"]: (r["apMac"], set(r["clientMac"])) for r in
           collections.job_clients_from_raw_query(spark, tables(table_set)).collect()}
    assert got == {ap: (ap, m) for ap, m in sets.items()}


def test_numbers_keep_their_written_text(spark):
    # Made-up export lines covering each kind of field value.
    lines = [
        (1, "b", '{"_id":"69a3bbfb6d0000672700000b","apMac":"A","clientMac":42.0}'),
        (2, "b", '  {"_id":{"$oid":"69A3BBFB6D0000672700000C"},"apMac":"A","clientMac":7}  '),
        (3, "b", '{"_id":"69a3bbfb6d0000672700000d","apmac":"A","clientMac":null}'),
        (4, "b", '{"_id":"69a3bbfb6d0000672700000e","apMac":["A","B"]}'),
        (5, "b", '[1, 2]'),
        (6, "b", '{"_id":ObjectId("69a3bbfb6d0000672700000f")}'),
        (7, "b", '{"_id":"69a3bbfb6d00006727","apMac":"A"}'),
        (8, "b", '   '),
        (9, "b", '{"_id":"69a3bbfb6d0000672700001a","url":"caf\\u00e9.example","proto":"http"}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, batch string, doc string")
    parsed = parse_lines(df)
    rows = {r["line_id"]: r for r in parsed.select(
        "line_id", reject_reason(parsed).alias("reason"),
        *[scalar_text(f).alias(f) for f in FIELDS]).collect()}
    assert rows[1]["clientMac"] == "42.0" and rows[1]["reason"] is None
    assert rows[2]["clientMac"] == "7" and rows[2]["reason"] is None
    assert rows[3]["apMac"] is None and rows[3]["reason"] is None
    assert rows[4]["reason"] == "bad_type"
    assert rows[5]["reason"] == "not_object"
    assert rows[6]["reason"] == "not_json"
    assert rows[7]["reason"] == "bad_id"
    assert rows[8]["reason"] == "not_json"
    assert rows[9]["url"] == "café.example"


def test_escaped_ap_still_matches(spark):
    # Made-up export lines: the AP written with \u escapes, and a line without the AP.
    lines = spark.createDataFrame([
        (1, "b", '{"_id":"69a3bbfb6d0000672700000b","apMac":"00:21:26:00:10:\\u0041\\u0033","clientMac":"c1"}'),
        (2, "b", '{"_id":"69a3bbfb6d0000672700000c","apMac":"00:21:26:00:10:A3","clientMac":"c2"}'),
        (3, "b", '{"_id":"69a3bbfb6d0000672700000d","apMac":"aa:bb:cc:dd:ee:ff","clientMac":"c3"}'),
    ], "line_id bigint, batch string, doc string")
    got = sorted(collections.raw_client_pairs(lines, APS).collect())
    assert got == [(APS[0], "c1"), (APS[0], "c2")]
