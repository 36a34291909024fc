"""Golden outputs of the three document shapes on a small hand-built collection.

The documents are made up for the test: a repeated pair, a client shared by
both selected APs, clients that differ only in case, an AP that differs only
in case, an unselected AP, and members that look like paths or operators.
"""

from __future__ import annotations

import json

from wifisets.plans import clients
from wifisets.sources.audit import AUDIT_SCHEMA
from wifisets.sources.collections import read_wrapped_json, write_wrapped_json
from wifisets.sources.audit import WRAPPED_DOC_TYPE

A, B = "00:21:26:00:10:A3", "00:21:26:00:14:C3"

ROWS = [
    ("000000000000000000000001", A, "http", "a.example.com", "ff:ee:dd:00:00:02"),
    ("000000000000000000000002", A, "http", "a.example.com", "ff:ee:dd:00:00:01"),
    ("000000000000000000000003", A, "https", "b.example.com", "ff:ee:dd:00:00:01"),
    ("000000000000000000000004", B, "http", "a.example.com", "ff:ee:dd:00:00:01"),
    ("000000000000000000000005", B, "http", "a.example.com", "FF:EE:DD:00:00:01"),
    ("000000000000000000000006", "00:21:26:00:10:a3", "http", "a.example.com", "ff:ee:dd:00:00:03"),
    ("000000000000000000000007", "aa:bb:cc:dd:ee:ff", "http", "a.example.com", "ff:ee:dd:00:00:04"),
]

FLAT = {
    A: {"_id": A, "apMac": A, "clientMac": {"ff:ee:dd:00:00:01": "", "ff:ee:dd:00:00:02": ""}},
    B: {"_id": B, "apMac": B, "clientMac": {"FF:EE:DD:00:00:01": "", "ff:ee:dd:00:00:01": ""}},
}


def _audit(spark, extra=()):
    return spark.createDataFrame(ROWS + list(extra), AUDIT_SCHEMA)


def test_flat_shape(spark, scratch):
    out = clients.write_client_sets(_audit(spark), f"{scratch}/flat", shape="flat")
    got = {r["_id"]: {"_id": r["_id"], "apMac": r["apMac"], "clientMac": dict(r["clientMac"])}
           for r in out.collect()}
    assert got == FLAT


def test_lower_shape(spark, scratch):
    out = clients.write_client_sets(_audit(spark), f"{scratch}/lower", shape="lower")
    assert out.columns == ["_id", "apmac", "clientmac"]
    got = {r["_id"]: (r["apmac"], dict(r["clientmac"])) for r in out.collect()}
    assert got == {k: (v["apMac"], v["clientMac"]) for k, v in FLAT.items()}


def test_wrapped_shape_as_json_lines(spark, scratch):
    docs = clients.shape_docs(clients.selected_sets(_audit(spark)), "wrapped")
    write_wrapped_json(docs, f"{scratch}/wrapped")
    lines = sorted(spark.read.text(f"{scratch}/wrapped").collect(), key=lambda r: r["value"])
    assert [json.loads(r["value"]) for r in lines] == [
        {A: {"apMac": A, "clientMac": FLAT[A]["clientMac"]}},
        {B: {"apMac": B, "clientMac": FLAT[B]["clientMac"]}},
    ]
    assert read_wrapped_json(spark, f"{scratch}/wrapped", WRAPPED_DOC_TYPE).count() == 2


def test_report_on_golden_rows(spark, scratch):
    audit_path = f"{scratch}/audit"
    _audit(spark).write.parquet(audit_path)
    (n, first_doc), = clients.run_client_sets_report(spark, audit_path, f"{scratch}/out").collect()
    assert n == 5
    assert json.loads(first_doc) == dict(zip(("_id", "apMac", "proto", "url", "clientMac"), ROWS[0]))


def test_odd_members_and_null_clients(spark, scratch):
    extra = [
        ("000000000000000000000008", A, "http", "x", ""),
        ("000000000000000000000009", A, "http", "x", "a.b"),
        ("00000000000000000000000a", A, "http", "x", "$x"),
        ("00000000000000000000000b", A, "http", "x", None),
        ("00000000000000000000000c", "00:21:26:00:14:C3 ", "http", "x", "pad"),
    ]
    out = clients.write_client_sets(_audit(spark, extra), f"{scratch}/odd", shape="flat")
    got = {r["_id"]: set(r["clientMac"]) for r in out.collect()}
    assert got[A] == {"ff:ee:dd:00:00:01", "ff:ee:dd:00:00:02", "", "a.b", "$x"}
    assert set(got) == {A, B}


def test_ap_with_only_null_clients_gets_an_empty_map(spark, scratch):
    rows = [("000000000000000000000001", A, "http", "x", None)]
    out = clients.write_client_sets(spark.createDataFrame(rows, AUDIT_SCHEMA), f"{scratch}/empty")
    assert [(r["_id"], dict(r["clientMac"])) for r in out.collect()] == [(A, {})]


def test_no_match_writes_no_document(spark, scratch):
    out = clients.write_client_sets(_audit(spark), f"{scratch}/none", aps=[])
    assert out.count() == 0
