"""Small audit logs, made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from wifisets.plans.ingest import clean_audit, load_export_files
from wifisets.plans.visits import ap_silent_days, client_return_weeks, client_vendor_mix
from wifisets.sources.audit import AUDIT_SCHEMA
from wifisets.sources.raw import read_json_lines


def doc(day, ap, client, n=0, proto=None, url=None):
    secs = int(datetime(2024, 1, day, 12, tzinfo=timezone.utc).timestamp())
    return f"{secs:08x}{n:016x}", ap, proto, url, client


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_vendor_mix(spark):
    macs = ["A4:5e:10:00:00:01", "a4:5E:10:00:00:02", "02:00:00:00:00:01", "01:00:5e:00:00:01", "bad", "", None]
    rows = [doc(1, "A", m, i) for i, m in enumerate(macs)] + [doc(1, None, macs[0], 9), doc(2, "A", macs[0], 9)]
    assert found(client_vendor_mix(spark.createDataFrame(rows, AUDIT_SCHEMA))) == [
        ("A", "A4:5E:10", 2, 2 / 3), ("A", "randomized", 1, 1 / 3)]


def test_return_weeks(spark):
    # 1 January 2024 is a Monday.
    rows = [doc(7, "A", "x"), doc(8, None, "x"), doc(1, "A", "y"), doc(22, "A", "y"), doc(9, "A", "z"), doc(9, "A", None)]
    assert found(client_return_weeks(spark.createDataFrame(rows + rows, AUDIT_SCHEMA))) == [
        (date(2024, 1, 1), 0, 2, 1.0), (date(2024, 1, 1), 1, 1, 0.5), (date(2024, 1, 1), 3, 1, 0.5),
        (date(2024, 1, 8), 0, 1, 1.0)]


def test_silent_days(spark):
    rows = [doc(1, "A", "x"), doc(2, "A", "x"), doc(5, "A", None), doc(8, "B", "x"), doc(9, None, "x")]
    assert found(ap_silent_days(spark.createDataFrame(rows, AUDIT_SCHEMA))) == [
        ("A", date(2024, 1, 3), date(2024, 1, 4), 2, False), ("A", date(2024, 1, 6), date(2024, 1, 9), 4, True),
        ("B", date(2024, 1, 9), date(2024, 1, 9), 1, True)]


def test_clean_audit(spark):
    cases = {" https://me:pw@Shop.Example.:8080/a@b?c ": "shop.example", "Example.ORG..": "example.org.",
             "\t": None, None: None, "\u00c4.example#x": "\u00c4.example"}
    rows = [doc(1, "Ap", " AA-bb-CC-00-11-22\n", i, "HTTP ", url) for i, url in enumerate(cases)]
    clean = clean_audit(spark.createDataFrame(rows + rows, AUDIT_SCHEMA)).orderBy("_id").collect()
    assert [r.host for r in clean] == list(cases.values())
    assert {(r.apMac, r.clientMac, r.proto) for r in clean} == {("Ap", "aa:bb:cc:00:11:22", "http")}
    assert clean_audit(spark.createDataFrame([doc(1, "A", "no mac")], AUDIT_SCHEMA)).first().clientMac is None


def test_loading_export_files_adds_only_missing_documents(spark, scratch):
    stored, new = doc(1, "A", "old"), doc(2, "A", "new")
    spark.createDataFrame([stored], AUDIT_SCHEMA).write.parquet(f"{scratch}/audit")
    lines = [json.dumps({"_id": stored[0].upper(), "clientMac": "changed"}),
             json.dumps({"_id": {"$oid": new[0]}, "apMac": "A", "clientMac": "new"}), "{broken"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/files")
    for _ in range(2):
        load_export_files(read_json_lines(spark, f"{scratch}/files"), f"{scratch}/audit", f"{scratch}/bad")
        assert found(spark.read.parquet(f"{scratch}/audit")) == [stored, new]
        assert [r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["not_json"]
