"""Document rendering, the keyed and append sinks, and the collection jobs' rerun rules."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import duckdb_rows, norm
from wifisets.plans import clients, collections, ingest, steps
from wifisets.sources.audit import AUDIT_SCHEMA, FLAT_DOC_SCHEMA, read_collection
from wifisets.sources.collections import KeyClashError, write_append, write_keyed
from wifisets.sources.versions import VersionedTable

APS = ("00:21:26:00:10:A3", "00:21:26:00:14:C3")
FIELDS = ("_id", "apMac", "proto", "url", "clientMac")


def audit_rows(table_set):
    return pq.read_table(f"{tables(table_set)}/wifi_audit.parquet").to_pylist()


def without_nulls(row):
    return {k: row[k] for k in FIELDS if row[k] is not None}


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_doc_to_json_renders_matching_rows(spark, table_set):
    want = Counter(json.dumps(without_nulls(r), sort_keys=True)
                   for r in audit_rows(table_set) if r["apMac"] in APS)
    got = Counter(json.dumps(json.loads(r["doc"]), sort_keys=True)
                  for r in steps.doc_to_json_query(spark, tables(table_set)).collect())
    assert got == want


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_report_counts_samples_and_appends(spark, table_set, scratch):
    matching = [r for r in audit_rows(table_set) if r["apMac"] in APS]
    target = f"{scratch}/wrapped"
    report = clients.run_client_sets_report(spark, f"{tables(table_set)}/wifi_audit.parquet", target)
    (n, first_doc), = report.collect()
    assert n == len(matching)
    assert json.loads(first_doc) == without_nulls(min(matching, key=lambda r: r["_id"]))
    written = read_collection(spark, target, clients.shape_schema("wrapped")).collect()
    assert sorted(list(r["doc"].keys())[0] for r in written) == sorted({r["apMac"] for r in matching})


def test_report_on_no_match_writes_nothing(spark, scratch):
    target = f"{scratch}/wrapped"
    report = clients.run_client_sets_report(spark, f"{tables('odd')}/wifi_audit.parquet", target,
                                            aps=["no-such-ap"])
    assert report.collect()[0] == (0, None)
    with pytest.raises(Exception):
        read_collection(spark, target, clients.shape_schema("wrapped")).collect()


def test_keyed_write_refuses_clashes_and_leaves_target(spark, scratch):
    target = f"{scratch}/keyed"
    docs = spark.createDataFrame([("a", "a", {"x": ""}), ("b", "b", {})], FLAT_DOC_SCHEMA)
    write_keyed(docs, target)
    again = spark.createDataFrame([("b", "b", {"y": ""}), ("c", "c", {})], FLAT_DOC_SCHEMA)
    with pytest.raises(KeyClashError) as err:
        write_keyed(again, target)
    assert err.value.keys == ["b"]
    repeated = spark.createDataFrame([("d", "d", {}), ("d", "d", {"z": ""})], FLAT_DOC_SCHEMA)
    with pytest.raises(KeyClashError):
        write_keyed(repeated, target)
    after = read_collection(spark, target, FLAT_DOC_SCHEMA)
    assert sorted(r["_id"] for r in after.collect()) == ["a", "b"]


def test_append_twice_doubles(spark, scratch):
    target = f"{scratch}/append"
    rows = spark.createDataFrame([("1", "a", None, None, "c"), ("1", "a", None, None, "c")], AUDIT_SCHEMA)
    write_append(rows, target)
    write_append(rows, target)
    assert read_collection(spark, target, AUDIT_SCHEMA).count() == 4


def test_flagship_rerun_is_refused(spark, scratch):
    source = f"{tables('odd')}/wifi_audit.parquet"
    target = f"{scratch}/flat"
    first = clients.run_client_sets_job(spark, source, target).collect()
    with pytest.raises(KeyClashError):
        clients.run_client_sets_job(spark, source, target)
    assert len(read_collection(spark, target, FLAT_DOC_SCHEMA).collect()) == len(first)


def test_resume_twice_writes_nothing_the_second_time(spark, scratch):
    target = f"{scratch}/resume"
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{tables('odd')}/wifi_audit.parquet")
    write_append(spark.read.schema(FLAT_DOC_SCHEMA).parquet(f"{tables('odd')}/client_sets.parquet"), target)
    first = collections.resume_client_sets(audit, target, spark).count()
    assert first > 0
    assert collections.resume_client_sets(audit, target, spark).count() == 0


def test_upsert_is_idempotent(spark, scratch):
    folder = tables("odd")
    target = collections.client_set_collection(f"{scratch}/upsert")
    target.load(spark.read.schema(FLAT_DOC_SCHEMA).parquet(f"{folder}/client_sets.parquet"))
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{folder}/wifi_audit.parquet")
    collections.upsert_client_sets(audit, target)
    once = Counter(tuple(norm(x) for x in r) for r in target.read(spark).collect())
    collections.upsert_client_sets(audit, target)
    twice = Counter(tuple(norm(x) for x in r) for r in target.read(spark).collect())
    assert once == twice
    _, want = duckdb_rows(folder, collections.JOB_CLIENTS_UPSERT_SQL)
    assert once == Counter(tuple(norm(x) for x in r) for r in want)


def test_replayed_batch_is_applied_once(spark, scratch):
    schema = "k string, n bigint"
    table = VersionedTable(f"{scratch}/counts", spark.createDataFrame([], schema).schema)

    def add(cur, new):
        return cur.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))

    batch = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    table.upsert(batch, add, batch_id=0)
    table.upsert(batch, add, batch_id=0)
    table.upsert(spark.createDataFrame([("a", 5)], schema), add, batch_id=1)
    assert sorted(table.read(spark).collect()) == [("a", 6), ("b", 2)]


def test_export_json_round_trip(spark):
    folder = tables("odd")
    lines = collections.export_client_sets_json_query(spark, folder).collect()
    parsed = {json.loads(r["doc"])["_id"]: json.loads(r["doc"]) for r in lines}
    _, want = duckdb_rows(folder, collections.JOB_CLIENTS_ALL_APS_SQL)
    assert len(parsed) == len(lines) == len(want)
    for _id, ap, members in want:
        assert parsed[_id] == {"_id": _id, "apMac": ap, "clientMac": dict(members)}


def test_export_reads_back_with_declared_schema(spark, scratch):
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{tables('odd')}/wifi_audit.parquet")
    docs = collections.all_ap_docs(audit)
    collections.export_json(docs, f"{scratch}/json")
    back = collections.read_json_docs(spark, f"{scratch}/json")
    assert back.columns == ["_id", "apMac", "clientMac"]
    assert Counter(tuple(norm(x) for x in r) for r in back.collect()) == \
        Counter(tuple(norm(x) for x in r) for r in docs.collect())


def test_archive_rerun_replaces_days(spark, scratch):
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{tables('odd')}/wifi_audit.parquet")
    folder = f"{scratch}/archive"
    ingest.archive_by_day(audit, folder)
    ingest.archive_by_day(audit, folder)
    back = read_collection(spark, folder, ingest.ARCHIVE_SCHEMA)
    assert back.count() == audit.select("_id").distinct().count()
    days = {p.name for p in __import__("pathlib").Path(folder).iterdir() if p.name.startswith("event_date=")}
    assert len(days) == back.select("event_date").distinct().count()


def test_strict_mode_refuses_null_clients(spark, scratch):
    source = f"{tables('odd')}/wifi_audit.parquet"
    with pytest.raises(clients.InvalidClientError):
        clients.run_client_sets_job(spark, source, f"{scratch}/strict", strict=True)
    with pytest.raises(Exception):
        read_collection(spark, f"{scratch}/strict", FLAT_DOC_SCHEMA).collect()


def test_strict_mode_on_raw_lines(spark):
    # Made-up export lines: one good client, one number client.
    lines = spark.createDataFrame([
        (1, "b", '{"_id":"69a3bbfb6d0000672700000b","apMac":"00:21:26:00:10:A3","clientMac":"c"}'),
        (2, "b", '{"_id":"69a3bbfb6d0000672700000c","apMac":"00:21:26:00:10:A3","clientMac":42}'),
    ], "line_id bigint, batch string, doc string")
    assert sorted(collections.raw_client_pairs(lines, APS).collect()) == [(APS[0], "42"), (APS[0], "c")]
    with pytest.raises(clients.InvalidClientError, match="69a3bbfb6d0000672700000c"):
        collections.raw_client_pairs(lines, APS, strict=True)


def test_wrapped_json_round_trip(spark, scratch):
    from wifisets.sources.audit import WRAPPED_DOC_TYPE
    from wifisets.sources.collections import read_wrapped_json, write_wrapped_json
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{tables('odd')}/wifi_audit.parquet")
    docs = clients.shape_docs(clients.selected_sets(audit), "wrapped")
    write_wrapped_json(docs, f"{scratch}/wrapped")
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/wrapped").collect()]
    assert sorted(next(iter(d)) for d in lines) == sorted(APS)
    back = read_wrapped_json(spark, f"{scratch}/wrapped", WRAPPED_DOC_TYPE)
    assert Counter(norm(r["doc"]) for r in back.collect()) == Counter(norm(r["doc"]) for r in docs.collect())


def test_json_lines_files_read_as_raw_lines(spark, scratch):
    from wifisets.sources.raw import read_json_lines
    # Made-up export file with a good line, a truncated line and a blank line.
    path = f"{scratch}/audit-2026-03-01.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"_id":"69a3bbfb6d0000672700000b","apMac":"00:21:26:00:10:A3","clientMac":"é"}\n')
        f.write('{"_id":"69a3bbfb6d00006727\n')
        f.write('\n')
    lines = read_json_lines(spark, path)
    pairs = collections.raw_client_pairs(lines, APS).collect()
    assert pairs == [(APS[0], "é")]
    assert {r["batch"].rsplit("/", 1)[-1] for r in lines.collect()} == {"audit-2026-03-01.jsonl"}


def test_keyed_overwrite_replaces_target(spark, scratch):
    target = f"{scratch}/keyed"
    write_keyed(spark.createDataFrame([("a", "a", {"x": ""})], FLAT_DOC_SCHEMA), target)
    write_keyed(spark.createDataFrame([("a", "a", {"y": ""}), ("b", "b", {})], FLAT_DOC_SCHEMA), target,
                mode="overwrite")
    got = {r["_id"]: dict(r["clientMac"]) for r in read_collection(spark, target, FLAT_DOC_SCHEMA).collect()}
    assert got == {"a": {"y": ""}, "b": {}}


def test_flagship_on_json_lines_source(spark, scratch):
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{tables('odd')}/wifi_audit.parquet")
    audit.write.json(f"{scratch}/audit-json")
    from_json = clients.run_client_sets_job(spark, f"{scratch}/audit-json", f"{scratch}/t1", source_format="json")
    from_parquet = clients.run_client_sets_job(spark, f"{tables('odd')}/wifi_audit.parquet", f"{scratch}/t2")
    assert Counter(norm(tuple(r)) for r in from_json.collect()) == \
        Counter(norm(tuple(r)) for r in from_parquet.collect())
    plan = clients.selected_sets(clients.read_audit(spark, f"{scratch}/audit-json", "json"))
    assert "PushedFilters" in plan._jdf.queryExecution().executedPlan().toString()
