"""Streaming jobs over small arriving files: micro-batches, restarts, late rows and replays.

All rows are made up for the tests. Each ``arrive`` call adds one file to the
feed folder and runs the job until it has caught up, then stops it, so every
file is processed after a restart from the checkpoint.
"""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F


from wifisets.plans.movement import ap_transition_counts
from wifisets.sources.audit import AUDIT_SCHEMA, FLAT_DOC_SCHEMA, RAW_SCHEMA
from wifisets.sources.versions import VersionedTable
from wifisets.streaming import jobs

A, B = "00:21:26:00:10:A3", "00:21:26:00:14:C3"
_seq = itertools.count()


def oid(secs: int, n: int) -> str:
    return f"{secs:08x}{n:016x}"


class Feed:
    def __init__(self, spark, root, schema=AUDIT_SCHEMA):
        self.spark, self.folder, self.schema = spark, f"{root}/feed", schema
        self.checkpoint = f"{root}/ckpt"

    def arrive(self, rows, start):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.folder)
        source = (jobs.raw_stream if self.schema is RAW_SCHEMA else jobs.audit_stream)(self.spark, self.folder)
        jobs.run_available(start(source, self.checkpoint))


def row(secs, ap, client, n=None, url="h.example"):
    return (oid(secs, next(_seq) if n is None else n), ap, "http", url, client)


def test_client_sets_survive_restarts(spark, scratch):
    feed = Feed(spark, scratch)
    target = VersionedTable(f"{scratch}/sets", FLAT_DOC_SCHEMA)
    def start(s, c):
        return jobs.start_client_sets(s, target, c, [A, B])

    feed.arrive([row(1000, A, "c1"), row(1001, A, "c2"), row(1002, "00:21:26:00:10:a3", "x")], start)
    feed.arrive([row(1003, A, "c1"), row(1004, B, None), row(1005, A, "")], start)
    feed.arrive([row(900, B, "C1"), row(1006, " " + A, "y")], start)
    feed.arrive([], start)
    got = {r["_id"]: set(r["clientMac"]) for r in target.read(spark).collect()}
    assert got == {A: {"c1", "c2", ""}, B: {"C1"}}


def test_dedup_passes_each_id_once(spark, scratch):
    feed = Feed(spark, scratch)
    sink = f"{scratch}/dedup"
    def start(s, c):
        return jobs.start_dedup(s, sink, c)

    first = [row(1000, A, "c1", n=1), row(1001, A, "c2", n=2)]
    feed.arrive(first + [first[0]], start)
    feed.arrive([first[1], row(1002, B, "c3", n=3)], start)
    feed.arrive([first[0]], start)
    got = spark.read.schema(AUDIT_SCHEMA).parquet(sink).collect()
    assert sorted(r["_id"] for r in got) == sorted({oid(1000, 1), oid(1001, 2), oid(1002, 3)})


def test_match_counts_count_every_row_once(spark, scratch):
    feed = Feed(spark, scratch)
    target = VersionedTable(f"{scratch}/counts", jobs.MATCH_COUNT_SCHEMA)
    def start(s, c):
        return jobs.start_match_counts(s, target, c, [A, B])

    r1 = row(1000, A, "c1", n=7)
    feed.arrive([r1, r1, row(1001, B, None, n=9)], start)
    feed.arrive([row(999, A, "c2", n=3), row(1002, "x", "c2")], start)
    got = {r["apMac"]: (r["n"], r["first_id"]) for r in target.read(spark).collect()}
    assert got == {A: (3, oid(999, 3)), B: (1, oid(1001, 9))}


def test_first_seen_takes_late_rows(spark, scratch):
    feed = Feed(spark, scratch)
    target = VersionedTable(f"{scratch}/first", jobs.FIRST_SEEN_SCHEMA)
    def start(s, c):
        return jobs.start_first_seen(s, target, c)

    feed.arrive([row(5000, A, "c1", n=1)], start)
    feed.arrive([row(4000, A, "c1", n=2), row(6000, A, "c2", n=3)], start)
    feed.arrive([row(4000, A, "c1", n=1)], start)
    got = {(r["apMac"], r["clientMac"]): r["first_id"] for r in target.read(spark).collect()}
    assert got == {(A, "c1"): oid(4000, 1), (A, "c2"): oid(6000, 3)}


def test_hourly_clients_keep_windows_open(spark, scratch):
    feed = Feed(spark, scratch)
    target = VersionedTable(f"{scratch}/hourly", jobs.HOURLY_SCHEMA)
    def start(s, c):
        return jobs.start_hourly_clients(s, target, c)

    h0 = 1_772_323_200
    dup = row(h0 + 10, A, "c1")
    feed.arrive([dup, row(h0 + 20, A, "c2"), row(h0 + 3700, A, "c1")], start)
    feed.arrive([dup, row(h0 + 30, A, "c1"), row(h0 + 86400 * 2, A, None)], start)
    feed.arrive([row(h0 + 40, A, "c3")], start)
    got = {(r["hour"].timestamp(), r["active_clients"], r["requests"]) for r in target.read(spark).collect()}
    assert got == {(h0, 3, 4), (h0 + 3600, 1, 1), (h0 + 86400 * 2, 0, 1)}


def test_watermark_drops_rows_too_late(spark, scratch):
    feed = Feed(spark, scratch)
    sink = f"{scratch}/wm"
    def start(s, c):
        return jobs.start_hourly_clients_watermarked(s, sink, c)

    h0 = 1_772_323_200
    feed.arrive([row(h0 + 10, A, "c1"), row(h0 + 20, A, "c2")], start)
    feed.arrive([row(h0 + 5 * 3600, A, "c1")], start)
    feed.arrive([row(h0 + 30, A, "late")], start)
    feed.arrive([row(h0 + 9 * 3600, A, "c9")], start)
    got = {(r["hour"].timestamp(), r["active_clients"]) for r in
           spark.read.schema(jobs.HOURLY_SCHEMA).parquet(sink).collect()}
    assert (h0, 2) in got
    assert (h0 + 5 * 3600, 1) in got


def test_raw_ingest_quarantines_and_ignores_reexports(spark, scratch):
    feed = Feed(spark, scratch, RAW_SCHEMA)
    typed, rejects = f"{scratch}/typed", f"{scratch}/rejects"
    def start(s, c):
        return jobs.start_raw_ingest(s, typed, rejects, c)

    good = '{"_id":{"$oid":"69A3BBFB6D0000672700000B"},"apMac":"%s","clientMac":42.0}' % A
    feed.arrive([(1, "b1", good), (2, "b1", "{truncated"), (3, "b1", "[]")], start)
    feed.arrive([(4, "b2", good), (5, "b2", '{"_id":"69a3bbfb6d0000672700000c","url":{"x":1}}')], start)
    feed.arrive([(6, "b3", "  " + good + " ")], start)
    rows = spark.read.parquet(typed).select("_id", "apMac", "clientMac").collect()
    assert rows == [("69a3bbfb6d0000672700000b", A, "42.0")]
    bad = {(r["line_id"], r["reason"]) for r in spark.read.parquet(rejects).collect()}
    assert bad == {(2, "not_json"), (3, "not_object"), (5, "bad_type")}


def test_upsert_stream_matches_union(spark, scratch):
    feed = Feed(spark, scratch)
    target = VersionedTable(f"{scratch}/up", FLAT_DOC_SCHEMA)
    target.load(spark.createDataFrame([(A, A, {"old": ""}), ("Z", "Z", {})], FLAT_DOC_SCHEMA))
    def start(s, c):
        return jobs.start_client_sets(s, target, c, None)

    feed.arrive([row(1000, A, "c1"), row(1001, "Q", None)], start)
    feed.arrive([row(1002, A, "old"), row(1003, "Q", "q1")], start)
    got = {r["_id"]: set(r["clientMac"]) for r in target.read(spark).collect()}
    assert got == {A: {"old", "c1"}, "Z": set(), "Q": {"q1"}}


def test_continuous_trigger_processes_new_files(spark, scratch):
    target = VersionedTable(f"{scratch}/live", FLAT_DOC_SCHEMA)
    folder = f"{scratch}/feed"
    spark.createDataFrame([row(1000, A, "c1")], AUDIT_SCHEMA).write.parquet(folder)
    query = jobs.start_client_sets(jobs.audit_stream(spark, folder), target, f"{scratch}/ckpt", [A],
                                   interval="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([row(1001, A, "c2")], AUDIT_SCHEMA).write.mode("append").parquet(folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r["_id"]: set(r["clientMac"]) for r in target.read(spark).collect()} == {A: {"c1", "c2"}}


@pytest.mark.parametrize("chunks", [1, 3])
def test_stream_results_do_not_depend_on_batching(spark, scratch, chunks):
    from collections import Counter

    from tests.conftest import tables
    from tests.oracle import norm
    from wifisets.plans.analytics import hourly_active_clients
    from wifisets.plans.collections import all_ap_docs

    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{tables('odd')}/wifi_audit.parquet")
    part = F.pmod(F.xxhash64("_id", "url"), F.lit(chunks))
    sets = VersionedTable(f"{scratch}/sets", FLAT_DOC_SCHEMA)
    hourly = VersionedTable(f"{scratch}/hourly", jobs.HOURLY_SCHEMA)
    folder = f"{scratch}/feed"
    for k in range(chunks):
        audit.where(part == k).write.mode("append").parquet(folder)
        for start, ckpt in ((lambda s, c: jobs.start_client_sets(s, sets, c), "c1"),
                            (lambda s, c: jobs.start_hourly_clients(s, hourly, c), "c2")):
            jobs.run_available(start(jobs.audit_stream(spark, folder), f"{scratch}/{ckpt}"))

    def bag(df):
        return Counter(tuple(norm(x) for x in r) for r in df.collect())

    assert bag(sets.read(spark)) == bag(all_ap_docs(audit))
    assert bag(hourly.read(spark)) == bag(hourly_active_clients(audit))


@pytest.mark.parametrize("chunks", [1, 4])
def test_late_documents_correct_counted_moves(spark, scratch, chunks):
    rnd = random.Random(4)
    rows = [row(rnd.randrange(9000), rnd.choice([A, B, "C", None]), rnd.choice(["x", "y", "z", None])) for _ in range(120)]
    rows += rows[:20]
    rnd.shuffle(rows)
    feed, target = Feed(spark, scratch), VersionedTable(f"{scratch}/moves", jobs.MOVES_SCHEMA)
    for k in range(chunks):
        feed.arrive(rows[k::chunks], lambda s, c: jobs.start_transition_counts(s, f"{scratch}/timeline", target, c))
    want = ap_transition_counts(spark.createDataFrame(rows, AUDIT_SCHEMA)).collect()
    assert sorted(map(tuple, jobs.transition_totals(target.read(spark)).collect())) == sorted(map(tuple, want))


def test_counting_moves_sorts_a_batch_into_the_timeline_once(spark, scratch):
    folder, target = f"{scratch}/feed", VersionedTable(f"{scratch}/moves", jobs.MOVES_SCHEMA)
    stages = []
    for late in (0, 50):
        spark.createDataFrame([row(1000 * i + late, ap, "c") for i, ap in enumerate([A, B, A])], AUDIT_SCHEMA).write.mode("append").parquet(folder)
        query = jobs.start_transition_counts(jobs.audit_stream(spark, folder), f"{scratch}/timeline", target, f"{scratch}/ckpt")
        jobs.run_available(query)
        tracker = spark.sparkContext.statusTracker()
        stages.append(sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(str(query.runId))))
    assert {(r.from_ap, r.to_ap, r.n) for r in target.read(spark).collect()} == {(A, B, 1), (B, A, 1)}
    assert stages[1] < 40


def test_hours_are_counted_without_a_state_of_every_document(spark, scratch):
    folder, target = f"{scratch}/feed", VersionedTable(f"{scratch}/hourly", jobs.HOURLY_SCHEMA)
    first = row(86400, A, "c1")
    for rows in ([first, row(3 * 86400, A, "c1")], [first, row(86401, A, "c2")]):
        spark.createDataFrame(rows, AUDIT_SCHEMA).write.mode("append").parquet(folder)
        query = jobs.start_hourly_clients(jobs.audit_stream(spark, folder), target, f"{scratch}/ckpt")
        jobs.run_available(query)
        assert not query.lastProgress["stateOperators"]
    assert {(r.hour.timestamp(), r.active_clients, r.requests) for r in target.read(spark).collect()} == {(86400, 2, 2), (3 * 86400, 1, 1)}
