"""Presence, domain and privacy jobs on small audit logs made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wifisets.operators.graph import triangles
from wifisets.plans.hosts import host_hierarchy_hitters
from wifisets.plans.privacy import erase_devices, pseudonym, share_pseudonymized
from wifisets.sources.audit import AUDIT_SCHEMA, FLAT_DOC_SCHEMA, audit_table, client_sets_table

HOUR = 1_700_000_000 // 3600 * 3600


def doc(secs, ap, client, n=0):
    return f"{secs:08x}{n:016x}", ap, None, None, client


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_triangles_of_a_wheel(spark):
    rim = [("hub", f"r{i}") for i in range(20)] + [tuple(sorted((f"r{i}", f"r{(i + 1) % 20}"))) for i in range(20)]
    got = {r.node: (r.neighbours, r.triangles) for r in triangles(spark.createDataFrame(rim, "a string, b string")).collect()}
    assert got == {"hub": (20, 20), **{f"r{i}": (3, 2) for i in range(20)}}


def test_heavy_domains_equal_a_bottom_up_recount(spark):
    rnd = random.Random(2)
    names = ["a", "b", "c", "com", "org", "x1"]
    hosts = [".".join(rnd.choices(names, [9, 3, 1, 9, 3, 1], k=rnd.randint(1, 5))) for _ in range(600)] + ["a..com", ".com"] * 9
    hosts += [f"h{i}.cdn.net" for i in range(80)]
    counts = Counter(hosts)
    domains = {".".join(h.split(".")[i:]) for h in counts for i in range(h.count(".") + 1)} - {""}
    taken: set[str] = set()
    want = set()
    for d in sorted(domains, key=len, reverse=True):
        under = {h for h in counts if h == d or h.endswith("." + d)}
        own = sum(counts[h] for h in under - taken)
        if 100 * own >= 5 * len(hosts):
            want.add((d, sum(counts[h] for h in under), own, own / len(hosts)))
            taken |= under
    rows = spark.createDataFrame([(h,) for h in [*hosts, None]], "host string")
    assert set(map(tuple, host_hierarchy_hitters(rows, percent=5).collect())) == want
    assert "cdn.net" in {w[0] for w in want}
    assert host_hierarchy_hitters(rows.limit(0)).count() == 0


def test_pseudonyms_are_keyed_hashes_that_match_across_tables(spark, scratch):
    key = b"only for this test, not a secret"                    # made up
    audit, sets = audit_table(spark, tables("odd")), client_sets_table(spark, tables("odd"))
    share_pseudonymized(audit, sets, key, f"{scratch}/log", f"{scratch}/sets")

    def named(client):
        return client if client is None else hmac.new(key, client.encode(), hashlib.sha256).hexdigest()

    assert Counter((r._id, r.apMac, r.url, named(r.clientMac)) for r in audit.collect()) == \
        Counter((r._id, r.apMac, r.url, r.clientMac) for r in spark.read.parquet(f"{scratch}/log").collect())
    assert {r._id: {named(c): "" for c in r.clientMac} for r in sets.collect()} == \
        {r._id: r.clientMac for r in spark.read.parquet(f"{scratch}/sets").collect()}
    with pytest.raises(ValueError, match="guessed"):
        pseudonym(F.col("clientMac"), b"short")


def test_erased_devices_leave_log_and_sets_in_every_spelling(spark, scratch):
    mac, other = "00:11:22:33:44:aa", "00:11:22:33:44:bb"
    rows = [doc(HOUR, "A", c, i) for i, c in enumerate([mac, mac.upper(), f" {mac.replace(':', '-')}\n", other, "", None, "junk"])]
    sets = spark.createDataFrame([("A", "A", {mac.upper(): "", other: ""}), ("B", "B", {mac: ""}), ("C", "C", {})], FLAT_DOC_SCHEMA)
    wanted = spark.createDataFrame([("00-11-22-33-44-AA ",), ("junk",), (None,)], "device string")
    erase_devices(spark.createDataFrame(rows, AUDIT_SCHEMA), sets, wanted, f"{scratch}/log", f"{scratch}/sets")
    assert found(spark.read.parquet(f"{scratch}/log").select(F.coalesce("clientMac", F.lit("null")))) == [("",), (other,), ("junk",), ("null",)]
    assert {r._id: r.clientMac for r in spark.read.parquet(f"{scratch}/sets").collect()} == {"A": {other: ""}, "B": {}, "C": {}}
