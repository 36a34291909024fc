"""Approximate queries against exact answers, and the graph jobs against brute force."""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.conftest import tables
from tests.oracle import duckdb_rows
from wifisets.operators.graph import connected_components, pagerank
from wifisets.operators.sketches import similar_pairs
from wifisets.plans import movement


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def table_set(request):
    return request.param


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_similar_pairs_on_built_sets(spark):
    # Made-up client sets with planted overlaps; "hub" is a client seen everywhere.
    sets = {
        "A": {f"c{i}" for i in range(100)},
        "B": {f"c{i}" for i in range(80)} | {f"x{i}" for i in range(20)},
        "C": {f"c{i}" for i in range(100, 200)},
        "D": {f"c{i}" for i in range(180, 280)},
        "E": {f"e{i}" for i in range(10)},
        "F": {f"c{i}" for i in range(100)},
        "G": {f"g{i}" for i in range(3000)},
        "H": {f"g{i}" for i in range(2400)} | {f"y{i}" for i in range(1200)},
    }
    for s in sets.values():
        s.add("hub")
    rows = [(ap, c) for ap, s in sets.items() for c in s] + [("A", None), (None, "c1")]
    df = spark.createDataFrame(rows, "apMac string, clientMac string")
    got = {(r["key_a"], r["key_b"]): r["jaccard_est"] for r in similar_pairs(df).collect()}
    eligible = sorted(k for k, s in sets.items() if len(s) >= 20)
    for i, a in enumerate(eligible):
        for b in eligible[i + 1:]:
            j = _jaccard(sets[a], sets[b])
            if j >= 0.6:
                assert (a, b) in got
            if j < 0.3:
                assert (a, b) not in got
            if (a, b) in got:
                assert abs(got[(a, b)] - j) <= 0.1
    assert ("A", "F") in got and ("G", "H") in got


def _power_iteration(edges, d=0.85, iters=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _, w in edges:
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.zeros(n)
        for u, v, w in edges:
            new[idx[v]] += r[idx[u]] * w / out[idx[u]]
        dangling = r[out == 0].sum()
        new = (1 - d) / n + d * (new + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # Made-up weighted graph with a dangling node (D) and a self-contained pair.
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("C", "D", 4), ("E", "F", 1),
             ("F", "E", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = dict(pagerank(df, tol=1e-13).collect())
    want = _power_iteration(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_ap_transition_rank_on_table(spark):
    folder = tables("odd")
    _, edges = duckdb_rows(folder, movement.AP_TRANSITION_COUNTS_SQL)
    want = _power_iteration([(a, b, t) for a, b, t, _ in edges])
    got = {r["apMac"]: r["rank"] for r in movement.ap_transition_rank_query(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_components_on_a_long_chain(spark):
    # Made-up path graph n0 - n1 - ... - n199 plus an isolated edge.
    names = [f"n{i:03d}" for i in range(200)]
    edges = [(names[i], names[i + 1]) for i in range(199)] + [("z1", "z2")]
    df = spark.createDataFrame(edges, "a string, b string")
    roots = dict(connected_components(df).collect())
    assert {roots[n] for n in names} == {"n000"}
    assert roots["z1"] == roots["z2"] == "z1"


def test_roaming_components_match_union_find(spark):
    folder = tables("odd")
    rows = pq.read_table(f"{folder}/wifi_audit.parquet", columns=["apMac", "clientMac"]).to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    aps = set()
    for r in rows:
        if r["apMac"] is None:
            continue
        aps.add(r["apMac"])
        find(("a", r["apMac"]))
        if r["clientMac"] is not None:
            ra, rc = find(("a", r["apMac"])), find(("c", r["clientMac"]))
            if ra != rc:
                parent[ra] = rc
    groups = defaultdict(list)
    for ap in aps:
        groups[find(("a", ap))].append(ap)
    want = {}
    for members in groups.values():
        for ap in members:
            want[ap] = (min(members), len(members))
    got = {r["apMac"]: (r["component"], r["component_size"])
           for r in movement.roaming_components_query(spark, folder).collect()}
    assert got == want
