"""Moves, sessions and stays: work that must not shuffle a document more often than needed. All rows are made up."""

from __future__ import annotations

from wifisets.operators.sizing import partitions_for
from wifisets.plans import movement
from wifisets.sources.audit import AUDIT_SCHEMA


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def visits(spark):
    """Two clients at three APs, with a copy of one document."""
    rows = [(f"{secs:08x}{n:016x}", ap, "http", "h.example", client) for n, (secs, ap, client) in enumerate(
        [(1000, "A", "x"), (1100, "B", "x"), (9000, "C", "x"), (700_000, "A", "x"), (1050, "A", "y"), (1060, None, "y")])]
    return spark.createDataFrame(rows + rows[:1], AUDIT_SCHEMA)


def test_partitions_grow_with_the_table(spark):
    assert partitions_for(spark.range(95), 10) == 10 and partitions_for(spark.range(0), 10) == 1


def test_sessions_shuffle_documents_once(spark, scratch):
    visits(spark).write.parquet(f"{scratch}/wifi_audit.parquet")
    found = movement.client_sessions_query(spark, scratch)
    assert shuffles(found) == 1
    assert sorted((r.clientMac, r.requests, r.n_aps) for r in found.collect()) == [("x", 1, 1), ("x", 1, 1), ("x", 2, 2), ("y", 2, 1)]


def test_moves_need_no_shuffle_to_drop_copies(spark):
    found = movement.ap_moves(visits(spark))
    assert shuffles(found) <= 3
    assert sorted(map(tuple, found.collect())) == [("x", "A", "B"), ("x", "B", "C"), ("x", "C", "A")]


def test_rank_takes_moves_without_counting_clients(spark, scratch, monkeypatch):
    visits(spark).write.parquet(f"{scratch}/wifi_audit.parquet")
    given = []
    monkeypatch.setattr(movement, "pagerank", lambda edges, *names: given.append(edges) or edges.selectExpr("from_ap node", "1D rank"))
    movement.ap_transition_rank_query(spark, scratch)
    assert sorted(map(tuple, given[0].collect())) == [("A", "B", 1), ("B", "C", 1), ("C", "A", 1)]
