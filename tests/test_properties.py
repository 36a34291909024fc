"""Properties of the set operators: order, repeats and partitioning do not matter."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wifisets.operators.grouping import distinct_sets, group_values

# Made-up AP and client names, including case and white-space variants and ''.
APS = st.sampled_from(["A", "a", " A", "B"])
CLIENTS = st.one_of(st.none(), st.sampled_from(["x", "X", "", " x", "y", "é"]))
ROWS = st.lists(st.tuples(APS, CLIENTS), max_size=25)


def _sets(spark, rows, parts):
    df = spark.createDataFrame(rows, "apMac string, clientMac string").repartition(parts)
    return {r["apMac"]: r["members"] for r in distinct_sets(df).collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 4), data=st.data())
def test_distinct_sets_ignore_order_repeats_and_partitioning(spark, rows, parts, data):
    shuffled = data.draw(st.permutations(rows))
    repeated = shuffled + shuffled[: len(shuffled) // 2]
    want = {}
    for ap, c in rows:
        want.setdefault(ap, set())
        if c is not None:
            want[ap].add(c)
    got = _sets(spark, repeated, parts)
    assert {k: set(v) for k, v in got.items()} == want
    assert all(v == sorted(v) for v in got.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_group_values_keeps_every_value(spark, rows):
    df = spark.createDataFrame(rows or [("A", "x")], "apMac string, clientMac string")
    rows = rows or [("A", "x")]
    got = {r["apMac"]: r["clients"] for r in group_values(df).collect()}
    for ap in {a for a, _ in rows}:
        vals = [c for a, c in rows if a == ap]
        expect = [None] * vals.count(None) + sorted(c for c in vals if c is not None)
        assert got[ap] == expect


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_every_shape_unwraps_to_the_distinct_pairs(spark, rows):
    from pyspark.sql import functions as F
    from wifisets.operators.shapes import flat_docs, lower_docs, wrapped_docs
    df = spark.createDataFrame(rows or [("A", None)], "apMac string, clientMac string")
    rows = rows or [("A", None)]
    want = {(a, c) for a, c in rows if c is not None}
    sets = distinct_sets(df)
    flat = flat_docs(sets).select("apMac", F.explode(F.map_keys("clientMac")))
    lower = lower_docs(sets).select("apmac", F.explode(F.map_keys("clientmac")))
    wrapped = wrapped_docs(sets).select(F.explode("doc")).select(
        "key", F.explode(F.map_keys("value.clientMac")))
    for shaped in (flat, lower, wrapped):
        assert {tuple(r) for r in shaped.collect()} == want
