"""Physical plans: pushed filters, pruned columns, shuffle shape, and no Python in the hot path."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from wifisets.operators.grouping import distinct_sets
from wifisets.plans import analytics, clients, collections, ingest, movement, steps, watchlists
from wifisets.sources.audit import AUDIT_SCHEMA, audit_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInArrow", "MapInArrow", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reference_filter_reaches_the_scan(spark):
    df = steps.group_distinct_query(spark, tables("sf0.001"))
    text = plan(df)
    assert "In(apMac, [00:21:26:00:10:A3,00:21:26:00:14:C3])" in text.split("PushedFilters:")[1]
    assert "ReadSchema: struct<apMac:string,clientMac:string>" in text


def test_client_sets_spread_hot_aps_before_gathering(spark):
    df = distinct_sets(audit_table(spark, tables("sf0.001")))
    text = plan(df)
    assert "hashpartitioning(apMac#" in text
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "clientMac" in exchanges[-1]


def test_top_k_uses_group_limit(spark):
    text = plan(analytics.top_urls_per_ap_query(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text


LAZY_QUERIES = [
    clients.job_clients_report_query, steps.scan_keyed_query, steps.group_values_query,
    steps.doc_wrapped_query, steps.doc_to_json_query, steps.first_match_query,
    movement.ap_transition_counts_query, movement.client_sessions_query, movement.ap_dwell_time_query,
    
    
    collections.new_clients_vs_prior_query, collections.client_set_changes_query,
    ingest.raw_audit_rejects_query, watchlists.watchlist_overlap_query,
] + [getattr(analytics, n) for n in sorted(dir(analytics)) if n.endswith("_query")]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, query):
    text = plan(query(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def small_log(spark, scratch):
    rows = [("1", "A", None, None, "00:00:00:00:00:aa"), ("1", "A", None, None, "00:00:00:00:00:aa"), ("2", "B", None, None, "00-00-00-00-00-AA"),
            ("3", "A", None, None, "00:00:00:00:00:bb"), ("4", "A", None, None, None), ("5", None, None, None, "00:00:00:00:00:bb")]
    spark.createDataFrame(rows, AUDIT_SCHEMA).write.parquet(f"{scratch}/wifi_audit.parquet")
    return scratch


def test_only_documents_with_several_spellings_are_counted(spark, scratch):
    df = analytics.mac_spelling_variants_query(spark, small_log(spark, scratch))
    assert [tuple(r) for r in df.collect()] == [("clientMac", "00:00:00:00:00:aa", ["00-00-00-00-00-AA", "00:00:00:00:00:aa"], 2)]
    assert "Join" in plan(df)        # of the spellings with the log


def test_clients_of_an_ap_are_counted_with_one_row_a_document(spark, scratch):
    df = analytics.client_count_per_ap_query(spark, small_log(spark, scratch))
    assert {tuple(r) for r in df.collect()} == {("A", 2, 3), ("B", 1, 1)}
    assert "Expand" not in plan(df)


def test_aps_of_a_client_are_counted_with_one_row_a_document(spark, scratch):
    df = analytics.aps_per_client_query(spark, small_log(spark, scratch))
    assert {tuple(r) for r in df.collect()} == {("00:00:00:00:00:aa", 1, 1), ("00-00-00-00-00-AA", 1, 1), ("00:00:00:00:00:bb", 1, 2)}
    assert "Expand" not in plan(df)
