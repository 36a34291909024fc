"""Exported lines are read exactly, and stored sets survive every order of writers. All input is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wifisets.operators.movement import sessions
from wifisets.plans.collections import client_set_collection, upsert_client_sets
from wifisets.sources.versions import VersionedTable
from wifisets.sources.raw import parse_lines, reject_reason, scalar_text

ID = '"_id":"' + "a" * 24 + '"'


def test_numbers_keep_their_text_and_trailing_text_is_refused(spark):
    numbers = ["1.10", "1e3", "1E400", "-0", "0.1234567890123456789012345678901234567890", "42"]
    good = {f'\t{{{ID},"clientMac":{n},"url":"a\\"1,2"}}\r\n': n for n in numbers}
    good[f'{{{ID},"clientMac":"x","clientMac":"7"}}'] = "7"
    bad = [f"{{{ID}}} trailing", f'{{{ID}}}{{"x":1}}', f"{{{ID}}}}}", "", " \t", f"{{{ID}}},{{}}"]
    parsed = parse_lines(spark.createDataFrame([(x,) for x in [*good, *bad]], "doc string"))
    rows = {r.doc: r for r in parsed.select("doc", reject_reason(parsed).alias("reason"),
                                            scalar_text("clientMac").alias("client")).collect()}
    assert {d: rows[d].client for d in good} == good and not any(rows[d].reason for d in good)
    assert {rows[d].reason for d in bad} == {"not_json"}


def test_batches_of_another_writer_are_never_dropped(spark, scratch):
    schema = "k string, n long"
    table = VersionedTable(f"{scratch}/t", spark.createDataFrame([], schema).schema)

    def add(now, new):
        return now.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))

    one = spark.createDataFrame([("a", 1)], schema)
    for batch, writer in ((5, "first"), (5, "first"), (0, "second"), (0, "second"), (1, "second")):
        table.upsert(one, add, batch, writer)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 3)]


def test_plain_folder_is_refused_instead_of_hidden(spark, scratch):
    docs = spark.createDataFrame([("A", "A", {"x": ""})], "_id string, apMac string, clientMac map<string,string>")
    docs.write.parquet(f"{scratch}/plain")
    audit = spark.createDataFrame([("1", "A", "y")], "_id string, apMac string, clientMac string")
    with pytest.raises(ValueError, match="no versions"):
        upsert_client_sets(audit, client_set_collection(f"{scratch}/plain"))


def test_session_aps_are_counted_without_gathering(spark):
    rows = spark.createDataFrame([("c", "A", 0), ("c", "B", 10), ("c", "A", 20), ("c", None, 5000)],
                                 "clientMac string, apMac string, secs long")
    found = sessions(rows)
    assert sorted(tuple(r) for r in found.collect()) == [("c", 0, 20, 3, 2), ("c", 5000, 5000, 1, 0)]
    assert "collect_" not in found._jdf.queryExecution().toString()
