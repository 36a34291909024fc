"""Keyed collections keep every document through growth, restarts and mixed commands. All input is made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from wifisets.__main__ import main
from wifisets.plans.collections import client_set_collection, write_all_ap_docs
from wifisets.sources.audit import AUDIT_SCHEMA, FLAT_DOC_SCHEMA
from wifisets.sources.collections import KeyClashError, write_keyed
from wifisets.sources.versions import VersionedTable
from wifisets.streaming import jobs

COUNTS = "k string, n bigint"


def add(current, new):
    return current.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))


def counts_table(spark, path):
    return VersionedTable(path, spark.createDataFrame([], COUNTS).schema)


def test_each_merge_writes_a_version_and_lists_the_replaced(spark, scratch):
    table = counts_table(spark, f"{scratch}/t")
    assert table.read(spark).count() == 0 and not table.exists(spark)
    assert table.upsert(spark.createDataFrame([("0", 1), ("1", 1)], COUNTS), add, 0)
    assert table.upsert(spark.range(300).selectExpr("cast(id as string) k", "1L n"), add, 1)
    assert not table.upsert(spark.createDataFrame([], COUNTS), add, 2)
    found = dict(table.read(spark).collect())
    assert len(found) == 300 and found["0"] == 2 and found["299"] == 1
    assert [v[-1] for v in table.replaced_versions(spark)] == ["0"]


def test_an_unfinished_version_is_not_read_and_a_replay_completes_it(spark, scratch):
    table = counts_table(spark, f"{scratch}/t")
    table.load(spark.createDataFrame([("a", 1), ("b", 1)], COUNTS))
    batch = spark.createDataFrame([("a", 10), ("c", 10)], COUNTS)
    # What a merge leaves that stopped before its end: files, but no mark that they are all there.
    batch.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/version=0000000001")
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 1), ("b", 1)]
    for _ in range(2):
        table.upsert(batch, add, 0, "stream")
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 11), ("b", 1), ("c", 10)]


def test_all_aps_upsert_and_resume_share_a_target(spark, scratch):
    def audit(name, rows):
        spark.createDataFrame([(str(i), ap, None, None, c) for i, (ap, c) in enumerate(rows)], AUDIT_SCHEMA) \
             .write.parquet(f"{scratch}/{name}")
        return ["--source", f"{scratch}/{name}", "--target", f"{scratch}/sets"]

    main(["all-aps", "--versioned", *audit("one", [("A", "x"), ("B", "y")])])
    main(["upsert", *audit("two", [("A", "z")])])
    main(["resume", *audit("three", [("A", "ignored"), ("C", "w")])])
    found = {d["_id"]: set(d["clientMac"]) for d in client_set_collection(f"{scratch}/sets").read(spark).collect()}
    assert found == {"A": {"x", "z"}, "B": {"y"}, "C": {"w"}}
    with pytest.raises(ValueError, match="versions"):
        write_all_ap_docs(spark.read.parquet(f"{scratch}/one"), f"{scratch}/sets")


def test_every_clashing_key_is_reported(spark, scratch):
    docs = spark.range(50).selectExpr("cast(id as string) _id", "cast(id as string) apMac",
                                      "cast(map() as map<string,string>) clientMac")
    write_keyed(docs, f"{scratch}/t")
    with pytest.raises(KeyClashError, match="full list in") as refused:
        write_keyed(docs, f"{scratch}/t")
    folder = str(refused.value).split("full list in ")[1].rstrip(")")
    assert spark.read.parquet(folder).count() == 50


def test_json_lines_in_and_out(spark, scratch):
    doc = {"_id": "a" * 24, "apMac": "A", "clientMac": "x"}
    spark.createDataFrame([(json.dumps(doc),), ("{broken",)], "value string").coalesce(1) \
         .write.text(f"{scratch}/lines")
    main(["ingest-raw", "--format", "json", "--source", f"{scratch}/lines", "--target", f"{scratch}/typed",
          "--rejects", f"{scratch}/rejects"])
    assert [r.clientMac for r in spark.read.parquet(f"{scratch}/typed").collect()] == ["x"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["not_json"]
    main(["from-raw", "--format", "json", "--source", f"{scratch}/lines", "--target", f"{scratch}/sets", "--ap", "A"])
    assert spark.read.schema(FLAT_DOC_SCHEMA).parquet(f"{scratch}/sets").first()["clientMac"] == {"x": ""}
    main(["client-sets", "--source", f"{scratch}/typed", "--target", f"{scratch}/wrapped", "--ap", "A",
          "--shape", "wrapped", "--target-format", "json"])
    (line,) = spark.read.text(f"{scratch}/wrapped").collect()
    assert json.loads(line.value) == {"A": {"apMac": "A", "clientMac": {"x": ""}}}


def test_line_stream_keeps_the_smallest_line_of_the_first_batch(spark, scratch):
    def line(line_id, client):
        return line_id, "f", json.dumps({"_id": "b" * 24, "apMac": "A", "clientMac": client})

    batches = [[line(9, "late"), line(3, "first"), line(5, "mid")], [line(1, "re-export"), (2, "f", "{")]]
    for rows in batches:
        spark.createDataFrame(rows, "line_id bigint, batch string, doc string").repartition(3) \
             .write.mode("append").parquet(f"{scratch}/feed")
        jobs.run_available(jobs.start_raw_ingest(jobs.raw_stream(spark, f"{scratch}/feed"), f"{scratch}/typed",
                                                 f"{scratch}/rejects", f"{scratch}/progress"))
    assert [r.clientMac for r in spark.read.parquet(f"{scratch}/typed").collect()] == ["first"]
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [2]
