"""The command line runs jobs end to end on a folder of tables."""

from __future__ import annotations

from wifisets.__main__ import main
from wifisets.sources.audit import AUDIT_SCHEMA, FLAT_DOC_SCHEMA, read_collection
from tests.conftest import tables


def test_client_sets_and_ingest_from_the_command_line(spark, scratch):
    folder = tables("odd")
    main(["client-sets", "--source", f"{folder}/wifi_audit.parquet", "--target", f"{scratch}/sets",
          "--ap", "00:21:26:00:10:A3"])
    docs = read_collection(spark, f"{scratch}/sets", FLAT_DOC_SCHEMA).collect()
    assert [d["_id"] for d in docs] == ["00:21:26:00:10:A3"]
    main(["ingest-raw", "--source", f"{folder}/wifi_audit_raw.parquet", "--target", f"{scratch}/typed",
          "--rejects", f"{scratch}/rejects"])
    typed = read_collection(spark, f"{scratch}/typed", AUDIT_SCHEMA)
    assert typed.count() == typed.select("_id").distinct().count() > 0
    main(["all-aps", "--source", f"{folder}/wifi_audit.parquet", "--target", f"{scratch}/all"])
    assert read_collection(spark, f"{scratch}/all", FLAT_DOC_SCHEMA).count() > 1


def test_maintenance_commands(spark, scratch):
    folder = tables("odd")
    audit = f"{folder}/wifi_audit.parquet"
    main(["upsert", "--source", audit, "--target", f"{scratch}/sets"])
    main(["upsert", "--source", audit, "--target", f"{scratch}/sets"])
    from wifisets.plans.collections import client_set_collection
    docs = client_set_collection(f"{scratch}/sets").read(spark)
    assert docs.count() == docs.select("_id").distinct().count() > 1
    main(["archive", "--source", audit, "--target", f"{scratch}/archive"])
    assert spark.read.parquet(f"{scratch}/archive").select("event_date").distinct().count() > 1
    main(["export-json", "--source", audit, "--target", f"{scratch}/json"])
    assert spark.read.text(f"{scratch}/json").count() == docs.count()
    main(["resume", "--source", audit, "--target", f"{scratch}/json-free"])
    assert read_collection(spark, f"{scratch}/json-free", FLAT_DOC_SCHEMA).count() == docs.count()
    main(["from-raw", "--source", f"{folder}/wifi_audit_raw.parquet", "--target", f"{scratch}/raw-sets"])
    assert read_collection(spark, f"{scratch}/raw-sets", FLAT_DOC_SCHEMA).count() >= 1
