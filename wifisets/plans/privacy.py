"""Privacy jobs: copies of the data to share, and erasing devices on request."""

from __future__ import annotations

import secrets
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifisets.functions.macs import is_wellformed_mac, normalize_mac
from wifisets.session import fresh_dir
from wifisets.sources.audit import AUDIT_SCHEMA, audit_table, client_sets_table, read_collection

BLOCK = 64                                                   # bytes that SHA-256 takes in at once


def pseudonym(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text under a secret key, as 64 hex digits; null stays null.

    The key is part of the query's plan: keep plans and event logs private too.
    """
    if len(key) < 16:
        raise ValueError("a key of fewer than 16 bytes could be guessed")
    if len(key) > BLOCK:
        raise ValueError(f"a key has at most {BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "utf-8")), 256))), 256)


def share_pseudonymized(audit: DataFrame, client_sets: DataFrame, key: bytes, audit_target: str, sets_target: str) -> None:
    """Write copies of the audit log and the client sets with pseudonyms in place of client MACs.

    Equal clients have equal pseudonyms in both, so all counts of distinct
    clients stay as they were. Spellings are not folded.
    """
    audit.withColumn("clientMac", pseudonym(F.col("clientMac"), key)).write.parquet(audit_target)
    client_sets.withColumn("clientMac", F.transform_keys("clientMac", lambda client, _: pseudonym(client, key))).write.parquet(sets_target)


@lru_cache(maxsize=1)
def _own_key() -> bytes:
    return secrets.token_bytes(32)


def job_share_pseudonymized_query(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The audit log's copy for sharing, written beside a copy of the client sets and read back.

    Without a ``key``, one is drawn that lasts as long as this process.
    """
    log, sets = fresh_dir(spark, "shared-audit"), fresh_dir(spark, "shared-sets")
    share_pseudonymized(audit_table(spark, tables_dir), client_sets_table(spark, tables_dir), key or _own_key(), log, sets)
    return read_collection(spark, log, AUDIT_SCHEMA)


def erase_devices(audit: DataFrame, client_sets: DataFrame, devices: DataFrame, audit_target: str, sets_target: str) -> None:
    """Write the audit log and the client sets without the clients that ``devices`` (one column) names.

    A client is erased in every spelling: case, separator and white space around
    it don't count. Entries that are no MAC are ignored. All client-set documents
    stay, if need be with an empty map.
    """
    erased = devices.select(normalize_mac(F.col(devices.columns[0])).alias("device")).where(is_wellformed_mac("device")).distinct()
    audit.join(erased, normalize_mac("clientMac") == F.col("device"), "left_anti").write.parquet(audit_target)
    gone = client_sets.select("_id", F.explode(F.map_keys("clientMac")).alias("client")) \
                      .join(erased, normalize_mac("client") == F.col("device"), "left_semi") \
                      .groupBy("_id").agg(F.collect_set("client").alias("gone"))
    left = F.map_filter("clientMac", lambda client, _: ~F.coalesce(F.array_contains("gone", client), F.lit(False)))
    client_sets.join(gone, "_id", "left").withColumn("clientMac", left).drop("gone").write.parquet(sets_target)


def job_erase_devices_query(spark: SparkSession, tables_dir: str, listed_at: str = "00:21:26:00:14:C3") -> DataFrame:
    """The audit log without the devices in the stored client set of one AP, written and read back."""
    log, kept, sets = fresh_dir(spark, "erased-audit"), fresh_dir(spark, "erased-sets"), client_sets_table(spark, tables_dir)
    devices = sets.where(F.col("_id") == listed_at).select(F.explode(F.map_keys("clientMac")))
    erase_devices(audit_table(spark, tables_dir), sets, devices, log, kept)
    return read_collection(spark, log, AUDIT_SCHEMA)


# Reference SQL (DuckDB, tables as views under their names).
JOB_ERASE_DEVICES_SQL = r"""
WITH n AS (SELECT lower(replace(trim(unnest(map_keys(clientMac)), E' \t\r\n'), '-', ':')) AS device
           FROM client_sets WHERE _id = '00:21:26:00:14:C3')
SELECT _id, apMac, proto, url, clientMac FROM wifi_audit
WHERE clientMac IS NULL OR lower(replace(trim(clientMac, E' \t\r\n'), '-', ':')) NOT IN
      (SELECT device FROM n WHERE regexp_full_match(device, '[0-9a-f]{2}(:[0-9a-f]{2}){5}'))
"""
