"""Watch lists: client sets and client-set overlap for APs on named lists.

A watch list is a small table (one row per listed AP). It is broadcast only
after its size is checked; the audit rows are first cut down to listed APs
with a semi-join, so only their rows are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifisets.functions.docs import set_to_map
from wifisets.functions.ids import event_month
from wifisets.operators.grouping import distinct_sets
from wifisets.operators.sizing import broadcast_if_small
from wifisets.plans.sqlparts import EVENT_TIME
from wifisets.plans.sqlparts import set_map as _set_map
from wifisets.session import fresh_dir
from wifisets.sources.audit import audit_table, read_collection, watchlist_table


def list_entries(watchlist: DataFrame) -> DataFrame:
    """Distinct (list_name, apMac) entries with a non-null AP; names compare exactly."""
    return watchlist.where(F.col("apMac").isNotNull()).select("list_name", "apMac").distinct()


def watched_sets(audit: DataFrame, entries: DataFrame) -> DataFrame:
    """(apMac, members) for every listed AP that appears in the audit data."""
    aps = broadcast_if_small(entries.select("apMac").distinct())
    watched = audit.join(aps, "apMac", "left_semi")
    return distinct_sets(watched, "apMac", "clientMac")


def watchlist_clients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-set documents for every AP on every named watch list."""
    entries = list_entries(watchlist_table(spark, tables_dir))
    sets = watched_sets(audit_table(spark, tables_dir), entries)
    return entries.join(sets, "apMac").select(
        "list_name", "apMac", set_to_map("members").alias("clientMac"))


def watchlist_overlap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise client-set overlap between APs that share a watch list.

    The output is every pair of each list, so pairs come from the (small,
    size-checked) list itself. The intersection of a pair is counted by
    probing the smaller of the two sets against the larger one with a join on
    (AP, client), so the work per pair is the size of its smaller set.
    """
    entries = list_entries(watchlist_table(spark, tables_dir))
    audit = audit_table(spark, tables_dir).where(F.col("clientMac").isNotNull())
    aps = broadcast_if_small(entries.select("apMac").distinct())
    members = audit.join(aps, "apMac", "left_semi").select("apMac", "clientMac").distinct()
    sizes = members.groupBy("apMac").agg(F.count(F.lit(1)).alias("size"))
    a = entries.select("list_name", F.col("apMac").alias("ap_a"))
    b = entries.select("list_name", F.col("apMac").alias("ap_b"))
    pairs = a.join(b, "list_name").where(F.col("ap_a") < F.col("ap_b"))
    pairs = (pairs
             .join(sizes.select(F.col("apMac").alias("ap_a"), F.col("size").alias("size_a")), "ap_a", "left")
             .join(sizes.select(F.col("apMac").alias("ap_b"), F.col("size").alias("size_b")), "ap_b", "left")
             .fillna(0, ["size_a", "size_b"]))
    small_first = F.col("size_a") <= F.col("size_b")
    probes = pairs.select(
        "list_name", "ap_a", "ap_b",
        F.when(small_first, F.col("ap_a")).otherwise(F.col("ap_b")).alias("probe_ap"),
        F.when(small_first, F.col("ap_b")).otherwise(F.col("ap_a")).alias("other_ap"))
    probe_rows = probes.join(members.withColumnRenamed("apMac", "probe_ap"), "probe_ap")
    hits = probe_rows.join(members.select(F.col("apMac").alias("other_ap"), "clientMac"),
                           ["other_ap", "clientMac"], "left_semi")
    common = hits.groupBy("list_name", "ap_a", "ap_b").agg(F.count(F.lit(1)).alias("common"))
    out = pairs.join(common, ["list_name", "ap_a", "ap_b"], "left").fillna(0, ["common"])
    either = F.col("size_a") + F.col("size_b") - F.col("common")
    return out.select(
        "list_name", "ap_a", "ap_b", F.col("common").cast("bigint").alias("common"),
        either.cast("bigint").alias("either"),
        F.when(either > 0, F.col("common") / either).alias("jaccard"))


def area_report(audit: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(area, month, requests, clients) for each named list of APs, with totals over months, areas and both.

    A document or client counts once in each row, even if several areas list its AP.
    """
    areas = watchlist.where(F.col("apMac").isNotNull()).select(F.col("list_name").alias("area"), "apMac").distinct()
    docs = audit.where(F.col("apMac").isNotNull()).dropDuplicates(["_id"]).select("apMac", event_month("_id").alias("month"), "clientMac") \
                .groupBy("apMac", "month", "clientMac").agg(F.count(F.lit(1)).alias("n"))

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        counts = rows.groupBy(*keys, "clientMac").agg(F.sum("n").alias("n")).groupBy(*keys) \
                     .agg(F.sum("n").alias("requests"), F.count("clientMac").alias("clients")).where("requests > 0")
        names = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("area", "month")]
        return counts.select(*names, "requests", "clients")

    by_area = docs.join(broadcast_if_small(areas), "apMac")
    once = docs.join(broadcast_if_small(areas.select("apMac").distinct()), "apMac")
    return totals(by_area, "area", "month").unionByName(totals(by_area, "area")) \
        .unionByName(totals(once, "month")).unionByName(totals(once))


def job_area_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visitor report by area, written and read back."""
    folder = fresh_dir(spark, "area-report")
    report = area_report(audit_table(spark, tables_dir), watchlist_table(spark, tables_dir))
    report.write.parquet(folder)
    return read_collection(spark, folder, report.schema)


# Reference SQL (DuckDB, tables as views under their names).
WATCHLIST_CLIENTS_SQL = f"""
WITH e AS (SELECT DISTINCT list_name, apMac FROM ap_watchlist WHERE apMac IS NOT NULL),
     s AS (SELECT apMac, {_set_map('clientMac')} AS clientMac FROM wifi_audit
           WHERE apMac IN (SELECT apMac FROM e) GROUP BY apMac)
SELECT e.list_name, e.apMac, s.clientMac FROM e JOIN s USING (apMac)
"""

WATCHLIST_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT list_name, apMac FROM ap_watchlist WHERE apMac IS NOT NULL),
     m AS (SELECT DISTINCT apMac, clientMac FROM wifi_audit
           WHERE clientMac IS NOT NULL AND apMac IN (SELECT apMac FROM e)),
     sz AS (SELECT apMac, count(*) AS n FROM m GROUP BY apMac),
     p AS (SELECT a.list_name, a.apMac AS ap_a, b.apMac AS ap_b FROM e a JOIN e b
           ON a.list_name = b.list_name AND a.apMac < b.apMac),
     c AS (SELECT p.list_name, p.ap_a, p.ap_b, count(*) AS common FROM p
           JOIN m ma ON ma.apMac = p.ap_a JOIN m mb ON mb.apMac = p.ap_b AND mb.clientMac = ma.clientMac
           GROUP BY 1, 2, 3)
SELECT p.list_name, p.ap_a, p.ap_b, coalesce(c.common, 0) AS common,
       coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(c.common, 0) AS either,
       CASE WHEN coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(c.common, 0) > 0
            THEN coalesce(c.common, 0) / (coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(c.common, 0)) END
            AS jaccard
FROM p LEFT JOIN c USING (list_name, ap_a, ap_b)
LEFT JOIN sz sa ON sa.apMac = p.ap_a LEFT JOIN sz sb ON sb.apMac = p.ap_b
"""

JOB_AREA_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT _id, apMac, clientMac, strftime({EVENT_TIME}, '%Y-%m') AS month FROM wifi_audit),
     a AS (SELECT DISTINCT list_name AS area, apMac FROM ap_watchlist)
SELECT area, month, count(DISTINCT _id) AS requests, count(DISTINCT clientMac) AS clients
FROM d JOIN a USING (apMac) GROUP BY CUBE (area, month) HAVING count(*) > 0
"""
