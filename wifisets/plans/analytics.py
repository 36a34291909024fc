"""Audit analytics: counts per AP, client, host and time bucket.

Requests are counted as distinct document ids, so repeated deliveries count
once. Several exact distinct counts in one aggregation are planned by Spark
as an Expand followed by a shuffle on (group, value): a hot AP's rows are
spread over all tasks before the per-group step, which then receives at most
one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifisets.functions.ids import event_day, event_hour, event_month, event_seconds, event_time
from wifisets.functions.macs import is_randomized_mac, is_wellformed_mac, normalize_mac
from wifisets.operators.ranking import top_k
from wifisets.operators.selection import filter_in
from wifisets.plans.clients import REFERENCE_APS
from wifisets.plans.sqlparts import EVENT_SECONDS as _SECS
from wifisets.plans.sqlparts import EVENT_TIME as _TS
from wifisets.plans.sqlparts import REFERENCE_AP_LIST as _APS
from wifisets.plans.sqlparts import WELLFORMED_MAC_RE as _MAC
from wifisets.sources.audit import audit_table


def _nn(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _members_and_requests(audit: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """Distinct non-null members and distinct request ids per non-null key.

    Copies of a document are equal, so an id belongs to one (key, member) and the
    requests of a key are the sum over its members. Each document is one row of the
    aggregation then, not one for each distinct count.
    """
    per = audit.where(_nn(key)).groupBy(key, member).agg(F.count_distinct("_id").alias("requests"))
    return per.groupBy(key).agg(F.count(member).alias(name), F.sum("requests").alias("requests"))


def client_count_per_ap(audit: DataFrame) -> DataFrame:
    """Distinct clients and distinct request ids per non-null AP."""
    return _members_and_requests(audit, "apMac", "clientMac", "clients")


def client_count_per_ap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct clients and of requests for every AP."""
    return client_count_per_ap(audit_table(spark, tables_dir))


def aps_per_client_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each client roams: distinct APs and requests per client MAC."""
    return _members_and_requests(audit_table(spark, tables_dir), "clientMac", "apMac", "n_aps")


def distinct_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (AP, client) pair with request count and first/last event time."""
    audit = audit_table(spark, tables_dir).where(_nn("apMac", "clientMac"))
    t = event_time("_id")
    return audit.groupBy("apMac", "clientMac").agg(
        F.count_distinct("_id").alias("requests"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"))


def url_reach_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: distinct clients, distinct APs and requests."""
    audit = audit_table(spark, tables_dir).where(_nn("url"))
    return audit.groupBy("url").agg(
        F.count_distinct("clientMac").alias("clients"),
        F.count_distinct("apMac").alias("aps"),
        F.count_distinct("_id").alias("requests"))


def proto_mix_per_ap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per protocol at every AP, with each protocol's share of the AP's requests.

    An id belongs to exactly one (AP, protocol) because copies are identical,
    so an AP's total is the sum over its protocols; the share is a window over
    the small aggregated table.
    """
    audit = audit_table(spark, tables_dir).where(_nn("apMac"))
    per = audit.groupBy("apMac", "proto").agg(F.count_distinct("_id").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("apMac"))
    return per.withColumn("share", F.col("requests") / total)


def top_urls_per_ap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most requested hosts at every AP (ties by host, code point order)."""
    audit = audit_table(spark, tables_dir).where(_nn("apMac", "url"))
    per = audit.groupBy("apMac", "url").agg(F.count_distinct("_id").alias("requests"))
    ranked = top_k(per, ["apMac"], [F.desc("requests"), F.asc("url")], 5)
    return ranked.select("apMac", "rank", "url", "requests")


def monthly_top_urls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested hosts in each UTC calendar month."""
    audit = audit_table(spark, tables_dir).where(_nn("url"))
    per = audit.groupBy(event_month("_id").alias("month"), "url") \
               .agg(F.count_distinct("_id").alias("requests"))
    ranked = top_k(per, ["month"], [F.desc("requests"), F.asc("url")], 10)
    return ranked.select("month", "rank", "url", "requests")


def monthly_top_urls_per_ap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested hosts per month at each reference AP."""
    audit = filter_in(audit_table(spark, tables_dir), "apMac", REFERENCE_APS).where(_nn("url"))
    per = audit.groupBy("apMac", event_month("_id").alias("month"), "url") \
               .agg(F.count_distinct("_id").alias("requests"))
    ranked = top_k(per, ["apMac", "month"], [F.desc("requests"), F.asc("url")], 10)
    return ranked.select("apMac", "month", "rank", "url", "requests")


def hourly_active_clients(audit: DataFrame) -> DataFrame:
    """Distinct active clients and requests per (AP, UTC hour of event time)."""
    return audit.where(_nn("apMac")).groupBy("apMac", event_hour("_id").alias("hour")).agg(
        F.count_distinct("clientMac").alias("active_clients"),
        F.count_distinct("_id").alias("requests"))


def hourly_active_clients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active clients and requests per AP per hour; late rows land in their own hour."""
    return hourly_active_clients(audit_table(spark, tables_dir))


def daily_new_clients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per AP and UTC day, how many clients were seen at that AP for the first time."""
    audit = audit_table(spark, tables_dir).where(_nn("apMac", "clientMac"))
    first = audit.groupBy("apMac", "clientMac").agg(F.min(event_day("_id")).alias("day"))
    return first.groupBy("apMac", "day").agg(F.count(F.lit(1)).alias("new_clients"))


def client_first_last_seen_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: first and last event time, first AP, APs visited and requests."""
    audit = audit_table(spark, tables_dir).where(_nn("clientMac"))
    t = event_time("_id")
    return audit.groupBy("clientMac").agg(
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"),
        F.min_by("apMac", F.struct(t, F.col("_id"))).alias("first_ap"),
        F.count_distinct("apMac").alias("n_aps"),
        F.count_distinct("_id").alias("requests"))


def sample_docs_per_ap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each AP's three documents with the smallest ids (copies count once).

    Copies are dropped first (a partial de-duplication in every task, so an
    id delivered very many times reaches the shuffle a few times at most);
    the top three per AP are then cut in every task before the shuffle by AP.
    """
    audit = audit_table(spark, tables_dir).where(_nn("apMac")).dropDuplicates(["_id"])
    ranked = top_k(audit, ["apMac"], [F.asc("_id")], 3)
    return ranked.select("apMac", "rank", "_id", "proto", "url", "clientMac")


def ap_peak_hours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per AP, every UTC hour of day ranked by distinct requests (1 is the busiest).

    For capacity planning: requests of all days are pooled by hour of day;
    ties rank the earlier hour first.
    """
    audit = audit_table(spark, tables_dir).where(_nn("apMac"))
    hour_of_day = F.pmod(F.floor(event_seconds("_id") / 3600), F.lit(24)).cast("int")
    per = audit.groupBy("apMac", hour_of_day.alias("hour_of_day")).agg(
        F.count_distinct("_id").alias("requests"))
    ranked = top_k(per, ["apMac"], [F.desc("requests"), F.asc("hour_of_day")], 24)
    return ranked.select("apMac", "rank", "hour_of_day", "requests")

# Data-quality rules, in report order.
VALIDATION_RULES = ("duplicate_id", "ap_null", "ap_malformed", "client_null",
                    "client_malformed", "proto_missing", "url_missing")


def audit_validation_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule; one row per rule, always present."""
    audit = audit_table(spark, tables_dir)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    ap, cl = F.col("apMac"), F.col("clientMac")
    totals = audit.agg(
        (F.count(F.lit(1)) - F.count_distinct("_id")).alias("duplicate_id"),
        n(ap.isNull()).alias("ap_null"),
        n(ap.isNotNull() & ~is_wellformed_mac(ap)).alias("ap_malformed"),
        n(cl.isNull()).alias("client_null"),
        n(cl.isNotNull() & ~is_wellformed_mac(cl)).alias("client_malformed"),
        n(F.col("proto").isNull() | (F.col("proto") == "")).alias("proto_missing"),
        n(F.col("url").isNull() | (F.col("url") == "")).alias("url_missing"),
    )
    entries = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return totals.selectExpr(f"stack({len(VALIDATION_RULES)}, {entries}) as (rule, rows)") \
                 .withColumn("rows", F.col("rows").cast("bigint"))


def mac_spelling_variants_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs written in more than one spelling, for APs and for clients separately.

    Spellings are compared first, each once. Only documents with one of several
    spellings are counted.
    """
    audit = audit_table(spark, tables_dir)
    parts = []
    for field in ("apMac", "clientMac"):
        values = audit.where(_nn(field)).select(F.col(field).alias("raw")).distinct().withColumn("norm_mac", normalize_mac("raw"))
        variants = values.where(is_wellformed_mac("norm_mac")).groupBy("norm_mac") \
                         .agg(F.sort_array(F.collect_list("raw")).alias("spellings")).where(F.size("spellings") >= 2)
        rows = audit.select(F.col(field).alias("raw"), "_id") \
                    .join(variants.select("norm_mac", F.explode("spellings").alias("raw")), "raw") \
                    .groupBy("norm_mac").agg(F.count_distinct("_id").alias("rows"))
        parts.append(variants.join(rows, "norm_mac").select(F.lit(field).alias("field"), "norm_mac", "spellings", "rows"))
    return parts[0].unionByName(parts[1])


def randomized_mac_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each AP's well-formed clients that use locally administered MACs."""
    audit = audit_table(spark, tables_dir).where(_nn("apMac", "clientMac"))
    cl = F.col("clientMac")
    per = audit.groupBy("apMac").agg(
        F.count_distinct(F.when(is_wellformed_mac(cl), cl)).alias("clients"),
        F.count_distinct(F.when(is_randomized_mac(cl), cl)).alias("randomized"))
    return per.where("clients > 0").withColumn("share", F.col("randomized") / F.col("clients"))


def _reference_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = filter_in(audit_table(spark, tables_dir), "apMac", REFERENCE_APS).where(_nn("clientMac"))
    return audit.select("apMac", "clientMac").distinct()


def shared_clients_selected_aps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients seen at both reference APs (exact comparison)."""
    per = _reference_pairs(spark, tables_dir).groupBy("clientMac").agg(F.count(F.lit(1)).alias("n"))
    return per.where(F.col("n") == len(REFERENCE_APS)).select("clientMac")


def exclusive_clients_per_ap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients seen at only one of the reference APs, with that AP."""
    per = _reference_pairs(spark, tables_dir).groupBy("clientMac").agg(
        F.count(F.lit(1)).alias("n"), F.min("apMac").alias("apMac"))
    return per.where("n = 1").select("clientMac", "apMac")




# Reference SQL (DuckDB, tables as views under their names) for the queries above.
CLIENT_COUNT_PER_AP_SQL = """
SELECT apMac, count(DISTINCT clientMac) AS clients, count(DISTINCT _id) AS requests
FROM wifi_audit WHERE apMac IS NOT NULL GROUP BY apMac
"""

APS_PER_CLIENT_SQL = """
SELECT clientMac, count(DISTINCT apMac) AS n_aps, count(DISTINCT _id) AS requests
FROM wifi_audit WHERE clientMac IS NOT NULL GROUP BY clientMac
"""

DISTINCT_PAIRS_SQL = f"""
SELECT apMac, clientMac, count(DISTINCT _id) AS requests, min({_TS}) AS first_seen, max({_TS}) AS last_seen
FROM wifi_audit WHERE apMac IS NOT NULL AND clientMac IS NOT NULL GROUP BY apMac, clientMac
"""

URL_REACH_SQL = """
SELECT url, count(DISTINCT clientMac) AS clients, count(DISTINCT apMac) AS aps, count(DISTINCT _id) AS requests
FROM wifi_audit WHERE url IS NOT NULL GROUP BY url
"""

PROTO_MIX_PER_AP_SQL = """
WITH d AS (SELECT DISTINCT _id, apMac, proto FROM wifi_audit WHERE apMac IS NOT NULL),
     p AS (SELECT apMac, proto, count(*) AS requests FROM d GROUP BY apMac, proto),
     t AS (SELECT apMac, count(*) AS total FROM d GROUP BY apMac)
SELECT p.apMac, p.proto, p.requests, p.requests / t.total AS share FROM p JOIN t USING (apMac)
"""

TOP_URLS_PER_AP_SQL = """
WITH c AS (SELECT apMac, url, count(DISTINCT _id) AS requests FROM wifi_audit
           WHERE apMac IS NOT NULL AND url IS NOT NULL GROUP BY apMac, url)
SELECT apMac, rank, url, requests FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY apMac ORDER BY requests DESC, url) AS INTEGER) AS rank FROM c)
WHERE rank <= 5
"""

MONTHLY_TOP_URLS_SQL = f"""
WITH c AS (SELECT strftime({_TS}, '%Y-%m') AS month, url, count(DISTINCT _id) AS requests
           FROM wifi_audit WHERE url IS NOT NULL GROUP BY month, url)
SELECT month, rank, url, requests FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY requests DESC, url) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""

MONTHLY_TOP_URLS_PER_AP_SQL = f"""
WITH c AS (SELECT apMac, strftime({_TS}, '%Y-%m') AS month, url, count(DISTINCT _id) AS requests
           FROM wifi_audit WHERE apMac IN {_APS} AND url IS NOT NULL GROUP BY apMac, month, url)
SELECT apMac, month, rank, url, requests FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY apMac, month ORDER BY requests DESC, url) AS INTEGER) AS rank
  FROM c)
WHERE rank <= 10
"""

HOURLY_ACTIVE_CLIENTS_SQL = f"""
SELECT apMac, make_timestamp(({_SECS} - {_SECS} % 3600) * 1000000) AS hour,
       count(DISTINCT clientMac) AS active_clients, count(DISTINCT _id) AS requests
FROM wifi_audit WHERE apMac IS NOT NULL GROUP BY apMac, hour
"""

DAILY_NEW_CLIENTS_SQL = f"""
WITH f AS (SELECT apMac, clientMac, CAST(min({_TS}) AS DATE) AS day FROM wifi_audit
           WHERE apMac IS NOT NULL AND clientMac IS NOT NULL GROUP BY apMac, clientMac)
SELECT apMac, day, count(*) AS new_clients FROM f GROUP BY apMac, day
"""

CLIENT_FIRST_LAST_SEEN_SQL = f"""
WITH r AS (SELECT *, {_SECS} AS secs FROM wifi_audit WHERE clientMac IS NOT NULL),
     f AS (SELECT clientMac, apMac AS first_ap FROM (
             SELECT clientMac, apMac, row_number() OVER (PARTITION BY clientMac ORDER BY secs, _id) AS rn FROM r)
           WHERE rn = 1)
SELECT r.clientMac, make_timestamp(min(secs) * 1000000) AS first_seen,
       make_timestamp(max(secs) * 1000000) AS last_seen, any_value(f.first_ap) AS first_ap,
       count(DISTINCT r.apMac) AS n_aps, count(DISTINCT _id) AS requests
FROM r JOIN f USING (clientMac) GROUP BY r.clientMac
"""

SAMPLE_DOCS_PER_AP_SQL = """
SELECT apMac, rank, _id, proto, url, clientMac FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY apMac ORDER BY _id) AS INTEGER) AS rank
  FROM (SELECT DISTINCT _id, apMac, proto, url, clientMac FROM wifi_audit WHERE apMac IS NOT NULL))
WHERE rank <= 3
"""

AUDIT_VALIDATION_REPORT_SQL = f"""
SELECT 'duplicate_id' AS rule, count(*) - count(DISTINCT _id) AS rows FROM wifi_audit
UNION ALL SELECT 'ap_null', count(*) FILTER (WHERE apMac IS NULL) FROM wifi_audit
UNION ALL SELECT 'ap_malformed', count(*) FILTER (WHERE apMac IS NOT NULL AND NOT regexp_matches(apMac, {_MAC}))
  FROM wifi_audit
UNION ALL SELECT 'client_null', count(*) FILTER (WHERE clientMac IS NULL) FROM wifi_audit
UNION ALL SELECT 'client_malformed',
  count(*) FILTER (WHERE clientMac IS NOT NULL AND NOT regexp_matches(clientMac, {_MAC})) FROM wifi_audit
UNION ALL SELECT 'proto_missing', count(*) FILTER (WHERE proto IS NULL OR proto = '') FROM wifi_audit
UNION ALL SELECT 'url_missing', count(*) FILTER (WHERE url IS NULL OR url = '') FROM wifi_audit
"""

MAC_SPELLING_VARIANTS_SQL = f"""
WITH v AS (
  SELECT 'apMac' AS field, apMac AS raw, _id FROM wifi_audit WHERE apMac IS NOT NULL
  UNION ALL SELECT 'clientMac', clientMac, _id FROM wifi_audit WHERE clientMac IS NOT NULL),
n AS (SELECT field, raw, _id,
             lower(replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '-', ':')) AS norm_mac FROM v)
SELECT field, norm_mac, list_sort(list(DISTINCT raw)) AS spellings, count(DISTINCT _id) AS rows
FROM n WHERE regexp_matches(norm_mac, {_MAC})
GROUP BY field, norm_mac HAVING count(DISTINCT raw) >= 2
"""

RANDOMIZED_MAC_SHARE_SQL = f"""
WITH c AS (SELECT DISTINCT apMac, clientMac FROM wifi_audit
           WHERE apMac IS NOT NULL AND clientMac IS NOT NULL AND regexp_matches(clientMac, {_MAC}))
SELECT apMac, count(*) AS clients,
       count(*) FILTER (WHERE upper(substr(clientMac, 2, 1)) IN ('2', '6', 'A', 'E')) AS randomized,
       count(*) FILTER (WHERE upper(substr(clientMac, 2, 1)) IN ('2', '6', 'A', 'E')) / count(*) AS share
FROM c GROUP BY apMac
"""

SHARED_CLIENTS_SELECTED_APS_SQL = """
SELECT DISTINCT clientMac FROM wifi_audit WHERE apMac = '00:21:26:00:10:A3' AND clientMac IS NOT NULL
INTERSECT
SELECT DISTINCT clientMac FROM wifi_audit WHERE apMac = '00:21:26:00:14:C3' AND clientMac IS NOT NULL
"""

EXCLUSIVE_CLIENTS_PER_AP_SQL = f"""
SELECT clientMac, min(apMac) AS apMac FROM (
  SELECT DISTINCT apMac, clientMac FROM wifi_audit WHERE apMac IN {_APS} AND clientMac IS NOT NULL)
GROUP BY clientMac HAVING count(*) = 1
"""

AP_PEAK_HOURS_SQL = f"""
WITH c AS (SELECT apMac, CAST(({_SECS} // 3600) % 24 AS INTEGER) AS hour_of_day, count(DISTINCT _id) AS requests
           FROM wifi_audit WHERE apMac IS NOT NULL GROUP BY apMac, hour_of_day)
SELECT apMac, CAST(row_number() OVER (PARTITION BY apMac ORDER BY requests DESC, hour_of_day) AS INTEGER) AS rank,
       hour_of_day, requests
FROM c
"""
