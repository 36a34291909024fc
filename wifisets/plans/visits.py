"""Reports on devices and access points over time: vendor mix, returning visitors, silent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifisets.functions.ids import event_day
from wifisets.functions.macs import WELLFORMED_MAC, is_randomized_mac
from wifisets.plans.sqlparts import EVENT_TIME as _TS
from wifisets.plans.sqlparts import WELLFORMED_MAC_RE as _MAC
from wifisets.sources.audit import audit_table

# Second hex digit of a MAC that a vendor assigned to one device (neither randomized nor a group address).
VENDOR_ASSIGNED_DIGITS = ("0", "4", "8", "C", "c")


def client_vendor_mix(audit: DataFrame) -> DataFrame:
    """Distinct clients per AP and vendor prefix; randomized MACs of an AP share one row.

    (AP, client) pairs are made distinct first, so a busy AP is spread over all tasks.
    """
    client = F.col("clientMac")
    pairs = audit.where(F.col("apMac").isNotNull() & client.rlike(WELLFORMED_MAC)).select("apMac", "clientMac").distinct()
    vendor = (F.when(is_randomized_mac(client), F.lit("randomized"))
               .when(F.substring(client, 2, 1).isin(*VENDOR_ASSIGNED_DIGITS), F.upper(F.substring(client, 1, 8))))
    mix = pairs.select("apMac", vendor.alias("vendor")).where(F.col("vendor").isNotNull()) \
               .groupBy("apMac", "vendor").agg(F.count(F.lit(1)).alias("clients"))
    total = F.sum("clients").over(Window.partitionBy("apMac"))
    return mix.withColumn("share", F.col("clients") / total)


def client_vendor_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vendors' devices use each access point."""
    return client_vendor_mix(audit_table(spark, tables_dir))


def client_return_weeks(audit: DataFrame) -> DataFrame:
    """For the clients first seen in each week, how many are seen again in each later week.

    Rows shrink to distinct (client, week) before a client's weeks meet, so a
    client's share of any task is bounded by the weeks that the log spans.
    """
    week = F.date_trunc("week", event_day("_id")).cast("date")
    weeks = audit.where(F.col("clientMac").isNotNull()).select("clientMac", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("clientMac"))
    cohorts = weeks.withColumn("first_week", first).groupBy(
        "first_week", F.floor(F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")) \
        .agg(F.count(F.lit(1)).alias("clients"))
    everyone = F.max("clients").over(Window.partitionBy("first_week"))    # week 0 holds all of them
    return cohorts.withColumn("share", F.col("clients") / everyone)


def client_return_weeks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do visitors come back? Returning clients per first week and weeks since."""
    return client_return_weeks(audit_table(spark, tables_dir))


def ap_silent_days(audit: DataFrame) -> DataFrame:
    """Every unbroken run of whole UTC days on which an AP, once seen, sent no document.

    The AP's next day with a document ends a run; for its last day, that is the
    day after the latest day of the whole log, and the run is still ongoing.
    """
    days = audit.select("apMac", event_day("_id").alias("day")).distinct()
    latest = days.agg(F.max("day").alias("latest"))    # one row
    following = F.lead("day").over(Window.partitionBy("apMac").orderBy("day"))
    runs = days.where(F.col("apMac").isNotNull()).withColumn("following", following).join(F.broadcast(latest))
    last = F.date_sub(F.coalesce("following", F.date_add("latest", 1)), 1)
    return runs.select("apMac", F.date_add("day", 1).alias("first_day"), last.alias("last_day"),
                       F.datediff(last, "day").cast("bigint").alias("days"),
                       F.col("following").isNull().alias("ongoing")).where("days > 0")


def ap_silent_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access points that stopped reporting, and for how long."""
    return ap_silent_days(audit_table(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their names).
CLIENT_VENDOR_MIX_SQL = f"""
WITH p AS (SELECT DISTINCT apMac, clientMac, upper(substr(clientMac, 2, 1)) AS kind FROM wifi_audit
           WHERE apMac IS NOT NULL AND regexp_matches(clientMac, {_MAC}) AND length(clientMac) = 17),
     v AS (SELECT apMac, CASE WHEN kind IN ('2', '6', 'A', 'E') THEN 'randomized'
                              ELSE upper(substr(clientMac, 1, 8)) END AS vendor
           FROM p WHERE kind IN ('0', '4', '8', 'C', '2', '6', 'A', 'E'))
SELECT apMac, vendor, count(*) AS clients, count(*) / sum(count(*)) OVER (PARTITION BY apMac) AS share
FROM v GROUP BY apMac, vendor
"""

CLIENT_RETURN_WEEKS_SQL = f"""
WITH w AS (SELECT DISTINCT clientMac, CAST(date_trunc('week', {_TS}) AS DATE) AS week FROM wifi_audit
           WHERE clientMac IS NOT NULL),
     f AS (SELECT clientMac, min(week) AS first_week FROM w GROUP BY clientMac),
     n AS (SELECT first_week, count(*) AS everyone FROM f GROUP BY first_week)
SELECT first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_later, count(*) AS clients,
       count(*) / any_value(everyone) AS share
FROM w JOIN f USING (clientMac) JOIN n USING (first_week) GROUP BY first_week, week
"""

# Lists every day of every AP, then numbers the runs of days without a document.
AP_SILENT_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT apMac, CAST({_TS} AS DATE) AS day FROM wifi_audit),
     latest AS (SELECT max(day) AS latest FROM d),
     span AS (SELECT apMac, unnest(generate_series(min(day), (SELECT latest FROM latest), INTERVAL 1 DAY))::DATE AS day
              FROM d WHERE apMac IS NOT NULL GROUP BY apMac),
     silent AS (SELECT apMac, day FROM span ANTI JOIN d USING (apMac, day)),
     runs AS (SELECT apMac, day, day - CAST(row_number() OVER (PARTITION BY apMac ORDER BY day) AS INTEGER) AS run
              FROM silent)
SELECT apMac, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       max(day) = (SELECT latest FROM latest) AS ongoing
FROM runs GROUP BY apMac, run
"""
