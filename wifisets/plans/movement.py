"""How clients move: sessions, AP-to-AP transitions, their PageRank, and roaming areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifisets.functions.ids import event_seconds
from wifisets.operators.graph import connected_components, pagerank, triangles
from wifisets.operators.movement import dwell, sessions, transitions
from wifisets.operators.sizing import partitions_for
from wifisets.plans.sqlparts import EVENT_SECONDS as _SECS
from wifisets.sources.audit import audit_table
from wifisets.session import checkpoint_root


def _documents(audit: DataFrame) -> DataFrame:
    """(_id, clientMac, apMac, secs) of each document with a client, once, dealt by client.

    Copies of a document are equal, so they meet at their client.
    """
    return audit.where(F.col("clientMac").isNotNull()).select("_id", "clientMac", "apMac") \
                .repartition(partitions_for(audit), "clientMac").distinct().withColumn("secs", event_seconds("_id"))


def ap_moves(audit: DataFrame) -> DataFrame:
    """(clientMac, from_ap, to_ap) of each move in the clients' time-ordered documents."""
    secs = event_seconds("_id")
    rows = audit.where(F.col("clientMac").isNotNull() & F.col("apMac").isNotNull()).select("_id", "clientMac", "apMac")
    return transitions(rows.withColumn("secs", secs))


def ap_transition_counts(audit: DataFrame) -> DataFrame:
    """(from_ap, to_ap, transitions, clients) over each client's time-ordered documents."""
    per_client = ap_moves(audit).groupBy("from_ap", "to_ap", "clientMac").agg(F.count(F.lit(1)).alias("k"))
    return per_client.groupBy("from_ap", "to_ap").agg(
        F.sum("k").alias("transitions"), F.count(F.lit(1)).alias("clients"))


def ap_transition_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often clients move from one AP to another."""
    return ap_transition_counts(audit_table(spark, tables_dir))


def ap_transition_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of APs over the transition graph weighted by transition counts."""
    checkpoint_root(spark)
    edges = ap_moves(audit_table(spark, tables_dir)).groupBy("from_ap", "to_ap") \
                                                   .agg(F.count(F.lit(1)).alias("transitions")).checkpoint()   # read several times below
    ranks = pagerank(edges, "from_ap", "to_ap", "transitions")
    return ranks.select(F.col("node").alias("apMac"), "rank")


def ap_triangles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per AP, how many of its neighbours clients also move between directly, in either direction."""
    checkpoint_root(spark)
    moves = ap_moves(audit_table(spark, tables_dir))
    edges = moves.select(F.least("from_ap", "to_ap").alias("a"), F.greatest("from_ap", "to_ap").alias("b")).distinct().checkpoint()
    n = F.col("neighbours")
    return triangles(edges).select(F.col("node").alias("apMac"), "neighbours", "triangles",
                                   F.try_divide(F.col("triangles"), n * (n - 1) / 2).alias("closeness"))


def client_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's activity split into sessions at gaps of more than 30 minutes."""
    rows = _documents(audit_table(spark, tables_dir))
    s = sessions(rows, gap_seconds=1800)
    return s.select(
        "clientMac",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        F.col("requests").cast("bigint").alias("requests"),
        F.col("n_aps").cast("bigint").alias("n_aps"))


def ap_dwell_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per AP and client: sessions that used the AP and the seconds spent there.

    Sessions are the client's activity split at gaps of more than 30 minutes;
    within a session, the time at an AP runs from the client's first to its
    last request there.
    """
    rows = _documents(audit_table(spark, tables_dir))
    return dwell(rows, gap_seconds=1800).select(
        "apMac", "clientMac", F.col("sessions").cast("bigint"), "dwell_seconds")


def roaming_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """APs grouped into connected areas: linked when some client was seen at both.

    Each client links its APs to the smallest of them. That joins the same APs
    as linking all of them would, and the graph holds no clients: its size
    depends on the number of APs, not on the number of devices.
    """
    audit = audit_table(spark, tables_dir).where(F.col("apMac").isNotNull())
    pairs = audit.where(F.col("clientMac").isNotNull()).select("apMac", "clientMac").distinct()
    smallest = pairs.groupBy("clientMac").agg(F.min("apMac").alias("b"))
    links = pairs.join(smallest, "clientMac").select(F.col("apMac").alias("a"), "b").distinct()
    ap_roots = connected_components(links).select(F.col("node").alias("apMac"), F.col("root").alias("component"))
    aps = audit.select("apMac").distinct()
    placed = aps.join(ap_roots, "apMac", "left") \
                .withColumn("component", F.coalesce("component", "apMac"))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return placed.join(sizes, "component").select("apMac", "component", "component_size")


# Reference SQL (DuckDB, tables as views under their names).
AP_TRANSITION_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT _id, apMac, clientMac, {_SECS} AS secs FROM wifi_audit
           WHERE apMac IS NOT NULL AND clientMac IS NOT NULL),
     s AS (SELECT clientMac, lag(apMac) OVER (PARTITION BY clientMac ORDER BY secs, _id) AS from_ap,
                  apMac AS to_ap FROM d)
SELECT from_ap, to_ap, count(*) AS transitions, count(DISTINCT clientMac) AS clients
FROM s WHERE from_ap IS NOT NULL AND from_ap <> to_ap GROUP BY from_ap, to_ap
"""

AP_TRIANGLES_SQL = f"""
WITH m AS ({AP_TRANSITION_COUNTS_SQL}),
     e AS (SELECT from_ap AS a, to_ap AS b FROM m UNION SELECT to_ap, from_ap FROM m),
     t AS (SELECT x.a, count(*) AS n FROM e x JOIN e y ON x.b = y.a JOIN e z ON y.b = z.a AND z.b = x.a WHERE x.b < y.b GROUP BY x.a),
     d AS (SELECT a, count(*) AS neighbours FROM e GROUP BY a)
SELECT a AS apMac, neighbours, coalesce(n, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(n, 0) / (neighbours * (neighbours - 1) / 2) END AS closeness
FROM d LEFT JOIN t USING (a)
"""

CLIENT_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT _id, apMac, clientMac, {_SECS} AS secs FROM wifi_audit WHERE clientMac IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(secs) OVER w IS NULL OR secs - lag(secs) OVER w > 1800 THEN 1 ELSE 0 END AS brk
           FROM d WINDOW w AS (PARTITION BY clientMac ORDER BY secs, _id)),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY clientMac ORDER BY secs, _id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT clientMac, make_timestamp(min(secs) * 1000000) AS session_start,
       make_timestamp(max(secs) * 1000000) AS session_end, count(*) AS requests,
       count(DISTINCT apMac) AS n_aps
FROM s GROUP BY clientMac, sid
"""

AP_DWELL_TIME_SQL = f"""
WITH d AS (SELECT DISTINCT _id, apMac, clientMac, {_SECS} AS secs FROM wifi_audit WHERE clientMac IS NOT NULL),
     t AS (SELECT DISTINCT clientMac, secs FROM d),
     g AS (SELECT *, CASE WHEN lag(secs) OVER w IS NULL OR secs - lag(secs) OVER w > 1800 THEN 1 ELSE 0 END AS brk
           FROM t WINDOW w AS (PARTITION BY clientMac ORDER BY secs)),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY clientMac ORDER BY secs
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
     spans AS (SELECT d.apMac, d.clientMac, s.sid, max(d.secs) - min(d.secs) AS span
               FROM d JOIN s USING (clientMac, secs) WHERE d.apMac IS NOT NULL
               GROUP BY d.apMac, d.clientMac, s.sid)
SELECT apMac, clientMac, count(*) AS sessions, CAST(sum(span) AS BIGINT) AS dwell_seconds
FROM spans GROUP BY apMac, clientMac
"""
