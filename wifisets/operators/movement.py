"""Per-client time-ordered operators: sessions and AP-to-AP transitions.

Both need each client's rows in event-time order. Transitions split a client's
timeline into time buckets, work on each (client, bucket) in parallel, and
stitch the buckets together from their first and last rows, so a very active
client's rows do not meet in one task. Sessions group and order by client only:
rows that come dealt by client are not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split one client's timeline: most clients have few of them.
BUCKET_SECONDS = 7 * 86400


def transitions(rows: DataFrame, client: str = "clientMac", ap: str = "apMac",
                secs: str = "secs", order_id: str = "_id",
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(client, from_ap, to_ap) for each consecutive pair of a client's rows at different APs.

    ``rows`` have a non-null client and AP and are ordered by (``secs``,
    ``order_id``). Copies of a document may stay: they stand side by side at one
    AP, which is no move.
    """
    inside = Window.partitionBy(client, "b").orderBy(secs, order_id)
    placed = rows.select(client, ap, secs, order_id, F.floor(F.col(secs) / bucket_seconds).alias("b")).select(
        client, secs, order_id, F.lag(ap).over(inside).alias("from_ap"), F.col(ap).alias("to_ap"), F.lead(ap).over(inside).alias("next_ap"))
    within = placed.where("from_ap != to_ap")
    ends = placed.where("from_ap is null or next_ap is null")
    across = Window.partitionBy(client).orderBy(secs, order_id, F.col("from_ap").isNotNull())
    edges = ends.select(client, F.lag("to_ap").over(across).alias("before"), "from_ap", "to_ap") \
                .where("from_ap is null and before != to_ap")
    return within.select(client, "from_ap", "to_ap").unionByName(edges.select(client, F.col("before").alias("from_ap"), "to_ap"))


def session_starts(rows: DataFrame, client: str | list[str] = "clientMac", secs: str = "secs",
                   gap_seconds: int = 1800) -> DataFrame:
    """``rows`` with the second in which each row's session started.

    A client's session ends with a silence of more than ``gap_seconds``.
    """
    w = Window.partitionBy(client).orderBy(secs)
    prev = F.lag(secs).over(w)
    marked = rows.withColumn(
        "start_mark", F.when(prev.isNull() | (F.col(secs) - prev > gap_seconds), F.col(secs)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("session_start", F.max("start_mark").over(running)).drop("start_mark")


def sessions(rows: DataFrame, client: str = "clientMac", ap: str = "apMac", secs: str = "secs",
             gap_seconds: int = 1800) -> DataFrame:
    """Split each client's rows into sessions separated by more than ``gap_seconds``.

    ``rows`` holds one row per document (de-duplicated) with a non-null client.
    Returns (client, session_start, session_end, requests, n_aps) with times in
    Unix seconds. Rows are summed for each AP of a session first, so no session
    is gathered in one row.
    """
    seen = rows.groupBy(client, secs, ap).agg(F.count(F.lit(1)).alias("n"))
    at_ap = session_starts(seen, client, secs, gap_seconds).groupBy(client, "session_start", ap) \
                                                           .agg(F.max(secs).alias("session_end"), F.sum("n").alias("requests"))
    return at_ap.groupBy(client, "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("requests").alias("requests"), F.count(ap).alias("n_aps"))


def dwell(rows: DataFrame, client: str = "clientMac", ap: str = "apMac", secs: str = "secs",
          gap_seconds: int = 1800) -> DataFrame:
    """Per (AP, client): sessions that used the AP and the time spent there.

    Within each of the client's sessions, the time at an AP is the span from
    the client's first to its last request there. Returns (ap, client,
    sessions, dwell_seconds).
    """
    placed = session_starts(rows.select(client, secs, ap).distinct(), client, secs, gap_seconds).where(F.col(ap).isNotNull())
    spans = placed.groupBy(ap, client, "session_start").agg((F.max(secs) - F.min(secs)).alias("span"))
    return spans.groupBy(ap, client).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("span").cast("bigint").alias("dwell_seconds"))
