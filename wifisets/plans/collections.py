"""Jobs over the whole audit collection that write or maintain client-set collections.

* all APs: one keyed flat document per AP;
* resume: after a stop, write documents only for APs the target lacks;
* upsert: merge current client sets into the stored ones (union, never remove);
* from raw lines: the flagship job over schemaless exported documents;
* export: the documents as JSON lines, read back with a declared schema;
* unwrap: stored documents back into (AP, client) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifisets.functions.docs import set_to_map
from wifisets.functions.ids import event_time
from wifisets.operators.grouping import distinct_pairs, distinct_sets
from wifisets.operators.shapes import flat_docs
from wifisets.plans.clients import REFERENCE_APS, check_clients
from wifisets.plans.sqlparts import EVENT_TIME as _TS
from wifisets.plans.sqlparts import set_map as _set_map
from wifisets.session import checkpoint_root, fresh_dir
from wifisets.sources.audit import (FLAT_DOC_SCHEMA, audit_table, client_sets_table, raw_table,
                                    read_collection)
from wifisets.sources.collections import try_read, write_append, write_keyed
from wifisets.sources.versions import VersionedTable
from wifisets.sources.raw import parse_lines, scalar_text


def all_ap_docs(audit: DataFrame) -> DataFrame:
    """Flat client-set document of every non-null AP (empty map when all clients are null)."""
    return flat_docs(distinct_sets(audit, "apMac", "clientMac"))


def ap_keys(audit: DataFrame) -> DataFrame:
    """The distinct non-null APs of audit rows, as the ``_id`` keys of their documents."""
    return audit.where(F.col("apMac").isNotNull()).select(F.col("apMac").alias("_id")).distinct()


def write_all_ap_docs(audit: DataFrame, target: str, mode: str = "error") -> None:
    """Keyed write of every AP's document; keys are checked from the source's APs."""
    if client_set_collection(target).exists(audit.sparkSession):
        raise ValueError(f"{target} is a table with versions; upsert or resume it instead")
    write_keyed(all_ap_docs(audit), target, mode=mode, keys=ap_keys(audit))


def job_clients_all_aps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client set of every AP, keyed write to a new target, read back."""
    target = fresh_dir(spark, "client-sets-all")
    write_all_ap_docs(audit_table(spark, tables_dir), target)
    return read_collection(spark, target, FLAT_DOC_SCHEMA)


def client_sets_in_parts(audit: DataFrame, most_clients: int) -> DataFrame:
    """(_id, apMac, part, clientMac): every AP's client set, cut in order into maps of at most ``most_clients``.

    Clients are ordered by range over all tasks and numbered within each range,
    so no task sorts a busy AP's whole set.
    """
    checkpoint_root(audit.sparkSession)
    pairs = audit.where(F.col("apMac").isNotNull()).select("apMac", "clientMac").distinct()
    ranged = pairs.where(F.col("clientMac").isNotNull()).repartitionByRange("apMac", "clientMac") \
                  .withColumn("piece", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("apMac").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("apMac", "piece").count() \
                   .select("apMac", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("apMac", "piece").orderBy("clientMac")) - 1
    placed = ranged.withColumn("number", number).join(starts, ["apMac", "piece"]) \
                   .select("apMac", F.floor((F.col("start") + F.col("number")) / most_clients).alias("part"), "clientMac")
    # Every AP has a part 0, also one whose clients are all null.
    every = placed.unionByName(pairs.select("apMac").distinct().select("apMac", F.lit(0).cast("long").alias("part"), F.lit(None).cast("string").alias("clientMac")))
    return every.groupBy("apMac", "part").agg(F.sort_array(F.collect_list("clientMac")).alias("members")).select(
        F.concat_ws("#", "apMac", "part").alias("_id"), "apMac", "part", set_to_map("members").alias("clientMac"))


def job_clients_in_parts_query(spark: SparkSession, tables_dir: str, most_clients: int = 1000) -> DataFrame:
    """Every AP's client set as documents of limited size, keyed write to a new target, read back."""
    target = fresh_dir(spark, "client-sets-parts")
    docs = client_sets_in_parts(audit_table(spark, tables_dir), most_clients)
    write_keyed(docs, target)
    return read_collection(spark, target, docs.schema)


def resume_client_sets(audit: DataFrame, target: str, spark: SparkSession) -> DataFrame:
    """Write documents only for APs whose key is not yet in ``target``; return what was written.

    Rows are first reduced to distinct (AP, client) pairs (a shuffle on the
    pair, so a hot AP is spread out); pairs of APs the target already holds are
    then dropped, so their sets are never gathered. A target that does not
    exist yet gets every AP. Running it again right after writes nothing. A
    target with versions (see ``client_set_collection``) gets a new one.
    """
    table = client_set_collection(target)
    in_versions = table.exists(spark)
    stored = table.read(spark) if in_versions else try_read(spark, target, FLAT_DOC_SCHEMA)
    pairs = distinct_pairs(audit, "apMac", "clientMac")
    if stored is not None:
        pairs = pairs.join(stored.select(F.col("_id").alias("apMac")), "apMac", "left_anti")
    sets = pairs.groupBy("apMac").agg(F.sort_array(F.collect_list("clientMac")).alias("members"))
    if not in_versions:
        return write_keyed(flat_docs(sets), target)
    checkpoint_root(spark)
    docs = flat_docs(sets).checkpoint()
    table.upsert(docs, lambda current, new: current.unionByName(new), writer=None)
    return docs


def job_clients_resume_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart of the all-AP job against a target left as ``client_sets``: new documents only."""
    target = fresh_dir(spark, "client-sets-resume")
    write_append(client_sets_table(spark, tables_dir), target)
    return resume_client_sets(audit_table(spark, tables_dir), target, spark)


def stored_pairs(docs: DataFrame) -> DataFrame:
    """(apMac, clientMac) pairs of stored flat documents; an empty map gives (apMac, null)."""
    return docs.select(F.col("_id").alias("apMac"),
                       F.explode_outer(F.map_keys("clientMac")).alias("clientMac"))


def merge_client_sets(current: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Union of stored sets and new (apMac, clientMac) pairs, as flat documents.

    Clients are never removed and spellings are never merged; a pair with a
    null client only makes sure its AP has a document.
    """
    pairs = stored_pairs(current).unionByName(new_pairs.select("apMac", "clientMac"))
    return flat_docs(distinct_sets(pairs, "apMac", "clientMac"))


def client_set_collection(path: str) -> VersionedTable:
    return VersionedTable(path, FLAT_DOC_SCHEMA)


def upsert_client_sets(audit: DataFrame, target: VersionedTable) -> None:
    """Merge the distinct (AP, client) pairs of ``audit`` into the stored sets (repeating it changes nothing)."""
    pairs = audit.where(F.col("apMac").isNotNull()).select("apMac", "clientMac").distinct()
    target.upsert(pairs.withColumn("_id", F.col("apMac")), merge_client_sets, writer=None)


def job_clients_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every AP's current client set into a copy of ``client_sets``; the whole target after."""
    target = client_set_collection(fresh_dir(spark, "client-sets-upsert"))
    target.load(client_sets_table(spark, tables_dir))
    upsert_client_sets(audit_table(spark, tables_dir), target)
    return target.read(spark)


def raw_client_pairs(lines: DataFrame, aps: Sequence[str], strict: bool = False) -> DataFrame:
    """(apMac, clientMac) of exported documents whose apMac is a listed AP string.

    Lines that are not JSON objects are skipped; an apMac that is not a
    string (array, null, missing, spelled differently) never matches. The
    client is the string as is or a number as written; anything else is null.
    ``strict=True`` instead refuses the job when a matching document's client
    is not a JSON string, naming the documents.
    """
    # Only a line that spells a listed AP literally, or uses a \u escape (the
    # one JSON escape that could write the characters of a MAC), can match;
    # every other line is skipped before it is parsed. The test is exact.
    could_match = F.col("doc").contains("\\u")
    for ap in aps:
        could_match = could_match | F.col("doc").contains(ap)
    parsed = parse_lines(lines.where(could_match))
    ap_text = F.col("text")["apMac"]
    matching = parsed.where((F.col("kind") == "OBJECT") & (F.col("apMac_kind") == "STRING")
                            & ap_text.isin(list(aps)))
    if strict:
        check_clients(matching.withColumn("_id", F.coalesce("id_text", F.col("line_id").cast("string"))),
                      F.coalesce(F.col("clientMac_kind") == "STRING", F.lit(False)),
                      "a clientMac that is not a string")
    return matching.select(ap_text.alias("apMac"), scalar_text("clientMac").alias("clientMac"))


def job_clients_from_raw_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship job over schemaless exported lines, keyed write, read back."""
    pairs = raw_client_pairs(raw_table(spark, tables_dir), REFERENCE_APS)
    target = fresh_dir(spark, "client-sets-raw")
    write_keyed(flat_docs(distinct_sets(pairs, "apMac", "clientMac")), target,
                keys=ap_keys(pairs))
    return read_collection(spark, target, FLAT_DOC_SCHEMA)


def export_json(docs: DataFrame, folder: str, overwrite: bool = False) -> None:
    """Write flat documents as JSON lines: one object per line, the set as an object.

    An existing folder is an error unless ``overwrite`` asks to replace it.
    """
    docs.write.mode("overwrite" if overwrite else "errorifexists").json(folder)


def read_json_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported JSON lines back with the flat schema (no inference)."""
    return spark.read.schema(FLAT_DOC_SCHEMA).json(folder)


def export_client_sets_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every AP's flat document exported as JSON lines; the lines read back as text."""
    folder = fresh_dir(spark, "client-sets-json")
    export_json(all_ap_docs(audit_table(spark, tables_dir)), folder)
    return spark.read.text(folder).select(F.col("value").alias("doc"))


def unwrap_client_sets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flat documents back into (AP, client) pairs; empty maps give no rows."""
    docs = client_sets_table(spark, tables_dir)
    return docs.select("apMac", F.explode(F.map_keys("clientMac")).alias("clientMac"))


def new_clients_vs_prior_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients now seen at a stored AP that its stored set does not hold yet.

    Pairs are reduced (first event time per AP and client) before they meet
    the stored documents; the anti-join on (AP, client) shuffles on the pair,
    so a large stored set is spread over many tasks.
    """
    audit = audit_table(spark, tables_dir).where(F.col("apMac").isNotNull()
                                                 & F.col("clientMac").isNotNull())
    stored = client_sets_table(spark, tables_dir)
    known_aps = stored.select(F.col("_id").alias("apMac"))
    first = audit.groupBy("apMac", "clientMac").agg(F.min(event_time("_id")).alias("first_seen")) \
                 .join(known_aps, "apMac", "left_semi")
    held = stored.select(F.col("_id").alias("apMac"), F.explode(F.map_keys("clientMac")).alias("clientMac"))
    return first.join(held, ["apMac", "clientMac"], "left_anti")




def _current_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = audit_table(spark, tables_dir).where(F.col("apMac").isNotNull() & F.col("clientMac").isNotNull())
    return audit.select("apMac", "clientMac").distinct()


def stale_clients_vs_prior_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients a stored client set holds that the audit log no longer shows at that AP.

    The mirror of new_clients_vs_prior: stored (AP, client) pairs without a
    matching audit row. Both sides are pair sets joined on (AP, client), so a
    large stored set is spread over many tasks.
    """
    held = client_sets_table(spark, tables_dir).select(
        F.col("_id").alias("apMac"), F.explode(F.map_keys("clientMac")).alias("clientMac"))
    return held.join(_current_pairs(spark, tables_dir), ["apMac", "clientMac"], "left_anti")


def client_set_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored AP, how its set compares with the audit log: a dry run before an upsert.

    stored and current are the set sizes; added are current clients the set
    lacks, removed are stored clients no longer seen, kept are in both.
    """
    stored = client_sets_table(spark, tables_dir)
    held = stored.select(F.col("_id").alias("apMac"), F.explode(F.map_keys("clientMac")).alias("clientMac"),
                         F.lit(True).alias("in_stored"))
    known = stored.select(F.col("_id").alias("apMac"))
    current = _current_pairs(spark, tables_dir).join(known, "apMac", "left_semi") \
        .withColumn("in_current", F.lit(True))
    both = held.join(current, ["apMac", "clientMac"], "full_outer")
    per = both.groupBy("apMac").agg(
        F.count(F.when(F.col("in_stored"), 1)).alias("stored"),
        F.count(F.when(F.col("in_current"), 1)).alias("current"),
        F.count(F.when(F.col("in_current") & F.col("in_stored").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("in_stored") & F.col("in_current").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("in_stored") & F.col("in_current"), 1)).alias("kept"))
    zero = [F.lit(0).cast("bigint")] * 5
    return known.join(per, "apMac", "left").select(
        "apMac", *[F.coalesce(F.col(c), z).alias(c) for c, z in
                   zip(("stored", "current", "added", "removed", "kept"), zero)])


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
JOB_CLIENTS_ALL_APS_SQL = f"""
SELECT apMac AS _id, apMac, {_set_map('clientMac')} AS clientMac
FROM wifi_audit WHERE apMac IS NOT NULL GROUP BY apMac
"""

JOB_CLIENTS_RESUME_SQL = f"""
SELECT apMac AS _id, apMac, {_set_map('clientMac')} AS clientMac
FROM wifi_audit WHERE apMac IS NOT NULL AND apMac NOT IN (SELECT _id FROM client_sets) GROUP BY apMac
"""

JOB_CLIENTS_UPSERT_SQL = f"""
WITH pairs AS (
  SELECT _id AS apMac, unnest(map_keys(clientMac)) AS clientMac FROM client_sets
  UNION ALL SELECT _id, NULL FROM client_sets
  UNION ALL SELECT apMac, clientMac FROM wifi_audit WHERE apMac IS NOT NULL)
SELECT apMac AS _id, apMac, {_set_map('clientMac')} AS clientMac FROM pairs GROUP BY apMac
"""

UNWRAP_CLIENT_SETS_SQL = "SELECT apMac, unnest(map_keys(clientMac)) AS clientMac FROM client_sets"

NEW_CLIENTS_VS_PRIOR_SQL = f"""
WITH cur AS (SELECT apMac, clientMac, min({_TS}) AS first_seen FROM wifi_audit
             WHERE apMac IN (SELECT _id FROM client_sets) AND clientMac IS NOT NULL GROUP BY apMac, clientMac),
     held AS (SELECT _id AS apMac, unnest(map_keys(clientMac)) AS clientMac FROM client_sets)
SELECT apMac, clientMac, first_seen FROM cur
WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.apMac = cur.apMac AND held.clientMac = cur.clientMac)
"""

STALE_CLIENTS_VS_PRIOR_SQL = """
WITH held AS (SELECT _id AS apMac, unnest(map_keys(clientMac)) AS clientMac FROM client_sets)
SELECT apMac, clientMac FROM held
WHERE NOT EXISTS (SELECT 1 FROM wifi_audit a WHERE a.apMac = held.apMac AND a.clientMac = held.clientMac)
"""

CLIENT_SET_CHANGES_SQL = """
WITH held AS (SELECT DISTINCT _id AS apMac, unnest(map_keys(clientMac)) AS clientMac FROM client_sets),
     cur AS (SELECT DISTINCT apMac, clientMac FROM wifi_audit
             WHERE clientMac IS NOT NULL AND apMac IN (SELECT _id FROM client_sets)),
     both_sides AS (SELECT coalesce(h.apMac, c.apMac) AS apMac, h.clientMac IS NOT NULL AS s,
                           c.clientMac IS NOT NULL AS k
                    FROM held h FULL OUTER JOIN cur c ON h.apMac = c.apMac AND h.clientMac = c.clientMac)
SELECT cs._id AS apMac,
       count(*) FILTER (WHERE s) AS stored, count(*) FILTER (WHERE k) AS current,
       count(*) FILTER (WHERE k AND NOT s) AS added, count(*) FILTER (WHERE s AND NOT k) AS removed,
       count(*) FILTER (WHERE s AND k) AS kept
FROM client_sets cs LEFT JOIN both_sides b ON b.apMac = cs._id GROUP BY cs._id
"""

JOB_CLIENTS_IN_PARTS_SQL = """
WITH p AS (SELECT DISTINCT apMac, clientMac FROM wifi_audit WHERE apMac IS NOT NULL),
     n AS (SELECT *, CASE WHEN clientMac IS NULL THEN 0 ELSE
                  (row_number() OVER (PARTITION BY apMac ORDER BY clientMac NULLS LAST) - 1) // 1000 END AS part FROM p)
SELECT apMac || '#' || part AS _id, apMac, part, coalesce(map_from_entries(list({'key': clientMac, 'value': ''})
       FILTER (WHERE clientMac IS NOT NULL)), MAP {}::MAP(VARCHAR, VARCHAR)) AS clientMac FROM n GROUP BY apMac, part
"""
