"""Cleaning and archiving the audit log.

* de-duplication: one row per document id (repeated deliveries are identical);
* archive: the de-duplicated log in one folder per UTC event day; a rerun
  replaces the days it writes;
* raw ingest: exported JSON lines -> typed audit table plus a quarantine table
  of rejected lines with the first reason each fails; re-exports are dropped,
  keeping the earliest line of each id; a rerun replaces both outputs.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifisets.functions.ids import event_day, event_time
from wifisets.functions.macs import WELLFORMED_MAC
from wifisets.plans.sqlparts import EVENT_TIME as _TS
from wifisets.session import checkpoint_root, fresh_dir
from wifisets.sources.audit import AUDIT_FIELDS, AUDIT_SCHEMA, audit_table, raw_table, read_collection
from wifisets.sources.raw import parse_lines, reject_reason, scalar_text

ARCHIVE_SCHEMA = T.StructType(list(AUDIT_SCHEMA.fields) + [T.StructField("event_date", T.DateType(), True)])

# What stands around the host in a URL, in the order of removal: scheme, path and query, user, port, final dot.
URL_PARTS_AROUND_HOST = (r"\A[A-Za-z]+://", r"(?s)[/?#].*\z", r"(?s)\A.*@", r":[0-9]+\z", r"\.\z")

REJECT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("batch", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])


def dedup_by_id(audit: DataFrame) -> DataFrame:
    """One row per document id (copies are identical, so any copy is kept).

    The partial aggregation keeps one row per id in each task before the
    shuffle, so even an id delivered many times moves little data.
    """
    return audit.dropDuplicates(["_id"])


def write_table(df: DataFrame, folder: str) -> None:
    """Write a table, replacing what a previous run wrote there."""
    df.write.mode("overwrite").parquet(folder)


def dedup_audit_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated audit log, written as a table and read back."""
    folder = fresh_dir(spark, "audit-dedup")
    write_table(dedup_by_id(audit_table(spark, tables_dir)), folder)
    return read_collection(spark, folder, AUDIT_SCHEMA)


def archive_by_day(audit: DataFrame, folder: str) -> None:
    """Write each distinct document once into the folder of its UTC event day.

    Copies are dropped first, with a partial de-duplication in every task, so
    even an id delivered very many times reaches the shuffle a few times at
    most. The unique rows are then range-partitioned on (event_date, _id), so
    each task writes one or two day folders instead of a file per day. Days
    present in this run replace their folders; other days already in the
    archive are left alone.
    """
    unique = dedup_by_id(audit).withColumn("event_date", event_day("_id"))
    ranged = unique.repartitionByRange("event_date", "_id")
    (ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("event_date").parquet(folder))


def archive_audit_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive (one folder per event day) read back, one row per distinct id."""
    folder = fresh_dir(spark, "audit-archive")
    archive_by_day(audit_table(spark, tables_dir), folder)
    return read_collection(spark, folder, ARCHIVE_SCHEMA)


def clean_audit(audit: DataFrame) -> DataFrame:
    """Each document once, with its event time and one spelling per client, protocol and host.

    The AP stays as written, because APs may differ only in case. A client that
    is no MAC in any spelling, and an empty protocol or host, become null.
    """
    def bare(name: str) -> Column:
        return F.regexp_replace(name, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")

    def lower_ascii(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    client = lower_ascii(F.translate(bare("clientMac"), "-", ":"))
    host = bare("url")
    for part in URL_PARTS_AROUND_HOST:
        host = F.regexp_replace(host, part, "")
    return dedup_by_id(audit).select(
        "_id", event_time("_id").alias("event_time"), "apMac",
        F.when(client.rlike(WELLFORMED_MAC), client).alias("clientMac"),
        F.nullif(lower_ascii(bare("proto")), F.lit("")).alias("proto"),
        F.nullif(lower_ascii(host), F.lit("")).alias("host"))


def job_clean_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean audit table for later analysis, written and read back."""
    folder = fresh_dir(spark, "audit-clean")
    clean = clean_audit(audit_table(spark, tables_dir))
    write_table(clean, folder)
    return read_collection(spark, folder, clean.schema)


def load_export_files(lines: DataFrame, target: str, reject_folder: str) -> None:
    """Add the documents of exported lines that the audit collection ``target`` lacks.

    Stored documents keep their values; a second load of the same lines adds
    nothing. Bad lines replace the quarantine table of an earlier load.
    """
    spark = lines.sparkSession
    typed = fresh_dir(spark, "loaded-lines")
    ingest_raw(lines, typed, reject_folder)
    new = read_collection(spark, typed, AUDIT_SCHEMA)
    stored = read_collection(spark, target, AUDIT_SCHEMA).select("_id")
    checkpoint_root(spark)
    new.join(stored, "_id", "left_anti").checkpoint().write.mode("append").parquet(target)


def earliest_per_id(rows: DataFrame) -> DataFrame:
    """Keep, for each ``_id``, the row with the smallest ``line_id``."""
    first = F.min(F.struct("line_id", *[F.col(c) for c in AUDIT_FIELDS[1:]]))
    return rows.groupBy("_id").agg(first.alias("r")).select(
        "_id", *[F.col("r")[c].alias(c) for c in AUDIT_FIELDS[1:]])


def ingest_raw(lines: DataFrame, typed_folder: str, reject_folder: str) -> None:
    """Parse exported lines once; write accepted rows (typed) and rejected lines (with reason).

    Each line is parsed once: the parsed facts are cached for the two writes
    (a lost cached block is simply parsed again from the source).
    """
    parsed = parse_lines(lines)
    parsed = parsed.withColumn("reason", reject_reason(parsed))
    slim = parsed.select("line_id", "batch", "reason", "id_text", "text",
                         *[f"{f}_kind" for f in AUDIT_FIELDS[1:]]).persist()
    try:
        rejects = slim.where(F.col("reason").isNotNull()).select("line_id", "batch", "reason")
        write_table(rejects, reject_folder)
        write_table(earliest_per_id(_accepted_rows(slim)), typed_folder)
    finally:
        slim.unpersist()


def _accepted_rows(slim: DataFrame) -> DataFrame:
    ok = slim.where(F.col("reason").isNull())
    return ok.select("line_id", F.lower(F.col("id_text")).alias("_id"),
                     *[scalar_text(f).alias(f) for f in AUDIT_FIELDS[1:]])


def ingest_raw_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines turned into a clean typed audit table (one row per id), read back."""
    typed_folder = fresh_dir(spark, "raw-typed")
    reject_folder = fresh_dir(spark, "raw-rejects")
    ingest_raw(raw_table(spark, tables_dir), typed_folder, reject_folder)
    return read_collection(spark, typed_folder, AUDIT_SCHEMA)


def raw_audit_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines that cannot become typed audit rows, with the first failing check."""
    parsed = parse_lines(raw_table(spark, tables_dir))
    return parsed.select("line_id", "batch", reject_reason(parsed).alias("reason")) \
                 .where(F.col("reason").isNotNull())



# Reference SQL (DuckDB). Rows sharing an _id are identical, so DISTINCT keeps one per id.
DEDUP_AUDIT_LOG_SQL = "SELECT DISTINCT _id, apMac, proto, url, clientMac FROM wifi_audit"

ARCHIVE_AUDIT_BY_DAY_SQL = f"""
SELECT DISTINCT _id, apMac, proto, url, clientMac, CAST({_TS} AS DATE) AS event_date FROM wifi_audit
"""
