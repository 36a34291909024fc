"""Client-set jobs: which client devices did each AP see?

The flagship job reads the audit collection with a declared schema, keeps the
documents of a list of APs (the membership test reaches the Parquet scan as a pushed
``In`` filter), builds the exact distinct client set of each AP and writes one
keyed document per AP. Variants write the lower-case shape, the wrapped shape
(appended, without keys) or a report with the match count and a sample.

Plan per job: scan(apMac, clientMac) -> filter -> shuffle on (apMac, clientMac)
to de-duplicate pairs (spreads a hot AP over all tasks) -> shuffle on apMac to
gather each AP's distinct clients -> map -> write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifisets.functions.docs import json_doc
from wifisets.operators.grouping import distinct_sets
from wifisets.operators.selection import filter_in
from wifisets.operators.shapes import flat_docs, lower_docs, wrapped_docs
from wifisets.session import checkpoint_root, fresh_dir
from wifisets.sources.audit import (AUDIT_FIELDS, FLAT_DOC_SCHEMA, LOWER_DOC_SCHEMA,
                                    WRAPPED_DOC_SCHEMA, WRAPPED_DOC_TYPE, audit_table, read_audit, read_collection,
                                    table_path)
from wifisets.sources.collections import (list_values, read_wrapped_json, write_append, write_keyed,
                                          write_wrapped_json)
from wifisets.plans.sqlparts import REFERENCE_AP_LIST as _APS
from wifisets.plans.sqlparts import set_map as _set_map

# The two access points on the 'reference' watch list, whose client sets the flagship job reports.
REFERENCE_APS = ("00:21:26:00:10:A3", "00:21:26:00:14:C3")

SHAPES = ("flat", "lower", "wrapped")


def selected_sets(audit: DataFrame, aps: Sequence[str] = REFERENCE_APS, sort: bool = True) -> DataFrame:
    """(apMac, members) for each listed AP with at least one matching document.

    Members are sorted, so the maps built from them (and their JSON text) come
    out the same on every run.
    """
    return distinct_sets(filter_in(audit, "apMac", aps), "apMac", "clientMac", sort=sort)


def shape_docs(sets: DataFrame, shape: str) -> DataFrame:
    """Client sets in one of the three document shapes."""
    if shape == "flat":
        return flat_docs(sets)
    if shape == "lower":
        return lower_docs(sets)
    if shape == "wrapped":
        return wrapped_docs(sets)
    raise ValueError(f"unknown shape {shape!r}; expected one of {SHAPES}")


def shape_schema(shape: str):
    return {"flat": FLAT_DOC_SCHEMA, "lower": LOWER_DOC_SCHEMA, "wrapped": WRAPPED_DOC_SCHEMA}[shape]


def run_client_sets_job(spark: SparkSession, source: str, target: str,
                        aps: Sequence[str] = REFERENCE_APS, shape: str = "flat",
                        source_format: str = "parquet", target_format: str = "parquet",
                        strict: bool = False) -> DataFrame:
    """Build the client sets of ``aps`` from ``source`` and write them to ``target``.

    Flat and lower shapes are keyed writes (refused as a whole if a key is
    already in the target); the wrapped shape is appended without keys.
    Returns the target collection read back.
    """
    audit = read_audit(spark, source, source_format)
    return write_client_sets(audit, target, aps, shape, target_format, strict)


class InvalidClientError(ValueError):
    """Strict mode found matching documents whose client is missing or not text."""


def check_clients(matching: DataFrame, client_ok, what: str = "null or missing clientMac") -> None:
    """Raise ``InvalidClientError`` naming the ids of rows where ``client_ok`` is false."""
    ids, more = list_values(matching.where(~client_ok).select("_id"))
    if ids:
        raise InvalidClientError(f"matching documents with {what}: {', '.join(ids)}{more}")


def append_wrapped(docs: DataFrame, target: str, target_format: str) -> None:
    """Append wrapped documents; in JSON lines, the AP is the only top-level field."""
    if target_format == "json":
        write_wrapped_json(docs, target)
    else:
        write_append(docs, target, target_format)


def write_client_sets(audit: DataFrame, target: str, aps: Sequence[str] = REFERENCE_APS,
                      shape: str = "flat", target_format: str = "parquet",
                      strict: bool = False) -> DataFrame:
    """Client sets of ``aps`` from audit rows, written to ``target`` and read back.

    By default a null client is skipped (an AP with only null clients gets an
    empty set). ``strict=True`` instead refuses the job, before anything is
    written, when a matching document has no client, and names the documents.
    """
    spark = audit.sparkSession
    if strict:
        check_clients(filter_in(audit, "apMac", aps), F.col("clientMac").isNotNull())
    docs = shape_docs(selected_sets(audit, aps), shape)
    if shape == "wrapped":
        append_wrapped(docs, target, target_format)
        if target_format == "json":
            return read_wrapped_json(spark, target, WRAPPED_DOC_TYPE)
    else:
        keys = filter_in(audit, "apMac", aps).select(F.col("apMac").alias("_id")).distinct()
        write_keyed(docs, target, "_id", target_format, keys=keys)
    return read_collection(spark, target, shape_schema(shape), target_format)


def run_client_sets_report(spark: SparkSession, source: str, target: str,
                           aps: Sequence[str] = REFERENCE_APS,
                           source_format: str = "parquet",
                           target_format: str = "parquet") -> DataFrame:
    """Wrapped-shape job that also reports the match count and the first matching document.

    Count, sample and sets come from one read of the input: a single
    aggregation per (AP, client) and then per AP carries the row count and the
    smallest whole document along with the set, and that small per-AP result
    is checkpointed once. The report row is (n, first_doc JSON); with no match
    n is 0, first_doc is null and nothing is appended.
    """
    audit = read_audit(spark, source, source_format)
    matching = filter_in(audit, "apMac", aps)
    whole = F.struct(*[F.col(c) for c in AUDIT_FIELDS])
    per_pair = matching.groupBy("apMac", "clientMac").agg(
        F.count(F.lit(1)).alias("n"), F.min(whole).alias("first"))
    per_ap = per_pair.groupBy("apMac").agg(
        F.sort_array(F.collect_list("clientMac")).alias("members"),
        F.sum("n").alias("n"),
        F.min("first").alias("first"))
    checkpoint_root(spark)
    per_ap = per_ap.checkpoint(eager=True)
    if not per_ap.isEmpty():
        append_wrapped(wrapped_docs(per_ap), target, target_format)
    first = F.min("first")
    return per_ap.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(first.isNotNull(), F.to_json(first)).alias("first_doc"))


def _job_query(spark: SparkSession, tables_dir: str, shape: str) -> DataFrame:
    target = fresh_dir(spark, f"client-sets-{shape}")
    return run_client_sets_job(spark, table_path(tables_dir, "wifi_audit"), target, REFERENCE_APS, shape)


def job_clients_flat_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: flat keyed documents of the reference APs, read back from a new target."""
    return _job_query(spark, tables_dir, "flat")


def job_clients_lower_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship job writing the lower-case field names apmac and clientmac."""
    return _job_query(spark, tables_dir, "lower")


def job_clients_wrapped_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrapped documents of the reference APs appended to a new target, read back."""
    return _job_query(spark, tables_dir, "wrapped")


def job_clients_wrapped_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wrapped job with a JSON-lines target; returns the lines it wrote."""
    target = fresh_dir(spark, "client-sets-json")
    run_client_sets_job(spark, table_path(tables_dir, "wifi_audit"), target, shape="wrapped", target_format="json")
    return spark.read.text(target).withColumnRenamed("value", "doc")


def job_clients_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrapped job plus its report row (match count, first matching document as JSON)."""
    target = fresh_dir(spark, "client-sets-report")
    return run_client_sets_report(spark, table_path(tables_dir, "wifi_audit"), target)


def reference_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit documents of the reference APs (the filter is pushed into the scan)."""
    return filter_in(audit_table(spark, tables_dir), "apMac", REFERENCE_APS)


def reference_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching documents as JSON text (null fields omitted)."""
    return reference_matches(spark, tables_dir).select(json_doc(*AUDIT_FIELDS).alias("doc"))


# Reference SQL (DuckDB) for the client-set jobs.

JOB_CLIENTS_FLAT_SQL = (f"SELECT apMac AS _id, apMac, {_set_map('clientMac')} AS clientMac "
                        f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
JOB_CLIENTS_LOWER_SQL = (f"SELECT apMac AS _id, apMac AS apmac, {_set_map('clientMac')} AS clientmac "
                         f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
JOB_CLIENTS_WRAPPED_SQL = (f"SELECT map([apMac], [{{'apMac': apMac, 'clientMac': {_set_map('clientMac')}}}]) "
                           f"AS doc FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
