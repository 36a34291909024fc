"""The building blocks of the client-set job, each runnable on its own.

These queries expose every step of the flagship job -- scan, source filter,
filter stages, field access, pair projection, grouping, counting, sampling,
set encoding, the three document shapes, JSON rendering and the two sinks --
over the audit tables, so each step can be checked and timed separately.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wifisets.operators.grouping import count_matches, distinct_sets, first_match, group_values
from wifisets.operators.selection import field_string, filter_stages, project_pair
from wifisets.operators.shapes import doc_struct, flat_docs, wrapped_docs
from wifisets.functions.docs import set_to_map
from wifisets.plans.clients import REFERENCE_APS, reference_json, reference_matches, selected_sets
from wifisets.session import fresh_dir
from wifisets.sources.audit import (AUDIT_SCHEMA, FLAT_DOC_SCHEMA, audit_table, client_sets_table,
                                    raw_table, read_collection)
from wifisets.sources.collections import KeyClashError, write_append, write_keyed
from wifisets.sources.raw import keyed_documents, parse_lines
from wifisets.plans.sqlparts import REFERENCE_AP_LIST as _APS
from wifisets.plans.sqlparts import set_map as _set_map
from wifisets.plans.sqlparts import sorted_set as _sorted_set

LOG = logging.getLogger(__name__)

# Protocols accepted by the second filter stage of ``filter_stages_query``.
WEB_PROTOCOLS = ("http", "https")


def scan_collection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit collection as whole typed documents, read with the declared schema."""
    return audit_table(spark, tables_dir)


def scan_keyed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines as (line_id, _id, known fields); the parsed document stays available."""
    docs = keyed_documents(parse_lines(raw_table(spark, tables_dir)))
    return docs.drop("document")


def filter_in_source_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the reference APs; the membership test is pushed into the scan."""
    return reference_matches(spark, tables_dir)


def filter_stages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents passing two stages: a reference AP, then a web protocol (exact match)."""
    stages = [("apMac", REFERENCE_APS), ("proto", WEB_PROTOCOLS)]
    return filter_stages(audit_table(spark, tables_dir), stages)


def field_string_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client MAC of every document as text, next to its id."""
    return field_string(audit_table(spark, tables_dir), "clientMac")


def project_pair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(apMac, clientMac) of every matching document, duplicates and nulls kept."""
    return project_pair(reference_matches(spark, tables_dir))


def group_values_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client value per reference AP, duplicates and nulls included, sorted nulls first."""
    return group_values(reference_matches(spark, tables_dir), "apMac", "clientMac", "clients")


def group_distinct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct client set per reference AP as a sorted list."""
    return distinct_sets(reference_matches(spark, tables_dir), "apMac", "clientMac", "clients")


def count_matches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents of the reference APs (repeats count each time)."""
    return count_matches(reference_matches(spark, tables_dir))


def first_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matching document with the smallest id; no row when nothing matches."""
    return first_match(reference_matches(spark, tables_dir), "_id")


def set_to_map_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reference AP's distinct client set encoded as {client: ""}."""
    sets = selected_sets(audit_table(spark, tables_dir))
    return sets.select("apMac", set_to_map("members").alias("clientMac"))


def doc_flat_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat document {apMac, clientMac} of each reference AP."""
    sets = selected_sets(audit_table(spark, tables_dir))
    return sets.select(doc_struct(sets).alias("doc"))


def doc_lower_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat document with lower-case field names {apmac, clientmac}."""
    sets = selected_sets(audit_table(spark, tables_dir))
    return sets.select(doc_struct(sets, key_name="apmac", value_name="clientmac").alias("doc"))


def doc_wrapped_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reference AP's flat document nested under a field named by the AP."""
    return wrapped_docs(selected_sets(audit_table(spark, tables_dir)))


def doc_to_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching document rendered as JSON text."""
    return reference_json(spark, tables_dir)


def sink_append_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching documents appended twice to a new keyless target, read back."""
    target = fresh_dir(spark, "append-target")
    matches = reference_matches(spark, tables_dir)
    write_append(matches, target)
    write_append(matches, target)
    return read_collection(spark, target, AUDIT_SCHEMA)


def sink_keyed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed write of the reference APs' flat documents into a copy of ``client_sets``.

    The write is refused as a whole when any key is already in the target or
    repeats; the failure is reported with the clashing keys. Returns every
    target row after the attempt.
    """
    target = fresh_dir(spark, "keyed-target")
    write_append(client_sets_table(spark, tables_dir), target)
    docs = flat_docs(selected_sets(audit_table(spark, tables_dir)))
    try:
        write_keyed(docs, target)
    except KeyClashError as err:
        LOG.warning("keyed write refused: %s", err)
    return read_collection(spark, target, FLAT_DOC_SCHEMA)





# Reference SQL (DuckDB, tables as views under their names) for the queries above.

_AUDIT_COLS = "_id, apMac, proto, url, clientMac"
_MATCHING = f"SELECT {_AUDIT_COLS} FROM wifi_audit WHERE apMac IN {_APS}"

SCAN_COLLECTION_SQL = f"SELECT {_AUDIT_COLS} FROM wifi_audit"
FILTER_IN_SOURCE_SQL = _MATCHING
FILTER_STAGES_SQL = f"{_MATCHING} AND proto IN ('http', 'https')"
FIELD_STRING_SQL = "SELECT _id, clientMac FROM wifi_audit"
PROJECT_PAIR_SQL = f"SELECT apMac, clientMac FROM wifi_audit WHERE apMac IN {_APS}"
GROUP_VALUES_SQL = (f"SELECT apMac, list(clientMac ORDER BY clientMac NULLS FIRST) AS clients "
                    f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
GROUP_DISTINCT_SQL = (f"SELECT apMac, {_sorted_set('clientMac')} AS clients "
                      f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
COUNT_MATCHES_SQL = f"SELECT count(*) AS n FROM wifi_audit WHERE apMac IN {_APS}"
FIRST_MATCH_SQL = f"{_MATCHING} ORDER BY _id LIMIT 1"
SET_TO_MAP_SQL = (f"SELECT apMac, {_set_map('clientMac')} AS clientMac "
                  f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
DOC_FLAT_SQL = (f"SELECT {{'apMac': apMac, 'clientMac': {_set_map('clientMac')}}} AS doc "
                f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
DOC_LOWER_SQL = (f"SELECT {{'apmac': apMac, 'clientmac': {_set_map('clientMac')}}} AS doc "
                 f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
DOC_WRAPPED_SQL = (f"SELECT map([apMac], [{{'apMac': apMac, 'clientMac': {_set_map('clientMac')}}}]) AS doc "
                   f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
SINK_APPEND_SQL = f"{_MATCHING} UNION ALL {_MATCHING}"
REFERENCE_DOCS_SQL = (f"SELECT apMac AS _id, apMac, {_set_map('clientMac')} AS clientMac "
                      f"FROM wifi_audit WHERE apMac IN {_APS} GROUP BY apMac")
SINK_KEYED_SQL = f"""
WITH docs AS ({REFERENCE_DOCS_SQL}),
     clash AS (SELECT count(*) AS c FROM docs JOIN client_sets USING (_id))
SELECT _id, apMac, clientMac FROM client_sets
UNION ALL
SELECT _id, apMac, clientMac FROM docs WHERE (SELECT c FROM clash) = 0
"""
