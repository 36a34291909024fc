"""Typed audit collection: schema and readers.

An audit document has five fields, all text: the document id, the AP's MAC,
the protocol, the requested host and the client's MAC. The schema is always
declared, never inferred, so a scan needs no extra pass over the data and
filters on ``apMac`` reach the Parquet reader as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_FIELDS = ("_id", "apMac", "proto", "url", "clientMac")

AUDIT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in AUDIT_FIELDS])

# Flat client-set document: {_id: AP, apMac: AP, clientMac: {client: ""}}.
FLAT_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType(), True),
    T.StructField("apMac", T.StringType(), True),
    T.StructField("clientMac", T.MapType(T.StringType(), T.StringType(), True), True),
])

# The same document with the lower-case field names of the documented entry point.
LOWER_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType(), True),
    T.StructField("apmac", T.StringType(), True),
    T.StructField("clientmac", T.MapType(T.StringType(), T.StringType(), True), True),
])

# Wrapped document: {AP: {apMac: AP, clientMac: {client: ""}}}, held as a one-entry map.
WRAPPED_VALUE_TYPE = T.StructType([
    T.StructField("apMac", T.StringType(), True),
    T.StructField("clientMac", T.MapType(T.StringType(), T.StringType(), True), True),
])
WRAPPED_DOC_TYPE = T.MapType(T.StringType(), WRAPPED_VALUE_TYPE, True)
WRAPPED_DOC_SCHEMA = T.StructType([T.StructField("doc", WRAPPED_DOC_TYPE, True)])

RAW_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("batch", T.StringType(), True),
    T.StructField("doc", T.StringType(), True),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("watch_id", T.LongType(), True),
    T.StructField("list_name", T.StringType(), True),
    T.StructField("apMac", T.StringType(), True),
    T.StructField("note", T.StringType(), True),
    T.StructField("added_at", T.TimestampType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_collection(spark: SparkSession, path: str, schema: T.StructType = AUDIT_SCHEMA,
                    fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a collection as whole typed documents with a declared schema.

    ``fmt`` and ``options`` pass through to ``spark.read`` so that any source
    with a Spark connector (Parquet, JSON lines, ORC, a database connector)
    can be used; the schema is always declared.
    """
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)


def read_audit(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read an audit collection with the five-field audit schema."""
    return read_collection(spark, path, AUDIT_SCHEMA, fmt, options)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it yields fewer splits than there are slots.

    A small table stored as one Parquet row group is read by one task, which
    then does all map-side work alone; for CPU-heavy work such as parsing that
    one task dominates.
    Large inputs have many splits and pass through unchanged. Filters and
    column pruning still reach the scan below the round-robin exchange.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``wifi_audit`` table of a tables folder."""
    return read_audit(spark, table_path(tables_dir, "wifi_audit"))


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``wifi_audit_raw`` table: exported JSON lines with line number and batch file.

    Parsing JSON is the costly step of every job over these lines, so a scan
    with fewer splits than task slots is spread before it.
    """
    return spread(read_collection(spark, table_path(tables_dir, "wifi_audit_raw"), RAW_SCHEMA))


def client_sets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``client_sets`` table: flat client-set documents left by an earlier run."""
    return read_collection(spark, table_path(tables_dir, "client_sets"), FLAT_DOC_SCHEMA)


def watchlist_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``ap_watchlist`` table: named lists of APs under watch."""
    return read_collection(spark, table_path(tables_dir, "ap_watchlist"), WATCHLIST_SCHEMA)
