"""wifisets: Spark jobs over Wi-Fi audit documents.

Access points (APs) log one document per client request. The jobs in this
package read such documents (typed Parquet/JSON or schemaless JSON lines),
filter them at the source, and build per-AP sets of client devices, plus the
analytics, data-quality, graph and streaming jobs that grow out of the same
data. Everything is expressed with DataFrame operations so that Catalyst plans
the work and the cluster partitions it.

Layout:
    sources/    readers and writers for audit tables, raw lines and collections
    functions/  Column -> Column helpers (event time from ids, MAC tests, set encoding)
    operators/  DataFrame -> DataFrame building blocks (filters, grouping, shapes, graph, sketches)
    plans/      end-to-end jobs; each ``*_query(spark, tables_dir)`` runs over a folder of tables
    streaming/  Structured Streaming jobs and the keyed upsert sink they share
"""

__version__ = "0.1.0"
