"""Streaming jobs: audit documents (or exported lines) arrive as files in a folder.

Every job keeps its progress in a checkpoint location, so a stop and restart
resumes exactly where it left off. Jobs run continuously with a trigger
``interval`` (e.g. ``"1 minute"``), or, without one, process what has arrived
and stop -- the form scheduled runs and back-fills use. Keyed results are maintained in a
``VersionedTable`` through ``foreachBatch``: each micro-batch is merged into
a new version, and a replayed batch (after a failure between the
write and the commit of the batch) does not change the result -- the merges
are idempotent (set union, minimum, replacement by absolute values) or, for
counters, guarded by the batch id stored with the collection.

Ids already seen are kept in Spark's state store (``dropDuplicates``), which
is part of the checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wifisets.functions.ids import SECONDS_PER_DAY, event_hour, event_seconds, event_time
from wifisets.operators.selection import filter_in
from wifisets.operators.sizing import partitions_for
from wifisets.plans.collections import merge_client_sets
from wifisets.sources.audit import AUDIT_FIELDS, AUDIT_SCHEMA, RAW_SCHEMA
from wifisets.sources.versions import VersionedTable
from wifisets.sources.collections import try_read
from wifisets.sources.raw import parse_lines, reject_reason, scalar_text

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("apMac", T.StringType(), True),
    T.StructField("clientMac", T.StringType(), True),
    T.StructField("first_seen", T.TimestampType(), True),
    T.StructField("first_id", T.StringType(), True),
])

MATCH_COUNT_SCHEMA = T.StructType([
    T.StructField("apMac", T.StringType(), True),
    T.StructField("n", T.LongType(), True),
    T.StructField("first_id", T.StringType(), True),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("apMac", T.StringType(), True),
    T.StructField("hour", T.TimestampType(), True),
    T.StructField("active_clients", T.LongType(), True),
    T.StructField("requests", T.LongType(), True),
])

MOVES_SCHEMA = T.StructType([
    T.StructField("from_ap", T.StringType(), True),
    T.StructField("to_ap", T.StringType(), True),
    T.StructField("clientMac", T.StringType(), True),
    T.StructField("n", T.LongType(), True),
])


def audit_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit documents arriving as Parquet files in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Exported lines (line_id, batch, doc) arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started without an interval has processed everything; surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# How often a continuously running job starts a micro-batch; None processes
# what is available now and stops (scheduled runs, tests, back-fills).
TRIGGER_INTERVAL: str | None = None


def _trigger(writer, interval: str | None):
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def _keep_state_on_disk(stream: DataFrame) -> None:
    """State that grows without end (ids seen, for example) lies in RocksDB, not in executor memory."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _start(stream: DataFrame, checkpoint: str, batch_fn=None, output_mode: str = "update",
           interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    _keep_state_on_disk(stream)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    return _trigger(writer, interval).foreachBatch(batch_fn).start()


def _start_files(stream: DataFrame, sink: str, checkpoint: str,
                 interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    _keep_state_on_disk(stream)
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, interval).start()


# -- client sets --------------------------------------------------------------

def start_client_sets(stream: DataFrame, target: VersionedTable, checkpoint: str,
                      aps: Sequence[str] | None = None,
                      interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Keep flat client-set documents up to date as documents arrive.

    With ``aps`` only those APs are tracked; otherwise every non-null AP. Each
    micro-batch's distinct (AP, client) pairs are merged into the stored sets
    (set union: a replayed batch changes nothing).
    """
    rows = filter_in(stream, "apMac", aps) if aps is not None else stream.where(F.col("apMac").isNotNull())
    pairs = rows.select("apMac", "clientMac")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().withColumn("_id", F.col("apMac"))
        target.upsert(new, merge_client_sets, batch_id, writer=checkpoint)

    return _start(pairs, checkpoint, merge_batch, interval=interval)


# -- running counts -----------------------------------------------------------

def start_match_counts(stream: DataFrame, target: VersionedTable, checkpoint: str,
                       aps: Sequence[str], interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Running count and smallest id per listed AP (every arriving row counts).

    The counts live in Spark's aggregation state; each batch emits the
    updated totals, which replace the stored values (a replay writes the same
    totals again).
    """
    totals = filter_in(stream, "apMac", aps).groupBy("apMac").agg(
        F.count(F.lit(1)).alias("n"), F.min("_id").alias("first_id"))

    def replace(current: DataFrame, new: DataFrame) -> DataFrame:
        kept = current.join(new.select("apMac"), "apMac", "left_anti")
        return kept.unionByName(new.select(*MATCH_COUNT_SCHEMA.fieldNames()))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        target.upsert(batch, replace, batch_id, writer=checkpoint)

    return _start(totals, checkpoint, merge_batch, interval=interval)


# -- de-duplication -----------------------------------------------------------

def start_dedup(stream: DataFrame, sink: str, checkpoint: str,
                interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Pass each document id on once, into an append-only Parquet table.

    Seen ids are held in the state store; the file sink commits each batch
    exactly once.
    """
    return _start_files(stream.dropDuplicates(["_id"]), sink, checkpoint, interval)


# -- first sighting of (AP, client) -------------------------------------------

def start_first_seen(stream: DataFrame, target: VersionedTable, checkpoint: str,
                     interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Earliest event time (and its id) of every (AP, client) pair, late rows included."""
    rows = stream.where(F.col("apMac").isNotNull() & F.col("clientMac").isNotNull()) \
                 .select("apMac", "clientMac", "_id")

    def earliest(current: DataFrame, new: DataFrame) -> DataFrame:
        both = current.unionByName(new)
        first = F.min(F.struct("first_seen", "first_id"))
        return both.groupBy("apMac", "clientMac").agg(first.alias("f")).select(
            "apMac", "clientMac", F.col("f.first_seen").alias("first_seen"),
            F.col("f.first_id").alias("first_id"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy("apMac", "clientMac").agg(
            F.min(F.struct(event_time("_id").alias("t"), F.col("_id"))).alias("f"))
        new = per.select("apMac", "clientMac", F.col("f.t").alias("first_seen"),
                         F.col("f._id").alias("first_id"))
        target.upsert(new, earliest, batch_id, writer=checkpoint)

    return _start(rows, checkpoint, merge_batch, interval=interval)


# -- hourly distinct clients --------------------------------------------------

def start_hourly_clients(stream: DataFrame, target: VersionedTable, checkpoint: str,
                         interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Distinct clients and requests per (AP, UTC hour), kept open for late rows forever.

    Documents are kept with the checkpoint, in a folder for each batch and day. A
    batch counts anew the days that it has documents of, from all documents of
    those days, and replaces their totals: a late row costs its own day, and a
    replayed batch changes nothing.
    """
    kept = f"{checkpoint.rstrip('/')}/documents"
    rows = stream.where(F.col("apMac").isNotNull()).select("_id", "apMac", "clientMac")
    day_of = F.floor(event_seconds("_id") / SECONDS_PER_DAY)
    stored_schema = T.StructType([*rows.schema.fields, T.StructField("_batch", T.LongType()), T.StructField("day", T.LongType())])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("*", F.lit(batch_id).cast("long").alias("_batch"), day_of.alias("day")) \
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch", "day").parquet(kept)
        stored = try_read(batch.sparkSession, kept, stored_schema)
        if stored is None:
            return
        days = [r.day for r in stored.where(F.col("_batch") == batch_id).select("day").distinct().collect()]
        docs = stored.where((F.col("_batch") <= batch_id) & F.col("day").isin(days)).select("_id", "apMac", "clientMac")
        hours = docs.withColumn("hour", event_hour("_id")).repartition(partitions_for(docs), "apMac", "hour").distinct() \
                    .groupBy("apMac", "hour", "clientMac").agg(F.count(F.lit(1)).alias("n")) \
                    .groupBy("apMac", "hour").agg(F.count("clientMac").alias("active_clients"), F.sum("n").alias("requests"))

        def replace(current: DataFrame, new: DataFrame) -> DataFrame:
            return current.where(~F.floor(F.unix_seconds("hour") / SECONDS_PER_DAY).isin(days)).unionByName(new)

        target.upsert(hours, replace, batch_id, writer=checkpoint)

    return _start(rows, checkpoint, merge_batch, interval=interval)


def start_hourly_clients_watermarked(stream: DataFrame, sink: str, checkpoint: str,
                                     delay: str = "2 hours",
                                     interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Hourly distinct clients per AP, finalised once the event-time watermark passes.

    Rows arriving more than ``delay`` behind the latest event time seen are
    dropped. Each (AP, hour) row is appended once, when its hour closes.
    """
    timed = stream.where(F.col("apMac").isNotNull()).withColumn("event_time", event_time("_id"))
    timed = timed.withWatermark("event_time", delay).dropDuplicates(["_id", "event_time"])
    hourly = timed.groupBy(F.window("event_time", "1 hour"), "apMac").agg(
        F.size(F.collect_set("clientMac")).cast("bigint").alias("active_clients"),
        F.count(F.lit(1)).alias("requests"))
    out = hourly.select("apMac", F.col("window.start").alias("hour"), "active_clients", "requests")
    return _start_files(out, sink, checkpoint, interval)


# -- moves between access points ------------------------------------------------

def start_transition_counts(stream: DataFrame, timeline: str, target: VersionedTable, checkpoint: str,
                            interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Keep the number of each client's moves between APs up to date, late documents included.

    Accepted documents are kept under ``timeline``, in a folder for each batch. A
    batch is sorted into them once. A late document stands between two stored ones:
    their move is taken back and the moves through the new document are added.
    ``target`` holds ``MOVES_SCHEMA``; ``transition_totals`` sums it.
    """
    rows = stream.where(F.col("apMac").isNotNull() & F.col("clientMac").isNotNull()).select("_id", "apMac", "clientMac")
    stored_schema = T.StructType([*rows.schema.fields, T.StructField("_batch", T.LongType())])
    ordered = Window.partitionBy("clientMac").orderBy("secs", "_id", "new")      # a stored document comes before its copies
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)

    def add(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.unionByName(new).groupBy("from_ap", "to_ap", "clientMac").agg(F.sum("n").alias("n")).where("n != 0")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        docs = batch.withColumn("new", F.lit(True))
        stored = try_read(batch.sparkSession, timeline, stored_schema)
        if stored is not None:
            docs = docs.unionByName(stored.where(F.col("_batch") < batch_id).drop("_batch").withColumn("new", F.lit(False)))
        once = docs.repartition(partitions_for(docs), "clientMac").withColumn("secs", event_seconds("_id")) \
                   .withColumn("copy", F.lag("_id").over(ordered).eqNullSafe(F.col("_id"))).where("not copy")
        placed = once.select("_id", "apMac", "clientMac", "new", F.lag("apMac").over(ordered).alias("from_ap"),
                             F.last(F.when(~F.col("new"), F.col("apMac")), ignorenulls=True).over(earlier).alias("known_from"))
        changed = placed.where("new or not (from_ap <=> known_from)").persist()
        changed.where("new").select("_id", "apMac", "clientMac", F.lit(batch_id).cast("long").alias("_batch")) \
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(timeline)
        moves = [rows.select(F.col(before).alias("from_ap"), F.col("apMac").alias("to_ap"), "clientMac", F.lit(n).cast("long").alias("n"))
                 for rows, before, n in ((changed, "from_ap", 1), (changed.where("not new"), "known_from", -1))]
        target.upsert(moves[0].unionByName(moves[1]).where("from_ap != to_ap"), add, batch_id, writer=checkpoint)
        changed.unpersist()

    return _start(rows, checkpoint, merge_batch, interval=interval)


def transition_totals(moves: DataFrame) -> DataFrame:
    """(from_ap, to_ap, transitions, clients) of the moves that ``start_transition_counts`` keeps."""
    return moves.groupBy("from_ap", "to_ap").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("clients"))


# -- raw lines ------------------------------------------------------------------

def start_raw_ingest(lines: DataFrame, typed_sink: str, reject_sink: str, checkpoint: str,
                     interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Typed audit rows from arriving exported lines, with a quarantine side output.

    Accepted lines are de-duplicated on the lower-cased id (a re-export arriving
    days later adds nothing): the state keeps each id's row with the smallest
    line id of the micro-batch in which the id first came, and only that
    micro-batch passes it on. Rejected lines all pass, beside the state. Each
    batch's output is written into a folder of its batch id, replaced on replay,
    so a restart repeats no line.
    """
    parsed = parse_lines(lines)
    reason = reject_reason(parsed)
    rows = parsed.select(
        "line_id", "batch", reason.alias("reason"),
        F.when(reason.isNull(), F.lower(F.col("id_text"))).alias("_id"),
        *[scalar_text(f).alias(f) for f in AUDIT_FIELDS[1:]])
    arrived = rows.withColumn("arrived", F.current_timestamp())    # one time per micro-batch, same on replay
    row = F.struct("arrived", "line_id", "batch", "reason", *AUDIT_FIELDS)
    firsts = arrived.where("reason is null").groupBy(F.col("_id").alias("id")) \
                    .agg(F.min(row).alias("first"), F.max("arrived").alias("latest")).drop("id")
    passed = firsts.unionByName(arrived.where("reason is not null").select(row.alias("first"), F.col("arrived").alias("latest")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("first.arrived") == F.col("latest")).select("first.*").persist()
        part = F.lit(batch_id).cast("bigint").alias("_batch")
        accepted = batch.where(F.col("reason").isNull()).select(*AUDIT_FIELDS, part)
        rejected = batch.where(F.col("reason").isNotNull()).select("line_id", "batch", "reason", part)
        for df, path in ((accepted, typed_sink), (rejected, reject_sink)):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("_batch").parquet(path))
        batch.unpersist()

    return _start(passed, checkpoint, write_batch, interval=interval)


