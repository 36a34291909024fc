"""Document collections on files: keyed and append writes, and reading back.

A collection is a folder of Parquet (default) or JSON-lines files. Two sinks:

* ``write_keyed`` -- every document carries a key ``_id``; the write is
  all-or-nothing: if any key repeats among the new documents or already exists
  in the target, nothing is written and ``KeyClashError`` names the keys.
* ``write_append`` -- documents without keys are appended; a rerun appends
  them again.

The key check and the write must see the same rows. Jobs whose documents come
from a grouping (one per key) check the distinct keys of their source and
compute the documents once, during the write; other callers' documents are
checkpointed once (to the shared checkpoint folder) and both steps read that
copy. The check and the write are two steps, so a target must have a single
writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from wifisets.session import checkpoint_root, fresh_dir

# How many values an error message lists; longer lists are written out in full.
MAX_LISTED = 20


def list_values(values: DataFrame) -> tuple[list[str], str]:
    """The values of a one-column table, for an error message.

    Returns at most ``MAX_LISTED`` of them, sorted, and a note that is empty when
    these are all; otherwise every value is written to a table that the note names.
    """
    found = [str(r[0]) for r in values.limit(MAX_LISTED + 1).collect()]
    if len(found) <= MAX_LISTED:
        return sorted(found), ""
    folder = fresh_dir(values.sparkSession, "refused")
    values.write.parquet(folder)
    return sorted(found[:MAX_LISTED]), f", ... (full list in {folder})"


class KeyClashError(RuntimeError):
    """A keyed write was refused because keys repeat or already exist in the target."""

    def __init__(self, target: str, keys: list[str], more: str = ""):
        self.target = target
        self.keys = keys
        super().__init__(f"keyed write to {target} refused; clashing _id values: "
                         f"{', '.join(map(repr, keys))}{more}")


def try_read(spark: SparkSession, path: str, schema: T.StructType,
             fmt: str = "parquet") -> DataFrame | None:
    """Read a collection with a declared schema, or None if it does not exist yet."""
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _write(df: DataFrame, target: str, fmt: str, mode: str) -> None:
    df.write.mode(mode).format(fmt).save(target)


def clashing_keys(new_docs: DataFrame, existing: DataFrame | None, key: str = "_id") -> DataFrame:
    """Keys that repeat among ``new_docs`` or already occur in ``existing``."""
    keys = new_docs.select(key)
    repeats = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    if existing is None:
        return repeats
    present = keys.join(existing.select(key), key, "left_semi")
    return repeats.unionByName(present).distinct()


def write_keyed(docs: DataFrame, target: str, key: str = "_id", fmt: str = "parquet",
                mode: str = "error", keys: DataFrame | None = None) -> DataFrame:
    """All-or-nothing keyed write of ``docs`` into the collection at ``target``.

    Raises ``KeyClashError`` (and leaves the target unchanged) if a key of
    ``docs`` repeats, or -- with the default ``mode="error"`` -- is already
    present. ``mode="overwrite"`` replaces the whole target with ``docs``
    (keys must still be unique). Returns the written documents.

    ``keys`` (one column named ``key``) lets a job whose documents come out of
    a grouping -- one document per key by construction -- check its keys
    cheaply from the source; the documents are then computed once, during the
    write. A new target needs no check then. Without ``keys`` the documents are
    checkpointed first, so the check and the write see the same rows.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be 'error' or 'overwrite', not {mode!r}")
    spark = docs.sparkSession
    grouped = keys is not None
    if not grouped:
        checkpoint_root(spark)
        docs = docs.checkpoint(eager=True)
        keys = docs.select(key)
    existing = try_read(spark, target, docs.schema, fmt) if mode == "error" else None
    found, more = list_values(clashing_keys(keys, existing, key)) if existing is not None or not grouped else ([], "")
    if found:
        raise KeyClashError(target, found, more)
    _write(docs, target, fmt, "append" if mode == "error" else "overwrite")
    return docs


def write_append(docs: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append documents without any key check; no ``_id`` is added."""
    _write(docs, target, fmt, "append")


def write_wrapped_json(docs: DataFrame, target: str, mode: str = "append") -> None:
    """Append wrapped documents as JSON lines with the AP as the top-level field name."""
    docs.select(F.to_json("doc").alias("value")).write.mode(mode).text(target)


def read_wrapped_json(spark: SparkSession, path: str, doc_type: T.DataType) -> DataFrame:
    """Read wrapped JSON lines back with a declared type (no schema inference)."""
    return spark.read.text(path).select(F.from_json("value", doc_type).alias("doc"))
