"""Near-duplicate groups by a chosen-path similarity join over sets of word shingles.

Texts with equal sets count once. For the others, each of several independent
trees sends every set down from its root: a node chooses one or, now and then, two of
the set's minwise tokens, and the set goes on to the child that its token names.
Similar sets choose equal tokens and stay together; others part within a few levels.
Which tokens a node chooses follows from its own number, so tasks need no shared
tree. Sets that end in one node are compared exhaustively, on all their shingles.

Nodes of any size are handled whole with bounded memory:

- A first round deals large nodes into random parts. Of a large group of near copies
  that connects nearly all.
- In the second round only sets that are not connected yet are compared with each
  other and with the rest of their node, which streams past them. Where even these are
  too many, the node branches further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from wifisets.llm.bloom import build_filter, mixed
from wifisets.llm.words import Remembered
from wifisets.operators.graph import connected_components
from wifisets.session import checkpoint_root, fresh_dir

#: Minwise tokens kept of each set.
MARKS = 64
#: Trees of the first and of the second round, and the levels that each tree has at least.
TREES, LEVELS = (3, 9), 3
#: Shingles that a task holds at once of a node.
HELD = 500_000
#: Levels after which a node that doesn't part is compared as it is.
MOST_LEVELS = 60

PRIMES = np.random.default_rng(1).integers(1 << 31, 1 << 32, MARKS, dtype=np.uint32) | np.uint32(1)


def shingles(text: str | None, known: Remembered, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for i in range(width):
        found = mixed(found + hashes[i:i + len(found)])
    return np.unique(found)


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``MARKS`` permutations."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [(low[i:i + 8192, None] * PRIMES).min(axis=0) for i in range(0, len(low), 8192)]
    return np.min(parts, axis=0)


def branch(nodes: np.ndarray, sets: np.ndarray, marks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(child, set) of each set in a node. On average, similar sets stay together in one child."""
    spread = mixed(nodes)
    first = spread % np.uint64(MARKS)
    again = np.flatnonzero(mixed(spread + np.uint64(1)) < np.uint64(int((100 / percent - 1) * 2.0 ** 64)))
    second = (first[again] + np.uint64(1) + (spread[again] >> np.uint64(32)) % np.uint64(MARKS - 1)) % np.uint64(MARKS)
    sets, place = np.concatenate([sets, sets[again]]), np.concatenate([first, second])
    parent = np.concatenate([spread, spread[again] + np.uint64(2)])
    return mixed(parent + marks[sets, place.astype(np.int64)]), sets


class Members:
    """Sets of one node that are compared with each other and with what streams past."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.percent = np.array(ids, np.int64), percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.group = np.arange(len(ids))                     # members with one number are connected

    def _similar(self, codes: np.ndarray, size: int) -> np.ndarray:
        has = np.zeros(len(self.known), np.int64)
        has[codes] = 1
        shared = np.add.reduceat(has[self.codes], self.starts)
        return 100 * shared >= self.percent * (self.sizes + size - shared)

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all members joined by steps of enough similarity."""
        for i, (start, size) in enumerate(zip(self.starts.tolist(), self.sizes.tolist())):
            if (self.group == self.group[0]).all():
                return
            yield from self._joined(i, self._similar(self.codes[start:start + size], size), self.group[i])

    def _joined(self, name: int, similar: np.ndarray, group: int) -> Iterator[tuple[int, int]]:
        for other in np.unique(self.group[similar & (self.group != group)]).tolist():
            yield name, int(np.flatnonzero(similar & (self.group == other))[0])
            self.group[self.group == other] = group

    def links_to(self, own: np.ndarray) -> list[int]:
        """Members to link with a set that streams past. All sets that do so are connected already."""
        if (self.group == -1).all():
            return []
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        return [b for _, b in self._joined(0, self._similar(at[self.known[at] == own], len(own)), -1)]


def compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each (node, part) of sorted rows (node, part, streams, id, set)."""
    here, ids, sets, members = None, [], [], None

    def settle() -> list[tuple[int, int]]:
        """Compare the members gathered so far, once."""
        nonlocal members
        if not ids or members is not None:
            return []
        members = Members(ids, sets, percent)
        return [(ids[a], ids[b]) for a, b in members.links()]

    def packed(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        links: list[tuple[int, int]] = []
        for node, part, streams, own, shingled in zip(*(c.to_pylist() for c in batch.columns)):
            if (node, part) != here:
                links += settle()
                here, ids, sets, members = (node, part), [], [], None
            own_set = np.frombuffer(shingled, np.uint64)
            if not streams:
                ids.append(own)
                sets.append(own_set)
            elif ids:
                links += settle()
                links += [(own, ids[b]) for b in members.links_to(own_set)]
        yield packed(links)
    yield packed(settle())


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                        percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id, kept) of every document.

    Documents are linked when the shingles that they share are at least
    ``percent`` percent of all their shingles. Links are transitive;
    ``component_id`` is the smallest key reachable, and only the document with
    that key is ``kept``. A text with fewer than ``width`` words is one shingle;
    one without words has none and no links. Keys are integers; rows that repeat
    a key count as one document with all their links, and rows with a null key
    are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    plain = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")

    def saved(rows: DataFrame, label: str) -> DataFrame:
        path = fresh_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(xxh64_intdigest)
        for batch in batches:
            found = [shingles(t.as_py(), known, width) for t in batch.column(1)]
            yield pa.record_batch([
                batch.column(0), pa.array([len(s) for s in found], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in found], pa.binary()),
                pa.array([minwise(s).tobytes() if len(s) else None for s in found], pa.binary())],
                names=["key", "n", "digest", "marks"])

    own = saved(plain.mapInArrow(describe, "key long, n long, digest binary, marks binary"), "shingle-sets")
    classes = saved(own.where("digest is not null").groupBy("digest").agg(F.min(F.struct("key", "n", "marks")).alias("first"))
                    .select("digest", F.col("first.key").alias("id"), "first.n", "first.marks"), "set-classes")

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, MARKS).astype(np.uint64)
            for tree in range(sum(TREES)):
                sets = np.arange(len(batch))
                nodes = np.full(len(batch), tree + 1, np.uint64)
                for _ in range(LEVELS):
                    nodes, sets = branch(nodes, sets, marks, percent)
                yield pa.record_batch([pa.array(np.full(len(sets), tree, np.int32)), pa.array(nodes.view(np.int64)),
                                       *(c.take(pa.array(sets)) for c in batch.columns[:2])], names=["tree", "node", "id", "n"])

    reached = classes.select("id", "n", "marks").mapInArrow(descend, "tree int, node long, id long, n long")
    shared = reached.groupBy("node").count().where("count > 1").select("node")
    placed = saved(reached.join(shared, "node"), "shared-nodes")

    # Only sets that meet another one are needed in full.
    meeting = spark.sparkContext.broadcast(build_filter(
        placed.select(F.lit(0).cast("long").alias("shard"), F.col("id").alias("hash")).distinct()))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(xxh64_intdigest)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            found = pa.array(meeting.value.holds(np.zeros(len(keys), np.int64), keys.view(np.uint64)))
            yield pa.record_batch([batch.column(0).take(found), pa.array(
                [shingles(batch.column(1)[i.as_py()].as_py(), known, width).tobytes() for i in found], pa.binary())], names=["id", "set"])

    sets = saved(plain.mapInArrow(whole_sets, "id long, set binary").where("length(set) > 0"), "whole-sets")

    def grouped(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
        """Members of nodes that hold more than one group, with the weights of the largest group and of the others."""
        if groups is None:
            rows = rows.withColumn("group", F.col("id"))
        else:
            rows = rows.join(groups, F.col("id") == F.col("member"), "left") \
                       .select("node", "id", "n", F.coalesce("root", "id").alias("group"))
        sizes = rows.groupBy("node", "group").agg(F.sum("n").alias("w")) \
                    .groupBy("node").agg(F.count(F.lit(1)).alias("groups"), F.sum("w").alias("all"), F.max(F.struct("w", "group")).alias("top")) \
                    .where("groups > 1").select("node", "all", F.col("top.w").alias("most"), F.col("top.group").alias("top"))
        return rows.join(sizes, "node").select("node", "id", "n", (F.col("group") == F.col("top")).alias("streams"), "all", "most")

    def links_in(rows: DataFrame) -> DataFrame:
        return rows.join(sets, "id").select("node", "part", "streams", "id", "set") \
                   .repartition("node", "part").sortWithinPartitions("node", "part", "streams") \
                   .mapInArrow(lambda batches: compare(batches, percent), "a long, b long")

    dealt = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("all") / HELD))
    links = saved(links_in(grouped(placed.where(F.col("tree") < TREES[0]), None).withColumn("part", dealt)), "set-links")
    groups = connected_components(links).toDF("member", "root")

    rows, level = placed.where(F.col("tree") >= TREES[0]).select("node", "id", "n"), LEVELS
    while True:
        members = saved(grouped(rows, groups), "open-nodes")
        heavy = F.col("all") - F.col("most") > (HELD if level < MOST_LEVELS else 1 << 62)
        parts = F.ceil(F.col("most") / (8 * HELD))
        split = members.where(~heavy).withColumn("part", F.explode(F.when(
            F.col("streams"), F.array(F.pmod(F.xxhash64("id"), parts))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1))))
        links = links.unionByName(saved(links_in(split), "set-links"))
        rest = members.where(heavy)
        if rest.isEmpty():
            break

        def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marks = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint32).reshape(-1, MARKS).astype(np.uint64)
                nodes, at = branch(batch.column(0).to_numpy().view(np.uint64), np.arange(len(batch)), marks, percent)
                yield pa.record_batch([pa.array(nodes.view(np.int64)), *(c.take(pa.array(at)) for c in batch.columns[1:3])],
                                      names=["node", "id", "n"])

        rows = rest.select("node", "id", "n").join(classes.select("id", "marks"), "id").select("node", "id", "n", "marks") \
                   .mapInArrow(further, "node long, id long, n long")
        level += 1

    groups = connected_components(links).toDF("member", "root")
    return own.join(classes.select("digest", "id"), "digest", "left").join(groups, F.col("id") == F.col("member"), "left") \
              .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "id", "key").alias("component_id")) \
              .withColumn("kept", F.col(key) == F.col("component_id"))


def near_duplicate_sets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, and which document of each group to keep."""
    return near_duplicate_sets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
