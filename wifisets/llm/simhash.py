"""SimHash near-duplicate detection: fingerprints, linked when they differ in few bits.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are
linked. To find the links without comparing all pairs, the fingerprint is cut
into ``max_bits + 3`` blocks: flipping ``max_bits`` bits leaves at least three
blocks unchanged, so close fingerprints agree on some choice of three blocks
(about 32 bits). Candidates meet on those and are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wifisets.llm.words import words_of
from wifisets.operators.graph import connected_components
from wifisets.session import checkpoint_root

SEED = 42
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles (A-Z lower-cased, repeats counted).

    Bit i is set when over half of the shingle hashes have it. A text with
    fewer words than a shingle is hashed as one sequence; a text without words
    has fingerprint 0.
    """
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1:]
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())),
                         np.uint64, len(last))
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        some = hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(key, fingerprint) of every document; the fingerprint is a signed 64-bit integer."""
    schema = docs.select(F.col(key), F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, schema)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, values) of rows sorted by key, cut so that no key is spread over two pieces."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy()])
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            cut = changes[-1] + 1
            yield keys[:cut], values[:cut]
            keys, values = keys[cut:], values[cut:]
    yield keys, values


def spanning_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each key, all values joined by steps of at most ``max_bits`` bits.

    Every pair of a key is compared, but only links that join two parts not yet
    connected are returned: fewer than there are values.
    """
    root = np.arange(len(keys))
    left: list[int] = []
    right: list[int] = []
    for step in range(1, len(keys)):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        near = np.bitwise_count(values[step:] ^ values[:-step]) <= max_bits
        for i in np.flatnonzero(same & near & (root[step:] != root[:-step])).tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        while (above := root[root]).tolist() != root.tolist():
            root = above
    return values[left], values[right]


def close_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``max_bits`` of each other."""
    blocks = max_bits + 3
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    kept = [sum(c) for c in combinations(masks, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    value = F.col("fingerprint")
    meeting = distinct.select(
        F.explode(F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("k"),
        value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in _whole_groups(batches):
            a, b = spanning_links(keys, values, max_bits)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return meeting.repartition("k").sortWithinPartitions("k").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document with its fingerprint and its group: the smallest key it is linked to.

    Links are transitive. Equal fingerprints count once in the search, so
    thousands of copies cost no more than one. Returns (key, fingerprint as a
    signed integer, component_id); a document without near duplicates is its
    own group.
    """
    checkpoint_root(docs.sparkSession)
    own = fingerprints(docs, key, text, shingle_words).checkpoint()
    groups = connected_components(close_fingerprints(own.select("fingerprint").distinct(), max_bits))
    placed = own.join(groups, own["fingerprint"] == groups["node"], "left") \
                .select(key, "fingerprint", F.coalesce("root", "fingerprint").alias("group"))
    first = placed.groupBy("group").agg(F.min(key).alias("component_id"))
    return placed.join(first, "group").select(key, "fingerprint", "component_id")


def near_duplicate_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: fingerprint as 16 hex digits and smallest doc_id reachable."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
