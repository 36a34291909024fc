"""Substring de-duplication: cut passages that an earlier document already has.

A window is ``min_words`` consecutive words. A word is removed when a window
that covers it also occurs in a document with a smaller key. The reference is
the corpus itself, too large to hold or to send around whole, so it is cut into
shards that need no others:

1. Every window is named by its *anchor*, the smallest hash among the short
   word sequences in it. Equal windows have equal anchors, wherever they stand.
   Neighbouring windows with one anchor form a *block*.
2. Blocks that an earlier document has word for word are settled by their
   content hash alone; this covers the inner part of all copies, however many.
3. What is left are different blocks with one anchor, at the edges of shared
   passages. For each anchor, the blocks are streamed in key order through a
   suffix automaton of the blocks before them: matching statistics of
   ``min_words`` or more mark windows that an earlier document has.
4. Anchors with very many different blocks would make one large automaton. Their
   windows are compared by hash instead, spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wifisets.llm.words import words_of
from wifisets.session import checkpoint_root, fresh_dir

MIN_WORDS = 50
#: Words in the sequences that anchors are chosen from.
ANCHOR_WORDS = 20
#: Anchors with more different blocks than this are settled window by window.
MOST_BLOCKS = 500

WORD = re.compile("[^ \t-\r]+")
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Rolling:
    """Hashes of any stretch of a word sequence, from one pass over its word hashes."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(MULTIPLIER, len(words)))])
        self.back = _powers(INVERSE, len(words) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word of a text."""
    words = words_of(text)
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def blocks_of(words: np.ndarray, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """(anchor, content hash, first window, number of windows) of each block of a document."""
    windows = len(words) - min_words + 1
    if windows < 1:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashed = Rolling(words)
    at = np.arange(len(words) - anchor_words + 1)
    least, width, wanted = hashed(at, at + anchor_words), 1, min_words - anchor_words + 1
    while 2 * width <= wanted:                       # smallest of ever wider stretches
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[:windows], least[wanted - width:])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes = np.diff(np.append(first, windows))
    return least[first], hashed(first, first + sizes + min_words - 1), first, sizes


class SuffixAutomaton:
    """Suffix automaton of several word sequences, for matching statistics."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, next_: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(next_)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the longest string that leads from ``state`` by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest match that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


def _to_arrow(schema: str, *columns) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def earlier_windows(docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS,
                    most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """(key, at, n): runs of ``n`` windows from word ``at`` on that a document with a smaller key also has.

    ``docs`` has (key, text). Runs can overlap and repeat.
    """
    spark = docs.sparkSession
    block_schema = "anchor long, content long, key long, at int, n int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(word_hashes(t.as_py()), min_words, anchor_words) for t in batch.column(1)]
            anchor, content, at, n = (np.concatenate(x) for x in zip(*found)) if found else blocks_of(
                np.empty(0, np.uint64), min_words, anchor_words)
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            yield _to_arrow(block_schema, anchor.view(np.int64), content.view(np.int64), keys,
                            at.astype(np.int32), n.astype(np.int32))

    path = fresh_dir(spark, "passage-blocks")
    docs.mapInArrow(cut, block_schema).write.parquet(path)
    every = spark.read.schema(block_schema).parquet(path)
    # Most anchors stand in one document only; their blocks are not looked at again.
    met = every.groupBy("anchor").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).where("lo < hi").select("anchor")
    path = fresh_dir(spark, "shared-blocks")
    every.join(met, "anchor").write.parquet(path)
    blocks = spark.read.schema(block_schema).parquet(path)

    forms = blocks.groupBy("anchor", "content").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    copied = forms.where("first < last").select("anchor", "content", "first")
    copies = blocks.join(copied, ["anchor", "content"]).where("key > first").select("key", "at", "n")

    anchors = forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1")
    edges = forms.join(anchors, "anchor").select("anchor", "content", F.col("first").alias("key"), "forms")
    places = blocks.join(edges, ["anchor", "content", "key"]) \
                   .groupBy("key").agg(F.collect_list(F.struct("anchor", "forms", "at", "n")).alias("blocks"))

    # The words of the blocks left over, or the hashes of their windows where an anchor has too many blocks.
    edge_schema = "anchor long, key long, at int, n int, words binary"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_hashes(text)
                hashed = Rolling(words) if any(b["forms"] > most_blocks for b in wanted) else None
                for b in wanted:
                    at, n = b["at"], b["n"]
                    if b["forms"] <= most_blocks:
                        rows.append((b["anchor"], key, at, n, words[at:at + n + min_words - 1].tobytes()))
                    else:
                        own = np.arange(at, at + n)
                        rows += [(w, key, i, 1, None) for w, i in zip(
                            hashed(own, own + min_words).view(np.int64).tolist(), own.tolist())]
            columns = list(zip(*rows)) or [()] * 5
            yield _to_arrow(edge_schema, *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))))

    path = fresh_dir(spark, "passage-edges")
    docs.toDF("key", "text").join(places, "key").select("key", "text", "blocks") \
        .mapInArrow(fetch, edge_schema).write.parquet(path)
    left = spark.read.schema(edge_schema).parquet(path)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = owner = None
        automaton, waiting = SuffixAutomaton(), []
        for batch in batches:
            rows = []
            for a, key, at, _, words in zip(*(c.to_pylist() for c in batch.columns)):
                block = np.frombuffer(words, np.uint64).tolist()
                if a != anchor:
                    anchor, automaton, waiting = a, SuffixAutomaton(), []
                elif key != owner:                     # blocks of one document don't count against each other
                    for earlier in waiting:
                        automaton.add(earlier)
                    waiting = []
                owner = key
                waiting.append(block)
                rows += [(key, at + i - min_words + 1, 1)
                         for i, length in enumerate(automaton.matches(block)) if length >= min_words]
            columns = list(zip(*rows)) or [()] * 3
            yield _to_arrow("key long, at int, n int", *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int32()))))

    streamed = left.where("words is not null").repartition("anchor").sortWithinPartitions("anchor", "key") \
                   .mapInArrow(stream, "key long, at int, n int")
    windows = left.where("words is null")
    firsts = windows.groupBy("anchor").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    compared = windows.join(firsts, "anchor").where("key > first").select("key", "at", "n")
    return copies.unionByName(streamed).unionByName(compared)


def without_words(text: str, stays: np.ndarray) -> str:
    """A text without some of its words and the white space after each of them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    return text[:starts[0]] + "".join(text[a:b] for a, b, own in zip(starts, starts[1:], stays.tolist()) if own)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             min_words: int = MIN_WORDS, as_written: bool = False) -> DataFrame:
    """``docs`` with columns ``kept``, ``n_words`` and ``n_removed`` (replaced if there already).

    ``kept`` has the words that stay, joined by one space, or ``as_written`` with
    the white space that stood between them. The document with
    the smallest key keeps a shared passage; passages that repeat within one
    document, or between rows with the same key, stay. A row with a null key
    keeps all its words and takes none from others. Keys are integers.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("kept", "n_words", "n_removed")
    plain = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    free = "_" * max(map(len, docs.columns))                 # longer names than any column has
    runs = earlier_windows(plain, min_words).groupBy(F.col("key").alias(f"{free}key")) \
                                            .agg(F.collect_list(F.struct("at", "n")).alias(f"{free}runs"))
    schema = docs.select("*", F.lit("").alias("kept"), F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, gone = [], [], []
            for whole, own in zip(batch.column(text), batch.column(f"{free}runs")):
                words = words_of(whole.as_py())
                stays = np.ones(len(words), bool)
                for run in own.as_py() or ():
                    stays[run["at"]:run["at"] + run["n"] + min_words - 1] = False
                before.append(len(words))
                gone.append(len(words) - int(stays.sum()))
                if as_written:
                    own_text = whole.as_py() or ""
                    kept.append(without_words(own_text, stays) if gone[-1] else own_text)
                else:
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()] if gone[-1] else words).decode())
            yield pa.record_batch([*batch.columns[:-1], pa.array(kept, pa.string()), pa.array(before, pa.int64()),
                                   pa.array(gone, pa.int64())], names=schema.names)

    return docs.join(runs, F.col(key) == F.col(f"{free}key"), "left").drop(f"{free}key").mapInArrow(remove, schema)


def kept_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage de-duplication leaves of every document: word counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
