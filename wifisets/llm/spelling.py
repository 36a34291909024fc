"""Spelling variants: words one edit away from a far more frequent word, grouped under it.

Two words are *near* when one inserted, deleted or replaced letter turns one
into the other. Comparing all pairs is out of the question, so every word
generates its edits and probes them against Bloom filters of the vocabulary,
one shard for each word length, sent to all tasks. Each pair is generated from
one side only: the longer word deletes, and of two equally long words the one
with the smaller letter replaces. Only edits that pass are shuffled, to an exact
join with the vocabulary that removes the false ones.

The filters' size is bounded: a vocabulary that outgrows it is searched in
several turns, each with the filters of one slice of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifisets.llm.bloom import BITS_PER_HASH, MOST_BYTES, build_filter
from wifisets.session import checkpoint_root, fresh_dir

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
#: Places whose replacements are tried at once.
PLACES_AT_ONCE = 1 << 14


class Spelled:
    """Many words as one row of letters, with hashes that change cheaply when a letter does."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        first = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.letters)) - first[self.word]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, BASE, np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters * self.power)])
        self.before = sums[:-1] - sums[first][self.word]
        self.hashes = sums[first + self.sizes] - sums[first]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """(letter, hash of its word without it), once for each different result."""
        ends = np.append(self.word[1:] != self.word[:-1], True)
        at = np.flatnonzero(ends | (self.letters != np.append(self.letters[1:], np.uint64(0))))
        rest = self.hashes[self.word[at]] - self.before[at] - self.letters[at] * self.power[at]
        return at, self.before[at] + rest * INVERSE

    def replacements(self, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(letter, greater letter in its place, hash of the word then), in parts."""
        for start in range(0, len(self.letters), PLACES_AT_ONCE):
            part = slice(start, start + PLACES_AT_ONCE)
            at, new = np.nonzero(alphabet[None, :] > self.letters[part, None])
            at, new = at + start, alphabet[new]
            yield at, new, self.hashes[self.word[at]] + (new - self.letters[at]) * self.power[at]


def count_words(docs: DataFrame, text: str = "text", least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("run")).groupBy(F.translate("run", UPPER, LOWER).alias("word")) \
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """(word, n, other, other_n): every pair of near words once, for distinct ``words`` (word, n)."""
    spark = words.sparkSession
    turns = max(1, -(-words.count() * BITS_PER_HASH // (8 * most_bytes)))
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]),
                        np.uint64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = Spelled(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array(own.sizes), pa.array(own.hashes.view(np.int64))], names=["shard", "hash"])

    every = words.select("word").mapInArrow(hashed, "shard long, hash long")
    found = spark.createDataFrame([], "word string, n long, other string")
    for turn in range(turns):
        shared = spark.sparkContext.broadcast(build_filter(every.where(F.pmod("hash", F.lit(turns)) == turn), most_bytes))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                names = batch.column(0).to_pylist()
                own = Spelled(names)
                at, made = own.deletions()
                rows = []
                for at, new, made, change in [(at, None, made, -1), *((*x, 0) for x in own.replacements(alphabet))]:
                    hits = known.holds(own.sizes[own.word[at]] + change, made)
                    hits = hits[made[hits].view(np.int64) % turns == turn]
                    letters = map(chr, new[hits].tolist()) if new is not None else [""] * len(hits)
                    rows += [(w, names[w][:i] + c + names[w][i + 1:]) for w, i, c in zip(
                        own.word[at[hits]].tolist(), own.place[at[hits]].tolist(), letters)]
                of, others = zip(*rows) if rows else ((), ())
                yield pa.record_batch([*(c.take(pa.array(of, pa.int64())) for c in batch.columns), pa.array(others, pa.string())],
                                      names=["word", "n", "other"])

        found = found.unionByName(words.select("word", "n").mapInArrow(probe, found.schema))
    return found.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other") \
                .select("word", "n", "other", "other_n")


def spelling_variants(docs: DataFrame, text: str = "text", least_chars: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    ``form`` is the word's most frequent near word (ties: first in code-point
    order), if that occurs at least ``times`` (2 or more) as often. ``root`` is
    where following forms ends, the word itself if it has none. ``n_near`` counts
    near words. Null and empty texts have no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = fresh_dir(spark, "vocabulary")
    count_words(docs, text, least_chars, least_count).write.parquet(path)
    words = spark.read.parquet(path)
    pairs = near_words(words).select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("m")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("m")))).alias("p")).select("p.*")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("m"), "near")).alias("best"))
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= times * F.col("n"), F.struct(F.col("best.near"), (-F.col("best.col1")).alias("n"))).alias("form"))
    forms = forms.select("word", F.col("form.near").alias("form"), "n", "n_near", F.col("form.n").alias("form_n")).checkpoint()

    # A form is ``times`` as frequent as its word, so chains are short; each step doubles how far a root is followed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return forms.join(roots.drop("moved"), "word", "left") \
                .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
