"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

All shingles are hashed once. The hash's upper bits choose one of ``BINS`` bins
and the smallest hash of each bin stands for it. An empty bin borrows the value
of a filled one by optimal densification: it asks the others in an order of its
own, the same in every document, until one is filled. Each value is hashed once
more with its bin's number, so that bins with one value agree by chance no more
often than others, and only the low ``BITS`` bits are stored, one hex digit a
bin. The likeness of two fingerprints corrects for such chance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifisets.session import checkpoint_root

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
#: So many other bins are asked one by one; then all filled bins are ranked.
PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _bin(hashed: Column) -> Column:
    """Bin of a hash; in the order of the hashes, so that sorted hashes have sorted bins."""
    return F.shiftright(hashed, 64 - (BINS - 1).bit_length()).cast("int") + BINS // 2


def _in_bins(smallest: Column) -> Column:
    """Array of all bins: the smallest hash of each filled one, null for the others."""
    def empty(n: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("long"), n)

    before = F.transform(smallest, lambda h, i: F.concat(
        empty(_bin(h) - F.coalesce(_bin(F.get(smallest, i - 1)), F.lit(-1)) - 1), F.array(h)))
    return F.concat(F.flatten(before), empty(BINS - 1 - _bin(F.element_at(smallest, -1))))


def _densified(smallest: Column) -> Column:
    """The value of every bin: its own smallest hash, or the one it borrows."""
    def borrowed(own: Column, j: Column, bins: Column) -> Column:
        asked = [F.get(bins, F.pmod(F.xxhash64(j, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
        ranked = F.array_min(F.transform(smallest, lambda h: F.struct(F.xxhash64(j, _bin(h)).alias("rank"), h.alias("h"))))
        return F.coalesce(own, *asked, ranked["h"])

    return _let(_in_bins(smallest), lambda bins: F.transform(bins, lambda own, j: borrowed(own, j, bins)))


def _of_words(words: Column) -> Column:
    """Fingerprint of an array of words that is not empty."""
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(-1, SHINGLE_WORDS - 1)]))
    smallest = _let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))
    digits = F.array(*[F.lit(d) for d in "0123456789abcdef"])
    return F.array_join(_let(smallest, lambda s: F.transform(
        _densified(s), lambda h, j: F.get(digits, F.xxhash64(h, j).bitwiseAND(F.lit(15)).cast("int")))), "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: ``BINS`` hex digits, or an empty string for a text without words.

    A text with fewer words than a shingle counts as one shingle.
    """
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    return _let(words, lambda w: F.when(F.size(w) > 0, _of_words(w)).otherwise(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda equal: equal))
    chance = 1 / (1 << BITS)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0) \
            .otherwise(F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0)))


def _neighbours(ids: DataFrame) -> DataFrame:
    """(key, next): for each distinct key the next smaller one; for the smallest, the largest.

    Keys are cut into ranges; within a range a window finds the neighbour, and
    a range's last key continues with the first of the next range that has any.
    """
    ranged = ids.where("key is not null").distinct().repartitionByRange(F.col("key").desc()) \
                .select("key", F.spark_partition_id().alias("range")).checkpoint()
    firsts = ranged.groupBy("range").agg(F.max("key").alias("first"))
    order = Window.orderBy("range")
    heads = firsts.select("range", F.coalesce(
        F.lead("first").over(order),
        F.first("first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("head"))
    inside = ranged.withColumn("next", F.lead("key").over(Window.partitionBy("range").orderBy(F.desc("key"))))
    return inside.join(heads, "range").select("key", F.coalesce("next", "head").alias("next"))


def halves_replaced(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, next, edited): each text with its second half replaced from the next document.

    The next document is the one with the next smaller key; the smallest key is
    followed by the largest. The last floor(n/2) code points make way for as
    many from the start of the next text, or for all of it if it is shorter.
    Where rows share a key, the smallest of their text starts is passed on. A
    row with a null key has no next document.
    """
    every = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    plain = every.where("key is not null")           # one shuffle of the texts by key serves both joins below
    needs = plain.groupBy("key").agg(F.max(F.floor(F.length("text") / 2)).cast("int").alias("need"))
    asked = _neighbours(plain.select("key")).join(needs, "key") \
                                            .select(F.col("next").alias("key"), F.col("key").alias("receiver"), "need")
    heads = plain.join(asked, "key").select("receiver", F.col("key").alias("next"),
                                            F.substring("text", F.lit(1), F.col("need")).alias("head")) \
                 .groupBy("receiver").agg(F.min("next").alias("next"), F.min("head").alias("head"))
    alone = every.where("key is null").select("key", "text", F.col("key").alias("next"), F.lit("").alias("head"))
    half = F.floor(F.length("text") / 2).cast("int")
    return plain.join(heads, plain["key"] == heads["receiver"]).select("key", "text", "next", "head").unionByName(alone) \
                .select(F.col("key").alias(key), "text", "next", F.concat(
                    F.substring("text", F.lit(1), F.length("text") - half), F.substring("head", F.lit(1), half)).alias("edited"))


def edited_fingerprints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its half-replaced text, and how alike they and the next document are."""
    checkpoint_root(spark)
    pairs = halves_replaced(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    own = pairs.select("doc_id", "next", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("fingerprint"),
                       fingerprint(F.col("edited")).alias("edited_fingerprint")).checkpoint()
    others = own.groupBy(F.col("doc_id").alias("next")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return own.join(others, "next", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"))
