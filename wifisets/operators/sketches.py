"""Similarity search with MinHash LSH and bottom-k sketches.

Finds pairs of keys (APs) whose member sets (clients) overlap strongly
without comparing all pairs:

1. Signatures: for every key, the minimum of ``bands * rows`` seeded 64-bit
   hashes over its members -- one aggregation with partial (map-side)
   minima, so a key with many members costs one small row per task.
2. Candidates: keys that agree on all ``rows`` minima of at least one band
   (an equi-join on (band, band hash)). A pair with Jaccard J becomes a
   candidate with probability 1 - (1 - J^rows)^bands.
3. Estimates: each key keeps a bottom-k sketch (its k smallest member
   hashes, taken with a partial top-k per task). For a candidate pair the
   k smallest hashes of the union of both sketches are a uniform sample of
   the union, and the share of them present in both sketches estimates J
   (standard error sqrt(J(1-J)/k)); sets smaller than k give the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifisets.session import checkpoint_root


def minhash_signatures(members: DataFrame, key: str, member: str, n_hashes: int) -> DataFrame:
    """(key, h0..h{n-1}): per key, the minimum of each seeded hash over its members."""
    mins = [F.min(F.xxhash64(F.col(member), F.lit(i))).alias(f"h{i}") for i in range(n_hashes)]
    return members.groupBy(key).agg(*mins)


def band_buckets(signatures: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """(key, band, bucket): one bucket id per band, hashing the band's ``rows`` minima."""
    per_band = [F.struct(F.lit(b).alias("band"),
                         F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"))
                for b in range(bands)]
    return signatures.select(key, F.explode(F.array(*per_band)).alias("bb")) \
                     .select(key, "bb.band", "bb.bucket")


def bottom_k_sketches(members: DataFrame, key: str, member: str, k: int) -> DataFrame:
    """(key, sketch): the k smallest distinct member hashes of each key, sorted."""
    hashed = members.select(key, F.xxhash64(F.col(member)).alias("h")).distinct()
    w = Window.partitionBy(key).orderBy("h")
    smallest = hashed.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("h")).alias("sketch"))


def sketch_jaccard(a: str, b: str, k: int):
    """Bottom-k Jaccard estimate from two sorted sketch columns."""
    union_k = F.slice(F.sort_array(F.array_union(F.col(a), F.col(b))), 1, k)
    both = F.array_intersect(F.col(a), F.col(b))
    return F.size(F.array_intersect(union_k, both)) / F.size(union_k)


def similar_pairs(members: DataFrame, key: str = "apMac", member: str = "clientMac",
                  min_members: int = 20, bands: int = 30, rows: int = 4, k: int = 512,
                  threshold: float = 0.45) -> DataFrame:
    """(key_a, key_b, jaccard_est) for pairs with estimated Jaccard >= ``threshold``.

    Only keys with at least ``min_members`` distinct non-null members take
    part; ``key_a < key_b``. With the defaults a pair with J >= 0.6 is a
    candidate with probability above 0.98 (one with J = 0.3 only 0.22), and
    the estimate's standard error is at most 0.022. Four rows per band keep
    buckets small even where a few members (clients seen everywhere) are the
    minimum of many sets: such a bucket needs all four minima to agree.
    """
    checkpoint_root(members.sparkSession)
    distinct = members.where(F.col(key).isNotNull() & F.col(member).isNotNull()) \
                      .select(key, member).distinct()
    sizes = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_members)
    eligible = distinct.join(sizes.select(key), key, "left_semi")
    buckets = band_buckets(minhash_signatures(eligible, key, member, bands * rows), key, bands, rows)
    left = buckets.select(F.col(key).alias("key_a"), "band", "bucket")
    right = buckets.select(F.col(key).alias("key_b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("key_a") < F.col("key_b")) \
                     .select("key_a", "key_b").distinct().checkpoint()
    # Only keys of candidate pairs need a sketch.
    paired = candidates.select(F.explode(F.array("key_a", "key_b")).alias(key)).distinct()
    sketches = bottom_k_sketches(eligible.join(paired, key, "left_semi"), key, member, k)
    scored = (candidates
              .join(sketches.select(F.col(key).alias("key_a"), F.col("sketch").alias("sa")), "key_a")
              .join(sketches.select(F.col(key).alias("key_b"), F.col("sketch").alias("sb")), "key_b")
              .select("key_a", "key_b", sketch_jaccard("sa", "sb", k).alias("jaccard_est")))
    return scored.where(F.col("jaccard_est") >= threshold)
