"""Grouping: values and distinct sets per key, match counts, first match.

Skew is the main concern: one AP can carry a large share of all rows. Every
per-key collection therefore first reduces the data on a finer key that
spreads the hot group over many tasks -- distinct (key, value) pairs, or
(key, value, count) -- and only then gathers the already-reduced rows of a key
into one row. The last step moves exactly as many elements as the output row
holds, which is the least any one-row-per-key result can move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_pairs(df: DataFrame, key: str = "apMac", value: str = "clientMac") -> DataFrame:
    """Distinct (key, value) pairs with a non-null key; null values kept as a pair.

    Shuffles on the pair, so a hot key's rows are de-duplicated in parallel.
    """
    return df.where(F.col(key).isNotNull()).select(key, value).distinct()


def distinct_sets(df: DataFrame, key: str = "apMac", value: str = "clientMac",
                  out: str = "members", sort: bool = True) -> DataFrame:
    """Exact set of distinct non-null values per non-null key, as an array.

    A key whose values are all null gets an empty array. With ``sort`` the
    array is sorted by code point (Spark compares strings by UTF-8 bytes,
    which orders code points), so documents built from it are the same on
    every run; ``sort=False`` skips the sort where order is of no use.
    """
    pairs = distinct_pairs(df, key, value)
    gathered = F.collect_list(value)
    return pairs.groupBy(key).agg((F.sort_array(gathered) if sort else gathered).alias(out))


def group_values(df: DataFrame, key: str = "apMac", value: str = "clientMac",
                 out: str = "clients") -> DataFrame:
    """Every value of each key, duplicates and nulls included, sorted with nulls first.

    Rows are first counted per (key, value) -- a shuffle on the pair that
    spreads a hot key -- so the per-key step receives one (value, count) entry
    per distinct value and expands it locally.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    gathered = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n")))).alias("vn"))
    expanded = F.flatten(F.transform("vn", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return gathered.select(key, expanded.alias(out))


def count_matches(df: DataFrame) -> DataFrame:
    """One row: the number of documents in ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def first_match(df: DataFrame, order: str = "_id") -> DataFrame:
    """The document with the smallest ``order`` value; no row when ``df`` is empty.

    Planned as a per-partition top-1 followed by a merge of one row per
    partition, so no full sort or shuffle of the input.
    """
    return df.orderBy(F.col(order).asc_nulls_last()).limit(1)
