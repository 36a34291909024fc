"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Words and punctuation runs, and pairs of neighbours, are hashed into a fixed
number of features. Weights come from follow-the-regularised-leader updates on
a bounded sample of labelled texts; a text's score is then one sparse dot
product, computed where its partition lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from wifisets.llm.words import Remembered

#: Texts with at least this score count as good.
THRESHOLD = 0.7
#: At most so many labelled texts are used for training; they are chosen by a hash of the key.
TRAINING_ROWS = 12_000

FEATURE_BITS = 18
#: Stands for any token that follows itself.
REPEATED = np.uint32(1)
TOKEN = re.compile(r"\w+|[^\w\s]+")


def _hashes() -> Remembered:
    return Remembered(lambda token: xxh32_intdigest(token.encode()))


def features(text: str | None, hashes: Remembered) -> np.ndarray:
    """Feature numbers of a text's tokens and token pairs, repeats included; empty for an empty text."""
    tokens = TOKEN.findall(text or "")
    one = np.fromiter(map(hashes.__getitem__, tokens), np.uint32, len(tokens))
    two = np.where(one[:-1] == one[1:], REPEATED, (one[:-1] * np.uint32(0x9E3779B1)) ^ one[1:])
    both = np.concatenate([one, two * np.uint32(0x85EBCA6B)])
    return both >> np.uint32(32 - FEATURE_BITS)


def train(texts: list[str | None], labels: np.ndarray, passes: int = 2, alpha: float = 2.0,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights by FTRL-proximal updates, one text at a time; the last weight is the bias.

    A feature's value is the square root of its share of the text, so a text's
    length does not matter and frequent words do not drown the rest.
    """
    size = 1 << FEATURE_BITS
    z, n, w = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    hashes = _hashes()
    rows = []
    for text in texts:
        found, times = np.unique(features(text, hashes), return_counts=True)
        rows.append((np.append(found, size), np.append(np.sqrt(times / max(1, times.sum())), 1.0)))
    for _ in range(passes):
        for (at, x), label in zip(rows, labels):
            own_z, own_n = z[at], n[at]
            own_w = np.where(np.abs(own_z) <= l1, 0.0,
                             (np.sign(own_z) * l1 - own_z) / ((beta + np.sqrt(own_n)) / alpha + l2))
            g = (1 / (1 + np.exp(-np.clip(own_w @ x, -30, 30))) - label) * x
            z[at] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / alpha * own_w
            n[at] = own_n + g * g
    w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return w


def score(text: str | None, weights: np.ndarray, hashes: Remembered) -> float:
    """Probability that a text is good."""
    found, times = np.unique(features(text, hashes), return_counts=True)
    total = weights[-1] + weights[found] @ np.sqrt(times / max(1, times.sum()))
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality", max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on the labelled documents, or on ``max_rows`` of them chosen by a hash of the key.

    Rows without a label are left out; a key labelled both ways counts as bad.
    Without any labelled document every text scores 0.5.
    """
    chosen = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("label")) \
                   .orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key) \
               .select(F.col(text).alias("text"), "label", F.xxhash64(key).alias("place")).toPandas() \
               .sort_values("place", kind="stable")
    return train(rows["text"].tolist(), rows["label"].to_numpy(np.float64))


def score_of(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """The score of each text: the probability, 0 to 1, that it is good."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _hashes()
        for texts in batches:
            yield pd.Series([score(t, shared.value, hashes) for t in texts], dtype="float64")

    return scored(text)


def held_out(key: str) -> Column:
    """True for the quarter of the keys that is never trained on."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def quality_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from ``labels`` outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"),
                       score_of(F.col("text"), fit(docs, labels), spark).alias("score")) \
               .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
