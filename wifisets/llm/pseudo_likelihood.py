"""Language-model scores of documents by masked pseudo-likelihood.

Every word is predicted from the two words before and after it, as if it alone
were masked; a document's score is the sum of these log-probabilities.

The probability of a word is its share of the corpus, weighed by how well its
vector fits its neighbours: p(w) exp(h v(w)) / Z(h), where a small network makes
h from the neighbours' vectors. Shares are counted for every distinct word, in a
table that grows with the corpus and is joined to the documents on the word. A
vector is the sum of two rows of a table that hashes of the word choose, so
nearly every word has its own. As a neighbour, a word has one row. Z sums over the most frequent words and a
weighted sample of the others.

Documents are kept in chunks of word numbers while this goes on. Each task
trains a copy of the network on every word of its own chunks, and the copies are
averaged by the number of words they have seen, so scores depend slightly on how
the input is split into tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from wifisets.llm.words import words_of
from wifisets.session import fresh_dir

ROWS, HIDDEN = 1 << 13, 16
#: Where the words that predict another stand, seen from it.
WINDOW = (-2, -1, 1, 2)
#: A chunk of documents is closed after so many words.
CHUNK_WORDS = 2_000_000
#: Most frequent words, and words sampled from the others, that the probabilities are normalised over.
FREQUENT, SAMPLED = 64, 64
TRAINED_AT_ONCE, SCORED_AT_ONCE, AGAINST = 4096, 4096, 64


def write_chunks(docs: DataFrame, path: str, key: str, text: str) -> None:
    """Documents in chunks: keys, sizes, the number of each word, and the chunk's distinct words with their counts."""
    kind, arrow = docs.schema[key].dataType.simpleString(), to_arrow_type(docs.schema[key].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, done = TaskContext.get().partitionId() << 32, 0

        def packed() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            words = pa.StructArray.from_arrays([pa.array(list(numbers), pa.binary()),
                                                pa.array(np.bincount(tokens, minlength=len(numbers)), pa.int64())], ["word", "n"])
            return pa.record_batch([
                pa.array([first + done], pa.int64()), pa.array([keys], pa.list_(arrow)),
                pa.array([[len(p) for p in parts]], pa.list_(pa.int32())), pa.array([tokens.tobytes()], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(numbers)], pa.int32()), words)],
                names=["chunk", "keys", "sizes", "tokens", "words"])

        keys, parts, held, numbers = [], [], 0, defaultdict()
        numbers.default_factory = numbers.__len__
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(t.as_py())
                keys.append(k)
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= CHUNK_WORDS:
                    yield packed()
                    done += 1
                    keys, parts, held = [], [], 0
                    numbers.clear()
        if keys:
            yield packed()

    docs.select(key, text).mapInArrow(run, f"chunk long, keys array<{kind}>, sizes array<int>, tokens binary, "
                                           "words array<struct<word:binary,n:long>>") \
        .write.option("compression", "zstd").parquet(path)


def rows_of(hashes: np.ndarray) -> np.ndarray:
    """The two table rows of each word, from its 64-bit hash; a last pair stands for the edge of a text."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    pairs = np.stack([hashes % np.uint64(ROWS), (hashes >> np.uint64(32)) % np.uint64(ROWS)], axis=1).astype(np.int64)
    return np.concatenate([pairs, [[ROWS, ROWS]]])


def new_network() -> list[np.ndarray]:
    """Vectors of words as neighbours and as the masked word, weights of the neighbours by place, and bias."""
    random = np.random.default_rng(0)
    return [(random.standard_normal(shape) * scale).astype(np.float32) for shape, scale in (
        ((ROWS + 1, HIDDEN), 0.3), ((ROWS + 1, HIDDEN), 0.1), ((len(WINDOW) * HIDDEN, HIDDEN), 0.25), ((HIDDEN,), 0.0))]


def _laid_out(tokens: np.ndarray, sizes: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """All words in one row, with edges between texts, and the places of the words."""
    gap = max(WINDOW)
    places = np.arange(len(tokens)) + gap * (1 + np.repeat(np.arange(len(sizes)), sizes))
    row = np.full(len(tokens) + gap * (len(sizes) + 1), edge, np.int64)
    row[places] = tokens
    return row, places


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct table rows, and the sum of the values of each."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")        # short numbers are sorted in linear time
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[first], np.add.reduceat(values.take(order, axis=0), first, axis=0)


def train_on(net: list[np.ndarray], squares: list[np.ndarray], row: np.ndarray, places: np.ndarray, pairs: np.ndarray,
             random: np.random.Generator, rate: float = 0.1) -> None:
    """One pass of Adagrad steps over all places in random order, in place.

    Each word is told from other words of its step, which are a sample of the corpus.
    """
    order, beside = random.permutation(places), np.ascontiguousarray(pairs[:, 0])
    step = min(TRAINED_AT_ONCE, max(128, len(order) // 64))
    for start in range(0, len(order), step):
        at = order[start:start + step]
        near, own = beside[row[at[:, None] + np.array(WINDOW)]].ravel(), pairs[row[at]]
        inputs = net[0].take(near, axis=0).reshape(len(at), -1)
        hidden = np.tanh(inputs @ net[2] + net[3])
        vectors = net[1][own[:, 0]] + net[1][own[:, 1]]
        others = vectors[:AGAINST]
        likely = np.exp(np.clip(hidden @ others.T, -30, 30))
        likely /= likely.sum(axis=1, keepdims=True)
        inner = (likely @ others - vectors) * (1 - hidden ** 2) / len(at)
        outer = -hidden
        outer[:AGAINST] += likely.T @ hidden
        outer /= len(at)
        back = (inner @ net[2].T).reshape(-1, HIDDEN)
        gradients = (_summed(near, back), _summed(own.T.ravel(), np.concatenate([outer, outer])),
                     (slice(None), inputs.T @ inner), (slice(None), inner.sum(axis=0)))
        for w, s, (touched, g) in zip(net, squares, gradients):
            s[touched] += g * g
            w[touched] -= rate * g / (np.sqrt(s[touched]) + 1e-8)


def train(chunks: DataFrame) -> list[np.ndarray]:
    """The average of networks that each task trains on its own chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, random, seen = new_network(), np.random.default_rng(0), 0
        squares = [np.zeros_like(w) for w in net]
        for batch in batches:
            for sizes, tokens, words in zip(*batch.columns):
                hashes = np.array([xxh64_intdigest(w, 42) for w in words.values.to_pylist()], np.uint64)
                row, places = _laid_out(np.frombuffer(tokens.as_py(), np.int32), sizes.values.to_numpy(), len(hashes))
                train_on(net, squares, row, places, rows_of(hashes), random)
                seen += len(places)
        if seen:
            flat = np.concatenate([w.ravel() for w in net]).astype(np.float64) * seen
            yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), seen))],
                                  names=["place", "total", "seen"])

    rows = chunks.select("sizes", "tokens", "words.word").mapInArrow(run, "place long, total double, seen long") \
                 .groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("value")).toPandas().sort_values("place")
    net = new_network()
    if len(rows):
        values = np.split(rows["value"].to_numpy(np.float32), np.cumsum([w.size for w in net])[:-1])
        net = [v.reshape(w.shape) for v, w in zip(values, net)]
    return net


def yardstick(counts: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Words in all, the smallest count of a frequent word, and the hashes and shares of the words to normalise over."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    hashed = counts.select("n", F.xxhash64("word").alias("hash"))
    top = hashed.orderBy(F.desc("n"), "hash").limit(FREQUENT).collect()
    least = top[-1].n if len(top) == FREQUENT else 0
    top = [r for r in top if r.n > least]
    chance = (F.pmod(F.xxhash64("hash"), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    rest = hashed.where(F.col("n") <= least).orderBy(-F.log(chance) / F.col("n"), "hash").limit(SAMPLED).collect()
    left = total - sum(r.n for r in top)
    shares = [r.n / total for r in top] + [left / total / len(rest) for _ in rest]
    return total, least, np.array([r.hash for r in top + rest], np.int64), np.array(shares, np.float32)


def log_likelihoods(net: list[np.ndarray], measure: tuple, row: np.ndarray, places: np.ndarray, hashes: np.ndarray,
                    counts: np.ndarray) -> np.ndarray:
    """Log-probability of the word at each place."""
    total, least, common, shares = measure
    pairs, others = rows_of(hashes), rows_of(common)[:-1]
    inputs = net[0][pairs[:, 0]]
    by_place = [inputs @ w for w in np.split(net[2], len(WINDOW))]
    vectors = net[1][pairs[:, 0]] + net[1][pairs[:, 1]]
    against = (net[1][others[:, 0]] + net[1][others[:, 1]]).T
    log_share, rare = np.log(counts / total), counts <= least
    found = np.zeros(len(places))
    for start in range(0, len(places), SCORED_AT_ONCE):
        at = places[start:start + SCORED_AT_ONCE]
        own = row[at]
        hidden = np.tanh(sum(w[row[at + step]] for w, step in zip(by_place, WINDOW)) + net[3])
        fit = log_share[own] + np.clip((hidden * vectors[own]).sum(axis=1), -30, 30)
        whole = np.exp(np.clip(hidden @ against, -30, 30)) @ shares + rare[own] * np.exp(fit)
        found[start:start + len(at)] = fit - np.log(whole)
    return found


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, log_likelihood, per_word) of every document under a model of the whole corpus.

    A text without words has log-likelihood 0 and no ``per_word``.
    """
    spark = docs.sparkSession
    path, counted = fresh_dir(spark, "word-chunks"), fresh_dir(spark, "word-counts")
    write_chunks(docs, path, key, text)
    chunks = spark.read.parquet(path)
    words = chunks.select("chunk", F.posexplode("words").alias("place", "own")).select("chunk", "place", "own.word", "own.n")
    words.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    shared = spark.sparkContext.broadcast((train(chunks), yardstick(counts)))
    kind, arrow = docs.schema[key].dataType.simpleString(), to_arrow_type(docs.schema[key].dataType)

    def run(chunk: pa.Table, known: pa.Table) -> pa.Table:
        keys, sizes, tokens = (chunk.column(n)[0] for n in ("keys", "sizes", "tokens"))
        sizes = sizes.values.to_numpy()
        order = np.argsort(known.column("place").to_numpy())
        row, places = _laid_out(np.frombuffer(tokens.as_py(), np.int32), sizes, len(order))
        found = log_likelihoods(*shared.value, row, places, known.column("hash").to_numpy()[order],
                                known.column("n").to_numpy()[order]) if len(places) else np.zeros(0)
        sums, ends = np.concatenate([[0], np.cumsum(found)]), np.cumsum(sizes, dtype=np.int64)
        return pa.table([keys.values.cast(arrow), pa.array(sizes, pa.int64()), pa.array(sums[ends] - sums[ends - sizes], pa.float64())],
                        names=[key, "n_words", "log_likelihood"])

    known = words.select("chunk", "place", "word").join(counts, "word").select("chunk", "place", F.xxhash64("word").alias("hash"), "n")
    return spark.read.parquet(path).select("chunk", "keys", "sizes", "tokens").groupBy("chunk").cogroup(known.groupBy("chunk")) \
                 .applyInArrow(run, f"`{key}` {kind}, n_words long, log_likelihood double") \
                 .withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def document_likelihoods_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of ``documents``."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
