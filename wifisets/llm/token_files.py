"""Token ids in compact shards that a minimal perfect hash indexes by document key.

A token file set is a folder of Parquet files, one row per shard:

- ``payload``: the token ids of the shard's documents, one after the other, as
  little-endian unsigned integers of ``width`` bytes;
- ``keys``: the documents' keys in ascending order;
- ``seeds``, ``prints``, ``starts``, ``lengths``: the index. A key hashes to a
  bucket, the bucket's seed sends it to a slot that no other key has, and the
  slot holds the key's 32-bit fingerprint and where its ids lie. There are as
  many slots as keys, and a lookup takes the same few steps in any shard.

Shards are written by Spark's own writer, so a lost task leaves no half file
behind and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wifisets.session import fresh_dir

SHARD_SCHEMA = ("first_key long, last_key long, n_tokens long, width int, payload binary, keys array<long>, "
                "seeds binary, prints binary, starts binary, lengths binary")
#: A shard is closed at the first new key after so many bytes of ids.
SHARD_BYTES = 4 << 20
KEYS_PER_BUCKET = 4
ENCODED_AT_ONCE = 1000
#: So many stretches of text are remembered at most.
REMEMBERED = 800_000
LEARNT_AT_ONCE = 4000
#: White space as the byte-level pre-tokenizer sees it.
SPACES = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SIGNS = r"!-&(-/:-@\[-`{-~"
#: Splits a text only where no token of the pre-tokenizer can reach across: at white space, and between
#: letters and signs. Other stretches without white space stay whole.
CHUNK = re.compile(f" ?[{LETTERS}]++(?=[{SIGNS}])| ?[{SIGNS}]++(?=[{LETTERS}{SPACES}]|\\Z)| ?[^{SPACES}]+"
                   f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")

#: One token of the pre-tokenizer; the merges can run on it alone.
WORD = re.compile(f" ?[{LETTERS}]+")
#: The character that byte-level tokenizers write for each byte: printable ones stand for themselves,
#: the others follow from U+0100 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTES = dict(zip([*PRINTED, *(b for b in range(256) if b not in PRINTED)], [*PRINTED, *range(0x100, 0x144)], strict=True))


def _mixed(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys, another for each seed."""
    x = keys.astype(np.uint64) + (np.atleast_1d(seeds).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_seeds(keys: np.ndarray) -> np.ndarray:
    """One seed a bucket so that distinct keys get distinct slots (hash and displace)."""
    n = len(keys)
    buckets = (_mixed(keys, 0) % np.uint64(-(-n // KEYS_PER_BUCKET))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(-(-n // KEYS_PER_BUCKET) + 1))
    seeds, free = np.zeros(len(cuts) - 1, np.uint32), np.ones(n, bool)
    tried = np.arange(1, 65, dtype=np.uint64)
    for b in np.argsort(cuts[:-1] - cuts[1:], kind="stable").tolist():      # fullest first
        own = keys[order[cuts[b]:cuts[b + 1]]]
        if not len(own):
            break
        first = 0
        while True:
            slots = np.sort((_mixed(own[None, :], tried[:, None] + np.uint64(first)) % np.uint64(n)).astype(np.int64))
            good = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if good.any():
                break
            first += len(tried)
        hit = int(np.argmax(good))
        seeds[b] = first + hit + 1
        free[slots[hit]] = False
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """Slot of each key in an index of ``n`` keys."""
    bucket = (_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    return (_mixed(keys, seeds[bucket]) % np.uint64(n)).astype(np.int64)


def _print_of(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 0xF1) >> np.uint64(32)).astype(np.uint32)


def _shard(keys: list[int], ids: list[bytes], width: int) -> dict:
    """One shard of documents sorted by key. Documents that repeat a key are one entry, in their order."""
    every = np.array(keys, np.int64)
    sizes = np.array([len(i) // width for i in ids], np.int64)
    own, first = np.unique(every, return_index=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[first]
    lengths = np.add.reduceat(sizes, first)
    seeds = build_seeds(own)
    place = np.argsort(slots_of(own, seeds, len(own)))
    return {"first_key": keys[0], "last_key": keys[-1], "n_tokens": int(sizes.sum()), "width": width,
            "payload": b"".join(ids), "keys": own.tolist(), "seeds": seeds.tobytes(),
            "prints": _print_of(own)[place].tobytes(), "starts": starts[place].astype(np.uint64).tobytes(),
            "lengths": lengths[place].astype(np.uint64).tobytes()}


class Encoder:
    """Ids of texts by a byte-level tokenizer, remembering what each stretch of a text became.

    A text that holds one of the tokenizer's added tokens, such as an end mark, is
    encoded by the library in one go, as such a token may reach over stretches.
    """

    def __init__(self, tokenizer: str, width: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.number = "H" if width == 2 else "I"
        self.known: dict[str, bytes] = {}

    def _learn(self, stretches: list[str]) -> None:
        merges = self.tokenizer.model.tokenize
        for s in filter(WORD.fullmatch, stretches):
            self.known[s] = array(self.number, [t.id for t in merges(s.encode().decode("latin-1").translate(BYTES))]).tobytes()
        stretches = [s for s in stretches if s not in self.known]
        for start in range(0, len(stretches), LEARNT_AT_ONCE):
            some = stretches[start:start + LEARNT_AT_ONCE]
            for s, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[s] = array(self.number, found.ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return array(self.number, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        whole = {i: self._whole(t) for i, t in enumerate(texts) if t and any(a in t for a in self.added)}
        split = [CHUNK.findall(t) if t and i not in whole else [] for i, t in enumerate(texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list({s for stretches in split for s in stretches} - self.known.keys()))
        return [whole[i] if i in whole else b"".join(map(self.known.__getitem__, stretches))
                for i, stretches in enumerate(split)]


@lru_cache(maxsize=1)
def encoder_for(tokenizer: str, width: int) -> Encoder:
    """The encoder of a Python worker, kept from task to task with what it remembers."""
    return Encoder(tokenizer, width)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, in ascending key order.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer without a
    normaliser. A null text is an empty one. Rows with a null key are refused:
    they could not be found again. Words are encoded by the tokenizers library
    once and remembered.
    """
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value, width)
        end = array(encoder.number, [end_id]).tobytes()
        schema = pa.schema([("first_key", pa.int64()), ("last_key", pa.int64()), ("n_tokens", pa.int64()),
                            ("width", pa.int32()), ("payload", pa.binary()), ("keys", pa.list_(pa.int64())),
                            *[(n, pa.binary()) for n in ("seeds", "prints", "starts", "lengths")]])
        keys, ids, held = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), ENCODED_AT_ONCE):
                part = batch.slice(start, ENCODED_AT_ONCE)
                for k, found in zip(part.column(0).to_pylist(), encoder(part.column(1).to_pylist())):
                    if held >= SHARD_BYTES and k != keys[-1]:
                        yield pa.RecordBatch.from_pylist([_shard(keys, ids, width)], schema)
                        keys, ids, held = [], [], 0
                    keys.append(k)
                    ids.append(found + end)
                    held += len(ids[-1])
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, ids, width)], schema)

    known_key = F.when(F.col(key).isNull(), F.raise_error(F.lit("a document without a key cannot be indexed"))) \
             .otherwise(F.col(key)).cast("long")
    docs.select(known_key.alias("key"), text).repartitionByRange("key").sortWithinPartitions("key") \
        .mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def lookup(shard: dict, keys: np.ndarray) -> list[np.ndarray | None]:
    """Token ids of each key in a shard row; None for a key that it does not hold."""
    starts, lengths, prints = (np.frombuffer(shard[n], t) for n, t in
                               (("starts", np.uint64), ("lengths", np.uint64), ("prints", np.uint32)))
    slots = slots_of(keys, np.frombuffer(shard["seeds"], np.uint32), len(starts))
    ids = np.frombuffer(shard["payload"], f"<u{shard['width']}")
    return [ids[a:a + n] if own else None for a, n, own in zip(
        starts[slots].astype(np.int64).tolist(), lengths[slots].astype(np.int64).tolist(),
        (prints[slots] == _print_of(keys)).tolist())]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in a token file set, found through its index.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("first_key", "n_tokens") \
                   .select("first_key", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("begin"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys = np.array(shard["keys"], np.int64)
                found = lookup(shard, keys)
                sizes = np.array([len(ids) for ids in found], np.int64)
                yield pa.record_batch([
                    pa.array(keys), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in found], pa.int64()),
                    pa.array(np.full(len(keys), shard["first_key"]))],
                    names=["key", "start", "n_tokens", "ids_crc32", "first_key"])

    rows = shards.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long, first_key long")
    return rows.join(begins, "first_key").select("key", (F.col("start") + F.col("begin")).alias("start"),
                                                 "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written.

    The tokenizer is ``byte_bpe_50k.json`` in the folder ``tokenizers`` (by
    default the one that TOKENIZER_DIR names); every document ends with id 2.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        tokenizer = f.read()
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).withColumnRenamed("key", "doc_id")
