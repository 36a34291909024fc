"""Blocked Bloom filters of bounded size: built by a Spark aggregation, probed with numpy inside tasks.

A filter holds 64-bit hashes in shards, such as one for each word length. A
hash sets eight bits within one block of 256, so a probe touches one short
stretch of memory. A filter never misses what it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each hash that a filter holds (about one in 20,000 others then passes), while its size allows.
BITS_PER_HASH = 24
MOST_BYTES = 32 << 20
LANES = 4                                     # 64-bit words in a block


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _mask(bits: np.ndarray, lane: int) -> np.ndarray:
    """The two bits that a hash sets in one word of its block."""
    one, low = np.uint64(1), np.uint64(63)
    return (one << ((bits >> np.uint64(12 * lane)) & low)) | (one << ((bits >> np.uint64(12 * lane + 6)) & low))


class Filter:
    """Shards of blocks, one after the other; ``shards`` are their sorted numbers, ``ends`` where each ends."""

    def __init__(self, shards: np.ndarray, ends: np.ndarray):
        self.shards, self.ends = shards, ends
        self.blocks = np.zeros((int(ends[-1]) if len(ends) else 0, LANES), np.uint64)

    def _placed(self, shard: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.concatenate([[0], self.ends[:-1]])[shard]
        spread = mixed(hashes)
        return first + ((spread >> np.uint64(32)) % (self.ends[shard] - first).astype(np.uint64)).astype(np.int64), \
            mixed(spread + np.uint64(1))

    def masks(self, shards: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Block and mask by lane of hashes that go into the filter."""
        at, bits = self._placed(np.searchsorted(self.shards, shards), hashes)
        return at, [_mask(bits, lane) for lane in range(LANES)]

    def holds(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Indices of the hashes that their shard seems to hold."""
        if not len(self.shards):
            return np.empty(0, np.int64)
        place = np.minimum(np.searchsorted(self.shards, shards), len(self.shards) - 1)
        found = np.flatnonzero(self.shards[place] == shards)
        at, bits = self._placed(place[found], hashes[found])
        for lane in range(LANES):
            mask = _mask(bits, lane)
            good = self.blocks[at, lane] & mask == mask
            found, at, bits = found[good], at[good], bits[good]
        return found


def build_filter(rows: DataFrame, most_bytes: int = MOST_BYTES) -> Filter:
    """A filter of the (shard long, hash long) rows, of at most about ``most_bytes``; beyond, more others pass."""
    sizes = sorted(tuple(r) for r in rows.groupBy("shard").count().collect())
    shards, counts = (np.array(x, np.int64) for x in (zip(*sizes) if sizes else ([], [])))
    bits = min(BITS_PER_HASH, 8 * most_bytes / max(1, counts.sum()))
    empty = Filter(shards, np.cumsum(np.ceil(counts * bits / (64 * LANES)).astype(np.int64)))
    shape = (shards, empty.ends)
    names = [f"m{lane}" for lane in range(LANES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = Filter(*shape)
        for batch in batches:
            at, masks = plan.masks(batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64))
            yield pa.record_batch([pa.array(at), *(pa.array(m.view(np.int64)) for m in masks)], names=["block", *names])

    table = rows.select("shard", "hash").mapInArrow(run, "block long, " + ", ".join(f"{n} long" for n in names)) \
                .groupBy("block").agg(*[F.bit_or(n).alias(n) for n in names]).toArrow()
    empty.blocks[table.column("block").to_numpy()] = np.stack(
        [table.column(n).to_numpy().view(np.uint64) for n in names], axis=1).reshape(-1, LANES)
    return empty
