"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Words that a task has not met before are encoded together: their characters
lie in one flat array, each round finds every word's best pair with a segmented
minimum, merges its leftmost occurrences in all words at once and closes the
gaps, until no pair is left. Results are remembered by word, so a document
costs a lookup per word.

The model must be a BPE model with byte fallback, without text normalisation,
that marks word starts with a leading U+2581.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Symbols from here on are characters that are no piece of their own.
LOOSE = 1 << 21
NO_PAIR = np.iinfo(np.int32).max
REMEMBERED_WORDS = 700_000
ENCODED_AT_ONCE = 1000


@dataclass
class Vocabulary:
    """What merging needs: pieces by id, single characters, and every pair that makes a piece."""

    texts: list[str]
    chars: np.ndarray      # symbol by code point
    byte_ids: np.ndarray   # id by byte value
    pairs: np.ndarray      # sorted keys: left symbol << 32 | right symbol
    merged: np.ndarray     # piece made by each pair
    ranks: np.ndarray      # lower merges first; equal scores share a rank
    alone: np.ndarray      # True if the merged piece may at once merge on before equal pairs elsewhere
    lines_apart: bool      # no piece holds a line feed with other characters


def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a serialized SentencePiece model."""
    spec = model_format.ModelProto()
    spec.ParseFromString(model)
    if spec.trainer_spec.model_type != spec.trainer_spec.BPE or spec.normalizer_spec.precompiled_charsmap \
            or spec.normalizer_spec.remove_extra_whitespaces or not spec.normalizer_spec.add_dummy_prefix:
        raise ValueError("only plain BPE models without normalisation are supported")
    ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == p.NORMAL}
    byte_ids = np.zeros(256, np.int64)
    for i, p in enumerate(spec.pieces):
        if p.type == p.BYTE:
            byte_ids[int(p.piece[1:-1], 16)] = i
    chars = np.arange(LOOSE, LOOSE + 0x110000)
    for piece, i in ids.items():
        if len(piece) == 1:
            chars[ord(piece)] = i

    def symbol(part: str) -> int | None:
        return int(chars[ord(part)]) if len(part) == 1 else ids.get(part)

    rank_of = {s: r for r, s in enumerate(sorted({p.score for p in spec.pieces}, reverse=True))}
    rows = []
    for piece, i in ids.items():
        rank = rank_of[spec.pieces[i].score]
        for cut in range(1, len(piece)):
            a, b = symbol(piece[:cut]), symbol(piece[cut:])
            if a is not None and b is not None:
                rows.append((a << 32 | b, i, rank))
    rows.sort()
    pairs, merged, ranks = (np.array(x, np.int64) for x in zip(*rows))
    best = np.full(len(spec.pieces), NO_PAIR, np.int64)   # best rank of any pair that a piece takes part in
    for side in (pairs >> 32, pairs & 0xFFFFFFFF):
        known = side < LOOSE
        np.minimum.at(best, side[known], ranks[known])
    return Vocabulary([p.piece for p in spec.pieces], chars, byte_ids, pairs, merged, ranks,
                      best[merged] <= ranks, not any("\n" in p and p != "\n" for p in ids))


def _lookup(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each pair in the table and its rank (NO_PAIR if it makes no piece)."""
    wanted = left << 32 | right
    at = np.minimum(np.searchsorted(v.pairs, wanted), len(v.pairs) - 1)
    return at, np.where(v.pairs[at] == wanted, v.ranks[at], NO_PAIR)


def merge_words(v: Vocabulary, words: list[str]) -> list[list[int]]:
    """Piece ids of each word (non-empty strings with U+2581 for spaces), all merged together."""
    if not words:
        return []
    lengths = np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbols, word = v.chars[points], np.repeat(np.arange(len(words)), lengths)
    pair, rank = _lookup(v, symbols, np.append(symbols[1:], 0))
    rank[np.cumsum(lengths) - 1] = NO_PAIR                 # no pair crosses a word's end
    done_symbols, done_words = [], []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        left = best < NO_PAIR
        if not left.all():
            done_symbols.append(symbols[~left])
            done_words.append(word[~left])
            symbols, word, pair, rank, best = (x[left] for x in (symbols, word, pair, rank, best))
            if not len(symbols):
                break
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
        place = np.arange(len(symbols))
        hit = rank == best
        # Of hits that overlap in a row, every second one merges, from the left.
        run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
        take = hit & ((place - run) % 2 == 0)
        # A merge that could at once go on to a better pair is done alone in its word.
        alone = np.repeat(np.logical_or.reduceat(hit & v.alone[pair], starts), sizes)
        first = np.repeat(np.minimum.reduceat(np.where(hit, place, len(place)), starts), sizes)
        take &= ~alone | (place == first)
        symbols = np.where(take, v.merged[pair], symbols)
        keep = ~np.append(False, take[:-1])
        # A merged symbol's right neighbour is what followed the symbol it took in.
        ends = np.append(word[1:] != word[:-1], True)
        ends |= take & np.append(ends[1:], False)
        symbols, word, pair, rank, ends, take = (x[keep] for x in (symbols, word, pair, rank, ends, take))
        changed = np.flatnonzero(take | np.append(take[1:], False))
        pair[changed], rank[changed] = _lookup(v, symbols[changed], np.append(symbols[1:], 0)[changed])
        rank[ends] = NO_PAIR
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    symbols = symbols[order]
    loose = np.zeros(len(words), bool)
    loose[word[order][symbols >= LOOSE]] = True
    cuts = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
    ids = symbols.tolist()
    out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero(loose):
        out[i] = [x for s in out[i] for x in (
            [s] if s < LOOSE else v.byte_ids[list(chr(s - LOOSE).encode())].tolist())]
    return out


def pieces_text(v: Vocabulary, values: dict[int, int], ids: list[int]) -> str:
    """Text of some pieces, space marks as spaces; ``values`` has the byte of each byte piece."""
    if values.keys().isdisjoint(ids):
        return "".join([v.texts[i] for i in ids]).replace(SPACE, " ")
    raw = b"".join([bytes([values[i]]) if i in values else v.texts[i].encode() for i in ids])
    return raw.decode(errors="replace").replace(SPACE, " ")


class Encoder:
    """Encodes texts, remembering what each word became."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.known: dict[str, tuple[bytes, str]] = {}
        # Pieces hold a space mark only in front, so a word is its leading spaces and what follows them.
        self.split = re.compile(r"\n| *[^ \n]+| +" if v.lines_apart else r" *[^ ]+| +").findall
        self.values = {int(i): b for b, i in enumerate(v.byte_ids)}

    def _learn(self, words: set[str]) -> None:
        listed = list(words)
        for word, ids in zip(listed, merge_words(self.v, [w.replace(" ", SPACE) for w in listed])):
            text = pieces_text(self.v, self.values, ids)
            # Most words decode to themselves: one string serves as both.
            self.known[word] = (np.array(ids, np.int32).tobytes(), word if text == word else text)

    def __call__(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """The ids (32-bit integers) of each text, and the texts that they decode to."""
        split = [self.split(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn({w for words in split for w in words} - self.known.keys())
        found = [[self.known[w] for w in words] for words in split]
        return [b"".join([f[0] for f in row]) for row in found], ["".join([f[1] for f in row])[1:] for row in found]


@lru_cache(maxsize=1)
def encoder_for(model: bytes) -> Encoder:
    """The encoder of a Python worker, kept from task to task with what it remembers."""
    return Encoder(load_vocabulary(model))


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids",
                     decoded: str = "decoded") -> DataFrame:
    """``docs`` with each text's piece ids and the text that these decode to.

    Columns of the two result names are replaced. A null or empty text has no
    ids and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(ids, decoded)
    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids), F.lit("").alias(decoded)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ENCODED_AT_ONCE):
                part = batch.slice(start, ENCODED_AT_ONCE)
                raw, texts = encoder(part.column(text).to_pylist())
                ends = np.cumsum([0, *map(len, raw)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(raw), np.int32))
                yield pa.record_batch([*part.columns, lists, pa.array(texts, pa.string())],
                                      names=[*part.schema.names, ids, decoded])

    return kept.mapInArrow(run, schema)


def piece_digests_query(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number of piece ids of every document, and digests of the ids and of the decoded text.

    The model is ``piece_bpe_32k.model`` in the folder ``tokenizers`` (by
    default the one that TOKENIZER_DIR names).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
