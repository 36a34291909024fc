"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A page is read as a sequence of blocks, the text between block-level tags. Each
block is described by its tag path (element names with their class and id
words) and by its words, both hashed into vectors. A bidirectional LSTM reads
the sequence, so a block's label depends on all blocks before and after it, and
the blocks labelled as main text are joined.

The network is trained on the pages themselves. Pages that mark their parts
plainly (``article``, ``nav``, ``footer``, a class such as ``sidebar``) supply
the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh3_64_digest as xxh64_digest

from wifisets.llm.words import Remembered

#: At most so many pages are used for training; they are chosen by a hash of the key.
TRAINING_PAGES = 500
PASSES = 15
PATH_WIDTH, WORD_WIDTH, HIDDEN = 32, 16, 24
WIDTH = PATH_WIDTH + WORD_WIDTH + 6
PAGES_AT_ONCE = 256

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = set("script style noscript template title svg iframe object select textarea button".split())
MAIN = set("article main".split())
ASIDE = set("nav header footer aside form menu dialog".split())
#: Words in class, id and role that mark parts other than the article, and the article. They are guesses: a page
#: with a sidebar may say so on the element that holds everything.
ASIDE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice "
                  "popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored "
                  "subscribe toolbar widget".split())
MAIN_WORDS = set("article content entry main post story".split())
#: Whole names that leave no doubt. Inside an article only these mark a part as foreign.
ASIDE_NAMES = set("ad ads advert advertisement adverts comments comments-area comment-list commentlist comment-respond "
                  "disqus_thread newsletter-signup related-posts share share-buttons share-links sharedaddy sharing "
                  "social-links social-share".split())
#: Mark of a part that is foreign without doubt, articles in it included; callers see -1.
FOREIGN = -2

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _mark(tag: str, attributes: str, outer: int) -> int:
    """1 if an element marks the article, -1 or FOREIGN if it marks another part, else what its parent has."""
    if outer == FOREIGN or tag in ("html", "body"):
        return outer
    if tag in MAIN:
        return 1
    names = {n for found in NAMES.findall(attributes) for n in "".join(found).lower().split()} if "=" in attributes else set()
    if names & ASIDE_NAMES or tag in ASIDE and tag not in ("header", "form"):
        return FOREIGN
    if outer == 1:
        return -1 if tag == "form" else 1
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    if words & ASIDE_WORDS or tag in ASIDE:
        return -1
    return 1 if words & MAIN_WORDS and outer != -1 else outer


def blocks_of(html: str | None) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """(text, characters in links, mark, tag path) of each block with text, in page order."""
    html = html or ""
    blocks: list[tuple[str, int, int, tuple[str, ...]]] = []
    stack: list[tuple[str, int]] = []
    parts: list[str] = []
    at = linked = 0
    in_link = False

    def close() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((text, linked, max(-1, stack[-1][1]) if stack else 0, tuple(t for t, _ in stack)))
        parts, linked = [], 0

    while found := TAG.search(html, at):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SILENT:
            if not ending and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            in_link = not ending if tag == "a" else in_link
            if tag in ("br", "img"):
                parts.append(" ")
            continue
        close()
        if ending:
            if any(tag == t for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "tr", "td", "th", "dt", "dd")):
                stack.pop()
            stack.append((tag, _mark(tag, attributes, stack[-1][1] if stack else 0)))
    parts.append(html[at:])
    close()
    return blocks


def _signs(token: str) -> np.ndarray:
    """A fixed vector of +1 and -1 for a token."""
    bits = np.unpackbits(np.frombuffer(xxh64_digest(token.encode()), np.uint8))
    return bits[:PATH_WIDTH].astype(np.float32) * 2 - 1


WORD_TABLE = np.random.default_rng(0).standard_normal((4096, WORD_WIDTH)).astype(np.float32)


def vectors(blocks: list[tuple], signs: Remembered, words: Remembered, hide_marks: bool = False) -> np.ndarray:
    """One input row for each block of a page: hashed tag path, hashed words, mark, links, length and place."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    split = [b[0].split() for b in blocks]
    own = np.fromiter((words[w] for ws in split for w in ws), np.int64)
    counts = np.array([len(ws) for ws in split])
    out[:, PATH_WIDTH:-6] = np.add.reduceat(WORD_TABLE[own], np.cumsum(counts) - counts) / np.sqrt(counts)[:, None]
    for i, (text, linked, mark, path) in enumerate(blocks):
        tags = ["div" if t in ASIDE or t in MAIN else t for t in path] if hide_marks else path
        out[i, :PATH_WIDTH] = signs[tags[-1] if tags else ""] + signs["/".join(tags[-3:])]
        shown = 0 if hide_marks else mark
        out[i, -6:] = (shown == 1, shown == -1, min(1.0, linked / len(text)), np.log1p(len(text)) / 5,
                       i / len(blocks), 1.0)
    return out


def new_network(seed: int = 0) -> dict[str, np.ndarray]:
    """Weights of both directions; the output starts at zero, so an untrained network keeps every block."""
    random = np.random.default_rng(seed)
    net = {"out": np.zeros(2 * HIDDEN + 1, np.float32)}
    for way in ("forth", "back"):
        net[way] = (random.standard_normal((WIDTH + HIDDEN, 4 * HIDDEN)) / np.sqrt(WIDTH + HIDDEN)).astype(np.float32)
    return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(weights: np.ndarray, x: np.ndarray, there: np.ndarray, steps: range) -> tuple[np.ndarray, list]:
    """States after each step over (step, page, input); pages that have ended keep their state."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in steps:
        joined = np.concatenate([x[t], h], axis=1)
        gates = joined @ weights
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN] + np.repeat([0, 1, 0], HIDDEN)), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        on = there[t][:, None]
        before, c = c, np.where(on, f * c + i * g, c)
        h = np.where(on, o * np.tanh(c), h)
        trace.append((t, joined, i, f, o, g, before, c, on))
        states[t] = h
    return states, trace


def _lstm_gradient(weights: np.ndarray, trace: list, wanted: np.ndarray) -> np.ndarray:
    """Gradient of the weights, given that of every state."""
    total, dh, dc = np.zeros_like(weights), 0.0, 0.0
    for t, joined, i, f, o, g, before, c, on in reversed(trace):
        dh = dh + wanted[t]
        tanh = np.tanh(c)
        inner = np.where(on, dc + dh * o * (1 - tanh ** 2), 0)
        gates = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f),
                                np.where(on, dh * tanh * o * (1 - o), 0), inner * i * (1 - g ** 2)], axis=1)
        total += joined.T @ gates
        dh = np.where(on, (gates @ weights.T)[:, -HIDDEN:], dh)
        dc = np.where(on, inner * f, dc)
    return total


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(len(p) for p in pages)
    x = np.zeros((longest, len(pages), WIDTH), np.float32)
    there = np.zeros((longest, len(pages)), bool)
    for i, p in enumerate(pages):
        x[:len(p), i], there[:len(p), i] = p, True
    return x, there


def _both_ways(net: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list, list]:
    forth, one = _lstm(net["forth"], x, there, range(len(x)))
    back, two = _lstm(net["back"], x, there, range(len(x) - 1, -1, -1))
    return np.concatenate([forth, back, np.ones((*x.shape[:2], 1), np.float32)], axis=2), one, two


def train(pages: list[str | None], passes: int = PASSES, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit the network to the blocks of pages that mark their article.

    Each page is shown four times: as it is; without its marks and with plain
    ``div`` elements in place of telling ones, so that words, paths and neighbours
    have to do; with texts, marks and paths dealt anew among its blocks, so that a
    mark counts wherever it stands; and with some blocks of the article put into
    an ``aside`` within it, which makes them foreign.
    """
    net, signs, words = new_network(), Remembered(_signs), _word_numbers()
    random, done, rows = np.random.default_rng(1), 0, []
    for blocks in map(blocks_of, pages):
        if any(b[2] == 1 for b in blocks):
            label = np.array([b[2] == 1 for b in blocks], np.float32)
            rows += [(vectors(blocks, signs, words, hide), label) for hide in (False, True)]
            texts, marks, paths = (random.permutation(len(blocks)) for _ in range(3))
            mixed = [(*blocks[t][:2], blocks[m][2], blocks[p][3]) for t, m, p in zip(texts, marks, paths)]
            rows.append((vectors(mixed, signs, words), label[marks]))
            moved = (label == 1) & (random.random(len(blocks)) < 0.2)
            nested = [(*b[:2], -1, (*b[3][:-1], "aside", *b[3][-1:])) if m else b for b, m in zip(blocks, moved)]
            rows.append((vectors(nested, signs, words), label * ~moved))
    rows.sort(key=lambda r: len(r[1]))
    parts = [rows[i:i + 32] for i in range(0, len(rows), 32)]
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for _ in range(passes):
        for p in random.permutation(len(parts)):
            done += 1
            x, there = _padded([r[0] for r in parts[p]])
            labels = np.zeros(there.shape, np.float32)
            for i, (_, label) in enumerate(parts[p]):
                labels[:len(label), i] = label
            states, one, two = _both_ways(net, x, there)
            error = np.where(there, _sigmoid(states @ net["out"]) - labels, 0) / there.sum()
            to_states = error[:, :, None] * net["out"]
            gradient = {"out": (error[:, :, None] * states).sum((0, 1)),
                        "forth": _lstm_gradient(net["forth"], one, to_states[:, :, :HIDDEN]),
                        "back": _lstm_gradient(net["back"], two, to_states[:, :, HIDDEN:2 * HIDDEN])}
            for k, g in gradient.items():                # Adam
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                net[k] = (net[k] - rate * first[k] / (1 - 0.9 ** done)
                          / (np.sqrt(second[k] / (1 - 0.999 ** done)) + 1e-8)).astype(np.float32)
    return net


def _word_numbers() -> Remembered:
    return Remembered(lambda word: xxh32_intdigest(word.encode()) % len(WORD_TABLE), limit=500_000)


def main_texts(pages: list[str | None], net: dict[str, np.ndarray], signs: Remembered, words: Remembered) -> list[str]:
    """Main text of each page: its blocks labelled so, one a line."""
    out = [""] * len(pages)
    read = [(i, blocks) for i, html in enumerate(pages) if (blocks := blocks_of(html))]
    read.sort(key=lambda r: len(r[1]))
    for start in range(0, len(read), PAGES_AT_ONCE):
        part = read[start:start + PAGES_AT_ONCE]
        x, there = _padded([vectors(blocks, signs, words) for _, blocks in part])
        keep = _both_ways(net, x, there)[0] @ net["out"] >= 0
        for column, (i, blocks) in enumerate(part):
            out[i] = "\n".join(b[0] for b, k in zip(blocks, keep[:, column].tolist()) if k)
    return out


def fit(pages: DataFrame, key: str = "page_id", html: str = "html", max_pages: int = TRAINING_PAGES) -> dict[str, np.ndarray]:
    """Train on the pages, or on ``max_pages`` of them chosen by a hash of the key."""
    chosen = pages.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(max_pages)
    rows = pages.select(key, html).join(F.broadcast(chosen), key).toPandas()
    return train(rows.sort_values([key, html], kind="stable")[html].tolist())


def extract_main_text(pages: DataFrame, net: dict[str, np.ndarray], html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``; empty for a null or empty page.

    White space inside a block, line breaks included, becomes one space; blocks
    are joined by line feeds.
    """
    shared = pages.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        signs, words = Remembered(_signs), _word_numbers()
        for batch in batches:
            yield pd.Series(main_texts(batch.tolist(), shared.value, signs, words), dtype=object)

    return pages.withColumn(name, extracted(F.col(html)))


def page_texts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``, by a network trained on a bounded number of them."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, fit(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
