"""Spelling variants, collocations and set similarity against plain-Python readings, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wifisets.llm import bloom, shingle_join, spelling

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, word string"   # the last three clash with own names


def made_up_rows() -> list[tuple]:
    """Invented texts: misspelt words, near copies, hot phrases, repeated rows, empty, null and long texts."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(3, 9))) for _ in range(150)]
    texts: list[str | None] = [None, "", " \n.", "One", "one two", "Straße Nächte NÄCHTE"]
    for i in range(150):
        body = rnd.choices(words, [1 + 300 // (j + 1) for j in range(150)], k=rnd.randint(3, 80))
        body[1:1] = ["New", "Yorker\tcafé"] if i % 3 else ["rare,", "sign;"]
        if i % 5 == 0:
            at = rnd.randrange(len(body))
            body[at] = body[at][1:] + "x"
        texts.append(" ".join(body))
    for i in range(12):                                         # a group of near copies
        copy = " ".join(texts[40:48]).split(" ")
        copy[5 * i] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [texts[20], texts[20], texts[21].upper(), "tick " * 5000, "y" * 3000, "y" * 3000]
    return [(3 * i % 1000, t, (None, "en", "de")[i % 3], 1, "own", "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("most_bytes", [bloom.MOST_BYTES, 200])
def test_near_words_equal_all_pairs(docs, most_bytes):
    n = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]{3,}", lower(r.text)))
    n = {w: c for w, c in n.items() if c > 1}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    short = [w for w in n if len(w) < 100]
    want = {frozenset((a, b)) for a in short for b in short if a < b and near(a, b)}
    words = spelling.count_words(docs, least_chars=3)
    assert {r.word: r.n for r in words.collect()} == n
    rows = spelling.near_words(words, most_bytes).collect()
    assert len(rows) == len(want) > 10
    assert {frozenset((r.word, r.other)) for r in rows} == want
    assert all((r.n, r.other_n) == (n[r.word], n[r.other]) for r in rows)


def test_roots_follow_forms(spark):
    counts = {"abcdefgh": 200, "abcdefgx": 20, "abcdefyx": 2, "abcdefgz": 20, "unrelated": 5, "abcdefg": 3}
    rows = [(" ".join([w] * c),) for w, c in counts.items()]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {
        "abcdefgh": (None, "abcdefgh", 200, 3, None), "abcdefgx": ("abcdefgh", "abcdefgh", 20, 4, 200),
        "abcdefgz": ("abcdefgh", "abcdefgh", 20, 3, 200), "abcdefyx": ("abcdefgx", "abcdefgh", 2, 1, 20),
        "abcdefg": ("abcdefgh", "abcdefgh", 3, 3, 200), "unrelated": (None, "unrelated", 5, 0, None)}


@pytest.mark.parametrize("held", [shingle_join.HELD, 300])
def test_set_groups_equal_all_pairs(docs, monkeypatch, held):
    monkeypatch.setattr(shingle_join, "HELD", held)
    sets = {}
    for r in docs.collect():
        words = lower(r.text).split()
        sets[r.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if b < a and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = shingle_join.near_duplicate_sets(docs)
    assert {tuple(r) for r in got.collect()} == {(k, len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert sum(group[k] != k for k in group) > 12


def test_rows_that_share_a_key_count_as_one_document(spark):
    rows = [(1, "a b c d"), (1, "e f g h"), (2, "e f g h"), (3, "a b c d"), (None, "a b c d"), (4, None)]
    got = shingle_join.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]
