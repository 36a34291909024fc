"""De-duplication and fingerprints against plain-Python readings of their definitions, on made-up texts."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from wifisets.llm import decontamination, minhash_fingerprints, simhash, substring_dedup

SCHEMA = "doc_id long, text string, fingerprint string"      # the last clashes with an operator's own name


def made_up_texts() -> list[str | None]:
    """Invented texts: shared passages, copies, near copies, repeats, empty, null and long ones."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rnd.choices(words, k=60)
    texts: list[str | None] = [None, "", " \n", "one", "one two"]
    for i in range(60):
        body = rnd.choices(words, k=rnd.randint(5, 150))
        at = rnd.randint(0, len(body))
        texts.append(" ".join(body[:at] + (passage[i % 9:] if i % 3 else []) + body[at:]))
    near = texts[20].split()
    near[3] = "changed"
    return [*texts, *texts[10:14], texts[10], " ".join(near), "tick " * 3000, "tick " * 2000, "x" * 20000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 1000, t, "own") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("most_blocks", [500, 1])
def test_removed_words_equal_brute_force(docs, monkeypatch, most_blocks):
    monkeypatch.setattr(substring_dedup.earlier_windows, "__defaults__", (50, 20, most_blocks))
    seen: dict[tuple, int] = {}
    want = {}
    for key, text in sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect() if r.text is not None):
        words = text.split()
        stays = [True] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), key) < key:
                stays[i:i + 50] = [False] * 50
        want[key] = " ".join(w for w, s in zip(words, stays) if s)
    got = substring_dedup.remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "kept", "n_words", "n_removed"]
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == docs.count()
    assert {k: rows[k].kept for k in want} == want
    assert any(r.n_removed for r in rows.values())


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: simple_fingerprint(r.text) for r in docs.select("doc_id", "text").collect()}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {r.doc_id: r.component_id for r in rows} == group


def test_links_span_chains_within_a_key():
    import numpy as np
    far = 0b1111111 << 40
    values = np.array([0, 0b111, 0b111111, far, 0b1111], np.int64)
    a, b = simhash.spanning_links(np.zeros(5, np.int64), values, 3)
    assert len(a) == 3 and far not in {*a.tolist(), *b.tolist()}


def test_fingerprints_tell_likeness(spark):
    rnd = random.Random(1)
    words = [f"v{i}" for i in range(5000)]
    base = rnd.choices(words, k=1200)
    cases = [(" ".join(base), " ".join(base[n:] + rnd.choices(words, k=n)), (1200 - n - 4) / (1200 + n - 4))
             for n in (0, 100, 400, 1000)] + [("", "", 1.0), ("", "a b", 0.0), ("a b", "a c", 0.0)]
    from pyspark.sql import functions as F
    df = spark.createDataFrame(cases, "a string, b string, want double")
    got = df.select("want", minhash_fingerprints.likeness(minhash_fingerprints.fingerprint(F.col("a")),
                                                          minhash_fingerprints.fingerprint(F.col("b"))).alias("got"))
    assert all(abs(r.want - r.got) < 0.13 for r in got.collect())


def test_halves_come_from_the_next_smaller_key(docs):
    rows = {r.doc_id: r for r in minhash_fingerprints.halves_replaced(docs).collect()}
    order = sorted(rows, reverse=True)
    for key, after in zip(order, order[1:] + order[:1]):
        text, other = rows[key].text, rows[after].text
        half = len(text) // 2
        assert rows[key].next == after and rows[key].edited == text[:len(text) - half] + other[:half]


def test_edited_benchmark_passages_are_found(spark):
    rnd = random.Random(3)
    items = [(i, " ".join(rnd.choices([f"word{j}" for j in range(300)], k=40))) for i in range(20)] + [(90, None), (91, "too short")]
    edited = items[3][1].replace("word1", "Wrd1", 5)
    docs = [(1, f"before {items[2][1].upper()}\nafter"), (2, f"x {edited} y"), (3, items[4][1][:150]), (4, None), (5, "too short")]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id int, text string"))
    rows = {(r.doc_id, r.item_id): r.distance for r in found.collect()}
    assert rows.keys() == {(1, 2), (2, 3), (5, 91)} and rows[1, 2] == 0 < rows[2, 3]


def test_least_distance_equals_dynamic_programming():
    rnd = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rnd.choices("abc", k=rnd.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row = _next_row(row, x, b, i)
        assert decontamination.least_distance(a, b) == min(row)


def _next_row(row, x, b, i):
    out = [i]
    for j, y in enumerate(b, 1):
        out.append(min(row[j] + 1, out[-1] + 1, row[j - 1] + (x != y)))
    return out


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_repeated_passages(empty).isEmpty()
    assert simhash.near_duplicate_groups(empty).isEmpty()
    assert minhash_fingerprints.halves_replaced(empty).isEmpty()
    assert decontamination.find_passages(empty, spark.createDataFrame([], "item_id int, text string")).isEmpty()


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote it first"), (2, "art"), (3, " "), (4, None)], "item_id long, text string")
    texts = ["so: who  wrote it first?", "who wrote it firstly", "cart and party", "the ART.", "who wrote it furst", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, decontamination.find_passages(docs, items).collect())) == [(0, 1, 0), (3, 2, 0)]


def test_passages_are_cut_out_of_the_text_as_written(spark):
    passage = "\n".join(f"line{i} of  it" for i in range(20))
    rows = [(1, f"{passage}\n", 1, "a"), (2, f"\tOwn start\n\n{passage}\nown  end", 2, "b"), (3, passage, 3, "c"), (4, None, 4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passage_key long, passage_runs string")
    got = {r.doc_id: (r.kept, r.passage_key) for r in substring_dedup.remove_repeated_passages(docs, as_written=True).collect()}
    assert got == {1: (f"{passage}\n", 1), 2: ("\tOwn start\n\nown  end", 2), 3: ("", 3), 4: ("", 4)}
