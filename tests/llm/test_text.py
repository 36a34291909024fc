"""Encoding, scoring, extraction and URL rules: round trips, library results and held-out accuracy on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from wifisets.llm import html_text, pieces, pseudo_likelihood, quality, token_files, url_filter

ODD = [None, "", " ", "\n\n", "a  b ", " lead", "tab\there\r\n", "naïve 執 𝄞", "nb\xa0sp", "<|endoftext|> it's 12.5%", "▁", "aaaa" * 900]


def made_up_texts(n: int = 300) -> list[str | None]:
    rnd = random.Random(4)
    parts = ["the", "in", "er", "a", " ", "  ", "\n", "é", "執", "!", "'s", "▁", "1", "\t", " the", "ing "]
    return ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 80))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    import sentencepiece
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made_up_texts())], "doc_id long, text string, decoded int")
    rows = pieces.encode_documents(docs, model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.text or "")
        assert r.piece_ids == ids and r.decoded == library.decode(ids)


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        source = f.read()
    library = Tokenizer.from_str(source)
    marked = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n y", "<|endoftext| >"]
    assert 50256 in library.encode(marked[0]).ids
    texts = {i * i - 50: t for i, t in enumerate(made_up_texts() + marked)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/ids", source, end_id=2)
    rows = {r.key: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for key in sorted(texts):
        ids = np.array(library.encode(texts[key] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = spark.read.parquet(f"{scratch}/ids").first().asDict()
    assert token_files.lookup(shard, np.array([987654321]))[0] is None
    with pytest.raises(Exception, match="without a key"):
        token_files.write_token_files(spark.createDataFrame([(None, "a")], "doc_id long, text string"), f"{scratch}/no", source, 2)


def test_slots_are_a_permutation():
    keys = np.random.default_rng(0).integers(-1 << 60, 1 << 60, 5000)
    slots = token_files.slots_of(keys, token_files.build_seeds(keys), len(keys))
    assert sorted(slots.tolist()) == list(range(5000))


def test_quality_is_learnt_and_holds_on_unseen_rows(spark):
    rnd = random.Random(6)
    good, bad = [f"word{i}" for i in range(200)], ["###", "buy", "now!!", "$$$"]
    rows = [(i, " ".join(rnd.choices(good + bad * (40 if i % 3 == 0 else 0), k=60)), int(i % 3 != 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400] + [(1, None)], "doc_id long, quality int")
    from pyspark.sql import functions as F
    scored = docs.select("doc_id", quality.score_of(F.col("text"), quality.fit(docs, labels), spark).alias("score")).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    assert np.mean([(scores[i] >= quality.THRESHOLD) == label for i, _, label in rows[400:]]) > 0.97
    none = quality.fit(docs, labels.limit(0))
    assert quality.score("any", none, quality._hashes()) == 0.5


PAGE = ("<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Title &amp; {0}</h1><p>First <b>bold</b>\n text {0}."
        "<p>Second&nbsp;text<br>here.</p></article><div class='{1}'>Other words {0}</div><footer>&copy; us</footer></body></html>")


def test_main_text_of_pages(spark):
    kinds = ["sidebar", "ad", "comments", "cookie-notice"]
    rows = [(i, PAGE.format(f"part {i}", kinds[i % 4])) for i in range(200)] + [(900, None), (901, ""), (902, "<p")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages, html_text.fit(pages)).collect()}
    assert all(texts[i] == f"Title & part {i}\nFirst bold text part {i}.\nSecond text here." for i in range(200))
    assert texts[900] == texts[901] == ""


def test_main_text_without_telling_elements(spark):
    telling = [(i, PAGE.format(f"part {i}", "sidebar")) for i in range(200)]
    net = html_text.fit(spark.createDataFrame(telling, "page_id long, html string"))
    plain = re.sub(r"<(/?)(?:nav|article|footer)>", r"<\1div>", PAGE).replace(" class='{1}'", "").format("new")
    inner = PAGE.format("new", "ad").replace("<p>Second", "<aside><p>Read this {0} too</p></aside><p>Second")
    pages = spark.createDataFrame([(1, plain), (2, inner)], "page_id long, html string")
    texts = {r.text for r in html_text.extract_main_text(pages, net).collect()}
    assert texts == {"Title & new\nFirst bold text new.\nSecond text here."}


def test_marks_of_common_blog_markup():
    page = ("<body class='single has-sidebar'><div class='content-sidebar-wrap'><article class='post tag-social category-share'>"
            "<header class='entry-header'><h1>Heading</h1></header><div class='entry-content'><p class='social-history'>Text</p>"
            "<div class='share-buttons'>Send</div><div class='ad'>Buy</div></div></article>"
            "<section id=comments class='comments-area'><article class='comment-body'>Reply</article></section></div>"
            "<div class='widget-area'>Recent</div></body>")
    assert {b[0]: b[2] for b in html_text.blocks_of(page)} == {
        "Heading": 1, "Text": 1, "Send": -1, "Buy": -1, "Reply": -1, "Recent": -1}


def test_network_gradient_is_right():
    rnd = np.random.default_rng(0)
    x = rnd.standard_normal((4, 2, html_text.WIDTH)).astype(np.float32)
    there = np.array([[1, 1], [1, 1], [1, 1], [1, 0]], bool)
    w = html_text.new_network()["forth"].astype(np.float64)
    goal = rnd.standard_normal((4, 2, html_text.HIDDEN))
    states, trace = html_text._lstm(w, x, there, range(4))
    gradient = html_text._lstm_gradient(w, trace, goal)
    for at in [(0, 0), (5, 30), (60, 50), (70, 90)]:
        moved = w.copy()
        moved[at] += 1e-2
        up = (html_text._lstm(moved, x, there, range(4))[0] * goal).sum()
        moved[at] -= 2e-2
        down = (html_text._lstm(moved, x, there, range(4))[0] * goal).sum()
        assert abs((up - down) / 2e-2 - gradient[at]) < 2e-2


def test_expected_words_score_higher(spark):
    rnd = random.Random(8)
    line = "a b c d e f g h".split()
    docs = [(i, " ".join(line * 20)) for i in range(150)]
    shuffled = [(1000 + i, " ".join(rnd.sample(line * 20, 160))) for i in range(10)]
    df = spark.createDataFrame(docs + shuffled + [(2000, None), (2001, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudo_likelihood.score_documents(df).collect()}
    assert min(rows[i].per_word for i, _ in docs) > max(rows[i].per_word for i, _ in shuffled)
    assert rows[2000].log_likelihood == 0 and rows[2001].per_word is None


def test_context_decides_between_equally_frequent_words(spark):
    rnd = random.Random(9)
    pairs = [(f"left{i}", f"right{i}") for i in range(300)]

    def text(swapped: bool) -> str:
        chosen = rnd.sample(pairs, 100)
        seconds = [b for _, b in chosen]
        return " ".join(f"{a} {b}" for (a, _), b in zip(chosen, seconds[1:] + seconds[:1] if swapped else seconds))

    rows = [(i, text(i >= 1000)) for i in [*range(900), *range(1000, 1020)]]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scores = {r.doc_id: r.per_word for r in pseudo_likelihood.score_documents(df).collect()}
    assert np.mean([scores[i] for i in range(900)]) > np.mean([scores[i] for i in range(1000, 1020)]) + 0.5
    assert max(scores.values()) < 0


def test_every_distinct_word_is_counted(spark):
    rows = [(i, " ".join(["often"] * 50 + [f"w{i}x{j}" for j in range(1000)])) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pseudo_likelihood.write_chunks(df, path := pseudo_likelihood.fresh_dir(spark, "chunks"), "doc_id", "text")
    words = spark.read.parquet(path).selectExpr("inline(words)").groupBy("word").sum("n").collect()
    assert len(words) == 100_001 and {r[1] for r in words} == {1, 5000}


def test_url_rules(spark):
    urls = [None, "no scheme", "http://Example.org/es/x?q", "https://a.example.org/en/12#t", "http://x.org", "http://x.org/",
            "http://com/de/", "http://b.com/fr/?u=http://c.org/", "http://notexample.org/es/", "http://x.net/de/"]
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(u, "own") for u in urls + urls[:2]], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        urls[2]: ("example.org", "/es/x", "example.org/es/", "block"),
        urls[3]: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        urls[4]: ("x.org", "", None, "allow"), urls[5]: ("x.org", "/", "org/", "allow"),
        urls[6]: ("com", "/de/", "com/de/", "block"), urls[7]: ("b.com", "/fr/", "com/fr/", "allow"),
        urls[8]: ("notexample.org", "/es/", "org/", "allow"), urls[9]: ("x.net", "/de/", None, "allow")}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
