"""Every stage of the corpus pipeline, and all of them in turn, on made-up rows and the small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.conftest import tables
from wifisets.llm import ( pieces, quality,
                          )

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)], SCHEMA)


def kept(rows):
    return sorted(r.doc_id for r in rows.collect())


def test_poor_texts_go(spark, scratch):
    good, poor = "the river runs past quiet fields toward the old town", "buy now click here win free prize cash"
    texts = [f"{(good, poor)[i % 2]} {i} {(good, poor)[i % 2]}" for i in range(200)]
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(spark, texts)
    got = corpus_pipeline.drop_poor_texts(spark, docs, scratch)
    assert got.columns == docs.columns and kept(got) == list(range(0, 200, 2))


def test_one_of_each_group_of_copies_stays(spark, scratch):
    texts = ["a first text of some words", "another one with other words"] * 3 + ["a last one"]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), scratch)) == [0, 1, 6]


def test_repeated_passages_go_and_line_breaks_stay(spark, scratch):
    passage = " ".join(f"w{i}" for i in range(60))
    got = corpus_pipeline.cut_repeated_passages(spark, documents(spark, [passage, f"one\ntwo\n{passage}\nthree", passage, ""]), scratch)
    assert sorted((r.doc_id, r.text, r.n_chars) for r in got.collect()) == [(0, passage, len(passage)), (1, "one\ntwo\nthree", 13), (3, "", 0)]


def test_documents_with_benchmark_items_go(spark, scratch):
    item = "which of these four rivers is the longest one in the whole country"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, [f"x {item} y", "clean", item.upper()]), scratch)) == [1]


def test_all_stages_in_turn(spark):
    folder = tables("sf0.001")
    rows = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert rows.columns == [*docs.columns, "piece_ids"]
    assert 0 < rows.count() < docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality classifier"
