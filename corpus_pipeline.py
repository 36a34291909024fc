"""Cleans a document table for language-model training and encodes it.

Each stage takes (spark, docs, tables_dir), works on all that the stage before
it kept, and returns a DataFrame; ``run`` writes every result to the shared
folder and reads it back for the next stage, so a lost executor never repeats
more than one stage. All stages but the last return the columns of
``documents``. The tables ``labels`` (quality marks) and ``benchmark``
(passages to keep out) lie beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifisets.llm import decontamination, pieces, quality, simhash, substring_dedup
from wifisets.session import fresh_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~quality.held_out("doc_id"))
    weights = quality.fit(docs, labels)
    return docs.where(quality.score_of(F.col("text"), weights, spark) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; those with nothing left go."""
    cut = substring_dedup.remove_repeated_passages(docs, as_written=True)
    sizes = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", F.col("kept")).withColumns(sizes).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark passage."""
    leaks = decontamination.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids (``piece_ids``), for the model in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return pieces.encode_documents(docs, f.read()).drop("decoded")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the encoded documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-stage-{number + 1}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
