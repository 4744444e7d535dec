"""Prepare a training corpus: drop toxic documents, repeated lines, near copies and benchmark leaks, then tokenize.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last keep the columns of
documents. Every stage's output is written as Parquet and read again by the next one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_dedup, pieces, queries, simhash, toxicity
from tillroll.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely not toxic, by the model of the labelled documents in sf_dir."""
    rows = docs.select(F.struct("*").alias("row"))
    scored = toxicity.score(rows, queries.toxicity_model(spark, sf_dir), text="row.text")
    return scored.where("toxicity.p_toxic < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier place holds; n_chars follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every near-duplicate group the document with the smallest doc_id."""
    groups = simhash.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with its four runner-up segmentations."""
    return pieces.segment_documents(docs, queries.piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; each stage's output goes to the shared checkpoint folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    root = scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{place}")
        docs = spark.read.parquet(f"{root}/{place}")
    return docs
