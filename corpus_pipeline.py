"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what its predecessor kept, and each result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lexiflow.llm import exact_dedup, near_dedup, quality, sequence_packing, source_mix
from lexiflow.session import run_folder


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the classifier, learnt from the labelled ones, rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", "quality as label")
    return quality.keep(docs, quality.train(quality.with_labels(docs, labels)))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text up to white space."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80% of its runs of five words."""
    return near_dedup.drop_near_duplicates(docs, shingle=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents by the weights of their sources; a document may come twice."""
    return source_mix.mix(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 4096; each piece comes with its token ids."""
    return sequence_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
