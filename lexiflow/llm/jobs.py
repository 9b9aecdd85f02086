"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import (exact_dedup, metric_search, near_dedup, quality, repeated_passages, secret_scan, sequence_packing,
                          source_mix, toxicity, url_rules, vector_codes, web_archive)
from lexiflow.session import run_folder

URL_RULES = (url_rules.UrlRule("block", "net"), url_rules.UrlRule("allow", "example.net", "/en/"),
             url_rules.UrlRule("block", "example.com", "/de/"), url_rules.UrlRule("allow", "org", "/fr/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all documents with the same text up to white space."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).drop("n_points")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document: counts by kind, and the spans with their digest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, run_folder(spark, "secret-ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 50 words and more that an earlier document holds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, directly or over others."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_dedup.near_groups(docs, shingle=2, percent=80).drop("text_hash")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return metric_search.highest_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix takes of each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    drawn = source_mix.draw(docs, weights=(5, 2, 1), share=1.5, most=2.0)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of each page's url."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives that store each payload once, and lists the records read back."""
    folder = run_folder(spark, "warc")
    web_archive.write_archives(_table(spark, tables_dir, "pages").select("page_id", "url", "html"), folder)
    return web_archive.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sequence_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(quality.with_labels(docs, labels.where(~held_out)))
    scored = quality.score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as 16 codebook entries, with what that loses."""
    return vector_codes.compress(_table(spark, tables_dir, "embeddings"))
