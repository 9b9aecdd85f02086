"""Latent topics of the corpus term counts (PLSA with a repeatable start)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import counts, ordering, topics
from lexiflow.plans.inputs import Inputs

# Number of topics, EM rounds and top terms reported per topic.
N_TOPICS = 8
N_ROUNDS = 10
N_TOP_TERMS = 10


def fit(spark: SparkSession, tables_dir: str, k: int = N_TOPICS, rounds: int = N_ROUNDS):
    tc = counts.term_counts(Inputs(spark, tables_dir).corpus)
    return topics.fit_plsa(tc, k, rounds)


def topic_model(spark: SparkSession, tables_dir: str, k: int = N_TOPICS, rounds: int = N_ROUNDS,
                n_terms: int = N_TOP_TERMS) -> DataFrame:
    """Each document's topic mixture, and each topic's top terms, as one table.

    Rows with ``kind = 'document'`` give doc_id, topic and its weight p(topic|doc);
    rows with ``kind = 'term'`` give topic, rank, term and p(term|topic).
    """
    doc_topics, term_topics = fit(spark, tables_dir, k, rounds)
    mixture = doc_topics.select("doc_id", F.posexplode("topics").alias("topic", "weight")).select(
        F.lit("document").alias("kind"), "doc_id", F.col("topic").cast("int"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("term"), "weight")
    per_topic = term_topics.select("term", F.posexplode("weights").alias("topic", "weight"))
    top = ordering.top_k_per_group(per_topic, ["topic"], [F.col("weight").desc(), F.col("term").asc()], n_terms)
    terms = top.select(F.lit("term").alias("kind"), F.lit(None).cast("string").alias("doc_id"),
                       F.col("topic").cast("int"), F.col("rank").cast("int"), "term", "weight")
    return mixture.unionByName(terms)
