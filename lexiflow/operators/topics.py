"""Probabilistic latent semantic analysis (PLSA) fitted by EM on a sparse count table.

The model has k topics: p(z|d) per document and p(t|z) per term.  Both are
kept as k-length arrays (one row per document, one row per term), and a round
goes over the (document, term, count) postings block by block:

* E-step, per (d, t): r_z = p(z|d) p(t|z) / sum_z p(z|d) p(t|z);
* M-step: p(z|d) is proportional to sum_t n(d,t) r_z, and p(t|z) is
  proportional to sum_d n(d,t) r_z, normalised over terms for each topic.

The start is repeatable: weights come from a hash of (id, topic).  Both tables
are stored every round, so the plan never holds more than one round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.postings import Postings, scaled, summed, sums
from lexiflow.session import stored


def _seeded(key: str, k: int) -> Column:
    raw = F.array(*[(F.abs(F.xxhash64(F.col(key), F.lit(z))) % 1000 + 1).cast("double") for z in range(k)])
    total = F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(raw, lambda x: x / total)


def _shared_out(at_item, at_term, n, of_terms, of_items):
    """Both steps for one block: new topics of its documents, and what it adds to those of its terms."""
    k = of_terms.shape[1]
    total = np.zeros(len(n))
    for z in range(k):
        total += of_items[at_item, z] * of_terms[at_term, z]
    share = np.divide(n, total, out=np.zeros(len(n)), where=total > 0)
    docs, terms = np.zeros_like(of_items), np.zeros_like(of_terms)
    for z in range(k):
        own = share * of_items[at_item, z] * of_terms[at_term, z]
        docs[:, z], terms[:, z] = sums(at_item, own, len(docs)), sums(at_term, own, len(terms))
    length = docs.sum(axis=1, keepdims=True)
    return np.divide(docs, length, out=np.zeros_like(docs), where=length > 0), terms


def fit_plsa(counts: DataFrame, k: int, rounds: int = 10, item: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Returns (doc_topics[item, topics: array<double>], term_topics[term, weights: array<double>]).

    ``weights[z]`` of a term is p(term | topic z).
    """
    postings = Postings(counts.select(item, "term", F.col("term_count").alias("weight")), item)
    docs = postings.items.select("number", _seeded(item, k).alias("values"))
    terms = _term_weights(postings.terms.select("number", _seeded("term", k).alias("values")), k)
    for _ in range(rounds):
        found = stored(postings.each_block(_shared_out, k, terms, docs), "topics")
        docs = found.where("of_item").select("number", "values")
        terms = _term_weights(stored(summed(found, k), "topic-terms"), k)
    postings.close()
    return (docs.join(postings.items, "number").select(item, F.col("values").alias("topics")),
            terms.join(postings.terms, "number").select("term", F.col("values").alias("weights")))


def _term_weights(term_sums: DataFrame, k: int) -> DataFrame:
    """Normalises each topic's column of term weights to sum to 1 (k totals)."""
    totals = term_sums.agg(*[F.sum(F.col("values")[z]) for z in range(k)]).first()
    return scaled(term_sums, [total or 0.0 for total in totals])
