"""Aggregations of the counting jobs: words, counters, term counts, lengths, frequencies.

All of them are plain ``groupBy``/``agg`` plans, so Spark pre-aggregates on the
map side before shuffling: a word or term that makes up a third of all tokens
costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators import tokens as tk


def sum_counts(df: DataFrame, key: str | Sequence[str] = "word", weight: str | None = None,
               out: str = "n") -> DataFrame:
    """Total per key: the number of rows, or the sum of an integer weight column."""
    keys = [key] if isinstance(key, str) else list(key)
    agg = F.count("*") if weight is None else F.sum(F.col(weight).cast("bigint"))
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(out))


def word_counts(lines: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """The word-count job: occurrences of every cleaned word (the empty word too)."""
    occurrences = tk.words(lines.select(*by, text), text)
    return sum_counts(occurrences, [*by, "word"])


def token_counters(lines: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Tokens the cleaning left unchanged and tokens it modified (case changes count)."""
    tokens = tk.normalize_tokens(
        lines.select(*by, F.explode(tk.tx.tokens(text)).alias("token")))
    aggs = [F.count_if(~F.col("modified")).cast("bigint").alias("unchanged"),
            F.count_if(F.col("modified")).cast("bigint").alias("modified")]
    return tokens.groupBy(*by).agg(*aggs) if by else tokens.agg(*aggs)


def term_counts(corpus: DataFrame, text: str = "text", doc_keys: Sequence[str] = ("doc_id",),
                **term_rules) -> DataFrame:
    """Occurrences of each kept term in each document: *doc_keys, term, term_count.

    Rows with a null key are dropped here, explicitly: the scoring joins would
    otherwise infer that filter on one branch only, and the differing branches
    would stop Spark from reusing this aggregate's shuffle (tokenising the
    corpus once per branch instead of once).
    """
    keys = [*doc_keys, "term"]
    terms = tk.kept_terms(corpus.select(*doc_keys, text), text, **term_rules)
    for k in keys:
        terms = terms.where(F.col(k).isNotNull())
    return sum_counts(terms, keys, out="term_count")


def document_lengths(counts: DataFrame, doc_keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Kept term occurrences per document (documents with no kept term have no row)."""
    return counts.groupBy(*doc_keys).agg(F.sum("term_count").cast("bigint").alias("doc_length"))


def document_frequencies(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Documents with a positive count of each term.

    (doc, term) pairs are unique after counting, so this is a count, not a
    distinct count: one long of state per term.
    """
    return counts.groupBy(*by, "term").agg(
        F.count_if(F.col("term_count") > 0).cast("bigint").alias("doc_freq"))
