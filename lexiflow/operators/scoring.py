"""TF-IDF scoring and the report format of the scoring job.

Scores are ``tf * idf`` with ``tf = term_count / doc_length`` and the
unsmoothed base-10 ``idf = log10(n_docs / doc_freq)``.  No vector normalisation
is applied, absent (document, term) pairs get no row, and a term present in
every document scores 0.  (Spark ML's ``IDF`` smooths with ``ln((N+1)/(df+1))``,
so it is deliberately not used.)

Document lengths and document frequencies are aggregates joined back to the
term counts rather than window functions: a window on ``term`` would put every
row of a very common term into one task, while the join lets adaptive query
execution broadcast the small side or split a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.counts import document_frequencies, document_lengths

# Number pattern of the report's score: at most 8 decimals, rounded half-even,
# no grouping, no exponent, no trailing zeros ("0", "0.5", "0.40137333").
SCORE_PATTERN = "###.########"


def with_tf(df: DataFrame) -> DataFrame:
    """Adds tf = term_count / doc_length (null when the length is 0)."""
    return df.withColumn("tf", F.try_divide(F.col("term_count").cast("double"), F.col("doc_length").cast("double")))


def with_idf(df: DataFrame) -> DataFrame:
    """Adds idf = log10(n_docs / doc_freq), with a doc_freq of 0 treated as 1."""
    return df.withColumn("idf", F.log10(F.col("n_docs").cast("double") / F.greatest(F.col("doc_freq"), F.lit(1))))


def with_tfidf(df: DataFrame) -> DataFrame:
    """Adds tfidf = tf * idf (null with tf)."""
    return df.withColumn("tfidf", F.col("tf") * F.col("idf"))


def check_corpus_size(n_docs: int) -> int:
    """A caller-supplied corpus size must be a positive integer."""
    if isinstance(n_docs, bool) or not isinstance(n_docs, int) or n_docs < 1:
        raise ValueError(f"n_docs must be a positive integer, got {n_docs!r}")
    return n_docs


def with_corpus_size(df: DataFrame, n_docs: int | DataFrame | Column, by: Sequence[str] = ()) -> DataFrame:
    """Adds n_docs: a supplied integer, a one-row table, or a per-group table on ``by``."""
    if isinstance(n_docs, int):
        return df.withColumn("n_docs", F.lit(check_corpus_size(n_docs)).cast("bigint"))
    if isinstance(n_docs, Column):
        return df.withColumn("n_docs", n_docs.cast("bigint"))
    if by:
        return df.join(n_docs.select(*by, "n_docs"), list(by), "inner")
    # One row: a scalar subquery, evaluated once and handed to every task.
    return df.withColumn("n_docs", n_docs.select(F.col("n_docs").cast("bigint")).scalar())


def score_term_counts(counts: DataFrame, n_docs: int | DataFrame | Column,
                      doc_keys: Sequence[str] = ("doc_id",), by: Sequence[str] = ()) -> DataFrame:
    """Full scoring table from term counts.

    ``counts`` has columns *by, *doc_keys, term, term_count with unique
    (by, doc, term) rows.  ``by`` names grouping columns that make separate
    corpora (for example one per collection).  Returns *by, *doc_keys, term,
    term_count, doc_length, doc_freq, n_docs, tf, idf, tfidf.
    """
    if isinstance(n_docs, int):
        check_corpus_size(n_docs)
    doc_cols = [*by, *doc_keys]
    lengths = document_lengths(counts, doc_cols)
    freqs = document_frequencies(counts, by)
    scored = counts.join(lengths, doc_cols, "inner").join(freqs, [*by, "term"], "inner")
    scored = with_corpus_size(scored, n_docs, by)
    scored = with_tfidf(with_idf(with_tf(scored)))
    return scored.select(*doc_cols, "term", "term_count", "doc_length", "doc_freq", "n_docs",
                         "tf", "idf", "tfidf")


def format_score(score: str | Column) -> Column:
    """The report's rendering of a score ('NaN' where the score is undefined)."""
    c = F.col(score) if isinstance(score, str) else score
    return F.coalesce(F.call_function("format_number", c, F.lit(SCORE_PATTERN)), F.lit("NaN"))


def report_line(doc_id: str = "doc_id") -> Column:
    """``term@doc<TAB>[doc_freq/n_docs , term_count/doc_length , score]``."""
    return F.concat(
        F.col("term"), F.lit("@"), F.col(doc_id).cast("string"), F.lit("\t["),
        F.col("doc_freq").cast("string"), F.lit("/"), F.col("n_docs").cast("string"), F.lit(" , "),
        F.col("term_count").cast("string"), F.lit("/"), F.col("doc_length").cast("string"), F.lit(" , "),
        format_score("tfidf"), F.lit("]"))


def term_count_line(doc_id: str = "doc_id") -> Column:
    """Stage-one line: ``term@doc<TAB>count``."""
    return F.concat(F.col("term"), F.lit("@"), F.col(doc_id).cast("string"), F.lit("\t"),
                    F.col("term_count").cast("string"))


def term_freq_line(doc_id: str = "doc_id") -> Column:
    """Stage-two line: ``term@doc<TAB>count/length`` with the fraction unreduced."""
    return F.concat(F.col("term"), F.lit("@"), F.col(doc_id).cast("string"), F.lit("\t"),
                    F.col("term_count").cast("string"), F.lit("/"), F.col("doc_length").cast("string"))


def word_count_line() -> Column:
    """Word-count line: ``word<TAB>n`` (the empty word gives a line starting with the tab)."""
    return F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string"))


def with_document_length(counts: DataFrame, doc_keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Term counts with their document's total kept occurrences attached (as doc_length)."""
    return counts.join(document_lengths(counts, list(doc_keys)), list(doc_keys), "inner")


def with_document_frequency(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows with their term's document frequency attached (as doc_freq; zero counts do not count)."""
    return df.join(document_frequencies(df, by), [*by, "term"], "inner")


def format_report(scores: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The report as (key, value): ``term@doc`` and ``[df/N , count/length , score]``."""
    key = F.concat(F.col("term"), F.lit("@"), F.col(doc_id).cast("string"))
    value = F.concat(F.lit("["), F.col("doc_freq").cast("string"), F.lit("/"), F.col("n_docs").cast("string"),
                     F.lit(" , "), F.col("term_count").cast("string"), F.lit("/"),
                     F.col("doc_length").cast("string"), F.lit(" , "), format_score("tfidf"), F.lit("]"))
    return scores.select(key.alias("key"), value.alias("value"))
