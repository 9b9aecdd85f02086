"""Term-counting and TF-IDF jobs over the corpus tables.

Terms are maximal runs of ASCII letters, digits and '_' in a line, lowercased,
kept when they start with a letter, hold only letters and digits, have at least
three characters and are not stop words.  The corpus size counts every document
of the listing, empty ones and those without a kept term included, so it is
taken from the listing before any tokenising.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions import text as tx
from lexiflow.operators import counts, ordering, scoring
from lexiflow.operators import tokens as tk
from lexiflow.plans import corpus_sql as q
from lexiflow.plans.inputs import Inputs
from lexiflow.sources import corpus as cp


def _term_counts(t: Inputs) -> DataFrame:
    return counts.term_counts(t.corpus)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each kept term in each document."""
    return _term_counts(Inputs(spark, tables_dir))


TERM_COUNTS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + "SELECT * FROM term_counts"


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept term occurrences of each document that has at least one."""
    return counts.document_lengths(term_counts(spark, tables_dir))


DOCUMENT_LENGTHS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + \
    "SELECT doc_id, sum(term_count)::BIGINT AS doc_length FROM term_counts GROUP BY doc_id"


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents each kept term occurs in."""
    return counts.document_frequencies(term_counts(spark, tables_dir))


DOCUMENT_FREQUENCIES_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + \
    "SELECT term, count(*)::BIGINT AS doc_freq FROM term_counts GROUP BY term"


def term_freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts with their document's length and the term's share tf."""
    tc = term_counts(spark, tables_dir)
    joined = tc.join(counts.document_lengths(tc), "doc_id")
    return scoring.with_tf(joined).select("doc_id", "term", "term_count", "doc_length", "tf")


TERM_FREQS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS, q.SCORES) + \
    "SELECT doc_id, term, term_count, doc_length, term_count / doc_length AS tf FROM scores"


def idf_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept term's document frequency and unsmoothed base-10 idf."""
    t = Inputs(spark, tables_dir)
    df = scoring.with_corpus_size(counts.document_frequencies(_term_counts(t)), t.corpus_size)
    return scoring.with_idf(df).select("term", "doc_freq", "n_docs", "idf")


IDF_BY_TERM_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + \
    "SELECT term, count(*)::BIGINT AS doc_freq, " + q.CORPUS_SIZE + "::BIGINT AS n_docs, " \
    "log10(" + q.CORPUS_SIZE + " / count(*)) AS idf FROM term_counts GROUP BY term"


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end scoring job: every (document, kept term) pair with its TF-IDF."""
    t = Inputs(spark, tables_dir)
    return scoring.score_term_counts(_term_counts(t), t.corpus_size)


TFIDF_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS, q.SCORES) + r"""
SELECT doc_id, term, term_count, doc_length, doc_freq, n_docs, term_count / doc_length AS tf,
       log10(n_docs / doc_freq) AS idf, (term_count / doc_length) * log10(n_docs / doc_freq) AS tfidf
FROM scores
"""


def tfidf_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job's report lines, numbered by term then document (bytes)."""
    # Lines are made after sorting: they are longer than the columns they come from.
    line = scoring.report_line().alias("line")
    return ordering.with_global_position(tfidf(spark, tables_dir), ["term", "doc_id"], keep=[line]).select("position", "line")


TFIDF_REPORT_SQL = r"""
SELECT row_number() OVER (ORDER BY term, doc_id)::BIGINT AS position,
       term || '@' || doc_id || chr(9) || '[' || doc_freq || '/' || n_docs || ' , ' || term_count || '/'
       || doc_length || ' , ' || rtrim(rtrim(printf('%.8f', tfidf), '0'), '.') || ']' AS line
FROM (""" + TFIDF_SQL + ")"


def tfidf_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job over a generic documents table, one document per doc_id."""
    docs = cp.documents_corpus(Inputs(spark, tables_dir).table("documents"))
    n_docs = docs.agg(F.count_distinct("doc_id").alias("n_docs"))
    return scoring.score_term_counts(counts.term_counts(docs), n_docs)


TFIDF_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_]+'))) AS term
  FROM documents WHERE doc_id IS NOT NULL
), term_counts AS (
  SELECT doc_id, term, count(*)::BIGINT AS term_count FROM terms
  WHERE regexp_full_match(term, '[a-z][a-z0-9]{2,}') AND term NOT IN (""" + q.STOP_LIST + r""")
  GROUP BY doc_id, term
), scores AS (
  SELECT *, sum(term_count) OVER (PARTITION BY doc_id)::BIGINT AS doc_length,
         count(*) OVER (PARTITION BY term)::BIGINT AS doc_freq,
         (SELECT count(DISTINCT doc_id) FROM documents)::BIGINT AS n_docs
  FROM term_counts
)
SELECT doc_id, term, term_count, doc_length, doc_freq, n_docs, term_count / doc_length AS tf,
       log10(n_docs / doc_freq) AS idf, (term_count / doc_length) * log10(n_docs / doc_freq) AS tfidf
FROM scores
"""


def tfidf_fixed_corpus_size(spark: SparkSession, tables_dir: str, n_docs: int = 1_000_000) -> DataFrame:
    """Scores with a caller-supplied corpus size (checked before any row is produced)."""
    scoring.check_corpus_size(n_docs)
    return scoring.score_term_counts(term_counts(spark, tables_dir), n_docs)


TFIDF_FIXED_CORPUS_SIZE_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS, q.SCORES) + r"""
SELECT doc_id, term, term_count, doc_length, doc_freq, 1000000::BIGINT AS n_docs, term_count / doc_length AS tf,
       log10(1000000 / doc_freq) AS idf, (term_count / doc_length) * log10(1000000 / doc_freq) AS tfidf
FROM scores
"""


def tfidf_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with each collection treated as its own corpus."""
    t = Inputs(spark, tables_dir)
    tc = counts.term_counts(t.corpus_by_collection, doc_keys=("collection", "doc_id"))
    sizes = (cp.document_entries(t.files).groupBy("collection")
             .agg(F.count_distinct("doc_id").cast("bigint").alias("n_docs")))
    scored = scoring.score_term_counts(tc, sizes, doc_keys=("doc_id",), by=("collection",))
    return scored.select("collection", "doc_id", "term", "term_count", "doc_length", "doc_freq", "n_docs", "tfidf")


TFIDF_PER_COLLECTION_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, tc AS (SELECT collection, doc_id, term, count(*)::BIGINT AS term_count FROM terms GROUP BY ALL)
, sizes AS (SELECT collection, count(DISTINCT doc_id)::BIGINT AS n_docs FROM doc_entries GROUP BY collection)
, s AS (
  SELECT tc.*, sum(term_count) OVER (PARTITION BY collection, doc_id)::BIGINT AS doc_length,
         count(*) OVER (PARTITION BY collection, term)::BIGINT AS doc_freq, sizes.n_docs
  FROM tc JOIN sizes USING (collection)
)
SELECT collection, doc_id, term, term_count, doc_length, doc_freq, n_docs,
       (term_count / doc_length) * log10(n_docs / doc_freq) AS tfidf FROM s
"""


def _custom_stop(t: Inputs, list_name: str) -> DataFrame:
    return t.table("stop_words").where(F.col("list_name") == list_name).select("word")


def tfidf_custom_stop_list(spark: SparkSession, tables_dir: str, list_name: str = "frequent-invented") -> DataFrame:
    """Scores with the default stop list extended by a named list of the stop-word table."""
    t = Inputs(spark, tables_dir)
    tc = counts.term_counts(t.corpus, extra_stop=_custom_stop(t, list_name))
    scored = scoring.score_term_counts(tc, t.corpus_size)
    return scored.select("doc_id", "term", "term_count", "doc_length", "doc_freq", "n_docs", "tfidf")


TFIDF_CUSTOM_STOP_LIST_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, stop AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS w
           FROM stop_words WHERE list_name = 'frequent-invented' AND word IS NOT NULL)
, tc AS (SELECT doc_id, term, count(*)::BIGINT AS term_count FROM terms
         WHERE term NOT IN (SELECT w FROM stop WHERE w <> '') GROUP BY ALL)
, s AS (SELECT *, sum(term_count) OVER (PARTITION BY doc_id)::BIGINT AS doc_length,
        count(*) OVER (PARTITION BY term)::BIGINT AS doc_freq, """ + q.CORPUS_SIZE + r"""::BIGINT AS n_docs FROM tc)
SELECT doc_id, term, term_count, doc_length, doc_freq, n_docs,
       (term_count / doc_length) * log10(n_docs / doc_freq) AS tfidf FROM s
"""

AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def tfidf_as_of_time(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Scores of the corpus as it stood at the instant ``as_of``: only earlier lines count.

    The instant is passed as epoch microseconds, so the session time zone cannot shift it.
    """
    t = Inputs(spark, tables_dir)
    cutoff = F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    lines = t.corpus.where(F.col("written_at") < cutoff)
    scored = scoring.score_term_counts(counts.term_counts(lines), t.corpus_size)
    return scored.select("doc_id", "term", "term_count", "doc_length", "doc_freq", "n_docs", "tfidf")


TFIDF_AS_OF_TIME_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES) + r"""
, terms AS (
  SELECT doc_id, term FROM (
    SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS term FROM doc_lines
    WHERE written_at < TIMESTAMPTZ '2026-03-15 00:00:00+00')
  WHERE regexp_full_match(term, '[a-z][a-z0-9]{2,}') AND term NOT IN (""" + q.STOP_LIST + r"""))
, tc AS (SELECT doc_id, term, count(*)::BIGINT AS term_count FROM terms GROUP BY ALL)
, s AS (SELECT *, sum(term_count) OVER (PARTITION BY doc_id)::BIGINT AS doc_length,
        count(*) OVER (PARTITION BY term)::BIGINT AS doc_freq, """ + q.CORPUS_SIZE + r"""::BIGINT AS n_docs FROM tc)
SELECT doc_id, term, term_count, doc_length, doc_freq, n_docs,
       (term_count / doc_length) * log10(n_docs / doc_freq) AS tfidf FROM s
"""


def extract_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lowercased scoring terms of every distinct line, numbered, before any filter."""
    lines = cp.unique_lines(Inputs(spark, tables_dir).lines.select("line_id", "text"))
    return tk.extract_terms(lines)


EXTRACT_TERMS_SQL = r"""
SELECT line_id, generate_subscripts(ts, 1)::BIGINT AS term_no, lower(unnest(ts)) AS term
FROM (SELECT DISTINCT line_id, regexp_extract_all(text, '[A-Za-z0-9_]+') AS ts FROM text_lines WHERE text IS NOT NULL)
"""


def filter_term_shape(spark: SparkSession, tables_dir: str, min_length: int = tx.DEFAULT_MIN_TERM_LENGTH) -> DataFrame:
    """Raw terms shaped like words (letter first, letters and digits, long enough)."""
    return tk.filter_term_shape(extract_terms(spark, tables_dir), min_length=min_length)


FILTER_TERM_SHAPE_SQL = "SELECT * FROM (" + EXTRACT_TERMS_SQL + ") WHERE regexp_full_match(term, '[a-z][a-z0-9]{2,}')"


def remove_stopwords_custom(spark: SparkSession, tables_dir: str, list_name: str = "mixed") -> DataFrame:
    """Shaped terms minus the default stop list and a named list of the stop-word table."""
    t = Inputs(spark, tables_dir)
    return tk.remove_stop_words(filter_term_shape(spark, tables_dir), extra=_custom_stop(t, list_name))


REMOVE_STOPWORDS_CUSTOM_SQL = r"""
WITH stop AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS w
              FROM stop_words WHERE list_name = 'mixed' AND word IS NOT NULL)
SELECT * FROM (""" + FILTER_TERM_SHAPE_SQL + r""")
WHERE term NOT IN (""" + q.STOP_LIST + r""") AND term NOT IN (SELECT w FROM stop WHERE w <> '')
"""
