"""Corpus analytics built on the counting and scoring jobs.

Rankings use window functions with a row-number limit (Spark applies the limit
per task before the shuffle) and global totals are one-row scalar subqueries,
so no job funnels the corpus through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions import text as tx
from lexiflow.operators import counts, ordering, scoring
from lexiflow.operators import tokens as tk
from lexiflow.plans import corpus_sql as q
from lexiflow.plans.inputs import Inputs
from lexiflow.plans.term_jobs import TFIDF_SQL, tfidf
from lexiflow.session import stored
from lexiflow.sources import corpus as cp


def _tied_score() -> Column:
    """The score without its last digits, so that scores which differ only by rounding are ties."""
    return F.expr("cast(format_string('%.11e', tfidf) as double)")


def top_terms_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each document's k highest-scoring terms, ties by term in byte order."""
    scored = tfidf(spark, tables_dir)
    top = ordering.top_k_per_group(scored, ["doc_id"], [_tied_score().desc(), F.col("term").asc()], k)
    return top.select("doc_id", F.col("rank").cast("int"), "term", "tfidf")


TOP_TERMS_PER_DOCUMENT_SQL = "SELECT doc_id, rank, term, tfidf FROM (SELECT *, row_number() OVER " \
    "(PARTITION BY doc_id ORDER BY format('{:.11e}', tfidf)::DOUBLE DESC, term)::INT AS rank FROM (" + TFIDF_SQL + ")) WHERE rank <= 10"


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept term: total occurrences, document frequency and idf."""
    t = Inputs(spark, tables_dir)
    return term_stats(counts.term_counts(t.corpus), t.corpus_size)


def term_stats(term_counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Total occurrences, document frequency and idf of each term of ``term_counts``."""
    per_term = term_counts.groupBy("term").agg(F.sum("term_count").cast("bigint").alias("corpus_count"),
                                               F.count_if(F.col("term_count") > 0).cast("bigint").alias("doc_freq"))
    return scoring.with_idf(scoring.with_corpus_size(per_term, n_docs)).select(
        "term", "corpus_count", "doc_freq", "idf")


VOCABULARY_STATS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + \
    "SELECT term, sum(term_count)::BIGINT AS corpus_count, count(*)::BIGINT AS doc_freq, " \
    "log10(" + q.CORPUS_SIZE + " / count(*)) AS idf FROM term_counts GROUP BY term"


def stopword_candidates(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Kept terms found in at least ``min_share`` of all documents."""
    t = Inputs(spark, tables_dir)
    df = scoring.with_corpus_size(counts.document_frequencies(counts.term_counts(t.corpus)), t.corpus_size)
    df = df.withColumn("share", F.col("doc_freq") / F.col("n_docs"))
    return df.where(F.col("share") >= min_share).select("term", "doc_freq", "n_docs", "share")


STOPWORD_CANDIDATES_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + r"""
SELECT * FROM (SELECT term, count(*)::BIGINT AS doc_freq, """ + q.CORPUS_SIZE + r"""::BIGINT AS n_docs,
  count(*) / """ + q.CORPUS_SIZE + r""" AS share FROM term_counts GROUP BY term) WHERE share >= 0.5
"""


def _line_profile(corpus: DataFrame) -> DataFrame:
    """Per line: token count, modified-token count, kept-term list; no row explosion for tokens."""
    toks = tx.tokens("text")
    return corpus.select(
        "doc_id", "line_id",
        F.size(toks).cast("bigint").alias("n_tokens"),
        F.size(F.filter(toks, lambda t: tx.clean_word(t) != t)).cast("bigint").alias("n_modified"),
        "text")


def document_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document (empty ones included): lines, tokens, modified tokens, kept and distinct terms."""
    t = Inputs(spark, tables_dir)
    docs = cp.corpus_documents(t.files, t.lines)
    lines = _line_profile(t.corpus)
    per_doc_tokens = lines.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"),
                                                 F.sum("n_modified").alias("n_modified"))
    tc = counts.term_counts(t.corpus)
    per_doc_terms = tc.groupBy("doc_id").agg(F.sum("term_count").alias("n_kept"), F.count("*").alias("n_terms"))
    out = docs.join(per_doc_tokens, "doc_id", "left").join(per_doc_terms, "doc_id", "left")
    zero = F.lit(0)
    return out.select("doc_id", "n_lines",
                      *[F.coalesce(c, zero).cast("bigint").alias(c)
                        for c in ("n_tokens", "n_modified", "n_kept", "n_terms")])


DOCUMENT_TOKEN_STATS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TOKENS, q.TERMS, q.TERM_COUNTS) + r"""
, docs AS (SELECT DISTINCT doc_id FROM doc_entries)
SELECT d.doc_id,
  (SELECT count(*) FROM doc_lines l WHERE l.doc_id = d.doc_id)::BIGINT AS n_lines,
  (SELECT count(*) FROM tokens k WHERE k.doc_id = d.doc_id)::BIGINT AS n_tokens,
  (SELECT count(*) FROM tokens k WHERE k.doc_id = d.doc_id AND k.word <> k.token)::BIGINT AS n_modified,
  coalesce((SELECT sum(term_count) FROM term_counts c WHERE c.doc_id = d.doc_id), 0)::BIGINT AS n_kept,
  (SELECT count(*) FROM term_counts c WHERE c.doc_id = d.doc_id)::BIGINT AS n_terms
FROM docs d
"""


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of corpus totals, for monitoring each run."""
    t = Inputs(spark, tables_dir)
    lines = _line_profile(t.corpus)
    line_totals = lines.agg(F.count("*").alias("n_lines"), F.sum("n_tokens").alias("n_tokens"),
                            F.sum("n_modified").alias("n_modified"))
    wc = counts.word_counts(t.corpus)
    tc = counts.term_counts(t.corpus)
    lengths = counts.document_lengths(tc)
    freqs = counts.document_frequencies(tc)
    tc_totals = tc.agg(F.sum("term_count").alias("n_kept"), F.count("*").alias("n_pairs"))

    def scalar(df: DataFrame, c: str):
        return df.select(F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c)).scalar()

    return spark.range(1).select(
        scalar(t.corpus_size, "n_docs").alias("n_docs"),
        scalar(line_totals, "n_lines").alias("n_lines"),
        scalar(line_totals, "n_tokens").alias("n_tokens"),
        scalar(wc.agg(F.count("*").alias("c")), "c").alias("n_distinct_words"),
        scalar(line_totals, "n_modified").alias("n_modified"),
        scalar(tc_totals, "n_kept").alias("n_kept"),
        scalar(freqs.agg(F.count("*").alias("c")), "c").alias("n_distinct_terms"),
        scalar(tc_totals, "n_pairs").alias("n_pairs"),
        scalar(lengths.agg(F.count("*").alias("c")), "c").alias("n_docs_with_terms"),
        scalar(freqs.agg(F.max("doc_freq").alias("c")), "c").alias("max_doc_freq"),
        scalar(lengths.agg(F.max("doc_length").alias("c")), "c").alias("max_doc_length"),
    )


CORPUS_SUMMARY_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TOKENS, q.TERMS, q.TERM_COUNTS) + r"""
SELECT """ + q.CORPUS_SIZE + r"""::BIGINT AS n_docs,
  (SELECT count(*) FROM doc_lines)::BIGINT AS n_lines,
  (SELECT count(*) FROM tokens)::BIGINT AS n_tokens,
  (SELECT count(DISTINCT word) FROM tokens)::BIGINT AS n_distinct_words,
  (SELECT count(*) FROM tokens WHERE word <> token)::BIGINT AS n_modified,
  (SELECT coalesce(sum(term_count), 0) FROM term_counts)::BIGINT AS n_kept,
  (SELECT count(DISTINCT term) FROM term_counts)::BIGINT AS n_distinct_terms,
  (SELECT count(*) FROM term_counts)::BIGINT AS n_pairs,
  (SELECT count(DISTINCT doc_id) FROM term_counts)::BIGINT AS n_docs_with_terms,
  (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM term_counts GROUP BY term))::BIGINT AS max_doc_freq,
  (SELECT coalesce(max(c), 0) FROM (SELECT sum(term_count) AS c FROM term_counts GROUP BY doc_id))::BIGINT
    AS max_doc_length
"""


def power_of_two_floor(n):
    """Largest power of two not above n (n >= 1), exact for every bigint."""
    guess = F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("bigint")
    fixed = F.when(guess > n, F.floor(guess / 2).cast("bigint")).otherwise(guess)
    return F.when(fixed * 2 <= n, fixed * 2).otherwise(fixed)


def doc_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per power-of-two bucket of their length in kept terms (0 for none)."""
    t = Inputs(spark, tables_dir)
    docs = cp.document_entries(t.files).select("doc_id").distinct()
    lengths = counts.document_lengths(counts.term_counts(t.corpus))
    with_len = docs.join(lengths, "doc_id", "left").select(F.coalesce("doc_length", F.lit(0)).alias("len"))
    bucket = F.when(F.col("len") == 0, F.lit(0).cast("bigint")).otherwise(power_of_two_floor(F.col("len")))
    return with_len.groupBy(bucket.alias("bucket_low")).agg(F.count("*").cast("bigint").alias("n_docs"))


DOC_LENGTH_HISTOGRAM_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + r"""
, lens AS (SELECT d.doc_id, coalesce(sum(c.term_count), 0) AS len
           FROM (SELECT DISTINCT doc_id FROM doc_entries) d LEFT JOIN term_counts c USING (doc_id) GROUP BY d.doc_id)
SELECT (CASE WHEN len = 0 THEN 0 ELSE (2::BIGINT ** floor(log2(len)))::BIGINT END)::BIGINT AS bucket_low,
       count(*)::BIGINT AS n_docs FROM lens GROUP BY 1
"""


def search(scores: DataFrame, query: str, k: int = 20) -> DataFrame:
    """Documents ranked by the summed TF-IDF of the query's kept terms (each counted once)."""
    spark = scores.sparkSession
    q_terms = tk.kept_terms(spark.createDataFrame([(query,)], "text string")).distinct()
    # The query's terms are a handful of rows: broadcasting them is always safe.
    hits = scores.join(F.broadcast(q_terms), "term", "left_semi")
    per_doc = hits.groupBy("doc_id").agg(F.sum("tfidf").alias("score"), F.count("*").cast("int").alias("n_matched"))
    ranked = ordering.top_k(per_doc, [F.col("score").desc(), F.col("doc_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "doc_id", "score", "n_matched")


def most_frequent_terms_query(vocab: DataFrame, n: int = 3) -> str:
    """The n kept terms with the largest corpus count, ties by term, joined by spaces."""
    top = vocab.orderBy(F.col("corpus_count").desc(), F.col("term").asc()).limit(n).collect()
    return " ".join(r["term"] for r in top)


def term_search_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 documents for a query made of the corpus's three most frequent terms."""
    t = Inputs(spark, tables_dir)
    # Counted once, for the query and for the scores.
    tc = stored(counts.term_counts(t.corpus), "term-counts")
    query = most_frequent_terms_query(term_stats(tc, t.corpus_size))
    return search(scoring.score_term_counts(tc, t.corpus_size), query)


TERM_SEARCH_RANKING_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS, q.TERM_COUNTS) + r"""
, qt AS (SELECT term FROM term_counts GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 3)
, s AS (SELECT doc_id, term, tfidf FROM (""" + TFIDF_SQL + r""") WHERE term IN (SELECT term FROM qt))
, d AS (SELECT doc_id, sum(tfidf) AS score, count(*)::INT AS n_matched FROM s GROUP BY doc_id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score, n_matched FROM d)
WHERE rank <= 20
"""


def term_vectors(scores: DataFrame, doc_keys=("doc_id",)) -> DataFrame:
    """Each document's sparse TF-IDF vector: terms in byte order, aligned weights, and norm."""
    grouped = scores.groupBy(*doc_keys).agg(
        F.sort_array(F.collect_list(F.struct("term", "tfidf"))).alias("_v"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    return grouped.select(*doc_keys, F.col("_v.term").alias("terms"), F.col("_v.tfidf").alias("weights"), "norm")


def document_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse TF-IDF vector of every document with kept terms."""
    return term_vectors(tfidf(spark, tables_dir))


DOCUMENT_TERM_VECTORS_SQL = "SELECT doc_id, list(term ORDER BY term) AS terms, list(tfidf ORDER BY term) AS weights, " \
    "sqrt(sum(tfidf * tfidf)) AS norm FROM (" + TFIDF_SQL + ") GROUP BY doc_id"


def collection_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per collection, the k terms with the highest TF-IDF when each collection is one document."""
    t = Inputs(spark, tables_dir)
    tc = counts.term_counts(t.corpus_by_collection, doc_keys=("collection",))
    n_coll = cp.document_entries(t.files).agg(F.count_distinct("collection").alias("n_docs"))
    scored = scoring.score_term_counts(tc, n_coll, doc_keys=("collection",))
    top = ordering.top_k_per_group(scored, ["collection"], [_tied_score().desc(), F.col("term").asc()], k)
    return top.select("collection", F.col("rank").cast("int"), "term", "term_count", "tfidf")


COLLECTION_KEYWORDS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, tc AS (SELECT collection, term, count(*)::BIGINT AS term_count FROM terms GROUP BY ALL)
, s AS (SELECT *, (term_count / sum(term_count) OVER (PARTITION BY collection))
        * log10((SELECT count(DISTINCT collection) FROM doc_entries) / count(*) OVER (PARTITION BY term)) AS tfidf
        FROM tc)
SELECT collection, rank, term, term_count, tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY format('{:.11e}', tfidf)::DOUBLE DESC, term)::INT AS rank FROM s)
WHERE rank <= 20
"""
