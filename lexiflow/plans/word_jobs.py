"""Word-count jobs over the corpus tables.

The word-count job splits each document line on space, tab, LF, CR and form
feed, cleans every token to ASCII letters and digits, lowercases it and counts
every word, the empty word included.  The plan is scan -> broadcast join with
the listing -> de-duplicate line ids (one shuffle of the text) -> generate ->
partial count -> shuffle on word -> final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions import text as tx
from lexiflow.operators import counts, ordering
from lexiflow.operators import tokens as tk
from lexiflow.operators.scoring import word_count_line
from lexiflow.plans import corpus_sql as q
from lexiflow.plans.inputs import Inputs
from lexiflow.sources import corpus as cp


def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus with their number of entries and distinct lines."""
    t = Inputs(spark, tables_dir)
    return cp.corpus_documents(t.files, t.lines)


CORPUS_DOCUMENTS_SQL = q.with_ctes(q.DOC_ENTRIES) + r"""
SELECT e.doc_id, count(DISTINCT e.file_id)::BIGINT AS n_files,
       (SELECT count(DISTINCT l.line_id) FROM text_lines l
        WHERE l.file_id IN (SELECT file_id FROM doc_entries x WHERE x.doc_id = e.doc_id))::BIGINT AS n_lines
FROM doc_entries e GROUP BY e.doc_id
"""


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents of the listing, counted before any tokenising."""
    return Inputs(spark, tables_dir).corpus_size


CORPUS_SIZE_SQL = q.with_ctes(q.DOC_ENTRIES) + "SELECT " + q.CORPUS_SIZE + "::BIGINT AS n_docs"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every cleaned word over all document lines."""
    return counts.word_counts(Inputs(spark, tables_dir).corpus)


WORD_COUNT_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TOKENS) + \
    "SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word"


def word_count_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens left unchanged and tokens modified by the cleaning."""
    return counts.token_counters(Inputs(spark, tables_dir).corpus)


WORD_COUNT_COUNTERS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TOKENS) + r"""
SELECT count(*) FILTER (WHERE word = token)::BIGINT AS unchanged,
       count(*) FILTER (WHERE word <> token)::BIGINT AS modified FROM tokens
"""


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count output lines, numbered in ascending byte order of the word."""
    wc = word_count(spark, tables_dir).withColumn("line", word_count_line())
    return ordering.with_global_position(wc, ["word"]).select("position", "line")


WORD_COUNT_REPORT_SQL = "SELECT row_number() OVER (ORDER BY word)::BIGINT AS position, " \
    "word || chr(9) || n::VARCHAR AS line FROM (" + WORD_COUNT_SQL + ")"


def word_count_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept apart for each collection."""
    return counts.word_counts(Inputs(spark, tables_dir).corpus_by_collection, by=["collection"])


WORD_COUNT_PER_COLLECTION_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TOKENS) + \
    "SELECT collection, word, count(*)::BIGINT AS n FROM tokens GROUP BY collection, word"


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job over the text column of a generic documents table."""
    docs = Inputs(spark, tables_dir).table("documents")
    return counts.word_counts(cp.spread(docs.select("text")))


WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT lower(regexp_replace(tok, '[^A-Za-z0-9]', '', 'g')) AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS tok FROM documents) GROUP BY 1
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word in byte order."""
    wc = word_count(spark, tables_dir)
    return ordering.top_k(wc, [F.col("n").desc(), F.col("word").asc()], k).select(
        F.col("rank").cast("int"), "word", "n")


TOP_WORDS_SQL = "SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM (" \
    + WORD_COUNT_SQL + ")) WHERE rank <= 100"


def word_rank_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its frequency rank (no ties) and its share of all tokens."""
    wc = word_count(spark, tables_dir)
    total = wc.agg(F.sum("n").alias("total"))
    ranked = ordering.with_global_position(wc, [F.col("n").desc(), F.col("word").asc()], position="rank")
    return ranked.select("word", "n", "rank",
                         (F.col("n") / total.select(F.col("total").cast("double")).scalar()).alias("share"))


WORD_RANK_FREQUENCY_SQL = "SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::BIGINT AS rank, " \
    "n / sum(n) OVER () AS share FROM (" + WORD_COUNT_SQL + ")"


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line of the delivery split into numbered word-count tokens."""
    lines = cp.unique_lines(Inputs(spark, tables_dir).lines.select("line_id", "text"))
    return tk.split_tokens(lines)


SPLIT_TOKENS_SQL = r"""
SELECT line_id, generate_subscripts(toks, 1)::BIGINT AS token_no, unnest(toks) AS token
FROM (SELECT DISTINCT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks
      FROM text_lines WHERE text IS NOT NULL)
"""


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with their cleaned word and whether the cleaning changed them."""
    return tk.normalize_tokens(split_tokens(spark, tables_dir))


NORMALIZE_TOKENS_SQL = "SELECT *, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word, " \
    "lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) <> token AS modified FROM (" + SPLIT_TOKENS_SQL + ")"


def non_ascii_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with lines holding characters above code point 127."""
    lines = Inputs(spark, tables_dir).corpus.select("doc_id", tx.non_ascii_count("text").alias("n"))
    return (lines.where(F.col("n") > 0).groupBy("doc_id")
            .agg(F.count("*").cast("bigint").alias("n_lines"), F.sum("n").cast("bigint").alias("n_chars")))


NON_ASCII_DOCUMENTS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES) + r"""
SELECT doc_id, count(*)::BIGINT AS n_lines, sum(n)::BIGINT AS n_chars
FROM (SELECT doc_id, length(text) - length(regexp_replace(text, '[^\x00-\x7F]', '', 'g')) AS n FROM doc_lines)
WHERE n > 0 GROUP BY doc_id
"""
