"""How the corpus uses its words: collocations, trends, keywords in context and likely misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.statistics import SIGNIFICANT, surprise
from lexiflow.operators import counts, phrases, spelling
from lexiflow.operators import tokens as tk
from lexiflow.plans import corpus_sql as q
from lexiflow.plans.inputs import Inputs
from lexiflow.session import checkpoint_root


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that stand side by side significantly more often than chance would give."""
    checkpoint_root(spark)
    return phrases.collocations(phrases.word_pairs(Inputs(spark, tables_dir).corpus).checkpoint())


WORD_COLLOCATIONS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES) + r"""
, words AS (
  SELECT line_id, generate_subscripts(toks, 1) AS i, lower(regexp_replace(unnest(toks), '[^A-Za-z0-9]', '', 'g')) AS word
  FROM (SELECT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks FROM doc_lines)
), pairs AS (
  SELECT a.word AS word1, b.word AS word2, count(*) AS n
  FROM words a JOIN words b ON a.line_id = b.line_id AND b.i = a.i + 1 WHERE a.word <> '' AND b.word <> '' GROUP BY ALL
), tables AS (
  SELECT *, sum(n) OVER (PARTITION BY word1)::BIGINT AS n1, sum(n) OVER (PARTITION BY word2)::BIGINT AS n2, sum(n) OVER () AS total
  FROM pairs
), cells AS (
  SELECT *, unnest([n, n1 - n, n2 - n, total - n1 - n2 + n]) AS o,
         unnest([n1, n1, total - n1, total - n1]) * unnest([n2, total - n2, n2, total - n2])::DOUBLE / total AS e
  FROM tables WHERE n >= 5 AND n > n1::DOUBLE * n2 / total
)
SELECT word1, word2, n, n1, n2, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells GROUP BY ALL HAVING score >= 10.83
"""


def weekly_trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that a week's writing uses significantly more than all earlier weeks did.

    Counts are summed by week and term first, so a running total has one row a week, however common its term is.
    """
    lines = Inputs(spark, tables_dir).corpus
    # 1970-01-01 was a Thursday, three days after a Monday.
    day = F.floor(F.unix_seconds("written_at") / 86400)
    week = F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))
    weekly = counts.sum_counts(tk.kept_terms(lines.select(week.alias("week_start"), "text")), ["week_start", "term"], out="n_week")
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row a week.
    totals = weekly.groupBy("week_start").agg(F.sum("n_week").alias("all_week")).withColumn("all_before", F.sum("all_week").over(earlier))
    before = F.coalesce(F.sum("n_week").over(earlier.partitionBy("term")), F.lit(0))
    both = weekly.withColumn("n_before", before).join(totals.where("all_before > 0"), "week_start")
    share = (F.col("n_week") + F.col("n_before")).cast("double") / (F.col("all_week") + F.col("all_before"))
    score = 2 * (surprise(F.col("n_week"), F.col("all_week") * share) + surprise(F.col("n_before"), F.col("all_before") * share))
    more = F.col("n_week") / F.col("all_week") > F.col("n_before") / F.col("all_before")
    return both.where(more).withColumn("score", score).where(F.col("score") >= SIGNIFICANT).select(
        "week_start", "term", "n_week", "n_before", "score")


WEEKLY_TRENDING_TERMS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, weekly AS (SELECT date_trunc('week', written_at AT TIME ZONE 'UTC')::DATE AS week_start, term, count(*) AS a
             FROM terms JOIN (SELECT line_id, written_at FROM doc_lines) USING (line_id) GROUP BY ALL)
, totals AS (SELECT w.week_start, (SELECT sum(a) FROM weekly x WHERE x.week_start = w.week_start) AS ta,
                    (SELECT sum(a) FROM weekly x WHERE x.week_start < w.week_start) AS tb FROM (SELECT DISTINCT week_start FROM weekly) w)
, s AS (SELECT w.week_start, w.term, w.a, coalesce(sum(x.a), 0) AS b
        FROM weekly w LEFT JOIN weekly x ON x.term = w.term AND x.week_start < w.week_start GROUP BY ALL)
SELECT week_start, term, a::BIGINT AS n_week, b::BIGINT AS n_before,
       2 * (a * ln(a / (ta * (a + b) / (ta + tb))) + CASE WHEN b > 0 THEN b * ln(b / (tb * (a + b) / (ta + tb))) ELSE 0 END) AS score
FROM s JOIN totals USING (week_start) WHERE tb > 0 AND a / ta > b / tb AND score >= 10.83
"""


def keyword_in_context(spark: SparkSession, tables_dir: str, keyword: str = "there") -> DataFrame:
    """Every occurrence of a keyword with the five tokens on either side of it in its file."""
    return phrases.keyword_contexts(Inputs(spark, tables_dir).corpus, keyword)


KEYWORD_IN_CONTEXT_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES) + r"""
, toks AS (SELECT line_id, file_id, doc_id, line_no, generate_subscripts(t, 1) AS token_no, unnest(t) AS token
           FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM doc_lines))
, placed AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id, token_no) AS p FROM toks)
, hits AS (SELECT * FROM placed WHERE lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) = 'there')
SELECT h.line_id, h.token_no, h.doc_id, coalesce(string_agg(o.token, ' ' ORDER BY o.p) FILTER (o.p < h.p), '') AS left_context, h.token,
       coalesce(string_agg(o.token, ' ' ORDER BY o.p) FILTER (o.p > h.p), '') AS right_context
FROM hits h JOIN placed o ON o.file_id = h.file_id AND o.p BETWEEN h.p - 5 AND h.p + 5 GROUP BY h.line_id, h.token_no, h.doc_id, h.token
"""


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare terms that are probably misspellings of a much more frequent one."""
    terms = tk.kept_terms(Inputs(spark, tables_dir).corpus.select("text"))
    found = spelling.suggestions(counts.sum_counts(terms, "term"))
    return found.select("term", F.col("n").alias("corpus_count"), "suggestion", F.col("suggestion_n").alias("suggestion_count"))


SPELLING_SUGGESTIONS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, v AS (SELECT term, count(*) AS n FROM terms GROUP BY term)
SELECT a.term, a.n AS corpus_count, arg_min(b.term, (-b.n, b.term)) AS suggestion, max(b.n) AS suggestion_count
FROM v a JOIN v b ON b.n >= 10 * a.n AND abs(length(a.term) - length(b.term)) <= 1 AND levenshtein(a.term, b.term) = 1
GROUP BY a.term, a.n
"""
