"""Topic classification of document files by naive Bayes over kept-term counts.

A file's features are the counts of kept terms (the scoring job's rules) in
its own lines, each line id once.  Only files that are document entries take
part, as training files or as files to label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import classify, counts
from lexiflow.plans import corpus_sql as q
from lexiflow.plans.inputs import Inputs
from lexiflow.sources import corpus as cp


def file_features(t: Inputs) -> DataFrame:
    """(file_id, term, count) over the kept terms of each document file's own lines."""
    tc = counts.term_counts(t.corpus, doc_keys=("file_id",))
    return tc.select("file_id", "term", F.col("term_count").alias("count"))


def labelled_files(t: Inputs) -> DataFrame:
    docs = cp.document_entries(t.files).select("file_id")
    return t.table("doc_labels").join(docs, "file_id", "left_semi").select("file_id", "label", "split")


def topic_classifier_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on the 'train' files and predicts every 'holdout' file."""
    t = Inputs(spark, tables_dir)
    labels = labelled_files(t)
    feats = file_features(t)
    model = classify.train(feats, labels.where(F.col("split") == "train").select("file_id", "label"))
    holdout = labels.where(F.col("split") == "holdout")
    predicted = classify.predict(feats, holdout.select("file_id"), model)
    return holdout.select("file_id", "label").join(predicted, "file_id")


def topic_classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of given against predicted labels on the held-out files."""
    preds = topic_classifier_naive_bayes(spark, tables_dir)
    return preds.groupBy("label", "predicted").agg(F.count("*").cast("bigint").alias("n"))


def label_unlabeled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on every labelled document file and labels the document files without a label."""
    t = Inputs(spark, tables_dir)
    labels = labelled_files(t)
    feats = file_features(t)
    model = classify.train(feats, labels.select("file_id", "label"))
    targets = cp.document_entries(t.files).select("file_id").join(t.table("doc_labels"), "file_id", "left_anti")
    return classify.predict(feats, targets, model)


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled files whose own words speak for another topic, by a model of all other labelled files."""
    t = Inputs(spark, tables_dir)
    return classify.leave_one_out(file_features(t), labelled_files(t).select("file_id", "label"))


SUSPECT_LABELS_SQL = q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, feats AS (SELECT d.file_id, l.label AS own, t.term, count(*) AS c
            FROM terms t JOIN doc_lines d USING (line_id) JOIN doc_labels l ON l.file_id = d.file_id GROUP BY ALL)
, files AS (SELECT file_id, own FROM feats GROUP BY ALL)
, n AS (SELECT own AS label, term, sum(c) AS n FROM feats GROUP BY ALL)
, judged AS (
  SELECT f.file_id, f.own, o.label, count(*) AS fc
  FROM files f JOIN (SELECT file_id, own AS label FROM files) o ON o.file_id <> f.file_id GROUP BY ALL
), totals AS (
  SELECT j.*, (SELECT sum(c) FROM feats x WHERE x.own = j.label AND x.file_id <> j.file_id) AS nc FROM judged j
), scored AS (
  SELECT t.file_id, t.own, t.label, ln(t.fc / ((SELECT count(*) FROM files) - 1)) + sum(f.c * ln(
           (coalesce(n.n, 0) - CASE WHEN t.label = t.own THEN f.c ELSE 0 END + 1) / (t.nc + (SELECT count(DISTINCT term) FROM feats)))) AS score
  FROM totals t JOIN feats f ON f.file_id = t.file_id LEFT JOIN n ON n.label = t.label AND n.term = f.term
  GROUP BY t.file_id, t.own, t.label, t.fc
), best AS (
  SELECT file_id, own, first(label ORDER BY score DESC, label) AS suggested, max(score) AS most,
         max(score) FILTER (label = own) AS own_score FROM scored GROUP BY ALL
)
SELECT file_id, own AS label, suggested, most - own_score AS margin FROM best WHERE own_score IS NULL OR most > own_score
"""


def _nb_sql(train_filter: str, target_sql: str, extra_cols: str) -> str:
    return q.with_ctes(q.DOC_ENTRIES, q.DOC_LINES, q.TERMS) + r"""
, lab AS (SELECT file_id, label, split FROM doc_labels WHERE file_id IN (SELECT file_id FROM doc_entries))
, feats AS (SELECT d.file_id, t.term, count(*) AS c FROM terms t JOIN doc_lines d USING (line_id) GROUP BY ALL)
, tr AS (SELECT * FROM lab WHERE """ + train_filter + r""")
, lt AS (SELECT label, term, sum(c) AS n FROM feats JOIN tr USING (file_id) GROUP BY ALL)
, v AS (SELECT count(DISTINCT term) AS v FROM lt)
, labs AS (SELECT label, count(*) AS nf FROM tr GROUP BY label)
, tot AS (SELECT label, sum(n) AS nt FROM lt GROUP BY label)
, targets AS (""" + target_sql + r""")
, sc AS (
  SELECT g.file_id, l.label,
         ln(l.nf / (SELECT count(*) FROM tr))
         + coalesce((SELECT sum(f.c * ln((coalesce(x.n, 0) + 1) / (coalesce(tot.nt, 0) + (SELECT v FROM v))))
                     FROM feats f LEFT JOIN lt x ON x.term = f.term AND x.label = l.label
                     WHERE f.file_id = g.file_id AND f.term IN (SELECT term FROM lt)), 0) AS score
  FROM targets g CROSS JOIN labs l LEFT JOIN tot ON tot.label = l.label
)
SELECT """ + extra_cols + r""" FROM (
  SELECT file_id, arg_max(label, (score, -rank)) AS predicted FROM (
    SELECT *, dense_rank() OVER (ORDER BY label) AS rank FROM sc) GROUP BY file_id) p
"""


TOPIC_CLASSIFIER_NAIVE_BAYES_SQL = _nb_sql(
    "split = 'train'", "SELECT file_id FROM lab WHERE split = 'holdout'",
    "p.file_id, (SELECT label FROM lab WHERE lab.file_id = p.file_id) AS label, p.predicted")
TOPIC_CLASSIFIER_EVALUATION_SQL = "SELECT label, predicted, count(*)::BIGINT AS n FROM (" + \
    TOPIC_CLASSIFIER_NAIVE_BAYES_SQL + ") GROUP BY ALL"
LABEL_UNLABELED_DOCUMENTS_SQL = _nb_sql(
    "TRUE", "SELECT file_id FROM doc_entries WHERE file_id NOT IN (SELECT file_id FROM doc_labels)",
    "p.file_id, p.predicted")
