"""Checks of the inputs before they are counted: listings, deliveries, stop lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions import text as tx
from lexiflow.plans import corpus_sql as q
from lexiflow.plans.inputs import Inputs
from lexiflow.sources import corpus as cp


def file_inventory_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: entries, document entries, empty and gzip files, bytes, entries with lines."""
    t = Inputs(spark, tables_dir)
    with_lines = t.lines.select("file_id").distinct().withColumn("_has_lines", F.lit(True))
    files = t.files.join(with_lines, "file_id", "left")
    return files.groupBy("collection").agg(
        F.count("*").cast("bigint").alias("n_entries"),
        F.count_if(cp.is_document_name(cp.base_name("path"))).cast("bigint").alias("n_document_entries"),
        F.count_if(F.col("size_bytes") == 0).cast("bigint").alias("n_empty"),
        F.count_if(F.col("codec") == "gzip").cast("bigint").alias("n_gzip"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("_has_lines")).cast("bigint").alias("n_with_lines"))


FILE_INVENTORY_BY_COLLECTION_SQL = r"""
WITH f AS (SELECT *, regexp_replace(path, '(?s)^.*/', '') AS name,
                  file_id IN (SELECT file_id FROM text_lines) AS has_lines FROM text_files)
SELECT collection, count(*)::BIGINT AS n_entries,
  count(*) FILTER (WHERE NOT (starts_with(name, '.') OR starts_with(name, '_')))::BIGINT AS n_document_entries,
  count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS n_empty,
  count(*) FILTER (WHERE codec = 'gzip')::BIGINT AS n_gzip,
  sum(size_bytes)::BIGINT AS total_bytes,
  count(*) FILTER (WHERE has_lines)::BIGINT AS n_with_lines
FROM f GROUP BY collection
"""


def duplicate_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document names held by two or more entries, which the scoring job merges."""
    entries = cp.document_entries(Inputs(spark, tables_dir).files)
    grouped = entries.groupBy("doc_id").agg(
        F.count("*").cast("bigint").alias("n_entries"),
        F.count_distinct("collection").cast("bigint").alias("n_collections"),
        F.sort_array(F.collect_set("path")).alias("paths"))
    return grouped.where(F.col("n_entries") >= 2)


DUPLICATE_DOCUMENT_NAMES_SQL = q.with_ctes(q.DOC_ENTRIES) + r"""
SELECT doc_id, count(*)::BIGINT AS n_entries, count(DISTINCT collection)::BIGINT AS n_collections,
       list_sort(list(DISTINCT path)) AS paths
FROM doc_entries GROUP BY doc_id HAVING count(*) >= 2
"""


def delivery_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: rows, lines, re-delivered copies, undecodable and late lines."""
    lines = Inputs(spark, tables_dir).lines
    # Copies of a line are identical rows, so per (batch, line) any copy describes the line.
    per_line = lines.groupBy("batch_id", "line_id").agg(
        F.count("*").alias("copies"), F.max(F.col("text").isNull()).alias("null_text"),
        F.min("written_at").alias("written_at"))
    first_seen = (lines.groupBy("line_id").agg(F.min("batch_id").alias("batch_id"))
                  .groupBy("batch_id").agg(F.count("*").alias("n_first")))
    # One row per batch: the latest write time seen in any earlier batch.
    batch_max = lines.groupBy("batch_id").agg(F.max("written_at").alias("_max"))
    prior = batch_max.withColumn("prev_max", F.max("_max").over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))).select("batch_id", "prev_max")
    stats = per_line.join(prior, "batch_id").groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_lines"),
        F.count_if("null_text").cast("bigint").alias("n_null_text"),
        F.count_if(F.col("written_at") < F.col("prev_max")).cast("bigint").alias("n_late"))
    out = stats.join(first_seen, "batch_id", "left")
    return out.select("batch_id", "n_rows", "n_lines",
                      (F.col("n_rows") - F.coalesce("n_first", F.lit(0))).cast("bigint").alias("n_repeats"),
                      "n_null_text", "n_late")


DELIVERY_BATCH_REPORT_SQL = r"""
WITH firsts AS (SELECT line_id, min(batch_id) AS b FROM text_lines GROUP BY line_id),
bmax AS (SELECT batch_id, max(written_at) AS m FROM text_lines GROUP BY batch_id),
prior AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
          FROM bmax)
SELECT l.batch_id, count(*)::BIGINT AS n_rows, count(DISTINCT l.line_id)::BIGINT AS n_lines,
  (count(*) - (SELECT count(*) FROM firsts f WHERE f.b = l.batch_id))::BIGINT AS n_repeats,
  count(DISTINCT l.line_id) FILTER (WHERE l.text IS NULL)::BIGINT AS n_null_text,
  count(DISTINCT l.line_id) FILTER (WHERE l.written_at < p.pm)::BIGINT AS n_late
FROM text_lines l JOIN prior p USING (batch_id) GROUP BY l.batch_id
"""


def stop_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per custom stop list: entries, ignored entries, distinct words, repeats and useless words."""
    stop = Inputs(spark, tables_dir).table("stop_words")
    norm = stop.withColumn("w", tx.normalize_stop_entry("word"))
    usable = F.col("w").isNotNull() & (F.col("w") != "")
    no_effect = (~F.col("w").rlike(tx.TERM_SHAPE) | (F.length("w") < tx.DEFAULT_MIN_TERM_LENGTH)
                 | F.col("w").isin(list(tx.DEFAULT_STOP_WORDS)))
    agg = norm.groupBy("list_name").agg(
        F.count("*").cast("bigint").alias("n_entries"),
        F.count_if(~usable | F.col("w").isNull()).cast("bigint").alias("n_ignored"),
        F.count_distinct(F.when(usable, F.col("w"))).cast("bigint").alias("n_words"),
        F.count_distinct(F.when(usable & no_effect, F.col("w"))).cast("bigint").alias("n_without_effect"))
    return agg.select("list_name", "n_entries", "n_ignored", "n_words",
                      (F.col("n_entries") - F.col("n_ignored") - F.col("n_words")).cast("bigint").alias("n_repeats"),
                      "n_without_effect")


STOP_LIST_CHECK_SQL = r"""
WITH n AS (SELECT list_name, lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS w
           FROM stop_words)
SELECT list_name, count(*)::BIGINT AS n_entries,
  count(*) FILTER (WHERE w IS NULL OR w = '')::BIGINT AS n_ignored,
  count(DISTINCT w) FILTER (WHERE w <> '')::BIGINT AS n_words,
  (count(*) FILTER (WHERE w <> '') - count(DISTINCT w) FILTER (WHERE w <> ''))::BIGINT AS n_repeats,
  count(DISTINCT w) FILTER (WHERE w <> '' AND (NOT regexp_full_match(w, '[a-z][a-z0-9]*') OR length(w) < 3
     OR w IN ('I', 'a', 'about', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'com', 'de', 'en', 'for', 'from', 'how',
              'in', 'is', 'it', 'la', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'what', 'when', 'where',
              'who', 'will', 'with', 'www')))::BIGINT AS n_without_effect
FROM n GROUP BY list_name
"""


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document entries per language tag, the tag trimmed and lowercased ('unknown' when missing).

    Uploaders type the tag freely ('EN', ' en ', null), so the raw values
    split one language over many spellings; this is the cleaned breakdown.
    """
    entries = cp.document_entries(Inputs(spark, tables_dir).files.select("file_id", "path", "collection", "lang",
                                                                         "size_bytes"))
    raw = F.lower(F.regexp_replace(F.col("lang"), r"^\s+|\s+$", ""))
    tag = F.when(raw.isNull() | (raw == ""), F.lit("unknown")).otherwise(raw)
    return entries.withColumn("lang_tag", tag).groupBy("lang_tag").agg(
        F.count("*").cast("bigint").alias("n_entries"),
        F.count_distinct("doc_id").cast("bigint").alias("n_documents"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"))


DOCUMENTS_BY_LANGUAGE_SQL = q.with_ctes(q.DOC_ENTRIES) + r"""
SELECT coalesce(nullif(lower(trim(f.lang, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ''),
                'unknown') AS lang_tag,
       count(*)::BIGINT AS n_entries, count(DISTINCT e.doc_id)::BIGINT AS n_documents,
       sum(f.size_bytes)::BIGINT AS total_bytes
FROM doc_entries e JOIN text_files f USING (file_id) GROUP BY 1
"""
