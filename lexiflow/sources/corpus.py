"""The text corpus as the counting jobs see it: a file listing plus delivered lines.

A *document* is named by the base name of a listed path (the text after its last
``/``).  Entries whose base name starts with ``.`` or ``_`` (hidden files,
``_SUCCESS`` markers) are not documents.  Entries that share a base name, in any
folder, form one document, exactly as a corpus read from files merges them.
Empty files are documents with no lines.  A line belongs to a document through
its ``file_id``; lines repeating a ``line_id`` are re-deliveries of one line and
count once.  Lines of non-document entries, or of files missing from the
listing, are not part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.functions.text import col_of


def base_name(path: str | Column) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    return F.substring_index(col_of(path), "/", -1)


def is_document_name(name: str | Column) -> Column:
    """False for hidden names and markers: base names starting with '.' or '_'."""
    n = col_of(name)
    return ~(n.startswith(".") | n.startswith("_"))


def document_entries(files: DataFrame) -> DataFrame:
    """Listing rows that are documents: file_id, path, collection, doc_id and any other listing columns."""
    extra = [c for c in files.columns if c not in ("file_id", "path", "collection")]
    named = files.select("file_id", "path", "collection", base_name("path").alias("doc_id"), *extra)
    return named.where(is_document_name("doc_id"))


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once.

    Copies of a line are identical rows, so grouping by line_id together with
    the string columns (text, names) keeps exactly one row per line.  String
    columns as grouping keys keep this a hash aggregate with map-side
    pre-aggregation (carrying a string through ``first`` would sort all text),
    and the fixed-width columns travel through ``first``, which the optimizer
    drops when a job does not read them.
    """
    keys = ["line_id"] + [f.name for f in lines.schema.fields
                          if f.name != "line_id" and isinstance(f.dataType, T.StringType)]
    return lines.dropDuplicates(keys)


def document_lines(files: DataFrame, lines: DataFrame, with_collection: bool = False) -> DataFrame:
    """Delivered rows of document entries tagged with doc_id, copies not yet removed.

    For batch-at-a-time jobs: a filter on batch_id still reaches the Parquet scan.
    """
    keep = ["file_id", "doc_id"] + (["collection"] if with_collection else [])
    tagged = lines.join(document_entries(files).select(*keep), "file_id", "inner")
    return tagged.withColumn("text", F.coalesce(F.col("text"), F.lit("")))


def corpus_lines(files: DataFrame, lines: DataFrame, with_collection: bool = False) -> DataFrame:
    """Lines of document entries, each line_id once, tagged with their doc_id.

    Columns: line_id, file_id, doc_id, [collection,] line_no, text ('' for null),
    written_at, batch_id.  The listing side of the join is one row per file; Spark
    broadcasts it when it is small and shuffles (with adaptive skew splitting for
    very large files) when it is not.  The line-id de-duplication is the one
    shuffle of the text itself and spreads lines evenly by line_id.
    """
    keep = ["file_id", "doc_id"] + (["collection"] if with_collection else [])
    entries = document_entries(files).select(*keep)
    tagged = lines.join(entries, "file_id", "inner")
    cols = ["line_id", "file_id", "doc_id"] + (["collection"] if with_collection else [])
    return tagged.select(*cols, "line_no", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                         "written_at", "batch_id").transform(unique_lines)


def corpus_size(files: DataFrame) -> DataFrame:
    """One row, n_docs: distinct document names of the listing, empty files included."""
    return document_entries(files).agg(F.count_distinct("doc_id").alias("n_docs"))


def corpus_documents(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_files (entries), n_lines (distinct line ids)."""
    entries = document_entries(files)
    per_doc = entries.groupBy("doc_id").agg(F.count("*").alias("n_files"))
    # Only ids travel through this shuffle, never the text.
    line_docs = (lines.select("line_id", "file_id")
                 .join(entries.select("file_id", "doc_id"), "file_id")
                 .select("doc_id", "line_id").distinct())
    n_lines = line_docs.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    return (per_doc.join(n_lines, "doc_id", "left")
            .select("doc_id", "n_files", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals the rows to tasks by ``keys``, or evenly without any.

    Scans are split by bytes, but a row group is read by one task, so a table of
    few row groups would otherwise be tokenised by few tasks.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartition(int(n), *keys)


def documents_corpus(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A generic (doc_id, text) table as a corpus: null ids dropped, null text empty."""
    docs = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return spread(docs, "doc_id")
