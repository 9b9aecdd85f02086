"""Text collections stored as files: one document per file, named by its base name.

``spark.read.text`` already handles LF, CR and CRLF line ends and decompresses
``.gz`` files by extension, and it skips hidden files, ``_`` markers and the
byte-order mark that a file starts with.  Two
details need care: a zero-byte file yields no rows yet is still a document, and
file names arrive percent-encoded in the file metadata.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def _decoded_name(encoded: Column) -> Column:
    """Undo the percent-encoding of a file name ('+' is left literal by the encoder)."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of a file, directory or glob: one row per line in column ``text``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.col("value").alias("text"))


def read_corpus(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A corpus (doc_id, text) from files; every listed file is a document, empty ones too.

    Files sharing a base name in different folders merge into one document.  An
    empty file contributes one empty line, which yields no tokens but keeps the
    document in the corpus size.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    lines = raw.select(_decoded_name(F.col("_metadata.file_name")).alias("doc_id"),
                       F.col("value").alias("text"))
    # The listing is already on the driver (Spark lists files there); one name per file.
    names = sorted({unquote(f.rstrip("/").rsplit("/", 1)[-1]) for f in raw.inputFiles()})
    listed = spark.createDataFrame([(n, "") for n in names], "doc_id string, text string")
    return lines.unionByName(listed)


def corpus_size_of_files(corpus: DataFrame) -> DataFrame:
    """One row, n_docs: distinct document names of a file corpus."""
    return corpus.agg(F.count_distinct("doc_id").alias("n_docs"))
