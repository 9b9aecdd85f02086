"""Declared schemas of the tables the jobs read, and a reader that never infers.

Reading with a declared schema keeps the scan cheap (no footer sampling for
inference), makes column pruning and predicate pushdown reach the Parquet
reader, and turns a drifted file into a clear error instead of a silent type
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _TS, _I = T.LongType(), T.StringType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per directory entry of a text collection.
    "text_files": _schema(("file_id", _L), ("path", _S), ("collection", _S), ("size_bytes", _L),
                          ("modified_at", _TS), ("codec", _S), ("lang", _S)),
    # One row per delivered line; copies share a line_id.
    "text_lines": _schema(("line_id", _L), ("file_id", _L), ("line_no", _L), ("text", _S),
                          ("written_at", _TS), ("batch_id", _L)),
    # The run log of counting jobs.
    "job_runs": _schema(("run_id", _L), ("job", _S), ("input_path", _S), ("output_path", _S),
                        ("n_docs", _L), ("started_at", _TS), ("ended_at", _TS), ("status", _S),
                        ("attempt", _I)),
    # Saved text output of earlier runs, one row per output line.
    "term_count_lines": _schema(("line_id", _L), ("run_id", _L), ("part_file", _S), ("line", _S)),
    "term_freq_lines": _schema(("line_id", _L), ("run_id", _L), ("part_file", _S), ("line", _S)),
    "word_count_lines": _schema(("line_id", _L), ("run_id", _L), ("part_file", _S), ("line", _S)),
    # Custom stop lists as typed by people.
    "stop_words": _schema(("entry_id", _L), ("list_name", _S), ("word", _S), ("added_at", _TS)),
    # Topic labels of files.
    "doc_labels": _schema(("file_id", _L), ("label", _S), ("split", _S), ("labeled_at", _TS)),
    # A generic documents table: one row per document.
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one catalogue table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
