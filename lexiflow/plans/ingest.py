"""Landing delivered lines as a clean, typed table of document lines.

Rows are read with the declared schema.  Each line id lands once: lines of
document entries go to the clean table (text kept byte for byte, null as ''),
lines of non-document entries or of files missing from the listing go to a
quarantine table with a reason.  Both tables only ever receive line ids they do
not hold yet, so running the job again on the same input adds nothing, and a
run stopped between the two appends completes the second on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.plans.inputs import Inputs
from lexiflow.session import join_path, run_folder
from lexiflow.sources import corpus as cp
from lexiflow.sources import storage

LINE_COLUMNS = ["line_id", "file_id", "line_no", "text", "written_at", "batch_id"]
CLEAN_COLUMNS = ["line_id", "file_id", "doc_id", "collection", "line_no", "text", "written_at", "batch_id"]
CLEAN_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("doc_id", T.StringType()), T.StructField("collection", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("batch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    T.StructField("reason", T.StringType())])

UNKNOWN_FILE = "unknown_file"
NOT_A_DOCUMENT = "not_a_document"


def classify_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each line id once, with its document identity or the reason it cannot be a document line."""
    listing = files.select("file_id", "collection", cp.base_name("path").alias("doc_id"),
                           F.lit(True).alias("_listed"))
    tagged = cp.unique_lines(lines.select(*LINE_COLUMNS)).join(listing, "file_id", "left")
    reason = (F.when(F.col("_listed").isNull(), F.lit(UNKNOWN_FILE))
              .when(~cp.is_document_name("doc_id"), F.lit(NOT_A_DOCUMENT)))
    return tagged.withColumn("reason", reason)


def clean_rows(classified: DataFrame) -> DataFrame:
    ok = classified.where(F.col("reason").isNull())
    return ok.withColumn("text", F.coalesce(F.col("text"), F.lit(""))).select(*CLEAN_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINE_SCHEMA.fields])


def _append_new(rows: DataFrame, path: str, schema: T.StructType) -> None:
    spark = rows.sparkSession
    if storage.exists(spark, path):
        held = spark.read.schema(schema).parquet(path).select("line_id")
        rows = rows.join(held, "line_id", "left_anti")
    rows.write.mode("append").parquet(path)


def ingest_lines(lines: DataFrame, files: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Appends the new clean and quarantined lines of ``lines`` to their tables."""
    classified = classify_lines(lines, files)
    _append_new(clean_rows(classified), clean_path, CLEAN_SCHEMA)
    _append_new(quarantine_rows(classified), quarantine_path, QUARANTINE_SCHEMA)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)


def ingest_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the delivered lines into a fresh clean table and returns its content."""
    t = Inputs(spark, tables_dir)
    root = run_folder(spark, "ingest")
    clean, quarantine = join_path(root, "clean_lines"), join_path(root, "quarantine")
    ingest_lines(t.lines, t.files, clean, quarantine)
    return read_clean(spark, clean)


INGEST_TEXT_LINES_SQL = r"""
WITH e AS (SELECT file_id, collection, regexp_replace(path, '(?s)^.*/', '') AS doc_id FROM text_files)
SELECT DISTINCT l.line_id, l.file_id, e.doc_id, e.collection, l.line_no, coalesce(l.text, '') AS text,
       l.written_at, l.batch_id
FROM text_lines l JOIN e USING (file_id) WHERE NOT (starts_with(e.doc_id, '.') OR starts_with(e.doc_id, '_'))
"""
