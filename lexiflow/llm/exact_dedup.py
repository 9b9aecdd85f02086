"""Exact de-duplication of documents through content-defined chunk recipes.

Texts are equal when they agree after every space and ``\\x09``-``\\x0D`` is deleted.  Each text is cut into
chunks at sentence ends, so equal passages give equal chunks wherever they stand.  Every distinct chunk text
moves once, to prove that its 128-bit identifier names no other text.  From then on documents are compared by
their ordered identifier lists, and long texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.columns import unused_names
from lexiflow.session import run_folder

SPACES = r"[\x20\x09-\x0D]+"
#: 512 characters at least, then up to the next sentence end; 4096 at most.
CHUNK = r"(?s).{512,4096}?(?:[.!?。！？]|\z)|.{1,4096}"


def chunk_identifier(chunk: Column, attempt: int) -> Column:
    """A 128-bit identifier of a chunk; another ``attempt`` gives an unrelated one."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), chunk).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("b"))


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def proven_attempt(texts: DataFrame, identifier: Callable[[Column, int], Column]) -> int:
    """The first attempt whose identifiers are one to one with the chunk texts of ``texts.body``."""
    chunks = texts.select(F.explode(_chunks(F.col("body"))).alias("chunk"))
    attempt = 0
    while True:
        named = chunks.select(identifier(F.col("chunk"), attempt).alias("id"), "chunk").distinct()
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return attempt
        attempt += 1


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    identifier: Callable[[Column, int], Column] = chunk_identifier) -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    The row with the most characters in its original text stays, then the smallest id (null last); of rows
    that repeat id and text one stays.  A null text counts as empty, and empty texts are equal.  Other columns
    of ``docs`` are ignored, whatever their names.  An empty table gives an empty result.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256, n_points``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.length(F.coalesce(text_column, F.lit(""))).alias("n_points"),
                        without_spaces(F.col(text_column)).alias("body"))
    attempt = proven_attempt(texts, identifier)
    folder = run_folder(spark, "exact-dedup")
    recipes = texts.select("doc_id", "n_points", F.sha2("body", 256).alias("text_sha256"),
                           F.transform(_chunks(F.col("body")), lambda c: identifier(c, attempt)).alias("recipe"),
                           F.monotonically_increasing_id().alias("row"))
    recipes.write.parquet(f"{folder}/recipes")
    recipes = spark.read.parquet(f"{folder}/recipes")
    best = F.min(F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    (recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size")).where("group_size > 1")
     .select("recipe", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
     .write.parquet(f"{folder}/groups"))
    # Read back, the groups have no partitioning of their own, so the join can split a very large group.
    groups = spark.read.parquet(f"{folder}/groups")
    alone = F.col("group_size").isNull()
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256", "n_points"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_duplicates`` keeps, with all their columns; of repeated rows one stays."""
    marked = mark_duplicates(docs, id_column, text_column)
    name, digest, points = unused_names(docs, "kept_id", "kept_sha256", "kept_points")
    kept = marked.where("kept").select("doc_id", "text_sha256", "n_points").toDF(name, digest, points)
    same = (F.sha2(without_spaces(F.col(text_column)), 256) == F.col(digest)) \
        & F.col(id_column).eqNullSafe(F.col(name)) \
        & (F.length(F.coalesce(text_column, F.lit(""))) == F.col(points))
    found = docs.join(kept, same, "left_semi")
    # Only rows that repeat id and text can both match; without any, the texts needn't be compared once more.
    repeats = marked.groupBy("doc_id", "text_sha256", "n_points").count().where("count > 1")
    return found if repeats.isEmpty() else found.distinct()
