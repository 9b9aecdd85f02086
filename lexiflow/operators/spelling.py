"""Likely misspellings, found over the strings that one deletion leaves.

Two terms are one edit apart if they agree once the same position is taken out of both, or if one is left when a letter
is taken out of the other.  So terms meet under what a deletion leaves, and no term is compared with all others.  At most
one term for each letter and position meets there, and only the most frequent of them matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suggestions(counts: DataFrame, factor: int = 10) -> DataFrame:
    """For each term of ``term, n`` the most frequent term one edit away that has at least ``factor`` times its count.

    One edit inserts, deletes or replaces a single character.  Ties go to the smaller term; terms without such a
    candidate have no row.  Columns: ``term, n, suggestion, suggestion_n``.
    """
    # A term is of use only if a term of nearly its length is frequent enough, or rare enough, to go with it.  This spares
    # very long terms, which leave as many strings as they have letters.
    lengths = counts.groupBy(F.length("term").alias("size")).agg(F.max("n").alias("most"), F.min("n").alias("least"))
    around = lengths.select(F.explode(F.array(*[F.col("size") + step for step in (-1, 0, 1)])).alias("size"), "most", "least")
    around = around.groupBy("size").agg(F.max("most").alias("most"), F.min("least").alias("least"))
    useful = counts.join(around, F.length("term") == F.col("size")).where(
        (F.col("most") >= F.col("n") * factor) | (F.col("n") >= F.col("least") * factor)).select("term", "n")
    positions = useful.select("term", "n", F.explode(F.sequence(F.lit(0), F.length("term"))).alias("position"))
    rest = F.when(F.col("position") == 0, F.col("term")).otherwise(
        F.concat(F.expr("left(term, position - 1)"), F.expr("substring(term, position + 1)")))
    left = positions.select("term", "n", "position", rest.alias("rest"))
    whole, entry = F.col("position") == 0, F.struct((-F.col("n")).alias("rank"), "term")
    same_rest, same_place = Window.partitionBy("rest"), Window.partitionBy("rest", "position")
    met = left.select("term", "n", F.when(whole, F.min(F.when(~whole, entry)).over(same_rest)).otherwise(
        F.least(F.min(entry).over(same_place), F.min(F.when(whole, entry)).over(same_rest))).alias("best"))
    best = met.where(-F.col("best.rank") >= F.col("n") * factor).groupBy("term", "n").agg(F.min("best").alias("best"))
    return best.select("term", "n", F.col("best.term").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_n"))
