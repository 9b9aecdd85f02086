"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import run_folder


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component named by its smallest node.

    Alternates two steps until no edge changes.  The large step links each larger neighbour of a node to the
    smallest neighbour, the small step does so with the smaller ones.  Each step keeps at most as many edges as
    it got, and the number of rounds grows with the logarithm of the longest chain.  Every round is written to the
    run's folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def nearest(links: DataFrame, name: str) -> DataFrame:
        """The smallest neighbour of each node, read back so that joins can split a node with very many edges."""
        return written(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), name)

    def large(links: DataFrame) -> DataFrame:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        return both.join(nearest(both, f"{turn}-large"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    def small(links: DataFrame) -> DataFrame:
        least = nearest(links, f"{turn}-small")
        moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b")))

    def checksum(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "0")
    state, turn = checksum(links), 0
    while state[0]:
        turn += 1
        links = written(small(large(links).where("a <> b").distinct()).where("a <> b").distinct(), str(turn))
        before, state = state, checksum(links)
        if before == state:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
