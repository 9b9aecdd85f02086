"""Ordering operators: top-k per group, dense ranks and global positions.

Top-k per group is written as ``row_number() <= k`` over a window; Spark turns
that filter into a partial per-task limit below the shuffle, so a group holding a
third of all rows still sends at most k rows per task to the final sort.

A global 1-based position (line numbers of a sorted report) is computed without
funnelling rows through one task: rows are range-partitioned and sorted within
partitions, the result is checkpointed so its partition boundaries are fixed,
and each row's position is its partition's offset (from a tiny table of
per-partition counts) plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import checkpoint_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order`` (a total order), numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_tied(df: DataFrame, group: Sequence[str], score: str, tie: str, k: int, rank_col: str = "rank",
               tolerance: float = 1e-9) -> DataFrame:
    """The first k rows of each group by a positive score, best first; scores within a relative ``tolerance`` are ties.

    Ties are ordered by ``tie``.  Rows are first sorted into steps of the logarithm as wide as the tolerance.  Ties lie in
    the same step or in neighbouring ones, so the first k rows of the best 2k steps hold the result, however many rows
    of a group are equal.
    """
    step = F.floor(F.log(score) / tolerance)
    few = top_k_per_group(df.withColumn("_step", step), [*group, "_step"], [F.col(tie).asc()], k, "_place")
    few = top_k_per_group(few, group, [F.col("_step").desc(), F.col(tie).asc()], 2 * k * k, "_place")
    by_score = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(tie).asc())
    lower = F.coalesce(F.col(score) < F.lag(score).over(by_score) * (1 - tolerance), F.lit(False))
    few = few.withColumn("_lower", lower.cast("int"))
    few = few.withColumn("_level", F.sum("_lower").over(by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return top_k_per_group(few, group, [F.col("_level").asc(), F.col(tie).asc()], k, rank_col).drop("_step", "_place", "_lower", "_level")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k (a distributed partial top-k, then one small sort)."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def sorted_partitions(df: DataFrame, order: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partitions and sorts within partitions: partition i precedes partition i+1."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def with_global_position(df: DataFrame, order: Sequence[str | Column], position: str = "position",
                         num_partitions: int | None = None, keep: Sequence[str | Column] = ("*",)) -> DataFrame:
    """Adds a 1-based position following ``order``, which must be a total order.

    Runs one job to write the sorted rows to the session's checkpoint folder;
    the returned DataFrame reads them back with fixed partitions.  Only the
    columns of ``keep`` are written, and only what they and the order need is
    sorted.
    """
    checkpoint_root(df.sparkSession)
    fixed = sorted_partitions(df, order, num_partitions).select(*keep).checkpoint(eager=True)
    tagged = fixed.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return out.withColumn(position, (F.col("_offset") + local_index + 1).cast("bigint")).drop(
        "_part", "_row", "_offset")
