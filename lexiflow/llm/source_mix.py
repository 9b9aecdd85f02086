"""Mixes sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are dealt to permuted blocks, and a source's target becomes an exact quota of blocks.  The
tree halves the output shards again and again, and draws at each node how many blocks of each source go left, as if
all blocks had been shuffled.  A shard therefore knows its blocks without any list of all blocks, no two shards share
one, and each shard is shuffled on its own.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Words a block holds on average.
BLOCK_WORDS = 32_768
#: Bits by which the search for the last block narrows in one pass.
STEP_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Splits ``share`` of all sizes by weight; what exceeds ``most`` times a source's size is shared again."""
    goals, rest = [0.0] * len(sizes), share * sum(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            goals[i] = most * sizes[i] if full else unit * weights[i]
            rest -= goals[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return goals


@dataclass
class Singles:
    """Single documents: those in ``extra``, and in each run of blocks all that have no more words than its limit."""

    extra: set[int] = field(default_factory=set)
    ends: list[int] = field(default_factory=list)
    limits: list[float] = field(default_factory=list)

    def hold(self, place: int, block: int, size: int) -> bool:
        run = bisect_right(self.ends, block)
        return place in self.extra or run < len(self.ends) and 0 < size <= self.limits[run]


@dataclass
class Quota:
    """What the mix takes of one source: ``blocks`` in permuted order, over and over, and single documents after them.

    The single documents are dealt to ``more`` blocks of their own.
    """

    size: int
    target: float
    smallest: int
    bits: int = 0
    blocks: int = 0
    more: int = 0
    singles: list[Singles] = field(default_factory=list)

    def copies(self, place: int, size: int) -> list[int]:
        """The blocks that hold a document's copies."""
        block = place >> 63 - self.bits
        found = list(range(block, self.blocks, 1 << self.bits))
        return found + [self.blocks + (place + turn) % self.more for turn, chosen in enumerate(self.singles)
                        if chosen.hold(place, block, size)]


class SplittingTree:
    """Deals the blocks of all sources to shards; equal arguments give equal deals on every machine."""

    def __init__(self, quotas: list[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self.drawn: dict[tuple[int, int], np.ndarray] = {}

    def _left(self, low: int, high: int, counts: np.ndarray) -> np.ndarray:
        if (low, high) not in self.drawn:
            if len(self.drawn) > 100_000:
                self.drawn.clear()
            middle, total = (low + high) // 2, int(counts.sum())
            random = np.random.Generator(np.random.Philox(key=[self.seed, low << 32 | high]))
            take = total * (middle - low) // (high - low)
            left = np.zeros_like(counts)
            for i, count in enumerate(counts.tolist()):  # one source after another, each from what is left
                if take:
                    left[i] = _hypergeometric(random, count, total - count, take)
                total, take = total - count, take - int(left[i])
            self.drawn[low, high] = left
        return self.drawn[low, high]

    def shard_of(self, source: int, block: int) -> int:
        """The shard that draws the ``block``-th block of a source."""
        low, high, counts = 0, self.shards, self.quotas
        while high - low > 1:
            left, middle = self._left(low, high, counts), (low + high) // 2
            if block < left[source]:
                high, counts = middle, left
            else:
                low, counts, block = middle, counts - left, block - int(left[source])
        return low


def _hypergeometric(random: np.random.Generator, good: int, bad: int, take: int) -> int:
    if good + bad < 1_000_000_000:
        return int(random.hypergeometric(good, bad, take))
    share = good / (good + bad)  # numpy's sampler ends there; the normal limit is exact to far below one block in a million
    spread = np.sqrt(take * share * (1 - share) * (good + bad - take) / max(1, good + bad - 1))
    return int(np.clip(round(random.normal(take * share, spread)), max(0, take - bad), min(good, take)))


def _plan(sized: DataFrame, share: float, most: float, weights: tuple[float, ...]) -> dict[str | None, Quota]:
    """Quotas by source.  One row per source comes to the driver, then the documents of one block of each at a time.

    Documents are taken in the order of their places.  One that is longer than what its source still lacks is left
    out, and the search goes on behind its block among those that are short enough.  What is still lacking then is
    filled with documents that the mix holds already, as long as none comes more than ``most`` times.
    """
    smallest = F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest")
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), smallest).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    goals = targets([r.size for r in rows], [weights[i % len(weights)] for i in range(len(rows))], share, most)
    plan = {r.source: Quota(r.size, goal, r.smallest or 1) for r, goal in zip(rows, goals)}
    rest, begins, limits, cells, full = {}, {}, {}, {}, {}
    for source, quota in plan.items():
        quota.bits = max(0, min(50, (quota.size // BLOCK_WORDS).bit_length()))
        full[source] = rounds = int(quota.target // quota.size) if quota.size else 0
        quota.blocks, rest[source] = rounds << quota.bits, quota.target - rounds * quota.size
        begins[source], limits[source] = 0, float("inf")

    def inside(width: dict[str | None, int]) -> DataFrame:
        """The documents that may fit, of the cell in which each source's target lies, with the next bits of their place."""
        found = [(s, *cells[s], step, plan[s].bits, begins[s], limits[s]) for s, step in width.items()]
        kinds = "named string, bits int, cell long, step int, all_bits int, begin long, longest double"
        bounds = F.broadcast(sized.sparkSession.createDataFrame(found, kinds))
        return (sized.where("size > 0").join(bounds, F.col("source").eqNullSafe(F.col("named")))
                .where(F.expr("shiftrightunsigned(place, 63 - bits) = cell AND size <= longest"))
                .where(F.expr("shiftrightunsigned(place, 63 - all_bits) >= begin"))
                .withColumn("next", F.expr("shiftrightunsigned(place, 63 - bits - step)")))

    lacking = dict(rest)  # what single documents have to fill
    for again in (False, True):
        for source, quota in plan.items():
            quota.singles.append(Singles())
            if again:  # all that the first search left out are too long, so this one finds what is in the mix
                begins[source] = 0 if full[source] + 2 <= most else 1 << quota.bits
                limits[source] = rest[source]
        while sought := [s for s, q in plan.items() if rest[s] >= q.smallest and begins[s] < 1 << q.bits]:
            cells = {s: (0, 0) for s in sought}
            while width := {s: step for s in sought if (step := min(STEP_BITS, plan[s].bits - cells[s][0]))}:
                sums = inside(width).groupBy("source", "next").agg(F.sum("size").alias("size")).collect()
                by_cell = {(r.source, r.next): r.size for r in sums}
                for source, step in width.items():
                    bits, cell = cells[source]
                    cell <<= step
                    while (size := by_cell.get((source, cell), 0)) <= rest[source] and cell + 1 < 1 << bits + step:
                        rest[source] -= size
                        cell += 1
                    cells[source] = (bits + step, cell)
            last = inside({s: 0 for s in sought}).groupBy("source", "place").agg(F.sum("size").alias("size")).collect()
            for source in sought:
                quota, block = plan[source], cells[source][1]
                if begins[source] == 0 and not again:
                    quota.blocks, lacking[source], limits[source] = quota.blocks + block, rest[source], 0
                quota.singles[again].ends += [block, block + 1]
                quota.singles[again].limits += [limits[source], 0]
            for row in sorted(last, key=lambda r: r.place):
                if row.size <= rest[row.source]:
                    rest[row.source] -= row.size
                    plan[row.source].singles[again].extra.add(row.place)
            for source in sought:
                begins[source], limits[source] = cells[source][1] + 1, rest[source]
    for source, quota in plan.items():
        quota.more = -int(-(lacking[source] - rest[source]) // BLOCK_WORDS)
    return plan


def _drawn(docs: DataFrame, row: Column, weights: tuple[float, ...], share: float, most: float, shards: int, seed: int,
           text_column: str, id_column: str, source_column: str) -> DataFrame:
    """``row, size, place, drawn`` for each row of ``docs``; ``drawn`` has ``source_size, target, shards``."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 1)
    sized = docs.select(row.alias("row"), F.col(source_column).cast("string").alias("source"),
                        word_count(F.col(text_column)).alias("size"), place.alias("place"))
    folder = run_folder(docs.sparkSession, "source-mix")
    sized.drop("row").write.parquet(folder)  # the search reads the sizes several times, the texts only once
    plan = _plan(docs.sparkSession.read.parquet(folder), share, most, weights)
    numbers = {name: i for i, name in enumerate(plan)}
    quotas = [q.blocks + q.more for q in plan.values()]

    @F.pandas_udf("source_size long, target double, shards array<int>")
    def deal(sources: pd.Series, sizes: pd.Series, places: pd.Series) -> pd.DataFrame:
        tree, rows = SplittingTree(quotas, shards, seed), []
        for name, size, place in zip(sources, sizes.tolist(), places.tolist()):
            name = None if pd.isna(name) else name
            quota = plan[name]
            rows.append((quota.size, quota.target, [tree.shard_of(numbers[name], b) for b in quota.copies(place, size)]))
        return pd.DataFrame(rows, columns=["source_size", "target", "shards"])

    return sized.select("row", "size", "place", deal("source", "size", "place").alias("drawn"))


def draw(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, shards: int = 64,
         seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, shards``, the shards of its copies in the mix.

    The mix holds ``share`` times the words of all documents.  Sources in order of their names, null last, weigh
    ``weights``, repeating, and none gives more than ``most`` times its words.  Whole documents are taken, so a source
    misses its target by less than the smallest document with words that it could still give.  Short documents
    may come twice where a long one doesn't fit once.  Documents without words are taken with whole blocks only.  Rows
    that repeat id and text share a place.  Equal arguments give equal draws.  The number of sources must fit the driver.
    """
    drawn = _drawn(docs, F.col(id_column), weights, share, most, shards, seed, text_column, id_column, source_column)
    return drawn.select(F.col("row").alias("doc_id"), "size", "drawn.*")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, shards: int = 64,
        seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as ``draw`` takes them, by shard and in random order within each."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    drawn = _drawn(docs, row, weights, share, most, shards, seed, text_column, id_column, source_column)
    copies = drawn.select("row", "place", F.posexplode("drawn.shards").alias("copy", "shard"))
    return (copies.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "place", "copy"))
            .select("row.*"))
