"""Exact search for the highest inner products with paged M-trees.

One more coordinate brings all vectors to the same length, so the highest inner products become the smallest
Euclidean distances.  Spark deals the vectors to trees of bounded size.  Each tree keeps its vectors in pages around
a pivot, and its pages in groups around another.  Every node stores its covering radius and its distance to the
parent, every vector its distance to the page's pivot.  A best-first search opens nodes by their smallest possible
distance and ends when none can beat the answers at hand.  By the triangle inequality, the stored distances rule out
most nodes before a distance to them is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 128
TREE_VECTORS = 16_384
BLOCK = 128
#: Slack of compared distances, far above the rounding of doubles and below the step between integer scores.
SLACK = 1e-6


def scaled(vector: Column, factor: int = 256) -> Column:
    """``floor(factor * x)`` of each component; null if the vector or a component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    gaps = points - point
    return np.sqrt(np.einsum("ij,ij->i", gaps, gaps))


def _spread_pivots(points: np.ndarray, n: int) -> np.ndarray:
    """Evenly placed rows as pivots; equal ones do no harm."""
    return points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)]


def _nearest(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots ** 2).sum(1) - 2 * points @ pivots.T, axis=1)


def _balanced(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Groups of at most ``size`` near points, as row numbers."""
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            yield rows
            continue
        owner = _nearest(points[rows], _spread_pivots(points[rows], max(2, min(16, len(rows) // size + 1))))
        parts = [rows[owner == i] for i in np.unique(owner)]
        if len(parts) == 1:  # equal points
            parts = np.array_split(rows, -(-len(rows) // size))
        todo += parts


class Tree:
    """An M-tree of three levels over the vectors of one deal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        self.top = norms.max(initial=0.0)
        self.vectors, self.points = vectors, np.column_stack([vectors, np.sqrt(self.top - norms)])
        self.ids, self.pages, pivots = ids, [], []
        for rows in _balanced(self.points, PAGE):
            pivot = self.points[rows].mean(0)
            apart = _distances(self.points[rows], pivot)
            order = np.argsort(apart)
            self.pages.append((rows[order], apart[order]))
            pivots.append(pivot)
        self.pivots = np.array(pivots).reshape(len(pivots), self.points.shape[1])
        self.radii = np.array([apart[-1] for _, apart in self.pages])
        self.groups = []
        for pages in _balanced(self.pivots, 16):
            center = self.pivots[pages].mean(0)
            apart = _distances(self.pivots[pages], center)
            self.groups.append((center, (apart + self.radii[pages]).max(), pages, apart))

    def best(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest ``(score, id)`` without the query's own id, ties to smaller ids."""
        point = np.append(query, 0.0)
        length = point @ point + self.top
        exact = np.sqrt(point @ point) * np.sqrt(self.top) < 2 ** 52  # then doubles hold every sum of products
        found: list[tuple[int, int]] = []  # a heap of (score, -id), the weakest answer first
        reach = np.inf
        away = _distances(np.array([g[0] for g in self.groups]), point)
        queue = [(max(0.0, d - g[1]), 0, i, d) for i, (g, d) in enumerate(zip(self.groups, away.tolist()))]
        heapq.heapify(queue)
        while queue:
            least, level, node, apart = heapq.heappop(queue)
            if least > reach:
                break
            if level == 0:
                _, _, pages, stored = self.groups[node]
                pages = pages[np.abs(apart - stored) - self.radii[pages] <= reach]
                for page, d in zip(pages.tolist(), _distances(self.pivots[pages], point).tolist()):
                    if d - self.radii[page] <= reach:
                        heapq.heappush(queue, (max(0.0, d - self.radii[page]), 1, page, d))
                continue
            rows, stored = self.pages[node]
            first, last = np.searchsorted(stored, (apart - reach, apart + reach)) if reach < np.inf else (0, len(rows))
            rows = rows[first:last + 1]
            scores = np.rint(self.points[rows, :-1] @ point[:-1]).astype(np.int64) if exact else self.vectors[rows] @ query
            if len(found) == k:
                rows, scores = rows[scores >= found[0][0]], scores[scores >= found[0][0]]
            for score, name in zip(scores.tolist(), self.ids[rows].tolist()):
                if name == own:
                    continue
                if len(found) < k:
                    heapq.heappush(found, (score, -name))
                elif (score, -name) > found[0]:
                    heapq.heapreplace(found, (score, -name))
            if len(found) == k:
                reach = float(np.sqrt(max(0.0, length - 2 * found[0][0]))) + SLACK * max(1.0, length) ** 0.5
        return [(score, -name) for score, name in sorted(found, reverse=True)]


_ROWS = "tree int, kind int, ids binary, vectors binary"
_ROWS_ARROW = pa.schema([("tree", pa.int32()), ("kind", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])


def _blocks(trees: int, every_tree: bool, kind: int, width: int):
    """Packs vectors to blocks: each vector for its own tree, or each block for all trees."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, owner = batch["vec_id"].to_numpy(), batch["tree"].to_numpy()
            vectors = np.zeros((len(ids), width), np.int64)
            for row, vector in enumerate(batch["vector"]):
                values = vector.values.to_numpy(zero_copy_only=False)
                vectors[row, :len(values)] = values
            groups = [np.arange(len(ids))] if every_tree else [np.flatnonzero(owner == t) for t in np.unique(owner)]
            for group in groups:
                for begin in range(0, len(group), BLOCK):
                    rows = group[begin:begin + BLOCK]
                    for tree in range(trees) if every_tree else (int(owner[rows[0]]),):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([tree], pa.int32()), pa.array([kind], pa.int32()),
                            pa.array([ids[rows].tobytes()]), pa.array([vectors[rows].tobytes()])], schema=_ROWS_ARROW)
    return pack


def _search(k: int, width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        current, parts, tree = None, [], None
        for batch in batches:
            for number, kind, ids, vectors in zip(*(batch[name] for name in _ROWS_ARROW.names)):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                vectors = np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(ids), width)
                if number != current:
                    current, parts, tree = number, [], None
                if kind.as_py() == 0:
                    parts.append((ids, vectors))
                    continue
                if not parts:
                    continue
                tree = tree or Tree(*(np.concatenate(column) for column in zip(*parts)))
                rows = [(int(own), name, score) for own, query in zip(ids, vectors)
                        for score, name in tree.best(query, int(own), k)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["query_id", "vec_id", "score"])
    return run


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                     vector_column: str = "embedding", factor: int = 256) -> DataFrame:
    """For each query row its ``k`` highest inner products with the other rows: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``.  Components are taken as ``floor(factor * x)``; scores are exact
    integers and must fit 64 bits.  Equal scores rank by smaller id.  With fewer than ``k`` others all
    are returned.  Rows with a null id, a null vector or a component that is null or not finite take no part.  Rows
    that repeat id and vector count once; a query never meets rows with its own id.  Shorter vectors end in zeros.
    """
    spark = vectors.sparkSession
    sound = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), scaled(F.col(vector_column), factor).alias("vector"))
             .where("vec_id is not null and vector is not null").distinct())
    n, width = sound.agg(F.count("*"), F.max(F.size("vector"))).first()
    trees, width = max(1, -(-n // TREE_VECTORS)), width or 1
    dealt = sound.withColumn("tree", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(trees)).cast("int"))
    stored = dealt.mapInArrow(_blocks(trees, False, 0, width), _ROWS)
    asked = dealt.where(is_query).mapInArrow(_blocks(trees, True, 1, width), _ROWS)
    found = (stored.union(asked).repartition(trees, "tree").sortWithinPartitions("tree", "kind")
             .mapInArrow(_search(k, width), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
