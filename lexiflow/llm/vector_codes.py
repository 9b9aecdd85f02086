"""Compresses vectors to one code per part, with codebooks learnt on whole numbers.

Each vector is cut into equal parts, and each part position has its own codebook.  The nearest entry is found by
equal-average search: entries are sorted by the sum of their components, and a part looks at them outwards from its own
sum.  The squared gap between two sums, over the number of components, never exceeds the squared distance, so a part
stops where that strictly exceeds its best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import run_folder

#: Scaled components are held between these bounds.
LARGEST = 1 << 62


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` its nearest row of ``entries``, ties to the first, and the squared distance."""
    width, last = entries.shape[1], len(entries)
    if max(abs(int(side)) for array in (parts, entries) for side in (array.min(initial=0), array.max(initial=0))) > (1 << 30) // width:
        parts, entries = parts.astype(object), entries.astype(object)  # beyond 64 bits when squared
    own, sums = parts.sum(1), entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    above = np.searchsorted(sums, own)
    below = above - 1
    which, best = np.full(len(parts), last), np.zeros(len(parts), parts.dtype)
    active = np.arange(len(parts))
    while len(active):
        low, high, mine = below[active], above[active], own[active]
        down = mine - sums[np.maximum(low, 0)]
        up = sums[np.minimum(high, last - 1)] - mine
        lower = (high == last) | ((low >= 0) & (down <= up).astype(bool))
        gap = np.where(lower, down, up)
        open_ = ((low >= 0) | (high < last)) & ((which[active] == last) | (gap * gap <= width * best[active]).astype(bool))
        active, lower = active[open_], lower[open_]
        entry = order[np.where(lower, below[active], above[active])]
        distance = ((parts[active] - entries[entry]) ** 2).sum(1)
        better = (which[active] == last) | (distance < best[active]).astype(bool)
        better |= (distance == best[active]).astype(bool) & (entry < which[active])
        best[active[better]], which[active[better]] = distance[better], entry[better]
        below[active[lower]] -= 1
        above[active[~lower]] += 1
    return which, best


def _whole(vectors: pa.Array, scale: int, n_parts: int) -> np.ndarray:
    """Scaled components rounded down, as (vector, part, component)."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(scale))
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), n_parts, -1)


def _entry_sums(codebooks: np.ndarray, scale: int):
    """Sums and counts of the parts nearest to each entry, one row per task and component."""
    n_parts, size, width = codebooks.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_parts, size, width), object), np.zeros((n_parts, size), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch["vector"], scale, n_parts)
            for part in range(n_parts):
                own = parts[:, part]
                nearest, _ = nearest_entries(own, codebooks[part])
                counts[part] += np.bincount(nearest, minlength=size)
                # High and low halves, so that 64-bit sums stay exact.
                for shift, half in ((32, own >> 32), (0, own & 0xFFFFFFFF)):
                    total = np.zeros((size, width), np.int64)
                    np.add.at(total, nearest, half)
                    sums[part] += total.astype(object) << shift
        part, entry, place = (axis.ravel() for axis in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array((part * size + entry) * width + place), pa.array(map(Decimal, sums.ravel()), pa.decimal128(38, 0)),
             pa.array(np.repeat(counts.ravel(), width))], names=["place", "total", "count"])
    return add


def _codes(codebooks: np.ndarray, scale: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch["vector"], scale, len(codebooks))
            found = [nearest_entries(parts[:, part], codebook) for part, codebook in enumerate(codebooks)]
            codes = np.stack([which for which, _ in found], 1).astype(np.uint8)
            errors = [min(sum(map(int, row)), (1 << 63) - 1) for row in zip(*(distance for _, distance in found))]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([code.tobytes().hex() for code in codes]), pa.array(errors, pa.int64())],
                names=["vec_id", "label", "code", "error"])
    return encode


def compress(vectors: DataFrame, n_parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    Components are multiplied by ``scale`` and rounded down.  The codebooks start from the vectors with the smallest ids
    (nulls last, repeated ids by their vectors), and each of ``rounds`` replaces every entry by the mean, rounded down, of
    the parts nearest to it; an entry without any stays.  ``code`` has two hexadecimal digits for each part, ``error`` is
    the squared distance from the entries, and ``label_error`` its sum over the rows with the same label, nulls together.

    Vectors that are null or hold null or non-finite components are left out.  All others must have the same length, a
    multiple of ``n_parts``.  Scaled components beyond 2^62 count as 2^62, and errors stop at the largest long.  An empty
    table gives an empty result.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a part's code has two hexadecimal digits: 1 to 256 entries")
    spark = vectors.sparkSession
    schema = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label")).schema
    vectors = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"),
                             F.col(label_column).alias("label"))
    vectors = vectors.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"]
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    if not len(first):
        return spark.createDataFrame([], f"vec_id {schema['vec_id'].dataType.simpleString()}, code string, error long, "
                                         "label_error long, codebooks_sha256 string")
    codebooks = np.ascontiguousarray(_whole(first.combine_chunks(), scale, n_parts).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(_entry_sums(codebooks, scale), "place long, total decimal(38,0), count long")
        # As many rows as the codebooks have components, whatever the number of vectors.
        sums = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0")
        for row in sums.collect():
            codebooks.flat[row["place"]] = int(row["total"]) // row["count"]
    listed = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    folder = run_folder(spark, "vector-codes")
    vectors.mapInArrow(_codes(codebooks, scale), f"{types}, code string, error long").write.parquet(f"{folder}/codes")
    # Read back, the rows have no partitioning of their own, so the join can split a very common label.
    coded = spark.read.parquet(f"{folder}/codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total"))
    totals = totals.select("of_label", F.least("total", F.lit((1 << 63) - 1)).cast("long").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(listed).alias("codebooks_sha256"))
