"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

A signature takes two permutations of the 32-bit integers: one scatters the shingle hashes, the other, shifted
circularly by one more step for each coordinate, yields every minimum.  Bands of the signature propose pairs, and
full shingle sets decide them.

Documents with equal sets are merged first.  Within a bucket of a band each member is compared with two pivots only.
If that leaves a bucket in several groups, the members outside its largest group are compared with all others, so
groups come out as if all pairs had been compared, and thousands of near copies cost two comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.columns import unused_names
from lexiflow.llm.components import smallest_reachable
from lexiflow.llm.words import mix, runs_of, slices, split_words
from lexiflow.session import run_folder

#: 36 bands of 6 coordinates miss a pair at a similarity of 0.8 with a probability of 2e-5.
BANDS, BAND_WIDTH = 36, 6
#: Pairs whose signatures agree in fewer coordinates than this share can't reach a similarity of 0.8 (7 deviations off).
SKETCH_MARGIN = 0.18
#: Shingles of the documents of a bucket that are compared with another such block at once, on average.
BLOCK_SHINGLES = 1 << 16

_PRINTS = "doc_id long, text_hash long, n_shingles long, key_a long, key_b long, sketch binary, bands array<long>"
_PRINTS_ARROW = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                           ("key_a", pa.int64()), ("key_b", pa.int64()), ("sketch", pa.binary()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text its distinct runs of ``size`` lower-cased words as sorted hashes; a shorter text is one run."""
    words = split_words(texts, fold_case=True)
    runs = runs_of(words.hashes, size)
    out = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(mix(runs_of(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], coordinates: int = BANDS * BAND_WIDTH) -> np.ndarray:
    """One row of circulant MinHash coordinates for each non-empty set."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(sets)), np.uint32)
    x, y = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(coordinates):
        np.add(scattered, np.uint32(k), out=x)
        for factor, shift in ((0x9E3779B1, 15), (0x85EBCA77, 13)):
            np.multiply(x, np.uint32(factor), out=x)
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
        np.multiply(x, np.uint32(0xC2B2AE3D), out=x)
        out[k] = np.minimum.reduceat(x, starts)
    return out.T


def _fingerprints(size: int):
    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices(batches):
            sets = shingle_sets(docs["text"], size)
            counts = np.array([len(s) for s in sets], np.int64)
            keys, full = np.zeros((2, len(sets)), np.uint64), np.flatnonzero(counts)
            sketches, bands = [None] * len(sets), [None] * len(sets)
            if len(full):
                kept = [sets[i] for i in full]
                starts = np.cumsum(counts[full]) - counts[full]
                shingles = np.concatenate(kept)
                for row, seed in enumerate((0x1F3D5B79, 0x2468ACE1)):
                    keys[row, full] = np.add.reduceat(mix(shingles ^ np.uint64(seed)), starts)
                signature = signatures(kept)
                key = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(full), 0)
                for column in range(BAND_WIDTH):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, column::BAND_WIDTH].astype(np.uint64))
                sketch = signature.astype(np.uint8)
                for place, i in enumerate(full):
                    sketches[i], bands[i] = sketch[place].tobytes(), key[place].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                docs["doc_id"], docs["text_hash"], pa.array(counts), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], schema=_PRINTS_ARROW)
    return make


def _alike(least: float):
    """Keeps the pairs whose sketches agree in a share of at least ``least``."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                               for name in ("sketch_a", "sketch_b"))
                yield batch.filter(pa.array((left == right).mean(axis=1) >= least)).select(["a", "b"])
    return keep


def _sets_of(size: int):
    """Shingle sets as 64-bit hashes, and the lower halves of these."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary()), ("halves", pa.binary())])

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices(batches):
            sets = shingle_sets(docs["text"], size)
            yield pa.RecordBatch.from_arrays([docs["node"], *(pa.array([s.astype(kind).tobytes() for s in sets], pa.binary())
                                                              for kind in (np.uint64, np.uint32))], schema=schema)
    return make


def _alike_across(percent: int):
    """The pairs between two blocks that differ in group and are similar by the lower halves of their shingle hashes.

    Equal shingles have equal halves, so no similar pair is missed.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def fields(block: pa.Scalar) -> list[np.ndarray]:
        node, n, group, shingles = block.values.flatten()
        return [node.to_numpy(), n.to_numpy(), group.to_numpy(), np.frombuffer(b"".join(shingles.to_pylist()), np.uint32)]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few, many in zip(batch["few"], batch["many"]):
                nodes, sizes, groups, shingles = fields(many)
                starts, found = np.cumsum(sizes) - sizes, [np.zeros((0, 2), np.int64)]
                few_nodes, few_sizes, few_groups, few_shingles = fields(few)
                for node, group, own in zip(few_nodes, few_groups, np.split(few_shingles, np.cumsum(few_sizes)[:-1])):
                    own = np.sort(own)
                    shared = own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles
                    common = np.add.reduceat(shared, starts, dtype=np.int64)
                    near = np.flatnonzero((groups != group) & (100 * common >= percent * (len(own) + sizes - common)))
                    found.append(np.sort(np.column_stack([np.full(len(near), node), nodes[near]]), axis=1))
                pairs = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)
    return compare


def _confirmed(percent: int):
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])
    return keep


def near_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept, text_hash``, the last an xxhash64 of the text.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``percent`` hundredths.
    ``component_id`` is the smallest id reachable over links, and the document with that id is kept.  A text without
    words, a null text and a row with a null id are linked with nothing and kept; the latter has a null component.
    Rows that repeat an id and a text give equal rows.  Shingles are equal when their 64-bit hashes are.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are made for similarities of 80 to 100 percent")
    spark = docs.sparkSession
    folder = run_folder(spark, "near-dedup")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = written(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_fingerprints(shingle), _PRINTS), "prints")
    key = ["n_shingles", "key_a", "key_b"]
    classes = written(prints.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                      .agg(F.min(F.struct("doc_id", "text_hash")).alias("text"), F.first("sketch").alias("sketch"),
                           F.first("bands").alias("bands"))
                      .select(*key, F.col("text.doc_id").alias("reader"), F.col("text.text_hash").alias("reader_hash"),
                              "sketch", "bands", F.monotonically_increasing_id().alias("node")), "classes")
    members = classes.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("n"))
    # Two pivots for each bucket.  The one with the most company over all its buckets is the likely source of the
    # copies around it.  For the other each bucket orders the nodes in its own way, so documents meet many.
    shared = written(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared")
    members = written(members.join(shared, "bucket"), "shared-members")
    company = written(members.groupBy("node").agg(F.sum("size").alias("company")), "company")
    salt = F.xxhash64("bucket")
    pivots = written(members.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot"),
        F.min(F.col("node").bitwiseXOR(salt)).bitwiseXOR(salt).alias("other")), "pivots")
    members = written(members.drop("size").join(pivots, "bucket"), "members")
    sketches = classes.select("node", "n_shingles", "sketch")

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose sketches agree."""
        sides = [sketches.toDF(side, f"n_{side}", f"sketch_{side}") for side in "ab"]
        return (pairs.distinct().join(sides[0], "a").join(sides[1], "b")
                .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                .select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike(percent / 100 - SKETCH_MARGIN), "a long, b long"))

    # The texts of all that share a bucket move once.  From here on only their shingle sets travel.
    readers = written(members.select("node").distinct().join(classes, "node").select("reader", "reader_hash", "node"), "readers")
    own = (F.col("doc_id") == F.col("reader")) & (F.xxhash64("text") == F.col("reader_hash"))
    sets = written(texts.join(readers.hint("shuffle_hash"), own).select("node", "text").mapInArrow(
        _sets_of(shingle), "node long, shingles binary, halves binary"), "sets")

    def linked(close: DataFrame, name: str) -> DataFrame:
        """The pairs ``a, b`` that full sets confirm."""
        sides = [sets.select("node", "shingles").toDF(side, f"set_{side}") for side in "ab"]
        return written(close.join(sides[0], "a").join(sides[1], "b").select("a", "b", "set_a", "set_b")
                       .mapInArrow(_confirmed(percent), "a long, b long"), f"{name}-links")

    def between_groups(pairs: DataFrame) -> DataFrame:
        """The pairs whose ends are not in one group yet."""
        ends = [groups.toDF(side, f"group_{side}") for side in "ab"]
        known = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
        return known.where("not group_a <=> group_b or group_a is null").select("a", "b")

    def joined(links: DataFrame, name: str) -> DataFrame:
        """The groups after further ``links``, which are followed between whole groups."""
        ends = [groups.toDF(side, f"group_{side}") for side in "ab"]
        moved = links.join(ends[0], "a", "left").join(ends[1], "b", "left").select(
            F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
        merged = smallest_reachable(moved).toDF("component", "merged")
        known = groups.union(moved.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(groups, "node", "left_anti")
                             .select("node", F.col("node").alias("component")))
        return written(known.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component")), name)

    pairs = members.select(F.explode(F.array("pivot", "other")).alias("a"), F.col("node").alias("b"))
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    close = written(alike(pairs), "close")
    # Each node first tries the pivot with the most company.  That joins most copies at one comparison each, and only
    # pairs between the groups found are left to compare.
    ends = close.select("a", "b").union(close.select("b", "a")).toDF("node", "pivot").join(company.toDF("pivot", "company"), "pivot")
    first = ends.groupBy("node").agg(F.max(F.struct("company", (-F.col("pivot")).alias("pivot")))["pivot"].alias("pivot"))
    first = first.select(F.least("node", -F.col("pivot")).alias("a"), F.greatest("node", -F.col("pivot")).alias("b")).distinct()
    groups = smallest_reachable(linked(first, "first"))
    groups = joined(linked(between_groups(close), "pivot"), "pivot-groups")
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    placed = written(placed.select("bucket", "node", "n", "pivot", "group"), "placed")
    # Buckets that hold more than one group: their members may still be linked across the groups.  All members outside
    # the largest group are compared with the whole bucket, block by block.
    counted = placed.groupBy("bucket", "group").agg(F.count("*").alias("size"), F.sum("n").alias("n"))
    open_buckets = counted.groupBy("bucket").agg(F.max(F.struct("size", "group"))["group"].alias("largest"), F.count("*").alias("groups"),
                                                 F.sum("size").alias("size"), F.sum("n").alias("total")).where("groups > 1 and size > 2")
    rest = placed.where("node <> pivot").join(written(open_buckets, "open"), "bucket")
    rest = rest.join(sets.select("node", "halves"), "node")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / BLOCK_SHINGLES)).alias("block")
    member = F.collect_list(F.struct("node", "n", "group", "halves"))
    rest = written(rest.groupBy("bucket", (F.col("group") != F.col("largest")).alias("outside"), block).agg(member.alias("members")), "blocks")
    few = rest.where("outside").select("bucket", F.col("members").alias("few"))
    across = few.join(rest.select("bucket", F.col("members").alias("many")), "bucket").select("few", "many")
    across = linked(across.mapInArrow(_alike_across(percent), "a long, b long").distinct(), "across")
    if not across.isEmpty():
        groups = joined(across, "across-groups")
    named = classes.join(groups, "node", "left").select(*key, "reader", F.coalesce("component", "node").alias("group"))
    least = written(named.groupBy("group").agg(F.min("reader").alias("component_id")), "least")
    named = written(named.join(least, "group").select(*key, "component_id"), "named")
    return (prints.join(named, key, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "text_hash")
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_groups`` keeps, with all their columns; repeated rows become one."""
    groups = near_groups(docs, shingle, percent, id_column, text_column)
    name, digest = unused_names(docs, "dropped_id", "dropped_hash")
    dropped = groups.where("not kept").select("doc_id", "text_hash").distinct().toDF(name, digest)
    found = docs.join(dropped, (F.col(id_column) == F.col(name)) & (F.xxhash64(text_column) == F.col(digest)), "left_anti")
    repeats = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return found if repeats.isEmpty() else found.distinct()
