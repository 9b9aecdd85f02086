"""Removal of passages that repeat across documents, found through fixed-block anchors.

Every text is cut into non-overlapping blocks of half a window, and the hashes of these blocks are the index.  Any
window that occurs in two documents holds a whole block of the earlier one, so probing the index with every rolling
run of block length finds each shared passage.  Around the hits, whole windows are then compared, which extends every
hit to the maximal exact repeat.

Window hashes travel packed: one row carries those of many documents for one bucket of the hash range.  Buckets
depend on the hash alone, so a passage that very many documents share spreads over as many buckets as it has windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.words import Words, mix, runs_of, slices, split_words

WINDOW = 50

_INDEX, _PROBE = 0, 1
_PACKED = "bucket int, kind int, prints binary, docs binary, counts binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("prints", pa.binary()),
                           ("docs", pa.binary()), ("counts", pa.binary())])
_FOUND = "doc_id long, codes binary"
_FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("codes", pa.binary())])
_ANSWER = "slot int, docs binary, codes binary"
_ANSWER_ARROW = pa.schema([("slot", pa.int32()), ("docs", pa.binary()), ("codes", pa.binary())])
#: Text that shares one packed row for each bucket.
_PACK_BYTES = 2 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in the upper 32 bits, the fingerprint within it in the lower 32."""
    return ((hashes >> _HALF) % np.uint64(buckets) << _HALF) | (hashes & _LOW)


def _pack(ids: np.ndarray, text_of: np.ndarray, hashes: np.ndarray, buckets: int, kind: int, wide: bool) -> pa.RecordBatch:
    """Rows of (bucket, hashes by document); ``wide`` keeps all 64 bits of a hash instead of 32."""
    bucket = ((hashes >> _HALF) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket, texts = bucket[order], text_of[order]
    prints = hashes[order] if wide else (hashes[order] & _LOW).astype(np.uint32)
    fresh = np.ones(len(order), bool)
    fresh[1:] = (bucket[1:] != bucket[:-1]) | (texts[1:] != texts[:-1])
    runs = np.flatnonzero(fresh)
    counts = np.diff(np.append(runs, len(order))).astype(np.int32)
    docs, run_bucket = ids[texts[runs]], bucket[runs]
    cuts = np.flatnonzero(np.append(True, run_bucket[1:] != run_bucket[:-1])) if len(runs) else runs
    ends = np.append(cuts[1:], len(runs)).astype(np.int64)
    places = np.append(runs, len(order))
    return pa.RecordBatch.from_arrays([
        pa.array(run_bucket[cuts].astype(np.int32)), pa.array(np.full(len(cuts), kind, np.int32)),
        pa.array([prints[places[a]:places[b]].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([docs[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())], schema=_PACKED_ARROW)


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of ``length`` words within one text."""
    hashes, text_of = runs_of(words.hashes, length), words.text_of
    first = np.flatnonzero(text_of[:len(hashes)] == text_of[length - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], text_of[first], first


def _anchors(block: int, buckets: int):
    """Index blocks and rolling probes of each document."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices(batches, most=_PACK_BYTES):
            ids, words = docs["doc_id"].to_numpy(), split_words(docs["text"])
            hashes, text_of, first = _runs(words, block)
            fixed = (first - words.first[text_of]) % block == 0
            yield _pack(ids, text_of[fixed], hashes[fixed], buckets, _INDEX, wide=False)
            yield _pack(ids, text_of, hashes, buckets, _PROBE, wide=False)
    return pack


def _rows(batches: Iterable[pa.RecordBatch], dtype: type) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bucket, kind, prints, docs, counts in zip(*(batch[name] for name in _PACKED_ARROW.names)):
            yield (bucket.as_py(), kind.as_py(), np.frombuffer(prints.as_buffer(), dtype),
                   np.repeat(np.frombuffer(docs.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int32)))


def _smallest(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash with the smallest document that holds it."""
    hashes, docs = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.append(True, hashes[1:] != hashes[:-1])
    return hashes[fresh], docs[fresh]


def _by_slot(docs: np.ndarray, codes: np.ndarray, slots: int) -> pa.RecordBatch:
    """Packs what was found for many documents into one row for each slot of documents."""
    slot = (mix(docs.astype(np.uint64)) % np.uint64(slots)).astype(np.int32)
    order = np.lexsort((docs, slot))
    slot, docs, codes = slot[order], docs[order], codes[order]
    cuts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
    return pa.RecordBatch.from_arrays([pa.array(slot[cuts]), *(
        pa.array([part.tobytes() for part in np.split(column, cuts[1:])], pa.binary()) for column in (docs, codes))],
        schema=_ANSWER_ARROW)


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the rows of its slot, which follow each other."""
    def flush(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        docs, codes = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(docs, kind="stable")
        docs, codes = docs[order], codes[order]
        cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(docs[cuts]), pa.array(
            [part.tobytes() for part in np.split(codes, cuts[1:])], pa.binary())], schema=_FOUND_ARROW)

    current, parts = None, []
    for batch in batches:
        for slot, docs, codes in zip(*(batch[name] for name in _ANSWER_ARROW.names)):
            if slot != current and parts:
                yield flush(parts)
                parts = []
            current = slot
            parts.append((np.frombuffer(docs.as_buffer(), np.int64), np.frombuffer(codes.as_buffer(), np.uint64)))
    if parts:
        yield flush(parts)


def _answers(wide: bool, slots: int):
    """For each document its hashes that an earlier one holds; without ``wide`` also those of that earlier one.

    Within a partition the index rows of a bucket come before its probes, so only the index of one bucket is held.
    """
    dtype = np.uint64 if wide else np.uint32

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, index, out, size = None, [], None, [], 0
        for bucket, kind, prints, docs in _rows(batches, dtype):
            if bucket != current:
                current, parts, index = bucket, [], None
            if kind == _INDEX:
                parts.append(_smallest([(prints, docs)]))
                if len(parts) == 64:
                    parts = [_smallest(parts)]
                continue
            if not parts:
                continue
            if index is None:
                index = _smallest(parts)
            place = np.minimum(np.searchsorted(index[0], prints), len(index[0]) - 1)
            hit = (index[0][place] == prints) & (index[1][place] < docs)
            if not hit.any():
                continue
            codes = prints[hit] if wide else prints[hit].astype(np.uint64) | np.uint64(bucket << 32)
            out.append((docs[hit], codes))
            if not wide:
                used = np.unique(place[hit])
                out.append((index[1][used], index[0][used].astype(np.uint64) | np.uint64(bucket << 32)))
            size += len(codes)
            if size > 1_000_000:
                yield _by_slot(*(np.concatenate(column) for column in zip(*out)), slots)
                out, size = [], 0
        if out:
            yield _by_slot(*(np.concatenate(column) for column in zip(*out)), slots)
    return answer


def _members(codes: pa.Array, hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which hashes are among the codes found for their own text."""
    found = np.zeros(len(hashes), bool)
    bounds = np.searchsorted(text_of, np.arange(len(codes) + 1))
    for i, own in enumerate(codes):
        if own.is_valid and bounds[i] < bounds[i + 1]:
            known = np.frombuffer(own.as_buffer(), np.uint64)
            found[bounds[i]:bounds[i + 1]] = np.isin(hashes[bounds[i]:bounds[i + 1]], known)
    return found


def _extended(window: int, block: int, buckets: int):
    """The whole windows around the anchors that were hit, as index and as probes."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices(batch.filter(batch["codes"].is_valid()) for batch in batches):
            ids, words = docs["doc_id"].to_numpy(), split_words(docs["text"])
            hashes, text_of, first = _runs(words, block)
            near = np.zeros(len(words.hashes) + 1, np.int64)
            near[first[_members(docs["codes"], _codes(hashes, buckets), text_of)] + 1] = 1
            near = np.cumsum(near)
            hashes, text_of, first = _runs(words, window)
            near = near[first + window - block + 1] > near[first]
            for kind in (_INDEX, _PROBE):
                yield _pack(ids, text_of[near], hashes[near], buckets, kind, wide=True)
    return pack


def _cut(window: int):
    """Each text without the words of its repeated windows."""
    schema = pa.schema([("doc_id", pa.int64()), ("kept_text", pa.string()), ("n_words", pa.int64()),
                        ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices(batches):
            words = split_words(docs["text"])
            hashes, text_of, first = _runs(words, window)
            begins = first[_members(docs["codes"], hashes, text_of)]
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            depth[begins] += 1
            np.subtract.at(depth, begins + window, 1)
            kept = np.cumsum(depth)[:-1] == 0
            texts, removed = [], []
            data = words.data.tobytes()
            for a, b in zip(words.first, words.first[1:]):
                if kept[a:b].all():
                    parts = data[words.starts[a]:words.ends[b - 1]].split() if b > a else []
                else:
                    chosen = np.flatnonzero(kept[a:b]) + a
                    parts = [data[s:e] for s, e in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())]
                texts.append(b" ".join(parts))
                removed.append(b - a - len(parts))
            yield pa.RecordBatch.from_arrays([
                docs["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)),
                pa.array(removed, pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in texts])], schema=schema)
    return cut


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per document without the passages that an earlier document holds.

    A word goes if it lies in ``window`` consecutive words that also occur in a document with a smaller id.  Windows
    are compared as the texts came in, so removals don't depend on each other.  Columns: ``doc_id, kept_text`` (kept
    words joined by one space), ``n_words, n_removed, kept_sha256``.

    A null text has no words.  A row with a null id has no place in the order: it keeps all its words and removes
    none elsewhere.  Rows that share an id don't remove each other's words.  Windows are equal when their 64-bit
    hashes are.
    """
    if window < 3:
        raise ValueError("a window takes three words at least")
    spark = docs.sparkSession
    block = (window + 1) // 2
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    named = texts.where("doc_id is not null")

    def answered(packed: DataFrame, wide: bool) -> DataFrame:
        dealt = packed.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
        found = dealt.mapInArrow(_answers(wide, buckets), _ANSWER)
        return found.repartition(buckets, "slot").sortWithinPartitions("slot").mapInArrow(_by_document, _FOUND)

    def beside(found: DataFrame) -> DataFrame:
        """All texts with what was found for them; both uses share one shuffle of the texts."""
        return texts.join(found.hint("shuffle_hash"), "doc_id", "left")

    hits = answered(named.mapInArrow(_anchors(block, buckets), _PACKED), wide=False)
    around = beside(hits).mapInArrow(_extended(window, block, buckets), _PACKED)
    return beside(answered(around, wide=True)).mapInArrow(
        _cut(window), "doc_id long, kept_text string, n_words long, n_removed long, kept_sha256 string")
