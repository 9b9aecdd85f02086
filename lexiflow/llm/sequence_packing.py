"""Packs tokenised documents into sequences of fixed capacity by best fit.

Each task numbers its equal pieces as it writes them, so that no piece has to move.  Pieces of one length are interchangeable, and so
are sequences with equal gaps, so both take part in the matching as runs, of which there are few however many
documents there are.  The runs are matched on the driver, which needs one count for each length: the longest pieces
come first and go to the smallest gaps that hold them.  The rank within a run settles which piece gets which gap.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.words import slices
from lexiflow.session import run_folder

CAPACITY = 4096
END_OF_TEXT = 1


class _Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = place = len(self)
        return place


class CachedTokenizer:
    """Tokenises each distinct word once.

    For tokenizers that drop white space and split at it, the ids of a text are those of its words in order.
    """

    def __init__(self, definition: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.most_words = Tokenizer.from_str(definition), most_words
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # the ids that end a word
        if suffix:
            self.closes[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.clear()

    def clear(self) -> None:
        """Forgets all words."""
        self.places, self.ids = _Numbered(), np.zeros(0, np.uint32)
        self.used, self.begins, self.counts = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, words: list[str], together: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and how many each has.

        Words of letters alone are encoded ``together`` and parted where a word ends.
        """
        parts = [" ".join(words[i:i + 256]) for i in range(0, len(words), 256)] if together else words
        found = [one.ids for one in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        if not together:
            return ids, np.array([len(one) for one in found], np.int64)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):  # some word has several parts, or the tokenizer doesn't mark ends
            return self._encoded(words, together=False)
        return ids, np.diff(ends, prepend=0)

    def _learn(self, new: list[bytes]) -> None:
        """Adds the ids of words that already have their places."""
        words, known = [word.decode() for word in new], len(self.begins)
        plain = np.array([word.isalpha() for word in words])
        self.begins, self.counts = (np.append(old, np.zeros(len(new), np.int64)) for old in (self.begins, self.counts))
        for chosen, together in ((np.flatnonzero(plain), True), (np.flatnonzero(~plain), False)):
            ids, counts = self._encoded([words[i] for i in chosen], together)
            self.begins[known + chosen] = self.used + np.cumsum(counts) - counts
            self.counts[known + chosen] = counts
            used = self.used + len(ids)
            if used > len(self.ids):
                self.ids = np.resize(self.ids, 2 * used)
            self.ids[self.used:used] = ids
            self.used = used

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        if len(self.places) > self.most_words:
            self.clear()
        known = len(self.places)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if len(self.places) > known:
            self._learn(list(islice(reversed(self.places), len(self.places) - known))[::-1])
        counts = self.counts[places]
        shifts = np.repeat(self.begins[places] - (np.cumsum(counts) - counts), counts)
        return self.ids[shifts + np.arange(len(shifts))], counts


_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MARKS = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))


def _words(texts: list[str | None]) -> list[list[bytes]]:
    """The words of each text, without their closing marks, so that fewer of them differ.

    The tokenizer, too, splits where a letter meets a punctuation mark other than an apostrophe.
    """
    data = [(text or "").encode() for text in texts]
    sizes = [len(one) for one in data]
    letters = np.frombuffer(b"".join(data), np.uint8)
    whole = np.repeat([b"<|" in one for one in data], sizes)  # "<|" may open a special token
    seams = np.flatnonzero(_LETTERS[letters[:-1]] & _MARKS[letters[1:]] & ~whole[1:]) + 1
    spaced, ends = np.insert(letters, seams, ord(" ")).tobytes(), np.cumsum([0, *sizes])
    ends = (ends + np.searchsorted(seams, ends)).tolist()
    return [spaced[begin:end].split() for begin, end in zip(ends, ends[1:])]


_tokenizers: dict[str, CachedTokenizer] = {}

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()), ("rank", pa.int64())])


def _id_type(definition: str) -> str:
    """The smallest type that holds every id of a tokenizer; ids are stored as such until they are placed."""
    from tokenizers import Tokenizer
    return "<u2" if max(Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else "<u4"


def _pieces(definition, capacity: int, stored: str | None):
    """The pieces of each document, numbered within task and length; their ids as numbers of the type ``stored`` if given."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        text = definition.value
        tokenizer = _tokenizers.get(text) or _tokenizers.setdefault(text, CachedTokenizer(text))
        for docs in slices(batches):
            words = _words(docs["text"].to_pylist())
            ids, counts = tokenizer.encode([word for one in words for word in one])
            ends = np.append(0, np.cumsum(counts))[np.cumsum([len(one) for one in words])]
            rows, begin = [], 0
            for doc_id, end in zip(docs["doc_id"].to_pylist(), ends.tolist()):
                own = np.append(ids[begin:end], np.uint32(END_OF_TEXT)).astype("<u4")
                begin = end
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                                 part.astype(stored).tobytes() if stored else None, task, seen[len(part)]))
                    seen[len(part)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECES.types)],
                                             schema=_PIECES)
        tokenizer.clear()  # the worker process may live on for tasks that need its memory
    return cut


def best_fit(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Runs of equal pieces with their places, and the number of sequences.

    ``counts`` has the number of pieces by length.  A run is (length, rank of its first piece, first sequence, pieces
    in each sequence, offset of the first); the runs of a length are in the order of the ranks.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size of the gap: runs of (first sequence, number of sequences)
    sizes: list[int] = []  # the sizes that occur, in order
    placed, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            whole = min(n, left // each)
            offset = capacity - gap
            if whole:
                placed.append((length, rank, first, each, offset))
                rank, left = rank + whole * each, left - whole * each
                leave(gap - each * length, first, whole)
            if whole < n and left:
                placed.append((length, rank, first + whole, left, offset))
                leave(gap - left * length, first + whole, 1)
                rank, left, whole = rank + left, 0, whole + 1
            leave(gap, first + whole, n - whole)
    return np.array(placed, np.int64).reshape(-1, 5), opened


def _placed(shared, stored: str | None):
    """Gives pieces their places, from the runs by length and rank and the ranks by task and length at which tasks begin."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, runs, groups, begins = shared.value
        for batch in batches:
            lengths, tasks = batch["length"].to_numpy(), batch["task"].to_numpy().astype(np.int64)
            before = begins[np.searchsorted(groups, (tasks << 32) + lengths)]
            ranks = batch["rank"].to_numpy() + before
            run = runs[np.searchsorted(keys, (lengths << 44) + ranks, "right") - 1]
            turn = ranks - run[:, 1]
            if stored:
                ids = [np.frombuffer(own.as_buffer(), stored).astype("<u4").tobytes() for own in batch["ids"]]
                batch = batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
            yield (batch.drop_columns(["task", "rank"])
                   .append_column("sequence_id", pa.array(run[:, 2] + turn // run[:, 3]))
                   .append_column("offset", pa.array(run[:, 4] + turn % run[:, 3] * lengths)))
    return place


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, with ``keep_ids``, the ids.

    A document's ids end with id 1, also those of a null or empty text, which have no other.  Only documents longer
    than ``capacity`` are cut.  Pieces follow each other without gaps in a sequence.  Rows that repeat a document are
    packed as often as they occur, and ids may be null.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as definition:
        text = definition.read()
    shared = spark.sparkContext.broadcast(text)
    stored = _id_type(text) if keep_ids else None
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    folder = run_folder(spark, "packing")
    cut = texts.mapInArrow(_pieces(shared, capacity, stored), f"{schema}, task int, rank long")
    cut.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    # One row for each task and length.
    found = pieces.groupBy("length", "task").count().toArrow().sort_by([("length", "ascending"), ("task", "ascending")])
    lengths, tasks, sizes = (found[name].to_numpy().astype(np.int64) for name in ("length", "task", "count"))
    ends = np.cumsum(sizes)
    firsts = np.searchsorted(lengths, lengths)  # where each length begins
    begins = ends - sizes - (ends - sizes)[firsts]
    own, at = np.unique(lengths, return_index=True)
    runs, _ = best_fit(dict(zip(own.tolist(), np.add.reduceat(sizes, at).tolist() if len(at) else [])), capacity)
    keys = (runs[:, 0] << 44) + runs[:, 1]
    order, groups = np.argsort(keys), (tasks << 32) + lengths
    by_group = np.argsort(groups)
    places = spark.sparkContext.broadcast((keys[order], runs[order], groups[by_group], begins[by_group]))
    placed = pieces.mapInArrow(_placed(places, stored), f"{schema}, sequence_id long, offset long")
    return placed if keep_ids else placed.drop("ids")


def sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence, ``sequence_id, ids``, from the result of ``pack`` with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
