"""Groups the spelling variants of a corpus by k-d trees over letter counts.

A word is described by how often it holds each letter.  One inserted or deleted letter moves this point by one, one
replaced letter by two, so the near words of a word lie in a small range around it.  Words of one length share a tree,
and a word searches the trees of its own length and of the next.  Boxes around the branches prune the search, and the
letters of what is left decide in their order.

The upper branches of the trees cut the words into cells, which Spark searches side by side.  They are laid out by a
bounded sample; a word goes to every cell that its range touches, so the sample changes the balance, not the result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.words import slices
from lexiflow.session import run_folder

#: Words of one cell, about, and words of the sample that lays out the cells.
CELL_WORDS, SAMPLE_WORDS = 30_000, 50_000
#: Words of a leaf of a cell's own tree.
LEAF_WORDS = 128
#: Distinct words that a task counts before it hands them on.
TASK_WORDS = 1 << 19

# All letters that a word can hold, in Latin-1.
_LETTER = np.isin(np.arange(256), [*range(97, 123), *range(192, 256)])
_COLUMN = np.cumsum(_LETTER) - 1
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """``word, n`` over the runs of letters (a-z, U+00C0 to U+00FF) of all texts, A-Z lower-cased; a null text has none.

    Words of fewer than ``least_length`` letters or ``least_count`` occurrences are left out.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              names=["word", "n"])
        found = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                found.update(long_enough.findall((text or "").encode().translate(_LOWER).decode()))
            if len(found) > TASK_WORDS:
                yield rows()
                found = Counter()
        yield rows()

    long_enough = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_codes(words: list[str]) -> np.ndarray:
    """One row of Latin-1 codes for each of several words of the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word holds each letter; 255 stands for more, which never moves two words apart."""
    rows, width = codes.shape
    cells = np.repeat(np.arange(rows) * 90, width) + _COLUMN[codes].ravel()
    return np.minimum(np.bincount(cells, minlength=rows * 90), 255).astype(np.uint8).reshape(rows, 90)


class LetterTree:
    """A k-d tree whose leaves hold up to ``most`` points, unless these are all equal.

    ``tight`` boxes enclose the points of a branch.  Without it they are the regions that the splits cut out, and each
    possible point lies in one leaf.
    """

    def __init__(self, points: np.ndarray, most: int, tight: bool = True):
        self.low, self.high, self.children, self.leaves = [], [], {}, {}
        pending = [(np.arange(len(points)), np.zeros_like(points[0]), np.full_like(points[0], 255), None)]
        while pending:
            rows, low, high, parent = pending.pop()
            node, own = len(self.low), points[rows]
            if tight:
                low, high = own.min(0), own.max(0)
            self.low.append(low)
            self.high.append(high)
            if parent is not None:
                self.children.setdefault(parent, []).append(node)
            letter = int(own.var(0).argmax()) if len(rows) > most else 0
            values = own[:, letter]
            if len(rows) <= most or values.min() == values.max():
                self.leaves[node] = rows
                continue
            sizes = np.cumsum(np.bincount(values))
            cut = int(np.abs(2 * sizes[values.min():values.max()] - len(rows)).argmin() + values.min())
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = cut, cut + 1
            pending += [(rows[values <= cut], low, below, node), (rows[values > cut], above, high, node)]

    def search(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each leaf the points that leave its box in at most ``reach`` letters, and in how many."""
        columns = np.ascontiguousarray(points.T)
        pending = [(0, np.arange(len(points)))]
        while pending:
            node, rows = pending.pop()
            own = columns[:, rows]
            away = (own != np.clip(own, self.low[node][:, None], self.high[node][:, None])).view(np.uint8).sum(0, dtype=np.uint8)
            near = away <= reach
            if near.any():
                if node in self.leaves:
                    yield node, rows[near], away[near]
                else:
                    pending += [(child, rows[near]) for child in self.children[node]]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letter codes differ by one replaced letter, or by one more letter in ``long``."""
    count, width = short.shape
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    end = np.ones((count, 1), bool)
    first = np.hstack([short != long[:, :-1], end]).argmax(1)
    # Letters behind the last one that disagrees when ``long`` is read one letter further.
    agreeing = np.hstack([end, short != long[:, 1:]])[:, ::-1].argmax(1)
    return first + agreeing >= width


def toggles(points: np.ndarray) -> np.ndarray:
    """64 bits for each point; a step of one letter switches one of them, so points differ at least as far as their bits."""
    bits = np.zeros(len(points), np.uint64)
    for letter in np.flatnonzero(points.any(0)):
        for count in range(1, int(points[:, letter].max()) + 1):
            bits ^= (points[:, letter] >= count).astype(np.uint64) << np.uint64((letter + 23 * count) % 64)
    return bits


def _pairs_in_leaf(probes: np.ndarray, members: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of probes and members that may lie within ``reach`` by their bits, in blocks of bounded size."""
    for start in range(0, len(members), 4096):
        some = members[start:start + 4096]
        block = max(1, (1 << 19) // len(some))
        for begin in range(0, len(probes), block):
            i, j = np.nonzero(np.bitwise_count(probes[begin:begin + block, None] ^ some[None, :]) <= reach)
            yield begin + i, start + j


def near_words_of_cell(words: pa.Table) -> pa.Table:
    """Looks up the words that came to a cell (``word, n, resident``) among its residents, all of one length.

    Returns ``word, n_near, form, form_n`` for all words of the pairs found: how many near words, and the commonest.
    """
    names, lengths = words["word"].to_pylist(), np.array([len(word) for word in words["word"].to_pylist()])
    resident = words["resident"].to_numpy()
    here, pairs = np.flatnonzero(resident), [np.zeros((0, 2), np.int64)]
    if len(here):
        codes = letter_codes([names[i] for i in here])
        points = letter_counts(codes)
        # Letters that no resident holds only move guests further away.
        used = np.flatnonzero(points.any(0))
        tree, bits = LetterTree(points[:, used], LEAF_WORDS), toggles(points)
        for reach, width in ((2, codes.shape[1]), (1, codes.shape[1] - 1)):
            guests = np.concatenate([here if reach == 2 else here[:0], np.flatnonzero(~resident & (lengths == width))])
            if not len(guests):
                continue
            own_codes = letter_codes([names[i] for i in guests])
            own_points = letter_counts(own_codes)
            own_bits = toggles(own_points)
            for leaf, rows, _ in tree.search(own_points[:, used], reach):
                members = tree.leaves[leaf]
                for i, j in _pairs_in_leaf(own_bits[rows], bits[members], reach):
                    a, b = rows[i], members[j]
                    # Residents meet each other twice, and themselves.
                    new = (a >= len(here)) | (a < b) if reach == 2 else np.ones(len(a), bool)
                    a, b = a[new], b[new]
                    right = one_edit_apart(own_codes[a], codes[b])
                    pairs.append(np.column_stack([guests[a[right]], here[b[right]]]))
    found = np.concatenate(pairs)
    word, near = np.concatenate([found, found[:, ::-1]]).T
    n, order = words["n"].to_numpy(), np.empty(len(names), np.int64)
    order[pa.compute.sort_indices(words["word"]).to_numpy()] = np.arange(len(names))
    best = np.lexsort((order[near], -n[near], word))
    known, first, count = np.unique(word[best], return_index=True, return_counts=True)
    form = near[best][first]
    return pa.table({"word": words["word"].take(pa.array(known)), "n_near": pa.array(count, pa.int64()),
                     "form": words["word"].take(pa.array(form)), "form_n": pa.array(n[form], pa.int64())})


def _cells(sample: list[str], rate: float) -> dict[int, LetterTree]:
    """For each word length the tree whose leaves are its cells."""
    by_length = defaultdict(list)
    for word in sample:
        by_length[len(word)].append(word)
    return {length: LetterTree(letter_counts(letter_codes(words)), max(2, round(CELL_WORDS * rate)), tight=False)
            for length, words in by_length.items()}


def _to_cells(cells: dict[int, LetterTree]):
    """Sends each word to the cell where it resides and to those in which near words may reside."""
    anywhere = LetterTree(np.zeros((1, 90), np.uint8), 1, tight=False)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["word"].to_pylist()
            lengths = np.array([len(word) for word in names], np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(letter_codes([names[i] for i in rows]))
                home, visits = np.zeros(len(rows), np.int64), []
                for cell, own, away in cells.get(length, anywhere).search(points, 2):
                    home[own[away == 0]] = cell
                    visits.append((length, cell, own))
                # Of two words of the same length only the one with the smaller cell travels.
                visits = [(length, cell, own[home[own] <= cell]) for length, cell, own in visits]
                visits += [(length + 1, cell, own) for cell, own, _ in cells.get(length + 1, anywhere).search(points, 1)]
                for size, cell, own in visits:
                    out = batch.take(pa.array(rows[own]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), size << 32 | cell)), pa.array((home[own] == cell) & (size == length)),
                         out["word"], out["n"]], names=["cell", "resident", "word", "n"])
    return send


def variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """For each row of ``word, n`` the more frequent word that it is a variant of, if there is one.

    Two words are near when one inserted, deleted or replaced letter turns one into the other.  A word's ``form`` is its
    near word of largest ``n``, ties to the smaller one, if that ``n`` is at least ``factor`` times its own.  ``root``
    is reached by following forms, and is the word itself if it has none.  Words must be distinct, not null, and consist
    of the letters a-z and U+00C0 to U+00FF.  An empty table gives an empty result.

    Columns: ``word, form, root, n, n_near, form_n``.
    """
    if factor < 2:
        raise ValueError("forms lead to a root only if each is more frequent than the word before")
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    rate = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < rate * (1 << 20)).select("word")
    cells = _cells(sorted(row["word"] for row in sample.collect()), rate)
    sent = words.mapInArrow(_to_cells(cells), "cell long, resident boolean, word string, n long")
    near = sent.groupBy("cell").applyInArrow(near_words_of_cell, "word string, n_near long, form string, form_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    formed = F.col("best.rank") * -1 >= F.col("n") * factor
    forms = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.form")).alias("form"), F.when(formed, -F.col("best.rank")).alias("form_n")), "forms")
    roots, turn = written(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        # Each turn doubles how far a word has followed its forms.
        turn += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        if roots.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
