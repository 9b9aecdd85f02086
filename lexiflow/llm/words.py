"""Word hashes of whole Arrow batches of texts, computed with numpy.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``, so words never depend on the
Unicode version.  Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_weights = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def _position_weights(n: int) -> np.ndarray:
    global _weights
    if n > len(_weights):
        _weights = mix(np.arange(1000, 1000 + 2 * n, dtype=np.uint64)) | np.uint64(1)
    return _weights


@dataclass
class Words:
    """The words of several texts, one after another; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words and their hashes; ``fold_case`` makes A-Z equal a-z.  A null text has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    lengths = ends - starts
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts, ends, data)
    begins = np.cumsum(lengths) - lengths
    letters = data[inside]
    places = np.arange(len(letters)) - np.repeat(begins, lengths)
    codes = _BYTE_CODES[_FOLDED] if fold_case else _BYTE_CODES
    values = codes[letters]
    values *= _position_weights(int(lengths.max()))[places]
    hashes = mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring runs of words, from the hashes of each."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` neighbours, by doubling; runs may cross from one text into the next."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, hashes, 1
    while n:
        if n & 1:
            piece = power[done:done + count]
            out = piece if out is None else joined(out, piece)
            done += width
        n >>= 1
        if n:
            power, width = joined(power[:-width], power[width:]), 2 * width
    return out


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``most`` bytes of text, one row at least, to bound memory.

    Behind the last batch, freed Arrow memory goes back to the system, since Spark keeps its Python workers for later tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string())
        sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1])
        part = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)
    pa.default_memory_pool().release_unused()
