"""A quality classifier from naive Bayes features and a linear support vector machine.

Features are the distinct character n-grams of a text.  Each is scaled by the logarithm of the ratio of its shares in
the two classes, counted over all labelled texts.  Dual coordinate descent then fits a hinge loss on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.words import slices, split_words

BITS = 16
#: Bytes of the longest n-gram; the next shorter one counts too.
LENGTH = 4
#: The numbers of n-grams made of n times the same word; the hashed n-grams may share them.
REPEATS = {2: 2, 3: 3, 4: 5, 6: 7, 8: 11}


@dataclass
class Model:
    """The log-count ratio and the weight of each hashed n-gram, and what a text without n-grams gets."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, found: np.ndarray) -> float:
        """Above 0 for texts like those labelled 1."""
        values = _unit(self.ratios[found])
        return float(self.weights[found] @ values) + self.bias

    def score(self, found: np.ndarray) -> float:
        """The margin between 0 and 1; 0.5 lies on the border."""
        return float(1 / (1 + np.exp(-4 * self.margin(found))))


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(1e-9, np.sqrt(values @ values))


def runs_equal(words: np.ndarray, n: int) -> np.ndarray:
    """Where ``n`` equal words follow each other."""
    equal = np.append(0, np.cumsum(words[1:] == words[:-1]))
    return equal[n - 1:] - equal[:len(equal) - n + 1] == n - 1


def features(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted numbers of its distinct n-grams of characters, and of one word said over and over."""
    texts = texts.fill_null("").cast(pa.large_string())
    words = split_words(texts)
    out = []
    for text, first, last in zip(texts, words.first.tolist(), words.first[1:].tolist()):
        letters = np.frombuffer(text.as_buffer(), np.uint8).astype(np.uint32)
        seen = np.zeros(1 << BITS, bool)
        code = letters
        for n in range(2, LENGTH + 1):
            code = code[:-1] * np.uint32(257) + letters[n - 1:]
            if n >= LENGTH - 1:
                seen[(code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BITS)] = True
        same = words.hashes[first:last]
        for n, number in REPEATS.items():
            seen[number] = len(same) >= n and (runs_equal(same, n)).any()
        out.append(np.flatnonzero(seen))
    return out


def _class_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class hold each n-gram, one row per n-gram and task."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for docs in slices(batches):
        for label, found in zip(docs["label"].to_pylist(), features(docs["text"])):
            counts[label, found] += 1
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                     names=["feature", "bad", "good"])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              rounds: int = 20, seed: int = 5) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear hinge loss; ``labels`` are 1 and -1, the last weight is the bias.

    Rows are scaled to unit length, and the rarer class costs more, so that both weigh the same.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    values = [_unit(ratios[row]) for row in rows]
    limits = cost * len(labels) / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    alphas, random = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(rows)).tolist():
            row, value, label = rows[i], values[i], labels[i]
            slope = label * (weights[row] @ value + bias) - 1
            step = min(max(alphas[i] - slope / 2, 0.0), limits[i]) - alphas[i]  # a unit row and the bias: length 2
            if step:
                alphas[i] += step
                weights[row] += step * label * value
                bias += step * label
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


#: Labels up to this number are sent to every executor, about 16 bytes each; more are joined by a shuffle.
MOST_SENT_LABELS = 2_000_000


def with_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text, label`` of the documents that ``labels`` (``doc_id, label``) names, without moving texts if it can."""
    labels = labels.select(F.col("doc_id").alias("labelled_id"), "label")
    if labels.count() <= MOST_SENT_LABELS:
        labels = F.broadcast(labels)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.join(labels, F.col("doc_id") == F.col("labelled_id")).select("text", "label")


def train(labelled: DataFrame, sample: int = 3000, smoothing: float = 1.0) -> Model:
    """Learns from ``text, label`` with labels 0 and 1; other labels are left out.

    The ratios are counted over all rows.  The hinge loss is fitted on about ``sample`` rows of each class, taken by a
    hash of the text.  Without rows of both classes every text scores as the class there is, or 1 without any.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(1 << BITS), np.zeros(1 << BITS), -1.0 if 0 in sizes else 1.0)
    counts = labelled.mapInArrow(_class_counts, "feature long, bad long, good long")
    counts = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    shares = np.full((2, 1 << BITS), smoothing)
    shares[0, counts["feature"]] += counts["bad"]
    shares[1, counts["feature"]] += counts["good"]
    ratios = np.log(shares[1] / (sizes[1] + 2 * smoothing)) - np.log(shares[0] / (sizes[0] + 2 * smoothing))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices(batches):
            found = [one.astype(np.uint16).tobytes() for one in features(docs["text"])]
            yield pa.RecordBatch.from_arrays([docs["label"], pa.array(found, pa.binary())], names=["label", "found"])

    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(F.when(F.col("label") == 1, draw < sample / sizes[1]).otherwise(draw < sample / sizes[0]))
    rows = sorted((row["label"], bytes(row["found"])) for row in chosen.mapInArrow(encoded, "label int, found binary").collect())
    found = [np.frombuffer(row, np.uint16).astype(np.int64) for _, row in rows]
    weights, bias = fit_hinge(found, np.array([2 * label - 1 for label, _ in rows]), ratios)
    return Model(ratios, weights, bias)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score``: near 1 for texts like those labelled 1, near 0 for the others.

    A null text counts as empty, and an empty one gets the score of the model's bias.
    """
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = [model.score(found) for found in features(part["text"])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(apply, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def keep(docs: DataFrame, model: Model, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            scores = [model.score(found) for found in features(part[text_column])]
            yield part.filter(pa.array([score >= least for score in scores]))

    return docs.mapInArrow(choose, docs.schema)
