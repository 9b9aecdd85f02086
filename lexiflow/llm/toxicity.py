"""A toxicity classifier: a factorization machine over hashed terms.

Terms are runs of letters, A-Z lower-cased, in hashed buckets.  Each term that takes part has a weight and a short
vector; two terms of one text add the product of their vectors.  So an insult can weigh more next to the mention of a
group than both do apart, which additive weights can't express.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.words import slices, split_words
from lexiflow.session import run_folder

BITS = 18
#: Log-likelihood ratio from which a term differs between the classes.  By chance any of the 2^18 buckets reaches it in
#: one of a thousand corpora.
LEAST_DIFFERENCE = 34.0

_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def terms(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted buckets of its distinct terms; a null text has none."""
    spaced = [text.as_buffer().to_pybytes().translate(_LETTERS_ONLY) if text.is_valid else b"" for text in texts]
    words = split_words(pa.array(spaced, pa.binary()).cast(pa.string()), fold_case=True)
    buckets = (words.hashes >> np.uint64(64 - BITS)).astype(np.uint32)
    return [np.unique(buckets[a:b]) for a, b in zip(words.first.tolist(), words.first[1:].tolist())]


@dataclass
class Model:
    """The sorted buckets that take part, for each a weight and then its vector, and the bias."""

    buckets: np.ndarray
    factors: np.ndarray
    bias: float

    def margin(self, found: np.ndarray) -> float:
        """Above 0 for texts like those labelled 1."""
        own = self.factors[np.isin(self.buckets, found, assume_unique=True)]
        total = own.sum(0)
        return float(self.bias + total[0] + (total[1:] @ total[1:] - (own[:, 1:] ** 2).sum()) / 2)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(found), -30, 30))))


def fit_factors(rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, n_terms: int, width: int = 4,
                rounds: int = 40, batch: int = 256, rate: float = 0.05, decay: float = 1e-4, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and vectors of the terms, and the bias, by AdaGrad on the logistic loss of rows of term numbers."""
    random = np.random.default_rng(seed)
    factors = np.column_stack([np.zeros(n_terms), random.normal(0, 0.05, (n_terms, width))])
    steps, bias_steps = np.full_like(factors, 1e-8), 1e-8
    bias = float(np.log((weights * labels).sum() / (weights * (1 - labels)).sum()))
    for _ in range(rounds):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            sizes = np.array([len(rows[i]) for i in some])
            found = np.concatenate([rows[i] for i in some])
            text = np.repeat(np.arange(len(some)), sizes)
            own = factors[found]
            totals = np.stack([np.bincount(text, column, len(some)) for column in own.T], 1)
            squares = np.bincount(text, (own[:, 1:] ** 2).sum(1), len(some))
            margins = bias + totals[:, 0] + ((totals[:, 1:] ** 2).sum(1) - squares) / 2
            slopes = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[some]) * weights[some] / len(some)
            by_term = np.column_stack([np.ones(len(found)), totals[text, 1:] - own[:, 1:]]) * slopes[text, None]
            used, place = np.unique(found, return_inverse=True)
            slope = np.stack([np.bincount(place, column, len(used)) for column in by_term.T], 1) + decay * factors[used]
            steps[used] += slope ** 2
            factors[used] -= rate * slope / np.sqrt(steps[used])
            bias_steps += slopes.sum() ** 2
            bias -= rate * slopes.sum() / np.sqrt(bias_steps)
    return factors, bias


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slices(batches):
        found = [one.tobytes() for one in terms(docs["text"])]
        yield pa.RecordBatch.from_arrays([docs["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "found"])


def _class_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class hold each term, one row per term and task."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for rows in batches:
        for label, found in zip(rows["label"].to_pylist(), rows["found"]):
            counts[label, np.frombuffer(found.as_buffer(), np.uint32)] += 1
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], names=["term", "clean", "toxic"])


def _differences(held: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The log-likelihood ratio of each term's counts by class against equal shares; ``sizes`` are the texts by class."""
    out = 0.0
    for seen in (held, sizes[:, None] - held):
        expected = seen.sum(0) * sizes[:, None] / sizes.sum()
        out = out + 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))).sum(0)
    return out


def _texts(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    """``doc_id, text``, and the type of the first."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts, texts.schema["doc_id"].dataType.simpleString()


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Learns from the documents that ``labels`` (``doc_id, label``) marks with 0 or 1; others and nulls are left out.

    All labelled texts decide which terms take part; texts with the same terms and label count once.  The factors are
    fitted on about ``sample`` texts of each class, taken by a hash of their terms, and weighted back to the classes'
    sizes.  Without texts of both classes every text scores as the class there is, or 0 without any.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "toxicity")
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    # Terms meet the labels, not texts: they are less than half as large.  They move at every size, and only labels are
    # held in memory, one partition at a time.
    texts, id_type = _texts(docs, id_column, text_column)
    rows = texts.mapInArrow(_encoded, f"doc_id {id_type}, found binary").join(labels.hint("shuffle_hash"), "doc_id")
    rows.select("label", "found").distinct().write.parquet(f"{folder}/terms")
    rows = spark.read.parquet(f"{folder}/terms")
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(0, np.uint32), np.zeros((0, 1)), 30.0 if 1 in sizes else -30.0)
    counts = rows.mapInArrow(_class_counts, "term long, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas().sort_values("term")
    held = counts[["clean", "toxic"]].to_numpy(np.float64).T
    buckets = counts["term"].to_numpy(np.uint32)[_differences(held, np.array([sizes[0], sizes[1]], float)) >= LEAST_DIFFERENCE]

    def few(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The numbers of the terms that take part."""
        for part in batches:
            own = [np.flatnonzero(np.isin(buckets, np.frombuffer(one.as_buffer(), np.uint32), assume_unique=True))
                   for one in part["found"]]
            yield pa.RecordBatch.from_arrays([part["label"], pa.array([one.astype(np.uint32).tobytes() for one in own], pa.binary())],
                                             names=["label", "found"])

    draw = F.pmod(F.xxhash64("found"), F.lit(1_000_000)) / 1_000_000
    chosen = rows.where(F.when(F.col("label") == 1, draw < sample / sizes[1]).otherwise(draw < sample / sizes[0]))
    taken = sorted((row["label"], bytes(row["found"])) for row in chosen.mapInArrow(few, "label int, found binary").collect())
    labels = np.array([label for label, _ in taken])
    share = np.array([sizes[label] / max(1, (labels == label).sum()) for label in (0, 1)])[labels]
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(0, np.uint32), np.zeros((0, 1)), float(np.log(sizes[1] / sizes[0])))
    found = [np.frombuffer(row, np.uint32).astype(np.int64) for _, row in taken]
    return Model(buckets, *fit_factors(found, labels, share / share.mean(), len(buckets)))


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for each row: near 1 for texts like those labelled 1, near 0 for the others.

    A text without any term that takes part, an empty or a null one gets the score of the model's bias.  Repeated rows
    give equal rows, and other columns are ignored.
    """
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(map(model.score, terms(part["text"])), pa.float64())],
                                             names=["doc_id", "score"])

    texts, id_type = _texts(docs, id_column, text_column)
    return texts.mapInArrow(apply, f"doc_id {id_type}, score double")
