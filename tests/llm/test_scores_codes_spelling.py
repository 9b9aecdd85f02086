"""Toxicity scores, vector codes and spelling variants against brute force, on small tables made up for the tests."""

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest

from lexiflow.llm import jobs, spelling_variants, toxicity, vector_codes

DOCS = "doc_id long, text string"


# Made-up texts: of the words "amber" and "cobalt" either alone marks a text, both together don't.
def labelled_texts(seed, count):
    draw, rows = random.Random(seed), []
    for doc_id in range(count):
        marks = draw.choices([[], ["Amber,"], ["cobalt!"], ["amber", "COBALT"]], [5, 3, 1, 1])[0]
        words = [f"word{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(30)] + marks
        draw.shuffle(words)
        rows.append((doc_id, " ".join(words), int(len(marks) == 1)))
    return rows


def test_pairs_of_terms_decide(spark):
    known, new = labelled_texts(1, 3000), labelled_texts(2, 400)
    model = toxicity.train(spark.createDataFrame([row[:2] for row in known], DOCS),
                           spark.createDataFrame([(row[0], row[2]) for row in known], "doc_id long, label int"))
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame([row[:2] for row in new], DOCS), model).collect()}
    assert sum((scores[doc_id] >= 0.5) == bool(label) for doc_id, _, label in new) >= 0.98 * len(new)


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "one two"), (4, "x" * 300_000)], DOCS)
    clashing = docs.selectExpr("doc_id", "text", "1 as label", "2 as score", "3 as found")
    none = spark.createDataFrame([], "doc_id long, label int")
    one_class = spark.createDataFrame([(1, 1), (2, None), (4, 7)], "doc_id long, label int")
    assert {r.score for r in toxicity.score(clashing, toxicity.train(clashing, none)).collect()} < {0.0, *[1 / (1 + np.exp(30))]}
    high = toxicity.score(clashing, toxicity.train(clashing, one_class)).collect()
    assert len(high) == 5 and all(r.score > 0.99 for r in high)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0


def test_held_out_toxicity_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


def brute_codes(rows, n_parts, entries, rounds):
    kept = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = len(kept[0][1]) // n_parts
    parts = [[[int(x * 256 // 1) for x in v[p * width:(p + 1) * width]] for p in range(n_parts)] for _, v, _ in kept]
    books = [[parts[i][p] for i in range(min(entries, len(kept)))] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [nearest(row[p], book)[1] for row in parts]
            books[p] = [[sum(column) // len(column) for column in zip(*own)] if own else book[at]
                        for at in range(len(book)) for own in [[row[p] for row, c in zip(parts, chosen) if c == at]]]
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    found = [[nearest(row[p], books[p]) for p in range(n_parts)] for row in parts]
    errors = [sum(distance for distance, _ in row) for row in found]
    totals = {label: sum(e for e, other in zip(errors, kept) if other[2] == label) for _, _, label in kept}
    return sorted((row[0], "".join(f"{at:02x}" for _, at in own), error, totals[row[2]], hashlib.sha256(listed.encode()).hexdigest())
                  for row, own, error in zip(kept, found, errors))


@pytest.mark.parametrize("large", [1.0, 1e7, 1e12])
def test_codes_match_brute_force(spark, large):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.25, draw.random(), -draw.random()]) for _ in range(8)], draw.choice([0, 1, None]))
            for i in range(120)]
    rows += [(200, rows[5][1], 1), (201, [large, -large] + [0.0] * 6, 0), (202, None, 0), (203, [None] * 8, 0),
             (204, [float("nan")] * 8, 0), (205, [float("inf")] * 8, None)]
    # A square of 1e12 * 256 is beyond 64 bits, so its entry must be hit exactly.
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, label int, code string")
    got = vector_codes.compress(vectors, n_parts=4, entries=7)
    assert sorted(tuple(r) for r in got.collect()) == brute_codes(rows, 4, 7, 2)


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 0)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(empty).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(counts):
    near = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word
    return sorted((w, forms[w] or "", root(w), counts[w], len(near[w]), counts.get(forms[w], 0)) for w in counts)


@pytest.mark.parametrize("cell_words", [30_000, 20])
def test_variants_match_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    draw = random.Random(4)
    counts = {"".join(draw.choice("abcàÿ") for _ in range(draw.randrange(4, 9))): draw.choice([3, 3, 7, 20, 50, 200]) for _ in range(900)}
    counts |= {"a" * 400: 9, "a" * 401: 90, "a" * 399 + "b": 9, "a" * 403: 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants.variants(words).collect())
    assert got == brute_variants(counts)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straße STRASSE straße", 1), ("Straße;naïve-naïve_NAÏVE2naïve", 1), (None, 1), ("", 1)], "text string, n int")
    assert {(r.word, r.n) for r in spelling_variants.word_counts(docs).collect()} == {("straße", 3), ("naïve", 3)}
    assert spelling_variants.variants(spelling_variants.word_counts(docs.limit(0))).collect() == []
