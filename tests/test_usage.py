"""Collocations, keywords in context, misspellings, label reviews and ties, on small tables made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from lexiflow.operators import classify, ordering, phrases, spelling

LINES = "line_id long, file_id long, line_no long, doc_id string, text string"


def test_pairs_stay_in_their_line_and_part_at_empty_words(spark):
    lines = spark.createDataFrame([("New York -- new york",), ("york\f\tNew  YORK!",), ("x" * 60_000,), ("",), ("one",), ("a a a",)], "text string")
    got = {(r.word1, r.word2): r.n for r in phrases.word_pairs(lines).collect()}
    assert got == {("new", "york"): 3, ("york", "new"): 1, ("a", "a"): 2}


def test_collocation_score(spark):
    pairs = spark.createDataFrame([("a", "b", 40), ("a", "c", 10), ("d", "b", 10), ("d", "c", 940)], "word1 string, word2 string, n long")
    row = {(r.word1, r.word2): r for r in phrases.collocations(pairs).collect()}[("a", "b")]
    cells = [(40, 50 * 50), (10, 50 * 950), (10, 950 * 50), (940, 950 * 950)]
    assert (row.n1, row.n2) == (50, 50)
    assert row.score == pytest.approx(2 * sum(o * math.log(o * 1000 / product) for o, product in cells))


def contexts(spark, lines):
    found = phrases.keyword_contexts(spark.createDataFrame(lines, LINES), "key", width=3)
    return sorted((r.doc_id, r.left_context, r.token, r.right_context) for r in found.collect())


def test_contexts_do_not_depend_on_line_breaks(spark):
    draw = random.Random(7)
    texts = {f: [draw.choice(["key", "Key,", "keys", "--", "w1", "w2"]) for _ in range(60)] for f in range(5)}
    want = sorted(("same", " ".join(t[max(0, i - 3):i]), t[i], " ".join(t[i + 1:i + 4]))
                  for t in texts.values() for i in range(len(t)) if re.sub("[^a-z]", "", t[i].lower()) == "key")
    for longest in (1, 4, 100):
        lines, number = [], 0
        for file_id, words in texts.items():
            words = list(words)
            while words:
                size = draw.randint(0, longest)
                number += 1
                lines.append((number, file_id, number, "same", "  ".join(words[:size])))
                words = words[size:]
        draw.shuffle(lines)
        assert contexts(spark, lines) == want
    assert contexts(spark, []) == []


def edit_apart(a, b):
    return any(b == a[:i] + new + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) if j <= len(a)
               for new in ["", *"abc"] if b != a)


def test_suggestions_match_brute_force(spark):
    draw = random.Random(8)
    counts = {"".join(draw.choice("abc") for _ in range(draw.randint(3, 6))): draw.choice([1, 2, 10, 20, 100]) for _ in range(250)}
    counts |= {"b" * 30_000: 1}
    want = {}
    for term, n in counts.items():
        near = [other for other in counts if counts[other] >= 10 * n and abs(len(other) - len(term)) < 2 and edit_apart(term, other)]
        if near:
            best = min(near, key=lambda other: (-counts[other], other))
            want[term] = (n, best, counts[best])
    rows = spelling.suggestions(spark.createDataFrame(list(counts.items()), "term string, n long")).collect()
    assert {r.term: (r.n, r.suggestion, r.suggestion_n) for r in rows} == want


def test_labels_that_stand_alone_have_no_margin(spark):
    features = spark.createDataFrame([(1, "sun", 5), (2, "sun", 4), (3, "rain", 6), (4, "sun", 3), (5, "rain", 2), (6, "fog", 1)],
                                     "file_id long, term string, count long")
    labels = spark.createDataFrame([(1, "dry"), (2, "dry"), (3, "wet"), (4, "wet"), (5, "wet"), (6, "odd"), (7, "wet")], "file_id long, label string")
    got = {r.file_id: (r.label, r.suggested, r.margin) for r in classify.leave_one_out(features, labels).collect()}
    assert set(got) == {4, 6} and got[4][:2] == ("wet", "dry") and got[4][2] > 0 and got[6] == ("odd", "wet", None)
    assert classify.leave_one_out(features.where("file_id = 1"), labels).collect() == []


def test_ties_within_a_tolerance(spark):
    draw = random.Random(9)
    rows = [(g, i, draw.choice([0.5, 0.25, 0.125, 0.0625]) * (1 + draw.uniform(-1e-12, 1e-12))) for g in range(6) for i in range(300 if g else 4)]
    got = ordering.top_k_tied(spark.createDataFrame(rows, "g long, id long, score double"), ["g"], "score", "id", 3).collect()
    want = [(g, *row) for g in range(6) for row in enumerate(
        [i for _, i in sorted((-round(s, 6), i) for h, i, s in rows if h == g)][:3], 1)]
    assert sorted((r.g, r.rank, r.id) for r in got) == want and Counter(r.g for r in got) == Counter(g for g, _, _ in want)
