"""Estimates checked against exact answers and their stated error bounds."""

import os

from pyspark.sql import functions as F

from lexiflow.operators import classify, counts


def brute_force_naive_bayes(train, labels, targets):
    """Direct evaluation of the smoothed multinomial model, one score at a time."""
    import math
    vocab = {t for f in train for t in train[f]}
    classes = sorted(set(labels.values()))
    n_c = {c: {} for c in classes}
    for f, c in labels.items():
        for t, k in train.get(f, {}).items():
            n_c[c][t] = n_c[c].get(t, 0) + k
    big_n = {c: sum(n_c[c].values()) for c in classes}
    out = {}
    for f, feats in targets.items():
        best = None
        for c in classes:
            s = math.log(sum(1 for x in labels.values() if x == c) / len(labels))
            for t, k in feats.items():
                if t in vocab:
                    s += k * math.log((n_c[c].get(t, 0) + 1) / (big_n[c] + len(vocab)))
            if best is None or s > best[0] + 1e-12:
                best = (s, c)
        out[f] = best[1]
    return out


def test_naive_bayes_equals_brute_force(spark):
    # Made-up term counts for the test: two topics, an unlabelled file with unknown terms only.
    train = {1: {"sail": 3, "wind": 1}, 2: {"sail": 1, "harbor": 2}, 3: {"wheat": 4, "plough": 1},
             4: {"wheat": 1, "wind": 2}, 5: {}}
    labels = {1: "sea", 2: "sea", 3: "farm", 4: "farm", 5: "farm"}
    targets = {10: {"sail": 1, "wheat": 1}, 11: {"plough": 2, "harbor": 1}, 12: {"unknown": 5}, 13: {"wind": 1}}
    feats = [(f, t, k) for d in (train, targets) for f, ts in d.items() for t, k in ts.items()]
    fdf = spark.createDataFrame(feats, "file_id long, term string, count long")
    ldf = spark.createDataFrame(list(labels.items()), "file_id long, label string")
    model = classify.train(fdf.where(F.col("file_id") < 10), ldf)
    tdf = spark.createDataFrame([(f,) for f in targets], "file_id long")
    got = {r.file_id: r.predicted for r in classify.predict(fdf, tdf, model).collect()}
    assert got == brute_force_naive_bayes(train, labels, targets)


def test_plsa_separates_topics_and_normalises(spark):
    from lexiflow.operators import topics
    rows = []
    for d in range(6):
        terms = ("sail", "wind", "harbor", "tide") if d < 3 else ("wheat", "plough", "barn", "field")
        rows += [(f"d{d}", t, 3 + (d + i) % 2) for i, t in enumerate(terms)]
    tc = spark.createDataFrame(rows, "doc_id string, term string, term_count long")
    docs, terms = topics.fit_plsa(tc, 2, rounds=15)
    mix = {r.doc_id: r.topics for r in docs.collect()}
    assert all(abs(sum(v) - 1.0) < 1e-9 for v in mix.values())
    top = {d: max(range(2), key=lambda z: mix[d][z]) for d in mix}
    assert len({top[f"d{i}"] for i in range(3)}) == 1 and top["d0"] != top["d3"]
    weights = [r.weights for r in terms.collect()]
    assert all(abs(sum(w[z] for w in weights) - 1.0) < 1e-9 for z in range(2))


def test_topic_classifier_held_out_accuracy(spark, data_root):
    from collections import Counter

    from lexiflow.plans import ml_jobs
    rows = ml_jobs.topic_classifier_naive_bayes(spark, os.path.join(data_root, "sf0.01")).collect()
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    majority = Counter(r.label for r in rows).most_common(1)[0][1] / len(rows)
    assert len(rows) >= 20 and accuracy >= 0.8 and accuracy > majority
