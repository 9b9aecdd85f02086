"""TF-IDF scores and the report format on a corpus built here."""

import math

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import counts, ordering, scoring

CORPUS = {
    "a.txt": "The apple, the APPLE and\nbanana.",
    "b.txt": "banana cherry 3rd foo_bar ox",
    "c.txt": "Banana r2d2 Münster cherry",
    "d.txt": "it is the",
}

REPORT = [
    "apple@a.txt\t[1/4 , 2/3 , 0.40137333]",
    "banana@a.txt\t[3/4 , 1/3 , 0.04164625]",
    "banana@b.txt\t[3/4 , 1/2 , 0.06246937]",
    "banana@c.txt\t[3/4 , 1/4 , 0.03123468]",
    "cherry@b.txt\t[2/4 , 1/2 , 0.150515]",
    "cherry@c.txt\t[2/4 , 1/4 , 0.0752575]",
    "nster@c.txt\t[1/4 , 1/4 , 0.150515]",
    "r2d2@c.txt\t[1/4 , 1/4 , 0.150515]",
]


def corpus_df(spark):
    rows = [(doc, line) for doc, text in CORPUS.items() for line in text.split("\n")]
    return spark.createDataFrame(rows, "doc_id string, text string")


def scored(spark, n_docs=None):
    corpus = corpus_df(spark)
    if n_docs is None:
        n_docs = corpus.agg(F.count_distinct("doc_id").alias("n_docs"))
    return scoring.score_term_counts(counts.term_counts(corpus), n_docs)


def report_lines(df):
    rows = df.withColumn("line", scoring.report_line()).orderBy("term", "doc_id").collect()
    return [r.line for r in rows]


def test_end_to_end_report(spark):
    assert report_lines(scored(spark)) == REPORT


def test_tf_sums_to_one_and_frequencies_in_range(spark):
    rows = scored(spark).collect()
    per_doc = {}
    for r in rows:
        per_doc[r.doc_id] = per_doc.get(r.doc_id, 0.0) + r.tf
        assert 1 <= r.doc_freq <= r.n_docs == 4
    assert all(abs(v - 1.0) < 1e-12 for v in per_doc.values())
    assert "d.txt" not in per_doc


def saved_rows(spark, rows, n_docs):
    df = spark.createDataFrame(rows, "doc_id string, term string, term_count bigint, doc_length bigint")
    freqs = df.groupBy("term").agg(F.count_if(df.term_count > 0).alias("doc_freq"))
    out = scoring.with_tfidf(scoring.with_idf(scoring.with_tf(
        scoring.with_corpus_size(df.join(freqs, "term"), n_docs))))
    return report_lines(out)


def test_supplied_corpus_sizes(spark):
    both = [("x", "alpha", 1, 2), ("y", "alpha", 1, 1)]
    assert saved_rows(spark, both, 2) == ["alpha@x\t[2/2 , 1/2 , 0]", "alpha@y\t[2/2 , 1/1 , 0]"]
    assert saved_rows(spark, [("x", "alpha", 2, 4)], 100) == ["alpha@x\t[1/100 , 2/4 , 1]"]
    assert saved_rows(spark, both, 1) == ["alpha@x\t[2/1 , 1/2 , -0.150515]", "alpha@y\t[2/1 , 1/1 , -0.30103]"]
    assert saved_rows(spark, [("x", "alpha", 0, 5)], 10) == ["alpha@x\t[0/10 , 0/5 , 0]"]


def test_invalid_corpus_size_raises(spark):
    with pytest.raises(ValueError):
        scoring.score_term_counts(counts.term_counts(corpus_df(spark)), 0)


def test_score_rendering_rounds_half_even(spark):
    df = spark.createDataFrame([(0.001953125,), (0.0,), (0.5,), (0.00000012,)], "x double")
    got = [r[0] for r in df.select(scoring.format_score("x")).collect()]
    assert got == ["0.00195312", "0", "0.5", "0.00000012"]


def test_idf_is_unsmoothed_base_ten(spark):
    row = [r for r in scored(spark).collect() if r.term == "apple"][0]
    assert math.isclose(row.idf, math.log10(4))


def test_positions_carry_only_the_columns_asked_for(spark):
    rows = spark.createDataFrame([(i * 7 % 50, i, f"line {i * 7 % 50}") for i in range(50)], "key int, other int, line string")
    numbered = ordering.with_global_position(rows, ["key"], keep=["line"])
    assert numbered.columns == ["line", "position"]
    assert {(r.line, r.position) for r in numbered.collect()} == {(f"line {i}", i + 1) for i in range(50)}
