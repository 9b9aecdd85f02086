"""What the jobs move and store: each of these must not grow beyond the rows themselves."""

import glob

import pyarrow as pa
from pyspark.sql import functions as F

from lexiflow.operators import counts
from lexiflow.plans import analysis_jobs
from lexiflow.plans.term_jobs import tfidf


def vectors(spark, items=12):
    return spark.range(items * 5).select(F.concat(F.lit("d"), F.col("id") % items).alias("doc_id"), F.concat(
        F.lit("t"), F.floor(F.col("id") / items) + F.col("id") % 3).alias("term"), (F.col("id") % 7 + 1.0).alias("weight"))


def test_a_search_counts_the_terms_once(spark, small_tables, monkeypatch):
    calls, count = [], counts.term_counts
    monkeypatch.setattr(counts, "term_counts", lambda *args, **kwargs: calls.append(1) or count(*args, **kwargs))
    assert analysis_jobs.term_search_ranking(spark, small_tables).count() > 0
    assert len(calls) == 1
