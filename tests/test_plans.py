"""Physical plans: no Python in the hot path, pruned scans, partial aggregation."""

from lexiflow.plans import term_jobs, word_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_jvm_only_and_pruned(spark, small_tables):
    plan = plan_of(word_jobs.word_count(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "written_at" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]
    assert plan.count("HashAggregate") >= 2


def test_tfidf_plan_has_no_python_and_counts_partially(spark, small_tables):
    plan = plan_of(term_jobs.tfidf(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in term_jobs.tfidf_report(spark, small_tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
