"""Replays, stops and restarts of the batch-merge and streaming jobs."""

import os
import time

import duckdb
import pytest

from lexiflow.operators import counts
from lexiflow.plans.inputs import Inputs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_lines_by_batch(small_tables, folder, groups=4):
    """Copies text_lines into several Parquet files, in storage order, one per group of batches."""
    os.makedirs(folder)
    con = duckdb.connect()
    src = os.path.join(small_tables, "text_lines.parquet")
    ids = [r[0] for r in con.execute(f"SELECT DISTINCT batch_id FROM '{src}' ORDER BY 1").fetchall()]
    size = -(-len(ids) // groups)
    for i in range(groups):
        chunk = ids[i * size:(i + 1) * size]
        if not chunk:
            continue
        lo, hi = chunk[0], chunk[-1]
        out = os.path.join(folder, f"text_lines-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE batch_id BETWEEN {lo} AND {hi}) TO '{out}' (FORMAT parquet)")
    return folder


def test_ingest_rerun_adds_nothing(spark, small_tables, scratch):
    from lexiflow.plans import ingest
    t = Inputs(spark, small_tables)
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    ingest.ingest_lines(t.lines, t.files, clean, quarantine)
    first = rows(ingest.read_clean(spark, clean))
    n_quarantined = spark.read.parquet(quarantine).count()
    ingest.ingest_lines(t.lines, t.files, clean, quarantine)
    assert rows(ingest.read_clean(spark, clean)) == first
    assert spark.read.parquet(quarantine).count() == n_quarantined
    assert len(first) == len({r[0] for r in first})
