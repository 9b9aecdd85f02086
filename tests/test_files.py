"""Text-file corpora, save modes, path checks and the staged jobs' round trip."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from lexiflow.sources import files
from test_scoring import CORPUS


def write_corpus(root, extra=None):
    os.makedirs(root, exist_ok=True)
    for name, text in {**CORPUS, **(extra or {})}.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def read_report(path):
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_odd_file_names_bom_line_ends_and_gzip(spark, scratch):
    src = os.path.join(scratch, "odd")
    os.makedirs(src)
    with open(os.path.join(src, "b c%.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfone\r\ntwo\rthree\n")
    with open(os.path.join(src, "p+q@r=s.txt"), "w") as fh:
        fh.write("alpha")
    with gzip.open(os.path.join(src, "g.txt.gz"), "wt") as fh:
        fh.write("gzipped words\n")
    corpus = files.read_corpus(spark, src)
    rows = {(r.doc_id, r.text) for r in corpus.where(F.col("text") != "").collect()}
    assert rows == {("b c%.txt", "one"), ("b c%.txt", "two"), ("b c%.txt", "three"),
                    ("p+q@r=s.txt", "alpha"), ("g.txt.gz", "gzipped words")}
    assert files.corpus_size_of_files(corpus).first()[0] == 3


def test_overlap_sees_through_globs(spark, tmp_path):
    from lexiflow.sources import storage
    (tmp_path / "books").mkdir()
    assert storage.overlaps(spark, f"{tmp_path}/books", f"{tmp_path}/bo*")
    assert not storage.overlaps(spark, f"{tmp_path}/out", f"{tmp_path}/bo*")


def test_byte_order_mark_goes_only_at_the_start_of_a_file(spark, tmp_path):
    from lexiflow.sources import files
    (tmp_path / "a.txt").write_bytes("﻿one\n﻿two\n".encode())
    (tmp_path / "b.txt.gz").write_bytes(__import__("gzip").compress("﻿three\n".encode()))
    assert sorted(r.text for r in files.read_lines(spark, str(tmp_path)).collect()) == ["one", "three", "﻿two"]


def test_stored_rows_are_read_back_from_parquet(spark):
    from lexiflow.session import stored

    rows = spark.createDataFrame([(1, "a", 0.1), (2, None, None)], "id long, text string, weight double")
    found = stored(rows, "rows")
    assert found.inputFiles() and all(path.endswith(".parquet") for path in found.inputFiles())
    assert found.dtypes == rows.dtypes and sorted(found.collect()) == sorted(rows.collect())
