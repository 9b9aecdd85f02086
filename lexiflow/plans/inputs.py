"""Lazy access to the catalogue tables of one folder and the corpus built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lexiflow.sources import corpus as cp
from lexiflow.sources.tables import read_table


class Inputs:
    """The tables of ``tables_dir`` and the derived corpus, built lazily on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table("text_files")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("text_lines")

    @cached_property
    def corpus(self) -> DataFrame:
        """Document lines: line_id, file_id, doc_id, line_no, text, written_at, batch_id."""
        return cp.corpus_lines(self.files, self.lines)

    @cached_property
    def document_lines(self) -> DataFrame:
        """Delivered rows of documents with doc_id, copies kept (for per-batch work)."""
        return cp.document_lines(self.files, self.lines)

    @cached_property
    def corpus_by_collection(self) -> DataFrame:
        return cp.corpus_lines(self.files, self.lines, with_collection=True)

    @cached_property
    def corpus_size(self) -> DataFrame:
        return cp.corpus_size(self.files)
