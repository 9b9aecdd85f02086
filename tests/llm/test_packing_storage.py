"""What packing keeps on disk."""

import os

from pyspark.sql import functions as F

from lexiflow.llm import sequence_packing


def test_pieces_are_stored_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sequence_packing, "run_folder", lambda spark, label: f"{scratch}/{label}")
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("tide "), F.col("id").cast("int") * 40).alias("text"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = sequence_packing.pack(docs.repartition(4), tokenizer, keep_ids=True)
    stored = spark.read.option("recursiveFileLookup", True).parquet(scratch)
    assert stored.count() == placed.count() == 40
    # No two pieces overlap.
    rows = sorted((row.sequence_id, row.offset, row.length) for row in placed.collect())
    ends = {}
    for sequence, offset, length in rows:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 4096
