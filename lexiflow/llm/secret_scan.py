"""Secret scanning with an incremental ledger of content-addressed texts.

Every version of every text has an address, the SHA-256 of its bytes.  The ledger is a Parquet table that holds,
for each address and rule version already scanned, the spans found.  A run scans only the pairs the ledger lacks,
once per distinct text, adds them, and joins the findings back to every document that holds the text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern``; those with a shorter ``group`` than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """The spans of one rule in code points, end exclusive.

    The texts between the matches and the matches themselves alternate, so their lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                          F.transform(found, F.length).alias("size"),
                          F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"), F.when(piece["value"] >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans")).cast(f"struct<at:int,spans:{SPANS}>")

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(f"struct<at:int,spans:{SPANS}>")
    return F.when(text.rlike(rule.pattern), F.aggregate(pieces, start, add, lambda state: state["spans"])).otherwise(none)


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, blob, spans``, the spans by start, then in the order of the rules.

    ``ledger`` is a folder that later runs pass again; only texts and rule versions it lacks are scanned.  A null
    text counts as empty.  Rows may repeat, and ids may be null.
    Rows that repeat both are each read, but the ledger gets their findings once.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    versions = docs.select(F.col(id_column).alias("doc_id"), F.sha2(text, 256).alias("blob"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    # One document stands for each text, so that a text with very many copies is read by one scan.
    pending = versions.groupBy("blob").agg(F.min("doc_id").alias("reader"))
    seen = _ledger(spark, ledger)
    if seen is None:
        pending = pending.withColumn("missing", wanted)
    else:
        done = seen.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        pending = (pending.join(done, "blob", "left")
                   .select("blob", "reader", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
                           .alias("missing")).where(F.size("missing") > 0))
    bodies = docs.select(F.col(id_column).alias("doc_id"), text.alias("body"), F.sha2(text, 256).alias("body_blob"))
    unseen = bodies.join(pending, (F.col("blob") == F.col("body_blob")) & F.col("doc_id").eqNullSafe(F.col("reader")))
    results = F.array(*[F.struct(F.lit(rule.version).alias("rule"),
                                 F.when(F.array_contains("missing", rule.version), spans_of(F.col("body"), rule, rank))
                                 .alias("spans")) for rank, rule in enumerate(rules)])
    (unseen.select("blob", F.explode(results).alias("result")).where("result.spans is not null")
     .select("blob", "result.rule", "result.spans").distinct().write.mode("append").parquet(ledger))
    found = (spark.read.parquet(ledger).where(F.col("rule").isin([rule.version for rule in rules]))
             .where(F.size("spans") > 0).select("blob", "rule", F.explode("spans").alias("span")).distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    return (versions.join(found, "blob", "left")
            .select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))
