"""Words in their surroundings: neighbouring pairs, and keywords with the text around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions import text as tx
from lexiflow.functions.statistics import SIGNIFICANT, log_likelihood
from lexiflow.operators.ordering import with_global_position

_GAP, _TOKEN = r"[ \t\n\r\f]", r"[^ \t\n\r\f]"
# A token and, looking ahead, its successor.  A match starts at the start of a token only, so long tokens are read once.
NEIGHBOURS = rf"(?<!{_TOKEN})({_TOKEN}++)(?={_GAP}++({_TOKEN}++))"


def word_pairs(lines: DataFrame, text: str = "text") -> DataFrame:
    """``word1, word2, n``: neighbouring words of a line in their order; a token without letters and digits parts them."""
    sides = [F.regexp_extract_all(text, F.lit(NEIGHBOURS), F.lit(group)) for group in (1, 2)]
    pairs = lines.select(F.explode(F.arrays_zip(sides[0].alias("first"), sides[1].alias("second"))).alias("pair"))
    words = pairs.select(tx.clean_word("pair.first").alias("word1"), tx.clean_word("pair.second").alias("word2"))
    return words.where("word1 <> '' and word2 <> ''").groupBy("word1", "word2").agg(F.count("*").alias("n"))


def collocations(pairs: DataFrame, least_count: int = 5, least_score: float = SIGNIFICANT) -> DataFrame:
    """The pairs of ``word1, word2, n`` that occur significantly more often than their words would by chance.

    Adds ``n1`` and ``n2``, how often the words stand first and second, and ``score``, the log-likelihood ratio.  ``pairs``
    is read four times, so it should be a stored table.
    """
    total = pairs.agg(F.sum("n").alias("total")).scalar()
    firsts = pairs.groupBy("word1").agg(F.sum("n").alias("n1"))
    seconds = pairs.groupBy("word2").agg(F.sum("n").alias("n2"))
    frequent = pairs.where(F.col("n") >= least_count).join(firsts, "word1").join(seconds, "word2").withColumn("total", total)
    more = F.col("n") > F.col("n1").cast("double") * F.col("n2") / F.col("total")
    scored = frequent.where(more).withColumn("score", log_likelihood(*map(F.col, ("n", "n1", "n2", "total"))))
    return scored.where(F.col("score") >= least_score).select("word1", "word2", "n", "n1", "n2", "score")


def keyword_contexts(lines: DataFrame, keyword: str, width: int = 5) -> DataFrame:
    """Each token whose word is ``keyword``, with ``width`` tokens on either side, across the lines of its file.

    ``lines`` has ``line_id, file_id, line_no, doc_id, text``, each line once.  Lines with tokens are numbered over the
    whole corpus in reading order.  A line that holds the keyword then looks up as many neighbours as it may need, and
    only their outermost tokens travel.  So a file of any size is spread over all tasks.
    """
    tokens = tx.tokens("text")
    read = lines.select("file_id", "line_no", "line_id", "doc_id", "text", tokens.alias("tokens")).where(F.size("tokens") > 0)
    holds = F.exists("tokens", lambda token: tx.clean_word(token) == keyword)
    edges = read.select("file_id", "line_no", "line_id", "doc_id", F.slice("tokens", 1, width).alias("head"),
                        F.slice("tokens", F.greatest(F.size("tokens") - width + 1, F.lit(1)), width).alias("tail"),
                        F.when(holds, F.col("text")).alias("text"))
    placed = with_global_position(edges, ["file_id", "line_no", "line_id"])
    hits = placed.where("text is not null").select("position", "file_id", "line_id", "doc_id", "text")
    steps = F.explode(F.array(*[F.lit(step) for step in range(-width, width + 1) if step])).alias("step")
    wanted = hits.select("position", F.col("file_id").alias("own_file"), steps).withColumn("at", F.col("position") + F.col("step"))
    others = placed.select(F.col("position").alias("at"), "file_id", "head", "tail")
    near = wanted.join(others, "at").where("file_id = own_file")
    # At most ``width`` lines on either side, and ``width`` tokens of each.
    around = near.groupBy("position").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.when(F.col("step") < 0, F.struct("step", "tail")))), lambda x: x["tail"])).alias("before"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.when(F.col("step") > 0, F.struct("step", "head")))), lambda x: x["head"])).alias("after"))
    nothing = F.array().cast("array<string>")
    full = hits.join(around, "position", "left").select(
        "line_id", "doc_id", F.coalesce("before", nothing).alias("before"), tokens.alias("tokens"), F.coalesce("after", nothing).alias("after"))
    full = full.select("line_id", "doc_id", "tokens", F.size("before").alias("shift"), F.concat("before", "tokens", "after").alias("all"))
    places = F.filter(F.sequence(F.lit(1), F.size("tokens")), lambda i: tx.clean_word(F.get("tokens", i - 1)) == keyword)

    def found(i):
        at = i + F.col("shift")
        start = F.greatest(at - width, F.lit(1))
        return F.struct(i.cast("long").alias("token_no"), F.array_join(F.slice("all", start, at - start), " ").alias("left_context"),
                        F.get("tokens", i - 1).alias("token"), F.array_join(F.slice("all", at + 1, width), " ").alias("right_context"))

    out = full.select("line_id", "doc_id", F.explode(F.transform(places, found)).alias("hit"))
    return out.select("line_id", "hit.token_no", "doc_id", "hit.left_context", "hit.token", "hit.right_context")
