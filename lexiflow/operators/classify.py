"""Multinomial naive Bayes with add-one smoothing over term-count features.

For label c with training-file share ``prior_c``, vocabulary V of the training
files, per-label term totals ``n_c(t)`` and ``N_c = sum_t n_c(t)``:

    score(f, c) = ln(prior_c) + sum_{t in f, t in V} count_f(t) * ln((n_c(t) + 1) / (N_c + |V|))

which splits into a per-label constant, a per-file length and a sparse sum:

    score(f, c) = ln(prior_c) - ln(N_c + |V|) * L_f + sum_{t: n_c(t) > 0} count_f(t) * ln(n_c(t) + 1)

with ``L_f`` the file's occurrences of vocabulary terms.  The sparse sum is a
join of the file's terms with the per-label term table on ``term`` (each file
term meets at most one row per label), so nothing pairs every file with every
vocabulary term.  The handful of per-label constants travel to every row as
one scalar array; the prediction is the best-scoring label, ties broken by the
smaller label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train(features: DataFrame, labels: DataFrame, item: str = "file_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model tables from training features (item, term, count) and labels (item, label).

    Returns (label_terms[label, term, log_count], label_stats[label, log_prior,
    log_norm], vocabulary[term]).  Every labelled item counts in the priors,
    whether or not it has terms.
    """
    labelled = features.join(labels, item, "inner")
    label_terms = labelled.groupBy("label", "term").agg(F.sum("count").alias("n"))
    vocab = label_terms.select("term").distinct()
    v_size = vocab.agg(F.count("*").alias("v")).select(F.col("v").cast("double")).scalar()
    totals = label_terms.groupBy("label").agg(F.sum("n").alias("n_total"))
    n_items = labels.agg(F.count("*").alias("n")).select(F.col("n").cast("double")).scalar()
    priors = labels.groupBy("label").agg(F.count("*").alias("n_items"))
    stats = priors.join(totals, "label", "left").select(
        "label",
        F.log(F.col("n_items") / n_items).alias("log_prior"),
        F.log(F.coalesce(F.col("n_total"), F.lit(0)) + v_size).alias("log_norm"))
    weights = label_terms.select("label", "term", F.log(F.col("n") + 1.0).alias("log_count"))
    return weights, stats, vocab


def predict(features: DataFrame, items: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame],
            item: str = "file_id") -> DataFrame:
    """Predicted label for every row of ``items`` (item column), from features (item, term, count)."""
    weights, stats, vocab = model
    in_vocab = features.join(items.select(item), item, "left_semi").join(vocab, "term", "left_semi")
    lengths = in_vocab.groupBy(item).agg(F.sum("count").cast("double").alias("length"))
    sparse = (in_vocab.join(weights, "term", "inner")
              .groupBy(item, "label").agg(F.sum(F.col("count") * F.col("log_count")).alias("s")))
    per_item = sparse.groupBy(item).agg(F.map_from_entries(F.collect_list(F.struct("label", "s"))).alias("s_by_label"))
    # One small array: the per-label constants (one entry per label seen in training).
    label_array = stats.agg(F.collect_list(F.struct("label", "log_prior", "log_norm")).alias("a")).scalar()
    scored = (items.select(item).join(lengths, item, "left").join(per_item, item, "left")
              .withColumn("_labels", label_array))
    length = F.coalesce(F.col("length"), F.lit(0.0))
    scores = F.transform("_labels", lambda s: F.struct(
        s["label"].alias("label"),
        (s["log_prior"] - s["log_norm"] * length
         + F.coalesce(F.element_at(F.col("s_by_label"), s["label"]), F.lit(0.0))).alias("score")))
    scored = scored.withColumn("_scores", scores)
    best = F.array_max(F.transform("_scores", lambda x: x["score"]))
    winner = F.array_min(F.transform(F.filter("_scores", lambda x: x["score"] == best), lambda x: x["label"]))
    return scored.select(item, winner.alias("predicted"))


def leave_one_out(features: DataFrame, labels: DataFrame, item: str = "file_id") -> DataFrame:
    """Judges each labelled item by a model of all others: ``item, label, suggested, margin``.

    ``features`` has unique rows (item, term, count), ``labels`` one row (item, label) per item.  Items without features
    take no part.  The model of all other items is the common model less the item's own counts, so none is trained per
    item: for other labels nothing changes, and its own label loses its counts.  The vocabulary stays that of all items.
    Only items are returned for which another label scores higher than their own, or which are alone with their label;
    the margin is null for the latter.  Ties go to the smaller label.
    """
    features = features.join(labels.select(item, F.col("label").alias("own")), item)
    sizes = features.groupBy(item, "own").agg(F.sum("count").cast("double").alias("length"))
    by_label = features.groupBy(F.col("own").alias("label"), "term").agg(F.sum("count").alias("n"))
    vocabulary = features.agg(F.count_distinct("term").alias("v")).select(F.col("v").cast("double")).scalar()
    groups = sizes.groupBy(F.col("own").alias("label")).agg(F.count("*").cast("double").alias("items"), F.sum("length").alias("total"))
    # One small array: an entry per label.
    groups = groups.agg(F.array_sort(F.collect_list(F.struct("label", "items", "total"))).alias("groups")).scalar()
    others = F.col("n") - F.when(F.col("label") == F.col("own"), F.col("count")).otherwise(0)
    found = features.join(by_label, "term").groupBy(item, "label").agg(F.sum(F.col("count") * F.log1p(others.cast("double"))).alias("sum"))
    found = found.groupBy(item).agg(F.map_from_entries(F.collect_list(F.struct("label", "sum"))).alias("sums"))
    scored = sizes.join(found, item).withColumn("groups", groups).withColumn("v", vocabulary)
    rivals = F.aggregate("groups", F.lit(0.0), lambda total, group: total + group["items"]) - 1

    def score(group):
        own = group["label"] == F.col("own")
        items = group["items"] - F.when(own, 1.0).otherwise(0.0)
        total = group["total"] - F.when(own, F.col("length")).otherwise(0.0)
        value = F.log(F.try_divide(items, rivals)) - F.col("length") * F.log(total + F.col("v")) + F.coalesce(F.element_at(F.col("sums"), group["label"]), F.lit(0.0))
        return F.struct(F.when(items > 0, value).alias("score"), group["label"].alias("label"))

    scored = scored.withColumn("scores", F.filter(F.transform("groups", score), lambda x: x["score"].isNotNull()))
    best = F.array_max(F.transform("scores", lambda x: x["score"]))
    scored = scored.withColumn("best", best).withColumn("own_score", F.get(F.filter("scores", lambda x: x["label"] == F.col("own")), F.lit(0))["score"])
    suggested = F.get(F.filter("scores", lambda x: x["score"] == F.col("best")), F.lit(0))["label"]
    wrong = F.col("own_score").isNull() | (F.col("best") > F.col("own_score"))
    return scored.where(wrong & F.col("best").isNotNull()).select(
        item, F.col("own").alias("label"), suggested.alias("suggested"), (F.col("best") - F.col("own_score")).alias("margin"))
