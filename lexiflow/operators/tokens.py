"""Row generators and filters: tokens, words, terms and stop lists.

Each operator takes a DataFrame with a text (or token/term) column and returns a
new DataFrame with the caller's other columns passed through.  Generators use
``posexplode`` so every occurrence keeps its 1-based position in the line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions import text as tx


def split_tokens(df: DataFrame, text: str = "text", position: str = "token_no",
                 token: str = "token") -> DataFrame:
    """One row per word-count token of each line; the text column is dropped."""
    others = [c for c in df.columns if c != text]
    return df.select(*others, F.posexplode(tx.tokens(text)).alias("_pos", token)).select(
        *others, (F.col("_pos") + 1).cast("bigint").alias(position), token)


def normalize_tokens(df: DataFrame, token: str = "token", word: str = "word",
                     modified: str = "modified") -> DataFrame:
    """Adds the cleaned word of each token and whether cleaning changed it."""
    return df.withColumn(word, tx.clean_word(token)).withColumn(modified, F.col(word) != F.col(token))


def words(df: DataFrame, text: str = "text", word: str = "word") -> DataFrame:
    """One row per cleaned word occurrence; position-free, for counting."""
    others = [c for c in df.columns if c != text]
    return df.select(*others, F.explode(tx.tokens(text)).alias("_token")).select(
        *others, tx.clean_word("_token").alias(word))


def extract_terms(df: DataFrame, text: str = "text", position: str = "term_no",
                  term: str = "term") -> DataFrame:
    """One lowercased row per raw scoring term of each line, before any filter."""
    others = [c for c in df.columns if c != text]
    return df.select(*others, F.posexplode(tx.raw_terms(text)).alias("_pos", term)).select(
        *others, (F.col("_pos") + 1).cast("bigint").alias(position), term)


def filter_term_shape(df: DataFrame, term: str = "term",
                      min_length: int = tx.DEFAULT_MIN_TERM_LENGTH) -> DataFrame:
    """Keeps terms that start with a letter, have no underscore and are long enough."""
    return df.where(tx.has_term_shape(term, min_length))


def remove_stop_words(df: DataFrame, term: str = "term",
                      stop_words: Iterable[str] = tx.DEFAULT_STOP_WORDS,
                      extra: DataFrame | None = None, extra_word: str = "word") -> DataFrame:
    """Drops terms equal to a default stop word or to a word of an extra stop table.

    The extra table is normalised (trimmed, lowercased, empty entries ignored)
    and de-duplicated, then applied as an anti join; Spark broadcasts it when it
    is small, which a stop list always is in practice.
    """
    out = df.where(tx.not_stop_word(term, stop_words))
    if extra is not None:
        stop = (extra.select(tx.normalize_stop_entry(extra_word).alias("_stop"))
                .where(F.col("_stop").isNotNull() & (F.col("_stop") != "")).distinct())
        out = out.join(stop, F.col(term) == F.col("_stop"), "left_anti")
    return out


def kept_terms(df: DataFrame, text: str = "text", term: str = "term",
               min_length: int = tx.DEFAULT_MIN_TERM_LENGTH,
               stop_words: Iterable[str] = tx.DEFAULT_STOP_WORDS,
               extra_stop: DataFrame | None = None) -> DataFrame:
    """One row per kept scoring-term occurrence, the text column dropped.

    Terms of another shape never become rows; stop words go right after.
    """
    others = [c for c in df.columns if c != text]
    runs = df.select(*others, F.explode(tx.shaped_runs(text, min_length)).alias("_run"))
    out = runs.select(*others, F.lower("_run").alias(term)).where(tx.not_stop_word(term, stop_words))
    if extra_stop is not None:
        out = remove_stop_words(out, term, stop_words=(), extra=extra_stop)
    return out
