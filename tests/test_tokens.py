"""Tokenisers and term rules on small rows built here, odd rows included."""


from lexiflow.operators import counts
from lexiflow.operators import tokens as tk


def words_of(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return [r.word for r in tk.normalize_tokens(tk.split_tokens(df)).orderBy("token_no").collect()]


def terms_of(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return [r.term for r in tk.kept_terms(df).collect()]


def test_tokenizer_example_line(spark):
    assert words_of(spark, "Aber, Ende.") == ["aber", "ende"]


def test_two_tokenizers_differ(spark):
    cases = {
        "don't": (["dont"], ["don"]),
        "well-known": (["wellknown"], ["well", "known"]),
        "foo_bar": (["foobar"], []),
        "R2D2 3rd 42": (["r2d2", "3rd", "42"], ["r2d2"]),
        "THE ox was not": (["the", "ox", "was", "not"], ["not"]),
        "www.example.com": (["wwwexamplecom"], ["example"]),
        "  --  ": ([""], []),
        "Münster": (["mnster"], ["nster"]),
        "one\x0btwo": (["onetwo"], ["one", "two"]),
        "one\xa0two": (["onetwo"], ["one", "two"]),
        "one\ftwo": (["one", "two"], ["one", "two"]),
        "\N{KELVIN SIGN}elvin": (["elvin"], ["elvin"]),
    }
    for text, (words, terms) in cases.items():
        assert words_of(spark, text) == words, text
        assert terms_of(spark, text) == terms, text


def test_word_count_edge_rows(spark):
    rows = [("Aber, aber -- Münster don't\tR2D2 42 foo_bar ...",), ("",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    got = {r.word: r.n for r in counts.word_counts(df).collect()}
    assert got == {"": 2, "42": 1, "aber": 2, "dont": 1, "foobar": 1, "mnster": 1, "r2d2": 1}
    c = counts.token_counters(df).first()
    assert (c.unchanged, c.modified) == (2, 7)


def test_counters_of_no_lines_are_zero(spark):
    c = counts.token_counters(spark.createDataFrame([], "text string")).first()
    assert (c.unchanged, c.modified) == (0, 0)


def test_weighted_sum(spark):
    df = spark.createDataFrame([("aber", 1), ("aber", 5)], "word string, n bigint")
    assert [tuple(r) for r in counts.sum_counts(df, "word", weight="n").collect()] == [("aber", 6)]


def test_positions_start_at_one(spark):
    df = spark.createDataFrame([(1, "a b  c"), (2, " \t ")], "line_id long, text string")
    toks = tk.split_tokens(df).orderBy("line_id", "token_no").collect()
    assert [(r.line_id, r.token_no, r.token) for r in toks] == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_custom_stop_list_is_normalised(spark):
    # Stop entries as people type them: padded, mixed case, empty and null.
    stop = spark.createDataFrame([(" Apple ",), ("",), (None,), ("CHERRY",)], "word string")
    terms = spark.createDataFrame([("apple",), ("banana",), ("cherry",)], "term string")
    left = [r.term for r in tk.remove_stop_words(terms, extra=stop).orderBy("term").collect()]
    assert left == ["banana"]


def test_splitting_lines_changes_nothing(spark):
    whole = spark.createDataFrame([("alpha beta\ngamma alpha",)], "text string")
    split = spark.createDataFrame([("alpha beta",), ("gamma alpha",)], "text string")
    a = sorted(tuple(r) for r in counts.word_counts(whole).collect())
    b = sorted(tuple(r) for r in counts.word_counts(split).collect())
    assert a == b
