"""Word counts and counters on a two-line corpus, and partial-count merging."""

from geotally.operators.words import corpus_profile, explode_words, merge_counts, word_count

LINES = ["a b c aa b c", "a bb cc a cc b"]


def test_word_count_two_lines(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "shard int, line string")
    got = {r.word: r.n for r in word_count(explode_words(df)).collect()}
    assert got == {"a": 3, "aa": 1, "b": 3, "bb": 1, "c": 2, "cc": 2}


def test_corpus_profile_each_line_a_shard(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "shard int, line string")
    r = corpus_profile(df, shard="shard").first()
    assert (r.n_lines, r.n_tokens, r.n_distinct, r.n_partials) == (2, 12, 6, 8)


def test_merged_partials_equal_direct_counts(spark):
    rows = [(i % 3, w) for i, w in enumerate("x y z x x y w v x".split())]
    df = spark.createDataFrame(rows, "shard int, word string")
    partial = word_count(df, keys=("shard",))
    merged = {r.word: r.n for r in merge_counts(partial, ["word"]).collect()}
    direct = {r.word: r.n for r in word_count(df).collect()}
    assert merged == direct
    assert sum(direct.values()) == len(rows)
