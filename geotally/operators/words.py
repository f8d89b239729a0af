"""Word-count operators over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.text import split_words


def explode_words(df: DataFrame, col: str = "line", keep_empty: bool = True,
                  out: str = "word") -> DataFrame:
    """One row per whitespace-separated token of ``col``.  With
    ``keep_empty=False`` the empty token is dropped."""
    exploded = df.withColumn(out, F.explode(split_words(col)))
    return exploded if keep_empty else exploded.where(F.col(out) != "")


def word_count(words: DataFrame, col: str = "word", keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., word, n): occurrences of every token.  Spark combines partial
    counts in each task before the shuffle, as a summing combiner would."""
    return words.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))


def merge_counts(partials: DataFrame, keys: list[str], n: str = "n") -> DataFrame:
    """Roll partial counts (per file, per batch, per shard) up into totals."""
    return partials.groupBy(*keys).agg(F.sum(n).cast("bigint").alias(n))


def corpus_profile(lines: DataFrame, shard: str = "file_name", col: str = "line") -> DataFrame:
    """One row of counters: lines, tokens, distinct tokens and distinct
    (shard, token) pairs, the records a per-shard combiner emits."""
    line_stats = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    partials = word_count(explode_words(lines, col).select(shard, "word"), keys=(shard,))
    per_word = partials.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
    word_stats = per_word.agg(F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct"),
                              F.sum("k").alias("n_partials"))
    cols = ["n_lines", "n_tokens", "n_distinct", "n_partials"]
    both = line_stats.unionByName(word_stats, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
