"""Ranked search of texts (BM25) that leaves most matches of common words unread.

A document's score is a sum over the words it shares with the query, and no
word can add more than its bound, the most it adds to any document.  A few
documents with the rarest words of a query are scored first.  The k-th best of
them sets a bar.  Words whose bounds together stay below it cannot carry a
document over the bar alone, so only documents with one of the other words are
candidates, and only those still able to reach the bar are looked up for the
rest.  The result equals that of scoring every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.ranking import top_k
from geotally.sources.sinks import stored

#: Everything but Unicode letters, marks and numbers separates words.
WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"
#: Scores are compared after rounding to this many decimals.
DECIMALS = 6


def _words(df: DataFrame, key: str, text: str, *more: str) -> DataFrame:
    each = df.select(F.col(key), *more, F.explode(F.split(text, WORD_BREAK)).alias("word")).where("word != ''")
    return each.withColumn("word", F.lower("word"))


def postings(docs: DataFrame, vocabulary: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame, int]:
    """(word, key, impact) for the words of ``vocabulary`` in each text; (word, df,
    most) with the number of texts that hold a word and a bound of its impact;
    and the number of texts with any word.  ``impact`` is a word's share of the
    score before it is weighted by how rare the word is.

    The texts are read once.  An empty word, added to each of them, carries the
    lengths of those without any word of ``vocabulary`` too."""
    texts = docs.select(key, F.array_remove(F.split(text, WORD_BREAK), "").alias("words"))
    each = (texts.select(key, F.size("words").alias("length"), F.explode(F.array_append("words", F.lit(""))).alias("word"))
            .withColumn("word", F.lower("word")))
    known = vocabulary.union(docs.sparkSession.range(1).select(F.lit("")))
    index = stored(each.join(known, "word").groupBy("word", key, "length").count(), "postings")
    per_word = stored(index.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"), F.max("count").alias("most_often"), F.min(F.col("length") / F.col("count")).alias("densest"),
        F.sum(F.when(F.col("length") > 0, F.col("count"))).alias("n"), F.sum(F.col("length") * F.col("count")).alias("total")), "words")
    whole = per_word.where("word = ''").first()
    n = whole["n"] or 0 if whole else 0
    mean = F.lit(whole["total"] / n if n else 1.0)
    # The text with a word most often need not be the one densest in it, so this is a bound.
    most = 2.2 / (1 + 0.3 / F.col("most_often") + 0.9 * F.col("densest") / mean)
    impact = 2.2 * F.col("count") / (F.col("count") + 0.3 + 0.9 * F.col("length") / mean)
    return (index.where("word != ''").select("word", key, impact.alias("impact")),
            per_word.where("word != ''").select("word", "df", most.alias("most")), n)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query: str = "item_id",
           text: str = "text") -> DataFrame:
    """(query, key, score, rank): the k best documents for each query text that
    share a word with it, equal scores by ascending key.

    ``key`` must be unique in ``docs``.  Rows of one query id are one query; a
    null id, and null texts on either side, match nothing."""
    asked = stored(_words(queries.where(F.col(query).isNotNull()), query, text).distinct(), "queries")
    index, per_word, n = postings(docs, asked.select("word").distinct(), key, text)
    weight = F.log1p((F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    terms = stored(asked.join(per_word, "word").withColumn("weight", weight)
                        .withColumn("bound", F.col("weight") * F.col("most")), "query_terms")

    def matches(some: DataFrame) -> DataFrame:
        """The score that ``some`` terms give each document with one of them."""
        return (some.select(query, "word", "weight").join(index, "word").groupBy(query, key)
                    .agg(F.sum(F.col("weight") * F.col("impact")).alias("score")))

    def completed(part: DataFrame, rest: DataFrame) -> DataFrame:
        """``part`` with what the ``rest`` of the terms adds to the same documents."""
        added = (part.select(query, key).join(rest.select(query, "word", "weight"), query).join(index, ["word", key])
                     .select(query, key, (F.col("weight") * F.col("impact")).alias("score")))
        return part.select(query, key, "score").union(added).groupBy(query, key).agg(F.sum("score").alias("score"))

    # The rarest terms that together stand in at least k documents.
    rarest = Window.partitionBy(query).orderBy("df", "word").rowsBetween(Window.unboundedPreceding, -1)
    ordered = terms.withColumn("before", F.coalesce(F.sum("df").over(rarest), F.lit(0)))
    rare = stored(matches(ordered.where(F.col("before") < k)), "candidates")
    first = completed(rare, ordered.where(F.col("before") >= k))
    bar = (top_k(first, [query], [F.col("score").desc(), F.col(key)], k).where(F.col("rank") == k)
           .select(query, (F.col("score") - 10.0 ** -DECIMALS).alias("bar")))

    # ``below``: the most that a term and all terms with smaller bounds can give.
    smallest = Window.partitionBy(query).orderBy("bound", "word").rowsBetween(Window.unboundedPreceding, 0)
    split = stored(terms.join(bar, query, "left").withColumn("bar", F.coalesce("bar", F.lit(0.0)))
                        .withColumn("below", F.sum("bound").over(smallest)), "query_terms")
    minor = split.where("below < bar")
    limits = minor.groupBy(query).agg((F.first("bar") - F.max("below")).alias("least"))
    able = (matches(split.where("below >= bar")).join(limits, query, "left")
            .where(F.col("least").isNull() | (F.col("score") >= F.col("least"))))
    scored = completed(stored(able.select(query, key, "score"), "candidates"), minor) \
        .withColumn("score", F.round("score", DECIMALS))
    return top_k(scored, [query], [F.col("score").desc(), F.col(key)], k).select(query, key, "score", "rank")
