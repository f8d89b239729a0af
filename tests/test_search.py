"""Ranked search against scoring every document, on made-up rows and the test tables."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from geotally.operators.search import postings, search

DOCS, QUERIES = "doc_id long, text string", "item_id long, text string"


def words(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]


def plain_search(docs, queries, k):
    texts = {d: Counter(words(t)) for d, t in docs if words(t)}
    df = Counter(w for c in texts.values() for w in c)
    mean = sum(c.total() for c in texts.values()) / max(len(texts), 1)
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(words(text))
    for q, terms in asked.items():
        scores = []
        for d, c in texts.items():
            if any(w in c for w in terms):
                score = sum(math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w]
                            / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in terms if w in c)
                scores.append((-round(score, 6), d))
        for rank, (score, d) in enumerate(sorted(scores)[:k], 1):
            yield q, rank, d, -score


def same(got, want):
    """Equal but for the last decimal, where sums in another order may round differently."""
    got, want = sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got), sorted(want)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=2e-6)


@pytest.mark.parametrize("k", [1, 3, 100])
def test_odd_texts_ties_and_copies(spark, k):
    docs = [(1, "The cat sat"), (2, "the CAT sat!"), (3, None), (4, " -- "), (5, "the the the dog"), (6, "the"),
            (7, "Ünder the ÜNDER 42nd"), (8, "cat " * 500), (9, "the cat sat on the dog"), (10, "nothing shared")]
    queries = [(1, "The cat, the cat"), (2, None), (3, ""), (4, "absent words"), (5, "ünder 42ND"), (5, "dog"), (6, "the")]
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries + [(None, "cat")], QUERIES), k)
    same(found.collect(), plain_search(docs, queries, k))


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert search(empty, spark.createDataFrame([(1, "cat")], QUERIES)).collect() == []


def test_texts_are_read_once(spark):
    """Also with texts that hold none of the words asked for, and with one stored twice."""
    docs = [(1, "cat dog"), (2, "bird bird fish"), (3, None), (4, "?"), (5, "cat"), (5, "cat")]
    reads = spark.sparkContext.accumulator(0)

    def seen(text):
        reads.add(1)
        return text

    rows = spark.createDataFrame(docs, DOCS).withColumn("text", F.udf(seen, "string")("text"))
    vocabulary = spark.createDataFrame([("cat",)], "word string")
    index, per_word, n = postings(rows, vocabulary)
    assert n == 4 and reads.value == len(docs)
    mean = (2 + 3 + 1 + 1) / 4
    want = {1: 2.2 / (1.3 + 0.9 * 2 / mean), 5: 2.2 * 2 / (2.3 + 0.9 / mean)}
    assert {r.doc_id: r.impact for r in index.collect()} == pytest.approx(want)
    (cat,) = per_word.collect()
    assert (cat.word, cat.df) == ("cat", 2) and cat.most >= max(want.values())
