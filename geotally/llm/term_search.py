"""Ranked search for a set of query texts, without an index of the documents.

An Aho-Corasick automaton of all terms of the queries is sent to every task and
reads the documents as they are stored.  Terms stand between guards, so that the
automaton finds whole terms only.  Documents are read twice: once to count in
how many of them each term occurs, and once to score them.  A task keeps the
best documents of each query, so that no more than those leave it.

Terms are runs of digits, lower-cased A-Z and all characters beyond ASCII.  All
scores are 64-bit integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from math import floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Lower-cases A-Z and turns every byte that is in no term into a space.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))
#: Queries times different terms in one automaton, 32 MB in a task.  More
#: queries make more automata, each with its own pass over the documents.
BLOCK_CELLS = 4_000_000


def guarded(text: str | None) -> bytes:
    """The text's terms in UTF-8 with spaces around and between them."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(_BYTES) + b" "


class TermAutomaton:
    """Counts of known terms in a text.  Broadcast it: each Python worker then
    builds the automaton once for all of its tasks."""

    def __init__(self, terms: list[bytes]):
        self.terms = terms
        self.found = None

    def __getstate__(self):
        return self.terms

    def __setstate__(self, state):
        self.__init__(state)

    def _load(self) -> None:
        from ahocorasick import Automaton

        automaton = Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", number)  # one character for each byte
        automaton.make_automaton()
        self.found = automaton.iter if self.terms else lambda text: ()

    def counts(self, text: str | None) -> tuple[int, Counter[int]]:
        """All terms of the text, and how often it has each known one."""
        if self.found is None:
            self._load()
        terms = guarded(text)
        return len(terms.split()), Counter(map(itemgetter(1), self.found(terms.decode("latin-1"))))


def query_blocks(queries: DataFrame, key: str, text: str, cells: int = BLOCK_CELLS
                 ) -> Iterator[tuple[list, list[bytes], np.ndarray]]:
    """Queries in blocks: (keys, terms, occurrences of each term in each query).

    Rows that share a key are one query with the terms of all its different
    texts.  They come to the driver one partition at a time."""
    keys: list = []
    counts: list[Counter[bytes]] = []
    terms: dict[bytes, int] = {}

    def block() -> tuple[list, list[bytes], np.ndarray]:
        table = np.zeros((len(terms), len(keys)), np.int64)
        for query, found in enumerate(counts):
            for term, n in found.items():
                table[terms[term], query] = n
        return keys, list(terms), table

    for name, content in queries.select(key, text).distinct().orderBy(key, text).toLocalIterator():
        found = Counter(guarded(content).split())
        if keys and keys[-1] == name:
            counts[-1].update(found)
        else:
            if keys and (len(keys) + 1) * len(terms.keys() | found.keys()) > cells:
                yield block()
                keys, counts, terms = [], [], {}
            keys.append(name)
            counts.append(found)
        for term in found:
            terms.setdefault(term, len(terms))
    if terms:
        yield block()


def _statistics(docs: DataFrame, text: str, automaton) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents of each known term."""
    schema = pa.schema([("term", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for value in batch.column(0):
                n, counts = automaton.value.counts(value.as_py())
                found.update(counts.keys())
                found.update({-1: int(n > 0), -2: n})
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         schema=schema)

    rows = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = {r["term"]: r["n"] for r in rows}  # no more rows than the automaton has terms
    return totals.pop(-1, 0), totals.pop(-2, 0), totals


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query_key, rank, key, score): the ``k`` documents that score highest
    for each query, best first, equal scores by ascending key.

    A term weighs more the fewer documents have it, counts less each time it is
    repeated in a document, and less in long documents.  Documents without any
    term of a query are never listed, so a query may have fewer than ``k``.
    Null and empty texts have no terms.  Each row of ``docs`` is a document of
    its own, also where keys repeat or are null."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    schema = T.StructType([T.StructField("query", queries.schema[query_key].dataType),
                           T.StructField("doc", docs.schema[key].dataType), T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)
    best = spark.createDataFrame([], schema)
    for names, terms, occurrences in query_blocks(queries, query_key, query_text):
        automaton = spark.sparkContext.broadcast(TermAutomaton(terms))
        n_docs, n_terms, having = _statistics(docs, text, automaton)
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * having.get(i, 0) + 1)))
                            for i in range(len(terms))], np.int64)
        table = spark.sparkContext.broadcast(occurrences * weights[:, None])

        def score(batches: Iterator[pa.RecordBatch], names=names, automaton=automaton, table=table,
                  n_docs=n_docs, n_terms=n_terms) -> Iterator[pa.RecordBatch]:
            # By query: (negated score, key is not null, key), the best first.
            kept: list[list[tuple]] = [[] for _ in names]
            for batch in batches:
                scores = np.zeros((batch.num_rows, len(names)), np.int64)
                for row, value in enumerate(batch.column(1)):
                    n, counts = automaton.value.counts(value.as_py())
                    if counts:
                        length = 100 - 75 + 75 * n * n_docs // n_terms
                        tf = np.fromiter(counts.values(), np.int64, len(counts))
                        parts = 1_000_000_000 * tf // (1000 * tf + 8 * length)
                        scores[row] = parts @ table.value[np.fromiter(counts, np.int64, len(counts))]
                for query, found in enumerate(scores.T):
                    least = -kept[query][-1][0] if len(kept[query]) == k else 1
                    if len(found) > k:
                        least = max(least, np.partition(found, -k)[-k])
                    rows = np.flatnonzero(found >= least)
                    if len(rows):
                        ids = batch.column(0).take(pa.array(rows)).to_pylist()
                        new = [(-s, i is not None, 0 if i is None else i) for s, i in zip(found[rows].tolist(), ids)]
                        kept[query] = nsmallest(k, kept[query] + new)
            rows = [(name, i if known else None, -s) for name, top in zip(names, kept) for s, known, i in top]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        best = best.union(docs.select(key, text).mapInArrow(score, schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select(F.col("query").alias(query_key), "rank", F.col("doc").alias(key), "score"))
