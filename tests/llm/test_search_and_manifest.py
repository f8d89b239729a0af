"""Ranked search and the Merkle manifest against plain versions.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from geotally.llm import merkle, queries, term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(CAPITALS) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, key))
        rows += [(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def H(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, for each leaf the siblings of every level as (before, after))."""
    paths, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    nodes = list(leaves)
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i in range(len(run)):
                for leaf in groups[at + i]:
                    paths[leaf].append((run[:i], run[i + 1:]))
            above.append(H(run))
            joined.append([x for g in groups[at:at + 3] for x in g])
        nodes, groups = above, joined
    return nodes[0], paths


def leaf(*values):
    return H("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_manifest(rows):
    """rows: (doc_id, source, lang, n_chars, text)"""
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(*r) for r in sorted(by_source[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    out = []
    for s, upper in zip(order, above):
        for r, path in zip(sorted(by_source[s]), trees[s][1]):
            path = path + upper
            lossy = crc32(str(r[0]).encode()) % 2 == 0 and r[4] is not None
            digest = leaf(*r[:4], r[4].replace("\n", "") if lossy else r[4])
            for before, after in path:
                digest = H([*before, digest, *after])
            out.append((r[0], leaf(*r), trees[s][0], root, H(d for a, b in path for d in a + b), digest, digest == root))
    return sorted(out)


def tables(spark, folder, **frames):
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"


def test_search_of_the_stored_tables(spark, small_dir):
    got = queries.benchmark_neighbours(spark, small_dir)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_search_of_odd_texts(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(["Ab", "b", "c", "ÉT", "7x", "b-b", " "], k=rng.randrange(9)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "b " * 50_000), (104, "b c"), (105, "b c"), (106, "c b")]
    items = [(1, "AB b b c"), (2, "c"), (3, None), (4, "--"), (5, "unseen"), (6, "Ét ÉT K"), (7, "b")]
    frame = spark.createDataFrame([(t, k, 1, 2) for k, t in docs], "text string, doc_id long, score int, rank int")
    tests = spark.createDataFrame(items + items[:2], "item_id long, text string")
    want = plain_search(docs, items)
    assert sorted(map(tuple, term_search.best_documents(frame.repartition(7), tests).collect())) == want
    monkeypatch.setattr(term_search.query_blocks, "__defaults__", (4,))  # a pass for nearly each query
    assert sorted(map(tuple, term_search.best_documents(frame, tests).collect())) == want
    assert term_search.best_documents(frame.limit(0), tests).count() == 0
    assert term_search.best_documents(frame, tests.limit(0)).count() == 0
    again = frame.union(frame).withColumn("doc_id", frame.doc_id.cast("string"))
    ranks = [r.rank for r in term_search.best_documents(again, tests, k=3).where("item_id = 7").collect()]
    assert sorted(ranks) == [1, 2, 3]


def test_manifest_of_the_stored_tables(spark, small_dir):
    got = queries.document_manifest(spark, small_dir)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    assert sorted(map(tuple, got.collect())) == plain_manifest(list(map(tuple, docs.collect())))


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 4, 9, 10], [729, 1], [2200, 730, 5]])
def test_manifest_of_trees_of_any_size(spark, tmp_path, sizes):
    names = [None, "", "a", "é"]
    rows = [(1000 * s + i, names[s], None if i % 7 == 0 else "en", i, None if i % 5 == 0 else f"é\n{i}")
            for s, n in enumerate(sizes) for i in range(n)]
    got = queries.document_manifest(spark, tables(spark, tmp_path, documents=(rows, DOCUMENTS)))
    assert sorted(map(tuple, got.collect())) == plain_manifest(rows)


def test_manifest_of_odd_rows(spark):
    rows = [(None, "x", 1), (None, "x", 1), (3, None, 2), (3, "x", 3), (3, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, path int")
    got = merkle.manifest(docs, merkle.row_digest("doc_id", "source", "path"))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "path"] and got.count() == 5
    assert got.where(merkle.folded(got.leaf, got.path) == got.root).count() == 5
    assert merkle.manifest(docs.limit(0), merkle.row_digest("doc_id")).count() == 0
