"""PageRank and connected components against plain-Python computations."""

import numpy as np

from geotally.operators.graph import connected_components, pagerank


def _numpy_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        for i in range(n):
            if out[i] > 0:
                new += d * pr[i] * w[i] / out[i]
            else:
                new += d * pr[i] / n
        pr = new
    return {nodes[i]: pr[i] for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]  # "e" is isolated, "d" has no out-links
    edges = [("a", "b", 2), ("b", "a", 2), ("a", "c", 1), ("c", "a", 1), ("b", "d", 3), ("c", "b", 1)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r.node: r.pagerank for r in pagerank(spark, ndf, edf).collect()}
    want = _numpy_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in nodes:
        assert abs(got[k] - want[k]) < 1e-9


def test_connected_components(spark):
    nodes = list("abcdefg")
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("f", "g")]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(spark, ndf, edf).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "f"}
