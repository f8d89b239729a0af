"""Distributed exact quantiles against numpy on random and skewed data."""

import random

import numpy as np

from geotally.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randint(-50, 5000)) for _ in range(3000)]          # one dominant group
    rows += [(f"g{i}", rng.randint(0, 100)) for i in range(40) for _ in range(rng.randint(1, 30))]
    rows += [("hot", 77)] * 4000                                           # one dominant value
    rows += [("single", 42), ("ties", 5), ("ties", 5), ("ties", 5), ("ties", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    probs = {"p50": 0.5, "p90": 0.9, "p0": 0.0, "p100": 1.0, "p33": 0.33}
    got = {r.g: r for r in exact_quantiles(df, "g", "v", probs, partitions=7).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        assert got[g].n == len(vals)
        for name, p in probs.items():
            assert abs(got[g][name] - float(np.percentile(vals, p * 100))) < 1e-9, (g, name)
