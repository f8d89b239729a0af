"""Tag suggestions, vectors, country prediction and tag reports, on made-up
rows and against plain Python."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex
from geotally.plans import common, tag_reports
from tests.conftest import data_dir

SETS = [(1, ["a", "b"]), (2, ["a", "b", "c"]), (3, ["b", "c"]), (4, ["lonely"]), (5, ["d", "e"]), (6, ["d", "e"])]


def test_spelling_variants(spark):
    d = data_dir("sf0.01")
    counts = Counter(r.tag for r in common.all_tags(spark, d).collect() if r.tag)
    groups = defaultdict(list)
    for tag, n in counts.items():
        groups[tag.lower().replace(" ", "")].append((-n, tag.encode(), tag))
    want = {(t, min(g)[2], -n) for g in groups.values() if len(g) > 1 for n, _, t in g}
    assert want and {tuple(r) for r in tag_reports.tag_spelling_variants(spark, d).collect()} == want


def test_top_tag_churn(spark):
    d = data_dir("sf0.01")
    from geotally.functions.parse import taken_parts
    taken = taken_parts("date_taken")
    rows = common.located_tags(spark, d, "date_taken").where(taken["valid"]).select("country", taken["year"], "tag").collect()
    counts = defaultdict(Counter)
    for country, year, tag in rows:
        counts[country, year][tag] += 1
    top = {k: {t: i for i, (t, _) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:10], 1)} for k, c in counts.items()}
    want = set()
    for (country, year), now in top.items():
        before = top.get((country, year - 1))
        if before:
            want |= {(country, year, t, "entered", r) for t, r in now.items() if t not in before}
            want |= {(country, year, t, "left", r) for t, r in before.items() if t not in now}
    assert want and {tuple(r) for r in tag_reports.country_top_tag_churn(spark, d).collect()} == want
