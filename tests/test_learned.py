"""MinHash near duplicates, sampling, approximate counts and the classifier."""

import itertools
import math

import pytest
from pyspark.sql import functions as F
from geotally.plans import count_reports, photo_reports, tag_reports
from tests.conftest import data_dir


def test_stratified_sample_bounds(spark):
    d = data_dir("sf0.1")
    sample = count_reports.stratified_photo_sample(spark, d)
    again = count_reports.stratified_photo_sample(spark, d)
    assert sorted(sample.collect()) == sorted(again.collect())
    from geotally.plans.common import located
    items = located(spark, d, "photo_id").select("country", "photo_id").distinct()
    m = {r.country: r["count"] for r in items.groupBy("country").count().collect()}
    got = {r.country: r["count"] for r in sample.groupBy("country").count().collect()}
    for c, mc in m.items():
        k = got.get(c, 0)
        assert abs(k - 0.01 * mc) <= 4 * math.sqrt(0.01 * 0.99 * mc) + 1
    assert sample.join(items, ["country", "photo_id"], "left_anti").count() == 0


def test_approx_distinct_users(spark):
    d = data_dir("sf0.01")
    from geotally.plans.common import located
    exact = {r.country: r.n for r in located(spark, d, "user_nsid").groupBy("country")
             .agg(F.countDistinct("user_nsid").alias("n")).collect()}
    est = {r.country: r.n_users_est for r in count_reports.approx_distinct_users_by_country(spark, d).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_rank_bound(spark):
    d = data_dir("sf0.01")
    delays = photo_reports._delays(spark, d)
    by_country = {}
    for r in delays.collect():
        by_country.setdefault(r.country, []).append(r.delay)
    for r in photo_reports.approx_upload_delay_quantiles(spark, d).collect():
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.n_photos == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_top_tags_bounds(spark):
    d = data_dir("sf0.01")
    counts = tag_reports.tag_counts_by_country(spark, d).collect()
    per = {}
    for r in counts:
        per.setdefault(r.country, {})[r.tag] = r.n
    got = {}
    for r in count_reports.approx_top_tags_by_country(spark, d).collect():
        got.setdefault(r.country, {})[r.tag] = r.n_est
    for c, tags in per.items():
        total = sum(tags.values())
        listed = got.get(c, {})
        assert len(listed) <= 10
        for t, est in listed.items():
            assert tags[t] <= est <= tags[t] + 0.001 * total
        tenth = sorted(tags.values(), reverse=True)[min(9, len(tags) - 1)]
        for t, n in tags.items():
            if n > tenth + 0.002 * total:
                assert t in listed
