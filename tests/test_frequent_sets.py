"""Closed frequent sets and communities against plain versions, on made-up rows."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from geotally.operators.communities import communities, community_levels, modularity
from geotally.operators.frequent_sets import closed_frequent_sets
from geotally.plans import graph_reports
from tests.conftest import data_dir

BASKET = "id long, tags array<string>"


def plain_closed(baskets, min_count, min_size=2):
    """The intersections of baskets are the closed sets."""
    sets = [frozenset(b) for b in baskets]
    closed = set(sets)
    while True:
        more = {a & b for a in closed for b in sets} - closed
        if not more:
            break
        closed |= more
    counts = {tuple(sorted(c)): sum(c <= s for s in sets) for c in closed if len(c) >= min_size}
    return {c: n for c, n in counts.items() if n >= min_count}


@pytest.mark.parametrize("seed, min_count", [(1, 1), (2, 3), (3, 5)])
def test_closed_sets_equal_all_intersections(spark, seed, min_count):
    draw = Random(seed)
    baskets = [draw.sample("abcdefgé", draw.randint(0, 6)) for _ in range(40)] + [["a", "x", "y"]] * 5
    rows = spark.createDataFrame(list(enumerate(baskets)), BASKET)
    got = closed_frequent_sets(rows, min_count, "id").collect()
    assert len(got) == len({tuple(r.tags) for r in got})
    assert {tuple(r.tags): r.n for r in got} == plain_closed(baskets, min_count)


def test_a_long_list_used_again_is_one_set(spark):
    tags = [f"t{i:02}" for i in range(60)]
    rows = spark.createDataFrame([(i, tags) for i in range(4)] + [(9, tags[:3]), (10, [])], BASKET)
    got = {tuple(r.tags): r.n for r in closed_frequent_sets(rows, 3, "id").collect()}
    assert got == {tuple(tags): 4, tuple(tags[:3]): 5}


def test_no_baskets_and_nothing_frequent(spark):
    assert closed_frequent_sets(spark.createDataFrame([], BASKET), 1, "id").collect() == []
    assert closed_frequent_sets(spark.createDataFrame([(1, ["a", "b"])], BASKET), 2, "id").collect() == []


def test_frequent_tag_sets_of_the_photos(spark):
    sets = graph_reports._photo_tag_sets(spark, data_dir("sf0.001")).collect()
    got = graph_reports.frequent_tag_sets(spark, data_dir("sf0.001")).collect()
    assert got and {tuple(r.tags): r.n for r in got} == plain_closed([r.tags for r in sets], 3)


def graph(spark, links, alone=()):
    names = {n for a, b, _ in links for n in (a, b)} | set(alone)
    return (spark.createDataFrame([(n,) for n in names], "node string"),
            spark.createDataFrame(links, "a string, b string, w long"))


def test_planted_communities_are_found_and_modularity_never_falls(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "pqr"]
    links = [(a, b, 3) for g in groups for a, b in combinations(g, 2)] + [("p0", "q0", 1), ("q1", "r1", 1)]
    nodes, edges = graph(spark, links, ["alone"])
    got = {r.node: (r.community, r.community_size) for r in communities(nodes, edges).collect()}
    assert got == {n: (g[0], 6) for g in groups for n in g} | {"alone": ("alone", 1)}
    seen = [modularity(level, edges) for level in community_levels(nodes, edges)]
    assert seen == sorted(seen) and seen[-1] > 0.6


def test_a_star_and_an_empty_graph(spark):
    nodes, edges = graph(spark, [("hub", f"leaf{i}", 1) for i in range(20)])
    sizes = [modularity(level, edges) for level in community_levels(nodes, edges)]
    assert sizes == sorted(sizes)
    assert communities(nodes.limit(0), edges.limit(0)).collect() == []
    assert communities(nodes.limit(2), edges.limit(0)).where("community_size = 1").count() == 2


def test_tag_communities_reach_the_bar_and_are_connected(spark):
    found = graph_reports.tag_communities(spark, data_dir("sf0.01")).collect()
    of = {r.tag: r.community for r in found}
    photos = spark.read.parquet(f"{data_dir('sf0.01')}/hobby_photos.parquet")
    sets = graph_reports.tag_sets(graph_reports.tags_of(photos.select("photo_id", "user_tags")), ["photo_id"])
    links = sets.select("tags").collect()
    assert set(of) == {t for r in links for t in r.tags} and len(of) == len(found)
    # Spreading the smallest tag along links inside communities must reach every member.
    label = {t: t for t in of}
    pairs = {p for r in links for p in combinations(r.tags, 2) if of[p[0]] == of[p[1]]}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    assert label == of
    edges = graph_reports.tag_pairs(sets, ["photo_id"]).groupBy(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")) \
        .agg(F.count(F.lit(1)).alias("w"))
    assert modularity(spark.createDataFrame(list(of.items()), "node string, community string"), edges) >= 0.4
