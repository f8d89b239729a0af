"""Tag co-occurrence reports: pairs, lift, country similarity, the tag
graph's PageRank and connected components, and photo hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import valid_point
from geotally.operators.communities import communities
from geotally.operators.cooccurrence import pairwise_dot, tag_pairs, tag_sets
from geotally.operators.frequent_sets import closed_frequent_sets
from geotally.operators.graph import connected_components, pagerank
from geotally.operators.hotspots import touching_cells
from geotally.operators.photos import tags_of
from geotally.operators.ranking import top_k
from geotally.plans.common import LOCATED_TAGS_SQL, desc_then, located, located_tags, photos
from geotally.plans.tag_reports import tag_counts_by_country
from geotally.sources.sinks import stored
from geotally.sources.tables import read_table, spread


def tag_pairs_by_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k tag pairs carried together by the most photos of each country."""
    sets = tag_sets(located_tags(spark, tables_dir, "photo_id"), ["country", "photo_id"])
    counts = tag_pairs(sets, ["country", "photo_id"]).groupBy("country", "tag_a", "tag_b") \
        .agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, ["country"], desc_then("n", "tag_a", "tag_b"), k) \
        .select("country", "tag_a", "tag_b", "n", "rank")


def tag_lift_by_country(spark: SparkSession, tables_dir: str, k: int = 10,
                        min_count: int = 20) -> DataFrame:
    """Tags over-represented in a country: lift = (n(c,t)/N(c)) / (N(t)/N),
    for pairs with n(c,t) >= ``min_count``; the k highest per country."""
    counts = stored(tag_counts_by_country(spark, tables_dir), "tag_counts")
    per_country = counts.groupBy("country").agg(F.sum("n").alias("Nc"))
    per_tag = counts.groupBy("tag").agg(F.sum("n").alias("Nt"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    lifted = (counts.where(F.col("n") >= min_count)
                    .join(per_country, "country").join(per_tag, "tag")
                    .withColumn("lift", (F.col("n") / F.col("Nc")) / (F.col("Nt") / F.lit(float(total)))))
    return top_k(lifted, ["country"], desc_then("lift", "tag"), k) \
        .select("country", "tag", "n", "lift", "rank")


def country_tag_similarity(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each country the k countries with the most similar tag-count
    vectors (cosine), among those sharing at least one tag."""
    counts = tag_counts_by_country(spark, tables_dir)
    dots = pairwise_dot(counts, "tag", "country")
    norms = dots.where(F.col("country_a") == F.col("country_b")) \
        .select(F.col("country_a").alias("c"), F.sqrt("dot").alias("norm"))
    sims = (dots.where((F.col("country_a") != F.col("country_b")) & (F.col("dot") > 0))
                .join(norms.withColumnsRenamed({"c": "country_a", "norm": "na"}),
                      "country_a")
                .join(norms.withColumnsRenamed({"c": "country_b", "norm": "nb"}),
                      "country_b")
                .select(F.col("country_a").alias("country"), F.col("country_b").alias("other"),
                        (F.col("dot") / (F.col("na") * F.col("nb"))).alias("similarity")))
    return top_k(sims, ["country"], desc_then("similarity", "other"), k) \
        .select("country", "other", "similarity", "rank")


def _photo_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(photo_id, tags): distinct non-empty decoded tags over all rows of a photo."""
    return tag_sets(tags_of(photos(spark, tables_dir).select("photo_id", "user_tags")), ["photo_id"])


def tag_graph_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every tag in the weighted co-occurrence graph; tags with
    no co-occurring tag spread their rank evenly."""
    sets = _photo_tag_sets(spark, tables_dir)
    nodes = sets.select(F.explode("tags").alias("node")).distinct()
    edges = tag_pairs(sets, ["photo_id"]).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("w"))
    directed = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "w").union(
        edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "w"))
    pr = pagerank(spark, nodes, directed, damping=damping)
    return pr.select(F.col("node").alias("tag"), "pagerank")


def tag_connected_components(spark: SparkSession, tables_dir: str, min_photos: int = 2) -> DataFrame:
    """Components of the graph linking tags used together on at least
    ``min_photos`` photos; each labelled by its smallest tag."""
    sets = _photo_tag_sets(spark, tables_dir)
    nodes = sets.select(F.explode("tags").alias("node")).distinct()
    edges = (tag_pairs(sets, ["photo_id"]).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("w"))
             .where(F.col("w") >= min_photos).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")))
    comp = connected_components(spark, nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "component_size")


def tag_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the hobby photos: groups of tags used together much more than
    with others, each named by its smallest tag."""
    rows = spread(read_table(spark, tables_dir, "hobby_photos").select("photo_id", "user_tags"))
    sets = stored(tag_sets(tags_of(rows), ["photo_id"]), "tag_sets")
    links = tag_pairs(sets, ["photo_id"]).groupBy(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")) \
        .agg(F.count(F.lit(1)).alias("w"))
    found = communities(sets.select(F.explode("tags").alias("node")), links)
    return found.select(F.col("node").alias("tag"), "community", "community_size")


def frequent_tag_sets(spark: SparkSession, tables_dir: str, min_photos: int = 3, one_in: int = 5000) -> DataFrame:
    """Sets of two or more tags that at least ``min_photos`` photos and one in
    ``one_in`` of the tagged ones carry together, with the number of them.  Sets
    that another tag always accompanies are left out: the larger set tells as much."""
    sets = stored(_photo_tag_sets(spark, tables_dir), "tag_sets")
    return closed_frequent_sets(sets, max(min_photos, -(-sets.count() // one_in)), "photo_id")


def photo_location_clusters(spark: SparkSession, tables_dir: str, cell_deg: float = 0.01,
                            min_photos: int = 5) -> DataFrame:
    """Dense photo hotspots per country, grid-density clustering: a grid
    cell of ``cell_deg`` degrees is dense when it holds at least
    ``min_photos`` distinct located photos; dense cells of one country that
    touch (8-neighbourhood) form one cluster.  One row per cluster with its
    photo count, centroid and extent."""
    loc = located(spark, tables_dir, "photo_id")
    pts = loc.select("country", "photo_id", "lat", "lon").where(valid_point("lat", "lon")).distinct()
    cells = pts.select("country", "photo_id", "lat", "lon",
                       F.floor(F.col("lat") / cell_deg).cast("long").alias("cy"),
                       F.floor(F.col("lon") / cell_deg).cast("long").alias("cx"))
    dense = (cells.groupBy("country", "cy", "cx").agg(F.countDistinct("photo_id").alias("k"))
                  .where(F.col("k") >= min_photos))
    members = touching_cells(dense.select(F.col("country").alias("area"), "cy", "cx")).withColumnRenamed("area", "country")
    in_cluster = cells.join(members, ["country", "cy", "cx"])
    return in_cluster.groupBy("country", "cluster").agg(
        F.countDistinct("photo_id").alias("n_photos"),
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))




TAG_PAIRS_BY_COUNTRY_SQL = "WITH " + LOCATED_TAGS_SQL + """,
s AS (SELECT DISTINCT country, photo_id, tag FROM tags WHERE tag <> ''),
p AS (SELECT a.country, a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
      FROM s a JOIN s b ON a.country = b.country AND a.photo_id = b.photo_id AND a.tag < b.tag
      GROUP BY ALL)
SELECT country, tag_a, tag_b, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag_a, tag_b) AS rank FROM p
) WHERE rank <= 10
"""

TAG_LIFT_BY_COUNTRY_SQL = "WITH " + LOCATED_TAGS_SQL + """,
c AS (SELECT country, tag, count(*) AS n FROM tags GROUP BY ALL),
l AS (SELECT country, tag, n,
             (n / sum(n) OVER (PARTITION BY country))
             / (sum(n) OVER (PARTITION BY tag) / sum(n) OVER ()) AS lift FROM c)
SELECT country, tag, n, lift, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY lift DESC, tag) AS rank FROM l
  WHERE n >= 20
) WHERE rank <= 10
"""

COUNTRY_TAG_SIMILARITY_SQL = "WITH " + LOCATED_TAGS_SQL + """,
c AS (SELECT country, tag, count(*) AS n FROM tags GROUP BY ALL),
norms AS (SELECT country, sqrt(sum(n * n)) AS norm FROM c GROUP BY ALL),
dots AS (SELECT a.country, b.country AS other, sum(a.n * b.n) AS dot
         FROM c a JOIN c b ON a.tag = b.tag AND a.country <> b.country GROUP BY ALL),
s AS (SELECT d.country, d.other, d.dot / (na.norm * nb.norm) AS similarity
      FROM dots d JOIN norms na ON na.country = d.country JOIN norms nb ON nb.country = d.other)
SELECT country, other, similarity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY similarity DESC, other) AS rank FROM s
) WHERE rank <= 3
"""
