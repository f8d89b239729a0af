"""Tag statistics over the landed photo table and the country boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import taken_parts
from geotally.operators.photos import malformed_tags, project_photo_geo as project_geo
from geotally.operators.ranking import top_k, top_k_with_ties
from geotally.plans.common import LOCATED_TAGS_SQL, TYPED_PHOTOS_SQL, all_tags, desc_then, located_tags, photos


def project_photo_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(photo_id, user_tags, longitude, latitude) with typed coordinates."""
    return project_geo(photos(spark, tables_dir))


def tag_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(country, tag, n): occurrences of each decoded tag on located rows."""
    return located_tags(spark, tables_dir).groupBy("country", "tag") \
        .agg(F.count(F.lit(1)).alias("n"))


def top_tags_by_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The exact k most frequent tags of each country, ties settled by tag."""
    return top_k(tag_counts_by_country(spark, tables_dir), ["country"],
                 desc_then("n", "tag"), k).select("country", "tag", "n", "rank")


def top_tags_global(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tags over every photo row, located or not.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so no task
    ever holds more than k rows of the counts."""
    counts = all_tags(spark, tables_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(*desc_then("n", "tag")).limit(k)
    return top_k(top, [], desc_then("n", "tag"), k).select("tag", "n", "rank")


def top_tags_with_ties(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k tags per country keeping every tag tied at the cut."""
    return top_k_with_ties(tag_counts_by_country(spark, tables_dir), ["country"], "n", k) \
        .select("country", "tag", "n", "rank")


def top_tags_by_distinct_users(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k tags per country by distinct users, then occurrences, then tag.

    Counting per (country, tag, user) first folds a bulk uploader's rows
    into one row per tag before the ranking shuffle."""
    per_user = located_tags(spark, tables_dir, "user_nsid") \
        .groupBy("country", "tag", "user_nsid").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n_users"),
                                                    F.sum("n").cast("bigint").alias("n"))
    order = [F.col("n_users").desc(), F.col("n").desc(), F.col("tag").asc()]
    return top_k(counts, ["country"], order, k) \
        .select("country", "tag", "n_users", "n", "rank")


def top_tags_distinct_photos(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k tags per country counting each photo at most once per tag."""
    per_photo = located_tags(spark, tables_dir, "photo_id") \
        .select("country", "tag", "photo_id").distinct()
    counts = per_photo.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n_photos"))
    return top_k(counts, ["country"], desc_then("n_photos", "tag"), k) \
        .select("country", "tag", "n_photos", "rank")


def malformed_tag_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user-tag piece that cannot be decoded, with its photo, user and
    0-based position in the tag list."""
    return malformed_tags(photos(spark, tables_dir))


TAG_COUNTS_BY_COUNTRY_SQL = "WITH " + LOCATED_TAGS_SQL + """
SELECT country, tag, count(*) AS n FROM tags GROUP BY country, tag
"""

TOP_TAGS_BY_COUNTRY_SQL = "WITH " + LOCATED_TAGS_SQL + """,
counts AS (SELECT country, tag, count(*) AS n FROM tags GROUP BY country, tag)
SELECT country, tag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag) AS rank FROM counts
) WHERE rank <= 5
"""

TOP_TAGS_WITH_TIES_SQL = "WITH " + LOCATED_TAGS_SQL + """,
counts AS (SELECT country, tag, count(*) AS n FROM tags GROUP BY country, tag)
SELECT country, tag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY n DESC) AS rank FROM counts
) WHERE rank <= 5
"""

TOP_TAGS_BY_DISTINCT_USERS_SQL = "WITH " + LOCATED_TAGS_SQL + """,
counts AS (SELECT country, tag, count(DISTINCT user_nsid) AS n_users, count(*) AS n
           FROM tags GROUP BY country, tag)
SELECT country, tag, n_users, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_users DESC, n DESC, tag) AS rank
  FROM counts
) WHERE rank <= 5
"""

TOP_TAGS_DISTINCT_PHOTOS_SQL = "WITH " + LOCATED_TAGS_SQL + """,
counts AS (SELECT country, tag, count(DISTINCT photo_id) AS n_photos FROM tags GROUP BY country, tag)
SELECT country, tag, n_photos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_photos DESC, tag) AS rank
  FROM counts
) WHERE rank <= 5
"""

# Tag occurrences of every photo row, located or not.
ALL_TAGS_SQL = r"""
pieces AS (
  SELECT *, unnest(CASE WHEN user_tags IS NULL THEN []::VARCHAR[]
                        WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(user_tags, ','), ',') END) AS raw_tag
  FROM photos
), tags AS (
  SELECT *, url_decode(replace(raw_tag, '+', ' ')) AS tag FROM pieces
  WHERE NOT regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
)"""

TOP_TAGS_GLOBAL_SQL = "WITH " + ALL_TAGS_SQL + """,
counts AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT tag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, tag) AS rank FROM counts
) WHERE rank <= 20
"""


PROJECT_PHOTO_GEO_SQL = "WITH " + TYPED_PHOTOS_SQL + """
SELECT photo_id, user_tags, lon AS longitude, lat AS latitude FROM typed
"""

MALFORMED_TAG_QUARANTINE_SQL = """
WITH p AS (
  SELECT photo_id, user_nsid,
         CASE WHEN user_tags IS NULL THEN []::VARCHAR[]
              WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(user_tags, ','), ',') END AS pieces
  FROM photos
), e AS (SELECT photo_id, user_nsid, unnest(pieces) AS raw_tag,
                unnest(range(len(pieces))) AS position FROM p)
SELECT photo_id, user_nsid, raw_tag, CAST(position AS INTEGER) AS position FROM e
WHERE regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
"""


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, preferred, n) for tags that differ from another only in case or
    spaces: ``preferred`` is the most used spelling, ties to the smallest."""
    counts = all_tags(spark, tables_dir).where("tag != ''").groupBy("tag").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("folded", F.replace(F.lower("tag"), F.lit(" "), F.lit("")))
    best = counts.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "tag")).alias("best"), F.count(F.lit(1)).alias("k"))
    return counts.join(best.where("k > 1"), "folded").select("tag", F.col("best.tag").alias("preferred"), "n")


def country_top_tag_churn(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(country, year, tag, change, rank): tags that entered or left a
    country's k most frequent tags compared with the calendar year before."""
    taken = taken_parts("date_taken")
    tags = located_tags(spark, tables_dir, "date_taken").where(taken["valid"]).select("country", taken["year"].alias("year"), "tag")
    counts = tags.groupBy("country", "year", "tag").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, ["country", "year"], desc_then("n", "tag"), k).select("country", "year", "tag", "rank")
    # Each top list stands for its own year and is the one to beat in the next.
    both = top.select("country", "tag", F.inline(F.array(
        F.struct("year", F.col("rank").alias("now"), F.lit(None).cast("int").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("int").alias("now"), F.col("rank").alias("before")))))
    merged = both.groupBy("country", "year", "tag").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    compared = (merged.groupBy("country", "year").agg(F.count("now").alias("a"), F.count("before").alias("b"))
                      .where("a > 0 AND b > 0").select("country", "year"))
    return (merged.where("now IS NULL OR before IS NULL").join(compared, ["country", "year"])
                  .select("country", "year", "tag", F.when(F.col("now").isNotNull(), "entered").otherwise("left").alias("change"),
                          F.coalesce("now", "before").cast("int").alias("rank")))
