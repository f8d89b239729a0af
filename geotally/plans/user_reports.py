"""Per-user reports: activity profiles, sessions, movements and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import parse_decimal, taken_parts, taken_time, upload_day, upload_seconds, valid_point
from geotally.operators.as_of import nearest_in_time
from geotally.operators.geo import assign_country
from geotally.operators.photos import tags_of
from geotally.operators.ranking import top_k
from geotally.operators.sequences import consecutive_pairs, session_starts
from geotally.plans.common import (LOCATED_SQL, TYPED_PHOTOS_SQL, TYPED_TAGS_SQL, boxes, desc_then, located,
                                   photos, photos_with_country)
from geotally.sources.sinks import stored


def photo_location_from_own_photos(spark: SparkSession, tables_dir: str, largest_gap: int = 86400) -> DataFrame:
    """Where photos without coordinates were taken, most likely: at the place of
    the same user's geotagged photo that was taken closest in time, if that is
    within ``largest_gap`` seconds."""
    rows = photos(spark, tables_dir).select(
        "user_nsid", "photo_id", F.unix_seconds(taken_time("date_taken")).alias("taken"),
        parse_decimal("latitude").alias("source_latitude"), parse_decimal("longitude").alias("source_longitude"))
    rows = stored(rows.where("taken IS NOT NULL").withColumn("placed", valid_point("source_latitude", "source_longitude")),
                  "taken-photos")
    items = rows.where("NOT placed").select("user_nsid", "photo_id", "taken").distinct()
    sources = rows.where("placed").withColumnRenamed("photo_id", "source_photo_id")
    found = nearest_in_time(items, sources, "user_nsid", "taken",
                            ["source_photo_id", "source_latitude", "source_longitude"], largest_gap)
    points = found.select("user_nsid", "photo_id", F.timestamp_seconds("taken").alias("taken_at"), "source.source_photo_id",
                          F.col("source.gap").alias("gap_seconds"), "source.source_latitude", "source.source_longitude")
    return assign_country(points, boxes(spark, tables_dir), lat="source_latitude", lon="source_longitude").drop("country_id")


def top_countries(located_rows: DataFrame) -> DataFrame:
    """(user_nsid, top_country): where the user has the most distinct photos,
    ties to the smaller code."""
    per_country = (located_rows.select("user_nsid", "country", "photo_id").distinct()
                               .groupBy("user_nsid", "country").agg(F.count(F.lit(1)).alias("k")))
    return per_country.groupBy("user_nsid").agg(
        F.min(F.struct((-F.col("k")).alias("neg"), F.col("country").alias("c"))).alias("_t")) \
        .select("user_nsid", F.col("_t.c").alias("top_country"))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user over all photo rows."""
    rows = photos_with_country(spark, tables_dir, "user_nsid", "photo_id", "date_uploaded")
    pre = (rows.groupBy("user_nsid", "photo_id", "country")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min(upload_seconds("date_uploaded")).alias("first"),
                    F.max(upload_seconds("date_uploaded")).alias("last")))
    base = pre.groupBy("user_nsid").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.countDistinct("photo_id").alias("n_photos"),
        F.countDistinct(F.when(F.col("country").isNotNull(), F.col("photo_id"))).alias("n_located"),
        F.countDistinct("country").alias("n_countries"),
        F.timestamp_seconds(F.min("first")).alias("first_upload"),
        F.timestamp_seconds(F.max("last")).alias("last_upload"))
    top = top_countries(pre.where(F.col("country").isNotNull()))
    tags = (tags_of(photos(spark, tables_dir).select("user_nsid", "user_tags"))
            .where(F.col("tag") != "").select("user_nsid", "tag").distinct()
            .groupBy("user_nsid").agg(F.count(F.lit(1)).alias("n_tags")))
    out = base.join(tags, "user_nsid", "left").join(top, "user_nsid", "left")
    return out.select("user_nsid", "n_rows", "n_photos", "n_located", "n_countries",
                      F.coalesce("n_tags", F.lit(0)).cast("bigint").alias("n_tags"),
                      "first_upload", "last_upload", "top_country")


def top_users_by_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k users with the most distinct located photos in each country."""
    loc = located(spark, tables_dir, "user_nsid", "photo_id") \
        .select("country", "user_nsid", "photo_id").distinct()
    counts = loc.groupBy("country", "user_nsid").agg(F.count(F.lit(1)).alias("n_photos"))
    return top_k(counts, ["country"], desc_then("n_photos", "user_nsid"), k) \
        .select("country", "user_nsid", "n_photos", "rank")


def user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user's photo-taking: a new session starts after more
    than ``gap_seconds`` without a photo."""
    p = photos(spark, tables_dir).select("user_nsid", "photo_id", taken_time("date_taken").alias("t"))
    items = p.where(F.col("t").isNotNull()).withColumn("us", F.unix_micros("t"))
    sessions = session_starts(items, "user_nsid", "us", gap_seconds * 1_000_000,
                              bucket=86_400 * 1_000_000)
    return sessions.groupBy("user_nsid", F.col("session_start").alias("_s")).agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"),
        F.countDistinct("photo_id").alias("n_photos")).drop("_s")


def user_country_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive located photos of a user taken in different
    countries, ordered by taken time, photo_id, country."""
    loc = located(spark, tables_dir, "user_nsid", "photo_id", "date_taken")
    items = (loc.select("user_nsid", taken_time("date_taken").alias("t"), "photo_id", "country")
                .where(F.col("t").isNotNull()).distinct())
    pairs = consecutive_pairs(items, "user_nsid", ["t", "photo_id", "country"], ["country"])
    moves = pairs.where(F.col("prev_country") != F.col("country"))
    return moves.groupBy(F.col("prev_country").alias("from_country"),
                         F.col("country").alias("to_country")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_nsid").alias("n_users"))


def visitor_days_by_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users from each home country photographing in each country, and the
    days on which they did.  Home is a user's most photographed country."""
    loc = located(spark, tables_dir, "user_nsid", "photo_id", "date_taken")
    taken = taken_parts("date_taken")
    day = F.when(taken["valid"], F.make_date(taken["year"], taken["month"], taken["day"]))
    stays = (loc.select("user_nsid", "country", day.alias("day")).where(F.col("day").isNotNull()).distinct()
                .groupBy("user_nsid", "country").agg(F.count(F.lit(1)).alias("days")))
    homes = top_countries(loc).withColumnRenamed("top_country", "home_country")
    return stays.join(homes, "user_nsid").groupBy("country", "home_country").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("days").alias("n_user_days"))


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first-upload month still uploading N months later."""
    p = photos(spark, tables_dir).select("user_nsid", upload_day("date_uploaded").alias("day"))
    active = p.where(F.col("day").isNotNull()) \
        .select("user_nsid", F.trunc("day", "month").alias("month")).distinct()
    cohorts = active.groupBy("user_nsid").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "user_nsid").select(
        "cohort", (F.months_between("month", "cohort")).cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("n_active"))
    return counts.join(sizes, "cohort").select(
        "cohort", "month_offset", "n_active", "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


TOP_USERS_BY_COUNTRY_SQL = "WITH " + LOCATED_SQL + """,
c AS (SELECT country, user_nsid, count(DISTINCT photo_id) AS n_photos FROM located GROUP BY ALL)
SELECT country, user_nsid, n_photos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_photos DESC, user_nsid) AS rank FROM c
) WHERE rank <= 5
"""

USER_SESSIONS_SQL = "WITH " + TYPED_PHOTOS_SQL + """,
items AS (SELECT DISTINCT user_nsid, photo_id, taken FROM typed WHERE taken IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(taken) OVER (PARTITION BY user_nsid ORDER BY taken) IS NULL
                   OR epoch(taken) - epoch(lag(taken) OVER (PARTITION BY user_nsid ORDER BY taken)) > 1800
                 THEN 1 ELSE 0 END AS starts
  FROM items
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_nsid ORDER BY taken
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM marked
)
SELECT user_nsid, min(taken) AS session_start, max(taken) AS session_end,
       count(DISTINCT photo_id) AS n_photos
FROM numbered GROUP BY user_nsid, s
"""

USER_COUNTRY_TRANSITIONS_SQL = "WITH " + LOCATED_SQL + """,
items AS (SELECT DISTINCT user_nsid, taken, photo_id, country FROM located WHERE taken IS NOT NULL),
pairs AS (
  SELECT user_nsid, lag(country) OVER (PARTITION BY user_nsid ORDER BY taken, photo_id, country) AS from_country,
         country AS to_country FROM items
)
SELECT from_country, to_country, count(*) AS n, count(DISTINCT user_nsid) AS n_users
FROM pairs WHERE from_country IS NOT NULL AND from_country <> to_country GROUP BY ALL
"""

USER_COHORT_RETENTION_SQL = "WITH " + TYPED_PHOTOS_SQL + """,
active AS (SELECT DISTINCT user_nsid,
                  CAST(date_trunc('month', make_timestamp(up_secs * 1000000)) AS DATE) AS month
           FROM typed WHERE up_secs IS NOT NULL),
cohorts AS (SELECT user_nsid, min(month) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
c AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_offset,
             count(*) AS n_active
      FROM active JOIN cohorts USING (user_nsid) GROUP BY ALL)
SELECT cohort, month_offset, n_active, cohort_size, n_active / cohort_size AS retention
FROM c JOIN sizes USING (cohort)
"""

USER_ACTIVITY_SUMMARY_SQL = "WITH " + TYPED_TAGS_SQL + r""",
loc AS (
  SELECT t.rid, b.country FROM typed t JOIN country_boxes b
    ON t.lat BETWEEN b.min_lat AND b.max_lat AND t.lon BETWEEN b.min_lon AND b.max_lon
  QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY
    sqrt((b.centre_lat - t.lat) * (b.centre_lat - t.lat)
       + (b.centre_lon - t.lon) * (b.centre_lon - t.lon)), b.country_id) = 1
), rows_ AS (SELECT t.*, loc.country FROM typed t LEFT JOIN loc USING (rid)),
base AS (
  SELECT user_nsid, count(*) AS n_rows, count(DISTINCT photo_id) AS n_photos,
         count(DISTINCT CASE WHEN country IS NOT NULL THEN photo_id END) AS n_located,
         count(DISTINCT country) AS n_countries,
         make_timestamp(min(up_secs) * 1000000) AS first_upload,
         make_timestamp(max(up_secs) * 1000000) AS last_upload
  FROM rows_ GROUP BY user_nsid
), tg AS (SELECT user_nsid, count(DISTINCT tag) AS n_tags FROM typed_tags WHERE tag <> '' GROUP BY ALL),
pc AS (SELECT user_nsid, country, count(DISTINCT photo_id) AS k FROM rows_ WHERE country IS NOT NULL GROUP BY ALL),
top AS (SELECT user_nsid, country AS top_country FROM pc
        QUALIFY row_number() OVER (PARTITION BY user_nsid ORDER BY k DESC, country) = 1)
SELECT base.user_nsid, n_rows, n_photos, n_located, n_countries, coalesce(n_tags, 0) AS n_tags,
       first_upload, last_upload, top_country
FROM base LEFT JOIN tg USING (user_nsid) LEFT JOIN top USING (user_nsid)
"""

VISITOR_DAYS_BY_HOME_COUNTRY_SQL = "WITH " + LOCATED_SQL + """,
k AS (SELECT user_nsid, country, count(DISTINCT photo_id) AS n FROM located GROUP BY ALL),
home AS (SELECT user_nsid, country AS home_country FROM k
         QUALIFY row_number() OVER (PARTITION BY user_nsid ORDER BY n DESC, country) = 1)
SELECT country, home_country, count(DISTINCT user_nsid) AS n_users,
       count(DISTINCT (user_nsid, CAST(taken AS DATE))) AS n_user_days
FROM located JOIN home USING (user_nsid) WHERE taken IS NOT NULL GROUP BY ALL
"""
