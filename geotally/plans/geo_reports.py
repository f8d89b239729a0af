"""Reports on the country boxes, landmarks and photo locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import parse_decimal, valid_point
from geotally.operators.geo import assign_country, check_boxes, lookup_country_codes as lookup
from geotally.operators.geo import point_in_box_pairs as box_pairs, with_containing
from geotally.operators.nearby import nearest_k, nearest_within, within_radius
from geotally.operators.photos import tags_of, with_point
from geotally.operators.ranking import top_k
from geotally.plans.common import LOCATED_SQL, TYPED_PHOTOS_SQL, boxes, desc_then, photos
from geotally.sources.tables import read_table


def landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landmarks")


def point_in_box_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landmark paired with every box containing it, with the planar
    distance to the box centre."""
    lm = landmarks(spark, tables_dir).select("landmark_id", "latitude", "longitude")
    return box_pairs(lm, boxes(spark, tables_dir)) \
        .select("landmark_id", "country_id", "country", "distance")


def assign_country_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landmark with its likely country (nearest containing centre)."""
    lm = landmarks(spark, tables_dir).select("landmark_id", "latitude", "longitude")
    return assign_country(lm, boxes(spark, tables_dir))


def lookup_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landmark's editor-supplied code resolved to the box id and centre."""
    lm = landmarks(spark, tables_dir).select("landmark_id", "country_hint")
    return lookup(lm, boxes(spark, tables_dir)) \
        .select("landmark_id", "country_hint", "country_id", "centre_lat", "centre_lon")


def country_boxes_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box dimension with validation flags and overlap counts."""
    return check_boxes(boxes(spark, tables_dir)).select(
        "country_id", "country", "is_inverted", "is_point", "centre_inside",
        "centre_is_midpoint", "n_overlaps")


def box_overlap_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For located rows inside several boxes: (assigned country, other box
    containing the point, rows)."""
    p = with_point(photos(spark, tables_dir).select("longitude", "latitude"))
    assigned = assign_country(p, boxes(spark, tables_dir), lat="lat", lon="lon",
                              keep_containing=True).where(F.col("country").isNotNull())
    others = assigned.select("country", F.explode(
        F.filter("containing", lambda b: b["country_id"] != F.col("country_id"))).alias("o"))
    return others.groupBy("country", F.col("o.country").alias("other_country")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct photos by location outcome: no_coordinates,
    bad_coordinates, no_box or located."""
    p = photos(spark, tables_dir).select("photo_id", "longitude", "latitude")
    p = with_point(p)
    placed = assign_country(p, boxes(spark, tables_dir), lat="lat", lon="lon")

    def blank(c: str):
        return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^ +| +$", "") == "")

    reason = (F.when(blank("latitude") & blank("longitude"), "no_coordinates")
               .when(F.col("lat").isNull() | F.col("lon").isNull(), "bad_coordinates")
               .when(F.col("country").isNull(), "no_box")
               .otherwise("located"))
    per_photo = placed.groupBy(reason.alias("reason"), "photo_id").agg(F.count(F.lit(1)).alias("n"))
    return per_photo.groupBy("reason").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                           F.count("photo_id").alias("n_photos"))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct photos and users per one-degree cell of valid points."""
    p = photos(spark, tables_dir).select(
        "photo_id", "user_nsid", parse_decimal("latitude").alias("lat"),
        parse_decimal("longitude").alias("lon"))
    cells = p.where(valid_point("lat", "lon")).select(
        F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"),
        "photo_id", "user_nsid")
    pre = cells.groupBy("cell_lat", "cell_lon", "photo_id", "user_nsid") \
        .agg(F.count(F.lit(1)).alias("n"))
    return pre.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.countDistinct("photo_id").alias("n_photos"),
        F.countDistinct("user_nsid").alias("n_users"))


def _valid_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    lm = landmarks(spark, tables_dir).select("landmark_id", F.col("latitude").alias("t_lat"),
                                             F.col("longitude").alias("t_lon"))
    return lm.where(valid_point("t_lat", "t_lon"))


def nearest_landmark(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Each distinct geotagged (photo_id, latitude, longitude) with its
    nearest landmark within ``radius_km``; ties to the smaller landmark_id."""
    p = photos(spark, tables_dir).select(
        "photo_id", parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"))
    items = p.where(valid_point("latitude", "longitude")).distinct()
    best = nearest_within(items, _valid_landmarks(spark, tables_dir), radius_km,
                          keys=["photo_id", "latitude", "longitude"], lat="latitude", lon="longitude")
    return best.select("photo_id", "latitude", "longitude", "landmark_id", "distance_km")


def country_by_nearest_landmarks(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The country of photos that lie in no country box or in several, by a
    vote of the ``k`` nearest landmarks whose country code is known.  Ties go to
    the country of the nearer landmark."""
    p = photos(spark, tables_dir).select("photo_id", parse_decimal("latitude").alias("latitude"),
                                         parse_decimal("longitude").alias("longitude"))
    items = p.where(valid_point("latitude", "longitude")).distinct()
    country_boxes = boxes(spark, tables_dir)
    open_items = (with_containing(items, country_boxes)
                  .withColumn("n_boxes", F.coalesce(F.greatest(F.size("containing"), F.lit(0)), F.lit(0)))
                  .where("n_boxes != 1").drop("containing"))
    voters = (landmarks(spark, tables_dir).where(valid_point("latitude", "longitude"))
              .join(country_boxes.select(F.col("country").alias("country_hint")), "country_hint", "left_semi")
              .select("landmark_id", F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"), "country_hint"))
    asked = nearest_k(open_items, voters, k, lat="latitude", lon="longitude", label="country_hint")
    votes = F.col("nearest.label")
    winner = F.array_max(F.transform(votes, lambda country, i: F.struct(
        F.size(F.filter(votes, lambda other: other == country)).alias("n"), (-i).alias("place"), country.alias("country"))))
    return (asked.withColumn("_won", winner)
                 .select("photo_id", "latitude", "longitude", F.col("n_boxes").cast("int").alias("n_boxes"),
                         F.col("_won.country").alias("country"), F.coalesce("_won.n", F.lit(0)).cast("int").alias("n_votes"),
                         F.array_max("nearest.distance_km").alias("farthest_km")))


def landmark_name_duplicates(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Landmarks entered more than once: the same name, whatever its case and
    outer spaces, within ``radius_km``.  Each comes with the number of its
    duplicates and the smallest landmark_id among itself and them."""
    entries = read_table(spark, tables_dir, "landmark_candidates").select(
        "landmark_id", "name", F.lower(F.trim("name")).alias("same_name"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon")).where(valid_point("lat", "lon"))
    # Entries at one point count together, so a place entered very often is compared once.
    places = entries.groupBy("same_name", "lat", "lon").agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.min("landmark_id").alias("first_id")).alias("entered"))
    near = within_radius(places.drop("entered"), places.withColumnsRenamed({"lat": "t_lat", "lon": "t_lon"}),
                         radius_km, t_id="entered", same=("same_name",))
    around = near.groupBy("same_name", "lat", "lon").agg(
        (F.sum("entered.n") - 1).alias("n_duplicates"), F.min("entered.first_id").alias("first_id"))
    return (entries.join(around.where("n_duplicates > 0"), ["same_name", "lat", "lon"])
                   .select("landmark_id", "name", "n_duplicates", "first_id"))


def landmark_top_tags(spark: SparkSession, tables_dir: str, radius_km: float = 1.0,
                      k: int = 5) -> DataFrame:
    """The k tags carried by the most distinct photos near each landmark."""
    p = photos(spark, tables_dir).select(
        "photo_id", "user_tags", parse_decimal("latitude").alias("lat"),
        parse_decimal("longitude").alias("lon"))
    rows = p.where(valid_point("lat", "lon")).distinct()
    near = within_radius(rows, _valid_landmarks(spark, tables_dir), radius_km)
    tagged = tags_of(near.select("landmark_id", "photo_id", "user_tags")) \
        .where(F.col("tag") != "").select("landmark_id", "tag", "photo_id").distinct()
    counts = tagged.groupBy("landmark_id", "tag").agg(F.count(F.lit(1)).alias("n_photos"))
    return top_k(counts, ["landmark_id"], desc_then("n_photos", "tag"), k) \
        .select("landmark_id", "tag", "n_photos", "rank")


POINT_IN_BOX_PAIRS_SQL = """
SELECT l.landmark_id, b.country_id, b.country,
       sqrt((b.centre_lat - l.latitude) * (b.centre_lat - l.latitude)
          + (b.centre_lon - l.longitude) * (b.centre_lon - l.longitude)) AS distance
FROM landmarks l JOIN country_boxes b
  ON l.latitude BETWEEN b.min_lat AND b.max_lat AND l.longitude BETWEEN b.min_lon AND b.max_lon
WHERE NOT isnan(l.latitude) AND NOT isnan(l.longitude)
"""

ASSIGN_COUNTRY_POINTS_SQL = """
WITH best AS (
  SELECT l.landmark_id, b.country_id, b.country FROM landmarks l JOIN country_boxes b
    ON l.latitude BETWEEN b.min_lat AND b.max_lat AND l.longitude BETWEEN b.min_lon AND b.max_lon
  WHERE NOT isnan(l.latitude) AND NOT isnan(l.longitude)
  QUALIFY row_number() OVER (PARTITION BY l.landmark_id ORDER BY
    sqrt((b.centre_lat - l.latitude) * (b.centre_lat - l.latitude)
       + (b.centre_lon - l.longitude) * (b.centre_lon - l.longitude)), b.country_id) = 1
)
SELECT l.landmark_id, l.latitude, l.longitude, best.country_id, best.country
FROM landmarks l LEFT JOIN best USING (landmark_id)
"""

LOOKUP_COUNTRY_CODES_SQL = """
SELECT l.landmark_id, l.country_hint, b.country_id, b.centre_lat, b.centre_lon
FROM landmarks l LEFT JOIN country_boxes b ON l.country_hint = b.country
"""

COUNTRY_BOXES_CHECK_SQL = """
SELECT a.country_id, a.country,
       a.min_lon > a.max_lon OR a.min_lat > a.max_lat AS is_inverted,
       a.min_lon = a.max_lon AND a.min_lat = a.max_lat AS is_point,
       a.centre_lon BETWEEN a.min_lon AND a.max_lon AND a.centre_lat BETWEEN a.min_lat AND a.max_lat
         AS centre_inside,
       abs(a.centre_lon - (a.min_lon + a.max_lon) / 2) <= 0.00001
         AND abs(a.centre_lat - (a.min_lat + a.max_lat) / 2) <= 0.00001 AS centre_is_midpoint,
       CAST((SELECT count(*) FROM country_boxes b
             WHERE b.country_id <> a.country_id
               AND a.min_lon <= a.max_lon AND a.min_lat <= a.max_lat
               AND b.min_lon <= b.max_lon AND b.min_lat <= b.max_lat
               AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
               AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat) AS INTEGER) AS n_overlaps
FROM country_boxes a
"""

BOX_OVERLAP_CONFLICTS_SQL = "WITH " + LOCATED_SQL + """
SELECT l.country, b.country AS other_country, count(*) AS n_rows
FROM located l JOIN country_boxes b
  ON l.lat BETWEEN b.min_lat AND b.max_lat AND l.lon BETWEEN b.min_lon AND b.max_lon
WHERE b.country_id <> l.country_id
GROUP BY ALL
"""

LOCATION_COVERAGE_SQL = "WITH " + LOCATED_SQL + """,
r AS (
  SELECT t.photo_id,
         CASE WHEN coalesce(regexp_replace(t.latitude, '^ +| +$', '', 'g'), '') = ''
               AND coalesce(regexp_replace(t.longitude, '^ +| +$', '', 'g'), '') = '' THEN 'no_coordinates'
              WHEN t.lat IS NULL OR t.lon IS NULL THEN 'bad_coordinates'
              WHEN l.rid IS NULL THEN 'no_box' ELSE 'located' END AS reason
  FROM typed t LEFT JOIN located l USING (rid)
)
SELECT reason, count(*) AS n_rows, count(DISTINCT photo_id) AS n_photos FROM r GROUP BY reason
"""

GEO_GRID_DENSITY_SQL = "WITH " + TYPED_PHOTOS_SQL + """
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(*) AS n_rows, count(DISTINCT photo_id) AS n_photos, count(DISTINCT user_nsid) AS n_users
FROM typed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
"""

NEAREST_LANDMARK_SQL = "WITH " + TYPED_PHOTOS_SQL + """,
items AS (SELECT DISTINCT photo_id, lat, lon FROM typed
          WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
lm AS (SELECT * FROM landmarks WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
       AND NOT isnan(latitude) AND NOT isnan(longitude)),
d AS (SELECT i.photo_id, i.lat, i.lon, lm.landmark_id,
             2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin(radians(lm.latitude - i.lat) / 2), 2)
               + cos(radians(i.lat)) * cos(radians(lm.latitude))
                 * pow(sin(radians(lm.longitude - i.lon) / 2), 2)))) AS distance_km
      FROM items i, lm)
SELECT photo_id, lat AS latitude, lon AS longitude, landmark_id, distance_km FROM d
WHERE distance_km <= 1.0
QUALIFY row_number() OVER (PARTITION BY photo_id, lat, lon ORDER BY distance_km, landmark_id) = 1
"""

LANDMARK_NAME_DUPLICATES_SQL = """
WITH lm AS (SELECT *, lower(trim(name, ' ')) AS same_name FROM landmark_candidates
            WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
              AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT a.landmark_id, a.name, count(*) AS n_duplicates, least(a.landmark_id, min(b.landmark_id)) AS first_id
FROM lm a JOIN lm b ON a.same_name = b.same_name AND a.landmark_id <> b.landmark_id
WHERE 2 * 6371.0088 * asin(sqrt(least(1.0,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 1.0
GROUP BY a.landmark_id, a.name
"""

LANDMARK_TOP_TAGS_SQL = "WITH " + TYPED_PHOTOS_SQL + r""",
rows_ AS (SELECT DISTINCT photo_id, user_tags, lat, lon FROM typed
          WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
lm AS (SELECT * FROM landmarks WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
       AND NOT isnan(latitude) AND NOT isnan(longitude)),
near AS (
  SELECT lm.landmark_id, r.photo_id, r.user_tags FROM rows_ r, lm
  WHERE 2 * 6371.0088 * asin(sqrt(least(1.0,
          pow(sin(radians(lm.latitude - r.lat) / 2), 2)
          + cos(radians(r.lat)) * cos(radians(lm.latitude))
            * pow(sin(radians(lm.longitude - r.lon) / 2), 2)))) <= 1.0
), pieces AS (
  SELECT landmark_id, photo_id,
         unnest(CASE WHEN user_tags IS NULL THEN []::VARCHAR[]
                     WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(user_tags, ','), ',') END) AS raw_tag
  FROM near
), tags AS (
  SELECT landmark_id, photo_id, url_decode(replace(raw_tag, '+', ' ')) AS tag FROM pieces
  WHERE NOT regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
), c AS (SELECT landmark_id, tag, count(DISTINCT photo_id) AS n_photos FROM tags WHERE tag <> '' GROUP BY ALL)
SELECT landmark_id, tag, n_photos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY n_photos DESC, tag) AS rank FROM c
) WHERE rank <= 5
"""
