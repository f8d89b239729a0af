"""Shared building blocks of the reports: the located photo rows and their
decoded tags, built once per report from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.photos import located_photos, tags_of, with_country
from geotally.sources.tables import read_table, spread


def photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "photos"))


def boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_boxes")


def photos_with_country(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Every photo row (only ``cols`` plus the coordinates are read) with
    ``lat``, ``lon``, ``country_id`` and ``country``."""
    p = photos(spark, tables_dir)
    if cols:
        p = p.select(*dict.fromkeys([*cols, "longitude", "latitude"]))
    return with_country(p, boxes(spark, tables_dir))


def located(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Located photo rows, repeats kept, with ``country``."""
    p = photos(spark, tables_dir)
    if cols:
        p = p.select(*dict.fromkeys([*cols, "longitude", "latitude"]))
    return located_photos(p, boxes(spark, tables_dir))


def located_tags(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per decoded tag occurrence of a located row:
    ``country``, ``tag`` and the requested columns."""
    loc = located(spark, tables_dir, "user_tags", *cols)
    return tags_of(loc.select("country", "user_tags", *cols)).drop("user_tags")


def all_tags(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per decoded tag occurrence of every photo row, located or not."""
    p = photos(spark, tables_dir).select("user_tags", *cols)
    return tags_of(p).drop("user_tags")


def desc_then(*cols: str):
    """Sort keys: the first column descending, the rest ascending."""
    first, *rest = cols
    return [F.col(first).desc(), *[F.col(c).asc() for c in rest]]


# DuckDB forms of the rules above, shared by the reports' SQL.  ``typed``
# adds to every photo row: ``rid`` (a row number keeping repeated rows
# apart), the typed point ``lon``/``lat``, the taken time ``taken`` and the
# upload seconds ``up_secs``.
TYPED_PHOTOS_SQL = r"""
typed AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN regexp_full_match(regexp_replace(longitude, '^ +| +$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(longitude, '^ +| +$', '', 'g') AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(regexp_replace(latitude, '^ +| +$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(latitude, '^ +| +$', '', 'g') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(date_taken,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?')
              THEN try_cast(date_taken AS TIMESTAMP) END AS taken,
         CASE WHEN regexp_full_match(date_uploaded, '[+-]?[0-9]+')
              THEN try_cast(date_uploaded AS BIGINT) END AS up_secs
  FROM photos
)"""

# ``located``: typed rows with the country of the nearest containing centre.
LOCATED_SQL = TYPED_PHOTOS_SQL + r""",
located AS (
  SELECT t.*, b.country, b.country_id
  FROM typed t JOIN country_boxes b
    ON t.lat BETWEEN b.min_lat AND b.max_lat AND t.lon BETWEEN b.min_lon AND b.max_lon
  QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY
    sqrt((b.centre_lat - t.lat) * (b.centre_lat - t.lat)
       + (b.centre_lon - t.lon) * (b.centre_lon - t.lon)), b.country_id) = 1
)"""

# ``tags``: one row per decoded tag occurrence of a located row.
LOCATED_TAGS_SQL = LOCATED_SQL + r""",
pieces AS (
  SELECT *, unnest(CASE WHEN user_tags IS NULL THEN []::VARCHAR[]
                        WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(user_tags, ','), ',') END) AS raw_tag
  FROM located
), tags AS (
  SELECT *, url_decode(replace(raw_tag, '+', ' ')) AS tag FROM pieces
  WHERE NOT regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
)"""

# ``typed_tags``: one row per decoded tag occurrence of every typed row.
TYPED_TAGS_SQL = TYPED_PHOTOS_SQL + r""",
all_pieces AS (
  SELECT *, unnest(CASE WHEN user_tags IS NULL THEN []::VARCHAR[]
                        WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(user_tags, ','), ',') END) AS raw_tag
  FROM typed
), typed_tags AS (
  SELECT *, url_decode(replace(raw_tag, '+', ' ')) AS tag FROM all_pieces
  WHERE NOT regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
)"""
