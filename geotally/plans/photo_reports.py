"""Per-country and per-time profiles of the photo table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions.parse import parse_int, taken_parts, upload_day, upload_seconds
from geotally.functions.text import decode_form, split_tags, split_words
from geotally.operators.quantiles import exact_quantiles
from geotally.operators.ranking import top_k
from geotally.operators.photos import tags_of
from geotally.plans.common import LOCATED_SQL, TYPED_PHOTOS_SQL, TYPED_TAGS_SQL, desc_then, located, photos


def _taken(df: DataFrame, col: str = "date_taken") -> DataFrame:
    """Add ``taken`` (TIMESTAMP, UTC), ``taken_year``, ``taken_month``
    (first day of the month) and ``taken_hour`` from the written fields."""
    p = taken_parts(col)
    return (df.withColumn("taken", p["time"])
              .withColumn("taken_year", F.when(p["valid"], p["year"]))
              .withColumn("taken_month", F.when(p["valid"], F.make_date(p["year"], p["month"], F.lit(1))))
              .withColumn("taken_hour", F.when(p["valid"], p["hour"])))


def photos_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct photos, users and videos, and the upload span per country."""
    loc = located(spark, tables_dir, "photo_id", "user_nsid", "media_marker", "date_uploaded")
    pre = (loc.groupBy("country", "photo_id", "user_nsid")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.max((F.col("media_marker") == "1").cast("int")).alias("video"),
                   F.min(upload_seconds("date_uploaded")).alias("first"),
                   F.max(upload_seconds("date_uploaded")).alias("last")))
    return pre.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.countDistinct("photo_id").alias("n_photos"),
        F.countDistinct("user_nsid").alias("n_users"),
        F.countDistinct(F.when(F.col("video") == 1, F.col("photo_id"))).alias("n_videos"),
        F.timestamp_seconds(F.min("first")).alias("first_upload"),
        F.timestamp_seconds(F.max("last")).alias("last_upload"))


def photos_per_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photos and users per country and month taken."""
    loc = _taken(located(spark, tables_dir, "photo_id", "user_nsid", "date_taken"))
    rows = loc.where(F.col("taken").isNotNull()) \
        .select("country", F.col("taken_month").alias("month"), "photo_id", "user_nsid").distinct()
    return rows.groupBy("country", "month").agg(F.countDistinct("photo_id").alias("n_photos"),
                                                F.countDistinct("user_nsid").alias("n_users"))


def capture_device_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k devices with the most distinct photos in each upload year."""
    p = photos(spark, tables_dir).select("photo_id", "capture_device", "date_uploaded")
    rows = (p.select(F.year(upload_day("date_uploaded")).alias("year"),
                     decode_form("capture_device").alias("device"), "photo_id")
             .where(F.col("year").isNotNull() & F.col("device").isNotNull() & (F.col("device") != ""))
             .distinct())
    counts = rows.groupBy("year", "device").agg(F.count(F.lit(1)).alias("n_photos"))
    return top_k(counts, ["year"], desc_then("n_photos", "device"), k) \
        .select(F.col("year").cast("int"), "device", "n_photos", "rank")


def license_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each licence among the distinct located photos of a country."""
    loc = located(spark, tables_dir, "photo_id", "license_name") \
        .select("country", "license_name", "photo_id").distinct()
    per_licence = loc.groupBy("country", "license_name").agg(F.count(F.lit(1)).alias("n_photos"))
    per_country = loc.select("country", "photo_id").distinct() \
        .groupBy("country").agg(F.count(F.lit(1)).alias("_total"))
    return (per_licence.join(per_country, "country")
            .select("country", "license_name", "n_photos",
                    (F.col("n_photos") / F.col("_total")).alias("share")))


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (country, photo_id, delay) over located rows with both times."""
    loc = _taken(located(spark, tables_dir, "photo_id", "date_taken", "date_uploaded"))
    delay = upload_seconds("date_uploaded") - F.unix_seconds("taken")
    return loc.select("country", "photo_id", delay.alias("delay")) \
        .where(F.col("delay").isNotNull()).distinct()


def upload_delay_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact minimum, median, 90th percentile and maximum upload delay per
    country, percentiles interpolated at position (n - 1) * p.  The
    percentiles come from a distributed selection over range-partitioned
    delays, so a country with most of the photos is still split across
    tasks."""
    found = exact_quantiles(_delays(spark, tables_dir), "country", "delay",
                            {"min_delay": 0.0, "median_delay": 0.5, "p90_delay": 0.9, "max_delay": 1.0})
    return found.select("country", F.col("n").alias("n_photos"), F.col("min_delay").cast("bigint"), "median_delay",
                        "p90_delay", F.col("max_delay").cast("bigint"))


def approx_upload_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile delay per country from a bounded
    sketch: each value's rank is within 1% of n of the exact one."""
    d = _delays(spark, tables_dir)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    return (d.groupBy("country").agg(F.count(F.lit(1)).alias("n_photos"), q.alias("_q"))
             .select("country", "n_photos", F.col("_q")[0].alias("p50"),
                     F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def accuracy_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows per country and geotag accuracy level (NULL its own group)."""
    loc = located(spark, tables_dir, "accuracy")
    return loc.groupBy("country", parse_int("accuracy").alias("accuracy")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def photos_by_hour_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photos per country and hour taken, and their share of the
    country's photos with a taken time."""
    loc = _taken(located(spark, tables_dir, "photo_id", "date_taken")) \
        .where(F.col("taken").isNotNull()) \
        .select("country", F.col("taken_hour").alias("hour"), "photo_id").distinct()
    per_hour = loc.groupBy("country", "hour").agg(F.count(F.lit(1)).alias("n_photos"))
    per_country = loc.select("country", "photo_id").distinct() \
        .groupBy("country").agg(F.count(F.lit(1)).alias("_total"))
    return per_hour.join(per_country, "country").select(
        "country", F.col("hour").cast("int"), "n_photos",
        (F.col("n_photos") / F.col("_total")).alias("share"))


def tags_per_photo_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct (photo_id, user_tags) pairs carry each number of
    tag pieces (before decoding)."""
    p = photos(spark, tables_dir).select("photo_id", "user_tags").distinct()
    return p.groupBy(F.size(split_tags("user_tags")).cast("int").alias("n_tags")) \
        .agg(F.count(F.lit(1)).alias("n_photos"))


def daily_uploads_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photos uploaded per UTC day and the running total.  The
    running sum is over the per-day table: one row per day of history."""
    p = photos(spark, tables_dir).select("photo_id", upload_day("date_uploaded").alias("day"))
    per_day = p.where(F.col("day").isNotNull()).distinct() \
        .groupBy("day").agg(F.count(F.lit(1)).alias("n_photos"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("running_total", F.sum("n_photos").over(w).cast("bigint"))


def rolling_7day_uploads_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and upload day: distinct photos that day and over the
    trailing seven days.  Each (country, day, photo) is fanned out to the
    seven days whose window holds it, so distinct counts stay exact."""
    loc = located(spark, tables_dir, "photo_id", "date_uploaded")
    items = loc.select("country", upload_day("date_uploaded").alias("day"), "photo_id") \
        .where(F.col("day").isNotNull()).distinct()
    per_day = items.groupBy("country", "day").agg(F.count(F.lit(1)).alias("n_photos"))
    fanned = items.select("country", F.explode(F.sequence(F.col("day"), F.date_add("day", 6)))
                          .alias("day"), "photo_id").distinct()
    per_window = fanned.groupBy("country", "day").agg(F.count(F.lit(1)).alias("n_7d"))
    return per_day.join(per_window, ["country", "day"]).select("country", "day", "n_photos", "n_7d")


def dedupe_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record (all 23 columns, NULL equal to NULL)
    with the number of copies landed."""
    p = photos(spark, tables_dir)
    return p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def machine_tag_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences, distinct values and distinct photos per machine-tag
    (namespace, predicate)."""
    p = photos(spark, tables_dir).select("photo_id", "machine_tags")
    pieces = tags_of(p, "machine_tags")
    pattern = r"(?s)^([^:]*):([^=]*)=(.*)$"
    parsed = pieces.select("photo_id", *[F.regexp_extract("tag", pattern, i).alias(n)
                                          for i, n in [(1, "namespace"), (2, "predicate"), (3, "value")]],
                           F.col("tag").rlike(pattern).alias("_ok"))
    parsed = parsed.where(F.col("_ok") & (F.col("namespace") != "") & (F.col("predicate") != ""))
    return parsed.groupBy("namespace", "predicate").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("value").alias("n_values"),
        F.countDistinct("photo_id").alias("n_photos"))


def _year_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _taken(photos(spark, tables_dir).select("user_tags", "date_taken"))
    rows = p.where(F.col("taken").isNotNull()).select(F.col("taken_year").alias("year"), "user_tags")
    return tags_of(rows).groupBy("year", "tag").agg(F.count(F.lit(1)).alias("n"))


def tag_trends_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most used tags of each year photos were taken."""
    return top_k(_year_tag_counts(spark, tables_dir), ["year"], desc_then("n", "tag"), k) \
        .select(F.col("year").cast("int"), "tag", "n", "rank")


def emerging_tags_yearly(spark: SparkSession, tables_dir: str, k: int = 10,
                         min_count: int = 10) -> DataFrame:
    """Per year, the k tags (used at least ``min_count`` times) whose count
    grew most over the year before."""
    counts = _year_tag_counts(spark, tables_dir)
    prev = counts.select((F.col("year") + 1).alias("year"), "tag", F.col("n").alias("n_prev"))
    cur = counts.where(F.col("n") >= min_count)
    grown = (cur.join(prev, ["year", "tag"], "left")
                .withColumn("n_prev", F.coalesce("n_prev", F.lit(0)).cast("bigint"))
                .withColumn("growth", F.col("n") - F.col("n_prev")))
    return top_k(grown, ["year"], desc_then("growth", "tag"), k) \
        .select(F.col("year").cast("int"), "tag", "n", "n_prev", "growth", "rank")


def title_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over decoded titles and descriptions, per field."""
    p = photos(spark, tables_dir).select("title", "description")
    fields = p.select(F.explode(F.array(
        F.struct(F.lit("title").alias("field"), decode_form("title").alias("text")),
        F.struct(F.lit("description").alias("field"), decode_form("description").alias("text"))))
        .alias("f")).select("f.field", "f.text").where(F.col("text").isNotNull())
    words = fields.select("field", F.explode(split_words("text")).alias("word")) \
        .where(F.col("word") != "")
    return words.groupBy("field", "word").agg(F.count(F.lit(1)).alias("n"))




PHOTOS_PER_COUNTRY_SQL = "WITH " + LOCATED_SQL + """
SELECT country, count(*) AS n_rows, count(DISTINCT photo_id) AS n_photos,
       count(DISTINCT user_nsid) AS n_users,
       count(DISTINCT CASE WHEN media_marker = '1' THEN photo_id END) AS n_videos,
       make_timestamp(min(up_secs) * 1000000) AS first_upload,
       make_timestamp(max(up_secs) * 1000000) AS last_upload
FROM located GROUP BY country
"""

PHOTOS_PER_COUNTRY_MONTH_SQL = "WITH " + LOCATED_SQL + """
SELECT country, CAST(date_trunc('month', taken) AS DATE) AS month,
       count(DISTINCT photo_id) AS n_photos, count(DISTINCT user_nsid) AS n_users
FROM located WHERE taken IS NOT NULL GROUP BY ALL
"""

LICENSE_MIX_BY_COUNTRY_SQL = "WITH " + LOCATED_SQL + """,
per AS (SELECT country, license_name, count(DISTINCT photo_id) AS n_photos FROM located GROUP BY ALL),
tot AS (SELECT country, count(DISTINCT photo_id) AS total FROM located GROUP BY ALL)
SELECT country, license_name, n_photos, n_photos / total AS share FROM per JOIN tot USING (country)
"""

UPLOAD_DELAY_BY_COUNTRY_SQL = "WITH " + LOCATED_SQL + """,
d AS (SELECT DISTINCT country, photo_id, up_secs - CAST(epoch(taken) AS BIGINT) AS delay
      FROM located WHERE taken IS NOT NULL AND up_secs IS NOT NULL)
SELECT country, count(*) AS n_photos, min(delay) AS min_delay,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay,
       max(delay) AS max_delay
FROM d GROUP BY country
"""

ACCURACY_BY_COUNTRY_SQL = "WITH " + LOCATED_SQL + """
SELECT country,
       CASE WHEN regexp_full_match(regexp_replace(accuracy, '^ +| +$', '', 'g'), '[+-]?[0-9]+')
            THEN CAST(regexp_replace(accuracy, '^ +| +$', '', 'g') AS INTEGER) END AS accuracy,
       count(*) AS n_rows
FROM located GROUP BY ALL
"""

PHOTOS_BY_HOUR_TAKEN_SQL = "WITH " + LOCATED_SQL + """,
per AS (SELECT country, CAST(hour(taken) AS INTEGER) AS hour, count(DISTINCT photo_id) AS n_photos
        FROM located WHERE taken IS NOT NULL GROUP BY ALL),
tot AS (SELECT country, count(DISTINCT photo_id) AS total FROM located WHERE taken IS NOT NULL GROUP BY ALL)
SELECT country, hour, n_photos, n_photos / total AS share FROM per JOIN tot USING (country)
"""

TAGS_PER_PHOTO_DISTRIBUTION_SQL = """
SELECT CAST(CASE WHEN user_tags IS NULL THEN 0
                 WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN 0
                 ELSE len(string_split(rtrim(user_tags, ','), ',')) END AS INTEGER) AS n_tags,
       count(*) AS n_photos
FROM (SELECT DISTINCT photo_id, user_tags FROM photos) GROUP BY ALL
"""

DAILY_UPLOADS_RUNNING_TOTAL_SQL = "WITH " + TYPED_PHOTOS_SQL + """,
per AS (SELECT CAST(make_timestamp(up_secs * 1000000) AS DATE) AS day, count(DISTINCT photo_id) AS n_photos
        FROM typed WHERE up_secs IS NOT NULL GROUP BY ALL)
SELECT day, n_photos, CAST(sum(n_photos) OVER (ORDER BY day) AS BIGINT) AS running_total FROM per
"""

ROLLING_7DAY_UPLOADS_BY_COUNTRY_SQL = "WITH " + LOCATED_SQL + """,
items AS (SELECT DISTINCT country, CAST(make_timestamp(up_secs * 1000000) AS DATE) AS day, photo_id
          FROM located WHERE up_secs IS NOT NULL),
days AS (SELECT country, day, count(*) AS n_photos FROM items GROUP BY ALL)
SELECT d.country, d.day, d.n_photos,
       (SELECT count(DISTINCT i.photo_id) FROM items i
        WHERE i.country = d.country AND i.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS n_7d
FROM days d
"""

DEDUPE_PHOTOS_SQL = """
SELECT *, count(*) AS n_copies FROM photos GROUP BY ALL
"""

TAG_TRENDS_BY_YEAR_SQL = "WITH " + TYPED_TAGS_SQL + """,
c AS (SELECT CAST(year(taken) AS INTEGER) AS year, tag, count(*) AS n FROM typed_tags
      WHERE taken IS NOT NULL GROUP BY ALL)
SELECT year, tag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 10
"""

EMERGING_TAGS_YEARLY_SQL = "WITH " + TYPED_TAGS_SQL + """,
c AS (SELECT CAST(year(taken) AS INTEGER) AS year, tag, count(*) AS n FROM typed_tags
      WHERE taken IS NOT NULL GROUP BY ALL),
g AS (SELECT c.year, c.tag, c.n, coalesce(p.n, 0) AS n_prev, c.n - coalesce(p.n, 0) AS growth
      FROM c LEFT JOIN c p ON p.year = c.year - 1 AND p.tag = c.tag WHERE c.n >= 10)
SELECT year, tag, n, n_prev, growth, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY growth DESC, tag) AS rank FROM g
) WHERE rank <= 10
"""

CAPTURE_DEVICE_RANKING_SQL = "WITH " + TYPED_PHOTOS_SQL + """,
d AS (
  SELECT CAST(year(make_timestamp(up_secs * 1000000)) AS INTEGER) AS year,
         url_decode(replace(capture_device, '+', ' ')) AS device, photo_id
  FROM typed
  WHERE up_secs IS NOT NULL AND capture_device IS NOT NULL AND capture_device <> ''
    AND NOT regexp_matches(capture_device, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
), c AS (SELECT year, device, count(DISTINCT photo_id) AS n_photos FROM d GROUP BY ALL)
SELECT year, device, n_photos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_photos DESC, device) AS rank FROM c
) WHERE rank <= 10
"""

MACHINE_TAG_NAMESPACES_SQL = r"""
WITH pieces AS (
  SELECT photo_id,
         unnest(CASE WHEN machine_tags IS NULL THEN []::VARCHAR[]
                     WHEN machine_tags <> '' AND rtrim(machine_tags, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(machine_tags, ','), ',') END) AS raw_tag
  FROM photos
), tags AS (
  SELECT photo_id, url_decode(replace(raw_tag, '+', ' ')) AS tag FROM pieces
  WHERE NOT regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
), parsed AS (
  SELECT photo_id, regexp_extract(tag, '^([^:]*):([^=]*)=(.*)$', 1) AS namespace,
         regexp_extract(tag, '^([^:]*):([^=]*)=(.*)$', 2) AS predicate,
         regexp_extract(tag, '(?s)^([^:]*):([^=]*)=(.*)$', 3) AS value
  FROM tags WHERE regexp_matches(tag, '(?s)^([^:]*):([^=]*)=(.*)$')
)
SELECT namespace, predicate, count(*) AS n, count(DISTINCT value) AS n_values,
       count(DISTINCT photo_id) AS n_photos
FROM parsed WHERE namespace <> '' AND predicate <> '' GROUP BY ALL
"""

TITLE_WORD_COUNT_SQL = r"""
WITH f AS (
  SELECT 'title' AS field, title AS raw FROM photos
  UNION ALL
  SELECT 'description' AS field, description AS raw FROM photos
), d AS (
  SELECT field, url_decode(replace(raw, '+', ' ')) AS text FROM f
  WHERE raw IS NOT NULL
    AND NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
), w AS (SELECT field, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM d)
SELECT field, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL
"""
