"""Photo-record operators: typed coordinates, located rows and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.parse import parse_decimal
from geotally.functions.text import decode_form, has_malformed_escape, split_tags
from geotally.operators.geo import assign_country


def project_photo_geo(photos: DataFrame, strict: bool = False) -> DataFrame:
    """(photo_id, user_tags, longitude, latitude) with the coordinates typed.

    A coordinate is DOUBLE when its text, with spaces trimmed, is a decimal
    number, else NULL; out-of-range values are kept as read.  With ``strict``
    any coordinate that is not a decimal number, empty ones included, raises
    instead, as a job that parses every coordinate would fail."""
    def typed(name: str):
        parsed = parse_decimal(name)
        if strict:
            return F.coalesce(parsed, F.raise_error(
                F.concat(F.lit(f"unreadable {name}: "), F.coalesce(F.col(name), F.lit("NULL")))))
        return parsed

    return photos.select("photo_id", "user_tags", typed("longitude").alias("longitude"),
                         typed("latitude").alias("latitude"))


def with_point(photos: DataFrame) -> DataFrame:
    """Photos plus typed ``lon`` and ``lat`` columns; the text columns stay."""
    return (photos.withColumn("lon", parse_decimal("longitude"))
                  .withColumn("lat", parse_decimal("latitude")))


def with_country(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every photo row plus ``lat``, ``lon``, ``country_id`` and ``country``
    (NULL when the row has no usable point or no containing box)."""
    return assign_country(with_point(photos), boxes, lat="lat", lon="lon")


def located_photos(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """The located rows: rows whose point gets a country.  Repeats are kept."""
    return with_country(photos, boxes).where(F.col("country").isNotNull())


def explode_tags(df: DataFrame, col: str = "user_tags", with_position: bool = False) -> DataFrame:
    """One row per comma-separated piece of ``col``, still encoded, as
    ``raw_tag`` (and its 0-based ``position``); duplicates are kept."""
    if with_position:
        return df.select("*", F.posexplode(split_tags(col)).alias("position", "raw_tag"))
    return df.withColumn("raw_tag", F.explode(split_tags(col)))


def decode_tags(df: DataFrame, col: str = "raw_tag", out: str = "tag",
                strict: bool = False) -> DataFrame:
    """Decode each piece once; pieces with a malformed escape are dropped
    (or raise with ``strict``)."""
    decoded = df.withColumn(out, decode_form(col, strict=strict))
    return decoded if strict else decoded.where(F.col(out).isNotNull())


def tags_of(df: DataFrame, col: str = "user_tags", strict: bool = False) -> DataFrame:
    """Explode and decode: one row per decoded tag occurrence in ``tag``."""
    return decode_tags(explode_tags(df, col), strict=strict).drop("raw_tag")


def malformed_tags(photos: DataFrame, col: str = "user_tags") -> DataFrame:
    """Every tag piece that cannot be decoded, with its photo and position."""
    return (explode_tags(photos.select("photo_id", "user_nsid", col), col, with_position=True)
            .where(has_malformed_escape("raw_tag"))
            .select("photo_id", "user_nsid", "raw_tag", F.col("position").cast("int")))


def filter_located(df: DataFrame, country: str = "country") -> DataFrame:
    """Keep the rows that got a country."""
    return df.where(F.col(country).isNotNull())


def tag_counts_by_country(tags: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """(keys..., tag, n): occurrences, not distinct photos or users."""
    return tags.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("n"))


def top_tags_by_country(tags: DataFrame, k: int) -> DataFrame:
    """(country, tag, n, rank): the exact k most frequent tags per country,
    n descending then tag ascending; ``min(k, distinct tags)`` rows each."""
    from geotally.operators.ranking import top_k
    counts = tag_counts_by_country(tags)
    return top_k(counts, ["country"], [F.col("n").desc(), F.col("tag").asc()], k) \
        .select("country", "tag", "n", "rank")


def top_tags_per_shard(tags: DataFrame, shard: str, k: int) -> DataFrame:
    """(shard, country, tag, n, rank): the top k within each slice of the
    input, with no merge across slices.  With a single shard it equals
    :func:`top_tags_by_country`."""
    from geotally.operators.ranking import top_k
    counts = tag_counts_by_country(tags, keys=(shard, "country"))
    return top_k(counts, [shard, "country"], [F.col("n").desc(), F.col("tag").asc()], k) \
        .select(shard, "country", "tag", "n", "rank")


def sort_tags_by_country(counts: DataFrame) -> DataFrame:
    """(country, n, tag) ordered by country, n descending, tag: the sorted
    output of the two-stage design."""
    return counts.select("country", "n", "tag").orderBy(
        F.col("country"), F.col("n").desc(), F.col("tag"))
