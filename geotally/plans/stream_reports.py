"""The streams over a folder of landed tables.

The stored rows of photo_files or corpus_files are landed again in arrival
order and the stream follows them, as it would follow new deliveries.  It is
stopped once half-way and taken up again on the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import scratch_dir
from geotally.sources.tables import read_table
from geotally.streaming import events, jobs
from geotally.streaming.landing import replay


def _followed(spark: SparkSession, files: DataFrame,
              stream: Callable[[str, str], DataFrame | None]) -> tuple[DataFrame | None, str]:
    """What ``stream(landing_glob, out_dir)`` returns after all ``files``, and its output folder."""
    base = scratch_dir(spark, "stream")
    first, last = files.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    half = first + (last - first) / 2
    result = None
    for since, until in ((None, half), (half, None)):
        replay(files, f"{base}/landing", since, until)
        result = stream(f"{base}/landing/*/*.parquet", f"{base}/out")
    return result, f"{base}/out"


def photo_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed photo table after every photo file has arrived."""
    photos, _ = _followed(spark, read_table(spark, tables_dir, "photo_files"),
                          lambda landing, out: jobs.photo_ingest_stream(spark, landing, out))
    return photos.select("file_name", "line_offset", "photo_id", "user_nsid", "date_uploaded",
                         "user_tags", "longitude", "latitude")


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running word counts after every corpus file has arrived."""
    return _followed(spark, read_table(spark, tables_dir, "corpus_files"),
                     lambda landing, out: jobs.word_count_stream(spark, landing, out))[0]


def top_tags_by_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent tags per country after every photo file has arrived."""
    boxes = read_table(spark, tables_dir, "country_boxes")
    return _followed(spark, read_table(spark, tables_dir, "photo_files"),
                     lambda landing, out: jobs.top_tags_by_country_stream(spark, landing, boxes, out))[0]


def _event_state(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    boxes = read_table(spark, tables_dir, "country_boxes")
    return _followed(spark, read_table(spark, tables_dir, "photo_files"),
                     lambda landing, out: events.run_event_stream(spark, landing, boxes, out, tables=tables))[1]


def windowed_tag_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tag counts per country, without lines more than seven days late."""
    return events.windowed_tag_counts(spark, _event_state(spark, tables_dir, "counts"))


def trending_tags_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, the top three tags per country over the seven days up to it."""
    return events.trending_tags(spark, _event_state(spark, tables_dir, "counts"))


def user_session_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's bursts of uploads, at most half an hour apart."""
    return events.upload_sessions(spark, _event_state(spark, tables_dir, "sessions"))


def late_tag_counts_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts that the stream has too low, because lines came too late, next to the full ones."""
    return events.backfill_late_counts(
        read_table(spark, tables_dir, "photo_files"), read_table(spark, tables_dir, "country_boxes"),
        windowed_tag_counts_stream(spark, tables_dir), scratch_dir(spark, "daily-tag-counts"))
