"""Event-time streams over landed photo files: daily tag counts, trending
tags and upload sessions, with a seven-day watermark.

A line's event time is its upload time (field 4, whole Unix seconds).
For the files of each arrival time the watermark is the largest event time of
all files that arrived before them, minus the allowed delay; their lines older
than it are late and dropped.  This is a per-line rule, stricter than Spark's
built-in watermark (which drops by window end), so the job keeps the
largest event time so far in a small progress table and applies the rule
itself.  A micro-batch may hold any number of arrival times: which lines are
late doesn't depend on how the files are cut into batches.

Each batch writes the days and sessions it leaves, under its batch id, so
replays and restarts change nothing.  What lies behind the watermark is final:
a batch reads back only the days and sessions that the one before left open,
and never those of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions.parse import parse_decimal, upload_seconds
from geotally.operators.geo import assign_country
from geotally.operators.photos import tags_of
from geotally.operators.ranking import top_k
from geotally.operators.sequences import session_starts
from geotally.sources.files import distinct_files, file_lines, split_fields
from geotally.streaming.landing import (current_rows, each_batch, file_stream, open_rows, read_batches,
                                        run_available, write_batch, write_state)

DAY = 86400
PROGRESS_SCHEMA = "max_event bigint"
COUNTS_SCHEMA = "window_start timestamp, country string, tag string, n bigint"
SESSIONS_SCHEMA = "user_nsid string, first bigint, last bigint, n_lines bigint"
#: A gap of more seconds than this between a user's uploads starts a new session.
SESSION_GAP = 1800


def _events(batch: DataFrame) -> DataFrame:
    """Lines with an event time: arrival, user, event seconds, tags and point."""
    parts = split_fields("line")
    lines = file_lines(batch, keep=("arrived_at",), dedupe=False).select("arrived_at", parts.alias("_p"))
    secs = F.col("_p")[4]
    return (lines.where(F.size("_p") >= 5)
                 .select("arrived_at", upload_seconds(secs).alias("event"),
                         F.col("_p")[1].alias("user_nsid"),
                         F.when(F.size("_p") >= 12, F.col("_p")[8]).alias("user_tags"),
                         F.when(F.size("_p") >= 12, parse_decimal(F.col("_p")[10])).alias("lon"),
                         F.when(F.size("_p") >= 12, parse_decimal(F.col("_p")[11])).alias("lat"))
                 .where(F.col("event").isNotNull()))


def on_time(events: DataFrame, seen: int | None, delay: int) -> DataFrame:
    """The ``events`` that are not older than the largest event time among all
    files that arrived earlier, minus ``delay`` seconds.  ``seen`` is the
    largest event time of earlier batches, null if there was none."""
    newest = events.groupBy("arrived_at").agg(F.max("event").alias("newest"))
    # One row for each arrival time, whatever the number of files and lines.
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select("arrived_at", F.greatest(F.max("newest").over(earlier), F.lit(seen).cast("bigint")).alias("before"))
    return (events.join(F.broadcast(before), "arrived_at")
                  .where(F.col("before").isNull() | (F.col("event") >= F.col("before") - delay)).drop("before"))


def daily_tag_counts(events: DataFrame, boxes: DataFrame) -> DataFrame:
    """(window_start, country, tag, n) over the events' tags in a country."""
    located = assign_country(events.where(F.col("user_tags").isNotNull()), boxes,
                             lat="lat", lon="lon").where(F.col("country").isNotNull())
    day = F.timestamp_seconds(F.floor(F.col("event") / DAY) * DAY).alias("window_start")
    return (tags_of(located.select(day, "country", "user_tags"))
            .groupBy("window_start", "country", "tag").agg(F.count(F.lit(1)).alias("n")))


def sessions_of(events: DataFrame) -> DataFrame:
    """(user_nsid, first, last, n_lines): the sessions of a batch's events."""
    return (session_starts(events.select("user_nsid", "event"), "user_nsid", "event", SESSION_GAP)
            .groupBy("user_nsid", F.col("session_start").alias("first"))
            .agg(F.max("event").alias("last"), F.count(F.lit(1)).alias("n_lines")))


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of one user that overlap or lie within the gap made into one.
    A user has at most one session per gap and batch here, however many
    uploads, so a user's rows stay few."""
    timeline = Window.partitionBy("user_nsid").orderBy("first", "last")
    reached = F.max("last").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("first") - reached > SESSION_GAP), F.col("first"))
    return (sessions.withColumn("opens", opens).withColumn("session", F.max("opens").over(timeline))
                    .groupBy("user_nsid", "session")
                    .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                         F.sum("n_lines").cast("bigint").alias("n_lines")).drop("session"))


def run_event_stream(spark: SparkSession, landing_glob: str, boxes: DataFrame, out_dir: str,
                     delay_days: int = 7, tables: tuple[str, ...] = ("counts", "sessions")) -> None:
    """Process every landed file not processed yet, in one batch.  ``tables``
    says what is kept: daily tag ``counts``, upload ``sessions`` or both; a
    resumed stream must keep the same."""
    delay = delay_days * DAY
    days = ["window_start", "country", "tag"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        events = _events(batch).persist()
        earlier = read_batches(spark_, f"{out_dir}/progress", PROGRESS_SCHEMA, [batch_id - 1]).first()
        seen = earlier and earlier["max_event"]
        kept = on_time(events, seen, delay)
        newest = events.agg(F.greatest(F.max("event"), F.lit(seen).cast("bigint"))).first()[0]
        # Later events are not before this; null while there was no event.
        watermark = F.lit(None if newest is None else newest - delay).cast("bigint")

        if "counts" in tables:
            counts = daily_tag_counts(kept, boxes).unionByName(
                open_rows(spark_, f"{out_dir}/counts", COUNTS_SCHEMA, batch_id - 1))
            write_state(counts.groupBy(*days).agg(F.sum("n").cast("bigint").alias("n")), f"{out_dir}/counts", batch_id,
                        F.unix_seconds("window_start") + DAY > watermark)
        if "sessions" in tables:
            sessions = sessions_of(kept).unionByName(
                open_rows(spark_, f"{out_dir}/sessions", SESSIONS_SCHEMA, batch_id - 1))
            write_state(joined_sessions(sessions), f"{out_dir}/sessions", batch_id,
                        F.col("last") + SESSION_GAP >= watermark)
        write_batch(spark_.range(1).select(F.lit(newest).cast("bigint").alias("max_event")), f"{out_dir}/progress", batch_id)
        events.unpersist()

    run_available(spark, each_batch(file_stream(spark, landing_glob), sink),
                  f"{out_dir}/_checkpoint")


def windowed_tag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, country, tag, n): daily counts of all batches so far."""
    return current_rows(spark, f"{out_dir}/counts", COUNTS_SCHEMA)


def backfill_late_counts(files: DataFrame, boxes: DataFrame, streamed: DataFrame, table_dir: str) -> DataFrame:
    """Correct the ``streamed`` daily counts, which miss the lines that arrived
    behind the watermark: recount all delivered ``files``, write the complete
    counts to the new folder ``table_dir``, and return the rows that changed as
    (window_start, country, tag, n_stream, n_full)."""
    keys = ["window_start", "country", "tag"]
    daily_tag_counts(_events(distinct_files(files)), boxes).write.parquet(table_dir)
    full = files.sparkSession.read.parquet(table_dir).withColumnRenamed("n", "n_full")
    return (full.join(streamed.withColumnRenamed("n", "n_stream"), keys, "left")
                .select(*keys, F.coalesce("n_stream", F.lit(0)).cast("bigint").alias("n_stream"), "n_full")
                .where("n_full > n_stream"))


def trending_tags(spark: SparkSession, out_dir: str, days: int = 7, k: int = 3) -> DataFrame:
    """For every day D, the k top tags per country over days D-6..D.  Each
    daily count is added to the seven windows that hold it."""
    daily = windowed_tag_counts(spark, out_dir).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / DAY).cast("int")))
    spread = daily.select("country", "tag", "n", F.explode(
        F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("window_end"))
    sums = spread.groupBy("window_end", "country", "tag").agg(F.sum("n").cast("bigint").alias("n"))
    return top_k(sums, ["window_end", "country"], [F.col("n").desc(), F.col("tag").asc()], k) \
        .select("window_end", "country", "tag", "n", "rank")


def upload_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """(user_nsid, session_start, session_end, n_lines) of all batches so far."""
    return current_rows(spark, f"{out_dir}/sessions", SESSIONS_SCHEMA).select(
        "user_nsid", F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"), "n_lines")
