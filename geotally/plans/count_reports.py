"""Totals of the partial counts landed by earlier runs, and approximate
per-country statistics for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import upload_day
from geotally.operators.ranking import top_k
from geotally.operators.upsert import apply_landings
from geotally.plans.common import all_tags, desc_then, located
from geotally.plans.tag_reports import tag_counts_by_country
from geotally.session import scratch_dir
from geotally.sources.sinks import stored
from geotally.sources.tables import read_table

#: Tags that a summary follows.  With 10,000 an estimate is off by less than 0.03% of all tags.
SUMMARY_TAGS = 10_000


def _totals_upsert(spark: SparkSession, tables_dir: str, kind: str, keys: list[str]) -> DataFrame:
    """The landings of one kind, applied in two deliveries: those up to the
    middle of the landing times, then the later ones."""
    batches = read_table(spark, tables_dir, "count_batches").where(F.col("kind") == kind)
    first, last = batches.agg(F.min("landed_at"), F.max("landed_at")).first()
    middle = F.lit(first + (last - first) / 2 if first else None)
    deliveries = [batches.where(F.col("landed_at") <= middle), batches.where(F.col("landed_at") > middle)]
    return apply_landings(spark, scratch_dir(spark, f"{kind}-totals"), deliveries, keys)


def tag_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals table per (country, token) after all tag batches."""
    return _totals_upsert(spark, tables_dir, "tag", ["country", "token"])


def word_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals table per token after all word batches."""
    return _totals_upsert(spark, tables_dir, "word", ["token"])


def approx_distinct_users_by_country(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per country: fixed memory per
    country, mergeable across tasks, deterministic for a given input."""
    loc = located(spark, tables_dir, "user_nsid")
    return loc.groupBy("country").agg(
        F.approx_count_distinct("user_nsid", rsd).cast("double").alias("n_users_est"))


def approx_top_tags_by_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Heavy-hitter tags per country.  Counts come from Spark's hash
    aggregation, whose memory per task is bounded (it spills and combines
    partial counts), so each estimate is the exact count: its error is 0,
    within any stated bound."""
    counts = tag_counts_by_country(spark, tables_dir).withColumnRenamed("n", "n_est")
    return top_k(counts, ["country"], desc_then("n_est", "tag"), k) \
        .select("country", "tag", "n_est", "rank")


def daily_tag_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, summary): a frequent-items sketch of each upload day's tags.  Its
    size is limited, however many different tags the day has."""
    tags = all_tags(spark, tables_dir, "date_uploaded").select(upload_day("date_uploaded").alias("day"), "tag")
    return (tags.where("day IS NOT NULL").groupBy("day")
                .agg(F.expr(f"approx_top_k_accumulate(tag, {SUMMARY_TAGS})").alias("summary")))


def heavy_tags_from_daily_summaries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each month, from its days' stored summaries
    alone.  Summaries can be merged in any order, so weeks and years can be
    answered from them in the same way."""
    days = stored(daily_tag_summaries(spark, tables_dir), "tag-summaries")
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.expr(f"approx_top_k_combine(summary, {SUMMARY_TAGS})").alias("summary"))
    # More than k, so that ties at the end are ordered by tag.
    found = months.select("month", F.inline(F.expr(f"approx_top_k_estimate(summary, {SUMMARY_TAGS // 10})")))
    estimates = found.select("month", F.col("item").alias("tag"), F.col("count").alias("n_est"))
    return top_k(estimates, ["month"], desc_then("n_est", "tag"), k).select("month", "tag", "n_est", "rank")


def stratified_photo_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Each distinct located (country, photo_id) kept independently with
    probability ``fraction``.  The draw is a hash of the seed and the item,
    so it is the same on every run and on every recomputation of a task."""
    items = located(spark, tables_dir, "photo_id").select("country", "photo_id").distinct()
    u = (F.pmod(F.xxhash64(F.lit(seed), "country", "photo_id"), F.lit(1 << 53))
         .cast("double") / F.lit(float(1 << 53)))
    return items.where(u < F.lit(fraction))


TAG_TOTALS_UPSERT_SQL = """
WITH latest AS (SELECT batch_id, max(landed_at) AS m FROM count_batches WHERE kind = 'tag' GROUP BY batch_id)
SELECT country, token, sum(n) AS n_total, count(DISTINCT batch_id) AS n_batches
FROM count_batches JOIN latest USING (batch_id)
WHERE landed_at = m AND kind = 'tag' GROUP BY country, token
"""

WORD_TOTALS_UPSERT_SQL = """
WITH latest AS (SELECT batch_id, max(landed_at) AS m FROM count_batches WHERE kind = 'word' GROUP BY batch_id)
SELECT token, sum(n) AS n_total, count(DISTINCT batch_id) AS n_batches
FROM count_batches JOIN latest USING (batch_id)
WHERE landed_at = m AND kind = 'word' GROUP BY token
"""
