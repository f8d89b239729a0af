"""Streaming ingest and running counts over landed photo and corpus files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.geo import assign_country
from geotally.operators.ingest import (TYPED_PHOTO_SCHEMA, classify_lines, job_fields, quarantined,
                                       typed_records)
from geotally.operators.photos import tags_of
from geotally.operators.ranking import top_k
from geotally.operators.words import explode_words, word_count
from geotally.sources.files import file_lines
from geotally.streaming.landing import (committed, each_batch, file_stream, raised_totals, read_batches, read_latest,
                                        run_available, write_batch, write_changes)

WORDS_SCHEMA = "word string, n bigint"
TAGS_SCHEMA = "country string, tag string, n bigint"
TOP_SCHEMA = "country string, tag string, n bigint, rank int"


def photo_ingest_stream(spark: SparkSession, landing_glob: str, out_dir: str) -> DataFrame:
    """Ingest landed photo files into ``<out>/photos`` and
    ``<out>/quarantine`` (read them with :func:`read_batches`) by the rules of
    the batch ingest job; returns the typed table after everything landed
    so far."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch, with_offsets=True, dedupe=False)
        classified = classify_lines(lines).persist()
        write_batch(typed_records(classified), f"{out_dir}/photos", batch_id)
        write_batch(quarantined(classified), f"{out_dir}/quarantine", batch_id)
        classified.unpersist()

    run_available(spark, each_batch(file_stream(spark, landing_glob), sink),
                  f"{out_dir}/_checkpoint")
    return read_batches(spark, f"{out_dir}/photos", TYPED_PHOTO_SCHEMA).drop("batch_id")


def word_count_stream(spark: SparkSession, landing_glob: str, out_dir: str) -> DataFrame:
    """Running word counts over landed corpus files.  Each batch counts its own
    files and writes the new totals of their words; the current table is the
    latest total of every word."""
    totals = f"{out_dir}/totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(explode_words(file_lines(batch, dedupe=False).select("line")))
        write_changes(raised_totals(counts, totals, WORDS_SCHEMA, batch_id, ["word"]), totals, batch_id, ["word"])

    run_available(spark, each_batch(file_stream(spark, landing_glob), sink),
                  f"{out_dir}/_checkpoint")
    return read_latest(spark, totals, WORDS_SCHEMA, ["word"])


def top_tags_by_country_stream(spark: SparkSession, landing_glob: str, boxes: DataFrame,
                               out_dir: str, k: int = 5) -> DataFrame:
    """Keep the top k tags per country current as photo files land.

    Each batch counts its own files and writes the new totals of their tags.
    Totals only grow, so after a batch a country's top k is the top k of its
    previous top k and the tags whose totals changed; each batch writes that
    small table as the new version."""
    keys = ["country", "tag"]
    totals, top_dir = f"{out_dir}/totals", f"{out_dir}/top"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fields = job_fields(file_lines(batch, dedupe=False))
        located = assign_country(fields, boxes, lat="lat", lon="lon").where(F.col("country").isNotNull())
        counts = tags_of(located.select("country", "user_tags")).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        write_changes(raised_totals(counts, totals, TAGS_SCHEMA, batch_id, keys), totals, batch_id, keys)
        changed = read_batches(spark_, f"{totals}/changes", TAGS_SCHEMA, [batch_id])
        before = read_batches(spark_, top_dir, TOP_SCHEMA, [batch_id - 1])
        merged = (before.select("country", "tag", "n").unionByName(changed.select("country", "tag", "n"))
                        .groupBy("country", "tag").agg(F.max("n").alias("n")))
        ranked = top_k(merged, ["country"], [F.col("n").desc(), F.col("tag").asc()], k)
        write_batch(ranked.select("country", "tag", "n", "rank"), top_dir, batch_id)

    run_available(spark, each_batch(file_stream(spark, landing_glob), sink),
                  f"{out_dir}/_checkpoint")
    last = max(committed(spark, top_dir), default=-1)
    return read_batches(spark, top_dir, TOP_SCHEMA, [last]).drop("batch_id")
