"""Batch jobs from raw delivered files to text output folders.

Each job takes the folder of landed tables, an output folder that must not
exist yet (the write fails otherwise), and its parameters.  It writes its
text output and returns the exact result as a DataFrame, stored so that the
write and the caller share one computation.  Without an output folder a
fresh one is made under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.parse import parse_decimal, valid_point
from geotally.functions.text import decode_form
from geotally.operators.geo import assign_country
from geotally.operators.ingest import classify_lines, job_fields, quarantined, typed_records
from geotally.operators.photo_map import count_in_boxes, write_map
from geotally.operators.photos import tags_of
from geotally.operators.ranking import top_k
from geotally.operators.words import explode_words, word_count
from geotally.plans.common import desc_then
from geotally.plans.count_reports import tag_totals_upsert
from geotally.session import scratch_dir
from geotally.sources.files import FILE_COLUMNS, file_lines, split_fields
from geotally.sources.sinks import (stored, write_kv_text, write_ranged_text, write_sharded_text,
                                    write_split_text)
from geotally.sources.tables import read_table
from geotally.sources.text_files import read_lines, write_files


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_dir(spark, name)


def _word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = file_lines(read_table(spark, input_dir, "corpus_files"))
    return word_count(explode_words(lines).select("word"))


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count every token of the corpus files; write one file of
    ``word<TAB>n`` lines ordered by word (UTF-8 byte order)."""
    counts = stored(_word_counts(spark, input_dir), "word_counts")
    write_kv_text(counts, ["word", "n"], _out(spark, output_dir, "word_count_job"),
                  order_by=[F.col("word")])
    return counts


def word_count_sharded_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                           n_files: int = 3) -> DataFrame:
    """Word counts written as ``n_files`` key-disjoint files, each ordered by
    word.  Per-file partial counts are merged into the same totals as
    counting directly."""
    lines = file_lines(read_table(spark, input_dir, "corpus_files"))
    partials = word_count(explode_words(lines).select("file_name", "word"), keys=("file_name",))
    counts = stored(partials.groupBy("word").agg(F.sum("n").cast("bigint").alias("n")), "word_counts")
    write_sharded_text(counts, ["word", "n"], _out(spark, output_dir, "word_count_sharded_job"),
                       key="word", n=n_files)
    return counts


def text_files_from_path(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """(file_name, line_offset, line): the delivered corpus and photo files,
    written to a folder as files of their own and read from there in pieces."""
    folder = _out(spark, output_dir, "text_files")
    corpus, photo = (read_table(spark, input_dir, t).select(*FILE_COLUMNS) for t in ("corpus_files", "photo_files"))
    names = write_files(corpus.union(photo), folder)
    lines = read_lines(spark, folder).withColumn("name", F.substring_index("path", "/", -1))
    return lines.join(names, "name").select("file_name", "line_offset", "line")


def photo_file_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """(file_name, country, tag) per decoded tag occurrence of a raw photo
    line with a usable point inside a country box."""
    lines = file_lines(read_table(spark, input_dir, "photo_files"))
    fields = job_fields(lines)
    located = assign_country(fields, read_table(spark, input_dir, "country_boxes"),
                             lat="lat", lon="lon").where(F.col("country").isNotNull())
    return tags_of(located.select("file_name", "country", "user_tags")).drop("user_tags")


def top_tags_by_country_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                            k: int = 5) -> DataFrame:
    """The k most frequent tags per country from the raw photo files;
    writes ``country<TAB>tag`` lines ordered by country and rank."""
    counts = photo_file_tags(spark, input_dir).groupBy("country", "tag") \
        .agg(F.count(F.lit(1)).alias("n"))
    top = stored(top_k(counts, ["country"], desc_then("n", "tag"), k)
                 .select("country", "tag", "n", "rank"), "top_tags")
    write_kv_text(top, ["country", "tag"], _out(spark, output_dir, "top_tags_by_country_job"),
                  order_by=[F.col("country"), F.col("rank")])
    return top


def merged_top_tags_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 5) -> DataFrame:
    """Each country's ``k`` top tags after newly delivered photo files, from the
    totals of earlier runs and the counts of each new file; writes
    ``country<TAB>tag`` lines ordered by country and rank."""
    earlier = tag_totals_upsert(spark, input_dir).where("country IS NOT NULL") \
        .select("country", F.col("token").alias("tag"), F.col("n_total").alias("n"), F.lit(0).cast("long").alias("n_new"))
    per_file = word_count(photo_file_tags(spark, input_dir), "tag", keys=("file_name", "country"))
    both = earlier.unionByName(per_file.select("country", "tag", "n", F.col("n").alias("n_new")))
    counts = both.groupBy("country", "tag").agg(F.sum("n").cast("long").alias("n"), F.sum("n_new").cast("long").alias("n_new"))
    top = stored(top_k(counts, ["country"], desc_then("n", "tag"), k).select("country", "tag", "n", "n_new", "rank"), "merged_tags")
    write_kv_text(top, ["country", "tag"], _out(spark, output_dir, "merged_top_tags_job"),
                  order_by=[F.col("country"), F.col("rank")])
    return top


def photo_credits_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The credits that the photos' licences ask for, a row for each version of
    a photo; writes ``author<TAB>title<TAB>license_name<TAB>license_url<TAB>page_url``
    lines ordered by author, each author's lines in one file."""
    def shown(name: str):
        text = decode_form(name)
        return F.when(text.rlike("[^ \\t\\r\\n]"), text)

    columns = ["license_name", "license_url", "page_url"]
    credits = stored(read_table(spark, input_dir, "photos").select(
        "photo_id", F.coalesce(shown("user_nickname"), "user_nsid").alias("author"), shown("title").alias("title"),
        *columns).distinct(), "credits")
    line = F.concat_ws("\t", *(F.regexp_replace(F.coalesce(c, F.lit("")), "[\\t\\r\\n]", " ")
                               for c in ("author", "title", *columns)))
    # A range holds all rows of an author, so no author is in two files.
    (credits.repartitionByRange("author").sortWithinPartitions("author", "photo_id").select(line.alias("value"))
            .write.mode("errorifexists").text(_out(spark, output_dir, "photo_credits_job")))
    return credits


def photo_map_table_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stores all photos with a valid point in a map table, neighbours in the
    same files, and counts the photos of every country box from it."""
    folder = _out(spark, output_dir, "photo_map_table_job")
    photos = read_table(spark, input_dir, "photos")
    points = photos.withColumns({c: parse_decimal(c) for c in ("latitude", "longitude")})
    write_map(points.where(valid_point("latitude", "longitude")), folder)
    return count_in_boxes(spark, folder, read_table(spark, input_dir, "country_boxes"))


def top_tags_per_shard_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                           k: int = 5, n_files: int = 3) -> DataFrame:
    """Top k tags per country within each input file (the shard), with no
    merge across shards; writes ``n_files`` files of ``country<TAB>tag``
    lines, each country in one file, each file ordered by country."""
    counts = (photo_file_tags(spark, input_dir).withColumnRenamed("file_name", "shard")
              .groupBy("shard", "country", "tag").agg(F.count(F.lit(1)).alias("n")))
    top = stored(top_k(counts, ["shard", "country"], desc_then("n", "tag"), k)
                 .select("shard", "country", "tag", "n", "rank"), "top_tags")
    write_sharded_text(top, ["country", "tag"], _out(spark, output_dir, "top_tags_per_shard_job"),
                       key="country", n=n_files,
                       order_by=[F.col("country"), F.col("shard"), F.col("rank")])
    return top


def sorted_tag_counts_job(spark: SparkSession, input_dir: str, output_dir: str | None = None
                          ) -> DataFrame:
    """Two stages: write every (country, tag) count as Parquet, then read it
    back and write ``country<TAB>n<TAB>tag`` lines ordered by country,
    n descending, tag, in files of disjoint countries.  The first output is the restart point of the second."""
    out = _out(spark, output_dir, "sorted_tag_counts_job")
    counts = photo_file_tags(spark, input_dir).groupBy("country", "tag") \
        .agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("errorifexists").parquet(f"{out}/pair_counts")
    stored = spark.read.parquet(f"{out}/pair_counts")
    write_ranged_text(stored, ["country", "n", "tag"], f"{out}/sorted", key="country",
                      order_by=[F.col("country"), F.col("n").desc(), F.col("tag")])
    return stored.select("country", "n", "tag")


def photo_country_split_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every non-empty raw photo line, unchanged, into the folder of its
    country, so that later jobs read only the countries they need.  Lines
    without a usable point in a country box have a folder of their own.
    Returns (file_name, line_offset, country, line)."""
    lines = file_lines(read_table(spark, input_dir, "photo_files"), with_offsets=True).where("line != ''")
    fields = split_fields("line")
    placed = assign_country(lines.withColumns({"lon": parse_decimal(F.get(fields, F.lit(10))),
                                               "lat": parse_decimal(F.get(fields, F.lit(11)))}),
                            read_table(spark, input_dir, "country_boxes"), lat="lat", lon="lon")
    split = stored(placed.select("file_name", "line_offset", "country", "line"), "located_lines")
    write_split_text(split, "line", "country", _out(spark, output_dir, "photo_country_split_job"))
    return split


def corpus_inverted_index_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """A search index of the corpus: how often each word occurs in the line at
    each byte offset of each file.  Writes ``word<TAB>file_name<TAB>line_offset<TAB>n``
    lines in sorted files of disjoint words."""
    lines = file_lines(read_table(spark, input_dir, "corpus_files"), with_offsets=True)
    places = word_count(explode_words(lines, keep_empty=False), keys=("file_name", "line_offset"))
    index = stored(places.select("word", "file_name", "line_offset", "n"), "inverted_index")
    write_ranged_text(index, index.columns, _out(spark, output_dir, "corpus_inverted_index_job"), key="word",
                      order_by=[F.col("word"), F.col("file_name"), F.col("line_offset")])
    return index


def photo_ingest_job(spark: SparkSession, input_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    """Load the raw photo files into a typed photo table
    (``<out>/photos``) and a quarantine of lines that do not fit the
    23-field schema (``<out>/quarantine``); returns the typed table."""
    out = _out(spark, output_dir, "photo_ingest_job")
    lines = file_lines(read_table(spark, input_dir, "photo_files"), with_offsets=True)
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    typed_records(classified).write.mode("errorifexists").parquet(f"{out}/photos")
    quarantined(classified).write.mode("errorifexists").parquet(f"{out}/quarantine")
    classified.unpersist()
    return spark.read.parquet(f"{out}/photos")


# DuckDB form of the located tag occurrences of raw photo-file lines
# (``tags``: file_name, country, tag), shared by the SQL below.
PHOTO_FILE_TAGS_SQL = r"""
files AS (SELECT DISTINCT file_name, arrived_at, content FROM photo_files),
bodies AS (
  SELECT file_name,
         regexp_split_to_array(CASE WHEN starts_with(content, chr(65279))
                                    THEN substr(content, 2) ELSE content END, '\r\n|\r|\n') AS parts
  FROM files
), lines AS (
  SELECT file_name,
         unnest(CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END) AS line
  FROM bodies
), f AS (
  SELECT row_number() OVER () AS rid, file_name, string_split(line, chr(9)) AS p FROM lines
), typed AS (
  SELECT rid, file_name, p[9] AS user_tags,
         CASE WHEN regexp_full_match(regexp_replace(p[11], '^ +| +$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(p[11], '^ +| +$', '', 'g') AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(regexp_replace(p[12], '^ +| +$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(p[12], '^ +| +$', '', 'g') AS DOUBLE) END AS lat
  FROM f WHERE len(p) >= 12
), located AS (
  SELECT t.*, b.country FROM typed t JOIN country_boxes b
    ON t.lat BETWEEN b.min_lat AND b.max_lat AND t.lon BETWEEN b.min_lon AND b.max_lon
  QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY
    sqrt((b.centre_lat - t.lat) * (b.centre_lat - t.lat)
       + (b.centre_lon - t.lon) * (b.centre_lon - t.lon)), b.country_id) = 1
), pieces AS (
  SELECT file_name, country,
         unnest(CASE WHEN user_tags <> '' AND rtrim(user_tags, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(user_tags, ','), ',') END) AS raw_tag
  FROM located
), tags AS (
  SELECT file_name, country, url_decode(replace(raw_tag, '+', ' ')) AS tag FROM pieces
  WHERE NOT regexp_matches(raw_tag, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
)"""

TOP_TAGS_BY_COUNTRY_JOB_SQL = "WITH " + PHOTO_FILE_TAGS_SQL + """,
c AS (SELECT country, tag, count(*) AS n FROM tags GROUP BY ALL)
SELECT country, tag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 5
"""

TOP_TAGS_PER_SHARD_JOB_SQL = "WITH " + PHOTO_FILE_TAGS_SQL + """,
c AS (SELECT file_name AS shard, country, tag, count(*) AS n FROM tags GROUP BY ALL)
SELECT shard, country, tag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY shard, country ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 5
"""

SORTED_TAG_COUNTS_JOB_SQL = "WITH " + PHOTO_FILE_TAGS_SQL + """
SELECT country, count(*) AS n, tag FROM tags GROUP BY country, tag
"""
