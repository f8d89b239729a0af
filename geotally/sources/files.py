"""Line and field scans over delivered files.

A delivered-files table has one row per file: ``file_name``, ``arrived_at``
and the whole ``content``.  An exactly repeated row is the same delivery
landed twice and counts once; rows that differ in any column are separate
files, even under one name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.text import WHITESPACE_CLASS
from geotally.session import ensure_checkpoint_dir
from geotally.sources.tables import spread

# The 23 fields of a photo record, in dump order.
PHOTO_FIELDS = [
    "photo_id", "user_nsid", "user_nickname", "date_taken", "date_uploaded",
    "capture_device", "title", "description", "user_tags", "machine_tags",
    "longitude", "latitude", "accuracy", "page_url", "download_url",
    "license_name", "license_url", "server_id", "farm_id", "secret",
    "secret_original", "extension_original", "media_marker",
]

FILE_COLUMNS = ["file_name", "arrived_at", "content"]
# Digests of repeated files, about 100 MB at most, that are sent to every task.
BROADCAST_REPEATS = 1_000_000

# A line with its terminator (LF, CR LF or a lone CR), or a last one without.
# It runs over each line at once; looking back at every character is far slower.
_LINE = r"[^\r\n]*+(?:\r\n|\r|\n)|[^\r\n]++"


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per delivered file: exact repeats of a row collapse.

    Repeats are found by a digest, so only the few files that were delivered
    again are moved; all others stay in the task that read them.  The digests
    of repeated files are broadcast, 64 bytes each, up to
    :data:`BROADCAST_REPEATS` of them."""
    # A null is told from any text by a lone U+0001.
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0001")) for c in FILE_COLUMNS]
    digest = F.sha2(F.concat_ws("\u0000", *parts), 256)
    ensure_checkpoint_dir(files.sparkSession)
    keyed = spread(files.select(*FILE_COLUMNS)).withColumn("_digest", digest)
    repeated = keyed.groupBy("_digest").count().where("count > 1").select("_digest").checkpoint()
    n = repeated.count()
    if n == 0:
        return keyed.drop("_digest")
    known = F.broadcast(repeated) if n <= BROADCAST_REPEATS else repeated
    return (keyed.join(known, "_digest", "left_anti")
                 .unionByName(keyed.join(known, "_digest", "left_semi").dropDuplicates(["_digest"]))
                 .drop("_digest"))


def _body(content: Column) -> tuple[Column, Column]:
    """Content without a leading byte-order mark, and the mark's byte length."""
    bom = content.startswith("\ufeff")
    body = F.when(bom, F.substring(content, 2, 2147483647)).otherwise(content)
    return body, F.when(bom, F.lit(3)).otherwise(F.lit(0)).cast("bigint")


def file_lines(files: DataFrame, with_offsets: bool = False,
               keep: tuple[str, ...] = ("file_name",), dedupe: bool = True) -> DataFrame:
    """Lines of each distinct file, terminators removed.

    A line ends at LF, CR LF or CR; a terminator at the very end starts no
    further line and empty content has no lines.  Columns: ``keep`` plus
    ``line_no`` (0-based) and ``line``; with ``with_offsets`` also
    ``line_offset``, the UTF-8 byte position of the line in the content.

    ``dedupe=False`` skips folding exact repeats, for input already free of
    them.  Without offsets every step stays inside the task that read the file.
    Offsets need a running sum over a file's lines, which brings the lines of
    each file together in one window partition.
    """
    body, base = _body(F.col("content"))
    pieces = F.regexp_extract_all(body, F.lit(_LINE), F.lit(0))
    keep_cols = [c for c in keep]
    df = distinct_files(files) if dedupe else files.select(*FILE_COLUMNS)
    if with_offsets:
        df = df.withColumn("_file_key", F.xxhash64("file_name", "arrived_at", "content"))
        keep_cols = keep_cols + ["arrived_at", "_file_key"]
    exploded = df.select(*keep_cols, base.alias("_base"),
                         F.posexplode(pieces).alias("line_no", "_piece"))
    if with_offsets:
        w = (Window.partitionBy("file_name", "arrived_at", "_file_key").orderBy("line_no")
             .rowsBetween(Window.unboundedPreceding, -1))
        exploded = exploded.withColumn(
            "line_offset",
            F.col("_base") + F.coalesce(F.sum(F.octet_length("_piece")).over(w), F.lit(0)))
    out = exploded.withColumn("line", F.rtrim("_piece", F.lit("\r\n")))
    cols = list(keep) + ["line_no"] + (["line_offset"] if with_offsets else []) + ["line"]
    return out.select(*cols)


def scan_text_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_offset, line) for every line of every distinct file,
    empty and white-space-only lines included."""
    return file_lines(files, with_offsets=True).select("file_name", "line_offset", "line")


def file_words(files: DataFrame) -> DataFrame:
    """(file_name, at, word): the words of every file in reading order, counted
    from 0.  Rows under one name follow each other by arrival, then content."""
    body, _ = _body(F.col("content"))
    words = F.filter(F.split(body, WHITESPACE_CLASS + "+"), lambda w: w != F.lit(""))
    earlier = (Window.partitionBy("file_name").orderBy("arrived_at", "content")
                     .rowsBetween(Window.unboundedPreceding, -1))
    parts = distinct_files(files).withColumn("words", words)
    parts = parts.withColumn("before", F.coalesce(F.sum(F.size("words")).over(earlier), F.lit(0)))
    return (parts.select("file_name", "before", F.posexplode("words").alias("i", "word"))
                 .select("file_name", (F.col("before") + F.col("i")).alias("at"), "word"))


def split_fields(line: Column | str) -> Column:
    """Every tab-separated piece of a line, empty trailing pieces kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, "\t", -1)


def photo_fields(parts: Column) -> list[Column]:
    """The 23 named text fields by position; missing pieces are NULL."""
    return [F.get(parts, i).alias(name) for i, name in enumerate(PHOTO_FIELDS)]


def scan_photo_tsv(files: DataFrame) -> DataFrame:
    """One row per line of the photo dump files, nothing rejected:
    file_name, line_offset, n_fields and the first 23 fields as text."""
    lines = file_lines(files, with_offsets=True)
    parts = split_fields("line")
    return (lines.select("file_name", "line_offset", parts.alias("_parts"))
                 .select("file_name", "line_offset",
                         F.size("_parts").cast("int").alias("n_fields"),
                         *photo_fields(F.col("_parts"))))
