"""Typing and validation of raw photo-dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.parse import INTEGER_PATTERN, parse_decimal, parse_int, taken_time, upload_time
from geotally.sources.files import PHOTO_FIELDS, split_fields

TYPED_PHOTO_COLUMNS = ["file_name", "line_offset"] + PHOTO_FIELDS
_TYPES = {"photo_id": "bigint", "date_taken": "timestamp", "date_uploaded": "timestamp",
          "longitude": "double", "latitude": "double", "accuracy": "int", "media_marker": "int",
          "line_offset": "bigint"}
# DDL of the typed photo table.
TYPED_PHOTO_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in TYPED_PHOTO_COLUMNS)
QUARANTINE_SCHEMA = "file_name string, line_offset bigint, line string, reason string"
N_FIELDS = len(PHOTO_FIELDS)


def job_fields(lines: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """The three fields the tag jobs read by position from each raw line:
    ``user_tags`` (field 8), ``lon`` (10) and ``lat`` (11), typed.  A line
    lacking field 11, or with an unreadable coordinate, gets NULL ``lat`` or
    ``lon`` and so no country."""
    parts = split_fields("line")
    return (lines.select(*keep, parts.alias("_p"))
                 .where(F.size("_p") >= 12)
                 .select(*keep, F.col("_p")[8].alias("user_tags"),
                         parse_decimal(F.col("_p")[10]).alias("lon"),
                         parse_decimal(F.col("_p")[11]).alias("lat")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines with their fields and ``reason``: NULL for a valid
    record (exactly 23 fields, field 0 a decimal integer), else why not."""
    parts = split_fields("line")
    df = lines.where(F.col("line") != "").withColumn("_p", parts)
    pid = F.col("_p")[0]
    reason = (F.when(F.size("_p") != N_FIELDS,
                     F.concat(F.lit("expected 23 fields, found "), F.size("_p").cast("string")))
               .when(~pid.rlike(INTEGER_PATTERN) | pid.try_cast("bigint").isNull(),
                     F.lit("photo_id is not a decimal integer")))
    return df.withColumn("reason", reason)


def typed_records(classified: DataFrame) -> DataFrame:
    """Valid lines as typed photo rows."""
    raw = {name: F.col("_p")[i] for i, name in enumerate(PHOTO_FIELDS)}
    typed = {
        "photo_id": raw["photo_id"].try_cast("bigint"),
        "date_taken": taken_time(raw["date_taken"]),
        "date_uploaded": upload_time(raw["date_uploaded"]),
        "longitude": parse_decimal(raw["longitude"]),
        "latitude": parse_decimal(raw["latitude"]),
        "accuracy": parse_int(raw["accuracy"]),
        "media_marker": parse_int(raw["media_marker"]),
    }
    cols = [F.col("file_name"), F.col("line_offset")]
    for name in PHOTO_FIELDS:
        cols.append((typed[name] if name in typed else raw[name]).alias(name))
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid lines: (file_name, line_offset, line, reason)."""
    return classified.where(F.col("reason").isNotNull()) \
        .select("file_name", "line_offset", "line", "reason")
