"""Parsing of the text fields of the photo dump into typed values.

All time arithmetic is done on epoch seconds or on the written wall-clock
fields, so results do not depend on the session time zone.

Patterns end in ``\\z``: ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# 'YYYY-MM-DD HH:MM:SS', optionally followed by '.' and digits.
TAKEN_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)\z"


# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +\z", "")


def parse_decimal(c: Column | str) -> Column:
    """DOUBLE from text after trimming spaces; NULL when not a decimal number."""
    t = _trim_spaces(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """INT from text after trimming spaces; NULL when not a decimal integer."""
    t = _trim_spaces(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def taken_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, day, hour, minute and seconds of a valid taken time, and
    ``valid``: the text has the shape of a real date and time."""
    c = _col(c)
    parts = {name: F.regexp_extract(c, TAKEN_PATTERN, i)
             for i, name in enumerate(["year", "month", "day", "hour", "minute", "second"], 1)}
    ts = _taken_from_parts(c, parts)
    out = {k: v.cast("int") for k, v in parts.items() if k != "second"}
    out["valid"] = ts.isNotNull()
    out["time"] = ts
    return out


def _taken_from_parts(c: Column, parts: dict[str, Column]) -> Column:
    sec = parts["second"]
    ok = c.rlike(TAKEN_PATTERN) & (F.substring(sec, 1, 2).cast("int") < 60)
    return F.when(ok, F.try_make_timestamp(
        parts["year"].cast("int"), parts["month"].cast("int"), parts["day"].cast("int"),
        parts["hour"].cast("int"), parts["minute"].cast("int"),
        F.substring(sec, 1, len("SS.ffffff")).cast("decimal(16,6)"), F.lit("UTC")))


def taken_time(c: Column | str) -> Column:
    """TIMESTAMP of 'YYYY-MM-DD HH:MM:SS[.f]' read as UTC; NULL unless it names
    a real date and time."""
    c = _col(c)
    parts = {name: F.regexp_extract(c, TAKEN_PATTERN, i)
             for i, name in enumerate(["year", "month", "day", "hour", "minute", "second"], 1)}
    return _taken_from_parts(c, parts)


def upload_seconds(c: Column | str) -> Column:
    """BIGINT Unix seconds from text; NULL when not a whole number or outside
    the years 1 to 9999, which timestamps and dates can hold."""
    c = _col(c)
    seconds = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def upload_time(c: Column | str) -> Column:
    """TIMESTAMP of whole Unix seconds written as text."""
    return F.timestamp_seconds(upload_seconds(c))


def upload_day(c: Column | str) -> Column:
    """UTC calendar DATE of Unix seconds written as text."""
    return F.date_from_unix_date(F.floor(upload_seconds(c) / F.lit(86400)).cast("int"))


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates present, not NaN, latitude in [-90, 90] and longitude
    in [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
