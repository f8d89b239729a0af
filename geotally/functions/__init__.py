"""Column-level rules shared by every job: token and tag splitting,
form-URL decoding, and parsing of the text fields of the photo dump."""

from geotally.functions.text import (
    WHITESPACE_CLASS, decode_form, has_malformed_escape, split_lines_keep_last,
    split_tags, split_words,
)
from geotally.functions.parse import (
    parse_decimal, parse_int, taken_time, taken_parts, upload_seconds,
    upload_time, upload_day, valid_point,
)

__all__ = [
    "WHITESPACE_CLASS", "decode_form", "has_malformed_escape", "split_lines_keep_last",
    "split_tags", "split_words", "parse_decimal", "parse_int", "taken_time",
    "taken_parts", "upload_seconds", "upload_time", "upload_day", "valid_point",
]
