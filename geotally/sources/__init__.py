"""Readers for the landed tables and raw delivered files, and text sinks."""

from geotally.sources.boxes import BOX_SCHEMA, read_boxes_csv
from geotally.sources.tables import read_table, spread
from geotally.sources.files import (
    distinct_files, file_lines, scan_text_lines, scan_photo_tsv, PHOTO_FIELDS,
)
from geotally.sources.sinks import write_kv_text, write_sharded_text

__all__ = [
    "BOX_SCHEMA", "read_boxes_csv", "read_table", "spread", "distinct_files", "file_lines",
     "PHOTO_FIELDS", "write_kv_text", "write_sharded_text",
]
