"""Text files read from a path in pieces.  All contents are made up."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from geotally.plans import jobs
from geotally.sources import text_files
from geotally.sources.files import scan_text_lines
from tests.conftest import rows_of

CONTENTS = ["", "a", "a\n", "a\r\nb", "é\r\r\nb\n\nc\r", "﻿x\ny", "﻿\ny\r", "﻿", "\n", "\r", "\r\n", "a\rb\rc", "\n\r",
            "\r\n\r", "x" * 50 + "\r\n" + "ü" * 33 + "\r" + "\n" * 7 + "z", "one\rtwo\r\nthree\r\r" * 9, "ab\r" * 40, "ab\r" * 40 + "\n"]


def plain_lines(content):
    mark = 3 if content.startswith("﻿") else 0
    content = content.removeprefix("﻿")
    return [(mark + len(content[:m.start()].encode()), m[1])
            for m in re.finditer(r"([^\r\n]*)(\r\n|\r|\n|\Z)", content) if m.end() > m.start()]


@pytest.fixture
def split_size(spark):
    def set_to(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)

    yield set_to
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("size, longest", [(1 << 27, 64 << 20), (5, 64 << 20), (1 << 27, 12), (7, 12)])
def test_lines_do_not_depend_on_splits(spark, tmp_path, split_size, monkeypatch, size, longest):
    """Also with stretches that are too long to be read as one piece."""
    monkeypatch.setattr(text_files, "LONGEST_PIECE", longest)
    split_size(size)
    (tmp_path / "in").mkdir()
    for i, content in enumerate(CONTENTS):
        (tmp_path / "in" / f"{i} 100%2C.txt").write_bytes(content.encode())
    got = {i: [] for i in range(len(CONTENTS))}
    for r in text_files.read_lines(spark, f"{tmp_path}/in").collect():
        got[int(re.search(r"/(\d+)[^/]*$", r.path)[1])].append((r.line_offset, r.line))
    assert {i: sorted(lines) for i, lines in got.items()} == {i: plain_lines(c) for i, c in enumerate(CONTENTS)}


def test_filters_do_not_change_offsets(spark, tmp_path, split_size):
    split_size(100)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text("".join(f"line {i}\n" for i in range(500)))
    lines = text_files.read_lines(spark, f"{tmp_path}/in")
    assert lines.where("line = 'line 400'").first().line_offset == sum(len(f"line {i}\n") for i in range(400))


def test_written_files_give_the_rows_of_the_scans(spark, small_dir, tmp_path, split_size):
    split_size(20_000)
    read = jobs.text_files_from_path(spark, small_dir, f"{tmp_path}/out")
    assert read.columns == ["file_name", "line_offset", "line"]
    files = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("corpus_files", "photo_files")]
    assert rows_of(read) == sorted(rows_of(scan_text_lines(files[0])) + rows_of(scan_text_lines(files[1])), key=repr)


def test_repeated_deliveries_are_one_file(spark, tmp_path):
    day = dt.datetime(2010, 1, 1)
    files = spark.createDataFrame([("a/b", day, "x\ny")] * 2 + [("a/b", day, "x")], "file_name string, arrived_at timestamp, content string")
    names = text_files.write_files(files, f"{tmp_path}/in")
    assert names.count() == 2 and text_files.read_lines(spark, f"{tmp_path}/in").agg(F.count("*")).first()[0] == 3
