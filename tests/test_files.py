"""Line scans with byte offsets, the photo TSV scan, and the text sinks."""

import datetime as dt
import os
import tempfile

import pytest

from geotally.sources.files import file_lines, scan_photo_tsv, scan_text_lines
from geotally.sources.sinks import write_kv_text, write_sharded_text

T0 = dt.datetime(2014, 1, 1)


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, content string")


def _python_lines(content: str):
    """Plain-Python line split with UTF-8 offsets."""
    base = 0
    if content.startswith("\ufeff"):
        content, base = content[1:], 3
    out, i, start = [], 0, 0
    while i < len(content):
        c = content[i]
        if c in "\r\n":
            out.append((start, content[start:i]))
            i += 2 if content[i:i + 2] == "\r\n" else 1
            start = i
        else:
            i += 1
    if start < len(content):
        out.append((start, content[start:]))
    return [(base + len(content[:s].encode("utf-8")), line) for s, line in out]


CONTENTS = {
    "lf.txt": "a b\n\nc é\n",
    "crlf.txt": "\ufeffone\r\ntwo\r\n\r\nthree",
    "cr.txt": "x\ry\r",
    "empty.txt": "",
    "blank.txt": "\n",
    "ws.txt": "  \t\néé\rz",
}


def test_scan_text_lines_offsets(spark):
    df = _files(spark, [(k, T0, v) for k, v in CONTENTS.items()] + [("lf.txt", T0, CONTENTS["lf.txt"])])
    got = sorted(tuple(r) for r in scan_text_lines(df).collect())
    want = sorted((k, o, line) for k, v in CONTENTS.items() for o, line in _python_lines(v))
    assert got == want


def test_same_name_different_rows_are_separate_files(spark):
    df = _files(spark, [("f", T0, "a\n"), ("f", T0 + dt.timedelta(days=1), "a\n")])
    assert file_lines(df).count() == 2


def test_scan_photo_tsv(spark):
    line23 = "\t".join(str(i) for i in range(23))
    content = "\n".join([line23, "a\tb\tc", "", line23 + "\textra", "\t" * 22]) + "\n"
    rows = scan_photo_tsv(_files(spark, [("p.tsv", T0, content)])).orderBy("line_offset").collect()
    assert [r.n_fields for r in rows] == [23, 3, 1, 24, 23]
    assert rows[0].media_marker == "22" and rows[1].user_nsid == "b" and rows[1].latitude is None
    assert rows[2].photo_id == "" and rows[4].media_marker == ""
    assert rows[3].media_marker == "22"


def test_sinks(spark):
    base = tempfile.mkdtemp(prefix="geotally-sink-")
    df = spark.createDataFrame([(f"w{i:03d}", i) for i in range(50)] + [("", 7), ("é", 1), ("Z", 2)],
                               "word string, n bigint")
    one = os.path.join(base, "one")
    write_kv_text(df, ["word", "n"], one)
    parts = [p for p in os.listdir(one) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(one, parts[0]), encoding="utf-8").read().split("\n")[:-1]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8")) and len(lines) == 53
    assert "\t7" in lines[0]
    with pytest.raises(Exception):
        write_kv_text(df, ["word", "n"], one)
    three = os.path.join(base, "three")
    write_sharded_text(df, ["word", "n"], three, key="word", n=3)
    seen = []
    for p in sorted(x for x in os.listdir(three) if x.startswith("part-")):
        ks = [line.split("\t")[0] for line in open(os.path.join(three, p), encoding="utf-8").read().split("\n")[:-1]]
        assert ks == sorted(ks, key=lambda s: s.encode("utf-8"))
        seen.extend(ks)
    assert sorted(seen) == sorted(r.word for r in df.collect())
