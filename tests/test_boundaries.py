"""Values at the edges of the parsing rules, repeated files and sorted output.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotally.functions import parse, text
from geotally.plans import jobs
from tests.conftest import data_dir


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\u0085", " "])
def test_final_line_breaks_are_not_ignored(spark, end):
    assert one(spark, f"12.5{end}", parse.parse_decimal) is None
    assert one(spark, f"100{end}", parse.upload_seconds) is None
    assert one(spark, f"2010-01-02 03:04:05{end}", parse.taken_time) is None
    assert one(spark, f"a,,{end}", text.split_tags) == ["a", "", end]


def test_unicode_breaks_are_part_of_words(spark):
    assert one(spark, "one two \u0085", text.split_words) == ["one", "two", "\u0085"]
    assert one(spark, "one two \n", text.split_words) == ["one", "two"]


def test_times_out_of_range_and_fractions(spark):
    for value in ("999999999999999999", "-999999999999999999", "9" * 30):
        assert one(spark, value, parse.upload_time) is None and one(spark, value, parse.upload_day) is None
    assert one(spark, "86400", parse.upload_day) == dt.date(1970, 1, 2)
    cut = one(spark, "2010-01-02 04:05:06.9999999", lambda c: parse.taken_time(c).cast("string"))
    assert cut == "2010-01-02 04:05:06.999999"


def test_sorted_counts_are_files_of_disjoint_countries(spark, tmp_path):
    out = f"{tmp_path}/out"
    full = {(r.country, r.n, r.tag) for r in jobs.sorted_tag_counts_job(spark, data_dir("sf0.001"), out).collect()}
    seen, written = set(), []
    for part in sorted((tmp_path / "out" / "sorted").glob("part-*")):
        rows = [line.split("\t", 2) for line in part.read_text(encoding="utf-8").split("\n")[:-1]]
        keys = [(c, -int(n), t.encode()) for c, n, t in rows]
        countries = {c for c, _, _ in rows}
        assert keys == sorted(keys) and not countries & seen
        seen |= countries
        written += [(c, int(n), t) for c, n, t in rows]
    assert set(written) == full and len(written) == len(full)
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.sorted_tag_counts_job(spark, data_dir("sf0.001"), out)
