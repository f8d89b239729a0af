"""Jobs that write an index or split files: what they return and what they write."""

import glob
import os
import tempfile
from collections import Counter

import pytest

from geotally.operators.set_join import similar_sets
from geotally.plans import jobs
from geotally.plans.jobs import photo_file_tags
from geotally.sources.files import scan_text_lines
from tests.conftest import data_dir


def _texts(folder):
    return [open(f, encoding="utf-8", newline="\n").read() for f in sorted(glob.glob(f"{folder}/part-*"))]


def test_country_split(spark):
    d, out = data_dir("odd"), os.path.join(tempfile.mkdtemp(), "split")
    rows = jobs.photo_country_split_job(spark, d, out).collect()
    lines = scan_text_lines(spark.read.parquet(f"{d}/photo_files.parquet")).where("line != ''").collect()
    assert Counter((r.file_name, r.line_offset, r.line) for r in rows) == Counter(map(tuple, lines))
    tagged = {r.country for r in photo_file_tags(spark, d).select("country").distinct().collect()}
    assert tagged <= {r.country for r in rows}

    written = Counter()
    for folder in os.listdir(out):
        if folder.startswith("country="):
            country = folder.removeprefix("country=")
            for text in _texts(f"{out}/{folder}"):
                written.update((None if country.startswith("__") else country, line) for line in text.split("\n")[:-1])
    assert written == Counter((r.country, r.line) for r in rows)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.photo_country_split_job(spark, d, out)


def test_similar_sets_equal_all_pairs(spark):
    import random

    draw = random.Random(3)
    sets = {}
    for i in range(120):
        near = set(sets[draw.randrange(i)]) if i > 20 else set(draw.sample(range(90), draw.randint(1, 25)))
        sets[i] = near ^ set(draw.sample(range(90), draw.randint(0, 3))) or {0}
    rows = [(f"{i:03d}", str(m)) for i, s in sets.items() for m in s]
    want = {(f"{a:03d}", f"{b:03d}"): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    got = similar_sets(spark.createDataFrame(rows + rows[:40], "id string, member string"), 0.8).collect()
    assert len(got) == len(want) > 20
    assert {(r.id_a, r.id_b): (r.n_shared, r.jaccard) for r in got} == want
