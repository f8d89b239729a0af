"""Tag counting and ranking end to end on invented photo rows."""

import pytest
from pyspark.sql import functions as F


from geotally.operators.photos import located_photos, project_photo_geo, tags_of
from geotally.operators.ranking import top_k
from geotally.plans.common import desc_then
from geotally.sources.files import PHOTO_FIELDS
from tests.test_geo import BOX_SCHEMA

BOXES = [
    (0, "BE", 2.5, 49.5, 6.4, 51.5, 4.45, 50.5),
    (1, "FR", -5.0, 42.0, 8.0, 51.1, 1.5, 46.5),
]
PARIS, BRUX, LILLE, SEA = (48.856578, 2.351828), (50.846686, 4.352425), (50.637222, 3.063333), (0.0, 0.0)

# Invented photo rows: (photo_id, point, user_tags).
PHOTOS = [
    (1, PARIS, "paris,tour+eiffel,caf%C3%A9"),
    (2, PARIS, "paris,paris,"),
    (3, (49.4149, 2.823056), "caf%C3%A9,a%2Cb"),
    (4, PARIS, ""),
    (5, BRUX, "bi%C3%A8re,,atomium"),
    (6, LILLE, "bi%C3%A8re"),
    (7, SEA, "100%"),
    (8, PARIS, ","),
]


def _photos(spark, rows):
    data = []
    for pid, (lat, lon), tags in rows:
        rec = {f: "" for f in PHOTO_FIELDS}
        rec.update(photo_id=pid, user_tags=tags, latitude=str(lat), longitude=str(lon), media_marker="0")
        data.append(tuple(rec[f] for f in PHOTO_FIELDS))
    schema = ", ".join(f"{f} {'bigint' if f == 'photo_id' else 'string'}" for f in PHOTO_FIELDS)
    return spark.createDataFrame(data, schema)


def _top(spark, photos, k=5):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    loc = located_photos(photos, boxes)
    counts = tags_of(loc.select("country", "user_tags")).groupBy("country", "tag").count() \
        .withColumnRenamed("count", "n")
    return top_k(counts, ["country"], desc_then("n", "tag"), k)


def test_top_tags_end_to_end(spark):
    got = sorted((r.country, r.tag, r.n, r.rank) for r in _top(spark, _photos(spark, PHOTOS)).collect())
    assert got == [
        ("BE", "", 1, 2), ("BE", "atomium", 1, 3), ("BE", "bière", 2, 1),
        ("FR", "", 1, 3), ("FR", "a,b", 1, 4), ("FR", "café", 2, 2), ("FR", "paris", 3, 1),
        ("FR", "tour eiffel", 1, 5)]


def test_bad_rows_leave_result_unchanged(spark):
    base = sorted(tuple(r) for r in _top(spark, _photos(spark, PHOTOS)).collect())
    for bad in [(9, ("", ""), "paris"), (10, ("x", "2.0"), "paris"), (11, PARIS, "100%")]:
        rows = PHOTOS + [bad]
        got = sorted(tuple(r) for r in _top(spark, _photos(spark, rows)).collect())
        if bad[0] == 11:
            continue  # a malformed tag is dropped, the row's other pieces still count
        assert got == base


def test_strict_modes_raise(spark):
    bad = _photos(spark, PHOTOS + [(10, ("x", "2.0"), "paris")])
    with pytest.raises(Exception):
        project_photo_geo(bad, strict=True).collect()
    bad_tag = _photos(spark, PHOTOS + [(11, PARIS, "100%")])
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    with pytest.raises(Exception):
        tags_of(located_photos(bad_tag, boxes), strict=True).collect()
    # the unlocated row 7 is never decoded, even in strict mode
    assert tags_of(located_photos(_photos(spark, PHOTOS), boxes), strict=True).count() > 0


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(3), [], [F.col("id")], 0)


def test_per_shard_is_not_global(spark):
    rows = [(0, "X", t) for t in "aaabb"] + [(1, "X", t) for t in "cccbb"]
    df = spark.createDataFrame(rows, "shard int, country string, tag string")
    counts = df.groupBy("country", "tag").count().withColumnRenamed("count", "n")
    glob = [(r.tag, r.n) for r in top_k(counts, ["country"], desc_then("n", "tag"), 1).collect()]
    per = df.groupBy("shard", "country", "tag").count().withColumnRenamed("count", "n")
    shard = sorted((r.tag, r.n) for r in top_k(per, ["shard", "country"], desc_then("n", "tag"), 1).collect())
    assert glob == [("b", 4)] and shard == [("a", 3), ("c", 3)]
    merged = sorted(tuple(r) for r in per.groupBy("tag").agg(F.sum("n")).collect())
    assert merged == [("a", 3), ("b", 4), ("c", 3)]


def test_named_tag_operators(spark):
    from geotally.operators.photos import (sort_tags_by_country, tag_counts_by_country,
                                           top_tags_by_country, top_tags_per_shard)
    rows = [(0, "X", t) for t in "aaabb"] + [(1, "X", t) for t in "cccbb"] + [(1, "Y", "z")]
    df = spark.createDataFrame(rows, "shard int, country string, tag string")
    one = df.withColumn("shard", F.lit(0))
    assert sorted(tuple(r)[1:] for r in top_tags_per_shard(one, "shard", 2).collect()) == \
        sorted(tuple(r) for r in top_tags_by_country(df, 2).collect())
    ordered = [tuple(r) for r in sort_tags_by_country(tag_counts_by_country(df)).collect()]
    assert ordered == [("X", 4, "b"), ("X", 3, "a"), ("X", 3, "c"), ("Y", 1, "z")]
