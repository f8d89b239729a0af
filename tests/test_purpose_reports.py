"""Reports whose output is defined by purpose: hotspots, embeddings and
recommendations, on a small table folder built by the test."""

import random

import pytest

from geotally.plans import graph_reports
from geotally.sources.files import PHOTO_FIELDS

BOX_SCHEMA = ("country_id bigint, country string, min_lon double, min_lat double, max_lon double, "
              "max_lat double, centre_lon double, centre_lat double")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up photos: two dense blobs and scattered points in one box,
    users with overlapping tag habits."""
    rng = random.Random(3)
    rows, pid = [], 0

    def add(lat, lon, user, tags):
        nonlocal pid
        pid += 1
        rec = {f: "" for f in PHOTO_FIELDS}
        rec.update(photo_id=pid, user_nsid=user, latitude=f"{lat:.6f}", longitude=f"{lon:.6f}",
                   user_tags=tags, media_marker="0", date_uploaded="1300000000")
        rows.append(tuple(rec[f] for f in PHOTO_FIELDS))

    for _ in range(40):
        add(10.0 + rng.uniform(0, 0.004), 20.0 + rng.uniform(0, 0.004), f"u{rng.randint(0, 5)}",
            "beach,sea,sun")
    for _ in range(30):
        add(12.5 + rng.uniform(0, 0.004), 21.5 + rng.uniform(0, 0.004), f"u{rng.randint(3, 9)}",
            "mountain,snow,sun")
    for i in range(20):
        add(9.05 + i * 0.2, 19.05 + i * 0.2, f"u{i % 10}", "city,street")
    schema = ", ".join(f"{f} {'bigint' if f == 'photo_id' else 'string'}" for f in PHOTO_FIELDS)
    d = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, schema).write.parquet(f"{d}/photos.parquet")
    spark.createDataFrame([(0, "AA", 15.0, 5.0, 30.0, 15.0, 22.5, 10.0)], BOX_SCHEMA) \
        .write.parquet(f"{d}/country_boxes.parquet")
    return d


def test_location_clusters_find_the_blobs(spark, tables):
    got = sorted((r.n_photos, round(r.centre_lat), round(r.centre_lon))
                 for r in graph_reports.photo_location_clusters(spark, tables).collect())
    assert got == [(30, 13, 22), (40, 10, 20)]
