"""Country assignment from boxes, checked against brute force."""

import math

import pytest

from geotally.operators.geo import assign_country, check_boxes, lookup_country_codes, point_in_box_pairs
from tests.conftest import data_dir

BOX_SCHEMA = ("country_id bigint, country string, min_lon double, min_lat double, max_lon double, "
              "max_lat double, centre_lon double, centre_lat double")

# Invented boxes: overlapping pairs, a box inside another, an inverted box,
# a single-point box and two boxes sharing a centre.
BOXES = [
    (0, "AA", 0.0, 40.0, 10.0, 50.0, 5.0, 45.0),
    (1, "BB", 4.0, 44.0, 6.0, 46.0, 5.0, 45.0),       # inside AA, same centre
    (2, "CC", 8.0, 48.0, 20.0, 55.0, 14.0, 51.5),
    (3, "DD", 30.0, 10.0, 20.0, 20.0, 25.0, 15.0),    # inverted: contains nothing
    (4, "EE", 12.45, 41.9, 12.45, 41.9, 12.45, 41.9),  # a single point
    (5, "FF", 10.0, 40.0, 15.0, 45.0, 11.0, 44.0),    # shares the edge lon = 10 with AA
]

POINTS = [
    (1, 45.0, 5.0),        # AA and BB tie on distance: the smaller id wins
    (2, 49.0, 9.0),        # AA and CC
    (3, 15.0, 25.0),       # only the inverted box
    (4, 41.9, 12.45),      # the point box and FF
    (5, 42.0, 10.0),       # on the shared edge of AA and FF
    (6, None, 5.0),
    (7, float("nan"), 5.0),
    (8, 0.0, 0.0),
    (9, 95.0, 5.0),
]


def _brute(points, boxes):
    out = {}
    for pid, lat, lon in points:
        best = None
        for cid, c, x0, y0, x1, y1, cx, cy in boxes:
            if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
                continue
            if y0 <= lat <= y1 and x0 <= lon <= x1:
                d = math.sqrt((cy - lat) ** 2 + (cx - lon) ** 2)
                if best is None or (d, cid) < best[:2]:
                    best = (d, cid, c)
        out[pid] = best[2] if best else None
    return out


def test_assign_country_small(spark):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    pts = spark.createDataFrame(POINTS, "id long, latitude double, longitude double")
    got = {r.id: r.country for r in assign_country(pts, boxes).collect()}
    assert got == _brute(POINTS, BOXES)
    assert got[1] == "AA" and got[3] is None and got[4] == "EE" and got[5] == "FF"


def test_point_in_box_pairs_small(spark):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    pts = spark.createDataFrame(POINTS, "id long, latitude double, longitude double")
    got = sorted((r.id, r.country) for r in point_in_box_pairs(pts, boxes).collect())
    want = sorted((pid, c) for pid, lat, lon in POINTS for _, c, x0, y0, x1, y1, _, _ in BOXES
                  if lat is not None and not math.isnan(lat) and y0 <= lat <= y1 and x0 <= lon <= x1)
    assert got == want


def test_assign_matches_brute_force_on_tables(spark):
    for name in ("sf0.01", "odd"):
        d = data_dir(name)
        boxes = spark.read.parquet(f"{d}/country_boxes.parquet")
        lm = spark.read.parquet(f"{d}/landmarks.parquet").select("landmark_id", "latitude", "longitude")
        box_rows = [tuple(r) for r in boxes.select("country_id", "country", "min_lon", "min_lat", "max_lon",
                                                   "max_lat", "centre_lon", "centre_lat").collect()]
        pts = [tuple(r) for r in lm.collect()]
        got = {r.landmark_id: r.country for r in assign_country(lm, boxes).collect()}
        assert got == _brute(pts, box_rows)
        # one row out per row in
        assert assign_country(lm, boxes).count() == lm.count()


def test_check_boxes(spark):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    got = {r.country: r for r in check_boxes(boxes).collect()}
    assert got["DD"].is_inverted and got["DD"].n_overlaps == 0
    assert got["EE"].is_point and got["EE"].n_overlaps == 1   # inside FF only
    assert got["AA"].n_overlaps == 3                        # BB, CC, FF (shared edge)
    assert got["BB"].centre_is_midpoint and got["AA"].centre_inside
    assert not got["FF"].centre_is_midpoint


def test_lookup_codes(spark):
    boxes = spark.createDataFrame(BOXES, BOX_SCHEMA)
    df = spark.createDataFrame([(1, "AA"), (2, "aa"), (3, " AA"), (4, None), (5, "ZZ")],
                               "id long, country_hint string")
    got = {r.id: r.country_id for r in lookup_country_codes(df, boxes).collect()}
    assert got == {1: 0, 2: None, 3: None, 4: None, 5: None}


def test_boxes_from_csv_round_trip(spark, tmp_path):
    from geotally.sources.boxes import read_boxes_csv

    path = tmp_path / "boxes.csv"
    lines = ["country_id,country,min_lon,min_lat,max_lon,max_lat,centre_lon,centre_lat"]
    lines += [",".join(str(v) for v in b) for b in BOXES]
    path.write_text("\n".join(lines) + "\n")
    boxes = read_boxes_csv(spark, str(path))
    assert [tuple(r) for r in boxes.orderBy("country_id").collect()] == [tuple(b) for b in BOXES]
    pts = spark.createDataFrame(POINTS, "id long, latitude double, longitude double")
    got = {r.id: r.country for r in assign_country(pts, boxes).collect()}
    assert got == _brute(POINTS, BOXES)


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_nearest_within_matches_brute_force(spark, monkeypatch, broadcast_rows):
    import random

    from geotally.operators import nearby
    from geotally.operators.nearby import nearest_within

    monkeypatch.setattr(nearby, "BROADCAST_ROW_LIMIT", broadcast_rows)

    rng = random.Random(11)
    targets = [(i, 48.0 + rng.uniform(-0.01, 0.01), 2.0 + rng.uniform(-0.01, 0.01)) for i in range(60)]
    targets += [(100, 48.5, 2.5), (101, 48.5, 2.5)]          # an exact tie: the smaller id wins
    points = [(i, 48.0 + rng.uniform(-0.02, 0.02), 2.0 + rng.uniform(-0.02, 0.02)) for i in range(200)]
    points += [(500, 48.5, 2.5 + 0.005), (501, 10.0, 10.0)]  # resolved by the wider step / none

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))

    want = {}
    for pid, la, lo in points:
        cands = [(hav(la, lo, tl, tn), tid) for tid, tl, tn in targets]
        cands = [c for c in cands if c[0] <= 1.0]
        if cands:
            want[pid] = min(cands)[1]
    pts = spark.createDataFrame(points, "pid long, lat double, lon double")
    tgs = spark.createDataFrame(targets, "landmark_id long, t_lat double, t_lon double")
    got = {r.pid: r.landmark_id for r in nearest_within(pts, tgs, 1.0, keys=["pid"]).collect()}
    assert got == want
    assert got[500] == 100 and 501 not in got

