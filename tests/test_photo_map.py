"""The map table: order along the curve, and counts from the files near a view."""

import pytest
from pyspark.sql import functions as F

from geotally.operators import photo_map
from geotally.plans import jobs
from tests import plain_python as ref
from tests.conftest import data_dir


def test_the_curve_visits_every_cell_next_to_the_one_before(spark):
    cells = spark.range(16).crossJoin(spark.range(16).withColumnRenamed("id", "other"))
    place = photo_map.curve_place((F.col("id") + 0.5) * 11.25 - 90, (F.col("other") + 0.5) * 22.5 - 180, bits=4)
    rows = sorted((r.place, r.id, r.other) for r in cells.withColumn("place", place).collect())
    assert [p for p, _, _ in rows] == list(range(256))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_of_every_box(spark, tmp_path, name):
    points = [(r["photo_id"], ref.parse_decimal(r["latitude"]), ref.parse_decimal(r["longitude"])) for r in ref.table(data_dir(name), "photos")]
    points = [p for p in points if None not in p and abs(p[1]) <= 90 and abs(p[2]) <= 180]
    want = {}
    for b in ref.table(data_dir(name), "country_boxes"):
        inside = [p[0] for p in points if b["min_lat"] <= p[1] <= b["max_lat"] and b["min_lon"] <= p[2] <= b["max_lon"]]
        want[b["country_id"]] = (b["country"], len(inside), len(set(inside)))
    got = jobs.photo_map_table_job(spark, data_dir(name), f"{tmp_path}/out")
    assert got.columns == ["country_id", "country", "n_rows", "n_photos"]
    assert {r.country_id: tuple(r)[1:] for r in got.collect()} == want
    stored = spark.read.parquet(f"{tmp_path}/out/points")
    assert stored.count() == len(points) and stored.columns == spark.read.parquet(f"{data_dir(name)}/photos.parquet").columns
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.photo_map_table_job(spark, data_dir(name), f"{tmp_path}/out")


def test_a_small_view_reads_few_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        grid = spark.range(40_000).select(F.col("id").alias("photo_id"), (F.col("id") % 200 * 0.9 - 89.5).alias("latitude"),
                                          (F.floor(F.col("id") / 200) * 1.8 - 179.0).alias("longitude"))
        photo_map.write_map(grid, f"{tmp_path}/map")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    box = spark.createDataFrame([(10.0, 20.0, 30.0, 45.0)], "min_lat double, max_lat double, min_lon double, max_lon double")
    near = photo_map.points_near(spark, f"{tmp_path}/map", box)
    wanted = "latitude BETWEEN 10 AND 20 AND longitude BETWEEN 30 AND 45"
    assert len(near.inputFiles()) <= 8 and near.where(wanted).count() == grid.where(wanted).count() > 0
    nowhere = box.withColumn("min_lon", F.lit(50.0))
    assert photo_map.points_near(spark, f"{tmp_path}/map", nowhere).count() == 0
