"""A table of points in which a map view reads only the files near it.

Points are ordered along a Hilbert curve, which keeps neighbours together in
both directions, and cut into files by ranges of that order.  Each file then
covers a small rectangle.  The rectangles are kept in a small table of their
own, and a view reads the files whose rectangle it meets.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.geo import point_in_box_pairs

#: Bits of each coordinate on the curve: steps of about a metre.
CURVE_BITS = 25


def curve_place(lat: Column, lon: Column, bits: int = CURVE_BITS) -> Column:
    """The position of a point on a Hilbert curve over latitude and longitude."""
    top = (1 << bits) - 1

    def step(value: Column, low: float, span: float) -> Column:
        return F.least(F.floor((value - low) / span * (top + 1)), F.lit(top)).cast("long")

    def descend(state: Column, bit: Column) -> Column:
        right = F.getbit(state["x"], bit).cast("long")
        upper = F.getbit(state["y"], bit).cast("long")
        quarter = F.when(right == 1, 3 - upper).otherwise(upper)
        # The lower quarters hold the curve turned over, the right one also mirrored.
        x, y = (F.when((upper == 0) & (right == 1), top - state[c]).otherwise(state[c]) for c in "xy")
        return F.struct((state["place"] * 4 + quarter).alias("place"), F.when(upper == 0, y).otherwise(x).alias("x"),
                        F.when(upper == 0, x).otherwise(y).alias("y"))

    start = F.struct(F.lit(0).cast("long").alias("place"), step(lon, -180.0, 360.0).alias("x"), step(lat, -90.0, 180.0).alias("y"))
    return F.aggregate(F.array(*[F.lit(b) for b in reversed(range(bits))]), start, descend, lambda state: state["place"])


def write_map(points: DataFrame, folder: str, key: str = "photo_id") -> None:
    """Writes ``points`` (with ``latitude`` and ``longitude``) to ``folder/points``
    and the rectangle of each file to ``folder/files``.  Fails if they exist.

    Points at one place are ordered by ``key``, so that a crowded place is
    spread over files like any other."""
    place = curve_place(F.col("latitude"), F.col("longitude"))
    (points.withColumn("_place", place).repartitionByRange("_place", key).sortWithinPartitions("_place", key)
           .drop("_place").write.mode("errorifexists").parquet(f"{folder}/points"))
    stored = points.sparkSession.read.schema(points.schema).parquet(f"{folder}/points")
    (stored.groupBy(F.col("_metadata.file_path").alias("file"))
           .agg(*(f(c).alias(f"{name}_{c}") for c in ("latitude", "longitude") for name, f in (("min", F.min), ("max", F.max))))
           .write.mode("errorifexists").parquet(f"{folder}/files"))


def points_near(spark: SparkSession, folder: str, boxes: DataFrame) -> DataFrame:
    """The points of all files that can hold a point of ``boxes`` (min_lat,
    max_lat, min_lon, max_lon); no other file is read."""
    meets = ((F.col("min_latitude") <= F.col("max_lat")) & (F.col("max_latitude") >= F.col("min_lat"))
             & (F.col("min_longitude") <= F.col("max_lon")) & (F.col("max_longitude") >= F.col("min_lon"))
             & (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))
    files = spark.read.parquet(f"{folder}/files").join(boxes, meets, "left_semi").select("file")
    schema = spark.read.parquet(f"{folder}/points").schema
    names = [unquote(name) for name, in files.toLocalIterator()]  # names only
    return spark.read.schema(schema).parquet(*names) if names else spark.createDataFrame([], schema)


def count_in_boxes(spark: SparkSession, folder: str, boxes: DataFrame, key: str = "photo_id") -> DataFrame:
    """(country_id, country, n_rows, n_photos) for each of ``boxes``: its points and their distinct keys."""
    inside = point_in_box_pairs(points_near(spark, folder, boxes).select(key, "latitude", "longitude"), boxes)
    # First by key, so that a box with most points is no single task's work.
    counts = (inside.groupBy("country_id", key).agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("country_id").agg(F.sum("n").alias("n_rows"), F.count(key).alias("n_photos")))
    return boxes.select("country_id", "country").join(counts, "country_id", "left").select(
        "country_id", "country", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_photos")))
