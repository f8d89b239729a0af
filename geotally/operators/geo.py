"""Country assignment from bounding boxes, as a broadcast grid join.

A point belongs to every box that contains it, all four edges inclusive.
Its *likely country* is the containing box whose stored centre is nearest in
planar degrees, ties to the smaller ``country_id``; a point in no box, or with
a missing or NaN coordinate, gets NULL.  Boxes with ``min > max`` on an axis
contain nothing.

A plain range join plans as a nested loop over every (point, box) pair.
Instead the boxes are cut into a grid of ``cell_deg`` degree cells: each cell
holds the few boxes that touch it, the cell index is broadcast, and each point
is joined on its own cell.  The points are never shuffled, and the exact
containment and distance tests run on the handful of candidates in the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX_COLUMNS = ["country_id", "country", "min_lon", "min_lat", "max_lon", "max_lat",
               "centre_lon", "centre_lat"]

# The box dimension and its cell index are broadcast only below this many
# rows; above it the join falls back to a shuffled equi-join on the cell,
# which adaptive execution splits when one cell is crowded.
BROADCAST_ROW_LIMIT = 200_000
DEFAULT_CELL_DEG = 5.0


def _cell(c: Column, cell_deg: float) -> Column:
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(1e7)),
                  F.floor(c / F.lit(cell_deg))).cast("int")


def box_cells(boxes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (cell, box) for every non-inverted box."""
    usable = boxes.where((F.col("min_lon") <= F.col("max_lon"))
                         & (F.col("min_lat") <= F.col("max_lat")))
    return (usable
            .withColumn("cell_lat", F.explode(F.sequence(_cell(F.col("min_lat"), cell_deg),
                                                         _cell(F.col("max_lat"), cell_deg))))
            .withColumn("cell_lon", F.explode(F.sequence(_cell(F.col("min_lon"), cell_deg),
                                                         _cell(F.col("max_lon"), cell_deg)))))


def _maybe_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_ROW_LIMIT else df


def cell_index(boxes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """(cell_lat, cell_lon, boxes): the boxes touching each grid cell.  Small:
    its size depends on the box dimension only, never on the points."""
    box = F.struct(*[F.col(c) for c in BOX_COLUMNS])
    idx = (box_cells(boxes.select(*BOX_COLUMNS), cell_deg)
           .groupBy("cell_lat", "cell_lon").agg(F.collect_list(box).alias("_boxes")))
    return idx


def _containing(lat: Column, lon: Column) -> Column:
    return F.filter(F.col("_boxes"), lambda b: (b["min_lat"] <= lat) & (lat <= b["max_lat"])
                    & (b["min_lon"] <= lon) & (lon <= b["max_lon"]))


def _distance(b: Column, lat: Column, lon: Column) -> Column:
    dlat = b["centre_lat"] - lat
    dlon = b["centre_lon"] - lon
    return F.sqrt(dlat * dlat + dlon * dlon)


def _join_cells(points: DataFrame, boxes: DataFrame, lat: str, lon: str,
                cell_deg: float, how: str) -> DataFrame:
    idx = cell_index(boxes, cell_deg)
    n_cells = idx.count()
    keyed = (points.withColumn("_cell_lat", _cell(F.col(lat), cell_deg))
                   .withColumn("_cell_lon", _cell(F.col(lon), cell_deg)))
    joined = keyed.join(_maybe_broadcast(idx, n_cells),
                        (F.col("_cell_lat") == idx["cell_lat"])
                        & (F.col("_cell_lon") == idx["cell_lon"]), how)
    return joined.drop("_cell_lat", "_cell_lon", "cell_lat", "cell_lon")


def with_containing(points: DataFrame, boxes: DataFrame, lat: str = "latitude",
                    lon: str = "longitude", cell_deg: float = DEFAULT_CELL_DEG,
                    how: str = "left") -> DataFrame:
    """Add ``containing``: the boxes holding each point, as an array of
    ``struct(distance, country_id, country)``; empty or NULL when none."""
    joined = _join_cells(points, boxes, lat, lon, cell_deg, how)
    la, lo = F.col(lat), F.col(lon)
    containing = F.transform(
        _containing(la, lo),
        lambda b: F.struct(_distance(b, la, lo).alias("distance"),
                           b["country_id"].alias("country_id"), b["country"].alias("country")))
    return joined.select(*points.columns, containing.alias("containing"))


def assign_country(points: DataFrame, boxes: DataFrame, lat: str = "latitude",
                   lon: str = "longitude", cell_deg: float = DEFAULT_CELL_DEG,
                   with_distance: bool = False, keep_containing: bool = False) -> DataFrame:
    """Add ``country_id`` and ``country`` (and ``distance`` if asked) to every
    row of ``points``: exactly one row out per row in.  The nearest centre
    wins; an exact tie goes to the smaller ``country_id``."""
    out = with_containing(points, boxes, lat, lon, cell_deg).withColumn(
        "_best", F.array_min("containing"))
    extra = [F.col("_best.distance").alias("distance")] if with_distance else []
    extra += ["containing"] if keep_containing else []
    return out.select(*points.columns, F.col("_best.country_id").alias("country_id"),
                      F.col("_best.country").alias("country"), *extra)


def point_in_box_pairs(points: DataFrame, boxes: DataFrame, lat: str = "latitude",
                       lon: str = "longitude", cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (point row, containing box): the point's columns plus
    ``country_id``, ``country`` and ``distance`` to the box centre."""
    inner = with_containing(points, boxes, lat, lon, cell_deg, how="inner")
    return (inner.select(*points.columns, F.explode("containing").alias("_b"))
                 .select(*points.columns, "_b.country_id", "_b.country", "_b.distance"))


def lookup_country_codes(df: DataFrame, boxes: DataFrame, code: str = "country_hint",
                         columns: tuple[str, ...] = ("country_id", "centre_lat", "centre_lon")
                         ) -> DataFrame:
    """Resolve a column of codes to box dimension columns, exact string match;
    unknown or NULL codes give NULLs.  One row out per row in, as codes are
    unique in the dimension."""
    dim = boxes.select(F.col("country").alias("_code"), *columns)
    n = boxes.count()
    joined = df.join(_maybe_broadcast(dim, n), F.col(code) == F.col("_code"), "left")
    return joined.drop("_code")


def check_boxes(boxes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Flag each box: inverted, single point, centre inside, centre at the
    midpoint (within 0.00001 degrees), and the number of other boxes sharing
    at least one point with it, edges included.  Overlapping pairs are found
    through the shared grid cells, never by comparing every pair."""
    cells = box_cells(boxes.select(*BOX_COLUMNS), cell_deg)
    a = cells.select(*[F.col(c).alias("a_" + c) for c in BOX_COLUMNS], "cell_lat", "cell_lon")
    b = cells.select(*[F.col(c).alias("b_" + c) for c in BOX_COLUMNS], "cell_lat", "cell_lon")
    pairs = (a.join(b, ["cell_lat", "cell_lon"])
              .where((F.col("a_country_id") != F.col("b_country_id"))
                     & (F.col("a_min_lon") <= F.col("b_max_lon"))
                     & (F.col("b_min_lon") <= F.col("a_max_lon"))
                     & (F.col("a_min_lat") <= F.col("b_max_lat"))
                     & (F.col("b_min_lat") <= F.col("a_max_lat")))
              .select(F.col("a_country_id").alias("country_id"), "b_country_id").distinct()
              .groupBy("country_id").agg(F.count("*").cast("int").alias("n_overlaps")))
    mid_lon = (F.col("min_lon") + F.col("max_lon")) / 2
    mid_lat = (F.col("min_lat") + F.col("max_lat")) / 2
    flags = boxes.select(
        "country_id", "country",
        ((F.col("min_lon") > F.col("max_lon")) | (F.col("min_lat") > F.col("max_lat"))).alias("is_inverted"),
        ((F.col("min_lon") == F.col("max_lon")) & (F.col("min_lat") == F.col("max_lat"))).alias("is_point"),
        (F.col("centre_lon").between(F.col("min_lon"), F.col("max_lon"))
         & F.col("centre_lat").between(F.col("min_lat"), F.col("max_lat"))).alias("centre_inside"),
        ((F.abs(F.col("centre_lon") - mid_lon) <= 0.00001)
         & (F.abs(F.col("centre_lat") - mid_lat) <= 0.00001)).alias("centre_is_midpoint"))
    return (flags.join(pairs, "country_id", "left")
                 .withColumn("n_overlaps", F.coalesce("n_overlaps", F.lit(0)).cast("int")))
