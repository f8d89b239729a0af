"""Great-circle proximity joins between two point tables.

Points are placed on the unit sphere and bucketed into cubes whose side is
the chord of the search radius.  Two points within the radius differ by at
most that chord on each axis, so they lie in the same or a neighbouring
cube: the target side is copied into its 27 neighbour cubes and the points
join it on their own cube, an equi-join that needs no pole or date-line
special case and never compares points far apart.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0088
# Targets are broadcast only up to this many rows (after the 27-fold copy).
BROADCAST_ROW_LIMIT = 2_000_000
CUBE = ["_cx", "_cy", "_cz"]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km: 2R asin(sqrt(hav(dlat) + cos cos hav(dlon)))."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cube_side(radius_km: float) -> float:
    chord = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    return chord * 1.001


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    xyz = [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]
    return [F.floor(c / F.lit(side)).cast("long") for c in xyz]


def _copied(targets: DataFrame, side: float, t_lat: str, t_lon: str) -> DataFrame:
    """``targets`` once for its own cube and each of the 26 around it: ``_cx``, ``_cy``, ``_cz``."""
    near = [F.explode(F.array(*[cube + shift for shift in (-1, 0, 1)])).alias(name)
            for cube, name in zip(_cube(F.col(t_lat), F.col(t_lon), side), CUBE)]
    for column in near:  # one generator in each projection
        targets = targets.select("*", column)
    return targets


def within_radius(points: DataFrame, targets: DataFrame, radius_km: float,
                  lat: str = "lat", lon: str = "lon", t_id: str = "landmark_id",
                  t_lat: str = "t_lat", t_lon: str = "t_lon", same: tuple[str, ...] = ()) -> DataFrame:
    """Every (point row, target) at great-circle distance <= ``radius_km``
    that agrees in the columns ``same``: the point's columns plus ``t_id`` and
    ``distance_km``.  Both sides must hold valid points only."""
    side = _cube_side(radius_km)
    copies = _copied(targets.select(*same, t_id, t_lat, t_lon), side, t_lat, t_lon)
    if targets.count() * 27 <= BROADCAST_ROW_LIMIT:
        copies = F.broadcast(copies)
    keyed = points.withColumns(dict(zip(CUBE, _cube(F.col(lat), F.col(lon), side))))
    joined = keyed.join(copies, [*same, *CUBE])
    dist = haversine_km(F.col(lat), F.col(lon), F.col(t_lat), F.col(t_lon))
    return (joined.withColumn("distance_km", dist).where(F.col("distance_km") <= radius_km)
                  .select(*points.columns, t_id, "distance_km"))


def nearest_within(points: DataFrame, targets: DataFrame, radius_km: float, keys: list[str],
                   lat: str = "lat", lon: str = "lon", t_id: str = "landmark_id",
                   t_lat: str = "t_lat", t_lon: str = "t_lon",
                   first_fractions: tuple[float, ...] = (0.125,)) -> DataFrame:
    """(keys..., t_id, distance_km): for each distinct point, the nearest
    target within ``radius_km``, ties to the smaller id.

    The search widens in steps: a point with a target inside the first,
    smaller radius has its nearest target there, since any nearer one is
    inside that radius too; only the rest go on to the next radius.  Where
    points and targets crowd together most points settle in the first step,
    which compares them with targets in a cube 1/8 as wide.

    Targets that fit a broadcast are looked up where the points are; otherwise
    the points are joined and grouped again for each radius."""
    steps = [radius_km * fraction for fraction in (*first_fractions, 1.0)]
    if targets.count() * 27 <= BROADCAST_ROW_LIMIT:
        return _nearest_in_place(points.select(*keys, *{lat, lon} - set(keys)), targets, steps, lat, lon,
                                 t_id, t_lat, t_lon).select(*keys, t_id, "distance_km")
    remaining = points.select(*keys, *{lat, lon} - set(keys))
    found = []
    for radius in steps:
        near = within_radius(remaining, targets, radius, lat=lat, lon=lon, t_id=t_id, t_lat=t_lat, t_lon=t_lon)
        best = near.groupBy(*keys).agg(F.min(F.struct("distance_km", t_id)).alias("_b")) \
            .select(*keys, F.col(f"_b.{t_id}").alias(t_id), F.col("_b.distance_km").alias("distance_km"))
        found.append(best)
        if radius < radius_km:
            remaining = remaining.join(best.select(*keys), keys, "left_anti")
    return reduce(DataFrame.unionByName, found)


def _nearest_in_place(points: DataFrame, targets: DataFrame, steps: list[float], lat: str, lon: str,
                      t_id: str, t_lat: str, t_lon: str) -> DataFrame:
    """``points`` with their nearest target, by lookups in one broadcast table of cubes for each radius."""
    found = points.withColumn("_best", F.lit(None).cast("struct<distance_km:double,id:bigint>"))
    for radius in steps:
        side = _cube_side(radius)
        cubes = (_copied(targets.select(t_id, t_lat, t_lon), side, t_lat, t_lon).groupBy(*CUBE)
                 .agg(F.collect_list(F.struct(F.col(t_id).alias("id"), F.col(t_lat).alias("lat"),
                                              F.col(t_lon).alias("lon"))).alias("_near")))
        # A point that has its target looks nothing up: its cube is null.
        own = {name: F.when(F.col("_best").isNull(), cube)
               for name, cube in zip(CUBE, _cube(F.col(lat), F.col(lon), side))}
        nearest = F.array_min(F.transform("_near", lambda t: F.struct(
            haversine_km(F.col(lat), F.col(lon), t["lat"], t["lon"]).alias("distance_km"), t["id"].alias("id"))))
        found = (found.withColumns(own).join(F.broadcast(cubes), CUBE, "left").withColumn("_new", nearest)
                      .withColumn("_best", F.coalesce("_best", F.when(F.col("_new.distance_km") <= radius, F.col("_new"))))
                      .drop(*CUBE, "_near", "_new"))
    return found.where("_best IS NOT NULL").select(
        *points.columns, F.col("_best.id").alias(t_id), F.col("_best.distance_km").alias("distance_km"))


def nearest_k(points: DataFrame, targets: DataFrame, k: int, lat: str = "lat", lon: str = "lon", t_id: str = "landmark_id",
              t_lat: str = "t_lat", t_lon: str = "t_lon", label: str = "label", first_km: float = 0.1) -> DataFrame:
    """``points`` with ``nearest``: the ``k`` nearest targets at any distance, an
    array of (distance_km, id, label) from near to far, ties by id; all
    targets if there are fewer.  Exactly one row comes out for each point.

    The search widens fourfold until a point has ``k`` targets inside the
    radius, as any nearer one is inside it too.  So a point in a crowded place
    is compared with few targets, and only lonely points look far.  Targets
    that fit a broadcast for all radii together are looked up where the points
    are; otherwise the points still searching are joined with the targets
    around them, gathered by cube, for each radius."""
    radii = [first_km]
    while radii[-1] < math.pi * EARTH_RADIUS_KM:
        radii.append(radii[-1] * 4)
    in_place = targets.count() * 27 * len(radii) <= BROADCAST_ROW_LIMIT
    found = points.withColumn("nearest", F.lit(None).cast("array<struct<distance_km:double,id:bigint,label:string>>"))
    if not in_place:
        ensure_checkpoint_dir(points.sparkSession)
        found = found.checkpoint()
    settled = []
    for radius in radii:
        whole = radius == radii[-1]
        side = _cube_side(min(radius, math.pi * EARTH_RADIUS_KM))
        # A point that has its targets looks nothing up: its cube is null.
        own = {c: F.when(F.col("nearest").isNull(), cube) for c, cube in zip(CUBE, _cube(F.col(lat), F.col(lon), side))}
        found = found.withColumns(own)
        copies = _copied(targets.select(t_id, t_lat, t_lon, label), side, t_lat, t_lon)
        if not in_place:
            copies = copies.join(found.select(*CUBE).distinct(), CUBE, "left_semi")
        target = F.struct(F.col(t_id).alias("id"), F.col(t_lat).alias("lat"), F.col(t_lon).alias("lon"), F.col(label).alias("label"))
        cubes = copies.groupBy(*CUBE).agg(F.collect_list(target).alias("_near"))

        def measured(t: Column) -> Column:
            return F.struct(haversine_km(F.col(lat), F.col(lon), t["lat"], t["lon"]).alias("distance_km"),
                            t["id"].alias("id"), t["label"].alias("label"))

        new = F.filter(F.transform("_near", measured), lambda t: F.lit(whole) | (t["distance_km"] <= radius))
        found = (found.join(F.broadcast(cubes) if in_place else cubes, CUBE, "left")
                      .withColumn("_new", F.slice(F.array_sort(new), 1, k))
                      .withColumn("nearest", F.coalesce("nearest", F.when(F.lit(whole) | (F.size("_new") == k), F.col("_new"))))
                      .drop(*CUBE, "_near", "_new"))
        if not in_place:
            found = found.checkpoint()
            settled.append(found.where("nearest IS NOT NULL"))
            found = found.where("nearest IS NULL")
            if found.isEmpty():
                break
    out = reduce(DataFrame.unionByName, settled, found)
    return out.select(*points.columns, F.coalesce("nearest", F.array()).alias("nearest"))
