"""Groups of touching grid cells.

The map is cut into tiles of a fixed number of cells.  Cells that touch inside a
tile are joined in one task, which holds at most one tile; only the groups on
both sides of a tile's border are then joined over the network.  The rounds of
that join grow with the tiles that a group spans, not with its cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.graph import connected_components
from geotally.sources.sinks import stored

#: Cells along each side of a tile, so a task holds at most the square of it.
TILE = 100
_AROUND = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)]


def _groups(cells: set[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(cy, cx, gy, gx): each cell with the smallest cell it is connected to."""
    left = set(cells)
    for first in sorted(cells):
        if first not in left:
            continue
        left.remove(first)
        reached = [first]
        for cy, cx in reached:
            yield cy, cx, *first
            near = [c for c in ((cy + dy, cx + dx) for dy, dx in _AROUND) if c in left]
            left.difference_update(near)
            reached.extend(near)


def _tile_groups(tile: pd.DataFrame) -> pd.DataFrame:
    found = pd.DataFrame(_groups(set(zip(tile["cy"], tile["cx"]))), columns=["cy", "cx", "gy", "gx"])
    found.insert(0, "area", tile["area"].iloc[0])
    return found


def touching_cells(cells: DataFrame) -> DataFrame:
    """(area, cy, cx, cluster): the distinct grid ``cells`` (area, cy, cx) with
    the cluster of cells of their area that touch, corners included.  A cluster
    is named after its smallest cell."""
    def tile(c: str):
        return F.floor(F.col(c) / TILE)

    spark = cells.sparkSession
    grouped = cells.groupBy("area", tile("cy").alias("ty"), tile("cx").alias("tx")).applyInPandas(
        _tile_groups, "area string, cy long, cx long, gy long, gx long")
    name = F.format_string("%s/%012d/%012d", "area", F.col("gy") + 10**9, F.col("gx") + 10**9)
    parts = stored(grouped.select("area", "cy", "cx", name.alias("part")), "hotspots")

    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _AROUND if (dy, dx) > (0, 0)])
    across = (parts.select("area", F.col("part").alias("a"), tile("cy").alias("ty"), tile("cx").alias("tx"),
                           "cy", "cx", F.explode(offsets).alias("o"))
                   .select("area", "a", "ty", "tx", (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cx") + F.col("o.dx")).alias("cx"))
                   .where((tile("cy") != F.col("ty")) | (tile("cx") != F.col("tx"))))
    edges = stored(across.join(parts.withColumnRenamed("part", "b"), ["area", "cy", "cx"]).select("a", "b").distinct(), "hotspots")
    # Groups that touch no other tile are complete.
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    joined = connected_components(spark, nodes, edges).withColumnRenamed("node", "part")
    return parts.join(joined, "part", "left").select("area", "cy", "cx", F.coalesce("component", "part").alias("cluster"))
