"""As-of join: each row with the row of another table that is nearest in time.

A window over all of a key's times would put everything of a bulk uploader into
one task.  Times are cut into pieces as long as the largest gap that counts.
What a row is joined with then lies in its own piece, or is the last of the
piece before or the first of the one after, of which one row each is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import ensure_checkpoint_dir


def nearest_in_time(items: DataFrame, sources: DataFrame, key: str, time: str, columns: list[str],
                    largest_gap: int) -> DataFrame:
    """``items`` with ``source``, a struct of ``gap``, ``time`` and ``columns``
    of the row of ``sources`` with the same ``key`` and the nearest ``time``
    (whole numbers), before or after; null if none is within ``largest_gap``.

    Of equally near rows the earlier one counts, then the one with the smaller
    ``columns``.  Exactly one row comes out for each row of ``items``; those
    with a null key or time have no source."""
    ensure_checkpoint_dir(items.sparkSession)
    # One row for each time of a key, however many rows share it.
    best = sources.groupBy(key, time).agg(F.min(F.struct(*columns)).alias("_of"))
    times = best.withColumn("_source", F.struct(F.col(time).alias("time"), "_of")).drop("_of").unionByName(
        items.select(key, time).distinct(), allowMissingColumns=True)
    times = (times.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time)
                  .agg(F.max("_source").alias("_source"))
                  .withColumn("_piece", F.floor(F.col(time) / F.lit(largest_gap))).checkpoint())
    piece = Window.partitionBy(key, "_piece")
    near = times.select(key, time, "_piece",
                        F.last("_source", ignorenulls=True).over(piece.orderBy(time)).alias("_before"),
                        F.last("_source", ignorenulls=True).over(piece.orderBy(F.desc(time))).alias("_after"))
    ends = times.where("_source IS NOT NULL").groupBy(key, "_piece").agg(F.min("_source").alias("_first"), F.max("_source").alias("_last"))
    near = (near.join(ends.select(key, (F.col("_piece") + 1).alias("_piece"), F.col("_last").alias("_earlier")), [key, "_piece"], "left")
                .join(ends.select(key, (F.col("_piece") - 1).alias("_piece"), F.col("_first").alias("_later")), [key, "_piece"], "left"))
    candidates = F.transform(F.array("_before", "_after", "_earlier", "_later"), lambda s: F.when(
        F.abs(s["time"] - F.col(time)) <= largest_gap,
        F.struct(F.abs(s["time"] - F.col(time)).alias("gap"), s["time"].alias("time"), *(s["_of"][c].alias(c) for c in columns))))
    found = near.select(key, time, F.array_min(candidates).alias("source"))
    return items.join(found, [key, time], "left").select(*items.columns, "source")
