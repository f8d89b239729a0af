"""Exact per-group quantiles without gathering a group in one task.

Equal values of a group are first counted, so a value that very many rows share
is one row.  The counted values are range-partitioned on (group, value), which
splits a large group over many tasks, and each gets the ranks it covers: the
rows before it in its partition plus those of earlier partitions.  Memory per
task follows the partition size, never the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import ensure_checkpoint_dir


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """(group, n, <name> for each prob): the value at 0-based position
    (n - 1) * p of the group's ascending values, interpolated linearly
    between the two neighbouring ranks.  Null values are left out."""
    ensure_checkpoint_dir(df.sparkSession)
    counted = (df.select(group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
                 .groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_k")))
    # Kept, so that every use sees the same partitions.
    ordered = (counted.repartitionByRange(*([partitions] if partitions else []), group, "_v")
                      .withColumn("_pid", F.spark_partition_id()).checkpoint())
    by_pid = Window.partitionBy(group).orderBy("_pid")
    segments = (ordered.groupBy(group, "_pid").agg(F.sum("_k").alias("_s"))
                       .select(group, "_pid", (F.sum("_s").over(by_pid) - F.col("_s")).alias("_before"),
                               F.sum("_s").over(Window.partitionBy(group)).alias("n")))
    inside = F.sum("_k").over(Window.partitionBy(group, "_pid").orderBy("_v"))
    ranked = ordered.withColumn("_end", inside).join(segments, [group, "_pid"]) \
        .withColumn("_end", F.col("_before") + F.col("_end"))

    def at(rank):
        covered = (rank >= F.col("_end") - F.col("_k")) & (rank < F.col("_end"))
        return F.max(F.when(covered, F.col("_v")))

    place = {name: (F.col("n") - 1) * F.lit(p) for name, p in probs.items()}
    found = ranked.groupBy(group, "n").agg(
        *[at(F.floor(pos)).alias(f"_lo_{name}") for name, pos in place.items()],
        *[at(F.ceil(pos)).alias(f"_hi_{name}") for name, pos in place.items()])
    return found.select(group, "n", *[
        (F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (pos - F.floor(pos)))
        .cast("double").alias(name) for name, pos in place.items()])
