"""Idempotent merging of landed count batches into totals.

A batch may be landed more than once; a later landing replaces the earlier
one.  A totals table is kept next to the rows that count in it, and each
landing changes only the totals of its own keys.  Applying the same landing
again, or landings in any order, gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_landings(batches: DataFrame) -> DataFrame:
    """Rows of each batch_id's latest landing only.  The per-batch maximum
    is a small aggregate (one row per batch) joined back on batch_id."""
    latest = batches.groupBy("batch_id").agg(F.max("landed_at").alias("_latest"))
    return batches.join(latest, "batch_id").where(F.col("landed_at") == F.col("_latest")) \
        .drop("_latest")


def totals(contributions: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., n_total, n_batches) over the counted rows."""
    return contributions.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n_total"),
                                            F.countDistinct("batch_id").alias("n_batches"))


def upserted(totals_before: DataFrame | None, stored: DataFrame | None, landings: DataFrame,
             keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The totals table and the stored contributions after ``landings``.

    ``stored`` holds each batch's rows of the landing that counts.  A landing
    later than the stored one replaces it: its rows are added to the totals and
    the earlier ones taken off, for the keys that they touch.  A landing that is
    already stored, or older, changes nothing, so landings can be applied in any
    order and more than once."""
    new = latest_landings(landings).select("batch_id", "landed_at", *keys, "n")
    if stored is None or totals_before is None:
        return totals(new, keys), new
    known = stored.groupBy("batch_id").agg(F.max("landed_at").alias("_known"))
    fresh = new.join(known, "batch_id", "left").where("_known IS NULL OR landed_at > _known").drop("_known")
    replaced = stored.join(fresh.select("batch_id").distinct(), "batch_id", "left_semi")
    change = totals(fresh, keys).unionByName(totals(replaced, keys).select(
        *keys, (-F.col("n_total")).alias("n_total"), (-F.col("n_batches")).alias("n_batches")))
    after = (totals_before.unionByName(change).groupBy(*keys)
                          .agg(F.sum("n_total").cast("bigint").alias("n_total"),
                               F.sum("n_batches").cast("bigint").alias("n_batches")).where("n_batches > 0"))
    kept = stored.join(fresh.select("batch_id").distinct(), "batch_id", "left_anti")
    return after, kept.unionByName(fresh)


def apply_landings(spark: SparkSession, store_dir: str, deliveries: list[DataFrame], keys: list[str]) -> DataFrame:
    """Apply deliveries of landings one after the other to a totals table under
    the new folder ``store_dir`` and return the last version.  Each version is
    written beside the one before it, so a failed run leaves that one whole."""
    table = contributions = None
    for version, landings in enumerate(deliveries):
        after = upserted(table, contributions, landings, keys)
        for name, df in zip(("totals", "contributions"), after):
            df.write.parquet(f"{store_dir}/{version}/{name}")
        table, contributions = (spark.read.parquet(f"{store_dir}/{version}/{name}") for name in ("totals", "contributions"))
    return table
