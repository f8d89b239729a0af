"""Ordered per-key sequences (sessions, consecutive pairs) without putting a
whole key's rows in one task.

A window partitioned by user alone sends every row of a bulk uploader to one
task.  Here each key's timeline is cut into pieces.  The per-row work runs in
windows partitioned by (key, piece); only a one-row-per-piece summary is then
ordered per key to stitch the pieces together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import ensure_checkpoint_dir

DAY_SECONDS = 86400


def _bucket(seconds: Column, bucket_seconds: int) -> Column:
    return F.floor(seconds / F.lit(bucket_seconds)).cast("bigint")


def session_starts(items: DataFrame, key: str, time: str, gap: int,
                   bucket: int = DAY_SECONDS) -> DataFrame:
    """Add ``session_start`` to every item: the time of the first item of its
    session.  ``time``, ``gap`` and ``bucket`` are integers in one unit
    (seconds, microseconds).  A session starts with a key's first item and
    with every item more than ``gap`` after the previous item.

    The work is done on the distinct times of each key, so that neither ties
    nor a moment with very many items (a camera's default date) matter; the
    items then look up the session of their time."""
    ensure_checkpoint_dir(items.sparkSession)
    times = items.select(key, time).distinct().checkpoint()
    b = times.withColumn("_bucket", _bucket(F.col(time), bucket))
    w_in = Window.partitionBy(key, "_bucket").orderBy(time)
    b = b.withColumn("_prev", F.max(time).over(w_in.rangeBetween(Window.unboundedPreceding, -1)))
    gap_start = F.col("_prev").isNotNull() & (F.col(time) - F.col("_prev") > gap)
    summary = b.groupBy(key, "_bucket").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.max(F.when(gap_start, F.col(time))).alias("_inner_last"))
    w_key = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(w_key)
    summary = summary.withColumn(
        "_opens", prev_last.isNull() | (F.col("_first") - prev_last > gap))
    summary = summary.withColumn(
        "_last_start", F.coalesce("_inner_last", F.when(F.col("_opens"), F.col("_first"))))
    summary = summary.withColumn(
        "_carry", F.max("_last_start").over(w_key.rowsBetween(Window.unboundedPreceding, -1)))
    joined = b.join(summary.select(key, "_bucket", "_opens", "_carry"), [key, "_bucket"])
    starts = F.when(F.col("_prev").isNull(), F.col("_opens")).otherwise(gap_start)
    latest = F.max(F.when(starts, F.col(time))).over(
        w_in.rangeBetween(Window.unboundedPreceding, 0))
    sessions = joined.select(key, time, F.coalesce(latest, F.col("_carry")).alias("session_start"))
    return items.join(sessions, [key, time]).select(*items.columns, "session_start")


def consecutive_pairs(items: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """(key, prev_<p>..., <p>...) for every two consecutive items of a key,
    ordered by ``order``.

    The items are range-partitioned by key and order, so that even one moment
    of one key can be spread over tasks.  Pairs are made inside each partition,
    and the last item of a partition meets the first of the key's next one."""
    ensure_checkpoint_dir(items.sparkSession)
    b = items.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    w_in = Window.partitionBy(key, "_part").orderBy(*order)
    inner = b.select(key, *[F.lag(p).over(w_in).alias("prev_" + p) for p in payload],
                     *payload, F.row_number().over(w_in).alias("_rn"))
    inner = inner.where(F.col("_rn") > 1).drop("_rn")
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(p).alias("_p_" + p) for p in payload])
    summary = b.groupBy(key, "_part").agg(F.min(ordered).alias("_first"), F.max(ordered).alias("_last"))
    w_key = Window.partitionBy(key).orderBy("_part")
    edges = summary.select(key, F.lag("_last").over(w_key).alias("_prev_last"), "_first") \
        .where(F.col("_prev_last").isNotNull())
    across = edges.select(key, *[F.col("_prev_last._p_" + p).alias("prev_" + p) for p in payload],
                          *[F.col("_first._p_" + p).alias(p) for p in payload])
    return inner.unionByName(across)
