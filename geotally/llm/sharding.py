"""Random order for training data, written as shards of equal row counts.

A two-pass external shuffle.  The first pass scatters the records into buckets
by a seeded hash, many enough for each to fit in memory.  The second gives
each bucket a Fisher-Yates permutation and puts its records in that order.
One bucket after the other is then a uniformly random order of all records,
which is cut into shards whose row counts differ by at most one.

Only the permutations, one number for each record, are held as arrays; the
records themselves stream through a sort that can spill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.common import free_name, settled

#: Bytes of records in a bucket, and buckets that there are at least, so that
#: small tables are spread over a cluster too.
BUCKET_BYTES = 64 << 20
LEAST_BUCKETS = 1024


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, plus 16 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shuffled_shards(records: DataFrame, key: str, shards: int, size: Column, seed: int = 17,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place
    in the shard counted from 0.

    The order depends on the seed, the keys and the sizes.  Records with equal
    keys and sizes, and those with a null key, are placed like any others;
    which of them takes which place is open.  With fewer records than shards
    the last shards stay empty.  Columns already called ``shard`` or ``slot``
    are replaced."""
    records = records.drop("shard", "slot")
    own = records.columns
    bucket, place, order, before = (free_name(records, n) for n in ("bucket", "place", "order", "before"))
    total, rows = records.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    buckets = LEAST_BUCKETS + total // bucket_bytes
    draw = F.xxhash64(F.lit(seed), F.col(key), size)
    scattered = records.withColumn(bucket, F.pmod(draw, F.lit(buckets)))

    # One row for each bucket until here; the permutations have one number for each record.
    counted = scattered.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    starts = counted.withColumn(before, F.sum("n").over(Window.orderBy(bucket)) - F.col("n"))
    permuted = settled(
        starts.repartition(1 + buckets // 128, bucket).sortWithinPartitions(bucket)
              .select(bucket, before, F.shuffle(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), seed).alias(order)))

    inside = Window.partitionBy(bucket).orderBy(F.xxhash64(F.lit(seed + 1), F.col(key), size), key)
    placed = (scattered.withColumn(place, F.row_number().over(inside) - 1).join(permuted, bucket)
                       .withColumn(place, F.col(before) + F.get(F.col(order), F.col(place))))
    # The first ``longer`` shards take one record more than the others.
    least, longer = divmod(rows, shards)
    position, edge = F.col(place), longer * (least + 1)
    in_longer = position < edge
    return placed.select(
        *own,
        F.when(in_longer, F.expr(f"`{place}` div {least + 1}"))
         .otherwise(F.lit(longer) + F.expr(f"(`{place}` - {edge}) div {max(1, least)}")).cast("int").alias("shard"),
        F.when(in_longer, position % F.lit(least + 1))
         .otherwise((position - edge) % F.lit(max(1, least))).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard, written from the buckets without moving the
    records again.  Each file is in slot order.  Fails if ``path`` exists."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
