"""Frequent sets of items of any size, as their closed sets.

A set is closed if no other item is in every basket that holds it.  Closed sets
carry the counts of all frequent sets, and a list of thirty items used over and
over is one closed set instead of a billion subsets.

Each closed set grows from one smaller closed set by one item, its ``core``,
and whatever else all the baskets with both hold.  If that brings in an item
that comes before the core in the order of items, the same set grows elsewhere
too and is left to that place, so each is found once.  All sets of one
generation are extended together: a step counts the items in the baskets below
every set, then hands each basket, without the items that became rare there, to
the extensions it supports.  Equal baskets fold into one row with a count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.sources.sinks import stored


def _numbered(baskets: DataFrame, items: str, min_count: int) -> DataFrame:
    """(item, no) for the frequent items, rarest first.  They are numbered in
    one task: with ``min_count`` a fixed share of all baskets there are at most
    as many as the share's inverse times the items of a mean basket."""
    counts = baskets.select(F.explode(items).alias("item")).groupBy("item").count().where(F.col("count") >= min_count)
    ordered = counts.agg(F.array_sort(F.collect_list(F.struct("count", "item"))).alias("all"))
    return ordered.select(F.posexplode("all").alias("no", "each")).select("each.item", "no")


def closed_frequent_sets(baskets: DataFrame, min_count: int, key: str, items: str = "tags",
                         min_size: int = 2) -> DataFrame:
    """(items, n): every closed set of at least ``min_size`` items that
    ``min_count`` or more baskets hold, sorted, with the number of them.

    ``key`` is unique and ``items`` an array without repeats.  No baskets, or
    none with a frequent item, give no sets."""
    numbers = stored(_numbered(baskets, items, min_count), "item_numbers")
    known = baskets.select(key, F.explode(items).alias("item")).join(numbers, "item")
    sets = known.groupBy(key).agg(F.array_sort(F.collect_list("no")).alias("left"))
    none = F.array().cast("array<int>")
    # Baskets without frequent items only count towards the total.
    rows = stored(baskets.select(key).join(sets, key, "left").select(F.coalesce("left", none).alias("left"))
                         .groupBy("left").agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(-1).alias("core"), none.alias("have"), "left", "n"), "baskets")
    found = []
    while rows.limit(1).count():
        counted = (rows.select("core", "have", "n", F.explode(F.array_append("left", F.lit(-1))).alias("no"))
                       .groupBy("core", "have", "no").agg(F.sum("n").alias("m")).where(F.col("m") >= min_count))
        # The number -1 stands in every basket: its count is that of the set.
        node = counted.groupBy("core", "have").agg(
            F.max("m").alias("total"), F.collect_list(F.when(F.col("no") >= 0, F.struct("no", "m"))).alias("seen"))
        always = F.transform(F.filter("seen", lambda s: s["m"] == F.col("total")), lambda s: s["no"])
        often = F.transform(F.filter("seen", lambda s: s["m"] < F.col("total")), lambda s: s["no"])
        closed = stored(node.select("core", "have", "total", always.alias("always"), often.alias("often"))
                            .where(~F.exists("always", lambda i: i < F.col("core")))
                            .withColumn("set", F.array_sort(F.concat("have", "always"))), "closed_sets")
        found.append(closed.where(F.size("set") >= min_size).select("set", F.col("total").alias("n")))
        growing = closed.where(F.exists("often", lambda i: i > F.col("core"))).select("core", "have", "set", "often")
        kept = (rows.join(growing, ["core", "have"])
                    .select("core", "set", F.array_intersect("left", "often").alias("left"), "n"))
        grown = kept.select("set", "left", "n", F.explode(F.filter("left", lambda i: i > F.col("core"))).alias("core"))
        rows = stored(grown.select("core", F.array_append("set", F.col("core")).alias("have"),
                                   F.array_remove("left", F.col("core")).alias("left"), "n")
                           .groupBy("core", "have", "left").agg(F.sum("n").alias("n")), "baskets")
    if not found:
        return baskets.select(items, F.lit(0).cast("long").alias("n")).limit(0)
    named = (reduce(DataFrame.union, found).select("set", "n", F.explode("set").alias("no")).join(numbers, "no")
             .groupBy("set", "n").agg(F.array_sort(F.collect_list("item")).alias(items)))
    return named.select(items, "n")
