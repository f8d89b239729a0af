"""Exact similarity join of sets, by prefix filtering.

Two sets with Jaccard similarity of at least t share at least t times the
members of either.  With all members in one order, the rarest first, the first
``size - ceil(t * size) + 1`` members of both sets then have one in common.  So
only sets that share a member of these short, rare prefixes are compared, and
no similar pair is missed.  Equal sets are folded into one before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.session import ensure_checkpoint_dir


def similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b, n_shared, jaccard) for every two ids, id_a < id_b, whose
    sets have a Jaccard similarity of at least ``threshold`` (above 0).

    ``members`` has one row (id, member) for each member of each set, repeats
    allowed.  A set is held in one row, so its members should be short values
    such as digests."""
    ensure_checkpoint_dir(members.sparkSession)
    members = members.select("id", "member").distinct()
    ranked = members.join(members.groupBy("member").agg(F.count(F.lit(1)).alias("n")), "member")
    by_id = (ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "member"))).alias("ordered"))
                   .select("id", F.col("ordered.member").alias("members"))
                   .withColumn("set_key", F.sha2(F.to_json(F.struct("members")), 256)).checkpoint())
    sets = by_id.groupBy("set_key").agg(F.first("members").alias("members")).withColumn("size", F.size("members"))

    # A little below the product, so that rounding never shortens a prefix.
    prefix = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - F.lit(1e-6)).cast("int") + 1
    first = sets.select("set_key", "size", F.explode(F.slice("members", F.lit(1), prefix)).alias("member"))
    a, b = (first.select("member", F.col("set_key").alias(f"set_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    candidates = (a.join(b, "member")
                   .where("set_a < set_b")
                   .where(F.least("size_a", "size_b") >= F.lit(threshold) * F.greatest("size_a", "size_b") - F.lit(1e-6))
                   .select("set_a", "set_b").distinct())
    of_a, of_b = (sets.select(F.col("set_key").alias(f"set_{x}"), F.col("members").alias(f"members_{x}")) for x in "ab")
    compared = (candidates.join(of_a, "set_a").join(of_b, "set_b")
                          .withColumn("n_shared", F.size(F.array_intersect("members_a", "members_b")).cast("bigint"))
                          .withColumn("jaccard", F.col("n_shared") / (F.size("members_a") + F.size("members_b") - F.col("n_shared")))
                          .where(F.col("jaccard") >= threshold).select("set_a", "set_b", "n_shared", "jaccard"))
    equal = sets.select(F.col("set_key").alias("set_a"), F.col("set_key").alias("set_b"),
                        F.col("size").cast("bigint").alias("n_shared"), F.lit(1.0).alias("jaccard"))

    ids_a, ids_b = (by_id.select(F.col("set_key").alias(f"set_{x}"), F.col("id").alias(x)) for x in "ab")
    pairs = compared.unionByName(equal).join(ids_a, "set_a").join(ids_b, "set_b")
    return (pairs.where("a < b OR (a > b AND set_a != set_b)")
                 .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "n_shared", "jaccard"))
