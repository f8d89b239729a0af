"""Communities of a weighted graph by greedy modularity and contraction.

Every node starts as a community of its own.  In each round every community
picks the neighbour whose merger raises modularity most.  Where two pick each
other they merge, together with the others that picked the smaller of the two,
as far as each still raises modularity next to all the rest.  The merged
communities are the nodes of the next, smaller graph.  Modularity therefore
never falls, and communities only grow along links, so each is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.sources.sinks import stored


def community_levels(nodes: DataFrame, links: DataFrame) -> Iterator[DataFrame]:
    """(node, community) after each round, from single nodes on.

    ``nodes`` has ``node``; ``links`` has each undirected link once as (a, b, w),
    a != b and w > 0.  A community's name is one of its nodes."""
    label = stored(nodes.select("node", F.col("node").alias("community")).distinct(), "communities")
    links = stored(links.select("a", "b", F.col("w").cast("double").alias("w")), "links")
    yield label
    total = 2 * (links.agg(F.sum("w")).first()[0] or 0.0)
    ends = F.explode(F.array(F.struct(F.col("a").alias("me"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("me"), F.col("a").alias("other")))).alias("end")
    degree = stored(links.select(ends, "w").groupBy("end.me").agg(F.sum("w").alias("d")), "degrees")
    while True:
        gain = F.col("w") - F.col("da") * F.col("db") / total
        offers = (links.join(degree.select(F.col("me").alias("a"), F.col("d").alias("da")), "a")
                       .join(degree.select(F.col("me").alias("b"), F.col("d").alias("db")), "b")
                       .withColumn("gain", gain).where("gain > 0"))
        # One order of all links, seen alike from both ends, rules out circles of choices.
        order = F.struct("gain", F.least("a", "b"), F.greatest("a", "b"))
        best = stored(offers.select(ends, order.alias("order"), "w")
                            .groupBy("end.me").agg(F.max_by(F.struct("end.other", "w"), "order").alias("best"))
                            .select("me", "best.other", "best.w").join(degree, "me"), "choices")
        hubs = (best.select(F.col("me").alias("other"), F.col("other").alias("partner"), F.col("d").alias("dh"))
                    .join(best.select(F.col("me").alias("partner"), F.col("other").alias("back")), "partner")
                    .where("back = other AND other < partner").select("other", "partner", "dh"))
        suitors = best.join(hubs, "other")
        crowd = suitors.groupBy("other").agg(F.sum("d").alias("crowd"))
        fits = F.col("w") * total > F.col("d") * (F.col("dh") + F.col("crowd") - F.col("d"))
        moves = stored(suitors.join(crowd, "other").where((F.col("me") == F.col("partner")) | fits)
                              .select("me", F.col("other").alias("into")), "moves")
        if moves.limit(1).count() == 0:
            return

        def moved(df: DataFrame, column: str) -> DataFrame:
            return (df.join(moves.withColumnRenamed("me", column), column, "left")
                      .withColumn(column, F.coalesce("into", column)).drop("into"))

        label = stored(moved(label, "community").select("node", "community"), "communities")
        degree = stored(moved(degree, "me").groupBy("me").agg(F.sum("d").alias("d")), "degrees")
        links = stored(moved(moved(links, "a"), "b").where("a != b")
                       .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .agg(F.sum("w").alias("w")), "links")
        yield label


def communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, community, community_size) once no merger raises modularity;
    ``community`` is its smallest node.  A node without links is alone."""
    *_, last = community_levels(nodes, links)
    names = last.groupBy("community").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("community_size"))
    return last.join(names, "community").select("node", F.col("name").alias("community"), "community_size")


def modularity(label: DataFrame, links: DataFrame) -> float:
    """The modularity of a division (node, community); 0 without links."""
    of = lambda side: label.select(F.col("node").alias(side), F.col("community").alias(f"c{side}"))
    linked = links.join(of("a"), "a").join(of("b"), "b")
    sides = F.explode(F.array("ca", "cb")).alias("community")
    per = linked.select(sides, "w", (F.col("ca") == F.col("cb")).alias("inside")) \
        .groupBy("community").agg(F.sum("w").alias("d"), F.sum(F.when(F.col("inside"), F.col("w")).otherwise(0)).alias("i"))
    d, i, squares = per.agg(F.sum("d"), F.sum("i"), F.sum(F.col("d").cast("double") * F.col("d"))).first()
    return i / d - squares / d ** 2 if d else 0.0
