"""Iterative graph algorithms over edge DataFrames.

Each iteration joins the edges with the current node values and aggregates.
Edges and node values are checkpointed into the session's checkpoint folder,
so the plan does not grow with the iterations and a lost executor costs at
most one of them.  The edges are not kept partitioned by node: adaptive
execution can then split the join at nodes with very many edges, and the
aggregations combine within each task before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import ensure_checkpoint_dir
from geotally.sources.sinks import stored


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 200, check_every: int = 5) -> DataFrame:
    """PageRank over ``nodes`` (column ``node``) of an undirected weighted
    graph, given as ``edges`` (src, dst, w > 0) in both directions.  A node
    without edges spreads its rank evenly over all nodes.  Returns
    (node, pagerank) summing to 1; an error if ``max_iter`` steps do not
    bring the relative L1 residual below ``tol``.

    The teleport share and the rank of nodes without edges are spread the same
    everywhere, so the ranks are proportional to the solution of
    x = 1 + d P^T x, which needs no global sum per step.  An undirected graph
    has real eigenvalues within [-d, d], for which Chebyshev steps converge in
    about a third of the plain iterations."""
    ensure_checkpoint_dir(spark)
    nodes = stored(nodes.select("node").distinct(), "ranks")
    if nodes.limit(1).count() == 0:
        return nodes.withColumn("pagerank", F.lit(0.0))
    edges = edges.where(F.col("w") > 0)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))
    links = stored(links, "ranks")

    x = nodes.select("node", F.lit(1.0).alias("x"), F.lit(0.0).alias("prev"), F.lit(0.0).alias("gap"))
    weight = 1.0
    for i in range(max_iter):
        offered = (links.join(x.select(F.col("node").alias("src"), "x"), "src")
                        .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("x")).alias("c")))
        plain = F.lit(1.0) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        x = stored(x.join(offered, "node", "left")
                    .select("node", (F.lit(weight) * (plain - F.col("prev")) + F.col("prev")).alias("x"),
                            F.col("x").alias("prev"), F.abs(plain - F.col("x")).alias("gap")), "ranks")
        weight = 2 / (2 - damping ** 2) if i == 0 else 1 / (1 - damping ** 2 * weight / 4)
        if (i + 1) % check_every == 0:
            gap, total = x.agg(F.sum("gap"), F.sum("x")).first()
            if gap / total < tol:
                return x.select("node", (F.col("x") / F.lit(total)).alias("pagerank"))
    raise RuntimeError(f"PageRank has not converged after {max_iter} steps")


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each connected component of
    an undirected graph given as (a, b) edges.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to the label of its label (shortcutting), which
    shortens long chains geometrically.  Labels only decrease and always
    name a node of the same component; at the fixed point neighbours agree,
    so every component carries its smallest node.  Runs until no label
    changes."""
    ensure_checkpoint_dir(spark)
    both = (edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "a"), "a")
                       .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offer")))
        hooked = (labels.join(offered, "node", "left")
                        .select("node", F.col("label").alias("old"),
                                F.least("label", F.coalesce("offer", "label")).alias("label"))).checkpoint()
        if hooked.where("label < old").limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
        # Only labels that are somebody's are looked up.
        next_label = hooked.select(F.col("node").alias("label"), F.col("label").alias("l2")).where("l2 < label")
        labels = (hooked.drop("old").join(next_label, "label", "left")
                        .select("node", F.least("label", F.coalesce("l2", "label")).alias("label")).checkpoint())
