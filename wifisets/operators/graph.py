"""Graph algorithms on edge DataFrames: connected components, triangles and weighted PageRank.

The first and the last are iterative Spark jobs. Each round is a handful of joins and
aggregations over the edge list; lineage is cut with ``checkpoint()`` (to the
shared checkpoint folder) so plans stay small and a lost executor only
recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifisets.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest node of each node's component, for every node on an edge.

    ``edges`` has string columns ``a`` and ``b`` (undirected). Returns
    (node, root). Uses the alternating large-star / small-star contraction
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    which converges in O(log^2 n) rounds on any graph, so long chains do not
    need one round per hop as plain label propagation would. Each round moves
    every edge once; no step emits all pairs of a neighbourhood.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
             .where(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(mins, "u").where(F.col("v") > F.col("u")) \
                    .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        mins2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(mins2, "u").select(F.col("v").alias("x"), "m")
                 .unionByName(mins2.select(F.col("u").alias("x"), "m"))
                 .where(F.col("x") != F.col("m"))
                 .select(F.col("x").alias("u"), F.col("m").alias("v")).distinct())
        e = small.checkpoint(eager=True)
        multi = e.groupBy("u").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("u")
        chained = e.join(e.select(F.col("u").alias("v")), "v", "left_semi").select("u")
        if multi.unionByName(chained).isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = e.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def triangles(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles) of every node, for distinct undirected ``edges`` (a, b) with a < b.

    Every edge points to its end with more neighbours, so even a node that all
    others know has few outgoing edges, and only those are paired: at most about
    the square root of twice the number of edges for any node.
    """
    degree = edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours"))
    ends = [degree.select(F.col("node").alias(x), F.struct(F.col("neighbours").alias("d"), F.col("node").alias("v")).alias(f"{x}_end"))
            for x in ("a", "b")]
    out = edges.join(ends[0], "a").join(ends[1], "b") \
               .select(F.least("a_end", "b_end")["v"].alias("low"), F.greatest("a_end", "b_end")["v"].alias("high"))
    wedges = out.join(out.withColumnRenamed("high", "other"), "low").where("high < other")
    closed = wedges.join(edges, (F.col("high") == F.col("a")) & (F.col("other") == F.col("b")))
    corners = closed.select(F.explode(F.array("low", "high", "other")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degree.join(corners, "node", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-11, max_iter: int = 1000,
             checkpoint_every: int = 4) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / W(u) + D/N),
    where W(u) is u's total outgoing weight and D the rank held by nodes
    without outgoing edges. Returns (node, rank), ranks summing to 1.

    Because the dangling mass is spread like the teleport mass, the ranks are
    the normalised fixed point of x = (1-d)/N + d * P^T x, where P ignores
    dangling nodes. That iteration needs no global sum per step: each step is
    one join of the edge list with x and one aggregation by target. Every
    node also carries a zero-weight self-loop, so nodes without incoming
    edges stay in x. The iteration is checkpointed every ``checkpoint_every``
    steps, where the change since the last checkpoint (L1) is tested against
    ``tol``; one sum at the end normalises.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("total_w"))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    # The edge list is checkpointed (cutting its lineage), then hash-partitioned
    # by source and cached: a cached DataFrame keeps its partitioning, and x
    # comes out of an aggregation by target, so each step's join moves no edge
    # data and the step shuffles only partial sums by target. A lost cached
    # block is rebuilt from the checkpoint files.
    saved = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")) \
             .unionByName(loops).checkpoint(eager=True)
    # As many partitions as the checkpoint has (adaptive execution sized them
    # to the data), so small graphs do not run hundreds of tiny tasks per step.
    parts = max(1, saved.rdd.getNumPartitions())
    probs = saved.repartition(parts, "src").persist()
    try:
        n = probs.select("src").distinct().count()
        if n == 0:
            return saved.select(F.col("src").alias("node"), F.lit(0.0).alias("rank")).limit(0)
        teleport = (1.0 - damping) / n
        x = probs.select(F.col("src").alias("node")).distinct().withColumn("x", F.lit(1.0 / n)) \
                 .checkpoint(eager=True)
        last = x
        for i in range(1, max_iter + 1):
            x = probs.join(x.select(F.col("node").alias("src"), "x"), "src") \
                     .groupBy(F.col("dst").alias("node")) \
                     .agg((F.lit(teleport) + damping * F.sum(F.col("p") * F.col("x"))).alias("x"))
            if i % checkpoint_every == 0:
                x = x.checkpoint(eager=True)
                (delta,) = x.join(last.select("node", F.col("x").alias("prev")), "node") \
                            .agg(F.sum(F.abs(F.col("x") - F.col("prev")))).first()
                last = x
                if delta < tol:
                    break
        else:
            raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
        x = x.checkpoint(eager=True)
        (total,) = x.agg(F.sum("x")).first()
        return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
    finally:
        probs.unpersist()
