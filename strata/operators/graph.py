"""Iterative graph algorithms as DataFrame loops.

Each round is a join plus an aggregation; the driver only checks a
convergence number. Lineage is cut with ``checkpoint()`` (to the session's
checkpoint directory), so the plan stays small and a lost executor recomputes
at most a few rounds. Loops end when they are done or fail; none returns an
unfinished result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.lake import shared_dir

CHECKPOINT_EVERY = 5


def _edge_signature(edges: DataFrame) -> tuple:
    """A number of edges and a hash over all of them, to tell whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: (node, component), where
    component is the smallest node of the component. Edges with a NULL end
    are ignored; a node linked only to itself is its own component.

    Two steps alternate until no edge changes. First every node links its
    larger neighbours to the smallest node it knows, then every node links
    its smaller neighbours to the smallest of them. Both keep the components
    as they are and turn each into a star around its smallest node, in a
    number of rounds that grows with the logarithm of the longest chain."""
    shared_dir(edges.sparkSession)
    ends = (edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
                 .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct()).checkpoint()
    links = ends.where("node != root")
    before = None
    while before != (now := _edge_signature(links)):
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.where("root > node").join(smallest, "node")
                     .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        links = (large.join(smallest, "node").where("root != least")
                      .select(F.col("root").alias("node"), F.col("least").alias("root"))
                      .unionByName(smallest.select("node", F.col("least").alias("root")))
                      .distinct()).checkpoint()
    nodes = ends.select("node").unionByName(ends.select(F.col("root").alias("node"))).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def _contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """(node, c): what each node gets from those that link to it, each giving its rank by weight. Where both tables are
    dealt by their first column, only sums move: one for each node and task."""
    given = links.join(ranks.select(F.col("node").alias("src"), (F.col("r") / F.col("out")).alias("_share")), "src")
    return given.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("_share") * F.col("weight")).alias("c"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_rounds: int = 300) -> DataFrame:
    """Stationary rank of a weighted directed graph with teleport
    ``1 - damping`` spread evenly and the rank of nodes without out-edges
    redistributed evenly: r = (1-d)/N + d (W^T r + dangling/N), sum r = 1.
    ``edges`` has columns src, dst, weight. Iterates until the L1 change
    falls below ``tol``. Edges are dealt by their source once and stay there;
    short node ids (numbers) keep what moves in each round small."""
    spark = edges.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst", "weight").repartition(parts, "src").persist()
    out = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out"))
    nodes = (links.select(F.col("src").alias("node"))
                  .unionByName(links.select(F.col("dst").alias("node"))).distinct()).join(out, "node", "left").checkpoint()
    n = nodes.count()
    kept = nodes.select("node", "out", F.lit(1.0 / n).alias("r")).repartition(parts, "node").persist()
    ranks = kept
    dangling = ranks.where(F.col("out").isNull()).agg(F.sum("r")).collect()[0][0] or 0.0
    for i in range(max_rounds):
        new = (ranks.select("node", "out", F.col("r").alias("old")).join(_contributions(links, ranks), "node", "left")
                    .select("node", "out", "old",
                            (F.lit((1 - damping) / n)
                             + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n)))
                            .alias("r")))
        if (i + 1) % CHECKPOINT_EVERY == 0:
            new = new.checkpoint().repartition(parts, "node")
        new = new.persist()
        # One action per round: the change, and the dangling mass for the next round.
        delta, dangling = new.agg(F.sum(F.abs(F.col("r") - F.col("old"))),
                                  F.sum(F.when(F.col("out").isNull(), F.col("r")))).collect()[0]
        dangling = dangling or 0.0
        kept.unpersist()
        kept, ranks = new, new.drop("old")
        if delta is None or delta < tol:
            found = ranks.select("node", "r").checkpoint()
            kept.unpersist()
            links.unpersist()
            return found
    raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
