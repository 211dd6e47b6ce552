"""Iterative graph algorithms on DataFrames: PageRank, connected components,
and ancestor resolution by pointer jumping.

Each iteration is a join plus an aggregate; lineage is cut with
``checkpoint()`` into the session's checkpoint folder, so plans stay small
and a lost executor only recomputes from the last checkpoint.  Edge tables
are hash-partitioned once by their join key and cached, so iterations
shuffle only the (small) per-node state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 500,
             checkpoint_every: int = 1) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight); returns (node, rank).

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/W(u) + dangling mass / N),
    iterated until the L1 change is below ``tol``.  Ranks sum to 1.  Every
    ``checkpoint_every`` rounds the ranks are checkpointed (cached in between),
    which bounds both the plan size and the recomputation after a lost
    executor; plans that grow across rounds slow analysis down quickly, so
    the default checkpoints every round.  Only two scalars per round
    (dangling mass, L1 change) reach the driver.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_parts = _partitions(edges)
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().repartition(n_parts, "node").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_W"))
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_W")).alias("p"))
             .repartition(n_parts, "src").checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    state = (nodes.join(has_out, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("rank"))
             .repartition(n_parts, "node").checkpoint())
    base = (1.0 - damping) / n
    cached = None
    dangling = state.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for i in range(max_iter):
        contrib = (links.join(state.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new = (state.join(contrib, "node", "left")
               .select("node", "has_out", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n)))
                       .alias("rank")))
        if (i + 1) % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.persist()
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        if cached is not None:
            cached.unpersist()
        cached = new
        state = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
    return state.select("node", "rank")


def star_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``edges`` (a, b) that is not itself smallest.

    Alternates large stars (every larger neighbour of a node moves to the
    smallest node around it) and small stars (the same for smaller
    neighbours) until nothing moves, which leaves one star per component.
    Chains halve in each round, so long ones need few rounds.  A hub's edges
    are never gathered: its smallest neighbour is a partial aggregate, joined
    back.  Returns (node, component); rows with a null end are ignored.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = edges.where(F.col("a") != F.col("b")).select(high, low).distinct().checkpoint()
    before = None
    while True:
        both = stars.select(F.col("high").alias("at"), F.col("low").alias("other")).union(
            stars.select(F.col("low").alias("at"), F.col("high").alias("other")))
        around = both.groupBy("at").agg(F.min("other").alias("least"))
        large = (both.join(around, "at").where(F.col("other") > F.col("at"))
                 .select(F.col("other").alias("high"), F.least("least", "at").alias("low")))
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(below, "high").where(F.col("low") != F.col("least")).select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        stars = moved.union(below.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now


def connected_components(nodes: DataFrame, edges: DataFrame, order_key) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``a``, ``b`` (undirected);
    ``order_key`` maps a node column to the value that decides "smallest".
    """
    def ordered(name):
        return F.struct(order_key(F.col(name)).alias("k"), F.col(name).alias("n")).alias(name)

    found = star_components(edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
                            .select(ordered("a"), ordered("b")))
    found = found.select(F.col("node.n").alias("node"), F.col("component.n").alias("component"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def resolve_roots(links: DataFrame, max_iter: int = 64) -> DataFrame:
    """Follow parent links to the root by pointer jumping (path doubling).

    ``links`` has one row per node: ``node``, ``parent`` (null for a root).
    For every node with a parent, returns ``node``, ``root`` (the first id on
    the path that is not a node or has no parent) and ``depth`` (steps taken).
    Each round doubles the distance covered, so a chain of length L needs
    about log2(L) rounds.
    """
    checkpoint_root(links.sparkSession)
    n_parts = _partitions(links)
    nodes = links.select("node", "parent").repartition(n_parts, "node").checkpoint()
    # done: the ancestor reached is not a node, or is a node without a parent.
    state = (nodes.where(F.col("parent").isNotNull()).alias("s")
             .join(nodes.alias("p"), F.col("s.parent") == F.col("p.node"), "left")
             .select(F.col("s.node").alias("node"), F.col("s.parent").alias("anc"),
                     F.lit(1).alias("depth"), F.col("p.parent").isNull().alias("done"))
             .repartition(n_parts, "node").checkpoint())
    for _ in range(max_iter):
        if state.where(~F.col("done")).isEmpty():
            break
        jump = state.select(F.col("node").alias("j_node"), F.col("anc").alias("j_anc"),
                            F.col("depth").alias("j_depth"), F.col("done").alias("j_done"))
        # Finished rows stay out of the join: many of them name the same popular ancestor.
        moved = (state.where(~F.col("done")).join(jump, F.col("anc") == F.col("j_node"), "left")
                 .select("node", F.col("j_anc").alias("anc"), (F.col("depth") + F.col("j_depth")).alias("depth"),
                         F.col("j_done").alias("done")))
        state = state.where("done").unionByName(moved).checkpoint()
    else:
        raise RuntimeError("parent links form a circle")
    return state.select("node", F.col("anc").alias("root"), F.col("depth").cast("int").alias("depth"))
