"""Connected components of an undirected graph given as an edge DataFrame.

The graph is contracted at random until no edge is left.  Each round ranks the nodes by
a hash that is new for the round; every node joins the best-ranked node among itself and
its neighbours, edges are redrawn between the joined nodes, and loops and repeats are
dropped.  A round removes a constant share of the nodes on average, whatever the shape
of the graph, so later rounds read ever fewer edges and the loop ends by itself.
Neighbours are reduced with a grouped minimum, which is pre-aggregated before its
shuffle: a node with millions of neighbours (a shared device) costs one row per task.
Each round is checkpointed to the shared folder, so a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sources.storage import ensure_checkpoint_dir


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _contracted(links: DataFrame, joined: DataFrame) -> DataFrame:
    """The edges left between the nodes that others have joined."""
    src = joined.select(F.col("node").alias("src"), F.col("into").alias("new_src"))
    dst = joined.select(F.col("node").alias("dst"), F.col("into").alias("new_dst"))
    return (
        links.join(src, "src").join(dst, "dst")
        .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` where ``component`` is the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the same type.
    Nodes that only appear in ``edges`` are included too; NULL nodes are not.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = edges.select("src", "dst")
    links = undirected(edges).checkpoint()
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        seed = F.lit(len(rounds))

        def rank(name: str, seed: Column = seed) -> Column:
            return F.struct(F.xxhash64(seed, F.col(name)).alias("rank"), F.col(name).alias("id"))

        joined = (
            links.groupBy(F.col("src").alias("node"))
            .agg(F.min(rank("dst")).alias("best"))
            .select("node", F.least(F.col("best"), rank("node"))["id"].alias("into"))
            .checkpoint()
        )
        rounds.append(joined)
        links = _contracted(links, joined).checkpoint()

    all_nodes = nodes.select("node").unionByName(edges.select(F.col("src").alias("node"))).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).where(F.col("node").isNotNull()).distinct()
    if not rounds:
        return all_nodes.select("node", F.col("node").alias("component"))

    # Follow the joins from the last round back to the first, which covers every linked node.
    final = rounds.pop()
    while rounds:
        later = final.select(F.col("node").alias("into"), F.col("into").alias("last"))
        final = rounds.pop().join(later, "into", "left").select(
            "node", F.coalesce("last", "into").alias("into")
        )
    final = final.checkpoint()
    smallest = final.groupBy("into").agg(F.min("node").alias("component"))
    linked = final.join(smallest, "into").select("node", "component")
    return all_nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
