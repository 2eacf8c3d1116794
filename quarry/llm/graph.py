"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _hook(edges: DataFrame) -> DataFrame:
    """Link every node of each neighbourhood in ``edges`` (node, near) to the smallest one in it."""
    least = edges.groupBy(F.col("node").alias("hub")).agg(F.min("near").alias("least"))
    return edges.join(least, edges.node == least.hub)


def _contract(links: DataFrame) -> DataFrame:
    """One round over ``links`` (node, near) with near < node: large stars, then small stars."""
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    large = _hook(both).where("near > node").select(
        F.col("near").alias("node"), F.least("node", "least").alias("near")
    ).distinct()
    small = _hook(large)
    return (
        small.select(F.explode(F.array(F.struct("node", F.col("least").alias("near")),
                                       F.struct(F.col("near").alias("node"), F.col("least").alias("near")))).alias("e"))
        .select("e.*").where("node > near").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction; repeated
    edges, loops and null ends are allowed (loops and null ends link nothing).
    Returns ``node, component``; nodes without an edge to another node are absent.
    Every round stores the contracted edges, so lineage stays short; the number of
    rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            heads = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return links.select("node", F.col("near").alias("component")).union(heads)
        state, links = now, stored(_contract(links))
