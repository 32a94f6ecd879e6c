"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.session import ensure_checkpoint_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's least neighbour or itself; summed up before the shuffle, so hubs cost no more than others."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def _point_at_lowest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Star step: link each node's higher (or else lower) neighbours to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if upwards else edges
    linked = both.join(_lowest(both), "u")
    moved = linked.where(F.col("v") > F.col("u")) if upwards else linked.select(
        F.explode(F.array("u", "v")).alias("v"), "least")
    return (moved.where(F.col("v") != F.col("least"))
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())


def connected_components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """Return ``node, component`` for every node on an edge; ``component`` is the least node reachable.

    Nodes are integers. Edges count in both directions; repeated edges and loops do not matter, and edges with
    a null end are ignored. A node that has only a loop is left out. Each round is checkpointed to the shared
    folder, so a lost executor costs one round at most. The number of rounds grows with the logarithm of the
    longest path.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest(source, target).alias("u"), F.least(source, target).alias("v"))
             .where(F.col(source).isNotNull() & F.col(target).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    seen = None
    while True:
        # every edge runs from a higher to a lower node, so small stars need one direction only
        stars = _point_at_lowest(_point_at_lowest(stars, True), False).checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        seen = state
