"""Groups of connected nodes in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, root``.

    ``links`` has integer columns ``a`` and ``b``; direction and repetition don't matter. Every round each node takes
    the smallest root among its neighbours, then follows that root's own root, so distances shrink by half or more.
    Rounds are checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = ends.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct().checkpoint()
    roots = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root")).checkpoint()
    while True:
        seen = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("nearby"))
        nearer = roots.join(seen, "node").select("node", "root", F.least("root", "nearby").alias("next"))
        further = roots.select(F.col("node").alias("next"), F.col("root").alias("last"))
        moved = nearer.join(further, "next").select("node", F.col("last").alias("root"), (F.col("last") != F.col("root")).alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots
