"""Spatial joins on a map grid: square-range pairs and nearest neighbours.

Positions are bucketed into square cells of side ``max(radius, 1)``.  Every
pair within the radius then lies in the same or an adjacent cell, so one side
is replicated into the 3 x 3 neighbouring cells and the join is an equi-join
on (map, cell) followed by the exact distance filter - no cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.operators.ranking import top_n_per_key

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cells(df: DataFrame, size: int) -> DataFrame:
    return (df.withColumn("_cx", F.floor(F.col("x") / size).cast("int"))
            .withColumn("_cy", F.floor(F.col("y") / size).cast("int")))


def range_pairs(points: DataFrame, radius: int) -> DataFrame:
    """Ordered candidate pairs (a, b), a != b, same map, |dx| <= radius and |dy| <= radius.

    ``points`` has (id, map_id, x, y).  Both orders of every pair are returned.
    """
    size = max(int(radius), 1)
    a = _cells(points, size).select(
        F.col("id").alias("a_id"), "map_id", F.col("x").alias("ax"), F.col("y").alias("ay"),
        "_cx", "_cy")
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    b = (_cells(points, size).select(
        F.col("id").alias("b_id"), "map_id", F.col("x").alias("bx"), F.col("y").alias("by"),
        F.explode(F.transform(shifts, lambda s: F.struct(
            (F.col("_cx") + s["dx"]).alias("cx"), (F.col("_cy") + s["dy"]).alias("cy")))).alias("_c"))
        .select("b_id", "map_id", "bx", "by", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy")))
    joined = a.join(b, ["map_id", "_cx", "_cy"], "inner")
    return joined.filter(
        (F.col("a_id") != F.col("b_id"))
        & (F.abs(F.col("bx") - F.col("ax")) <= radius)
        & (F.abs(F.col("by") - F.col("ay")) <= radius)
    ).select("a_id", "b_id", "map_id", (F.col("bx") - F.col("ax")).alias("dx"),
             (F.col("by") - F.col("ay")).alias("dy"))


def nearest_within(points: DataFrame, radius: int) -> DataFrame:
    """For each point, the nearest other point in range by (dx^2 + dy^2, id).

    Points of one place share a summary: their two smallest ids. Only occupied places are compared, so a crowd on one
    place costs no more than two points there.
    """
    place = ["map_id", "x", "y"]
    firsts = top_n_per_key(points.select("id", *place), place, [F.col("id").asc()], 2, "nth")
    places = firsts.groupBy(*place).agg(F.min("id").alias("first"), F.max(F.when(F.col("nth") == 2, F.col("id"))).alias("second"))
    around = range_pairs(places.select(F.col("first").alias("id"), *place), radius)
    nearest = around.groupBy(F.col("a_id").alias("first")).agg(
        F.min(F.struct((F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")).cast("int").alias("distance_sq"), F.col("b_id").alias("nearest_id"))).alias("elsewhere"))
    here = F.when(F.col("id") != F.col("first"), F.col("first")).otherwise(F.col("second"))
    found = points.select("id", *place).join(places.join(nearest, "first", "left"), place)
    return found.select("id", F.coalesce(here, F.col("elsewhere.nearest_id")).alias("nearest_id"),
                        F.when(here.isNotNull(), 0).otherwise(F.col("elsewhere.distance_sq")).alias("distance_sq")).where("nearest_id is not null")
