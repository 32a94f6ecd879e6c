"""Positions, ranks, paging and top-n per key.

``bucketed_positions`` numbers rows in a total order within a few large groups
without funnelling a group into one task: rows are counted per coarse bucket
(a prefix of the sort key), bucket offsets come from a running sum over the
small count table, and rows are numbered only within their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_cumsum(df: DataFrame, group_cols: Sequence[str],
                    bucket_order: Sequence[Column], bucket_cols: Sequence[str],
                    row_order: Sequence[Column], value: Column, out: str,
                    inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` within ``group_cols`` in a total order.

    The total order is ``bucket_order`` then ``row_order``; ``bucket_cols``
    are the columns ``bucket_order`` sorts (already present on ``df``), and
    must be a prefix of the total order so that buckets never interleave.
    Bucket totals are summed over the small per-bucket table; rows are only
    ordered within their bucket, so no group needs a single task.
    """
    group_cols = list(group_cols)
    keys = group_cols + list(bucket_cols)
    df = df.withColumn("_v", value)
    totals = df.groupBy(*keys).agg(F.sum("_v").alias("_bucket_total"))
    before = Window.partitionBy(*group_cols).orderBy(*bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0))).drop("_bucket_total")
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*row_order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    summed = df.withColumn("_in_bucket", F.coalesce(F.sum("_v").over(within), F.lit(0)))
    renamed = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    cond = None
    for k in keys:
        c = summed[k].eqNullSafe(renamed[f"_o_{k}"])
        cond = c if cond is None else cond & c
    return (summed.join(renamed, cond, "inner")
            .withColumn(out, F.col("_offset") + F.col("_in_bucket"))
            .drop("_offset", "_in_bucket", "_v", *[f"_o_{k}" for k in keys]))


def bucketed_positions(df: DataFrame, group_cols: Sequence[str],
                       bucket_order: Sequence[Column], bucket_cols: Sequence[str],
                       row_order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of each row within ``group_cols`` (see ``bucketed_cumsum``)."""
    counted = bucketed_cumsum(df, group_cols, bucket_order, bucket_cols, row_order,
                              F.lit(1), out)
    return counted.withColumn(out, F.col(out).cast("int"))


def top_n_per_key(df: DataFrame, key_cols: Sequence[str], order: Sequence[Column],
                  n: int, out: str = "recency") -> DataFrame:
    """Rows among the first ``n`` per key in ``order``, numbered from 1."""
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


def page(df: DataFrame, order: Sequence[Column], skip: int, count: int,
         out: str = "place") -> DataFrame:
    """Places ``skip + 1`` to ``skip + count`` of ``df`` in ``order``.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``skip + count`` rows ever meet in one task; they are then numbered.
    """
    top = df.orderBy(*order).limit(skip + count)
    ranked = top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col(out) > skip)


def consecutive_ranks(df: DataFrame, key_cols: Sequence[str], order: Sequence[Column],
                      out: str = "rank") -> DataFrame:
    """Ranks 1, 2, 3, ... within each key, no shared ranks."""
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int"))
