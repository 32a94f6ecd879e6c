"""Exact money splits: largest-remainder apportionment and redistribution of forfeits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def apportion(shares: DataFrame, group_cols: Sequence[str], amount: str, weight: str,
              order_cols: Sequence[str], out: str = "share") -> DataFrame:
    """Largest-remainder split of ``amount`` over the rows of each group, summing exactly.

    Each row gets ``amount * w div W``; the units left over go one each to the
    rows with the largest positive remainders, ties to the earlier row in
    ``order_cols``.  Negative weights count as 0; if all weights are 0 the
    split is equal and every remainder counts as 1.  Products are decimals,
    so large amounts cannot overflow.
    """
    group_cols = list(group_cols)
    g = Window.partitionBy(*group_cols)
    w = F.greatest(F.col(weight), F.lit(0)).cast("decimal(38,0)")
    df = (shares.withColumn("_wt", w)
          .withColumn("_wsum", F.sum("_wt").over(g))
          .withColumn("_n", F.count(F.lit(1)).over(g))
          .withColumn("_amt", F.col(amount).cast("decimal(38,0)")))
    product = F.col("_amt") * F.col("_wt")
    base = F.when(F.col("_wsum") == 0, F.expr("_amt div _n")).otherwise(F.expr("(_amt * _wt) div _wsum"))
    rem = F.when(F.col("_wsum") == 0, F.lit(1)).otherwise(product - F.expr("((_amt * _wt) div _wsum)") * F.col("_wsum"))
    df = df.withColumn("_base", base.cast("decimal(38,0)")).withColumn("_rem", rem.cast("decimal(38,0)"))
    df = df.withColumn("_left", F.col("_amt") - F.sum("_base").over(g))
    order: list[Column] = [F.col("_rem").desc()] + [F.col(c).asc() for c in order_cols]
    df = df.withColumn("_place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    bonus = F.when((F.col("_rem") > 0) & (F.col("_place") <= F.col("_left")), 1).otherwise(0)
    return (df.withColumn(out, (F.col("_base") + bonus).cast("bigint"))
            .drop("_wt", "_wsum", "_n", "_amt", "_base", "_rem", "_left", "_place"))
