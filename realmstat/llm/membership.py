"""A fixed-size bitmap of 64-bit keys, to drop rows before a join without ever dropping a match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap's bits (2 MiB). More keys only let more rows through to the join that follows.
BITS = 1 << 24


def key_bitmap(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Bitmap with a bit for each key's lowest bits. Spark sets the bits; at most ``bits / 32`` words
    reach the driver, whatever the number of keys."""
    bit = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (keys.where(F.col(column).isNotNull())
             .select(F.shiftright(bit, 5).alias("word"),
                     F.expr(f"shiftleft(1L, cast({column} & 31 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bit")).toPandas())
    bitmap = np.zeros(bits // 32, dtype=np.uint32)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bit"].to_numpy(dtype=np.int64)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely absent."""
    low = keys & np.uint64(len(bitmap) * 32 - 1)
    return (bitmap[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0
