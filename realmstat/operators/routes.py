"""Least-cost routes from many sources at once over a terrain grid.

A source only reaches cells inside its square range, so each source is one small task of its own: it gets the usable
cells of its square and searches them outwards, keeping for each cell the first step of the route to it.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["map_id", "source_x", "source_y"]


def route_table(cells: DataFrame, sources: DataFrame, max_range: int, neighbours: int = 8, allow_safezone: bool = False) -> DataFrame:
    """Cost and first step from each source (map_id, source_x, source_y) to reachable cells.

    ``cells`` are decoded terrain cells (map_id, x, y, walkable, safezone). Every step costs 1.
    """
    steps = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0) and (neighbours == 8 or dx * dy == 0)]
    usable = cells.filter(F.col("walkable") & (F.lit(allow_safezone) | ~F.col("safezone"))).select("map_id", "x", "y")
    src, span = sources.select(*KEY).distinct(), F.sequence(F.lit(-max_range), F.lit(max_range))
    square = (src.select(*KEY, F.explode(span).alias("dx")).select(*KEY, "dx", F.explode(span).alias("dy"))
              .select(*KEY, (F.col("source_x") + F.col("dx")).alias("x"), (F.col("source_y") + F.col("dy")).alias("y")))
    region = square.join(usable.withColumn("usable", F.lit(True)), ["map_id", "x", "y"], "left").na.fill(False, ["usable"])

    def search(square: pd.DataFrame) -> pd.DataFrame:
        map_id, *source = (int(square[name].iloc[0]) for name in KEY)
        source = tuple(source)
        open_cells = set(square.loc[square["usable"], ["x", "y"]].itertuples(index=False, name=None))
        found, waiting = {source: (0, None, None)}, deque([source] if source in open_cells else [])
        while waiting:
            x, y = waiting.popleft()
            cost, *first = found[x, y]
            for dx, dy in steps:
                cell = x + dx, y + dy
                if cell in open_cells and cell not in found:
                    found[cell] = (cost + 1, *(first if cost else cell))
                    waiting.append(cell)
        rows = [(map_id, *source, *cell, *route) for cell, route in found.items()]
        return pd.DataFrame(rows, columns=[*KEY, "x", "y", "cost", "next_x", "next_y"]).astype({"next_x": "Int32", "next_y": "Int32"})

    return region.groupBy(*KEY).applyInPandas(search, "map_id int, source_x int, source_y int, x int, y int, cost int, next_x int, next_y int")
