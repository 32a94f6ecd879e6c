"""Repair storages whose items overlap or stick out, since a character with such items can't be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.functions.columns import tier_case
from realmstat.functions.folds import ordered_fold
from realmstat.session import scratch_path
from realmstat.sources.store import commit_tables, committed_table
from realmstat.sources.tables import read_table

#: Slots in a row of every grid.
ROW = 8
#: The grids of a character's inventory and of an account's vault: (first slot, number of slots).
INVENTORY_GRIDS = ((12, 64), (76, 32), (108, 32), (140, 32), (172, 32), (204, 32))
VAULT_GRID = (0, 240)
#: Inventory slots below the first grid are worn items: one each, of any size.
MAIN_GRID = INVENTORY_GRIDS[0][0]


def _mask(place: int, width: int, height: int, size: int) -> int:
    """Bits of the slots that an item covers from a place in its grid, or 0 if it sticks out."""
    if place % ROW + width > ROW or place + ROW * (height - 1) >= size:
        return 0
    return sum(((1 << width) - 1) << (place + ROW * row) for row in range(height))


def placed_items(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep items where they fit, and move the others to the first free place of their grid.

    Returns ``item_id, old_slot, new_slot, status`` for each item in a vault or inventory. ``new_slot`` is null where
    there was no room. A grid's items pass by in order, twice; only its occupied slots are held in memory.
    """
    sizes = catalog.select("item_def_id", F.greatest("width", F.lit(1)).alias("width"), F.greatest("height", F.lit(1)).alias("height"))
    vault, worn = F.col("storage") == "vault", (F.col("storage") == "inventory") & (F.col("slot") < MAIN_GRID)
    start = F.when(vault, VAULT_GRID[0]).otherwise(tier_case(F.col("slot"), [(first, first) for first, _ in INVENTORY_GRIDS]))
    size = F.when(vault, VAULT_GRID[1]).otherwise(tier_case(F.col("slot"), INVENTORY_GRIDS))
    rows = (items.join(sizes, "item_def_id").withColumn("owner", F.when(vault, F.col("owner_account_id")).when(F.col("storage") == "inventory", F.col("owner_character_id")))
            .where("owner is not null and slot >= 0").where(F.col("slot") < F.when(vault, sum(VAULT_GRID)).otherwise(sum(INVENTORY_GRIDS[-1])))
            .select("item_id", "storage", "owner", "slot", "width", "height", worn.alias("worn"),
                    F.when(worn, F.col("slot")).otherwise(start).alias("grid"), F.when(worn, 1).otherwise(size).alias("size")))
    key, schema = ["storage", "owner", "grid", "worn"], "storage string, owner bigint, item_id bigint, slot int, width int, height int, grid int, size int, kept boolean"

    def covered(row, place: int) -> int:
        return 1 if getattr(row, "worn", False) else _mask(place, int(row.width), int(row.height), int(row.size))

    def keep(taken: int, row, out: list) -> int:
        mask = covered(row, int(row.slot - row.grid))
        fits = mask > 0 and not taken & mask
        home = (MAIN_GRID, INVENTORY_GRIDS[0][1]) if row.worn and not fits else (int(row.grid), int(row.size))
        out.append((row.storage, row.owner, row.item_id, row.slot, row.width, row.height, *home, fits))
        return taken | mask if fits else taken

    kept = ordered_fold(rows, key, ["item_id"], lambda key: 0, keep, schema)

    def move(taken: int, row, out: list) -> int:
        if row.kept:
            worn = row.storage == "inventory" and row.slot < MAIN_GRID
            out.append((row.item_id, row.slot, row.slot, "kept"))
            return taken if worn else taken | covered(row, int(row.slot - row.grid))
        for place in range(int(row.size)):
            mask = covered(row, place)
            if mask and not taken & mask:
                out.append((row.item_id, row.slot, int(row.grid) + place, "moved"))
                return taken | mask
        out.append((row.item_id, row.slot, None, "no_room"))
        return taken

    ordered = kept.withColumn("turn", F.when(F.col("kept"), 0).otherwise(1)).withColumn("last_first", -F.col("item_id"))
    return ordered_fold(ordered, ["storage", "owner", "grid"], ["turn", "last_first"], lambda key: 0, move,
                        "item_id bigint, old_slot int, new_slot int, status string")


def storage_repair(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Where each stored item lies after the repair.

    Writes the tables ``report``, ``inventory_items`` with the new slots and ``quarantine``, the items without room,
    in one commit at ``out_path``.
    """
    path, work = out_path or scratch_path(spark, "storages"), scratch_path(spark, "placed")
    items = read_table(spark, root, "inventory_items")
    placed_items(items, read_table(spark, root, "item_catalog")).write.parquet(work)
    report = spark.read.parquet(work)
    moved = items.join(report.select("item_id", "new_slot", "status"), "item_id", "left")
    homeless = F.coalesce(F.col("status") == "no_room", F.lit(False))
    commit_tables(spark, path, append={}, replace={
        "report": report, "quarantine": moved.where(homeless).select(*items.columns),
        "inventory_items": moved.where(~homeless).withColumn("slot", F.coalesce("new_slot", "slot")).select(*items.columns)})
    return committed_table(spark, path, "report")
