"""Erase accounts from the player tables, together with all they own and what other rows say about them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.plans.players import BANNED
from realmstat.session import scratch_path
from realmstat.sources.tables import read_table, table_path

TABLES = ("accounts", "characters", "guilds", "parties", "inventory_items", "player_actions", "login_sessions",
          "coin_grants", "capture_lines", "shop_purchases")


class Erased:
    """The erased accounts and characters, the captures of their sessions, and the names that only they had."""

    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame) -> None:
        characters = read_table(spark, root, "characters").select("character_id", "account_id", "name")
        self.accounts = accounts.select("account_id").distinct()
        self.characters = characters.join(self.accounts, "account_id", "left_semi").select("character_id").distinct()
        remaining = characters.join(self.accounts, "account_id", "left_anti")
        self.names = characters.join(self.accounts, "account_id", "left_semi").join(remaining, "name", "left_anti").select("name").distinct()
        sessions = read_table(spark, root, "login_sessions")
        gone = [sessions.join(ids, key, "left_semi") for ids, key in ((self.accounts, "account_id"), (self.characters, "character_id"))]
        self.captures = gone[0].unionByName(gone[1]).where("capture_file is not null").select("capture_file").distinct()


def _flagged(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add a boolean: whether ``column`` holds one of the distinct ``values``."""
    return rows.join(values.toDF(column).withColumn(flag, F.lit(True)), column, "left").na.fill(False, [flag])


def _listed(rows: DataFrame, column: str, element: str, values: DataFrame) -> DataFrame:
    """Add ``_gone``, the values that an array column mentions, or null. Equal arrays are looked up once."""
    lists = rows.select(column).distinct()
    hits = (lists.select(column, F.explode(element).alias("_value")).join(values.toDF("_value"), "_value", "left_semi")
            .groupBy(column).agg(F.collect_set("_value").alias("_gone")))
    return rows.join(hits, column, "left")


def marked(rows: DataFrame, erased: Erased, name: str) -> DataFrame:
    """The rows with mentions of the erased cleared, and two flags: ``_removed`` and ``_changed``."""
    columns, removed, changed = rows.columns, F.lit(False), F.lit(False)
    keys = [("account_id", erased.accounts), ("owner_account_id", erased.accounts), ("character_id", erased.characters), ("owner_character_id", erased.characters)]
    for key, values in keys + ([("capture_file", erased.captures)] if name == "capture_lines" else []):
        if key in columns:
            rows = _flagged(rows, key, values, f"_by_{key}")
            removed = removed | F.col(f"_by_{key}")

    def clear(column: str, hit: Column, value: Column) -> None:
        nonlocal rows, changed
        rows = rows.withColumn(f"_new_{column}", F.when(hit, value).otherwise(F.col(column)))
        changed = changed | hit

    if "master_character_id" in columns:
        rows = _flagged(rows, "master_character_id", erased.characters, "_master")
        clear("master_character_id", F.col("_master"), F.lit(None))
    if "target_is_player" in columns:
        rows = _flagged(rows, "target_id", erased.characters, "_target")
        clear("target_id", F.col("_target") & F.coalesce("target_is_player", F.lit(False)), F.lit(None))
    if "recipient_name" in columns:
        rows = _flagged(rows, "recipient_name", erased.names, "_recipient")
        clear("recipient_name", F.col("_recipient"), F.lit(""))
    if "member_character_ids" in columns:
        rows = _listed(rows, "member_character_ids", "member_character_ids", erased.characters)
        clear("member_character_ids", F.col("_gone").isNotNull(), F.filter("member_character_ids", lambda m: m.isNull() | ~F.array_contains("_gone", m)))
    if "friends" in columns:
        rows = _listed(rows, "friends", "friends.friend_name", erased.names)
        clear("friends", F.col("_gone").isNotNull(), F.filter("friends", lambda f: f["friend_name"].isNull() | ~F.array_contains("_gone", f["friend_name"])))
    return rows.select(*[F.col(f"_new_{c}").alias(c) if f"_new_{c}" in rows.columns else F.col(c) for c in columns],
                       removed.alias("_removed"), (~removed & changed).alias("_changed"))


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"), F.count_if("_removed").alias("removed_rows"), F.count_if("_changed").alias("changed_rows"))


def erase_accounts(spark: SparkSession, root: str, accounts: DataFrame, out_root: str) -> DataFrame:
    """Write all player tables without the given accounts below ``out_root``, and count the changes per table.

    ``accounts`` has a column ``account_id``. The source tables stay as they are. Raises an error if a written table
    still mentions an erased account or character.
    """
    work = scratch_path(spark, "erased")
    accounts.select("account_id").distinct().write.parquet(f"{work}/accounts")
    erased, report = Erased(spark, root, spark.read.parquet(f"{work}/accounts")), None
    for part in ("characters", "names", "captures"):
        getattr(erased, part).write.parquet(f"{work}/{part}")
        setattr(erased, part, spark.read.parquet(f"{work}/{part}"))
    for name in TABLES:
        rows = marked(spark.read.parquet(table_path(root, name)), erased, name)
        rows.where("not _removed").drop("_removed", "_changed").write.parquet(table_path(out_root, name))
        counts = _counts(rows, name)
        report = counts if report is None else report.unionByName(counts)
    left = [name for name in TABLES if not marked(spark.read.parquet(table_path(out_root, name)), erased, name).where("_removed or _changed").isEmpty()]
    if left:
        raise RuntimeError(f"erased accounts are still mentioned in {', '.join(left)}")
    report.write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def account_erasure(spark: SparkSession, root: str, account_ids: Sequence[int] | None = None, out_root: str | None = None) -> DataFrame:
    """Erase the given accounts, by default all banned ones, from a copy of the player tables; changes per table."""
    if account_ids is None:
        accounts = read_table(spark, root, "accounts").where(F.col("state").isin(*BANNED))
    else:
        accounts = spark.createDataFrame([(i,) for i in account_ids], "account_id bigint")
    return erase_accounts(spark, root, accounts, out_root or scratch_path(spark, "after-erasure"))
