"""Bring the players of merged servers into one database, which takes each name once and limits its length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.operators.ranking import bucketed_positions
from realmstat.session import scratch_path
from realmstat.sources.store import commit_tables, committed_table
from realmstat.sources.tables import table_path

#: What has names: (kind, table, id, name, time of creation, longest name in code points).
NAMED = (("account", "accounts", "account_id", "login_name", "registered_at", 10),
         ("character", "characters", "character_id", "name", "created_at", 10),
         ("guild", "guilds", "guild_id", "name", "created_at", 8))
#: New names keep so many code points of the old one; a number of fixed width follows.
KEPT_LETTERS = 3


def new_names(rows: DataFrame, limit: int) -> DataFrame:
    """``id, old_name, new_name`` of all rows that can't keep their name.

    ``rows`` has ``id, name, since``. The oldest row of a name within the limit keeps it. The others are numbered within
    the group that shares their first letters. Names that are kept may look like numbered ones; the k-th new name takes
    the k-th number that none of them has. That number is k plus the taken numbers with at most k free ones before
    them, so no name has to be tried out.
    """
    width = limit - KEPT_LETTERS
    oldest = rows.where(F.length("name") <= limit).groupBy("name").agg(F.min(F.struct("since", "id")).alias("oldest")).select("name", F.col("oldest.id").alias("keeper"))
    owned = rows.join(oldest, "name", "left").withColumn("stem", F.rpad(F.substring("name", 1, KEPT_LETTERS), KEPT_LETTERS, "0"))
    keeps = F.coalesce(F.col("keeper") == F.col("id"), F.lit(False))

    def numbered(frame: DataFrame, order: str, share: F.Column) -> DataFrame:
        return bucketed_positions(frame.withColumn("share", share), ["stem"], [F.col("share").asc()], ["share"], [F.col(order).asc()]).withColumn("at", F.col("position") - 1)

    tail = F.substring("name", KEPT_LETTERS + 1, width)
    taken = (owned.where(keeps & (F.length("name") == limit) & tail.rlike(f"^[0-9a-z]{{{width}}}$"))
             .select("stem", F.conv(tail, 36, 10).cast("bigint").alias("number")))
    taken = numbered(taken, "number", F.expr("number div 100000")).select(
        "stem", (F.col("number") - F.col("at")).alias("place"), F.lit(0).alias("wants"), F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("name"))
    wanting = numbered(owned.where(~keeps), "id", F.expr("id div 100000")).select("stem", F.col("at").cast("bigint").alias("place"), F.lit(1).alias("wants"), "id", "name")
    # in the order of free numbers, a row's position counts the taken ones before it and the wanting ones up to it
    both = taken.unionByName(wanting).withColumn("share", F.expr("place div 100000"))
    placed = bucketed_positions(both, ["stem"], [F.col("share").asc()], ["share"], [F.col("place").asc(), F.col("wants").asc()]).where("wants = 1")
    number = F.lower(F.conv((F.col("position") - 1).cast("string"), 10, 36))
    fits = F.when(F.length(number) <= width, F.lpad(number, width, "0")).otherwise(F.raise_error(F.lit("too many names begin alike")).cast("string"))
    return placed.select("id", F.col("name").alias("old_name"), F.concat("stem", fits).alias("new_name"))


def merged_server_names(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """All renamed accounts, characters and guilds.

    Writes the three tables in full with their new names, and ``renamed``, in one commit at ``out_path``. Raises an error
    instead if a name would be too long or occur twice.
    """
    path, work = out_path or scratch_path(spark, "merged"), scratch_path(spark, "names")
    tables, changes = {}, []
    for kind, table, key, name, since, limit in NAMED:
        rows = spark.read.parquet(table_path(root, table))
        new_names(rows.select(F.col(key).alias("id"), F.col(name).alias("name"), F.col(since).alias("since")), limit).write.parquet(f"{work}/{kind}")
        renamed = spark.read.parquet(f"{work}/{kind}")
        merged = rows.join(renamed.select(F.col("id").alias(key), "new_name"), key, "left")
        tables[table] = merged.withColumn(name, F.coalesce("new_name", name)).select(*rows.columns)
        wrong = tables[table].groupBy(name).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | (F.length(name) > limit))
        if not wrong.isEmpty():
            raise RuntimeError(f"names of {table} are not unique within {limit} letters")
        changes.append(renamed.select(F.lit(kind).alias("kind"), "id", "old_name", "new_name"))
    commit_tables(spark, path, append={}, replace={**tables, "renamed": reduce(DataFrame.unionByName, changes)})
    return committed_table(spark, path, "renamed")
