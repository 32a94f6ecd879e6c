"""Guild, friend and alliance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.sources.tables import read_table


def guild_roster(spark: SparkSession, root: str) -> DataFrame:
    """Guild members with names and roles, enriched with account data where it exists."""
    guilds = read_table(spark, root, "guilds").select(
        "guild_id", F.col("name").alias("guild_name"), "master_character_id")
    chars = read_table(spark, root, "characters").select(
        "character_id", F.col("name").alias("character_name"), "guild_role", "level",
        "account_id", "guild_id")
    accounts = read_table(spark, root, "accounts").select(
        "account_id", "login_name", F.col("state").alias("account_state"))
    return (chars.join(guilds, "guild_id", "inner").join(accounts, "account_id", "left")
            .select("guild_id", "guild_name", "character_id", "character_name", "guild_role",
                    "level", "account_id", "login_name", "account_state",
                    F.coalesce(F.col("character_id") == F.col("master_character_id"),
                               F.lit(False)).alias("is_master")))


GUILD_ROSTER_SQL = """
select g.guild_id, g.name as guild_name, c.character_id, c.name as character_name, c.guild_role,
  c.level, c.account_id, a.login_name, a.state as account_state,
  coalesce(c.character_id = g.master_character_id, false) as is_master
from characters c join guilds g on g.guild_id = c.guild_id
left join accounts a on a.account_id = c.account_id
"""


def friend_list_view(spark: SparkSession, root: str) -> DataFrame:
    """Friend entries resolved to characters by exact, unique name; open requests marked."""
    chars = read_table(spark, root, "characters")
    unique_names = (chars.groupBy("name")
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("character_id").alias("friend_id"))
                    .filter(F.col("_n") == 1).select(F.col("name").alias("friend_name"), "friend_id"))
    entries = chars.select("character_id", F.col("name").alias("character_name"),
                           F.explode("friends").alias("f")).select(
        "character_id", "character_name", F.col("f.friend_name").alias("friend_name"),
        F.col("f.accepted").alias("accepted"), F.col("f.requested_at").alias("requested_at"))
    resolved = entries.join(unique_names, "friend_name", "inner")
    merged = resolved.groupBy("character_id", "friend_id").agg(
        F.first("character_name").alias("character_name"),
        F.first("friend_name").alias("friend_name"),
        F.coalesce(F.bool_or("accepted"), F.lit(False)).alias("accepted"),
        F.min("requested_at").alias("requested_at"))
    return merged.select("character_id", "character_name", "friend_id", "friend_name",
                         "accepted", "requested_at", (~F.col("accepted")).alias("request_open"))


FRIEND_LIST_VIEW_SQL = """
with u as (
  select name, min(character_id) as friend_id from characters group by name having count(*) = 1
), e as (
  select c.character_id, c.name as character_name, f.friend_name, f.accepted, f.requested_at
  from characters c, unnest(c.friends) as t(f)
)
select e.character_id, any_value(e.character_name) as character_name, u.friend_id,
  any_value(e.friend_name) as friend_name, coalesce(bool_or(e.accepted), false) as accepted,
  min(e.requested_at) as requested_at, not coalesce(bool_or(e.accepted), false) as request_open
from e join u on u.name = e.friend_name
group by e.character_id, u.friend_id
"""


def alliance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Guild count, member count and total score under each alliance master guild."""
    guilds = read_table(spark, root, "guilds")
    members = (read_table(spark, root, "characters").filter(F.col("guild_id").isNotNull())
               .groupBy("guild_id").agg(F.count(F.lit(1)).alias("_members")))
    in_alliance = (guilds.filter(F.col("alliance_master_guild_id").isNotNull())
                   .join(members, "guild_id", "left"))
    rolled = in_alliance.groupBy("alliance_master_guild_id").agg(
        F.count(F.lit(1)).alias("guild_count"),
        F.coalesce(F.sum("_members"), F.lit(0)).alias("member_count"),
        F.sum("score").alias("total_score"))
    masters = guilds.select(F.col("guild_id").alias("alliance_master_guild_id"),
                            F.col("name").alias("master_guild_name"))
    return rolled.join(masters, "alliance_master_guild_id", "inner").select(
        "alliance_master_guild_id", "master_guild_name",
        F.col("guild_count").cast("bigint"), F.col("member_count").cast("bigint"),
        F.col("total_score").cast("bigint"))


ALLIANCE_ROLLUP_SQL = """
select g.alliance_master_guild_id, m.name as master_guild_name, count(*) as guild_count,
  coalesce(sum(mc.n), 0) as member_count, sum(g.score) as total_score
from guilds g
join guilds m on m.guild_id = g.alliance_master_guild_id
left join (select guild_id, count(*) n from characters where guild_id is not null group by 1) mc
  on mc.guild_id = g.guild_id
group by g.alliance_master_guild_id, m.name
"""


def player_kills(actions: DataFrame) -> DataFrame:
    """Kills of players, one row per action_id."""
    return (actions.filter((F.col("kind") == "kill") & F.col("target_is_player"))
            .dropDuplicates(["action_id"]))


def rival_kill_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Mark player kills between characters of rival guilds, in either direction.

    Rivalry holds between alliances; instead of expanding every guild pair
    across two alliances, each guild maps to its alliance and the kill's
    alliance pair is looked up in the (small) rivalry table.
    """
    guilds = read_table(spark, root, "guilds")
    alliance_of = guilds.select(
        "guild_id", F.coalesce("alliance_master_guild_id", "guild_id").alias("alliance"))
    hostile = guilds.filter(F.col("hostile_guild_id").isNotNull()).select(
        F.coalesce("alliance_master_guild_id", "guild_id").alias("a1"),
        F.col("hostile_guild_id").alias("hg"))
    hostile = hostile.join(alliance_of.withColumnRenamed("guild_id", "hg"), "hg", "left").select(
        "a1", F.coalesce("alliance", "hg").alias("a2"))
    rivals = hostile.select(F.least("a1", "a2").alias("lo"), F.greatest("a1", "a2").alias("hi")
                            ).distinct().withColumn("_rival", F.lit(True))
    chars = read_table(spark, root, "characters").select("character_id", "guild_id")
    kills = player_kills(read_table(spark, root, "player_actions")).select(
        "action_id", F.col("character_id").alias("killer"), F.col("target_id").alias("victim"))
    tagged = (kills
              .join(chars.select(F.col("character_id").alias("killer"),
                                 F.col("guild_id").alias("killer_guild_id")), "killer", "left")
              .join(chars.select(F.col("character_id").alias("victim"),
                                 F.col("guild_id").alias("victim_guild_id")), "victim", "left"))
    ka = alliance_of.select(F.col("guild_id").alias("killer_guild_id"), F.col("alliance").alias("_ka"))
    va = alliance_of.select(F.col("guild_id").alias("victim_guild_id"), F.col("alliance").alias("_va"))
    tagged = (tagged.join(ka, "killer_guild_id", "left").join(va, "victim_guild_id", "left")
              .withColumn("_ka", F.coalesce("_ka", "killer_guild_id"))
              .withColumn("_va", F.coalesce("_va", "victim_guild_id")))
    pair = tagged.withColumn("lo", F.least("_ka", "_va")).withColumn("hi", F.greatest("_ka", "_va"))
    return pair.join(rivals, ["lo", "hi"], "left").select(
        "action_id", "killer_guild_id", "victim_guild_id",
        (F.col("killer_guild_id").isNotNull() & F.col("victim_guild_id").isNotNull()
         & F.coalesce("_rival", F.lit(False))).alias("rival"))


RIVAL_KILL_TAGGING_SQL = """
with al as (select guild_id, coalesce(alliance_master_guild_id, guild_id) as alliance from guilds),
h as (
  select coalesce(g.alliance_master_guild_id, g.guild_id) as a1,
         coalesce(al.alliance, g.hostile_guild_id) as a2
  from guilds g left join al on al.guild_id = g.hostile_guild_id
  where g.hostile_guild_id is not null
), r as (select distinct least(a1, a2) lo, greatest(a1, a2) hi from h),
k as (
  select distinct action_id, character_id as killer, target_id as victim from player_actions
  where kind = 'kill' and target_is_player
), t as (
  select k.action_id, ck.guild_id as kg, cv.guild_id as vg,
         coalesce(ak.alliance, ck.guild_id) as ka, coalesce(av.alliance, cv.guild_id) as va
  from k left join characters ck on ck.character_id = k.killer
  left join characters cv on cv.character_id = k.victim
  left join al ak on ak.guild_id = ck.guild_id
  left join al av on av.guild_id = cv.guild_id
)
select t.action_id, t.kg as killer_guild_id, t.vg as victim_guild_id,
  (t.kg is not null and t.vg is not null and r.lo is not null) as rival
from t left join r on r.lo = least(t.ka, t.va) and r.hi = greatest(t.ka, t.va)
"""
