"""Reward, loss and participation jobs: mini-game rewards, party experience, death losses,
quest progress, siege participation, loot picks, siege tax and contender selection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.functions.columns import tier_case
from realmstat.operators.ranking import consecutive_ranks
from realmstat.plans.events import SERVER_EVENT_INGEST_SQL, match_finishers, server_events
from realmstat.plans.progression import MAX_LEVEL, level_threshold
from realmstat.plans.social import player_kills
from realmstat.plans.world import SIEGE_SCHEDULE, tag_weekly_phase
from realmstat.sources.tables import read_table

# Mini-game reward rules: (game or None for any, best rank, worst rank, needs success,
# needs killed target, bonus score, money).
MINIGAME_REWARDS: tuple[tuple[str | None, int, int, bool, bool, int, int], ...] = (
    (None, 1, 1, True, False, 500, 100000),
    (None, 2, 3, True, False, 300, 50000),
    (None, 1, 10, False, False, 50, 5000),
    (None, 1, 100, False, True, 100, 0),
    ("crimson_square", 1, 5, True, False, 200, 20000),
)


def minigame_rewards(spark: SparkSession, root: str,
                     rules: Sequence[tuple] = MINIGAME_REWARDS) -> DataFrame:
    """Every reward whose rank, outcome flags and required kill hold, with bonus score and money per player.

    Ranks come before reward bonuses (the match ranking); the rule table is
    small and broadcast.
    """
    finishers = match_finishers(server_events(spark, root))
    ranked = consecutive_ranks(finishers, ["match_id"],
                               [F.col("score").desc_nulls_last(), F.col("entry_no").asc()])
    rule_df = spark.createDataFrame(
        [(i,) + tuple(r) for i, r in enumerate(rules)],
        "rule_id int, r_game string, best int, worst int, needs_success boolean, needs_kill boolean, "
        "bonus_score int, money bigint")
    cond = ((F.col("r_game").isNull() | (F.col("r_game") == F.col("game")))
            & F.col("rank").between(F.col("best"), F.col("worst"))
            & (~F.col("needs_success") | F.coalesce("success", F.lit(False)))
            & (~F.col("needs_kill") | F.coalesce("killed_target", F.lit(False))))
    matched = ranked.join(F.broadcast(rule_df), cond, "inner")
    return matched.groupBy("match_id", "character_id", "game", "rank", "score").agg(
        F.count(F.lit(1)).alias("rewards"), F.sum("bonus_score").cast("bigint").alias("bonus_score"),
        F.sum("money").cast("bigint").alias("money"),
        F.array_sort(F.collect_list("rule_id")).alias("rule_ids"))


PARTY_BONUS = 1.05
MAP_EXPERIENCE_RATE: Mapping[int, float] = {}


def party_experience(spark: SparkSession, root: str, base_experience: Column | None = None,
                     map_rates: Mapping[int, float] = MAP_EXPERIENCE_RATE,
                     experience_rate: float = 1.0) -> DataFrame:
    """Experience per party member for each monster kill.

    Pool = trunc(base x n x 1.05^(n-1) x map rate); each member gets
    trunc(pool / sum(total level) x own total level x rates), total level
    being level plus master level.  Solo kills give base x rates.  The base
    experience of a kill is an input column (default 25 x killer level).
    """
    base = base_experience if base_experience is not None else F.col("killer_level") * 25
    actions = read_table(spark, root, "player_actions")
    kills = (actions.filter((F.col("kind") == "kill") & ~F.coalesce("target_is_player", F.lit(False)))
             .dropDuplicates(["action_id"])
             .select("action_id", "ts", "map_id", "party_id", F.col("character_id").alias("killer_id"),
                     base.cast("double").alias("base")))
    rate = F.lit(1.0)
    for m, r in map_rates.items():
        rate = F.when(F.col("map_id") == m, F.lit(r)).otherwise(rate)
    kills = kills.withColumn("map_rate", rate)
    levels = read_table(spark, root, "characters").select(
        "character_id", (F.col("level") + F.coalesce("master_level", F.lit(0))).alias("total_level"))
    members = (actions.filter(F.col("party_id").isNotNull()).select("party_id", "character_id").distinct())
    in_party = kills.filter(F.col("party_id").isNotNull()).join(members, "party_id")
    in_party = in_party.join(levels, "character_id", "left").withColumn(
        "total_level", F.coalesce("total_level", F.lit(1)))
    w = Window.partitionBy("action_id")
    n = F.count(F.lit(1)).over(w)
    pool = F.floor(F.col("base") * n * F.pow(F.lit(PARTY_BONUS), n - 1) * F.col("map_rate"))
    shared = (in_party.withColumn("pool", pool).withColumn("sum_level", F.sum("total_level").over(w))
              .withColumn("experience", F.floor(F.col("pool") / F.col("sum_level") * F.col("total_level")
                                                * F.lit(experience_rate)).cast("bigint")))
    solo = kills.filter(F.col("party_id").isNull()).select(
        "action_id", F.col("killer_id").alias("character_id"),
        F.floor(F.col("base") * F.col("map_rate") * F.lit(experience_rate)).cast("bigint").alias("experience"))
    return shared.select("action_id", "character_id", "experience").unionByName(solo)


# Money lost on death by level: (minimum level, percent lost); masters lose one fixed share.
MONEY_LOSS_TIERS = ((10, 1), (150, 2), (220, 3))
MASTER_MONEY_LOSS = 4
# Experience lost on death by level: (minimum level, percent of the level's span).
EXPERIENCE_LOSS_TIERS = ((1, 0), (11, 1), (151, 2), (221, 3), (331, 4))
COHORT_WIDTH = 50


def death_losses(spark: SparkSession, root: str) -> DataFrame:
    """Money and experience lost on player deaths, totalled per level cohort.

    Money lost is a percentage of the victim's vault money by its level;
    experience lost is a tiered percentage of the span of that level, never
    taking experience below the level's threshold.  Characters at the highest
    level lose no experience.
    """
    kills = player_kills(read_table(spark, root, "player_actions")).select(
        "action_id", F.col("target_id").alias("character_id"))
    chars = read_table(spark, root, "characters").select(
        "character_id", "account_id", "level", "experience", "master_level")
    money = read_table(spark, root, "accounts").select("account_id", "vault_money")
    deaths = kills.join(chars, "character_id", "inner").join(money, "account_id", "left")
    thresholds = F.create_map(*[x for L in range(1, MAX_LEVEL + 2)
                                for x in (F.lit(L), F.lit(level_threshold(L)))])
    floor_exp = F.element_at(thresholds, F.greatest(F.col("level"), F.lit(1)))
    span = F.element_at(thresholds, F.least(F.col("level") + 1, F.lit(MAX_LEVEL + 1))) - floor_exp
    exp_pct = tier_case(F.col("level"), EXPERIENCE_LOSS_TIERS, 0)
    exp_loss = F.least(F.floor(span * exp_pct / 100), F.greatest(F.col("experience") - floor_exp, F.lit(0)))
    exp_loss = F.when(F.col("level") >= MAX_LEVEL, F.lit(0)).otherwise(exp_loss)
    money_pct = F.when(F.col("master_level") > 0, F.lit(MASTER_MONEY_LOSS)).otherwise(
        tier_case(F.col("level"), MONEY_LOSS_TIERS, 0))
    money_loss = F.floor(F.coalesce("vault_money", F.lit(0)) * money_pct / 100)
    cohort = (F.floor((F.col("level") - 1) / COHORT_WIDTH) * COHORT_WIDTH + 1).cast("int")
    per = deaths.select(cohort.alias("cohort_min_level"), money_loss.alias("money_lost"),
                        exp_loss.alias("experience_lost"))
    return per.groupBy("cohort_min_level").agg(
        F.count(F.lit(1)).alias("deaths"), F.sum("money_lost").cast("bigint").alias("money_lost"),
        F.sum("experience_lost").cast("bigint").alias("experience_lost"))


# Active quest requirements: (quest, monster number, kills required).
QUEST_REQUIREMENTS = (("hunt_small", 187, 1), ("hunt_pack", 441, 2), ("cull", 483, 3),
                      ("sweep", 267, 2), ("boss_trail", 572, 1))


def quest_kill_progress(spark: SparkSession, root: str,
                        requirements: Sequence[tuple[str, int, int]] = QUEST_REQUIREMENTS) -> DataFrame:
    """Monster kills per character and active quest requirement, against its minimum count.

    Every character has a row for every requirement, also without any kills.
    """
    reqs = F.array(*[F.struct(F.lit(q).alias("quest"), F.lit(m).alias("monster_number"), F.lit(n).alias("required"))
                     for q, m, n in requirements])
    kills = (read_table(spark, root, "player_actions")
             .filter((F.col("kind") == "kill") & ~F.coalesce("target_is_player", F.lit(False)))
             .dropDuplicates(["action_id"])
             .select("character_id", F.expr("try_cast(target_id as int)").alias("monster_number"))
             .filter(F.col("monster_number").isin([m for _, m, _ in requirements])))
    counted = kills.groupBy("character_id", "monster_number").agg(F.count(F.lit(1)).alias("kills"))
    who = (read_table(spark, root, "characters").select("character_id").unionByName(counted.select("character_id"))
           .filter(F.col("character_id").isNotNull()).distinct())
    per_quest = (who.select("character_id", F.explode(reqs).alias("r")).select("character_id", "r.*")
                 .join(counted, ["character_id", "monster_number"], "left")
                 .withColumn("kills", F.coalesce("kills", F.lit(0)).cast("bigint")))
    return per_quest.select("character_id", "quest", "monster_number", "required", "kills",
                            (F.col("kills") >= F.col("required")).alias("met"))


SIEGE_MINIMUM = dt.timedelta(minutes=1)


def siege_participation_time(spark: SparkSession, root: str,
                             minimum: dt.timedelta = SIEGE_MINIMUM) -> DataFrame:
    """Participation seconds per character in each weekly siege, from tracking ticks.

    Ticks are the character's actions during the siege phase.  The time up to
    the next tick counts, however long it is; a participant is eligible at
    ``minimum`` or more.
    """
    actions = read_table(spark, root, "player_actions").select("action_id", "character_id", "ts").dropDuplicates(
        ["action_id"])
    tagged = tag_weekly_phase(actions, "ts", SIEGE_SCHEDULE).filter(F.col("phase") == "siege")
    ticks = tagged.select("character_id", "ts", F.col("phase_start").alias("siege_start")).distinct()
    w = Window.partitionBy("character_id", "siege_start").orderBy("ts")
    gap = F.unix_micros(F.lead("ts").over(w)) - F.unix_micros("ts")
    with_gap = ticks.withColumn("_gap", F.coalesce(gap, F.lit(0)))
    out = with_gap.groupBy("character_id", "siege_start").agg(
        F.count(F.lit(1)).alias("ticks"), (F.sum("_gap") / 1_000_000).alias("seconds"))
    return out.withColumn("eligible", F.col("seconds") >= minimum.total_seconds())


DROP_SEED = "loot"


def weight_steps(candidates: DataFrame, group: str, item: str, weight: str | None) -> DataFrame:
    """Each group's items with the running total of their weights, as ``steps``.

    Missing and negative weights count 0.  Without weights, or if a group's
    weights add up to 0, every item of the group weighs 1.
    """
    given = F.lit(1.0) if weight is None else F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)),
                                                         F.lit(0.0))
    whole = Window.partitionBy(group)
    c = candidates.withColumn("_given", given).withColumn("_total", F.sum("_given").over(whole))
    c = c.withColumn("_w", F.when(F.col("_total") > 0, F.col("_given")).otherwise(1.0))
    upto = F.sum("_w").over(whole.orderBy(item).rowsBetween(Window.unboundedPreceding, 0))
    return (c.withColumn("upto", upto).filter(F.col("_w") > 0)
            .groupBy(group).agg(F.array_sort(F.collect_list(F.struct("upto", F.col(item).alias("item")))).alias("steps")))


def picked_item(steps: Column, roll_id: Column, seed: str) -> Column:
    """The first item whose running weight exceeds the roll, a fixed hash of (seed, roll_id) scaled to the total."""
    roll = (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(seed), roll_id.cast("string"))), 1, 13), 16, 10)
            .cast("double") / float(16 ** 13))
    total = F.element_at(steps, -1)["upto"]
    return F.get(F.filter(steps, lambda s: s["upto"] > roll * total), F.lit(0))["item"]


def weighted_pick(candidates: DataFrame, group: str, item: str, weight: str | None, seed: str) -> DataFrame:
    """One candidate per group, by cumulative weight against the group's roll."""
    return weight_steps(candidates, group, item, weight).select(
        group, picked_item(F.col("steps"), F.col(group), seed).alias(item))


# What tells one drop from another.
DROP_KEY = ("server_id", "event_ts", "character_id", "item_def_id", "item_level", "map_id", "monster_number",
            "monster_level", "drop_group_id")


def drop_roll(spark: SparkSession, root: str, seed: str = DROP_SEED) -> DataFrame:
    """Pick one item per drop event from its group's listed items, weighted by catalog value.

    Weights are added up once per drop group; each event then only looks its roll up.
    """
    key = [F.unix_micros(c).cast("string") if c == "event_ts" else F.col(c).cast("string") for c in DROP_KEY]
    events = server_events(spark, root).filter(F.col("event_type") == "ItemDropped").select(
        F.concat_ws("|", *key).alias("roll_id"), "drop_group_id")
    listed = read_table(spark, root, "drop_groups").select(
        F.col("group_id").alias("drop_group_id"), F.explode("item_def_ids").alias("item_def_id"))
    catalog = read_table(spark, root, "item_catalog").select("item_def_id", "value")
    steps = weight_steps(listed.join(catalog, "item_def_id", "left"), "drop_group_id", "item_def_id", "value")
    return events.join(steps, "drop_group_id").select(
        "roll_id", picked_item(F.col("steps"), F.col("roll_id"), seed).alias("item_def_id"))


TAX_RATE_PERCENT = 3
MAX_TAX_PERCENT = 3


def siege_tax_revenue(spark: SparkSession, root: str, rate_percent: int = TAX_RATE_PERCENT,
                      owner_guild_id: int | None = None) -> DataFrame:
    """Tax per money transaction at the castle rate (at most 3 percent), summed per day into the treasury.

    Members of the owner guild's alliance are exempt.  The owner defaults to
    the guild with the highest score.
    """
    rate = min(max(rate_percent, 0), MAX_TAX_PERCENT)
    guilds = read_table(spark, root, "guilds")
    if owner_guild_id is None:
        top = guilds.orderBy(F.col("score").desc(), F.col("guild_id")).select("guild_id").first()
        owner_guild_id = top[0] if top else None
    alliance = guilds.select("guild_id", F.coalesce("alliance_master_guild_id", "guild_id").alias("alliance"))
    owner_alliance = alliance.filter(F.col("guild_id") == F.lit(owner_guild_id)).select(
        F.col("alliance").alias("owner_alliance"))
    exempt = (read_table(spark, root, "characters").select("character_id", "guild_id")
              .join(alliance, "guild_id").join(F.broadcast(owner_alliance),
                                               F.col("alliance") == F.col("owner_alliance"))
              .select("character_id").distinct())
    sales = (read_table(spark, root, "player_actions").filter(F.col("kind") == "money_pickup")
             .dropDuplicates(["action_id"]).select("action_id", "character_id", "ts",
                                                   F.coalesce("value", F.lit(0)).alias("cost")))
    taxed = sales.join(exempt, "character_id", "left_anti").withColumn(
        "tax", F.expr(f"cost * {rate} div 100"))
    return taxed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("taxed_sales"), F.sum("cost").cast("bigint").alias("sales_total"),
        F.sum("tax").cast("bigint").alias("treasury_income"))


CONTENDERS = 3


def siege_contender_selection(spark: SparkSession, root: str, k: int = CONTENDERS,
                              owner_guild_id: int | None = None) -> DataFrame:
    """Choose siege attackers by 5 x marks + members + leader level div 4.

    Marks are a guild's score div 100; guilds need marks and members.  The
    owner's alliance is already placed and skipped.  Each alliance bids with
    its best guild; the best k bids (ties by creation time) win, and the
    winners' allies join their side.
    """
    guilds = read_table(spark, root, "guilds")
    chars = read_table(spark, root, "characters")
    members = chars.filter(F.col("guild_id").isNotNull()).groupBy("guild_id").agg(
        F.count(F.lit(1)).alias("members"))
    leaders = chars.select(F.col("character_id").alias("master_character_id"),
                           F.col("level").alias("leader_level"))
    bids = (guilds.join(members, "guild_id", "left").join(leaders, "master_character_id", "left")
            .withColumn("marks", F.expr("score div 100"))
            .withColumn("members", F.coalesce("members", F.lit(0)))
            .withColumn("alliance", F.coalesce("alliance_master_guild_id", "guild_id")))
    if owner_guild_id is None:
        top = guilds.orderBy(F.col("score").desc(), F.col("guild_id")).select("guild_id").first()
        owner_guild_id = top[0] if top else None
    owner_alliance = bids.filter(F.col("guild_id") == F.lit(owner_guild_id)).select("alliance")
    open_bids = (bids.filter((F.col("marks") > 0) & (F.col("members") > 0))
                 .join(owner_alliance, "alliance", "left_anti")
                 .withColumn("bid_score", (5 * F.col("marks") + F.col("members")
                                           + F.expr("coalesce(leader_level, 0) div 4")).cast("bigint")))
    best = open_bids.groupBy("alliance").agg(
        F.min(F.struct((-F.col("bid_score")).alias("neg"), F.col("created_at"), F.col("guild_id"))).alias("_b"))
    chosen = (best.select("alliance", (-F.col("_b.neg")).alias("bid_score"), F.col("_b.created_at").alias("c"),
                          F.col("_b.guild_id").alias("leading_guild_id"))
              .orderBy(F.col("bid_score").desc(), F.col("c").asc(), F.col("leading_guild_id")).limit(k))
    chosen = chosen.withColumn("side", F.row_number().over(
        Window.orderBy(F.col("bid_score").desc(), F.col("c").asc(), F.col("leading_guild_id"))))
    return (bids.join(chosen, "alliance").select(
        "side", "leading_guild_id", "guild_id", "bid_score",
        (F.col("guild_id") == F.col("leading_guild_id")).alias("is_bidder")))


QUEST_KILL_PROGRESS_SQL = """
with r as (select * from (values ('hunt_small', 187, 1), ('hunt_pack', 441, 2), ('cull', 483, 3),
           ('sweep', 267, 2), ('boss_trail', 572, 1)) t(quest, monster_number, required)),
k as (select distinct action_id, character_id, try_cast(target_id as int) as monster_number
      from player_actions where kind = 'kill' and not coalesce(target_is_player, false)),
n as (select character_id, monster_number, count(*) as kills from k group by all),
who as (select character_id from characters union select character_id from k join r using (monster_number))
select who.character_id, r.quest, r.monster_number, r.required, coalesce(n.kills, 0) as kills,
  coalesce(n.kills, 0) >= r.required as met
from who cross join r
left join n on n.character_id = who.character_id and n.monster_number = r.monster_number
where who.character_id is not null
"""


DEATH_LOSSES_SQL = """
with k as (select distinct action_id, target_id as character_id from player_actions
           where kind = 'kill' and target_is_player),
d as (
  select c.level, c.experience, c.master_level, coalesce(a.vault_money, 0) as money
  from k join characters c using (character_id) left join accounts a on a.account_id = c.account_id
), t as (
  select *,
    10::bigint * (level + 8) * (level - 1) * (level - 1)
      + case when level >= 256 then 1000::bigint * (level - 247) * (level - 256) * (level - 256) else 0 end as t0,
    10::bigint * (least(level + 1, 401) + 8) * (least(level + 1, 401) - 1) * (least(level + 1, 401) - 1)
      + case when least(level + 1, 401) >= 256 then 1000::bigint * (least(level + 1, 401) - 247)
        * (least(level + 1, 401) - 256) * (least(level + 1, 401) - 256) else 0 end as t1,
    case when level >= 331 then 4 when level >= 221 then 3 when level >= 151 then 2 when level >= 11 then 1
         else 0 end as ep,
    case when master_level > 0 then 4 when level >= 220 then 3 when level >= 150 then 2 when level >= 10 then 1
         else 0 end as mp
  from d
)
select ((level - 1) // 50 * 50 + 1)::int as cohort_min_level, count(*) as deaths,
  sum(floor(money * mp / 100))::bigint as money_lost,
  sum(case when level >= 400 then 0
           else least(floor((t1 - t0) * ep / 100), greatest(experience - t0, 0)) end)::bigint as experience_lost
from t group by all
"""

SIEGE_TAX_REVENUE_SQL = """
with owner as (select guild_id from guilds order by score desc, guild_id limit 1),
al as (select guild_id, coalesce(alliance_master_guild_id, guild_id) as alliance from guilds),
exempt as (
  select distinct c.character_id from characters c join al using (guild_id)
  where al.alliance = (select alliance from al where guild_id = (select guild_id from owner))
), s as (
  select distinct action_id, character_id, ts, coalesce(value, 0) as cost from player_actions
  where kind = 'money_pickup'
)
select (ts at time zone 'UTC')::date as day, count(*) as taxed_sales, sum(cost) as sales_total,
  sum(cost * 3 // 100) as treasury_income
from s where character_id not in (select character_id from exempt) group by all
"""

PARTY_EXPERIENCE_SQL = """
with k as (
  select distinct action_id, ts, map_id, party_id, character_id as killer_id,
    (killer_level * 25)::double as base
  from player_actions where kind = 'kill' and not coalesce(target_is_player, false)
), m as (select distinct party_id, character_id from player_actions where party_id is not null),
lv as (select character_id, level + coalesce(master_level, 0) as total_level from characters),
p as (
  select k.action_id, m.character_id, k.base, coalesce(lv.total_level, 1) as total_level,
    count(*) over (partition by k.action_id) as n,
    sum(coalesce(lv.total_level, 1)) over (partition by k.action_id) as sum_level
  from k join m using (party_id) left join lv on lv.character_id = m.character_id
  where k.party_id is not null
), pool as (select *, floor(base * n * pow(1.05, n - 1) * 1.0) as pool from p)
select action_id, character_id, floor(pool / sum_level * total_level * 1.0)::bigint as experience from pool
union all
select action_id, killer_id, floor(base * 1.0 * 1.0)::bigint from k where party_id is null
"""


MINIGAME_REWARDS_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL}), f as (
  select match_id, game, unnest(ranking) as r, unnest(range(1, len(ranking) + 1)) as entry_no
  from e where event_type = 'MiniGameEnded'
), k as (
  select match_id, game, entry_no, r.CharacterId as character_id, r.Score as score, r.Success as success,
    r.KilledTarget as killed_target,
    row_number() over (partition by match_id order by r.Score desc nulls last, entry_no) as rank
  from f where r.CharacterId is not null
), rules as (select * from (values (0, null, 1, 1, true, false, 500, 100000), (1, null, 2, 3, true, false, 300, 50000),
    (2, null, 1, 10, false, false, 50, 5000), (3, null, 1, 100, false, true, 100, 0),
    (4, 'crimson_square', 1, 5, true, false, 200, 20000))
    t(rule_id, r_game, best, worst, needs_success, needs_kill, bonus_score, money))
select k.match_id, k.character_id, k.game, k.rank::int as rank, k.score, count(*) as rewards,
  sum(bonus_score) as bonus_score, sum(money) as money, list_sort(list(rule_id)) as rule_ids
from k join rules on (r_game is null or r_game = k.game) and k.rank between best and worst
  and (not needs_success or coalesce(k.success, false)) and (not needs_kill or coalesce(k.killed_target, false))
group by k.match_id, k.character_id, k.game, k.rank, k.score
"""


SIEGE_PARTICIPATION_TIME_SQL = """
with a as (select distinct action_id, character_id, ts from player_actions),
w as (
  select character_id, ts, (date_trunc('day', ts at time zone 'UTC')
    - to_days(dayofweek(ts at time zone 'UTC')::int)) as week_start from a
), o as (select *, epoch_us(ts) - epoch_us(week_start::timestamp at time zone 'UTC') as off from w),
s as (
  select distinct character_id, ts,
    make_timestamp(epoch_us(week_start::timestamp at time zone 'UTC') + 590400000000) as siege_start
  from o where off >= 590400000000 and off < 597600000000
), g as (
  select *, epoch_us(lead(ts) over (partition by character_id, siege_start order by ts)) - epoch_us(ts) as gap
  from s
)
select character_id, siege_start, count(*) as ticks,
  sum(coalesce(gap, 0)) / 1000000 as seconds,
  sum(coalesce(gap, 0)) / 1000000 >= 60 as eligible
from g group by all
"""


DROP_ROLL_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL}),
ev as (
  select row_number() over () as n, drop_group_id,
    concat_ws('|', server_id::varchar, epoch_us(event_ts)::varchar, character_id::varchar, item_def_id::varchar,
              item_level::varchar, map_id::varchar, monster_number::varchar, monster_level::varchar,
              drop_group_id::varchar) as roll_id
  from e where event_type = 'ItemDropped'
), g as (select group_id as drop_group_id, unnest(item_def_ids) as item_def_id from drop_groups),
c as (
  select g.drop_group_id, g.item_def_id, greatest(coalesce(cat.value::double, 0.0), 0.0) as given
  from g left join item_catalog cat using (item_def_id)
), v as (select *, case when sum(given) over (partition by drop_group_id) > 0 then given else 1.0 end as w from c),
s as (
  select *, sum(w) over (partition by drop_group_id) as total,
    sum(w) over (partition by drop_group_id order by item_def_id
                 rows between unbounded preceding and current row) as cum
  from v
), r as (
  select ev.n, ev.roll_id, s.item_def_id, s.w, s.total, s.cum,
    ('0x' || substr(md5(concat_ws(':', 'loot', ev.roll_id)), 1, 13))::bigint::double / 4503599627370496.0 as roll
  from ev join s using (drop_group_id)
)
select any_value(roll_id) as roll_id, arg_min(item_def_id, (cum, item_def_id)) as item_def_id
from r where cum > roll * total and w > 0 group by n
"""


SIEGE_CONTENDER_SELECTION_SQL = """
with m as (select guild_id, count(*) as members from characters where guild_id is not null group by guild_id),
b as (
  select g.guild_id, g.created_at, g.score // 100 as marks, coalesce(m.members, 0) as members,
    coalesce(g.alliance_master_guild_id, g.guild_id) as alliance, c.level as leader_level
  from guilds g left join m using (guild_id) left join characters c on c.character_id = g.master_character_id
), owner as (select guild_id from guilds order by score desc, guild_id limit 1),
ob as (
  select *, (5 * marks + members + coalesce(leader_level, 0) // 4)::bigint as bid_score from b
  where marks > 0 and members > 0
    and alliance not in (select alliance from b where guild_id = (select guild_id from owner))
), best as (
  select alliance, arg_min(guild_id, (-bid_score, created_at, guild_id)) as leading_guild_id,
    max(bid_score) as bid_score, arg_min(created_at, (-bid_score, created_at, guild_id)) as c
  from ob group by alliance
), chosen as (
  select *, row_number() over (order by bid_score desc, c, leading_guild_id) as side from best
  order by bid_score desc, c, leading_guild_id limit 3
)
select chosen.side, chosen.leading_guild_id, b.guild_id, chosen.bid_score, b.guild_id = chosen.leading_guild_id as is_bidder
from b join chosen using (alliance)
"""
