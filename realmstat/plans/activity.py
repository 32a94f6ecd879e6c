"""Activity jobs: skill combos, friend-list changes, view-range changes, skill unlocks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.functions.folds import ordered_fold, reset_segments
from realmstat.operators.spatial import range_pairs
from realmstat.sources.tables import read_table

# Combo steps over action kinds; each step lists its accepted alternatives.
COMBO_STEPS: tuple[tuple[str, ...], ...] = (("attack",), ("skill_combo", "hit"), ("skill_combo",))
COMBO_WITHIN = dt.timedelta(seconds=3)


def match_sequences(events: DataFrame, steps: Sequence[Sequence[str]], within: dt.timedelta) -> DataFrame:
    """Detect ordered step sequences per key with an ordered fold.

    ``events`` has (key, ts, action_id, symbol).  A symbol equal to the
    previous step's resets the sequence.  A timeout (more than
    ``within`` since step 1) resets and the event is retried as step 1; a
    mismatch resets and is not retried.
    """
    within_us = int(within.total_seconds() * 1_000_000)
    step_sets = [set(s) for s in steps]
    rows = (events.select("key", F.unix_micros("ts").alias("ts_us"), "action_id", "symbol")
            .withColumn("_day", F.expr("ts_us div 86400000000")))
    # More than ``within`` after the previous event any started sequence has
    # timed out, so each key's history splits there into independent pieces.
    rows = reset_segments(rows, ["key"], ["ts_us", "action_id"], "_day", ["ts_us"],
                          lambda prev, cur: cur("ts_us") - prev("ts_us") > within_us, dedup="action_id")
    rows = rows.select("key", "segment", "ts_us", "action_id", "symbol")

    def init(key):
        return None

    def step(state, r, out):
        if state is not None and r.ts_us - state[1] > within_us:
            state = None
        if state is None:
            if r.symbol in step_sets[0]:
                state = (1, r.ts_us, r.symbol, r.action_id)
                if len(step_sets) == 1:
                    out.append((r.key, state[1], r.ts_us, state[3], r.action_id))
                    return None
            return state
        idx, start, last, first_id = state
        if r.symbol == last:
            return None
        if r.symbol in step_sets[idx]:
            if idx + 1 == len(step_sets):
                out.append((r.key, start, r.ts_us, first_id, r.action_id))
                return None
            return (idx + 1, start, r.symbol, first_id)
        return None

    folded = ordered_fold(rows, ["key", "segment"], ["ts_us", "action_id"], init, step,
                          "key bigint, start_us bigint, end_us bigint, first_action_id bigint, "
                          "last_action_id bigint")
    return folded.select("key", F.timestamp_micros("start_us").alias("started_at"),
                         F.timestamp_micros("end_us").alias("completed_at"), "first_action_id", "last_action_id")


def combo_detection(spark: SparkSession, root: str, steps=COMBO_STEPS, within=COMBO_WITHIN) -> DataFrame:
    """Skill combinations per character: attack, then a skill or hit, then a skill, within 3 s of step one."""
    kinds = sorted({k for s in steps for k in s})
    events = (read_table(spark, root, "player_actions").filter(F.col("kind").isin(*kinds))
              .select(F.col("character_id").alias("key"), "ts", "action_id", F.col("kind").alias("symbol")))
    return match_sequences(events, steps, within).withColumnRenamed("key", "character_id")


FRIEND_CUTOFF = dt.datetime(2026, 1, 1)


def collection_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to add and to remove between two versions of a collection, with set semantics."""
    added = new.distinct().subtract(old.distinct()).withColumn("change", F.lit("add"))
    removed = old.distinct().subtract(new.distinct()).withColumn("change", F.lit("remove"))
    return added.unionByName(removed)


def friend_list_diff(spark: SparkSession, root: str, cutoff: dt.datetime = FRIEND_CUTOFF) -> DataFrame:
    """Changes between the accepted friend lists as of ``cutoff`` and now, per character."""
    entries = read_table(spark, root, "characters").select(
        "character_id", F.explode("friends").alias("f")).select(
        "character_id", F.col("f.friend_name").alias("friend_name"), F.col("f.accepted").alias("accepted"),
        F.col("f.requested_at").alias("requested_at"))
    accepted = entries.filter(F.coalesce("accepted", F.lit(False)))
    old = accepted.filter(F.col("requested_at") < F.lit(cutoff)).select("character_id", "friend_name")
    new = accepted.select("character_id", "friend_name")
    return collection_diff(old, new)


TICK = dt.timedelta(hours=6)
VIEW_RADIUS = 15


def scope_changes(spark: SparkSession, root: str, tick: dt.timedelta = TICK, radius: int = VIEW_RADIUS) -> DataFrame:
    """Per observer and tick, the characters that entered or left its view range since its previous tick.

    A character's position at a tick is its last move within the tick; pairs
    in range come from the grid-cell range join per (tick, map).
    """
    tick_us = int(tick.total_seconds() * 1_000_000)
    moves = (read_table(spark, root, "player_actions").filter(F.col("kind") == "move")
             .withColumn("tick", F.expr(f"unix_micros(ts) div {tick_us}")))
    last = moves.groupBy("character_id", "tick").agg(F.max(F.struct("ts", "action_id", "map_id", "x", "y")).alias("_p"))
    pos = last.select(F.col("character_id").alias("id"), "tick",
                      (F.col("tick") * 1_000_000 + F.col("_p.map_id")).alias("map_id"),
                      F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))
    pairs = range_pairs(pos, radius).select(
        F.col("a_id").alias("observer_id"), F.col("b_id").alias("object_id"),
        F.expr("map_id div 1000000").alias("tick"))
    ticks = pos.select(F.col("id").alias("observer_id"), "tick").distinct()
    w = Window.partitionBy("observer_id").orderBy("tick")
    prev = ticks.withColumn("prev_tick", F.lag("tick").over(w)).filter(F.col("prev_tick").isNotNull())
    cur = prev.join(pairs, ["observer_id", "tick"], "inner").select("observer_id", "tick", "object_id")
    before = prev.join(pairs.withColumnRenamed("tick", "prev_tick"), ["observer_id", "prev_tick"], "inner").select(
        "observer_id", "tick", "object_id")
    entered = cur.join(before, ["observer_id", "tick", "object_id"], "left_anti").withColumn("change", F.lit("entered"))
    left = before.join(cur, ["observer_id", "tick", "object_id"], "left_anti").withColumn("change", F.lit("left"))
    out = entered.unionByName(left)
    return out.select("observer_id", F.timestamp_micros(F.col("tick") * tick_us).alias("tick_start"),
                      "object_id", "change")


MASTER_SKILL_FIRST = 300
MASTER_SKILL_COUNT = 260
SKILLS_PER_ROOT = 20
SKILLS_PER_RANK = 4
PREREQUISITE_LEVEL = 10
POINTS_PER_SKILL = 1
CLASSES = ("Blade Warden", "Storm Herald", "Grave Summoner", "Sky Archer", "Rune Caller", "Iron Duelist",
           "Thorn Lancer")


def skill_tree(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The master skill tree by rule: (skill, root, rank, class_name, points) and prerequisites.

    Skills 300..559 form roots of 20 skills and ranks of 4; root r belongs
    to class r mod 7.  A skill needs the skill four numbers below it (same
    root, previous rank) as a listed prerequisite when its position in the
    rank is 0.
    """
    tree = spark.range(MASTER_SKILL_FIRST, MASTER_SKILL_FIRST + MASTER_SKILL_COUNT).select(
        F.col("id").cast("int").alias("skill_number"))
    tree = tree.withColumn("root", F.expr(f"(skill_number - {MASTER_SKILL_FIRST}) div {SKILLS_PER_ROOT}")).withColumn(
        "rank", F.expr(f"((skill_number - {MASTER_SKILL_FIRST}) % {SKILLS_PER_ROOT}) div {SKILLS_PER_RANK} + 1"))
    classes = F.array(*[F.lit(c) for c in CLASSES])
    tree = tree.withColumn("class_name", F.element_at(classes, (F.col("root") % len(CLASSES) + 1).cast("int"))
                           ).withColumn("points", F.col("rank") * POINTS_PER_SKILL)
    prereq = tree.filter((F.col("rank") > 1) & (((F.col("skill_number") - MASTER_SKILL_FIRST) % SKILLS_PER_RANK) == 0)
                         ).select("skill_number", (F.col("skill_number") - SKILLS_PER_RANK).alias("required_skill"))
    return tree, prereq


def unlockable_skills(learned: DataFrame, chars: DataFrame, tree: DataFrame, prereq: DataFrame) -> DataFrame:
    """Skills each character may learn next.

    The class must qualify, unspent points must cover the skill, *any* skill
    of the previous rank in the same root must be at level 10 or more (left
    semi join), and so must *all* listed prerequisites (left anti join on the
    unmet ones).
    """
    spent = learned.groupBy("character_id").agg(F.sum("level").alias("spent"))
    budget = chars.join(spent, "character_id", "left").select(
        "character_id", "class_name", (F.col("master_level") - F.coalesce("spent", F.lit(0))).alias("free"))
    known = learned.join(F.broadcast(tree), "skill_number").select("character_id", "skill_number", "root", "rank", "level")
    cand = budget.join(F.broadcast(tree), "class_name").filter(F.col("points") <= F.col("free"))
    cand = cand.join(known.select("character_id", "skill_number"), ["character_id", "skill_number"], "left_anti")
    prev_rank = known.filter(F.col("level") >= PREREQUISITE_LEVEL).select("character_id", "root", (F.col("rank") + 1).alias("rank")).distinct()
    first_rank = cand.filter(F.col("rank") == 1)
    later = cand.filter(F.col("rank") > 1).join(prev_rank, ["character_id", "root", "rank"], "left_semi")
    cand = first_rank.unionByName(later)
    unmet = (cand.select("character_id", "skill_number").join(F.broadcast(prereq), "skill_number")
             .join(known.select("character_id", F.col("skill_number").alias("required_skill"), "level"),
                   ["character_id", "required_skill"], "left")
             .filter(F.col("level").isNull() | (F.col("level") < PREREQUISITE_LEVEL))
             .select("character_id", "skill_number").distinct())
    return cand.join(unmet, ["character_id", "skill_number"], "left_anti").select(
        "character_id", "skill_number", "root", "rank", "points")


def skill_unlocks(spark: SparkSession, root: str) -> DataFrame:
    """Master skills each character may learn next, by the skill tree rules."""
    chars = read_table(spark, root, "characters")
    learned = chars.select("character_id", F.explode("learned_skills").alias("s")).select(
        "character_id", F.col("s.skill_number").alias("skill_number"), F.col("s.level").alias("level"))
    tree, prereq = skill_tree(spark)
    return unlockable_skills(learned, chars.select("character_id", "class_name", "master_level"), tree, prereq)


FRIEND_LIST_DIFF_SQL = """
with e as (
  select c.character_id, f.friend_name, f.accepted, f.requested_at
  from characters c, unnest(c.friends) as t(f)
), new as (select distinct character_id, friend_name from e where coalesce(accepted, false)),
old as (select distinct character_id, friend_name from e
        where coalesce(accepted, false) and requested_at < timestamptz '2026-01-01 00:00:00+00')
(select *, 'add' as change from (select * from new except select * from old))
union all
(select *, 'remove' from (select * from old except select * from new))
"""


SKILL_UNLOCKS_SQL = """
with tree as (
  select s::int as skill_number, (s - 300) // 20 as root, ((s - 300) % 20) // 4 + 1 as rank,
    ['Blade Warden', 'Storm Herald', 'Grave Summoner', 'Sky Archer', 'Rune Caller', 'Iron Duelist',
     'Thorn Lancer'][((s - 300) // 20) % 7 + 1] as class_name,
    ((s - 300) % 20) // 4 + 1 as points
  from range(300, 560) t(s)
), pre as (select skill_number, skill_number - 4 as required_skill from tree
           where rank > 1 and (skill_number - 300) % 4 = 0),
l as (select c.character_id, x.skill_number, x.level from characters c, unnest(c.learned_skills) as t(x)),
known as (select l.* , tree.root, tree.rank from l join tree using (skill_number)),
budget as (
  select c.character_id, c.class_name, c.master_level - coalesce(sum(l.level), 0) as free
  from characters c left join l using (character_id) group by c.character_id, c.class_name, c.master_level
), cand as (
  select b.character_id, t.skill_number, t.root, t.rank, t.points
  from budget b join tree t using (class_name)
  where t.points <= b.free
    and not exists (select 1 from known k where k.character_id = b.character_id and k.skill_number = t.skill_number)
    and (t.rank = 1 or exists (select 1 from known k where k.character_id = b.character_id and k.root = t.root
                               and k.rank = t.rank - 1 and k.level >= 10))
)
select * from cand c
where not exists (
  select 1 from pre p where p.skill_number = c.skill_number and (
    not exists (select 1 from known k where k.character_id = c.character_id and k.skill_number = p.required_skill)
    or exists (select 1 from known k where k.character_id = c.character_id and k.skill_number = p.required_skill
               and (k.level is null or k.level < 10))))
"""


COMBO_DETECTION_SQL = """
with recursive e as (
  select distinct action_id, character_id, ts, kind as symbol from player_actions
  where kind in ('attack', 'hit', 'skill_combo')
), n as (select *, epoch_us(ts) as us, row_number() over (partition by character_id order by ts, action_id) as rn
         from e),
r as (
  select character_id, rn, us, action_id, symbol,
    case when symbol = 'attack' then 1 else 0 end as step, us as start, symbol as last, action_id as first_id,
    false as done
  from n where rn = 1
  union all
  select character_id, rn, us, action_id, symbol,
    case when fresh then (case when symbol = 'attack' then 1 else 0 end)
         when symbol = last then 0
         when step = 1 and symbol in ('skill_combo', 'hit') then 2
         else 0 end,
    case when fresh then us when symbol = last then start else start end,
    case when fresh then symbol when symbol = last then last else symbol end,
    case when fresh then action_id else first_id end,
    not fresh and symbol <> last and step = 2 and symbol = 'skill_combo'
  from (
    select n.character_id, n.rn, n.us, n.action_id, n.symbol, r.last, r.first_id, r.start,
      case when r.done then 0 else r.step end as step,
      (r.done or r.step = 0 or n.us - r.start > 3000000) as fresh
    from r join n on n.character_id = r.character_id and n.rn = r.rn + 1
  )
)
select character_id, make_timestamp(start) as started_at, make_timestamp(us) as completed_at,
  first_id as first_action_id, action_id as last_action_id
from r where done
"""


SCOPE_CHANGES_SQL = """
with mv as (select * from player_actions where kind = 'move'),
t as (select *, epoch_us(ts) // 21600000000 as tick from mv),
p as (
  select character_id as id, tick, arg_max(map_id, (ts, action_id)) as map_id, arg_max(x, (ts, action_id)) as x,
    arg_max(y, (ts, action_id)) as y
  from t group by character_id, tick
), pairs as (
  select a.id as observer_id, b.id as object_id, a.tick from p a join p b
    on a.tick = b.tick and a.map_id = b.map_id and a.id <> b.id and abs(a.x - b.x) <= 15 and abs(a.y - b.y) <= 15
), ticks as (select distinct id as observer_id, tick from p),
prev as (select * from (select *, lag(tick) over (partition by observer_id order by tick) as prev_tick from ticks)
         where prev_tick is not null),
cur as (select prev.observer_id, prev.tick, pairs.object_id from prev join pairs using (observer_id, tick)),
bef as (select prev.observer_id, prev.tick, pairs.object_id from prev
        join pairs on pairs.observer_id = prev.observer_id and pairs.tick = prev.prev_tick)
select observer_id, make_timestamp(tick * 21600000000) as tick_start, object_id, 'entered' as change
from (select * from cur except select * from bef)
union all
select observer_id, make_timestamp(tick * 21600000000), object_id, 'left'
from (select * from bef except select * from cur)
"""
