"""Jobs over the server-event feed: typed ingest, match rankings, drop groups, run attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.operators.ranking import consecutive_ranks
from realmstat.session import scratch_path
from realmstat.sources.events import EVENT_COLUMNS, parse_server_events, write_events
from realmstat.sources.tables import read_table


def server_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted server events, typed, repeated lines once."""
    events, _ = parse_server_events(read_table(spark, root, "server_events"))
    return events


def run_server_event_ingest(spark: SparkSession, root: str, events_path: str,
                            quarantine_path: str) -> None:
    """Write typed events partitioned by event_type, and the quarantine with reasons."""
    events, quarantine = parse_server_events(read_table(spark, root, "server_events"))
    write_events(events, events_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def server_event_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The typed event table written from raw JSON lines, below ``out_dir`` beside the quarantine."""
    base = out_dir or scratch_path(spark, "server-events")
    run_server_event_ingest(spark, root, f"{base}/events", f"{base}/quarantine")
    return spark.read.schema(server_events(spark, root).schema).parquet(f"{base}/events").select(*EVENT_COLUMNS)


_ACCEPTED_SQL = """
  select server_id, body, min(received_at) as received_at from server_events
  group by server_id, body
"""

SERVER_EVENT_INGEST_SQL = f"""
with d as ({_ACCEPTED_SQL}), p as (
  select *, try_cast(json_extract_string(body, '$.TimestampUtc') as timestamptz) as event_ts,
         json_extract_string(body, '$."$type"') as event_type
  from d where json_valid(body) and json_type(body) = 'OBJECT'
)
select event_type, event_ts, received_at, server_id,
  try_cast(json_extract(body, '$.MapId') as int) as map_id,
  try_cast(json_extract(body, '$.MonsterNumber') as int) as monster_number,
  try_cast(json_extract(body, '$.MonsterLevel') as int) as monster_level,
  try_cast(json_extract(body, '$.ItemDefId') as int) as item_def_id,
  try_cast(json_extract(body, '$.ItemLevel') as int) as item_level,
  try_cast(json_extract(body, '$.DropGroupId') as bigint) as drop_group_id,
  try_cast(json_extract(body, '$.KillerCharacterId') as bigint) as character_id,
  try_cast(json_extract(body, '$.MatchId') as bigint) as match_id,
  json_extract_string(body, '$.Game') as game,
  json_extract_string(body, '$.Phase') as phase,
  try_cast(json_extract(body, '$.WinnerGuildId') as bigint) as winner_guild_id,
  json_extract_string(body, '$.Message') as message,
  from_json(json_extract(body, '$.Ranking'),
    '[{{"CharacterId":"BIGINT","Score":"INTEGER","Success":"BOOLEAN","KilledTarget":"BOOLEAN"}}]')
    as ranking
from p
where event_type in ('ItemDropped', 'MiniGameStarted', 'MiniGameEnded', 'InvasionStarted',
  'InvasionEnded', 'SiegePhaseChanged', 'SystemNotice', 'BossDefeated')
  and event_ts is not null
"""


def match_finishers(events: DataFrame) -> DataFrame:
    """One row per Ranking entry with a character, from MiniGameEnded events."""
    ended = events.filter(F.col("event_type") == "MiniGameEnded")
    return (ended.select("match_id", "game", F.posexplode("ranking").alias("_pos", "_r"))
            .filter(F.col("_r.character_id").isNotNull())
            .select("match_id", (F.col("_pos") + 1).cast("int").alias("entry_no"), "game",
                    F.col("_r.character_id").alias("character_id"),
                    F.col("_r.score").alias("score"), F.col("_r.success").alias("success"),
                    F.col("_r.killed_target").alias("killed_target")))


def match_ranking(spark: SparkSession, root: str, descending: bool = True) -> DataFrame:
    """Consecutive ranks of finishers per match by score; ties keep their Ranking order."""
    finishers = match_finishers(server_events(spark, root))
    score = F.col("score").desc_nulls_last() if descending else F.col("score").asc_nulls_last()
    ranked = consecutive_ranks(finishers, ["match_id"], [score, F.col("entry_no").asc()])
    return ranked.select("match_id", "entry_no", "game", "character_id", "score", "rank", "success")


MATCH_RANKING_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL}), f as (
  select match_id, game, unnest(ranking) as r, unnest(range(1, len(ranking) + 1)) as entry_no
  from e where event_type = 'MiniGameEnded'
)
select match_id, entry_no::int as entry_no, game, r.CharacterId as character_id, r.Score as score,
  row_number() over (partition by match_id order by r.Score desc nulls last, entry_no) as rank,
  r.Success as success
from f where r.CharacterId is not null
"""


def unused_drop_groups(spark: SparkSession, root: str) -> DataFrame:
    """Drop groups that no accepted ItemDropped event used."""
    used = (server_events(spark, root).filter(F.col("event_type") == "ItemDropped")
            .select(F.col("drop_group_id").alias("group_id")).filter(F.col("group_id").isNotNull()))
    groups = read_table(spark, root, "drop_groups")
    return groups.join(used, "group_id", "left_anti").select("group_id", "owner_kind", "item_type")


UNUSED_DROP_GROUPS_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL})
select group_id, owner_kind, item_type from drop_groups
where group_id not in (select drop_group_id from e
                       where event_type = 'ItemDropped' and drop_group_id is not null)
"""

LEVEL_BAND = 12


def eligible_drops(spark: SparkSession, root: str) -> DataFrame:
    """Items each observed (map, monster, level) may drop per relevant group, with the item level.

    The level band ``L - 12 < drop_level <= L`` becomes an equi-join: each
    monster level expands to the 12 drop levels it covers. A monster's listed item that the catalog lacks has no level.
    """
    monsters = (server_events(spark, root).filter(F.col("event_type") == "ItemDropped")
                .select("map_id", "monster_number", F.col("monster_level").alias("L"))
                .filter(F.col("L").isNotNull()).distinct())
    groups = read_table(spark, root, "drop_groups")
    catalog = read_table(spark, root, "item_catalog").select(
        "item_def_id", "drop_level", "max_drop_level", "max_item_level")
    owner_ok = ((F.col("g.owner_kind") == "global")
                | ((F.col("g.owner_kind") == "map") & (F.col("g.map_id") == F.col("m.map_id")))
                | ((F.col("g.owner_kind") == "monster")
                   & (F.col("g.monster_number") == F.col("m.monster_number"))))
    level_ok = ((F.col("g.min_monster_level").isNull() | (F.col("m.L") >= F.col("g.min_monster_level")))
                & (F.col("g.max_monster_level").isNull() | (F.col("m.L") <= F.col("g.max_monster_level")))
                & (F.col("g.monster_number").isNull()
                   | (F.col("g.monster_number") == F.col("m.monster_number"))))
    relevant = (monsters.alias("m").join(F.broadcast(groups).alias("g"), owner_ok & level_ok)
                .select("m.map_id", "m.monster_number", "m.L", "g.group_id", "g.owner_kind",
                        "g.item_type", "g.item_def_ids"))
    max_rule = F.col("max_drop_level").isNull() | (F.col("L") <= F.col("max_drop_level"))
    listed = (relevant.filter((F.col("item_type") != "money") & (F.size("item_def_ids") > 0))
              .select("*", F.explode("item_def_ids").alias("item_def_id"))
              .join(catalog, "item_def_id", "left"))
    listed = listed.filter(
        (F.col("owner_kind") == "monster")
        | ((F.col("drop_level") <= F.col("L")) & max_rule
           & ((F.col("item_type") == "jewel") | (F.col("drop_level") == 0)
              | (F.col("drop_level") > F.col("L") - LEVEL_BAND))))
    random_groups = relevant.filter(F.col("item_type").isin("random_item", "excellent_item")
                                    & (F.size("item_def_ids") == 0))
    banded = random_groups.select(
        "*", F.explode(F.sequence(F.col("L") - (LEVEL_BAND - 1), F.col("L"))).alias("drop_level"))
    rolled = banded.join(catalog, "drop_level", "inner").filter(max_rule)
    cols = ["map_id", "monster_number", F.col("L").alias("monster_level"), "group_id", "item_def_id",
            F.when(F.col("drop_level").isNotNull(), F.greatest(F.lit(0), F.least(
                F.floor((F.col("L") - F.col("drop_level")) / 3), F.col("max_item_level")))).cast("int").alias("item_level")]
    return listed.select(*cols).unionByName(rolled.select(*cols)).distinct()


ELIGIBLE_DROPS_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL}),
m as (select distinct map_id, monster_number, monster_level as L from e
      where event_type = 'ItemDropped' and monster_level is not null),
r as (
  select m.map_id, m.monster_number, m.L, g.* exclude (map_id, monster_number),
         g.monster_number as g_monster
  from m join drop_groups g on
    (g.owner_kind = 'global' or (g.owner_kind = 'map' and g.map_id = m.map_id)
     or (g.owner_kind = 'monster' and g.monster_number = m.monster_number))
    and (g.min_monster_level is null or m.L >= g.min_monster_level)
    and (g.max_monster_level is null or m.L <= g.max_monster_level)
    and (g.monster_number is null or g.monster_number = m.monster_number)
), listed as (
  select r.map_id, r.monster_number, r.L, r.group_id, t.i as item_def_id, c.drop_level, c.max_item_level
  from r, unnest(r.item_def_ids) as t(i) left join item_catalog c on c.item_def_id = t.i
  where r.item_type <> 'money' and len(r.item_def_ids) > 0 and (r.owner_kind = 'monster' or (
    c.drop_level <= r.L and (c.max_drop_level is null or r.L <= c.max_drop_level)
    and (r.item_type = 'jewel' or c.drop_level = 0 or c.drop_level > r.L - 12)))
), rolled as (
  select r.map_id, r.monster_number, r.L, r.group_id, c.item_def_id, c.drop_level, c.max_item_level
  from r join item_catalog c on c.drop_level <= r.L and c.drop_level > r.L - 12
    and (c.max_drop_level is null or r.L <= c.max_drop_level)
  where r.item_type in ('random_item', 'excellent_item') and len(r.item_def_ids) = 0
)
select distinct map_id, monster_number, L as monster_level, group_id, item_def_id,
  case when drop_level is not null then greatest(0, least((L - drop_level) // 3, max_item_level)) end::int as item_level
from (select * from listed union all select * from rolled)
"""

def invasions(lines: DataFrame) -> DataFrame:
    """Monster invasions from raw event lines: ``server_id, map_id, invasion, started_at, ended_at``.

    A start counts if an end of the same server, map and invasion follows before the next start.
    """
    place = ["server_id", "map_id", "invasion"]
    marks = (parse_server_events(lines, keep=("body",))[0].where(F.col("event_type").isin("InvasionStarted", "InvasionEnded"))
             .select("server_id", "map_id", F.get_json_object("body", "$.Invasion").alias("invasion"), "event_ts",
                     (F.col("event_type") == "InvasionStarted").alias("starts"))
             .where("map_id is not null and invasion is not null and server_id is not null").distinct().withColumn("at", F.unix_micros("event_ts")))
    later = Window.partitionBy(*place).orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    ends, starts = (F.min(F.when(F.col("starts") == kind, F.col("at"))).over(later) for kind in (False, True))
    return (marks.withColumn("end", ends).withColumn("next", starts).where("starts and end is not null and (next is null or next >= end)")
            .select(*place, F.col("event_ts").alias("started_at"), F.timestamp_micros("end").alias("ended_at")))


def invasion_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Players and kills on an invasion's map while it ran, and players in the same span a week before.

    Spans are cut into hours, so actions meet them by server, map and hour instead of being compared with all.
    """
    hour, week = 3_600_000_000, 7 * 86_400_000_000
    found = invasions(read_table(spark, root, "server_events"))
    keys = found.columns
    spans = (found.withColumn("back", F.explode(F.array(F.lit(0), F.lit(week)))).withColumn("begin", F.unix_micros("started_at") - F.col("back"))
             .withColumn("end", F.unix_micros("ended_at") - F.col("back"))
             .withColumn("hour", F.explode(F.sequence(F.expr(f"begin div {hour}"), F.expr(f"(end - 1) div {hour}")))))
    actions = read_table(spark, root, "player_actions").select(
        "server_id", "map_id", "action_id", "character_id", F.unix_micros("ts").alias("at"), F.expr(f"unix_micros(ts) div {hour}").alias("hour"),
        ((F.col("kind") == "kill") & ~F.coalesce("target_is_player", F.lit(False))).alias("hunts"))
    there = spans.join(actions, ["server_id", "map_id", "hour"]).where("at >= begin and at < end")
    # first per player, so that a busy map is counted by many tasks
    players = there.groupBy(*keys, "back", "character_id").agg(F.countDistinct(F.when(F.col("hunts"), F.col("action_id"))).alias("kills"))
    during = F.col("back") == 0
    counts = players.groupBy(*keys).agg(F.count_if(during).alias("players"), F.sum(F.when(during, F.col("kills")).otherwise(0)).alias("monster_kills"),
                                        F.count_if(~during).alias("players_before"))
    return found.join(counts, keys, "left").na.fill(0, ["players", "monster_kills", "players_before"])


INVASION_TURNOUT_SQL = f"""
with d as ({_ACCEPTED_SQL}), e as (
  select *, try_cast(json_extract_string(body, '$.TimestampUtc') as timestamptz) as t, json_extract_string(body, '$."$type"') as kind,
    try_cast(json_extract(body, '$.MapId') as int) as map_id, json_extract_string(body, '$.Invasion') as invasion
  from d where json_valid(body) and json_type(body) = 'OBJECT'
), i as (
  select distinct server_id, map_id, invasion, t, kind = 'InvasionStarted' as starts from e
  where kind in ('InvasionStarted', 'InvasionEnded') and t is not null and map_id is not null and invasion is not null
), s as (
  select a.*, (select min(t) from i b where b.server_id = a.server_id and b.map_id = a.map_id and b.invasion = a.invasion and not b.starts and b.t > a.t) as stop
  from i a where starts
), v as (
  select * from s where stop is not null and not exists (select 1 from i b where b.server_id = s.server_id and b.map_id = s.map_id
    and b.invasion = s.invasion and b.starts and b.t > s.t and b.t < s.stop)
)
select v.server_id, v.map_id, invasion, t as started_at, stop as ended_at,
  count(distinct character_id) filter (where ts >= t and ts < stop) as players,
  count(distinct action_id) filter (where ts >= t and ts < stop and kind = 'kill' and not coalesce(target_is_player, false)) as monster_kills,
  count(distinct character_id) filter (where ts >= t - interval 7 days and ts < stop - interval 7 days) as players_before
from v left join player_actions p on p.server_id = v.server_id and p.map_id = v.map_id group by all
"""

RUN_TIMETABLE = ("00:30", "02:30", "06:00", "10:00", "14:00", "18:00", "21:30")
RUN_ZONE = "Europe/Berlin"


def event_run_attribution(spark: SparkSession, root: str,
                          timetable: Sequence[str] = RUN_TIMETABLE,
                          zone: str = RUN_ZONE) -> DataFrame:
    """Attribute each match-end event to the mini-game run it belongs to.

    Runs start at each timetable time on every local date covering the data.
    The candidate runs of an event are those of its local date and the day
    before, computed as an array expression per row, so no join is needed.
    """
    ended = server_events(spark, root).filter(F.col("event_type") == "MiniGameEnded").select(
        "match_id", "event_ts",
        F.to_date(F.from_utc_timestamp("event_ts", zone)).alias("_local_date"))
    first_date = ended.agg(F.min("_local_date")).first()[0]
    times = F.array(*[F.lit(t) for t in sorted(timetable)])

    def runs_of(day):
        return F.transform(times, lambda t: F.struct(
            F.to_utc_timestamp(F.to_timestamp(F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), t),
                                              "yyyy-MM-dd HH:mm"), zone).alias("start"),
            t.alias("local_time"), day.alias("day")))

    candidates = F.concat(runs_of(F.date_sub("_local_date", 1)), runs_of(F.col("_local_date")))
    valid = F.filter(candidates, lambda r: (r["start"] <= F.col("event_ts"))
                     & (r["day"] >= F.lit(first_date)))
    best = F.array_max(F.transform(valid, lambda r: F.struct(
        r["start"].alias("start"), r["local_time"].alias("local_time"))))
    return ended.select("match_id", "event_ts",
                        best["start"].alias("run_start_utc"),
                        best["local_time"].alias("run_local_time"))


EVENT_RUN_ATTRIBUTION_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL}),
l as (select match_id, event_ts, (event_ts at time zone 'Europe/Berlin')::date as d
      from e where event_type = 'MiniGameEnded'),
days as (select unnest(generate_series((select min(d) from l), (select max(d) from l), interval 1 day))::date as day),
runs as (
  select day, t as local_time, timezone('Europe/Berlin', day + t::time) as start
  from days, (values ('00:30'), ('02:30'), ('06:00'), ('10:00'), ('14:00'), ('18:00'), ('21:30')) tt(t)
)
select l.match_id, l.event_ts, max(r.start) as run_start_utc, arg_max(r.local_time, r.start) as run_local_time
from l left join runs r on r.start <= l.event_ts and r.day between l.d - 1 and l.d
group by l.match_id, l.event_ts
"""
