"""Who plays, when, and with whom: daily activity, accounts played together, and the view of everyone online."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.functions.columns import trim_ws
from realmstat.operators.graph import smallest_reachable
from realmstat.operators.ranking import bucketed_positions
from realmstat.session import scratch_path
from realmstat.sources.store import read_latest, replace_table
from realmstat.sources.tables import read_table
from realmstat.streaming.runner import path_exists

#: The end of the logged period, where sessions without a logout end.
PERIOD_END = dt.datetime(2026, 3, 29)
BANNED = ("banned", "temporarily_banned")


def shared_presence(sessions: DataFrame) -> DataFrame:
    """Links between accounts whose sessions overlap at one address: ``a, b``.

    Every session is linked to the one before it that lasts longest, if that still runs. Of sessions that overlap in a
    chain, all are thereby connected, with one link each instead of all pairs. Days are swept in parallel; each
    starts with the longest session of the days before.
    """
    # a session without a logout is known to be active at its login only
    active = (sessions.select("account_id", trim_ws("ip_address").alias("ip"), F.unix_micros("login_at").alias("begin"),
                              F.coalesce(F.unix_micros("logout_at"), F.unix_micros("login_at") + 1).alias("end"))
              .where("end > begin").withColumn("day", F.expr("begin div 86400000000")).withColumn("run", F.struct("end", "account_id")))
    earlier = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = active.groupBy("ip", "day").agg(F.max("run").alias("longest")).withColumn("before", F.max("longest").over(earlier)).drop("longest")
    same_day = Window.partitionBy("ip", "day").orderBy("begin", "account_id", "end").rowsBetween(Window.unboundedPreceding, -1)
    swept = active.withColumn("here", F.max("run").over(same_day)).join(days, ["ip", "day"])
    return (swept.withColumn("longest", F.greatest("here", "before")).where((F.col("longest.end") > F.col("begin")) & (F.col("longest.account_id") != F.col("account_id")))
            .select(F.col("account_id").alias("a"), F.col("longest.account_id").alias("b")).distinct())


def linked_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts played at the same time from the same address, directly or through others, and their clusters."""
    clusters = smallest_reachable(shared_presence(read_table(spark, root, "login_sessions")))
    banned = read_table(spark, root, "accounts").select("account_id", F.col("state").isin(*BANNED).cast("bigint").alias("banned"))
    members = clusters.toDF("account_id", "cluster_id").join(banned, "account_id", "left")
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"), F.coalesce(F.sum("banned"), F.lit(0)).alias("banned_accounts"))
    return members.join(sizes, "cluster_id").select("account_id", "cluster_id", "cluster_size", "banned_accounts")


LINKED_ACCOUNT_CLUSTERS_SQL = r"""
with recursive s as (
  select account_id, regexp_replace(ip_address, '^\s+|\s+$', '', 'g') as ip, login_at as b,
    coalesce(logout_at, login_at + interval 1 microsecond) as e
  from login_sessions where logout_at is null or logout_at > login_at
), l as (
  select distinct x.account_id as a, y.account_id as b from s x join s y
    on x.ip = y.ip and x.account_id <> y.account_id and x.b < y.e and y.b < x.e
), r as (
  select a as node, a as reached from l union select r.node, l.b from r join l on l.a = r.reached
), c as (select node, min(reached) as cluster_id from r group by node)
select c.node as account_id, cluster_id, count(*) over (partition by cluster_id) as cluster_size,
  sum(case when a.state in ('banned', 'temporarily_banned') then 1 else 0 end) over (partition by cluster_id)::bigint as banned_accounts
from c left join accounts a on a.account_id = c.node
"""


def session_days(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cut character sessions at midnight: ``activity_date, character_id, begin, end`` in microseconds."""
    day = 86_400_000_000
    spans = (sessions.where("character_id is not null").select(
        "character_id", F.unix_micros("login_at").alias("login"), F.unix_micros(F.coalesce("logout_at", F.lit(as_of).cast("timestamp"))).alias("logout"))
        .where("logout > login").withColumn("day", F.explode(F.sequence(F.expr(f"login div {day}"), F.expr(f"(logout - 1) div {day}")))))
    return spans.select(F.date_from_unix_date(F.col("day").cast("int")).alias("activity_date"), "character_id",
                        F.greatest("login", F.col("day") * day).alias("begin"), F.least("logout", (F.col("day") + 1) * day).alias("end"))


def activity_per_day(actions: DataFrame, spans: DataFrame) -> DataFrame:
    """Actions, kills, deaths, gains and play time per day and character.

    ``actions`` have a column ``activity_date``; ``spans`` are :func:`session_days`. Play time that several sessions
    share counts once.
    """
    once, against_player = actions.dropDuplicates(["action_id"]), F.coalesce("target_is_player", F.lit(False))
    killed = F.col("kind") == "kill"

    def total(kind: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.coalesce("value", F.lit(0))).otherwise(0))

    keys, zero = ["activity_date", "character_id"], F.lit(0).cast("bigint")
    parts = {"actions": F.lit(1), "monster_kills": (killed & ~against_player).cast("int"), "player_kills": (killed & against_player).cast("int")}
    own = once.groupBy(*keys).agg(*[F.sum(part).alias(name) for name, part in parts.items()], total("exp_gain").alias("experience"), total("money_pickup").alias("money"))
    deaths = once.where(killed & against_player & F.col("target_id").isNotNull()).groupBy("activity_date", F.col("target_id").alias("character_id")).agg(F.count(F.lit(1)).alias("deaths"))
    before = Window.partitionBy(*keys).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest(F.col("begin"), F.coalesce(F.max("end").over(before), F.col("begin"))), zero)
    played = spans.withColumn("fresh", fresh).groupBy(*keys).agg(F.expr("sum(fresh) div 1000000").alias("play_seconds"))
    names = ["actions", "monster_kills", "player_kills", "deaths", "experience", "money", "play_seconds"]
    return own.join(deaths, keys, "full").join(played, keys, "full").select(*keys, *[F.coalesce(name, zero).cast("bigint").alias(name) for name in names])


def refresh_daily_activity(spark: SparkSession, root: str, path: str, as_of: dt.datetime = PERIOD_END) -> int:
    """Bring the table ``path/activity``, partitioned by day, up to date; returns how many days were rewritten.

    ``path/days`` keeps a fingerprint of each day's input. Only days whose input has changed, by late actions or
    corrected sessions, are computed anew. A run that breaks off leaves the old fingerprints, so the next one
    repeats its days.
    """
    actions = read_table(spark, root, "player_actions").select(
        F.to_date("ts").alias("activity_date"), "action_id", "character_id", "kind", "target_id", "target_is_player", "value")
    spans = session_days(read_table(spark, root, "login_sessions"), as_of)
    prints = [rows.groupBy("activity_date").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*rows.columns)).alias("hash")).withColumn("input", F.lit(name))
              for name, rows in (("actions", actions), ("sessions", spans))]
    replace_table(prints[0].unionByName(prints[1]), f"{path}/seen")
    seen, before = read_latest(spark, f"{path}/seen"), read_latest(spark, f"{path}/days")
    new = seen if before is None else seen.join(before, seen.columns, "left_anti")
    days = [row[0] for row in new.select("activity_date").distinct().collect()]
    if days:
        touched = F.col("activity_date").isin(days)
        (activity_per_day(actions.where(touched), spans.where(touched)).repartition("activity_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("activity_date").parquet(f"{path}/activity"))
        replace_table(seen, f"{path}/days")
    return len(days)


def daily_player_activity(spark: SparkSession, root: str, path: str | None = None, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    """The daily activity table per character, brought up to date with the folder's tables."""
    path = path or scratch_path(spark, "daily-activity")
    refresh_daily_activity(spark, root, path, as_of)
    schema = "character_id bigint, actions bigint, monster_kills bigint, player_kills bigint, deaths bigint, experience bigint, money bigint, play_seconds bigint, activity_date date"
    if not path_exists(spark, f"{path}/activity"):
        return spark.createDataFrame([], schema).select("activity_date", *[name.split()[0] for name in schema.split(", ")[:-1]])
    return spark.read.schema(schema).parquet(f"{path}/activity").select("activity_date", *[name.split()[0] for name in schema.split(", ")[:-1]])


DAILY_PLAYER_ACTIVITY_SQL = """
with a as (select distinct on (action_id) *, (ts at time zone 'UTC')::date as d from player_actions),
own as (
  select d, character_id, count(*) as actions,
    count(*) filter (where kind = 'kill' and not coalesce(target_is_player, false)) as monster_kills,
    count(*) filter (where kind = 'kill' and target_is_player) as player_kills,
    sum(case when kind = 'exp_gain' then coalesce(value, 0) else 0 end) as experience,
    sum(case when kind = 'money_pickup' then coalesce(value, 0) else 0 end) as money
  from a group by all
), died as (select d, target_id as character_id, count(*) as deaths from a where kind = 'kill' and target_is_player and target_id is not null group by all),
s as (
  select character_id, epoch_us(login_at) as b, epoch_us(coalesce(logout_at, timestamptz '2026-03-29 00:00:00+00')) as e
  from login_sessions where character_id is not null
), p as (
  select character_id, day, greatest(b, day * 86400000000) as b, least(e, (day + 1) * 86400000000) as e
  from (select *, unnest(range(b // 86400000000, (e - 1) // 86400000000 + 1)) as day from s where e > b)
), m as (
  select *, greatest(0, e - greatest(b, coalesce(max(e) over (partition by character_id, day order by b, e
    rows between unbounded preceding and 1 preceding), b))) as fresh from p
), played as (select date '1970-01-01' + day::int as d, character_id, sum(fresh) // 1000000 as play_seconds from m group by all)
select d as activity_date, character_id, coalesce(actions, 0) as actions, coalesce(monster_kills, 0) as monster_kills,
  coalesce(player_kills, 0) as player_kills, coalesce(deaths, 0) as deaths, coalesce(experience, 0)::bigint as experience,
  coalesce(money, 0)::bigint as money, coalesce(play_seconds, 0)::bigint as play_seconds
from own full join died using (d, character_id) full join played using (d, character_id)
"""


def online_players_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Everyone online, parties first and their members together.

    Places are counted within parties, and within initials of those without one, so no task orders all players.
    """
    characters = read_table(spark, root, "characters").select("character_id", "name")
    parties = read_table(spark, root, "parties").join(characters.toDF("master_character_id", "party_master"), "master_character_id")
    members = parties.select("party_id", "formed_at", "party_master", F.explode("member_character_ids").alias("character_id"),
                             F.size(F.array_distinct(F.array_compact("member_character_ids"))).alias("party_size"))
    party = members.groupBy("character_id").agg(F.max(F.struct("formed_at", "party_id", "party_master", "party_size")).alias("party"))
    online = (read_table(spark, root, "login_sessions").where("logout_at is null and character_id is not null")
              .select("session_id", "server_id", "account_id", "character_id")
              .join(read_table(spark, root, "accounts").select("account_id", "login_name"), "account_id", "left")
              .join(characters.withColumnRenamed("name", "character_name"), "character_id", "left").join(party, "character_id", "left")
              .select("session_id", "server_id", "login_name", "character_name", "party.party_id", "party.party_master", "party.party_size")
              .withColumn("login", F.lower("login_name")).withColumn("alone", F.col("party_id").isNull())
              .withColumn("initials", F.when(F.col("alone"), F.substring("login", 1, 2))))
    groups = ["alone", "party_master", "party_id", "initials"]
    placed = bucketed_positions(online, [], [F.col(name).asc_nulls_last() for name in groups], groups,
                                [F.col("login").asc_nulls_last(), F.lower("character_name").asc_nulls_last(), F.col("session_id").asc()], "place")
    return placed.select("session_id", "server_id", "login_name", "character_name", "party_id", "party_master", "party_size", "place")


ONLINE_PLAYERS_BY_PARTY_SQL = """
with p as (select p.*, c.name as party_master from parties p join characters c on c.character_id = p.master_character_id),
m as (select party_id, formed_at, party_master, unnest(member_character_ids) as character_id,
        len(list_distinct(member_character_ids))::int as party_size from p),
b as (select distinct on (character_id) * from m order by character_id, formed_at desc, party_id desc)
select session_id, server_id, login_name, c.name as character_name, party_id, party_master, party_size,
  row_number() over (order by party_id is null, party_master collate "C" nulls last, party_id nulls last,
    lower(login_name) collate "C" nulls last, lower(c.name) collate "C" nulls last, session_id collate "C")::int as place
from login_sessions s left join accounts a using (account_id) left join characters c on c.character_id = s.character_id
left join b on b.character_id = s.character_id
where logout_at is null and s.character_id is not null
"""
