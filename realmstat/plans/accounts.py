"""Account jobs: lookup, search, paging of online sessions, census, redacted ingest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.functions.columns import login_key, trim_ws
from realmstat.operators.ranking import page, top_n_per_key
from realmstat.session import scratch_path
from realmstat.sources.store import read_latest, upsert_table
from realmstat.sources.tables import SECRET_COLUMNS, read_accounts, read_table

LOOKUP_NAMES = ("Raidmaster", "  MORORI ", "bullu", "tadunvin", "no-such-login")
SEARCH_TERM = "ven"


def account_lookup(spark: SparkSession, root: str,
                   names: Sequence[str] = LOOKUP_NAMES) -> DataFrame:
    """Accounts whose login matches any given name (trimmed, case ignored), with pending grants."""
    wanted = spark.createDataFrame([(n,) for n in names], "name string").select(
        login_key("name").alias("_key")).distinct()
    accounts = read_accounts(spark, root).withColumn("_key", login_key("login_name"))
    found = accounts.join(F.broadcast(wanted), "_key", "left_semi")
    pending = (read_table(spark, root, "coin_grants")
               .filter(F.col("applied_at").isNull() & (F.col("amount") != 0))
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("pending_grants")))
    return (found.join(pending, "account_id", "left")
            .select("account_id", "login_name", "state",
                    F.coalesce("pending_grants", F.lit(0)).cast("bigint").alias("pending_grants")))


ACCOUNT_LOOKUP_SQL = """
with wanted as (
  select distinct lower(trim(n)) as k
  from (select unnest(['Raidmaster', '  MORORI ', 'bullu', 'tadunvin', 'no-such-login']) as n)
), pending as (
  select account_id, count(*) as n from coin_grants
  where applied_at is null and amount <> 0 group by account_id
)
select a.account_id, a.login_name, a.state, coalesce(p.n, 0) as pending_grants
from accounts a left join pending p using (account_id)
where lower(trim(a.login_name)) in (select k from wanted)
"""


def account_search(spark: SparkSession, root: str, term: str = SEARCH_TERM,
                   skip: int = 0, count: int = 50) -> DataFrame:
    """Accounts whose login or any character name contains ``term`` (case ignored), paged."""
    needle = term.lower()
    accounts = read_table(spark, root, "accounts").select("account_id", "login_name")
    by_character = (read_table(spark, root, "characters")
                    .filter(F.lower("name").contains(needle))
                    .select("account_id").distinct().withColumn("_char_hit", F.lit(True)))
    matches = (accounts.join(by_character, "account_id", "left")
               .filter(F.lower("login_name").contains(needle) | F.col("_char_hit").isNotNull()))
    return page(matches, [F.col("login_name").asc(), F.col("account_id").asc()],
                skip, count).select("account_id", "login_name", "place")


ACCOUNT_SEARCH_SQL = """
with m as (
  select a.account_id, a.login_name from accounts a
  where contains(lower(a.login_name), 'ven')
     or exists (select 1 from characters c where c.account_id = a.account_id
                and contains(lower(c.name), 'ven'))
), p as (
  select *, row_number() over (order by login_name collate "C", account_id) as place from m
)
select account_id, login_name, place from p where place > 0 and place <= 50
"""


def online_session_page(spark: SparkSession, root: str, skip: int = 10,
                        count: int = 25) -> DataFrame:
    """Open sessions ordered by login then character name (case ignored), paged."""
    sessions = read_table(spark, root, "login_sessions").filter(F.col("logout_at").isNull())
    accounts = read_table(spark, root, "accounts").select("account_id", "login_name")
    characters = read_table(spark, root, "characters").select(
        "character_id", F.col("name").alias("character_name"))
    joined = (sessions.select("session_id", "account_id", "character_id")
              .join(accounts, "account_id", "left").join(characters, "character_id", "left"))
    order = [F.lower("login_name").asc_nulls_last(), F.lower("character_name").asc_nulls_last(),
             F.col("session_id").asc()]
    return page(joined, order, skip, count).select("session_id", "login_name", "character_name", "place")


ONLINE_SESSION_PAGE_SQL = """
with j as (
  select s.session_id, a.login_name, c.name as character_name
  from login_sessions s
  left join accounts a on a.account_id = s.account_id
  left join characters c on c.character_id = s.character_id
  where s.logout_at is null
), p as (
  select *, row_number() over (order by lower(login_name) collate "C" nulls last,
      lower(character_name) collate "C" nulls last, session_id collate "C") as place from j
)
select session_id, login_name, character_name, place from p where place > 10 and place <= 35
"""

CENSUS_TIMES = tuple(dt.datetime(2026, 3, 1, 20, 0) + dt.timedelta(days=d) for d in range(28))


def online_census(spark: SparkSession, root: str,
                  times: Sequence[dt.datetime] = CENSUS_TIMES) -> DataFrame:
    """Players online per server and in total at each given time, with their names.

    The time list is a parameter of known, small size, so it is broadcast and
    the sessions are range-joined to it without a shuffle.
    """
    t = spark.createDataFrame([(x,) for x in times], "t timestamp")
    sessions = (read_table(spark, root, "login_sessions")
                .filter(F.col("character_id").isNotNull())
                .select("server_id", "character_id", "login_at", "logout_at"))
    online = (sessions.join(F.broadcast(t),
                            (F.col("login_at") <= F.col("t"))
                            & (F.col("logout_at").isNull() | (F.col("t") < F.col("logout_at"))))
              .select("t", "server_id", "character_id").distinct())
    names = read_table(spark, root, "characters").select("character_id", "name")
    per_server = (online.join(names, "character_id", "left")
                  .groupBy("t", "server_id")
                  .agg(F.countDistinct("character_id").alias("online"),
                       F.array_sort(F.collect_set("name")).alias("names")))
    totals = online.groupBy("t").agg(F.countDistinct("character_id").alias("online_total"))
    return per_server.join(totals, "t").select(
        "t", "server_id", F.col("online").cast("bigint"), F.col("online_total").cast("bigint"), "names")


ONLINE_CENSUS_SQL = """
with t as (
  select unnest(generate_series(timestamp '2026-03-01 20:00:00', timestamp '2026-03-28 20:00:00',
                                interval 1 day)) as t
), o as (
  select distinct t.t, s.server_id, s.character_id
  from t join login_sessions s
    on s.login_at <= t.t and (s.logout_at is null or t.t < s.logout_at)
  where s.character_id is not null
), ps as (
  select o.t, o.server_id, count(distinct o.character_id) as online,
         list_sort(list_distinct(list(c.name) filter (where c.name is not null))) as names
  from o left join characters c using (character_id)
  group by o.t, o.server_id
), tot as (select t, count(distinct character_id) as online_total from o group by t)
select ps.t, ps.server_id, ps.online, tot.online_total, ps.names
from ps join tot using (t)
"""


def latest_grants(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest ``n`` coin-grant requests per account.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so a very busy account sends at most n rows per task.
    """
    grants = read_table(spark, root, "coin_grants")
    top = top_n_per_key(grants, ["account_id"],
                        [F.col("created_at").desc(), F.col("grant_id").desc()], n)
    return top.select("account_id", "grant_id", "coin_type", "amount", "created_at",
                      F.col("recency").cast("int"))


LATEST_GRANTS_SQL = """
select account_id, grant_id, coin_type, amount, created_at, recency from (
  select *, row_number() over (partition by account_id order by created_at desc, grant_id desc)
         as recency from coin_grants) where recency <= 10
"""


def redacted_accounts(accounts: DataFrame, characters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts without secrets plus login_key and character_count, quarantined characters)."""
    clean = accounts.drop(*SECRET_COLUMNS)
    counts = characters.groupBy("account_id").agg(F.count(F.lit(1)).alias("character_count"))
    out = (clean.join(counts, "account_id", "left").select(
        "account_id", trim_ws("login_name").alias("login_name"),
        login_key("login_name").alias("login_key"), "state", "registered_at", "last_login_at",
        "vault_money", "credit_coins", "wcoin_c", "wcoin_p", "goblin_points",
        F.coalesce("character_count", F.lit(0)).cast("bigint").alias("character_count")))
    orphans = (characters.join(clean.select("account_id"), "account_id", "left_anti")
               .withColumn("reason", F.lit("unknown_account")))
    return out, orphans


def run_account_ingest(spark: SparkSession, root: str, accounts_path: str,
                       quarantine_path: str) -> None:
    """Upsert the redacted accounts table by account_id and write the quarantine."""
    out, orphans = redacted_accounts(read_accounts(spark, root), read_table(spark, root, "characters"))
    upsert_table(out, accounts_path, ["account_id"])
    orphans.write.mode("overwrite").parquet(quarantine_path)


def account_ingest_redacted(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The written accounts table: no secrets, a normalized login key and character counts. The quarantine lies beside it."""
    base = out_dir or scratch_path(spark, "accounts")
    run_account_ingest(spark, root, f"{base}/accounts", f"{base}/quarantine")
    return read_latest(spark, f"{base}/accounts")


ACCOUNT_INGEST_REDACTED_SQL = """
select a.account_id, regexp_replace(a.login_name, '^\\s+|\\s+$', '', 'g') as login_name,
  lower(regexp_replace(a.login_name, '^\\s+|\\s+$', '', 'g')) as login_key, a.state,
  a.registered_at, a.last_login_at, a.vault_money, a.credit_coins, a.wcoin_c, a.wcoin_p,
  a.goblin_points, coalesce(c.n, 0) as character_count
from accounts a left join (select account_id, count(*) n from characters group by 1) c
  using (account_id)
"""
