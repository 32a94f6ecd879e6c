"""Progression and economy jobs: levels, resets, party money, playtime points, coin ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.functions.folds import ordered_fold
from realmstat.operators.allocation import apportion
from realmstat.operators.ranking import bucketed_cumsum
from realmstat.session import scratch_path
from realmstat.sources.store import commit_tables, committed_table
from realmstat.sources.tables import read_table

MAX_LEVEL = 400


def level_threshold(level: int) -> int:
    """Experience needed to reach ``level``: 10(L+8)(L-1)^2, plus 1000(L-247)(L-256)^2 from 256."""
    t = 10 * (level + 8) * (level - 1) ** 2
    if level >= 256:
        t += 1000 * (level - 247) * (level - 256) ** 2
    return t


def _fold_gains(gains: DataFrame, no_overflow: bool = False, max_level: int = MAX_LEVEL) -> DataFrame:
    """Level and experience after each gain, folded per character in (ts, action_id) order.

    ``gains`` has action_id, character_id, ts, g, start_level, start_experience.
    A level needs its threshold exceeded; with ``no_overflow`` the rest of a
    gain after the first level-up is discarded.
    """
    thresholds = [0] + [level_threshold(L) for L in range(1, max_level + 2)]
    rows = gains.select("character_id", F.unix_micros("ts").alias("ts_us"), "action_id",
                        F.coalesce("g", F.lit(0)).alias("g"),
                        F.coalesce("start_level", F.lit(1)).alias("start_level"),
                        F.coalesce("start_experience", F.lit(0)).alias("start_experience"))

    def init(key):
        return None

    def step(state, r, out):
        level, exp = state if state is not None else (int(r.start_level), int(r.start_experience))
        g = int(r.g)
        before = exp
        if level < max_level:
            while True:
                gap = thresholds[level + 1] - exp
                if g > gap:
                    exp += gap
                    level += 1
                    g -= gap
                    if no_overflow or not (g > 0 and level < max_level):
                        break
                else:
                    exp += g
                    break
        out.append((r.action_id, r.character_id, r.ts_us, exp - before, exp, level))
        return (level, exp)

    folded = ordered_fold(rows, ["character_id"], ["ts_us", "action_id"], init, step,
                          "action_id bigint, character_id bigint, ts_us bigint, applied bigint, "
                          "experience bigint, level int", dedup="action_id")
    return folded.select("action_id", "character_id", F.timestamp_micros("ts_us").alias("ts"),
                         "applied", "experience", "level")


def apply_gains(gains: DataFrame, no_overflow: bool = False, max_level: int = MAX_LEVEL) -> DataFrame:
    """Level and experience after each gain (see ``_fold_gains`` for the rule).

    Gains add to experience one for one, and a level is gained whenever the
    experience exceeds the next threshold; levels never drop.  For a start
    state whose experience does not already exceed the next threshold the
    result is therefore closed-form: experience = start + running sum, and
    level = max(start level, levels whose threshold the running maximum of
    experience exceeds), until the maximum level is reached, where the rest
    is discarded.  Running sums and maxima are bucketed by day, so a very
    active character is not one task.  Other start states, and the
    no-overflow mode, use the ordered fold.
    """
    if no_overflow:
        return _fold_gains(gains, no_overflow, max_level)
    thresholds = [level_threshold(L) for L in range(1, max_level + 2)]
    curve = F.array(*[F.lit(t).cast("bigint") for t in thresholds])
    top = thresholds[max_level - 1]
    g = (gains.dropDuplicates(["action_id"])
         .withColumn("g", F.coalesce("g", F.lit(0)).cast("bigint"))
         .withColumn("L0", F.coalesce("start_level", F.lit(1)))
         .withColumn("e0", F.coalesce("start_experience", F.lit(0)).cast("bigint")))
    in_range = F.col("L0").between(1, max_level)
    next_threshold = F.element_at(curve, F.least(F.col("L0") + 1, F.lit(max_level)))
    clean = in_range & ((F.col("L0") == max_level) | (F.col("e0") <= next_threshold))
    g = g.withColumn("_clean", clean)
    folded = _fold_gains(g.filter(~F.col("_clean")), False, max_level)
    done = g.filter(F.col("_clean") & (F.col("L0") == max_level)).select(
        "action_id", "character_id", "ts", F.lit(0).cast("bigint").alias("applied"),
        F.col("e0").alias("experience"), F.lit(max_level).alias("level"))
    live = (g.filter(F.col("_clean") & (F.col("L0") < max_level))
            .withColumn("ts_us", F.unix_micros("ts"))
            .withColumn("_day", F.expr("ts_us div 86400000000")))
    summed = bucketed_cumsum(live, ["character_id"], [F.col("_day").asc()], ["_day"],
                             [F.col("ts_us").asc(), F.col("action_id").asc()], F.col("g"), "S")
    within = Window.partitionBy("character_id", "_day").orderBy("ts_us", "action_id").rowsBetween(
        Window.unboundedPreceding, 0)
    summed = summed.withColumn("_wmax", F.max("S").over(within))
    bucket_max = summed.groupBy("character_id", "_day").agg(F.max("S").alias("_bmax"))
    earlier = Window.partitionBy("character_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = bucket_max.withColumn("_pmax", F.max("_bmax").over(earlier)).drop("_bmax")
    run = (summed.join(bucket_max, ["character_id", "_day"], "inner")
           .withColumn("M", F.greatest("_wmax", F.coalesce("_pmax", "_wmax")) + F.col("e0"))
           .withColumn("E", F.col("e0") + F.col("S")))
    capped = F.col("M") > F.lit(top)
    first_cap = run.filter(capped).groupBy("character_id").agg(
        F.min(F.struct("ts_us", "action_id")).alias("_first"))
    run = run.join(first_cap, "character_id", "left")
    is_first = F.col("_first.action_id") == F.col("action_id")
    reached = F.aggregate(curve, F.lit(0), lambda acc, t: acc + F.when(t < F.col("M"), 1).otherwise(0))
    level = F.when(capped, F.lit(max_level)).otherwise(F.greatest(F.col("L0"), F.least(reached, F.lit(max_level))))
    experience = F.when(capped, F.lit(top).cast("bigint")).otherwise(F.col("E"))
    applied = (F.when(capped & is_first, F.lit(top) - (F.col("E") - F.col("g")))
               .when(capped, F.lit(0)).otherwise(F.col("g")))
    fast = run.select("action_id", "character_id", "ts", applied.cast("bigint").alias("applied"),
                      experience.cast("bigint").alias("experience"), level.cast("int").alias("level"))
    return fast.unionByName(done).unionByName(folded)


def level_progression(spark: SparkSession, root: str, no_overflow: bool = False) -> DataFrame:
    """Level and experience of each character after every experience gain."""
    gains = (read_table(spark, root, "player_actions").filter(F.col("kind") == "exp_gain")
             .select("action_id", "character_id", "ts", F.col("value").alias("g")))
    start = read_table(spark, root, "characters").select(
        "character_id", F.col("level").alias("start_level"),
        F.col("experience").alias("start_experience"))
    return apply_gains(gains.join(start, "character_id", "left"), no_overflow)


def reset_progression(spark: SparkSession, root: str, required_level: int = 400,
                      reset_limit: int | None = None, required_money: int = 1,
                      multiply_money: bool = True, points_per_reset: int = 1500,
                      multiply_points: bool = True,
                      point_tiers: Sequence[tuple[int, int]] = ()) -> DataFrame:
    """Cost and points of each eligible character's next reset."""
    chars = read_table(spark, root, "characters")
    eligible = chars.filter(F.col("level") >= required_level)
    if reset_limit is not None:
        eligible = eligible.filter(F.col("reset_count") < reset_limit)
    n = (F.col("reset_count") + 1).cast("bigint")
    money = F.lit(max(0, required_money)).cast("bigint") * (n if multiply_money else F.lit(1))
    tiers = sorted(point_tiers)

    def points(k):
        plain = F.greatest(F.lit(0), F.lit(points_per_reset).cast("bigint") * (k if multiply_points else F.lit(1)))
        expr = None
        for minimum, pts in reversed(tiers):
            cond = k >= F.lit(minimum)
            value = F.lit(max(0, pts)).cast("bigint")
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return plain if expr is None else expr.otherwise(plain)

    if tiers:
        total = F.aggregate(F.sequence(F.lit(1).cast("bigint"), n), F.lit(0).cast("bigint"),
                            lambda acc, k: F.least(acc + points(k), F.lit(2147483647).cast("bigint")))
    else:
        total = points(n)
    return eligible.select(
        "character_id", n.cast("int").alias("next_reset"), money.cast("bigint").alias("required_money"),
        F.least(points(n), F.lit(2147483647)).cast("int").alias("points_for_reset"),
        F.least(total, F.lit(2147483647)).cast("int").alias("total_points"))


RESET_PROGRESSION_SQL = """
select character_id, reset_count + 1 as next_reset, (reset_count + 1)::bigint as required_money,
  least(1500 * (reset_count + 1), 2147483647)::int as points_for_reset,
  least(1500 * (reset_count + 1), 2147483647)::int as total_points
from characters where level >= 400
"""


def party_money_split(spark: SparkSession, root: str) -> DataFrame:
    """Split each party money pickup over the party by experience weight, summing exactly."""
    actions = read_table(spark, root, "player_actions").filter(F.col("party_id").isNotNull())
    distinct = actions.dropDuplicates(["action_id"])
    members = distinct.select("party_id", "character_id").distinct()
    weights = (distinct.filter(F.col("kind") == "exp_gain")
               .groupBy("party_id", "character_id")
               .agg(F.sum(F.coalesce("value", F.lit(0))).alias("_exp")))
    members = (members.join(weights, ["party_id", "character_id"], "left")
               .withColumn("weight", F.greatest(F.coalesce("_exp", F.lit(0)), F.lit(0))).drop("_exp"))
    pickups = distinct.filter(F.col("kind") == "money_pickup").select(
        "action_id", "party_id", F.coalesce("value", F.lit(0)).alias("amount"))
    split = apportion(pickups.join(members, "party_id"), ["action_id"], "amount", "weight",
                      ["character_id"], out="share")
    return split.select("action_id", "character_id", F.col("share").alias("amount"))


PARTY_MONEY_SPLIT_SQL = """
with d as (select distinct on (action_id) * from player_actions where party_id is not null),
m as (select distinct party_id, character_id from d),
w as (select party_id, character_id, sum(coalesce(value, 0)) as e from d where kind = 'exp_gain' group by all),
mw as (select m.*, greatest(coalesce(w.e, 0), 0)::hugeint as wt from m left join w using (party_id, character_id)),
p as (select action_id, party_id, coalesce(value, 0)::hugeint as amount from d where kind = 'money_pickup'),
j as (
  select p.action_id, mw.character_id, p.amount, mw.wt,
    sum(mw.wt) over (partition by p.action_id) as tw, count(*) over (partition by p.action_id) as n
  from p join mw using (party_id)
), b as (
  select *, case when tw = 0 then amount // n else (amount * wt) // tw end as base,
    case when tw = 0 then 1 else (amount * wt) % tw end as rem from j
), l as (
  select *, amount - sum(base) over (partition by action_id) as leftover,
    row_number() over (partition by action_id order by rem desc, character_id) as place from b
)
select action_id, character_id,
  (base + case when rem > 0 and place <= leftover then 1 else 0 end)::bigint as amount
from l
"""

PLAYTIME_AS_OF = dt.datetime(2026, 3, 29)


def playtime_points(spark: SparkSession, root: str, interval: dt.timedelta = dt.timedelta(hours=1),
                    points: int = 10, as_of: dt.datetime = PLAYTIME_AS_OF) -> DataFrame:
    """Points per full hour of unbroken in-world play per session, totalled per account."""
    interval_us = int(interval.total_seconds() * 1_000_000)
    sessions = read_table(spark, root, "login_sessions").filter(F.col("character_id").isNotNull())
    end = F.coalesce("logout_at", F.lit(as_of).cast("timestamp"))
    duration = F.greatest(F.unix_micros(end) - F.unix_micros("login_at"), F.lit(0))
    per = sessions.select("account_id", F.expr(f"{interval_us}").alias("_i"), duration.alias("_d"))
    per = per.select("account_id", F.expr("_d div _i").alias("_h"))
    return per.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("_h").cast("bigint").alias("full_hours")).withColumn(
        "points_awarded", F.least(F.col("full_hours") * points, F.lit(2147483647)).cast("bigint"))


PLAYTIME_POINTS_SQL = """
with s as (
  select account_id, greatest(epoch_us(coalesce(logout_at, timestamptz '2026-03-29 00:00:00+00'))
         - epoch_us(login_at), 0) // 3600000000 as h
  from login_sessions where character_id is not null
)
select account_id, count(*) as sessions, sum(h) as full_hours,
  least(sum(h) * 10, 2147483647) as points_awarded from s group by account_id
"""

COIN_TYPES = ("credit_coins", "wcoin_c", "wcoin_p", "goblin_points")
BALANCE_MAX = 2147483647


def classify_grants(grants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status of each grant request for idempotent ingest by reference.

    The first valid request with a known account per reference is found by an
    aggregate; every request is then compared with it, so no ordered scan over
    all requests is needed.
    """
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    g = grants.join(known, "account_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    invalid = F.col("amount").isNull() | (F.col("amount") == 0)
    valid = g.filter(~invalid & F.col("_known") & F.col("reference").isNotNull())
    first = valid.groupBy("reference").agg(
        F.min(F.struct("created_at", "grant_id", "account_id")).alias("_first"))
    j = g.join(first, "reference", "left")
    status = (F.when(invalid, "invalid").when(~F.col("_known"), "unknown_account")
              .when(F.col("reference").isNull(), "created")
              .when(F.col("_first.grant_id") == F.col("grant_id"), "created")
              .when(F.col("_first.account_id") == F.col("account_id"), "already_granted")
              .otherwise("conflict"))
    first_id = F.when(invalid | ~F.col("_known") | F.col("reference").isNull(), F.lit(None).cast("bigint")
                      ).otherwise(F.col("_first.grant_id"))
    return j.select("grant_id", "account_id", status.alias("status"), first_id.alias("first_grant_id"),
                    "coin_type", "amount", "created_at", "applied_at")


def grant_request_classification(spark: SparkSession, root: str) -> DataFrame:
    """Classify each coin-grant request: created, already granted, conflict, unknown account or invalid."""
    c = classify_grants(read_table(spark, root, "coin_grants"), read_table(spark, root, "accounts"))
    return c.select("grant_id", "account_id", "status", "first_grant_id")


GRANT_REQUEST_CLASSIFICATION_SQL = """
with g as (
  select c.*, a.account_id is not null as known, (c.amount is null or c.amount = 0) as invalid
  from coin_grants c left join accounts a using (account_id)
), f as (
  select reference, arg_min(grant_id, (created_at, grant_id)) as fid,
         arg_min(account_id, (created_at, grant_id)) as facc
  from g where not invalid and known and reference is not null group by reference
)
select g.grant_id, g.account_id,
  case when invalid then 'invalid' when not known then 'unknown_account'
       when g.reference is null or f.fid = g.grant_id then 'created'
       when f.facc = g.account_id then 'already_granted' else 'conflict' end as status,
  case when invalid or not known or g.reference is null then null else f.fid end as first_grant_id
from g left join f using (reference)
"""


def apply_pending_grants(openings: DataFrame, pending: DataFrame) -> DataFrame:
    """Closing balance per (account, coin_type): pending grants applied in order, clamped each step.

    ``openings`` has account_id, coin_type, opening; ``pending`` has
    account_id, coin_type, grant_id, created_at, amount.  Each step is
    ``clamp(x + amount, 0, 2^31 - 1)``, and such clamped shifts compose in
    closed form.  So every (account, coin type, day) chunk is reduced to one
    (shift, low, high) triple in parallel, and only the small per-chunk table
    is chained in order per account and coin type.
    """
    rows = pending.select("account_id", "coin_type", F.unix_micros("created_at").alias("ts_us"),
                          "grant_id", F.col("amount").cast("bigint").alias("amount"),
                          F.expr("unix_micros(created_at) div 86400000000").alias("day"))
    rows = rows.join(openings.select("account_id", "coin_type"), ["account_id", "coin_type"], "left_semi")
    identity = (0, float("-inf"), float("inf"))
    top = BALANCE_MAX

    def _clamp(x, lo, hi):
        return min(max(x, lo), hi)

    def _compose(first, then):
        """Clamped shifts compose: clamp(clamp(x + a1, l1, h1) + a2, l2, h2) = clamp(x + a, l, h)."""
        a1, l1, h1 = first
        a2, l2, h2 = then
        return (a1 + a2, _clamp(l1 + a2, l2, h2), _clamp(h1 + a2, l2, h2))

    def init(key):
        return None

    def step(state, r, out):
        if state is None:
            state = [r.account_id, r.coin_type, r.day, identity, 0]
        state[3] = _compose(state[3], (int(r.amount), 0, top))
        state[4] += 1
        return state

    def emit(state, out):
        if state is not None:
            out.append(tuple(state))

    chunks = ordered_fold(rows, ["account_id", "coin_type", "day"], ["ts_us", "grant_id"], init, step,
                          "account_id bigint, coin_type string, day bigint, f struct<a:bigint,l:bigint,h:bigint>, "
                          "n bigint", finish=emit)
    chunks = chunks.select("account_id", "coin_type", "day", "f.a", "f.l", "f.h", "n")

    def init_chain(key):
        return None

    def step_chain(state, r, out):
        if state is None:
            state = [r.account_id, r.coin_type, identity, 0]
        state[2] = _compose(state[2], (int(r.a), int(r.l), int(r.h)))
        state[3] += int(r.n)
        return state

    totals = ordered_fold(chunks, ["account_id", "coin_type"], ["day"], init_chain, step_chain,
                          "account_id bigint, coin_type string, f struct<a:bigint,l:bigint,h:bigint>, n bigint",
                          finish=emit)
    joined = openings.join(totals.select("account_id", "coin_type", "f", "n"), ["account_id", "coin_type"], "left")
    closing = F.least(F.greatest(F.col("opening") + F.col("f.a"), F.col("f.l")), F.col("f.h"))
    return joined.select("account_id", "coin_type", F.col("opening").cast("bigint"),
                         F.coalesce(closing, F.col("opening")).cast("bigint").alias("closing"),
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("applied_count"))


def coin_openings(accounts: DataFrame) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("coin_type"), F.col(c).cast("bigint").alias("opening"))
                                  for c in COIN_TYPES]))
    return accounts.select("account_id", stacked.alias("_c")).select("account_id", "_c.coin_type", "_c.opening")


def run_coin_grant_ingest(spark: SparkSession, root: str, state_path: str) -> DataFrame:
    """Classify all requests, apply the grants not yet applied and return the balances.

    ``state_path`` holds the tables ``classifications``, ``balances`` (by account and coin type) and ``applied`` (grant
    ids). All three change in one commit, so a run that breaks off applies nothing, and a rerun finds every grant in
    ``applied`` and changes nothing.
    """
    accounts = read_table(spark, root, "accounts")
    classified = classify_grants(read_table(spark, root, "coin_grants"), accounts)
    pending = classified.filter((F.col("status") == "created") & F.col("applied_at").isNull())
    openings, before = coin_openings(accounts), committed_table(spark, state_path, "balances")
    if before is not None:
        pending = pending.join(committed_table(spark, state_path, "applied"), "grant_id", "left_anti")
        openings = (openings.join(before.select("account_id", "coin_type", F.col("closing").alias("_prev")), ["account_id", "coin_type"], "left")
                    .select("account_id", "coin_type", F.coalesce("_prev", "opening").alias("opening")))
    commit_tables(spark, state_path, append={"applied": pending.select("grant_id").distinct()}, replace={
        "classifications": classified.select("grant_id", "account_id", "status", "first_grant_id"), "balances": apply_pending_grants(openings, pending)})
    return committed_table(spark, state_path, "balances")


def coin_grant_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Apply accepted pending grants to opening balances, in creation order, clamped at every step."""
    return run_coin_grant_ingest(spark, root, scratch_path(spark, "coin-grants"))


#: The highest master level, and the curve of master experience as (factor, power of the master level).
MAX_MASTER_LEVEL = 200
MASTER_CURVE = ((505, 3), (228_045, 2), (35_278_500, 1))


def master_threshold(level: int) -> int:
    """Master experience at which a master level is reached."""
    return sum(factor * level ** power for factor, power in MASTER_CURVE)


def master_level_progression(spark: SparkSession, root: str) -> DataFrame:
    """Master level and experience after every experience gain of characters at the maximum level.

    One gain raises one master level at most; what exceeds the level-up is lost. Each character's gains pass by in
    order, with only the present level in memory.
    """
    levels = level_progression(spark, root).where(F.col("level") >= MAX_LEVEL)
    # the gain that reaches the maximum level still counts for the ordinary one
    start = read_table(spark, root, "characters").select("character_id", "level", "master_level")
    reached = levels.groupBy("character_id").agg(F.min(F.struct("ts", "action_id")).alias("reached"))
    gains = (read_table(spark, root, "player_actions").where(F.col("kind") == "exp_gain").dropDuplicates(["action_id"])
             .join(reached, "character_id").join(start.withColumnRenamed("level", "start_level"), "character_id", "left")
             .where((F.coalesce("start_level", F.lit(1)) >= MAX_LEVEL) | (F.struct("ts", "action_id") > F.col("reached")))
             .select("character_id", F.unix_micros("ts").alias("ts_us"), "action_id", F.coalesce("value", F.lit(0)).alias("g"),
                     F.coalesce("master_level", F.lit(0)).alias("master_level")))

    def init(key):
        return None

    def step(state, row, out):
        level, experience = state or (int(row.master_level), master_threshold(int(row.master_level)))
        applied = 0
        if level < MAX_MASTER_LEVEL:
            gap = master_threshold(level + 1) - experience
            applied = min(int(row.g), gap)
            level += int(row.g) > gap
        out.append((row.action_id, row.character_id, row.ts_us, applied, experience + applied, level))
        return level, experience + applied

    folded = ordered_fold(gains, ["character_id"], ["ts_us", "action_id"], init, step,
                          "action_id bigint, character_id bigint, ts_us bigint, applied bigint, master_experience bigint, master_level int")
    return folded.select("action_id", "character_id", F.timestamp_micros("ts_us").alias("ts"), "applied", "master_experience", "master_level")


COIN_GRANT_INGEST_SQL = f"""
with recursive cls as ({GRANT_REQUEST_CLASSIFICATION_SQL}),
p as (
  select c.account_id, c.coin_type, c.amount,
    row_number() over (partition by c.account_id, c.coin_type order by c.created_at, c.grant_id) as rn
  from coin_grants c join cls using (grant_id)
  where cls.status = 'created' and c.applied_at is null
), o as (
  select account_id, 'credit_coins' as coin_type, credit_coins::bigint as opening from accounts
  union all select account_id, 'wcoin_c', wcoin_c::bigint from accounts
  union all select account_id, 'wcoin_p', wcoin_p::bigint from accounts
  union all select account_id, 'goblin_points', goblin_points::bigint from accounts
), r as (
  select account_id, coin_type, 0 as rn, opening as bal from o
  union all
  select r.account_id, r.coin_type, p.rn, least(2147483647, greatest(0, r.bal + p.amount))
  from r join p on p.account_id = r.account_id and p.coin_type = r.coin_type and p.rn = r.rn + 1
), last as (
  select account_id, coin_type, arg_max(bal, rn) as closing, max(rn) as applied_count from r group by all
)
select o.account_id, o.coin_type, o.opening, last.closing, last.applied_count
from o join last using (account_id, coin_type)
"""


LEVEL_PROGRESSION_SQL = """
with recursive g as (
  select distinct action_id, character_id, ts, coalesce(value, 0)::bigint as g
  from player_actions where kind = 'exp_gain'
), n as (select *, row_number() over (partition by character_id order by ts, action_id) as rn from g),
s as (
  select k.character_id, coalesce(c.level, 1) as l0, coalesce(c.experience, 0)::bigint as e0
  from (select distinct character_id from n) k left join characters c using (character_id)
), r as (
  select character_id, 0::bigint as rn, l0 as lvl, e0 as e, 0::bigint as rem, false as pending,
    e0 as before, false as done_row
  from s
  union all
  select character_id, rn,
    case when lvl >= 400 then lvl when gg > gap then lvl + 1 else lvl end,
    case when lvl >= 400 then e when gg > gap then e + gap else e + gg end,
    case when lvl < 400 and gg > gap then gg - gap else 0 end,
    lvl < 400 and gg > gap and gg - gap > 0 and lvl + 1 < 400,
    before,
    not (lvl < 400 and gg > gap and gg - gap > 0 and lvl + 1 < 400)
  from (
    select r.character_id, case when r.pending then r.rn else n.rn end as rn, r.lvl, r.e,
      case when r.pending then r.rem else n.g end as gg,
      case when r.pending then r.before else r.e end as before,
      (10::bigint * (r.lvl + 9) * r.lvl * r.lvl
        + case when r.lvl + 1 >= 256
          then 1000::bigint * (r.lvl + 1 - 247) * (r.lvl + 1 - 256) * (r.lvl + 1 - 256) else 0 end) - r.e as gap
    from r left join n on not r.pending and n.character_id = r.character_id and n.rn = r.rn + 1
    where r.pending or n.rn is not null
  )
)
select n.action_id, n.character_id, n.ts, (r.e - r.before)::bigint as applied, r.e as experience,
  r.lvl::int as level
from r join n using (character_id, rn) where r.done_row
"""


MASTER_LEVEL_PROGRESSION_SQL = f"""
with recursive lv as materialized ({LEVEL_PROGRESSION_SQL}),
n as (
  select lv.action_id, lv.character_id, lv.ts, coalesce(a.value, 0) as g, coalesce(c.master_level, 0) as m0,
    row_number() over (partition by lv.character_id order by lv.ts, lv.action_id) as rn
  from (select *, coalesce(lag(level) over (partition by character_id order by ts, action_id), -1) as before from lv) lv
  join (select distinct action_id, value from player_actions) a using (action_id) left join characters c using (character_id)
  where case when before = -1 then coalesce(c.level, 1) else before end >= 400
), r as (
  select distinct character_id, 0::bigint as rn, m0 as m, 505::bigint * m0 * m0 * m0 + 228045::bigint * m0 * m0 + 35278500::bigint * m0 as e, 0::bigint as applied from n
  union all
  select character_id, rn, case when m < 200 and g > gap then m + 1 else m end, e + case when m < 200 then least(g, gap) else 0 end,
    case when m < 200 then least(g, gap) else 0 end
  from (select n.*, r.m, r.e, 505::bigint * (r.m + 1) * (r.m + 1) * (r.m + 1) + 228045::bigint * (r.m + 1) * (r.m + 1) + 35278500::bigint * (r.m + 1) - r.e as gap
        from r join n on n.character_id = r.character_id and n.rn = r.rn + 1)
)
select n.action_id, n.character_id, n.ts, r.applied::bigint as applied, r.e as master_experience, r.m::int as master_level
from r join n using (character_id, rn)
"""
