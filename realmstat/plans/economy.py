"""Economy jobs: inventory valuation, forfeit redistribution, crafting recipes, expected drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.operators.allocation import apportion
from realmstat.operators.reconcile import audit_catalog
from realmstat.plans.events import SERVER_EVENT_INGEST_SQL, server_events
from realmstat.plans.progression import PARTY_MONEY_SPLIT_SQL, party_money_split
from realmstat.sources.tables import read_table

ONE_HANDED = ("weapon_1h", "shield")
GEAR = ("weapon_1h", "weapon_2h", "bow", "staff", "shield", "helm", "armor", "pants", "gloves", "boots")
PRICE_CAP = 3_000_000_000
REPAIR_CAP = 400_000_000


#: What gear and wings of an item level gain in drop level for their price: (item level, drop levels).
DROP_LEVEL_INCREASE = ((5, 4), (6, 10), (7, 25), (8, 45), (9, 65), (10, 95), (11, 135), (12, 185), (13, 245), (14, 305), (15, 365))


def _trunc(c: Column) -> Column:
    return F.floor(c).cast("decimal(38,0)")


def _round_price(p: Column) -> Column:
    """Round down to 100 from 1000, and to 10 from 100."""
    return (F.when(p >= 1000, F.floor(p / 100) * 100)
            .when(p >= 100, F.floor(p / 10) * 10).otherwise(p))


def item_prices(items: DataFrame, catalog: DataFrame, vendor_discount: bool = True) -> DataFrame:
    """Buy, sell and repair value per item by the price rules.

    Scrolls and pets cost their catalog value.  Other valued items cost value^2 x 10 div 12; potions then double
    per level, floor to 10 and multiply by the stack count.  Accessories cost
    d^3 + 100, gear (d + 40) d^2 div 8 + 100, wings 11 (d + 40) d^2 + 40M, with
    d = drop level + 3 x level (+25 if excellent), and for gear and wings from item level 5 up
    the increase in ``DROP_LEVEL_INCREASE``.  Modifiers follow in order,
    truncating each step: one-handed or shield x 0.8, skill +150%, luck +25%,
    item option +60% at level 1 and +70% x 2^(n-1) at level n, wing options
    +25% each, excellent options x 2 each; then guardian +16% and the cap.
    """
    cat = catalog.select("item_def_id", "kind", "drop_level", "value", F.col("durability").alias("max_dur"))
    df = items.join(F.broadcast(cat), "item_def_id", "inner")
    opts = F.coalesce("options", F.array())
    n_exc = F.size(F.filter(opts, lambda o: o["option"].startswith("excellent_")))
    n_wing = F.size(F.filter(opts, lambda o: o["option"] == "wing_option"))
    opt_level = F.coalesce(F.array_max(F.transform(F.filter(opts, lambda o: o["option"] == "item_option"),
                                                   lambda o: o["level"])), F.lit(0))
    guardian = F.exists(opts, lambda o: o["option"] == "guardian_option")
    kind = F.col("kind")
    increase = F.create_map(*[F.lit(number) for step in DROP_LEVEL_INCREASE for number in step])[F.col("item_level")]
    d = (F.col("drop_level") + 3 * F.col("item_level") + F.when(n_exc > 0, 25).otherwise(0)
         + F.when(kind == "accessory", 0).otherwise(F.coalesce(increase, F.lit(0)))).cast("decimal(38,0)")
    valued = F.col("value").isNotNull() & (F.col("value") > 0)
    base_valued = F.expr("(cast(value as decimal(38,0)) * value * 10) div 12")
    potion = F.floor(base_valued * F.pow(F.lit(2), F.col("item_level")) / 10) * 10 * F.greatest(
        F.col("durability"), F.lit(1))
    gear_cost = F.floor((d + 40) * d * d / 8) + 100
    wings_cost = 11 * (d + 40) * d * d + 40_000_000
    acc_cost = d * d * d + 100
    price = (F.when(kind == "potion", F.when(valued, potion).otherwise(F.lit(0)))
             .when(valued & kind.isin("scroll", "pet"), F.col("value"))
             .when(valued & ~kind.isin(*GEAR, "wings", "accessory"), base_valued)
             .when(kind == "accessory", acc_cost).when(kind == "wings", wings_cost)
             .when(kind.isin(*GEAR), gear_cost).otherwise(F.lit(0))).cast("decimal(38,0)")
    modifiable = kind.isin(*GEAR, "wings", "accessory")
    df = (df.withColumn("_n_exc", n_exc).withColumn("_n_wing", n_wing).withColumn("_opt", opt_level)
          .withColumn("_guardian", guardian).withColumn("_mod", modifiable).withColumn("_p", price))
    p = F.col("_p")
    m = F.col("_mod")
    steps = [
        F.when(m & kind.isin(*ONE_HANDED), _trunc(p * 0.8)).otherwise(p),
        F.when(m & F.coalesce("has_skill", F.lit(False)), _trunc(p * 2.5)).otherwise(p),
        F.when(m & F.coalesce("has_luck", F.lit(False)), _trunc(p * 1.25)).otherwise(p),
        F.when(m & (F.col("_opt") == 1), _trunc(p * 1.6)).when(
            m & (F.col("_opt") > 1), _trunc(p * (1 + 0.7 * F.pow(F.lit(2), F.col("_opt") - 1)))).otherwise(p),
        F.when(m, _trunc(p * F.pow(F.lit(1.25), F.col("_n_wing")))).otherwise(p),
        F.when(m, _trunc(p * F.pow(F.lit(2), F.col("_n_exc")))).otherwise(p),
        F.when(F.col("_guardian"), _trunc(p * 1.16)).otherwise(p),
        F.least(p, F.lit(PRICE_CAP).cast("decimal(38,0)")),
    ]
    for expr in steps:
        df = df.withColumn("_p", expr.cast("decimal(38,0)"))
    wear = F.when(F.col("max_dur") > 0, F.greatest(F.lit(0.0), 1 - F.col("durability") / F.col("max_dur"))
                  ).otherwise(F.lit(0.0))
    df = df.withColumn("_wear", wear)
    wear = F.col("_wear")
    sell = F.when(kind == "potion", F.floor(p / 3 / 10) * 10).otherwise(
        _round_price(F.floor(p / 3 * (1 - 0.6 * wear))))
    b = F.when(kind == "pet", p).otherwise(F.floor(p / 3))
    df = df.withColumn("_repair", F.least(F.floor(3 * F.pow(b, 0.75) * wear + 1), F.lit(REPAIR_CAP)))
    repair = F.col("_repair")
    repair = F.when(F.col("durability") <= 0, F.floor(repair * F.when(kind == "pet", 2.0).otherwise(1.4))
                    ).otherwise(repair)
    if not vendor_discount:
        repair = F.floor(repair * 2.5)
    repair = F.when(wear > 0, repair).otherwise(F.lit(0))
    return df.select("item_id", "owner_account_id", "owner_character_id", "item_def_id", "kind",
                     _round_price(p).cast("bigint").alias("buy"), sell.cast("bigint").alias("sell"),
                     repair.cast("bigint").alias("repair"))


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Buy, sell and repair value of every owner's items, totalled per owner (account, character)."""
    prices = item_prices(read_table(spark, root, "inventory_items"), read_table(spark, root, "item_catalog"))
    return prices.groupBy("owner_account_id", "owner_character_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("buy").cast("bigint").alias("buy_total"),
        F.sum("sell").cast("bigint").alias("sell_total"), F.sum("repair").cast("bigint").alias("repair_total"))


ELIGIBLE_WITHIN_MINUTES = 10
PERSONAL_MONEY_RATE = 1.0
WALLET_CAP = 2_000_000_000


def forfeit_redistribution(spark: SparkSession, root: str, within_minutes: int = ELIGIBLE_WITHIN_MINUTES,
                           money_rate: float = PERSONAL_MONEY_RATE, wallet_cap: int = WALLET_CAP) -> DataFrame:
    """Re-split shares of party members who were not present over those who were.

    A member is eligible for a pickup if they logged an action in the party
    within ``within_minutes`` of it.  Forfeited shares are re-split by the
    largest-remainder rule, weighted by the eligible members' own shares;
    then the personal money rate applies and the wallet (vault money) cap.
    """
    shares = party_money_split(spark, root)
    actions = read_table(spark, root, "player_actions").filter(F.col("party_id").isNotNull())
    pickups = actions.filter(F.col("kind") == "money_pickup").select(
        "action_id", "party_id", F.col("ts").alias("pick_ts")).dropDuplicates(["action_id"])
    window_us = within_minutes * 60 * 1_000_000
    # Presence within the window: both sides are bucketed by the window length and
    # each pickup looks at its own and the two neighbouring buckets, so a busy
    # party never pairs every pickup with every action.
    seen = (actions.select("party_id", "character_id", "ts")
            .withColumn("_b", F.expr(f"unix_micros(ts) div {window_us}"))
            .select("party_id", "_b", "character_id", "ts").distinct())
    probes = pickups.select("action_id", "party_id", "pick_ts", F.explode(F.array(*[
        F.expr(f"unix_micros(pick_ts) div {window_us}") + d for d in (-1, 0, 1)])).alias("_b"))
    near = (probes.join(seen, ["party_id", "_b"])
            .filter(F.abs(F.unix_micros("ts") - F.unix_micros("pick_ts")) <= window_us)
            .select("action_id", "character_id").distinct().withColumn("eligible", F.lit(True)))
    s = shares.join(near, ["action_id", "character_id"], "left").withColumn(
        "eligible", F.coalesce("eligible", F.lit(False)))
    g = Window.partitionBy("action_id")
    s = s.withColumn("forfeited", F.sum(F.when(~F.col("eligible"), F.col("amount")).otherwise(0)).over(g))
    elig = s.filter("eligible")
    extra = apportion(elig, ["action_id"], "forfeited", "amount", ["character_id"], out="extra")
    wallets = read_table(spark, root, "characters").select("character_id", "account_id").join(
        read_table(spark, root, "accounts").select("account_id", "vault_money"), "account_id", "left")
    out = extra.join(wallets, "character_id", "left")
    room = F.greatest(F.lit(wallet_cap) - F.coalesce("vault_money", F.lit(0)), F.lit(0))
    paid = F.least(F.floor((F.col("amount") + F.col("extra")) * F.lit(money_rate)), room)
    return out.select("action_id", "character_id", F.col("amount").alias("share"), F.col("extra").alias("redistributed"),
                      paid.cast("bigint").alias("paid"))


# Crafting recipes: (recipe, [(requirement, item kind, min amount, max amount)], base rate, cost base,
# cost per percent).
RECIPES = (
    ("jewel_combine", [("jewels", "jewel", 2, 10)], 50, 100_000, 1_000),
    ("wing_upgrade", [("wings", "wings", 1, 1), ("jewels", "jewel", 1, 5), ("gear", "armor", 0, 2)], 20, 5_000_000, 50_000),
    ("potion_brew", [("potions", "potion", 3, 30)], 80, 10_000, 100),
)
RATE_PER_ITEM_LEVEL = 2


def match_recipes(baskets: DataFrame, recipes: Sequence[tuple] = RECIPES) -> DataFrame:
    """Match each basket against each recipe (relational division with amount bounds).

    ``baskets`` has (basket_id, item_id, kind, item_level).  Requirements
    claim the basket's items of their kind in descending minimum-amount
    order; an item is claimed by its first matching requirement.  Outcome:
    lacking (a requirement below its minimum), too_many (above its maximum),
    incorrect (unclaimed items left), else success with rate = base +
    2 x claimed item levels, capped at 100, and cost = base + per-percent x rate.
    """
    spark = baskets.sparkSession
    reqs = spark.createDataFrame(
        [(r, name, kind, mn, mx, i, base, cost, per) for r, parts, base, cost, per in recipes
         for i, (name, kind, mn, mx) in enumerate(sorted(parts, key=lambda p: -p[2]))],
        "recipe string, requirement string, kind string, min_amount int, max_amount int, claim_order int, "
        "base_rate int, cost_base bigint, cost_per_percent bigint")
    claims = baskets.join(F.broadcast(reqs), "kind", "inner")
    first = claims.groupBy("basket_id", "recipe", "item_id").agg(F.min("claim_order").alias("claim_order"))
    claimed = claims.join(first, ["basket_id", "recipe", "item_id", "claim_order"], "inner")
    per_req = claimed.groupBy("basket_id", "recipe", "requirement").agg(
        F.count(F.lit(1)).alias("have"), F.sum("item_level").alias("levels"))
    recipe_reqs = reqs.select("recipe", "requirement", "min_amount", "max_amount", "base_rate", "cost_base",
                              "cost_per_percent")
    basket_ids = baskets.select("basket_id").distinct()
    grid = basket_ids.select("basket_id", F.explode(F.array(*[F.lit(r[0]) for r in recipes])).alias("recipe"))
    full = grid.join(F.broadcast(recipe_reqs), "recipe").join(per_req, ["basket_id", "recipe", "requirement"], "left")
    full = full.withColumn("have", F.coalesce("have", F.lit(0))).withColumn("levels", F.coalesce("levels", F.lit(0)))
    sizes = baskets.groupBy("basket_id").agg(F.count(F.lit(1)).alias("items"))
    summary = full.groupBy("basket_id", "recipe", "base_rate", "cost_base", "cost_per_percent").agg(
        F.bool_or(F.col("have") < F.col("min_amount")).alias("_lacking"),
        F.bool_or(F.col("have") > F.col("max_amount")).alias("_too_many"),
        F.sum("have").alias("_claimed"), F.sum("levels").alias("_levels")).join(sizes, "basket_id")
    outcome = (F.when(F.col("_lacking"), "lacking").when(F.col("_too_many"), "too_many")
               .when(F.col("_claimed") < F.col("items"), "incorrect").otherwise("success"))
    rate = F.least(F.col("base_rate") + RATE_PER_ITEM_LEVEL * F.col("_levels"), F.lit(100))
    return summary.select("basket_id", "recipe", outcome.alias("outcome"),
                          F.when(outcome == "success", rate).cast("int").alias("success_rate"),
                          F.when(outcome == "success", F.col("cost_base") + F.col("cost_per_percent") * rate)
                          .cast("bigint").alias("cost"))


def recipe_matching(spark: SparkSession, root: str) -> DataFrame:
    """Match each account's trade-window items (its crafting basket) against the recipes."""
    items = read_table(spark, root, "inventory_items").filter(F.col("storage") == "trade")
    catalog = read_table(spark, root, "item_catalog").select("item_def_id", "kind")
    baskets = items.join(F.broadcast(catalog), "item_def_id").select(
        F.col("owner_account_id").alias("basket_id"), "item_id", "kind", "item_level")
    return match_recipes(baskets)


def shop_catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Issues of the coin shop's packages and products, one row each."""
    return audit_catalog(*(read_table(spark, root, name) for name in ("shop_packages", "shop_products", "item_catalog")))


SHOP_CATALOG_AUDIT_SQL = """
with pk as (select *, count(package_seq) over (partition by package_seq) as same_seq from shop_packages),
pr as (select *, count(price_seq) over (partition by package_id, price_seq) as same_seq from shop_products)
select 'package' as subject, package_id::varchar as subject_id, 'no_products' as issue from pk
  where not exists (select 1 from shop_products p where p.package_id = pk.package_id)
union all select 'package', package_id::varchar, 'duplicate_package' from pk where same_seq > 1
union all select 'package', package_id::varchar, 'negative_price' from pk where is_bundle and price < 0
union all select 'product', product_id::varchar, 'duplicate_price_sequence' from pr where same_seq > 1
union all select 'product', product_id::varchar, 'negative_price' from pr where price < 0
  and not exists (select 1 from shop_packages k where k.package_id = pr.package_id and k.is_bundle)
union all select 'product', product_id::varchar, 'quantity_below_one' from pr where quantity < 1
union all select 'product', product_id::varchar, 'missing_item' from pr
  where not exists (select 1 from item_catalog c where c.item_def_id = pr.item_def_id)
union all select 'product', product_id::varchar, 'time_limited' from pr where duration_seconds > 0
  and exists (select 1 from item_catalog c where c.item_def_id = pr.item_def_id)
"""


ITEM_SLOTS = 1


def expected_vs_observed_drops(spark: SparkSession, root: str, slots: int = ITEM_SLOTS) -> DataFrame:
    """Expected drop counts per group from chances and slot rules, against observed drops.

    Every logged kill of a monster counts, whether it dropped something or
    not.  The log has no monster levels, so a monster's kills are shared out
    over the levels its drop events show, or over those of all drop events if
    it has none.  For each kill the relevant groups (global, same map, same
    monster, level in range) are united; groups with chance >= 1 take slots
    first, and each remaining slot picks one of the other groups with chance /
    max(1, sum of chances).  Expected counts are summed per group and compared
    with the drops the events record for it.

    Every group has a row.  ``kills`` and ``expected`` are null for groups of
    quests and character classes, as no table says whose they are, and for
    drops of unknown groups.
    """
    drops = server_events(spark, root).filter(F.col("event_type") == "ItemDropped")
    seen = drops.filter(F.col("monster_level").isNotNull()).groupBy("monster_number", F.col("monster_level").alias("L")).agg(
        F.count(F.lit(1)).alias("n"))
    own = seen.filter(F.col("monster_number").isNotNull()).select(
        "monster_number", "L", (F.col("n") / F.sum("n").over(Window.partitionBy("monster_number"))).alias("share"))
    total = seen.agg(F.sum("n").alias("total"))
    overall = seen.groupBy("L").agg(F.sum("n").alias("n")).join(F.broadcast(total)).select("L", (F.col("n") / F.col("total")).alias("share"))
    logged = (read_table(spark, root, "player_actions")
              .filter((F.col("kind") == "kill") & ~F.coalesce("target_is_player", F.lit(False)))
              .select("action_id", "map_id", F.expr("try_cast(target_id as int)").alias("monster_number")).dropDuplicates(["action_id"])
              .groupBy("map_id", "monster_number").agg(F.count(F.lit(1)).alias("n")))
    kills = (logged.join(own, "monster_number").select("map_id", "monster_number", "L", (F.col("n") * F.col("share")).alias("kills"))
             .unionByName(logged.join(own, "monster_number", "left_anti").join(F.broadcast(overall), how="left").select(
                 "map_id", "monster_number", "L", (F.col("n") * F.coalesce("share", F.lit(1.0))).alias("kills"))))
    every = read_table(spark, root, "drop_groups")
    groups = every.filter(F.col("owner_kind").isin("global", "map", "monster"))
    cond = ((F.col("g.owner_kind") == "global")
            | ((F.col("g.owner_kind") == "map") & (F.col("g.map_id") == F.col("k.map_id")))
            | ((F.col("g.owner_kind") == "monster") & (F.col("g.monster_number") == F.col("k.monster_number"))))
    cond = cond & (F.col("g.min_monster_level").isNull() | (F.col("k.L") >= F.col("g.min_monster_level"))) & (
        F.col("g.max_monster_level").isNull() | (F.col("k.L") <= F.col("g.max_monster_level")))
    rel = kills.alias("k").join(F.broadcast(groups).alias("g"), cond).select(
        "k.map_id", "k.monster_number", "k.L", "k.kills", "g.group_id", "g.chance")
    key = Window.partitionBy("map_id", "monster_number", "L")
    certain = F.col("chance") >= 1
    rel = (rel.withColumn("_certain", F.sum(F.when(certain, 1).otherwise(0)).over(key))
           .withColumn("_pool", F.sum(F.when(~certain, F.col("chance")).otherwise(0.0)).over(key)))
    certain_rank = F.row_number().over(key.orderBy(F.col("chance").desc(), "group_id"))
    left = F.greatest(F.lit(slots) - F.col("_certain"), F.lit(0))
    per_kill = F.when(certain, F.when(certain_rank <= slots, 1.0).otherwise(0.0)).otherwise(
        left * F.col("chance") / F.greatest(F.lit(1.0), F.col("_pool")))
    expected = rel.withColumn("_e", per_kill * F.col("kills")).groupBy("group_id").agg(
        F.sum("_e").alias("expected"), F.sum("kills").alias("kills"))
    observed = drops.groupBy(F.col("drop_group_id").alias("group_id")).agg(F.count(F.lit(1)).alias("observed"))
    told = every.select("group_id", F.when(F.col("owner_kind").isin("global", "map", "monster"), 0.0).alias("_none"))
    out = told.join(expected, "group_id", "left").join(observed, "group_id", "full")
    return out.select("group_id", F.coalesce("kills", "_none").alias("kills"), F.coalesce("expected", "_none").alias("expected"),
                      F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"))


EXPECTED_VS_OBSERVED_DROPS_SQL = f"""
with e as ({SERVER_EVENT_INGEST_SQL}), d as (select * from e where event_type = 'ItemDropped'),
seen as (select monster_number, monster_level as L, count(*) as n from d where monster_level is not null group by all),
logged as (
  select map_id, target_id as monster_number, count(distinct action_id) as n from player_actions
  where kind = 'kill' and not coalesce(target_is_player, false) group by all
), k as (
  select l.map_id, l.monster_number, s.L, l.n * s.n / sum(s.n) over (partition by l.map_id, l.monster_number) as kills
  from logged l join seen s using (monster_number)
  union all
  select l.map_id, l.monster_number, o.L, l.n * coalesce(o.n / (select sum(n) from seen), 1.0)
  from logged l left join (select L, sum(n) as n from seen group by L) o on true
  where not exists (select 1 from seen s where s.monster_number = l.monster_number)
),
g as (select * from drop_groups where owner_kind in ('global', 'map', 'monster')),
rel as (
  select k.map_id, k.monster_number, k.L, k.kills, g.group_id, g.chance
  from k join g on (g.owner_kind = 'global' or (g.owner_kind = 'map' and g.map_id = k.map_id)
      or (g.owner_kind = 'monster' and g.monster_number = k.monster_number))
    and (g.min_monster_level is null or k.L >= g.min_monster_level)
    and (g.max_monster_level is null or k.L <= g.max_monster_level)
), w as (
  select *,
    sum(case when chance >= 1 then 1 else 0 end) over (partition by map_id, monster_number, L) as certain,
    sum(case when chance < 1 then chance else 0.0 end) over (partition by map_id, monster_number, L) as pool,
    row_number() over (partition by map_id, monster_number, L order by chance desc, group_id) as crank
  from rel
), x as (
  select group_id, kills, case when chance >= 1 then case when crank <= 1 then 1.0 else 0.0 end
    else greatest(1 - certain, 0) * chance / greatest(1.0, pool) end * kills as e
  from w
), ex as (select group_id, sum(e) as expected, sum(kills) as kills from x group by group_id),
ob as (select drop_group_id as group_id, count(*) as observed from d group by all)
select coalesce(t.group_id, ob.group_id) as group_id,
  coalesce(ex.kills, case when t.owner_kind in ('global', 'map', 'monster') then 0.0 end) as kills,
  coalesce(ex.expected, case when t.owner_kind in ('global', 'map', 'monster') then 0.0 end) as expected,
  coalesce(ob.observed, 0) as observed
from drop_groups t left join ex on ex.group_id = t.group_id full join ob on ob.group_id = t.group_id
"""


RECIPE_MATCHING_SQL = """
with b as (
  select i.owner_account_id as basket_id, i.item_id, c.kind, i.item_level
  from inventory_items i join item_catalog c using (item_def_id) where i.storage = 'trade'
), req as (select * from (values
    ('jewel_combine', 'jewels', 'jewel', 2, 10, 0, 50, 100000, 1000),
    ('wing_upgrade', 'wings', 'wings', 1, 1, 0, 20, 5000000, 50000),
    ('wing_upgrade', 'jewels', 'jewel', 1, 5, 1, 20, 5000000, 50000),
    ('wing_upgrade', 'gear', 'armor', 0, 2, 2, 20, 5000000, 50000),
    ('potion_brew', 'potions', 'potion', 3, 30, 0, 80, 10000, 100))
  t(recipe, requirement, kind, min_amount, max_amount, claim_order, base_rate, cost_base, cost_per_percent)),
claims as (
  select b.basket_id, r.recipe, b.item_id, arg_min(r.requirement, r.claim_order) as requirement,
    any_value(b.item_level) as item_level
  from b join req r using (kind) group by all
), per as (select basket_id, recipe, requirement, count(*) as have, sum(item_level) as levels from claims group by all),
grid as (select distinct b.basket_id, r.* from b, req r),
full_ as (
  select g.*, coalesce(p.have, 0) as have, coalesce(p.levels, 0) as levels
  from grid g left join per p using (basket_id, recipe, requirement)
), sizes as (select basket_id, count(*) as items from b group by all),
s as (
  select basket_id, recipe, base_rate, cost_base, cost_per_percent, bool_or(have < min_amount) as lacking,
    bool_or(have > max_amount) as too_many, sum(have) as claimed, sum(levels) as lv
  from full_ group by all
)
select s.basket_id, s.recipe,
  case when lacking then 'lacking' when too_many then 'too_many' when claimed < items then 'incorrect'
       else 'success' end as outcome,
  case when not lacking and not too_many and claimed >= items then least(base_rate + 2 * lv, 100) end::int
    as success_rate,
  case when not lacking and not too_many and claimed >= items
       then cost_base + cost_per_percent * least(base_rate + 2 * lv, 100) end::bigint as cost
from s join sizes using (basket_id)
"""


FORFEIT_REDISTRIBUTION_SQL = f"""
with sh as ({PARTY_MONEY_SPLIT_SQL}),
pa as (select * from player_actions where party_id is not null),
pk as (select distinct on (action_id) action_id, party_id, ts as pick_ts from pa where kind = 'money_pickup'),
near as (
  select distinct pk.action_id, pa.character_id from pk join pa using (party_id)
  where abs(epoch_us(pa.ts) - epoch_us(pk.pick_ts)) <= 600000000
), s as (
  select sh.*, n.character_id is not null as eligible from sh
  left join near n on n.action_id = sh.action_id and n.character_id = sh.character_id
), f as (
  select *, sum(case when not eligible then amount else 0 end) over (partition by action_id) as forfeited from s
), e as (
  select *, greatest(amount, 0)::hugeint as w, sum(greatest(amount, 0)::hugeint) over (partition by action_id) as tw,
    count(*) over (partition by action_id) as n
  from f where eligible
), b as (
  select *, case when tw = 0 then forfeited::hugeint // n else (forfeited::hugeint * w) // tw end as base,
    case when tw = 0 then 1 else (forfeited::hugeint * w) % tw end as rem from e
), l as (
  select *, forfeited - sum(base) over (partition by action_id) as leftover,
    row_number() over (partition by action_id order by rem desc, character_id) as place from b
), x as (
  select action_id, character_id, amount,
    (base + case when rem > 0 and place <= leftover then 1 else 0 end)::bigint as extra from l
)
select x.action_id, x.character_id, x.amount as share, x.extra as redistributed,
  least(floor((x.amount + x.extra) * 1.0), greatest(2000000000 - coalesce(a.vault_money, 0), 0))::bigint as paid
from x left join characters c on c.character_id = x.character_id left join accounts a on a.account_id = c.account_id
"""


INVENTORY_VALUATION_SQL = f"""
with j as (
  select i.*, c.kind, c.drop_level, c.value, c.durability as max_dur,
    len(list_filter(coalesce(i.options, []), lambda o: starts_with(o.option, 'excellent_'))) as n_exc,
    len(list_filter(coalesce(i.options, []), lambda o: o.option = 'wing_option')) as n_wing,
    coalesce(list_max(list_transform(list_filter(coalesce(i.options, []), lambda o: o.option = 'item_option'),
                                     lambda o: o.level)), 0) as opt,
    list_bool_or(list_transform(coalesce(i.options, []), lambda o: o.option = 'guardian_option')) as guardian
  from inventory_items i join item_catalog c using (item_def_id)
), d as (
  select *, (drop_level + 3 * item_level + case when n_exc > 0 then 25 else 0 end
      + case when kind = 'accessory' then 0 else case item_level {" ".join(f"when {level} then {more}" for level, more in DROP_LEVEL_INCREASE)} else 0 end end)::hugeint as dd,
    kind in ('weapon_1h', 'weapon_2h', 'bow', 'staff', 'shield', 'helm', 'armor', 'pants', 'gloves', 'boots') as gear,
    value is not null and value > 0 as valued,
    (value::hugeint * value * 10) // 12 as bv
  from j
), p0 as (
  select *, case
    when kind = 'potion' then case when valued then floor(bv * pow(2, item_level) / 10) * 10 * greatest(durability, 1)
                                   else 0 end
    when valued and kind in ('scroll', 'pet') then value
    when valued and not gear and kind not in ('wings', 'accessory') then bv
    when kind = 'accessory' then dd * dd * dd + 100
    when kind = 'wings' then 11 * (dd + 40) * dd * dd + 40000000
    when gear then floor((dd + 40) * dd * dd / 8) + 100
    else 0 end::hugeint as p, (gear or kind in ('wings', 'accessory')) as m
  from d
), p1 as (select *, case when m and kind in ('weapon_1h', 'shield') then floor(p * 0.8) else p end::hugeint as q from p0),
p2 as (select *, case when m and coalesce(has_skill, false) then floor(q * 2.5) else q end::hugeint as r from p1),
p3 as (select *, case when m and coalesce(has_luck, false) then floor(r * 1.25) else r end::hugeint as s from p2),
p4 as (select *, case when m and opt = 1 then floor(s * 1.6) when m and opt > 1 then floor(s * (1 + 0.7 * pow(2, opt - 1)))
                      else s end::hugeint as t from p3),
p5 as (select *, case when m then floor(t * pow(1.25, n_wing)) else t end::hugeint as u from p4),
p6 as (select *, case when m then floor(u * pow(2, n_exc)) else u end::hugeint as v from p5),
p7 as (select *, least(case when guardian then floor(v * 1.16) else v end, 3000000000)::hugeint as price,
  case when max_dur > 0 then greatest(0.0, 1 - durability / max_dur) else 0.0 end as wear from p6),
z as (
  select *,
    case when price >= 1000 then floor(price / 100) * 100 when price >= 100 then floor(price / 10) * 10
         else price end as buy,
    case when kind = 'potion' then floor(price / 3 / 10) * 10
         else (case when floor(price / 3 * (1 - 0.6 * wear)) >= 1000 then floor(floor(price / 3 * (1 - 0.6 * wear)) / 100) * 100
                    when floor(price / 3 * (1 - 0.6 * wear)) >= 100 then floor(floor(price / 3 * (1 - 0.6 * wear)) / 10) * 10
                    else floor(price / 3 * (1 - 0.6 * wear)) end) end as sell,
    least(floor(3 * pow(case when kind = 'pet' then price else floor(price / 3) end, 0.75) * wear + 1), 400000000) as rep0
  from p7
), w as (
  select *, case when wear > 0 then case when durability <= 0 then floor(rep0 * case when kind = 'pet' then 2.0 else 1.4 end)
                                         else rep0 end else 0 end as repair from z
)
select owner_account_id, owner_character_id, count(*) as items, sum(buy)::bigint as buy_total,
  sum(sell)::bigint as sell_total, sum(repair)::bigint as repair_total
from w group by owner_account_id, owner_character_id
"""
