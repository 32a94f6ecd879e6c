"""Operators behind the jobs whose output is defined by purpose, on small made-up rows."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from realmstat.operators.attributes import compose_attributes
from realmstat.operators.reconcile import audit_catalog
from realmstat.plans import activity, economy, events, gear, rewards
from realmstat.sources.tables import SCHEMAS
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 3, 12)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_sequences_reset_rules(spark):
    # made-up events: steps a -> (b|c) -> d within 3 s
    ev = [(1, at(0), 1, "a"), (1, at(0.5), 2, "a"), (1, at(1), 3, "c"), (1, at(2), 4, "d"),
          (2, at(0), 5, "a"), (2, at(1), 6, "x"), (2, at(1.5), 7, "a"), (2, at(2), 8, "b"), (2, at(2.5), 9, "d"),
          (3, at(0), 10, "a"), (3, at(5), 11, "a"), (3, at(6), 12, "b"), (3, at(7), 13, "d"),
          (4, at(0), 14, "a"), (4, at(0.5), 15, "b"), (4, at(1), 16, "a"), (4, at(1.5), 17, "b"),
          (4, at(2), 18, "d")]
    df = spark.createDataFrame(ev, "key long, ts timestamp, action_id long, symbol string")
    got = sorted((r.key, r.first_action_id, r.last_action_id)
                 for r in activity.match_sequences(df, [("a",), ("b", "c"), ("d",)], dt.timedelta(seconds=3)).collect())
    assert got == [(2, 7, 9), (3, 11, 13)]  # the repeated first step resets key 1


def test_collection_diff_set_semantics(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "k long, v string")
    new = spark.createDataFrame([(1, "b"), (1, "c"), (1, "c")], "k long, v string")
    got = sorted(tuple(r) for r in activity.collection_diff(old, new).collect())
    assert got == [(1, "a", "remove"), (1, "c", "add")]


def test_combination_bonus_counts(spark):
    counts = spark.createDataFrame([(1, "harmony", 5), (1, "luck", 3), (2, "guardian_option", 7), (3, "harmony", 1)],
                                   "entity long, option string, have long")
    got = {(r.entity, r.bonus): r.times for r in gear.combination_bonuses(counts).collect()}
    assert got == {(1, "harmony_pair"): 2, (1, "lucky_harmony"): 1, (2, "guardian_trio"): 2, (3, "lucky_harmony"): 0} \
        or got == {(1, "harmony_pair"): 2, (1, "lucky_harmony"): 1, (2, "guardian_trio"): 2}


def test_weighted_pick_is_deterministic_and_respects_zero_weight(spark):
    rows = [(g, i, 0.0 if i == 0 else 1.0) for g in range(50) for i in range(3)]
    df = spark.createDataFrame(rows, "g long, item long, w double")
    a = {r.g: r.item for r in rewards.weighted_pick(df, "g", "item", "w", "s").collect()}
    b = {r.g: r.item for r in rewards.weighted_pick(df, "g", "item", "w", "s").collect()}
    assert a == b and len(a) == 50 and 0 not in a.values() and set(a.values()) == {1, 2}


def test_weighted_pick_without_any_weight_is_uniform(spark):
    df = spark.createDataFrame([(g, i, 0) for g in range(60) for i in range(3)], "g long, item long, w long")
    picks = [r.item for r in rewards.weighted_pick(df, "g", "item", "w", "s").collect()]
    assert len(picks) == 60 and set(picks) == {0, 1, 2}


def test_every_drop_with_listed_items_gets_one_pick(spark, root):
    from realmstat.plans.events import server_events
    from realmstat.sources.tables import read_table
    listed = read_table(spark, root, "drop_groups").filter("size(item_def_ids) > 0").selectExpr("group_id as drop_group_id")
    drops = server_events(spark, root).filter("event_type = 'ItemDropped'").join(listed, "drop_group_id", "left_semi")
    assert rewards.drop_roll(spark, root).count() == drops.count() > 0


def test_derived_values_add_to_own_ones(spark):
    # defense 7 of its own and a quarter of 40 agility
    vals = spark.createDataFrame([(1, "defense", 7.0), (1, "agility", 40.0)], "entity long, attribute string, value double")
    got = {r.attribute: r.value for r in gear.derive_attributes(vals, [("defense", "agility", "multiply", 0.25, None, "raw")]).collect()}
    assert got == {"defense": 17.0, "agility": 40.0}


def test_next_rank_needs_level_ten(spark):
    tree, prereq = activity.skill_tree(spark)
    chars = spark.createDataFrame([(1, "Blade Warden", 100), (2, "Blade Warden", 100)],
                                  "character_id long, class_name string, master_level int")
    learned = spark.createDataFrame([(1, 301, 9), (2, 301, 10)], "character_id long, skill_number int, level int")
    second = {(r.character_id, r.skill_number) for r in activity.unlockable_skills(learned, chars, tree, prereq).collect()
              if r.root == 0 and r["rank"] == 2}
    assert second == {(2, 305), (2, 306), (2, 307)}  # 304 also needs skill 300


def test_scrolls_and_pets_cost_their_value(spark):
    items = spark.createDataFrame([(i, 1, None, i, 0, 1.0, False, False, []) for i in (1, 2)],
                                  "item_id long, owner_account_id long, owner_character_id long, item_def_id int, item_level int, "
                                  "durability double, has_skill boolean, has_luck boolean, options array<struct<option:string,level:int>>")
    catalog = spark.createDataFrame([(1, "scroll", 1, 19, 1), (2, "pet", 1, 1, 1)],
                                    "item_def_id int, kind string, drop_level int, value int, durability int")
    assert {r.kind: r.buy for r in economy.item_prices(items, catalog).collect()} == {"scroll": 19, "pet": 1}


#: The game's prices of a small shield (drop level 3) at item levels 0 to 15.
SMALL_SHIELD = [110, 240, 470, 820, 1300, 3000, 6900, 21400, 58100, 121900, 275300, 617000, 1324700, 2693500, 4777500, 7726800]


def test_item_level_raises_prices_of_gear_only(spark):
    items = spark.createDataFrame([(level + 100 * kind, 1, 1, kind, level, 22.0, False, False, None) for kind in (0, 1) for level in range(16)],
                                  "item_id long, owner_account_id long, owner_character_id long, item_def_id int, item_level int, "
                                  "durability double, has_skill boolean, has_luck boolean, options array<struct<option:string,level:int>>")
    catalog = spark.createDataFrame([(0, "shield", 3, None, 22), (1, "accessory", 30, None, 22)],
                                    "item_def_id int, kind string, drop_level int, value int, durability int")
    prices = {r.item_id: r.buy for r in economy.item_prices(items, catalog).collect()}
    assert [prices[level] for level in range(16)] == SMALL_SHIELD
    assert prices[109] == ((30 + 3 * 9) ** 3 + 100) // 100 * 100


def test_prices_count_where_they_are_charged(spark):
    # made-up shop: a bundle and an ordinary package, both with negative prices of both kinds and a limited unknown item
    packages = spark.createDataFrame([(1, 1, True, -5), (2, 2, False, -5)], "package_id long, package_seq int, is_bundle boolean, price int")
    products = spark.createDataFrame([(10, 1, 1, -3, 1, 7, 60), (20, 2, 1, -3, 1, 8, 60)],
                                     "product_id long, package_id long, price_seq int, price int, quantity int, item_def_id int, duration_seconds long")
    issues = audit_catalog(packages, products, spark.createDataFrame([(7,)], "item_def_id int"))
    assert sorted(map(tuple, issues.collect())) == [("package", "1", "negative_price"), ("product", "10", "time_limited"),
                                                    ("product", "20", "missing_item"), ("product", "20", "negative_price")]


def test_listed_item_missing_from_the_catalog_has_no_level(spark, small_root, workdir):
    # made-up group: a monster drops an item that no catalog row describes
    for name in ("server_events", "item_catalog"):
        pq.write_table(pq.read_table(f"{small_root}/{name}.parquet"), f"{workdir}/{name}.parquet")
    monster = events.server_events(spark, small_root).where("event_type = 'ItemDropped' and monster_number is not null and monster_level is not null").first()
    groups = [(kind, kind_id, monster.monster_number if kind == "monster" else None) for kind_id, kind in enumerate(("monster", "global"))]
    (spark.createDataFrame([(i, "made up", kind, "random_item", 1.0, None, None, number, None, [-1]) for kind, i, number in groups], SCHEMAS["drop_groups"])
     .write.parquet(f"{workdir}/drop_groups.parquet"))
    drops = events.eligible_drops(spark, workdir).collect()
    assert drops and {(r.group_id, r.item_def_id, r.item_level) for r in drops} == {(0, -1, None)}


def test_linkage_names_must_be_unique_among_all_targets(spark):
    from realmstat.operators.reconcile import cascade_match
    cols = "id long, number long, name string, neutral_text string"
    targets = spark.createDataFrame([(1, 10, "a", "x"), (2, 20, "a", "x")], cols)
    refs = spark.createDataFrame([(1, 99, "z", "x"), (7, None, "a", "x")], cols)
    assert [(r.ref_id, r.matched_by) for r in cascade_match(targets, refs).collect()] == [(1, "id")]


def test_dependency_layers_and_cycles(spark):
    vals = spark.createDataFrame([(1, "vitality", 10.0), (1, "energy", 2.0)], "entity long, attribute string, value double")
    rules = [("hp", "vitality", "multiply", 2.0, None, "raw"), ("regen", "hp", "power", 0.5, None, "raw"),
             ("cap", "hp", "minimum", 0.0, "energy", "final")]
    got = {r.attribute: round(r.value, 6) for r in gear.derive_attributes(vals, rules).collect()}
    assert got == {"vitality": 10.0, "energy": 2.0, "hp": 20.0, "regen": round(20 ** 0.5, 6), "cap": 2.0}
    with pytest.raises(ValueError):
        gear.relationship_layers([("a", "b", "add", 1.0, None, "raw"), ("b", "a", "add", 1.0, None, "raw")])


def test_recipe_outcomes(spark):
    # made-up baskets
    rows = [(1, 1, "jewel", 0), (1, 2, "jewel", 3), (2, 3, "jewel", 0), (3, 4, "jewel", 1), (3, 5, "jewel", 1),
            (3, 6, "boots", 0)]
    df = spark.createDataFrame(rows, "basket_id long, item_id long, kind string, item_level int")
    got = {(r.basket_id, r.recipe): (r.outcome, r.success_rate) for r in economy.match_recipes(df).collect()}
    assert got[(1, "jewel_combine")] == ("success", 56)
    assert got[(2, "jewel_combine")] == ("lacking", None)
    assert got[(3, "jewel_combine")] == ("incorrect", None)


def test_compose_with_only_multipliers(spark):
    df = spark.createDataFrame([(1, "x", "multiplier", 2.0)], "entity long, attribute string, kind string, value double")
    assert compose_attributes(df).first().value == 2.0


@pytest.mark.parametrize("job", [
    rewards.minigame_rewards, rewards.party_experience, rewards.death_losses, rewards.quest_kill_progress,
    rewards.siege_participation_time, rewards.drop_roll, rewards.siege_tax_revenue, rewards.siege_contender_selection,
    gear.equipment_elements, gear.attribute_dependency_eval, gear.option_combination_bonuses,
    gear.unmet_item_requirements, economy.inventory_valuation, economy.forfeit_redistribution,
    economy.recipe_matching, economy.expected_vs_observed_drops, activity.combo_detection,
    activity.friend_list_diff, activity.scope_changes, activity.skill_unlocks,
], ids=lambda f: f.__name__)
def test_runs_on_odd_tables(spark, job):
    df = job(spark, data_dir("odd"))
    assert df.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forfeit_redistribution_conserves_money(spark, scale):
    from pyspark.sql import functions as F
    root = data_dir(scale)
    out = economy.forfeit_redistribution(spark, root, wallet_cap=10 ** 15)
    per = {r.action_id: r.total for r in out.groupBy("action_id").agg(
        F.sum(F.col("share") + F.col("redistributed")).alias("total")).collect()}
    split = {r.action_id: r.total for r in __import__("realmstat.plans.progression", fromlist=["x"])
             .party_money_split(spark, root).groupBy("action_id").agg(F.sum("amount").alias("total")).collect()}
    assert per and all(per[a] == split[a] for a in per)
    assert all(r.paid <= r.share + r.redistributed for r in out.collect())


SQL_CASES = [
    (rewards.quest_kill_progress, rewards.QUEST_KILL_PROGRESS_SQL),
    (activity.friend_list_diff, activity.FRIEND_LIST_DIFF_SQL),
    (gear.option_combination_bonuses, gear.OPTION_COMBINATION_BONUSES_SQL),
    (gear.unmet_item_requirements, gear.UNMET_ITEM_REQUIREMENTS_SQL),
    (gear.equipment_elements, gear.EQUIPMENT_ELEMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_open_job_matches_sql(spark, job, sql, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(job(spark, root), sql, root)


MORE_SQL = [
    (rewards.death_losses, rewards.DEATH_LOSSES_SQL),
    (rewards.siege_tax_revenue, rewards.SIEGE_TAX_REVENUE_SQL),
    (rewards.party_experience, rewards.PARTY_EXPERIENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE_SQL, ids=[c[0].__name__ for c in MORE_SQL])
def test_more_open_jobs_match_sql(spark, job, sql, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(job(spark, root), sql, root)


LAST_SQL = [
    (rewards.minigame_rewards, rewards.MINIGAME_REWARDS_SQL),
    (activity.skill_unlocks, activity.SKILL_UNLOCKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", LAST_SQL, ids=[c[0].__name__ for c in LAST_SQL])
def test_last_open_jobs_match_sql(spark, job, sql, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_attribution_matches_sql(spark, scale):
    from realmstat.plans import events
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(events.event_run_attribution(spark, root), events.EVENT_RUN_ATTRIBUTION_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_combos_match_recursive_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(activity.combo_detection(spark, root), activity.COMBO_DETECTION_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_siege_participation_matches_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(rewards.siege_participation_time(spark, root), rewards.SIEGE_PARTICIPATION_TIME_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capture_export_matches_sql(spark, scale):
    from realmstat.plans import captures
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(captures.capture_log_export(spark, root), captures.CAPTURE_LOG_EXPORT_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shop_audit_reads_the_shop_tables(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(economy.shop_catalog_audit(spark, root), economy.SHOP_CATALOG_AUDIT_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_drops_match_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(economy.expected_vs_observed_drops(spark, root), economy.EXPECTED_VS_OBSERVED_DROPS_SQL, root)


def test_expected_drops_count_kills_without_a_drop(spark, root):
    from realmstat.sources.tables import read_table
    kills = (read_table(spark, root, "player_actions").where("kind = 'kill' and not coalesce(target_is_player, false)")
             .select("action_id").distinct().count())
    groups = {r.group_id: r for r in read_table(spark, root, "drop_groups").collect()}
    found = {r.group_id: r for r in economy.expected_vs_observed_drops(spark, root).collect()}
    assert set(groups) <= set(found)
    for group_id, g in groups.items():
        assert (found[group_id].expected is None) == (g.owner_kind in ("quest", "character_class"))
        if g.owner_kind == "global" and g.min_monster_level is None and g.max_monster_level is None:
            assert found[group_id].kills == pytest.approx(kills)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["contenders", "scope"])
def test_siege_and_scope_sql(spark, scale, name):
    from tests.oracle import assert_matches
    job, sql = {"contenders": (rewards.siege_contender_selection, rewards.SIEGE_CONTENDER_SELECTION_SQL),
                "scope": (activity.scope_changes, activity.SCOPE_CHANGES_SQL)}[name]
    root = data_dir(scale)
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recipes_match_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(economy.recipe_matching(spark, root), economy.RECIPE_MATCHING_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forfeits_match_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(economy.forfeit_redistribution(spark, root), economy.FORFEIT_REDISTRIBUTION_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dependency_eval_matches_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(gear.attribute_dependency_eval(spark, root), gear.ATTRIBUTE_DEPENDENCY_EVAL_SQL, root, digits=4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valuation_matches_sql(spark, scale):
    from tests.oracle import assert_matches
    root = data_dir(scale)
    assert_matches(economy.inventory_valuation(spark, root), economy.INVENTORY_VALUATION_SQL, root)
