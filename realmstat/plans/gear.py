"""Gear and attribute jobs: equipment elements, dependency graphs, option combinations,
inventory valuation, unmet requirements, skill unlocks and crafting recipes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from realmstat.operators.attributes import compose_attributes, option_elements
from realmstat.plans.items import equipped, stat_elements
from realmstat.sources.tables import read_table

WEAPON_KINDS = ("weapon_1h", "weapon_2h", "bow", "staff")
ARMOR_KINDS = ("shield", "helm", "armor", "pants", "gloves", "boots")
# Bonus added at exact item levels: (item level, damage or defense bonus).
LEVEL_BONUS = ((10, 3), (11, 4), (12, 5), (13, 6), (14, 8), (15, 10))


def item_elements(items: DataFrame, catalog: DataFrame,
                  level_bonus: Sequence[tuple[int, int]] = LEVEL_BONUS) -> DataFrame:
    """Elements from equipped, unbroken items.

    Base value: the definition's drop level as damage (weapons) or defense
    (armour), scaled by durability left (at most 1); an exact-level bonus for
    high item levels; and the option elements.  Returns (entity, attribute,
    kind, value, source).
    """
    worn = equipped(items).join(F.broadcast(catalog.select(
        "item_def_id", "kind", "drop_level", F.col("durability").alias("max_durability"))), "item_def_id", "inner")
    attribute = (F.when(F.col("kind").isin(*WEAPON_KINDS), "base_damage")
                 .when(F.col("kind").isin(*ARMOR_KINDS), "base_defense"))
    scale = F.least(F.lit(1.0), F.col("durability") / F.greatest(F.col("max_durability"), F.lit(1)))
    base = worn.filter(attribute.isNotNull()).select(
        F.col("owner_character_id").alias("entity"), attribute.alias("attribute"), F.lit("raw").alias("kind"),
        (F.col("drop_level") * scale).alias("value"), F.lit("base").alias("source"))
    bonus_value = F.create_map(*[x for lvl, b in level_bonus for x in (F.lit(lvl), F.lit(float(b)))])
    bonus = worn.filter(attribute.isNotNull()).select(
        F.col("owner_character_id").alias("entity"), attribute.alias("attribute"), F.lit("raw").alias("kind"),
        F.element_at(bonus_value, F.col("item_level")).alias("value"), F.lit("level_bonus").alias("source")
    ).filter(F.col("value").isNotNull())
    opts = option_elements(worn).withColumn("source", F.lit("option"))
    return base.unionByName(bonus).unionByName(opts)


def equipment_elements(spark: SparkSession, root: str) -> DataFrame:
    """Attribute elements of every character's worn gear, ready for composition."""
    out = item_elements(read_table(spark, root, "inventory_items"), read_table(spark, root, "item_catalog"))
    return out.select(F.col("entity").alias("character_id"), "attribute", "kind", "value", "source")


# Attribute relationships: (target, input, operator, operand, operand attribute, element kind).
RELATIONSHIPS: tuple[tuple[str, str, str, float, str | None, str], ...] = (
    ("max_health", "vitality", "multiply", 2.0, None, "raw"),
    ("max_mana", "energy", "multiply", 1.5, None, "raw"),
    ("defense", "agility", "multiply", 0.25, None, "raw"),
    ("defense", "base_defense", "add", 0.0, None, "raw"),
    ("damage_min", "strength", "multiply", 0.125, None, "raw"),
    ("damage_max", "strength", "multiply", 0.25, None, "raw"),
    ("damage_max", "base_damage", "add", 0.0, None, "raw"),
    ("damage_max", "damage_min", "maximum", 0.0, None, "maximum"),
    ("health_regen", "max_health", "power", 0.5, None, "raw"),
    ("mana_shield", "max_mana", "minimum", 0.0, "energy", "final"),
    ("skill_rate", "energy", "reverse_power", 1.00005, None, "multiplier"),
)


def relationship_layers(rules: Sequence[tuple]) -> list[list[tuple]]:
    """Group rules into layers so each layer's inputs are computed before it; reject cycles."""
    targets = {r[0] for r in rules}
    deps = {t: {r[1] for r in rules if r[0] == t} | {r[4] for r in rules if r[0] == t and r[4]} for t in targets}
    done: set[str] = set()
    layers = []
    while len(done) < len(targets):
        ready = [t for t in targets - done if not ((deps[t] & targets) - done)]
        if not ready:
            raise ValueError("attribute relationships contain a cycle")
        layers.append([r for r in rules if r[0] in ready])
        done |= set(ready)
    return layers


def derive_attributes(values: DataFrame, rules: Sequence[tuple] = RELATIONSHIPS) -> DataFrame:
    """Evaluate the dependency graph for all entities, one broadcast join per layer.

    ``values`` is (entity, attribute, value), or elements with their ``kind``
    too.  Each rule turns its input (0
    if missing) into an element of its target: multiply, add, power, reverse
    power, maximum or minimum with a constant or another attribute.  The
    targets of a layer are composed from these and their own elements.
    """
    own = values if "kind" in values.columns else values.withColumn("kind", F.lit("raw"))
    current = compose_attributes(own)
    for layer in relationship_layers(rules):
        layer_rules = F.array(*[F.struct(
            F.lit(t).alias("target"), F.lit(i).alias("input"), F.lit(o).alias("op"),
            F.lit(float(v)).alias("operand"), F.lit(a).cast("string").alias("operand_attribute"),
            F.lit(k).alias("kind")) for t, i, o, v, a, k in layer])
        wide = current.groupBy("entity").agg(F.map_from_entries(F.collect_list(F.struct("attribute", "value")))
                                             .alias("_m"))
        per = wide.select("entity", "_m", F.explode(layer_rules).alias("_r")).select("entity", "_m", "_r.*")
        x = F.coalesce(F.try_element_at("_m", F.col("input")), F.lit(0.0))
        operand = F.when(F.col("operand_attribute").isNotNull(),
                         F.coalesce(F.try_element_at("_m", F.col("operand_attribute")), F.lit(0.0))
                         ).otherwise(F.col("operand"))
        op = F.col("op")
        value = (F.when(op == "multiply", x * operand).when(op == "add", x + operand)
                 .when(op == "power", F.pow(x, operand)).when(op == "reverse_power", F.pow(operand, x))
                 .when(op == "maximum", F.greatest(x, operand)).when(op == "minimum", F.least(x, operand)))
        elements = per.select("entity", F.col("target").alias("attribute"), "kind", value.alias("value"))
        composed = compose_attributes(elements.unionByName(
            own.filter(F.col("attribute").isin(sorted({r[0] for r in layer}))).select(*elements.columns)))
        current = current.join(composed.select("entity", "attribute"), ["entity", "attribute"], "left_anti"
                               ).unionByName(composed)
    return current


def attribute_dependency_eval(spark: SparkSession, root: str,
                              rules: Sequence[tuple] = RELATIONSHIPS) -> DataFrame:
    """Derived attributes of every character from stats, gear and the relationship graph."""
    chars = read_table(spark, root, "characters")
    items = read_table(spark, root, "inventory_items").join(
        chars.select(F.col("character_id").alias("owner_character_id")), "owner_character_id", "left_semi")
    elements = stat_elements(chars).unionByName(item_elements(items, read_table(spark, root, "item_catalog")).drop("source"))
    derived = derive_attributes(elements, rules)
    return derived.select(F.col("entity").alias("character_id"), "attribute", "value")


# Combination bonuses: (bonus, {option: count needed}, repeatable).
COMBINATION_BONUSES: tuple[tuple[str, Mapping[str, int], bool], ...] = (
    ("harmony_pair", {"harmony": 2}, True),
    ("lucky_harmony", {"harmony": 1, "luck": 1}, False),
    ("excellent_offense", {"excellent_damage": 1, "excellent_speed": 1}, True),
    ("excellent_guard", {"excellent_defense": 1, "excellent_reflect": 1, "excellent_life": 1}, False),
    ("guardian_trio", {"guardian_option": 3}, True),
)


def combination_bonuses(option_counts: DataFrame, bonuses: Sequence[tuple] = COMBINATION_BONUSES) -> DataFrame:
    """Times each option multiset covers each bonus: min(have div need), at most 1 unless repeatable.

    ``option_counts`` is (entity, option, have).  Each bonus is evaluated
    against the full multiset, independently of the others.
    """
    spark = option_counts.sparkSession
    reqs = spark.createDataFrame([(b, o, n, rep) for b, need, rep in bonuses for o, n in need.items()],
                                 "bonus string, option string, need int, repeatable boolean")
    sizes = reqs.groupBy("bonus").agg(F.count(F.lit(1)).alias("_parts"))
    hits = option_counts.join(F.broadcast(reqs), "option").withColumn("_times", F.expr("have div need"))
    per = hits.groupBy("entity", "bonus", "repeatable").agg(
        F.count(F.lit(1)).alias("_matched"), F.min("_times").alias("_times"))
    per = per.join(F.broadcast(sizes), "bonus").filter(F.col("_matched") == F.col("_parts"))
    times = F.when(F.col("repeatable"), F.col("_times")).otherwise(F.least(F.col("_times"), F.lit(1)))
    return per.select("entity", "bonus", times.cast("bigint").alias("times")).filter(F.col("times") > 0)


def option_combination_bonuses(spark: SparkSession, root: str) -> DataFrame:
    """Combination bonuses each character's worn option multiset covers."""
    worn = equipped(read_table(spark, root, "inventory_items"))
    counts = (worn.select(F.col("owner_character_id").alias("entity"), F.explode("options").alias("o"))
              .groupBy("entity", F.col("o.option").alias("option")).agg(F.count(F.lit(1)).alias("have")))
    return combination_bonuses(counts).withColumnRenamed("entity", "character_id")


# Stat requirement bases per item kind: (kind, stat, base).
REQUIREMENT_BASES = (
    ("weapon_1h", "strength", 60), ("weapon_2h", "strength", 80), ("bow", "agility", 70),
    ("staff", "energy", 50), ("shield", "strength", 40), ("helm", "strength", 30), ("armor", "strength", 40),
    ("pants", "strength", 35), ("gloves", "agility", 25), ("boots", "agility", 25), ("wings", "energy", 40),
    ("bow", "strength", 20), ("staff", "strength", 15),
)


def unmet_item_requirements(spark: SparkSession, root: str,
                            bases: Sequence[tuple[str, str, int]] = REQUIREMENT_BASES) -> DataFrame:
    """Owned items whose stat requirement exceeds the owner's stat.

    requirement = m x d x base div 100 + 20 (0 stays 0) with m = 3 (4 for
    energy) and d = drop level + 3 x item level, +30 for ancient items, else
    +25 for excellent ones.
    """
    req = spark.createDataFrame(list(bases), "kind string, stat string, base int")
    items = read_table(spark, root, "inventory_items").filter(F.col("owner_character_id").isNotNull())
    catalog = read_table(spark, root, "item_catalog").select("item_def_id", "kind", "drop_level")
    opts = F.coalesce(F.col("options"), F.array())
    ancient = F.exists(opts, lambda o: o["option"] == "ancient_bonus")
    excellent = F.exists(opts, lambda o: o["option"].startswith("excellent_"))
    d = (F.col("drop_level") + 3 * F.col("item_level")
         + F.when(ancient, 30).when(excellent, 25).otherwise(0))
    m = F.when(F.col("stat") == "energy", 4).otherwise(3)
    joined = (items.join(F.broadcast(catalog), "item_def_id").join(F.broadcast(req), "kind")
              .withColumn("_m", m).withColumn("_d", d))
    value = F.when(F.col("base") == 0, 0).otherwise(F.expr("(_m * _d * base) div 100 + 20"))
    joined = joined.withColumn("required", value.cast("bigint"))
    chars = read_table(spark, root, "characters")
    stats = chars.select(F.col("character_id").alias("owner_character_id"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("bigint").alias("have"))
        for s in ("strength", "agility", "vitality", "energy")])).alias("_s")).select(
        "owner_character_id", "_s.stat", "_s.have")
    return (joined.join(stats, ["owner_character_id", "stat"], "inner")
            .filter(F.col("required") > F.col("have"))
            .select("item_id", "owner_character_id", "item_def_id", "stat", "required", "have"))


_WORN_SQL = """
  select * from inventory_items
  where storage = 'inventory' and slot < 12 and durability > 0 and owner_character_id is not null
"""

OPTION_COMBINATION_BONUSES_SQL = f"""
with w as ({_WORN_SQL}),
c as (select w.owner_character_id as character_id, o.option, count(*) as have
      from w, unnest(w.options) as t(o) group by all),
req as (select * from (values ('harmony_pair', 'harmony', 2, true), ('lucky_harmony', 'harmony', 1, false),
        ('lucky_harmony', 'luck', 1, false), ('excellent_offense', 'excellent_damage', 1, true),
        ('excellent_offense', 'excellent_speed', 1, true), ('excellent_guard', 'excellent_defense', 1, false),
        ('excellent_guard', 'excellent_reflect', 1, false), ('excellent_guard', 'excellent_life', 1, false),
        ('guardian_trio', 'guardian_option', 3, true)) t(bonus, option, need, repeatable)),
parts as (select bonus, count(*) as n from req group by bonus),
m as (
  select c.character_id, req.bonus, req.repeatable, count(*) as matched, min(c.have // req.need) as times
  from c join req using (option) group by all
)
select m.character_id, m.bonus, case when m.repeatable then m.times else least(m.times, 1) end as times
from m join parts using (bonus)
where m.matched = parts.n and (case when m.repeatable then m.times else least(m.times, 1) end) > 0
"""

UNMET_ITEM_REQUIREMENTS_SQL = """
with b as (select * from (values ('weapon_1h', 'strength', 60), ('weapon_2h', 'strength', 80),
      ('bow', 'agility', 70), ('staff', 'energy', 50), ('shield', 'strength', 40), ('helm', 'strength', 30),
      ('armor', 'strength', 40), ('pants', 'strength', 35), ('gloves', 'agility', 25), ('boots', 'agility', 25),
      ('wings', 'energy', 40), ('bow', 'strength', 20), ('staff', 'strength', 15)) t(kind, stat, base)),
i as (
  select i.item_id, i.owner_character_id, i.item_def_id, c.kind,
    c.drop_level + 3 * i.item_level + case
      when list_bool_or(list_transform(coalesce(i.options, []), lambda o: o.option = 'ancient_bonus')) then 30
      when list_bool_or(list_transform(coalesce(i.options, []), lambda o: starts_with(o.option, 'excellent_'))) then 25
      else 0 end as d
  from inventory_items i join item_catalog c using (item_def_id) where i.owner_character_id is not null
), r as (
  select i.*, b.stat, case when b.base = 0 then 0
    else ((case when b.stat = 'energy' then 4 else 3 end) * i.d * b.base) // 100 + 20 end as required
  from i join b using (kind)
), s as (
  select character_id, 'strength' as stat, strength::bigint as have from characters
  union all select character_id, 'agility', agility from characters
  union all select character_id, 'vitality', vitality from characters
  union all select character_id, 'energy', energy from characters
)
select r.item_id, r.owner_character_id, r.item_def_id, r.stat, r.required, s.have
from r join s on s.character_id = r.owner_character_id and s.stat = r.stat
where r.required > s.have
"""

EQUIPMENT_ELEMENTS_SQL = f"""
with w as ({_WORN_SQL}),
j as (select w.*, c.kind, c.drop_level, c.durability as max_durability
      from w join item_catalog c using (item_def_id)),
a as (select *, case when kind in ('weapon_1h', 'weapon_2h', 'bow', 'staff') then 'base_damage'
                     when kind in ('shield', 'helm', 'armor', 'pants', 'gloves', 'boots') then 'base_defense'
                end as attribute from j),
base as (
  select owner_character_id as character_id, attribute, 'raw' as kind,
    drop_level * least(1.0, durability / greatest(max_durability, 1)) as value, 'base' as source
  from a where attribute is not null
), bonus as (
  select owner_character_id, attribute, 'raw', case item_level when 10 then 3.0 when 11 then 4.0 when 12 then 5.0
    when 13 then 6.0 when 14 then 8.0 when 15 then 10.0 end, 'level_bonus'
  from a where attribute is not null and item_level between 10 and 15
), opts as (
  select j.owner_character_id, o.option,
    case when starts_with(o.option, 'excellent_') then 'multiplier' when o.option = 'ancient_bonus' then 'maximum'
         when o.option in ('wing_option', 'guardian_option') then 'final' else 'raw' end,
    case when starts_with(o.option, 'excellent_') then 1 + 0.02 * o.level
         when o.option = 'ancient_bonus' then 5 * o.level else o.level end::double, 'option'
  from j, unnest(j.options) as t(o) where o.option is not null
)
select * from base union all select * from bonus union all select * from opts
"""


ATTRIBUTE_DEPENDENCY_EVAL_SQL = f"""
with stats as (
  select character_id as entity, unnest(['strength', 'agility', 'vitality', 'energy']) as attribute,
         'raw' as kind, unnest([strength, agility, vitality, energy])::double as value from characters
), items as (select character_id as entity, attribute, kind, value from ({EQUIPMENT_ELEMENTS_SQL})
             where character_id in (select character_id from characters)),
el as (select * from stats union all select * from items),
compose as (
  select entity, attribute,
    case when bool_and(kind = 'multiplier') then 1.0
         else coalesce(sum(value) filter (where kind = 'raw'), 0) + coalesce(max(value) filter (where kind = 'maximum'), 0)
    end * coalesce(product(value) filter (where kind = 'multiplier'), 1)
    + coalesce(sum(value) filter (where kind = 'final'), 0) as value
  from el group by entity, attribute
), ent as (select distinct entity from compose),
v1 as (
  select e.entity, t.attribute, t.kind, t.val as value from ent e,
  lateral (select * from (values
    ('max_health', 'raw', 2.0 * coalesce((select value from compose c where c.entity = e.entity and c.attribute = 'vitality'), 0)),
    ('max_mana', 'raw', 1.5 * coalesce((select value from compose c where c.entity = e.entity and c.attribute = 'energy'), 0)),
    ('defense', 'raw', 0.25 * coalesce((select value from compose c where c.entity = e.entity and c.attribute = 'agility'), 0)),
    ('defense', 'raw', coalesce((select value from compose c where c.entity = e.entity and c.attribute = 'base_defense'), 0) + 0.0),
    ('damage_min', 'raw', 0.125 * coalesce((select value from compose c where c.entity = e.entity and c.attribute = 'strength'), 0)),
    ('skill_rate', 'multiplier', pow(1.00005, coalesce((select value from compose c where c.entity = e.entity and c.attribute = 'energy'), 0)))
  ) x(attribute, kind, val)) t
), c1 as (
  select entity, attribute,
    case when bool_and(kind = 'multiplier') then 1.0
         else coalesce(sum(value) filter (where kind = 'raw'), 0) + coalesce(max(value) filter (where kind = 'maximum'), 0)
    end * coalesce(product(value) filter (where kind = 'multiplier'), 1)
    + coalesce(sum(value) filter (where kind = 'final'), 0) as value
  from (select * from v1 union all select * from el where attribute in (select attribute from v1))
  group by entity, attribute
), cur1 as (
  select * from compose where attribute not in ('max_health', 'max_mana', 'defense', 'damage_min', 'skill_rate')
  union all select * from c1
), v2 as (
  select e.entity, t.attribute, t.kind, t.val as value from ent e,
  lateral (select * from (values
    ('damage_max', 'raw', 0.25 * coalesce((select value from cur1 c where c.entity = e.entity and c.attribute = 'strength'), 0)),
    ('damage_max', 'raw', coalesce((select value from cur1 c where c.entity = e.entity and c.attribute = 'base_damage'), 0) + 0.0),
    ('damage_max', 'maximum', greatest(coalesce((select value from cur1 c where c.entity = e.entity and c.attribute = 'damage_min'), 0), 0.0)),
    ('health_regen', 'raw', pow(coalesce((select value from cur1 c where c.entity = e.entity and c.attribute = 'max_health'), 0), 0.5)),
    ('mana_shield', 'final', least(coalesce((select value from cur1 c where c.entity = e.entity and c.attribute = 'max_mana'), 0),
                                   coalesce((select value from cur1 c where c.entity = e.entity and c.attribute = 'energy'), 0)))
  ) x(attribute, kind, val)) t
), c2 as (
  select entity, attribute,
    case when bool_and(kind = 'multiplier') then 1.0
         else coalesce(sum(value) filter (where kind = 'raw'), 0) + coalesce(max(value) filter (where kind = 'maximum'), 0)
    end * coalesce(product(value) filter (where kind = 'multiplier'), 1)
    + coalesce(sum(value) filter (where kind = 'final'), 0) as value
  from (select * from v2 union all select * from el where attribute in (select attribute from v2))
  group by entity, attribute
)
select entity as character_id, attribute, value from cur1
where attribute not in ('damage_max', 'health_regen', 'mana_shield')
union all select entity, attribute, value from c2
"""
