"""Item and attribute jobs: attribute composition, set pieces, catalog search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.functions.columns import normalized_text
from realmstat.operators.attributes import compose_attributes, option_elements
from realmstat.sources.tables import read_table

STATS = ("strength", "agility", "vitality", "energy")
EQUIPPED_SLOTS = 12


def equipped(items: DataFrame) -> DataFrame:
    """Items worn by a character: in the inventory, slot below 12, not broken."""
    return items.filter((F.col("storage") == "inventory") & (F.col("slot") < EQUIPPED_SLOTS)
                        & (F.col("durability") > 0) & F.col("owner_character_id").isNotNull())


def stat_elements(characters: DataFrame) -> DataFrame:
    """One raw element per character and stat (strength, agility, vitality, energy)."""
    return characters.select(
        F.col("character_id").alias("entity"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("attribute"), F.col(s).cast("double").alias("value"))
                            for s in STATS])).alias("_s")).select(
        "entity", "_s.attribute", F.lit("raw").alias("kind"), "_s.value")


def character_elements(characters: DataFrame, items: DataFrame) -> DataFrame:
    """Raw stat elements per character plus option elements of their equipped items."""
    stats = characters.select(
        F.col("character_id").alias("entity"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("attribute"), F.col(s).cast("double").alias("value"))
                            for s in STATS])).alias("_s")).select(
        "entity", "_s.attribute", F.lit("raw").alias("kind"), "_s.value")
    owned = equipped(items).join(characters.select(F.col("character_id").alias("owner_character_id")),
                                 "owner_character_id", "left_semi")
    return stats.unionByName(option_elements(owned))


def attribute_composition(spark: SparkSession, root: str,
                          caps: Mapping[str, float] | None = None) -> DataFrame:
    """Each character's attributes composed from stats and equipped item options, then capped."""
    elements = character_elements(read_table(spark, root, "characters"),
                                  read_table(spark, root, "inventory_items"))
    return compose_attributes(elements, caps).select(
        F.col("entity").alias("character_id"), "attribute", "value")


ATTRIBUTE_COMPOSITION_SQL = """
with stats as (
  select character_id as e, unnest(['strength', 'agility', 'vitality', 'energy']) as attribute,
         'raw' as kind, unnest([strength, agility, vitality, energy])::double as value from characters
), o as (
  select i.owner_character_id as e, unnest(i.options) as o from inventory_items i
  where i.storage = 'inventory' and i.slot < 12 and i.durability > 0
    and i.owner_character_id in (select character_id from characters)
), oe as (
  select e, o.option as attribute,
    case when starts_with(o.option, 'excellent_') then 'multiplier' when o.option = 'ancient_bonus' then 'maximum'
         when o.option in ('wing_option', 'guardian_option') then 'final' else 'raw' end as kind,
    case when starts_with(o.option, 'excellent_') then 1 + 0.02 * o.level
         when o.option = 'ancient_bonus' then 5 * o.level else o.level end::double as value
  from o where o.option is not null
), el as (select * from stats union all select * from oe)
select e as character_id, attribute,
  case when bool_and(kind = 'multiplier') then 1.0
       else coalesce(sum(value) filter (where kind = 'raw'), 0) + coalesce(max(value) filter (where kind = 'maximum'), 0)
  end * coalesce(product(value) filter (where kind = 'multiplier'), 1)
  + coalesce(sum(value) filter (where kind = 'final'), 0) as value
from el group by e, attribute
"""


def set_piece_counts(spark: SparkSession, root: str, minimum_count: int = 2,
                     count_distinct: bool = True, set_level: int = 0) -> DataFrame:
    """Equipped pieces per (character, item set) and whether the set grants all, first n-1 or none."""
    catalog = read_table(spark, root, "item_catalog").filter(F.col("set_id").isNotNull())
    sizes = catalog.groupBy("set_id").agg(F.count(F.lit(1)).alias("set_size"))
    pieces = (equipped(read_table(spark, root, "inventory_items"))
              .filter(F.col("item_level") >= set_level)
              .join(F.broadcast(catalog.select("item_def_id", "set_id")), "item_def_id", "inner"))
    counted = pieces.groupBy("owner_character_id", "set_id").agg(
        (F.countDistinct("item_def_id") if count_distinct else F.count(F.lit(1))).alias("pieces"))
    out = counted.join(F.broadcast(sizes), "set_id", "inner")
    grant = (F.when(F.col("pieces") == F.col("set_size"), "all")
             .when((F.col("pieces") >= minimum_count) & (F.col("pieces") < F.col("set_size")), "first_n")
             .otherwise("none"))
    return out.select("owner_character_id", "set_id", F.col("pieces").cast("bigint"),
                      F.col("set_size").cast("bigint"), grant.alias("grant"),
                      F.when(grant == "first_n", F.col("pieces") - 1).cast("bigint").alias("options_taken"))


SET_PIECE_COUNTS_SQL = """
with c as (select * from item_catalog where set_id is not null),
s as (select set_id, count(*) as set_size from c group by set_id),
p as (
  select i.owner_character_id, c.set_id, count(distinct i.item_def_id) as pieces
  from inventory_items i join c using (item_def_id)
  where i.storage = 'inventory' and i.slot < 12 and i.durability > 0 and i.owner_character_id is not null
    and i.item_level >= 0
  group by all
)
select p.owner_character_id, p.set_id, p.pieces, s.set_size,
  case when p.pieces = s.set_size then 'all' when p.pieces >= 2 and p.pieces < s.set_size then 'first_n'
       else 'none' end as grant,
  case when p.pieces >= 2 and p.pieces < s.set_size then p.pieces - 1 end as options_taken
from p join s using (set_id)
"""

SEARCH_QUERIES = ("weapon 1h", "  SOLVIN   weapon ", "wings", "bow", "armor", "ring", "zen", "", "pet")
SEARCH_RESULTS = 15


def config_search(spark: SparkSession, root: str, queries: Sequence[str] = SEARCH_QUERIES,
                  k: int = SEARCH_RESULTS) -> DataFrame:
    """Rank catalog entries per query: every token must occur; prefix and contains matches score better.

    The query list is a small parameter and is broadcast; the catalog is the
    fixed item-definition table.
    """
    catalog = read_table(spark, root, "item_catalog")
    entries = catalog.select(
        "item_def_id", normalized_text("name").alias("caption"),
        F.concat(F.lit("items/"), F.col("kind"), F.lit("/"), F.col("item_def_id").cast("string")).alias("path"),
        "kind").withColumn("haystack", F.lower(F.concat_ws(" ", "caption", "kind"))).withColumn(
        "_cap", F.lower("caption"))
    q = spark.createDataFrame([(x,) for x in queries], "query string").withColumn(
        "_q", F.lower(normalized_text("query"))).filter(F.col("_q") != "").withColumn(
        "_tokens", F.split("_q", " "))
    hit = F.forall("_tokens", lambda t: F.col("haystack").contains(t))
    joined = entries.join(F.broadcast(q), hit, "inner")
    score = (F.lit(100)
             - F.when(F.col("_cap").startswith(F.col("_q")), 60)
             .when(F.col("_cap").contains(F.col("_q")), 45).otherwise(0)
             - F.when(F.col("haystack").startswith(F.col("_q")), 20).otherwise(0)
             + F.expr("length(path) div 64"))
    scored = joined.withColumn("score", score.cast("int"))
    w = Window.partitionBy("query").orderBy(F.col("score").asc(), F.col("path").asc())
    ranked = scored.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= k)
    return ranked.select("query", F.col("place").cast("int"), "item_def_id", "path", "score")


CONFIG_SEARCH_SQL = """
with e as (
  select item_def_id, regexp_replace(trim(name), ' +', ' ', 'g') as caption,
    'items/' || kind || '/' || item_def_id::varchar as path, kind from item_catalog
), e2 as (select *, lower(caption || ' ' || kind) as hay, lower(caption) as cap from e),
q as (
  select query, lower(regexp_replace(trim(query), ' +', ' ', 'g')) as nq from (select unnest(
    ['weapon 1h', '  SOLVIN   weapon ', 'wings', 'bow', 'armor', 'ring', 'zen', '', 'pet']) as query)
), j as (
  select q.query, e2.item_def_id, e2.path,
    (100 - case when starts_with(e2.cap, q.nq) then 60 when contains(e2.cap, q.nq) then 45 else 0 end
         - case when starts_with(e2.hay, q.nq) then 20 else 0 end + length(e2.path) // 64)::int as score
  from q join e2 on list_bool_and(list_transform(string_split(q.nq, ' '), lambda t: contains(e2.hay, t)))
  where q.nq <> ''
)
select query, place::int as place, item_def_id, path, score from (
  select *, row_number() over (partition by query order by score, path collate "C") as place from j
) where place <= 15
"""
