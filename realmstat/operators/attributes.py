"""Attribute composition: elements of several kinds folded into one value per attribute.

An attribute's value is ``(sum(raw) + max(maximum)) * prod(multiplier) + sum(final)``,
then capped; if every element is a multiplier the raw part is 1.  This is one
``groupBy`` with conditional aggregates, so it gets map-side partial
aggregation and never needs the elements of an entity in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compose_attributes(elements: DataFrame, caps: Mapping[str, float] | None = None,
                       entity: str = "entity") -> DataFrame:
    """Compose (entity, attribute, kind, value) elements into (entity, attribute, value)."""
    kind = F.col("kind")
    value = F.col("value").cast("double")
    agg = elements.groupBy(entity, "attribute").agg(
        F.sum(F.when(kind == "raw", value)).alias("_raw"),
        F.max(F.when(kind == "maximum", value)).alias("_max"),
        F.product(F.when(kind == "multiplier", value)).alias("_mul"),
        F.sum(F.when(kind == "final", value)).alias("_final"),
        F.bool_and(kind == "multiplier").alias("_only_mul"))
    base = F.when(F.col("_only_mul"), F.lit(1.0)).otherwise(
        F.coalesce("_raw", F.lit(0.0)) + F.coalesce("_max", F.lit(0.0)))
    composed = base * F.coalesce("_mul", F.lit(1.0)) + F.coalesce("_final", F.lit(0.0))
    out = agg.select(entity, "attribute", composed.alias("value"))
    if caps:
        cap = None
        for name, limit in caps.items():
            cond = F.col("attribute") == F.lit(name)
            cap = F.when(cond, F.lit(float(limit))) if cap is None else cap.when(cond, F.lit(float(limit)))
        out = out.withColumn("value", F.least(F.col("value"), F.coalesce(cap, F.col("value"))))
    return out


def option_elements(items: DataFrame, owner: str = "owner_character_id") -> DataFrame:
    """Elements from item options: excellent_* multiply, ancient_bonus is a maximum,
    wing and guardian options are final, all others add their level."""
    opts = items.select(F.col(owner).alias("entity"), F.explode("options").alias("o")).select(
        "entity", F.col("o.option").alias("attribute"), F.col("o.level").alias("level"))
    opts = opts.filter(F.col("attribute").isNotNull())
    a = F.col("attribute")
    level = F.col("level").cast("double")
    kind = (F.when(a.startswith("excellent_"), "multiplier").when(a == "ancient_bonus", "maximum")
            .when(a.isin("wing_option", "guardian_option"), "final").otherwise("raw"))
    value = (F.when(a.startswith("excellent_"), 1 + 0.02 * level).when(a == "ancient_bonus", 5 * level)
             .otherwise(level))
    return opts.select("entity", "attribute", kind.alias("kind"), value.alias("value"))
