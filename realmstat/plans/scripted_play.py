"""Score characters by how machine-like they play, for operators to review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmstat.plans.players import PERIOD_END, session_days
from realmstat.sources.tables import read_table

#: Pauses between actions longer than this separate bouts of play; they say nothing about rhythm.
LONGEST_GAP_US = 30_000_000
#: Gaps count as equal within this time.
BEAT_US = 50_000
#: Characters with fewer gaps can't be judged by their rhythm.
LEAST_GAPS = 20


def rhythm(actions: DataFrame, name: str) -> DataFrame:
    """Spread and periodicity of the gaps between a character's actions: ``character_id``, ``<name>_gaps``, ``<name>_rhythm``.

    The rhythm is the mean of two shares: how little the gaps vary, and how many of them have the commonest length. It
    is null for fewer than ``LEAST_GAPS`` gaps. Gaps are taken within an hour, so a busy character is not one task.
    """
    in_hour = Window.partitionBy("character_id", "hour").orderBy("at", "action_id")
    gaps = (actions.dropDuplicates(["action_id"]).select("character_id", "action_id", F.unix_micros("ts").alias("at"))
            .withColumn("hour", F.expr("at div 3600000000")).withColumn("gap", F.col("at") - F.lag("at").over(in_hour))
            .where((F.col("gap") > 0) & (F.col("gap") <= LONGEST_GAP_US)))
    beats = gaps.groupBy("character_id", F.round(F.col("gap") / BEAT_US).alias("beat")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gap").alias("sum"), F.sum(F.col("gap").cast("double") * F.col("gap")).alias("squares"))
    per = beats.groupBy("character_id").agg(F.sum("n").alias("gaps"), (F.sum("sum") / F.sum("n")).alias("mean"),
                                            (F.sum("squares") / F.sum("n")).alias("square"), (F.max("n") / F.sum("n")).alias("commonest"))
    spread = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0))) / F.col("mean")
    steady = (F.greatest(1 - spread, F.lit(0.0)) + F.col("commonest")) / 2
    return per.select("character_id", F.col("gaps").alias(f"{name}_gaps"), F.when(F.col("gaps") >= LEAST_GAPS, steady).alias(f"{name}_rhythm"))


def repeated_steps(moves: DataFrame) -> DataFrame:
    """Share of a character's moves onto cells where it had been before: ``character_id, path_repetition``."""
    cells = moves.dropDuplicates(["action_id"]).groupBy("character_id", "map_id", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    return cells.groupBy("character_id").agg((1 - F.count(F.lit(1)) / F.sum("n")).alias("path_repetition"))


def hours_of_day(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Longest daily play time of each character, as a share of a day: ``character_id, longest_day``."""
    before = Window.partitionBy("character_id", "activity_date").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest(F.col("begin"), F.coalesce(F.max("end").over(before), F.col("begin"))), F.lit(0))
    days = session_days(sessions, as_of).withColumn("fresh", fresh).groupBy("character_id", "activity_date").agg(F.sum("fresh").alias("played"))
    return days.groupBy("character_id").agg((F.max("played") / 86_400_000_000).alias("longest_day"))


def score_characters(actions: DataFrame, sessions: DataFrame, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    """One row per character with actions: its measures, each from 0 to 1, and ``score``, the mean of those it has."""
    moves, attacks = actions.where(F.col("kind") == "move"), actions.where(F.col("kind").isin("attack", "skill_combo"))
    measures = ["move_rhythm", "attack_rhythm", "path_repetition", "longest_day"]
    found = actions.select("character_id").distinct()
    for part in (rhythm(moves, "move"), rhythm(attacks, "attack"), repeated_steps(moves), hours_of_day(sessions, as_of)):
        found = found.join(part, "character_id", "left")
    known = F.array_compact(F.array(*measures))
    score = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, x: total + x) / F.size(known)).otherwise(0.0)
    return found.select("character_id", *[F.coalesce(f"{name}_gaps", F.lit(0)).alias(f"{name}_gaps") for name in ("move", "attack")], *measures, F.round(score, 6).alias("score"))


def scripted_play_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every character's score for machine-like movement, attack rhythm and playing hours, with its name."""
    scores = score_characters(read_table(spark, root, "player_actions"), read_table(spark, root, "login_sessions"))
    return scores.join(read_table(spark, root, "characters").select("character_id", "name"), "character_id", "left")
