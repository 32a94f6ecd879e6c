"""Raw JSON server-event lines to one typed event table.

Each line is a JSON object told apart by ``$type``.  Lines that are not JSON
objects, carry an unknown type or an unreadable ``TimestampUtc`` go to a
quarantine with a reason; accepted lines are de-duplicated on
``(server_id, body)`` keeping the earliest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight event types the servers emit, spelled as in the ``$type`` field.
EVENT_TYPES = (
    "ItemDropped", "MiniGameStarted", "MiniGameEnded", "InvasionStarted",
    "InvasionEnded", "SiegePhaseChanged", "SystemNotice", "BossDefeated",
)

BODY_SCHEMA = (
    "`$type` string, ServerId int, TimestampUtc string, MapId int, MonsterNumber int, "
    "MonsterLevel int, ItemDefId int, ItemLevel int, DropGroupId bigint, "
    "KillerCharacterId bigint, MatchId bigint, Game string, Phase string, "
    "WinnerGuildId bigint, Message string, "
    "Ranking array<struct<CharacterId:bigint,Score:int,Success:boolean,KilledTarget:boolean>>"
)

EVENT_COLUMNS = [
    "event_type", "event_ts", "received_at", "server_id", "map_id", "monster_number",
    "monster_level", "item_def_id", "item_level", "drop_group_id", "character_id",
    "match_id", "game", "phase", "winner_guild_id", "message", "ranking",
]


# A date with a time of day, and perhaps an offset.
FULL_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}:?\d{2})?\s*$"


def _is_whole_object(body: Column) -> Column:
    """Whether all of ``body`` is one JSON object.

    Spark's JSON functions stop reading after the first value, so the body is read with a field behind it.
    """
    framed = F.concat(F.lit('{"body":'), body, F.lit(',"size":'), F.length(body).cast("string"), F.lit("}"))
    read_on = F.from_json(framed, "size int")["size"].eqNullSafe(F.length(body))
    return F.json_object_keys(body).isNotNull() & read_on


def _classified(lines: DataFrame) -> DataFrame:
    parsed = lines.withColumn("_j", F.from_json("body", BODY_SCHEMA))
    event_ts = F.when(F.col("_j.TimestampUtc").rlike(FULL_TIME), F.expr("try_cast(_j.TimestampUtc as timestamp)"))
    reason: Column = (
        F.when(~_is_whole_object(F.col("body")), F.lit("not_a_json_object"))
        .when(F.col("_j").getField("$type").isNull(), F.lit("missing_type"))
        .when(~F.col("_j").getField("$type").isin(*EVENT_TYPES), F.lit("unknown_type"))
        .when(event_ts.isNull(), F.lit("bad_timestamp"))
    )
    return parsed.withColumn("_event_ts", event_ts).withColumn("_reason", reason)


def _typed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    j = F.col("_j")
    ranking = F.transform(
        j["Ranking"],
        lambda r: F.struct(
            r["CharacterId"].alias("character_id"), r["Score"].alias("score"),
            r["Success"].alias("success"), r["KilledTarget"].alias("killed_target")))
    return df.select(
        j.getField("$type").alias("event_type"),
        F.col("_event_ts").alias("event_ts"),
        "received_at", "server_id",
        j["MapId"].alias("map_id"), j["MonsterNumber"].alias("monster_number"),
        j["MonsterLevel"].alias("monster_level"), j["ItemDefId"].alias("item_def_id"),
        j["ItemLevel"].alias("item_level"), j["DropGroupId"].alias("drop_group_id"),
        j["KillerCharacterId"].alias("character_id"), j["MatchId"].alias("match_id"),
        j["Game"].alias("game"), j["Phase"].alias("phase"),
        j["WinnerGuildId"].alias("winner_guild_id"), j["Message"].alias("message"),
        ranking.alias("ranking"),
        *keep,
    )


def parse_server_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed events, quarantine).

    Repeated lines are merged first, so each distinct (server_id, body) is
    parsed once; the partial aggregate runs before the shuffle.  ``keep`` names
    further columns of the lines for the events.
    """
    distinct = (lines.groupBy("server_id", "body")
                .agg(F.min("received_at").alias("received_at")))
    classified = _classified(distinct)
    events = _typed(classified.filter(F.col("_reason").isNull()), keep)
    quarantine = (classified.filter(F.col("_reason").isNotNull())
                  .select("received_at", "server_id", "body", F.col("_reason").alias("reason")))
    return events, quarantine


def write_events(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write typed events partitioned by event_type."""
    events.write.mode(mode).partitionBy("event_type").parquet(path)
