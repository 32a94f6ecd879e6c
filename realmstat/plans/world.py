"""World jobs: terrain decoding, nearby characters, weekly siege phases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.operators.routes import route_table as routes
from realmstat.operators.spatial import nearest_within, range_pairs
from realmstat.plans.social import player_kills
from realmstat.sources.tables import read_table

TERRAIN_HEADER = 3
TERRAIN_CELLS = 256 * 256


def decode_terrain(maps: DataFrame) -> DataFrame:
    """One row per cell: map_id, x, y, value, walkable, safezone.

    Byte i after the 3-byte header is cell (i mod 256, i div 256).  Each file
    is hex-encoded and split into a byte array once; ``posexplode`` then emits
    one small row per cell.
    """
    body = F.substring("data", TERRAIN_HEADER + 1, TERRAIN_CELLS)
    pairs = F.split(F.regexp_replace(F.hex(body), "(..)", "$1,"), ",")
    cells = (maps.filter(F.length("data") > TERRAIN_HEADER)
             .select("map_id", F.posexplode(pairs).alias("i", "_b"))
             .filter(F.col("_b") != ""))
    value = F.conv(F.col("_b"), 16, 10).cast("int")
    return cells.select(
        "map_id", (F.col("i") % 256).cast("int").alias("x"), F.expr("i div 256").cast("int").alias("y"),
        value.alias("value")).select(
        "map_id", "x", "y", "value", (F.col("value") <= 1).alias("walkable"),
        (F.col("value") == 1).alias("safezone"))


def terrain_cells(spark: SparkSession, root: str) -> DataFrame:
    """Decode every map's terrain file into cells with walkability and safezone flags."""
    return decode_terrain(read_table(spark, root, "map_terrain"))


TERRAIN_CELLS_SQL = """
with m as (select map_id, regexp_extract_all(hex(data), '..')[4:65539] as b from map_terrain),
c as (select map_id, unnest(b) as v, unnest(range(0, len(b))) as i from m where len(b) > 0),
v as (select map_id, i, ('0x' || v)::int as value from c)
select map_id, (i % 256)::int as x, (i // 256)::int as y, value, value <= 1 as walkable,
  value = 1 as safezone
from v
"""

NEARBY_RADIUS = 5


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "characters").select(
        F.col("character_id").alias("id"), "map_id", F.col("pos_x").alias("x"), F.col("pos_y").alias("y"))


def nearby_pairs(spark: SparkSession, root: str, radius: int = NEARBY_RADIUS) -> DataFrame:
    """Unordered character pairs on one map within a square radius (a_id < b_id)."""
    pairs = range_pairs(_positions(spark, root), radius)
    return pairs.filter(F.col("a_id") < F.col("b_id")).select(
        "a_id", "b_id", "map_id", F.col("dx").cast("int"), F.col("dy").cast("int"))


NEARBY_PAIRS_SQL = """
select a.character_id as a_id, b.character_id as b_id, a.map_id,
  b.pos_x - a.pos_x as dx, b.pos_y - a.pos_y as dy
from characters a join characters b on a.map_id = b.map_id and a.character_id < b.character_id
 and abs(a.pos_x - b.pos_x) <= 5 and abs(a.pos_y - b.pos_y) <= 5
"""


def nearest_player(spark: SparkSession, root: str, radius: int = NEARBY_RADIUS) -> DataFrame:
    """Each character's nearest other character on its map within a square range."""
    best = nearest_within(_positions(spark, root), radius)
    return best.select(F.col("id").alias("character_id"), "nearest_id", "distance_sq")


NEAREST_PLAYER_SQL = """
select a.character_id, arg_min(b.character_id, ((b.pos_x - a.pos_x) * (b.pos_x - a.pos_x)
    + (b.pos_y - a.pos_y) * (b.pos_y - a.pos_y), b.character_id)) as nearest_id,
  min((b.pos_x - a.pos_x) * (b.pos_x - a.pos_x) + (b.pos_y - a.pos_y) * (b.pos_y - a.pos_y))::int
    as distance_sq
from characters a join characters b on a.map_id = b.map_id and a.character_id <> b.character_id
 and abs(a.pos_x - b.pos_x) <= 5 and abs(a.pos_y - b.pos_y) <= 5
group by a.character_id
"""

# Weekly siege schedule: (phase, start offset from Sunday 00:00 UTC).
SIEGE_SCHEDULE: tuple[tuple[str, dt.timedelta], ...] = (
    ("register_guilds", dt.timedelta(days=1)),
    ("register_marks", dt.timedelta(days=2)),
    ("announce", dt.timedelta(days=4)),
    ("prepare", dt.timedelta(days=5, hours=18)),
    ("siege", dt.timedelta(days=6, hours=20)),
    ("truce", dt.timedelta(days=6, hours=22)),
)


def tag_weekly_phase(df: DataFrame, ts: str,
                     schedule: Sequence[tuple[str, dt.timedelta]]) -> DataFrame:
    """Add phase and phase_start for a cyclic weekly schedule (weeks start Sunday 00:00 UTC).

    A time before the first entry belongs to the previous week's last entry.
    """
    entries = sorted(schedule, key=lambda e: e[1])
    micros = [int(off.total_seconds() * 1_000_000) for _, off in entries]
    week_start = F.date_sub(F.to_date(F.col(ts)), F.dayofweek(F.col(ts)) - 1).cast("timestamp")
    offset = F.unix_micros(F.col(ts)) - F.unix_micros(week_start)
    phase = None
    start_off = None
    for (name, _), off in sorted(zip(entries, micros), key=lambda e: -e[1]):
        cond = offset >= F.lit(off)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
        start_off = F.when(cond, F.lit(off)) if start_off is None else start_off.when(cond, F.lit(off))
    last_name, last_off = entries[-1][0], micros[-1] - 7 * 86_400_000_000
    phase = phase.otherwise(F.lit(last_name))
    start_off = start_off.otherwise(F.lit(last_off))
    return (df.withColumn("phase", phase)
            .withColumn("phase_start", F.timestamp_micros(F.unix_micros(week_start) + start_off)))


def siege_phase_tagging(spark: SparkSession, root: str,
                        schedule: Sequence[tuple[str, dt.timedelta]] = SIEGE_SCHEDULE) -> DataFrame:
    """Tag each player kill with the weekly siege phase in force at its time."""
    kills = player_kills(read_table(spark, root, "player_actions")).select("action_id", "ts")
    return tag_weekly_phase(kills, "ts", schedule).select("action_id", "ts", "phase", "phase_start")


SIEGE_PHASE_TAGGING_SQL = """
with k as (
  select distinct action_id, ts from player_actions where kind = 'kill' and target_is_player
), w as (
  select action_id, ts, (date_trunc('day', ts at time zone 'UTC') - to_days(dayofweek(ts at time zone 'UTC')::int))
    as week_start from k
), o as (select *, epoch_us(ts) - epoch_us(week_start::timestamp at time zone 'UTC') as off from w),
s as (select * from (values ('register_guilds', 86400000000), ('register_marks', 172800000000),
      ('announce', 345600000000), ('prepare', 496800000000), ('siege', 590400000000),
      ('truce', 597600000000)) as t(phase, start_off))
select o.action_id, o.ts,
  coalesce((select phase from s where s.start_off <= o.off order by start_off desc limit 1), 'truce')
    as phase,
  make_timestamp(epoch_us(o.week_start::timestamp at time zone 'UTC') + coalesce(
    (select start_off from s where s.start_off <= o.off order by start_off desc limit 1),
    597600000000 - 604800000000)) as phase_start
from o
"""


ROUTE_SOURCES = ((0, 120, 120), (0, 30, 200), (1, 64, 64), (2, 200, 40), (3, 128, 128), (5, 10, 10))
ROUTE_RANGE = 8


def route_table(spark: SparkSession, root: str,
                sources: Sequence[tuple[int, int, int]] = ROUTE_SOURCES, max_range: int = ROUTE_RANGE,
                neighbours: int = 8, allow_safezone: bool = False) -> DataFrame:
    """Least-cost route length and first step from each source to every reachable cell in range."""
    src = spark.createDataFrame(list(sources), "map_id int, source_x int, source_y int")
    return routes(terrain_cells(spark, root), src, max_range, neighbours, allow_safezone)
