"""Storage repair, invasion turnout, machine-like play, and crowded places."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from realmstat.operators.spatial import nearest_within
from realmstat.plans import events, scripted_play, storage
from tests.conftest import data_dir
from tests.oracle import assert_matches


def _repaired(items: list[dict], sizes: dict[int, tuple[int, int]]) -> list[tuple]:
    """Repair all storages one after another, with sets of slots."""
    grids, out = defaultdict(list), []
    bounds = [(12, 76), (76, 108), (108, 140), (140, 172), (172, 204), (204, 236)]
    for item in items:
        owner = item["owner_account_id"] if item["storage"] == "vault" else item["owner_character_id"]
        top = {"vault": 240, "inventory": 236}.get(item["storage"], 0)
        if item["item_def_id"] in sizes and owner is not None and 0 <= item["slot"] < top:
            grids[item["storage"], owner].append(item)
    for (kind, _), members in grids.items():
        taken, waiting = set(), []

        def cells(item, slot, begin, end):
            width, height = (max(1, side) for side in sizes[item["item_def_id"]])
            found = {slot + x + 8 * y for x in range(width) for y in range(height)}
            return found if (slot - begin) % 8 + width <= 8 and max(found) < end else None

        def grid(slot, kind=kind):
            return (0, 240) if kind == "vault" else next(((a, b) for a, b in bounds if a <= slot < b), None)

        for item in sorted(members, key=lambda i: i["item_id"]):
            home = grid(item["slot"])
            covered = {item["slot"]} if home is None else cells(item, item["slot"], *home)
            if covered and not covered & taken:
                taken |= covered
                out.append((item["item_id"], item["slot"], item["slot"], "kept"))
            else:
                waiting.append((item, home or bounds[0]))
        for item, home in sorted(waiting, key=lambda w: -w[0]["item_id"]):
            free = ((slot, cells(item, slot, *home)) for slot in range(*home))
            slot, covered = next(((s, c) for s, c in free if c and not c & taken), (None, set()))
            taken |= covered
            out.append((item["item_id"], item["slot"], slot, "moved" if covered else "no_room"))
    return sorted(out, key=repr)


def test_full_storages_have_no_room(spark):
    # made-up items: a crowd in one vault and one inventory, some larger than any grid
    pick = random.Random(4)
    sizes = {1: (1, 1), 2: (2, 3), 3: (4, 4), 4: (9, 1), 5: (0, 2)}
    items = [{"item_id": i, "owner_account_id": 1, "owner_character_id": None if i % 2 else 7, "storage": "vault" if i % 2 else "inventory",
              "slot": pick.randint(-1, 245), "item_def_id": pick.choice([1, 2, 2, 3, 3, 4, 5, 6])} for i in range(400)]
    rows = spark.createDataFrame([tuple(i.values()) for i in items], "item_id long, owner_account_id long, owner_character_id long, storage string, slot int, item_def_id int")
    catalog = spark.createDataFrame([(i, *size) for i, size in sizes.items()], "item_def_id int, width int, height int")
    report = sorted(map(tuple, storage.placed_items(rows, catalog).collect()), key=repr)
    assert report == _repaired(items, sizes)
    assert {row[3] for row in report} == {"kept", "moved", "no_room"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invasion_turnout(spark, scale):
    assert_matches(events.invasion_turnout(spark, data_dir(scale)), events.INVASION_TURNOUT_SQL, data_dir(scale))


def test_regular_players_rank_above_irregular_ones(spark):
    # made-up players: 1 to 3 act in a fixed rhythm, walk in circles and play all day; 4 to 6 don't
    pick, start, rows, sessions = random.Random(5), dt.datetime(2026, 3, 2), [], []
    for character in range(1, 7):
        script, at = character <= 3, start
        for i in range(200):
            at += dt.timedelta(milliseconds=700 + pick.randint(0, 9) if script else pick.randint(200, 9000))
            x, y = (10 + i % 4, 10) if script else (pick.randint(0, 255), pick.randint(0, 255))
            rows.append((character * 1000 + i, character, at, "attack" if i % 3 == 0 else "move", 0, x, y))
        sessions.append((character, start, start + dt.timedelta(hours=23 if script else 2)))
    actions = spark.createDataFrame(rows, "action_id long, character_id long, ts timestamp, kind string, map_id int, x int, y int")
    scores = scripted_play.score_characters(actions, spark.createDataFrame(sessions, "character_id long, login_at timestamp, logout_at timestamp"))
    ranked = [r.character_id for r in scores.orderBy("score", ascending=False).collect()]
    assert set(ranked[:3]) == {1, 2, 3} and all(0 <= r.score <= 1 for r in scores.collect())


def test_crowd_on_one_cell_makes_no_pairs(spark):
    # made-up positions: 10,000 characters on one cell, one beside it and one far away
    points = spark.range(10_000).selectExpr("id", "0 as map_id", "5 as x", "5 as y").unionByName(
        spark.createDataFrame([(20_000, 0, 6, 7), (30_000, 0, 90, 90)], "id long, map_id int, x int, y int"))
    found = {r.id: (r.nearest_id, r.distance_sq) for r in nearest_within(points, 5).collect()}
    assert found == {**{i: (0, 0) for i in range(1, 10_000)}, 0: (1, 0), 20_000: (0, 5)}
