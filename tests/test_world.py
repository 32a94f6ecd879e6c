import datetime as dt

import pytest

import numpy as np
import pyarrow.parquet as pq

from realmstat.plans import world
from tests.conftest import data_dir


def test_terrain_cells_match_numpy_decode(spark):
    root = data_dir("sf0.01")
    got = {(r.map_id, r.x, r.y): (r.value, r.walkable, r.safezone)
           for r in world.terrain_cells(spark, root).collect()}
    table = pq.read_table(f"{root}/map_terrain.parquet").to_pylist()
    n = 0
    for row in table:
        cells = np.frombuffer(row["data"][3:3 + 65536], dtype=np.uint8)
        for i in range(0, len(cells), 997):
            v = int(cells[i])
            assert got[(row["map_id"], i % 256, i // 256)] == (v, v <= 1, v == 1)
        n += len(cells)
    assert len(got) == n


def test_short_terrain_file_gives_only_its_cells(spark):
    # made-up terrain: 3 header bytes and 5 cells
    df = spark.createDataFrame([(9, "t", "t", bytes([0, 0, 0, 0, 1, 2, 255, 1]))],
                               "map_id int, file_name string, name string, data binary")
    rows = sorted((r.x, r.y, r.value, r.walkable, r.safezone)
                  for r in world.decode_terrain(df).collect())
    assert rows == [(0, 0, 0, True, False), (1, 0, 1, True, True), (2, 0, 2, False, False),
                    (3, 0, 255, False, False), (4, 0, 1, True, True)]


def test_weekly_phase_wraps_to_last_week(spark):
    schedule = [("a", dt.timedelta(days=1)), ("b", dt.timedelta(days=3))]
    # 2026-03-01 is a Sunday
    times = [dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 4, 1),
             dt.datetime(2026, 3, 7, 23)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [(r.phase, r.phase_start) for r in world.tag_weekly_phase(df, "ts", schedule)
           .orderBy("ts").collect()]
    assert got == [("b", dt.datetime(2026, 2, 25)), ("a", dt.datetime(2026, 3, 2)),
                   ("b", dt.datetime(2026, 3, 4)), ("b", dt.datetime(2026, 3, 4))]


def _bfs(grid, sx, sy, r, neighbours, allow_safe):
    from collections import deque

    def ok(x, y):
        v = grid[y * 256 + x]
        return v <= 1 and (allow_safe or v != 1)
    dist = {(sx, sy): (0, None)}
    if not ok(sx, sy):
        return dist
    offs = [(1, 0), (-1, 0), (0, 1), (0, -1)] + ([(1, 1), (1, -1), (-1, 1), (-1, -1)] if neighbours == 8 else [])
    q = deque([(sx, sy)])
    while q:
        x, y = q.popleft()
        c, _ = dist[(x, y)]
        for dx, dy in offs:
            nx, ny = x + dx, y + dy
            if 0 <= nx < 256 and 0 <= ny < 256 and max(abs(nx - sx), abs(ny - sy)) <= r \
                    and (nx, ny) not in dist and ok(nx, ny):
                dist[(nx, ny)] = (c + 1, None)
                q.append((nx, ny))
    return dist


@pytest.mark.parametrize("neighbours,allow", [(8, False), (4, True)])
def test_route_table_matches_bfs(spark, neighbours, allow):
    root = data_dir("sf0.01")
    sources = [(0, 120, 120), (2, 200, 40), (5, 10, 10)]
    got = world.route_table(spark, root, sources, 6, neighbours, allow).collect()
    maps = {r["map_id"]: np.frombuffer(r["data"][3:], dtype=np.uint8)
            for r in pq.read_table(f"{root}/map_terrain.parquet").to_pylist()}
    by_source = {}
    for r in got:
        by_source.setdefault((r.map_id, r.source_x, r.source_y), {})[(r.x, r.y)] = (r.cost, r.next_x, r.next_y)
    for m, sx, sy in sources:
        want = _bfs(maps[m], sx, sy, 6, neighbours, allow)
        have = by_source[(m, sx, sy)]
        assert {k: v[0] for k, v in have.items()} == {k: v[0] for k, v in want.items()}
        for (x, y), (cost, nx, ny) in have.items():
            if cost == 0:
                assert nx is None
            else:
                assert max(abs(nx - sx), abs(ny - sy)) == 1 and (cost == 1 or
                       _bfs(maps[m], nx, ny, 12, neighbours, allow).get((x, y), (None,))[0] is not None)
                assert have[(nx, ny)][0] == 1
