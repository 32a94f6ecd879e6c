"""Names after a server merge: unique, within their limits, and stable."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from realmstat.plans import server_merge


def _losers(rows: list[tuple], limit: int) -> dict[int, str]:
    """Rows (id, name, since) that can't keep their name."""
    keeper: dict[str, int] = {}
    for i, name, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        if len(name) <= limit:
            keeper.setdefault(name, i)
    return {i: name for i, name, _ in rows if keeper.get(name) != i}


def _check(rows: list[tuple], renamed: dict[int, tuple[str, str]], limit: int) -> None:
    assert {i: old for i, (old, _) in renamed.items()} == _losers(rows, limit)
    names = [renamed[i][1] if i in renamed else name for i, name, _ in rows]
    assert len(set(names)) == len(names) and all(len(name) <= limit for name in names)
    assert all(new and new.startswith(old[:3]) for old, new in renamed.values())


def test_new_names_avoid_names_that_look_like_them(spark):
    # made-up names: many alike, some that equal the numbered form, short and empty ones, and letters outside ASCII
    pick, start = random.Random(6), dt.datetime(2020, 1, 1)
    names = ["abc00000", "abc00001", "abc00003", "abc00004", "abc0000z", "ABC00000", "ab", "a", "", "ab000001", "日本語の名前", "éèê" * 4]
    rows = [(i, pick.choice(names + ["abcdefghij", "abcdef"]), start + dt.timedelta(days=pick.randint(0, 50))) for i in range(300)]
    found = server_merge.new_names(spark.createDataFrame(rows, "id long, name string, since timestamp"), 8).collect()
    assert len(found) == len({r.id for r in found})
    _check(rows, {r.id: (r.old_name, r.new_name) for r in found}, 8)
