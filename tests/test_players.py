"""Jobs about players: clusters, daily activity, the online view, master levels and erasure."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from realmstat.plans import erasure, players, progression
from tests.conftest import data_dir
from tests.oracle import assert_matches, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (players.linked_account_clusters, players.LINKED_ACCOUNT_CLUSTERS_SQL),
    (players.daily_player_activity, players.DAILY_PLAYER_ACTIVITY_SQL),
    (players.online_players_by_party, players.ONLINE_PLAYERS_BY_PARTY_SQL),
    (progression.master_level_progression, progression.MASTER_LEVEL_PROGRESSION_SQL)])
def test_equals_reference_sql(spark, scale, job, sql):
    assert_matches(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_busy_address_gives_one_link_a_session(spark):
    # made-up sessions: 2,000 accounts at one address over several days, each overlapping thousands of others
    start = dt.datetime(2026, 3, 1)
    rows = [(i, " 10.0.0.1\t", start + dt.timedelta(minutes=i), start + dt.timedelta(days=2, minutes=i)) for i in range(2000)]
    rows += [(5000, "10.0.0.1", start + dt.timedelta(days=30), None), (5001, "10.0.0.1", start + dt.timedelta(days=30), None), (5002, "10.0.0.2", start, None)]
    links = players.shared_presence(spark.createDataFrame(rows, "account_id long, ip_address string, login_at timestamp, logout_at timestamp"))
    assert links.count() <= len(rows)
    roots = {r.node: r.root for r in players.smallest_reachable(links).collect()}
    assert roots == {**{i: 0 for i in range(2000)}, 5000: 5000, 5001: 5000}


def test_late_actions_change_only_their_days(spark, workdir):
    source, table = f"{workdir}/source", f"{workdir}/table"
    os.makedirs(source)
    log = pq.read_table(f"{data_dir('sf0.001')}/player_actions.parquet").sort_by("ts")
    pq.write_table(pq.read_table(f"{data_dir('sf0.001')}/login_sessions.parquet"), f"{source}/login_sessions.parquet")

    def files() -> dict[str, float]:
        found = [os.path.join(folder, name) for folder, _, names in os.walk(f"{table}/activity") for name in names if name.startswith("part-")]
        return {path: os.path.getmtime(path) for path in found}

    missing = len(log) // 2
    pq.write_table(log.take([i for i in range(len(log)) if i != missing]), f"{source}/player_actions.parquet")
    assert players.refresh_daily_activity(spark, source, table) >= 28
    before = files()
    assert players.refresh_daily_activity(spark, source, table) == 0 and files() == before
    pq.write_table(log, f"{source}/player_actions.parquet")
    assert players.refresh_daily_activity(spark, source, table) == 1
    day = log["ts"][missing].as_py().date()
    assert {path for path in set(files()) ^ set(before)} and all(f"activity_date={day}" in path for path in set(files()) ^ set(before))
    assert_matches(players.daily_player_activity(spark, source, table), players.DAILY_PLAYER_ACTIVITY_SQL, source)


def _erased(root: str, accounts: set[int]) -> dict[str, tuple[list, int, int]]:
    """Cleaned rows of each table, with the numbers of removed and changed rows."""
    tables = {name: pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in erasure.TABLES}
    gone = {c["character_id"] for c in tables["characters"] if c["account_id"] in accounts}
    names = {c["name"] for c in tables["characters"] if c["character_id"] in gone} - {c["name"] for c in tables["characters"] if c["character_id"] not in gone}

    def owned(row: dict) -> bool:
        return row.get("account_id") in accounts or row.get("owner_account_id") in accounts or row.get("character_id") in gone or row.get("owner_character_id") in gone

    captures = {s["capture_file"] for s in tables["login_sessions"] if owned(s)} - {None}
    out = {}
    for name, rows in tables.items():
        kept = [dict(r) for r in rows if not owned(r) and not (name == "capture_lines" and r["capture_file"] in captures)]
        changed = 0
        for row in kept:
            old = dict(row)
            if row.get("master_character_id") in gone:
                row["master_character_id"] = None
            if row.get("target_is_player") and row["target_id"] in gone:
                row["target_id"] = None
            if row.get("member_character_ids"):
                row["member_character_ids"] = [m for m in row["member_character_ids"] if m not in gone]
            if row.get("friends"):
                row["friends"] = [f for f in row["friends"] if f["friend_name"] not in names]
            if row.get("recipient_name") in names:
                row["recipient_name"] = ""
            changed += row != old
        out[name] = kept, len(rows) - len(kept), changed
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure(spark, workdir, scale):
    root = data_dir(scale)
    accounts = pq.read_table(f"{root}/accounts.parquet").column("account_id").to_pylist()[::7]
    expected = _erased(root, set(accounts))
    report = erasure.account_erasure(spark, root, [*accounts, -5], f"{workdir}/clean")
    assert {r.table_name: (r.removed_rows, r.changed_rows) for r in report.collect()} == {name: found[1:] for name, found in expected.items()}
    assert sum(found[2] for found in expected.values()) > 0
    for name, (rows, _, _) in expected.items():
        written = pq.read_table(f"{workdir}/clean/{name}.parquet").cast(pq.read_schema(f"{root}/{name}.parquet"))
        assert sorted(map(repr, written.to_pylist())) == sorted(map(repr, rows)), name
    again = erasure.account_erasure(spark, f"{workdir}/clean", accounts, f"{workdir}/again")
    assert all(r.removed_rows == r.changed_rows == 0 for r in again.collect())


def test_erasing_nobody_changes_nothing(spark, workdir):
    report = erasure.account_erasure(spark, data_dir("sf0.001"), [], f"{workdir}/clean")
    assert {(row[2], row[3]) for row in spark_rows(report)} == {(0, 0)}
