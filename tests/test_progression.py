import pandas as pd
import pytest

from realmstat.operators.allocation import apportion
from realmstat.plans import progression
from tests.conftest import data_dir
from tests.oracle import assert_matches


def test_apportion_goldens(spark):
    rows = [(1, 1, 1000, 800), (1, 2, 1000, 200), (2, 1, 8, 0), (2, 2, 8, 1),
            (3, 1, 10, 1), (3, 2, 10, 1), (3, 3, 10, 1), (4, 1, 52, 9), (4, 2, 52, 9), (4, 3, 52, 9),
            (5, 1, 7, 0), (5, 2, 7, 0), (5, 3, 7, -4)]
    df = spark.createDataFrame(rows, "g int, o int, amount long, weight long")
    got = {}
    for r in apportion(df, ["g"], "amount", "weight", ["o"]).collect():
        got.setdefault(r.g, {})[r.o] = r.share
    assert got[1] == {1: 800, 2: 200}
    assert got[2] == {1: 0, 2: 8}
    assert sum(got[3].values()) == 10
    assert sum(got[4].values()) == 52 and max(got[4].values()) - min(got[4].values()) <= 1
    assert got[5] == {1: 3, 2: 2, 3: 2}


def test_reset_tiers_sum_and_saturate(spark, root):
    tiers = [(1, 100), (3, 2_000_000_000)]
    got = {r.character_id: (r.points_for_reset, r.total_points)
           for r in progression.reset_progression(spark, root, point_tiers=tiers).collect()}
    chars = pd.read_parquet(f"{root}/characters.parquet")
    for r in chars[chars.level >= 400].itertuples():
        n = r.reset_count + 1
        pts = [100 if k < 3 else 2_000_000_000 for k in range(1, n + 1)]
        assert got[r.character_id] == (pts[-1], min(sum(pts), 2147483647))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_level_progression_matches_loop(spark, scale):
    root = data_dir(scale)
    got = {r.action_id: (r.applied, r.experience, r.level)
           for r in progression.level_progression(spark, root).collect()}
    acts = pd.read_parquet(f"{root}/player_actions.parquet").drop_duplicates("action_id")
    acts = acts[acts.kind == "exp_gain"].sort_values(["character_id", "ts", "action_id"])
    chars = pd.read_parquet(f"{root}/characters.parquet").set_index("character_id")
    t = [0] + [progression.level_threshold(L) for L in range(1, 402)]
    for cid, g in acts.groupby("character_id"):
        level, exp = (int(chars.at[cid, "level"]), int(chars.at[cid, "experience"])) \
            if cid in chars.index else (1, 0)
        for r in g.itertuples():
            gain = 0 if pd.isna(r.value) else int(r.value)
            before = exp
            while level < 400:
                gap = t[level + 1] - exp
                if gain > gap:
                    exp, level, gain = exp + gap, level + 1, gain - gap
                    if gain <= 0:
                        break
                else:
                    exp += gain
                    break
            assert got[r.action_id] == (exp - before, exp, level)
    assert len(got) == len(acts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coin_ledger_matches_loop(spark, scale):
    root = data_dir(scale)
    got = {(r.account_id, r.coin_type): (r.opening, r.closing, r.applied_count)
           for r in progression.coin_grant_ingest(spark, root).collect()}
    status = {r.grant_id: r.status for r in progression.grant_request_classification(spark, root).collect()}
    acc = pd.read_parquet(f"{root}/accounts.parquet")
    grants = pd.read_parquet(f"{root}/coin_grants.parquet").sort_values(["created_at", "grant_id"])
    bal = {}
    for r in acc.itertuples():
        for c in progression.COIN_TYPES:
            bal[(r.account_id, c)] = [int(getattr(r, c))] * 2 + [0]
    for r in grants.itertuples():
        if status[r.grant_id] == "created" and pd.isna(r.applied_at):
            b = bal[(r.account_id, r.coin_type)]
            b[1] = min(2147483647, max(0, b[1] + int(r.amount)))
            b[2] += 1
    assert got == {k: tuple(v) for k, v in bal.items()}


def test_coin_ingest_rerun_applies_nothing_twice(spark, small_root, workdir):
    first = {(r.account_id, r.coin_type): r.closing
             for r in progression.run_coin_grant_ingest(spark, small_root, workdir).collect()}
    second = progression.run_coin_grant_ingest(spark, small_root, workdir).collect()
    assert all(r.applied_count == 0 for r in second)
    assert {(r.account_id, r.coin_type): r.closing for r in second} == first


def test_ledger_chunks_span_arrow_batches(spark):
    # made-up grants: one account with more grants than an Arrow batch holds, over several days
    import datetime as dt
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        openings = spark.createDataFrame([(1, "wcoin_c", 5)], "account_id long, coin_type string, opening long")
        amounts = [(-3 if i % 4 == 0 else 2) * (i % 9 + 1) for i in range(60)]
        rows = [(1, "wcoin_c", i, dt.datetime(2026, 3, 1 + i // 20, 1, i), a) for i, a in enumerate(amounts)]
        pending = spark.createDataFrame(rows, "account_id long, coin_type string, grant_id long, "
                                              "created_at timestamp, amount long")
        got = progression.apply_pending_grants(openings, pending).first()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    bal = 5
    for a in amounts:
        bal = min(2147483647, max(0, bal + a))
    assert (got.closing, got.applied_count) == (bal, 60)


def test_closed_form_levels_equal_fold_on_edge_cases(spark):
    # made-up gains around thresholds, negative gains, the level cap and dirty start states
    import datetime as dt
    T = progression.level_threshold
    starts = {1: (1, 0), 2: (398, T(398)), 3: (50, T(50) - 10), 4: (400, 5), 5: (10, T(30)), 6: (399, T(400))}
    seqs = {1: [T(2), 1, -50, T(5), 0, 7], 2: [T(399) - T(398), 1, T(400), 5, -3],
            3: [5, 20, -100, T(52) - T(50) + 90], 4: [10, 20], 5: [-10, 3, 1000], 6: [0, 1, 2]}
    rows = []
    aid = 0
    for cid, gains in seqs.items():
        for i, gain in enumerate(gains):
            aid += 1
            rows.append((aid, cid, dt.datetime(2026, 3, 1 + i % 3, i), gain, *starts[cid]))
    df = spark.createDataFrame(rows, "action_id long, character_id long, ts timestamp, g long, "
                                     "start_level int, start_experience long")
    fast = sorted(map(tuple, progression.apply_gains(df).collect()), key=repr)
    slow = sorted(map(tuple, progression._fold_gains(df).collect()), key=repr)
    assert fast == slow


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coin_ledger_matches_recursive_sql(spark, scale):
    root = data_dir(scale)
    assert_matches(progression.coin_grant_ingest(spark, root), progression.COIN_GRANT_INGEST_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_level_progression_matches_recursive_sql(spark, scale):
    root = data_dir(scale)
    assert_matches(progression.level_progression(spark, root), progression.LEVEL_PROGRESSION_SQL, root)
