"""Streams equal their batch forms across micro-batches and a restart."""

import os

import pyarrow.parquet as pq

from realmstat.plans import captures
from realmstat.streaming.actions import clean_actions
from realmstat.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import spark_rows


def split_table(root, name, folder, parts, order):
    table = pq.read_table(f"{root}/{name}.parquet").sort_by([(order, "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def write(paths):
    for path, chunk in paths:
        pq.write_table(chunk, path)


import pytest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_action_stream_equals_batch_and_survives_restart(spark, workdir, scale):
    root = data_dir(scale)
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    chunks = split_table(root, "player_actions", src, 4, "ingested_at")
    write(chunks[:2])
    out = os.path.join(workdir, "out")
    from realmstat.streaming.actions import ingest_action_stream
    args = (f"{out}/facts", f"{out}/quarantine", f"{out}/ckpt")
    ingest_action_stream(spark, src, *args, max_files_per_trigger=1)
    write(chunks[2:])
    ingest_action_stream(spark, src, *args, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/facts")
    valid, bad = clean_actions(read_table(spark, root, "player_actions"))
    assert spark_rows(got.select(*valid.columns)) == spark_rows(valid)
    if os.path.exists(f"{out}/quarantine"):
        quarantined = spark.read.parquet(f"{out}/quarantine").select(*bad.columns)
    else:
        quarantined = bad.limit(0)
    assert spark_rows(quarantined) == spark_rows(bad)
    ids = got.select("action_id").union(quarantined.select("action_id"))
    assert ids.count() == ids.distinct().count() == read_table(spark, root, "player_actions") \
        .select("action_id").distinct().count()


def test_server_event_stream_equals_batch(spark, workdir):
    from realmstat.plans.events import server_event_ingest
    from realmstat.streaming.events import read_stream_events, stream_server_events
    root = data_dir("odd")
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    write(split_table(root, "server_events", src, 4, "received_at"))
    out = os.path.join(workdir, "out")
    stream_server_events(spark, src, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt", max_files_per_trigger=1)
    got = read_stream_events(spark, f"{out}/events")
    assert spark_rows(got) == spark_rows(server_event_ingest(spark, root))
