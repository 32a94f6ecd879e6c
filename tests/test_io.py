import json

import pytest
from realmstat.sources.snapshots import  table_checksum
from realmstat.sources.tables import read_table
from tests.oracle import spark_rows


def test_checksum_ignores_order_and_sees_changes(spark, root):
    df = read_table(spark, root, "guilds")
    a = table_checksum(df).first()
    b = table_checksum(df.repartition(3).orderBy("name")).first()
    c = table_checksum(df.withColumn("score", df.score + (df.guild_id == 5000000003).cast("int"))).first()
    assert a == b and a.checksum != c.checksum and a.row_count == df.count()


def test_checksum_sees_where_nulls_are(spark):
    kind = "a int, b int, c array<struct<x:int,y:int>>"
    rows = [(5, None, None), (None, 5, None), (5, None, []), (5, None, [(1, None)]), (5, None, [(None, 1)]), (5, None, [None])]
    sums = {table_checksum(spark.createDataFrame([row], kind)).first().checksum for row in rows}
    assert len(sums) == len(rows)


def test_events_must_be_whole_objects_with_full_times(spark):
    from realmstat.sources.events import parse_server_events
    # made-up lines
    good = '{"$type":"SystemNotice","TimestampUtc":"2026-03-01T00:08:49.553046Z","Message":"a \\" b"}'
    lines = [good, f" {good} ", good + " tail", good + good, '{"$type":"SystemNotice","TimestampUtc":2026}', "[1]", "", None]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "server_id int, body string").selectExpr(
        "*", "timestamp'2026-03-01' as received_at")
    events, quarantine = parse_server_events(df)
    assert sorted(r.server_id for r in events.collect()) == [0, 1]
    assert {r.server_id: r.reason for r in quarantine.collect()} == {
        4: "bad_timestamp", **dict.fromkeys((2, 3, 5, 6, 7), "not_a_json_object")}


def test_written_captures_keep_their_names(spark, root, workdir):
    from realmstat.plans import captures
    from realmstat.sources.captures import ingest_capture_lines, read_capture_files
    captures.run_capture_log_export(spark, root, workdir)
    key = ["capture_file", "ts", "to_server", "size", "data"]
    back = ingest_capture_lines(read_capture_files(spark, workdir)).select(*key)
    assert spark_rows(back) == spark_rows(captures.capture_packets(spark, root).select(*key))
