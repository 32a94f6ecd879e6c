"""Streaming ingest of raw server-event lines into typed events and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.sources.events import EVENT_COLUMNS, _classified, _typed
from realmstat.sources.tables import stream_table
from realmstat.streaming.runner import path_exists, run_foreach_batch


def stream_server_events(spark: SparkSession, source_root: str, events_path: str, quarantine_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Parse server-event lines per micro-batch; repeated lines are written once.

    Each batch merges its repeated lines, drops lines already written (by
    server and body hash, compared within the touched event-type partitions
    only) and appends typed events partitioned by event_type.  A line's
    earliest copy wins when copies arrive in receive order; a replayed
    batch writes nothing twice.
    """
    stream = stream_table(spark, source_root, "server_events", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = (batch.groupBy("server_id", "body").agg(F.min("received_at").alias("received_at"))
                 .withColumn("line_hash", F.sha2("body", 256)))
        classified = _classified(lines).persist()
        accepted = classified.filter(F.col("_reason").isNull())
        out = _typed(accepted, keep=("line_hash",))
        types = [r[0] for r in out.select("event_type").distinct().collect()]
        if types:
            if path_exists(spark, events_path):
                seen = (spark.read.parquet(events_path).filter(F.col("event_type").isin(types))
                        .select("server_id", "line_hash").distinct())
                out = out.join(seen, ["server_id", "line_hash"], "left_anti")
            out.write.mode("append").partitionBy("event_type").parquet(events_path)
        bad = classified.filter(F.col("_reason").isNotNull()).select(
            "received_at", "server_id", "body", "line_hash", F.col("_reason").alias("reason"))
        if path_exists(spark, quarantine_path):
            bad = bad.join(spark.read.parquet(quarantine_path).select("server_id", "line_hash"),
                           ["server_id", "line_hash"], "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
        classified.unpersist()

    run_foreach_batch(stream, handle, checkpoint)


def read_stream_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).select(*EVENT_COLUMNS)
