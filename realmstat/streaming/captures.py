"""Streaming one-minute traffic windows over capture lines.

Each micro-batch parses the packets whose capture start is known (from this
batch or an earlier one), totals them per (capture, direction, minute) and
writes those partial totals under its batch id, replacing any earlier
attempt of the same batch.  Lines whose start line has not arrived yet wait
under their batch id too, so a repeated batch finds what its first attempt found.  The window totals are the sum of all batch partials, so
they equal the batch result whatever the micro-batch boundaries.  At the end of the input, ``close_traffic_windows``
writes them as a table with one row per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.sources.captures import capture_starts, parse_packet_lines
from realmstat.sources.store import replace_table
from realmstat.sources.tables import stream_table
from realmstat.streaming.runner import path_exists, run_foreach_batch


def window_totals(packets: DataFrame) -> DataFrame:
    """Packets and bytes per capture, direction and one-minute window (aligned to UTC minutes)."""
    w = F.window("ts", "1 minute")
    return packets.groupBy("capture_file", "to_server", w.alias("_w")).agg(
        F.count(F.lit(1)).alias("packets"), F.sum("size").cast("bigint").alias("bytes")).select(
        "capture_file", "to_server", F.col("_w.start").alias("window_start"),
        F.col("packets").cast("bigint"), "bytes")


def stream_traffic_windows(spark: SparkSession, source_root: str, state_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the capture stream, writing per-batch partial window totals under ``state_path``."""
    stream = stream_table(spark, source_root, "capture_lines", max_files_per_trigger)
    starts_path = f"{state_path}/starts"
    pending_path = f"{state_path}/pending"
    partials_path = f"{state_path}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch
        before = f"{pending_path}/batch={batch_id - 1}"
        if path_exists(spark, before):
            lines = lines.unionByName(spark.read.schema(batch.schema).parquet(before))
        lines = lines.persist()
        new_starts = capture_starts(batch).select("capture_file", "start_ticks")
        new_starts.write.mode("overwrite").parquet(f"{starts_path}/batch={batch_id}")
        starts = spark.read.parquet(starts_path).select("capture_file", "start_ticks")
        packets = parse_packet_lines(lines)
        timed = packets.join(starts, "capture_file", "inner").select(
            "capture_file", "to_server", "size",
            F.timestamp_micros(F.expr("(start_ticks + ticks) div 10")).alias("ts"))
        window_totals(timed).write.mode("overwrite").parquet(f"{partials_path}/batch={batch_id}")
        waiting = lines.filter(F.col("line_no") > 1).join(starts.select("capture_file"),
                                                          "capture_file", "left_anti")
        waiting.write.mode("overwrite").parquet(f"{pending_path}/batch={batch_id}")
        lines.unpersist()

    run_foreach_batch(stream, handle, checkpoint)


def read_traffic_windows(spark: SparkSession, state_path: str) -> DataFrame:
    """Current window totals: the sum of every batch's partial totals."""
    partials_path = f"{state_path}/partials"
    if not path_exists(spark, partials_path):
        return spark.createDataFrame([], "capture_file string, to_server boolean, "
                                         "window_start timestamp, packets bigint, bytes bigint")
    parts = spark.read.parquet(partials_path)
    return parts.groupBy("capture_file", "to_server", "window_start").agg(
        F.sum("packets").cast("bigint").alias("packets"), F.sum("bytes").cast("bigint").alias("bytes"))


def close_traffic_windows(spark: SparkSession, state_path: str, table_path: str) -> None:
    """Write every window, the last ones included, as one row of the next version of a table."""
    replace_table(read_traffic_windows(spark, state_path), table_path)
