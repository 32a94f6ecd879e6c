"""Streaming ingest of the player action log into a clean, event-time fact table.

Each micro-batch drops repeated deliveries within itself and against what is
already written.  Copies of an action are identical, so they share ``ts`` and
therefore ``event_date``: the check against the table only reads the date
partitions the batch touches.  Replaying a batch writes nothing twice, so a
stop and restart from the checkpoint loses and duplicates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.sources.tables import SCHEMAS, stream_table
from realmstat.streaming.runner import path_exists, run_foreach_batch

ACTION_KINDS = ("move", "attack", "hit", "kill", "heartbeat", "exp_gain", "money_pickup", "skill_combo")


def with_validation(actions: DataFrame) -> DataFrame:
    """Add event_date and a reason column (null for valid rows)."""
    reason = (F.when(~F.col("kind").isin(*ACTION_KINDS) | F.col("kind").isNull(), "unknown_kind")
              .when((F.col("x") < 0) | (F.col("x") > 255) | (F.col("y") < 0) | (F.col("y") > 255),
                    "position_out_of_range")
              .when(F.col("ingested_at") < F.col("ts"), "ingested_before_event"))
    return actions.withColumn("event_date", F.to_date("ts")).withColumn("reason", reason)


def clean_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch form: (valid rows once per action_id, quarantined rows once per action_id)."""
    checked = with_validation(actions.dropDuplicates(["action_id"]))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    return valid, checked.filter(F.col("reason").isNotNull())


def _append_new(spark: SparkSession, rows: DataFrame, path: str) -> None:
    dates = [r[0] for r in rows.select("event_date").distinct().collect()]
    if not dates:
        return
    if path_exists(spark, path):
        existing = (spark.read.parquet(path).filter(F.col("event_date").isin(dates))
                    .select("action_id").distinct())
        rows = rows.join(existing, "action_id", "left_anti")
    rows.write.mode("append").partitionBy("event_date").parquet(path)


def ingest_action_stream(spark: SparkSession, source_root: str, fact_path: str,
                         quarantine_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Run the action-log stream until the available input is consumed."""
    stream = stream_table(spark, source_root, "player_actions", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_validation(batch.dropDuplicates(["action_id"])).persist()
        try:
            _append_new(spark, checked.filter(F.col("reason").isNull()).drop("reason"), fact_path)
            _append_new(spark, checked.filter(F.col("reason").isNotNull()), quarantine_path)
        finally:
            checked.unpersist()

    run_foreach_batch(stream, handle, checkpoint, name=None)


FACT_COLUMNS = [c.strip().split(" ")[0] for c in SCHEMAS["player_actions"].split(",")] + ["event_date"]
