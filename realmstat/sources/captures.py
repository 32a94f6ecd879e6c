"""Packet-capture text logs: parse them to packets and write them back.

A capture file starts with its start time (ISO-8601 with offset); each later
line is ``ticks;True|False;size;HEX BYTES[;more]``, ticks being 100 ns steps
since the start.  Malformed, short and wrong-length lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PACKET_COLUMNS = ["capture_file", "line_no", "ts", "to_server", "size", "data"]

_HEX_BYTE = "^[0-9A-Fa-f]{1,2}$"
# Date, time of day and offset.
_START = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\s*(Z|[+-]\d{2}:?\d{2})\s*$"


def capture_starts(lines: DataFrame) -> DataFrame:
    """Start of each capture: (capture_file, started_at, start_ticks).

    ``start_ticks`` counts 100 ns steps since the epoch.  Spark timestamps hold
    microseconds, so the seventh fraction digit is read from the text to keep
    tick arithmetic exact.
    """
    first = lines.filter(F.col("line_no") == 1)
    start = F.when(F.col("line").rlike(_START), F.expr("try_cast(trim(line) as timestamp)"))
    digit7 = F.regexp_extract(F.col("line"), r"[T ]\d{2}:\d{2}:\d{2}\.\d{6}(\d)", 1)
    tenth = F.when(digit7 == "", F.lit(0)).otherwise(digit7.cast("int"))
    return (first.withColumn("_start", start)
            .filter(F.col("_start").isNotNull())
            .select("capture_file",
                    F.col("_start").alias("started_at"),
                    (F.unix_micros("_start") * 10 + tenth).alias("start_ticks")))


def parse_packet_lines(lines: DataFrame) -> DataFrame:
    """Packet lines without the start time: capture_file, line_no, ticks, to_server, size, data."""
    body = lines.filter(F.col("line_no") > 1)
    fields = F.split(F.col("line"), ";")
    hex_bytes = F.split(F.get(fields, 3), " ")
    parsed = body.select(
        "capture_file", "line_no",
        F.size(fields).alias("_n"),
        F.expr("try_cast(get(split(line, ';'), 0) as bigint)").alias("ticks"),
        F.lower(F.get(fields, 1)).alias("_dir"),
        F.expr("try_cast(get(split(line, ';'), 2) as int)").alias("size"),
        hex_bytes.alias("_bytes"),
    )
    valid = (
        (F.col("_n") >= 4)
        & F.col("ticks").isNotNull()
        & F.col("_dir").isin("true", "false")
        & F.col("size").isNotNull() & (F.col("size") >= 3)
        & (F.size("_bytes") == F.col("size"))
        & F.forall("_bytes", lambda b: b.rlike(_HEX_BYTE))
    )
    return parsed.filter(valid).select(
        "capture_file", "line_no", "ticks",
        (F.col("_dir") == "true").alias("to_server"),
        "size",
        F.unhex(F.array_join(F.transform("_bytes", lambda b: F.lpad(b, 2, "0")), "")).alias("data"),
    )


def ingest_capture_lines(lines: DataFrame) -> DataFrame:
    """One row per valid packet with its absolute timestamp (truncated to microseconds).

    A file whose first line is not a time gives no rows.
    """
    packets = parse_packet_lines(lines)
    starts = capture_starts(lines)
    joined = packets.join(starts, "capture_file", "inner")
    ts_micros = F.expr("(start_ticks + ticks) div 10")
    return joined.select(
        "capture_file", "line_no",
        F.timestamp_micros(ts_micros).alias("ts"),
        "to_server", "size", "data")


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Read capture text files into (capture_file, line_no, line).

    Line numbers come from the position of each line in its file, so a whole
    file must be read by one task: files are not split.  Files written by
    :func:`write_capture_files` come back under their capture's name, others
    are named by their path.
    """
    raw = spark.read.text(path, wholetext=True)
    if "capture_file" in raw.columns:  # the folder names hold it; a schema keeps them from being read as numbers
        raw = spark.read.schema("value string, capture_file string").text(path, wholetext=True)
    else:
        raw = raw.select(F.col("_metadata.file_path").alias("capture_file"), "value")
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    return raw.select("capture_file", F.posexplode(lines).alias("pos", "line")).select(
        "capture_file", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"))


def write_packets(packets: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write parsed packets as Parquet, partitioned by capture file."""
    (packets.repartition("capture_file")
     .write.mode(mode).partitionBy("capture_file").parquet(path))


def read_packets(spark: SparkSession, path: str) -> DataFrame:
    """Packets written by :func:`write_packets`; capture names stay text, whatever they look like."""
    schema = "line_no int, ts timestamp, to_server boolean, size int, data binary, capture_file string"
    return spark.read.schema(schema).parquet(path).select("capture_file", "line_no", "ts", "to_server", "size", "data")


def format_capture_lines(packets: DataFrame, starts: DataFrame) -> DataFrame:
    """Render packets back into capture text lines, in the capture format.

    ``starts`` holds (capture_file, started_at).  Line 1 is the start time in
    UTC; packets follow in ts then original line order, ticks counted from the
    start in 100 ns steps.
    """
    header = starts.select(
        "capture_file", F.lit(0).cast("bigint").alias("_ts"), F.lit(0).alias("_line"),
        F.date_format("started_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("line"))
    hex_text = F.regexp_replace(F.hex("data"), "(..)(?=.)", "$1 ")
    body = packets.join(starts.select("capture_file", "started_at"), "capture_file").select(
        "capture_file", F.unix_micros("ts").alias("_ts"), F.col("line_no").alias("_line"),
        F.concat_ws(";",
                    ((F.unix_micros("ts") - F.unix_micros("started_at")) * 10).cast("string"),
                    F.when(F.col("to_server"), "True").otherwise("False"),
                    F.col("size").cast("string"),
                    hex_text).alias("line"))
    tagged = header.withColumn("_h", F.lit(0)).unionByName(body.withColumn("_h", F.lit(1)))
    w = Window.partitionBy("capture_file").orderBy("_h", "_ts", "_line")
    return tagged.select("capture_file", F.row_number().over(w).cast("int").alias("line_no"), "line")


def write_capture_files(lines: DataFrame, path: str) -> None:
    """Write one text file per capture, lines in order."""
    (lines.repartition("capture_file").sortWithinPartitions("capture_file", "line_no")
     .select("capture_file", "line")
     .write.mode("overwrite").partitionBy("capture_file").text(path))
