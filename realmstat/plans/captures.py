"""Jobs over packet captures: ingest, export, latest packets, traffic, fields, retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.operators.ranking import bucketed_cumsum, top_n_per_key
from realmstat.session import scratch_path
from realmstat.sources.captures import (capture_starts, format_capture_lines, ingest_capture_lines, read_capture_files,
                                        read_packets, write_capture_files, write_packets)
from realmstat.sources.tables import read_table


def capture_packets(spark: SparkSession, root: str) -> DataFrame:
    """Valid packets of every capture, with absolute timestamps."""
    return ingest_capture_lines(read_table(spark, root, "capture_lines"))


def run_capture_log_ingest(spark: SparkSession, root: str, out_path: str) -> None:
    """Parse the capture lines and write packets partitioned by capture file."""
    write_packets(capture_packets(spark, root), out_path)


def capture_log_ingest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The packets as written, partitioned by capture file: one row per valid packet of the capture lines."""
    path = out_path or scratch_path(spark, "packets")
    run_capture_log_ingest(spark, root, path)
    return read_packets(spark, path)


def rebuilt_capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Capture text lines rebuilt from parsed packets: capture_file, line_no, line."""
    lines = read_table(spark, root, "capture_lines")
    packets = ingest_capture_lines(lines)
    starts = capture_starts(lines).select("capture_file", "started_at")
    return format_capture_lines(packets, starts)


def run_capture_log_export(spark: SparkSession, root: str, out_path: str) -> None:
    """Write one text file per capture, in the capture format."""
    write_capture_files(rebuilt_capture_lines(spark, root), out_path)


def capture_log_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The lines of the text files written for each capture."""
    path = out_path or scratch_path(spark, "captures")
    run_capture_log_export(spark, root, path)
    return read_capture_files(spark, path)


def latest_packets(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The last ``n`` packets of each capture by line order, numbered from the end."""
    packets = capture_packets(spark, root)
    top = top_n_per_key(packets, ["capture_file"], [F.col("line_no").desc()], n, out="from_end")
    return top.select("capture_file", "line_no", "ts", "to_server", "size",
                      F.col("from_end").cast("int"))


def capture_accounts(sessions: DataFrame) -> DataFrame:
    """The account of each capture: the session with the earliest login, then smallest id."""
    named = sessions.filter(F.col("capture_file").isNotNull())
    best = named.groupBy("capture_file").agg(
        F.min(F.struct("login_at", "session_id", "account_id")).alias("_s"))
    return best.select("capture_file", F.col("_s.account_id").alias("account_id"))


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Captures, packets and bytes per account and direction.

    Packets are first totalled per (capture, direction), so the join to
    sessions sees one row per capture and direction, not one per packet.
    """
    packets = capture_packets(spark, root)
    per_capture = packets.groupBy("capture_file", "to_server").agg(
        F.count(F.lit(1)).alias("_packets"), F.sum("size").alias("_bytes"))
    owners = capture_accounts(read_table(spark, root, "login_sessions"))
    joined = per_capture.join(owners, "capture_file", "left")
    return joined.groupBy("account_id", "to_server").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("_packets").cast("bigint").alias("packets"),
        F.sum("_bytes").cast("bigint").alias("bytes"))


# Default field layout: (to_server, packet code, field, offset, kind).
PACKET_LAYOUT: tuple[tuple[bool, int, str, int, str], ...] = (
    (False, 0x63, "object_id", 3, "u16be"), (False, 0x63, "flags", 5, "u8"),
    (False, 0x63, "visible", 5, "bit_0"), (False, 0x5F, "amount", 3, "u32le"),
    (False, 0x5F, "amount_be", 3, "u32be"), (True, 0xAA, "target", 3, "u16le"),
    (True, 0xAA, "skill", 5, "u8"), (True, 0x35, "x", 3, "u8"), (True, 0x35, "y", 4, "u8"),
    (True, 0x35, "running", 5, "bit_7"), (False, 0xE3, "value", 4, "u32le"),
    (True, 0x16, "slot", 3, "u8"), (True, 0x16, "far_field", 200, "u32le"),
)

_WIDTH = {"u8": 1, "u16le": 2, "u16be": 2, "u32le": 4, "u32be": 4}


def _byte_at(offset: F.Column) -> F.Column:
    return F.conv(F.hex(F.substring("data", offset + 1, 1)), 16, 10).cast("bigint")


def extract_packet_fields(packets: DataFrame, layout: DataFrame) -> DataFrame:
    """Long table of fixed-offset fields, driven by a (small, broadcast) layout table."""
    first = _byte_at(F.lit(0))
    header = (F.when(first.isin(0xC1, 0xC3), F.lit(2))
              .when(first.isin(0xC2, 0xC4), F.lit(3)))
    coded = (packets.withColumn("_h", header).filter(F.col("_h").isNotNull())
             .withColumn("code", _byte_at(F.col("_h")).cast("int"))
             .withColumn("_len", F.length("data")))
    joined = coded.join(F.broadcast(layout), ["to_server", "code"], "inner")
    off = F.col("offset")
    kind = F.col("kind")
    b = [_byte_at(off + i) for i in range(4)]
    width = (F.when(kind == "u8", 1).when(kind.isin("u16le", "u16be"), 2)
             .when(kind.isin("u32le", "u32be"), 4).when(kind.startswith("bit_"), 1))
    bit = F.regexp_extract(kind, r"^bit_([0-7])$", 1)
    value = (F.when(kind == "u8", b[0])
             .when(kind == "u16le", b[0] + b[1] * 256)
             .when(kind == "u16be", b[0] * 256 + b[1])
             .when(kind == "u32le", b[0] + b[1] * 256 + b[2] * 65536 + b[3] * 16777216)
             .when(kind == "u32be", b[0] * 16777216 + b[1] * 65536 + b[2] * 256 + b[3])
             .when(bit != "", F.expr(
                 "shiftright(cast(conv(hex(substring(data, offset + 1, 1)), 16, 10) as bigint), "
                 "cast(regexp_extract(kind, '^bit_([0-7])$', 1) as int)) & 1")))
    inside = (off >= 0) & width.isNotNull() & (off + width <= F.col("_len"))
    return joined.filter(inside).select("capture_file", "line_no", "field",
                                        value.cast("bigint").alias("value"))


def packet_field_extract(spark: SparkSession, root: str,
                         layout: Sequence[tuple[bool, int, str, int, str]] = PACKET_LAYOUT) -> DataFrame:
    """Captured packets as (capture_file, line_no, field, value) by the field layout."""
    layout_df = spark.createDataFrame(list(layout),
                                      "to_server boolean, code int, field string, offset int, kind string")
    packets = capture_packets(spark, root).select("capture_file", "line_no", "to_server", "data")
    return extract_packet_fields(packets, layout_df)


RETENTION_AS_OF = dt.datetime(2026, 4, 10)
MAX_AGE = dt.timedelta(days=30)
BUDGET_BYTES = 1000 * 1024 * 1024


def retention_plan(lines: DataFrame, sessions: DataFrame, as_of: dt.datetime,
                   max_age: dt.timedelta = MAX_AGE, budget_bytes: int = BUDGET_BYTES) -> DataFrame:
    """Captures to expire by age, then oldest first until the total fits the budget.

    Running captures never expire but count toward the total.  The budget
    pass needs a running sum in (started_at, capture_file) order; it is summed
    per day bucket and then within each day, so it never runs in one task.
    """
    sizes = lines.groupBy("capture_file").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"))
    starts = capture_starts(lines).select("capture_file", "started_at")
    running = (sessions.filter(F.col("capture_file").isNotNull() & F.col("logout_at").isNull())
               .select("capture_file").distinct().withColumn("_running", F.lit(True)))
    caps = (sizes.join(starts, "capture_file", "left").join(running, "capture_file", "left")
            .withColumn("_running", F.coalesce("_running", F.lit(False))))
    limit = F.lit(as_of - max_age).cast("timestamp")
    caps = caps.withColumn("_aged", ~F.col("_running") & F.col("started_at").isNotNull()
                           & (F.col("started_at") < limit))
    kept_total = caps.filter(~F.col("_aged")).agg(F.sum("size_bytes")).first()[0] or 0
    candidates = caps.filter(~F.col("_aged") & ~F.col("_running")).withColumn(
        "_day", F.to_date("started_at"))
    summed = bucketed_cumsum(
        candidates, [], [F.col("_day").asc_nulls_first()], ["_day"],
        [F.col("started_at").asc_nulls_first(), F.col("capture_file").asc()],
        F.col("size_bytes"), "_before", inclusive=False)
    by_budget = summed.filter(F.lit(kept_total) - F.col("_before") > F.lit(budget_bytes))
    aged = caps.filter("_aged").withColumn("reason", F.lit("age"))
    return (aged.select("capture_file", "size_bytes", "started_at", "reason")
            .unionByName(by_budget.select("capture_file", "size_bytes", "started_at",
                                          F.lit("budget").alias("reason"))))


def capture_retention_plan(spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF,
                           max_age: dt.timedelta = MAX_AGE,
                           budget_bytes: int = BUDGET_BYTES) -> DataFrame:
    """Finished captures to expire (older than 30 days, then over the size budget). Deletes nothing."""
    return retention_plan(read_table(spark, root, "capture_lines"),
                          read_table(spark, root, "login_sessions"), as_of, max_age, budget_bytes)


CAPTURE_PACKETS_SQL = """
with s as (
  select capture_file,
    epoch_us(try_cast(trim(line) as timestamptz)) * 10 + coalesce(try_cast(nullif(
      regexp_extract(line, '[T ]\\d{2}:\\d{2}:\\d{2}\\.\\d{6}(\\d)', 1), '') as bigint), 0) as st
  from capture_lines where line_no = 1 and try_cast(trim(line) as timestamptz) is not null
), p as (
  select capture_file, line_no, string_split(line, ';') as f from capture_lines where line_no > 1
), v as (
  select capture_file, line_no, try_cast(f[1] as bigint) as ticks, lower(f[2]) as d,
    try_cast(f[3] as int) as size, string_split(f[4], ' ') as b, len(f) as n
  from p
)
select v.capture_file, v.line_no, make_timestamp(((s.st + v.ticks) // 10)::bigint) as ts,
  v.d = 'true' as to_server, v.size,
  unhex(array_to_string(list_transform(v.b, lambda x: lpad(x, 2, '0')), '')) as data
from v join s using (capture_file)
where v.n >= 4 and v.ticks is not null and v.d in ('true', 'false') and v.size >= 3
  and len(v.b) = v.size and list_bool_and(list_transform(v.b, lambda x: regexp_full_match(x, '[0-9A-Fa-f]{1,2}')))
"""

LATEST_PACKETS_SQL = f"""
select capture_file, line_no, ts, to_server, size, from_end from (
  select *, row_number() over (partition by capture_file order by line_no desc) as from_end
  from ({CAPTURE_PACKETS_SQL})) where from_end <= 1000
"""

TRAFFIC_SUMMARY_SQL = f"""
with p as ({CAPTURE_PACKETS_SQL}), o as (
  select capture_file, arg_min(account_id, (login_at, session_id)) as account_id
  from login_sessions where capture_file is not null group by capture_file
)
select o.account_id, p.to_server, count(distinct p.capture_file) as sessions,
  count(*) as packets, sum(p.size) as bytes
from p left join o using (capture_file) group by o.account_id, p.to_server
"""


CAPTURE_RETENTION_PLAN_SQL = """
with sizes as (
  select capture_file, sum(strlen(line) + 1) as size_bytes from capture_lines group by capture_file
), starts as (
  select capture_file, try_cast(trim(line) as timestamptz) as started_at from capture_lines where line_no = 1
), running as (
  select distinct capture_file from login_sessions where capture_file is not null and logout_at is null
), c as (
  select s.capture_file, s.size_bytes, st.started_at, r.capture_file is not null as is_running,
    r.capture_file is null and st.started_at is not null
      and st.started_at < timestamptz '2026-04-10 00:00:00+00' - interval 30 day as aged
  from sizes s left join starts st using (capture_file) left join running r using (capture_file)
), kept as (select sum(size_bytes) as total from c where not aged),
cand as (
  select c.*, coalesce(sum(size_bytes) over (order by started_at nulls first, capture_file
      rows between unbounded preceding and 1 preceding), 0) as before
  from c where not aged and not is_running
)
select capture_file, size_bytes, started_at, 'age' as reason from c where aged
union all
select capture_file, size_bytes, started_at, 'budget' from cand, kept
where kept.total - cand.before > 1048576000
"""

PACKET_FIELD_EXTRACT_SQL = f"""
with p as ({CAPTURE_PACKETS_SQL}),
layout as (select * from (values
  (false, 99, 'object_id', 3, 'u16be'), (false, 99, 'flags', 5, 'u8'), (false, 99, 'visible', 5, 'bit_0'),
  (false, 95, 'amount', 3, 'u32le'), (false, 95, 'amount_be', 3, 'u32be'), (true, 170, 'target', 3, 'u16le'),
  (true, 170, 'skill', 5, 'u8'), (true, 53, 'x', 3, 'u8'), (true, 53, 'y', 4, 'u8'),
  (true, 53, 'running', 5, 'bit_7'), (false, 227, 'value', 4, 'u32le'), (true, 22, 'slot', 3, 'u8'),
  (true, 22, 'far_field', 200, 'u32le')) t(to_server, code, field, "offset", kind)),
b as (
  select *, ('0x' || substr(hex(data), 1, 2))::int as b0, octet_length(data) as n, hex(data) as h from p
), c as (
  select *, case when b0 in (193, 195) then 2 when b0 in (194, 196) then 3 end as hl from b
), d as (
  select *, ('0x' || substr(h, hl * 2 + 1, 2))::int as code from c where hl is not null and n > hl
)
select d.capture_file, d.line_no, l.field,
  case l.kind
    when 'u8' then ('0x' || substr(h, l."offset" * 2 + 1, 2))::bigint
    when 'u16le' then ('0x' || substr(h, l."offset" * 2 + 3, 2) || substr(h, l."offset" * 2 + 1, 2))::bigint
    when 'u16be' then ('0x' || substr(h, l."offset" * 2 + 1, 4))::bigint
    when 'u32le' then ('0x' || substr(h, l."offset" * 2 + 7, 2) || substr(h, l."offset" * 2 + 5, 2)
                       || substr(h, l."offset" * 2 + 3, 2) || substr(h, l."offset" * 2 + 1, 2))::bigint
    when 'u32be' then ('0x' || substr(h, l."offset" * 2 + 1, 8))::bigint
    else (('0x' || substr(h, l."offset" * 2 + 1, 2))::bigint >> (substr(l.kind, 5)::int)) & 1
  end as value
from d join layout l on l.to_server = d.to_server and l.code = d.code
where l."offset" + case when l.kind like 'u16%' then 2 when l.kind like 'u32%' then 4 else 1 end <= d.n
"""

TRAFFIC_WINDOWS_SQL = f"""
select capture_file, to_server, time_bucket(interval 1 minute, ts) as window_start,
  count(*) as packets, sum(size) as bytes
from ({CAPTURE_PACKETS_SQL}) group by all
"""


CAPTURE_LOG_EXPORT_SQL = f"""
with p as ({CAPTURE_PACKETS_SQL}),
s as (select capture_file, try_cast(trim(line) as timestamptz) as started_at from capture_lines
      where line_no = 1 and try_cast(trim(line) as timestamptz) is not null),
l as (
  select capture_file, 0 as h, 0::bigint as t, 0 as ln,
    strftime(started_at at time zone 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') as line
  from s
  union all
  select p.capture_file, 1, epoch_us(p.ts), p.line_no,
    ((epoch_us(p.ts) - epoch_us(s.started_at)) * 10)::varchar || ';' || case when p.to_server then 'True' else 'False' end
    || ';' || p.size::varchar || ';' || rtrim(regexp_replace(upper(hex(p.data)), '(..)', '\\1 ', 'g'))
  from p join s using (capture_file)
)
select capture_file, row_number() over (partition by capture_file order by h, t, ln)::int as line_no, line from l
"""
