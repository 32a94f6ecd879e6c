"""Table snapshots with a versioned manifest, and guarded restores.

The manifest holds, per table, its schema as JSON (column order kept), the
row count and an order-independent checksum: two independent 64-bit hash
sums over all rows.  Any changed value changes a row hash and therefore the
sums (up to hash collisions); row order and partitioning do not.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


class SnapshotMismatch(RuntimeError):
    """A restore was refused or failed verification."""


def _with_nulls(value: Column, kind: DataType) -> Column:
    """``value`` with a null flag at every level, as hashes pass over nulls."""
    parts = [value.isNull()]
    if isinstance(kind, StructType):
        parts += [_with_nulls(value.getField(f.name), f.dataType) for f in kind.fields]
    elif isinstance(kind, ArrayType):
        parts += [F.size(value), F.transform(value, lambda v: _with_nulls(v, kind.elementType))]
    elif isinstance(kind, MapType):
        entries = StructType().add("key", kind.keyType).add("value", kind.valueType)
        parts.append(_with_nulls(F.map_entries(value), ArrayType(entries)))
    else:
        parts.append(value)
    return F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)])


def table_checksum(df: DataFrame) -> DataFrame:
    """One row: row_count and checksum of ``df``, computed with a partial aggregate."""
    cols = [_with_nulls(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *cols).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("_a"), F.sum(h2).alias("_b"))
    mod = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    a = F.pmod(F.coalesce("_a", zero), mod).cast("string")
    b = F.pmod(F.coalesce("_b", zero), mod).cast("string")
    return agg.select(F.col("row_count").cast("bigint"), F.concat_ws("-", a, b).alias("checksum"))


def manifest(tables: Mapping[str, DataFrame], version: str) -> DataFrame:
    """Manifest rows (table_name, schema_json, row_count, checksum, version)."""
    parts = []
    for name, df in tables.items():
        parts.append(table_checksum(df).select(
            F.lit(name).alias("table_name"), F.lit(df.schema.json()).alias("schema_json"),
            "row_count", "checksum", F.lit(version).alias("version")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_tables(tables: Mapping[str, DataFrame], path: str, version: str) -> DataFrame:
    """Write every table in full under ``path`` and then the manifest; returns the manifest."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    man = manifest(tables, version)
    man.coalesce(1).write.mode("overwrite").json(f"{path}/_manifest")
    return spark.read.schema("table_name string, schema_json string, row_count bigint, checksum string, "
                             "version string").json(f"{path}/_manifest")


def restore_tables(spark: SparkSession, path: str, version: str,
                   schemas: Mapping[str, str]) -> dict[str, DataFrame]:
    """Reload a snapshot after checking version, schemas, counts and checksums.

    ``schemas`` maps table name to the expected schema JSON.  A different
    version or schema refuses the restore before anything is read; a count or
    checksum mismatch fails it.  Returns the verified tables.
    """
    man = {r.table_name: r for r in spark.read.schema(
        "table_name string, schema_json string, row_count bigint, checksum string, version string"
    ).json(f"{path}/_manifest").collect()}
    for name, expected in schemas.items():
        entry = man.get(name)
        if entry is None:
            raise SnapshotMismatch(f"table {name} is not in the snapshot")
        if entry.version != version:
            raise SnapshotMismatch(f"snapshot version {entry.version} != expected {version}")
        if json.loads(entry.schema_json) != json.loads(expected):
            raise SnapshotMismatch(f"schema of {name} differs from the expected one")
    restored = {}
    for name in schemas:
        df = spark.read.parquet(f"{path}/{name}")
        check = table_checksum(df).first()
        entry = man[name]
        if check.row_count != entry.row_count or check.checksum != entry.checksum:
            raise SnapshotMismatch(f"table {name} does not match its manifest")
        restored[name] = df
    return restored
