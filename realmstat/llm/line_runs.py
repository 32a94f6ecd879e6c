"""Repeated runs of lines, found by winnowing over line hashes.

A run is the shortest stretch of whole lines, from any line on or up to any line, that holds ``min_chars``
characters. The least line hash of each run is its fingerprint, so two equal runs always share one. Runs whose fingerprint occurs once are
done. The others are compared whole, and every occurrence after the first is deleted; overlapping runs add up to
the full length of a repeated passage. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CHARS = 100


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text_key, deleted``: for each text with later repeated runs, the places of their lines.

    Blanks around a line do not count, and blank lines only go with the run around them. The first occurrence is
    the one in the document with the least id, then text hash, then place. Null texts have no lines. Rows that
    repeat both id and text count as one.
    """
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                        F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
            .select("doc_id", "text_key", "row", F.posexplode(_lines(F.col("text"))).alias("line", "content"))
            .select("doc_id", "text_key", "row", "line", F.trim("content").alias("content"))
            .where(F.length("content") > 0)
            .select("doc_id", "text_key", "row", "line", F.xxhash64("content").alias("hash"),
                    F.length("content").cast("bigint").alias("size")))
    in_order = Window.partitionBy("row").orderBy("line")
    # runs that begin at a line reach ahead, runs that end at it reach back; together they cover a passage to both ends
    ahead = Window.partitionBy("row").orderBy("before").rangeBetween(Window.currentRow, min_chars - 1)
    back = Window.partitionBy("row").orderBy("after").rangeBetween(1 - min_chars, Window.currentRow)
    runs = (rows.withColumn("after", F.sum("size").over(in_order)).withColumn("before", F.col("after") - F.col("size"))
            .select("doc_id", "text_key", *(F.struct(
                F.sum("size").over(w).alias("chars"), F.min("hash").over(w).alias("print"), F.min("line").over(w).alias("line"),
                F.max("line").over(w).alias("last"), F.xxhash64(F.collect_list("hash").over(w)).alias("run")).alias(name)
                for name, w in (("ahead", ahead), ("back", back))))
            .select("doc_id", "text_key", F.explode(F.array("ahead", "back")).alias("r"))
            .select("doc_id", "text_key", "r.*").where(F.col("chars") >= min_chars)
            .select("print", "run", F.struct("doc_id", "text_key", "line").alias("place"), "last"))
    shared = runs.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    candidates = runs.join(shared, "print", "left_semi")
    first = (candidates.groupBy("run").agg(F.min("place").alias("first"), F.max("place").alias("final"))
             .where(~F.col("first").eqNullSafe(F.col("final"))).select("run", "first"))
    later = candidates.join(first, "run").where(~F.col("place").eqNullSafe(F.col("first")))
    return (later.select("place.doc_id", "place.text_key", F.explode(F.sequence("place.line", "last")).alias("line"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("deleted")))


def without_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                           count: str | None = None) -> DataFrame:
    """``docs`` with later repeated runs of lines deleted from ``text``; all rows and other columns stay.

    ``count`` names a new column with the number of deleted lines. A text whose lines are all repeated becomes
    empty; a null text stays null. See :func:`repeated_lines`.
    """
    found = repeated_lines(docs, doc_id=doc_id, text=text, min_chars=min_chars).select(
        F.col("doc_id").alias("_run_id"), F.col("text_key").alias("_run_key"), F.col("deleted").alias("_deleted"))
    joined = docs.join(found, docs[doc_id].eqNullSafe(found["_run_id"]) & (F.xxhash64(docs[text]) == found["_run_key"]), "left")
    # the one-element array holds the split text, so that it is split once and not for every line
    rest = F.transform(F.array(_lines(docs[text])), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found["_deleted"]), lambda i: F.get(lines, i)), "\n"))[0]
    columns = [F.when(found["_deleted"].isNull(), docs[c]).otherwise(rest).alias(c) if c == text else docs[c] for c in docs.columns]
    if count:
        columns.append(F.coalesce(F.size(found["_deleted"]), F.lit(0)).alias(count))
    return joined.select(*columns)
