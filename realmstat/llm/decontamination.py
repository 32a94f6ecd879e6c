"""Benchmark decontamination by winnowing.

Every run of ``window`` words keeps the least hash of its ``gram``-word sequences as a fingerprint. Texts that
share a run therefore share a fingerprint at the same place in it, so joining the fingerprints finds every
shared run. Each joined pair is then extended word by word, which shows the exact range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx
from realmstat.llm.membership import key_bitmap, may_hold

WINDOW = 10
GRAM = 5

_PRINT = "struct<print:bigint,position:int,size:int,around:array<bigint>>"


def _winnow(grams: np.ndarray, ends: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Places of the grams that are the least of at least one window; ``ends``: each word's end of text."""
    count = window - gram + 1
    places = len(grams) - count + 1
    if places <= 0:
        return np.empty(0, dtype=np.int64)
    least = grams[:places].copy()
    for shift in range(1, count):
        np.minimum(least, grams[shift:places + shift], out=least)
    least[np.arange(places) + window > ends[:places]] = 0
    most = np.zeros(len(grams), dtype=np.uint64)
    for shift in range(count):
        np.maximum(most[shift:places + shift], least, out=most[shift:places + shift])
    return np.flatnonzero(most == grams)


def _fingerprints(window: int, gram: int, outside: int, shorter: list[int] | None, bitmap: np.ndarray | None):
    """Arrow function that adds each text's word count and its fingerprints to the other columns.

    ``shorter``: lengths below ``window`` at which every word sequence is a fingerprint; None: only a text
    that is shorter than a window, as a whole. ``bitmap``: fingerprints worth keeping. ``outside`` stands for
    words beyond the text, and differs between the two sides of the join.
    """
    reach = window - gram

    def sized(words: np.ndarray, size: int) -> np.ndarray:
        return tx.mix(tx.gram_hashes(words, size) + np.uint64(size)) | np.uint64(1)

    def one(data: np.ndarray, offsets: np.ndarray, powers: tx.Powers) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        folded = tx.LOWER[data]
        starts, stops, first = tx.word_ranges(folded, offsets, tx.ALPHANUMERIC)
        words = tx.span_hashes(folded, starts, stops, powers)
        counts = np.diff(first)
        ends = np.repeat(first[1:], counts)
        begins = np.repeat(first[:-1], counts)
        found = []
        grams = tx.gram_hashes(words, gram) | np.uint64(1)
        places = _winnow(grams, ends, window, gram)
        found.append((places, grams[places], window))
        for size in range(1, window) if shorter is None else shorter:
            every = sized(words, size)
            fits = np.arange(len(every)) + size <= ends[:len(every)]
            if shorter is None:
                fits &= (ends - begins)[:len(every)] == size
            places = np.flatnonzero(fits)
            found.append((places, every[places], size))
        if bitmap is not None:
            found = [(places[kept], prints[kept], size) for places, prints, size in found
                     for kept in [may_hold(bitmap, prints)]]
        places = np.concatenate([f[0] for f in found])
        prints = np.concatenate([f[1] for f in found])
        sizes = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
        order = np.argsort(places, kind="stable")
        places, prints, sizes = places[order], prints[order], sizes[order]
        span = places[:, None] + np.arange(-reach, window)
        held = (span >= begins[places][:, None]) & (span < ends[places][:, None]) if len(places) else span > 0
        around = np.where(held, words[np.clip(span, 0, max(len(words) - 1, 0))] if len(words) else 0, np.uint64(outside))
        wide = np.where(sizes == window, window + reach, 0)
        around = around[wide > 0].reshape(-1)
        column = pa.StructArray.from_arrays(
            [tx.signed(prints), pa.array((places - begins[places]).astype(np.int32)), pa.array(sizes.astype(np.int32)),
             tx.lists_of(tx.signed(np.ascontiguousarray(around, dtype=np.uint64)), wide)],
            names=["print", "position", "size", "around"])
        return counts, column, np.searchsorted(places, first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tx.Powers()
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for row, stop, data, offsets in tx.text_slices(batch["text"]):
                counts, column, first = one(data, offsets, powers)
                part = rest.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(counts.astype(np.int64)), tx.lists_of(column, np.diff(first))],
                    names=[*part.schema.names, "n_words", "prints"])

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, gram: int = GRAM,
                  short_items: bool = True) -> DataFrame:
    """Report which words of each document occur in benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. An item's windows are
    its runs of ``window`` words; an item with fewer words is one window, or none without
    ``short_items``. Returns ``doc_id, text_key`` (a hash
    of the text), ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (sorted ids, as
    text, of the items found) and ``contaminated``, one row for each document row.

    Null and empty texts have no words and no hits. Repeated document rows each get the same result. Items
    without text match nothing; repeated item ids count once; an item whose id is null marks words but has no
    place in ``items``. Other columns of either input are ignored. Without benchmark rows nothing is hit.
    """
    shape = f"n_words bigint, prints array<{_PRINT}>"
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
             .mapInArrow(_fingerprints(window, gram, 1, None if short_items else [], None), f"item string, {shape}")
             .select("item", F.explode("prints").alias("p"))
             .select("item", "p.print", "p.size", F.col("p.around").alias("item_around")).distinct())
    sizes = sorted(r.size for r in items.where(F.col("size") < window).select("size").distinct().collect())
    bitmap = key_bitmap(items, "print")
    # one row more for each document row counts the repeated ones and carries documents without fingerprints
    itself = F.struct(F.col("text_key").alias("print"), F.lit(0).alias("position"), F.lit(0).alias("size"),
                      F.lit(None).cast("array<bigint>").alias("around"))
    prints = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
              .mapInArrow(_fingerprints(window, gram, 2, sizes, bitmap),
                          f"doc_id {dict(docs.dtypes)[doc_id]}, text_key bigint, {shape}")
              .select("doc_id", "text_key", "n_words", F.explode(F.concat(F.array(itself), "prints")).alias("p"))
              .select("doc_id", "text_key", "n_words", "p.*"))
    reach = window - gram

    def same(shift: Column) -> Column:
        return F.slice("around", shift + 1, window) == F.slice("item_around", shift + 1, window)

    joined = prints.join(items, ["print", "size"], "left").select(
        "*", F.when(F.col("size") == window, F.filter(F.sequence(F.lit(0), F.lit(reach)), same)).alias("shifts"))
    short = (F.col("size") < window) & F.col("item_around").isNotNull()
    found = short | (F.size("shifts") > 0)
    begin = F.when(short, F.col("position")).otherwise(F.col("position") - reach + F.array_min("shifts"))
    end = F.when(short, F.col("position") + F.col("size")).otherwise(
        F.col("position") - reach + F.array_max("shifts") + window)
    per_text = (joined.groupBy("doc_id", "text_key")
                .agg(F.max("n_words").alias("n_words"), F.count_if(F.col("size") == 0).cast("int").alias("rows"),
                     F.sort_array(F.collect_set(F.when(found, F.col("item")))).alias("items"),
                     F.sort_array(F.collect_set(F.when(found, F.struct(begin.alias("begin"), end.alias("end"))))).alias("ranges")))
    hit = F.expr("""aggregate(ranges, named_struct('hit', 0L, 'upto', 0L),
        (a, r) -> named_struct('hit', a.hit + greatest(0L, r.end - greatest(a.upto, cast(r.begin as bigint))),
                               'upto', greatest(a.upto, cast(r.end as bigint))), a -> a.hit)""")
    return (per_text.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("rows"))))
            .select("doc_id", "text_key", "n_words", hit.alias("n_hit"), "items", (F.size("ranges") > 0).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that share no ``window`` consecutive words with ``benchmark``, all columns unchanged.

    Takes the options of :func:`contamination`. Rows without text stay. Items of fewer words reject nothing unless
    ``short_items`` is set: an answer such as "yes" stands in many texts that have nothing to do with the benchmark.
    """
    options = {"short_items": False} | options
    doc_id, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    hit = (contamination(docs, benchmark, **options).where("contaminated")
           .select(F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key")).distinct())
    return docs.join(hit, docs[doc_id].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(docs[text]) == hit["_hit_key"]), "left_anti")
