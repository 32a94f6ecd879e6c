"""Audit how the vocabulary of each source differs from that of the others in its language.

Counts form a sparse matrix of sources by terms. Tasks hold blocks of it as a quadtree: each level halves both
sides and keeps which quadrants hold any count. Pairs of sources descend the tree together. Where both quadrants
are empty, all their cells have the sources' base prices, so their share is one multiplication; only cells that
one of the two sources uses are looked at singly. All arithmetic is on integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realmstat.llm import text as tx
from realmstat.llm.word_counts import word_counts
from realmstat.session import scratch_path

#: Share prices are in billionths.
SCALE = 1_000_000_000
#: Sources and terms in a block of the matrix.
SOURCES, TERMS = 64, 1 << 13

#: Terms: letters A-Z and everything outside ASCII.
_MEMBERS = tx.byte_class(lambda b: 97 <= b <= 122 or b >= 128)


def find_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tx.word_ranges(data, offsets, _MEMBERS)[:2]


def _whole(part: Column, total: Column) -> Column:
    return F.call_function("div", part, total)


def price(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * count / total) for 0 <= count <= total < 2**53, in three steps that stay inside 64 bits."""
    whole, rest = F.lit(0).cast("bigint"), count
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + _whole(rest, total), rest % total
    return whole + 1


class Quadtree:
    """A block of the matrix: for each level, which quadrants hold a count. Empty cells cost their row's base price."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, prices: np.ndarray, base: np.ndarray, width: int) -> None:
        self.base, self.width = base, width
        self.prices = np.zeros((len(base), width), dtype=np.int64) + base[:, None]
        self.prices[rows, columns] = prices
        self.full = []
        for level in range(max(width - 1, len(base) - 1, 0).bit_length() + 1):
            full = np.zeros((((len(base) - 1) >> level) + 1, (max(width - 1, 0) >> level) + 1), dtype=bool)
            full[rows >> level, columns >> level] = True
            self.full.append(full)

    def gaps(self, row: int, others: np.ndarray) -> np.ndarray:
        """Summed gaps between one source and each of the others over all terms of the block."""
        sums = np.zeros(len(others), dtype=np.int64)
        blank = _gap(self.base[row], self.base[others])
        pair, column = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
        for level in range(len(self.full) - 1, -1, -1):
            used = self.full[level][row >> level, column] | self.full[level][others[pair] >> level, column]
            # a quadrant may reach beyond the last term
            cells = np.minimum(self.width - (column << level), 1 << level)
            np.add.at(sums, pair[~used], (blank[pair] * cells)[~used])
            pair, column = pair[used], column[used]
            if level:
                pair, column = np.repeat(pair, 2), np.repeat(column * 2, 2) + np.tile([0, 1], len(column))
                inside = column << (level - 1) < self.width
                pair, column = pair[inside], column[inside]
        np.add.at(sums, pair, _gap(self.prices[row, column], self.prices[others[pair], column]))
        return sums


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _block_sums(table: pa.Table) -> pa.Table:
    """Gaps of every two sources over one block of terms. Rows without a term only name a source."""
    numbers, rows = np.unique(table["number"].to_numpy(), return_inverse=True)
    base = np.zeros(len(numbers), dtype=np.int64)
    base[rows] = table["base"].to_numpy()
    counted = table["word"].is_valid().to_numpy()
    _, columns = np.unique(table["word"].drop_null().to_numpy(), return_inverse=True)
    rows = rows[counted]
    # terms of many sources first, then by source, so that empty cells lie together
    width = int(columns.max(initial=-1)) + 1
    lowest = np.full(width, len(numbers))
    np.minimum.at(lowest, columns, rows)
    place = np.empty(width, dtype=np.int64)
    place[np.lexsort((lowest, -np.bincount(columns, minlength=width)))] = np.arange(width)
    tree = Quadtree(rows, place[columns], table["price"].to_numpy()[counted], base, width)

    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    found = []
    for row in np.flatnonzero(numbers // SOURCES == low):
        others = np.flatnonzero((numbers > numbers[row]) & (numbers // SOURCES == high))
        found.append((np.full(len(others), numbers[row]), numbers[others], tree.gaps(row, others) if width else 0 * others,
                      _gap(base[row], base[others])))
    a, b, value, blank = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, dtype=np.int64)] * 4
    same = {name: pa.array([table[name][0].as_py()] * len(a), kind) for name, kind in (("lang", pa.string()), ("kept", pa.int64()))}
    return pa.table({**same, "a": a, "b": b, "value": value, "blank": blank, "n_terms": np.full(len(a), width)})


def _pair_gaps(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed gap of every two sources of a language over all its terms: ``lang, a, b, value``."""
    n_blocks = F.greatest(F.ceil(F.col("kept") / TERMS), F.lit(1)).cast("int")
    columns = ["lang", "kept", "number", "base", "last"]
    counted = cells.select(*columns, F.pmod(F.xxhash64("word"), n_blocks).cast("int").alias("terms"), F.xxhash64("word").alias("word"), "price")
    named = sources.select(*columns, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("terms"),
                           F.lit(None).cast("bigint").alias("word"), F.lit(None).cast("bigint").alias("price"))
    # a task compares two blocks of sources at most
    block = F.floor(F.col("number") / SOURCES)
    dealt = (counted.unionByName(named).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("last") / SOURCES))))
             .withColumn("low", F.least(block, "other")).withColumn("high", F.greatest(block, "other")).drop("other", "last"))
    sums = dealt.groupBy("lang", "terms", "low", "high").applyInArrow(
        _block_sums, "lang string, kept bigint, a bigint, b bigint, value bigint, blank bigint, n_terms bigint")
    # terms that no task saw for a pair are used by neither source
    return sums.groupBy("lang", "a", "b").agg(
        (F.sum("value") + F.max("blank") * (F.max("kept") - F.sum("n_terms"))).alias("value"))


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the vocabularies of all sources of each language: ``lang, source, part, item, value, rank``.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as the empty string. A language keeps the terms that
    ``least_docs`` of its rows hold. Each source, and each language as a whole, gives a term with c of its N kept
    words the price p = 1 + floor(10**9 * (c + 2) / (N + 2 * V)), where V is the number of kept terms. Two prices p
    and q lie floor((p - q)**2 / (p + q)) apart.

    Rows of part ``pair`` sum this up over all terms for each other source of the language. Rows of part ``term``
    are the ``top`` terms that a source uses more than its language does. Ranks start at 1 with the highest value;
    ties are in the items' binary order. Without kept terms all pairs have the value 0. Repeated rows count as often
    as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("text", *[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")])
    path = scratch_path(spark, "source-terms")
    same_term = Window.partitionBy("lang", "word")
    (word_counts(texts, find_terms, ["lang", "source"])
     .withColumn("docs_of_term", F.sum("n_docs").over(same_term)).where(F.col("docs_of_term") >= least_docs)
     .withColumn("lang_n", F.sum("n").over(same_term))
     .withColumn("leads", (F.min("source").over(same_term) == F.col("source")).cast("bigint"))
     .select("lang", "source", "word", "n", "lang_n", "leads").write.parquet(f"{path}/cells"))
    cells = spark.read.parquet(f"{path}/cells")

    def smoothed(count: Column, total: str) -> Column:
        # without kept terms there is nothing to share out
        return F.when(F.col("kept") == 0, F.lit(1).cast("bigint")).otherwise(price(count + 2, F.col(total) + 2 * F.col("kept")))

    per_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("leads").alias("leads"))
    in_lang = Window.partitionBy("lang")
    (texts.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").na.fill(0, ["total", "leads"])
     .withColumn("kept", F.sum("leads").over(in_lang)).withColumn("lang_total", F.sum("total").over(in_lang))
     .withColumn("number", F.row_number().over(in_lang.orderBy("source")).cast("bigint") - 1)
     .withColumn("last", F.count(F.lit(1)).over(in_lang) - 1)
     .withColumn("base", smoothed(F.lit(0).cast("bigint"), "total")).drop("leads").write.parquet(f"{path}/sources"))
    sources = spark.read.parquet(f"{path}/sources")
    priced = cells.join(sources, ["lang", "source"]).withColumn("price", smoothed(F.col("n"), "total"))

    names = sources.select("lang", "number", "source")
    pairs = (_pair_gaps(priced, sources)
             .join(names.toDF("lang", "a", "source"), ["lang", "a"]).join(names.toDF("lang", "b", "item"), ["lang", "b"])
             .select("lang", "value", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"))
             .select("lang", "pair.*", "value", F.lit("pair").alias("part")))
    usual = smoothed(F.col("lang_n"), "lang_total")
    terms = (priced.withColumn("usual", usual).where(F.col("price") > F.col("usual"))
             .select("lang", "source", F.col("word").alias("item"), F.lit("term").alias("part"),
                     _whole((F.col("price") - F.col("usual")) * (F.col("price") - F.col("usual")), F.col("price") + F.col("usual")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
