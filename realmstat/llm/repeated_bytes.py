"""Byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: of its half-length pieces the one with the least hash. Equal
strings have equal anchors at the same place, so only text around repeated anchors is looked at closely. The strings
with one anchor overlap and make up a stretch of text. Equal stretches are repeated as a whole; where stretches with the
same anchor differ, at the ends of a repeated passage, their strings are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx
from realmstat.llm.membership import key_bitmap, may_hold
from realmstat.session import ensure_checkpoint_dir

LENGTH = 400
#: Bits for repeated anchors, 8 MiB.
BITS = 1 << 26
#: Bytes of text at a time; longer texts are looked at in overlapping parts.
PART = 1 << 20
#: Shares into which the strings of one anchor are dealt, by their distance to it.
SHARES = 8


def _rolling(data: np.ndarray, size: int, powers: tx.Powers) -> np.ndarray:
    """Hash of the ``size`` bytes from every place on."""
    up, down = powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(tx._CODES[data] * up[:len(data)], out=sums[1:])
    return tx.mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, powers: tx.Powers):
    """The stretches of each anchor: first string, number of strings, anchor's place, anchor's hash."""
    piece = length // 2
    if len(data) < length:
        return (np.empty(0, dtype=np.int64),) * 3 + (np.empty(0, dtype=np.uint64),)
    grams = _rolling(data, piece, powers)
    # the low bits hold the place, so that the leftmost of equal pieces is the least
    low = np.uint64((1 << 24) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    span, width = length - piece + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(data) - length + 1], least[span - width:][:len(data) - length + 1])
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    first = np.flatnonzero(np.arange(len(least)) + length <= ends)
    anchors = (least[first] & low).astype(np.int64)
    begin = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(np.append(begin, len(anchors)))
    return first[begin], count, anchors[begin], grams[anchors[begin]]


def _parts(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place in its text, bytes, offsets); each string of ``length`` bytes lies whole in one part."""
    for row, _, data, offsets in tx.text_slices(column, PART):
        if len(data) <= 2 * PART:
            yield row, 0, data, offsets
        else:
            for begin in range(0, len(data) - length + 1, PART):
                part = data[begin:begin + PART + length - 1]
                yield row, begin, part, np.array([0, len(part)])


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tx.Powers()
        for batch in batches:
            for _, _, data, offsets in _parts(batch["text"], length):
                yield pa.RecordBatch.from_arrays([tx.signed(_stretches(data, offsets, length, powers)[3])], names=["anchor"])

    return run


def _repeated_stretches(length: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tx.Powers()
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for row, place, data, offsets in _parts(batch["text"], length):
                first, count, _, anchor = _stretches(data, offsets, length, powers)
                kept = may_hold(bitmap, anchor)
                first, count, anchor = first[kept], count[kept], anchor[kept]
                text = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [*rest.take(pa.array(text + row)).columns, pa.array(first - offsets[text] + place), pa.array(count), tx.signed(anchor),
                     tx.signed(tx.span_hashes(data, first, first + count + length - 1, powers))],
                    names=[*rest.schema.names, "begin", "strings", "anchor", "stretch"])

    return run


def _strings(length: int, bitmap: np.ndarray):
    """The hashes of all strings of the wanted stretches, dealt by anchor and distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, sent = tx.Powers(), np.empty(0, dtype=np.uint64)
        for batch in batches:
            for _, _, data, offsets in _parts(batch["text"], length):
                first, count, place, anchor = _stretches(data, offsets, length, powers)
                stretch = tx.span_hashes(data, first, first + count + length - 1, powers)
                new = np.zeros(len(stretch), dtype=bool)
                new[np.unique(stretch, return_index=True)[1]] = True
                new &= may_hold(bitmap, stretch) & ~np.isin(stretch, sent)
                if not new.any():
                    continue
                first, count, place, anchor, stretch = (x[new] for x in (first, count, place, anchor, stretch))
                sent = np.concatenate([sent, stretch])
                which = np.repeat(np.arange(len(first)), count)
                number = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                at = first[which] + number
                share = (place[which] - at) * SHARES // (length // 2 + 1)
                cut = np.flatnonzero(np.diff(which * SHARES + share, prepend=-1))
                hashes = _rolling(data, length, powers)[at]
                yield pa.RecordBatch.from_arrays(
                    [tx.signed(anchor[which[cut]]), pa.array(share[cut]), tx.signed(stretch[which[cut]]), pa.array(number[cut]),
                     tx.lists_of(tx.signed(hashes), np.diff(np.append(cut, len(which))))],
                    names=["anchor", "share", "stretch", "first", "hashes"])

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that more than one stretch holds, as ranges of each stretch."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    # tasks may have sent the same stretch
    key = tx.mix(table["stretch"].to_numpy().view(np.uint64)) + table["first"].to_numpy().astype(np.uint64)
    table = table.take(pa.array(np.unique(key, return_index=True)[1]))
    lists = table["hashes"].combine_chunks()
    row = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
    _, which, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    found = np.flatnonzero(times[which] > 1)
    if not len(found):
        return
    new = np.flatnonzero((np.diff(found, prepend=-2) > 1) | (np.diff(row[found], prepend=-1) > 0))
    begins, ends = found[new], np.append(found[new[1:] - 1], found[-1]) + 1
    starts = np.searchsorted(row, row[begins])
    number = table["first"].to_numpy()[row[begins]]
    yield pa.RecordBatch.from_arrays(
        [table["stretch"].combine_chunks().take(pa.array(row[begins])), pa.array(number + begins - starts), pa.array(number + ends - starts)],
        names=["stretch", "from", "upto"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            merged: list[list[int]] = []
            for r in ranges or []:
                if merged and r["begin"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r["end"])
                else:
                    merged.append([r["begin"], r["end"]])
            kept, at = [], 0
            for begin, end in merged:
                kept.append(data[at:begin])
                at = end
            rest = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(rest), [{"begin": b, "end": e} for b, e in merged], hashlib.sha256(rest).hexdigest(), rest))
        types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))] if rows else
                                         [batch["doc_id"], *(pa.array([], t) for t in types)],
                                         names=["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept"])


def without_repeated_bytes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Texts are taken as UTF-8 bytes. Returns ``doc_id, n_bytes, n_removed, spans`` (maximal removed ranges),
    ``kept_sha256`` and ``kept`` (the bytes left, which may end inside a character), one row for each row of ``docs``.
    A string that overlaps its own repetition counts. No occurrence is spared, so exact copies of ``length`` bytes or more
    vanish altogether. Null texts are empty, and texts shorter than ``length`` stay whole. Repeated rows are copies
    of each other; other columns are ignored. Strings are told apart by 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    id_type = dict(docs.dtypes)[doc_id]
    repeated = (texts.select("text").mapInArrow(_anchors(length), "anchor bigint")
                .groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    stretches = texts.mapInArrow(
        _repeated_stretches(length, key_bitmap(repeated, "anchor", BITS)),
        f"doc_id {id_type}, text_key bigint, begin bigint, strings bigint, anchor bigint, stretch bigint").checkpoint()
    kinds = stretches.groupBy("stretch").agg(F.count(F.lit(1)).alias("n"), F.first("strings").alias("strings"), F.first("anchor").alias("anchor"))
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    wanted = key_bitmap(kinds.join(mixed, "anchor", "left_semi"), "stretch", BITS)
    partly = (texts.select("text").mapInArrow(_strings(length, wanted), "anchor bigint, share bigint, stretch bigint, first bigint, hashes array<bigint>")
              .repartition("anchor", "share").mapInArrow(_compare, "stretch bigint, from bigint, upto bigint"))
    covered = kinds.where("n > 1").select("stretch", F.lit(0).cast("bigint").alias("from"), F.col("strings").alias("upto")).unionByName(partly)
    ranges = (stretches.join(covered, "stretch")
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct(
                  (F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("upto") + length - 1).alias("end")))).alias("ranges"))
              .select(F.col("doc_id").alias("range_id"), F.col("text_key").alias("range_key"), "ranges"))
    joined = texts.join(ranges, F.col("doc_id").eqNullSafe(F.col("range_id")) & (F.col("text_key") == F.col("range_key")), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, spans array<struct<begin:bigint,end:bigint>>, kept_sha256 string, kept binary")
