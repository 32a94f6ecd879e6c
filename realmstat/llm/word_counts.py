"""Count the words of text columns, summing up inside each task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx

#: Bytes of text whose words are summed up together. Larger slices repeat fewer words.
SLICE = 1 << 25

#: Finds words in lower-cased text: (bytes, text offsets) -> (starts, ends).
Finder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def strings_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Arrow strings of byte ranges of valid UTF-8."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    picked = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(picked)).cast(pa.string())


def _group_codes(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """One number per row; rows with equal values in the named columns share it."""
    codes = np.zeros(batch.num_rows, dtype=np.int64)
    for name in names:
        column = pc.dictionary_encode(batch.column(name)).indices.to_numpy(zero_copy_only=False)
        codes = pd.factorize(codes * batch.num_rows + column)[0]
    return codes


def word_counts(docs: DataFrame, find: Finder, groups: Sequence[str] = ()) -> DataFrame:
    """Return ``*groups, word, n, n_docs``: occurrences of each word, and rows that hold it, in each group.

    ``docs`` has a string column ``text`` and string columns ``groups`` without nulls. Only A-Z are lower-cased.
    Null texts have no words. Repeated rows count as often as they occur.
    """
    groups = list(groups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tx.Powers()
        for batch in batches:
            codes = _group_codes(batch, groups)
            for row, stop, data, offsets in tx.text_slices(batch.column("text"), SLICE):
                data = tx.LOWER[data]
                starts, ends = find(data, offsets)
                if not len(starts):
                    continue
                rows = np.searchsorted(offsets, starts, "right") - 1
                keys = tx.span_hashes(data, starts, ends, powers) + tx.mix(codes[row + rows].astype(np.uint64))
                in_row, _ = pd.factorize(tx.mix(keys) + rows.astype(np.uint64))
                first = np.flatnonzero(np.diff(np.maximum.accumulate(in_row), prepend=-1) > 0)
                per_row = np.bincount(in_row)
                places, _ = pd.factorize(keys[first])
                some = first[np.flatnonzero(np.diff(np.maximum.accumulate(places), prepend=-1) > 0)]
                at = pa.array(row + rows[some])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).take(at) for name in groups]
                    + [strings_of(data, starts[some], ends[some]),
                       pa.array(np.bincount(places, weights=per_row).astype(np.int64)), pa.array(np.bincount(places))],
                    [*groups, "word", "n", "n_docs"])

    schema = ", ".join([f"`{name}` string" for name in groups] + ["word string", "n bigint", "n_docs bigint"])
    return docs.select("text", *groups).mapInArrow(count, schema).groupBy(*groups, "word").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
