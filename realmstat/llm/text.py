"""Vectorised words and hashes over the UTF-8 buffers of Arrow text columns.

Tasks work on whole Arrow batches: a batch's texts lie in one byte array, words are ranges of it, and one
pass of prefix sums hashes every range. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes hashed at a time; the work arrays hold eight bytes for each.
BLOCK = 1 << 18
#: Bytes of text that a task works on at a time. Longer single texts are worked on alone.
SLICE = 1 << 22


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one if the frame already has such a column; case does not distinguish columns."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC2B2AE3D27D4EB4F)
    values ^= values >> np.uint64(32)
    return values


def numbers(count: int, seed: int = 1) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(count, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(_FACTOR) + np.uint64(seed))


_CODES = numbers(256) | np.uint64(1)


def byte_class(member) -> np.ndarray:
    """Boolean table over the 256 byte values."""
    return np.array([bool(member(value)) for value in range(256)])


#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([value + 32 if 65 <= value <= 90 else value for value in range(256)], dtype=np.uint8)
#: Bytes of words made of letters, digits and anything outside ASCII (after lower-casing).
ALPHANUMERIC = byte_class(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Bytes of words separated by ASCII white space.
NOT_SPACE = byte_class(lambda b: not (b == 32 or 9 <= b <= 13))


class Powers:
    """Powers of an odd factor modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(self.up):
            size = max(count, BLOCK)
            inverse = pow(_FACTOR, -1, 1 << 64)
            steps = np.full(size, _FACTOR, dtype=np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = inverse
            self.down = np.cumprod(steps)
        return self.up, self.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; the ranges are ordered by start and by end.

    Equal bytes give equal hashes wherever they lie. ``ends`` may have several rows, the last with the furthest
    ends; the result then has as many.
    """
    out = np.empty(ends.shape, dtype=np.uint64)
    every, ends = ends, ends[-1] if ends.ndim > 1 else ends
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        stop = int(ends[j - 1])
        up, down = powers.upto(stop - base + 1)
        sums = np.zeros(stop - base + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[base:stop]] * up[:stop - base], out=sums[1:])
        first = starts[i:j] - base
        out[..., i:j] = (sums[every[..., i:j] - base] - sums[first]) * down[first]
        i = j
    return mix(out)


def word_ranges(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of member bytes inside each text: their starts, their ends, and each text's first run.

    ``offsets`` has one more entry than there are texts, as has the returned list of first runs.
    """
    inside = members[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes, also across texts; callers leave those out."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for shift in range(size):
        total *= np.uint64(_FACTOR)
        total += words[shift:len(words) - size + 1 + shift]
    return mix(total)


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``most`` bytes: (first row, end row, bytes, offsets).

    Null texts come out empty.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            row = stop


def lists_of(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Arrow list column whose rows take ``sizes`` consecutive ``values`` each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as a Spark ``bigint`` column."""
    return pa.array(values.view(np.int64))
