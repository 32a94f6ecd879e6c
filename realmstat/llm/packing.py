"""Pack tokenised texts into training sequences under several limits at once.

Each sequence has room for so many tokens, segments and loss-bearing tokens. It is filled by vector bin packing:
of the pieces that fit, the one whose needs have the largest dot product with the room left goes in next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx
from realmstat.llm.tokens import WordEncoder

#: Room in a sequence: tokens, segments, and tokens that bear loss.
LIMITS = (4096, 512, 4096)
END_ID = 2
#: Documents whose pieces are packed together; each such share leaves one sequence partly filled.
SHARE = 16384

PIECE = "doc_id {id}, start bigint, length bigint, loss_tokens bigint, ids_crc32 bigint, doc_tokens bigint"


def _cut(definition: str, size: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in batches:
            for row, _, data, offsets in tx.text_slices(batch["text"]):
                ids, upto = encoder.encode(data, offsets)
                view, pieces = memoryview(ids.astype("<u4", copy=False)).cast("B"), []
                for i, (begin, stop) in enumerate(zip(upto[:-1].tolist(), upto[1:].tolist())):
                    total = stop - begin + 1
                    for start in range(0, total, size):
                        length = min(size, total - start)
                        check = zlib.crc32(view[4 * (begin + start):4 * min(begin + start + length, stop)])
                        if start + length == total:
                            check = zlib.crc32(end, check)
                        # a piece's first token follows nothing that could predict it
                        pieces.append((row + i, start, length, length - 1, check, total))
                columns = np.array(pieces, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                                 names=["doc_id", "start", "length", "loss_tokens", "ids_crc32", "doc_tokens"])

    return run


def tokenised_pieces(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text",
                     size: int = LIMITS[0], end_id: int = END_ID) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it into pieces of ``size`` ids; the last may be shorter.

    ``tokenizer`` is the path of a tokenizer file, read once here. A piece has its ``doc_id``, ``start`` and
    ``length`` in ids, ``loss_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers) and its
    document's ``doc_tokens``. Null and empty texts give one piece that holds the end id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_cut(definition, size, end_id), PIECE.format(id=dict(docs.dtypes)[doc_id])))


def fill(needs: np.ndarray, limits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Give each row of ``needs`` a bin, and its place in the order of filling.

    A bin takes, again and again, the row that fits and has the largest dot product with the room left, each
    limit counting as 1; of equal rows the first. Rows that exceed a limit by themselves are an error.
    """
    if (needs > limits).any():
        raise ValueError("a piece exceeds a limit")
    order = np.lexsort((np.arange(len(needs)), *(-needs.T[::-1])))
    rows = needs[order]
    # equal rows lie together; the search looks at one of each kind
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    following = np.flatnonzero(new)
    rows, ends = rows[following], np.append(following[1:], len(order))[:len(following)]
    scaled = rows / np.array(limits, dtype=float)
    bins, turns = np.empty(len(needs), dtype=np.int64), np.empty(len(needs), dtype=np.int64)
    current = turn = 0
    while len(rows):
        room = np.array(limits)
        while True:
            fits = (rows <= room).all(axis=1) & (following < ends)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, scaled @ (room / limits), -1.0)))
            at = order[following[best]]
            following[best] += 1
            room = room - rows[best]
            bins[at], turns[at] = current, turn
            turn += 1
        rest = following < ends
        rows, scaled, following, ends = rows[rest], scaled[rest], following[rest], ends[rest]
        current += 1
    return bins, turns


def _pack(limits: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        length = table["length"].to_numpy()
        bins, turns = fill(np.stack([length, np.ones(len(length), dtype=np.int64), table["loss_tokens"].to_numpy()], axis=1), limits)
        order = np.argsort(turns)
        bins, table = bins[order], table.take(pa.array(order))
        upto = np.cumsum(length[order]) - length[order]
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        sequence = (TaskContext.get().partitionId() << 32) + bins
        for name, values in (("sequence_id", sequence), ("offset", upto - upto[first][bins])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()

    return run


def pack(pieces: DataFrame, count: int, limits: tuple[int, int, int] = LIMITS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length`` and ``loss_tokens``.

    ``count`` is about the number of documents; the pieces are dealt evenly into shares of ``SHARE`` documents,
    so no share depends on a key, and each is packed in one task. Without pieces the result is empty.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (pieces.repartition(max(1, -(-count // SHARE)))
            .mapInArrow(_pack(limits), f"{schema}, sequence_id bigint, offset bigint"))


def packed_documents(docs: DataFrame, tokenizer: str, *, limits: tuple[int, int, int] = LIMITS, **options) -> DataFrame:
    """Tokenise and pack ``docs``; see :func:`tokenised_pieces` for the options and columns.

    Each id of each document lies in exactly one piece. Repeated rows, ids included, are packed like others.
    """
    return pack(tokenised_pieces(docs, tokenizer, size=min(limits[0], limits[2] + 1), **options), docs.count(), limits)
