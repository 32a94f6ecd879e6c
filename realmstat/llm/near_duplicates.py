"""Near duplicates by MinHash bands and odd sketches.

Each distinct set of word shingles gets MinHash samples. Sets whose samples agree in a band are candidates.
The samples are also folded into a parity bitmap, the odd sketch: the bits in which two sketches differ show
how many samples differ, which sorts out most candidates before any full set is read. The rest are confirmed on
the full sets, and the links join documents into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx
from realmstat.llm.components import connected_components
from realmstat.llm.membership import key_bitmap, may_hold
from realmstat.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 80
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-6
SKETCH_BITS = 512
#: Bits of the parity bitmap over a whole set, which is sharper for all but very long texts.
SET_BITS = 2048
#: Members of a bucket that one task compares with as many others.
BLOCK_MEMBERS = 1024


def band_plan(percent: int) -> tuple[int, int]:
    """Bands and rows per band with which a pair at ``percent`` similarity is missed with chance ``MISS`` at most."""
    share = min(percent / 100, 0.99)
    rows = max(1, int(math.log(0.325) / math.log(share)))
    return math.ceil(math.log(MISS) / math.log(1 - share ** rows)), rows


def _shingle_sets(column: pa.Array, size: int, powers: tx.Powers) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    for _, _, data, offsets in tx.text_slices(column):
        folded = tx.LOWER[data]
        starts, ends, first = tx.word_ranges(folded, offsets, tx.NOT_SPACE)
        words = tx.span_hashes(folded, starts, ends, powers)
        grams = tx.gram_hashes(words, size)
        for begin, end in zip(first[:-1], first[1:]):
            if end - begin >= size:
                yield np.unique(grams[begin:end - size + 1])
            else:
                yield tx.gram_hashes(words[begin:end], int(end - begin)) if end > begin else words[:0]


def _set_key(shingles: np.ndarray) -> np.uint64:
    return tx.mix(np.add.reduce(tx.mix(shingles), keepdims=True) + np.uint64(len(shingles)))[0]


def _parities(values: np.ndarray, bits: int) -> np.ndarray:
    """Odd sketch: bit ``i`` tells whether an odd number of values fall on ``i``."""
    counts = np.bincount((values >> np.uint64(40)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _most_differing(differing: np.ndarray | float, bits: int, spread: np.ndarray | float = 0.0) -> np.ndarray | float:
    """Bits in which two odd sketches can differ when ``differing`` values do, with 4.5 standard deviations to
    spare; ``spread`` is the deviation of ``differing`` itself."""
    rest = np.exp(-2 * differing / bits)
    return bits / 2 * (1 - rest) + 4.5 * np.sqrt((spread * rest) ** 2 + bits / 4 * (1 - rest ** 2)) + 1


def _signatures(size: int, bands: int, rows: int):
    samples = bands * rows
    flips = (tx.numbers(samples, 2) >> np.uint64(32)).astype(np.uint32)[:, None]
    factors = (tx.numbers(samples, 3) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    place = tx.numbers(samples, 4)

    def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(samples, 0xFFFFFFFF, dtype=np.uint32)
        for begin in range(0, len(short), 1024):
            np.minimum(least, ((short[None, begin:begin + 1024] ^ flips) * factors).min(axis=1), out=least)
        marked = tx.mix(least.astype(np.uint64) + place)
        keys = tx.mix(np.add.reduce(marked.reshape(bands, rows), axis=1))
        return keys, np.concatenate([_parities(marked, SKETCH_BITS), _parities(shingles, SET_BITS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tx.Powers()
        for batch in batches:
            counts, sets, keys, sketches, known = [], [], [], [], {}
            for shingles in _shingle_sets(batch["text"], size, powers):
                counts.append(len(shingles))
                sets.append(key := _set_key(shingles))
                if len(shingles) and key not in known:
                    known[key] = sign(shingles)
                    band, sketch = known[key]
                else:  # a repeated set needs no signature of its own
                    band = sketch = np.empty(0, dtype=np.uint64)
                keys.append(band)
                sketches.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), tx.signed(np.array(sets, dtype=np.uint64)),
                 tx.lists_of(tx.signed(np.concatenate([*keys, keys[0][:0]])), np.array([len(k) for k in keys])),
                 tx.lists_of(tx.signed(np.concatenate([*sketches, keys[0][:0]])), np.array([len(k) for k in sketches]))],
                names=["doc_id", "text_key", "n_shingles", "node", "bands", "sketch"])

    return run


def _wanted_sets(size: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, sent = tx.Powers(), set()
        for batch in batches:
            nodes, sets = [], []
            for shingles in _shingle_sets(batch["text"], size, powers):
                key = _set_key(shingles)
                if len(shingles) and key not in sent and may_hold(bitmap, np.array([key]))[0]:
                    sent.add(key)
                    nodes.append(key)
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([tx.signed(np.array(nodes, dtype=np.uint64)), pa.array(sets, pa.binary())],
                                             names=["node", "shingles"])

    return run


def _linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _shingles(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype=np.uint64) for value in column]


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_linked(*pair, percent) for pair in zip(_shingles(batch["left"]), _shingles(batch["right"]))]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _most_for_samples(samples: int, percent: int) -> int:
    """Most bits in which the sample sketches of a link differ."""
    share = percent / 100
    return int(_most_differing(2 * samples * (1 - share), SKETCH_BITS, 2 * np.sqrt(samples * share * (1 - share))))


def _compare_blocks(samples: int, percent: int):
    """Find links that join the groups of a bucket, among the members of one or two blocks.

    Sketches sort out most pairs, full sets decide on the others. A pair that earlier links have joined is not
    looked at, so there are fewer links than members.
    """
    words = SKETCH_BITS // 64

    def run(table: pa.Table) -> pa.Table:
        def matrix(name: str) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

        node, group, size, block = (table[c].to_numpy() for c in ("node", "component", "n_shingles", "block"))
        group, sets = group.copy(), _shingles(table["shingles"].combine_chunks())
        bands, sketch, band = matrix("bands"), matrix("sketch").view(np.uint64), table["band"][0].as_py()
        place = int(np.flatnonzero(bands[0] == band)[0])
        same_block = block.min() == table["high"][0].as_py() or table["low"][0].as_py() == table["high"][0].as_py()
        links = []
        for i in range(len(node)):
            other = np.flatnonzero((group != group[i]) & (node > node[i]) & ((block != block[i]) | same_block))
            # a pair is compared only in the first bucket that it shares
            other = other[~(bands[other, :place] == bands[i, :place]).any(axis=1)]
            odd = np.bitwise_count(sketch[other] ^ sketch[i])
            total = (size[other] + size[i]).astype(float)
            most = _most_differing(total * (100 - percent) / (100 + percent), SET_BITS)
            other = other[(odd[:, :words].sum(axis=1) <= _most_for_samples(samples, percent)) & (odd[:, words:].sum(axis=1) <= most)]
            for j in other:
                if group[i] != group[j] and _linked(sets[i], sets[j], percent):
                    links.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          percent: int = SIMILARITY) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100 of their word shingles.

    Words are separated by ASCII white space, with A-Z in lower case. A text with fewer than ``shingle`` words is
    one shingle. Returns one row for each document row: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the least id reachable over links, its own included) and ``kept``
    (whether that is its own id).

    Null texts and texts without words have no shingles and are linked with nothing. Repeated rows are members
    of one group; if they share the least id, all are ``kept``. A null id takes part in links but is never a
    group's least id, unless the group has no other. Other columns are ignored.

    Exact copies meet as one set. Each band's bucket compares its members with one of them. Only members that
    this leaves in different groups are compared with one another. Sets are told apart by 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = band_plan(percent)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    id_type = dict(docs.dtypes)[doc_id]
    signed = texts.mapInArrow(
        _signatures(shingle, bands, rows),
        f"doc_id {id_type}, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>, sketch array<bigint>")
    # a text without shingles is a set of its own
    signed = signed.withColumn("node", F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id", F.lit("empty")))
                               .otherwise(F.col("node"))).checkpoint()
    nodes = signed.where(F.size("bands") > 0).dropDuplicates(["node"])
    sketches = nodes.select("node", "sketch")
    members = nodes.select("node", F.explode("bands").alias("band"))
    members = members.join(members.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "band")
    # an original shares more bands with its altered copies than they do with one another, so it makes the best pivot
    members = members.join(members.groupBy("node").agg(F.sum("members").alias("shared")), "node").checkpoint()
    pivots = members.groupBy("band").agg(F.max(F.struct("shared", "node"))["node"].alias("pivot"))
    members = members.join(pivots, "band").checkpoint()

    differing = sum((F.bit_count(F.get("one", F.lit(i)).bitwiseXOR(F.get("other", F.lit(i))))
                     for i in range(SKETCH_BITS // 64)), F.lit(0))

    def full_sets(wanted: DataFrame) -> DataFrame:
        """The shingles of the wanted nodes, and perhaps of a few others."""
        return (texts.mapInArrow(_wanted_sets(shingle, key_bitmap(wanted, "node")), "node bigint, shingles binary")
                .dropDuplicates(["node"]))

    pairs = members.where(F.col("node") != F.col("pivot")).select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    likely = (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("one")), "a")
              .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("other")), "b")
              .where(differing <= _most_for_samples(bands * rows, percent)).select("a", "b").checkpoint())
    sets = full_sets(likely.select(F.explode(F.array("a", "b")).alias("node")))
    links = (likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
             .mapInArrow(_confirm(percent), "a bigint, b bigint").checkpoint())
    groups = connected_components(links)

    # buckets that still hold several groups: compare their members with one another, in blocks
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                        F.count(F.lit(1)).alias("members"))
             .where("least < most and members > 2")
             .select("band", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    left = placed.select("band", "node", "component").join(mixed, "band").checkpoint()
    blocks = (left
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", "node", "component", "block", F.least("block", "with").alias("low"),
                      F.greatest("block", "with").alias("high"))
              .join(nodes.select("node", "n_shingles", "bands", "sketch"), "node").join(full_sets(left), "node"))
    more = (blocks.groupBy("band", "low", "high")
            .applyInArrow(_compare_blocks(bands * rows, percent), "a bigint, b bigint"))
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    ids = (signed.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left")
           .withColumn("component", F.coalesce("component", "node")))
    least = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    found = signed.join(ids.join(least, "component").select("node", "component_id"), "node")
    return found.select("doc_id", "text_key", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, all columns unchanged.

    Takes the options of :func:`near_duplicate_groups`. The row with the group's least id stays; of several such
    rows, one. Rows without words are in no group and stay, but rows that repeat both id and text become one.
    """
    doc_id, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    groups = near_duplicate_groups(docs, **options).where("n_shingles > 0")
    chosen = (groups.groupBy("component_id").agg(F.min(F.when(F.col("kept"), F.col("text_key"))).alias("chosen")))
    dropped = (groups.join(chosen, groups["component_id"].eqNullSafe(chosen["component_id"]))
               .where(~(F.col("kept") & (F.col("text_key") == F.col("chosen"))))
               .select(F.col("doc_id").alias("_drop_id"), F.col("text_key").alias("_drop_key")).distinct())
    key = tx.free_name(docs, "_drop_key")
    return (docs.join(dropped, docs[doc_id].eqNullSafe(dropped["_drop_id"])
                      & (F.xxhash64(docs[text]) == dropped["_drop_key"]), "left_anti")
            .withColumn(key, F.xxhash64(text)).dropDuplicates([doc_id, key]).drop(key))
