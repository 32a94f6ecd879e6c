"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

The field has two states, clean and toxic. A token's features are its word and the word's first bytes, so unseen
forms of a known stem are recognised. Token labels come from document labels: in documents labelled toxic, the
tokens with a feature that clean documents hardly have are tagged. The model is trained on a bounded sample; every
document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx

#: Labelled documents used for training, and the length in characters up to which they are.
SAMPLE = 4_000
SAMPLE_CHARS = 20_000
#: Windows of tokens without toxic words that are learned from; they are weighted up to all of them.
CLEAN_WINDOWS = 12_000
PREFIXES = (4, 5, 6, 7)
BUCKETS = 1 << 18
_WINDOW = 16
_STEPS = 60


def _features(data: np.ndarray, offsets: np.ndarray, powers: tx.Powers):
    """Feature buckets (a row for each kind), word starts, word ends and each text's first word."""
    folded = tx.LOWER[data]
    starts, ends, first = tx.word_ranges(folded, offsets, tx.ALPHANUMERIC)
    hashes = tx.span_hashes(folded, starts, np.stack([*(np.minimum(ends, starts + size) for size in PREFIXES), ends]), powers)
    kinds = np.arange(len(hashes), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes ^ kinds) >> np.uint64(40)).astype(np.int64) % BUCKETS, starts, ends, first


@dataclass
class Field:
    """Weights of the features for the toxic state, potentials of state pairs, and the document calibration."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def emission(self, features: np.ndarray) -> np.ndarray:
        """Each token's sum of weights."""
        total = self.weights[features[0]]
        for kind in features[1:]:
            total += self.weights[kind]
        return total

    def marginals(self, emission: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each token's chance of being toxic. ``first``: the texts' first tokens, with the end.

        The row of tokens is cut into equal parts that advance together. A second turn starts each part with its
        neighbour's result; by then the values no longer depend on the guess that the first turn began with.
        """
        count = len(emission)
        if not count:
            return np.empty(0)
        parts = max(1, min(2048, count // 512))
        length = -(-count // parts)
        begins = np.zeros(parts * length + 1, dtype=bool)
        begins[first[first < count]] = True
        begins[count:] = True
        odds = np.ones(parts * length)
        odds[:count] = np.exp(np.clip(emission, -30, 30))

        def grid(values: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(values.reshape(parts, length).T)

        (p00, p01), (p10, p11) = np.exp(self.pairs)
        here, start, last = grid(odds), grid(begins[:-1]), grid(begins[1:])
        ahead, back = np.empty_like(here), np.empty_like(here)
        value = np.ones(parts)
        for _ in range(2):
            for i in range(length):
                value = here[i] * np.where(start[i], 1.0, (p01 + p11 * value) / (p00 + p10 * value))
                ahead[i] = value
            value = np.concatenate([[1.0], value[:-1]])
        value = np.ones(parts)
        for _ in range(2):
            for i in range(length - 1, -1, -1):
                # ``value``: the next token's odds, seen from its right
                back[i] = np.where(last[i], 1.0, (p10 + p11 * value) / (p00 + p01 * value))
                value = back[i] * here[i]
            value = np.concatenate([value[1:], [1.0]])
        both = (ahead * back).T.reshape(-1)[:count]
        return both / (1 + both)

    def evidence(self, chance: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What a text's marginals add up to, on a log scale; faint ones don't count, however many they are."""
        upto = np.concatenate([[0.0], np.cumsum(np.where(chance >= 0.1, chance, 0.0))])
        return np.log1p(np.maximum(upto[first[1:]] - upto[first[:-1]], 0.0) * 10)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * evidence, -30, 30)))


def _tagged(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic texts with a feature that is common there and hardly found in clean texts.

    Altered copies of a text count once, else any rare word of a copied toxic text would look toxic. Copies are
    told by the least hash of their three-word sequences.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    grams = tx.gram_hashes(tx.mix(features[-1].astype(np.uint64)), 3)
    least = np.full(len(toxic), np.iinfo(np.uint64).max)
    inner = text[:len(grams)] == text[2:] if len(grams) else np.empty(0, dtype=bool)
    np.minimum.at(least, text[:len(grams)][inner], grams[inner])
    counted = np.zeros(len(toxic), dtype=bool)
    counted[np.unique(least, return_index=True)[1]] = True
    use = counted[text]
    bad, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for kind in features:  # one after the other, to need less memory
        seen = np.unique(text[use] * BUCKETS + kind[use])
        inside = toxic[seen // BUCKETS]
        bad += np.bincount(seen[inside] % BUCKETS, minlength=BUCKETS)
        good += np.bincount(seen[~inside] % BUCKETS, minlength=BUCKETS)
    share = (bad + 0.5) / ((toxic & counted).sum() + 1) / ((good + 0.5) / ((~toxic & counted).sum() + 1))
    marks = (bad >= max(4, 0.01 * (toxic & counted).sum())) & (share >= 20)
    return np.logical_or.reduce([marks[kind] for kind in features]) & toxic[text]


def _fit_field(features: np.ndarray, tags: np.ndarray) -> Field:
    """Maximise the tags' likelihood over windows of tokens, by gradients from forward-backward sums."""
    count = len(tags) // _WINDOW
    windows = np.arange(count * _WINDOW).reshape(count, _WINDOW)
    tagged = tags[windows].any(axis=1)
    rest = np.flatnonzero(~tagged)
    chosen = np.concatenate([np.flatnonzero(tagged), rest[::max(1, len(rest) // CLEAN_WINDOWS)]])
    tokens = windows[chosen].T
    found, truth = features[:, tokens], tags[tokens].astype(float)
    importance = np.where(tagged[chosen], 1.0, len(rest) / max(1, len(chosen) - tagged.sum()))
    weights, pairs = np.zeros(BUCKETS), np.array([[0.0, -3.0], [-1.0, -1.0]])
    squares, pair_squares = np.full(BUCKETS, 1e-6), np.full((2, 2), 1e-6)
    flat = found.reshape(-1)
    for _ in range(_STEPS):
        odds = np.exp(np.clip(weights[found].sum(axis=0), -30, 30))
        table = np.exp(pairs)
        ahead, back = np.ones((2, _WINDOW, len(chosen))), np.ones((2, _WINDOW, len(chosen)))
        state = np.stack([np.ones_like(odds), odds])
        for i in range(_WINDOW):
            ahead[:, i] = state[:, i] * (table.T @ ahead[:, i - 1] if i else 1.0)
            ahead[:, i] /= ahead[:, i].sum(axis=0)
        for i in range(_WINDOW - 2, -1, -1):
            back[:, i] = table @ (state[:, i + 1] * back[:, i + 1])
            back[:, i] /= back[:, i].sum(axis=0)
        both = ahead * back
        chance = both[1] / both.sum(axis=0)
        gradient = np.bincount(flat, np.broadcast_to((truth - chance) * importance, found.shape).reshape(-1), BUCKETS) - 0.05 * weights
        squares += gradient ** 2
        weights += 0.5 * gradient / np.sqrt(squares)
        joint = ahead[:, None, :-1] * table[:, :, None, None] * (state * back)[None, :, 1:]
        joint /= joint.sum(axis=(0, 1))
        real = np.stack([1 - truth, truth])
        seen = real[:, None, :-1] * real[None, :, 1:]
        change = ((seen - joint) * importance).sum(axis=(2, 3)) - 0.05 * pairs
        pair_squares += change ** 2
        pairs += 0.2 * change / np.sqrt(pair_squares)
    return Field(weights.astype(np.float32), pairs)


def train(texts: pa.Array, toxic: np.ndarray) -> Field | None:
    """Train on texts and their labels; None if either label is missing."""
    if not toxic.any() or toxic.all():
        return None
    powers, parts, first = tx.Powers(), [], [np.zeros(1, dtype=np.int64)]
    for _, _, data, offsets in tx.text_slices(texts):
        found, _, _, begins = _features(data, offsets, powers)
        parts.append(found.astype(np.int32))
        first.append(begins[1:] + first[-1][-1])
    features, begins = np.concatenate(parts, axis=1), np.concatenate(first)
    field = _fit_field(features, _tagged(features, begins, toxic))
    evidence = field.evidence(field.marginals(field.emission(features), begins), begins)
    # one-dimensional logistic regression by Newton's method; the small penalty keeps separable labels finite
    design, solution = np.stack([np.ones_like(evidence), evidence]), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(solution @ design, -30, 30)))
        curve = (design * (chance * (1 - chance))) @ design.T + 0.1 * np.eye(2)
        solution = solution + np.linalg.solve(curve, design @ (toxic - chance) - 0.1 * solution)
    field.offset, field.slope = map(float, solution)
    return field


def trained(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
            sample: int = SAMPLE) -> Field | None:
    """Train on the ``sample`` labelled rows with the lowest hashes of their ids, whatever the tables' sizes.

    ``labels`` names a document by ``doc_id``; rows with a null id or label are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
            .where(F.length("_text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen), "_id").select("_id", "_text", "_toxic").toArrow().sort_by("_id"))
    return train(rows["_text"].combine_chunks(), rows["_toxic"].to_numpy() > 0)


def _score(field: Field | None, keep_clean: bool, column: str = "_text"):
    def spans(data: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
        """Character offsets of neighbouring toxic words, taken together."""
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return [{"begin": int(lead[s - base]), "end": int(lead[e - base])} for s, e in zip(starts, ends)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tx.Powers()
        for batch in batches:
            scores, found = [np.empty(0)], []
            for row, stop, data, offsets in tx.text_slices(batch[column]):
                if field is None:
                    scores.append(np.zeros(stop - row))
                    found += [[]] * (stop - row)
                    continue
                features, starts, ends, first = _features(data, offsets, powers)
                chance = field.marginals(field.emission(features), first)
                scores.append(field.score(field.evidence(chance, first)))
                if not keep_clean:
                    bad = np.flatnonzero(chance >= 0.5)
                    cut = np.searchsorted(bad, first)
                    for i in range(stop - row):
                        at = bad[cut[i]:cut[i + 1]]
                        new = np.diff(at, prepend=-2) > 1
                        last = np.append(new[1:], True)[:len(at)]
                        found.append(spans(data[offsets[i]:offsets[i + 1]], offsets[i], starts[at[new]], ends[at[last]]) if len(at) else [])
            score = np.concatenate(scores)
            rest = batch.drop_columns([column])
            if keep_clean:
                yield rest.filter(pa.array(score < 0.5))
            else:
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(score), pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
                    names=[*rest.schema.names, "score", "spans"])

    return run


def toxicity(docs: DataFrame, field: Field | None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text from 0 to 1: ``doc_id, score, spans``, one row for each row of ``docs``.

    ``spans`` holds the character ranges of the toxic words. Null and empty texts get the score of a text without
    toxic words. Without a model (labels of one kind only) all scores are 0. Only the text is looked at.
    """
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
            .mapInArrow(_score(field, False),
                        f"doc_id {dict(docs.dtypes)[doc_id]}, score double, spans array<struct<begin:int,end:int>>"))


def without_toxic(docs: DataFrame, field: Field | None, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns unchanged."""
    scored = tx.free_name(docs, "_text")
    return docs.withColumn(scored, F.col(text)).mapInArrow(_score(field, True, scored), docs.schema)
