"""Token ids of whole text columns, encoding each distinct word once per task."""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pandas as pd

from realmstat.llm import text as tx

#: The split pattern for which words separated by white space or by a change of character class are independent.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Remembered words; more start the memory anew.
MEMORY = 1 << 20

_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER, _WHOLE = range(6)


def _ascii_class(byte: int) -> int:
    if byte == 32 or 9 <= byte <= 13:
        return _SPACE
    if 65 <= byte <= 90 or 97 <= byte <= 122:
        return _LETTER
    if 48 <= byte <= 57:
        return _DIGIT
    # apostrophes join words in the pattern, and '<' can start a special token
    return _SIGN if 32 < byte < 127 and chr(byte) not in "'<" else _OTHER


_CLASSES = np.array([_ascii_class(byte) for byte in range(256)], dtype=np.uint8)


class WordEncoder:
    """Encode texts with a word tokenizer given as its JSON text.

    Runs of Latin letters, single digits and runs of ASCII signs are encoded one by one and remembered. Anything
    else is encoded together with all that stands between the same white space. The result equals encoding each
    text whole, without special tokens.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        if SPLIT not in json.dumps(parts["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\"):
            raise ValueError("the tokenizer splits words by another pattern")
        parts |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}}
        self.word = Tokenizer.from_str(json.dumps(parts))
        self.powers = tx.Powers()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(0, dtype=np.uint32)
        self.begins = self.sizes = np.empty(0, dtype=np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's begin (one entry more than texts)."""
        kinds = self._kinds(data, offsets)
        starts, ends = self._segments(kinds, offsets)
        folded = tx.LOWER[data]
        codes, hashes = pd.factorize(tx.span_hashes(folded, starts, ends, self.powers))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)
        places = self._places(hashes, first, folded, starts, ends, kinds)[codes]
        sizes = self.sizes[places]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begins[places] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]

    @staticmethod
    def _kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        kinds = _CLASSES[data]
        # two-byte Latin letters from À to ÿ; the multiplication and division signs lie among them
        lead = np.flatnonzero(data[:-1] == 0xC3)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = _LETTER
        other = np.flatnonzero(kinds == _OTHER)
        if len(other):
            starts, ends, _ = tx.word_ranges(data, offsets, tx.NOT_SPACE)
            joined = np.unique(np.searchsorted(starts, other, "right") - 1)
            change = np.zeros(len(data) + 1, dtype=np.int8)
            change[starts[joined]] += 1
            np.subtract.at(change, ends[joined], 1)
            kinds[np.cumsum(change[:-1], dtype=np.int8) > 0] = _WHOLE
        return kinds

    @staticmethod
    def _segments(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.ones(len(kinds) + 1, dtype=bool)
        cut[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        used = kinds[cuts[:-1]] != _SPACE
        return cuts[:-1][used], cuts[1:][used]

    def _places(self, hashes, first, data, starts, ends, kinds) -> np.ndarray:
        """Where the ids of each distinct segment are remembered; new ones are encoded."""
        if len(self.known) > MEMORY:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            raw = data.tobytes()
            at = first[new]
            words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            joined = kinds[starts[at]] == _WHOLE
            plain = iter(self.word.encode_batch_fast([w.lower() for w, j in zip(words, joined) if not j], add_special_tokens=False))
            mixed = iter(self.whole.encode_batch_fast([w for w, j in zip(words, joined) if j], add_special_tokens=False))
            ids = [next(mixed if j else plain).ids for j in joined]
            sizes = np.array([len(i) for i in ids], dtype=np.int64)
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
            self.known.update(zip((keys[i] for i in new), range(len(self.sizes), len(self.sizes) + len(new))))
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(ids), dtype=np.uint32)])
        return np.array([self.known[key] for key in keys], dtype=np.int64)
