"""Group rare spellings under the frequent word one letter away.

Two words one letter apart agree in the first or in the second half of their letters. A suffix index over the
delimited words finds that half exactly, as a range of suffix ranks, and then extends the range letter by letter
over the other half, allowing for one inserted, deleted or replaced letter. An index of the words read backwards
serves errors in the other half. Words are shared out by their exact halves, so that each task indexes the words
that its searches can reach.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmstat.llm import text as tx
from realmstat.llm.word_counts import word_counts
from realmstat.session import ensure_checkpoint_dir, scratch_path

#: Words that a task indexes at a time, and words with the same half from which on they are split up.
INDEXED, SPLIT = 100_000, 20_000
#: Words searched at a time.
SEARCHED = 20_000

_LETTERS = tx.byte_class(lambda b: 97 <= b <= 122)


def _inside(data: np.ndarray) -> np.ndarray:
    """Bytes of the letters a-z and of U+00C0 to U+00FF, which take two bytes, 0xC3 first."""
    lead = data == 0xC3
    inside = _LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def word_finder(least_length: int):
    """Find runs of Latin letters of at least ``least_length`` code points."""
    def find(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, _ = tx.word_ranges(_inside(data).view(np.uint8), offsets, np.array([False, True] + [False] * 254))
        leads = np.flatnonzero(data == 0xC3)
        long = ends - starts - np.searchsorted(leads, ends) + np.searchsorted(leads, starts) >= least_length
        return starts[long], ends[long]
    return find


#: What stands around words in the indexed text, and at its end; both are less than any letter.
_BOUND, _END = b"\1", b"\0"


class SuffixIndex:
    """Ranges of suffix ranks over sorted, distinct words of one byte per letter."""

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(_BOUND + b"".join(word + _BOUND for word in words) + _END, dtype=np.uint8)
        self.size = len(text)
        order = self._sorted_suffixes(text)
        #: the byte before each suffix, by rank
        self.before = text[order - 1]
        self.places = np.sort(self.before.astype(np.int64) * self.size + np.arange(self.size))
        self.letters = np.unique(text)[2:]
        #: ranks of the suffixes that begin with a bound: the last bound, then one for each word, in the words' order
        self.bounds = 1, 2 + len(words)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Sort all suffixes by their first 8 bytes, then by twice as many each time."""
        padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
        keys = np.zeros(len(text), dtype=np.uint64)
        for i in range(8):
            keys = (keys << np.uint64(8)) | padded[i:i + len(text)]
        width = 8
        while True:
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(len(text), dtype=np.int64)
            ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
            if ranks[order[-1]] == len(text) - 1:
                return order
            keys = ranks * len(text)
            keys[:-width] += ranks[width:]
            width *= 2

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one letter before what each range matches; a range without match comes out empty."""
        keys = letters.astype(np.int64) * self.size
        return np.searchsorted(self.places, keys + low), np.searchsorted(self.places, keys + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that stand before a match: (number of the range, letter), each once."""
        sizes = high - low
        few = np.flatnonzero(sizes <= len(self.letters))
        upto = np.cumsum(sizes[few])
        of = np.repeat(few, sizes[few])
        at = np.arange(len(of)) - np.repeat(upto - sizes[few], sizes[few]) + low[of]
        found = np.unique(of * 256 + self.before[at])
        found = found[found % 256 > _BOUND[0]]
        many = np.flatnonzero(sizes > len(self.letters))
        return (np.concatenate([found // 256, np.repeat(many, len(self.letters))]),
                np.concatenate([found % 256, np.tile(self.letters, len(many))]).astype(np.uint8))


def search(index: SuffixIndex, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexed words that differ from a word by one letter outside its last ``exact`` letters.

    Returns numbers of searched and of indexed words; a pair may come twice.
    """
    text = np.frombuffer(b"".join(words), dtype=np.uint8)
    ends = np.cumsum([len(word) for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    error_from = ends - exact
    # ranges without an error yet: the word, the place before which all letters match, and the range
    word = np.arange(len(words))
    at, low, high = ends, *(np.full(len(words), bound) for bound in index.bounds)
    found = []
    # the same with one error
    tail = [np.empty(0, dtype=np.int64)] * 4
    while len(word) or len(tail[0]):
        changed = [tail]
        free = at <= error_from[word]
        if free.any():
            w, a, lo, hi = word[free], at[free], low[free], high[free]
            more = a > starts[w]
            # a letter less; of equal neighbours, only the last one is left out
            less = more & ((a == error_from[w]) | (text[a - 1] != text[np.minimum(a, len(text) - 1)]))
            changed.append([w[less], a[less] - 1, lo[less], hi[less]])
            of, letters = index.letters_before(lo, hi)
            lo, hi = index.extend(letters, lo[of], hi[of])
            w, a, more = w[of], a[of], more[of]
            # a letter more, not the one that follows if that place was tried before
            extra = (a == error_from[w]) | (letters != text[np.minimum(a, len(text) - 1)])
            other = more & (letters != text[a - 1])
            changed += [[w[extra], a[extra], lo[extra], hi[extra]], [w[other], a[other] - 1, lo[other], hi[other]]]
        w, a, lo, hi = (np.concatenate(x) for x in zip(*changed))
        done = a == starts[w]
        first, last = index.extend(np.full(int(done.sum()), _BOUND[0]), lo[done], hi[done])
        whole = last > first
        found.append((w[done][whole], first[whole] - index.bounds[0] - 1))
        w, a, lo, hi = w[~done], a[~done] - 1, lo[~done], hi[~done]
        lo, hi = index.extend(text[a], lo, hi)
        alive = hi > lo
        tail = [w[alive], a[alive], lo[alive], hi[alive]]

        more = at > starts[word]
        word, at, low, high = word[more], at[more] - 1, low[more], high[more]
        low, high = index.extend(text[at], low, high)
        alive = high > low
        word, at, low, high = word[alive], at[alive], low[alive], high[alive]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 2


def _search_share(table: pa.Table) -> pa.Table:
    """Search the asked words of a share among its indexed ones."""
    table = table.combine_chunks()
    back, counts = table["back"][0].as_py(), table["n"].to_numpy()
    spelled = [word.encode("latin-1") for word in table["spelled"].to_pylist()]
    indexed, asked = table["indexed"].to_numpy(), table["asks"].to_numpy()
    known = {spelled[i]: counts[i] for i in np.flatnonzero(indexed)}
    asking = sorted({spelled[i] for i in np.flatnonzero(asked)})
    words = sorted(known)
    pairs = []
    index = SuffixIndex(words) if words else None
    for begin in range(0, len(asking) if words else 0, SEARCHED):
        some = asking[begin:begin + SEARCHED]
        # an error in the middle letter belongs to the words read forwards
        a, b = search(index, some, np.array([(len(word) + back) // 2 for word in some]))
        pairs += {(some[i], words[j]) for i, j in zip(a.tolist(), b.tolist())}
    turn = -1 if back else 1
    return pa.table({"word": pa.array([a[::turn].decode("latin-1") for a, _ in pairs], pa.string()),
                     "near": pa.array([b[::turn].decode("latin-1") for _, b in pairs], pa.string()),
                     "near_n": pa.array([known[b] for _, b in pairs], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one letter apart, in both directions: ``word, near, near_n``.

    ``words``: distinct ``word`` of at least two letters up to U+00FF, and their count ``n``.
    """
    sides = words.select("n", F.explode(F.array(F.struct(F.lit(0).alias("back"), F.col("word").alias("spelled")),
                                                F.struct(F.lit(1).alias("back"), F.reverse("word").alias("spelled")))).alias("side")).select("n", "side.*")

    def half(length: Column) -> Column:
        return F.expr("spelled").substr(F.length("spelled") - length + 1, length)

    def exact(length: Column) -> Column:
        return F.floor((length + F.col("back")) / 2).cast("int")

    length = F.length("spelled")
    # words a letter shorter or longer may ask for this one by a half of another length
    keyed = (sides.withColumn("size", F.explode(F.array(exact(length - 1), exact(length + 1))))
             .withColumn("asks", F.col("size") == exact(length)).withColumn("half", half(F.col("size"))))
    # a half with very many words is split: each part indexes some of them and is searched for all
    crowded = (keyed.groupBy("back", "half").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > SPLIT)
               .withColumn("parts", F.ceil(F.col("members") / SPLIT).cast("int")).drop("members"))
    dealt = keyed.join(crowded, ["back", "half"], "left").na.fill(1, ["parts"])
    mine = F.pmod(F.xxhash64("spelled"), F.col("parts")).cast("int")
    dealt = (dealt.withColumn("mine", mine)
             .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("mine"))))
             .withColumn("indexed", F.col("part") == F.col("mine")))
    shares = max(1, math.ceil(4 * words.count() / INDEXED))
    pairs = (dealt.withColumn("share", F.pmod(F.xxhash64("half", "part"), F.lit(shares)))
             .select("back", "share", "spelled", "n", "indexed", "asks").groupBy("back", "share")
             .applyInArrow(_search_share, "word string, near string, near_n bigint"))
    return pairs.repartition("word").dropDuplicates(["word", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: ``word, root``. Each round doubles the steps taken."""
    ensure_checkpoint_dir(forms.sparkSession)
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Assign rare spellings to frequent ones: ``word, form, root, n, n_near, form_n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in the column ``text``, with only A-Z lower-cased, of at
    least ``least_length`` letters and ``least_count`` occurrences. Two words are near if one inserted, deleted or
    replaced letter turns one into the other. A word's form is its most frequent near word (ties: the first in code
    point order), if that is at least ``ratio`` times as frequent (over 1, so that forms lead upwards); else null. Its
    root is the last word that forms lead to, or the word itself. ``n_near`` counts near words.

    Null and empty texts have no words; repeated rows count as often as they occur; an empty table gives no rows.
    """
    if least_length < 2 or ratio < 2:
        raise ValueError("words need two letters and forms twice the occurrences, at least")
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "spelling")
    word_counts(docs, word_finder(least_length)).where(F.col("n") >= least_count).select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    (words.join(best, "word", "left")
     .select("word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
             F.when(frequent, -F.col("best.less")).alias("form_n")).write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
