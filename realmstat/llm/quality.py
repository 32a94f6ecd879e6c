"""Quality rules: counts of a text's words, symbols and repetitions, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams are counted: one of trusted documents, one of the whole corpus. A text's score
is the mean log ratio of its n-grams. The threshold is fixed from all labelled documents, and every text is judged
by it. All of it is DataFrame work; the weights are a constant array in the query, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmstat.session import ensure_checkpoint_dir

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 14
#: Decimals of a score that the threshold tells apart. They bound the number of different scores it looks at.
DECIMALS = 4
MIN_WORDS = 50
MAX_REPEATED = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), SPACE[1:], " " * 5), " "), lambda word: word != "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that a text holds more than once."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda o: F.filter(
            F.transform(o, lambda s, k: F.when((F.get(o, k - 1)["h"] == s["h"]) | (F.get(o, k + 1)["h"] == s["h"]), s["i"])),
            lambda i: i.isNotNull()))
        return F.aggregate(F.array_sort(again), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda a, i: F.struct(
            (a["n"] + i + 3 - F.greatest(a["upto"], i)).alias("n"), (i + 3).alias("upto")), lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))


def _grams(words: Column) -> Column:
    """Buckets of pairs of neighbouring word endings, the last word's alone; endings carry over to new words."""
    ends = F.transform(words, lambda word: F.xxhash64(F.lower(F.substring(word, -3, 3))))
    return let(ends, lambda e: F.transform(
        e, lambda h, i: F.xxhash64(h, F.get(e, i + 1)).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")))


def gram_weights(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all; 0 without trusted ones.

    ``labels`` has a row for each labelled document: its ``id``, and ``good``, which is 1 for trusted ones.
    """
    # labels grow with the corpus, so they are not broadcast; buckets fit two bytes, which moves much less than the texts
    grams = docs.select(F.col(doc_id).alias("doc"), _grams(words(F.col(text))).cast("array<smallint>").alias("grams"))
    # a plain explode would first look for empty arrays, and compute all of them twice for it
    marked = (grams.join(labels.where("good = 1").hint("shuffle_hash"), F.col("doc") == F.col("id"), "left")
              .select(F.coalesce("good", F.lit(0)).alias("trusted"), F.explode_outer("grams").alias("gram")).where("gram is not null"))
    counts = marked.groupBy("gram").agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("target")).collect()
    raw, target = sum(r.raw for r in counts), sum(r.target for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts if target else []:
        # each bucket is smoothed towards the whole corpus, so rare n-grams weigh little
        expected = r.raw / raw
        weights[r.gram] = math.log((r.target + 10 * expected + 0.1) / (target + 10 + 0.1 * BUCKETS)
                                   / ((r.raw + 0.1) / (raw + 0.1 * BUCKETS)))
    return weights


def _score(words: Column, weights: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(_grams(words), F.lit(0.0), lambda sum_, gram: sum_ + F.get(table, gram))
    return F.when(F.size(words) > 0, total / F.size(words)).otherwise(F.lit(0.0))


def threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score that best separates all labelled documents (``id``, ``good``), both kinds counting alike.

    ``scored`` has ``doc_id, score``. Without both kinds nothing is rejected.
    """
    rows = (scored.join(labels, F.col("doc_id") == F.col("id")).groupBy(F.round("score", DECIMALS).alias("score"))
            .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("score").collect())
    good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not good or not bad:
        return -math.inf
    best, chosen, lost, caught = 0.0, -math.inf, 0, 0
    for r, following in zip(rows, rows[1:]):
        lost, caught = lost + r.good, caught + r.bad
        if caught / bad - lost / good > best:
            best, chosen = caught / bad - lost / good, (r.score + following.score) / 2
    return chosen


def labelled(labels: DataFrame, *, doc_id: str = "doc_id", label: str = "quality") -> DataFrame:
    """All labelled ids, once each: ``id, good``. A document with contradicting labels is not good."""
    return (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
            .groupBy(F.col(doc_id).alias("id")).agg(F.min(label).cast("int").alias("good")))


def judged(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every text: one row for each row of ``docs``.

    Returns ``doc_id, n_words, word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in
    repeated three-word windows), ``score`` and ``kept`` (not failed, and a score of at least the threshold).
    Null and empty texts have no words and fail. Without labels the score is 0 and decides nothing. Repeated rows
    and ids are judged one by one; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labelled(labels, doc_id=doc_id)
    weights = gram_weights(docs, known, doc_id=doc_id, text=text)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    counted = docs.select(F.col(doc_id).alias("doc_id"), let(words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.translate(body, SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words"), _score(w, weights).alias("score"))).alias("c")).select("doc_id", "c.*")
    # the threshold and the verdicts need the same scores
    counted = counted.checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(threshold(counted, known)))))
