"""Spelling variants and source divergence against brute-force versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from realmstat.llm import spelling_variants as sv
from realmstat.llm.source_divergence import divergence


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(texts: list[str | None], least_length: int) -> list[tuple]:
    n = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(text)) if len(w) >= least_length)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), c, len(near[w]), n[form[w]] if w in form else None) for w, c in n.items())


def _words(seed: int) -> list[str | None]:
    """Made-up words of few letters, so that many lie one letter apart, with runs of one letter and a chain of forms."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(5, 9))) for _ in range(400)]
    words += ["a" * size for size in range(4, 40)] + ["ÿ" * 6, "Zzzzzzz" * 30]
    texts = [" ".join([word] * pick.choice([1, 2, 3, 30])) for word in words]
    chain = " ".join(["planets"] * 900 + ["plannets"] * 80 + ["plannetts"] * 7 + ["PLANETS"])
    return [*texts, chain, chain, None, "", "12 -- 日本語のテキスト×÷"]


@pytest.mark.parametrize(("seed", "split"), [(1, 20_000), (2, 3)])
def test_spelling_variants(spark, monkeypatch, seed, split):
    # the second case splits crowded halves and deals the words out to many tasks
    monkeypatch.setattr(sv, "SPLIT", split)
    monkeypatch.setattr(sv, "INDEXED", 5 * split)
    monkeypatch.setattr(sv, "SEARCHED", 100)
    texts = _words(seed)
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert sorted(map(tuple, sv.spelling_variants(docs, least_length=5).collect()), key=repr) == sorted(_variants(texts, 5), key=repr)


def test_spelling_variants_of_nothing(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        sv.spelling_variants(spark.createDataFrame([], "text string"), ratio=1)


def _divergence(rows: list[tuple], least: int, top: int = 10) -> list[tuple]:
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))) for text, lang, source, *_ in rows]
    out = []
    for lang in {doc[0] for doc in docs}:
        held, counts, total = Counter(), defaultdict(Counter), Counter()
        for _, source, words in (doc for doc in docs if doc[0] == lang):
            held.update(set(words))
            counts[source].update(words)
            total.update(words)
        kept = [w for w, c in held.items() if c >= least]

        def prices(count, kept=kept):
            n = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (n + 2 * len(kept)) for w in kept}

        def gap(p, q):
            return (p - q)**2 // (p + q)

        price, usual = {source: prices(count) for source, count in counts.items()}, prices(total)
        for source, own in price.items():
            parts = {"pair": [(-sum(gap(own[w], price[o][w]) for w in kept), o.encode()) for o in price if o != source],
                     "term": [(-gap(own[w], usual[w]), w.encode()) for w in kept if counts[source][w] and own[w] > usual[w]]}
            out += [(lang, source, part, item.decode(), -value, rank) for part, items in parts.items()
                    for rank, (value, item) in enumerate(sorted(items), 1) if part == "pair" or rank <= top]
    return sorted(out)


@pytest.mark.parametrize(("sources", "terms", "least"), [(64, 1 << 13, 3), (2, 5, 2), (64, 8, 1000)])
def test_divergence(spark, monkeypatch, sources, terms, least):
    # the second case cuts the matrix into many blocks; the third keeps no terms
    monkeypatch.setattr("realmstat.llm.source_divergence.SOURCES", sources)
    monkeypatch.setattr("realmstat.llm.source_divergence.TERMS", terms)
    pick = random.Random(3)
    words = ["".join(pick.choice("abcé") for _ in range(3)) for _ in range(40)]
    rows = [(" ".join(pick.choices(words[: pick.randint(1, 40)], k=pick.randint(1, 30))), pick.choice(["en", None]),
             pick.choice(["a", "b", "c", "é", "Z", None]), 1) for _ in range(200)]
    rows += [(None, "en", "silent", 1), ("", None, None, 1), ("one two", "xx", "alone", 1), ("12 34", "yy", "p", 1), ("", "yy", "q", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, number int")
    assert sorted(map(tuple, divergence(docs, least_docs=least).collect())) == _divergence(rows, least)


def test_divergence_of_nothing(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
