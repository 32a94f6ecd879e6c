"""The corpus operators against brute-force versions, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from realmstat.llm import (decontamination, line_runs, near_duplicates, packing, personal_data, quality, repeated_bytes,
                           toxicity, url_filters, web_archives)
from realmstat.llm.components import connected_components

DOCS = "doc_id long, text string, n_words string, node int, `key` string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeéß") for _ in range(pick.randint(2, 8))) for _ in range(count))


SHARED = _prose(1, 90)
TEXTS = [None, "", "   \n ", "One", SHARED, SHARED, SHARED.upper(), f"{_prose(2, 30)} {SHARED}\nend", SHARED.replace(SHARED.split()[40], "x"),
         _prose(3, 3000), "a\n" * 50, f"{_prose(4, 20)}\n{SHARED}\n{_prose(5, 20)}", "日本語 don't 12,5 <|endoftext|>"]
ROWS = [(i, t, "other", 1, None) for i, t in enumerate(TEXTS)] + [(4, SHARED, "other", 1, None), (None, SHARED, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def _sorted(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def test_contamination(spark, docs):
    items = [(7, " ".join(SHARED.split()[20:45])), (8, "one"), (9, None), (None, SHARED), (7, "no such words")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for doc_id, text, *_ in ROWS:
        have, hit, ids = words(text), set(), set()
        for item, wanted in items:
            wanted = words(wanted)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids |= {str(item)} - {"None"}
        expected.append((doc_id, len(have), len(hit), sorted(ids), bool(hit)))
    assert _sorted(found.drop("text_key").collect()) == _sorted(expected)
    clean = decontamination.without_contaminated(docs, spark.createDataFrame(items[:1], "item_id long, text string"))
    assert clean.columns == docs.columns and clean.where("text is null").count() == 1


def test_short_benchmark_items_reject_no_document(spark, workdir):
    rows = [(1, "yes, the answer is at hand"), (2, f"yes {SHARED}"), (3, None)]
    items = [(1, "Yes"), (2, "the answer"), (3, " ".join(SHARED.split()[20:30]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), workdir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, size, percent):
    def shingles(text):
        have = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(have[i:i + size]) for i in range(max(1, len(have) - size + 1))} if have else set()

    sets = [shingles(row[1]) for row in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((row[0] for row, h in zip(ROWS, group) if h == g and row[0] is not None), default=None) for g in group}
    expected = [(row[0], len(s), least[g], row[0] == least[g]) for row, s, g in zip(ROWS, sets, group)]
    found = near_duplicates.near_duplicate_groups(docs, shingle=size, percent=percent)
    assert _sorted(found.drop("text_key").collect()) == _sorted(expected)
    kept = near_duplicates.without_near_duplicates(docs, shingle=size, percent=percent)
    assert kept.columns == docs.columns
    assert sum(bool((r.text or "").split()) for r in kept.collect()) == len({g for g, s in zip(group, sets) if s})


def test_packing(docs):
    whole = Tokenizer.from_file(TOKENIZER)
    ids = {row[0]: np.array([*whole.encode(row[1] or "", add_special_tokens=False).ids, 2], dtype="<u4") for row in ROWS}
    rows = packing.packed_documents(docs, TOKENIZER, limits=(256, 8, 256)).collect()
    for row in rows:
        assert zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes()) == row.ids_crc32
        assert row.doc_tokens == len(ids[row.doc_id])
    assert sum(r.length for r in rows) == sum(len(ids[row[0]]) for row in ROWS)
    filled, segments = Counter(), Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
        segments[row.sequence_id] += 1
    assert max(filled.values()) <= 256 and max(segments.values()) <= 8


def test_fill_keeps_every_limit():
    needs = np.random.default_rng(1).integers(1, 60, (400, 3))
    bins, turns = packing.fill(needs, (100, 90, 80))
    assert sorted(turns) == list(range(400))
    assert all((needs[bins == b].sum(axis=0) <= (100, 90, 80)).all() for b in set(bins))


def test_toxicity(docs):
    # made-up sentences; "grubble" and its forms stand for insults
    texts = [f"{_prose(i, 40)} {'grubble' + _prose(i, 1)[:2] if i % 3 == 0 else ''} {_prose(i + 999, 40)}" for i in range(600)]
    toxic = np.arange(600) % 3 == 0
    field = toxicity.train(pa.array(texts[:400]), toxic[:400])
    spark = docs.sparkSession
    held = toxicity.toxicity(spark.createDataFrame(list(enumerate(texts))[400:], "doc_id long, text string"), field).collect()
    assert sum((r.score >= 0.5) == toxic[r.doc_id] for r in held) >= 190
    assert any(texts[r.doc_id][s.begin:s.end].startswith("grubble") for r in held for s in r.spans)
    scored = toxicity.toxicity(docs, field).collect()
    assert len(scored) == len(ROWS) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score < 0.5 and not r.spans for r in scored if r.doc_id in (0, 1, 2))
    assert toxicity.without_toxic(docs, field).columns == docs.columns
    assert {r.score for r in toxicity.toxicity(docs, None).collect()} == {0.0}


def test_marginals_match_the_whole_chain():
    random_ = np.random.default_rng(3)
    field = toxicity.Field(np.zeros(1), np.array([[0.4, -2.0], [-1.0, 0.5]]))
    first = np.array([0, 1, 1, 700, 1500])
    emission = random_.normal(0, 2, 1500)
    found = field.marginals(emission, first)
    for begin, end in zip(first[:-1], first[1:]):
        ahead, back, table = [], [np.ones(2)], np.exp(field.pairs)
        for e in emission[begin:end]:
            state = np.array([1, np.exp(e)]) * (ahead[-1] @ table if ahead else 1)
            ahead.append(state / state.sum())
        for e in emission[begin + 1:end][::-1]:
            state = table @ (np.array([1, np.exp(e)]) * back[-1])
            back.append(state / state.sum())
        both = np.array(ahead) * np.array(back[::-1][:end - begin]) if end > begin else np.empty((0, 2))
        assert np.allclose(found[begin:end], both[:, 1] / both.sum(axis=1))


def test_repeated_lines(spark):
    run = f"{_prose(11, 15)}\n{_prose(12, 15)}"
    rows = [(1, f"first\n{run}\nlast"), (2, f"other\n{run}\n\nends"), (3, run), (4, "first\nlast"), (5, None), (6, ""), (3, run)]
    found = line_runs.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), count="gone").collect()
    assert _sorted(found) == _sorted([(1, rows[0][1], 0), (2, "other\n\nends", 2), (3, "", 2), (3, "", 2), (4, "first\nlast", 0),
                                      (5, None, 0), (6, "", 0)])


def test_repeated_bytes(docs):
    texts = [(row[0], (row[1] or "").encode()) for row in ROWS]
    seen = Counter(text[i:i + 100] for _, text in texts for i in range(len(text) - 99))
    expected = []
    for doc_id, text in texts:
        gone = {j for i in range(len(text) - 99) if seen[text[i:i + 100]] > 1 for j in range(i, i + 100)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected.append((doc_id, len(text), len(gone), len([i for i in gone if i - 1 not in gone]), hashlib.sha256(kept).hexdigest()))
    found = repeated_bytes.without_repeated_bytes(docs, length=100).collect()
    assert _sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found) == _sorted(expected)


def test_quality_counts(spark, docs):
    labels = spark.createDataFrame([(4, 1), (10, 0), (None, 1)], "doc_id long, quality int")
    found = {(r.doc_id, r.n_words, r.n_repeat_words, r.n_dup_lines, r.base_failed) for r in quality.judged(docs, labels).collect()}
    assert {(10, 50, 50, 49, True), (0, 0, 0, 0, True), (3, 1, 0, 0, True), (9, 3000, 0, 0, False)} <= found


def test_quality_learns_from_every_label(spark):
    # made-up texts of 60 words; a single bad one among many good ones must still count, wherever its id's hash puts it
    ids = spark.range(10_001).withColumn("last", F.rank().over(Window.orderBy(F.xxhash64("id").desc())) == 1)
    word = F.concat(F.lit("w"), (F.col("id") * 31 + F.col("i") * F.col("i")) % 997, F.when(F.col("last"), "z").otherwise("a"))
    docs = (ids.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(60)))).groupBy(F.col("id").alias("doc_id"), "last")
            .agg(F.concat_ws(" ", F.collect_list(word)).alias("text")))
    labels = docs.select("doc_id", (~F.col("last")).cast("int").alias("quality"))
    assert quality.judged(docs, labels).where("not kept").select("doc_id").collect() == docs.where("last").select("doc_id").collect()


def test_personal_data(spark):
    # made-up addresses and numbers
    texts = ["a@b.c_d@e.f x@y.z 1.2.3.4.5.6.7.8 999.1.1.1", "é😀 4111 1111-1111 1111 +49 (30) 123456-7", None, "", "1" * 5000 + " a@b"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.begin:s.end]) for s in r.spans if s.base] for r in found}
    assert spans == {0: [("email", "a@b.c"), ("email", "_d@e.f"), ("email", "x@y.z"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
                     1: [("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 123456-7")], 2: [], 3: [], 4: []}


def test_personal_data_side_by_side(spark):
    # made-up numbers
    cards, phone = ["4111111111111111", "5500005555555559", "4111 1111 1111 1111"], "+1 (826) 555-4081"
    texts = [f"{cards[0]} {cards[1]}", f"1234 {cards[2]}", f"é {phone} 190.137.223.204", "Tel.: (826) 555-4081", "item 826 555-4081", f"{phone} {cards[0]}"]
    wanted = [{cards[0], cards[1]}, {cards[2]}, {phone, "190.137.223.204"}, {"(826) 555-4081"}, set(), {phone, cards[0]}]
    # single finds and numbers of other kinds, from which the labelers' reliability is estimated
    texts += [f"a {t} b" for t in [*cards, phone] for _ in range(20)] + [f"x{i}=9{i:011d}3/ +{i}-0, part {i + 500}-4081 {i + 100}" for i in range(99)]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: {texts[r.doc_id][s.begin:s.end] for s in r.spans} for r in found}
    assert [spans[i] & set().union(*wanted, {texts[0], "826 555-4081"}) for i in range(len(wanted))] == wanted


def test_blocks_follow_aliases(spark):
    rules = [url_filters.Rule("block", "bad.org", "/"), url_filters.Rule("allow", "ok.net", "/")]
    pages = [(1, "http://bad.org/x", None), (2, "https://www.a.com/1?u=2", '<link rel="canonical" href="http://b.com/2">'),
             (3, "http://b.com/2/", '<meta http-equiv="refresh" content="0;url=http://bad.org/y">'), (4, "http://c.com/", ""),
             (5, "http://ok.net/", '<link href="http://bad.org/z" rel=canonical>'), (6, None, None), (7, "no url", "")]
    found = url_filters.filtered(spark.createDataFrame(pages, "page_id int, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in found.collect()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}


def test_pages_that_differ_in_their_query_are_different(spark):
    pages = [(1, "http://a.com/view?id=1#top", '<link rel="canonical" href="http://bad.org/x">'), (2, "http://a.com/view?id=2", None), (3, "http://www.a.com/view/?id=1", "")]
    schema, rules = "page_id int, url string, html string", [url_filters.Rule("block", "bad.org", "/")]
    found = url_filters.filtered(spark.createDataFrame(pages, schema), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "block"}
    assert url_filters.filtered(spark.createDataFrame([], schema), rules).count() == 0


def test_no_pages_make_no_archives(spark, workdir):
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/w")
    assert web_archives.read_archives(spark.read.parquet(f"{workdir}/w")).count() == 0


def test_stages_take_any_other_columns(spark):
    names = ["_text", "_Deleted", "_drop_key", "_run_id", "_hit_id", "text_key"]
    docs = spark.createDataFrame([(i, t, *range(6)) for i, t in enumerate(TEXTS)], "doc_id long, text string, " + ", ".join(f"{name} int" for name in names))
    items = spark.createDataFrame([(1, SHARED)], "item_id long, text string")
    stages = [lambda d: toxicity.without_toxic(d, None), line_runs.without_repeated_lines, near_duplicates.without_near_duplicates,
              lambda d: decontamination.without_contaminated(d, items)]
    for stage in stages:
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert kept.count() > 0 and {tuple(r)[2:] for r in kept.collect()} == {tuple(range(6))}


def test_archives_round_trip(spark, workdir):
    pages = [(i, f"http://a/{i}", f"<p>{_prose(i % 5, 80)}</p>") for i in range(60)] + [(None, None, None), (99, "u", "")]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/w")
    files = spark.read.parquet(f"{workdir}/w")
    rows = web_archives.read_archives(files).collect()
    assert len(rows) == 62 and not any(r.problem for r in rows)
    html = {str(i): h for i, _, h in pages}
    assert all(bytes(r.payload).decode() == html[r.page] for r in rows if r.record_type == "response" and r.page)
    assert all(html[r.page] == html[r.refers_to] for r in rows if r.record_type == "revisit" and r.page)
    # an archive cut short on purpose
    cut = spark.createDataFrame([(f.path, bytes(f.content[:-9])) for f in files.collect()], "path string, content binary")
    assert any(r.problem for r in web_archives.read_archives(cut).collect())


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (7, 3), (60, 61), (None, 5), (61, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 60: 60, 61: 60}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (decontamination.contamination(none, items), near_duplicates.near_duplicate_groups(none), packing.packed_documents(none, TOKENIZER),
                   toxicity.toxicity(none, None), line_runs.without_repeated_lines(none), repeated_bytes.without_repeated_bytes(none),
                   quality.judged(none, labels), personal_data.personal_data(none)):
        assert result.count() == 0
    assert toxicity.trained(none, labels) is None
