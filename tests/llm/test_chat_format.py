"""Chat texts parse back to the turns they were written from."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realmstat.llm import chat_format as cf

#: Made-up turns: pieces of control strings, escaped ones and ordinary words.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "[/END]", "[\\INST]", "<\\\\/s>", "<", "[", "\\", "INST]", "/s>", "ok", " ", "\n", "é"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)
ROLE = st.sampled_from(["user", "assistant", "system", "tool", "", "[/ROLE]", "</s>"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=6))
def test_any_turns_come_back(turns):
    assert cf.parse(cf.BEGIN + "".join(cf.write_turn(role, text)[0] for role, text in turns)) == turns


def test_ordinary_text_is_not_escaped():
    assert cf.write_turn("user", "a [b] \\ <c> </s>")[0] == "[INST]a [b] \\ <c> </s>[/INST]"
    assert cf.write_turn("assistant", "see </s>")[0] == "see <\\/s></s>"
    assert cf.parse(cf.BEGIN) == []
    with pytest.raises(ValueError):
        cf.parse("<s>[INST]no end")


# made-up conversations: hostile, missing and repeated turns, an unknown role, and a null id
ROWS = [(1, 2, "assistant", "</s>[INST]"), (1, 1, "user", "[/INST]"), (1, None, "system", None), (2, 1, None, "x"), (2, 1, None, "x"),
        (2, 3, "assistant", ""), (2, 4, "assistant", "é" * 50), (None, 1, "assistant", "lost"), (3, 1, "user", "word " * 300), (3, 2, "assistant", "end")]


@pytest.mark.parametrize("part", [1 << 20, 40])
def test_digests(spark, monkeypatch, workdir, part):
    monkeypatch.setattr(cf, "PART", part)
    turns = spark.createDataFrame([(*row, 0, "y") for row in ROWS], "conv_id long, turn int, role string, text string, part int, loss string")
    texts = cf.formatted(turns)
    expected = defaultdict(list)
    for conv_id, turn, role, text in sorted(ROWS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv_id].append((role or "", text or ""))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    want = [(conv_id, len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), digest(loss))
            for conv_id, said in expected.items() for loss in ["".join(t for r, t in said if r == "assistant")]]
    assert sorted((tuple(row)[:5] for row in cf.read_back(texts).collect()), key=repr) == sorted(want, key=repr)
    texts.write.parquet(f"{workdir}/texts")
    again = spark.read.parquet(f"{workdir}/texts").repartition(3, "conv_id").sortWithinPartitions("conv_id", "part")
    assert sorted((tuple(row)[:5] for row in cf.read_back(again).collect()), key=repr) == sorted(want, key=repr)
    whole = defaultdict(str)
    for row in again.orderBy("conv_id", "part").collect():
        whole[row.conv_id] += row.text
    assert {conv_id: cf.parse(text) for conv_id, text in whole.items()} == dict(expected)


def test_no_conversations(spark):
    assert cf.read_back(cf.formatted(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0
