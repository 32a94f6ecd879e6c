"""Write conversations as training text that a parser can take apart again, whatever the turns say.

The grammar of the text::

    conversation = "<s>" turn*
    turn         = "[INST]" text "[/INST]"                         user
                 | "<<SYS>>" text "<</SYS>>"                       system
                 | "[ROLE]" role "[/ROLE]" text "[/END]"           any other role
                 | text "</s>"                                     assistant

A turn is first written as it is and parsed. If that does not give the same turn, its text holds control strings
that conflict with the grammar: each gets a backslash after its first character, and the parser takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN = "<s>"
#: What stands before and after the text of a turn, by role. Roles without an entry are named in the text.
MARKS = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": ("", "</s>")}
NAMED = ("[ROLE]", "[/ROLE]", "[/END]")
#: A control string, with the backslashes that escape it.
CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|/END\]|/?s>|</?SYS>>)")
ESCAPED = re.compile(CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
#: Characters from which on a conversation goes on in another row.
PART = 1 << 20

PARTS = "conv_id {kind}, part int, text string, loss array<struct<begin: int, end: int>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def parse_turn(text: str, at: int) -> tuple[str, str, int]:
    """Role and text of the turn that begins at a place, and where it ends."""
    role = next((role for role, (begin, _) in MARKS.items() if begin and text.startswith(begin, at)), "assistant")
    begin, end = MARKS[role]
    if text.startswith(NAMED[0], at):
        named, end = text.find(NAMED[1], at), NAMED[2]
        if named < 0:
            raise ValueError(f"unfinished role at {at}")
        role, at, begin = unescape(text[at + len(NAMED[0]):named]), named, NAMED[1]
    stop = text.find(end, at + len(begin))
    if stop < 0:
        raise ValueError(f"unfinished turn at {at}")
    return role, unescape(text[at + len(begin):stop]), stop + len(end)


def parse(text: str) -> list[tuple[str, str]]:
    """All turns of a text, as (role, text). Raises ValueError where it breaks the grammar."""
    at, turns = len(BEGIN) if text.startswith(BEGIN) else 0, []
    while at < len(text):
        role, said, at = parse_turn(text, at)
        turns.append((role, said))
    return turns


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the grammar, and where its text begins and ends there."""
    for change in (str, escape):
        said = change(text)
        begin, end = MARKS.get(role) or (NAMED[0] + escape(role) + NAMED[1], NAMED[2])
        written = begin + said + end
        try:
            if parse_turn(written, 0) == (role, text, len(written)) and not written.startswith(BEGIN):
                return written, len(begin), len(begin) + len(said)
        except ValueError:
            pass
    raise ValueError(f"no way to write a turn of {role!r}")


def formatted(conversations: DataFrame) -> DataFrame:
    """Write each conversation as text: ``conv_id, part, text, loss``.

    ``conversations`` has one row per turn: ``conv_id, turn, role, text``. ``loss`` lists the ranges of ``text``, in
    code points, that a model learns to write: the assistant's words. A conversation is one row; one of over
    ``PART`` characters goes on in further rows, cut between turns, whose texts follow each other. All rows of a
    conversation lie in one partition, in order, so that no task ever holds a whole conversation.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows are repeated turns. Null texts and
    roles count as empty ones. Rows with a null ``conv_id`` make up one conversation. Other columns are ignored.
    """
    kind = dict(conversations.dtypes)["conv_id"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, pieces, size, loss = (), 0, [], 0, []
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if (conv_id,) != current or size >= PART:
                    if pieces:
                        done.append((*current, part, "".join(pieces), loss))
                    part = part + 1 if (conv_id,) == current else 0
                    current, pieces, loss = (conv_id,), [] if part else [BEGIN], []
                    size = len(pieces) * len(BEGIN)
                written, begin, end = write_turn(role, text)
                if role == "assistant":
                    loss.append({"begin": size + begin, "end": size + end})
                pieces.append(written)
                size += len(written)
            yield rows(done)
        if pieces:
            yield rows([(*current, part, "".join(pieces), loss)])

    def rows(done: list) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                          ["conv_id", "part", "text", "loss"])

    types = [_arrow_type(conversations), pa.int32(), pa.string(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))]
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        write, PARTS.format(kind=kind))


def _arrow_type(frame: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(frame.schema["conv_id"].dataType)


def read_back(texts: DataFrame) -> DataFrame:
    """Parse formatted conversations and sum up each: sizes and digests of its turns and of what is learned.

    ``texts``: the rows of :func:`formatted`, each conversation's parts after each other in one partition. After
    reading them from files, repartition by ``conv_id`` and sort within partitions by ``conv_id, part``. The turns'
    digest covers role, newline, text and newline of each turn; the other one the text under the loss ranges.
    """
    kind = _arrow_type(texts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = (), None
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "text", "loss"))):
                if (conv_id,) != current:
                    done += [(*current, *_digests(sums))] if sums else []
                    current, sums = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    sums[0] += 1
                    sums[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["begin"]:span["end"]])
                    sums[2] += len(said)
                    sums[3].update(said.encode())
                sums[4] += len(text)
            yield rows(done)
        if sums:
            yield rows([(*current, *_digests(sums))])

    def rows(done: list) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return texts.select("conv_id", "text", "loss").mapInArrow(
        read, f"conv_id {dict(texts.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint")


def _digests(sums: list) -> tuple:
    return sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]
