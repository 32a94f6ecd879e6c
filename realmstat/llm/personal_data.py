"""Personal data by weak supervision.

Patterns propose spans. Where a card or phone match fails the strict rule, the single numbers inside it are proposed
too, as numbers that stand side by side are one match; so are phone numbers without a calling code after a word such as
"tel". Labelers vote on each span: a strict rule, a gazetteer (known endings, issuers, codes or address blocks), the
shape, and the context, which is the characters on both sides and the words before. Expectation-maximisation estimates from all votes how reliable each labeler
is, and so how likely each span is real. These estimates train the final classifier, a naive Bayes model over the
votes and the span's length. Whole matches that pass the strict rule and card numbers with a right check digit always stay. All of it is DataFrame work: the votes'
patterns are few, and only their counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmstat.llm.quality import let

#: Each kind's pattern. A match starts where the leftmost would: after a character that cannot open one earlier, or
#: where the last match ended. Possessive repeats keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that announce each kind.
WORDS = {
    "email": r"(?i)\be?-?mail\b",
    "ip": r"(?i)\b(ip|host|server)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|carte|karte|tarjeta|carta)\b",
    "phone": r"(?i)\b(tel|phone|telephone|mobile|cell|call|fax|sms|whatsapp|telefon|handy|tel[eé]fono|m[oó]vil|portable)\b",
}
#: The rest of a phone number after its first digit, up to an address that follows.
_MORE = r"(?:(?!\x20[0-9]+\.[0-9]+\.[0-9]+\.[0-9])[\x20().-]*+[0-9])"
#: Phone numbers without a calling code, right after a word that announces them.
ANNOUNCED = rf"(?<={WORDS['phone']}[^0-9+(]{{0,12}})\(?[0-9]{_MORE}{{6,14}}(?![0-9])"
#: Single numbers inside a longer match: group 1 is the number, the match itself only its first character.
PARTS = {
    "card": r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|[0-9]{4}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}(?![0-9])))[0-9]",
    "phone": rf"(?=(\+[0-9]{_MORE}{{8,14}})\x20)\+",
}
#: What a text must hold for a kind to be looked for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Known top-level domains, card issuers' first digits, calling codes, and address blocks not used by hosts.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+(1|33|34|39|41|43|44|49)([^0-9]|[0-9]{6})|\(?(0[1-9]|[2-9][0-9]{2}))",
}
SHAPES = {
    "email": r"^[A-Za-z0-9][^@]{0,63}@[^@]{4,100}$",
    "ip": r"^(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}$",
    "card": r"^([0-9]{13,16}|[0-9]{4}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4})$",
    "phone": r"^(?:\+[0-9]{1,3}[\x20-]?)?(\([0-9]+\)|[0-9]+)([\x20-][0-9]+)+$",
}
ROUNDS = 50
ACCEPT = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""
    figures = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _strict(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _right(span: Column) -> Column:
    """Whether a span passed the strict rule."""
    return F.split_part(span["votes"], F.lit(":"), F.lit(2)).startswith("1")


def _matches(text: Column, pattern: str, group: int, use: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """``use(hit, start, before, after)`` of every match: a group's text, where the match starts in characters, and the texts around."""
    def placed(parts: Column) -> Column:
        # the text between the matches gives their places
        ends = F.aggregate(parts["all"], F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), lambda a, hit: F.struct(
            (a["at"] + F.length(F.get(parts["gaps"], F.size(a["starts"]))) + F.length(hit)).alias("at"),
            F.concat(a["starts"], F.array(a["at"] + F.length(F.get(parts["gaps"], F.size(a["starts"]))))).alias("starts")),
            lambda a: a["starts"])
        return let(ends, lambda starts: F.transform(parts["hits"], lambda hit, i: use(
            hit, F.get(starts, i), F.get(parts["gaps"], i), F.get(parts["gaps"], i + 1))))

    hits = [F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group)]
    return let(F.struct(F.split(text, pattern, -1).alias("gaps"), hits[0].alias("all"), hits[1].alias("hits")), placed)


def _spans(kind: str, order: int, text: Column, pattern: str, *, base: bool = True) -> Column:
    """Every match of a pattern, and the single numbers in failed ones: where it is, whether it is a base find, and its votes."""
    joined = r"[\p{L}0-9_=/\"]"

    def described(hit: Column, start: Column, before: Column, after: Column, whole: bool = base) -> Column:
        strict = _strict(kind, hit)
        context = (~F.substring(before, -1, 1).rlike(joined) | F.substring(before, -24, 24).rlike(WORDS[kind])) & ~F.substring(after, 1, 1).rlike(joined)
        votes = F.concat(*(F.when(v, "1").otherwise("0") for v in (strict, hit.rlike(GAZETTEER[kind]), hit.rlike(SHAPES[kind]), context)))
        return F.struct(start.alias("begin"), F.lit(order).alias("order"), (start + F.length(hit)).alias("end"), F.lit(kind).alias("kind"),
                        (strict if whole else F.lit(False)).alias("base"),
                        F.concat(F.lit(f"{kind}:"), votes, F.lit(":"), F.least(F.length(hit), F.lit(40))).alias("votes"))

    def with_parts(hit: Column, start: Column, before: Column, after: Column) -> Column:
        # a part ends at a separator or with the match, and starts likewise
        parts = _matches(hit, PARTS[kind], 1, lambda part, at, left, right: described(
            part, start + at, F.when(at == 0, before).otherwise(F.lit(" ")), F.when(at + F.length(part) == F.length(hit), after).otherwise(F.lit(" ")), False))
        parts = F.filter(parts, lambda p: p["end"] - p["begin"] < F.length(hit))
        whole = F.array(described(hit, start, before, after))
        # a match that holds a right number is no number itself
        return F.when(_strict(kind, hit), whole).otherwise(let(parts, lambda p: F.when(F.exists(p, _right), p).otherwise(F.concat(whole, p))))

    if base and kind in PARTS:
        found = F.flatten(_matches(text, pattern, 0, with_parts))
    else:
        found = _matches(text, pattern, 0, described)
    if kind == "card":  # shorter numbers are no candidates
        found = F.filter(found, lambda s: s["end"] - s["begin"] >= 12)
    return found


def candidates(text: Column) -> Column:
    """All proposed spans of a text, in order."""
    body = F.coalesce(text, F.lit(""))
    kinds = [F.when(body.rlike(HINTS[kind]), _spans(kind, order, body, pattern)) for order, (kind, pattern) in enumerate(PATTERNS.items())]
    kinds.append(F.when(body.rlike(WORDS["phone"]), _spans("phone", list(PATTERNS).index("phone"), body, ANNOUNCED, base=False)))
    return F.array_sort(F.concat(*(F.coalesce(spans, F.array()) for spans in kinds)))


def accepted_votes(counts: dict[str, int]) -> list[str]:
    """The vote patterns whose spans are taken as real, from the number of spans with each.

    A pattern is ``kind:votes:length``. Each kind's two-class model starts from the majority of votes.
    """
    accepted = []
    for kind in PATTERNS:
        rows = [(key, [int(v) for v in key.split(":")[1]], int(key.split(":")[2]), n)
                for key, n in sorted(counts.items()) if key.startswith(f"{kind}:")]
        if not rows:
            continue
        real = [(sum(votes) + 0.5) / (len(votes) + 1) for _, votes, _, _ in rows]
        for turn in range(ROUNDS + 1):
            # how often each labeler says yes to real spans and to others; the last turn adds the span's length
            sides = []
            for side in (real, [1 - r for r in real]):
                total = sum(r * row[3] for r, row in zip(side, rows))
                rates = [(sum(r * row[3] * row[1][i] for r, row in zip(side, rows)) + 1) / (total + 2) for i in range(4)]
                lengths: dict[int, float] = {}
                for r, row in zip(side, rows):
                    lengths[row[2]] = lengths.get(row[2], 0) + r * row[3]
                sides.append((total + 1, rates, lengths))

            def chance(votes: list[int], length: int) -> float:
                logs = []
                for total, rates, lengths in sides:
                    log = math.log(total) + sum(math.log(p if v else 1 - p) for p, v in zip(rates, votes))
                    logs.append(log + (math.log((lengths.get(length, 0) + 1) / (total + 41)) if turn == ROUNDS else 0))
                return 1 / (1 + math.exp(min(700, logs[1] - logs[0])))

            real = [chance(votes, length) for _, votes, length, _ in rows]
        accepted += [row[0] for r, row in zip(real, rows) if r >= ACCEPT]
    return accepted


def personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans``: the personal data in each text, one row for each row of ``docs``.

    A span has ``begin`` and ``end`` in characters (end exclusive), ``kind`` (email, ip, card, phone) and ``base``,
    whether it is a whole match that passes the kind's strict rule; others are there because their check digit is right or the
    classifier takes them as real. Spans may overlap. Null and empty texts have none; other columns are ignored.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), candidates(F.col(text)).alias("spans"))
    counts = found.select(F.explode("spans.votes").alias("votes")).groupBy("votes").count().collect()
    real = accepted_votes({r["votes"]: r["count"] for r in counts})
    taken = F.array(*map(F.lit, real)).cast("array<string>")
    return found.select("doc_id", F.filter("spans", lambda s: (
        s["base"] | ((s["kind"] == "card") & _right(s)) | F.array_contains(taken, s["votes"]))).alias("spans"))
