"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them.

Everything is built from Spark's own functions. Patterns with an unlimited head start only where a
run of its characters starts, or where the last match ended, so that long runs are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,rank:int,start:int,end:int,score:double>"
CONTEXT_CHARS = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _iban(match: Column) -> Column:
    """The number behind the account code, letters as 10 to 35, is 1 modulo 97."""
    code = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    values = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.conv(moved.substr(i, F.lit(1)), 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(code).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to find and confirm it, and what raises its score."""

    name: str
    hint: str  # a cheap pattern that every text with such data matches
    pattern: str
    valid: object
    score: float
    context: str  # words nearby that add 0.3


# Kinds in the order in which spans with one start are listed. The part of an address before the @
# is taken whole, since a later start in the same run would meet the same rest.
KINDS = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write|address"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.6, "ip|host|server|login|address"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", _card, 0.7, "card|visa|master|credit|payment|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban, 0.7, "iban|bank|account"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, "ssn|social|security|tax"),
]


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, in code points, end exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    # The gaps between matches give their places: each match starts after all gaps and matches before it.
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("out"))

    def place(acc: Column, pair: Column) -> Column:
        at = acc["end"] + F.length(pair["gap"])
        end = at + F.length(pair["m"])
        span = F.struct(at.alias("start"), end.alias("end"))
        # Only confirmed spans are gathered: appending copies the array, and a table of figures has many numbers.
        return F.struct(end.alias("end"), F.when(kind.valid(pair["m"]), F.array_append(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("m")), lambda p: p["m"].isNotNull())
    placed = F.aggregate(pairs, start, place)["out"]

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.concat_ws(" ", text.substr(first + 1, s["start"] - first), text.substr(s["end"] + 1, F.lit(CONTEXT_CHARS))))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), F.lit(rank).alias("rank"), s["start"].alias("start"),
                        s["end"].alias("end"), score.alias("score"))

    return F.when(text.rlike(kind.hint), F.transform(placed, scored)).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_data(text: Column, least_score: float = 0.5) -> Column:
    """All personal data of each text: an array of kind, rank of the kind, start, end and score.

    Email addresses, IP addresses, payment cards and phone numbers always stay once confirmed. Bank
    accounts and social-security numbers must reach ``least_score``, which the latter do only beside
    a fitting word. Spans are ordered by start, then kind; those of different kinds may overlap. Null
    and empty texts have none. Equal texts give equal spans.
    """
    text = F.coalesce(text, F.lit(""))
    every = F.concat(*[_spans(text, i, k) for i, k in enumerate(KINDS)])
    kept = F.filter(every, lambda s: (s["rank"] < 4) | (s["score"] >= least_score))
    return F.array_sort(kept, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one mask."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))

    def mask(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["out"], F.array(text.substr(acc["end"] + 1, s["start"] - acc["end"]),
                                             F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                        F.when(s["start"] >= acc["end"], fresh).otherwise(acc["out"]).alias("out"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), text.substr(acc["end"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, mask, finish)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
