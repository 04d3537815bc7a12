"""Personal data in texts: patterns propose spans, checksums and digit counts confirm them, context words raise the score.

All steps are SQL functions over one row, so nothing is shuffled. A pattern's matches and the text between them have the
same order, so adding up their lengths gives each match's place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The countries that issue account numbers, by the length of those numbers without spaces.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def account_pattern(length: int, countries: str) -> str:
    """Account numbers of one length, in groups of four that spaces may part. A word that follows is never taken in."""
    groups, rest = divmod(length - 4, 4)
    end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}"


#: Kinds in order, with their patterns. Possessive repeats and look-behind keep matching linear in very long runs; the
#: shortest digit counts are part of the patterns, as no shorter match could pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]){8,}+",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(account_pattern(*row) for row in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE = ("email", "ip", "card", "phone")
#: Without a checksum these need a context word to count at all.
NEEDS_CONTEXT = ("national_id",)
CONTEXT = {
    "email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|payment",
    "phone": "phone|call|mobile|tel|fax", "iban": "iban|account|bank|transfer", "national_id": r"\bssn\b|social security|\bid\b",
}
NEAR = 40  # characters before a span that are searched for context words


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one doubled, the sum a multiple of ten."""
    number = F.reverse(digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an account number passes its check: the first four characters moved to the end, letters read as 10 to 35."""
    bare = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        value = F.conv(F.substring(moved, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


CHECKS: dict[str, Callable[[Column], Column]] = {
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                             & (F.coalesce(F.substring(F.regexp_replace(part, "^0+", ""), 1, 4).try_cast("int"), F.lit(0)) <= 255)),
    "card": lambda m: F.when(F.length(digits(m)).between(12, 19), luhn(m)).otherwise(False),
    "phone": lambda m: F.length(digits(m)).between(9, 15),
    "iban": mod_97,
}


def _found(kind: str, text: Column, hits: Column, gaps: Column) -> Column:
    """The confirmed spans of one kind, as structs ``start``, ``place`` (of the kind), ``kind``, ``end`` and ``score``."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(gaps, i))
        return F.struct((start + F.length(F.get(hits, i))).alias("at"), F.concat(state["starts"], F.array(start)).alias("starts"))

    starts = F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), zero, step, lambda state: state["starts"])

    def span(hit: Column, start: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR))))
        near = before.rlike(CONTEXT[kind])
        ok = CHECKS[kind](hit) if kind in CHECKS else F.lit(True)
        score = F.lit(0.3 if kind in NEEDS_CONTEXT else 0.7) + F.when(near, 0.3).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("place"), F.lit(kind).alias("kind"),
                        (start + F.length(hit)).alias("end"), F.when(ok, score).otherwise(0.0).alias("score"))

    return F.filter(F.zip_with(hits, starts, span), lambda s: s["score"] >= 0.5)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row's whole text: an array of ``start``, ``place``, ``kind``, ``end`` and ``score``.

    Spans are in code points, the end exclusive, ordered by start and then by kind. Matches of one kind never overlap, and
    one that fails its check is dropped, not retried. A null text counts as empty and has no spans.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    must = {"email": "@", "phone": "+"}
    for kind, pattern in PATTERNS.items():
        hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        rows = rows.withColumn(kind, F.when(F.contains("text", F.lit(must[kind])), hits) if kind in must else hits)
    found = [F.when(F.size(kind) > 0, _found(kind, F.col("text"), F.col(kind), F.split("text", pattern, -1))) for kind, pattern in PATTERNS.items()]
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,score:double>>")
    return rows.select("doc_id", F.array_sort(F.concat(*[F.coalesce(spans, none) for spans in found])).alias("spans"))
