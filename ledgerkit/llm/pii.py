"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words decide doubtful ones.

Everything runs as Spark SQL functions. Patterns are written so that a search
takes time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import texts

#: Length of an account number by its country.
LENGTHS = {15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
           22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
           25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
           28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
           31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNT = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in LENGTHS.items())
#: Kinds in the order in which spans are listed. The first four need no context.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=((?:{ACCOUNT})(?![A-Za-z0-9])))[A-Z]",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Kinds whose pattern holds the span in a group and takes one character only, so that no wrong span hides a right one.
AHEAD = ("iban",)
BASE = ("email", "ip", "card", "phone")
#: A quick test that texts without a match mostly fail.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]",
         "iban": r"[A-Z][A-Z][0-9][0-9]", "national_id": r"[0-9]-[0-9][0-9]-[0-9]"}
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
#: A span's score before its context is read; spans of 0.5 or more count.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.6, "iban": 0.8, "national_id": 0.4}
#: Words that raise a span's score by 0.3 when they stand in the 40 characters before it.
CONTEXT = {"email": "mail|contact", "ip": "ip|address|server|host", "card": "card|visa|credit|payment", "phone": "phone|tel|call|mobile|fax",
           "iban": "iban|account|bank", "national_id": "ssn|social|security|insurance"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(F.filter(F.split(_digits(text), ""), lambda d: d != ""))
    doubled = F.transform(digits, lambda d, i: d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _mod97(text: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 on division by 97."""
    plain = F.regexp_replace(text, " ", "")
    moved = F.filter(F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    value = F.transform(moved, lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return _luhn(text)
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    if kind == "iban":
        return _mod97(text)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before_each(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array what ``merge`` makes of 0 and all numbers before it.

    Whole blocks are merged first, so n numbers take n times the square root of n steps and no list is copied.
    """
    def in_blocks(all_numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_numbers) + 1)).cast("int")

        def block(i: Column) -> Column:
            return F.floor(i / width).cast("int")

        totals = F.transform(F.sequence(F.lit(0), block(F.size(all_numbers))), lambda b: F.aggregate(
            F.slice(all_numbers, b * width + 1, width), F.lit(0), merge))
        bases = _with(totals, lambda t: F.transform(t, lambda _, b: F.aggregate(F.slice(t, F.lit(1), b), F.lit(0), merge)))
        return _with(bases, lambda base: F.transform(all_numbers, lambda _, i: F.aggregate(
            F.slice(all_numbers, block(i) * width + 1, i % width), F.get(base, block(i)), merge)))

    return _with(numbers, in_blocks)


def _spans(text: Column, kind: str) -> Column:
    """Array of (kind, start, end, score) of one kind, by start; positions in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(int(kind in AHEAD)))
    between = F.split(text, PATTERNS[kind], -1)

    def taken(pair: Column) -> Column:
        return F.length(pair["gap"]) + (F.lit(1) if kind in AHEAD else F.length(pair["match"]))

    def place(pair: Column, before: Column) -> Column:
        start = before + F.length(pair["gap"])
        context = F.lower(F.substr(pair["gap"], F.greatest(F.length(pair["gap"]) - 39, F.lit(1))))
        score = F.lit(SCORES[kind]) + F.when(context.rlike(rf"\b(?:{CONTEXT[kind]})"), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["match"])).alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"), pair["match"].alias("match"))

    pairs = _with(found, lambda f: F.zip_with(F.slice(between, F.lit(1), F.size(f)), f, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))))
    placed = _with(pairs, lambda p: F.zip_with(p, _before_each(F.transform(p, taken), lambda a, b: a + b), place))
    kept = F.filter(placed, lambda s: _confirmed(kind, s["match"]) & (s["score"] >= 0.5))
    return F.when(text.rlike(HINTS[kind]), F.transform(kept, lambda s: s.dropFields("match"))).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(text: Column) -> Column:
    """Array of (kind, start, end, score): kinds in the order of PATTERNS, then by start. Null and empty texts have none."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans(whole, kind) for kind in PATTERNS))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stands for all."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def joined(ordered: Column, wide: Column) -> Column:
        ends = F.transform(ordered, lambda s: -s["back"])
        placed = F.zip_with(ordered, _before_each(ends, lambda a, b: F.greatest(a, b)), lambda s, at: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), at.alias("at")))
        pieces = F.transform(F.filter(placed, lambda s: s["start"] >= s["at"]), lambda s: F.concat(
            _cut(wide, s["at"], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.concat(F.array_join(pieces, ""), _cut(wide, F.array_max(ends), F.octet_length(wide) / 4))

    cleaned = _with(order, lambda ordered: _with(F.encode(text, "UTF-32"), lambda wide: joined(ordered, wide)))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def _cut(wide: Column, start: Column, end: Column) -> Column:
    """Part of a text that is given with four bytes a character, so that no search for its start is needed."""
    part = F.substr(wide, start * 4 + 1, ((end - start) * 4).cast("int"))
    # Without a byte order mark in front, one that belongs to the text would be taken for it.
    return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), part), "UTF-32")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders. Null texts and other columns stay as they are."""
    return docs.withColumn("text", redact(F.col("text"), find_personal_data(F.col("text"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: spans of personal data, their number by kind and a digest of those that need no context."""
    found = texts(spark, folder).select("doc_id", find_personal_data(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
