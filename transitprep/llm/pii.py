"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything here is a Spark expression on one row, so the work needs no shuffle
and no Python.  A null text counts as empty.  Every input row gives one output
row, repeated rows included, and further columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Length of the account numbers of each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(f"(?:{'|'.join(c.split())})[0-9]{{2}}(?:\\x20?+[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap test that a text can hold a match at all; ``cues`` are
    words that make a match more credible when they stand near it; ``base`` is
    the score without them.  Matches scoring under 0.5 are dropped.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    base: float


# Quantifiers are possessive and runs are entered only at their start (or where
# the last match ended), so a long run of one character class is scanned once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         "mail|contact|write", 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", "ip|host|server|address|login", 0.7),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", "card|visa|credit|pay|carte|tarjeta|karte", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "phone|call|tel|mobile|fax|whatsapp", 0.8),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})\b", r"\b[A-Z]{2}[0-9]{2}", "iban|account|bank|konto|compte", 0.8),
    # A number without a country prefix is too common to count on its own.
    Kind("local_phone", r"(?<![0-9.+-])[0-9]{3}[.\x20-][0-9]{3}[.\x20-][0-9]{4}(?![0-9-])",
         r"[0-9]{3}[.\x20-][0-9]{3}[.\x20-][0-9]{4}", "phone|call|tel|mobile|fax|whatsapp", 0.3),
)
BASE_KINDS = 4
CONTEXT_CHARS = 40
CUE_BONUS = 0.2
_SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"
_FOUND = "array<struct<start:int,value:string>>"
_IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$"


def _matches(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches with their start, from the matches and the stretches between them."""
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"),
                          F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["before"])
        match = F.struct(begin.alias("start"), piece["value"].alias("value"))
        return F.struct((begin + F.coalesce(F.length(piece["value"]), F.lit(0))).alias("at"),
                        F.when(piece["value"].isNull(), acc["found"])
                        .otherwise(F.concat(acc["found"], F.array(match))).cast(_FOUND).alias("found"))

    found = F.aggregate(pieces, start, step, lambda acc: acc["found"])
    return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast(_FOUND))


def _chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def passes_luhn(digits: Column) -> Column:
    """The card-number checksum: every second digit from the right is doubled, and the digit sum ends in 0."""
    def weigh(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(_chars(F.reverse(digits)), weigh), F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The bank-account checksum: country and check digits move to the end, letters count 10 to 35, remainder 1."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def step(acc: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (acc * 100 + code - 55) % 97).otherwise((acc * 10 + code - 48) % 97)

    return F.aggregate(_chars(moved), F.lit(0), step) == 1


def _valid(kind: Kind, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind.name == "ip":
        return value.rlike(_IP_PARTS)
    if kind.name == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    if kind.name == "iban":
        return passes_mod97(F.regexp_replace(value, " ", ""))
    return F.lit(True)


def _kept(text: Column, found: Column, order: int, kind: Kind) -> Column:
    def span(m: Column) -> Column:
        end = m["start"] + F.length(m["value"])
        begin = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.substr(text, begin + 1, end - begin + CONTEXT_CHARS)
        score = F.lit(kind.base) + F.when(near.rlike(f"(?i){kind.cues}"), CUE_BONUS).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit(order).alias("kind"), end.alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    spans = F.transform(F.filter(found, lambda m: _valid(kind, m["value"])), span)
    return F.filter(spans, lambda s: s["score"] >= 0.5).cast(_SPANS)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "pii_spans") -> DataFrame:
    """Add ``spans``: the personal data of each text as (start, kind, end, score), by start and then kind.

    ``kind`` is the position in ``KINDS``; offsets count code points, the end is
    exclusive.  Spans of different kinds may overlap.
    """
    taken = set(docs.columns)
    names = {k.name: next(n for i in range(len(taken) + 1) if (n := f"_{k.name}{i}") not in taken) for k in KINDS}
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = docs.withColumns({names[k.name]: _matches(whole, k) for k in KINDS})
    kept = [_kept(whole, F.col(names[k.name]), i, k) for i, k in enumerate(KINDS)]
    return found.withColumn(spans, F.array_sort(F.concat(*kept))).drop(*names.values())


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    labels = F.array(*[F.lit(f"[{k.name.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.array(F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(labels, s["kind"]))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["parts"], fresh))
                        .otherwise(acc["parts"]).alias("parts"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(text, acc["at"] + 1))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, finish))
