"""Personal data in texts: anchors first, then a local parser around each.

One Aho-Corasick automaton finds the places worth a look: at-signs, dots and
plus signs before digits, pairs of digits, schemes, country codes before
digits and identifier cues.  A
parser for the kind then widens the anchor to the characters its kind may
hold and validates what it finds there (octets, Luhn, digit counts, IBAN
check digits).  Text away from anchors is never parsed.

Kinds: ``email``, ``ip``, ``card`` and ``phone`` follow fixed patterns,
leftmost and non-overlapping per kind.  ``login`` (user and password inside a
URL) and ``account`` (an IBAN of its country's length with valid check digits,
in any grouping) come on top, and numbers that only their cue tells from
others: ``ssn``, ``passport``, ``tax_id`` (German) and ``insurance`` (British).
Spans are in characters, end exclusive.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import map_texts, per_worker

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "ssn", "passport", "tax_id", "insurance")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
# Characters of an IBAN by country code.
_IBAN_LENGTHS = {code: n for n, codes in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL OM SO",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}
_IBANS = {code: re.compile(rf"{code}[0-9]{{2}}(?:[ \u00a0\u202f.-]?[A-Z0-9]){{{n - 4}}}(?![0-9])", re.A | re.I)
          for code, n in _IBAN_LENGTHS.items()}
_IBAN_DIGITS = 8  # the least that a number holds; words after a country code have fewer
# Between a cue and its number: signs and words such as "number is".
_LINK = r"(?i:[a-z]{0,2}[\W_]{0,4}(?:(?:card|no|nr|num|number|nummer|id|is|ist)\b[\W_]{0,4}){0,3})"
_CUES = {"ssn": ("ssn", "social security"), "passport": ("passport", "reisepass", "passeport", "pasaporte"),
         "tax_id": ("steuer-id", "steuer-identifikationsnummer", "steueridentifikationsnummer"),
         "insurance": ("national insurance", "nino")}
_NUMBERS = {kind: re.compile(rf"{_LINK}(?<![A-Za-z0-9])({number})(?![A-Za-z0-9])", re.A) for kind, number in {
    "ssn": r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4}",
    "passport": r"(?=(?:[A-Z]*[0-9]){4})[A-Z0-9]{6,9}",
    "tax_id": r"[1-9][0-9](?: ?[0-9]{3}){3}",
    "insurance": r"[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z](?: ?[0-9]{2}){3} ?[A-D]"}.items()}
SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    found.add_word("@", "email")
    for d in sorted(_DIGITS):
        found.add_word("." + d, "ip")
        found.add_word("+" + d, "phone")
        for e in sorted(_DIGITS):
            for between in ("", " ", "-"):
                found.add_word(d + between + e, "card")
    found.add_word("://", "login")
    for code in _IBANS:
        for d in sorted(_DIGITS):
            found.add_word(code.lower() + d, "account")
    for kind, cues in _CUES.items():
        for cue in cues:
            found.add_word(cue, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _widen(text: str, at: int, allowed: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _email(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
    start = _widen(text, anchor, _LOCAL, floor)
    domain = _DOMAIN.match(text, anchor + 1) if start < anchor else None
    return domain and (start, domain.end(), True)


def _ip(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
    start = _widen(text, anchor - 1, _DIGITS, floor)
    m = _DOTTED.match(text, start) if start < anchor - 1 else None
    return m and (start, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))))


def _card(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
    m = _CARD.match(text, anchor)
    digits = re.sub("[ -]", "", m[0])
    return anchor, m.end(), 16 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
    m = _PHONE.match(text, anchor)
    return m and (anchor, m.end(), 8 <= sum(c in _DIGITS for c in m[0]) <= 15)


def _login(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
    m = _LOGIN.match(text, anchor + 1)
    return m and (*m.span(), True)


def _account(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
    start = anchor - 2
    before = text[max(0, start - 4):start]
    pattern = _IBANS.get(text[start:anchor].upper())
    if start < floor or not pattern or before[-1:].isalnum() and before.lower() != "iban":
        return None
    m = pattern.match(text, start)
    plain = re.sub("[^A-Za-z0-9]", "", m[0]) if m else ""
    # What fails the check is no match, so that a number may begin inside it.
    valid = sum(c in _DIGITS for c in plain) >= _IBAN_DIGITS and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return (*m.span(), True) if valid else None


def _after_cue(kind: str):
    def parse(text: str, anchor: int, floor: int) -> tuple[int, int, bool] | None:
        m = _NUMBERS[kind].match(text, anchor + 1)
        return m and (*m.span(1), kind != "tax_id" or tax_check(m[1].replace(" ", "")))
    return parse


def tax_check(digits: str) -> bool:
    """Whether the last digit is the ISO 7064 (MOD 11, 10) check digit of the others."""
    product = 10
    for d in digits[:-1]:
        product = ((int(d) + product) % 10 or 10) * 2 % 11
    return (11 - product) % 10 == int(digits[-1])


# Each parser gets the position it reads from: the anchor's first character for
# cards and phones, its last one for the others.
_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "account": _account,
            **{kind: _after_cue(kind) for kind in _NUMBERS}}


def find_personal_data(text: str, automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every valid span, by kind and then by start."""
    done = dict.fromkeys(KINDS, 0)
    spans: dict[str, list] = {k: [] for k in KINDS}
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters become two
        lowered = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    for end, kind in automaton.iter(lowered):
        at = end
        if kind == "phone":
            at = end - 1
        elif kind == "card":
            at = end - 1 if text[end - 1] in _DIGITS else end - 2
        if at < done[kind]:
            continue
        match = _PARSERS[kind](text, at, done[kind])
        if match:
            start, stop, valid = match
            done[kind] = stop
            if valid:
                spans[kind].append((kind, start, stop))
    return [s for k in KINDS for s in spans[k]]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and its spans, for every document; null and empty texts have none."""
    def start():
        automaton = per_worker("personal-data", _automaton)

        def step(ids: pa.Array, texts: pa.Array) -> dict:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(t, automaton)]
                     for t in texts.to_pylist()]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            return {"doc_id": ids, "spans": pa.array(found, pa.list_(kind))}
        return step

    return map_texts(docs, start, SCHEMA)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in capitals; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        automaton = per_worker("personal-data", _automaton)
        return texts.map(lambda t: t if t is None else redact(t, find_personal_data(t, automaton)))

    return docs.withColumn("text", clean("text"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each base kind, their digest, and all spans as kind:start:end."""
    spans = F.col("spans")
    counts = [F.size(F.filter(spans["kind"], lambda kind: kind == F.lit(k))).cast("long").alias(f"n_{k}")
              for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return personal_data(docs).select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256)
                                      .alias("base_sha256"), _written(spans).alias("spans"))


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the whole ``documents`` table of a folder."""
    return personal_data_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
