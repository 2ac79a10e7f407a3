"""Find and mask personal data: patterns propose, checksums confirm, context adjusts.

Every kind has a pattern. Card numbers must pass the Luhn sum, account numbers
the mod-97 sum, addresses and phone numbers their range checks. Words nearby
then raise or lower the span's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import in_small_batches, read_table

#: Kinds whose confirmed spans always count, in the order of the result. Others need MIN_SCORE.
ALWAYS = ("email", "ip", "card", "phone")
KINDS = (*ALWAYS, "iban")
MIN_SCORE = 0.5
#: Score of a confirmed span without any context, and the words that speak for its kind.
START = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"),
}
#: Words that speak against any personal data: the span is a sample or a product number.
AGAINST = ("example only", "sample", "isbn", "order no", "version")
NEAR = 40

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# digits are taken whole, so a long number is read once and not from each of its digits
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Countries by the length of their account numbers without spaces; no others have such numbers.
_OF_LENGTH = {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_LENGTH = {country: size for size, countries in _OF_LENGTH.items() for country in countries.split()}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from each @ outwards so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of account numbers.

    The pattern also takes in upper-case words and numbers that follow, so a
    number can end at each space. Its country tells its length.
    """
    at = 0
    while m := _IBAN.search(text, at):
        start, at = m.start(), m.start() + 4
        for end in (m.end(), *(k for k in range(at, m.end()) if text[k] == " ")):
            account = text[start:end].replace(" ", "")
            if len(account) == _LENGTH.get(account[:2]) and mod_97(account):
                yield start, end
                at = end
                break


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end


def find_spans(text: str | None) -> list[dict]:
    """All personal data in ``text``: kind, start and end in code points, and score.

    Sorted by kind in the order of ``KINDS``, then by start. A null or empty
    text has none. Spans of different kinds may overlap.
    """
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}".lower()
        score = START[kind] + 0.1 * any(w in near for w in CONTEXT[kind]) - 0.3 * any(w in near for w in AGAINST)
        if kind in ALWAYS or score >= MIN_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": round(min(1.0, score), 2)})
    return found


def mask_spans(text: str | None) -> str | None:
    """``text`` with all personal data replaced by the name of its kind, such as ``[EMAIL]``."""
    spans = sorted(find_spans(text), key=lambda s: (s["start"], -s["end"]))
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def with_spans(docs: DataFrame, text: str = "text", name: str = "private_spans") -> DataFrame:
    """Add the array of personal-data spans of each whole text; empty for null texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py()) for t in texts], kind)

    return in_small_batches(docs).withColumn(name, spans(text))


def with_masked_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text``; texts without any stay as they are."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask_spans(t.as_py()) for t in texts], pa.string())

    return in_small_batches(docs).withColumn(text, masked(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a checksum of the confirmed base kinds."""
    found = with_spans(read_table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "private_spans")
    of = lambda kind: F.size(F.filter("private_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of, ALWAYS),
        F.sha2(_listed(F.filter("private_spans", lambda s: s["kind"].isin(*ALWAYS))), 256).alias("base_sha256"),
        _listed(F.col("private_spans")).alias("spans"),
    )
