"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers are always
reported when their pattern and check hold; nearby words only move their score. IBANs need their
country's length and a mod-97 check. Social security numbers and national phone numbers look like many
harmless numbers, so they are reported only when a word near them names what they are. Offsets count
code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGIT = re.compile(r"[0-9]")
# A start inside a run of digits can only repeat what failed at the run's own start.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Length of an IBAN by country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
IBAN = re.compile(
    r"(?<![A-Za-z0-9])(?:" + "|".join(f"{c}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for c, n in IBAN_LENGTHS.items()) + ")"
)
CONTEXT_SHIFT = 0.3
PHONE_WORDS = "phone|tel|telephone|call|mobile|cell|fax"
# Words that name a kind, and words that name something harmless of the same form.
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact|write",
    "ip": "ip|host|server|client|login|address",
    "card": "card|credit|debit|visa|mastercard|amex|payment",
    "phone": PHONE_WORDS,
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security",
    "national_phone": PHONE_WORDS,
}
HARMLESS_WORDS = {
    "email": "example|noreply",
    "ip": "version|release|build|section|chapter",
    "card": "isbn|serial|order|tracking",
}
CONTEXT, HARMLESS = (
    {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in table.items()} for table in (CONTEXT_WORDS, HARMLESS_WORDS)
)


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the rest add up to a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """The IBAN check: with the first four characters moved to the end, the number leaves 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so that a long word without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    match = IBAN.search(text)
    while match:
        confirmed = mod97(match[0].replace(" ", ""))
        if confirmed:
            yield match.span()
        match = IBAN.search(text, match.end() if confirmed else match.start() + 1)


def with_context(text: str, kind: str, start: int, end: int, score: float) -> tuple[str, int, int, float]:
    """The span with its score raised or lowered by the words around it, within 0 and 1."""
    around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    if CONTEXT[kind].search(around):
        score += CONTEXT_SHIFT
    if kind in HARMLESS and HARMLESS[kind].search(around):
        score -= CONTEXT_SHIFT
    return kind, start, end, round(min(max(score, 0.0), 1.0), 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind, then start."""
    text = text or ""
    spans = [("email", a, b, 0.7) for a, b in emails(text)]
    if not DIGIT.search(text):
        return [with_context(text, *s) for s in spans]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *m.span(), 0.6))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span(), 0.7))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            spans.append(("phone", *m.span(), 0.7))

    # A further span counts only where none of these lies: of those that start before its end, the last to end tells.
    by_start = sorted((a, b) for _, a, b, _ in spans)
    last_ends = list(accumulate((b for _, b in by_start), max))
    more = [("iban", a, b, 0.7) for a, b in ibans(text)]
    more += [("ssn", *m.span(), 0.3) for m in SSN.finditer(text)]
    more += [("national_phone", *m.span(), 0.3) for m in NATIONAL_PHONE.finditer(text)]
    for kind, start, end, score in more:
        before = bisect_left(by_start, (end, 0))
        if not before or last_ends[before - 1] <= start:
            spans.append((kind, start, end, score))
    judged = [with_context(text, *s) for s in spans]
    return [s for s in judged if s[0] in BASE_KINDS or s[3] >= MIN_SCORE]


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "pii_spans") -> DataFrame:
    """Adds the spans of each text; none for a null or empty one. A column named like `spans` is replaced."""

    @F.pandas_udf(SPAN_TYPE)
    def found(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(keys, s, strict=True)) for s in find_spans(t)] for t in texts])

    return docs.withColumn(spans, found(F.col(text)))
