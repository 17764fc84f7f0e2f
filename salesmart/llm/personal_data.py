"""Spans of personal data in texts.

Regular expressions propose spans, and checks on the digits confirm them: octet
ranges for addresses, Luhn for cards, mod 97 for bank accounts. Kinds whose
form alone says little begin with a low score. Words nearby, such as "phone",
raise it, and a span counts if its score reaches a threshold.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import merge

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of international bank accounts."""
    account = account.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Found from each ``@`` outwards, so a long word without one costs nothing."""
    end = 0
    for m in _MAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > end and _MAIL_NAME.match(text, start - 1):
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end


def ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()


def cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()


def phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()


BASE_KINDS = {"email": emails, "ip": ips, "card": cards, "phone": phones}


@dataclass(frozen=True)
class Rule:
    """A kind whose spans depend on a check or on the words around them."""

    kind: str
    pattern: re.Pattern[str]
    score: float
    context: re.Pattern[str]
    valid: Callable[[str], bool] = lambda _: True


def _words(words: str) -> re.Pattern[str]:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


CONTEXT_RULES = (
    Rule("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), 0.7, _words("iban|account|konto|compte|cuenta"), mod_97),
    Rule("local_phone", re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b"), 0.4, _words("phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono")),
    Rule("social_security", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.4, _words("ssn|social security")),
    Rule("credential", re.compile(r"(?<==)[A-Za-z0-9_/+-]{16,}"), 0.3, _words("password|passwd|pwd|secret|token|api_?key")),
)
KINDS = (*BASE_KINDS, *(r.kind for r in CONTEXT_RULES))
NEAR_CHARS, CONTEXT_SCORE, THRESHOLD = 40, 0.4, 0.6


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The spans whose form and checks suffice, and all spans with those that context confirms.

    Both are ordered by start, then by kind. Spans that context confirms don't
    overlap others. Positions are in characters, the end exclusive.
    """
    if not text:
        return [], []
    order = lambda s: (s[1], KINDS.index(s[0]))
    base = [s for kind, find in BASE_KINDS.items() for s in find(text)] if re.search(r"[0-9@]", text) else []
    spans = list(base)
    taken = sorted((start, end) for _, start, end in base)
    for i in range(1, len(taken)):
        # Base spans can overlap, so each also reaches as far as those before it.
        taken[i] = taken[i][0], max(taken[i][1], taken[i - 1][1])
    for rule in CONTEXT_RULES:
        found = []
        for m in rule.pattern.finditer(text):
            start, end = m.span()
            near = text[max(0, start - NEAR_CHARS) : end + NEAR_CHARS]
            score = (rule.score if rule.valid(m[0]) else 0) + (CONTEXT_SCORE if rule.context.search(near) else 0)
            before = bisect_left(taken, (end,)) - 1
            if score >= THRESHOLD and (before < 0 or taken[before][1] <= start):
                found.append((start, end))
        spans += [(rule.kind, *s) for s in found]
        taken = list(merge(taken, found))
    return sorted(base, key=order), sorted(spans, key=order)


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end``, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the first."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in ``docs`` (doc_id, text).

    Returns doc_id; n_email, n_ip, n_card and n_phone, the spans of these kinds;
    base_sha256, a digest of those spans; and spans, all that were found. A null
    or empty text has none. Rows with equal ids are each searched.
    """
    kinds = [f"n_{k}" for k in BASE_KINDS]

    @F.pandas_udf(", ".join([*(f"{k} long" for k in kinds), "base_sha256 string", "spans string"]))
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_spans(text)
            counts = [sum(s[0] == k for s in base) for k in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(spans)))
        return pd.DataFrame(rows, columns=[*kinds, "base_sha256", "spans"])

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind; a null text stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, find_spans(t)[1]) for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))
