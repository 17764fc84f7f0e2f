"""Secrets in texts: tokens and keys whose inner structure confirms them.

Patterns find named values, access key ids and long hex strings. Strings that
could hold an encoded key or a signed token are decoded first and parsed: the
nested lengths of a key must fill it exactly, and a token's header must name
its algorithm. What doesn't parse isn't reported.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.personal_data import Span, spans_text

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A key between its header and footer lines (line breaks may be written as \n), or one unbroken string.
_KEY = re.compile(
    r"-----BEGIN (?P<label>[A-Z ]*PRIVATE KEY)-----(?P<body>(?:[A-Za-z0-9+/=\s]|\\[rn])*+)-----END (?P=label)-----"
    r"|(?<![A-Za-z0-9+/_-])(?P<run>[A-Za-z0-9+/_-]{48,}+)={0,2}"
)
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,}+)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]{16,}+)")
_BREAKS = re.compile(r"\\[rn]|[\s=]")
_ALL_HEX = re.compile(r"(?:[0-9A-Fa-f]{2})++")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"


def decoded(text: str) -> bytes | None:
    """Bytes of a base64 string, in either alphabet and without its padding."""
    try:
        return base64.b64decode(text.translate({0x2D: "+", 0x5F: "/"}) + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        tag, size, at = data[at], data[at + 1 : at + 2], at + 2
        if not size:
            return None
        length = size[0]
        if length >= 0x80:
            more = length - 0x80
            length = int.from_bytes(data[at : at + more])
            at += more
            if not 1 <= more <= 4:
                return None
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def _openssh_key(data: bytes) -> bool:
    """Names of cipher and key derivation with its options, public keys and the private part, each after its length."""
    at, left = len(OPENSSH), 3
    counted = False
    while left:
        size = int.from_bytes(data[at : at + 4])
        at += 4 + size
        if at > len(data):
            return False
        left -= 1
        if not left and not counted:
            left, counted, at = int.from_bytes(data[at : at + 4]) + 1, True, at + 4
    return at == len(data)


def is_private_key(data: bytes | None) -> bool:
    """Whether ``data`` is a private key: RSA, DSA, elliptic curve, PKCS #8 (also encrypted) or OpenSSH."""
    if not data:
        return False
    if data.startswith(OPENSSH):
        return _openssh_key(data)
    outer = fields(data) if data[0] == SEQUENCE else None
    inner = fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    names_algorithm = lambda i: (fields(inner[i][1]) or [(0, b"")])[0][0] == OBJECT_ID
    if tags == [INTEGER] * 9 or tags == [INTEGER] * 6:
        return True
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        return names_algorithm(1)
    if tags[:2] == [INTEGER, OCTETS]:
        return inner[0][1] == b"\1"
    return tags == [SEQUENCE, OCTETS] and names_algorithm(0)


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the first part names its signing algorithm and the second is base64, as in a JSON web token."""
    try:
        head = json.loads(decoded(header) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and decoded(payload) is not None


def assigned(text: str) -> Iterator[Span]:
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield "assign", *m.span()


def access_ids(text: str) -> Iterator[Span]:
    for m in _ACCESS.finditer(text):
        yield "access", *m.span()


def hex_strings(text: str) -> Iterator[Span]:
    for m in _HEX.finditer(text):
        yield "hex", *m.span()


def private_keys(text: str) -> Iterator[Span]:
    for m in _KEY.finditer(text):
        run = m["run"] or _BREAKS.sub("", m["body"] or "")
        if is_private_key(decoded(run)) or (_ALL_HEX.fullmatch(run) and is_private_key(bytes.fromhex(run))):
            yield "private_key", *m.span()


def signed_tokens(text: str) -> Iterator[Span]:
    for m in _TOKEN.finditer(text):
        if is_signed_token(m[1], m[2]):
            yield "signed_token", *m.span()


PATTERN_KINDS = {"assign": assigned, "access": access_ids, "hex": hex_strings}
DECODED_KINDS = {"private_key": private_keys, "signed_token": signed_tokens}
KINDS = (*PATTERN_KINDS, *DECODED_KINDS)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The spans that patterns alone find, and all spans with those that decoding confirms.

    Both are ordered by start, then by kind. Kinds may overlap: a token that is
    assigned to a name is both. Positions are in characters, the end exclusive.
    """
    order = lambda s: (s[1], KINDS.index(s[0]))
    base = [s for find in PATTERN_KINDS.values() for s in find(text or "")]
    more = [s for find in DECODED_KINDS.values() for s in find(text or "")]
    return sorted(base, key=order), sorted(base + more, key=order)


def secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in ``docs`` (doc_id, text), each text as a whole and in time linear in its length.

    Returns doc_id; n_assign, n_access and n_hex, the spans of these kinds;
    base_sha256, a digest of those spans; and spans, all that were found. A null
    or empty text has none. Rows with equal ids are each searched, and other
    columns are ignored.
    """
    kinds = [f"n_{k}" for k in PATTERN_KINDS]

    @F.pandas_udf(", ".join([*(f"{k} long" for k in kinds), "base_sha256 string", "spans string"]))
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_secrets(text)
            counts = [sum(s[0] == k for s in base) for k in PATTERN_KINDS]
            rows.append((*counts, hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(spans)))
        return pd.DataFrame(rows, columns=[*kinds, "base_sha256", "spans"])

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")
