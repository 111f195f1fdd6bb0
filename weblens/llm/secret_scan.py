"""Secret scan with structural confirmation.

Three plain patterns find assignments (``password=...``), cloud access key ids
and long hex strings.  On top of these, every base64 or hex string that could
be a key, and every dotted string that could be a signed token, is decoded and
parsed.  It is reported only if its structure holds: the nested lengths of a
DER private key, the length-prefixed fields of an OpenSSH key file, or a JSON
header that names the signing algorithm.

Nulls count as empty text; an empty text has no spans.  Texts are read whole.
Offsets are in code points, with the end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weblens.llm import spans as S
from weblens.llm.tables import documents

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "ssh_key", "signed_token")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Key files may be wrapped into lines, indented, or quoted with their line breaks written as \n.
_BREAK = r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
_LINES = re.compile(rf"[A-Za-z0-9+/]+(?:{_BREAK}[A-Za-z0-9+/]+)*")
_LINE = re.compile(rf"([A-Za-z0-9+/]+)(?:{_BREAK})?")
# A DER structure starts with byte 0x30, in base64 the letter M and one from A to P.
_KEY_BASE64 = re.compile(r"(?:M[A-P][A-Za-z0-9+/]{14}|b3BlbnNzaC1rZXktdjEA)")
_BEFORE_KEY = re.compile(r"(?:^|[^A-Za-z0-9+/]|\\[nrt])\Z")
_KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee])[0-9A-Fa-f]{60,}")
# A JSON object starts with a brace, in base64 an e followed by one of these characters.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[w-z0-9_-][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_SSH_MAGIC = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _element(data: bytes | memoryview, at: int, limit: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, if it lies within ``limit``."""
    if at + 2 > limit:
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > limit:
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return (data[at], start, start + size) if start + size <= limit else None


def _children(data: bytes | memoryview, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``start`` to ``end`` exactly, else none."""
    found = []
    while start < end:
        element = _element(data, start, end)
        if element is None:
            return []
        found.append(element)
        start = element[2]
    return found


def private_key_length(data: bytes | memoryview) -> int:
    """Length in bytes of the DER private key that ``data`` starts with, or 0."""
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    parts = _children(data, outer[1], outer[2])
    if len(parts) < 3 or parts[0][0] != _INTEGER or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 1:
        return 0
    tags = [p[0] for p in parts]
    if len(tags) in (6, 9) and set(tags) == {_INTEGER}:  # the numbers of a DSA or RSA key
        return outer[2]
    if tags[1] == _SEQUENCE and tags[2] == _OCTETS:  # an algorithm, then the wrapped key
        algorithm = _children(data, parts[1][1], parts[1][2])
        return outer[2] if algorithm and algorithm[0][0] == _OID else 0
    if tags[1] == _OCTETS and data[parts[0][1]] == 1 and set(tags[2:]) <= {0xA0, 0xA1}:  # an elliptic-curve key
        return outer[2]
    return 0


def ssh_key_length(data: bytes | memoryview) -> int:
    """Length in bytes of the OpenSSH private key that ``data`` starts with, or 0."""
    if bytes(data[: len(_SSH_MAGIC)]) != _SSH_MAGIC:
        return 0

    def field(at: int) -> int:
        if at + 4 > len(data):
            return -1
        end = at + 4 + int.from_bytes(data[at : at + 4], "big")
        return end if end <= len(data) else -1

    at = len(_SSH_MAGIC)
    for _ in range(3):  # cipher, key derivation and its options
        if (at := field(at)) < 0:
            return 0
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    if not 1 <= keys <= 16:
        return 0
    for _ in range(keys + 1):  # the public keys, then the private part
        if (at := field(at)) < 0:
            return 0
    return at


def is_signed_token(token: str) -> bool:
    """Whether a dotted token has a JSON header with an algorithm, a JSON body and a signature."""

    def part(value: str) -> object:
        return json.loads(base64.urlsafe_b64decode(value + "=" * (-len(value) % 4)))

    header, body, signature = token.split(".")
    try:
        head = part(header)
        if not isinstance(head, dict) or not isinstance(head.get("alg"), str) or not isinstance(part(body), dict):
            return False
        return bool(signature) != (head["alg"].lower() == "none")
    except (ValueError, RecursionError):
        return False


class _Base64Lines:
    """Neighbouring lines of base64, read as one from any of their letters on."""

    def __init__(self, text: str, start: int):
        self.end = _LINES.match(text, start).end()
        lines = list(_LINE.finditer(text, start, self.end))
        self.starts = [m.start() for m in lines]
        self.before = [0, *accumulate(len(m[1]) for m in lines)]
        self.letters = "".join(m[1] for m in lines)
        self.decoded: dict[int, memoryview] = {}

    def letter(self, place: int) -> int:
        """Which letter stands at a place of the text."""
        line = bisect_right(self.starts, place) - 1
        return self.before[line] + place - self.starts[line]

    def place(self, letter: int) -> int:
        line = bisect_right(self.before, letter) - 1
        return self.starts[line] + letter - self.before[line]

    def data(self, letter: int) -> memoryview:
        """The bytes from a letter on; decoded once for all letters that are a multiple of four apart."""
        shift = letter % 4
        if shift not in self.decoded:
            body = self.letters[shift:]
            body = body[: len(body) - (len(body) % 4 == 1)]
            self.decoded[shift] = memoryview(base64.b64decode(body + "=" * (-len(body) % 4)))
        return self.decoded[shift][letter // 4 * 3 :]


def _keys(text: str) -> Iterator[tuple[str, int, int]]:
    lines, at = None, 0
    while m := _KEY_BASE64.search(text, at):
        start, at = m.start(), m.start() + 1
        if not _BEFORE_KEY.search(text[max(0, start - 2) : start]):
            continue
        if lines is None or start >= lines.end:
            lines = _Base64Lines(text, start)
        first = lines.letter(start)
        data = lines.data(first)
        for kind, size in (("private_key", private_key_length(data)), ("ssh_key", ssh_key_length(data))):
            if size:
                at, padding = lines.place(first - (-size * 4 // 3) - 1) + 1, "=" * (-size % 3)
                at += len(padding) if text.startswith(padding, at) else 0
                yield kind, start, at
    for m in _KEY_HEX.finditer(text):
        data = binascii.unhexlify(m[0][: len(m[0]) // 2 * 2])
        for kind, size in (("private_key", private_key_length(data)), ("ssh_key", ssh_key_length(data))):
            if size:
                yield kind, m.start(), m.start() + 2 * size


def find_in_text(text: str | None) -> list[dict]:
    """All spans of one text, by start and then kind."""
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    found += _keys(text)
    if "." in text:
        found += [("signed_token", m.start(), m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


@F.pandas_udf(S.SPANS)
def _find(texts: pd.Series) -> pd.Series:
    return texts.map(find_in_text, na_action=None)


@F.pandas_udf(StringType())
def _mask(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t if t is None else S.masked(t, find_in_text(t), "[SECRET]"), na_action=None)


def secret_spans(text: Column) -> Column:
    """Secrets in a text column, as an array of ``(kind, start, end)``."""
    return _find(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]`` and ``n_chars`` recounted.

    All rows and columns stay; a null text stays null with a null count.
    """
    masked = docs.withColumn("text", _mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of secrets of each plain pattern and the spans of all secrets."""
    found = documents(spark, tables_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    spans = F.col("found")
    return found.select(
        "doc_id",
        *[S.counted(spans, kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        S.digest(spans, PATTERN_KINDS).alias("base_sha256"),
        S.joined(spans).alias("spans"),
        F.size(S.of_kinds(spans, CONFIRMED_KINDS)).cast("long").alias("n_confirmed"),
    )
