"""Personal data: plain patterns, and a character tagger for the forms that they miss.

Patterns find e-mail addresses, IPv4 addresses, payment cards (with a valid
check digit) and international phone numbers.  A bidirectional LSTM with CRF
transitions then tags what people write in other ways: spelled-out addresses,
phone numbers without a country code, card numbers with unusual separators or
a mistyped digit.  Its spans carry the kinds in ``TAGGED_KINDS``; they are
added only where no pattern has found anything.  Addresses with a spelled-out
"at", which show their own extent, are marked the same way without the tagger.

The tagger reads a text through overlapping windows.  Every window that holds
a digit, an at sign, a bracketed "at" or an "at" followed by a word and "dot" is
read, in upper or lower case; the tagger knows no spelling without one of these.  Where windows overlap, each character takes its tag from the
window in which it stands nearest to the middle, and spans are read from the
tags of the whole text.

Nulls count as empty text; an empty text has no spans.  Offsets are in code
points, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import spans as S
from weblens.llm.char_tagger import CharTagger, character_classes
from weblens.llm.tables import documents

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = tuple(f"tagged_{kind}" for kind in PATTERN_KINDS)
KINDS = PATTERN_KINDS + TAGGED_KINDS
TRAINING_TEXTS = 400
WINDOW, STRIDE = 96, 48

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# "at" in brackets, or between words if a "dot" is spelled out too ("look at the dot" is none), with the domain.
_DOT = r"(?:\s*[(\[{<]\s*dot\s*[)\]}>]\s*|\s+dot\s+)"
_BRACKETED_AT = r"[(\[{<]\s*at\s*[)\]}>]"
_PLAIN_AT = rf"\bat\s+(?!(?:the|an?|this|that|each|every|one|any|my|your|his|her|its|our|their)\b)[a-z0-9.-]+{_DOT}[a-z0-9]"
_SPELLED_AT = re.compile(rf"(?:{_BRACKETED_AT}\s*|(?={_PLAIN_AT})at\s+)[a-z0-9-]+(?:(?:{_DOT}|\.)[a-z0-9-]+)+", re.I | re.A)
_AT = re.compile(rf"@|{_BRACKETED_AT}|{_PLAIN_AT}", re.I | re.A)
_CLUE = re.compile(rf"[0-9]|{_AT.pattern}", re.I | re.A)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign, back over the local part and on over the domain; linear in the text."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _spelled_out(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses with a spelled-out "at"; from there back over the local part, as for the at sign."""
    last = 0
    for m in _SPELLED_AT.finditer(text):
        end = m.start()
        while end > last and text[end - 1].isspace():
            end -= 1
        start = end
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        while start < end and not text[start].isalnum():
            start += 1
        if start < end:
            yield start, m.end()
        last = m.end()


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain patterns in one text, by start and then kind."""
    found = [("email", start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], PATTERN_KINDS.index(s[0])))


def _written(rng: np.random.Generator) -> tuple[int, str]:
    """A made-up piece of personal data in one of many spellings, with the number of its kind."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9)))
    kind = int(rng.integers(4))
    if kind == 0:
        at, dot = pick(("@", "."), ("@", "."), (" [at] ", "."), (" (at) ", " dot "), ("(at)", "."), ("[at]", "[dot]"))
        local = pick(word(), word() + "." + word(), word() + digits(2), digits(2))
        return kind, local + at + word() + pick("", digits(1)) + dot + pick("", "example" + dot) + pick("com", "org", "net", "de", "fr")
    if kind == 1:
        return kind, ".".join(map(str, rng.integers(0, 256, 4)))
    if kind == 2:
        return kind, pick("", "", " ", "-", ".").join(digits(4) for _ in range(4))
    gap = pick(" ", "-", ".")
    area = pick(f"({digits(3)}) ", digits(3) + gap)
    return kind, pick("", f"+{rng.integers(1, 99)} ", "00" + digits(2) + " ") + area + digits(3) + pick("-", gap) + digits(4)


def _harmless(rng: np.random.Generator) -> str:
    """Made-up text with digits that isn't personal data: versions, years, amounts, times, hex strings."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    options = (
        lambda: digits(rng.integers(1, 7)) + ".", lambda: f"{rng.integers(10)}.{rng.integers(10)}", lambda: f"{rng.integers(10)}.{rng.integers(20)}.{rng.integers(10)}",
        lambda: f"{rng.integers(1900, 2100)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(2)},{digits(3)}",
        lambda: "".join(rng.choice(list("0123456789abcdef"), rng.integers(12, 41))), lambda: "@" + "".join(rng.choice(list("abcdefgh"), 5)),
    )
    return options[rng.integers(len(options))]()


def labelled_windows(texts: list[str], count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows of real text, without its own digits, into which labelled spans and harmless numbers are set."""
    rng = np.random.default_rng(seed)
    plain = [re.sub("[0-9@]+", "", t) for t in texts if t] or [" "]
    chars, tags = np.full((count, WINDOW), 32, np.uint8), np.zeros((count, WINDOW), np.int8)
    for row in range(count):
        text = plain[rng.integers(len(plain))]
        start = int(rng.integers(max(1, len(text) - WINDOW)))
        words = re.split("(?<= )", text[start : start + WINDOW])
        marks = [np.zeros(len(w), np.int8) for w in words]
        for _ in range(int(rng.integers(1, 4))):
            at = int(rng.integers(len(words) + 1))
            if rng.random() < 0.6:
                kind, piece = _written(rng)
                mark = np.full(len(piece), 2 * kind + 2, np.int8)
                mark[0] -= 1
            else:
                piece = _harmless(rng)
                mark = np.zeros(len(piece), np.int8)
            after = (" ", " ", ", ", ". ", "\n", "!! ", "### ")[rng.integers(7)]
            words.insert(at, piece + after)
            marks.insert(at, np.concatenate([mark, np.zeros(len(after), np.int8)]))
        whole, mark = "".join(words), np.concatenate(marks)
        cut = int(rng.integers(max(1, len(whole) - WINDOW + 1)))
        part = character_classes(whole[cut : cut + WINDOW])
        chars[row, : len(part)], tags[row, : len(part)] = part, mark[cut : cut + WINDOW]
    return chars, tags


def train_tagger(docs: DataFrame, max_texts: int = TRAINING_TEXTS, windows: int = 3000, steps: int = 180) -> CharTagger:
    """A tagger trained on labelled spans, set into the first 2,000 characters of at most ``max_texts`` documents.

    Only the surroundings come from the documents, so this bounded sample is
    enough; with no documents at all, the spans stand in blanks.
    """
    sample = docs.where("text is not null").select(F.substring("text", 1, 2000).alias("text")).limit(max_texts)
    texts = [row["text"] for row in sample.collect()]
    return CharTagger(PATTERN_KINDS).fit(*(part[:, :64] for part in labelled_windows(texts, windows)), steps=steps)


def _window_starts(text: str) -> Iterator[int]:
    """Starts of the windows that hold a clue, ascending; a text shorter than a window has one at 0."""
    last = -1
    for m in _CLUE.finditer(text):
        for k in range(max(last + 1, (m.start() - WINDOW) // STRIDE + 1), m.start() // STRIDE + 1):
            yield k * STRIDE
        last = m.start() // STRIDE


def _tagged_spans(length: int, starts: list[int], tags: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans of one text from the tags of its windows."""
    found, offsets = [], np.arange(WINDOW)
    where = (np.array(starts)[:, None] + offsets).ravel()
    middle = np.tile(np.abs(2 * offsets + 1 - WINDOW), len(starts))
    order = np.lexsort((middle, where))
    where, flat = where[order], tags.ravel()[order]
    first = np.r_[True, where[1:] != where[:-1]] & (where < length)
    where, flat = where[first], flat[first]
    kind, begin = (flat + 1) // 2, -1
    edges = np.flatnonzero(np.r_[True, (kind[1:] != kind[:-1]) | (flat[1:] % 2 == 1) | (np.diff(where) > 1), True])
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        if kind[begin]:
            found.append((TAGGED_KINDS[kind[begin] - 1], int(where[begin]), int(where[end - 1]) + 1))
    return found


_LEAST = {"tagged_email": 6, "tagged_ip": 7, "tagged_card": 14, "tagged_phone": 9}


def _sound(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a tagged span has the least that its kind needs; drops fragments."""
    digits = sum(c.isdigit() for c in text[start:end])
    if kind == "tagged_email":
        return end - start >= _LEAST[kind] and _AT.search(text[start:end]) is not None
    whole = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    need = {"tagged_ip": 4, "tagged_card": 14, "tagged_phone": 9}[kind]
    return whole and end - start >= _LEAST[kind] and digits >= need


def find_in_texts(texts: list[str | None], tagger: CharTagger, batch: int = 512) -> list[list[dict]]:
    """All spans of each text, by start and then kind."""
    found = [find_patterns(t) if t and _CLUE.search(t) else [] for t in texts]
    for text, spans in zip(texts, found, strict=True):
        if text:
            spans += [("tagged_email", a, b) for a, b in _spelled_out(text) if all(b <= start or end <= a for _, start, end in spans)]
    pending: list[tuple[int, list[int]]] = []

    def flush() -> None:
        if not pending:
            return
        starts = [(i, s) for i, many in pending for s in many]
        chars = np.full((len(starts), WINDOW), 32, np.uint8)
        for row, (i, s) in enumerate(starts):
            part = character_classes(texts[i][s : s + WINDOW])
            chars[row, : len(part)] = part
        tags = np.concatenate([tagger.tag(chars[k : k + batch]) for k in range(0, len(chars), batch)])
        at = 0
        for i, many in pending:
            taken = np.zeros(len(texts[i]) + 1, bool)
            for _, start, end in found[i]:
                taken[start:end] = True
            for kind, start, end in _tagged_spans(len(texts[i]), many, tags[at : at + len(many)]):
                while start < end and not (texts[i][start].isalnum() or texts[i][start] in "(+"):
                    start += 1
                while start < end and not texts[i][end - 1].isalnum():
                    end -= 1
                if not taken[start:end].any() and _sound(texts[i], kind, start, end):
                    found[i].append((kind, start, end))
            at += len(many)
        pending.clear()

    waiting = 0
    for i, text in enumerate(texts):
        if text and (starts := list(_window_starts(text))):
            pending.append((i, starts))
            waiting += len(starts)
            if waiting >= batch:
                flush()
                waiting = 0
    flush()
    return [
        [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))]
        for spans in found
    ]


def personal_spans(tagger: CharTagger) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its personal data as an array of ``(kind, start, end)``."""

    @F.pandas_udf(S.SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(find_in_texts(texts.tolist(), tagger), dtype=object)

    return find


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of matches of each pattern and the spans of all personal data."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", personal_spans(train_tagger(docs))("text").alias("found"))
    spans = F.col("found")
    return found.select(
        "doc_id",
        *[S.counted(spans, kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        S.digest(spans, PATTERN_KINDS).alias("base_sha256"),
        S.joined(spans).alias("spans"),
        F.size(S.of_kinds(spans, TAGGED_KINDS)).cast("long").alias("n_tagged"),
    )
