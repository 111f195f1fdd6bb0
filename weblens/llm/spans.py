"""Columns derived from an array of found spans ``(kind, start, end)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the given order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def digest(spans: Column, kinds: Sequence[str]) -> Column:
    """SHA-256 in lowercase hex of the joined spans of these kinds."""
    return F.sha2(joined(of_kinds(spans, kinds)), 256)


def counted(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def masked(text: str, spans: Sequence[dict], label: str) -> str:
    """``text`` with each span replaced by ``[LABEL]``; overlapping spans become one."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= last:
            parts += [text[last : span["start"]], label]
        last = max(last, span["end"])
    return "".join([*parts, text[last:]])
