"""Packing of tokenized documents into sequences of fixed length.

Documents are cut into pieces of at most one sequence.  The pieces are dealt
into random groups, and each group is packed on its own by first-fit
decreasing: pieces from long to short, each into the first sequence with
enough room.  A tournament tree over the free room finds that sequence in
logarithmic time.  Groups hold a few thousand pieces, enough to leave little
padding, however many documents there are.

A null text counts as empty: its document has just the end mark.  Every token
lies in exactly one piece.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from weblens.llm.byte_bpe import default_tokenizer, encoding
from weblens.llm.tables import documents, written

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 4096
END_MARK = 1


class RoomTree:
    """A tournament tree over the free room of ``size`` sequences."""

    def __init__(self, size: int, room: int):
        self.leaves = 1 << max(0, size - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Put a piece into the first sequence with room for it; returns that sequence."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < length:
                at += 1
        most[at] -= length
        found = at - self.leaves
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; equal lengths go in the given order."""
    order = np.argsort(-lengths, kind="stable")
    tree, filled = RoomTree(len(lengths), room), [0] * len(lengths)
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k in order.tolist():
        length = int(lengths[k])
        places[k] = place = tree.take(length)
        offsets[k] = filled[place]
        filled[place] += length
    return places, offsets


def cut_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``, and ``ids`` if asked for."""
    piece = StructType().add("start", LongType()).add("length", LongType()).add("ids_crc32", LongType()).add("doc_tokens", LongType())
    piece = piece.add("ids", BinaryType()) if with_ids else piece
    end = END_MARK.to_bytes(4, "little")

    def cut(packed: bytes) -> list[dict]:
        packed += end
        total, pieces = len(packed) // 4, []
        for start in range(0, total, tokens):
            part = packed[4 * start : 4 * (start + tokens)]
            row = {"start": start, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": total}
            pieces.append(row | {"ids": part} if with_ids else row)
        return pieces

    @F.pandas_udf(ArrayType(piece))
    def pieces(packed: pd.Series) -> pd.Series:
        return packed.map(cut)

    return docs.select("doc_id", F.explode(pieces(encoding(tokenizer)("text"))).alias("piece")).select("doc_id", "piece.*")


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` by first-fit decreasing of their ``length``.

    ``pieces`` should be a stored table, as it is counted first.  A length may
    not exceed ``tokens``; a null length counts as 0.
    """
    groups = max(1, -(-pieces.count() // group))
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        places, offsets = first_fit_decreasing(rows["length"].fillna(0).to_numpy(), tokens)
        return rows.drop(columns="packing_group").assign(sequence_id=places * groups + key[0], offset=offsets)

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInPandas(pack, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.

    With ``with_ids`` each piece also carries its tokens, four bytes each, lowest
    first.  A sequence is its pieces' tokens in the order of ``offset``.
    """
    return pack_pieces(written(cut_documents(docs, tokenizer or default_tokenizer(), with_ids=with_ids), "pieces"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens."""
    return packed_documents(documents(spark, tables_dir))
