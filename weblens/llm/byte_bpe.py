"""Byte-level BPE: texts to token ids and back, exactly as the tokenizer file defines it.

The most frequent words of the corpus are compiled with their ids into a
minimal acyclic transducer (see ``word_automaton``), which every Python worker
maps into memory.  A word outside the lexicon is merged exactly, by the tokenizer's own
ranks, so the lexicon never changes the ids.

Ids are packed as little-endian unsigned 32-bit integers.  A null text counts
as empty and has no ids.  Texts are read whole.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from tokenizers import pre_tokenizers

from weblens.llm.tables import documents, written
from weblens.llm.word_automaton import WordAutomaton, compile_words
from weblens.session import job_dir

LEXICON_WORDS = 50_000
_REMEMBERED = 500_000
_LONG = 64

# How byte-level tokenizer files split a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(_WORDS)
# Latin characters, which every version of Unicode classes alike; others are split by the tokenizer's own library.
_SETTLED = re.compile("[\x00-\u024f]*")

# A space between two characters that aren't white space always starts a new word.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable character by which tokenizer files write each byte, mapped to that byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Token bytes, special tokens, word splitting and merging of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        letters, vocab = byte_letters(), content["model"]["vocab"]
        merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids must follow the order of the merges")
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        self.pieces = np.full(1 + max(*vocab.values(), *self.special.values()), None, object)  # bytes by id
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.pieces[i] = token
        self.merge_word = tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.merge_words = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def split(self, text: str) -> list[str]:
        """The words of a text, white space and punctuation included."""
        if _SETTLED.fullmatch(text):
            return _SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def merge(self, text: str) -> list[int]:
        """The ids of a text by merging alone."""
        if _SETTLED.fullmatch(text):
            return self.merge_words(text)
        return [i for word in self.split(text) for i in self.merge_word(word)]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class _OddSpace(Exception):
    """White space next to a space: words can't be told by splitting at spaces."""


class TextEncoder:
    """Encodes texts to packed ids and remembers a bounded number of recent words."""

    def __init__(self, path: str, lexicon: WordAutomaton | None = None):
        self.vocabulary = vocabulary(path)
        encoder, known = self, lexicon.get if lexicon else lambda word: None

        class Remembered(dict):
            """Packed ids of `` word`` by word, which may hold punctuation or line ends."""

            def __missing__(self, word: str) -> bytes:
                if not word or word[0].isspace() or word[-1].isspace():
                    raise _OddSpace
                spaced = " " + word
                ids = known(spaced.encode()) or encoder.vocabulary.merge(spaced)
                packed = array("I", ids).tobytes()
                if len(word) <= _LONG:
                    if len(self) >= _REMEMBERED:
                        self.clear()
                    self[word] = packed
                return packed

        self.words = Remembered()

    def encode_part(self, part: str) -> bytes:
        """Ids of a stretch of text by merging alone."""
        return array("I", self.vocabulary.merge(part)).tobytes()

    def _plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return (self.encode_part(first) if first else b"") + b"".join(map(self.words.__getitem__, rest))
        except _OddSpace:
            parts = _WORD_START.split(text)
            return b"".join(
                self.words[p[1:]] if p[0] == " " and p[1:] and not p[1].isspace() and not p[-1].isspace() else self.encode_part(p)
                for p in parts if p
            )

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.vocabulary.special_pattern is None or not any(t in text for t in self.vocabulary.special):
            return self._plain(text)
        special = self.vocabulary.special
        return b"".join(
            special[p].to_bytes(4, "little") if p in special else self._plain(p)
            for p in self.vocabulary.special_pattern.split(text) if p
        )


def decode(path: str, ids: bytes) -> str:
    """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
    pieces = vocabulary(path).pieces
    return b"".join(pieces[np.frombuffer(ids, dtype="<u4")].tolist()).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The space-separated words that each make up at least one in ``most`` of all; so there are at most that many."""
    each = docs.select(F.explode(F.split("text", " ")).alias("word")).where("length(word) between 1 and 64")
    counts = written(each.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counts.agg(F.sum("n").alias("n")).first()["n"]
    return [row["word"] for row in counts.where(F.col("n") * most >= (total or 0)).select("word").collect()]


def share_lexicon(spark: SparkSession, words: list[str], path: str) -> str:
    """Compile ``words`` and hand the file to all executors; returns the name they know it by."""
    known = vocabulary(path)
    data = compile_words((f" {word}".encode(), tuple(known.merge(f" {word}"))) for word in words)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(job_dir(spark, "lexicons", name))
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


@lru_cache(maxsize=1)
def _shared_encoder(path: str, lexicon: str | None) -> TextEncoder:
    """One encoder per Python worker, so that remembered words last across batches and tasks."""
    return TextEncoder(path, WordAutomaton(SparkFiles.get(lexicon)) if lexicon else None)


def encoding(path: str, lexicon: str | None = None) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its packed token ids."""

    @F.pandas_udf(BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_shared_encoder(path, lexicon).encode, na_action=None)

    return encode


def decoding(path: str) -> Callable[[Column | str], Column]:
    """A function of a column of packed token ids that gives their text."""

    @F.pandas_udf(StringType())
    def to_text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda packed: decode(path, packed or b""), na_action=None)

    return to_text


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number and digest of its token ids, and the digest of the text decoded from them.

    Each text's ids are digested at once, so that no task holds those of a whole batch.
    """
    docs, path = documents(spark, tables_dir), default_tokenizer()
    lexicon = share_lexicon(spark, frequent_words(docs), path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = _shared_encoder(path, lexicon), []
        for text in texts:
            ids = encoder.encode(text)
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decode(path, ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("tokens")).select("doc_id", "tokens.*")
