"""Texts to the token ids of a byte-level vocabulary, and back.

``encode`` splits each text into pieces by the vocabulary's split pattern and
runs every piece through a transducer compiled from the merges. ``decode``
looks up each id's bytes and feeds them, block by block, to an incremental
UTF-8 decoder, so a character may be split over two tokens or blocks.

A null text counts as empty and gives no ids. Other columns stay as they are;
a column named like an output is replaced.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.stored import kept, with_values
from reelstats.llm.transducer import Transducer, read_ranks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: What the vocabulary was made with: English endings, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40
DECODE_BLOCK = 65_536

_pieces = regex.compile(SPLIT_PATTERN).findall
# No piece runs across a space that a visible character follows.
_words = re.compile(r"(?= \S)").split
_bare_space = re.compile(r" (?:\s|$)").search


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if out.itemsize != 4 or array("H", [1]).tobytes() != b"\x01\x00":
        return b"".join(i.to_bytes(4, "little") for i in ids)
    return out.tobytes()


class _Words(dict):
    """Packed ids by word; a word stands without the space before it."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine

    def encode(self, text: str) -> bytes:
        return _packed([i for piece in _pieces(text) for i in self.machine.encode(piece.encode())])

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def encode_text(text: str, words: _Words) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit integers."""
    if _bare_space(text):
        first, *rest = _words(text)
        return words.encode(first) + b"".join([
            words[w[1:]] if " " not in w[1:] else words.encode(w) for w in rest])
    first, *rest = text.split(" ")
    return words.encode(first) + b"".join([words[w] for w in rest])


def decode_text(ids: bytes, tokens: list[bytes]) -> str:
    """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
    decoder, out = codecs.getincrementaldecoder("utf-8")("replace"), []
    numbers = memoryview(ids).cast("B")
    for start in range(0, len(numbers), 4 * DECODE_BLOCK):
        block = array("I")
        block.frombytes(numbers[start:start + 4 * DECODE_BLOCK])
        out.append(decoder.decode(b"".join([tokens[i] for i in block])))
    return "".join(out) + decoder.decode(b"", final=True)


def _path(vocabulary: str | None) -> str:
    return vocabulary or f"file://{os.environ['TOKENIZER_DIR']}/{VOCABULARY}"


def encode(df: DataFrame, text: str = "text", ids: str = "token_ids", vocabulary: str | None = None,
           carried: list[str] | None = None) -> DataFrame:
    """Add ``ids``: the token ids of each text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is a file of ``base64-token rank`` lines; by default the
    multilingual one in the folder that TOKENIZER_DIR names. ``carried`` names
    the columns to return beside the ids, by default all.
    """
    path = _path(vocabulary)
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(df.sparkSession, path))

    def convert():
        words = kept((path,), lambda: _Words(Transducer(ranks.value)))
        return lambda value: encode_text(value or "", words)

    return with_values(df, text, ids, T.BinaryType(), pa.binary(), convert, carried)


def decode(df: DataFrame, ids: str = "token_ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add ``text``: what the packed token ids stand for. Null ids give an empty text."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(df.sparkSession, _path(vocabulary)))

    def convert():
        tokens = [b""] * (max(ranks.value.values(), default=-1) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        return lambda value: decode_text(value or b"", tokens)

    return with_values(df, ids, text, T.StringType(), pa.string(), convert)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, carried=["doc_id"])).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
