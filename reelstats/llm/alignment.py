"""Links between the tokens of two vocabularies over the same texts.

Both vocabularies encode a text, and the byte offsets where a token ends are
marked, for a block of texts at a time. The offsets marked by both cut the
texts into groups: the shortest stretches that both write in whole tokens. Every
token of one side is linked with every token of the other in its group. How
many documents hold a linked pair of ids tells how close the two ids are.

Very long texts are encoded in parts cut at single spaces, as no token of either
vocabulary runs across a space that stands between two visible characters.

Pair counts are looked up by blocks of documents: each block asks once for each
pair it holds, however many of its documents hold it, so a pair that stands in
every document is still one row for each block.

A text that is null or empty, or that either vocabulary doesn't give back byte
for byte, has no tokens, groups or links. Ids of documents may be null or
repeated; each row has its own result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from reelstats.llm.stored import BATCH_BYTES, kept, stored
from reelstats.llm.tokens import SPLIT_PATTERN

FIRST_VOCABULARY = "byte_bpe_50k.json"
SECOND_VOCABULARY = "piece_bpe_32k.model"
#: Characters of a text encoded at a time, at least.
PART = 1 << 16
#: Tokens of documents in a block; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18
#: Blocks in a file. A block takes some megabytes.
FILE_BLOCKS = 8

_border = re.compile(r"(?<=\S) (?=\S)").search
_LOW = (1 << 32) - 1

RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
_BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
          "groups_sha256 array<string>, sizes array<int>, places array<int>, times array<long>, "
          "pairs array<long>, holders array<long>")


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: visible ones as they are, others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side end at or before each offset where both end a token."""
    marks = np.zeros((2, max(a_ends.max(initial=0), b_ends.max(initial=0)) + 1), np.bool_)
    marks[0, a_ends] = marks[1, b_ends] = True
    return np.flatnonzero(marks[1, a_ends]) + 1, np.flatnonzero(marks[0, b_ends]) + 1


class Aligner:
    """Encodes texts under both vocabularies and finds where tokens of both end."""

    def __init__(self, first: bytes, second: bytes):
        """``first``: the JSON of a byte-level vocabulary; ``second``: a sentence-piece model with byte fallback."""
        values, vocabulary = _byte_characters(), json.loads(first)["model"]["vocab"]
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(values[c] for c in token): i for token, i in vocabulary.items() if set(token) <= values.keys()}
        self.first = Encoding("first", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[[*ranks.values()]] = [*map(len, ranks)]
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.b_bytes, self.b_lengths = pa.array(b_bytes, pa.binary()), np.array([*map(len, b_bytes)])
        size = max(len(self.a_lengths), len(pieces))
        #: Each id in decimals with what may follow it.
        self.written = pa.array([f"{i}{sign}" for i in range(size) for sign in ",|;"])

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a whole text under both vocabularies; none if the second doesn't give it back."""
        ids, start, none = ([], []), 0, np.zeros(0, np.int64)
        while text and start < len(text):
            border = _border(text, start + PART)
            end = border.start() if border else len(text)
            part = text[start:end]
            a, b = self.first.encode_to_numpy(" " + part), np.array(self.second.encode(part), np.int64)
            joined = self.b_bytes.take(pa.array(b))
            if bytes(joined.buffers()[2] or b"") != f" {part}".encode():  # the model puts the space before it itself
                return none, none
            ids[0].append(a.astype(np.int64))
            ids[1].append(b)
            start = end + 1
        return tuple(np.concatenate(side) if side else none for side in ids)

    def block(self, number: int, doc_ids: list, texts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """The documents of a block, given as tokens: their groups, and the pairs linked in them."""
        a, b = [np.concatenate(side) for side in zip(*texts)]
        # Both sides of a text have the same bytes, so a text's end is always a cut.
        a_cuts, b_cuts = cuts(self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum())
        a_size, b_size = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        n_groups = np.diff(np.searchsorted(a_cuts, np.cumsum([len(x) for x, _ in texts]), "right"), prepend=0)
        groups = np.arange(len(a_size))
        doc = np.repeat(np.arange(len(texts)), n_groups)
        a_group, b_group = np.repeat(groups, a_size), np.repeat(groups, b_size)

        # Groups as text: every token's decimals and the sign after it, in one run of bytes.
        codes = np.empty(len(a) + len(b), np.int64)
        a_sign, b_sign = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_sign[a_size.cumsum() - 1] = 1
        b_sign[b_size.cumsum() - 1] = 2
        codes[np.arange(len(a)) + (b_size.cumsum() - b_size)[a_group]] = 3 * a + a_sign
        codes[np.arange(len(b)) + a_size.cumsum()[b_group]] = 3 * b + b_sign
        written = self.written.take(pa.array(codes))
        ends = np.frombuffer(written.buffers()[1], np.int32)[[0, *np.cumsum([len(x) + len(y) for x, y in texts])]]
        data = memoryview(written.buffers()[2] or b"")
        digests = [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

        # Pairs of different ids within a group: a long group may repeat few ids very often.
        (a_keys, a_times), (b_keys, b_times) = [np.unique(g << 32 | ids, return_counts=True)
                                                for g, ids in ((a_group, a), (b_group, b))]
        partners = np.bincount(b_keys >> 32, minlength=len(groups))
        repeats = partners[a_keys >> 32]
        x = np.repeat(np.arange(len(a_keys)), repeats)
        group = a_keys[x] >> 32
        y = np.arange(len(x)) - np.repeat(repeats.cumsum() - repeats, repeats) + (partners.cumsum() - partners)[group]
        pairs, places = np.unique((a_keys[x] & _LOW) << 32 | b_keys[y] & _LOW, return_inverse=True)
        held, which = np.unique(doc[group] << 32 | places, return_inverse=True)
        times = np.zeros(len(held), np.int64)
        np.add.at(times, which, a_times[x] * b_times[y])

        columns = [doc_ids, [len(x) for x, _ in texts], [len(y) for _, y in texts], n_groups, digests,
                   np.bincount(held >> 32, minlength=len(texts)), held & _LOW, times, pairs,
                   np.bincount(held & _LOW, minlength=len(pairs))]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.int32(), pa.int32()] + [pa.int64()] * 3
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, kind))
                 for c, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists], names=[f.split()[0] for f in _BLOCK.split(", ")])


def _results(block: pa.Table, known: pa.Table) -> pa.Table:
    """A block and the corpus counts of its pairs to one row for each of its documents."""
    kept((), lambda: None)  # this worker may still hold the vocabularies of an earlier task
    row = {name: block.column(name).chunk(0).flatten() for name in block.column_names if name != "block"}
    order = np.argsort(known["pair"].to_numpy())  # as the block's own pairs are sorted
    places, times = row["places"].to_numpy(), row["times"].to_numpy()
    ends = np.cumsum(row["sizes"].to_numpy())
    total = lambda values: np.diff(np.r_[0, np.r_[0, np.cumsum(values)][ends]])
    counts = known["holders"].to_numpy()[order][places]
    best = known["best"].to_numpy(zero_copy_only=False)[order][places]
    return pa.table({
        "doc_id": row["doc_id"], "n_a": row["n_a"], "n_b": row["n_b"], "n_groups": row["n_groups"],
        "n_links": total(times), "n_best": total(times * best), "count_sum": total(times * counts),
        "groups_sha256": row["groups_sha256"]})


def aligned(docs: DataFrame, first: str | None = None, second: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align the texts of ``docs`` (doc_id, text) under two vocabulary files.

    By default these are a byte-level and a sentence-piece vocabulary in the
    folder that TOKENIZER_DIR names; the driver reads them. Returns one row for
    each document, and one row (``a_id``, ``b_id``, ``holders``, ``best``) for
    each pair of ids linked anywhere: the number of documents that hold it, and
    whether no other pair of its first id has more.
    """
    spark, held = docs.sparkSession, []
    for path, name in ((first, FIRST_VOCABULARY), (second, SECOND_VOCABULARY)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            held.append(file.read())
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    vocabularies = spark.sparkContext.broadcast(held)  # two files of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept((hash(tuple(vocabularies.value)),), lambda: Aligner(*vocabularies.value))
        numbers, ids, texts, size = count(TaskContext.get().partitionId() << 33), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(aligner.tokens(text.as_py()))
                size += len(texts[-1][0]) + 1
                if size >= BLOCK_TOKENS:
                    yield aligner.block(next(numbers), ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield aligner.block(next(numbers), ids, texts)

    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _BLOCK),
                    "aligned-blocks", FILE_BLOCKS)
    asked = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "holders")))
    totals = asked.groupBy("pair").agg(F.sum("holders").alias("holders"))
    # An id has as many partners as the other vocabulary has ids at most.
    most = F.max("holders").over(Window.partitionBy(F.shiftright("pair", 32)))
    pairs = stored(totals.withColumn("best", F.col("holders") == most), "pair-counts")
    # A block asks for very many pairs, which Spark's size estimate misses: they may not be broadcast.
    known = asked.select(F.col("block").alias("asked_by"), "pair").join(pairs.hint("merge"), "pair")
    results = (blocks.groupBy("block").cogroup(known.groupBy("asked_by"))
               .applyInArrow(_results, f"doc_id long, {RESULT}"))
    return results, pairs.select(F.shiftright("pair", 32).alias("a_id"),
                                 F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id"), "holders", "best")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens in two vocabularies, the groups where both end, and how common its links are."""
    return aligned(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))[0]
