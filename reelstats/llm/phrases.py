"""Phrases: words that stand together far more often than apart.

Counts are kept as stripes: each sequence of words has a counter of the words
that follow it, and equal sequences add up their counters word by word. The
stripe of the empty sequence counts single words. From the summed stripes come
the frequency of each phrase, of the parts that it can be cut into, and the most
frequent phrase that is one word longer.

A phrase is only as frequent as its rarest pair of words. Texts are read twice:
first for words and pairs, then for longer phrases all of whose pairs may be
frequent. Frequent pairs are marked in a bit field of fixed size that every
worker gets. Chance hits in it cost some counting and change no result.

Workers add up stripes over many texts before they hand them on, and cut them
by the following word, so no stripe is one task's alone.

A null text has no words. A null language counts as ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.stored import stored
from reelstats.operators.ranking import top_k_per_group

LEAST = 30
LONGEST = 4
TOP = 2000
#: A phrase goes if a longer one has at least this many hundredths of its occurrences.
COVERED = 80
SCALE = 2_000_000

#: Words that a worker counts before it hands on stripes, and bytes of a text that it splits at a time.
COUNTED = 4_000_000
SPLIT_BYTES = 1 << 22
#: Parts of the stripe of single words, and of all others.
WORD_SLICES = 256
SLICES = 8
#: Words in one row of a stripe.
ROW_WORDS = 1000
#: The bit field of frequent pairs has two to this power bits: 16 MB.
FIELD_BITS = 27

_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_END, _NONE = 0, 1
_STRIPES = "lang string, prefix string, slice int, words array<string>, counts array<long>"
_COUNTS = "lang string, prefix string, word string, n long"


class _Numbers(dict):
    """A number for each word; the end of a piece is 0, no word is 1."""

    def __init__(self):
        super().__init__({b"\n": _END, b"": _NONE})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, text: str) -> Iterator[np.ndarray]:
        data, start = text.encode().lower().translate(_MARKS), 0  # as bytes, only A-Z change
        while start < len(data):
            end = data.find(b" ", start + SPLIT_BYTES)
            end = len(data) if end < 0 else end
            words = data[start:end].replace(b"\n", b" \n ").split(b" ")
            found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            yield found[found != _NONE]
            start = end
        yield np.array([_END])


def _stripes(lang: str, names: pa.Array, starts: list[np.ndarray], slices: np.ndarray, following: np.ndarray,
             counts: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Sorted counts to rows; ``starts`` holds the number of the first, second .. word before each counted one."""
    change = np.flatnonzero(np.diff(groups, prepend=-1))
    place = np.arange(len(groups)) - np.repeat(change, np.diff(np.r_[change, len(groups)]))
    rows = np.flatnonzero(place % ROW_WORDS == 0)
    offsets = pa.array(np.r_[rows, len(groups)], pa.int32())
    prefix = [names.take(pa.array(s[rows])) for s in starts]
    prefix = pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(rows), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(rows), pa.string()), prefix, pa.array(slices[rows], pa.int32()),
         pa.ListArray.from_arrays(offsets, names.take(pa.array(following))),
         pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))],
        names=["lang", "prefix", "slice", "words", "counts"])


def _names(numbers: _Numbers) -> tuple[pa.Array, np.ndarray]:
    """The words by number, and their hashes."""
    words = list(numbers)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))
    return pa.array(words, pa.binary()).cast(pa.string()), hashes


def _short_stripes(lang: str, ids: np.ndarray, names: pa.Array, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stripes of the empty sequence and of single words. The empty word counts all words."""
    totals = np.bincount(ids, minlength=len(names))
    totals[_NONE] = totals[_NONE + 1:].sum()
    totals[_END] = 0
    words = np.flatnonzero(totals)
    slices = (hashes[words] % WORD_SLICES).astype(np.int64)
    order = np.argsort(slices, kind="stable")
    yield _stripes(lang, names, [], slices[order], words[order], totals[words][order], slices[order])
    first, second = ids[:-1], ids[1:]
    real = (first > _NONE) & (second > _NONE)
    slices = (hashes % SLICES).astype(np.int64)
    keys, counts = np.unique((first[real] << 35) | (slices[second[real]] << 32) | second[real], return_counts=True)
    if len(keys):
        yield _stripes(lang, names, [keys >> 35], keys >> 32 & SLICES - 1, keys & 0xFFFF_FFFF, counts, keys >> 32)


def _pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where in the bit field a pair of words stands, by their hashes."""
    return ((first ^ (second >> np.uint64(17))) & np.uint64((1 << FIELD_BITS) - 1)).astype(np.int64)


def _long_stripes(lang: str, ids: np.ndarray, names: pa.Array, hashes: np.ndarray, field: np.ndarray,
                  longest: int) -> Iterator[pa.RecordBatch]:
    """The stripes of two words and more, over phrases whose pairs are all marked in ``field``."""
    first, second = ids[:-1], ids[1:]
    at = np.flatnonzero((first > _NONE) & (second > _NONE))
    places = _pair_places(hashes[first[at]], hashes[second[at]])
    at = at[field[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1]
    marked = np.zeros(len(ids) + longest, bool)
    marked[at] = True
    code, slices = ids, (hashes % SLICES).astype(np.int64)
    for length in range(3, longest + 1):
        # Number the sequences before the last word, then count what follows each.
        _, numbers = np.unique((code[at] << 32) | ids[at + length - 2], return_inverse=True)
        code = np.zeros(len(ids), np.int64)
        code[at] = numbers
        at = at[marked[at + length - 2]]
        last = ids[at + length - 1]
        keys, where, counts = np.unique((code[at] << 35) | (slices[last] << 32) | last,
                                        return_index=True, return_counts=True)
        if len(keys):
            starts = [ids[at[where] + i] for i in range(length - 1)]
            yield _stripes(lang, names, starts, keys >> 32 & SLICES - 1, keys & 0xFFFF_FFFF, counts, keys >> 32)


def _count(texts: DataFrame, stripes, counted: int) -> DataFrame:
    """(lang, text) rows to stripes, by ``stripes(lang, ids, names, hashes)`` over ``counted`` words at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(), {}, 0

        def hand_on():
            names, hashes = _names(numbers)
            for lang, parts in held.items():
                yield from stripes(lang, np.concatenate(parts), names, hashes)

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                for ids in numbers.of(text.as_py()):
                    held.setdefault(lang.as_py(), []).append(ids)
                    size += len(ids)
                    if size >= counted and ids[-1] == _END:
                        yield from hand_on()
                        numbers, held, size = _Numbers(), {}, 0
        yield from hand_on()

    return texts.mapInArrow(run, _STRIPES)


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sorted stripes to the summed counts of at least ``least``."""
    open_end = None
    for batch in batches:
        if not batch.num_rows:
            continue
        words, counts = batch.column("words"), batch.column("counts")
        row = pc.list_parent_indices(words)
        part = pa.table({"lang": batch.column("lang").take(row), "prefix": batch.column("prefix").take(row),
                         "slice": batch.column("slice").take(row), "word": words.flatten(), "n": counts.flatten()})
        if open_end is not None:
            part = pa.concat_tables([open_end, part])
        keys = ["lang", "prefix", "slice", "word"]
        part = part.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
        last = batch.slice(batch.num_rows - 1).to_pylist()[0]
        # The last stripe may go on in the next batch.
        goes_on = pc.and_(pc.and_(pc.equal(part["lang"], last["lang"]), pc.equal(part["prefix"], last["prefix"])),
                          pc.equal(part["slice"], last["slice"]))
        open_end = part.filter(goes_on)
        yield from part.filter(pc.and_(pc.invert(goes_on), pc.greater_equal(part["n"], least))).drop(
            ["slice"]).to_batches()
    if open_end is not None:
        yield from open_end.filter(pc.greater_equal(open_end["n"], least)).drop(["slice"]).to_batches()


def _summed(stripes: DataFrame, least: int) -> DataFrame:
    keys = ["lang", "prefix", "slice"]
    return stripes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _merge(b, least), _COUNTS)


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """The bit field of the given pairs (prefix, word), built from at most one row for each of its 64-bit words."""
    place = (F.xxhash64("prefix").bitwiseXOR(F.shiftrightunsigned(F.xxhash64("word"), 17))
             .bitwiseAND((1 << FIELD_BITS) - 1))
    bits = (pairs.select(F.shiftright(place, 5).alias("at"), F.expr("1L").alias("one"),
                         place.bitwiseAND(31).cast("int").alias("bit"))
            .groupBy("at").agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("bits")))
    field = np.zeros(1 << FIELD_BITS - 5, np.uint32)
    found = bits.toArrow()  # no more than the field's own size
    field[found["at"].to_numpy()] = found["bits"].to_numpy()
    return field.view(np.uint8)


def phrase_counts(texts: DataFrame, least: int = LEAST, longest: int = LONGEST,
                  counted: int = COUNTED) -> DataFrame:
    """(lang, text) rows to one row (lang, prefix, word, n) for each phrase with at least ``least`` occurrences.

    ``prefix`` is the phrase without its last word; single words have an empty
    one. The empty word after the empty prefix counts all words of a language.
    Workers hand on their counts every ``counted`` words.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = stored(_summed(_count(texts, _short_stripes, counted), least), "word-counts")
    if longest < 3:
        return short
    field = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(short.filter("prefix != ''")))
    long = _count(texts, lambda *found: _long_stripes(*found, field.value, longest), counted)
    return short.unionByName(stored(_summed(long, least), "phrase-counts"))


def _exact_floor(times: int, n: Column, by: Column) -> Column:
    """The whole part of ``times * n / by`` in decimals, as the product may need more than 64 bits."""
    wide = "decimal(30,0)"
    product = (F.lit(times).cast("decimal(8,0)") * n.cast("decimal(20,0)")).cast(wide)
    return ((product - F.pmod(product, by.cast(wide))) / by.cast(wide)).cast("long")


def collocations(texts: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP,
                 covered: int = COVERED, counted: int = COUNTED) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than apart.

    A phrase of frequency ``a`` can be cut after any word but the last. A cut's
    score is the whole part of ``2000000 * a / (l + r)`` for the frequencies of
    its two parts; the lowest score counts, of equal ones that of the first
    cut. A phrase inside a longer one with at least ``covered`` hundredths of
    its occurrences goes. Ties in the ranking: higher ``a`` first, then by the
    phrase's bytes.
    """
    counts = phrase_counts(texts, least, longest, counted)
    named = counts.select("lang", F.ltrim(F.concat_ws(" ", "prefix", "word")).alias("phrase"), "prefix", "n")
    known = stored(named.filter("phrase != ''"), "phrases")
    phrases = known.filter("prefix != ''").select("lang", "phrase", "prefix", F.col("n").alias("a"),
                                                  F.split("phrase", " ").alias("words"))
    size = F.size("words")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = _exact_floor(SCALE, F.col("a"), F.col("l") + F.col("r"))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Inside any longer phrase means inside one that is a single word longer and at least as frequent.
    inner = F.explode(F.array("prefix", part(F.lit(2), size - 1)))
    longer = (phrases.filter(size > 2).select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    times = lambda hundredths, n: F.lit(hundredths).cast("decimal(3,0)") * n.cast("decimal(20,0)")
    inside = F.coalesce(times(100, F.col("longer")) >= times(covered, F.col("a")), F.lit(False))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(~inside).drop("longer")
    best = top_k_per_group(free, ["lang"], top, [F.desc("score"), F.desc("a"), F.asc("phrase")])
    words = named.filter("phrase = ''").select("lang", F.col("n").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                           "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
