"""Long byte strings that stand in the data more than once, removed but for their first copy.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a row with a smaller key, or further up in the same text. Equal strings are
found by suffix sorting (see ``suffixes``), which needs them in one place. So
texts are cut up in a way that depends on nothing but the bytes themselves:

1. Every string of that length has an anchor, the short piece inside it with
   the smallest hash. Strings side by side mostly share their anchor, and all
   of them together form one section. Equal strings always have equal anchors.
2. Anchors that occur once can't belong to a repeated string. Only sections
   with a repeated anchor go on, each to the task that its anchor names.
3. Of equal sections one is kept, first within a block of texts and then among
   all, so a text with any number of copies is sent once per block. Sections
   that differ but share an anchor are searched for equal strings.
4. A passage that very many texts share has as many different sections at its
   edges, where the text beside it differs. Where an anchor has more sections
   than are sorted at a time, each of its strings goes to the task that a
   digest of the whole string names. Equal strings still meet, and no task gets
   all that belongs to the anchor.

Texts are stored in blocks, dealt out by block number, and are not moved again.
A null text counts as empty. Rows with equal keys are ordered by their place in
the stored blocks; a null key comes first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.stored import stored_by
from reelstats.llm.suffixes import equal_strings

LENGTH = 100
#: Bytes in an anchor; a power of two.
ANCHOR = 32
#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 8_000_000
#: Strings whose anchors are found at a time.
STRIDE = 1 << 18
#: Bytes sorted at a time.
SORTED_BYTES = 1_000_000
ROWS_OUT = 10_000

_FIRST = np.iinfo(np.int64).min
_RANDOM = np.random.default_rng(11).integers(0, 1 << 63, 300, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64((1 << 24) - 1)
_RANDOM_TOO = np.random.default_rng(12).integers(0, 1 << 63, 300, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes in a string's digest; fewer than in an anchor, so no section is as short.
_DIGEST = 16

Spans = list[tuple[int, int]]


def _hashes(data: np.ndarray, length: int = ANCHOR, random: np.ndarray = _RANDOM) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    out, size = random[data], 1
    while size < length:
        step = min(size, length - size)
        out = out[:-step] * random[256 + size.bit_length()] + out[step:]
        out ^= out >> np.uint64(29)
        size += step
    return out * random[299]


def sections(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, end) of all sections in texts that stand one after the other and end at ``ends``."""
    found = []
    near_end = np.zeros(len(data) + 1, np.int32)  # strings that begin here would reach over a text's end
    starts = np.concatenate([[0], ends[:-1]])
    np.add.at(near_end, np.maximum(ends - length + 1, starts), 1)
    np.add.at(near_end, ends, -1)
    allowed = np.cumsum(near_end[:-1]) == 0
    for at in range(0, len(data) - length + 1, STRIDE):
        hashes = _hashes(data[at:at + STRIDE + length - 1])
        # The smallest hash in reach, and where it is; of equal ones the first.
        least, reach, size = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64), length - ANCHOR + 1, 1
        while size < reach:
            step = min(size, reach - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        begins = np.flatnonzero(allowed[at:at + len(least)])
        if len(begins):
            anchors = (least[begins] & _LOW).astype(np.int64)
            new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(begins, prepend=-2) != 1))
            last = np.append(new[1:], len(begins)) - 1
            found.append((hashes[anchors[new]].view(np.int64), begins[new] + at, begins[last] + at + length))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def merged(spans: Spans) -> Spans:
    """Spans in order, with those that touch or overlap made one."""
    out: Spans = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _later(group: np.ndarray, key: np.ndarray, block: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which strings are not the first of their group."""
    order = np.lexsort((start, place, block, key, group))
    return order[1:][group[order[1:]] == group[order[:-1]]]


def _add_spans(spans: dict[tuple, Spans], block: np.ndarray, place: np.ndarray, start: np.ndarray, length: int) -> None:
    """Add the strings that start there to ``spans``, those side by side as one."""
    order = np.lexsort((start, place, block))
    block, place, start = block[order], place[order], start[order]
    new = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    last = np.append(new[1:], len(start)) - 1
    for i, j in zip(new, last if len(start) else [], strict=True):
        spans[int(block[i]), int(place[i])].append((int(start[i]), int(start[j]) + length))


def _groups(digests: np.ndarray) -> np.ndarray:
    """A number for each row of ``digests``, the same for equal rows."""
    order = np.lexsort(digests.T)
    out = np.empty(len(digests), np.int64)
    out[order] = np.cumsum((np.diff(digests[order], axis=0, prepend=digests[order[:1]]) != 0).any(axis=1))
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) rows to blocks of them, ordered by key within a block."""
    names = ["keys", "lengths", "data"]
    for batch in batches:
        keys = batch.column(0).to_pylist()
        texts = [(text or "").encode() for text in batch.column(1).to_pylist()]
        group, size = [], 0
        for i in range(len(keys) + 1):
            if group and (i == len(keys) or size + len(texts[i]) > BLOCK_BYTES):
                group.sort(key=lambda j: (keys[j] is not None, keys[j]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([[keys[j] for j in group]], pa.list_(pa.int64())),
                    pa.array([[len(texts[j]) for j in group]], pa.list_(pa.int64())),
                    pa.array([b"".join([texts[j] for j in group])], pa.binary())], names=names)
                group, size = [], 0
            if i < len(keys):
                group.append(i)
                size += len(texts[i])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _sections_of(row: dict, length: int) -> tuple:
    data = np.frombuffer(row["data"].as_buffer(), np.uint8)
    return sections(data, np.cumsum(row["lengths"].values.to_numpy()), length)


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            anchors, counts = np.unique(_sections_of(row, length)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchors, "block": np.full(len(anchors), row["block"].as_py()),
                                              "n": counts.astype(np.int64)})
    return run


def _repeated_anchors(most: int):
    """Of the anchors of one partition, with a row for each block, those that occur again in any block.

    ``crowded`` are those with more than ``most`` sections.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if parts:
            anchors, block, n = map(np.concatenate, zip(*parts, strict=True))
            _, at = np.unique(anchors, return_inverse=True)
            total = np.bincount(at, weights=n)[at]
            again = total > 1
            anchors, block, crowded = anchors[again], block[again], total[again] > most
            for i in range(0, len(anchors), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_pydict({"block": block[part], "anchor": anchors[part], "crowded": crowded[part]})
    return run


_SENT = "anchor long, key long, block long, place int, start int, end int, content binary"


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), ROWS_OUT):
        columns = zip(*rows[i:i + ROWS_OUT], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_INT, _LONG = pa.int32(), pa.int64()
_SENT_ARROW = pa.schema([("anchor", _LONG), ("key", _LONG), ("block", _LONG), ("place", _INT), ("start", _INT),
                         ("end", _INT), ("content", pa.binary())])
_SPAN_ARROW = pa.schema([("block", _LONG), ("place", _INT), ("start", _INT), ("end", _INT)])


def _strings(found: list[tuple], block: int, length: int, copies: dict[tuple, Spans]) -> Iterator[pa.RecordBatch]:
    """The strings of sections (key, place, start, content), each with its digest as content and half of that as anchor.

    Of equal ones only the first is sent; the others are added to ``copies``.
    """
    sizes = np.array([len(content) for *_, content in found])
    data = np.frombuffer(b"".join([content for *_, content in found]), np.uint8)
    counts = sizes - length + 1
    section = np.repeat(np.arange(len(found)), counts)
    offset = np.arange(len(section)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    digests = np.stack([_hashes(data, length, random)[at] for random in (_RANDOM, _RANDOM_TOO)], axis=1).view(np.int64)
    key, place, start = (np.array(x, np.int64)[section] for x in list(zip(*found, strict=True))[:3])
    start += offset
    blocks = np.full(len(start), block)
    later = _later(_groups(digests), key, blocks, place, start)
    _add_spans(copies, blocks[later], place[later], start[later], length)
    sent = np.ones(len(start), bool)
    sent[later] = False
    digests, key, place, start = digests[sent], key[sent], place[sent].astype(np.int32), start[sent].astype(np.int32)
    for i in range(0, len(start), ROWS_OUT):
        part = slice(i, i + ROWS_OUT)
        own = np.ascontiguousarray(digests[part])
        ends = np.arange(len(own) + 1, dtype=np.int32) * _DIGEST
        content = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(own)])
        yield pa.RecordBatch.from_arrays([pa.array(own[:, 0]), pa.array(key[part]), pa.array(np.full(len(own), block, np.int64)),
                                          pa.array(place[part]), pa.array(start[part]),
                                          pa.array(start[part] + np.int32(length)), content], schema=_SENT_ARROW)


def _repeated_sections(length: int):
    """Sections with a repeated anchor, or their strings if it is crowded.

    Copies within the block come without content, as spans to remove.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            if not row["anchors"].is_valid:
                continue
            anchors, starts, ends = _sections_of(row, length)
            chosen = np.isin(anchors, row["anchors"].values.to_numpy())
            anchors, starts, ends = anchors[chosen], starts[chosen], ends[chosen]
            text_ends = np.cumsum(row["lengths"].values.to_numpy())
            places = np.searchsorted(text_ends, starts, side="right")
            data, block, keys = row["data"].as_buffer().to_pybytes(), row["block"].as_py(), row["keys"].as_py()
            begins = np.concatenate([[0], text_ends])[places]
            crowded = np.isin(anchors, row["crowded"].values.to_numpy())
            seen, out, copies = set(), [], defaultdict(list)
            single, size = [], 0
            for anchor, a, b, place, begin, alone in zip(
                    *(x.tolist() for x in (anchors, starts, ends, places, begins, crowded)), strict=True):
                content = data[a:b]
                if content in seen:
                    copies[block, place].append((a - begin, b - begin))
                    continue
                seen.add(content)
                key = _FIRST if keys[place] is None else keys[place]
                if not alone:
                    out.append((anchor, key, block, place, a - begin, b - begin, content))
                    continue
                single.append((key, place, a - begin, content))
                size += len(content)
                if size > STRIDE:
                    yield from _strings(single, block, length, copies)
                    single, size = [], 0
            if single:
                yield from _strings(single, block, length, copies)
            out += [(a, 0, block, place, a, b, None) for (_, place), spans in copies.items() for a, b in merged(spans)]
            yield from _batches(out, _SENT_ARROW)
    return run


def _later_copies(length: int):
    """Spans (block, place, start, end) to remove, from all sections whose anchors belong to one partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: dict[tuple, Spans] = defaultdict(list)
        first: dict[bytes, tuple] = {}
        by_anchor: dict[int, list[bytes]] = defaultdict(list)
        singles = []
        for batch in batches:
            single = pc.fill_null(pc.equal(pc.binary_length(batch.column("content")), _DIGEST), False)
            strings = batch.filter(single)
            if strings.num_rows:
                digests = np.frombuffer(b"".join(strings.column("content").to_pylist()), np.int64).reshape(-1, 2)
                singles.append((digests, *(strings.column(name).to_numpy() for name in ("key", "block", "place", "start"))))
                batch = batch.filter(pc.invert(single))
            for anchor, *where, end, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                where = tuple(where)
                if content is None:
                    spans[where[1:3]].append((where[3], end))
                    continue
                known = first.get(content)
                if known is None:
                    by_anchor[anchor].append(content)
                    first[content] = where
                else:
                    first[content], later = min(known, where), max(known, where)
                    spans[later[1:3]].append((later[3], later[3] + len(content)))

        def search(texts: list[bytes]) -> None:
            group, text, offset = equal_strings(texts, length)
            key, block, place, start = np.array([first[t] for t in texts])[text].T
            start = start + offset
            later = _later(group, key, block, place, start)
            _add_spans(spans, block[later], place[later], start[later], length)

        waiting, size = [], 0
        for texts in by_anchor.values():
            if len(texts) > 1:  # a section like no other has nothing to be compared with
                waiting += texts
                size += sum(map(len, texts))
                if size > SORTED_BYTES:
                    search(waiting)
                    waiting, size = [], 0
        if waiting:
            search(waiting)
        if singles:
            digests, *where = map(np.concatenate, zip(*singles, strict=True))
            later = _later(_groups(digests), *where)
            _add_spans(spans, *(x[later] for x in where[1:]), length)
        yield from _batches([(*where, a, b) for where, own in spans.items() for a, b in merged(own)], _SPAN_ARROW)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with their spans to a row for each text."""
    schema = pa.schema([("key", _LONG), ("n_bytes", _LONG), ("n_removed", _LONG), ("n_spans", _LONG), ("kept", pa.binary())])
    for row in _rows(batches):
        spans = defaultdict(list)
        for span in row["spans"].as_py() or []:
            spans[span["place"]].append((span["start"], span["end"]))
        data, at, out = row["data"].as_buffer().to_pybytes(), 0, []
        for place, (key, n) in enumerate(zip(row["keys"].as_py(), row["lengths"].as_py(), strict=True)):
            gone, kept, last = merged(spans.get(place, [])), [], 0
            for a, b in gone:
                kept.append(data[at + last:at + a])
                last = b
            kept.append(data[at + last:at + n])
            out.append((key, n, sum(b - a for a, b in gone), len(gone), b"".join(kept)))
            at += n
        yield from _batches(out, schema)


def without_repeats(df: DataFrame, key: str, text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``df``: ``key`` (a long), ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed``, ``n_spans``.

    ``n_spans`` counts the removed runs. ``kept`` is binary, as a cut may fall within a character.
    """
    packed = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        _pack, "keys array<long>, lengths array<long>, data binary")
    blocks = stored_by(packed.withColumn("block", F.monotonically_increasing_id()), "block", "blocks")
    anchors = blocks.mapInArrow(_anchors(length), "anchor long, block long, n long")
    # A section has less than twice the bytes of a string.
    again = anchors.repartition("anchor").mapInArrow(_repeated_anchors(SORTED_BYTES // (2 * length)),
                                                     "block long, anchor long, crowded boolean")
    by_block = again.groupBy("block").agg(F.collect_list("anchor").alias("anchors"),
                                          F.collect_list(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))
    sent = blocks.join(by_block.hint("shuffle_hash"), "block").mapInArrow(_repeated_sections(length), _SENT)
    spans = sent.repartition("anchor").mapInArrow(_later_copies(length), "block long, place int, start int, end int")
    spans = spans.groupBy("block").agg(F.collect_list(F.struct("place", "start", "end")).alias("spans"))
    return blocks.join(spans.hint("shuffle_hash"), "block", "left").mapInArrow(
        _cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it earlier text already has, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs, "doc_id").select(
        F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
