"""Vectors that point the same way, found by product quantisation.

An index is fitted on a bounded sample: centres that cut all vectors into cells,
and for each of a few subspaces a codebook for what is left after the centre is
taken away. Every vector then stands in its cell's list with one byte for each
subspace and the length of what the codes miss.

A vector is compared with its own cell's list, and with those of the cells whose
border is near it: a partner at the largest allowed distance lies beyond a
border so far away only by rare chance (``REACH``). Distances to codes come from
tables, one for each subspace. As the missed length is known, no partner in a
list is lost by the codes. The exact cosine then decides.

Lists and the vectors sent to them are cut into parts that meet pairwise, so a
large cell is many tasks. Equal vectors are searched once, not once per copy.
Each task returns numbers of links, and only as many links as it takes to join
what belongs together.

A vector that is null, empty, zero, or holds a null, infinite or NaN component
links with nothing. Shorter vectors count as if filled up with zeros. Ids may
be null or repeated; each row has its own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.components import components
from reelstats.llm.stored import stored

LEAST_COSINE = 0.9
#: Vectors that the index is fitted on, at most.
SAMPLE = 16_384
SUBSPACES = 8
CODES = 256
#: How many standard deviations away a border may be and still be crossed.
REACH = 2.5
#: Vectors in one part of a list, or of what is sent to it, on average; and those compared at a time.
PART = 2048
STEP = 256

_LINKS = "node long, links long, other long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as the rows of a matrix, filled up with zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T, 0)


def _centres(rows: np.ndarray, number: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``rows`` by k-means from the first rows on; a centre without rows stays where it is."""
    centres = rows[:number].copy()
    for _ in range(rounds):
        nearest = _squares(rows, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Index:
    """Cell centres, and a codebook for each run of columns."""

    centres: np.ndarray
    columns: list[slice]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, subspaces: int = SUBSPACES) -> Index:
        centres = _centres(sample, cells)
        rest = sample - centres[_squares(sample, centres).argmin(1)]
        edges = np.linspace(0, sample.shape[1], min(subspaces, sample.shape[1]) + 1).astype(int)
        columns = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return cls(centres, columns, [_centres(rest[:, c], CODES) for c in columns])

    def encode(self, rows: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each row's cell, codes and missed length, and as a matrix the later cells whose border is within ``margin``."""
        far = _squares(rows, self.centres)
        cell = far.argmin(1)
        rest = rows - self.centres[cell]
        codes = np.stack([_squares(rest[:, c], b).argmin(1) for c, b in zip(self.columns, self.books)], 1)
        coded = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        apart = np.sqrt(_squares(self.centres, self.centres))[cell]
        own = np.take_along_axis(far, cell[:, None], 1)
        near = (far - own <= 2 * margin * apart) & (np.arange(len(self.centres)) > cell[:, None])
        return cell, codes.astype(np.uint8), np.linalg.norm(rest - coded, axis=1), near

    def distances(self, rows: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Each row's distance to each coded vector of a cell, summed from one table for each subspace."""
        rest, total = rows - self.centres[cell], np.zeros((len(rows), len(codes)))
        for i, (columns, book) in enumerate(zip(self.columns, self.books)):
            total += _squares(rest[:, columns], book)[:, codes[:, i]]
        return np.sqrt(total)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, row, vector) to vectors of length one, or null where there is no direction."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        rows = _matrix(vectors, max(lengths.max(initial=0), 1))
        largest = np.abs(rows).max(1)
        fine = np.isfinite(largest) & (largest > 0)
        rows = rows[fine] / largest[fine, None]  # first by the largest, so that squares stay finite
        rows /= np.sqrt((rows**2).sum(1))[:, None]
        used = np.arange(rows.shape[1]) < lengths[fine, None]
        ends = np.r_[0, np.cumsum(np.where(fine, lengths, 0))]
        units = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows[used]), mask=pa.array(~fine))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("row"), units], names=["key", "row", "unit"])


def _search(index: Index, least: float, sent: pa.Table, held: pa.Table) -> Iterator[tuple[int, int, int | None]]:
    """The links between vectors sent to a part of a list and those in it, as (node, number of links, other end)."""
    if not len(sent) or not len(held):
        return
    width, cell = index.centres.shape[1], held["cell"][0].as_py()
    column = lambda table, name: table[name].to_numpy()
    x, y = [_matrix(t["unit"].combine_chunks(), width) for t in (sent, held)]
    x_node, y_node = column(sent, "node"), column(held, "node")
    x_copies, y_copies = column(sent, "copies"), column(held, "copies")
    codes = np.frombuffer(b"".join(held["codes"].to_pylist()), np.uint8).reshape(len(y), -1)
    bound = np.sqrt(2 - 2 * least) + column(held, "missed") + 1e-6
    at_home = column(sent, "home") == cell
    x_links, y_links, joined = np.zeros(len(x), int), np.zeros(len(y), int), np.arange(len(y))
    for start in range(0, len(x), STEP):
        some = slice(start, start + STEP)
        near = index.distances(x[some], cell, codes) <= bound
        near &= ~at_home[some, None] | (x_node[some, None] < y_node)  # in its own cell, each pair comes up twice
        near &= x[some] @ y.T >= least
        x_links[some] += near @ y_copies
        y_links += x_copies[some] @ near
        for row in np.flatnonzero(near.any(1)):
            groups = np.unique(joined[near[row]])
            yield from ((x_node[start + row], 0, y_node[g]) for g in groups)
            if len(groups) > 1:
                joined[np.isin(joined, groups)] = groups[0]
    for node, links in ((x_node, x_links), (y_node, y_links)):
        yield from ((node[k], links[k], None) for k in np.flatnonzero(links))


def _fitted(distinct: DataFrame, sample: int) -> Index | None:
    """An index of half as many cells as the square root of the number of vectors, or a sixteenth of the sample."""
    total, width = distinct.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not total:
        return None
    rows = distinct.select("unit").orderBy(F.xxhash64("unit")).limit(sample).toArrow()  # at most ``sample`` rows
    cells = max(1, min(int(np.ceil(np.sqrt(total) / 2)), sample // 16))
    return Index.fit(_matrix(rows["unit"].combine_chunks(), width), cells)


def links(distinct: DataFrame, index: Index, least: float = LEAST_COSINE, reach: float = REACH,
          part: int = PART) -> DataFrame:
    """Search (node, unit, copies) rows, all different, for pairs with a cosine of at least ``least``.

    Returns rows (node, links, other): numbers of links to add up for each
    node, and pairs of nodes that join all linked ones.
    """
    held = distinct.sparkSession.sparkContext.broadcast(index)  # as large as the sample at most
    width = index.centres.shape[1]
    margin = reach * np.sqrt(2 - 2 * least) / np.sqrt(width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), PART):
                batch = whole.slice(at, PART)
                cell, codes, missed, near = held.value.encode(_matrix(batch.column("unit"), width), margin)
                near[np.arange(len(cell)), cell] = True
                cells = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(near.sum(1))], pa.int32()),
                                                 pa.array(np.nonzero(near)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array([c.tobytes() for c in codes]),
                     pa.array(missed), cells],
                    names=[*batch.schema.names, "home", "codes", "missed", "cells"])

    listed = stored(distinct.select("node", "copies", "unit").mapInArrow(
        encode, "node long, copies long, unit array<double>, home int, codes binary, missed double, cells array<int>"),
        "coded-vectors")
    parts = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / part).cast("int").alias(name))
    sent = listed.select("node", "copies", "unit", "home", F.explode("cells").alias("cell"))
    # New names for the same columns, so that Spark can tell both sides apart.
    held_rows = listed.select(*[F.col(c).alias(c) for c in ("node", "copies", "unit", "codes", "missed")],
                              F.col("home").alias("cell"))
    sizes = parts(sent, "sent_parts").join(parts(held_rows, "held_parts"), "cell")  # a row for each cell at most
    own = lambda name: F.pmod(F.xxhash64("node"), F.col(name)).cast("int")
    all_of = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    sent = (sent.join(F.broadcast(sizes), "cell").withColumn("s", own("sent_parts")).withColumn("h", all_of("held_parts"))
            .drop("sent_parts", "held_parts"))
    held_rows = (held_rows.join(F.broadcast(sizes), "cell").withColumn("h", own("held_parts"))
                 .withColumn("s", all_of("sent_parts")).drop("sent_parts", "held_parts"))

    def search(one: pa.Table, other: pa.Table) -> pa.Table:
        found = [*zip(*_search(held.value, least, one, other))] or [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in found], ["node", "links", "other"])

    keys = ["cell", "s", "h"]
    return stored(sent.groupBy(*keys).cogroup(held_rows.groupBy(*keys)).applyInArrow(search, _LINKS), "vector-links")


def linked(vectors: DataFrame, key: str, vector: str, least: float = LEAST_COSINE, reach: float = REACH,
           sample: int = SAMPLE, part: int = PART) -> DataFrame:
    """One row for each row of ``vectors``: ``key``, ``n_links`` (other rows linked with it) and ``component_id``.

    ``component_id`` is the smallest key that links lead to, the row's own included.
    """
    given = vectors.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                           F.col(vector).cast("array<double>").alias("vector"))
    schema = T.StructType([*given.schema.fields[:2], T.StructField("unit", T.ArrayType(T.DoubleType()))])
    rows = stored(given.mapInArrow(_units, schema), "unit-vectors")
    distinct = stored(rows.filter("unit is not null").groupBy("unit").agg(
        F.min("row").alias("node"), F.min("key").alias("least"), F.count("*").alias("copies")), "distinct-vectors")
    index = _fitted(distinct, sample)
    if index is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("key").alias("component_id"))
    found = links(distinct, index, least, reach, part)
    numbers = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.filter("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    groups = stored(distinct.select("node", "least").join(joined, "node"), "vector-groups")
    leasts = stored(groups.groupBy("component").agg(F.min("least").alias("component_id")), "vector-group-ids")
    by_node = groups.join(leasts, "component").select("node", "component_id")
    by_unit = stored(distinct.join(numbers, "node", "left").join(by_node, "node", "left").select(
        "unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id")), "vector-results")
    return rows.join(by_unit, "unit", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("unit").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: how many others point the same way, and whether it stays as the first of its group."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return linked(vectors, "vec_id", "embedding").withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
