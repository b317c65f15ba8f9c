"""Exact search for the vectors with the highest inner products, by MaxScore.

The components of a vector are terms with whole-number weights. Vectors are
packed into blocks that store each term's weights together, as postings. For a
block, each term has a least and a most that it can add to a query's score.
The terms with the widest ranges are essential: without them no vector can
reach the query's 20 best so far. Their postings are traversed for the whole
block, and so are those of the next terms while many vectors can still compete:
one product of matrices costs less than as many single look-ups. The other
terms are probed a few at a time, and only for vectors that can still compete
with what is left at best. Each task keeps its best scores
from block to block, so the bar rises, and the tasks' lists are merged at the
end.

Every block of queries meets every block of vectors once. Neither side is sent
around: tasks read both from stored tables, and no row is ever paired singly.

Ids are expected to be unique; a vector with the query's own id is left out.
Rows without an id, and vectors that are null or hold a null or non-finite
component, take no part. Vectors of different lengths are filled up with zero.
Scores are exact as long as they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import stored

BEST = 20
SCALE = 64
#: Every so many ids there is a query.
QUERY_STEP = 20
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
#: Terms probed at a time.
PROBED = 8
#: Terms are traversed for a whole block while more than one in so many vectors can compete.
CROWDED = 32

_PACKED = "ids binary, weights binary, terms int"


def _weights(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """A row of whole numbers for each vector, and which of the rows are sound."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(scale * values)
    return out, vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)


def _pack(size: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, sound = _weights(batch.column(1), scale)
            ids, weights = batch.column(0).to_numpy(zero_copy_only=False)[sound].astype(np.int64), weights[sound]
            for at in range(0, len(ids), size):
                postings = np.ascontiguousarray(weights[at:at + size].T)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([ids[at:at + size].tobytes()], pa.binary()),
                    "weights": pa.array([postings.tobytes()], pa.binary()),
                    "terms": pa.array([len(postings)], pa.int32())})
    return run


def _unpack(ids: pa.Scalar, weights: pa.Scalar, terms: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids.as_buffer(), np.int64)
    return numbers, np.frombuffer(weights.as_buffer(), np.float64).reshape(terms.as_py(), len(numbers))


class Best:
    """The best scores of a block of queries over all vectors seen so far."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, best: int):
        self.ids, self.weights, self.best = ids, weights, best
        self.query = np.empty(0, np.int64)
        self.vector = np.empty(0, np.int64)
        self.score = np.empty(0)
        self.bar = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, postings: np.ndarray) -> None:
        """Look at a block of vectors; ``postings`` has a row for each term."""
        shared = min(len(self.weights), len(postings))  # a term that one side lacks adds nothing
        mine, postings = self.weights[:shared], postings[:shared]
        least, most = (f(axis=1, initial=0)[:, None] for f in (postings.min, postings.max))
        low, high = np.minimum(mine * least, mine * most), np.maximum(mine * least, mine * most)
        order = np.argsort(-(high - low).sum(axis=1), kind="stable")
        mine, low, high = mine[order], low[order], high[order]
        # What the terms from each place on can add at most, and those before it at least.
        rest = np.vstack([np.cumsum(high[::-1], axis=0)[::-1], np.zeros((1, len(self.ids)))])
        sure = np.vstack([np.zeros((1, len(self.ids))), np.cumsum(low, axis=0)])
        essential = int(np.argmax(np.append((sure + rest < self.bar).all(axis=1), True)))
        essential = min(essential, shared)
        scores = mine[:essential].T @ postings[order[:essential]]
        shown = np.flatnonzero(np.isin(ids, self.ids))
        query, place = np.nonzero(self.ids[:, None] == ids[shown])
        scores[query, shown[place]] = -np.inf
        bar = np.maximum(self.bar, -1e300)
        competes = scores >= (bar - rest[essential])[:, None]
        while essential < shared and CROWDED * np.count_nonzero(competes) > competes.size:
            end = min(essential + PROBED, shared)
            scores += mine[essential:end].T @ postings[order[essential:end]]
            essential = end
            competes = scores >= (bar - rest[essential])[:, None]
        if essential == shared and len(ids) > self.best and np.isinf(self.bar).any():
            # Nothing to beat yet: the block's own best scores are the bar.
            bar = np.maximum(bar, np.partition(scores, -self.best, axis=1)[:, -self.best])
            competes = scores >= bar[:, None]
        query, vector = np.nonzero(competes)
        found = scores[query, vector]
        for at in range(essential, shared, PROBED):
            end = min(at + PROBED, shared)
            found = found + np.einsum("ij,ij->j", mine[at:end, query], postings[order[at:end]][:, vector])
            alive = found + rest[end, query] >= self.bar[query]
            query, vector, found = query[alive], vector[alive], found[alive]
        self._merge(query, ids[vector], found)

    def _merge(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector, score = (np.concatenate(x) for x in (
            (self.query, query), (self.vector, vector), (self.score, score)))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.best
        self.query, self.vector, self.score = query[kept], vector[kept], score[kept]
        full = place == self.best - 1
        self.bar[query[full]] = score[full]

    def rows(self, block: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(self.query), block)), "place": pa.array(self.query),
            "query_id": pa.array(self.ids[self.query]), "vec_id": pa.array(self.vector),
            "score": pa.array(self.score.astype(np.int64))})


def _search(best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, state = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                number, *packed = (column[at] for column in batch.columns)
                if number.as_py() != block:  # all vectors of a task come for one block of queries, then for the next
                    if state is not None:
                        yield state.rows(block)
                    block, state = number.as_py(), Best(*(x.copy() for x in _unpack(*packed[:3])), best)
                state.add(*_unpack(*packed[3:]))
        if state is not None:
            yield state.rows(block)
    return run


def nearest(queries: DataFrame, vectors: DataFrame, best: int = BEST, scale: float = SCALE) -> DataFrame:
    """``queries`` and ``vectors`` (id, vector) to each query's ``best`` rows (query_id, rank, vec_id, score).

    Ranks go by score, then by the smaller id. A weight is floor(scale * component).
    """
    names = ["id", "vector"]
    blocks = stored(vectors.toDF(*names).filter("id is not null")
                    .mapInArrow(_pack(VECTORS_PER_BLOCK, scale), _PACKED), "vectors")
    asked = queries.toDF(*names).filter("id is not null and vector is not null")
    parts = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    asked = stored(asked.repartition(parts, "id").mapInArrow(_pack(QUERIES_PER_BLOCK, scale), _PACKED)
                   .select(F.monotonically_increasing_id().alias("block"), "*"), "queries")
    # Blocks against blocks: a row here stands for millions of comparisons.
    meetings = asked.crossJoin(blocks.toDF("vector_ids", "vector_weights", "vector_terms"))
    found = meetings.mapInArrow(_search(best), "block long, place long, query_id long, vec_id long, score long")
    by_score = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner products."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
