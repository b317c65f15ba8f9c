"""Links between vectors against all cosines at once."""

import numpy as np
import pytest

from reelstats.llm.near_vectors import linked, near_vectors


def plain(ids, vectors, least=0.9):
    ok = np.array([v is not None and len(v) > 0 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
                   for v in vectors])
    width = max(len(v) for v in vectors if v is not None)
    rows = np.array([([*v] + [0] * width)[:width] if good else [0] * width for v, good in zip(vectors, ok)], float)
    rows /= np.abs(rows).max(1, initial=1e-300)[:, None]
    rows /= np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]
    near = (rows @ rows.T >= least) & ok & ok[:, None]
    np.fill_diagonal(near, False)
    component = np.array(ids)
    while True:
        lower = np.minimum(component, np.where(near, component, 1 << 60).min(1))
        if (lower == component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), component)}
        component = lower


def made_up(seed, groups, spread, width=24):
    """Groups of vectors around random directions."""
    draw = np.random.default_rng(seed)
    rows = [c + draw.normal(size=(size, width)) * spread for size in groups for c in draw.normal(size=(1, width))]
    return [[float(np.float32(x)) for x in v] for v in draw.permutation(np.concatenate(rows))]


def test_links_reach_nine_tenths_and_none_is_wrong(spark):
    vectors = made_up(1, [1] * 900 + [3] * 150 + [300, 40, 40], 0.3)
    ids = [5 * i + 3 for i in range(len(vectors))]
    frame = spark.createDataFrame([*zip(ids, vectors)], "vec_id long, embedding array<float>").repartition(4)
    want = plain(ids, vectors)
    got = {r.vec_id: r.n_links for r in linked(frame, "vec_id", "embedding", part=100).collect()}
    assert all(got[i] <= want[i][0] for i in ids)
    assert sum(got.values()) >= 0.95 * sum(n for n, _ in want.values())


def test_odd_rows_and_copies(spark, tmp_path):
    a, b = [1.0, 0.0, 2.0], [0.0, 3.0, 0.0]
    vectors = [a, [2.0, 0.0, 4.0], [1.0, 0.1, 2.0], b, b, b, None, [], [0.0] * 3, [1.0, None, 2.0], [float("nan"), 1.0, 1.0],
               [float("inf"), 1.0, 1.0], [0.0, 1e30], [1e-30, 0.0, 2e-30], [-1.0, 0.0, -2.0]]
    ids = [*range(40, 40 - len(vectors), -1)]
    frame = spark.createDataFrame([(i, v, i, 0) for i, v in zip(ids, vectors)],
                                  "vec_id long, embedding array<float>, node long, cell int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = near_vectors(spark, str(tmp_path))
    assert result.dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    want = plain(ids, vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in result.collect()} == want
    assert {r.vec_id for r in result.collect() if r.kept} == {i for i in ids if want[i][1] == i}


@pytest.mark.parametrize("rows", [[], [(None, [1.0]), (7, None)]])
def test_few_rows(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {tuple(r) for r in linked(frame, "vec_id", "embedding").collect()} == {(i, 0, i) for i, _ in rows}


def test_repeated_ids_are_rows_of_their_own(spark):
    frame = spark.createDataFrame([(4, [1.0, 1.0]), (4, [1.0, 1.0]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.n_links, r.component_id) for r in linked(frame, "vec_id", "embedding").collect()] == [(2, 4)] * 3
