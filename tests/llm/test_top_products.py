import math

import numpy as np
import pytest

from reelstats.llm import top_products

KIND = "id long, vector array<float>"


def _expected(rows, asked, best):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(asked & whole.keys()):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:best], 1)]
    return out


@pytest.mark.parametrize("best", [1, 7, 500])
def test_best_are_those_of_all_pairs(spark, monkeypatch, best):
    monkeypatch.setattr(top_products, "VECTORS_PER_BLOCK", 16)
    monkeypatch.setattr(top_products, "QUERIES_PER_BLOCK", 5)
    rng = np.random.default_rng(best)
    spread = np.array([1, 1, 0.5, 0.3, *[0.05] * 16])
    rows = [(i, [float(x) for x in (rng.normal(size=20) * spread).astype(np.float32)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(40)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 20), (303, [float("inf")]), (304, []),
             (305, [1.0, -1.0]), (None, [1.0] * 20), (306, [0.0] * 20), (307, [-2.0] * 20)]
    asked = {i for i, _ in rows if i is not None and i % 10 in (0, 5)}
    df = spark.createDataFrame(rows, KIND).repartition(3)
    got = top_products.nearest(df.filter("id % 10 in (0, 5)"), df, best).collect()
    assert sorted(map(tuple, got)) == _expected(rows, asked, best)


def test_nothing_to_find(spark):
    one, none = spark.createDataFrame([(1, [1.0])], KIND), spark.createDataFrame([], KIND)
    for queries, vectors in ((one, one), (one, none), (none, one), (none, none)):
        assert top_products.nearest(queries, vectors).count() == 0


def test_later_blocks_are_mostly_skipped():
    rng = np.random.default_rng(1)
    vectors = np.floor(64 * rng.normal(size=(30, 5000)) * np.r_[np.ones(6), np.full(24, 0.02)][:, None])
    state = top_products.Best(np.arange(4), vectors[:, :4].copy(), 20)
    seen = []
    merge = state._merge
    state._merge = lambda q, v, s: (seen.append(len(q)), merge(q, v, s))
    for at in range(0, 5000, 1000):
        state.add(np.arange(at, at + 1000), vectors[:, at:at + 1000])
    assert sum(seen[1:]) < 0.02 * 4 * 4000


@pytest.mark.parametrize("scale", [1.0, 0.0])
def test_few_vectors_are_looked_up_singly(scale):
    # All terms alike: bounds tell little apart. The first block has no bar to beat yet.
    rng = np.random.default_rng(2)
    vectors = np.floor(64 * rng.normal(size=(64, 6000))) + 64 * scale
    state, seen = top_products.Best(np.arange(50), vectors[:, :50].copy(), 20), []
    merge = state._merge
    state._merge = lambda q, v, s: (seen.append(len(q)), merge(q, v, s))
    for at in range(0, 6000, 2000):
        state.add(np.arange(at, at + 2000), vectors[:, at:at + 2000])
    assert max(seen) <= 50 * 25
