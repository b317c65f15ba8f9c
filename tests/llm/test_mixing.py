import re

import pytest

from reelstats.llm import mixing


def _expected_targets(sizes, share=1.5, limit=2):
    """Share by weight, stop what is over its limit, share again what is left."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    wanted, full = share * sum(sizes.values()), set()
    while True:
        rest = [s for s in names if s not in full]
        left = wanted - sum(limit * sizes[s] for s in full)
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s for s in rest if target[s] > limit * sizes[s]}
        if not over:
            return target | {s: limit * sizes[s] for s in full}
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 900, "c": 40, "d": 40, None: 7}, {"a": 0, "b": 10},
    {"B": 10, "a": 10, "É": 10, "b": 10, "c": 1000}, {None: 3}])
def test_targets_follow_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(_expected_targets(sizes))


def test_words_are_runs_of_other_characters_than_white_space(spark):
    texts = [None, "", " ", "a", " a\tb\n\nc\x0bd\x0ce\rf  ", "a b c", " ", "x" * 100_000 + " y"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(mixing.word_count(df.text)).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 2 else "a", i) for i in range(6000)]
    rows += [(None, None, None, 1), (None, None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    plan = mixing.planned(df, "doc_id", mixing.word_count(df.text)).cache()
    for row in plan.groupBy("row.source").agg({"target": "max", "copies": "max"}).collect():
        assert row["max(copies)"] <= 2
    taken = {r.source: r.taken for r in plan.selectExpr("row.source", "size * copies n").groupBy("source")
             .agg({"n": "sum"}).withColumnRenamed("sum(n)", "taken").collect()}
    target = {r.source: r.target for r in plan.select("row.source", "target").distinct().collect()}
    for source in "abc":
        assert taken[source] == pytest.approx(target[source], rel=0.05)
    mix = mixing.mixed(df, "doc_id")
    assert mix.columns == df.columns
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mixed(df, "doc_id").collect()))
    assert mixing.mixed(df.limit(0), "doc_id").count() == 0
