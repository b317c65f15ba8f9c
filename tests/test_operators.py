"""Ranking and running totals against brute force, including a heavy key."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.functions.fields import field, field_count, split_fields, trim_control
from reelstats.operators.ranking import global_dense_rank, global_row_number, top_k
from reelstats.operators.running import running_totals


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([1.0, 2.0, 2.5, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    got = {r.id: r.n for r in global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id")], "n").collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_global_dense_rank(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(40)], "id long, v double").repartition(5)
    got = {r.id: r.dr for r in global_dense_rank(df, "v", True, "dr").collect()}
    assert got == {i: 4 - (i % 4) for i in range(40)}


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(20)], "id long, v double")
    got = [(r.id, r["rank"]) for r in top_k(df, 4, [F.col("v").desc(), F.col("id")]).orderBy("rank").collect()]
    assert got == [(2, 1), (5, 2), (8, 3), (11, 4)]


def test_running_totals_with_heavy_key(spark):
    rnd = random.Random(3)
    # Key 7 holds most rows; order values repeat, so ties must all count.
    rows = [(7 if rnd.random() < 0.6 else rnd.randint(1, 5), rnd.randint(0, 50), 1, rnd.random())
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, one int, x double").repartition(6)
    got = {(r.k, r.t): (r.n, r.s) for r in running_totals(df, "k", "t", {"n": "one", "s": "x"}).collect()}
    for (k, t), (n, s) in got.items():
        mine = [r for r in rows if r[0] == k and r[1] <= t]
        assert n == len(mine) and abs(s - sum(r[3] for r in mine)) < 1e-9
    assert len(got) == len({(r[0], r[1]) for r in rows})


def _python_fields(line):
    body = line[:-1] if line.endswith("\r") else line
    pieces = body.split("::")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "", "7", " x ", ":", "::", ":::", "\r"]), max_size=7)
                .map("".join), min_size=1, max_size=40))
def test_field_count_drops_trailing_empty_fields(spark_session_for_hypothesis, lines):
    df = spark_session_for_hypothesis.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select("line", field_count(F.col("line")).alias("n"), split_fields(F.col("line")).alias("f")).collect()
    for row in rows:
        want = _python_fields(row.line)
        assert row.n == len(want), row.line
        assert row.f[:row.n] == want


def test_trim_control_and_fields(spark):
    row = spark.createDataFrame([(" \t12 \x01", "1::2::")], "a string, b string").select(
        trim_control(F.col("a")).alias("t"), field(split_fields(F.col("b")), 3).alias("f3"),
        field(split_fields(F.col("b")), 9).alias("f9")).first()
    assert (row.t, row.f3, row.f9) == ("12", "", None)


def test_ranks_and_running_totals_under_partition_coalescing(spark):
    """Many small shuffle partitions that adaptive execution coalesces unevenly."""
    conf = {"spark.sql.shuffle.partitions": "61", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rnd = random.Random(9)
        rows = [(7 if rnd.random() < 0.4 else rnd.randint(1, 30), rnd.randint(0, 400), 1, float(rnd.randint(1, 5)))
                for _ in range(6000)]
        df = spark.createDataFrame(rows, "k long, t long, one int, x double").repartition(9)
        got = {(r.k, r.t): (r.n, r.s) for r in running_totals(df, "k", "t", {"n": "one", "s": "x"}).collect()}
        by_key = {}
        for k, t, _, x in rows:
            by_key.setdefault(k, []).append((t, x))
        for (k, t), (n, s) in got.items():
            mine = [x for tt, x in by_key[k] if tt <= t]
            assert n == len(mine) and abs(s - sum(mine)) < 1e-9
        numbered = global_row_number(df, [F.col("k"), F.col("t"), F.col("x"), F.col("one")], "n")
        ns = sorted(r.n for r in numbered.select("n").collect())
        assert ns == list(range(1, len(rows) + 1))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_global_row_number_over_a_shuffled_aggregate(spark):
    """Numbering the output of an aggregation, whose row order varies between evaluations."""
    from tests.conftest import data_dir
    ratings = spark.read.parquet(f"{data_dir('sf0.1')}/ratings.parquet")
    means = ratings.filter("rating is not null").groupBy("movie_id").agg(F.avg("rating").alias("m"))
    got = {r.movie_id: r.n for r in global_row_number(means, [F.col("m").desc(), F.col("movie_id")], "n").collect()}
    want = sorted(((r.movie_id, r.m) for r in means.collect()), key=lambda x: (-x[1], x[0]))
    assert got == {mid: i + 1 for i, (mid, _) in enumerate(want)}
