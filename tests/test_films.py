"""Film questions on small made-up tables: chains of titles, successors across partitions, trusted scores."""

import datetime as dt

import pytest

from reelstats.operators.groups import smallest_linked
from reelstats.plans import films
from tests.helpers import write_tables

T0 = dt.datetime(2021, 1, 1)


def test_a_chain_of_shared_titles_joins_all_its_ids(spark, tmp_path):
    movies = [(i, f"Part {i}") for i in range(10, 30)] + [(i + 1, f" part\t{i} ") for i in range(10, 29)]
    movies += [(3, "Part 29"), (40, None), (41, "  "), (42, ""), (50, "Alone")]
    folder = write_tables(spark, str(tmp_path), movies=movies, ratings=[(1, 3, 5.0, T0), (1, 29, 2.0, None), (1, 99, None, T0)])
    got = {r.film_id: (r.movie_ids, r.n_ratings, r.avg_rating) for r in films.merged_film_ratings(spark, folder).collect()}
    assert got == {3: ([3, *range(10, 30)], 2, 3.5), **{i: ([i], 0, None) for i in (40, 41, 42, 50, 99)}}


@pytest.mark.parametrize("links,want", [
    ([], {}), ([(4, 4), (None, 2)], {}), ([(9, i) for i in range(9)] + [(20, 21), (21, 22), (22, 20)], None)])
def test_groups(spark, links, want):
    got = {r.id: r.smallest for r in smallest_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == (want if want is not None else {**{i: 0 for i in range(1, 10)}, 21: 20, 22: 20})


def test_one_users_movies_follow_each_other_over_several_partitions(spark, tmp_path):
    ratings = [(1, i * 7919 % 3001, 4.0, T0 + dt.timedelta(minutes=i // 2)) for i in range(3001)]
    folder = write_tables(spark, str(tmp_path), ratings=ratings + ratings[:50])
    rows = films.rated(films.read_ratings(spark, folder)).dropDuplicates()
    ranged = films.range_partitions(rows, ["user_id", "ts", "movie_id"])
    assert ranged.select("_pid").distinct().count() > 4
    order = [m for *_, m in sorted((t, m) for _, m, _, t in ratings)]
    got = {r.movie_id: r.next_movie_id for r in films.next_rated_movies(spark, folder).collect()}
    assert got == dict(zip(order, order[1:]))


def test_trusted_scores_follow_the_rounds(spark, tmp_path):
    ratings = [(u, m, float((u * m) % 5 + 1), T0) for u in range(1, 9) for m in range(1, 6)]
    ratings += [(100, m, 1.0, T0) for m in (1, 1, 2)] + [(7, 9, None, T0), (7, 9, float("nan"), T0), (7, 1, 5.0, None)]
    folder = write_tables(spark, str(tmp_path), ratings=ratings)
    rows = [(u, m, r) for u, m, r, _ in ratings if r is not None and r == r]
    weight = dict.fromkeys({u for u, *_ in rows}, 1.0)
    for _ in range(10):
        score = {m: sum(weight[u] * r for u, n, r in rows if n == m) / sum(weight[u] for u, n, _ in rows if n == m)
                 for m in {m for _, m, _ in rows}}
        weight = {u: (sum(v == u for v, *_ in rows) + 5) / (sum((r - score[m]) ** 2 for v, m, r in rows if v == u) + 5)
                  for u in weight}
    got = {r.movie_id: r.score for r in films.trusted_movie_scores(spark, folder).collect()}
    assert got == {m: pytest.approx(s, abs=1e-12) for m, s in score.items()}
