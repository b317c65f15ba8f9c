"""File jobs over small raw text files, including malformed and odd lines.

All file contents are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from reelstats.plans import jobs
from reelstats.plans.ingest import current_users_of_lines
from reelstats.sources.delimited import (malformed_rows, parse_movie_lines, parse_rating_lines,
                                         parse_user_lines, read_text_lines, write_text_lines)
from tests.helpers import write_text

USERS = ["1::M::25", "2::F::35", "3::F::18", "10::F::45", "4::f::50", "3::F::19"]
RATINGS = ["1::30::4::100", "2::30::4::101", "3::30::5::102", "10::30::4::103", "4::30::3::104",
           "2::9::5::105", "2::100::5::106", "10::77::5::107", "2::20::5::108", "3::20::4::109",
           "1::40::3::110", "99::40::5::111"]
MOVIES = ["9::Nine", "20::Twenty: Part II::extra", '30::"Thirty" Days::extra', "40::Forty", "100::Hundred"]


def read_lines_of(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


@pytest.fixture
def files(tmp_path):
    return (write_text(tmp_path, "users", USERS), write_text(tmp_path, "ratings", RATINGS),
            write_text(tmp_path, "movies", MOVIES))


def test_cohort_job_report_lines(spark, files, tmp_path):
    users, ratings, movies = files
    out = str(tmp_path / "report")
    rows = jobs.cohort_top_movies_job(spark, users, ratings, movies, out).collect()
    # User 3 is listed twice as F, so each of their ratings counts twice.
    assert sorted((r.movie_id, r.avg_rating) for r in rows) == sorted(
        [("100", 5.0), ("20", 13 / 3), ("30", 4.5), ("9", 5.0)])
    assert read_lines_of(out) == ["5.0\tHundred", "4.3333335\tTwenty: Part II", '4.5\t"Thirty" Days',
                                  "5.0\tNine"]
    with pytest.raises(Exception):
        jobs.cohort_top_movies_job(spark, users, ratings, movies, out)


def test_cohort_job_cuts_by_text_order(spark, files, tmp_path):
    users, ratings, movies = files
    rows = jobs.cohort_top_movies_job(spark, users, ratings, movies, str(tmp_path / "r"), k=2).collect()
    # As text, 100 < 77 < 9: the top two are 100 and the untitled 77.
    assert [tuple(r) for r in rows] == [("100", "Hundred", 5.0)]


def test_high_raters_job(spark, files, tmp_path):
    users, ratings, movies = files
    out = str(tmp_path / "report")
    rows = jobs.high_raters_job(spark, users, ratings, out, movie_id="30").collect()
    assert sorted(tuple(r) for r in rows) == [("1", "M", "25", 4.0), ("10", "F", "45", 4.0),
                                              ("2", "F", "35", 4.0), ("3", "F", "19", 5.0)]
    assert read_lines_of(out) == ["10F45\trat~4", "1M25\trat~4", "2F35\trat~4", "3F19\trat~5"]
    assert jobs.high_raters_job(spark, users, ratings, str(tmp_path / "r2"), movie_id="030").count() == 0


def test_high_raters_job_fails_on_unknown_user_and_writes_nothing(spark, files, tmp_path):
    users, ratings, movies = files
    out = str(tmp_path / "report")
    with pytest.raises(Exception, match="unknown user id: '99'"):
        jobs.high_raters_job(spark, users, ratings, out, movie_id="40", on_missing="error")
    assert not os.path.exists(out)
    assert not os.path.exists(out)
    aside = str(tmp_path / "aside")
    jobs.high_raters_job(spark, users, ratings, str(tmp_path / "r3"), movie_id="40", aside_path=aside)
    assert spark.read.parquet(aside).filter("movie_id = '40' AND rating >= 4").count() > 0
    kept = jobs.high_raters_job(spark, users, ratings, out, movie_id="40", min_rating=3, on_missing="drop")
    assert sorted(tuple(r) for r in kept.collect()) == [("1", "M", "25", 3.0)]
    assert read_lines_of(out) == ["1M25\trat~3"]


def test_staged_job_resumes(spark, files, tmp_path):
    users, ratings, movies = files
    stages = tuple(str(tmp_path / f"s{i}") for i in (1, 2, 3))
    whole = jobs.cohort_top_movies_staged_job(spark, users, ratings, movies, stages, str(tmp_path / "out"))
    want = sorted(tuple(r) for r in whole.collect())
    # Stage 1 lines: one per cohort rating and join match.
    assert len(read_lines_of(stages[0])) == 10
    # A second run with the same folders reuses every complete stage.
    before = [os.stat(s).st_mtime_ns for s in stages]
    again = jobs.cohort_top_movies_staged_job(spark, users, ratings, movies, stages, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in again.collect()) == want
    assert [os.stat(s).st_mtime_ns for s in stages] == before


def test_stopped_staged_job_ends_with_the_same_files(spark, files, tmp_path, monkeypatch):
    whole, stopped = [[str(tmp_path / f"{run}{i}") for i in range(4)] for run in "ab"]
    jobs.cohort_top_movies_staged_job(spark, *files, tuple(whole[:3]), whole[3])
    write = jobs.write_tsv
    calls = []

    def stopping(df, path, **how):
        write(df, path, **how)
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "write_tsv", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.cohort_top_movies_staged_job(spark, *files, tuple(stopped[:3]), stopped[3])
    assert [os.path.exists(f) for f in stopped] == [True, False, False, False]
    jobs.cohort_top_movies_staged_job(spark, *files, tuple(stopped[:3]), stopped[3])
    for one, other in zip(whole, stopped):
        assert sorted(read_lines_of(one)) == sorted(read_lines_of(other))
        assert not [f for f in os.listdir(other) if os.path.isdir(os.path.join(other, f))]


def test_odd_lines(spark, tmp_path):
    # Blank, short, empty-title, colon and CRLF lines, and a byte that is not UTF-8.
    raw = (b"7\n7::\n7::::\n6::::X\n4::Ends:::X\n5::a::b\n8::Crlf\r\n\n9::Caf\xe9\n")
    path = tmp_path / "movies"
    path.mkdir()
    (path / "part-0").write_bytes(raw)
    parsed = parse_movie_lines(read_text_lines(spark, str(path)))
    got = {r.line_id: (r.movie_id, r.title, r.reason is None) for r in parsed.collect()}
    assert got[1][2] is False and got[2][2] is False and got[3][2] is False and got[8][2] is False
    assert got[4] == ("6", "", True) and got[5] == ("4", "Ends", True) and got[6] == ("5", "a", True)
    assert got[7] == ("8", "Crlf", True)
    assert got[9] == ("9", "Caf�", True)


def test_rating_and_user_parsing(spark):
    lines = spark.createDataFrame(
        [(1, "1::30::4.5"), (2, "1::30::x"), (3, "1::30::NaN"), (4, "1::07::04::1600000000"),
         (5, "1::30"), (6, "1::30::"), (7, "1::30::four::x"), (8, "1::30::3::12.5")], "line_id long, line string")
    parsed = {r.line_id: r for r in parse_rating_lines(lines).collect()}
    assert parsed[1].rating == 4.5 and parsed[1].reason is None and parsed[1].ts is None
    assert all(parsed[i].reason for i in (2, 3, 5, 6, 7))
    assert parsed[4].movie_id == "07" and parsed[4].rating == 4.0 and parsed[4].ts is not None
    assert parsed[8].ts is None and parsed[8].reason is None
    assert malformed_rows(parse_rating_lines(lines)).count() == 5
    users = spark.createDataFrame([(1, "2::F"), (2, "2 ::F::35"), (3, "2::M::18::x"), (4, "12 ::f::1"),
                                   (5, "12::M::56")], "line_id long, line string")
    assert parse_user_lines(users).filter(F.col("reason").isNull()).count() == 4
    assert parse_user_lines(users, min_fields=2).filter(F.col("reason").isNull()).count() == 5
    cur = {r.user_id: (r.gender, r.age) for r in current_users_of_lines(users).collect()}
    assert cur == {"2": ("M", "18"), "12": ("M", "56")}


def test_text_round_trip_numbers_lines(spark, tmp_path):
    lines = spark.range(1, 2001).select(F.col("id").alias("line_id"),
                                        F.concat(F.lit("row "), F.col("id").cast("string")).alias("line"))
    path = str(tmp_path / "t")
    write_text_lines(lines.repartition(5), path)
    back = read_text_lines(spark.newSession(), path)
    assert back.subtract(lines).count() == 0 and back.count() == 2000


def test_empty_inputs(spark, tmp_path):
    users, ratings, movies = (write_text(tmp_path, n, []) for n in ("u", "r", "m"))
    assert jobs.cohort_top_movies_job(spark, users, ratings, movies, str(tmp_path / "o")).count() == 0


def test_ingest_puts_every_line_in_one_table(spark, tmp_path):
    from reelstats.plans.ingest import ingest_lines, read_ingested, read_quarantine
    lines = spark.createDataFrame(
        [(1, "1::30::4.5::1600000000"), (2, "1::30::x"), (3, ""), (4, "7::07::04"), (5, "2::9::5::1::extra")],
        "line_id long, line string")
    out = str(tmp_path / "ingest")
    ingest_lines(lines, "ratings", out)
    good = {r.line_id: r for r in read_ingested(spark, "ratings", out).collect()}
    bad = {r.line_id: r for r in read_quarantine(spark, out).collect()}
    assert set(good) == {1, 4, 5} and set(bad) == {2, 3}
    assert bad[2].line == "1::30::x" and bad[2].reason and good[4].movie_id == "07"
    with pytest.raises(Exception):
        ingest_lines(lines, "ratings", out)


def test_command_line(spark, files, tmp_path):
    from reelstats.__main__ import main
    users, ratings, movies = files
    out = str(tmp_path / "cli-report")
    assert main(["top-movies", "--users", users, "--ratings", ratings, "--movies", movies, "--out", out, "-k", "2"]) == 0
    assert read_lines_of(out) == ["5.0\tHundred"]
    result = str(tmp_path / "cli-query")
    assert main(["query", "cohort_top_k", "--folder", data_dir_for_cli(), "--out", result]) == 0
    assert spark.read.parquet(result).count() == 10


def data_dir_for_cli():
    from tests.conftest import data_dir
    return data_dir("sf0.001")


def test_bigint_ids_cut_numerically(spark, files, tmp_path):
    users, ratings, movies = files
    rows = jobs.cohort_top_movies_job(spark, users, ratings, movies, str(tmp_path / "r"), k=2,
                                      id_type="bigint").collect()
    # As numbers, 9 < 77 < 100: the top two are 9 and the untitled 77.
    assert [tuple(r) for r in rows] == [(9, "Nine", 5.0)]


def test_malformed_lines_can_fail_the_job(spark, files, tmp_path):
    users, ratings, movies = files
    bad_movies = write_text(tmp_path, "bad_movies", MOVIES + ["7::"])
    rows = jobs.cohort_top_movies_job(spark, users, ratings, bad_movies, str(tmp_path / "a")).collect()
    assert len(rows) == 4
    with pytest.raises(Exception, match="malformed line '7::': too few fields"):
        jobs.cohort_top_movies_job(spark, users, ratings, bad_movies, str(tmp_path / "b"), on_malformed="error")
