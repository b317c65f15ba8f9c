"""Command line: run a file job, an ingest, a feed job or a table query.

Examples::

    python -m reelstats top-movies --users u.dat --ratings r.dat --movies m.dat --out report
    python -m reelstats high-raters --users u.dat --ratings r.dat --movie 7 --out report
    python -m reelstats staged-top-movies --users u.dat --ratings r.dat --movies m.dat \\
        --stages s1 s2 s3 --out report
    python -m reelstats ingest --kind ratings --lines ratings.dat --out ratings_table
    python -m reelstats query top_rated_movies --folder tables/ --out result.parquet
    python -m reelstats feed movie_means --source 'feed/*.parquet' --table t --checkpoint cp

Under spark-submit the session comes from the submit settings; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from reelstats.session import build_session

QUERY_MODULES = ["cohort", "profiles", "quality", "stats", "trends", "sketches", "ingest", "exports",
                 "models", "reports", "films", "combined", "corating"]
FEED_JOBS = ["events", "late_events", "session_activity", "trending_movies",
             "movie_means", "daily_counts", "hourly_movie_counts", "user_activity",
             "upsert_ratings", "windowed_counts"]


def _find_query(name: str):
    import importlib
    for module in QUERY_MODULES:
        mod = importlib.import_module(f"reelstats.plans.{module}")
        fn = getattr(mod, f"{name}_query", None) or getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("top-movies", help="k movies a gender cohort rates highest, from raw text files")
    p.add_argument("--users", required=True)
    p.add_argument("--ratings", required=True)
    p.add_argument("--movies", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--gender", default="F")
    p.add_argument("-k", type=int, default=10)
    p.add_argument("--id-type", choices=["string", "bigint"], default="string")
    p.add_argument("--on-malformed", choices=["skip", "error"], default="skip")

    p = sub.add_parser("staged-top-movies", help="the same job through three restartable stage folders")
    p.add_argument("--users", required=True)
    p.add_argument("--ratings", required=True)
    p.add_argument("--movies", required=True)
    p.add_argument("--stages", nargs=3, required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--gender", default="F")
    p.add_argument("-k", type=int, default=10)

    p = sub.add_parser("high-raters", help="ratings of one movie at or above a threshold, with the rater")
    p.add_argument("--users", required=True)
    p.add_argument("--ratings", required=True)
    p.add_argument("--movie", default="7")
    p.add_argument("--min-rating", type=float, default=4.0)
    p.add_argument("--on-missing", choices=["aside", "error", "drop"], default="aside")
    p.add_argument("--out", required=True)

    p = sub.add_parser("ingest", help="raw lines into a typed table and a quarantine")
    p.add_argument("--kind", choices=["users", "ratings", "movies"], required=True)
    p.add_argument("--lines", required=True, help="text files of the raw export")
    p.add_argument("--out", required=True)

    p = sub.add_parser("query", help="a query over a folder of typed tables, written as Parquet")
    p.add_argument("name")
    p.add_argument("--folder", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("feed", help="consume new feed files into a job's tables, then stop")
    p.add_argument("job", choices=FEED_JOBS)
    p.add_argument("--source", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int)

    args = parser.parse_args(argv)
    spark = build_session()
    from reelstats.plans import jobs

    if args.command == "top-movies":
        jobs.cohort_top_movies_job(spark, args.users, args.ratings, args.movies, args.out, args.gender, args.k,
                                   args.id_type, args.on_malformed)
    elif args.command == "staged-top-movies":
        jobs.cohort_top_movies_staged_job(spark, args.users, args.ratings, args.movies, tuple(args.stages),
                                          args.out, args.gender, args.k)
    elif args.command == "high-raters":
        jobs.high_raters_job(spark, args.users, args.ratings, args.out, args.movie, args.min_rating,
                             args.on_missing)
    elif args.command == "ingest":
        from reelstats.plans.ingest import ingest_lines
        from reelstats.sources.delimited import read_text_lines
        ingest_lines(read_text_lines(spark, args.lines), args.kind, args.out)
    elif args.command == "query":
        _find_query(args.name)(spark, args.folder).write.mode("errorifexists").parquet(args.out)
    elif args.command == "feed":
        from reelstats.streaming import jobs as feed
        run = {"events": feed.run_feed_events, "movie_means": feed.run_feed_movie_means,
               "daily_counts": feed.run_feed_daily_counts,
               "hourly_movie_counts": feed.run_feed_hourly_movie_counts,
               "user_activity": feed.run_feed_user_activity, "upsert_ratings": feed.run_feed_upsert_ratings,
               "late_events": feed.run_feed_late_events, "session_activity": feed.run_feed_session_activity,
               "trending_movies": feed.run_feed_trending_movies,
               "windowed_counts": feed.run_feed_windowed_counts}[args.job]
        run(spark, args.source, args.table, args.checkpoint, max_files_per_trigger=args.max_files_per_trigger)
    return 0


if __name__ == "__main__":
    sys.exit(main())
