"""Every query runs on empty tables and returns no rows."""

import pytest

from reelstats.plans import cohort, combined, exports, films, ingest, profiles, quality, reports, sketches, stats, trends
from reelstats.sources.tables import SCHEMAS
from reelstats.streaming import jobs as feed

QUERIES = [
    cohort.top_rated_movies, cohort.high_raters, cohort.cohort_users_query, cohort.cohort_ratings_query,
    cohort.cohort_movie_means_query, cohort.cohort_top_k_query, cohort.top_rated_movies_min_votes,
    cohort.top_rated_movies_by_cohort, cohort.ratings_with_users, cohort.gender_rating_gap,
    cohort.age_group_movie_means, cohort.cohort_rating_summary, cohort.high_rater_counts,
    profiles.current_users, profiles.user_history, profiles.user_profile_changes,
    profiles.invalid_user_profiles, profiles.inactive_users,
    quality.orphan_ratings, quality.unrated_movies, quality.duplicate_rating_rows, quality.conflicting_titles,
    quality.shared_titles, quality.repeat_ratings, quality.latest_ratings, quality.rating_value_distribution,
    stats.movie_rating_stats, stats.rating_histogram, stats.user_rating_stats, stats.median_rating_by_movie,
    stats.movie_mean_rank, stats.user_rating_bias, stats.running_movie_mean, stats.ratings_with_user_as_of,
    trends.monthly_rating_trend, trends.movie_monthly_counts, trends.daily_active_raters,
    trends.monthly_top_movies, trends.rater_retention, trends.export_ratings_by_month,
    sketches.approx_distinct_raters_by_movie, sketches.approx_distinct_raters_by_month,
    sketches.approx_feed_distinct_events, sketches.approx_rating_quantiles_by_movie,
    sketches.approx_frequent_movies, ingest.ingest_user_lines, ingest.ingest_rating_lines,
    ingest.ingest_movie_lines, ingest.current_users_from_lines, exports.export_cohort_means_tsv,
    
    reports.report_top_movies, reports.report_high_raters,
    feed.feed_dedupe_events, feed.feed_movie_means, feed.feed_daily_counts, feed.feed_upsert_ratings,
    feed.feed_cohort_top_movies, feed.feed_session_activity, feed.feed_trending_movies, feed.feed_late_events,
    films.merged_film_ratings, films.next_rated_movies, films.trusted_movie_scores, trends.cohort_top_movies_by_month,
     combined.genre_audience_job, combined.consolidate_ratings_job,
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0
