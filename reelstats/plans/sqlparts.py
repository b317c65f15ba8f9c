"""SQL fragments shared by the reference statements of the queries."""

# Current profile per user: latest updated_at, ties by greatest gender, then
# greatest age, nulls lowest.
CURRENT_PROFILES_SQL = """
SELECT user_id, gender, age, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY updated_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM users) WHERE rn = 1
"""

# Distinct events of the feed: each event_id once, as its earliest copy (ties
# in arrival time: smallest user, movie, rating with null first, event time).
FEED_EVENTS_SQL = """
SELECT event_id, user_id, movie_id, rating, event_ts, arrival_ts, n_deliveries FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY event_id) AS n_deliveries
  FROM rating_feed
  WINDOW w AS (PARTITION BY event_id ORDER BY arrival_ts, user_id, movie_id, rating NULLS FIRST, event_ts))
WHERE rn = 1
"""
