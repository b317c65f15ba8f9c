"""User profile queries: current versions, history, changes, validity, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import profiles as P
from reelstats.plans.sqlparts import CURRENT_PROFILES_SQL
from reelstats.sources.tables import read_ratings, read_users


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per user, the latest version winning."""
    return P.current_profiles(read_users(spark, folder))


CURRENT_USERS_SQL = CURRENT_PROFILES_SQL


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of profiles: each version with its validity interval."""
    return P.user_history(read_users(spark, folder))


USER_HISTORY_SQL = """
SELECT user_id, gender, age, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT user_id, gender, age, updated_at FROM users)
WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, gender NULLS FIRST, age NULLS FIRST)
"""


def user_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least two distinct versions, and whether gender or age changed."""
    return P.profile_changes(read_users(spark, folder))


USER_PROFILE_CHANGES_SQL = """
SELECT user_id, count(*) AS n_versions,
       count(DISTINCT coalesce(gender, chr(0) || 'null')) > 1 AS gender_changed,
       count(DISTINCT coalesce(age, chr(0) || 'null')) > 1 AS age_changed,
       min(updated_at) AS first_at, max(updated_at) AS last_at
FROM (SELECT DISTINCT user_id, gender, age, updated_at FROM users)
GROUP BY user_id HAVING count(*) >= 2
"""


def invalid_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose current gender or age is not an allowed code."""
    return P.invalid_profiles(P.current_profiles(read_users(spark, folder)))


INVALID_USER_PROFILES_SQL = f"""
SELECT user_id, gender, age, bad_gender, bad_age FROM (
  SELECT user_id, gender, age,
         NOT coalesce(gender IN ('F', 'M'), false) AS bad_gender,
         NOT coalesce(age IN ('1', '18', '25', '35', '45', '50', '56'), false) AS bad_age
  FROM ({CURRENT_PROFILES_SQL}))
WHERE bad_gender OR bad_age
"""


def inactive_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with a profile but no ratings row at all (a null rating still counts)."""
    # Distinct first: combined map-side, so at most one row per user and
    # partition is shuffled, not one per rating.
    raters = read_ratings(spark, folder).select("user_id").distinct()
    profiles = P.current_profiles(read_users(spark, folder))
    return profiles.join(raters, "user_id", "left_anti").select("user_id", "gender", "age")


INACTIVE_USERS_SQL = f"""
SELECT user_id, gender, age FROM ({CURRENT_PROFILES_SQL})
WHERE user_id NOT IN (SELECT user_id FROM ratings)
"""
