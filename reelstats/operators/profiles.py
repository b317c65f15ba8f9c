"""User profiles: current version, version history and changes.

A ``users`` table may hold several versions of a user (one per profile
change) and exact repeats. The current profile is the row with the latest
``updated_at``; ties go to the greatest gender, then the greatest age, with
nulls lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_profiles(users: DataFrame) -> DataFrame:
    """One row per user_id: its current gender, age and updated_at.

    A single aggregation keyed by user_id; partial aggregation collapses
    repeated versions before the shuffle. Struct ordering compares
    updated_at, then gender, then age, with null lower than any value.
    """
    best = F.max(F.struct("updated_at", "gender", "age")).alias("_p")
    return (users.groupBy("user_id").agg(best)
            .select("user_id", "_p.gender", "_p.age", "_p.updated_at"))


def profile_versions(users: DataFrame) -> DataFrame:
    """Distinct versions of each user (exact repeats once)."""
    return users.select("user_id", "gender", "age", "updated_at").distinct()


def user_history(users: DataFrame) -> DataFrame:
    """Type-2 history: each version with the interval in which it was in force.

    Versions are ordered by updated_at, then gender, then age, nulls first;
    ``valid_to`` is the next version's updated_at, null for the current one.
    """
    order = Window.partitionBy("user_id").orderBy(
        F.col("updated_at").asc(), F.col("gender").asc_nulls_first(), F.col("age").asc_nulls_first())
    versions = profile_versions(users)
    return (versions
            .withColumn("valid_to", F.lead("updated_at").over(order))
            .select("user_id", "gender", "age", F.col("updated_at").alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def profile_changes(users: DataFrame) -> DataFrame:
    """Users with at least two distinct versions and what changed between them."""
    versions = profile_versions(users)
    return (versions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 (F.count_distinct(F.struct("gender")) > 1).alias("gender_changed"),
                 (F.count_distinct(F.struct("age")) > 1).alias("age_changed"),
                 F.min("updated_at").alias("first_at"),
                 F.max("updated_at").alias("last_at"))
            .filter(F.col("n_versions") >= 2))


# Allowed profile codes.
VALID_GENDERS = ["F", "M"]
VALID_AGES = ["1", "18", "25", "35", "45", "50", "56"]


def invalid_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles whose gender or age is not an allowed code (null is not allowed)."""
    bad_gender = ~F.coalesce(F.col("gender").isin(VALID_GENDERS), F.lit(False))
    bad_age = ~F.coalesce(F.col("age").isin(VALID_AGES), F.lit(False))
    return (profiles.select("user_id", "gender", "age",
                            bad_gender.alias("bad_gender"), bad_age.alias("bad_age"))
            .filter(F.col("bad_gender") | F.col("bad_age")))
