"""Groups of ids that are linked directly or through a chain of others.

Two steps alternate until every id points straight at the smallest of its
group: each id sends its larger neighbours to its smallest one, then its
smaller neighbours and itself. The number of rounds grows with the logarithm
of a chain's length. No step gathers an id's neighbours in one place, so an id
with very many links is only a minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.skew import join_written, written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """(id, near) with both directions -> larger neighbours point at the smallest id around."""
    least = links.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("least"))
    return (join_written(links, least, "id").filter("near > id AND near != least")
            .select(F.col("near").alias("id"), F.col("least").alias("near")).distinct())


def _down(links: DataFrame) -> DataFrame:
    """(id, near) with near < id -> all smaller neighbours and the id itself point at the smallest one."""
    least = links.groupBy("id").agg(F.min("near").alias("least"))
    moved = join_written(links, least, "id").filter("near != least").select(F.col("near").alias("id"), "least")
    return moved.unionByName(least).distinct().select("id", F.col("least").alias("near"))


def smallest_linked(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (id, smallest) for each linked id that isn't the smallest of its group.

    Links of an id to itself and links with a null end are ignored.
    """
    ends = F.greatest("a", "b").alias("id"), F.least("a", "b").alias("near")
    found = written(_down(links.filter("a != b").select(*ends)), "links")
    while True:
        both = found.unionByName(found.select(F.col("near").alias("id"), F.col("id").alias("near")))
        found = written(_down(_towards_smallest(both)), "links")
        # Done when every id points at one id that points nowhere.
        smallest = found.select(F.col("near").alias("id")).distinct()
        if found.join(smallest, "id", "left_semi").isEmpty():
            return found.withColumnRenamed("near", "smallest")
