"""Running (cumulative) totals per key, safe under heavy keys.

A window partitioned by the key alone would put a hot key -- say one movie
holding a third of all ratings -- into a single task. Instead:

1. rows are range-partitioned on (key, order value) and materialised once with
   their partition ids, so a hot key is spread over several partitions;
2. totals run inside each (partition, key) slice;
3. only the first key of a partition can have earlier slices, so what these
   add up to is one row per partition at most, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ranking import range_partitions


def running_totals(df: DataFrame, key: str, order: str, sums: dict[str, str]) -> DataFrame:
    """Each row of ``df`` with cumulative sums over the rows of its key up to and including its order value.

    ``sums`` maps an output name to an input column to sum (use a literal 1
    column for counts). Rows that tie on the order value are all included,
    as in a RANGE window.
    """
    ranged = range_partitions(df, [key, order])
    inside = Window.partitionBy("_pid", key).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    slices = ranged.groupBy("_pid", key).agg(*[F.sum(src).alias(out) for out, src in sums.items()])
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.select("_pid", key, F.row_number().over(Window.partitionBy(key).orderBy("_pid")).alias("_slice"),
                             *[F.sum(out).over(earlier).alias(f"_before_{out}") for out in sums])
               .filter("_slice > 1").drop("_slice"))
    totals = ranged.select("*", *[F.sum(src).over(inside).alias(out) for out, src in sums.items()])
    return totals.join(F.broadcast(offsets), ["_pid", key], "left").select(
        *df.columns, *[(F.col(out) + F.coalesce(F.col(f"_before_{out}"), F.lit(0))).alias(out) for out in sums])
