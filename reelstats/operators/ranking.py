"""Top-k and ranking without funnelling data through one task.

* :func:`top_k` -- a global top-k. Spark plans it as a per-partition top-k
  followed by a merge of k rows per partition (``TakeOrderedAndProject``).
* :func:`top_k_per_group` -- ``row_number() <= k`` within groups; Spark adds
  a per-partition group limit before the shuffle, so each group ships at most
  k rows per input partition.
* :func:`global_row_number` / :func:`global_dense_rank` -- ranks over a whole
  table. A plain unpartitioned window would pull every row into a single
  task; here the table is range-partitioned by the sort order (materialised
  once, see :func:`range_partitions`), each partition numbers its own rows,
  and a table of per-partition counts (one row per partition) supplies the
  offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpointing


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), with a 1-based rank."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows here, so an unpartitioned window is cheap.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def range_partitions(df: DataFrame, order: list) -> DataFrame:
    """Range-partition ``df`` by ``order``, tag each row with its partition ``_pid``, materialise.

    Range bounds come from sampling, and a sample can differ between two
    evaluations of the same plan (shuffle fetch order varies), so the tagged
    rows are checkpointed into the shared folder once: every consumer then
    reads the same partition ids, and a lost executor recomputes nothing
    upstream. The partition count is explicit, so adaptive execution does
    not coalesce the shuffle.
    """
    ensure_checkpointing(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order) across partitions."""
    ranged = range_partitions(df, order)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def global_dense_rank(df: DataFrame, value: str, descending: bool = True,
                      name: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value`` over the whole table: equal values share a rank."""
    key = F.col(value).desc() if descending else F.col(value).asc()
    levels = global_row_number(df.select(value).distinct(), [key], name)
    return df.join(levels, value)
