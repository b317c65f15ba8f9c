"""A training mix with a target weight for each source.

Sources in order of their names weigh 3, 1, 2, 3, 1, 2 and so on, and share a
multiple of all words by weight. No source gives more than a fixed number of
times what it has; what a source can't give goes to the others by weight. A
source's target over its size is the rate at which its documents are repeated:
each is taken floor(rate) times, and once more with the probability of the
rest, drawn from a hash of the document, so every run takes the same.

A null text has no words. A null source is a source of its own, the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Runs of other characters than a space and tab, line feed, vertical tab, form feed and carriage return."""
    spaced = F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "))
    # Each word starts after a space.
    return F.regexp_count(spaced, F.lit(" [^ ]")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size), one row for each source, with its ``target`` in words.

    Each source takes its weight times a common level, up to its own limit. The
    level follows from the sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    given = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
             .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
             .withColumn("full_at", F.col("limit") / F.col("weight")))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    levels = (given.withColumn("wanted", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
              .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("turn", F.row_number().over(filling)))
    # The level is right at the first source that it doesn't fill; it doesn't fill the later ones either.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", level["level"]).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.col("common")).alias("target"))


def planned(df: DataFrame, key: str, size: Column, source: str = "source", weights: tuple = WEIGHTS,
            share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Each row of ``df`` as struct ``row``, its ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` is how often the mix takes the row. Rows with the same key get the same draw.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
                     size.alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Stored, so that its size is known: small, it is sent to all tasks; large, a heavy source's rows are split.
    targets = stored(source_targets(sizes, weights, share, most_repeats), "targets").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit("mix")), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", copies.alias("copies"))


def mixed(df: DataFrame, key: str, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: each row of ``df`` as often as it is taken, possibly never."""
    taken = planned(df, key, word_count(F.col(text)), source, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    counted = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return planned(counted, "doc_id", F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
