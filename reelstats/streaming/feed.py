"""The rating feeds as streams of distinct events, brought into tables batch by batch.

An event is one ``event_id``. A redelivered copy repeats it later and counts
once, at its earliest arrival: :func:`event_deliveries` keeps one small row of
state for each event.

Results go to tables with one partition for each micro-batch
(:mod:`reelstats.sources.batches`), so one that is replayed after a stop counts
once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.batches import read_current, write_batch
from reelstats.sources.tables import RATING_FEED

EVENT_FIELDS = ["user_id", "movie_id", "rating", "event_ts"]


def open_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over feed Parquet files in a folder or matching a glob, oldest first."""
    reader = spark.readStream.schema(RATING_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def event_deliveries(feed: DataFrame) -> DataFrame:
    """Per event: its earliest copy, earliest arrival, delivery count, and ``is_new``.

    An aggregation keyed by event_id in update mode: a row is emitted for
    every event touched by a micro-batch. The earliest copy wins (ties in
    arrival time go to the smallest user, movie, rating -- null first -- and
    event time), so the event's fields do not depend on batch boundaries.
    ``is_new`` is true in the one micro-batch that first saw the event: the
    batch timestamp is the same for every row of a micro-batch and restored
    on replay, so the first and latest batch times of the event agree only
    there.
    """
    stamped = feed.withColumn("_batch_ts", F.current_timestamp())
    agg = stamped.groupBy("event_id").agg(
        F.min(F.struct("arrival_ts", *EVENT_FIELDS)).alias("_e"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("_batch_ts").alias("_first_batch"), F.max("_batch_ts").alias("_last_batch"))
    return agg.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in EVENT_FIELDS],
                      F.col("_e.arrival_ts").alias("arrival_ts"), "n_deliveries",
                      (F.col("_first_batch") == F.col("_last_batch")).alias("is_new"))


def new_events(batch: DataFrame) -> DataFrame:
    """The events of an ``event_deliveries`` micro-batch seen for the first time."""
    return batch.filter(F.col("is_new")).select("event_id", *EVENT_FIELDS, "arrival_ts")


def run_batches(stream: DataFrame, checkpoint_dir: str, handle: Callable[[DataFrame, int], None],
                output_mode: str = "append") -> None:
    """Hand every micro-batch that is available now to ``handle(rows, batch_id)``, then stop.

    Progress lives in ``checkpoint_dir``: the next run goes on from there.
    """
    (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
     .foreachBatch(handle).trigger(availableNow=True).start().awaitTermination())


def keep_current(spark: SparkSession, source: str, table: str, checkpoint_dir: str, schema: T.StructType,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], max_files_per_trigger: int | None = None,
                 then: Callable[[DataFrame, DataFrame, int], None] | None = None) -> None:
    """Keep ``table`` current: each micro-batch writes ``merge(state before it, its new events)``.

    ``then(state, new events, batch_id)`` may write results that follow from the state.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch).persist()  # read more than once, and each time the state behind it is looked up
        try:
            write_batch(merge(read_current(spark, table, schema, before=batch_id), fresh), table, batch_id)
            if then:
                then(read_current(spark, table, schema), fresh, batch_id)
        finally:
            fresh.unpersist()

    run_batches(event_deliveries(open_feed(spark, source, max_files_per_trigger)), checkpoint_dir, handle, "update")
