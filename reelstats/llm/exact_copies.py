"""Exact copies by sorting whole texts.

Rows are range-partitioned by splitters that Spark samples, and each partition
is sorted (on disk where it must), so equal texts stand side by side and one
comparison with the neighbour finds each copy. The range key also ends with the
row's own key, so a text with very many copies is spread over several
partitions. Such a text's parts are put together from one small row per part.

Splitters hold the first characters and a hash of a text, never a whole one.
A null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.stored import numbered, stored

SPLITTER_CHARS = 32
#: Rows handed on at a time.
OUT_ROWS = 20_000


def _compare_neighbours(schema: T.StructType):
    """Sorted (key, text) rows to a row for each, with what its run of equal texts in this partition holds."""
    from pyspark.sql.pandas.types import to_arrow_schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, part = to_arrow_schema(schema), TaskContext.get().partitionId()
        out: list[tuple] = []
        text, keys, first_run = None, [], True

        def close(open_end: bool) -> None:
            digest, joins = hashlib.sha256(text.encode()).hexdigest(), first_run or open_end
            out.extend((key, keys[0], len(keys), i == 0, digest, part, joins) for i, key in enumerate(keys))

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if value != text:
                    if keys:
                        close(False)
                        first_run = False
                    text, keys = value, []
                keys.append(key)
                if len(out) >= OUT_ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], arrow)
                    out.clear()
        if keys:
            close(True)
        for at in range(0, len(out), OUT_ROWS):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, r, strict=True)) for r in out[at:at + OUT_ROWS]], arrow)

    return run


def mark_copies(df: DataFrame, key: str | list[str], text: str = "text") -> DataFrame:
    """One row per row of ``df``: its ``key``, and about all rows with the same text:

    ``keep_key`` (the largest key: that row stays), ``group_size``, ``kept``
    (true for one row of each text) and ``text_sha256``. With several key
    columns, ``key`` is a struct of them; null keys come last.
    """
    columns = [F.col(key)] if isinstance(key, str) else [F.struct(*key)]
    rows = df.select(columns[0].alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    near = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*near, F.desc("key")).sortWithinPartitions(*near, "text", F.desc("key"))
    kind = rows.schema["key"].dataType
    schema = T.StructType([
        T.StructField("key", kind), T.StructField("keep_key", kind), T.StructField("size", T.LongType()),
        T.StructField("first", T.BooleanType()), T.StructField("text_sha256", T.StringType()),
        T.StructField("part", T.IntegerType()), T.StructField("joins", T.BooleanType())])
    runs = stored(ordered.mapInArrow(_compare_neighbours(schema), schema), "runs")
    # The first and last run of a partition may go on in the next one: at most two rows for each partition.
    whole = (runs.filter("joins and first").groupBy("text_sha256")
             .agg(F.sum("size").alias("total"), F.min("part").alias("first_part"),
                  F.min_by("keep_key", "part").alias("largest")))
    joined = runs.join(F.broadcast(whole), "text_sha256", "left")
    return joined.select(
        "key", F.when(F.col("joins"), F.col("largest")).otherwise(F.col("keep_key")).alias("keep_key"),
        F.when(F.col("joins"), F.col("total")).otherwise(F.col("size")).alias("group_size"),
        (F.col("first") & (~F.col("joins") | (F.col("part") == F.col("first_part")))).alias("kept"), "text_sha256")


def drop_copies(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows of ``df``, one for each different text: the one with the largest ``key``."""
    rows, row = numbered(df, "rows")
    kept = mark_copies(rows, [key, row], text).filter("kept").select(F.col("key")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(*df.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy of its text that stays, how many there are, and the text's digest."""
    marked = mark_copies(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    return marked.select(F.col("key").alias("doc_id"), F.col("keep_key").alias("keep_id"), "group_size", "kept",
                         "text_sha256")
