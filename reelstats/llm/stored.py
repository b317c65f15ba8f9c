"""Intermediate tables in the folder that all executors share, and columns computed in Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.session import fresh_dir

BATCH_BYTES = "8m"


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """``df`` written as Parquet and read back: its lineage ends here, and no lost executor undoes it.

    Spark holds thousands of rows of a file in memory at once. Where single rows
    take megabytes, ``file_rows`` limits the rows of a file, and so that memory.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, in buckets by ``key``: a join on it then leaves these rows where they are."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.option("path", path).bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # its files stay where they are
    return out


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """A stored copy of ``df`` with a unique number for each row, and that column's name.

    Ids in the data may be null or repeated; these numbers tell rows apart, and
    stay the same however often later steps read them.
    """
    row = free_name(df, "row_number")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name), row


_kept: dict = {}


def kept(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept in this worker for its next tasks until they ask for something else."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Give back the memory that this worker's earlier tasks left, what ``kept`` holds included."""
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def _column(df: DataFrame, name: str) -> int:
    return [c.lower() for c in df.columns].index(name.lower())


def with_values(df: DataFrame, source: str, name: str, kind: T.DataType, arrow: pa.DataType,
                prepare: Callable[[], Callable], carried: list[str] | None = None) -> DataFrame:
    """Add or replace column ``name``: a Python function of ``source``, run over Arrow batches.

    ``prepare`` is called once per task and returns that function. The result
    has the columns ``carried`` beside it, by default all; texts that nobody
    needs afterwards are best left out. From here on the session sends batches
    of ``BATCH_BYTES`` at most to Python, as whole texts in batches of the usual
    size take much of a worker's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    given, places = _column(df, source), [_column(df, c) for c in carried or df.columns if c != name]
    schema = T.StructType([*[df.schema[i] for i in places], T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = prepare()
        pa.default_memory_pool().release_unused()  # what the worker's last task left
        for batch in batches:
            column = pa.array([one(value.as_py()) for value in batch.column(given)], arrow)
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in places], column], names=schema.names)

    return df.mapInArrow(run, schema)


def rows_where(df: DataFrame, source: str, prepare: Callable[[], Callable]) -> DataFrame:
    """The rows of ``df`` for which a Python function of ``source`` is true; ``prepare`` as in ``with_values``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    given = _column(df, source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        one = prepare()
        for batch in batches:
            yield batch.filter(pa.array([one(value.as_py()) for value in batch.column(given)], pa.bool_()))

    return df.mapInArrow(run, df.schema)
