"""Tab-separated folders: no header, no quoting, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_tsv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write every column as text joined by tabs; fail if ``path`` exists.

    Text has no way to carry null, a tab or a line break, so such values make
    the write fail instead of silently shifting fields. With ``order_by`` the
    part files are range-partitioned and sorted, so the folder reads in order.
    """
    cols = [F.col(c).cast("string") for c in df.columns]
    bad = F.lit(False)
    for c in cols:
        bad = bad | c.isNull() | c.contains("\t") | c.contains("\n") | c.contains("\r")
    checked = df.withColumn("_bad", bad).filter(
        F.assert_true(~F.col("_bad"), F.lit("a value is null or holds a tab or line break")).isNull())
    if order_by:
        checked = checked.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checked.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns]).alias("value")) \
        .write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a tab-separated folder with a declared schema (extra fields ignored).

    Values are cast with ANSI rules, so a value that does not fit its declared
    type fails the read.
    """
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        *[F.get(parts, i).cast(fld.dataType).alias(fld.name) for i, fld in enumerate(schema.fields)])
