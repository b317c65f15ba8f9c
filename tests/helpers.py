"""Small helpers for building test tables."""

import datetime as dt
import os

from reelstats.sources.tables import SCHEMAS

EPOCH = dt.datetime(2020, 1, 1)


def write_tables(spark, folder, **tables):
    """Write lists of tuples as ``<folder>/<name>.parquet`` with the declared schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_text(folder, name, lines, newline="\n", encoding_errors=None):
    """Write raw lines to ``<folder>/<name>/part-0`` (a one-file text folder)."""
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    data = newline.join(lines) + (newline if lines else "")
    with open(os.path.join(path, "part-0"), "wb") as fh:
        fh.write(data.encode("utf-8") if isinstance(data, str) else data)
    return path
