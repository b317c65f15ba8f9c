"""The main text of web pages, without menus, adverts, comments and the like.

A page is cut into blocks of text, and a recurrent network labels each block
with the whole page in view. The blocks it takes for main text are joined by
single spaces. White space inside a block is made single, and character
references are decoded. A null or empty page has an empty text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.block_labels import Labeller, learnt, vectors
from reelstats.llm.page_blocks import blocks

THRESHOLD = 0.5
#: Blocks labelled at a time, counting each page as long as the longest; a longer page goes alone.
BLOCKS_AT_ONCE = 4096


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    """The main text of each page."""
    found = [blocks(html or "") for html in pages]
    out = [""] * len(pages)
    # Pages with about as many blocks go together, so that little is filled up.
    order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
    while order:
        n = max(1, BLOCKS_AT_ONCE // len(found[order[-1]]))
        group, order = order[-n:], order[:-n]
        for i, scores in zip(group, model.scores([vectors(found[i]) for i in group]), strict=True):
            out[i] = " ".join([b.text for b, score in zip(found[i], scores, strict=True) if score >= THRESHOLD])
    return out


def with_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add or replace ``text``, the main text of the pages in column ``html``."""
    model = df.sparkSession.sparkContext.broadcast(learnt().weights)  # about 300 KB, whatever the data
    given = df.select(*[F.col(f"`{c}`") for c in df.columns if c != text], F.col(f"`{html}`").alias("\0html"))
    schema = T.StructType([*given.schema.fields[:-1], T.StructField(text, T.StringType())])

    def run(batches):
        labeller = Labeller(model.value)
        for batch in batches:
            column = pa.array(main_texts(batch.column(batch.num_columns - 1).to_pylist(), labeller), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=schema.names)

    return given.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and the number of characters in it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
