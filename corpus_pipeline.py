"""Raw documents to the token ids of a training set.

Bad texts go first, then exact and near copies; what is left is mixed to a
target weight for each source and encoded. Each stage is written before the
next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import exact_copies, mixing, near_copies, quality, tokens
from reelstats.llm.stored import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose text the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document for each text."""
    return exact_copies.drop_copies(docs, "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target weight."""
    return mixing.mixed(docs, "doc_id")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each remaining document's id, number of tokens and token ids (little-endian, 32 bits each).

    The ids are decoded again: ``text_sha256`` is the digest of the text they give.
    They are stored in between, so that encoders and decoders don't need memory at the same time.
    """
    encoded = stored(tokens.encode(docs.select("doc_id", "text"), carried=["doc_id"]), "token-ids")
    return tokens.decode(encoded).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
