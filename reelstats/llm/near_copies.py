"""Near copies by SimHash fingerprints a few bits apart.

A fingerprint has a bit set if over half of the hashes of a text's word
shingles have it. To find fingerprints that differ in at most two bits without
comparing all pairs, each is mapped to the counts of set bits in its sixteen
4-bit segments. One flipped bit moves one count by one, so the Manhattan
distance between two such count vectors is never more than the number of bits
in which the fingerprints differ. Vectors up to two apart meet in a common
cell, at most one step from either, and equal cells join. Pairs that meet are
then compared bit by bit. Linked fingerprints form groups.

A null or blank text has fingerprint zero, and all such texts are one group.
Equal fingerprints are joined once, not once per copy.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.components import components
from reelstats.llm.stored import numbered, stored, with_values

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles hashed at a time.
BLOCK = 100_000
SEGMENTS = 16

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_OFFSETS = np.arange(8) * 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit integer."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = starts[shingle_words:] if len(words) >= shingle_words else starts[-1:]
    hashed, counts = xxhash.xxh64_digest, np.zeros(2048, np.int64)
    for at in range(0, n, BLOCK):
        digests = b"".join([hashed(joined[a:b - 1], SEED)
                            for a, b in zip(starts[at:min(n, at + BLOCK)], ends[at:at + BLOCK], strict=True)])
        places = np.frombuffer(digests, np.uint8).reshape(-1, 8) + _OFFSETS
        counts += np.bincount(places.ravel(), minlength=2048)
    ones = np.einsum("ij,jk->ik", counts.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint",
                      shingle_words: int = SHINGLE_WORDS, carried: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of each text as a long, beside the columns ``carried`` (by default all)."""
    return with_values(df, text, name, T.LongType(), pa.int64(),
                       lambda: lambda value: fingerprint(value or "", shingle_words), carried)


def _segment_counts(bits: Column) -> Column:
    """The set bits of each 4-bit segment, plus one, in that segment's place (from 1 to 5)."""
    ones = F.lit(0x1111_1111_1111_1111)
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in range(4)), ones)


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints (column ``fingerprint``) that differ in one or two bits."""
    steps = [1 << 4 * i for i in range(SEGMENTS)]
    counts = fingerprints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
    cell = lambda sign, kind: [F.struct((F.col("counts") + F.lit(sign * s)).alias("cell"), F.lit(kind).alias("kind"))
                               for s in steps]
    same = [F.struct(F.col("counts").alias("cell"), F.lit(0).alias("kind"))]
    # Towards fewer bits (-1), the same (0), towards more (1). Two vectors of equal sum meet below or are equal.
    low = counts.select(F.col("fingerprint").alias("a"), F.col("counts").alias("a_counts"),
                        F.inline(F.array(*same, *cell(-1, -1))))
    high = counts.select(F.col("fingerprint").alias("b"), F.col("counts").alias("b_counts"),
                         F.inline(F.array(*same, *cell(-1, -1), *cell(1, 1)))).withColumnRenamed("kind", "b_kind")
    meets = (F.when(F.col("kind") == 0, (F.col("b_kind") == 0) & (F.col("a") < F.col("b")))
             .when(F.col("b_kind") == -1, (F.col("a_counts") != F.col("b_counts")) & (F.col("a") < F.col("b")))
             .otherwise(True))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Each side has many rows for one fingerprint, which Spark's size estimate misses: neither may be broadcast.
    return low.join(high.hint("merge"), "cell").filter(meets & (apart <= MAX_BITS) & (apart > 0)).select("a", "b").distinct()


def grouped(df: DataFrame, key: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``df``: ``key``, ``fingerprint`` (long) and ``component_id``, the smallest key in its group."""
    marked = with_fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                               shingle_words=shingle_words, carried=["key"])
    marked = stored(marked, "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    linked = components(links(distinct)).withColumnRenamed("node", "fingerprint")
    places = stored(distinct.join(linked, "fingerprint", "left"), "places")
    # Stored, so that Spark knows its size and can split a group of very many fingerprints.
    leasts = stored(places.filter("component is not null").groupBy("component")
                    .agg(F.min("least").alias("component_id")), "group-ids")
    by_print = stored(places.join(leasts, "component", "left")
                      .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")), "groups")
    return marked.join(by_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_copies(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``df``, one of each group of near copies."""
    rows, row = numbered(df, "rows")
    kept = grouped(rows, row, text, shingle_words).filter(F.col(row) == F.col("component_id")).select(row)
    return rows.join(kept, row, "left_semi").select(*df.columns)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and the smallest id among the documents it is linked to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return grouped(docs, "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
