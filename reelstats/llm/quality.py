"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a dozen statistics of its words and characters, transformed
so that they spread evenly. For good and for bad texts the mean and the
covariance of these are learnt from labelled documents; the covariance is drawn
towards a plain one (its own diagonal, and a small constant) so that it can
always be inverted. A text's score is the probability that follows from the two
Gaussian densities, by Mahalanobis distances to either mean. Both Cholesky
factors are computed once and sent to the tasks.

Learning adds up one small matrix per class over all labelled rows, in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.stored import rows_where, stored, with_values

#: How far class covariances are drawn to their diagonals, and what is added to each variance.
SHRINKAGE = 0.1
FLOOR = 0.01
#: From this score on a text counts as good.
THRESHOLD = 0.3
HELD_OUT = 5

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[44, 46]] = True
_SIGNS = ~(_LETTERS | _DIGITS | _SPACES | _STOPS)


def statistics(text: str) -> list[float]:
    """The transformed statistics of a whole text; an empty text gives those of no words."""
    data = text.encode()
    words = data.split()
    n, counts = len(words), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda part, whole: float(np.sqrt(part / whole)) if whole else 0.0
    letters, visible = counts[_LETTERS].sum(), len(data) - counts[_SPACES].sum()
    return [
        np.log1p(n),
        np.log1p(visible / n) if n else 0.0,
        share(counts[_SIGNS].sum(), visible),
        share(counts[_UPPER].sum(), letters),
        share(counts[_DIGITS].sum(), visible),
        share(counts[_STOPS].sum(), n),
        share(sum(map(eq, words, words[1:])), n),
        share(counts[ord("|")], n),  # cells of tables and menus
        share(counts[ord("\n")], n),
    ]


FEATURES = len(statistics(""))


@dataclass
class Discriminant:
    """Two Gaussian densities; row 0 is for bad texts, row 1 for good ones."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sums(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray,
                  shrinkage: float = SHRINKAGE, floor: float = FLOOR) -> Discriminant:
        """From each class's count, sum and sum of outer products. A class without rows looks like the other."""
        counts = np.where(counts > 0, counts, 0)
        means = sums / np.maximum(counts, 1)[:, None]
        spread = squares / np.maximum(counts, 1)[:, None, None] - np.einsum("ci,cj->cij", means, means)
        for own, other in ((0, 1), (1, 0)):
            if not counts[own]:
                means[own], spread[own] = means[other], spread[other]
        plain = np.einsum("cii->ci", spread)[:, :, None] * np.eye(sums.shape[1])
        covariance = (1 - shrinkage) * spread + shrinkage * plain + floor * np.eye(sums.shape[1])
        factors = np.linalg.cholesky(covariance)
        logs = np.log(np.einsum("cii->ci", factors)).sum(axis=1)
        return cls(means, factors, np.log(counts + 1.0) - logs)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is a good text's."""
        logs = [offset - 0.5 * (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(axis=0)
                for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def _class_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(features, label) rows to (label, place, value): a class's count, sums and products, one after the other."""
    totals = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for batch in batches:
        rows = np.array(batch.column(0).to_pylist(), float).reshape(-1, FEATURES)
        labels = np.array(batch.column(1).to_pylist(), int)
        for label in (0, 1):
            own = rows[labels == label]
            totals[label] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
    places = np.arange(totals.size, dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel())], names=["place", "value"])


def with_statistics(df: DataFrame, text: str = "text", name: str = "features") -> DataFrame:
    """Each text's statistics as an array, in place of the text. A null text counts as empty."""
    return with_values(df, text, name, T.ArrayType(T.DoubleType()), pa.list_(pa.float64()),
                       lambda: lambda value: statistics(value or ""), [c for c in df.columns if c != text])


def learn(labelled: DataFrame, shrinkage: float = SHRINKAGE, floor: float = FLOOR) -> Discriminant:
    """The discriminant of all rows (features, label) whose label is 0 or 1."""
    rows = labelled.filter(F.col("label").isin(0, 1)).select("features", F.col("label").cast("int").alias("label"))
    parts = rows.mapInArrow(_class_sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    totals = np.zeros(2 * (1 + FEATURES + FEATURES**2))
    for row in parts.collect():  # two small matrices, whatever the number of rows
        totals[row.place] = row.value
    count, sums, squares = np.split(totals.reshape(2, -1), [1, 1 + FEATURES], axis=1)
    return Discriminant.from_sums(count[:, 0], sums, squares.reshape(2, FEATURES, FEATURES), shrinkage, floor)


def with_scores(df: DataFrame, model: Discriminant, features: str = "features", name: str = "score") -> DataFrame:
    """Add the probability that a text is good, from its statistics."""
    return with_values(df, features, name, T.DoubleType(), pa.float64(),
                       lambda: lambda value: float(model.scores(np.array([value]))[0]))


def _held_out(key) -> F.Column:
    return F.crc32(F.col(key).cast("string")) % HELD_OUT == 0


def learn_from_tables(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from (doc_id, features) and (doc_id, quality), without the fifth of the documents that is held out."""
    return learn(features.join(labels, "doc_id").filter(~F.coalesce(_held_out("doc_id"), F.lit(True)))
                 .select("features", F.col("quality").alias("label")))


def keep_good(df: DataFrame, labels: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` (with a doc_id) whose text scores at least ``threshold``."""
    # Statistics are small, so meeting the labels moves no text; reading texts twice costs less than moving them.
    features = stored(with_statistics(df.select("doc_id", F.col(text).alias("text"))), "statistics")
    model = learn_from_tables(features, labels)
    # Statistics and decision in one step, so that a text goes to Python once and comes back only if it is kept.
    return rows_where(df, text, lambda: lambda value: bool(
        model.scores(np.array([statistics(value or "")]))[0] >= threshold))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its text is good, and whether it counts as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    features = stored(with_statistics(docs), "statistics")
    model = learn_from_tables(features, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_scores(features, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
