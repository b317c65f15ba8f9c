import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import quality
from tests.conftest import data_dir


def test_scores_follow_the_two_densities():
    rng = np.random.default_rng(0)
    rows = [rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift for n, shift in ((400, 0), (900, 1.5))]
    counts = np.array([400.0, 900.0])
    model = quality.Discriminant.from_sums(counts, np.array([r.sum(0) for r in rows]),
                                           np.array([r.T @ r for r in rows]), shrinkage=0.2, floor=0.05)
    x = rng.normal(size=(50, 3))
    density = []
    for r, n in zip(rows, counts, strict=True):
        c = np.cov(r.T, bias=True)
        c = 0.8 * c + 0.2 * np.diag(np.diag(c)) + 0.05 * np.eye(3)
        d = x - r.mean(0)
        density.append((n + 1) * np.exp(-0.5 * np.einsum("ni,ij,nj->n", d, np.linalg.inv(c), d))
                       / np.sqrt(np.linalg.det(c)))
    assert model.scores(x) == pytest.approx(density[1] / (density[0] + density[1]), rel=1e-6, abs=1e-9)


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    scores = quality.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = (scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")))
    assert all(r.right > 0.97 for r in right.collect())
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "A plain sentence. " * 30_000, "x"), (None, "word " * 9, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (9, 1), (2, None)], "doc_id long, quality int")
    out = quality.keep_good(df, labels)
    assert out.columns == df.columns and out.count() <= 4
    # With nothing to learn from, all texts look alike and stay.
    assert quality.keep_good(df, labels.limit(0)).count() == 4
    assert quality.keep_good(df.limit(0), labels).count() == 0
