"""Boosted trees against MLlib's own, on features of so few values that both cut the same bins."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from wearline.ml import trees as growing
from wearline.ml.trees import boosted, thresholds


@pytest.mark.parametrize("kind", [GBTClassifier, GBTRegressor])
def test_trees_equal_mllib(spark, kind):
    draw = np.random.default_rng(5)
    x = draw.integers(0, 20, (600, 3)).astype(float)
    y = x[:, 0] * 3 + x[:, 1] ** 2 + draw.normal(0, 9, 600)
    y = (y > 150).astype(float) if kind is GBTClassifier else y
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])
    trees = kind(maxIter=4, maxDepth=3, stepSize=0.1, seed=1)
    mine, theirs = boosted(trees, rows, 600), trees.fit(rows)
    a, b = (np.array([r[0] for r in m.transform(rows).select("prediction").collect()]) for m in (mine, theirs))
    assert np.allclose(a, b)
    assert np.allclose(mine.featureImportances.toArray(), theirs.featureImportances.toArray())


def test_bins_hold_about_as_many_values():
    cuts = thresholds(np.arange(3200.0), 32)
    assert len(cuts) == 31 and set(np.diff(cuts)) <= {99.0, 100.0, 101.0}
    assert list(thresholds(np.array([1.0, 1.0, 3.0, np.nan]), 32)) == [2.0]


@pytest.mark.parametrize("classes", [True, False])
def test_two_levels_of_a_tree_take_one_job(spark, monkeypatch, classes):
    draw, parts = np.random.default_rng(7), []
    for _ in range(3):
        x = draw.integers(0, 8, (4, 500)).astype(np.uint8)
        y = x[0] * 2.0 + x[1] * x[2] + draw.normal(0, 3, 500)
        parts.append((x, np.where(y > 25, 1.0, -1.0) if classes else y, draw.normal(0, 1, 500)))
    rows, context = spark.sparkContext.parallelize(parts, 3), spark.sparkContext

    def grown(group: str) -> tuple[dict, int]:
        context.setJobGroup(group, group)
        try:
            tree = growing._grown(rows, 4, 8, 5, classes, 3.0)
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return tree, len(context.statusTracker().getJobIdsForGroup(group))

    together, jobs = grown(f"pairs of levels {classes}")
    monkeypatch.setattr(growing, "MOST_SUMS", 0)
    alone, most = grown(f"single levels {classes}")
    assert (jobs, most) == (3, 5)
    assert all(np.allclose(together[k], alone[k]) for k in alone)
