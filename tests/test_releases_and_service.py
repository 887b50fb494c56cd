"""Retrained releases, and forecasts and backtests for engines in service."""

import math

import pytest

from wearline.ml import boosting as B
from wearline.operators.splits import set_aside
from wearline.plans import  splits


@pytest.fixture
def small_models(monkeypatch):
    for name in ("FIRST_RELEASE", "DEEPER_RELEASE"):
        monkeypatch.setattr(B, name, B.BoostingPreset(trees=4, depth=3, rate=0.3, weighted=True))


def test_a_quarter_of_the_train_engines_is_set_aside(spark, sf0001):
    before = splits.engine_split(spark, sf0001)
    after = set_aside(before, "tuning", 0.25, "tuning_side").toPandas()
    train = before.where("split = 'train'").count()
    assert (after.split == "tuning").sum() == math.ceil(train / 4)
    assert (after.split == "test").sum() == before.where("split = 'test'").count() and len(after) == before.count()
    again = set_aside(before.repartition(5), "tuning", 0.25, "tuning_side").toPandas()
    assert set(map(tuple, after.values)) == set(map(tuple, again.values))
