"""The training and release jobs end to end, with small ensembles so that they run fast."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wearline.ml import boosting as B
from wearline.plans import splits, training


@pytest.fixture(scope="module")
def small_presets():
    saved = (B.FIRST_RELEASE, B.DEEPER_RELEASE, B.EXPERIMENT)
    B.FIRST_RELEASE = B.BoostingPreset(trees=4, depth=3, rate=0.3, weighted=True)
    B.DEEPER_RELEASE = B.BoostingPreset(trees=5, depth=3, rate=0.3, weighted=True)
    B.EXPERIMENT = B.BoostingPreset(trees=4, depth=3, rate=0.3, weighted=False)
    yield
    B.FIRST_RELEASE, B.DEEPER_RELEASE, B.EXPERIMENT = saved


def test_tandem_training_logs_v1_and_reports_test_quality(spark, sf0001, small_presets):
    out = {r.target: r for r in training.tandem_classifier_training(spark, sf0001).collect()}
    rows = splits.split_feature_rows(spark, sf0001)
    n_test = rows.filter("split = 'test'").count()
    train = rows.filter("split = 'train'")
    for label, r in out.items():
        assert r.tp + r.fp + r.fn + r.tn == n_test
        p = train.filter(F.col(label) == 1).count()
        assert r.pos_weight == pytest.approx((train.count() - p) / p)
        assert r.model_version == "v1"
    reg = training.registry(spark, sf0001)
    entry = reg.latest("TURBOFAN_CRITICAL_ACTION", ["v1"])
    assert entry is not None and spark.read.parquet(entry["path"].rsplit("/", 1)[0] + "/input_example").count() == 100


def test_scoring_importance_and_reload(spark, sf0001, small_presets):
    scored = training.probability_scoring(spark, sf0001).toPandas()
    assert scored.early_score.between(0, 1).all() and scored.critical_score.between(0, 1).all()
    assert ((scored.early_score > 0.5).astype(int) == scored.early_pred).all()
    imp = training.feature_importance(spark, sf0001).toPandas()
    assert len(imp) == 16
    for _, g in imp.groupby("model_name"):
        assert g.importance.sum() == pytest.approx(1.0, abs=1e-9) and sorted(g["rank"]) == list(range(1, 9))
    entry = training.registry(spark, sf0001).latest("TURBOFAN_EARLY_WARNING", ["v1"])
    again = training.B.score(PipelineModel.load(entry["path"]), training.telemetry.labelled_features(spark, sf0001),
                             "s").select("reading_id", "s").toPandas().set_index("reading_id").s
    assert (again.sort_index() - scored.set_index("reading_id").early_score.sort_index()).abs().max() < 1e-9


def test_tuned_release_and_strategy_laws(spark, sf0001, small_presets):
    tuned = {r.target: r for r in training.threshold_tuned_release(spark, sf0001).collect()}
    for r in tuned.values():
        assert 0.05 <= r.threshold <= 0.94 and 0 <= r.f2 <= 1
    rows = splits.split_feature_rows(spark, sf0001).filter("split = 'train'")
    comp = training.strategy_comparison(spark, sf0001).collect()
    for r in comp:
        p = rows.filter(F.col(r.target) == 1).count()
        n = rows.count() - p
        if r.strategy == "smote":
            assert r.train_rows == 2 * n
        if r.strategy == "undersample":
            assert (r.train_rows == 7 * p) if 6 * p <= n else (r.train_rows is None and not r.is_best)
    for target in ("early_warning", "critical_action"):
        best = [r for r in comp if r.target == target and r.is_best]
        assert best and len({r.f2 for r in best}) == 1
    reg = training.registry(spark, sf0001)
    assert reg.latest("TURBOFAN_EARLY_WARNING", ["v1_2"]) is not None


def test_ratio_sweep_sizes(spark, sf0001, small_presets):
    rows = splits.split_feature_rows(spark, sf0001).filter("split = 'train'")
    p = rows.filter("critical_action = 1").count()
    n = rows.count() - p
    for r in training.ratio_sweep(spark, sf0001).collect():
        if r.ratio * p <= n:
            assert r.train_rows == (1 + r.ratio) * p and 0 <= r.roc_auc <= 1
        else:
            assert r.train_rows is None


def test_batch_scoring_follows_stored_thresholds(spark, sf0001, small_presets):
    out = training.batch_scoring(spark, sf0001).toPandas()
    reg = training.registry(spark, sf0001)
    cut = {label: (reg.latest(name)["metrics"] or {}).get("threshold", 0.5)
           for label, name in (("early_warning", "TURBOFAN_EARLY_WARNING"), ("critical_action", "TURBOFAN_CRITICAL_ACTION"))}
    assert ((out.early_score >= cut["early_warning"]).astype(int) == out.early_warning).all()
    assert ((out.critical_score >= cut["critical_action"]).astype(int) == out.critical_action).all()
    assert out.reading_id.is_unique
    pairs = {(0, 0): "normal", (1, 0): "schedule_maintenance", (1, 1): "immediate_action", (0, 1): "anomaly"}
    assert all(pairs[(a, b)] == d for a, b, d in zip(out.early_warning, out.critical_action, out.decision))


def test_release_reports(spark, sf0001, small_presets):
    n_test = splits.split_feature_rows(spark, sf0001).filter("split = 'test'").count()
    dec = training.release_test_decisions(spark, sf0001).collect()
    assert len(dec) == 4 and sum(r.readings for r in dec) == n_test
    rep = training.release_test_report(spark, sf0001).collect()
    assert len(rep) == 10
    curves = training.release_test_curves(spark, sf0001).collect()
    assert all(0 <= r.roc_auc <= 1 and r.positives + r.negatives == n_test for r in curves)
