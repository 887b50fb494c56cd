"""Hand-sized inputs with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearline.operators import evaluation
from wearline.operators.engine_ranges import feature_table, lifespan_mart
from wearline.operators.features import rolling_features, with_targets
from wearline.spec import DEFAULT_SPEC


def _engine(spark, rows):
    return spark.createDataFrame(
        rows, "reading_id long, source string, engine_id long, cycle long, hpc_outlet_temp double, "
              "physical_core_speed double, bypass_ratio double")


def test_life_labels_and_cap(spark):
    rows = [(c, "a", 1, c, 1.0, 1.0, 1.0) for c in range(1, 201)]
    feats = with_targets(feature_table(_engine(spark, rows)))
    got = {r.cycle: r for r in feats.collect()}
    for cycle, rul, early, critical in [(69, 130, 0, 0), (70, 130, 0, 0), (71, 129, 0, 0), (149, 51, 0, 0),
                                        (150, 50, 1, 0), (184, 16, 1, 0), (185, 15, 1, 1), (200, 0, 1, 1)]:
        assert (got[cycle].target_rul, got[cycle].early_warning, got[cycle].critical_action) == (rul, early, critical)


def test_engines_are_keyed_by_source(spark):
    # Engine 1 has 3 cycles in file A and 5 in file B.
    rows = [(i, "A", 1, c, 1.0, 1.0, 1.0) for i, c in enumerate(range(1, 4))]
    rows += [(10 + i, "B", 1, c, 1.0, 1.0, 1.0) for i, c in enumerate(range(1, 6))]
    df = _engine(spark, rows)
    mart = lifespan_mart(df.withColumn("lpt_outlet_temp", F.lit(0.0)).select(
        "*", *[F.lit(0.0).alias(c) for c in DEFAULT_SPEC.mart_sensors
               if c not in ("hpc_outlet_temp", "physical_core_speed", "bypass_ratio", "lpt_outlet_temp")]))
    a = [r.linear_rul for r in mart.filter("source = 'A'").orderBy("cycle").collect()]
    assert a == [2, 1, 0]


def test_rolling_frame_counts_rows_and_skips_nulls(spark):
    values = [(1, 10.0), (2, 12.0), (3, 14.0), (4, None), (5, 20.0), (6, 24.0), (9, 30.0)]
    rows = [(c, "a", 1, c, v, 1.0, 1.0) for c, v in values]
    got = {r.cycle: r for r in rolling_features(_engine(spark, rows)).collect()}
    want = {1: (10.0, None), 2: (11.0, 1.414214), 3: (12.0, 2.0), 4: (12.0, 2.0), 5: (14.0, 4.320494),
            6: (17.5, 5.507571), 9: (22.0, 6.733003)}
    for c, (mean, std) in want.items():
        assert got[c].hpc_temp_ma_5 == pytest.approx(mean)
        if std is None:
            assert got[c].hpc_temp_std_5 is None
        else:
            assert got[c].hpc_temp_std_5 == pytest.approx(std, abs=1e-6)


def test_features_ignore_later_rows(spark):
    rows = [(c, "a", 1, c, float(c * c), float(c), 1.0) for c in range(1, 30)]
    full = {r.reading_id: r for r in rolling_features(_engine(spark, rows)).collect()}
    cut = {r.reading_id: r for r in rolling_features(_engine(spark, rows[:15])).collect()}
    for rid, r in cut.items():
        assert r.hpc_temp_ma_5 == pytest.approx(full[rid].hpc_temp_ma_5)


def _scores(spark, pairs, group="g"):
    return spark.createDataFrame([(group, s, y) for s, y in pairs], "g string, score double, label int")


EXAMPLE = [(0.9, 1), (0.9, 0), (0.6, 1), (0.4, 0), (0.29, 1), (0.1, 0)]


def test_threshold_sweep_and_best_threshold(spark):
    df = _scores(spark, EXAMPLE)
    sweep = {round(r.threshold, 2): r for r in evaluation.threshold_sweep(df, ["g"], "label", "score").collect()}
    assert len(sweep) == 90 and 0.95 not in sweep
    assert (sweep[0.05].tp, sweep[0.05].fp, sweep[0.05].fn) == (3, 3, 0)
    assert (sweep[0.29].tp, sweep[0.29].fp) == (3, 2)
    assert (sweep[0.30].tp, sweep[0.30].fp) == (2, 2)
    assert sweep[0.11].f2 == pytest.approx(0.882353, abs=1e-6)
    assert (sweep[0.94].tp, sweep[0.94].f2) == (0, 0.0)
    best = evaluation.best_threshold(df, ["g"], "label", "score").collect()[0]
    assert best.threshold == 0.11 and best.f2 == pytest.approx(0.882353, abs=1e-6)
    none = evaluation.best_threshold(_scores(spark, [(s, 0) for s, _ in EXAMPLE]), ["g"], "label", "score")
    r = none.collect()[0]
    assert (r.threshold, r.f2, r.recall, r.precision) == (0.5, 0.0, 0.0, 0.0)


def test_curve_areas(spark):
    df = _scores(spark, EXAMPLE)
    assert evaluation.roc_auc(df, ["g"], "label", "score").collect()[0].roc_auc == pytest.approx(0.611111, abs=1e-6)
    assert evaluation.pr_auc(df, ["g"], "label", "score").collect()[0].pr_auc == pytest.approx(0.627778, abs=1e-6)
    approx = evaluation.approx_roc_auc(df, ["g"], "label", "score").collect()[0].roc_auc_approx
    assert approx == pytest.approx(0.611111, rel=5e-3)
    curve = evaluation.pr_curve(df, ["g"], "label", "score").orderBy(F.col("score").desc()).collect()
    assert [(r.tp, r.fp) for r in curve] == [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3)]


def test_nan_and_null_scores_are_left_out(spark):
    df = _scores(spark, EXAMPLE + [(float("nan"), 1), (None, 0)])
    m = evaluation.binary_metrics(df, ["g"], "label", "score").collect()[0]
    assert (m.tp + m.fp + m.fn + m.tn, m.unscored) == (6, 2)


def test_published_confusion_matrices(spark):
    # Two confusion matrices whose precision, recall and F2 are known to four decimals.
    for tp, fp, fn, tn, precision, recall, f2 in [(3261, 3043, 473, 27800, 0.5173, 0.8733, 0.7677),
                                                 (811, 1291, 118, 32357, 0.3858, 0.8730, 0.6970)]:
        rows = [(0.9, 1)] * tp + [(0.9, 0)] * fp + [(0.1, 1)] * fn + [(0.1, 0)] * tn
        m = evaluation.binary_metrics(_scores(spark, rows), ["g"], "label", "score").collect()[0]
        assert round(m.precision, 4) == precision and round(m.recall, 4) == recall and round(m.f2, 4) == f2


def test_classification_report_rows(spark):
    rows = [(0.9, 1)] * 3 + [(0.9, 0)] * 1 + [(0.1, 1)] * 1 + [(0.1, 0)] * 5
    rep = evaluation.classification_report(_scores(spark, rows), ["g"], "label", "score", F.lit("Warning"))
    got = {r.row_label: r for r in rep.collect()}
    assert set(got) == {"Normal", "Warning", "accuracy", "macro avg", "weighted avg"}
    assert got["Warning"].precision == pytest.approx(0.75) and got["Warning"].support == 4
    assert got["Normal"].recall == pytest.approx(5 / 6) and got["Normal"].support == 6
    assert got["accuracy"].f1 == pytest.approx(0.8) and got["accuracy"].precision is None
    assert got["macro avg"].precision == pytest.approx((0.75 + 5 / 6) / 2)


def test_timestamps_use_utc_days(spark):
    from wearline.plans.facts import utc_date
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30),)], "t timestamp")
    assert df.select(utc_date(F.col("t")).alias("d")).collect()[0].d == dt.date(2026, 1, 1)
