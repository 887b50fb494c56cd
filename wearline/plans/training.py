"""Training, tuning, releasing and batch-scoring the tandem classifiers.

Rows are split_feature_rows: whole engines on one side, eight features, two targets.
Models are fitted on train-side engines only and evaluated on test-side engines; each fit
saves its fill values inside the model. Released models are recorded in this run's
registry, beside their saved pipelines, so that scoring jobs find model and threshold.
"""

from __future__ import annotations

import hashlib
import logging
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.ml import boosting as B
from wearline.operators import evaluation
from wearline.functions.columns import null_ratio, ratio
from wearline.operators.decisions import decision_distribution, tandem_decision
from wearline.operators.registry import ModelRegistry
from wearline.operators.resample import InfeasibleSample, class_sizes, fill_missing, smote, undersample
from wearline.plans import splits, telemetry
from wearline.session import checkpoint_dir, run_folder, workspace
from wearline.sources.tables import save_table
from wearline.spec import DEFAULT_SPEC, MODEL_NAMES, TelemetrySpec

log = logging.getLogger("wearline")

STRATEGIES = ("unweighted", "weighted", "smote", "undersample")
UNDERSAMPLE_RATIO = 6
SWEEP_RATIOS = (1, 3, 6, 8, 10)


def feed_tag(spark: SparkSession, data_dir: str) -> str:
    """Names a folder's telemetry feed as it is now; a feed that has changed gets another name."""
    state = telemetry.telemetry(spark, data_dir).agg(
        F.unix_micros(F.max("_metadata.file_modification_time")), F.count(F.lit(1))).head()
    return hashlib.md5(f"{data_dir.rstrip('/')} {state[0]} {state[1]}".encode()).hexdigest()[:12]


def _reuse(spark: SparkSession, data_dir: str, spec: TelemetrySpec) -> tuple:
    return (spark.sparkContext.applicationId, feed_tag(spark, data_dir), spec)


def registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """This run's models of one feed. Fits are deterministic, so a version that is trained again
    on the same feed is refused without loss."""
    return ModelRegistry(spark, f"{run_folder(spark)}/feeds/{feed_tag(spark, data_dir)}")


def lasting_registry(spark: SparkSession) -> ModelRegistry:
    """Releases that outlive a run: every run adds versions, and later ones find them."""
    return ModelRegistry(spark, f"{workspace(spark)}/releases")


def model_rows(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Split feature rows, checkpointed once so that every fit reads them from storage."""
    checkpoint_dir(spark)
    return splits.split_feature_rows(spark, data_dir, spec).checkpoint(eager=True)


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def quality_at(scored: DataFrame, label: str, predicted) -> dict:
    """Confusion counts and quality of the boolean column ``predicted``."""
    counts = evaluation.confusion(scored.withColumn("_g", F.lit(0)), ["_g"], label, predicted)
    row = counts.select("tp", "fp", "fn", "tn", *evaluation.quality_columns()).collect()[0]
    return row.asDict()


def tuned_quality(scored: DataFrame, label: str, score: str = "score") -> dict:
    """Best-F2 grid threshold on ``scored`` (lowest on ties, 0.5 if F2 is 0 throughout)."""
    best = evaluation.best_threshold(scored.withColumn("_g", F.lit(0)), ["_g"], label, score)
    row = best.collect()[0]
    return {"threshold": row["threshold"], "f2": row["f2"], "recall": row["recall"],
            "precision": row["precision"]}


def _fit_release(rows: DataFrame, label: str, preset: B.BoostingPreset) -> tuple[PipelineModel, dict]:
    train, _ = _sides(rows)
    prep = B.fit_preparation(train, label)
    return B.fit_boosted(train, label, preset, prep=prep)


def _scored_test(model: PipelineModel, rows: DataFrame, label: str) -> DataFrame:
    _, test = _sides(rows)
    return B.score(model, test.select("reading_id", label, *DEFAULT_SPEC.features), "score")


def scored_sample(model: PipelineModel, sample: DataFrame) -> DataFrame:
    """The input sample stored with a release, with the probabilities its model gives now."""
    return B.score(model, sample, "score").select(*sample.columns, "score")


def _train_v1(spark: SparkSession, data_dir: str, rows: DataFrame, spec: TelemetrySpec) -> list[dict]:
    reg = registry(spark, data_dir)
    sample = splits.input_sample(rows, spec)

    def one(label: str) -> dict:
        model, facts = _fit_release(rows, label, B.FIRST_RELEASE)
        q = quality_at(_scored_test(model, rows, label), label, F.col("score") > 0.5)
        name = MODEL_NAMES[label]
        reg.log_model(model, name, "v1", {k: q[k] for k in ("recall", "precision", "f1", "f2")},
                      {"framework": "spark_gbt", "horizon": str(spec.horizon(label))},
                      f"{label} classifier, horizon {spec.horizon(label)} cycles, weighted",
                      list(spec.features), importances=B.importances(model), input_example=scored_sample(model, sample))
        return {"target": label, "model_name": name, "model_version": "v1",
                "pos_weight": facts["pos_weight"], **{k: q[k] for k in
                ("tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2")}}

    return B.run_parallel([lambda lab=lab: one(lab) for lab in spec.labels])


TANDEM_SCHEMA = ("target string, model_name string, model_version string, pos_weight double, tp bigint, "
                 "fp bigint, fn bigint, tn bigint, precision double, recall double, f1 double, f2 double")


def tandem_classifier_training(spark: SparkSession, data_dir: str,
                               spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Fits the weighted early-warning and critical-action models (v1) on train engines,
    logs both, and reports their test quality at the default class."""
    results = _train_v1(spark, data_dir, model_rows(spark, data_dir, spec), spec)
    cols = [c.split()[0] for c in TANDEM_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in results], TANDEM_SCHEMA)


def release_models(spark: SparkSession, data_dir: str, version: str = "v1",
                   spec: TelemetrySpec = DEFAULT_SPEC) -> dict[str, PipelineModel]:
    """The models of ``version`` registered in this run, trained first when absent."""
    reg = registry(spark, data_dir)
    found = {label: reg.latest(MODEL_NAMES[label], [version]) for label in spec.labels}
    if any(v is None for v in found.values()):
        if version != "v1":
            raise LookupError(f"no {version} models registered in this run")
        tandem_classifier_training(spark, data_dir, spec)
        found = {label: reg.latest(MODEL_NAMES[label], [version]) for label in spec.labels}
    return {label: PipelineModel.load(entry["path"]) for label, entry in found.items()}


def probability_scoring(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Positive-class probability and default class of both v1 models for every reading."""
    models = release_models(spark, data_dir, "v1", spec)
    rows = telemetry.labelled_features(spark, data_dir, spec).select(spec.reading_id, *spec.features)
    scored = B.score(models["early_warning"], rows, "early_score", "early_pred")
    scored = B.score(models["critical_action"], scored, "critical_score", "critical_pred")
    return scored.select(spec.reading_id, "early_score", "critical_score", "early_pred", "critical_pred")


def feature_importance(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Share of split gain of each feature in each v1 model, ranked from the least."""
    models = release_models(spark, data_dir, "v1", spec)
    rows = [(MODEL_NAMES[label], f, v) for label, m in models.items() for f, v in B.importances(m).items()]
    df = spark.createDataFrame(rows, "model_name string, feature string, importance double")
    w = Window.partitionBy("model_name").orderBy(F.col("importance").asc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


_FITTED: dict[tuple, tuple[PipelineModel, dict]] = {}
_FITTED_LOCK = threading.Lock()


def fit_strategy(rows: DataFrame, label: str, strategy: str, preset: B.BoostingPreset | None = None,
                 ratio: int = UNDERSAMPLE_RATIO, seed: int = 42, spec: TelemetrySpec = DEFAULT_SPEC,
                 reuse_key: tuple | None = None) -> tuple[PipelineModel, dict]:
    """Fits one model for ``label`` on train rows rebalanced by ``strategy``.

    Only training rows are resampled; fill values always come from the whole train side.
    Fits are deterministic, so a fit already made in this session for the same data,
    target, strategy and preset (``reuse_key``) is returned instead of refitted.
    """
    preset = preset or B.EXPERIMENT
    key = None if reuse_key is None else (*reuse_key, label, strategy, ratio if strategy == "undersample" else None,
                                          preset, seed)
    if key is not None:
        with _FITTED_LOCK:
            if key in _FITTED:
                return _FITTED[key]
    fitted = _fit_strategy(rows, label, strategy, preset, ratio, seed, spec)
    if key is not None:
        with _FITTED_LOCK:
            _FITTED[key] = fitted
    return fitted


def _fit_strategy(rows: DataFrame, label: str, strategy: str, preset: B.BoostingPreset, ratio: int,
                  seed: int, spec: TelemetrySpec) -> tuple[PipelineModel, dict]:
    train, _ = _sides(rows)
    prep = B.fit_preparation(train, label)
    if strategy == "unweighted":
        return B.fit_boosted(train, label, _with_weight(preset, False), prep=prep)
    if strategy == "weighted":
        return B.fit_boosted(train, label, _with_weight(preset, True), prep=prep)
    if strategy == "undersample":
        sizes = class_sizes(train, label)
        sample = undersample(train, "reading_id", label, ratio, seed=seed, sizes=sizes)
        pos = sizes[0]
        return B.fit_boosted(sample, label, _with_weight(preset, False), prep=prep,
                             counts=(pos, ratio * pos))
    if strategy == "smote":
        filled = fill_missing(train.select("reading_id", label, *spec.features), spec.features, spec.zero_filled)
        sizes = class_sizes(filled, label)
        over = smote(filled, "reading_id", label, spec.features, seed=seed, sizes=sizes) \
            .withColumnRenamed("label", label)
        pos, neg = sizes
        counts = (max(pos, neg), neg) if pos > 0 else (pos, neg)
        return B.fit_boosted(over, label, _with_weight(preset, False), prep=prep, counts=counts)
    raise ValueError(f"unknown strategy {strategy}")


def _with_weight(preset: B.BoostingPreset, weighted: bool) -> B.BoostingPreset:
    return B.BoostingPreset(preset.trees, preset.depth, preset.rate, weighted, preset.seed, preset.bins)


def _evaluate(rows: DataFrame, label: str, strategy: str, ratio: int = UNDERSAMPLE_RATIO,
              with_auc: bool = False, reuse_key: tuple | None = None) -> dict:
    try:
        model, facts = fit_strategy(rows, label, strategy, ratio=ratio, reuse_key=reuse_key)
    except InfeasibleSample as exc:
        log.error("%s %s ratio %s infeasible: %s", label, strategy, ratio, exc)
        return {"target": label, "strategy": strategy, "ratio": ratio, "train_rows": None, "threshold": None,
                "f2": None, "recall": None, "precision": None, "roc_auc": None, "model": None}
    scored = _scored_test(model, rows, label)
    out = {"target": label, "strategy": strategy, "ratio": ratio, "train_rows": facts["train_rows"],
           **tuned_quality(scored, label), "model": model}
    if with_auc:
        auc = evaluation.roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"], label, "score").collect()[0]
        out["roc_auc"] = auc["roc_auc"]
    return out


def train_and_evaluate(spark: SparkSession, data_dir: str, target: str = "critical_action",
                       strategy: str = "unweighted", spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """One fit (300 trees, depth 7, rate 0.08) for a target and strategy, tuned for test F2."""
    r = _evaluate(model_rows(spark, data_dir, spec), target, strategy, reuse_key=_reuse(spark, data_dir, spec))
    return spark.createDataFrame(
        [(r["target"], r["strategy"], "test", r["threshold"], r["f2"], r["recall"], r["precision"])],
        "target string, strategy string, tuned_on string, threshold double, f2 double, recall double, "
        "precision double")


def threshold_tuned_release(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Refits both models deeper (weighted), tunes each threshold for test F2, compares with
    v1 at the default class, and releases them as v1_1."""
    rows = model_rows(spark, data_dir, spec)
    v1 = release_models(spark, data_dir, "v1", spec)
    reg = registry(spark, data_dir)
    sample = splits.input_sample(rows, spec)

    def one(label: str) -> tuple:
        model, _ = _fit_release(rows, label, B.DEEPER_RELEASE)
        tuned = tuned_quality(_scored_test(model, rows, label), label)
        old = quality_at(_scored_test(v1[label], rows, label), label, F.col("score") > 0.5)
        reg.log_model(model, MODEL_NAMES[label], "v1_1", tuned,
                      {"framework": "spark_gbt", "horizon": str(spec.horizon(label))},
                      f"{label} classifier retrained deeper; threshold tuned for F2",
                      list(spec.features), importances=B.importances(model), input_example=scored_sample(model, sample))
        return (label, tuned["threshold"], tuned["f2"], tuned["recall"], tuned["precision"],
                old["f2"], old["recall"], old["precision"])

    results = B.run_parallel([lambda lab=lab: one(lab) for lab in spec.labels])
    return spark.createDataFrame(results, "target string, threshold double, f2 double, recall double, "
                                          "precision double, v1_f2 double, v1_recall double, "
                                          "v1_precision double")


def strategy_comparison(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Unweighted, weighted, SMOTE and 6x undersampling for both targets, by tuned test F2.

    Each target's champion (ties to the smaller strategy name) is released as v1_2.
    """
    rows = model_rows(spark, data_dir, spec)
    jobs = [(label, s) for label in spec.labels for s in STRATEGIES]
    key = _reuse(spark, data_dir, spec)
    results = B.run_parallel([lambda j=j: _evaluate(rows, j[0], j[1], reuse_key=key) for j in jobs])
    reg = registry(spark, data_dir)
    out = []
    for label in spec.labels:
        mine = [r for r in results if r["target"] == label]
        scored = [r for r in mine if r["f2"] is not None]
        best = max((r["f2"] for r in scored), default=None)
        for r in mine:
            out.append((label, r["strategy"], r["train_rows"], r["threshold"], r["f2"], r["recall"],
                        r["precision"], r["f2"] is not None and r["f2"] == best))
        if scored:
            champ = sorted([r for r in scored if r["f2"] == best], key=lambda r: r["strategy"])[0]
            reg.log_model(champ["model"], MODEL_NAMES[label], "v1_2",
                          {k: champ[k] for k in ("threshold", "f2", "recall", "precision")},
                          {"framework": "spark_gbt", "horizon": str(spec.horizon(label)),
                           "strategy": champ["strategy"]},
                          f"champion of the imbalance comparison ({champ['strategy']})",
                          list(spec.features), importances=B.importances(champ["model"]),
                          input_example=scored_sample(champ["model"], splits.input_sample(rows, spec)))
    return spark.createDataFrame(out, "target string, strategy string, train_rows bigint, threshold double, "
                                      "f2 double, recall double, precision double, is_best boolean")


def ratio_sweep(spark: SparkSession, data_dir: str, label: str = "critical_action",
                spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Undersampling at 1, 3, 6, 8 and 10 negatives per positive: size, tuned threshold,
    F2, recall, precision and ROC area of the test scores per ratio."""
    rows = model_rows(spark, data_dir, spec)
    key = _reuse(spark, data_dir, spec)
    results = B.run_parallel(
        [lambda r=r: _evaluate(rows, label, "undersample", ratio=r, with_auc=True, reuse_key=key)
         for r in SWEEP_RATIOS])
    return spark.createDataFrame(
        [(r["ratio"], r["train_rows"], r["threshold"], r["f2"], r["recall"], r["precision"], r.get("roc_auc"))
         for r in results],
        "ratio int, train_rows bigint, threshold double, f2 double, recall double, precision double, "
        "roc_auc double")


def stored_alert(score: str, entry: dict) -> Column:
    """Whether ``score`` raises an alert under a registry entry: at its threshold, else above 0.5."""
    threshold = (entry["metrics"] or {}).get("threshold")
    return F.col(score) > 0.5 if threshold is None else F.col(score) >= threshold


def batch_scoring(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Scores every reading with the latest released tandem models at their stored
    thresholds and writes each reading's maintenance decision."""
    reg = registry(spark, data_dir)
    entries = {label: reg.latest(MODEL_NAMES[label]) for label in spec.labels}
    if any(e is None for e in entries.values()):
        release_models(spark, data_dir, "v1", spec)
        entries = {label: reg.latest(MODEL_NAMES[label]) for label in spec.labels}
    models = {label: PipelineModel.load(e["path"]) for label, e in entries.items()}
    for e in entries.values():
        log.info("scoring with %s %s", e["name"], e["version"])
    feats = telemetry.feature_rows(spark, data_dir, spec).select(
        spec.reading_id, *spec.keys, spec.cycle, *spec.features)
    scored = B.score(models["early_warning"], feats, "early_score")
    scored = B.score(models["critical_action"], scored, "critical_score")
    flags = scored.select(
        spec.reading_id, *spec.keys, spec.cycle, "early_score", "critical_score",
        stored_alert("early_score", entries["early_warning"]).cast("int").alias("early_warning"),
        stored_alert("critical_score", entries["critical_action"]).cast("int").alias("critical_action"))
    decided = flags.withColumn("decision", tandem_decision(F.col("early_warning"), F.col("critical_action")))
    return save_table(decided, "scoring", "fleet_decisions")


def _release_test_scores(spark: SparkSession, data_dir: str, spec: TelemetrySpec) -> DataFrame:
    """Test-side rows scored by both first-release models."""
    models = release_models(spark, data_dir, "v1", spec)
    _, test = _sides(model_rows(spark, data_dir, spec))
    scored = B.score(models["early_warning"], test, "early_score")
    return B.score(models["critical_action"], scored, "critical_score")


def _long_scores(scored: DataFrame, spec: TelemetrySpec) -> DataFrame:
    """One row per (model, test reading) with that model's label and score."""
    scores = {"early_warning": "early_score", "critical_action": "critical_score"}
    parts = [scored.select(F.lit(MODEL_NAMES[label]).alias("model_name"), F.col(label).alias("label"),
                           F.col(scores[label]).alias("score")) for label in spec.labels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def release_test_report(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Per-class report of both first-release models on test-side engines at the default class."""
    long = _long_scores(_release_test_scores(spark, data_dir, spec), spec)
    name = F.when(F.col("model_name") == MODEL_NAMES["early_warning"], F.lit("Warning")).otherwise(F.lit("Critical"))
    return evaluation.classification_report(long, ["model_name"], "label", "score", name)


def release_test_curves(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """PR area (trapezoids from recall 0, precision 1) and ROC area of both first-release
    models on test-side engines."""
    long = _long_scores(_release_test_scores(spark, data_dir, spec), spec)
    counts = evaluation.score_counts(long, ["model_name"], "label", "score")
    pts = evaluation.curve_points(counts, ["model_name"], "score")
    tp, fp, P = F.col("cum_pos"), F.col("cum_neg"), F.col("_P")
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    prec = ratio(tp, tp + fp)
    prev_prec = F.when(ptp + pfp == 0, F.lit(1.0)).otherwise(ratio(ptp, ptp + pfp))
    area = (ratio(tp, P) - ratio(ptp, P)) * (prec + prev_prec) / 2
    wins = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") / 2.0)
    return pts.groupBy("model_name").agg(
        F.when(F.first("_P") > 0, F.sum(area)).alias("pr_auc"),
        null_ratio(F.sum(wins), F.first("_P").cast("double") * F.first("_N")).alias("roc_auc"),
        F.first("_P").cast("bigint").alias("positives"),
        F.first("_N").cast("bigint").alias("negatives"))


def release_test_decisions(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Test-side readings per tandem decision of the first-release pair at the default class."""
    scored = _release_test_scores(spark, data_dir, spec)
    flags = scored.select(F.lit("v1").alias("model_version"),
                          (F.col("early_score") > 0.5).cast("int").alias("early_warning"),
                          (F.col("critical_score") > 0.5).cast("int").alias("critical_action"))
    decided = flags.withColumn("decision", tandem_decision(F.col("early_warning"), F.col("critical_action")))
    return decision_distribution(decided, ["model_version"])
