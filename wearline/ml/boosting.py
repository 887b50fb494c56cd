"""Boosted-tree classifiers on MLlib, with the feature preparation saved inside the model.

Missing features are filled before fitting: rolling deviations with 0.0, every other
feature with its mean over the training side. The fill values are fitted on the training
rows before any resampling and travel with the saved model, so scoring needs no extra step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.ml.trees import boosted
from wearline.session import checkpoint_dir
from wearline.spec import MODEL_FEATURES, ZERO_FILLED_FEATURES

#: Rows that a fit uses at most; a larger training side is sampled.
MOST_TRAINING_ROWS = 50_000_000


@dataclass(frozen=True)
class BoostingPreset:
    """Trees, depth and learning rate of a boosted ensemble, and whether positives are weighted."""

    trees: int
    depth: int
    rate: float
    weighted: bool
    seed: int = 42
    bins: int = 32


FIRST_RELEASE = BoostingPreset(trees=200, depth=6, rate=0.1, weighted=True)
DEEPER_RELEASE = BoostingPreset(trees=300, depth=7, rate=0.08, weighted=True)
EXPERIMENT = BoostingPreset(trees=300, depth=7, rate=0.08, weighted=False)
REMAINING_LIFE = BoostingPreset(trees=60, depth=6, rate=0.1, weighted=False)


def prefix_for(label: str) -> str:
    return f"_{label}_"


def fill_stages(label: str, features: Sequence[str] = MODEL_FEATURES,
                zero_filled: Sequence[str] = ZERO_FILLED_FEATURES) -> Pipeline:
    """Zero-fill for deviations, mean imputation for the rest, then the feature vector."""
    p = prefix_for(label)
    zero = [f for f in features if f in zero_filled]
    mean = [f for f in features if f not in zero_filled]
    stmt = "SELECT *, " + ", ".join(f"coalesce(`{f}`, 0.0) AS `{p}{f}`" for f in zero) + " FROM __THIS__"
    stages = [SQLTransformer(statement=stmt),
              Imputer(strategy="mean", inputCols=list(mean), outputCols=[f"{p}{f}" for f in mean]),
              VectorAssembler(inputCols=[f"{p}{f}" for f in features], outputCol=f"{p}features",
                              handleInvalid="keep")]
    return Pipeline(stages=stages)


def fit_preparation(train_rows: DataFrame, label: str,
                    features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Fill values fitted on the training side."""
    return fill_stages(label, features).fit(train_rows)


def class_counts(rows: DataFrame, label: str) -> tuple[int, int]:
    """(positives, negatives) of a 0/1 label."""
    r = rows.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).collect()[0]
    return int(r["p"]), int(r["n"])


def positive_weight(positives: int, negatives: int) -> float | None:
    return None if positives == 0 else negatives / positives


def fit_boosted(train_rows: DataFrame, label: str, preset: BoostingPreset,
                prep: PipelineModel | None = None, features: Sequence[str] = MODEL_FEATURES,
                counts: tuple[int, int] | None = None,
                most_rows: int = MOST_TRAINING_ROWS) -> tuple[PipelineModel, dict]:
    """Fits fill stages (unless given) and a GBT for ``label``; returns the model and facts.

    With a weighted preset, positive rows weigh negatives / positives of ``train_rows``.
    Boosting reads its rows once per tree level, so of more than ``most_rows`` it gets a seeded
    sample of about that size; fill values, weights and facts come from all rows.
    """
    spark = train_rows.sparkSession
    checkpoint_dir(spark)
    p = prefix_for(label)
    if prep is None:
        prep = fit_preparation(train_rows, label, features)
    pos, neg = counts if counts is not None else class_counts(train_rows, label)
    weight = positive_weight(pos, neg) if preset.weighted else None
    prepared = prep.transform(train_rows).withColumn(f"{p}label", F.col(label).cast("double"))
    total = pos + neg
    if total > most_rows:
        prepared = prepared.sample(most_rows / total, preset.seed)
    used = min(total, most_rows)
    gbt = GBTClassifier(
        featuresCol=f"{p}features", labelCol=f"{p}label", predictionCol=f"{p}prediction",
        maxIter=preset.trees, maxDepth=preset.depth, stepSize=preset.rate, seed=preset.seed, maxBins=preset.bins)
    gbt = gbt.setProbabilityCol(f"{p}probability").setRawPredictionCol(f"{p}raw")
    booster = boosted(gbt, prepared, used, weight)
    model = PipelineModel(stages=[*prep.stages, booster])
    return model, {"positives": pos, "negatives": neg, "pos_weight": weight, "train_rows": total}


def fit_regression(rows: DataFrame, target: str, preset: BoostingPreset, features: Sequence[str],
                   zero_filled: Sequence[str] = ZERO_FILLED_FEATURES, most_rows: int = MOST_TRAINING_ROWS) -> PipelineModel:
    """Boosted regression trees for a numeric ``target``, with fill values as for the classifiers.

    Of more than ``most_rows`` rows the trees get a seeded sample of about that size.
    """
    checkpoint_dir(rows.sparkSession)
    p, total = prefix_for(target), rows.count()
    prep = fill_stages(target, features, zero_filled).fit(rows)
    prepared = prep.transform(rows).select(f"{p}features", F.col(target).cast("double").alias(f"{p}label"))
    if total > most_rows:
        prepared = prepared.sample(most_rows / total, preset.seed)
    trees = GBTRegressor(
        featuresCol=f"{p}features", labelCol=f"{p}label", predictionCol=f"{p}prediction", maxIter=preset.trees,
        maxDepth=preset.depth, stepSize=preset.rate, seed=preset.seed, maxBins=preset.bins)
    return PipelineModel(stages=[*prep.stages, boosted(trees, prepared, min(total, most_rows))])


def predict(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    """Adds a regression model's prediction as ``out``."""
    return model.transform(df).select(*df.columns, F.col(booster_of(model).getPredictionCol()).alias(out))


def booster_of(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def score(model: PipelineModel, df: DataFrame, out: str, pred: str | None = None,
          cut: float = 0.5) -> DataFrame:
    """Adds the positive-class probability as ``out`` (and ``score > cut`` as ``pred``)."""
    booster = booster_of(model)
    scored = model.transform(df)
    prob = vector_to_array(F.col(booster.getProbabilityCol()))[1]
    cols = [*df.columns, prob.alias(out)]
    result = scored.select(*cols)
    if pred:
        result = result.withColumn(pred, (F.col(out) > F.lit(cut)).cast("int"))
    return result


def importances(model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> dict[str, float]:
    """Each feature's share of the ensemble's split gain; the shares sum to 1."""
    vec = booster_of(model).featureImportances.toArray()
    return {f: float(v) for f, v in zip(features, vec)}


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int = 8) -> list:
    """Runs independent fits as concurrent Spark jobs from driver threads.

    Boosting runs one small job per tree level, so a single fit leaves most cores idle;
    independent fits side by side keep them busy.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
