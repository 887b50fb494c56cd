"""Jobs over backtest scores of deployed classifiers (one row per model, version, cycle).

Copies of a score record count once; NULL and NaN scores are left out of every metric.
Each model version is one group, evaluated in the same pass as the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators import decisions, evaluation
from wearline.sources.tables import read_table
from wearline.spec import MODEL_NAMES

GROUP = ("model_name", "model_version")
READING = ("model_version", "source", "engine_id", "cycle")

# Name of the positive class in the classification report of each model.
POSITIVE_CLASS_NAMES = {
    MODEL_NAMES["early_warning"]: "Warning",
    MODEL_NAMES["critical_action"]: "Critical",
}


def scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest score records, one per score id."""
    return read_table(spark, data_dir, "scored_cycles").dropDuplicates(["score_id"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.binary_metrics(scored_records(spark, data_dir), GROUP, "label", "score")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    name = F.col("model_name")
    positive = F.lit("Positive")
    for model, label in POSITIVE_CLASS_NAMES.items():
        positive = F.when(name == model, F.lit(label)).otherwise(positive)
    return evaluation.classification_report(scored_records(spark, data_dir), GROUP, "label", "score",
                                            positive)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(scored_records(spark, data_dir), GROUP, "label", "score")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_auc(scored_records(spark, data_dir), GROUP, "label", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(scored_records(spark, data_dir), GROUP, "label", "score")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(scored_records(spark, data_dir), GROUP, "label", "score")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(scored_records(spark, data_dir), GROUP, "label", "score")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_threshold(scored_records(spark, data_dir), GROUP, "label", "score")


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_comparison(scored_records(spark, data_dir), GROUP, "label", "score")


def tandem_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' predictions per reading and the decision they imply.

    A repeated copy of a record cannot change a model's highest score, so the records are
    paired in a single aggregation without deduplicating them first.
    """
    return decisions.pair_predictions(
        read_table(spark, data_dir, "scored_cycles"), READING, "model_name", "score",
        MODEL_NAMES["early_warning"], MODEL_NAMES["critical_action"])


def decision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.decision_distribution(tandem_decisions(spark, data_dir), ["model_version"])
