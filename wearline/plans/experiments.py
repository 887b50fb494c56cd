"""Jobs over logged experiment runs and the model registry table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators import registry as reg
from wearline.operators.experiments import best_runs, champions
from wearline.session import run_folder
from wearline.sources.tables import read_table
from wearline.spec import MODEL_FEATURES, MODEL_NAMES

CHAMPION_MODEL = "TURBOFAN_CRITICAL_ACTION"


def experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs, one per run id."""
    return read_table(spark, data_dir, "experiment_runs").dropDuplicates(["run_id"])


def best_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run, marked when its F2 ties for the best of its experiment and target."""
    marked = best_runs(experiment_runs(spark, data_dir))
    return marked.select("run_id", "experiment", "target", "strategy", "ratio", "f2", "is_best")


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """One champion run per experiment and target, recorded in this run's model registry."""
    chosen = champions(experiment_runs(spark, data_dir)).select(
        "experiment", "target", "run_id", "strategy", "ratio", "threshold", "f2", "recall", "precision")
    record_champions(spark, chosen)
    return chosen


def record_champions(spark: SparkSession, chosen: DataFrame) -> DataFrame:
    """Registers each champion under its target's model name, versioned by experiment, with
    threshold, F2, recall and precision as metrics, and strategy and ratio as tags."""
    name = F.col("target")
    for target, model in MODEL_NAMES.items():
        name = F.when(F.col("target") == target, F.lit(model)).otherwise(name)
    tags = F.map_filter(F.create_map(F.lit("strategy"), F.col("strategy"), F.lit("source"), F.lit("experiment_runs"),
                                     F.lit("ratio"), F.col("ratio").cast("string")), lambda _, v: v.isNotNull())
    metrics = F.map_from_arrays(
        F.array(*[F.lit(m) for m in ("threshold", "f2", "recall", "precision")]),
        F.array(*[F.col(m).cast("double") for m in ("threshold", "f2", "recall", "precision")]))
    entries = chosen.select(
        F.col("run_id").alias("entry_id"), name.alias("name"), F.col("experiment").alias("version"),
        F.col("run_id").alias("seq"),
        F.concat(F.lit("experiment_runs/run_id="), F.col("run_id").cast("string")).alias("path"),
        F.concat(F.lit("champion of "), F.col("experiment")).alias("comment"),
        F.lit(json.dumps({f: "double" for f in MODEL_FEATURES})).alias("input_schema"),
        metrics.alias("metrics"),
        tags.alias("tags"),
        F.lit(None).cast("map<string,double>").alias("importances"),
        F.current_timestamp().alias("logged_at"))
    return reg.ModelRegistry(spark, f"{run_folder(spark)}/champions").merge(entries)


def registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.rank_features(registry_entries(spark, data_dir))


def list_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.list_models(registry_entries(spark, data_dir))


def model_versions(spark: SparkSession, data_dir: str, name: str = CHAMPION_MODEL) -> DataFrame:
    return reg.model_versions(registry_entries(spark, data_dir), name)


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the logged entries into this run's registry table, refusing re-logged pairs,
    and reports the accepted entry of every (name, version)."""
    entries = registry_entries(spark, data_dir)
    reg.ModelRegistry(spark, f"{run_folder(spark)}/imported").merge(entries)
    return reg.merged_view(entries)
