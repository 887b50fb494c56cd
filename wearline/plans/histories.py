"""Readings as they were known at each moment: dated versions of engine cycles, features on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.operators.known_features import known_features
from wearline.plans.telemetry import telemetry
from wearline.sources.tables import save_table
from wearline.spec import DEFAULT_SPEC, MEASURES, TelemetrySpec

ENGINE_CYCLE = ("source", "engine_id", "cycle")


def reading_versions(feed: DataFrame) -> DataFrame:
    """Every distinct reading as a version of its engine cycle, valid until the next one arrived.

    Versions are numbered by arrival, ties by reading id. Copies of a reading share its engine
    cycle, so one exchange serves both the removal of copies and the numbering.
    """
    cycle = Window.partitionBy(*ENGINE_CYCLE).orderBy("ingested_at", "reading_id")
    following = F.lead("ingested_at").over(cycle)
    return (feed.repartition(*ENGINE_CYCLE).dropDuplicates([*ENGINE_CYCLE, "reading_id"])
            .withColumns({"version": F.row_number().over(cycle).cast("bigint"), "valid_to": following,
                          "is_current": F.lead("reading_id").over(cycle).isNull()})
            .select("reading_id", *ENGINE_CYCLE, "version", F.col("ingested_at").alias("valid_from"), "valid_to",
                    "is_current", *MEASURES))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of every engine cycle, and the current readings as a fact table with one
    row per engine cycle; returns the versions without their measures.

    A correction replaces the whole reading: a sensor it lacks stays NULL.
    """
    versions = save_table(reading_versions(telemetry(spark, data_dir)), "core", "reading_history",
                          range_by=ENGINE_CYCLE, sort_by=[*ENGINE_CYCLE, "version"])
    current = versions.where("is_current").select(
        *ENGINE_CYCLE, "reading_id", *MEASURES, F.col("valid_from").alias("ingested_at"))
    save_table(current, "core", "fct_current_telemetry", range_by=ENGINE_CYCLE, sort_by=ENGINE_CYCLE)
    return versions.drop(*MEASURES)


def point_in_time_features(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Writes and returns every reading's features as an alert service saw them when it arrived."""
    order = [*spec.keys, *spec.order]
    return save_table(known_features(telemetry(spark, data_dir), spec), "feature_store", "fs_features_on_arrival",
                      range_by=order, sort_by=order)
