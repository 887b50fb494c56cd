"""Jobs that tell whether released models still hold: drift of sensors, monthly quality, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import null_ratio, valid_score
from wearline.operators.calibration import calibrated
from wearline.operators.evaluation import DEFAULT_CUT, confusion, quality_columns, score_counts
from wearline.operators.ranking import descending_running_totals
from wearline.operators.registry import identifier, metric, resolve
from wearline.plans.backtest import GROUP, scored_records
from wearline.plans.experiments import registry_entries
from wearline.plans.facts import utc_date
from wearline.session import checkpoint_dir
from wearline.sources.tables import read_table, save_table
from wearline.spec import MART_SENSORS

CONDITION = ("altitude", "throttle", "mach")


def _sensor_values(readings: DataFrame, *keys: str) -> DataFrame:
    """Readings per key, flight condition, sensor and value, as ``n``; NULL values are counted too."""
    mach = F.round("mach_number_setting", 2) + F.lit(0.0)
    rows = readings.dropDuplicates(["reading_id"]).select(
        *keys, F.round("altitude_setting", 0).cast("bigint").alias("altitude"),
        F.round("throttle_resolver_angle", 0).cast("bigint").alias("throttle"), mach.alias("mach"), *MART_SENSORS)
    each = F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in MART_SENSORS]))
    return (rows.dropna(subset=list(CONDITION)).select(*keys, *CONDITION, each)
            .groupBy(*keys, *CONDITION, "sensor", "value").agg(F.count(F.lit(1)).alias("n")))


def fleet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest distance between the distribution of each fleet's sensors and that of the
    run-to-failure history, per flight condition.

    The distance is largest at one of the fleet's own values or just below it. The history is
    therefore summed up once, at its own values and those of all fleets, and each fleet looks
    its values up there.
    """
    checkpoint_dir(spark)
    cell = [*CONDITION, "sensor"]
    # Every later step reads these counts, not the readings.
    fleets = _sensor_values(read_table(spark, data_dir, "service_cycles"), "source").checkpoint()
    history = _sensor_values(read_table(spark, data_dir, "engine_cycles")).where("value is not null").checkpoint()
    asked = fleets.where("value is not null")
    points = history.unionByName(asked.select(*cell, "value", F.lit(0).cast("bigint").alias("n"))) \
        .groupBy(*cell, "value").agg(F.sum("n").alias("h")).checkpoint()
    past = descending_running_totals(points, cell, "value", ["h"])
    totals = history.groupBy(*cell).agg(F.sum("n").alias("history"))
    sizes = fleets.groupBy("source", *cell).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("readings"))
    cells = sizes.join(totals, cell, "left").fillna(0, ["history"])

    # Shares at or above a value and above it; their differences are those of the shares below.
    own = descending_running_totals(asked, ["source", *cell], "value", ["n"])
    both = own.join(past, [*cell, "value"]).join(cells, ["source", *cell])
    at = F.abs(null_ratio(F.col("cum_n"), F.col("readings")) - null_ratio(F.col("cum_h"), F.col("history")))
    above = F.abs(null_ratio(F.col("cum_n") - F.col("n"), F.col("readings"))
                  - null_ratio(F.col("cum_h") - F.col("h"), F.col("history")))
    drift = both.groupBy("source", *cell).agg(F.max(F.greatest(at, above)).alias("drift"))
    return cells.join(drift, ["source", *cell], "left").select("source", *cell, "readings", "history", "drift")


def release_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly alert quality of each model version at its registered threshold, beside the F2
    recorded when it was registered. Versions without a threshold alert above the default cut."""
    entries = resolve(registry_entries(spark, data_dir)).select(
        "name", "version", metric("threshold").alias("threshold"), metric("f2").alias("registered_f2"))
    scores = scored_records(spark, data_dir).where(valid_score(F.col("score"))).select(
        identifier(F.col("model_name")).alias("name"), identifier(F.col("model_version")).alias("version"),
        F.trunc(utc_date(F.col("scored_at")), "month").alias("month"), "label", "score")
    score, threshold = F.col("score"), F.col("threshold")
    alert = F.when(threshold.isNull(), score > DEFAULT_CUT).otherwise(score >= threshold)
    entry = ["threshold", "registered_f2"]
    judged = confusion(scores.join(entries, ["name", "version"], "left"), ["name", "version", "month", *entry],
                       "label", alert).select("*", *quality_columns())
    return judged.select(
        "name", "version", "month", "threshold", F.expr("tp + fp + fn + tn").alias("readings"),
        F.expr("tp + fp").alias("alerts"), "recall", "precision", "f2", "registered_f2",
        (F.col("f2") - F.col("registered_f2")).alias("f2_change"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the failure probability that each score of each model version stands for."""
    counts = score_counts(scored_records(spark, data_dir), GROUP, "label", "score")
    table = calibrated(counts, GROUP, "score").select(
        *GROUP, "score", (F.col("pos") + F.col("neg")).alias("readings"), F.col("pos").alias("positives"), "probability")
    return save_table(table, "scoring", "score_calibration", range_by=[*GROUP, "score"], sort_by=[*GROUP, "score"])
