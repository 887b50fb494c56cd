"""Jobs on the fleet's health: degradation of engines in service, survival and alert lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import capped
from wearline.operators.ranking import descending_running_totals
from wearline.sources.tables import read_table, save_table
from wearline.spec import DEFAULT_SPEC, MART_SENSORS, SENSORS

ENGINE = ("source", "engine_id")
#: Readings that an engine's recent trend covers.
TREND_READINGS = 50


def flight_condition() -> Column:
    """Altitude, throttle angle and Mach number, rounded; NULL if one of them is."""
    parts = [F.round("altitude_setting", 0), F.round("throttle_resolver_angle", 0), F.round("mach_number_setting", 2)]
    # Adding zero turns -0.0 into 0.0, so that both are one condition.
    return F.concat(*[x for p in parts for x in ((p + F.lit(0.0)).cast("string"), F.lit("|"))])


def slope(value: str) -> Column:
    """Least-squares slope of ``value`` by cycle; NULL with fewer than two different cycles."""
    cycle = F.when(F.col(value).isNotNull(), F.col("cycle"))
    return F.when(F.min(cycle) < F.max(cycle), F.regr_slope(F.col(value), F.col("cycle")))


def larger_slopes(trends: DataFrame, value: str) -> DataFrame:
    """Rank of each distinct slope (6 decimals) among engines with a full trend, largest first.

    Slopes are counted first, and each range of values is ranked by its own task.
    """
    full = trends.where((F.col("readings") == TREND_READINGS) & F.col(value).isNotNull())
    counts = full.groupBy((F.round(value, 6) + F.lit(0.0)).alias("_slope")).agg(F.count(F.lit(1)).alias("_n"))
    totals = descending_running_totals(counts.withColumn("_all", F.lit(0)), ["_all"], "_slope", ["_n"])
    return totals.select("_slope", (F.col("cum__n") - F.col("_n") + 1).alias("_rank"))


def engine_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines in service by how fast compressor outlet temperature and core speed have risen
    over their last 50 readings, each relative to its mean in the same flight condition."""
    sensors = {"temp": "hpc_outlet_temp", "speed": "physical_core_speed"}
    readings = (read_table(spark, data_dir, "service_cycles").dropDuplicates(["reading_id"])
                .select(*ENGINE, "cycle", "reading_id", *sensors.values(), flight_condition().alias("_condition")))
    # One row per flight condition; the means are joined by measured size.
    means = readings.where("_condition is not null").groupBy("_condition").agg(
        *[F.avg(c).alias(f"_{k}_mean") for k, c in sensors.items()])
    recent = Window.partitionBy(*ENGINE).orderBy(F.desc("cycle"), F.desc("reading_id"))
    last = readings.withColumn("_back", F.row_number().over(recent)).where(F.col("_back") <= TREND_READINGS)
    adjusted = last.join(means, "_condition", "left").select(
        *ENGINE, "cycle", *[(F.col(c) - F.col(f"_{k}_mean")).alias(k) for k, c in sensors.items()])
    trends = adjusted.groupBy(*ENGINE).agg(
        F.max("cycle").alias("last_cycle"), F.count(F.lit(1)).alias("readings"),
        *[slope(k).alias(f"{k}_slope") for k in sensors])
    out = trends
    for k in sensors:
        ranks = larger_slopes(trends, f"{k}_slope").withColumnRenamed("_rank", f"{k}_rank")
        mine = F.when(F.col("readings") == TREND_READINGS, F.round(f"{k}_slope", 6) + F.lit(0.0))
        out = out.withColumn("_slope", mine).join(ranks, "_slope", "left").drop("_slope")
    return out.select(*ENGINE, "last_cycle", "readings", "temp_slope", "speed_slope", "temp_rank", "speed_rank")


def fleet_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit estimate of the share of engines that outlive each failure cycle.

    Engines are counted per cycle first; the ordered pass then sees one row per cycle of life.
    """
    def lives(table: str, failed: int) -> DataFrame:
        return read_table(spark, data_dir, table).groupBy(*ENGINE).agg(F.max("cycle").alias("cycle")) \
            .withColumn("failed", F.lit(failed))

    failed = lives("engine_cycles", 1)
    running = lives("service_cycles", 0).join(failed, list(ENGINE), "left_anti")
    ends = failed.unionByName(running).groupBy("cycle").agg(
        F.count(F.lit(1)).alias("ended"), F.sum("failed").alias("failures"))
    later = Window.orderBy(F.desc("cycle"))
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(later)).where("failures > 0")
    kept = F.col("at_risk") - F.col("failures")
    earlier = Window.orderBy("cycle")
    # The last failure may leave no engine, and zero has no logarithm.
    survival = F.when(F.min(kept).over(earlier) == 0, 0.0).otherwise(
        F.exp(F.sum(F.when(kept > 0, F.log(kept / F.col("at_risk")))).over(earlier)))
    return at_risk.select("cycle", "at_risk", "failures", survival.alias("survival"))


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles between each engine's first right alert and its failure, and its false alarms, per
    model version. Repeated score records change no minimum, maximum or distinct count."""
    scores = read_table(spark, data_dir, "scored_cycles")
    alert = F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") > 0.5)
    failures = scores.groupBy(*ENGINE).agg(F.max("cycle").alias("failure_cycle"))
    alerts = scores.groupBy("model_name", "model_version", *ENGINE).agg(
        F.min(F.when(alert & (F.col("label") == 1), F.col("cycle"))).alias("first_alert_cycle"),
        F.count_distinct(F.when(alert & (F.col("label") == 0), F.col("cycle"))).alias("false_alarms"))
    return alerts.join(failures, list(ENGINE)).select(
        "model_name", "model_version", *ENGINE, "failure_cycle", "first_alert_cycle",
        (F.col("failure_cycle") - F.col("first_alert_cycle")).alias("lead_cycles"),
        F.col("first_alert_cycle").isNull().alias("missed"), "false_alarms")


def condition_normalised_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The degradation sensors as standard scores within each reading's flight condition.

    Mean and deviation of every condition are written to ``core.condition_sensors``, so that
    later readings can be normalised alike. A sensor that never varies in a condition scores 0.
    """
    readings = (read_table(spark, data_dir, "engine_cycles").dropDuplicates(["reading_id"])
                .select("reading_id", *ENGINE, "cycle", *MART_SENSORS, flight_condition().alias("flight_condition")))
    spread = {s: F.when(F.min(s) == F.max(s), 0.0).otherwise(F.stddev_samp(s)) for s in MART_SENSORS}
    norms = save_table(
        readings.where("flight_condition is not null").groupBy("flight_condition").agg(
            *[F.avg(s).alias(f"{s}_mean") for s in MART_SENSORS],
            *[deviation.alias(f"{s}_deviation") for s, deviation in spread.items()]),
        "core", "condition_sensors")

    def scored(sensor: str) -> Column:
        apart, deviation = F.col(sensor) - F.col(f"{sensor}_mean"), F.col(f"{sensor}_deviation")
        return F.when(deviation == 0, apart * 0).otherwise(apart / F.nullif(deviation, F.lit(0.0))).alias(sensor)

    return readings.join(norms, "flight_condition", "left").select(
        "reading_id", *ENGINE, "cycle", *map(scored, MART_SENSORS))


def _life_moments(sensor: str) -> Column:
    """Sums over one flight condition from which a sensor's correlation with ``life`` follows."""
    n, life = F.count(sensor), F.when(F.col(sensor).isNotNull(), F.col("life"))
    return F.struct(
        F.lit(sensor).alias("sensor"), (F.min(sensor) < F.max(sensor)).alias("varies"), n.alias("n"),
        F.sum(life).alias("life"), F.sum(life * life).alias("squares"), F.min(life).alias("least"),
        F.max(life).alias("most"), (F.covar_pop("life", sensor) * n).alias("shared"),
        (F.var_pop(sensor) * n).alias("spread")).alias(sensor)


def sensor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each sensor follows capped remaining life once flight conditions are evened out.

    A sensor's deviations from its condition's mean add up to zero there, so sums per condition
    give the correlation, and no reading is joined with a mean.
    """
    feed = read_table(spark, data_dir, "engine_cycles")
    failures = feed.groupBy(*ENGINE).agg(F.max("cycle").alias("_failure"))
    life = capped(F.col("_failure") - F.col("cycle"), DEFAULT_SPEC.rul_cap).cast("bigint")
    readings = (feed.select("reading_id", *ENGINE, "cycle", *SENSORS, flight_condition().alias("_condition"))
                .where("_condition is not null").dropDuplicates(["reading_id"]).join(failures, list(ENGINE))
                .select("_condition", life.alias("life"), *SENSORS))
    sums = readings.groupBy("_condition").agg(*map(_life_moments, SENSORS)).select(F.inline(F.array(*SENSORS)))
    total = sums.where("varies").groupBy("sensor").agg(
        F.sum("n").alias("readings"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.sum("shared").alias("shared"), F.sum("spread").alias("spread"),
        (F.sum("squares") - F.sum("life") * F.sum("life").cast("double") / F.sum("n")).alias("life_spread"))
    correlation = F.when(F.col("least") < F.col("most"),
                         F.col("shared") / F.sqrt(F.col("spread") * F.col("life_spread")))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, SENSORS))).alias("sensor"))
    return every.join(total, "sensor", "left").select(
        "sensor", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        # Rounding may carry a perfect correlation past 1.
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation).alias("correlation"))
