"""Jobs over the typed telemetry feed: core layer, lifespan mart and feature table.

Each job takes a session and the folder holding the input tables, writes the tables
its layer owns, and returns the result as a DataFrame. Tables built from staged logs have
other columns and other names, so neither load replaces the other's.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import bucket_of, null_ratio
from wearline.operators.features import with_targets
from wearline.operators import engine_ranges
from wearline.operators.life import distinct_readings, engine_lifespans as engine_life
from wearline.sources.tables import read_table, save_table
from wearline.spec import DEFAULT_SPEC, MEASURES, TelemetrySpec

log = logging.getLogger("wearline")

FACT_COLUMNS = ("reading_id", "source", "engine_id", "cycle", *MEASURES, "ingested_at")


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engine_cycles")


def readings(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC,
             by_range: bool = False) -> DataFrame:
    """Distinct readings of the feed, clustered by engine."""
    return distinct_readings(telemetry(spark, data_dir), spec, by_range=by_range)


def engine_dimension(spark: SparkSession, data_dir: str,
                     spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Every distinct engine once; the same id under two sources is two engines."""
    return telemetry(spark, data_dir).select(*spec.keys).distinct()


def core_build(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Writes the engine dimension and the fact table (one row per reading id), sorted by
    engine and cycle, replacing both; returns the fact table."""
    sort_keys = [*spec.keys, *spec.order]
    facts = readings(spark, data_dir, spec, by_range=True).select(*FACT_COLUMNS)
    fact = save_table(facts, "core", "fct_feed_readings", sort_by=sort_keys)
    dim = engine_dimension(spark, data_dir, spec)
    save_table(dim, "core", "dim_feed_engine", range_by=list(spec.keys), sort_by=list(spec.keys))
    return fact


def lifespan_mart(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Writes and returns the lifespan mart: failure cycle, linear and capped RUL per reading."""
    mart = engine_ranges.lifespan_mart(telemetry(spark, data_dir), spec)
    return save_table(mart, "marts", "mart_feed_lifespan", range_by=[*spec.keys, *spec.order],
                      sort_by=[*spec.keys, *spec.order])


def feature_rows(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC,
                 engines: DataFrame | None = None) -> DataFrame:
    """The feature table as a lazy plan over the feed, with the columns of ``engines`` (one row per engine)."""
    return engine_ranges.feature_table(telemetry(spark, data_dir), spec, engines)


def feature_store_build(spark: SparkSession, data_dir: str,
                        spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Writes the predictive feature table sorted by engine and cycle and reports its rows."""
    table = save_table(feature_rows(spark, data_dir, spec), "feature_store", "fs_feed_features",
                       range_by=[*spec.keys, *spec.order], sort_by=[*spec.keys, *spec.order])
    log.info("feature_store.fs_feed_features rows: %d", table.count())
    return table


def labelled_features(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC,
                      engines: DataFrame | None = None) -> DataFrame:
    """The feature table with one 0/1 target per horizon."""
    return with_targets(feature_rows(spark, data_dir, spec, engines), spec)


def fleet_counts(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, distinct readings, engines, bare engine ids and sources after a load."""
    # Each distinct count deduplicates its own (pruned) columns map-side; four distinct
    # aggregates in one pass would copy every row four times into the shuffle instead.
    df = telemetry(spark, data_dir)
    parts = [("rows", df.select(spec.reading_id)),
             ("readings", df.select(spec.reading_id).distinct()),
             ("engines", df.select(*spec.keys).distinct()),
             ("engine_ids", df.select("engine_id").distinct()),
             ("sources", df.select("source").distinct())]
    counted = None
    for name, part in parts:
        one = part.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
        counted = one if counted is None else counted.unionByName(one)
    names = [name for name, _ in parts]
    wide = counted.groupBy().pivot("metric", names).agg(F.first("n"))
    return wide.select(*[F.col(n).cast("bigint").alias(n) for n in names])


def engine_lifespans(spark: SparkSession, data_dir: str,
                     spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Each engine's lifespan (largest cycle), its stratification bucket and its readings."""
    life = engine_life(telemetry(spark, data_dir), spec)
    return life.select(*spec.keys, "lifespan", bucket_of(F.col("lifespan"), spec.buckets).alias("lifespan_bucket"), "readings")


def label_distribution(spark: SparkSession, data_dir: str,
                       spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Positive readings per tandem target, as a count and a share of all readings."""
    labelled = labelled_features(spark, data_dir, spec)
    counts = labelled.agg(F.count(F.lit(1)).alias("total"),
                          *[F.sum(label).alias(label) for label in spec.labels])
    rows = F.array(*[F.struct(F.lit(label).alias("target"), F.col(label).cast("bigint").alias("positives"))
                     for label in spec.labels])
    return counts.select("total", F.inline(rows)).select(
        "target", "positives", "total", (F.lit(100.0) * F.col("positives") / F.col("total")).alias("positive_pct"))


def class_weight(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Positive-class weight per target: negatives divided by positives (NULL without positives)."""
    return class_weights(labelled_features(spark, data_dir, spec), spec.labels)


def class_weights(labelled: DataFrame, labels) -> DataFrame:
    counts = labelled.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(label).alias(label) for label in labels])
    rows = F.array(*[F.struct(F.lit(label).alias("target"), F.col(label).cast("bigint").alias("positives"))
                     for label in labels])
    out = counts.select("_n", F.inline(rows)).withColumn("negatives", F.col("_n") - F.col("positives"))
    return out.select("target", "positives", "negatives",
                      null_ratio(F.col("negatives"), F.col("positives")).alias("pos_weight"))


def engine_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine ids found under two or more sources, with their distinct readings.

    Readings are deduplicated first, so the one remaining distinct count (sources) is
    planned as a two-level aggregation without expanding every row per distinct column.
    """
    distinct = telemetry(spark, data_dir).select("reading_id", "engine_id", "source") \
        .dropDuplicates(["reading_id"])
    return (distinct.groupBy("engine_id")
            .agg(F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("readings"))
            .filter(F.col("sources") >= 2))


def duplicate_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine cycles delivered more than once: repeated copies or corrected readings."""
    return (telemetry(spark, data_dir).groupBy("source", "engine_id", "cycle")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("readings"))
            .filter(F.col("rows") > 1)
            .withColumn("corrected", F.col("readings") > 1))


def merged_id_rul_drift(spark: SparkSession, data_dir: str,
                        spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """How much an id-only engine key inflates each engine's failure cycle (and so its RUL).

    The per-id maximum is an aggregate of the small per-engine table, joined back on the id.
    """
    own = engine_life(telemetry(spark, data_dir), spec).select(
        *spec.keys, F.col("lifespan").alias("own_max_cycle"), "readings")
    merged = own.groupBy("engine_id").agg(F.max("own_max_cycle").alias("merged_max_cycle"))
    return (own.join(merged, "engine_id")
            .filter(F.col("merged_max_cycle") > F.col("own_max_cycle"))
            .select(*spec.keys, "own_max_cycle", "merged_max_cycle", "readings",
                    (F.col("merged_max_cycle") - F.col("own_max_cycle")).alias("rul_inflation")))


UNDERSAMPLE_RATIOS = (1, 3, 6, 8, 10)


def resample_summary(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC,
                     label: str = "critical_action") -> DataFrame:
    """Training-set size and class counts each imbalance strategy yields, and feasibility."""
    labelled = labelled_features(spark, data_dir, spec)
    pn = labelled.agg(F.sum(label).cast("bigint").alias("p"),
                      (F.count(F.lit(1)) - F.sum(label)).cast("bigint").alias("n"))
    p, n = F.col("p"), F.col("n")
    plans = [F.struct(F.lit("unweighted").alias("strategy"), F.lit(None).cast("int").alias("ratio"),
                      p.alias("positives"), n.alias("negatives"), F.lit(True).alias("feasible")),
             F.struct(F.lit("smote").alias("strategy"), F.lit(None).cast("int").alias("ratio"),
                      F.greatest(p, n).alias("positives"), n.alias("negatives"), F.lit(True).alias("feasible"))]
    for r in UNDERSAMPLE_RATIOS:
        ok = F.lit(r) * p <= n
        plans.append(F.struct(F.lit("undersample").alias("strategy"), F.lit(r).cast("int").alias("ratio"),
                              F.when(ok, p).alias("positives"), F.when(ok, F.lit(r) * p).alias("negatives"),
                              ok.alias("feasible")))
    out = pn.select(F.inline(F.array(*plans)))
    return out.select("strategy", "ratio", "positives", "negatives",
                      (F.col("positives") + F.col("negatives")).alias("total"),
                      F.when(F.col("positives") != 0, F.expr("negatives div positives"))
                      .cast("bigint").alias("neg_per_pos"),
                      "feasible")
