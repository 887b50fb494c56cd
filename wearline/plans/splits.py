"""Jobs that split engines into train and test sides and check the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import bucket_of, null_ratio
from wearline.operators.engine_ranges import feature_table
from wearline.operators.splits import stratified_engine_split
from wearline.plans import telemetry
from wearline.session import checkpoint_dir
from wearline.spec import DEFAULT_SPEC, TelemetrySpec


def engine_split(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Whole engines split 80/20, stratified by lifespan bucket, with exact quotas."""
    life = telemetry.telemetry(spark, data_dir).groupBy(*spec.keys).agg(F.max(spec.cycle).alias("lifespan"))
    checkpoint_dir(spark)
    engines = life.withColumn("lifespan_bucket", bucket_of(F.col("lifespan"), spec.buckets)).checkpoint(eager=True)
    split = stratified_engine_split(engines, spec)
    return split.select(*spec.keys, "lifespan", "lifespan_bucket", "split")


def split_feature_rows(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Model-ready rows: keys, split side, the eight features in model order and the targets."""
    sides = engine_split(spark, data_dir, spec).select(*spec.keys, "split")
    labelled = telemetry.labelled_features(spark, data_dir, spec, sides)
    return labelled.select(spec.reading_id, *spec.keys, spec.cycle, "split", *spec.features, *spec.labels)


def split_summary(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Readings and engines on each side of the split."""
    rows = split_feature_rows(spark, data_dir, spec)
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct(*spec.keys).alias("engines"))


def split_overlap(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Leakage check: engines with readings on both sides (empty for a correct split)."""
    rows = split_feature_rows(spark, data_dir, spec)
    return (rows.groupBy(*spec.keys).agg(F.count_distinct("split").alias("_sides"))
            .filter(F.col("_sides") > 1).select(*spec.keys))


def class_balance(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Positive share per target on each side and the train imbalance as one to N."""
    rows = split_feature_rows(spark, data_dir, spec)
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    aggs = [F.count_if(is_train).alias("_ntrain"), F.count_if(is_test).alias("_ntest")]
    for label in spec.labels:
        aggs += [F.count_if(is_train & (F.col(label) == 1)).alias(f"{label}__train"),
                 F.count_if(is_test & (F.col(label) == 1)).alias(f"{label}__test")]
    counts = rows.agg(*aggs)
    structs = F.array(*[F.struct(F.lit(label).alias("target"), F.col(f"{label}__train").alias("p"),
                                 F.col(f"{label}__test").alias("q")) for label in spec.labels])
    p, q, n_train = F.col("p"), F.col("q"), F.col("_ntrain")
    return counts.select("_ntrain", "_ntest", F.inline(structs)).select(
        "target",
        (F.lit(100.0) * null_ratio(p, n_train)).alias("train_pct"),
        (F.lit(100.0) * null_ratio(q, F.col("_ntest"))).alias("test_pct"),
        F.when(p > 0, F.expr("(_ntrain - p) div p")).cast("bigint").alias("imbalance"))


def model_input_sample(spark: SparkSession, data_dir: str, spec: TelemetrySpec = DEFAULT_SPEC,
                       n: int = 100) -> DataFrame:
    """The first ``n`` test rows in table order, as the input example stored with a model.

    They lie in the first ``n`` test engines at most, so features are built for these only.
    """
    sides = engine_split(spark, data_dir, spec).where("split = 'test'").select(*spec.keys, "split")
    first = sides.orderBy(*spec.keys).limit(n)
    feed = telemetry.telemetry(spark, data_dir).join(F.broadcast(first), list(spec.keys), "left_semi")
    return input_sample(feature_table(feed, spec, first), spec, n)


def input_sample(rows: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, n: int = 100) -> DataFrame:
    test = rows.filter(F.col("split") == "test")
    return test.orderBy(*spec.keys, *spec.order).limit(n).select(spec.reading_id, *spec.features)
