"""Whole-engine train/test split, stratified by lifespan bucket, with exact quotas."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import bucket_rank, seeded_uniform
from wearline.operators.ranking import flag_smallest
from wearline.spec import DEFAULT_SPEC, TelemetrySpec


def largest_remainder(sizes: Sequence[int], total: int) -> list[int]:
    """Shares ``total`` among strata in proportion to ``sizes``; leftover units go to the
    largest remainders, ties to the earlier stratum. Exact integer arithmetic."""
    n = sum(sizes)
    if n == 0:
        return [0 for _ in sizes]
    floors = [s * total // n for s in sizes]
    rems = [(s * total) % n for s in sizes]
    left = total - sum(floors)
    order = sorted(range(len(sizes)), key=lambda i: (-rems[i], i))
    for i in order[:left]:
        floors[i] += 1
    return floors


def test_quotas(engines: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Test engines per bucket: ceil(share x engines) overall, shared by largest remainder.

    Only the per-bucket counts (one row per bucket, NULL included) reach the driver.
    """
    spark = engines.sparkSession
    counts = {(r["lifespan_bucket"]): r["n"] for r in
              engines.groupBy("lifespan_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = [name for _, _, name in spec.buckets] + [None]
    sizes = [int(counts.get(name, 0)) for name in names]
    total = math.ceil(Fraction(str(spec.test_share)) * sum(sizes))
    quotas = largest_remainder(sizes, total)
    return spark.createDataFrame(list(zip(range(len(names)), quotas)), "_stratum int, quota bigint")


def stratified_engine_split(engines: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
                            purpose: str = "engine_split") -> DataFrame:
    """Adds ``split`` (train or test) to one row per engine carrying ``lifespan_bucket``.

    Within a bucket the test engines are those with the smallest seeded draws (ties by key),
    so the same seed and data give the same split however the rows are partitioned.
    """
    keys = list(spec.keys)
    stratified = engines.withColumn("_stratum", bucket_rank(F.col("lifespan_bucket"), spec.buckets)) \
        .withColumn("_u", seeded_uniform(spec.seed, purpose, *keys))
    quotas = test_quotas(engines, spec)
    flagged = flag_smallest(stratified, ["_stratum"], "_u", keys, quotas, flag="_test")
    return flagged.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_stratum", "_u", "_test")


def set_aside(split: DataFrame, side: str, share: float, purpose: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """``split`` (one row per engine) with ``ceil(share x train engines)`` train engines moved to a new ``side``.

    The engines are a seeded draw of their own, so the test side stays as it is.
    """
    keys = list(spec.keys)
    train = F.col("split") == "train"
    quota = math.ceil(Fraction(str(share)) * split.where(train).count())
    quotas = split.sparkSession.createDataFrame([(True, quota)], "_train boolean, quota bigint")
    drawn = split.withColumn("_train", train).withColumn("_u", seeded_uniform(spec.seed, purpose, *keys))
    flagged = flag_smallest(drawn, ["_train"], "_u", keys, quotas, flag="_aside")
    return flagged.withColumn("split", F.when(F.col("_aside"), side).otherwise(F.col("split"))).drop("_train", "_u", "_aside")
