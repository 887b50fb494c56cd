"""Engine split quotas, exact sampling, SMOTE and the neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from wearline.operators.ranking import global_row_number
from wearline.operators.splits import largest_remainder, stratified_engine_split
from wearline.plans import splits


def test_largest_remainder():
    assert largest_remainder([3, 5, 5, 2, 0], 3) == [1, 1, 1, 0, 0]
    assert sum(largest_remainder([40, 42, 39, 29, 1], 31)) == 31
    assert largest_remainder([1, 1], 1) == [1, 0]
    assert largest_remainder([0, 0], 0) == [0, 0]


def _engines(spark, lifespans):
    rows = [("s", i, life) for i, life in enumerate(lifespans)]
    df = spark.createDataFrame(rows, "source string, engine_id long, lifespan long")
    from wearline.functions.columns import bucket_of
    from wearline.spec import LIFESPAN_BUCKETS
    return df.withColumn("lifespan_bucket", bucket_of(F.col("lifespan"), LIFESPAN_BUCKETS))


def test_split_quotas_exact_and_partition_free(spark):
    lives = [150] * 13 + [250] * 29 + [350] * 7 + [500] * 11 + [700] * 3 + [200, 201, 300, 400, 600, 601]
    df = _engines(spark, lives)
    a = stratified_engine_split(df)
    b = stratified_engine_split(df.repartition(7).sortWithinPartitions(F.rand(3)))
    test_a = {(r.source, r.engine_id) for r in a.filter("split = 'test'").collect()}
    test_b = {(r.source, r.engine_id) for r in b.filter("split = 'test'").collect()}
    assert test_a == test_b
    assert len(test_a) == math.ceil(0.2 * len(lives))
    per_bucket = {r.lifespan_bucket: r["count"] for r in a.filter("split = 'test'").groupBy("lifespan_bucket").count().collect()}
    sizes = [14, 31, 8, 12, 4]
    want = largest_remainder(sizes, math.ceil(0.2 * len(lives)))
    names = ["short", "medium", "long", "very_long", None]
    assert [per_bucket.get(n, 0) for n in names] == want


def test_split_rows_keep_engines_whole(spark, sf001):
    rows = splits.split_feature_rows(spark, sf001)
    sides = rows.groupBy("source", "engine_id").agg(F.count_distinct("split").alias("n"))
    assert sides.filter("n > 1").count() == 0
    assert splits.split_overlap(spark, sf001).count() == 0
    engines = rows.select("source", "engine_id").distinct().count()
    test_engines = rows.filter("split = 'test'").select("source", "engine_id").distinct().count()
    assert test_engines == math.ceil(0.2 * engines)
    summary = {r.split: r for r in splits.split_summary(spark, sf001).collect()}
    assert summary["train"].rows + summary["test"].rows == rows.count()


def test_class_balance_matches_split(spark, sf001):
    rows = splits.split_feature_rows(spark, sf001).toPandas()
    got = {r.target: r for r in splits.class_balance(spark, sf001).collect()}
    for label in ("early_warning", "critical_action"):
        train = rows[rows.split == "train"][label]
        assert got[label].train_pct == pytest.approx(100 * train.mean())
        p, n = int(train.sum()), len(train)
        assert got[label].imbalance == (n - p) // p


def test_input_sample_is_first_test_rows(spark, sf001):
    rows = splits.split_feature_rows(spark, sf001).filter("split = 'test'").toPandas()
    rows = rows.sort_values(["source", "engine_id", "cycle", "reading_id"])
    sample = splits.model_input_sample(spark, sf001).toPandas()
    assert list(sample.reading_id) == list(rows.reading_id[:100])


def test_global_row_number_is_exact(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(5)
    got = sorted((r.k, r.row_index) for r in global_row_number(df, "k").collect())
    assert [i for _, i in got] == list(range(len(got)))


def _points(spark, n_pos=10, n_neg=90, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, float(x), float(y), 1) for i, (x, y) in enumerate(rng.normal(size=(n_pos, 2)))]
    rows += [(100 + i, float(x), float(y), 0) for i, (x, y) in enumerate(rng.normal(3, 1, size=(n_neg, 2)))]
    return spark.createDataFrame(rows, "row_id long, x double, y double, label int")


def _brute_force(points, k):
    ids = np.array([p[0] for p in points])
    X = np.array([p[1:] for p in points])
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    out = {}
    for i in range(len(ids)):
        order = np.lexsort((ids, D[i]))[:k]
        for rank, j in enumerate(order, 1):
            out[(ids[i], rank)] = (ids[j], D[i, j])
    return out
