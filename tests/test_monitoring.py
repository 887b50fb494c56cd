"""Histories of readings, drift, monthly quality and calibration of scores."""

import dataclasses
import random

import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from support import assert_same, duck
from wearline.operators.calibration import calibrated
from wearline.operators.known_features import known_features
from wearline.plans import facts, histories, monitoring, monitoring_sql, telemetry
from wearline.spec import DEFAULT_SPEC


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(histories.reading_history, monitoring_sql.READING_HISTORY_SQL),
                                      (histories.point_in_time_features, monitoring_sql.FEATURES_ON_ARRIVAL_SQL),
                                      (monitoring.fleet_drift, monitoring_sql.FLEET_DRIFT_SQL),
                                      (monitoring.release_monitoring, monitoring_sql.RELEASE_MONITORING_SQL)])
def test_job_matches_sql(spark, data_root, data, job, sql):
    folder = f"{data_root}/{data}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_current_readings_are_keyed_by_engine_cycle(spark, sf0001):
    histories.reading_history(spark, sf0001)
    current = spark.table("core.fct_current_telemetry")
    cycles = telemetry.telemetry(spark, sf0001).select(*histories.ENGINE_CYCLE).distinct().count()
    assert current.count() == current.select(*histories.ENGINE_CYCLE).distinct().count() == cycles


@pytest.mark.parametrize("cycles", [3, 40])
@pytest.mark.parametrize("disorder", [0, 30])
def test_features_on_arrival_do_not_depend_on_ranges(spark, sf0001, cycles, disorder):
    # Arrival times are moved at random, so that frames reach far back and across ranges.
    moved = F.timestamp_micros(F.unix_micros("ingested_at") + F.hash("reading_id") % (disorder * 86_400_000_000 + 1))
    feed = telemetry.telemetry(spark, sf0001).withColumn("ingested_at", moved)
    short = dataclasses.replace(DEFAULT_SPEC, range_cycles=cycles)
    one, other = (known_features(feed, spec).toPandas().sort_values("reading_id", ignore_index=True)
                  for spec in (DEFAULT_SPEC, short))
    assert one.revised.any()
    assert_frame_equal(one, other)


def hull_slopes(items):
    """Slopes of the greatest convex curve below the running totals of sorted (score, pos, neg)."""
    points = [(0, 0)]
    for _, pos, neg in items:
        points.append((points[-1][0] + pos + neg, points[-1][1] + pos))
    slopes, at = [], 0
    while at < len(items):
        (x, y) = points[at]
        slope, end = min(((points[k][1] - y) / (points[k][0] - x), -k) for k in range(at + 1, len(points)))
        slopes += [slope] * (-end - at)
        at = -end
    return slopes


@pytest.mark.parametrize("ranges", [1, 2, 16])
def test_probabilities_equal_the_convex_curve(spark, ranges):
    draw = random.Random(5)
    groups = {"example": [(0.1, 1, 0), (0.29, 1, 0), (0.4, 0, 1), (0.6, 1, 0), (0.9, 1, 1)], "one": [(0.5, 0, 3)]}
    groups["example"][0] = (0.1, 0, 1)
    for g in "abc":
        groups[g] = [(k / 300, *((p, 3 - p) if (p := draw.randint(0, 3) * (draw.random() < k / 300)) else (0, 1)))
                     for k in range(300)]
    rows = [(g, *item) for g, items in groups.items() for item in items]
    counts = spark.createDataFrame(rows, "g string, score double, pos long, neg long")
    found = {(r.g, r.score): r.probability for r in calibrated(counts, ["g"], "score", ranges).collect()}
    assert len(found) == len(rows)
    for g, items in groups.items():
        assert [found[g, item[0]] for item in items] == pytest.approx(hull_slopes(items))
    assert [found["example", s] for s in (0.1, 0.29, 0.4, 0.6, 0.9)] == pytest.approx([0, 0.5, 0.5, 2 / 3, 2 / 3])


def test_calibration_keeps_the_laws(spark, sf001):
    table = monitoring.score_calibration(spark, sf001).toPandas().sort_values("score")
    assert table.probability.between(0, 1).all()
    for _, group in table.groupby(["model_name", "model_version"]):
        assert group.probability.is_monotonic_increasing and group.score.is_unique
        assert (group.probability * group.readings).sum() == pytest.approx(group.positives.sum())


def test_merges_leave_stored_facts_in_their_buckets(spark, sf0001, tmp_path):
    feed, path = telemetry.telemetry(spark, sf0001), str(tmp_path / "facts")
    facts.merge_backlog(feed.where("reading_id % 2 = 0"), path)
    table, buckets = facts.fact_table(feed, path, buckets=99)
    assert buckets == int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dated = feed.withColumn("ingest_date", facts.utc_date(F.col("ingested_at")))
        plan = facts.new_readings(dated, table, buckets)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
