"""Features and remaining life by range of cycles equal those of one ordered pass over each engine."""

import dataclasses
import random

import pytest
from pyspark.sql import functions as F

from support import assert_same, duck
from wearline.operators.engine_ranges import dealt_readings, feature_table, lifespan_mart
from wearline.plans import telemetry, telemetry_sql
from wearline.spec import DEFAULT_SPEC


@pytest.mark.parametrize("cycles", [1, 3, 40])
@pytest.mark.parametrize("job, sql", [(telemetry.feature_rows, telemetry_sql.FEATURE_TABLE_SQL),
                                      (telemetry.lifespan_mart, telemetry_sql.LIFESPAN_MART_SQL)])
def test_width_of_ranges_changes_nothing(spark, odd, job, sql, cycles):
    assert_same(job(spark, odd, dataclasses.replace(DEFAULT_SPEC, range_cycles=cycles)), duck(odd), sql)


def test_one_very_large_engine_with_gaps_and_repeats(spark):
    draw, rows, cycle = random.Random(5), [], 0
    for k in range(30_000):
        cycle += draw.choice([0, 1, 1, 1, 1]) if k % 5000 else 4321
        rows.append((k, "a", 1, cycle, draw.random() if draw.random() > 0.05 else None, float(k), 1.0))
    rows += rows[:500] + [(40_000 + k, "a", 2 + k, 1, 0.5, 1.0, 1.0) for k in range(50)]
    draw.shuffle(rows)
    feed = spark.createDataFrame(rows, "reading_id long, source string, engine_id long, cycle long, hpc_outlet_temp double, "
                                       "physical_core_speed double, bypass_ratio double").repartition(4)
    found = feature_table(feed).toPandas().sort_values(["engine_id", "cycle", "reading_id"]).reset_index(drop=True)
    assert len(found) == 30_050 and found.reading_id.is_unique
    big = found[found.engine_id == 1]
    for name, source, stat in DEFAULT_SPEC.rolling:
        frames = big[source].rolling(5, min_periods=1)
        want = frames.mean() if stat == "mean" else frames.std()
        assert (big[name].isna() == want.isna()).all() and (big[name] - want).abs().max() < 1e-6
    assert (big.target_rul == (big.cycle.max() - big.cycle).clip(upper=130)).all()
    # Tasks get ranges, never the whole engine.
    shares = dealt_readings(feed).groupBy("source", "engine_id", "_range").count().toPandas()["count"]
    assert shares.max() < 1500


def test_readings_without_a_cycle_come_first(spark):
    sensors = [F.lit(1.0).alias(c) for c in DEFAULT_SPEC.mart_sensors]
    feed = spark.createDataFrame([(1, "a", 1, None), (2, "a", 1, 1200), (3, "a", 1, 5)],
                                 "reading_id long, source string, engine_id long, cycle long").select("*", *sensors)
    assert {r.reading_id: r.target_rul for r in feature_table(feed).collect()} == {1: None, 2: 0, 3: 130}
    assert {r.reading_id: r.linear_rul for r in lifespan_mart(feed).collect()} == {1: None, 2: 0, 3: 1195}
    assert feature_table(feed.limit(0)).count() == 0
