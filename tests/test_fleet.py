"""The fleet jobs against their SQL, and the layout of tables whose engines are split."""

import dataclasses
import os

import pytest

from support import assert_same, duck
from wearline.plans import facts, fleet, fleet_sql, telemetry
from wearline.spec import DEFAULT_SPEC


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(fleet.engine_health_trend, fleet_sql.HEALTH_TREND_SQL),
                                      (fleet.fleet_survival, fleet_sql.SURVIVAL_SQL),
                                      (fleet.alert_lead_times, fleet_sql.LEAD_TIMES_SQL),
                                      (fleet.condition_normalised_sensors, fleet_sql.NORMALISED_SENSORS_SQL),
                                      (fleet.sensor_screening, fleet_sql.SENSOR_SCREENING_SQL)])
def test_fleet_job_matches_sql(spark, data, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(job(spark, folder), duck(folder), sql)


def test_tables_are_sorted_across_their_files(spark, sf0001):
    spec = dataclasses.replace(DEFAULT_SPEC, range_cycles=50)
    for job in (telemetry.feature_store_build, telemetry.lifespan_mart):
        rows = job(spark, sf0001, spec).selectExpr("_metadata.file_path f", "source", "engine_id", "cycle", "reading_id")
        files = {}
        for r in rows.collect():
            files.setdefault(r.f, []).append(tuple(r)[1:])
        ordered = sorted(files.values())
        assert [r for rows in ordered for r in rows] == sorted(r for rows in ordered for r in rows)


def test_merging_the_backlog_again_adds_nothing(spark, sf0001, tmp_path):
    feed, path = telemetry.telemetry(spark, sf0001), str(tmp_path / "facts")
    facts.merge_backlog(feed.where("reading_id % 3 = 0"), path)
    for _ in range(2):
        facts.merge_backlog(feed, path)
        assert spark.read.parquet(path).count() == feed.select("reading_id").distinct().count()
