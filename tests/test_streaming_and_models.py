"""Streams that stop and restart, and models fitted on a planted trend."""

import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from wearline.ml import boosting as B


def _write_days(spark, feed, folder, days):
    for day in days:
        part = feed.filter(F.col("_day") == day).drop("_day")
        if part.limit(1).count() == 0:
            continue
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{day}")
        name = [f for f in os.listdir(f"{folder}/tmp_{day}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp_{day}/{name}", f"{folder}/engine_cycles_{day}.parquet")


def _trend(spark, n_engines=60, life=80):
    # Wear grows over the last 20 cycles; temperature and core speed carry it.
    rows = []
    for e in range(n_engines):
        for c in range(1, life + 1):
            wear = max(0, 20 - (life - c))
            rows.append((e * 1000 + c, e % 2, float((e * 37 + c * 11) % 17 + 10 * wear),
                         float(9000 + (c * 7) % 13 + 5 * wear),
                         8.4 + ((e + c) % 5) / 100, None if c == 1 else 1.0,
                         int(life - c <= 15), "train" if e % 5 else "test"))
    df = spark.createDataFrame(rows, "reading_id long, g int, hpc_outlet_temp double, physical_core_speed double, "
                                     "bypass_ratio double, hpc_temp_std_5 double, critical_action int, split string")
    for f in ("hpc_temp_ma_5", "core_speed_ma_5", "bypass_ratio_ma_5"):
        df = df.withColumn(f, F.col({"hpc_temp_ma_5": "hpc_outlet_temp", "core_speed_ma_5": "physical_core_speed",
                                     "bypass_ratio_ma_5": "bypass_ratio"}[f]))
    return df.withColumn("core_speed_std_5", F.lit(None).cast("double"))


@pytest.mark.parametrize("most_rows", [B.MOST_TRAINING_ROWS, 2000])
def test_model_learns_trend_and_reloads(spark, tmp_path, most_rows):
    rows = _trend(spark)
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    preset = B.BoostingPreset(trees=5, depth=3, rate=0.3, weighted=True)
    model, facts = B.fit_boosted(train, "critical_action", preset, most_rows=most_rows)
    assert facts["pos_weight"] == pytest.approx(64 / 16)
    scored = B.score(model, test, "score").toPandas()
    y = scored.critical_action
    pred = scored.score >= 0.5
    tp, fp, fn = int((pred & (y == 1)).sum()), int((pred & (y == 0)).sum()), int((~pred & (y == 1)).sum())
    f2 = 5 * tp / (5 * tp + 4 * fn + fp)
    base_p = y.mean()
    assert f2 > 5 * base_p / (4 + base_p)
    imp = B.importances(model)
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9) and imp["bypass_ratio"] < 0.2
    path = str(tmp_path / "m")
    model.save(path)
    again = B.score(PipelineModel.load(path), test, "score").toPandas()
    assert (again.score - scored.score).abs().max() < 1e-9


def test_daily_merges_equal_the_backlog_and_repeat_safely(spark, sf0001, tmp_path):
    from wearline.plans import facts
    feed = spark.read.parquet(f"{sf0001}/engine_cycles.parquet").withColumn(
        "_day", facts.utc_date(F.col("ingested_at")))
    days = sorted(r._day for r in feed.select("_day").distinct().collect())[:12]
    path = str(tmp_path / "fact")
    inserted = [facts.merge_day(spark, path, feed.filter(F.col("_day") == d).drop("_day"), d) for d in days]
    again = facts.merge_day(spark, path, feed.filter(F.col("_day") == days[-1]).drop("_day"), days[-1])
    stored = spark.read.parquet(path)
    assert again == 0
    assert stored.count() == stored.select("reading_id").distinct().count() == sum(inserted)
    report = {r.ingest_date: r.inserted for r in facts.merge_report(feed.drop("_day")).collect()}
    assert inserted == [report[d] for d in days]
