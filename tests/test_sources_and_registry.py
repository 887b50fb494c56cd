"""Zip archives, landed text, the registry's insert rule and the plan shape."""

import datetime as dt
import gzip
import io
import os
import zipfile

from pyspark.sql import functions as F

from wearline.operators import registry as reg
from wearline.plans import telemetry
from wearline.sources.archives import manifest, unpack_archives


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives_round_trip(spark):
    text = b"1 1 0.5  \n\n1 2 0.7\n"
    good = _zip({"fleet_export/readme.txt": b"hello\n", "fleet_export/train_FD0001.txt": text,
                 "fleet_export/test_FD0001.txt": b"1 1\n", "__MACOSX/fleet_export/._train_FD0001.txt": b"xx",
                 "fleet_export/train_FD0002.txt": b"no final newline"})
    broken = good[: len(good) // 2]
    df = spark.createDataFrame([(1, "in/a.zip", bytearray(good)), (2, "in/b.zip", bytearray(broken))],
                               "archive_id long, path string, content binary")
    rows = unpack_archives(df).collect()
    lines = {(r.member, r.line_no): r.line for r in rows if r.error is None}
    assert lines == {("fleet_export/train_FD0001.txt", 1): "1 1 0.5  ",
                     ("fleet_export/train_FD0001.txt", 2): "",
                     ("fleet_export/train_FD0001.txt", 3): "1 2 0.7",
                     ("fleet_export/train_FD0002.txt", 1): "no final newline"}
    errors = [r for r in rows if r.error is not None]
    assert [(r.archive_id, r.path) for r in errors] == [(2, "in/b.zip")]
    sizes = {r.archive_id: (r.file_name, r.bytes) for r in manifest(df).collect()}
    assert sizes == {1: ("a.zip", len(good)), 2: ("b.zip", len(broken))}


def _entries(spark, rows):
    # Made-up registry entries for the test; names differ only in case and blanks.
    when = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, n, v, s, f"p/{i}", None, "{}", {"f2": 0.5, "threshold": t}, {"framework": "x"}, None, when)
         for i, n, v, s, t in rows], reg.REGISTRY_SCHEMA)


def test_registry_refuses_repeated_pairs(spark, tmp_path):
    rows = [(1, "MODEL_A", "v1", 1, 0.3), (2, "model_a ", "V1", 2, 0.9), (3, "MODEL_A", "v2", 3, 0.4)]
    entries = _entries(spark, rows)
    view = {(r.name, r.version): r for r in reg.merged_view(entries).collect()}
    assert view[("MODEL_A", "V1")].entry_id == 1 and view[("MODEL_A", "V1")].refused == 1
    assert view[("MODEL_A", "V1")].threshold == 0.3
    registry = reg.ModelRegistry(spark, str(tmp_path / "reg"))
    registry.merge(entries)
    registry.merge(entries)
    assert registry.entries().count() == 2
    assert registry.log_model(None, "model_a", "v2", {}, {}, None, ["x"]) is False
    assert registry.log_model(None, "model_a", "v3", {"f2": 0.1}, {}, None, ["x"]) is True
    assert registry.latest("MODEL_A")["version"] == "V3"


def test_feature_rows_read_only_their_sensors(spark, sf001):
    scan = telemetry.feature_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lpt_coolant_bleed" not in scan


def test_row_level_jobs_never_funnel_into_one_partition(spark, sf001):
    from wearline.plans import backtest, facts, splits
    jobs = [telemetry.feature_rows(spark, sf001), splits.split_feature_rows(spark, sf001),
            backtest.pr_curve(spark, sf001), facts.merge_report(telemetry.telemetry(spark, sf001))]
    for df in jobs:
        df.write.format("noop").mode("overwrite").save()
        assert "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()
